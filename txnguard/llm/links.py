"""Groups of linked items: candidate buckets, links and connected components, all as tables.

Comparing all members of a bucket would grow with the square of its size. Here each member
is first compared with two fixed members of its bucket, which joins most groups at once; then
only members that are still in different components are compared with each other. No link
between components is lost, and pairs within a component are never made.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnguard.llm.stored import discard, stored


def components(links: DataFrame) -> DataFrame:
    """Connected components of undirected links (a, b): each linked node with the smallest node it reaches.

    Alternates large-star and small-star steps until the links stay the same: each node is tied to
    its smallest neighbour, so every component ends as a star around its smallest node.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    before = last = None
    while True:
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        large = both.join(least, "node").where("root > node")
        edges = large.select(F.col("root").alias("node"), F.least("least", "node").alias("root")).distinct()
        least = edges.groupBy("node").agg(F.min("root").alias("least"))
        small = edges.join(least, "node")
        edges = small.select(F.col("root").alias("node"), F.col("least").alias("root")).union(small.select("node", "least"))
        edges = stored(edges.where("node <> root").distinct(), "component-steps")
        if last is not None:
            discard(last)
        last = edges
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if mark == before:
            return edges
        before = mark


def link_groups(
    entries: DataFrame, may_link: Callable[[str, str], Column], verify: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Components of items that share a bucket and pass verification: columns node and root (the smallest).

    ``entries`` has bucket, node and what ``may_link(x, y)`` compares, a cheap condition on two
    entries given by their column prefixes. ``verify`` gets each candidate pair (a < b) once and
    returns those that hold. Items without links are not in the result.
    """
    attributes = [c for c in entries.columns if c != "bucket"]
    links = None
    roots = entries.withColumn("root", F.col("node"))
    for pick in (F.min, F.max):
        fixed = roots.groupBy("bucket").agg(pick(F.struct(*attributes, "root")).alias("y"), F.min("root").alias("lo"), F.max("root").alias("hi"))
        fixed = fixed.where("lo <> hi").select("bucket", "y")
        pairs = roots.select("bucket", F.struct(*attributes, "root").alias("x")).join(fixed, "bucket")
        old = (links, roots)
        links, roots = joined(entries, links, pairs, may_link, verify)
        for table in old:
            if table is not None:
                discard(table)
    unsettled = roots.groupBy("bucket").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo <> hi")
    left = roots.join(unsettled.select("bucket"), "bucket", "left_semi")
    x, y = (left.select("bucket", F.struct(*attributes, "root").alias(side)) for side in "xy")
    pairs = x.join(y, "bucket").where("x.root < y.root")
    found = stored(verified(pairs, may_link, verify), "links")
    groups = components(links.union(found))
    for table in (links, found, roots):
        discard(table)
    return groups


def joined(entries, links, pairs, may_link, verify) -> tuple[DataFrame, DataFrame]:
    """All links so far with those among the new pairs, and the entries with their components' roots."""
    found = verified(pairs, may_link, verify)
    links = stored(found if links is None else links.union(found), "links")
    found = components(links)
    roots = stored(entries.join(found, "node", "left").withColumn("root", F.coalesce("root", "node")), "roots")
    discard(found)
    return links, roots


def verified(pairs, may_link, verify) -> DataFrame:
    """Links (a, b) among pairs of entries x and y that are still in different components."""
    pairs = pairs.where("x.root <> y.root").where(may_link("x", "y"))
    pairs = pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    return verify(pairs).select("a", "b")
