"""Removal of repeated lines across documents, near copies included, with built-in functions only.

Lines are normalised (lower case, no punctuation). Equal ones are copies. Others are compared if they
share a rare run of neighbouring words, and count as copies if their edit similarity is high and
their numbers are the same: lines that differ in a number state different facts. Of each connected group one line stays: the first by doc_id and position.

Each line is searched by a sample of its runs of three words (two in short lines), those with the
smallest hashes, so that copies sample the same ones. The commonest quarter of a sample fetches nothing:
lines that are alike in more than a quarter of it also share one of the rarer runs. For the same
reason, lines that share fewer are not compared.

Tables that are joined with all texts are written first: Spark then knows their size, and sends small
ones to the texts instead of moving the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnguard.llm.links import link_groups
from txnguard.llm.stored import discard, stored

#: Shorter lines have no near copies: one other word makes another line.
LEAST_WORDS = 5
#: Lines of fewer words than the second are searched by pairs of words, from the first on by runs of three.
TRIPLES_FROM, PAIRS_BELOW = 10, 12
#: Copies from which on a shorter line counts as boilerplate.
SHORT_COPIES = 20
#: Most word runs of a line that are sampled, and the share of them, in percent, that fetches candidates.
SAMPLE, RARE = 8, 75
#: Most edits for each character of the longer line, in percent.
EDITS = 15
#: Lines of so many characters are first compared in parts, which begin with words in these letters: every fifth word or so.
LONG = 1000
PART_STARTS = " (?=[aop])"
#: A character of a script that is written without spaces, with its marks; each counts as a word.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]\p{M}*)"
#: All these scripts lie here. Looking up a character's script is slow, comparing its number is not.
MAY_BE_UNSPACED = r"[\x{E00}-\x{10FFFF}]"


def normalised(line: Column) -> Column:
    """Letters in lower case, numbers, and one space for whatever stands between them."""
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{M}\p{N}]+", " "))


def words_of(line: Column) -> Column:
    """Words of a normalised line."""
    spaced = F.trim(F.regexp_replace(F.regexp_replace(line, UNSPACED, " $1 "), " +", " "))
    return F.split(F.when(line.rlike(MAY_BE_UNSPACED), spaced).otherwise(line), " ")


def sampled_runs(width: int) -> str:
    """SQL for the smallest hashes of all runs of ``width`` neighbouring words."""
    run = ", ".join(f"words[i + {k}]" for k in range(width))
    runs = f"transform(sequence(0, size(words) - {width}), i -> xxhash64({run}))"
    return f"slice(sort_array(array_distinct({runs})), 1, {SAMPLE})"


def line_prints(docs: DataFrame) -> DataFrame:
    """Every line: row, doc_id, place, key (equal for copies), length, size in words, and its samples of word runs."""
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    lines = rows.where(F.length("line") > 0).withColumn("line", normalised(F.col("line")))
    lines = lines.select("row", "doc_id", "place", F.xxhash64("line").alias("key"), F.length("line").alias("length"), words_of(F.col("line")).alias("words"))
    pairs, triples = sampled_runs(2), sampled_runs(3)
    samples = f"""CASE WHEN size(words) < {LEAST_WORDS} THEN array() WHEN size(words) < {TRIPLES_FROM} THEN array({pairs})
        WHEN size(words) < {PAIRS_BELOW} THEN array({pairs}, {triples}) ELSE array({triples}) END"""
    return lines.select("row", "doc_id", "place", "key", "length", F.size("words").alias("size"), F.expr(samples).cast("array<array<long>>").alias("samples"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each distinct line: key, copies, first (its first place), length and size."""
    first = F.min(F.struct("doc_id", "row", "place")).alias("first")
    return lines.groupBy("key").agg(F.count("*").alias("copies"), first, F.max("length").alias("length"), F.max("size").alias("size"))


def may_link(x: str, y: str) -> Column:
    """The lengths differ by no more than the edits allowed, and enough of the sampled word runs may be the same."""
    least, most = F.least(f"{x}.length", f"{y}.length"), F.greatest(f"{x}.length", f"{y}.length")
    same = F.bit_count(F.col(f"{x}.mask").bitwiseAND(F.col(f"{y}.mask")))
    return (100 * (most - least) <= EDITS * most) & (100 * same >= (100 - RARE) * F.least(f"{x}.n", f"{y}.n"))


def edits_between_parts() -> str:
    """SQL for how many edits turn one line into another, or some more; null if their equal parts differ in order.

    Only what stands between equal parts is compared. The time for edit distances grows with the square of
    the length, and some lines are whole books.
    """

    def same(parts: str, others: str) -> str:
        return f"filter({parts}, p -> array_contains({others}, p))"

    def between(parts: str, others: str) -> str:
        return f"split(array_join(transform({parts}, p -> IF(array_contains({others}, p), '\n', p)), ' '), '\n')"

    pieces = f"zip_with({between('x_parts', 'y_parts')}, {between('y_parts', 'x_parts')}, (s, t) -> levenshtein(s, t))"
    return f"IF({same('x_parts', 'y_parts')} = {same('y_parts', 'x_parts')}, aggregate({pieces}, 0, (sum, n) -> sum + n), NULL)"


def rare_runs(lines: DataFrame) -> DataFrame:
    """The rarer sampled word runs of each distinct line that other lines have too.

    Columns are bucket, node, length, n (size of the sample) and mask (a bit for each run that other lines have).
    """
    samples = lines.where(F.col("size") >= LEAST_WORDS).select(F.col("key").alias("node"), "length", F.posexplode("samples").alias("sample", "runs"))
    runs = samples.select("node", "length", "sample", F.size("runs").alias("n"), F.explode("runs").alias("run"))
    runs = runs.repartition("run").distinct()  # copies of a line meet here too, so one exchange does for both steps
    shared = runs.withColumn("df", F.count("*").over(Window.partitionBy("run"))).where("df > 1")
    known = shared.groupBy("node", "length", "sample", "n").agg(F.sort_array(F.collect_list(F.struct("df", "run"))).alias("runs"))
    alone = F.col("n") - F.size("runs")  # runs of this line only; they are the rarest
    use = F.greatest(F.floor(F.col("n") * RARE / 100) + 1 - alone, F.lit(0)).cast("int")
    mask = F.expr("aggregate(runs.run, 0L, (mask, run) -> mask | shiftleft(1L, cast(run & 63 as int)))")
    return known.select(F.explode(F.slice("runs.run", F.lit(1), use)).alias("bucket"), "node", "length", "n", mask.alias("mask"))


def near_lines(docs: DataFrame, lines: DataFrame, prints: DataFrame) -> DataFrame:
    """Groups of lines that are near copies: node and root, both keys."""
    runs = stored(rare_runs(lines), "rare-runs")
    x, y = (runs.select("bucket", F.struct("node", "length", "n", "mask").alias(side)) for side in "xy")
    other = (x["bucket"] == y["bucket"]) & (F.col("x.node") != F.col("y.node")) & may_link("x", "y")
    entries = stored(x.join(y, other, "left_semi").select("bucket", "x.*"), "near-lines")
    discard(runs)
    wanted = entries.select(F.col("node").alias("key")).distinct()
    places = stored(prints.join(wanted, "key", "left_semi").select("key", "first.row", "first.place"), "near-line-places")
    held = docs.select(F.xxhash64("doc_id", "text").alias("row"), "text").join(places, "row")
    line = F.get(F.split("text", "\n"), F.col("place"))
    held = held.select("key", normalised(line).alias("line")).distinct()
    held = held.withColumn("parts", F.when(F.length("line") >= LONG, F.split("line", PART_STARTS)))
    texts = stored(held.withColumn("numbers", F.trim(F.regexp_replace("line", r"[^\p{N}]+", " "))), "near-line-texts")
    discard(places)

    def verify(pairs: DataFrame) -> DataFrame:
        left = texts.select(F.col("key").alias("a"), F.col("line").alias("x"), F.col("parts").alias("x_parts"), "numbers")
        right = texts.select(F.col("key").alias("b"), F.col("line").alias("y"), F.col("parts").alias("y_parts"), "numbers")
        both = pairs.join(left, "a").join(right, ["b", "numbers"])
        # The work grows with the edits allowed (-1: there are more), and most copies differ in few: try a tenth first.
        within = [f"levenshtein(x, y, cast({EDITS} * greatest(length(x), length(y)) / {part} as int)) >= 0" for part in (1000, 100)]
        long = f"coalesce(100 * {edits_between_parts()} <= {EDITS} * greatest(length(x), length(y)), false)"
        return both.where(F.expr(" OR ".join([long, *within])))

    groups = link_groups(entries, may_link, verify)
    discard(entries)
    discard(texts)
    return groups


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Documents with repeated lines taken out of ``text``, and ``n_dropped``, the number taken out.

    ``docs`` needs doc_id and text; other columns pass through (``n_dropped`` is replaced). Lines of
    fewer than five words go only as exact copies of a line that stands SHORT_COPIES times or more. A document keeps its row even if no line is left; null and empty
    texts stay as they are. Rows equal in doc_id and text count as one document.
    """
    every_line = stored(line_prints(docs), "line-prints")
    lines = every_line.where("length > 0")
    prints = stored(distinct_lines(lines), "distinct-lines")
    groups = near_lines(docs, lines, prints)
    members = groups.union(groups.select("root", "root")).distinct()
    grouped = prints.join(members, prints["key"] == members["node"], "left").where("copies > 1 OR node IS NOT NULL")
    grouped = grouped.withColumn("root", F.coalesce("root", "key"))
    kept = grouped.groupBy("root").agg(F.min("first").alias("kept"), F.sum("copies").alias("copies"), F.max("size").alias("size"))
    kept = kept.where((F.col("copies") > 1) & ((F.col("size") >= LEAST_WORDS) | (F.col("copies") >= SHORT_COPIES)))
    kept = stored(grouped.select("key", "root").join(kept, "root").select("key", "kept.row", "kept.place"), "kept-lines")
    copies = lines.select("row", "place", "key").join(kept.select("key", F.struct("row", "place").alias("kept")), "key")
    copies = copies.where((F.col("row") != F.col("kept.row")) | (F.col("place") != F.col("kept.place")))
    dropped = stored(copies.groupBy(F.col("row").alias("_row")).agg(F.collect_set("place").alias("_places")), "dropped-lines")
    for table in (every_line, prints, groups, kept):
        discard(table)

    columns = [c for c in docs.columns if c != "n_dropped"]
    marked = docs.select(*columns, F.xxhash64("doc_id", "text").alias("_row"))
    marked = marked.join(dropped, "_row", "left")
    left = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_places", i)), "\n")
    text = F.when(F.col("_places").isNull(), F.col("text")).otherwise(left).alias("text")
    n_dropped = F.coalesce(F.size("_places"), F.lit(0)).cast("long").alias("n_dropped")
    return marked.select(*(text if c == "text" else c for c in columns), n_dropped)
