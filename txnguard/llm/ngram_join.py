"""Similarity join on word n-grams: documents whose sets of 5-word shingles are alike.

Rare-first prefix filtering: if two sets are 75 % alike, the rarest quarter of each has a
common n-gram. So the corpus counts of all n-grams come first. N-grams of one set alone need
no partner search, which ends the matter for every document with more than a quarter of them.
The others are joined on the shared n-grams of their prefixes, under length and positional
bounds; a bound from counts in ranges of the hash (the suffix filter) precedes the exact
intersection, and each pair is verified once.

Counting moves every n-gram once. To keep that small, n-grams travel as sorted 48-bit hashes in
packed columns, one row for each slice of the input and range of hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnguard.llm import words
from txnguard.llm.links import link_groups
from txnguard.llm.stored import discard, stored

SHINGLE = 5
#: Least similarity: size of the intersection in hundredths of the union.
PERCENT = 75
GRAM_BITS = 48
#: N-grams that a task counts at once, and bytes of text that it cuts into them.
RANGE_GRAMS = 1_500_000
SLICE_BYTES = 8 << 20
#: Ranges of the hash in which the suffix filter counts.
RANGES = 16


def gram_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams of each text as sorted hashes, their offsets, and a hash of each whole set."""
    lower = pc.ascii_lower(pc.fill_null(texts, ""))
    grams, offsets = words.shingle_hashes(words.split_words(lower), SHINGLE)
    grams >>= np.uint64(64 - GRAM_BITS)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    grams = grams[new]
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owner[new], minlength=len(texts)))]).astype(np.int64)
    raw = memoryview(grams.view(np.uint8))
    keys = [xxhash.xxh3_64_intdigest(raw[8 * a : 8 * b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    return grams, offsets, np.array(keys, np.uint64).view(np.int64)


def profile(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and ``set_key``, which documents with equal sets share (null without words)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, size=SLICE_BYTES):
            _, offsets, keys = gram_sets(batch.column("text"))
            sizes = np.diff(offsets)
            columns = [batch.column("doc_id"), pa.array(sizes), pa.array(keys, mask=sizes == 0)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_key"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_key long")


def halves(values: np.ndarray, kinds: tuple) -> list[bytes]:
    """Integers split into columns of their low and high bits, which compress better apart."""
    low = np.dtype(kinds[0])
    return [values.astype(low).tobytes(), (values >> (8 * low.itemsize)).astype(kinds[1]).tobytes()]


def whole(low: bytes, high: bytes, kinds: tuple) -> np.ndarray:
    bits = 8 * np.dtype(kinds[0]).itemsize
    return np.frombuffer(high, kinds[1]).astype(np.int64) << bits | np.frombuffer(low, kinds[0])


def shared_grams(docs: DataFrame, n_grams: int) -> DataFrame:
    """N-grams that occur in two or more different sets: set_key, n_shingles, df (number of sets) and gram.

    There are as many ranges as keep each near RANGE_GRAMS of the ``n_grams`` in all documents.
    """
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n_grams // RANGE_GRAMS))
    names = ["gram_low", "gram_high", "owner_low", "owner_high"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, size=SLICE_BYTES):
            grams, offsets, keys = gram_sets(batch.column("text"))
            sizes = np.diff(offsets)
            _, first = np.unique(keys, return_index=True)  # copies within the slice go once
            only = np.zeros(len(keys), bool)
            only[first] = True
            owner = np.repeat(np.arange(len(keys)), sizes)
            use = only[owner]
            order = np.argsort(grams[use])
            grams, owner = grams[use][order], owner[use][order]
            cuts = np.searchsorted(grams, [np.uint64((k << GRAM_BITS) // parts) for k in range(parts + 1)])
            rows = []
            for part, (start, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                if start < end:
                    used, local = np.unique(owner[start:end], return_inverse=True)
                    packed = halves(grams[start:end], ("<u4", "<u2")) + halves(local, ("<u2", "<u2"))
                    rows.append([part, *packed, keys[used].tobytes(), sizes[used].astype("<i4").tobytes()])
            types = [pa.int32()] + [pa.binary()] * 6
            columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays(columns, names=["part", *names, "set_keys", "sizes"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, part = [], None
        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] != part and held:
                    yield from repeated(held)
                    held = []
                part = row["part"]
                local = whole(row["owner_low"], row["owner_high"], ("<u2", "<u2"))
                keys, sizes = np.frombuffer(row["set_keys"], "<i8"), np.frombuffer(row["sizes"], "<i4")
                held.append((whole(row["gram_low"], row["gram_high"], ("<u4", "<u2")), keys[local], sizes[local]))
        if held:
            yield from repeated(held)

    packed = "part int, gram_low binary, gram_high binary, owner_low binary, owner_high binary, set_keys binary, sizes binary"
    dealt = docs.select("text").mapInArrow(pack, packed).repartition(parts, "part").sortWithinPartitions("part")
    return dealt.mapInArrow(count, "set_key long, n_shingles int, df int, gram long")


def repeated(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Rows for the n-grams of one range that several sets have."""
    grams, keys, sizes = (np.concatenate(c) for c in zip(*held, strict=True))
    order = np.argsort(grams, kind="stable")
    grams, keys, sizes = grams[order], keys[order], sizes[order]
    again = np.zeros(len(grams), bool)
    again[1:] = grams[1:] == grams[:-1]
    again[:-1] |= again[1:]
    grams, keys, sizes = grams[again], keys[again], sizes[again]
    order = np.lexsort((keys, grams))
    grams, keys, sizes = grams[order], keys[order], sizes[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (keys[1:] != keys[:-1])
    grams, keys, sizes = grams[new], keys[new], sizes[new]
    _, inverse, counts = np.unique(grams, return_inverse=True, return_counts=True)
    df = counts[inverse]
    use = df > 1
    table = pa.table(
        {"set_key": keys[use], "n_shingles": sizes[use].astype(np.int32), "df": df[use].astype(np.int32), "gram": grams[use]}
    )
    yield from table.to_batches(max_chunksize=100_000)


def may_link(x: str, y: str) -> Column:
    """Length and positional filters on two entries of one n-gram."""
    least, most = F.least(f"{x}.size", f"{y}.size"), F.greatest(f"{x}.size", f"{y}.size")
    behind = F.least(F.col(f"{x}.size") - F.col(f"{x}.place"), F.col(f"{y}.size") - F.col(f"{y}.place"))
    return (100 * least >= PERCENT * most) & ((100 + PERCENT) * behind >= PERCENT * (least + most))


def link_documents(docs: DataFrame) -> DataFrame:
    """Each document with its group of similar ones: doc_id, n_shingles and component_id.

    Words are runs of characters other than space and U+0009 to U+000D, with A-Z in lower case. A
    text of fewer than five words is one shingle; a null or empty text has none and links with
    nothing. Two documents link when their intersection is at least 75 % of their union, and
    ``component_id`` is the smallest doc_id that links reach. Copies are compared once. Rows with a
    repeated doc_id each get a row; other columns are ignored.
    """
    profiles = stored(profile(docs), "gram-profiles")
    sets = profiles.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("node"))
    n_grams = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    shared = shared_grams(docs, n_grams).groupBy("set_key", "n_shingles").agg(F.sort_array(F.collect_list(F.struct("df", "gram"))).alias("grams"))
    shared = shared.where(100 * F.size("grams") >= PERCENT * F.col("n_shingles"))
    inner = sets.join(shared, "set_key").select(
        "node", F.col("n_shingles").alias("size"), F.col("grams.gram").alias("grams")
    )
    inner = stored(inner, "gram-sets")

    alone = F.col("size") - F.size("grams")  # n-grams of this set only; they stand first
    prefix = F.col("size") - F.ceil(F.col("size") * PERCENT / 100) + 1
    entries = inner.select("node", "size", alone.alias("alone"), F.posexplode(F.slice("grams", F.lit(1), (prefix - alone).cast("int"))))
    entries = entries.select(F.col("col").alias("bucket"), "node", "size", (F.col("alone") + F.col("pos")).alias("place"))

    bins = F.transform(F.sequence(F.lit(0), F.lit(RANGES - 1)), lambda k: F.size(F.filter("grams", lambda g: F.pmod(g, F.lit(RANGES)) == k)))
    profiled = inner.select("node", "size", "grams", bins.alias("bins"))

    def verify(pairs: DataFrame) -> DataFrame:
        x = profiled.select(F.col("node").alias("a"), F.struct("size", "grams", "bins").alias("x"))
        y = profiled.select(F.col("node").alias("b"), F.struct("size", "grams", "bins").alias("y"))
        both = pairs.join(x, "a").join(y, "b")
        enough = lambda overlap: (100 + PERCENT) * overlap >= PERCENT * (F.col("x.size") + F.col("y.size"))
        bound = F.aggregate(F.zip_with("x.bins", "y.bins", lambda m, n: F.least(m, n)), F.lit(0), lambda total, n: total + n)
        return both.where(enough(bound)).where(enough(F.size(F.array_intersect("x.grams", "y.grams"))))

    entries = stored(entries, "gram-prefixes")
    groups = link_groups(entries, may_link, verify)
    discard(entries)
    discard(inner)
    found = sets.join(groups, "node", "left").select("set_key", F.coalesce("root", "node").alias("root"))
    return profiles.join(found, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
    )
