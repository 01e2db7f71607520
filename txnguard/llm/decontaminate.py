"""Benchmark decontamination: short test items found inside long documents.

Items are filed by size. For each size class the documents are cut into windows of about that
size, so that an item that a document contains makes up a fair share of some window, and MinHash
signatures of window and item agree somewhere. Candidates are verified by exact shingle
containment: at least 75 % of an item's distinct 5-word shingles occur in the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard.llm import words

SHINGLE = 5
PERCENT = 75
#: With 64 hashes an item with the least containment is missed about four times in a million.
HASHES = 64
#: Sizes up to this share one class; the next classes each double it.
SMALLEST_CLASS = 8
#: Items searched in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 20_000

FACTORS = np.random.default_rng(11).integers(1, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of letters-and-digits words in lower case, and each text's offset."""
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\p{L}\p{M}\p{N}]+", " ")
    return words.shingle_hashes(words.split_words(plain), SHINGLE)


def minima(grams: np.ndarray, starts: np.ndarray, k: int) -> np.ndarray:
    """The k-th MinHash of each run of shingles."""
    mixed = grams * FACTORS[k]
    mixed ^= mixed >> np.uint64(29)
    return np.minimum.reduceat(mixed * FACTORS[k - 1], starts)


class ItemIndex:
    """Signatures and shingles of benchmark items, by size class."""

    def __init__(self, items: list[tuple[int | None, str | None]]):
        self.ids = [i for i, _ in items]
        grams, offsets = shingles(pa.array([t for _, t in items], pa.string()))
        self.sets = [np.unique(grams[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        signed: dict[int, list[tuple[int, int]]] = {}
        for item, own in enumerate(self.sets):
            if 0 < len(own) < SMALLEST_CLASS // 2:  # too few for a signature: any shingle fetches the item
                signed.setdefault(0, []).extend((int(g), item) for g in own)
            elif len(own):
                level = SMALLEST_CLASS
                while level < len(own):
                    level *= 2
                start = np.zeros(1, np.int64)
                signed.setdefault(level, []).extend((int(minima(own, start, k)[0]), item) for k in range(HASHES))
        self.classes = {}
        for level, pairs in signed.items():
            values = np.array([v for v, _ in pairs], np.uint64)
            order = np.argsort(values, kind="stable")
            seen = np.zeros(1 << 20, bool)
            seen[values >> np.uint64(44)] = True
            self.classes[level] = (values[order], np.array([i for _, i in pairs])[order], seen)

    def lookup(self, level: int, values: np.ndarray, owner: np.ndarray, found: set[tuple[int, int]]) -> None:
        keys, items, seen = self.classes[level]
        near = np.flatnonzero(seen[values >> np.uint64(44)])
        values, owner = values[near], owner[near]
        first, last = np.searchsorted(keys, values), np.searchsorted(keys, values, "right")
        for k in np.flatnonzero(last > first):
            found.update((int(owner[k]), int(i)) for i in items[first[k] : last[k]])

    def search(self, texts: pa.Array) -> list[tuple[int, int, float]]:
        """(text, item, containment) for every item that a text contains."""
        grams, offsets = shingles(texts)
        if not len(grams):
            return []
        found: set[tuple[int, int]] = set()
        sizes = np.diff(offsets)
        if 0 in self.classes:
            self.lookup(0, grams, np.repeat(np.arange(len(sizes)), sizes), found)
        levels = sorted(set(self.classes) - {0})
        if levels:
            blocks = -(-sizes // levels[0])
            owner = np.repeat(np.arange(len(sizes)), blocks)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            starts = offsets[owner] + place * levels[0]
            for k in range(HASHES):
                least, own, at, level = minima(grams, starts, k), owner, place, levels[0]
                for wanted in levels:
                    while level < wanted:  # join neighbouring blocks of a text in pairs
                        even = np.flatnonzero(at % 2 == 0)
                        least = np.minimum.reduceat(least, even)
                        own, at, level = own[even], at[even] // 2, level * 2
                    paired = least.copy()  # a window is a block and the next one of the same text
                    same = own[1:] == own[:-1]
                    paired[:-1][same] = np.minimum(least[:-1], least[1:])[same]
                    self.lookup(wanted, paired, own, found)
        out = []
        for text, item in sorted(found):
            own = self.sets[item]
            shared = int(np.isin(own, grams[offsets[text] : offsets[text + 1]]).sum())
            if 100 * shared >= PERCENT * len(own):
                out.append((text, item, shared / len(own)))
        return out


def passes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """Indexes over all items, ITEMS_PER_PASS or so at a time."""
    n = -(-benchmark.count() // ITEMS_PER_PASS)
    for k in range(n):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k) if n > 1 else benchmark
        yield ItemIndex([tuple(row) for row in part.select("item_id", "text").collect()])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs (doc_id, item_id, containment) of documents and the benchmark items that they contain.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are ignored. Words are
    runs of letters and digits, without regard to case. An item of fewer than five words counts only
    where a document is just these words. Null and empty texts contain nothing and are in nothing.
    """
    schema = "doc_id long, item_id long, containment double"
    out = docs.sparkSession.createDataFrame([], schema)
    for index in passes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in words.slices(batches):
                found = shared.value.search(batch.column("text"))
                ids = batch.column("doc_id").take(pa.array([t for t, _, _ in found], pa.int64()))
                items = pa.array([shared.value.ids[i] for _, i, _ in found], pa.int64())
                columns = [ids, items, pa.array([c for *_, c in found], pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "containment"])

        out = out.union(docs.select("doc_id", "text").mapInArrow(run, schema))
    return out


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that contain no benchmark item, with all their columns; rows are not shuffled."""
    for index in passes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in words.slices(batches):
                clean = np.ones(batch.num_rows, bool)
                clean[[t for t, _, _ in shared.value.search(batch.column("text"))]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
