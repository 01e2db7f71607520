"""Columnar word helpers for Arrow batches: split, encode distinct words once, expand again.

A word is a longest run of characters other than space and U+0009 to U+000D. Natural
text repeats its words, so per-word work (hashing, tokenizing) is done once for each
distinct word of a batch and spread over all occurrences by numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Text handled at once within a batch; a longer single text is handled alone.
SLICE_BYTES = 16 << 20


@dataclass
class Words:
    """Words of n texts: text i owns ``codes[offsets[i]:offsets[i + 1]]``, indices into ``distinct``."""

    offsets: np.ndarray
    codes: np.ndarray
    distinct: pa.Array


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> Words:
    """Split each text into words; a null text has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    flat = lists.flatten()
    bounds = lists.offsets.to_numpy().astype(np.int64)
    bounds -= bounds[0]
    real = pc.not_equal(flat, "")
    counts = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False), dtype=np.int64)])
    coded = pc.dictionary_encode(flat.filter(real))
    return Words(counts[bounds], coded.indices.to_numpy(), coded.dictionary)


def hash_strings(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    return np.fromiter((xxhash.xxh3_64_intdigest(v) for v in values.to_pylist()), np.uint64, len(values))


def expand(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the value run of each code; returns the values and each code's offset in them."""
    sizes = lengths[codes]
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    index = np.arange(offsets[-1], dtype=np.int64) + np.repeat(starts[codes] - offsets[:-1], sizes)
    return values[index], offsets


def ragged(rows: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and flat int32 values of a list of integer sequences."""
    lengths = np.fromiter(map(len, rows), np.int64, len(rows))
    values = np.fromiter((x for row in rows for x in row), np.int32, int(lengths.sum()))
    return np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64), lengths, values


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words of each text, in order; a shorter text gives one hash of all its words.

    Returns the hashes and the offsets of each text's run. A text without words has none.
    """
    hashes = hash_strings(words.distinct)[words.codes] if len(words.codes) else np.zeros(0, np.uint64)
    lengths = np.diff(words.offsets)
    counts = np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    first = np.arange(offsets[-1], dtype=np.int64) + np.repeat(words.offsets[:-1] - offsets[:-1], counts)
    end = np.repeat(words.offsets[1:], counts)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    out = np.repeat(np.minimum(lengths, size), counts).astype(np.uint64)
    for k in range(size):
        inside = first + k < end
        out = (out ^ np.where(inside, padded[first + k], np.uint64(0))) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out, offsets
