"""Byte-level BPE in matrices: many pieces of text are merged at the same time.

Pieces of similar length are the rows of one padded matrix of token ids. Each round, every row
merges its leftmost pair of least rank; the row closes up, two new pairs are looked up in a hash
table, and rows without a pair left leave the matrix. Equal pieces are encoded once.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from txnguard.llm import words
from txnguard.llm.chunks import byte_offsets, joined, space_chunks

#: Contractions, then letters, digits or other signs with the space before them, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.iinfo(np.int32).max
#: Longer pieces are merged alone, all places of a pair in one round.
LONGEST_ROW = 512


class PairTable:
    """Hash table with open addressing from pairs of ids to ranks; looks up whole arrays."""

    def __init__(self, keys: np.ndarray, ranks: np.ndarray):
        self.mask = (1 << int(4 * len(keys) + 1).bit_length()) - 1
        self.keys = np.full(self.mask + 1, -1, np.int64)
        self.ranks = np.full(self.mask + 1, NONE, np.int32)
        slots = self.slots(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[slots] < 0)
            _, first = np.unique(slots[free], return_index=True)
            placed = free[first]
            self.keys[slots[placed]], self.ranks[slots[placed]] = keys[placed], ranks[placed]
            left = np.ones(len(keys), bool)
            left[placed] = False
            keys, ranks, slots = keys[left], ranks[left], (slots[left] + 1) & self.mask

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(24)).view(np.int64) & self.mask

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, NONE for those that never merge and for padding (-1)."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self.slots(keys)
        found = self.keys[slots]
        out = np.where(found == keys, self.ranks[slots], NONE)
        open_ = np.flatnonzero((found != keys) & (found >= 0) & (keys >= 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & self.mask
            found = self.keys[slots[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.ranks[slots[open_[hit]]]
            open_ = open_[~hit & (found >= 0)]
        return out.reshape(left.shape)


class MatrixEncoder:
    """Encodes texts with the ranks of a tiktoken file, in which a token's id is its rank."""

    def __init__(self, rank_file: str, pattern: str = PATTERN):
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = np.full(max(self.ranks.values()) + 1, b"", object)
        merges = []
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
            for k in range(1, len(token)):
                left, right = self.ranks.get(token[:k]), self.ranks.get(token[k:])
                if left is not None and right is not None:
                    merges.append((left << 32 | right, rank))
        keys, ranks = np.array(merges, np.int64).reshape(-1, 2).T
        self.pairs = PairTable(np.ascontiguousarray(keys), ranks.astype(np.int32))
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.pieces = regex.compile(pattern)
        self.newer = newer_characters()

    @classmethod
    @lru_cache(1)
    def from_file(cls, rank_file: str) -> MatrixEncoder:
        """A Python worker keeps the encoder for its next task."""
        return cls(rank_file)

    def split(self, text: str) -> list[str]:
        """Pieces of a text; characters newer than the library's tables are neither letters nor digits."""
        if text.isascii() or not self.newer[np.frombuffer(text.encode("utf-32-le"), np.uint32)].any():
            return self.pieces.findall(text)
        known = "".join(["\uffff" if self.newer[ord(c)] else c for c in text])
        return [text[m.start() : m.end()] for m in self.pieces.finditer(known)]

    def merge_rows(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces of similar length, as a padded matrix, and how many each row has."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        columns = np.arange(sizes.max() + 1)  # one more: the last column is always padding
        ids = np.full((len(pieces), len(columns)), -1, np.int32)
        ids[columns < sizes[:, None]] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        done, rows = ids.copy(), np.arange(len(pieces))
        ranks = np.full_like(ids, NONE)
        ranks[:, :-1] = self.pairs(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1)
            least = ranks[np.arange(len(rows)), at]
            open_ = least < NONE
            if not open_.all():
                done[rows[~open_], : ids.shape[1]] = ids[~open_]
                done[rows[~open_], ids.shape[1] :] = -1
                rows, ids, ranks, at, least = rows[open_], ids[open_], ranks[open_], at[open_], least[open_]
                if not len(rows):
                    break
            own = np.arange(len(rows))
            ids[own, at] = least
            after = columns[: ids.shape[1] - 1]
            behind = after + (after > at[:, None])  # the row without the merged pair's second half
            ids = np.take_along_axis(ids, behind, axis=1)
            ranks = np.take_along_axis(ranks, behind, axis=1)
            ids[:, -1], ranks[:, -1] = -1, NONE
            ranks[own, at] = self.pairs(ids[own, at], ids[own, np.minimum(at + 1, ids.shape[1] - 1)])
            inner = at > 0
            ranks[own[inner], at[inner] - 1] = self.pairs(ids[own[inner], at[inner] - 1], ids[own[inner], at[inner]])
        return done, (done >= 0).sum(axis=1)

    def merge_long(self, piece: bytes) -> np.ndarray:
        """Ids of one long piece: each round merges every place of the least pair, from the left.

        If a merge on the way makes a pair of lower rank, that pair comes first, so only the leftmost place merges.
        """
        ids = self.bytes[np.frombuffer(piece, np.uint8)]
        while len(ids) > 1:
            ranks = self.pairs(ids[:-1], ids[1:])
            least = ranks.min()
            if least == NONE:
                break
            at = np.flatnonzero(ranks == least)
            run = np.cumsum(np.diff(at, prepend=-2) > 1)
            at = at[(np.arange(len(at)) - np.searchsorted(run, run)) % 2 == 0]  # overlapping places take turns
            padded = np.concatenate([ids, [-1, -1]])
            before = np.where(np.diff(at, prepend=-2) == 2, least, np.where(at > 0, ids[at - 1], -1))
            new = np.full(len(at), least)
            if min(self.pairs(before, new).min(), self.pairs(new, padded[at + 2]).min()) < least:
                at = at[:1]
            ids = ids.copy()
            ids[at] = least
            ids = np.delete(ids, at + 1)
        return ids

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, lengths and flat ids of distinct pieces."""
        raw = [piece.encode() for piece in pieces]
        whole = np.fromiter((self.ranks.get(r, -1) for r in raw), np.int32, len(raw))
        lengths = np.ones(len(raw), np.int64)
        left = np.flatnonzero(whole < 0)
        sizes = np.fromiter((len(raw[k]) for k in left), np.int64, len(left))
        merged = []
        bucket = np.ceil(np.log2(np.maximum(sizes, 2))).astype(int)
        for b in np.unique(bucket[sizes <= LONGEST_ROW]):
            places = left[(bucket == b) & (sizes <= LONGEST_ROW)]
            for part in np.array_split(places, -(-len(places) * (1 << int(b)) // (1 << 20))):
                ids, counts = self.merge_rows([raw[k] for k in part])
                lengths[part] = counts
                merged.append((part, ids[ids >= 0]))
        for k in left[sizes > LONGEST_ROW]:
            ids = self.merge_long(raw[k])
            lengths[k] = len(ids)
            merged.append((np.array([k]), ids))
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
        flat = np.empty(int(lengths.sum()), np.int32)
        single = whole >= 0
        flat[starts[single]] = whole[single]
        for places, ids in merged:
            counts = lengths[places]
            first = np.concatenate([[0], np.cumsum(counts)[:-1]])
            flat[np.arange(len(ids)) + np.repeat(starts[places] - first, counts)] = ids
        return starts, lengths, flat

    def split_all(self, chunks: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Pieces of distinct chunks, the offsets of the chunks in them, and which chunk each offset belongs to.

        Most chunks begin with a space and end with none, so their pieces stay the same in one long text.
        """
        plain = np.fromiter((c[0] == " " and not c[-1].isspace() for c in chunks), bool, len(chunks))
        places = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        pieces = self.split("".join([chunks[k] for k in places[: plain.sum()]]))
        for k in places[plain.sum() :]:
            pieces += self.split(chunks[k])
        pieces = pa.array(pieces, pa.large_string())
        sizes = np.fromiter((len(c) if c.isascii() else len(c.encode()) for c in chunks), np.int64, len(chunks))
        ends = np.cumsum(sizes[places])
        return pieces, np.concatenate([[0], np.searchsorted(byte_offsets(pieces), ends)]), places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all texts and each text's offset in them."""
        chunks = space_chunks(texts)
        if not len(chunks.codes):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        pieces, ends, places = self.split_all(chunks.distinct.to_pylist())
        pieces = pieces.dictionary_encode()
        ids, bounds = words.expand(pieces.indices.to_numpy(), *self.encode_pieces(pieces.dictionary.to_pylist()))
        starts, lengths = np.empty((2, len(places)), np.int64)
        starts[places], lengths[places] = bounds[ends[:-1]], np.diff(bounds[ends])
        ids, bounds = words.expand(chunks.codes, starts, lengths, ids)
        return ids, bounds[chunks.offsets]


@lru_cache(1)
def newer_characters() -> np.ndarray:
    """For each code point, whether only the regex module, and not tiktoken's older tables, has it as a letter or digit."""
    every = "".join(chr(c) for c in range(0x80, 0x110000) if not 0xD800 <= c < 0xE000)
    raw = {bytes([b]): b for b in range(256)}
    newer = np.zeros(0x110000, bool)
    for kind in (r"\p{L}+", r"\p{N}+"):
        library = tiktoken.Encoding("class", pat_str=kind, mergeable_ranks=raw, special_tokens={})
        known = set(library.decode(library.encode_ordinary(every)))
        newer[[ord(c) for run in regex.findall(kind, every) for c in run if c not in known]] = True
    return newer


def encode_and_decode(docs: DataFrame, rank_file: str) -> DataFrame:
    """Add ``ids`` (array of int) and ``decoded`` (binary) to documents with a ``text`` column.

    ``rank_file`` is the content of a tiktoken file. Whole texts are encoded without special tokens, whose
    strings are ordinary text. A null or empty text gives no ids and empty bytes; other columns pass through,
    but columns named ``ids`` or ``decoded`` are replaced. Rows stay where they are: no shuffle.
    """
    kept = [c for c in docs.columns if c not in ("ids", "decoded")]
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = MatrixEncoder.from_file(shared.value)
        tokens = pa.array(encoder.tokens, pa.large_binary())
        for batch in words.slices(batches):
            ids, offsets = encoder.encode(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
            columns = [batch.column(c) for c in kept] + [lists, joined(tokens, ids, offsets).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "ids", "decoded"])

    schema = docs.select(*kept).schema.add("ids", ArrayType(IntegerType())).add("decoded", BinaryType())
    return docs.select(*kept).mapInArrow(run, schema)
