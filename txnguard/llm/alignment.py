"""Alignment of two tokenizers: which tokens of one stand for which tokens of the other.

Both tokenizers cut the same bytes. Where tokens of both end, the text falls into groups, and all
tokens of a group are linked with each other. The ends are found by merging the two token lists
of every document of a batch in lockstep: one numpy state vector holds each document's place in both.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from txnguard.llm import words
from txnguard.llm.bpe import byte_characters
from txnguard.llm.chunks import joined, space_chunks
from txnguard.llm.stored import stored

#: Chunks encoded in one call of a library, which bounds the objects it makes.
CALL = 20_000
#: Chunks of a document that one place of the state vector covers; a longer document takes several places.
LANE = 1024
#: Bytes of text whose documents form a block; the counts that its documents need are fetched once.
BLOCK_BYTES = 4 << 20
#: Bytes of text whose links are listed at once: they take far more memory than the tokens.
LINK_BYTES = 1 << 19
#: Bits of an id in a pair of ids.
ID_BITS = 20


@dataclass
class Groups:
    """Groups of tokens of n documents: document i owns groups ``offsets[i]`` to ``offsets[i + 1]``.

    Group g links the tokens ``a[a_ends[g]:a_ends[g + 1]]`` with ``b[b_ends[g]:b_ends[g + 1]]``.
    """

    offsets: np.ndarray
    a: np.ndarray
    b: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray

    def part(self, start: int, end: int) -> Groups:
        """Groups of the documents from ``start`` up to ``end``."""
        groups = self.offsets[start : end + 1]
        a_ends, b_ends = (ends[groups[0] : groups[-1] + 1] for ends in (self.a_ends, self.b_ends))
        a, b = self.a[a_ends[0] : a_ends[-1]], self.b[b_ends[0] : b_ends[-1]]
        return Groups(groups - groups[0], a, b, a_ends - a_ends[0], b_ends - b_ends[0])

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Both ids of every link, and each document's offset in them."""
        a_sizes, b_sizes = np.diff(self.a_ends), np.diff(self.b_ends)
        ends = np.concatenate([[0], np.cumsum(a_sizes * b_sizes)])
        group = np.repeat(np.arange(len(a_sizes)), a_sizes * b_sizes)
        place = np.arange(ends[-1]) - ends[group]
        left, right = np.divmod(place, b_sizes[group])
        return self.a[self.a_ends[group] + left], self.b[self.b_ends[group] + right], ends[self.offsets]

    def digests(self, a_ids: int) -> list[str]:
        """SHA-256 of each document's groups as ``a1,a2|b1;a3|b2,b3`` in decimal ids; '' without tokens.

        ``a_ids`` is the size of the first vocabulary.
        """
        a, b = self.a.astype(np.int64) * 2, (self.b + a_ids).astype(np.int64) * 2
        a[self.a_ends[1:] - 1] += 1
        b[self.b_ends[1:] - 1] += 1
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(self.b_ends[:-1], np.diff(self.a_ends))] = a
        order[np.arange(len(b)) + np.repeat(self.a_ends[1:], np.diff(self.b_ends))] = b
        used, codes = np.unique(order, return_inverse=True)
        ids = (used // 2).tolist()
        ends = [(b",", b"|")[last] if i < a_ids else (b",", b";")[last] for i, last in zip(ids, (used % 2).tolist(), strict=True)]
        strings = [b"%d%s" % (i if i < a_ids else i - a_ids, end) for i, end in zip(ids, ends, strict=True)]
        texts = joined(pa.array(strings, pa.large_binary()), codes, (self.a_ends + self.b_ends)[self.offsets])
        return [hashlib.sha256(text[:-1]).hexdigest() if text else "" for text in texts.to_pylist()]


def shared_ends(a_ends: np.ndarray, b_ends: np.ndarray, a: np.ndarray, b: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Walk two lists of byte offsets in lockstep from the places a and b, until a reaches ``stop``.

    Each step advances the list whose token ends first, or both. Where both end, it emits the group of
    linked tokens that this closes, as the place after it in either list. Finished places leave the state.
    """
    state, found = np.array([a, b, stop]), []
    while state.shape[1]:
        x, y = a_ends[state[0]], b_ends[state[1]]
        state[0] += x <= y
        state[1] += y <= x
        found.append(state[:2, x == y])
        going = state[0] < state[2]
        if not going.all():
            state = state[:, going]
    return np.sort(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.int64)


class TokenizerPair:
    """Tokenizer A in the ``tokenizers`` format (byte-level) and B in that of ``sentencepiece`` (with byte fallback)."""

    def __init__(self, a_json: str, b_model: bytes):
        self.a = Tokenizer.from_str(a_json)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=b_model)
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        size = self.a.get_vocab_size()
        strings = [self.a.id_to_token(i) or "" for i in range(size)]
        self.a_bytes = pa.array([bytes(byte_of.get(c, 0) for c in s) for s in strings], pa.large_binary())
        pieces = [self.b.id_to_piece(i) for i in range(len(self.b))]
        plain = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.b_bytes = pa.array(plain, pa.large_binary())
        self.b_space = self.b.piece_to_id("▁")

    @classmethod
    @lru_cache(1)
    def load(cls, a_json: str, b_model: bytes) -> TokenizerPair:
        """A Python worker keeps the tokenizers for its next task."""
        return cls(a_json, b_model)

    def encode_a(self, chunks: list[str]) -> list[list[int]]:
        return [e.ids for e in self.a.encode_batch_fast(chunks, add_special_tokens=False)]

    def encode_b(self, chunks: list[str]) -> list[list[int]]:
        """B puts a space before what it gets, so the chunks' own first space is left out."""
        return [ids or [self.b_space] for ids in self.b.encode([c[1:] for c in chunks], num_threads=1)]

    def align(self, texts: pa.Array) -> Groups:
        """Groups of each text with a space before it.

        A null or empty text, and one that either tokenizer does not give back byte for byte, has none.
        """
        texts = pc.replace_with_mask(texts, pc.equal(texts, ""), pa.scalar(None, texts.type))
        chunks = space_chunks(pc.binary_join_element_wise(" ", texts, ""))
        distinct = chunks.distinct.to_pylist()
        sides, same = [], np.ones(len(distinct), bool)
        for encode, tokens in ((self.encode_a, self.a_bytes), (self.encode_b, self.b_bytes)):
            parts = [words.ragged(encode(distinct[k : k + CALL])) for k in range(0, len(distinct), CALL)]
            lengths = np.concatenate([np.zeros(0, np.int64), *(p[1] for p in parts)])
            ids = np.concatenate([np.zeros(0, np.int32), *(p[2] for p in parts)])
            offsets = np.concatenate([[0], np.cumsum(lengths)])
            same &= pc.equal(joined(tokens, ids, offsets), chunks.distinct.cast(pa.large_binary())).to_numpy(zero_copy_only=False)
            sizes = pc.binary_length(tokens).to_numpy()
            sides.append((offsets[:-1], lengths, ids, sizes))

        whole = np.ones(len(texts), bool)
        owner = np.repeat(np.arange(len(texts)), np.diff(chunks.offsets))
        whole[owner[~same[chunks.codes]]] = False
        codes = chunks.codes[whole[owner]]
        offsets = np.concatenate([[0], np.cumsum(np.diff(chunks.offsets) * whole)])
        a, a_chunks = words.expand(codes, *sides[0][:3])
        b, b_chunks = words.expand(codes, *sides[1][:3])
        place = np.arange(len(codes)) - np.repeat(offsets[:-1], np.diff(offsets))
        lanes = np.flatnonzero(place % LANE == 0)
        stop = a_chunks[np.append(lanes[1:], len(codes))] if len(lanes) else lanes
        ends = shared_ends(np.cumsum(sides[0][3][a]), np.cumsum(sides[1][3][b]), a_chunks[lanes], b_chunks[lanes], stop)
        a_ends, b_ends = np.concatenate([[[0], [0]], ends], axis=1)
        return Groups(np.searchsorted(a_ends, a_chunks[offsets]), a, b, a_ends, b_ends)


def link_tokens(docs: DataFrame, a_json: str, b_model: bytes) -> DataFrame:
    """Align both tokenizers on every whole text with a space before it.

    ``a_json`` and ``b_model`` are the contents of the tokenizer files. In place of ``text`` come n_a, n_b (tokens),
    n_groups, n_links, groups_sha256 (see ``Groups.digests``), ``pairs``, the linked pairs of ids (a << 20 | b),
    ``times``, how often each is linked, and ``block``, which documents encoded together share. Texts that are null,
    empty or not given back byte for byte by a tokenizer have no tokens. Other columns pass through; those named like
    an added one are replaced.
    """
    counts = ("n_a", "n_b", "n_groups", "n_links")
    added = [*counts, "groups_sha256", "pairs", "times", "block"]
    kept = [c for c in docs.columns if c not in (*added, "text")]
    shared = docs.sparkSession.sparkContext.broadcast((a_json, b_model))

    def linked(batch: pa.RecordBatch, groups: Groups, a_ids: int, block: int) -> pa.RecordBatch:
        n = batch.num_rows
        left, right, offsets = groups.links()
        owner = np.repeat(np.arange(n), np.diff(offsets))
        pairs, times = np.unique(owner << 2 * ID_BITS | left.astype(np.int64) << ID_BITS | right, return_counts=True)
        ends = pa.array(np.searchsorted(pairs, np.arange(n + 1) << 2 * ID_BITS).astype(np.int32))
        sizes = [groups.a_ends[groups.offsets], groups.b_ends[groups.offsets], groups.offsets, offsets]
        columns = [batch.column(c) for c in kept] + [pa.array(np.diff(s)) for s in sizes]
        columns += [pa.array(groups.digests(a_ids), pa.string())]
        columns += [pa.ListArray.from_arrays(ends, pa.array(pairs & (1 << 2 * ID_BITS) - 1))]
        columns += [pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32))), pa.array(np.full(n, block))]
        return pa.RecordBatch.from_arrays(columns, names=[*kept, *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = TokenizerPair.load(*shared.value)
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(words.slices(batches, size=BLOCK_BYTES)):
            groups, start = tokenizers.align(batch.column("text")), 0
            for part in words.slices(iter([batch]), size=LINK_BYTES):
                end = start + part.num_rows
                yield linked(part, groups.part(start, end), len(tokenizers.a_bytes), first + number)
                start = end

    schema = docs.select(*kept).schema
    for name in counts:
        schema = schema.add(name, T.LongType())
    schema = schema.add("groups_sha256", T.StringType()).add("pairs", T.ArrayType(T.LongType()))
    schema = schema.add("times", T.ArrayType(T.IntegerType())).add("block", T.LongType())
    return docs.select(*kept, "text").mapInArrow(run, schema)


def count_links(linked: DataFrame) -> DataFrame:
    """Hold each document's links against the whole corpus: adds n_best and count_sum to a stored result of ``link_tokens``.

    A pair of ids counts the documents that link it. ``n_best`` is the number of links whose count is the highest of
    their id of the first tokenizer, ties included; ``count_sum`` adds up the counts of all links. A block fetches the
    count of each of its pairs once, so what moves are the documents' pairs and one row for each block and pair.
    """
    held = stored(linked.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").count(), "block-pairs")
    counts = held.groupBy("pair").agg(F.sum("count").alias("docs"))
    most = counts.groupBy(F.shiftright("pair", ID_BITS).alias("a")).agg(F.max("docs").alias("most"))
    counts = counts.join(most, F.shiftright("pair", ID_BITS) == F.col("a"))
    known = held.select("block", "pair").join(counts.select("pair", "docs", (F.col("docs") == F.col("most")).alias("best")), "pair")
    kept = [c for c in linked.columns if c not in ("pairs", "times", "block", "n_best", "count_sum")]

    def run(docs: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("pair")
        lists = docs["pairs"].combine_chunks()
        pairs, ends = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
        times = docs["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
        place = np.searchsorted(known["pair"].to_numpy(), pairs)
        best = times * known["best"].to_numpy()[place]
        total = times * known["docs"].to_numpy()[place]
        sums = [np.diff(np.concatenate([[0], np.cumsum(x)])[ends]) for x in (best, total)]
        return pa.table([*(docs[c] for c in kept), *map(pa.array, sums)], names=[*kept, "n_best", "count_sum"])

    schema = linked.select(*kept).schema.add("n_best", T.LongType()).add("count_sum", T.LongType())
    blocks = linked.select(*kept, "pairs", "times", "block").groupBy("block")
    return blocks.cogroup(known.groupBy("block")).applyInArrow(run, schema)
