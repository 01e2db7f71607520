"""Byte-pair encoding and decoding with a tokenizer file in the public ``tokenizers`` JSON format.

Encoding merges the symbols of a piece by a priority queue of merge ranks over a doubly
linked symbol list; entries whose symbols have changed meanwhile are skipped. Decoding
concatenates vocabulary strings. It covers tokenizer files that normalise by NFC and lower
case, split by a pattern, map bytes to characters and mark word ends.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from txnguard.llm import words

#: Distinct pieces whose ids a Python worker remembers.
REMEMBERED_PIECES = 500_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else the next from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


class BytePairEncoder:
    """Encodes texts to ids and back with the vocabulary and merges of one tokenizer file."""

    def __init__(self, definition: dict):
        model = definition["model"]
        vocab = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.strings = {i: s for s, i in vocab.items()} | {i: s for s, i in self.special.items()}
        self.inner = [vocab.get(c, -1) for c in byte_characters()]
        self.last = [vocab.get(c + self.suffix, -1) for c in byte_characters()]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.ranks = {vocab[left] << 32 | vocab[right]: rank for rank, (left, right) in enumerate(pairs)}
        self.merged = [vocab[left + right] for left, right in pairs]
        split = next(p for p in definition["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        rules = definition | {"model": {"type": "BPE", "vocab": {}, "merges": []}, "added_tokens": [], "post_processor": None}
        self.normalizer = Tokenizer.from_str(json.dumps(rules)).normalizer
        self.splitter = Split(Regex(split["pattern"]["Regex"]), split["behavior"].lower(), split["invert"])
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.remembered: dict[str, tuple[int, ...]] = {}

    @classmethod
    @lru_cache(1)
    def from_json(cls, text: str) -> BytePairEncoder:
        """The encoder of a tokenizer file's content; a Python worker keeps it for its next task."""
        return cls(json.loads(text))

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the merges to a list of symbols, the lowest rank first and the leftmost among equals."""
        n, ranks, merged = len(symbols), self.ranks, self.merged
        queue = []
        for i in range(n - 1):
            rank = ranks.get(symbols[i] << 32 | symbols[i + 1])
            if rank is not None:
                queue.append(rank << 32 | i)
        if not queue:
            return symbols
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            rank, i = entry >> 32, entry & 0xFFFFFFFF
            j = after[i]
            if j < 0 or symbols[i] < 0 or ranks.get(symbols[i] << 32 | symbols[j]) != rank:
                continue
            symbols[i] = new = merged[rank]
            symbols[j] = -1
            after[i] = k = after[j]
            if k >= 0:
                before[k] = i
                rank = ranks.get(new << 32 | symbols[k])
                if rank is not None:
                    heapq.heappush(queue, rank << 32 | i)
            h = before[i]
            if h >= 0:
                rank = ranks.get(symbols[h] << 32 | new)
                if rank is not None:
                    heapq.heappush(queue, rank << 32 | h)
        return [s for s in symbols if s >= 0]

    def piece_ids(self, piece: str) -> tuple[int, ...]:
        """Ids of one piece of the split pattern, remembered for its next occurrence."""
        ids = self.remembered.get(piece)
        if ids is None:
            raw = piece.encode()
            symbols = [self.inner[b] for b in raw]
            symbols[-1] = self.last[raw[-1]]
            ids = tuple(self.merge(symbols if min(symbols) >= 0 else [s for s in symbols if s >= 0]))
            if len(self.remembered) >= REMEMBERED_PIECES:
                self.remembered.clear()
            self.remembered[piece] = ids
        return ids

    def split(self, text: str) -> list[str]:
        """Normalise a text without special tokens and cut it into pieces.

        Which characters are letters, and their lower case, differs between versions of Unicode, so
        texts beyond ASCII go through the tokenizers library's own normaliser and splitter.
        """
        if text.isascii():
            return self.pieces.findall(text.lower())
        return [piece for piece, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text))]

    def encode(self, text: str) -> list[int] | tuple[int, ...]:
        """Ids of a text; strings of special tokens become their ids."""
        if not self.marks or not self.marks.search(text):
            found = [self.piece_ids(piece) for piece in self.split(text)]
            return found[0] if len(found) == 1 else list(chain.from_iterable(found))
        out: list[int] = []
        for part in self.marks.split(text):
            if part in self.special:
                out.append(self.special[part])
            else:
                out.extend(chain.from_iterable(map(self.piece_ids, self.split(part))))
        return out

    def decode(self, ids: list[int]) -> str:
        """Vocabulary strings of the ids, joined by single spaces, word-end marks and special tokens included."""
        return " ".join([self.strings[i] for i in ids])


def encode_words(texts: pa.Array, encode_distinct) -> tuple[np.ndarray, np.ndarray]:
    """Flat ids of all texts and each text's offset in them; each distinct word is encoded once."""
    split = words.split_words(texts)
    starts, lengths, values = words.ragged(encode_distinct(split.distinct.to_pylist()))
    ids, offsets = words.expand(split.codes, starts, lengths, values)
    return ids, offsets[split.offsets]


def encode_and_decode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add ``ids`` (array of int) and ``decoded`` (string) to documents with a ``text`` column.

    ``tokenizer_json`` is the content of a tokenizer file. Whole texts are encoded; white space
    separates pieces under every such tokenizer, so words are encoded apart. A null or empty text
    gives no ids and an empty string; other columns pass through, but columns named ``ids`` or
    ``decoded`` are replaced. Rows stay where they are: no shuffle.
    """
    kept = [c for c in docs.columns if c not in ("ids", "decoded")]
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = BytePairEncoder.from_json(shared.value)
        strings = np.empty(max(bpe.strings) + 1, object)
        for i, s in bpe.strings.items():
            strings[i] = s
        strings = pa.array(strings, pa.large_string())
        for batch in words.slices(batches):
            ids, offsets = encode_words(batch.column("text"), lambda distinct: map_encode(bpe, distinct))
            lists = pa.LargeListArray.from_arrays(pa.array(offsets), strings.take(pa.array(ids)))
            decoded = pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())
            id_lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
            columns = [batch.column(c) for c in kept] + [id_lists, decoded]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "ids", "decoded"])

    schema = docs.select(*kept).schema.add("ids", ArrayType(IntegerType())).add("decoded", StringType())
    return docs.select(*kept).mapInArrow(run, schema)


def map_encode(bpe: BytePairEncoder, distinct: list[str]) -> list[list[int]]:
    return [bpe.encode(word) for word in distinct]
