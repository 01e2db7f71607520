"""Token-id files: seekable zstandard with one independent frame for each document.

A file is a run of zstandard frames, each holding a document's ids as little-endian
unsigned 32-bit integers (a document of more than FRAME_IDS ids takes several frames), then
two skippable frames: an Arrow table of the documents (doc_id, first_frame, n_tokens) and
the seek table of the public seekable format, with the compressed size, the size and the
checksum (low 32 bits of XXH64) of every frame. Any zstandard reader can unpack the ids as
one stream, and a reader that wants some documents fetches and unpacks their frames only.

The files of a folder follow each other in ascending doc_id order. A manifest table lists
those that finished tasks wrote, so files left by lost or repeated tasks are never read.
"""

from __future__ import annotations

import io
import os
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txnguard.llm import words
from txnguard.llm.bpe import encode_words

FRAME_IDS = 1 << 20
BLOCK_WORDS = 20_000
#: Distinct words whose ids a Python worker remembers.
REMEMBERED_WORDS = 300_000
#: Bytes of text encoded, or of ids read, at once, unless one document has more.
SLICE_BYTES = 8 << 20
SKIPPABLE = 0x184D2A50
SEEK_TABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
MANIFEST_SCHEMA = "file string, part int, n_docs long, n_tokens long"


class LibraryEncoder:
    """The tokenizers library, called with a block of words at a time, as its results are many times their size.

    Words that earlier calls encoded are remembered. The library's own threads are off unless
    TOKENIZERS_PARALLELISM is set: a task has one core, and handing out words costs more than it gains.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.remembered: dict[str, tuple[int, ...]] = {}
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    @classmethod
    @lru_cache(1)
    def from_json(cls, tokenizer_json: str) -> LibraryEncoder:
        """A Python worker keeps the encoder for its next task."""
        return cls(tokenizer_json)

    def encode(self, distinct: list[str]) -> list[tuple[int, ...]]:
        found = [self.remembered.get(word) for word in distinct]
        new = [i for i, ids in enumerate(found) if ids is None]
        for start in range(0, len(new), BLOCK_WORDS):
            block = new[start : start + BLOCK_WORDS]
            coded = self.tokenizer.encode_batch_fast([distinct[i] for i in block], add_special_tokens=False)
            for i, e in zip(block, coded, strict=True):
                found[i] = tuple(e.ids)
        room = max(REMEMBERED_WORDS - len(self.remembered), 0)  # usual words come early, so the first ones stay
        self.remembered.update((distinct[i], found[i]) for i in new[:room])
        return found


class TokenFileWriter:
    """Writes one token file to a binary stream."""

    def __init__(self, stream):
        self.stream = stream
        self.packer = zstandard.ZstdCompressor(level=3, write_content_size=True)
        self.frames: list[tuple[int, int, int]] = []
        self.docs: list[tuple[int | None, int, int]] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append((doc_id, len(self.frames), len(ids)))
        for start in range(0, max(len(ids), 1), FRAME_IDS):
            raw = ids[start : start + FRAME_IDS].astype("<u4").tobytes()
            packed = self.packer.compress(raw)
            self.stream.write(packed)
            self.frames.append((len(packed), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))

    def close(self) -> None:
        columns = list(zip(*self.docs, strict=True)) or [(), (), ()]
        table = pa.table([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "first_frame", "n_tokens"])
        packed = io.BytesIO()
        with pa.ipc.new_stream(packed, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(table)
        index = packed.getvalue()
        self.stream.write(struct.pack("<II", SKIPPABLE, len(index)) + index)
        seek = b"".join(struct.pack("<III", *frame) for frame in self.frames)
        seek += struct.pack("<IBI", len(self.frames), HAS_CHECKSUMS, SEEKABLE)
        self.stream.write(struct.pack("<II", SEEK_TABLE, len(seek)) + seek)
        self.stream.close()


class TokenFileReader:
    """Reads documents from one token file; only the frames of the documents asked for are fetched."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        source.seek(size - 9)
        count, flags, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE or flags != HAS_CHECKSUMS:
            raise ValueError("not a token file: its seek table is missing")
        source.seek(size - 9 - 12 * count)
        self.frames = np.frombuffer(source.read(12 * count), "<u4").reshape(-1, 3)
        self.offsets = np.concatenate([[0], np.cumsum(self.frames[:, 0], dtype=np.int64)])
        source.seek(int(self.offsets[-1]) + 4)
        (index_size,) = struct.unpack("<I", source.read(4))
        self.docs = pa.ipc.open_stream(source.read(index_size)).read_all()
        self.unpacker = zstandard.ZstdDecompressor()

    def ids(self, first_frame: int, n_tokens: int) -> bytes:
        """A document's ids as little-endian unsigned 32-bit integers, checked against their checksums."""
        out = []
        for k in range(first_frame, first_frame + max(1, -(-n_tokens // FRAME_IDS))):
            self.source.seek(int(self.offsets[k]))
            raw = self.unpacker.decompress(self.source.read(int(self.frames[k, 0])))
            if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != self.frames[k, 2]:
                raise ValueError(f"frame {k} is damaged: its checksum differs")
            out.append(raw)
        return out[0] if len(out) == 1 else b"".join(out)


def write_token_files(docs: DataFrame, tokenizer_json: str, folder: str, end_id: int) -> DataFrame:
    """Encode whole texts with the tokenizer and write them to token files in ``folder``; returns the manifest.

    ``docs`` needs ``doc_id`` and ``text``. Every document ends with ``end_id``; a null or empty
    text is the end id alone. Rows with a null doc_id come first; rows that share a doc_id are all
    kept, in the order of their texts. An empty table writes an empty manifest. ``folder`` is a
    URI that all executors can write, as Arrow's file systems understand it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = LibraryEncoder.from_json(shared.value)
        writer, n_tokens = None, 0
        for batch in words.slices(batches, size=SLICE_BYTES):
            if writer is None:
                store, path = fs.FileSystem.from_uri(folder)
                part = TaskContext.get().partitionId()
                name = f"part-{part:06d}-{uuid.uuid4().hex}.zst"
                store.create_dir(path, recursive=True)
                writer = TokenFileWriter(store.open_output_stream(f"{path}/{name}", compression=None))
            ids, offsets = encode_words(batch.column("text"), encoder.encode)
            for doc_id, start, end in zip(batch.column("doc_id").to_pylist(), offsets[:-1], offsets[1:], strict=True):
                writer.add(doc_id, np.append(ids[start:end], end_id))
            n_tokens += len(ids) + batch.num_rows
        if writer is not None:
            n_docs = len(writer.docs)
            writer.close()
            yield pa.RecordBatch.from_pydict(
                {"file": [name], "part": pa.array([part], pa.int32()), "n_docs": [n_docs], "n_tokens": [n_tokens]}
            )

    manifest = f"{folder}/manifest"
    ordered.mapInArrow(run, MANIFEST_SCHEMA).write.parquet(manifest)
    return docs.sparkSession.read.schema(MANIFEST_SCHEMA).parquet(manifest)


def read_token_files(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a folder of token files: doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before this one in the folder; ``ids`` holds
    little-endian unsigned 32-bit integers. With ``doc_ids``, only those documents are unpacked.
    """
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    files = manifest.withColumn("before", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    wanted = None if doc_ids is None else pa.array(doc_ids, pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{path}/{row['file']}") as source:
                    reader = TokenFileReader(source)
                    sizes = reader.docs["n_tokens"].to_numpy()
                    starts = row["before"] + np.concatenate([[0], np.cumsum(sizes)[:-1]])
                    found = reader.docs.append_column("start", pa.array(starts.astype(np.int64)))
                    if wanted is not None:
                        found = found.filter(pc.is_in(found["doc_id"], wanted))
                    part = np.cumsum(found["n_tokens"].to_numpy()) * 4 // SLICE_BYTES
                    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(found)]
                    for first, last in zip(cuts[:-1], cuts[1:], strict=True):
                        piece = found.slice(first, last - first).combine_chunks()
                        ids = list(map(reader.ids, piece["first_frame"].to_pylist(), piece["n_tokens"].to_pylist()))
                        piece = piece.select(["doc_id", "start", "n_tokens"]).append_column("ids", pa.array(ids, pa.binary()))
                        yield from piece.to_batches()

    spread = files.select("file", "before").repartition(spark.sparkContext.defaultParallelism * 4, "file")
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
