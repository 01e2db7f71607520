"""Chat formatting: one training text for each conversation, assembled column by column.

A turn becomes ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a line feed.
Inside roles and texts a backslash is added in every ``<|``, ``<\\|``, ``<\\\\|`` and so on, so
no text can pass for a control string, and the original comes back by taking one away.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "\n", "<|im_end|>\n"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
#: Bytes copied by one gather, which bounds its index arrays.
GATHER_BYTES = 1 << 20
#: Bytes of roles and texts that are formatted at once, unless one conversation is longer.
PIECE_BYTES = 8 << 20


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def escape_role(roles: pa.Array) -> pa.Array:
    """Roles stand on one line, so their line feeds are written as a backslash and an n."""
    return escape(pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n"))


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def copy_segments(out: np.ndarray, to: np.ndarray, source: np.ndarray, start: np.ndarray, size: np.ndarray) -> None:
    """Copy segments of ``source`` to their places in ``out``, by scatter indices for many short ones at a time."""
    ends = np.cumsum(size, dtype=np.int64)
    k = 0
    while k < len(size):
        done = ends[k] - size[k]
        stop = max(k + 1, int(np.searchsorted(ends, done + GATHER_BYTES, "right")))
        if stop == k + 1:
            out[to[k] : to[k] + size[k]] = source[start[k] : start[k] + size[k]]
        else:
            n = size[k:stop]
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            out[np.repeat(to[k:stop], n) + step] = source[np.repeat(start[k:stop], n) + step]
        k = stop


def bytes_of(values: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The data buffer of a large_string array with each value's start and size."""
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    data = values.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets[:-1], np.diff(offsets)


def format_turns(turns: pa.Table) -> pa.RecordBatch:
    """Format whole conversations; ``turns`` is sorted by conversation and turn."""
    large = pa.large_string()
    column = lambda name: pc.fill_null(turns[name], "").cast(large).combine_chunks()
    ids = turns["conv_id"].combine_chunks()
    roles, texts = escape_role(column("role")), escape(column("text"))
    marks = pa.array([START, MIDDLE, END], large)
    n = len(ids)
    parts = [(marks, 0), (roles, None), (marks, 1), (texts, None), (marks, 2)]

    sizes, sources = np.empty((n, 5), np.int64), []
    for k, (values, row) in enumerate(parts):
        data, start, size = bytes_of(values)
        sizes[:, k] = size if row is None else size[row]
        sources.append((data, start if row is None else np.full(n, start[row])))
    ends = np.cumsum(sizes.ravel()).reshape(n, 5)
    out = np.empty(int(ends[-1, -1]), np.uint8)
    for k, (data, start) in enumerate(sources):
        copy_segments(out, ends[:, k] - sizes[:, k], data, start, sizes[:, k])

    key = pc.fill_null(ids, 0).to_numpy(zero_copy_only=False)
    null = ids.is_null().to_numpy(zero_copy_only=False)
    first = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (null[1:] != null[:-1])]))
    bounds = np.concatenate([[0], ends[first[1:] - 1, -1], [len(out)]]).astype(np.int64)
    formatted = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(bounds), pa.py_buffer(out)).cast(pa.string())

    lengths = np.stack([pc.utf8_length(roles).to_numpy(), pc.utf8_length(texts).to_numpy()], 1).astype(np.int64)
    turn_ends = np.cumsum(lengths.sum(1) + len(START + MIDDLE + END))
    turn_ends -= np.repeat(np.concatenate([[0], turn_ends[first[1:] - 1]]), np.diff([*first, n]))
    learnt = pc.equal(column("role"), "assistant").to_numpy(zero_copy_only=False)
    stops = (turn_ends - len(END))[learnt]
    spans = pa.StructArray.from_arrays(
        [pa.array(stops - lengths[learnt, 1], pa.int64()), pa.array(stops, pa.int64())], names=["start", "end"]
    )
    upto = np.concatenate([[0], np.cumsum(learnt)])[[*first, n]].astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(first)), formatted, pa.ListArray.from_arrays(pa.array(upto), spans)],
        names=["conv_id", "formatted", "loss_spans"],
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation: conv_id, formatted and loss_spans.

    ``turns`` has conv_id, turn, role and text. Turns follow each other by number, and by role and
    text where numbers repeat; a null number comes first. Null roles and texts count as empty, and
    rows with a null conv_id are one conversation. ``loss_spans`` lists the code points (end
    exclusive) that a model learns to write: the texts of the assistant. Other columns are ignored.
    """
    columns = ["conv_id", "turn", "role", "text"]
    ordered = turns.select(*columns).repartition("conv_id").sortWithinPartitions(*columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            size += batch.nbytes
            ids = batch.column("conv_id")
            if size >= PIECE_BYTES and ids[0] != ids[-1]:  # the last conversation may go on
                table = pa.Table.from_batches(held)
                whole = table.num_rows - last_run(ids)
                yield format_turns(table.slice(0, whole))
                held = table.slice(whole).to_batches()
                size = sum(b.nbytes for b in held)
        if held:
            yield format_turns(pa.Table.from_batches(held))

    return ordered.mapInArrow(run, "conv_id long, formatted string, loss_spans array<struct<start:long,end:long>>")


def last_run(ids: pa.Array) -> int:
    """How many values at the end equal the last one."""
    values = ids.to_pylist()
    n = 1
    while n < len(values) and values[-n - 1] == values[-1]:
        n += 1
    return n


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: conv_id, turns (role, text), the texts under the loss spans and the whole length."""
    schema = "conv_id long, turns array<struct<role:string,text:string>>, learnt array<string>, formatted_chars long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, learnt = [], []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist(), strict=True):
                turns.append([{"role": unescape_role(m[1]), "text": unescape(m[2])} for m in TURN.finditer(text)])
                learnt.append([unescape(text[s["start"] : s["end"]]) for s in spans])
            chars = pc.utf8_length(batch.column("formatted")).cast(pa.int64())
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(turns, kind), pa.array(learnt, pa.list_(pa.string())), chars],
                names=["conv_id", "turns", "learnt", "formatted_chars"],
            )

    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(run, schema)


def summarise(formatted: DataFrame) -> DataFrame:
    """Read conversations back and sum up their turns and learnt texts by counts and digests."""
    line = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learnt = F.array_join("learnt", "")
    return read_conversations(formatted).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(line, ""), 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt, 256).alias("loss_sha256"),
        "formatted_chars",
    )
