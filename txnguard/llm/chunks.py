"""Texts cut before spaces, as numpy arrays over Arrow buffers, so that equal chunks are tokenized once.

A chunk ends where a space follows a character that is no white space. Tokenizers that let a token
begin with spaces, but not go on after them, never join characters across such a cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txnguard.llm.words import Words

PRINTED = np.zeros(256, bool)
PRINTED[0x21:0x7F] = True
#: First bytes of two-byte characters, but for those of U+0080 to U+00BF, among which are spaces.
LEADS = np.zeros(256, bool)
LEADS[0xC3:0xE0] = True


def byte_offsets(strings: pa.Array) -> np.ndarray:
    """Where each string of a large string or binary array starts in its data, and the last one ends."""
    return np.frombuffer(strings.buffers()[1], np.int64)[strings.offset : strings.offset + len(strings) + 1]


def space_chunks(texts: pa.Array) -> Words:
    """Chunks of each text, which join to the whole text; a null or empty text has none.

    A space after a character of three or more UTF-8 bytes stays inside its chunk, as some of these are spaces.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = byte_offsets(texts)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    closed = PRINTED[raw]
    closed[1:] |= (raw[1:] >= 0x80) & LEADS[raw[:-1]]
    cut = np.zeros(len(raw) + 1, bool)
    cut[1:-1] = (raw[1:] == 0x20) & closed[:-1]
    cut[bounds] = True
    cuts = np.flatnonzero(cut)
    flat = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(raw)])
    coded = flat.dictionary_encode()
    return Words(np.searchsorted(cuts, bounds), coded.indices.to_numpy(), coded.dictionary)


def joined(strings: pa.Array, codes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """For each run of codes, the strings they stand for in one; ``strings`` is a large binary array."""
    flat = strings.take(pa.array(codes))
    bounds = byte_offsets(flat)[offsets]
    data = flat.buffers()[2] or pa.py_buffer(b"")
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(bounds), data])
