"""Byte-level BPE and tokenizer alignment against the libraries and a plain merge. All texts are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from txnguard.llm import alignment, byte_bpe
from txnguard.llm.chunks import space_chunks
from txnguard.llm.queries import tokenizer_file

PARTS = [" ", "  ", "\n", "\t", " ", "　", " a", " the", "the", "'s", "'ll", "é", "中文", "9", "½", "—", "”", "<|endoftext|>",
         "<s>", "▁", "\x00", "\x85", "é", "😀", "'", "!!!", "x" * 40, chr(0x10940), chr(0x11DE0), chr(0x378)]
LONG = ["x" * 5000, " " * 9000, "ab" * 3000, "".join(random.Random(1).choices("abcdefgh", k=20_000)), "中文" * 500, "word " * 3000]
DOCS = "doc_id long, text string, ids string, n_a string, block string"


def mixed(seed, n):
    draw = random.Random(seed)
    return ["".join(draw.choices(PARTS, k=draw.randrange(30))) for _ in range(n)]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "clash", "clash", "clash") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def encoder():
    return byte_bpe.MatrixEncoder(tokenizer_file("byte_bpe_50k.tiktoken").decode())


@pytest.fixture(scope="module")
def pair():
    return alignment.TokenizerPair(tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model"))


def test_chunks_join_to_their_texts():
    texts = [*mixed(1, 300), None, "", " ", "a b", "é b”c d"]
    chunks = space_chunks(pa.array(texts))
    distinct = chunks.distinct.to_pylist()
    for i, text in enumerate(texts):
        assert "".join(distinct[c] for c in chunks.codes[chunks.offsets[i] : chunks.offsets[i + 1]]) == (text or "")
    assert {"a", " b"} <= set(distinct)


def test_matrix_bpe_equals_the_library(encoder):
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    texts = [*mixed(2, 3000), *LONG, None, ""]
    ids, offsets = encoder.encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[offsets[i] : offsets[i + 1]].tolist() == library.encode_ordinary(text or "")


def test_long_pieces_merge_like_short_ones(encoder):
    for piece in (b"abcabcabc", b"aaaaaaa", b"thethethe", b"antidisestablishment", b"0000000000000"):
        ids, sizes = encoder.merge_rows([piece])
        assert encoder.merge_long(piece).tolist() == ids[0, : sizes[0]].tolist()


def test_byte_bpe_gives_texts_back(spark):
    texts = [*mixed(3, 50), None, "", "same", "same"]
    coded = byte_bpe.encode_and_decode(table(spark, texts), tokenizer_file("byte_bpe_50k.tiktoken").decode())
    found = {r.doc_id: r for r in coded.collect()}
    assert [bytes(found[i].decoded).decode() for i in range(len(texts))] == [t or "" for t in texts]
    assert found[0].n_a == "clash" and found[50].ids == []
    assert byte_bpe.encode_and_decode(table(spark, texts).where(F.lit(False)), tokenizer_file("byte_bpe_50k.tiktoken").decode()).count() == 0


def plain_groups(pair, text):
    """Groups of linked ids by the libraries on the whole text and a merge of single tokens."""
    if not text:
        return []
    a, b = pair.a.encode(" " + text, add_special_tokens=False).ids, pair.b.encode(text)
    sides = [[pair.a_bytes[i].as_py() for i in a], [pair.b_bytes[i].as_py() for i in b]]
    if any(b"".join(side) != (" " + text).encode() for side in sides):
        return []
    a_ends, b_ends = (np.cumsum([len(t) for t in side]).tolist() for side in sides)
    cuts = sorted(set(a_ends) & set(b_ends))
    return [
        ([i for i, e in zip(a, a_ends) if start < e <= end], [i for i, e in zip(b, b_ends) if start < e <= end])
        for start, end in zip([0, *cuts], cuts)
    ]


def test_alignment_equals_a_plain_merge(pair):
    texts = [*mixed(4, 800), None, "", " ", "a " * 3000, "word"]
    groups = pair.align(pa.array(["before", *texts, "after"]).slice(1, len(texts)))
    digests = groups.digests(len(pair.a_bytes))
    for i, text in enumerate(texts):
        own = [
            (groups.a[groups.a_ends[g] : groups.a_ends[g + 1]].tolist(), groups.b[groups.b_ends[g] : groups.b_ends[g + 1]].tolist())
            for g in range(groups.offsets[i], groups.offsets[i + 1])
        ]
        plain = plain_groups(pair, text)
        assert own == plain
        listed = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in plain)
        assert digests[i] == (hashlib.sha256(listed.encode()).hexdigest() if plain else "")


def test_links_are_counted_over_all_documents(spark, pair):
    texts = [*mixed(5, 60), None, "", "same words here", "same words here", "same old words there"]
    files = tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model")
    docs = table(spark, texts).repartition(3)
    found = {r.doc_id: r for r in alignment.count_links(alignment.link_tokens(docs, *files).persist()).collect()}
    links = [[(a, b) for left, right in plain_groups(pair, t) for a in left for b in right] for t in texts]
    counts = Counter(link for own in links for link in set(own))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    for i, own in enumerate(links):
        assert (found[i].n_links, found[i].count_sum) == (len(own), sum(counts[x] for x in own))
        assert found[i].n_best == sum(counts[x] == most[x[0]] for x in own)
        assert found[i].ids == "clash"
    assert alignment.count_links(alignment.link_tokens(docs.where(F.lit(False)), *files)).count() == 0


def test_parts_of_aligned_texts_hold_the_links_of_the_whole(pair):
    texts = [*mixed(5, 200), None, "", "word " * 3000, ""]
    groups = pair.align(pa.array(texts))
    cuts = [0, 1, 90, 201, 202, 203, 204]
    parts = [groups.part(i, j) for i, j in zip(cuts, cuts[1:])]
    size = len(pair.a_bytes)
    assert [d for part in parts for d in part.digests(size)] == groups.digests(size)
    for side in (0, 1):
        assert np.array_equal(np.concatenate([part.links()[side] for part in parts]), groups.links()[side])
    assert np.array_equal(np.concatenate([np.diff(part.links()[2]) for part in parts]), np.diff(groups.links()[2]))
