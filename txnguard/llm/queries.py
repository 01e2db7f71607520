"""The operators of this package applied to the tables of a data folder.

Every function takes (spark, data_dir), works on whole tables and whole texts, and returns a
DataFrame. Digest columns sum up long outputs, so that two runs can be compared row by row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.llm import (
    alignment,
    bpe,
    byte_bpe,
    decontaminate,
    line_dedup,
    ngram_join,
    quality,
    secret_ledger,
    token_files,
    toxicity,
    url_rules,
    whitening,
)
from txnguard.llm.stored import stored
from txnguard.session import fresh_path
from txnguard.sources.tables import read_table

END_OF_DOCUMENT = 1


def tokenizer_json(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Content of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    return tokenizer_file(name, folder).decode()


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files and read them back: place, length and checksum of each document's ids."""
    folder = fresh_path(spark, "token-files")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(docs, tokenizer_json(), folder, END_OF_DOCUMENT)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the three basic kinds, a digest of their spans, and all spans."""
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("path"), "text")
    found = secret_ledger.scan_secrets(docs, fresh_path(spark, "secret-ledger"))
    basic = ("assign", "access", "hex")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        F.col("path").alias("doc_id"),
        *map(count, basic),
        F.sha2(listed(F.filter("findings", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
        listed("findings").alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its address, with the site rule that decided it."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    judged = url_rules.judge_urls(pages, url_rules.SITE_RULES + url_rules.JUNK_RULES)
    site = F.when(F.col("site_rule"), F.col("rule")).alias("rule")
    junk = F.when(~F.col("site_rule"), F.col("rule")).alias("junk_rule")
    return judged.select("page_id", "host", "path", site, "verdict", junk)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to token ids and decode them again: the count and digests of both."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = bpe.encode_and_decode(docs, tokenizer_json())
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document under the fixed and the adaptive quality rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "source", "text")
    judged = quality.judge_quality(stored(quality.measure(docs).drop("text"), "quality-measures"))
    return judged.select("doc_id", *quality.MEASURES, "base_failed", "kept")


def ngram_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document, by shared 5-word shingles."""
    return ngram_join.link_documents(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of each item's shingles they hold."""
    return decontaminate.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document or line already has."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the documents, by the CRC of doc_id, lends no labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.train(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = toxicity.score_texts(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's whitened coordinates on the four leading components.

    ``deviation`` is null where it does not fit a long.
    """
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    white = whitening.whiten(rows)
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document by byte-level BPE and decode it again: the count and digests of both."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = byte_bpe.encode_and_decode(docs, tokenizer_file("byte_bpe_50k.tiktoken").decode())
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenizer_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how usual these links are in the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    files = tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model")
    counted = alignment.count_links(stored(alignment.link_tokens(docs, *files), "linked-tokens"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
