"""Secret scan over an incremental ledger of text blobs.

Every version of a text is addressed by its content. A ledger table remembers which blobs
each rule version has scanned, and a findings table what was found; a run scans only pairs
that the ledger lacks, and joins the findings back to every row that holds the blob.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard.session import path_exists

FINDINGS_SCHEMA = "blob string, kind string, start int, end int"


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of secret. ``version`` goes up whenever the pattern changes.

    ``group`` names the part whose length must reach ``least`` characters (0: the whole match).
    """

    kind: str
    version: int
    pattern: str
    least: int = 0
    group: int = 0

    def spans(self, text: str) -> list[tuple[int, int]]:
        found = re.compile(self.pattern, re.ASCII).finditer(text)
        return [m.span() for m in found if len(m[self.group]) >= self.least]


#: In the order in which spans with the same start are listed.
RULES = (
    Rule(
        "assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 20),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("github", 1, r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def find(batches: Iterator[pa.RecordBatch], rules: dict[str, Rule]) -> Iterator[pa.RecordBatch]:
    """Spans of the rules that each blob still needs."""
    for batch in batches:
        rows = [
            (blob, kind, start, end)
            for blob, text, kinds in zip(*(batch.column(c).to_pylist() for c in ("blob", "text", "kinds")), strict=True)
            for kind in kinds
            for start, end in rules[kind].spans(text)
        ]
        columns = list(zip(*rows, strict=True)) or [()] * 4
        types = (pa.string(), pa.string(), pa.int32(), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["blob", "kind", "start", "end"]
        )


def scan_secrets(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings in every row of ``versions`` (columns ``path`` and ``text``): path, blob and findings.

    ``findings`` is an array of (start, rule, kind, end), by start and then by the order of the
    rules; positions count code points and ``end`` is exclusive. A null text counts as empty. Rows
    with a null or repeated path each get their own result; other columns are ignored. ``ledger``
    is a folder on shared storage: the first run creates its tables and later runs add to them.
    An interrupted run leaves at worst findings without a ledger entry; the next run scans those
    blobs again, and equal findings count once.
    """
    spark = versions.sparkSession
    held = versions.select("path", F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
    blobs = held.select("path", "blob")
    pairs = F.explode(F.array(*(F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules)))
    unseen = blobs.groupBy("blob").agg(F.min("path").alias("path")).select("blob", "path", pairs.alias("rule"))
    unseen = unseen.select("blob", "path", "rule.kind", "rule.version")
    if path_exists(spark, f"{ledger}/scanned"):
        unseen = unseen.join(spark.read.parquet(f"{ledger}/scanned"), ["blob", "kind", "version"], "left_anti")
    run = f"{ledger}/runs/{uuid.uuid4().hex}"
    unseen.write.parquet(run)
    unseen = spark.read.parquet(run)

    todo = unseen.groupBy("blob", "path").agg(F.collect_set("kind").alias("kinds")).alias("todo").hint("shuffle_hash")
    same = (F.col("held.blob") == F.col("todo.blob")) & F.col("held.path").eqNullSafe(F.col("todo.path"))
    texts = held.alias("held").join(todo, same).select("held.blob", "held.text", "todo.kinds")
    by_kind = {r.kind: r for r in rules}
    found = texts.mapInArrow(lambda batches: find(batches, by_kind), FINDINGS_SCHEMA)
    versioned = F.create_map(*(F.lit(x) for r in rules for x in (r.kind, r.version)))
    found.withColumn("version", versioned[F.col("kind")]).write.mode("append").parquet(f"{ledger}/findings")
    unseen.select("blob", "kind", "version").write.mode("append").parquet(f"{ledger}/scanned")

    order = F.create_map(*(F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)))
    findings = (
        spark.read.parquet(f"{ledger}/findings")
        .where(versioned[F.col("kind")] == F.col("version"))
        .distinct()
        .groupBy("blob")
        .agg(F.sort_array(F.collect_list(F.struct("start", order[F.col("kind")].alias("rule"), "kind", "end"))).alias("findings"))
    )
    none = F.array().cast("array<struct<start:int,rule:int,kind:string,end:int>>")
    return blobs.join(findings, "blob", "left").select("path", "blob", F.coalesce("findings", none).alias("findings"))
