"""Headed CSV files at a path, each bound by its own header.

Spark binds a folder of CSV files by position, so files whose columns stand in another order
would be misread. Files with equal headers are read together here, and columns are picked by name.
"""

from __future__ import annotations

import re
from functools import reduce
from typing import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.functions.csvtext import split_fields, strip_line


def headers_of(spark: SparkSession, path: str) -> list[tuple[list[str], list[str]]]:
    """Each distinct header with the files that have it; empty files have none."""
    lines = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start")
    starts = lines.filter("file_block_start = 0").select("file_path", "value", F.monotonically_increasing_id().alias("at"))
    first = starts.groupBy("file_path").agg(F.min_by("value", "at").alias("value"))
    header = split_fields(strip_line(F.col("value"), F.lit(1))).alias("header")
    files = first.select(header, "file_path").groupBy("header").agg(F.sort_array(F.collect_list("file_path")).alias("files"))
    return [(list(r["header"]), list(r["files"])) for r in files.collect()]


def read_csv_files(spark: SparkSession, path: str, required: Sequence[str], optional: Sequence[str] = ()) -> DataFrame:
    """Lines of a CSV file or folder as text columns, and all their fields in ``fields``.

    Names must match exactly; other columns are ignored, absent optional ones are null, and a file that lacks a
    required one raises an error naming it. A line that ends early has nulls.
    """
    wanted = [*required, *optional]
    parts = []
    for header, files in headers_of(spark, path):
        missing = [c for c in required if c not in header]
        if missing:
            raise ValueError(f"{unquote(files[0])} lacks required columns: {', '.join(missing)}")
        names = [f"_{i}" for i in range(len(header))]
        plain = [re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(f)) for f in files]
        lines = (spark.read.schema(", ".join(f"{n} string" for n in names)).option("header", True).option("escape", '"')
                 .csv(plain))
        parts.append(lines.select(
            *[(F.col(names[header.index(c)]) if c in header else F.lit(None).cast("string")).alias(c) for c in wanted],
            F.array(*names).alias("fields")))
    if not parts:
        return spark.createDataFrame([], ", ".join([*(f"`{c}` string" for c in wanted), "fields array<string>"]))
    return reduce(DataFrame.unionByName, parts)
