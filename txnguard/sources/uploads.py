"""Uploaded CSV files, stored one row per line, parsed by each file's own header.

Every file has its own header, so data lines are joined to their file's header
line. The header table has one row per upload, so adaptive execution broadcasts
it while it is small and otherwise splits the partition of a huge upload (one
file may hold a third of all lines). Per-file counts
are grouped aggregates with map-side combining, which a hot upload does not
unbalance.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard.functions.csvtext import field_by_name, is_finite, parse_finite, parse_number, split_fields, strip_line
from txnguard.schema import FEATURES, LABEL

def clean_lines(upload_lines: DataFrame) -> DataFrame:
    """upload_id, line_no, text (without CR / BOM) and whether the line is blank."""
    text = strip_line(F.col("line"), F.col("line_no"))
    return upload_lines.select("upload_id", "line_no", text.alias("text")).withColumn(
        "blank", F.length(F.trim(F.col("text"))) == 0
    )


def headers(lines: DataFrame, required: Sequence[str] = FEATURES) -> DataFrame:
    """One row per upload with a header: header fields, missing required names, has_label."""
    hdr = lines.filter(F.col("line_no") == 1).select("upload_id", split_fields(F.col("text")).alias("header"))
    missing = F.array_compact(
        F.array(*[F.when(~F.array_contains(F.col("header"), F.lit(f)), F.lit(f)) for f in required])
    )
    return hdr.select(
        "upload_id",
        "header",
        F.when(F.size(missing) > 0, F.array_join(missing, ",")).alias("missing"),
        F.array_contains(F.col("header"), F.lit(LABEL)).alias("has_label"),
    )


def join_headers(body: DataFrame, hdr: DataFrame, how: str = "inner") -> DataFrame:
    return body.join(hdr, on="upload_id", how=how)


def data_lines(upload_lines: DataFrame, required: Sequence[str] = FEATURES) -> DataFrame:
    """Non-blank lines after the header with their file's header and parse of every required field.

    Columns: upload_id, line_no, text, fields, header, missing, has_label,
    n_fields_ok, the required features as doubles (NaN kept), Class, and
    ``features_finite`` (every required feature a finite number).
    """
    lines = clean_lines(upload_lines)
    hdr = headers(lines, required)
    body = lines.filter((F.col("line_no") > 1) & ~F.col("blank")).withColumn("fields", split_fields(F.col("text")))
    joined = join_headers(body, hdr)
    cols = [parse_number(field_by_name(F.col("fields"), F.col("header"), f)).alias(f) for f in required]
    label = F.when(F.col("has_label"), parse_number(field_by_name(F.col("fields"), F.col("header"), LABEL)))
    out = joined.select(
        "upload_id", "line_no", "text", "fields", "header", "missing", "has_label",
        (F.size("fields") == F.size("header")).alias("n_fields_ok"),
        *cols, label.cast("double").alias(LABEL),
    )
    finite = F.lit(True)
    for f in required:
        finite = finite & is_finite(F.col(f))
    return out.withColumn("features_finite", finite)


def csv_scan(upload_lines: DataFrame, required: Sequence[str] = FEATURES) -> DataFrame:
    """Typed rows of every upload whose header names all required columns, bound by header name."""
    rows = data_lines(upload_lines, required).filter(F.col("missing").isNull())
    return rows.select(F.col("upload_id").cast("long"), F.col("line_no").cast("int"), *required, LABEL)


def valid_upload_rows(upload_lines: DataFrame | None = None, required: Sequence[str] = FEATURES,
                      parsed: DataFrame | None = None) -> DataFrame:
    """Lines of accepted uploads with as many fields as the header and finite features."""
    rows = parsed if parsed is not None else data_lines(upload_lines, required)
    return rows.filter(F.col("missing").isNull() & F.col("n_fields_ok") & F.col("features_finite"))


def invalid_upload_rows(upload_lines: DataFrame | None = None, required: Sequence[str] = FEATURES,
                        parsed: DataFrame | None = None) -> DataFrame:
    """Quarantined lines: short or long lines, non-finite features, lines of rejected uploads."""
    rows = parsed if parsed is not None else data_lines(upload_lines, required)
    reason = (
        F.when(F.col("missing").isNotNull(), F.lit("rejected_upload"))
        .when(~F.col("n_fields_ok"), F.lit("field_count"))
        .when(~F.col("features_finite"), F.lit("bad_value"))
    )
    return rows.select("upload_id", "line_no", "text", reason.alias("reason")).filter(F.col("reason").isNotNull())


def upload_validation(uploads: DataFrame, upload_lines: DataFrame, required: Sequence[str] = FEATURES) -> DataFrame:
    """Per upload: accepted, missing columns, has_label, data / invalid / blank line counts."""
    lines = clean_lines(upload_lines)
    hdr = headers(lines, required)
    body = lines.filter(F.col("line_no") > 1).withColumn(
        "fields", F.when(~F.col("blank"), split_fields(F.col("text")))
    )
    joined = join_headers(body, hdr)
    accepted = F.col("missing").isNull()
    finite = F.lit(True)
    for f in required:
        v = parse_number(field_by_name(F.col("fields"), F.col("header"), f))
        finite = finite & is_finite(v)
    invalid = ~F.col("blank") & (~accepted | (F.size("fields") != F.size("header")) | ~finite)
    counts = joined.groupBy("upload_id").agg(
        F.sum(F.when(~F.col("blank"), 1).otherwise(0)).alias("data_lines"),
        F.sum(F.when(invalid, 1).otherwise(0)).alias("invalid_lines"),
        F.sum(F.when(F.col("blank"), 1).otherwise(0)).alias("blank_lines"),
    )
    all_missing = ",".join(required)
    return (
        uploads.select("upload_id", "file_name")
        .join(hdr.select("upload_id", "missing", "has_label"), "upload_id", "left")
        .join(counts, "upload_id", "left")
        .select(
            F.col("upload_id").cast("long"),
            "file_name",
            F.coalesce(F.col("missing"), F.when(F.col("has_label").isNull(), F.lit(all_missing))).alias("missing"),
            F.coalesce("has_label", F.lit(False)).alias("has_label"),
            F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
            F.coalesce("invalid_lines", F.lit(0)).cast("long").alias("invalid_lines"),
            F.coalesce("blank_lines", F.lit(0)).cast("long").alias("blank_lines"),
        )
        .withColumn("accepted", F.col("missing").isNull())
        .select("upload_id", "file_name", "accepted", "missing", "has_label", "data_lines", "invalid_lines",
                "blank_lines")
    )


def upload_messages(upload_lines: DataFrame) -> DataFrame:
    """One JSON object per non-blank data line: each header name mapped to a finite number or null."""
    lines = clean_lines(upload_lines)
    hdr = headers(lines)
    body = lines.filter((F.col("line_no") > 1) & ~F.col("blank")).withColumn("fields", split_fields(F.col("text")))
    joined = join_headers(body, hdr)
    # A name that a header repeats keeps its first column, so such a file harms no other.
    places = F.filter(
        F.sequence(F.lit(1), F.size("header")),
        lambda i: F.array_position("header", F.element_at("header", i)) == i,
    )
    names = F.transform(places, lambda i: F.element_at("header", i))
    values = F.transform(places, lambda i: parse_finite(F.try_element_at(F.col("fields"), i)))
    return joined.select(
        F.col("upload_id").cast("long"), F.col("line_no").cast("int"),
        F.to_json(F.map_from_arrays(names, values)).alias("value"),
    )
