"""Parquet tables of a data folder, read by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("card_txns", "txn_messages", "uploads", "upload_lines", "score_models", "model_terms")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def card_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_txns")


def txn_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_messages")


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "uploads")


def upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_lines")


def score_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_models")


def model_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_terms")
