"""Isolation-forest jobs: fit and store the forest with its cut-off, flag the most isolated transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.operators.anomaly import exact_cut, flag_above
from txnguard.operators.cleaning import valid_transactions
from txnguard.operators.iforest import fit_forest, nodes_frame, score_forest
from txnguard.schema import FEATURES, ID_COL
from txnguard.session import work_path
from txnguard.sources import tables


def _fit_and_score(spark: SparkSession, data_dir: str, trees: int = 100, sample_size: int = 256, seed: int = 42,
                   contamination: float = 0.05):
    rows = valid_transactions(tables.card_txns(spark, data_dir)).persist()
    forest = fit_forest(spark, rows, trees, sample_size, seed)
    scores = score_forest(spark, forest, rows, keep=rows.columns).persist()
    cut = exact_cut(scores, "anomaly_score", 1.0 - contamination)
    rows.unpersist()
    folder = work_path(spark, "anomaly", "iforest")
    nodes = nodes_frame(spark, forest).withColumn("cut_off", F.lit(float(cut)))
    nodes.coalesce(1).write.mode("overwrite").parquet(f"{folder}/forest")
    forest.scaler.frame(spark).coalesce(1).write.mode("overwrite").parquet(f"{folder}/scaler")
    return scores, cut, folder


def iforest_fit(spark: SparkSession, data_dir: str, trees: int = 100, sample_size: int = 256, seed: int = 42) -> DataFrame:
    """Fit a 100-tree forest on z-scored features; return (and store) its node table with the cut-off."""
    scores, _, folder = _fit_and_score(spark, data_dir, trees, sample_size, seed)
    scores.unpersist()
    return spark.read.parquet(f"{folder}/forest")


def iforest_anomalies(spark: SparkSession, data_dir: str, trees: int = 100, sample_size: int = 256,
                      seed: int = 42) -> DataFrame:
    """Anomaly score per transaction and Anomaly = 1 above the 95th percentile of scores."""
    scores, cut, folder = _fit_and_score(spark, data_dir, trees, sample_size, seed)
    flagged = flag_above(scores, "anomaly_score", cut)
    flagged.drop("anomaly_score").write.mode("overwrite").parquet(f"{folder}/transactions_with_anomalies")
    return flagged.select(ID_COL, "anomaly_score", "Anomaly")


__all__ = ["iforest_fit", "iforest_anomalies", "FEATURES"]
