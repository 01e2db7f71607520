"""The alert store: alerts of batch scoring as a Parquet table with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from txnguard.functions.validity import features_valid
from txnguard.operators.cleaning import dedupe_transactions
from txnguard.operators.scoring import LinearRiskModel
from txnguard.schema import ALERT_SCHEMA, FEATURES, ID_COL
from txnguard.session import path_exists


def require_columns(model: LinearRiskModel, txns: DataFrame, key: str = ID_COL) -> None:
    """Name every column that scoring needs and the input lacks."""
    missing = {key, "Time", "Amount", *model.features} - set(txns.columns)
    if missing:
        raise ValueError(f"input lacks required columns: {', '.join(sorted(missing))}")


def flagged_alerts(model: LinearRiskModel, txns: DataFrame, key: str = ID_COL) -> DataFrame:
    """txn_id, unscaled Time and Amount, Prediction = 1.0 for distinct valid rows above the threshold."""
    require_columns(model, txns, key)
    prob = LinearRiskModel.probability_of(model.margin_col())
    # Copies score alike, so only the few narrow alerts are shuffled to drop them.
    flagged = txns.filter(features_valid(model.features)).filter(prob > F.lit(float(model.threshold)))
    return dedupe_transactions(flagged.select(
        F.col(key).cast("long").alias(ID_COL), F.col("Time").cast("double").alias("Time"),
        F.col("Amount").cast("double").alias("Amount"), F.lit(1.0).alias("Prediction"),
    ), ID_COL)


def write_alert_table(spark: SparkSession, model: LinearRiskModel, txns: DataFrame, path: str) -> dict:
    """Score, then replace the alert table at ``path``; returns scanned and excluded row counts.

    The counts are observed during the write itself (``DataFrame.observe``), so
    no second pass over the input is needed. They are also added to the table's
    log of runs, which ``read_runs`` reads.
    """
    require_columns(model, txns)
    obs = Observation("batch_score")
    feats = list(model.features)
    observed = txns.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(features_valid(feats), 0).otherwise(1)).alias("excluded"),
    )
    flagged_alerts(model, observed).write.mode("overwrite").parquet(path)
    metrics = obs.get
    counts = {"rows": int(metrics.get("rows") or 0), "excluded": int(metrics.get("excluded") or 0)}
    run = spark.range(1).select(F.current_timestamp().alias("scored_at"), *(F.lit(n).cast("long").alias(k) for k, n in counts.items()))
    run.write.mode("append").parquet(runs_path(path))
    return counts


def runs_path(path: str) -> str:
    """Where the runs that wrote the alert table at ``path`` are logged."""
    return path.rstrip("/") + "_runs"


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """Each run that wrote the alert table at ``path``: when, rows read, and rows excluded for a null or NaN feature."""
    return spark.read.schema("scored_at timestamp, rows long, excluded long").parquet(runs_path(path))


def read_alert_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored alerts with their declared schema; an absent store reads as an empty table."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA).parquet(path)


def empty_alert_table(spark: SparkSession, path: str) -> None:
    """Start a new run with an empty store (replacing any earlier alerts)."""
    spark.createDataFrame([], ALERT_SCHEMA).write.mode("overwrite").parquet(path)


def alert_records(alerts: DataFrame) -> DataFrame:
    """One JSON record per alert (Time, Amount, Prediction), as the dashboard feed serves them."""
    return alerts.select(ID_COL, F.to_json(F.struct("Time", "Amount", "Prediction")).alias("record"))


def export_alerts_csv(alerts: DataFrame, path: str) -> None:
    """Write alerts as one headed CSV file (Time,Amount,Prediction), replacing the earlier file.

    A single file needs a single writer; the rows stream through it without
    being held in memory. ``repartition`` keeps the steps before it, such as
    dropping copies, in many tasks, which ``coalesce`` would join into one.
    """
    (alerts.select("Time", "Amount", "Prediction").repartition(1)
     .write.mode("overwrite").option("header", True).csv(path))


FEATURE_COLUMNS = FEATURES
