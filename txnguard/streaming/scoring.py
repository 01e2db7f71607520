"""Stream scoring: decode, validate, score with one loaded model, and append alerts and quarantine.

Each micro-batch is written by ``foreachBatch`` to its own folder
(``batch=<id>``) of the alert and quarantine tables. A batch id is committed in
the checkpoint only after both writes finish, and a replayed batch rewrites only
a folder that lacks its success marker, so a restart neither loses nor repeats
messages. The stream is stateless: the only state is source offsets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.operators.scoring import LinearRiskModel
from txnguard.schema import ID_COL, QUARANTINE_SCHEMA, STREAM_ALERT_SCHEMA
from txnguard.session import path_exists
from txnguard.streaming.decode import classify_parsed, parse_messages

SCORED_SCHEMA_COLUMNS = ["partition", "offset", ID_COL, "probability", "Prediction"]


@dataclass(frozen=True)
class StreamOutputs:
    alerts: str
    quarantine: str
    checkpoint: str


def write_once(df: DataFrame, path: str) -> None:
    if path_exists(df.sparkSession, f"{path}/_SUCCESS"):
        return
    df.write.mode("overwrite").parquet(path)


def score_batch(model: LinearRiskModel, classified: DataFrame, alerts_only: bool = True) -> DataFrame:
    valid = classified.filter(F.col("valid"))
    prob = LinearRiskModel.probability_of(model.margin_col())
    scored = valid.select("partition", "offset", ID_COL, "Time", "Amount", prob.alias("probability"))
    pred = model.prediction_of(F.col("probability"))
    if alerts_only:
        return scored.filter(pred == 1.0).select(
            "partition", "offset", ID_COL, "Time", "Amount", F.lit(1.0).alias("Prediction"))
    return scored.select("partition", "offset", ID_COL, "probability", pred.alias("Prediction"))


def quarantine_batch(classified: DataFrame) -> DataFrame:
    return classified.filter(~F.col("valid")).select("partition", "offset", "reason", F.col("text").alias("value"))


def run_stream_scoring(
    spark: SparkSession,
    source: DataFrame,
    model: LinearRiskModel,
    outputs: StreamOutputs,
    alerts_only: bool = True,
    available_now: bool = True,
    processing_time: str | None = None,
    console: bool = False,
):
    """Start the scoring query on a streaming topic DataFrame; with ``available_now`` wait until it drains."""
    if not outputs.checkpoint:
        raise ValueError("a checkpoint location is required")
    parsed = parse_messages(source)

    def process(batch: DataFrame, batch_id: int) -> None:
        alerts_path = f"{outputs.alerts}/batch={batch_id}"
        quarantine_path = f"{outputs.quarantine}/batch={batch_id}"
        if path_exists(spark, f"{alerts_path}/_SUCCESS") and path_exists(spark, f"{quarantine_path}/_SUCCESS"):
            return
        cached = batch.persist()
        classified = classify_parsed(cached).persist()
        out = score_batch(model, classified, alerts_only)
        write_once(out, alerts_path)
        write_once(quarantine_batch(classified), quarantine_path)
        if console:
            out.show(truncate=False)
        classified.unpersist()
        cached.unpersist()

    writer = parsed.writeStream.foreachBatch(process).option("checkpointLocation", outputs.checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    return query


def read_stream_alerts(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], STREAM_ALERT_SCHEMA)
    return spark.read.parquet(path).select(*[F.col(f.name).cast(f.dataType) for f in STREAM_ALERT_SCHEMA.fields])


def read_scored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*SCORED_SCHEMA_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return spark.read.parquet(path).select(*[F.col(f.name).cast(f.dataType) for f in QUARANTINE_SCHEMA.fields])
