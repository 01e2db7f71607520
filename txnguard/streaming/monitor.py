"""Watching stream scoring: hourly figures while it runs, and its speed for given batch sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.operators.scoring import LinearRiskModel
from txnguard.session import delete_path, fresh_path
from txnguard.streaming.decode import classify_parsed, parse_messages
from txnguard.streaming.scoring import StreamOutputs, read_stream_alerts, run_stream_scoring, write_once
from txnguard.streaming.topics import read_topic_batch, read_topic_stream


def hourly_alerts(messages: DataFrame, model: LinearRiskModel) -> DataFrame:
    """Messages, invalid ones and alerts for each UTC hour of the messages' own time, from a stream or a table."""
    scored = classify_parsed(parse_messages(messages), model.features)
    probability = LinearRiskModel.probability_of(model.margin_col())
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600).alias("hour_start")
    flagged = scored.select(hour, "valid", (F.col("valid") & (probability > F.lit(float(model.threshold)))).alias("alert"))
    return flagged.groupBy("hour_start").agg(
        F.count("*").alias("messages"), F.count_if(~F.col("valid")).alias("invalid"), F.count_if("alert").alias("alerts"))


def run_alert_monitor(spark: SparkSession, source: DataFrame, model: LinearRiskModel, table: str, checkpoint: str) -> None:
    """Keep the hourly figures of a topic until it is drained; run again on the same checkpoint to go on.

    The counts are the stream's own state, without a watermark: a message counts once in its hour, however late it
    comes. After every micro-batch the whole table is written anew, and the version before the last is removed if
    this run wrote it.
    """
    written: list[str] = []

    def save(hours: DataFrame, batch_id: int) -> None:
        write_once(hours, f"{table}/batch={batch_id}")
        written.append(f"{table}/batch={batch_id}")
        if len(written) > 2:
            delete_path(spark, written.pop(0))

    stream = hourly_alerts(source, model).writeStream.outputMode("complete").foreachBatch(save)
    stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def read_alert_monitor(spark: SparkSession, table: str) -> DataFrame:
    """The latest figures, with the share of valid messages that raised an alert (null without valid ones)."""
    versions = spark.read.parquet(table)
    last = versions.agg(F.max("batch")).first()[0]
    rate = F.try_divide("alerts", F.col("messages") - F.col("invalid")).alias("alert_rate")
    return versions.filter(F.col("batch") == F.lit(last)).select("hour_start", "messages", "invalid", "alerts", rate)


def stream_throughput(spark: SparkSession, folder: str, model: LinearRiskModel, limits: list[int]) -> DataFrame:
    """Score a topic folder once for each limit on files per micro-batch, and report the batches' times.

    Times come from the stream's own progress records and include writing the alerts.
    """
    messages = read_topic_batch(spark, folder).count()
    rows = []
    for limit in limits:
        root = fresh_path(spark, "streams", "throughput")
        outputs = StreamOutputs(f"{root}/alerts", f"{root}/quarantine", f"{root}/checkpoint")
        query = run_stream_scoring(spark, read_topic_stream(spark, folder=folder, max_files_per_trigger=limit), model, outputs)
        seconds = [p["durationMs"]["triggerExecution"] / 1000 for p in query.recentProgress if "addBatch" in p["durationMs"]]
        alerts = read_stream_alerts(spark, outputs.alerts).count()
        total = sum(seconds)
        rows.append((limit, messages, alerts, len(seconds), messages / total, total / len(seconds), max(seconds)))
    return spark.createDataFrame(rows, "max_files int, messages long, alerts long, batches long, messages_per_second double, "
                                       "mean_batch_seconds double, max_batch_seconds double")
