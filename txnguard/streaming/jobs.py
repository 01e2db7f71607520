"""Streaming jobs over the transaction topic (a topic folder offline, Kafka on a cluster)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.functions.jsoncodec import message_text
from txnguard.operators.persistence import load_model, save_model
from txnguard.plans.scoring_jobs import load_fixed_model
from txnguard.session import fresh_path
from txnguard.sources.tables import table_path
from txnguard.streaming.decode import decode_messages
from txnguard.streaming.monitor import read_alert_monitor, run_alert_monitor
from txnguard.streaming.scoring import (StreamOutputs, read_quarantine, read_stream_alerts, run_stream_scoring)
from txnguard.streaming.topics import read_topic_stream


def topic_folder(data_dir: str) -> str:
    return table_path(data_dir, "txn_messages")


def new_outputs(spark: SparkSession, name: str) -> StreamOutputs:
    root = fresh_path(spark, "streams", name)
    return StreamOutputs(alerts=f"{root}/alerts", quarantine=f"{root}/quarantine", checkpoint=f"{root}/checkpoint")


def stream_source(spark: SparkSession, data_dir: str, starting_offsets: str = "earliest") -> DataFrame:
    """Every message of the topic as read by a stream: partition, offset, timestamp, UTF-8 text."""
    root = fresh_path(spark, "streams", "source")
    stream = read_topic_stream(spark, folder=topic_folder(data_dir), starting_offsets=starting_offsets,
                               fail_on_data_loss=False)
    out = stream.select("partition", "offset", "timestamp", message_text(F.col("value")).alias("value"))
    query = (out.writeStream.format("parquet").option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start(f"{root}/messages"))
    query.awaitTermination()
    return spark.read.parquet(f"{root}/messages").select("partition", "offset", "timestamp", "value")


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message decoded against the fixed schema (all fields null when it is not one JSON object)."""
    return decode_messages(spark.read.parquet(topic_folder(data_dir)))


def _saved_fixed_model(spark: SparkSession, data_dir: str, model_id: int) -> str:
    path = fresh_path(spark, "models", f"stream_{model_id}")
    save_model(spark, load_fixed_model(spark, data_dir, model_id), path)
    return path


def stream_score(spark: SparkSession, data_dir: str, model_id: int = 1, starting_offsets: str = "earliest",
                 console: bool = False) -> DataFrame:
    """Stream-score the topic with a saved model until drained; return the durable alert table."""
    model = load_model(spark, _saved_fixed_model(spark, data_dir, model_id))
    outputs = new_outputs(spark, "score")
    source = read_topic_stream(spark, folder=topic_folder(data_dir), starting_offsets=starting_offsets)
    run_stream_scoring(spark, source, model, outputs, console=console)
    return read_stream_alerts(spark, outputs.alerts)


def stream_quarantine(spark: SparkSession, data_dir: str, model_id: int = 1) -> DataFrame:
    """The quarantine side output of stream scoring: every unscorable message with its reason."""
    model = load_model(spark, _saved_fixed_model(spark, data_dir, model_id))
    outputs = new_outputs(spark, "quarantine")
    source = read_topic_stream(spark, folder=topic_folder(data_dir))
    run_stream_scoring(spark, source, model, outputs)
    return read_quarantine(spark, outputs.quarantine)


def stream_alert_monitor(spark: SparkSession, data_dir: str, model_id: int = 1) -> DataFrame:
    """Messages, unusable messages, alerts and alert rate for each hour of the topic, kept up while it is read."""
    root = fresh_path(spark, "streams", "monitor")
    source = read_topic_stream(spark, folder=topic_folder(data_dir))
    run_alert_monitor(spark, source, load_fixed_model(spark, data_dir, model_id), f"{root}/hours", f"{root}/checkpoint")
    return read_alert_monitor(spark, f"{root}/hours")


def train_then_stream_score(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Train recipe 1 on the history, save it, then stream-score every valid message with the loaded model.

    Returns partition, offset, txn_id, probability and Prediction for each valid
    message; invalid ones go to the quarantine table.
    """
    from txnguard.plans.training import train_recipe1
    from txnguard.streaming.scoring import read_scored

    trained = train_recipe1(spark, data_dir, seed, save_to=fresh_path(spark, "models", "trained_for_stream"))
    model = load_model(spark, trained.path)
    outputs = new_outputs(spark, "trained_score")
    source = read_topic_stream(spark, folder=topic_folder(data_dir))
    run_stream_scoring(spark, source, model, outputs, alerts_only=False)
    return read_scored(spark, outputs.alerts)


# ---- reference SQL (DuckDB) for stream scoring with model 1 --------------------------------------
def valid_messages_cte(name: str = "valid") -> str:
    """Common table expressions that end in ``name``: the fields of every valid message."""
    from txnguard.functions.sqltext import is_nan, q
    from txnguard.schema import FEATURES as _F

    number = "('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')"
    fields = ",\n    ".join(
        f"CASE WHEN json_type(t, '$.{f}') IN {number} THEN json_extract(t, '$.{f}')::DOUBLE END AS {q(f)}" for f in _F
    )
    present = " AND ".join(f"{q(f)} IS NOT NULL AND NOT {is_nan(q(f))} AND NOT isinf({q(f)})" for f in _F)
    return f"""msgs AS (SELECT "partition", "offset", decode(value) AS t FROM txn_messages WHERE value IS NOT NULL),
objs AS (SELECT * FROM msgs WHERE json_valid(t) AND json_type(t) = 'OBJECT'),
typed AS (
  SELECT "partition", "offset",
    CASE WHEN json_type(t, '$.txn_id') IN {number} THEN json_extract(t, '$.txn_id')::BIGINT END AS txn_id,
    {fields}
  FROM objs
),
{name} AS (SELECT * FROM typed WHERE {present})"""


def _stream_alerts_sql(model_id: int = 1) -> str:
    from txnguard.functions.sqltext import FEATURE_LIST

    return f"""
WITH {valid_messages_cte()},
terms AS (SELECT DISTINCT model_id, position, feature, weight, center, scale FROM model_terms WHERE model_id = {model_id}),
long_rows AS (UNPIVOT (SELECT "partition", "offset", {FEATURE_LIST} FROM valid) ON {FEATURE_LIST} INTO NAME feature VALUE x),
margins AS (
  SELECT l."partition", l."offset", m.threshold,
         m.intercept + sum(t.weight * CASE WHEN t.scale = 0 THEN 0 ELSE (l.x - t.center) / t.scale END) AS margin
  FROM long_rows l JOIN terms t ON t.feature = l.feature JOIN score_models m ON m.model_id = t.model_id
  GROUP BY l."partition", l."offset", m.threshold, m.intercept
)
SELECT v."partition", v."offset", v.txn_id, v."Time", v."Amount", 1.0::DOUBLE AS "Prediction"
FROM margins g JOIN valid v USING ("partition", "offset")
WHERE 1.0 / (1.0 + exp(-g.margin)) > g.threshold
"""


STREAM_SCORE_SQL = _stream_alerts_sql(1)
