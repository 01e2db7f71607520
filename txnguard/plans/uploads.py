"""Jobs over uploaded CSV files: parse by header, validate, score, publish, and the dashboard flow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.operators.ordering import running_totals
from txnguard.operators.scoring import LinearRiskModel
from txnguard.plans.scoring_jobs import load_fixed_model
from txnguard.session import fresh_path, work_path
from txnguard.sources import tables, uploads as up


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transaction rows of every complete upload, columns bound by header name."""
    return up.csv_scan(tables.upload_lines(spark, data_dir))


def upload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per upload with its missing columns and line counts."""
    return up.upload_validation(tables.uploads(spark, data_dir), tables.upload_lines(spark, data_dir))


def score_upload_rows(model: LinearRiskModel, rows: DataFrame) -> DataFrame:
    prob = LinearRiskModel.probability_of(model.margin_col())
    return rows.filter(prob > F.lit(float(model.threshold))).select(
        F.col("upload_id").cast("long"), F.col("line_no").cast("int"), "Time", "Amount",
        F.lit(1.0).alias("Prediction"))


def upload_score(spark: SparkSession, data_dir: str, model_id: int = 1) -> DataFrame:
    """Alerts of every valid line of every accepted upload; rejections and invalid lines are written aside."""
    model = load_fixed_model(spark, data_dir, model_id)
    lines = tables.upload_lines(spark, data_dir)
    parsed = up.data_lines(lines).persist()
    hdr = up.headers(up.clean_lines(lines))
    (tables.uploads(spark, data_dir).select("upload_id", "file_name").join(hdr, "upload_id", "left")
     .filter(F.col("missing").isNotNull() | F.col("header").isNull())
     .select("upload_id", "file_name", F.coalesce("missing", F.lit(",".join(model.features))).alias("missing"))
     .write.mode("overwrite").parquet(work_path(spark, "uploads", "rejected")))
    up.invalid_upload_rows(parsed=parsed).write.mode("overwrite").parquet(work_path(spark, "uploads", "quarantine"))
    alerts_path = work_path(spark, "uploads", f"alerts_model_{model_id}")
    score_upload_rows(model, up.valid_upload_rows(parsed=parsed)).write.mode("overwrite").parquet(alerts_path)
    parsed.unpersist()
    return spark.read.parquet(alerts_path)


def publish_upload(spark: SparkSession, data_dir: str, upload_id: int | None = None,
                   topic_dir: str | None = None) -> DataFrame:
    """Publish each non-blank data line of an upload (every upload when none is named) as a JSON message.

    The topic folder has one partition. Uploads follow each other in it by id, each in line order,
    and a single upload's offsets are its line numbers.
    """
    lines = tables.upload_lines(spark, data_dir)
    if upload_id is not None:
        lines = lines.filter(F.col("upload_id") == F.lit(int(upload_id)))
    sizes = lines.groupBy("upload_id").agg(F.max("line_no").cast("long").alias("size"))
    starts = running_totals(sizes, ["upload_id"], ["size"]).select("upload_id", (F.col("cum_size") - F.col("size")).alias("start"))
    messages = up.upload_messages(lines).join(starts, "upload_id")
    target = topic_dir or fresh_path(spark, "topics", "uploads")
    (messages.select(
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit("card-payments").alias("topic"), F.lit(0).alias("partition"),
        (F.col("start") + F.col("line_no")).alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"), "upload_id", "line_no")
     .write.mode("overwrite").parquet(target))
    return spark.read.parquet(target).select(
        F.col("upload_id").cast("long"), F.col("line_no").cast("int"),
        F.col("value").cast("string").alias("value"))


DASHBOARD_STORE_SCHEMA = "line_no int, Time double, Amount double, Prediction double"


def latest_complete_upload(spark: SparkSession, data_dir: str) -> int:
    """The most recently posted upload whose header names every required column."""
    verdicts = up.upload_validation(tables.uploads(spark, data_dir), tables.upload_lines(spark, data_dir))
    row = (verdicts.filter(F.col("accepted")).join(tables.uploads(spark, data_dir).select("upload_id", "uploaded_at"),
                                                   "upload_id")
           .orderBy(F.col("uploaded_at").desc(), F.col("upload_id").desc()).select("upload_id").first())
    if row is None:
        raise ValueError("no upload names every required column")
    return int(row["upload_id"])


def dashboard_upload_run(spark: SparkSession, data_dir: str, upload_id: int | None = None, model_id: int = 1,
                         store: str | None = None) -> DataFrame:
    """Upload-and-analyse: empty the store, publish the upload's rows, stream-score them, serve the store.

    Without an ``upload_id`` the most recently posted complete upload is analysed. The alerts are
    returned, and served to the dashboard as JSON lines in the folder ``feed_path(store)``.
    """
    from txnguard.operators.persistence import load_model, save_model
    from txnguard.streaming.jobs import new_outputs
    from txnguard.streaming.scoring import read_stream_alerts, run_stream_scoring
    from txnguard.streaming.topics import read_topic_stream

    store = store or work_path(spark, "dashboard", "alerts")
    spark.createDataFrame([], DASHBOARD_STORE_SCHEMA).write.mode("overwrite").parquet(store)
    dashboard_feed(spark, store).select("record").write.mode("overwrite").text(feed_path(store))
    if upload_id is None:
        upload_id = latest_complete_upload(spark, data_dir)
    lines = tables.upload_lines(spark, data_dir).filter(F.col("upload_id") == F.lit(int(upload_id)))
    hdr = up.headers(up.clean_lines(lines)).first()
    if hdr is None:
        raise ValueError(f"upload {upload_id} has no header line")
    if hdr["missing"] is not None:
        raise ValueError(f"upload {upload_id} lacks required columns: {hdr['missing']}")
    topic = fresh_path(spark, "topics", f"upload_{upload_id}")
    publish_upload(spark, data_dir, upload_id, topic_dir=topic)
    model_path = fresh_path(spark, "models", f"dashboard_{model_id}")
    save_model(spark, load_fixed_model(spark, data_dir, model_id), model_path)
    model = load_model(spark, model_path)
    outputs = new_outputs(spark, f"dashboard_{upload_id}")
    run_stream_scoring(spark, read_topic_stream(spark, folder=topic), model, outputs)
    alerts = read_stream_alerts(spark, outputs.alerts).select(
        F.col("offset").cast("int").alias("line_no"), "Time", "Amount", "Prediction")
    alerts.write.mode("overwrite").parquet(store)
    dashboard_feed(spark, store).select("record").write.mode("overwrite").text(feed_path(store))
    return spark.read.schema(DASHBOARD_STORE_SCHEMA).parquet(store)


def feed_path(store: str) -> str:
    """Folder of the JSON lines that the dashboard loads."""
    return store.rstrip("/") + "_feed"


def dashboard_feed(spark: SparkSession, store: str) -> DataFrame:
    """The dashboard store as JSON records, one per alert."""
    alerts = spark.read.schema(DASHBOARD_STORE_SCHEMA).parquet(store)
    return alerts.select("line_no", F.to_json(F.struct("Time", "Amount", "Prediction")).alias("record"))
