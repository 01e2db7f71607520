"""Message topics: Kafka when a broker is given, otherwise a topic folder.

A topic folder holds Parquet files with the Kafka source's columns (key, value,
topic, partition, offset, timestamp, timestampType), so the same decoding and
scoring code reads either. Offline, the folder stands in for the broker; the
Kafka path needs the spark-sql-kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def _stream_path(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file source path for a folder, or for a single Parquet file (as a one-file glob)."""
    if _is_file(spark, path):
        parent = path.rstrip("/").rsplit("/", 1)[0]
        return path[:-1] + "[" + path[-1] + "]", parent
    return path, None


def read_topic_stream(
    spark: SparkSession,
    folder: str | None = None,
    bootstrap_servers: str | None = None,
    topic: str = "card-payments",
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = False,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a topic as a stream, from ``starting_offsets``, tolerating lost offsets by default."""
    if bootstrap_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .option("failOnDataLoss", str(bool(fail_on_data_loss)).lower())
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
        return reader.load()
    if folder is None:
        raise ValueError("give a topic folder or Kafka bootstrap servers")
    if starting_offsets not in ("earliest",):
        raise ValueError("a topic folder is read from its earliest message; use Kafka for other offsets")
    path, base = _stream_path(spark, folder)
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if base:
        reader = reader.option("basePath", base)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def read_topic_batch(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(TOPIC_SCHEMA).parquet(folder)


def publish(spark: SparkSession, messages: DataFrame, folder: str | None = None,
            bootstrap_servers: str | None = None, topic: str = "card-payments",
            partitions: int | None = None, mode: str = "overwrite") -> None:
    """Bulk-publish a ``value`` column (text or bytes) as unkeyed messages, without pacing.

    For a folder, each message gets the topic's columns: partition = the Spark
    partition that wrote it and offset = its position within that partition,
    so (partition, offset) identifies it as in Kafka.
    """
    value = F.col("value").cast("binary")
    if bootstrap_servers:
        (messages.select(F.lit(None).cast("binary").alias("key"), value.alias("value"))
         .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
        return
    if folder is None:
        raise ValueError("give a topic folder or Kafka bootstrap servers")
    src = messages if partitions is None else messages.repartition(partitions)
    pid = F.spark_partition_id()
    mid = F.monotonically_increasing_id()
    out = src.select(
        F.lit(None).cast("binary").alias("key"),
        value.alias("value"),
        F.lit(topic).alias("topic"),
        pid.cast("int").alias("partition"),
        mid.bitwiseAND(F.lit((1 << 33) - 1)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    out.write.mode(mode).parquet(folder)
