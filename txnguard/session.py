"""Session set-up and the shared working folder.

Jobs that write tables (alerts, quarantine, saved models, stream checkpoints) put
them under one shared folder. On a cluster that folder is the one the cluster
names in ``spark.checkpoint.dir`` (or ``txnguard.work.dir``); only a local
session without either setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "txnguard.work.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "txnguard") -> SparkSession:
    """A local session tuned for small inputs: AQE on, UI off, Arrow on."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only for a local session without it."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = _conf(spark, "spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc._jsc.sc().getCheckpointDir().get()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints and job outputs"
        )
    folder = tempfile.mkdtemp(prefix="txnguard-ckpt-")
    sc.setCheckpointDir(folder)
    return sc._jsc.sc().getCheckpointDir().get()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for the tables jobs write: ``txnguard.work.dir`` or the checkpoint folder."""
    configured = _conf(spark, WORK_DIR_CONF)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/txnguard"


def work_path(spark: SparkSession, *parts: str) -> str:
    """A stable path under the shared folder, for tables that later runs replace."""
    return "/".join([work_dir(spark)] + [p.strip("/") for p in parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A path no earlier run used, for one run's private outputs."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this library wrote (used only on paths it created in the same run)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def default_parallelism(spark: SparkSession) -> int:
    return int(os.environ.get("TXNGUARD_PARALLELISM", spark.sparkContext.defaultParallelism))
