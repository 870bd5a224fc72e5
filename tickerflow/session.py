"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC session clock, AQE with skew-join
# splitting, and Arrow for the few pandas-backed steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Text scoring is CPU-heavy per row: keep post-shuffle stages from being
    # coalesced into a handful of tasks when the shuffled bytes are small.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32MB",
}

# Local runs: the driver JVM is the only executor, so give it the memory.
LOCAL_DRIVER_MEMORY = "16g"


def build_session(master: str = "local[*]", app: str = "tickerflow", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if master.startswith("local"):
        conf.setdefault("spark.driver.memory", LOCAL_DRIVER_MEMORY)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Jobs interpret instants in UTC; pin the session clock."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


# A row with its texts takes about twenty times its packed size while a task sorts it.
TASK_SIZES = {"spark.sql.files.maxPartitionBytes": "32m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}


# Spark joins small partitions of a shuffle, but does not split those that are too large to be sorted in memory.
LEAST_PARTITIONS = 96
FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def ensure_small_tasks(spark: SparkSession) -> None:
    """Tasks read so little at once that they can sort it in memory, unless the session has sizes of its own."""
    for key, size in TASK_SIZES.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, size)
    if spark.conf.get(FIRST_PARTITIONS, None) is None and int(spark.conf.get("spark.sql.shuffle.partitions")) < LEAST_PARTITIONS:
        spark.conf.set(FIRST_PARTITIONS, str(LEAST_PARTITIONS))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a shared file system); the library never
    invents a machine-local folder there.  In local mode, when nothing is
    set, a fresh folder is created and registered so tests can run.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        try:
            current = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            current = None
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return str(sc.getCheckpointDir() or current)
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tickerflow jobs")
    local = tempfile.mkdtemp(prefix="tickerflow-ckpt-")
    sc.setCheckpointDir(local)
    return str(sc.getCheckpointDir())


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to shared storage and read back: several branches of a job can use it without new work."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint root."""
    root = checkpoint_root(spark)
    path = os.path.join(root.replace("file:", "", 1) if root.startswith("file:") else root,
                        f"{purpose}-{uuid.uuid4().hex[:12]}")
    return path
