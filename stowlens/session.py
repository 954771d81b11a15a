"""Session helpers: recommended settings and the shared work folder.

Jobs that must cut lineage or stage a table write under the folder the cluster
names in ``spark.checkpoint.dir``. On a cluster that setting must point at shared
storage; only a local session without it gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    # Noting the Python line of every column expression takes longer than planning most jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "stowlens",
                  driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for."""
    builder = SparkSession.builder.master(master).appName(app).config("spark.driver.memory", driver_memory)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh private folder, which is then
    registered as its checkpoint folder; a cluster session without it is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stowlens jobs")
    folder = tempfile.mkdtemp(prefix="stowlens-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared work area for one job's outputs."""
    return f"{checkpoint_root(spark)}/stowlens/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Cut a DataFrame's lineage by writing it as a Parquet table under the shared
    checkpoint folder and reading it back.

    Used for intermediate results that several later steps read: they are computed
    once (a single write job), and an executor loss afterwards never replays their
    lineage.
    """
    spark = df.sparkSession
    path = new_work_path(spark, "stage")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
