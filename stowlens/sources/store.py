"""The history store: Parquet tables on shared storage, written run by run.

Fact tables are partitioned by run (offers also by scrape date) and written with
dynamic partition overwrite, so writing a run again replaces exactly that run's
partitions: a retried or restarted run adds no rows and touches no other run.
Readers always apply the declared schema, so partition
values such as run ids keep their text type.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stowlens import schemas

OFFERS = "unit_offer_history"
NORMALIZED = "normalized_unit_snapshots"
DELTAS = "weekly_deltas"
RUN_LOG = "crawl_run_log"
QUARANTINE = "offer_quarantine"

PARTITIONS = {
    OFFERS: ["scrape_date", "run_id"],
    NORMALIZED: ["scrape_date", "run_id"],
    DELTAS: ["run_id"],
    RUN_LOG: ["run_id"],
    QUARANTINE: ["reason"],
}

SCHEMAS = {
    OFFERS: schemas.RAW_UNITS,
    NORMALIZED: schemas.NORMALIZED_UNITS,
    DELTAS: schemas.WEEKLY_DELTAS,
    RUN_LOG: schemas.CRAWL_RUNS,
}


#: Partitions that one task writes side by side; with more, it sorts the rows of the others.
OPEN_FILES = 200
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_setting = Lock()


@contextmanager
def unsorted_writes(spark: SparkSession):
    """Within this block, partitioned writes put each row straight into its partition's file.

    By default Spark sorts all rows of a task by partition first, and spills what its memory
    can't hold. The session's own setting is back in place afterwards.
    """
    with _setting:
        before = spark.conf.get(_OPEN_FILES_SETTING)
        spark.conf.set(_OPEN_FILES_SETTING, str(OPEN_FILES))
        try:
            yield
        finally:
            spark.conf.set(_OPEN_FILES_SETTING, before)


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write rows into `path`, replacing only the partitions present in `df`.

    An empty input writes nothing and changes nothing.
    """
    with unsorted_writes(df.sparkSession):
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(path)
        )


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned table back with its declared schema (empty if absent)."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


@dataclass
class HistoryStore:
    """A store root on shared storage holding the history tables."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def append(self, table: str, df: DataFrame) -> None:
        """Add one run's rows; a retry replaces that run's partitions."""
        write_partitions(df.select(*SCHEMAS[table].fieldNames()) if table in SCHEMAS else df,
                         self.path(table), PARTITIONS[table])

    def replace_runs(self, table: str, runs: dict[str, DataFrame]) -> None:
        """Write the rows of whole runs, each as its run's partition in place of what that held.

        A partitioned write sorts its rows by partition, which takes room for all of them; here
        they go from the query straight into their run's files.
        """
        def write(run_id: str, rows: DataFrame) -> None:
            folder = re.sub(r"[^\w.-]", lambda c: f"%{ord(c[0]):02X}", run_id, flags=re.ASCII)
            rows.drop("run_id").write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
                f"{self.path(table)}/run_id={folder}")

        with ThreadPoolExecutor(8) as pool:
            for done in [pool.submit(write, run_id, rows) for run_id, rows in runs.items()]:
                done.result()

    def read(self, table: str) -> DataFrame:
        return read_partitioned(self.spark, self.path(table), SCHEMAS[table])

    def report_path(self, date: str, run_id: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/reports/{date}/{run_id}/{name}"
