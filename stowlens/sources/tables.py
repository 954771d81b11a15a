"""Reading the stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowlens import schemas


STORED = schemas.TABLES | schemas.WAITING_TABLES | {"facility_versions": schemas.FACILITY_VERSIONS}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table of a dataset folder with its declared schema."""
    schema = STORED[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def offer_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "unit_offer_history")


def facility_registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "facility_registry")


def run_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crawl_run_log")


def sitemap_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sitemap_docs")


def landed_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_pages")


def sql_over_tables(spark: SparkSession, root: str, query: str, **args) -> DataFrame:
    """Run parameterized SQL over the stored tables of a dataset folder.

    Each table is registered as a temporary view under its own name (read with its
    declared schema); named parameters are bound with Spark's ``:name`` markers, so
    values are never spliced into the SQL text.
    """
    for name in schemas.TABLES:
        read_table(spark, root, name).createOrReplaceTempView(name)
    return spark.sql(query, args=args or None)
