"""Exporting a run's tables in the dated folder layout.

Layout: ``<root>/<area>/<date>/<run_id>/<name>.<format>``, where the date is the
UTC date of the run's request time. Each output is a folder written by Spark; the
listing reports the rows read back from each folder with its schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stowlens.functions.text import utc_date
from stowlens.operators import deltas as D
from stowlens.operators import facilities as FAC
from stowlens.operators import summaries as S
from stowlens.plans.runjob import coverage, run_manifest


def _write(df: DataFrame, path: str, fmt: str) -> None:
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", "true").csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        writer.parquet(path)


def _count(spark, path: str, fmt: str, schema) -> int:
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true").option("multiLine", "true")
    return reader.format(fmt).load(path).count()


def export_new_run(nr, root: str) -> DataFrame:
    """Write the run's raw, processed and report tables and list them."""
    spark = nr.spark
    nr.keep_offers()
    run = nr.run_id
    date = nr.state.select(utc_date("requested_at").alias("d")).first()["d"].isoformat()
    previous = nr.ds.baseline_of(run)
    deltas = (D.weekly_deltas(nr.normalized, nr.ds.normalized_run(previous), run, previous)
              if previous else D.empty_deltas(spark))
    failures = nr.failures
    cov = coverage(spark, FAC.COMPANIES, nr.discovered, nr.chosen, nr.raw_units, failures)
    manifest = run_manifest(run, nr.state, nr.sitemaps, nr.discovery_ok, failures)
    summary = S.snapshot_summary(S.priced(nr.normalized))
    outputs = [
        ("raw", "raw_unit_snapshots", "csv", nr.raw_units),
        ("raw", "raw_unit_snapshots", "parquet", nr.raw_units),
        ("processed", "normalized_unit_snapshots", "csv", nr.normalized),
        ("processed", "normalized_unit_snapshots", "parquet", nr.normalized),
        ("processed", "facility_universe", "parquet", nr.universe),
        ("processed", "latest_snapshot_summary", "parquet", summary),
        ("processed", "weekly_deltas", "parquet", deltas),
        ("reports", "facility_universe", "csv", nr.universe),
        ("reports", "latest_snapshot_summary", "csv", summary),
        ("reports", "weekly_deltas", "csv", deltas),
        ("reports", "coverage_summary", "csv", cov),
    ]
    if failures.limit(1).count() > 0:
        outputs.append(("reports", "scrape_failures", "csv", failures))
    outputs.append(("reports", "run_manifest", "json", manifest))
    listing = []
    for area, name, fmt, df in outputs:
        path = f"{root.rstrip('/')}/{area}/{date}/{run}/{name}.{fmt}"
        _write(df, path, fmt)
        listing.append((area, name, fmt, path, _count(spark, path, fmt, df.schema)))
    return spark.createDataFrame(listing, "area string, name string, format string, path string, row_count bigint")

