"""Streaming jobs: many batches, repeats across batches and a restart give the
batch result."""

from __future__ import annotations

import os

from landed import landed_runs
from pyspark.sql import functions as F

from stowlens import schemas
from stowlens.operators import extract as X
from stowlens.plans.context import Dataset
from stowlens.plans.newrun import NewRun
from stowlens.sources.tables import read_table
from stowlens.streaming.pages import PageStreamSink, start_extracting


def _multiset(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def _split_into_files(df, folder, parts, extra=None):
    """Write `df` as `parts` files, one per write, so a file stream sees several batches."""
    for i in range(parts):
        chunk = df.where(F.pmod(F.hash(*df.columns[:3]), F.lit(parts)) == i)
        if extra is not None and i == parts - 1:
            chunk = chunk.unionByName(extra)
        chunk.coalesce(1).write.mode("append").parquet(folder)


def test_page_stream_matches_batch_extraction(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    ds = Dataset(spark, root)
    nr = NewRun(ds)
    pages = read_table(spark, root, "landed_pages").orderBy("fetched_at")
    src = os.path.join(scratch_dir, "pages")
    # Static pages first, rendered copies later, in separate files.
    pages.where(~F.col("rendered")).coalesce(1).write.mode("append").parquet(src)
    sink = PageStreamSink(spark, os.path.join(scratch_dir, "sink"), nr.discovered, X.run_dates(ds.ledger()))
    ckpt = os.path.join(scratch_dir, "ckpt")
    start_extracting(spark, src, sink, ckpt).awaitTermination()
    pages.where(F.col("rendered")).coalesce(1).write.mode("append").parquet(src)
    start_extracting(spark, src, sink, ckpt).awaitTermination()
    assert _multiset(sink.offers(), schemas.RAW_COLUMNS) == _multiset(nr.raw_units, schemas.RAW_COLUMNS)
    cols = ["company", "facility_id", "source_url", "error", "discovery_order"]
    assert _multiset(sink.failures(), cols) == _multiset(nr.failures, cols)


def test_page_stream_drops_replaced_results(spark, scratch_dir):
    ds = landed_runs(spark, {"aaa": {"11": {"5x5": 40}, "12": {"5x5": 50, "5x10": 70}, "13": {}}})
    nr = NewRun(ds, "aaa")
    sink = PageStreamSink(spark, scratch_dir, nr.discovered, X.run_dates(ds.ledger()))
    seen = lambda df, column: sorted((r.facility_id, r[column]) for r in df.collect())
    failed = ds.pages.withColumns({"html": F.lit(None).cast("string"), "error": F.lit("timeout")})
    later = lambda df, days: df.withColumn("fetched_at", F.col("fetched_at") + F.make_dt_interval(F.lit(days)))
    sink.process(failed.where("source_url not like '%/13.html'"), 0)
    assert seen(sink.failures(), "error") == [("11", "timeout"), ("12", "timeout"), ("13", "page not landed")]
    sink.process(later(ds.pages, 1), 1)
    assert seen(sink.offers(), "raw_size_text") == [("11", "5x5"), ("12", "5x10"), ("12", "5x5")] and sink.failures().count() == 0
    emptied = later(ds.pages.where("source_url like '%/12.html'"), 2).withColumn("html", F.lit("<html></html>"))
    for _ in range(2):  # the second time as after a restart
        sink.process(emptied, 2)
        assert seen(sink.offers(), "raw_size_text") == [("11", "5x5")] and sink.failures().count() == 0
