"""Price changes followed over a stream of landed pages."""

from __future__ import annotations

import datetime as dt

from landed import landed_runs
from pyspark.sql import functions as F

from stowlens.streaming.prices import PriceStreamSink, landed_page_stream, start_following

WEEKS = {
    "ccc": {"11": {"5x5": 40, "5x10": 70}, "12": {"5x5": 50}},
    "aaa": {"11": {"5x5": 45, "5x10": 70}, "12": {}},
    "bbb": {"11": {"5x5": 45, "5x10": 65}, "12": {"5x5": 55}, "13": {"5x5": 30}},
}
CHANGES = [("aaa", "11", "ccc", 40.0, 45.0, 5.0), ("bbb", "11", "aaa", 70.0, 65.0, -5.0), ("bbb", "12", "ccc", 50.0, 55.0, 5.0)]


def _found(sink):
    return sorted((r.run_id, r.facility_id, r.previous_run_id, r.previous_price, r.price, r.price_change) for r in sink.changes().collect())


def test_late_and_replaced_pages_correct_earlier_changes(spark, scratch_dir):
    pages = landed_runs(spark, WEEKS).pages
    sink = PriceStreamSink(spark, scratch_dir)
    late = (F.col("run_id") == "aaa") & F.col("source_url").like("%/11.html")
    other = pages.withColumn("source_url", F.lit("https://www.stowhouse.example/about"))
    sink.process(pages.where(~late).unionByName(other), 0)
    assert _found(sink) == [("bbb", "11", "ccc", 40.0, 45.0, 5.0), ("bbb", "11", "ccc", 70.0, 65.0, -5.0), CHANGES[2]]
    for _ in range(2):  # the second time as after a restart
        sink.process(pages.where(late), 1)
        assert _found(sink) == CHANGES
    again = pages.where("run_id = 'bbb' and source_url like '%/12.html'").withColumn("fetched_at", F.col("fetched_at") + F.expr("interval 1 hour"))
    sink.process(again.withColumn("html", F.replace("html", F.lit('"55"'), F.lit('"50"'))), 2)
    assert _found(sink) == CHANGES[:2]


def test_a_run_that_turns_out_to_be_older_moves_all_its_changes(spark, scratch_dir):
    pages = landed_runs(spark, {"aaa": {"11": {"5x5": 40}, "12": {"5x5": 10}}, "bbb": {"11": {"5x5": 45}}}).pages
    sink = PriceStreamSink(spark, scratch_dir)
    sink.process(pages, 0)
    assert _found(sink) == [("bbb", "11", "aaa", 40.0, 45.0, 5.0)]
    first = pages.where("run_id = 'bbb'").withColumns({"source_url": F.replace("source_url", F.lit("/11."), F.lit("/14.")),
                                                       "fetched_at": F.lit(dt.datetime(2026, 1, 1))})
    sink.process(first, 1)
    assert _found(sink) == [("aaa", "11", "bbb", 45.0, 40.0, -5.0)]


def test_stream_goes_on_after_a_stop(spark, scratch_dir):
    pages = landed_runs(spark, WEEKS).pages
    folders = [f"{scratch_dir}/landed", f"{scratch_dir}/later"]
    sink = PriceStreamSink(spark, f"{scratch_dir}/sink")
    for part in ("run_id = 'bbb'", "run_id != 'bbb'"):
        for folder, odd in zip(folders, (0, 1)):
            pages.where(part).where(F.pmod(F.hash("source_url"), F.lit(2)) == odd).coalesce(1).write.mode("append").parquet(folder)
        start_following(landed_page_stream(spark, *folders), sink, f"{scratch_dir}/checkpoint").awaitTermination()
    assert _found(sink) == CHANGES
