"""History store round trips: typed read-back and idempotent appends."""

from __future__ import annotations

from offer_rows import RAW_DDL, raw_row
from pyspark.sql import DataFrameWriter

from stowlens.sources.store import OFFERS, HistoryStore


def test_retried_append_adds_nothing_and_keeps_types(spark, scratch_dir):
    store = HistoryStore(spark, scratch_dir)
    first = spark.createDataFrame([raw_row(run_id="000000000123", raw_size_text="5x5"),
                                   raw_row(run_id="000000000123", raw_size_text="5x5")], RAW_DDL)
    second = spark.createDataFrame([raw_row(run_id="abcdefabcdef", raw_size_text="9x9")], RAW_DDL)
    store.append(OFFERS, first)
    store.append(OFFERS, second)
    store.append(OFFERS, second)
    store.append(OFFERS, spark.createDataFrame([], RAW_DDL))
    back = store.read(OFFERS)
    assert back.schema.simpleString() == spark.createDataFrame([], RAW_DDL).schema.simpleString()
    rows = sorted((r.run_id, r.raw_size_text) for r in back.collect())
    assert rows == [("000000000123", "5x5"), ("000000000123", "5x5"), ("abcdefabcdef", "9x9")]


def test_partitions_are_written_without_a_sort(spark, scratch_dir, monkeypatch):
    name, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    before = spark.conf.get(name)
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: (seen.append(int(spark.conf.get(name))), write(self, path)))
    rows = [raw_row(run_id=f"{i % 7:012d}", raw_size_text=str(i)) for i in range(50)]
    store = HistoryStore(spark, scratch_dir)
    store.append(OFFERS, spark.createDataFrame(rows, RAW_DDL).coalesce(1))
    assert seen[0] > 0 and spark.conf.get(name) == before
    assert sorted((r.run_id, r.raw_size_text) for r in store.read(OFFERS).collect()) == sorted((f"{i % 7:012d}", str(i)) for i in range(50))
