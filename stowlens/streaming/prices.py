"""Following every unit's price as pages land, week after week.

A micro-batch first gives the pages in it, and no others, their offers again, from all that
has landed of each page in its run. Then the price changes of the units on those pages, now or
before, are computed again from the units' prices in all runs. Each page and each unit has the
result of the last batch that touched it, so a page that arrives late corrects earlier changes,
and the order and size of the batches make no difference. All state is in the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stowlens import schemas
from stowlens.functions.text import round_scaled_even, utc_date
from stowlens.operators import extract as X
from stowlens.operators.facilities import parse_facility_url
from stowlens.operators.normalize import derive_offer_columns
from stowlens.session import materialize
from stowlens.sources.pages import PAGE_FACTS, page_facts
from stowlens.streaming.batches import BatchTables, landing_files

PAGE = ["run_id", "company", "source_url"]
STARTS_SCHEMA = "run_id string, fetched_at timestamp, batch_id bigint"
PAGES_SCHEMA = "run_id string, company string, source_url string, batch_id bigint"
PRICES_SCHEMA = "run_id string, company string, source_url string, facility_id string, unit_key string, price double, batch_id bigint"
UNITS_SCHEMA = "unit_key string, batch_id bigint"
CHANGES_SCHEMA = ("unit_key string, run_id string, company string, facility_id string, previous_run_id string, previous_price double, "
                  "price double, price_change double, batch_id bigint")


class PriceStreamSink(BatchTables):
    """The tables of the price stream: page facts, unit prices and price changes, and which
    batch gave each page and each unit its newest result."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Store one batch's pages, then the new prices on them and the changes that follow."""
        pages = batch.where(parse_facility_url(F.col("company"), F.col("source_url"))["matched"])
        self._write(page_facts(pages), "page_facts", batch_id, "run_id")
        self._write(pages.groupBy("run_id").agg(F.min("fetched_at").alias("fetched_at")), "run_starts", batch_id)
        # One row per run: runs are few, and offers are only read for those in the batch.
        starts = self._starts(batch_id).collect()
        in_batch = [r.run_id for r in starts if r.last_batch == batch_id]

        facts = self._upto("page_facts", StructType([*PAGE_FACTS.fields, StructField("batch_id", LongType())]), batch_id).where(
            F.col("run_id").isin(in_batch))
        touched = materialize(facts.where(F.col("batch_id") == batch_id).select(*PAGE).distinct())
        facts = materialize(facts.drop("batch_id").join(touched, PAGE, "left_semi").dropDuplicates(X.PAGE_KEYS))
        before = self._newest("prices", PRICES_SCHEMA, "pages", PAGES_SCHEMA, PAGE, batch_id - 1).join(touched, PAGE, "left_semi")
        self._write(page_prices(facts), "prices", batch_id)
        self._write(touched, "pages", batch_id)

        now = self._upto("prices", PRICES_SCHEMA, batch_id)
        units = now.where(F.col("batch_id") == batch_id).select("unit_key").union(before.select("unit_key")).distinct()
        if _reordered(starts, self._starts(batch_id - 1).collect()):
            units = now.select("unit_key").distinct()
        units = materialize(units)
        prices = self._newest("prices", PRICES_SCHEMA, "pages", PAGES_SCHEMA, PAGE, batch_id).join(units, "unit_key", "left_semi")
        self._write(price_changes(prices, self._starts(batch_id)), "changes", batch_id)
        self._write(units, "units", batch_id)  # last: readers follow this table

    def changes(self) -> DataFrame:
        """Every price change so far."""
        return self._newest("changes", CHANGES_SCHEMA, "units", UNITS_SCHEMA, ["unit_key"]).drop("batch_id")

    def _upto(self, name: str, schema, batch_id: int | None) -> DataFrame:
        """A table as it was after a batch, also while that batch is processed again."""
        rows = self._read(name, schema)
        return rows if batch_id is None else rows.where(F.col("batch_id") <= batch_id)

    def _newest(self, name: str, schema: str, results: str, results_schema: str, keys: list[str], batch_id: int | None = None) -> DataFrame:
        newest = self._upto(results, results_schema, batch_id).groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
        return self._upto(name, schema, batch_id).join(newest, [*keys, "batch_id"], "left_semi")

    def _starts(self, batch_id: int) -> DataFrame:
        return self._upto("run_starts", STARTS_SCHEMA, batch_id).groupBy("run_id").agg(
            F.min("fetched_at").alias("started_at"), F.max("batch_id").alias("last_batch"))


def _reordered(now: list, before: list) -> bool:
    """Whether an early page that came late has moved a run past another."""
    order = lambda runs: [r.run_id for r in sorted(runs, key=lambda r: (r.started_at, r.run_id))]
    known = {r.run_id for r in before}
    return [run for run in order(now) if run in known] != order(before)


def page_prices(facts: DataFrame) -> DataFrame:
    """The lowest price of each unit on each page, read from the variant that its run prefers."""
    dates = facts.groupBy("run_id").agg(utc_date(F.min("fetched_at")).alias("scrape_date"))
    embedded = X.embedded_units(facts, dates)
    chosen = X.choose_page_variant(facts, embedded, page=tuple(PAGE))
    urls = facts.select("company", "source_url").distinct()
    offers = derive_offer_columns(X.extract_raw_units(urls, chosen, embedded, X.card_units(facts, dates)))
    return offers.where("best_visible_price_monthly is not null").groupBy(*PAGE, "facility_id", "unit_key").agg(
        F.min("best_visible_price_monthly").alias("price"))


def price_changes(prices: DataFrame, starts: DataFrame) -> DataFrame:
    """Where a unit's lowest price differs from that in the last earlier run that has one."""
    per_run = prices.groupBy("unit_key", "run_id").agg(
        F.min("company").alias("company"), F.min("facility_id").alias("facility_id"), F.min("price").alias("price"))
    runs = Window.partitionBy("unit_key").orderBy("started_at", "run_id")
    return per_run.join(starts, "run_id").select(
        "unit_key", "run_id", "company", "facility_id", F.lag("run_id").over(runs).alias("previous_run_id"),
        F.lag("price").over(runs).alias("previous_price"), "price",
    ).where("price != previous_price").withColumn("price_change", round_scaled_even(F.col("price") - F.col("previous_price"), 4))


def start_following(pages: DataFrame, sink: PriceStreamSink, checkpoint: str):
    """Start following a stream of landed pages (available-now trigger)."""
    return pages.writeStream.foreachBatch(sink.process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def landed_page_stream(spark, *paths: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """The pages landing in several folders, as one stream."""
    streams = [landing_files(spark, path, schemas.LANDED_PAGES, max_files_per_trigger) for path in paths]
    stream = streams[0]
    for other in streams[1:]:
        stream = stream.unionByName(other)
    return stream
