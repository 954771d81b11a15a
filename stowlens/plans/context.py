"""Shared building blocks of the jobs: the ledger, the report run and normalized runs.

A dataset folder holds the stored tables as ``<name>.parquet``. Run parameters
(the report run, a baseline) are single run ids resolved from the small run
ledger; offer rows are only ever filtered by them, so each filter reaches the
Parquet scan as a pushed predicate.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stowlens import schemas
from stowlens.operators import runs as R
from stowlens.operators.normalize import normalize_offers, one_row_per_facility
from stowlens.operators.repeats import distinct_rows
from stowlens.session import materialize
from stowlens.sources import tables as T


#: Facilities that are sent to every task at most (some 100 bytes each).
MOST_SENT = 500_000


@dataclass
class Dataset:
    """The stored tables of one dataset folder, read lazily with declared schemas."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = T.read_table(self.spark, self.root, name)
        return self._cache[name]

    def replace(self, **tables: DataFrame) -> Dataset:
        """The same dataset with other rows in some tables."""
        return Dataset(self.spark, self.root, self._cache | tables)

    @property
    def history(self) -> DataFrame:
        return self.table("unit_offer_history")

    @property
    def registry(self) -> DataFrame:
        return self.table("facility_registry")

    @property
    def run_records(self) -> DataFrame:
        return self.table("crawl_run_log")

    @property
    def sitemaps(self) -> DataFrame:
        return self.table("sitemap_docs")

    @property
    def pages(self) -> DataFrame:
        return self.table("landed_pages")

    def ledger(self) -> DataFrame:
        return R.run_ledger(self.run_records)

    def run_dates(self) -> DataFrame:
        return R.history_run_dates(self.history)

    def distinct_history(self) -> DataFrame:
        """Offer history with exact repeats once."""
        return distinct_rows(self.history)

    def offers_of(self, runs: DataFrame) -> DataFrame:
        """The distinct raw offers of the runs in ``runs``, which has a row or more for each."""
        ids = F.broadcast(materialize(runs.select("run_id").distinct()))
        return distinct_rows(self.history.join(ids, "run_id", "left_semi").select(*self.history.columns))

    def run_offers(self, run_id: str) -> DataFrame:
        """One run's distinct raw offers (late rows included)."""
        return self.history.where(F.col("run_id") == F.lit(run_id)).distinct()

    def facilities(self) -> DataFrame:
        return one_row_per_facility(self.registry)

    def places(self) -> DataFrame:
        """The facilities to look up for each offer. They go to every task unless they are very
        many, so that offers need no shuffle and a facility with a large share of them no task
        of its own."""
        return F.broadcast(self.facilities()) if self.registry.count() <= MOST_SENT else self.facilities()

    def normalized_run(self, run_id: str | None) -> DataFrame:
        """Normalized offers of one stored run (empty for no run)."""
        if run_id is None:
            return self.spark.createDataFrame([], schemas.NORMALIZED_UNITS)
        return normalize_offers(self.run_offers(run_id), self.places())

    def normalized_history(self) -> DataFrame:
        return normalize_offers(self.distinct_history(), self.places())

    def report_run_id(self) -> str | None:
        """The latest completed full run that has history rows."""
        row = R.latest_report_run(self.ledger(), self.run_dates()).select("run_id").first()
        return row["run_id"] if row else None

    def report_pair(self) -> tuple[str | None, str | None]:
        """The report run and its baseline, resolved in one job."""
        ledger, run_dates = self.ledger(), self.run_dates()
        current = R.latest_report_run(ledger, run_dates)
        row = R.baselines(ledger, current, run_dates).first()
        return (row["run_id"], row["previous_run_id"]) if row else (None, None)

    def new_run_state(self) -> DataFrame:
        return R.new_run(self.ledger(), self.sitemaps)

    def waiting_runs(self) -> list[Row]:
        """The runs that have landed but were not processed, in order of request."""
        return self.new_run_state().orderBy("requested_at", "run_id").collect()

    def new_run_id(self) -> str | None:
        row = self.new_run_state().select("run_id").orderBy("run_id").first()
        return row["run_id"] if row else None

    def baseline_of(self, run_id: str | None) -> str | None:
        """The baseline run of a run in the ledger (None when it has none)."""
        if run_id is None:
            return None
        current = self.ledger().where(F.col("run_id") == F.lit(run_id))
        row = R.baselines(self.ledger(), current, self.run_dates()).first()
        return row["previous_run_id"] if row else None
