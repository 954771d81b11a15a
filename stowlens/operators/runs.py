"""The run ledger: current run states, completed runs and baseline selection.

Run records are appended (a ``running`` record, later a ``completed`` one), so a
run's state is its latest record. The ledger holds one row per run and stays
small; offer history is touched only through per-run aggregates, which Spark
computes with partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowlens import schemas
from stowlens.functions.text import utc_date

COMPLETED = "completed"
RUNNING = "running"
FULL = "full_universe"
SAMPLED = "sampled_universe"


def run_ledger(records: DataFrame) -> DataFrame:
    """One row per run: its latest record by completed_at (NULLs last).

    Exact copies count once; distinct records that tie go to the greatest status,
    then the greatest notes.
    """
    w = Window.partitionBy("run_id").orderBy(
        F.col("completed_at").desc_nulls_last(),
        F.col("status").desc_nulls_last(),
        F.col("notes").desc_nulls_last(),
    )
    return (
        records.select(*schemas.RUN_COLUMNS)
        .withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .drop("_rn")
    )


def closing_times(records: DataFrame) -> DataFrame:
    """When each run first completed: ``run_id, closed_at``."""
    return records.where((F.col("status") == COMPLETED) & F.col("completed_at").isNotNull()).groupBy("run_id").agg(
        F.min("completed_at").alias("closed_at"))


def completed_runs(ledger: DataFrame, mode: str = FULL, exclude: str | None = None,
                   limit: int | None = None) -> DataFrame:
    """Completed runs of a mode, newest first, with rank 1, 2, ..."""
    runs = ledger.where((F.col("status") == COMPLETED) & (F.col("crawl_mode") == mode))
    if exclude is not None:
        runs = runs.where(F.col("run_id") != exclude)
    w = Window.orderBy(F.col("completed_at").desc_nulls_last(), F.col("run_id").asc())
    ranked = runs.withColumn("rank", F.row_number().over(w).cast("bigint"))
    if limit is not None:
        ranked = ranked.where(F.col("rank") <= limit)
    return ranked


def history_run_dates(history: DataFrame) -> DataFrame:
    """Distinct (run_id, scrape_date) pairs of the offer history."""
    return history.select("run_id", "scrape_date").distinct()


def baselines(ledger: DataFrame, current: DataFrame, run_dates: DataFrame) -> DataFrame:
    """Baseline run of each current run.

    ``current`` has ``run_id, crawl_mode, requested_at``. A candidate is another
    completed run of the same mode, completed before the current run was requested,
    with history rows, none dated on the current run's UTC request date. The
    baseline is the candidate with the greatest completed_at. Returns
    ``run_id, previous_run_id`` with one row per current run (NULL when none).

    Candidates are numbered by completion. One window finds how many were complete when a
    run was requested; of those only the last are looked at, one more than there are runs
    with rows on the run's date, so the work grows with the number of runs.
    """
    dates = run_dates.select("run_id", "scrape_date").distinct()
    order = Window.partitionBy("crawl_mode").orderBy("completed_at", "run_id")
    candidates = ledger.where((F.col("status") == COMPLETED) & F.col("completed_at").isNotNull()).join(
        dates, "run_id", "left_semi").select("crawl_mode", "completed_at", F.col("run_id").alias("previous_run_id"),
                                             F.row_number().over(order).alias("place"))
    requests = current.select("run_id", "crawl_mode", "requested_at", utc_date("requested_at").alias("scrape_date"))
    none = F.lit(None)
    events = requests.select("crawl_mode", F.col("requested_at").alias("at"), F.lit(0).alias("place"), "run_id", "scrape_date").unionByName(
        candidates.select("crawl_mode", F.col("completed_at").alias("at"), "place", none.cast("string").alias("run_id"), none.cast("date").alias("scrape_date")))
    # At equal times the request sorts first: a baseline was complete before it.
    so_far = Window.partitionBy("crawl_mode").orderBy("at", "place").rowsBetween(Window.unboundedPreceding, 0)
    busy = dates.groupBy("scrape_date").agg(F.count("*").alias("busy"))
    asked = events.withColumn("complete", F.max("place").over(so_far)).where(F.col("run_id").isNotNull() & (F.col("complete") > 0)).join(
        busy, "scrape_date", "left")
    first = F.greatest(F.lit(1), F.col("complete") - F.coalesce("busy", F.lit(0)) - 1)  # one more, for the run itself
    looked_at = asked.withColumn("place", F.explode(F.sequence(first.cast("int"), "complete"))).join(candidates, ["crawl_mode", "place"]).where(
        F.col("previous_run_id") != F.col("run_id"))
    best = looked_at.join(dates.withColumnRenamed("run_id", "previous_run_id"), ["previous_run_id", "scrape_date"], "left_anti").groupBy("run_id").agg(
        F.max_by("previous_run_id", "place").alias("previous_run_id"))
    return current.select("run_id").join(best, "run_id", "left")


def runs_with_history(ledger: DataFrame, run_dates: DataFrame, mode: str | None = None) -> DataFrame:
    """Ledger states of completed runs that have offer history rows."""
    runs = ledger.where(F.col("status") == COMPLETED)
    if mode is not None:
        runs = runs.where(F.col("crawl_mode") == mode)
    return runs.join(run_dates.select("run_id").distinct(), "run_id", "left_semi")


def latest_report_run(ledger: DataFrame, run_dates: DataFrame) -> DataFrame:
    """The latest completed full run that has history rows (one row or none)."""
    runs = runs_with_history(ledger, run_dates, FULL)
    return runs.orderBy(F.col("completed_at").desc(), F.col("run_id").asc()).limit(1)


def new_run(ledger: DataFrame, sitemaps: DataFrame) -> DataFrame:
    """The run whose state is running and that has sitemap documents."""
    return ledger.where(F.col("status") == RUNNING).join(
        sitemaps.select("run_id").distinct(), "run_id", "left_semi"
    )


# DuckDB SQL stating what the ledger operators return (tables registered as views
# under their names); the tests compare the Spark jobs with it.

RUN_STATES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY run_id
    ORDER BY completed_at DESC NULLS LAST, status DESC NULLS LAST, notes DESC NULLS LAST) AS rn
  FROM crawl_run_log)
WHERE rn = 1
"""

COMPLETED_FULL_RUNS_SQL = f"""
WITH ledger AS ({RUN_STATES_SQL})
SELECT *, CAST(row_number() OVER (ORDER BY completed_at DESC, run_id) AS BIGINT) AS rank
FROM ledger
WHERE status = 'completed' AND crawl_mode = 'full_universe'
"""

LATEST_COMPLETED_FULL_RUN_SQL = f"""
SELECT * EXCLUDE (rank) FROM ({COMPLETED_FULL_RUNS_SQL}) WHERE rank = 1
"""

NEW_RUN_BASELINE_SQL = f"""
WITH ledger AS ({RUN_STATES_SQL}),
cur AS (
  SELECT * FROM ledger
  WHERE status = 'running' AND run_id IN (SELECT run_id FROM sitemap_docs)),
run_dates AS (SELECT DISTINCT run_id, scrape_date FROM unit_offer_history),
candidates AS (
  SELECT c.run_id, p.run_id AS previous_run_id, p.completed_at
  FROM cur c
  JOIN ledger p
    ON p.crawl_mode = c.crawl_mode AND p.status = 'completed' AND p.run_id <> c.run_id
   AND p.completed_at < c.requested_at
  WHERE p.run_id IN (SELECT run_id FROM run_dates)
    AND NOT EXISTS (
      SELECT 1 FROM run_dates d
      WHERE d.run_id = p.run_id AND d.scrape_date = CAST(timezone('UTC', c.requested_at) AS DATE)))
SELECT c.run_id, arg_max(k.previous_run_id, k.completed_at) AS previous_run_id
FROM cur c LEFT JOIN candidates k ON k.run_id = c.run_id
GROUP BY c.run_id
"""

REPORT_RUN_SQL = f"""
WITH ledger AS ({RUN_STATES_SQL})
SELECT run_id FROM ledger
WHERE status = 'completed' AND crawl_mode = 'full_universe'
  AND run_id IN (SELECT run_id FROM unit_offer_history)
ORDER BY completed_at DESC, run_id
LIMIT 1
"""

REPORT_RUN_SNAPSHOT_SQL = f"""
SELECT DISTINCT * FROM unit_offer_history
WHERE run_id = ({REPORT_RUN_SQL})
"""
