"""Named jobs over one dataset folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the stored tables (``crawl_run_log``,
``facility_registry``, ``unit_offer_history``, ``sitemap_docs``,
``landed_pages``) as ``<name>.parquet``.

The report run is the latest completed full run with stored offers; its baseline
is the most recent earlier completed run of the same mode with offers, none on the
report run's date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowlens import schemas
from stowlens.operators import deltas as D
from stowlens.operators import runs as R
from stowlens.operators import summaries as S
from stowlens.plans.context import Dataset
from stowlens.session import materialize, new_work_path

# ----------------------------------------------------------------- normalization


def _with_distinct_raw(spark: SparkSession, root: str, step) -> DataFrame:
    ds = Dataset(spark, root)
    return step(ds.distinct_history())


def normalize_units(spark: SparkSession, root: str) -> DataFrame:
    """The whole stored offer history as normalized snapshot rows (exact repeats once)."""
    return Dataset(spark, root).normalized_history()


def read_snapshot(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """One stored run of the raw offer history (default: the report run)."""
    ds = Dataset(spark, root)
    run_id = run_id or ds.report_run_id()
    if run_id is None:
        return spark.createDataFrame([], schemas.RAW_UNITS)
    return ds.run_offers(run_id)


# -------------------------------------------------------------------- run ledger


def run_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The current state of every run."""
    return Dataset(spark, root).ledger()


def completed_runs(spark: SparkSession, root: str, mode: str = R.FULL, exclude: str | None = None,
                   limit: int | None = None) -> DataFrame:
    """Completed runs of a mode, newest first, ranked."""
    return R.completed_runs(Dataset(spark, root).ledger(), mode, exclude, limit)


def latest_completed_run(spark: SparkSession, root: str, mode: str = R.FULL) -> DataFrame:
    """The newest completed run of a mode (no row if none)."""
    return completed_runs(spark, root, mode, limit=1).drop("rank")


def baseline_run(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """The run a given run is compared with (default: the new run of the landed pages)."""
    ds = Dataset(spark, root)
    ledger = ds.ledger()
    current = ledger.where(F.col("run_id") == F.lit(run_id)) if run_id else ds.new_run_state()
    return R.baselines(ledger, current, ds.run_dates())


# ------------------------------------------------------------------------ deltas


def _report_pair(ds: Dataset, current: str | None, previous: str | None) -> tuple[str | None, str | None]:
    if current is None and previous is None:
        return ds.report_pair()
    current = current or ds.report_run_id()
    if previous is None:
        previous = ds.baseline_of(current)
    return current, previous


def weekly_deltas(spark: SparkSession, root: str, current: str | None = None,
                  previous: str | None = None) -> DataFrame:
    """Offer deltas of a run against its baseline (default: the report run)."""
    ds = Dataset(spark, root)
    current, previous = _report_pair(ds, current, previous)
    if current is None or previous is None:
        return D.empty_deltas(spark)
    # Each side feeds three joins (pairs, new, removed), so it is computed once.
    return D.weekly_deltas(materialize(ds.normalized_run(current)), materialize(ds.normalized_run(previous)),
                           current, previous)


def weekly_deltas_cheapest(spark: SparkSession, root: str, current: str | None = None,
                           previous: str | None = None) -> DataFrame:
    """Deltas after keeping the cheapest offer per unit key on each side."""
    ds = Dataset(spark, root)
    current, previous = _report_pair(ds, current, previous)
    if current is None or previous is None:
        return D.empty_deltas(spark)
    return D.weekly_deltas(materialize(D.cheapest_per_key(ds.normalized_run(current))),
                           materialize(D.cheapest_per_key(ds.normalized_run(previous))), current, previous)


def changed_units(spark: SparkSession, root: str) -> DataFrame:
    """Delta rows of the report run that record a change."""
    return D.changed_units(weekly_deltas(spark, root))


def company_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per company: counts and median sizes of the report run's changes."""
    return S.company_changes(changed_units(spark, root))


def market_changes(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """Markets ranked by median price move among the report run's changed offers."""
    return S.market_changes(changed_units(spark, root), k).drop("rank")


def top_movers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The largest price rises and falls of the report run."""
    return S.top_movers(changed_units(spark, root), k)


# -------------------------------------------------------------------- summaries


def _report_offers(spark: SparkSession, root: str) -> DataFrame:
    ds = Dataset(spark, root)
    return S.priced(ds.normalized_run(ds.report_run_id()))


def company_summary(spark: SparkSession, root: str) -> DataFrame:
    """Companies compared on the report run's visible prices and promotions."""
    return S.company_summary(_report_offers(spark, root))


def size_bucket_summary(spark: SparkSession, root: str) -> DataFrame:
    """Size buckets compared on the report run's visible prices."""
    return S.size_bucket_summary(_report_offers(spark, root))


def company_size_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each company's prices within each size bucket for the report run."""
    return S.company_size_summary(_report_offers(spark, root))


def state_summary(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """States ranked by offer count for the report run."""
    return S.state_summary(_report_offers(spark, root), k)


def msa_summary(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """Metro areas ranked by offer count for the report run."""
    return S.msa_summary(_report_offers(spark, root), k)


def snapshot_summary(spark: SparkSession, root: str) -> DataFrame:
    """The report run's long-format metric table."""
    return S.snapshot_summary(_report_offers(spark, root))


def peer_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Each company's premium over its local peers in the report run."""
    return S.peer_comparison(_report_offers(spark, root))


def top_peer_premiums(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The twenty largest premiums over local peers."""
    return S.top_peer_premiums(peer_comparison(spark, root), k)


def takeaways(spark: SparkSession, root: str) -> DataFrame:
    """The report's headline rows."""
    ds = Dataset(spark, root)
    current, previous = ds.report_pair()
    normalized = materialize(ds.normalized_run(current))
    offers = S.priced(normalized)
    deltas = (D.weekly_deltas(normalized, materialize(ds.normalized_run(previous)), current, previous)
              if current and previous else D.empty_deltas(spark))
    return S.takeaways(S.company_summary(offers), D.changed_units(deltas),
                       S.top_peer_premiums(S.peer_comparison(offers), 20))


# ------------------------------------------------------------- every run at once


# ---------------------------------------------------------------- landed inputs


def _new_run(spark: SparkSession, root: str):
    from stowlens.plans.newrun import NewRun

    return NewRun(Dataset(spark, root))


def _all_page_facts(ds: Dataset):
    from stowlens.operators import extract as X
    from stowlens.sources.pages import page_facts

    return page_facts(ds.pages), X.run_dates(ds.ledger())


def sitemap_urls(spark: SparkSession, root: str) -> DataFrame:
    """Every location URL in the fetched sitemap documents, in document order."""
    from stowlens.sources.sitemaps import sitemap_urls as urls

    return urls(Dataset(spark, root).sitemaps)


def discover_facilities(spark: SparkSession, root: str) -> DataFrame:
    """Discovered facility rows of the new run from each company's URL grammar."""
    return _new_run(spark, root).discovered.drop("run_id")


def jsonld_objects(spark: SparkSession, root: str) -> DataFrame:
    """The structured-data objects of every landed page."""
    from stowlens.operators import extract as X
    from stowlens.sources.pages import page_facts

    facts = page_facts(Dataset(spark, root).pages)
    return facts.select(*X.PAGE_KEYS, F.explode("ld_objects").alias("o")).select(
        *X.PAGE_KEYS, F.col("o.position").cast("bigint").alias("position"),
        F.col("o.ld_type").alias("ld_type"), F.col("o.object_json").alias("object_json"))


def embedded_units(spark: SparkSession, root: str) -> DataFrame:
    """Offers from the embedded page state of the first company's pages."""
    from stowlens.operators import extract as X

    facts, dates = _all_page_facts(Dataset(spark, root))
    return X.embedded_units(facts, dates).drop("_order", "fetched_at")


def hybrid_card_units(spark: SparkSession, root: str) -> DataFrame:
    """Offers from the first company's visible unit cards, gaps filled from embedded offers."""
    from stowlens.operators import extract as X

    facts, dates = _all_page_facts(Dataset(spark, root))
    return X.hybrid_card_units(facts, dates).drop("_order", "fetched_at")


def attribute_card_units(spark: SparkSession, root: str) -> DataFrame:
    """Offers from the second company's cards, with the page's admin fee on each row."""
    from stowlens.operators import extract as X

    facts, dates = _all_page_facts(Dataset(spark, root))
    return X.attribute_card_units(facts, dates).drop("_order", "fetched_at")


def coded_card_units(spark: SparkSession, root: str) -> DataFrame:
    """Offers from the third company's cards, decoding feature letter codes."""
    from stowlens.operators import extract as X

    facts, dates = _all_page_facts(Dataset(spark, root))
    return X.coded_card_units(facts, dates).drop("_order", "fetched_at")


def choose_page_variant(spark: SparkSession, root: str) -> DataFrame:
    """Which landed page variant each facility URL's offers come from."""
    from stowlens.operators import extract as X

    facts, dates = _all_page_facts(Dataset(spark, root))
    return X.choose_page_variant(facts, X.embedded_units(facts, dates))


def quarantine_failures(spark: SparkSession, root: str) -> DataFrame:
    """Discovered facilities of the new run whose page could not be used."""
    return _new_run(spark, root).failures


def extract_raw_units(spark: SparkSession, root: str) -> DataFrame:
    """All raw offers of the new run, per discovered facility, through the chosen page."""
    return _new_run(spark, root).raw_units


def enrich_facilities(spark: SparkSession, root: str) -> DataFrame:
    """Discovered facilities overlaid with their page's structured data."""
    return _new_run(spark, root).enriched.drop("discovery_order")


def facility_universe(spark: SparkSession, root: str) -> DataFrame:
    """One facility row per key for the new run."""
    return _new_run(spark, root).universe


def normalize_new_run(spark: SparkSession, root: str) -> DataFrame:
    """The new run's offers normalized with this run's facility rows."""
    return _new_run(spark, root).normalized


def new_run_deltas(spark: SparkSession, root: str) -> DataFrame:
    """The new run's offers diffed against its baseline run from stored history."""
    nr = _new_run(spark, root)
    previous = nr.ds.baseline_of(nr.run_id)
    if nr.run_id is None or previous is None:
        return D.empty_deltas(spark)
    nr.keep_offers()
    return D.weekly_deltas(nr.normalized, materialize(nr.ds.normalized_run(previous)), nr.run_id, previous)


def upsert_facilities(spark: SparkSession, root: str) -> DataFrame:
    """The stored facility dimension with the new run's facility rows merged in."""
    from stowlens.operators import facilities as FAC

    nr = _new_run(spark, root)
    return FAC.upsert_facilities(nr.ds.registry, nr.universe)


def deactivate_missing(spark: SparkSession, root: str) -> DataFrame:
    """The stored dimension with facilities no longer listed by a successful discovery inactive."""
    from stowlens.operators import facilities as FAC

    nr = _new_run(spark, root)
    return FAC.deactivate_missing(nr.ds.registry, nr.discovered, nr.discovery_ok)


def overlap_markets(spark: SparkSession, root: str, max_markets: int | None = None) -> DataFrame:
    """Markets of the new run's discovered facilities where at least two companies meet."""
    from stowlens.operators import facilities as FAC

    return FAC.overlap_markets(_new_run(spark, root).discovered, max_markets)


def sample_facilities(spark: SparkSession, root: str, n: int = 5, max_markets: int | None = 2) -> DataFrame:
    """A deterministic per-company sample of the new run's discovered facilities."""
    from stowlens.operators import facilities as FAC

    return FAC.sample_facilities(_new_run(spark, root).discovered, n, max_markets)


# ------------------------------------------------------------ stored-history jobs


def _store(spark: SparkSession, label: str):
    from stowlens.sources.store import HistoryStore

    return HistoryStore(spark, new_work_path(spark, label))


def append_history(spark: SparkSession, root: str) -> DataFrame:
    """Append the new run's offers to a copy of the history twice (the second time as a
    retry) and return the stored table: the retry adds nothing."""
    from stowlens.sources.store import OFFERS

    ds = Dataset(spark, root)
    store = _store(spark, "append-history")
    store.append(OFFERS, ds.history)
    new_rows = _new_run(spark, root).raw_units
    store.append(OFFERS, new_rows)
    store.append(OFFERS, new_rows)
    return store.read(OFFERS)


def backfill_normalized_history(spark: SparkSession, root: str) -> DataFrame:
    """Normalize the whole stored offer history into the partitioned normalized table
    (a rerun replaces partitions) and return the table."""
    from stowlens.sources.store import NORMALIZED

    store = _store(spark, "normalized-history")
    store.append(NORMALIZED, Dataset(spark, root).normalized_history())
    return store.read(NORMALIZED)


def export_run(spark: SparkSession, root: str) -> DataFrame:
    """Write the new run's tables in the dated ``<area>/<date>/<run_id>/<name>.<format>``
    layout and list what was written, with row counts read back."""
    from stowlens.plans.export import export_new_run

    return export_new_run(_new_run(spark, root), _store(spark, "export").root)


# ------------------------------------------------------------------- streaming


def _table_glob(root: str, name: str) -> str:
    """A path that a file stream can list whether the table is one file or a folder."""
    return f"{root.rstrip('/')}/{name}.parq[u]et"


def stream_page_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Extract raw offers as landed pages arrive, then return the drained sink's offers;
    failed pages land in the sink's failure table."""
    from stowlens.operators import extract as X
    from stowlens.streaming.pages import PageStreamSink, start_extracting

    nr = _new_run(spark, root)
    work = new_work_path(spark, "stream-pages")
    sink = PageStreamSink(spark, f"{work}/sink", nr.discovered, X.run_dates(nr.ds.ledger()))
    query = start_extracting(spark, _table_glob(root, "landed_pages"), sink, f"{work}/checkpoint", None)
    query.awaitTermination()
    return sink.offers()


def stream_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Follow unit prices over the pages of all landed runs as one stream, then return every
    price change found."""
    from stowlens.streaming.prices import PriceStreamSink, landed_page_stream, start_following

    work = new_work_path(spark, "stream-prices")
    sink = PriceStreamSink(spark, f"{work}/sink")
    pages = landed_page_stream(spark, _table_glob(root, "landed_pages"), _table_glob(root, "later_landed_pages"), max_files_per_trigger=None)
    start_following(pages, sink, f"{work}/checkpoint").awaitTermination()
    return sink.changes()
