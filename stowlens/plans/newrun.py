"""The new run: what its landed sitemaps and pages hold.

The new run is the run whose ledger state is ``running`` and that has sitemap
documents. Its pages are parsed once; the parsed page facts and the discovered
rows are checkpointed to the shared checkpoint folder, so the several steps that
read them compute nothing twice and an executor loss never replays the page parse.
Jobs that read the offers several times checkpoint them too (``keep_offers``).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowlens.operators import extract as X
from stowlens.operators import facilities as FAC
from stowlens.operators.normalize import normalize_offers
from stowlens.plans.context import Dataset
from stowlens.session import materialize
from stowlens.sources.pages import page_facts
from stowlens.sources.sitemaps import discovery_status, sitemap_urls


class NewRun:
    """Lazily built DataFrames of one run's landed sitemaps and pages."""

    def __init__(self, ds: Dataset, run_id: str | None = None, materialize: bool = True):
        self.ds = ds
        self.spark = ds.spark
        self.run_id = run_id or ds.new_run_id()
        self.materialize = materialize

    @cached_property
    def state(self) -> DataFrame:
        return self.ds.ledger().where(F.col("run_id") == F.lit(self.run_id))

    @cached_property
    def sitemaps(self) -> DataFrame:
        return self.ds.sitemaps.where(F.col("run_id") == F.lit(self.run_id))

    @cached_property
    def pages(self) -> DataFrame:
        return self.ds.pages.where(F.col("run_id") == F.lit(self.run_id))

    @cached_property
    def urls(self) -> DataFrame:
        return sitemap_urls(self.sitemaps)

    @cached_property
    def discovery_ok(self) -> DataFrame:
        """Companies whose every sitemap document fetched and parsed."""
        return discovery_status(self.sitemaps).where(F.col("discovery_ok")).select("company")

    @cached_property
    def discovered(self) -> DataFrame:
        return self._keep(FAC.discover_facilities(self.urls, self.state.select("run_id", "requested_at")))

    def _keep(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self.materialize else df

    @cached_property
    def facts(self) -> DataFrame:
        """Parsed facts of each landed page; a page row stored twice is read once."""
        # Deduplicate after parsing: the parsed facts are far smaller than the HTML.
        return self._keep(page_facts(self.pages).dropDuplicates(X.PAGE_KEYS))

    @cached_property
    def dates(self) -> DataFrame:
        return X.run_dates(self.state)

    @cached_property
    def embedded(self) -> DataFrame:
        return X.embedded_units(self.facts, self.dates)

    @cached_property
    def cards(self) -> DataFrame:
        return X.card_units(self.facts, self.dates)

    @cached_property
    def chosen(self) -> DataFrame:
        return X.choose_page_variant(self.facts, self.embedded)

    @cached_property
    def failures(self) -> DataFrame:
        return X.quarantine_failures(self.discovered, self.chosen, self.pages)

    def raw_units_for(self, discovered: DataFrame) -> DataFrame:
        return X.extract_raw_units(discovered, self.chosen, self.embedded, self.cards)

    @cached_property
    def raw_units(self) -> DataFrame:
        return self.raw_units_for(self.discovered)

    @cached_property
    def jsonld(self) -> DataFrame:
        return self.facts.select(*X.PAGE_KEYS, F.explode("ld_objects").alias("o")).select(
            *X.PAGE_KEYS, F.col("o.position").cast("bigint").alias("position"),
            F.col("o.ld_type").alias("ld_type"), F.col("o.object_json").alias("object_json"))

    def enrichment_pages(self) -> DataFrame:
        """The page each URL is enriched from: the first company's latest static page,
        otherwise the chosen variant."""
        from pyspark.sql import Window

        keys = X.PAGE_KEYS
        static = Window.partitionBy("company", "source_url").orderBy(F.col("fetched_at").desc())
        rv = (
            self.facts.where((F.col("company") == "roomvault") & ~F.col("rendered"))
            .select(*keys).withColumn("_rn", F.row_number().over(static)).where("_rn = 1").drop("_rn")
        )
        others = self.chosen.where(F.col("company") != "roomvault").select(*keys)
        chosen_pages = rv.unionByName(others)
        coords = self.facts.select(*keys, "html_latitude", "html_longitude")
        objects = FAC.storage_object(self.jsonld, keys)
        return (
            chosen_pages.join(coords, keys, "inner")
            .join(objects, keys, "left")
            .select("company", "source_url", "object_json", "ld_type", "html_latitude", "html_longitude")
        )

    def enriched_for(self, discovered: DataFrame) -> DataFrame:
        return FAC.enrich_facilities(discovered, self.enrichment_pages())

    @cached_property
    def enriched(self) -> DataFrame:
        return self.enriched_for(self.discovered)

    def universe_for(self, discovered: DataFrame, selected: DataFrame | None = None) -> DataFrame:
        """Discovered rows combined with the enriched rows of the selected facilities."""
        selected = discovered if selected is None else selected
        return FAC.facility_universe(discovered, self.enriched_for(selected))

    @cached_property
    def universe(self) -> DataFrame:
        return self.universe_for(self.discovered)

    @cached_property
    def normalized(self) -> DataFrame:
        """The run's offers normalized with this run's facility rows."""
        return normalize_offers(self.raw_units, self.universe)

    def keep_pages(self) -> None:
        """Checkpoint the sitemap URLs and the chosen pages, which several steps read."""
        if self.materialize:
            self.__dict__["urls"] = materialize(self.urls)
            self.__dict__["chosen"] = materialize(self.chosen)

    def keep_offers(self) -> None:
        """Checkpoint the raw offers, facility universe and normalized offers, for jobs
        that read them several times."""
        if self.materialize:
            self.__dict__["raw_units"] = materialize(self.raw_units)
            self.__dict__["universe"] = materialize(self.universe)
            self.__dict__["normalized"] = materialize(normalize_offers(self.raw_units, self.universe))
