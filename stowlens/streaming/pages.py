"""Continuous offer extraction from landed pages with Structured Streaming.

Each micro-batch is parsed once and its page facts are stored. Then the page choice, offers
and failures of the URLs in the batch, and of no others, are computed from all their stored
facts, and written as those URLs' newest result. Readers take each URL's newest result only:
one that has become empty leaves nothing behind, and a rendered page that arrives after its
static page replaces that facility's offers when the page choice prefers it. Everything is
stored by batch, so a batch replayed after a restart rewrites its own folders. All state
lives in the sink tables on shared storage; facts are stored by URL bucket, so a batch
reads only the buckets that its URLs are in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowlens import schemas
from stowlens.operators import extract as X
from stowlens.session import materialize
from stowlens.sources.pages import PAGE_FACTS, page_facts
from stowlens.streaming.batches import BatchTables, landing_files

URL = ["company", "source_url"]
BUCKETS = 64
RESULT_SCHEMA = "company string, source_url string, batch_id bigint"
PAGE_LOG_SCHEMA = "run_id string, company string, source_url string, rendered boolean, fetched_at timestamp, " \
                  "error string, has_html boolean, url_bucket int, batch_id bigint"


def url_bucket(company="company", url="source_url"):
    return F.pmod(F.hash(F.col(company), F.col(url)), F.lit(BUCKETS)).cast("int")


class PageStreamSink(BatchTables):
    """Folders of the page stream: page log, facts, offers, failures, and which batch gave each
    URL its newest result."""

    def __init__(self, spark: SparkSession, root: str, discovered: DataFrame, dates: DataFrame):
        super().__init__(spark, root)
        self.discovered = discovered.withColumn("url_bucket", url_bucket())
        self.dates = dates

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Store one batch's pages, then the new results of their URLs."""
        log = batch.select("run_id", "company", "source_url", "rendered", "fetched_at", "error",
                           F.col("html").isNotNull().alias("has_html"), url_bucket().alias("url_bucket"))
        self._write(log, "page_log", batch_id, "url_bucket")
        self._write(page_facts(batch).withColumn("url_bucket", url_bucket()), "page_facts", batch_id, "url_bucket")

        stored_log = self._read("page_log", PAGE_LOG_SCHEMA).where(F.col("batch_id") <= batch_id)
        urls = stored_log.where(F.col("batch_id") == batch_id).select(*URL).distinct()
        buckets = [r["url_bucket"] for r in urls.select(url_bucket().alias("url_bucket")).distinct().collect()]

        def of_batch(df: DataFrame) -> DataFrame:
            return df.where(F.col("url_bucket").isin(buckets)).join(urls, URL, "left_semi")

        facts = materialize(of_batch(self._read("page_facts", self._facts_schema()).where(F.col("batch_id") <= batch_id))
                            .dropDuplicates(X.PAGE_KEYS))
        discovered = of_batch(self.discovered)
        embedded = X.embedded_units(facts, self.dates)
        chosen = materialize(X.choose_page_variant(facts, embedded))
        self._write(X.extract_raw_units(discovered, chosen, embedded, X.card_units(facts, self.dates)), "offers", batch_id)
        self._write(X.quarantine_failures(discovered, chosen, of_batch(stored_log)), "failures", batch_id)
        self._write(urls, "results", batch_id)  # last: readers follow this table

    def _facts_schema(self):
        from pyspark.sql.types import IntegerType, LongType, StructField, StructType

        return StructType(PAGE_FACTS.fields + [StructField("url_bucket", IntegerType()),
                                               StructField("batch_id", LongType())])

    def _newest(self, name: str, schema: str) -> DataFrame:
        """The rows of a result table that belong to the newest result of their URL."""
        newest = self._read("results", RESULT_SCHEMA).groupBy(*URL).agg(F.max("batch_id").alias("batch_id"))
        return self._read(name, f"{schema}, batch_id bigint").join(newest, [*URL, "batch_id"], "left_semi")

    def offers(self) -> DataFrame:
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.RAW_UNITS)
        return self._newest("offers", fields).select(*schemas.RAW_COLUMNS)

    def failures(self) -> DataFrame:
        """Failed facilities, with those whose page has not arrived."""
        cols = ["company", "facility_id", "source_url", "error", "discovery_order"]
        failed = self._newest("failures", "company string, facility_id string, source_url string, error string, discovery_order bigint")
        unseen = self.discovered.join(self._read("results", RESULT_SCHEMA), URL, "left_anti").withColumn("error", F.lit("page not landed"))
        return failed.select(*cols).unionByName(unseen.select(*cols))


def start_extracting(spark: SparkSession, source_path: str, sink: PageStreamSink, checkpoint: str,
                     max_files_per_trigger: int | None = 1):
    """Start the page stream (available-now trigger) and return the running query."""
    stream = landing_files(spark, source_path, schemas.LANDED_PAGES, max_files_per_trigger)
    return (
        stream.writeStream.foreachBatch(sink.process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
