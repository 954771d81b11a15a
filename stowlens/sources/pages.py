"""Distributed page reading: landed pages -> one row of page facts per page.

Pages are read in Arrow batches with ``mapInArrow``; only the HTML parse runs in
Python, and the columns it needs are selected first so nothing else crosses into
the Python worker. Pages can be up to about a megabyte, so the session should keep
``spark.sql.execution.arrow.maxRecordsPerBatch`` small (the recommended settings
use 256) to bound the memory of one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from stowlens.sources import html_cards

# The first decimal number after a "latitude" / "longitude" key anywhere in a page.
LATITUDE_PATTERN = r'"latitude"\s*:\s*"?(-?\d+\.\d+)'
LONGITUDE_PATTERN = r'"longitude"\s*:\s*"?(-?\d+\.\d+)'

_S = StringType()

CARD_STRUCT = StructType([
    StructField("position", IntegerType()),
    StructField("id_attr", _S),
    StructField("size_a", _S),
    StructField("size_b", _S),
    StructField("feature_texts", ArrayType(_S)),
    StructField("web_price_text", _S),
    StructField("in_store_price_text", _S),
    StructField("highlight_text", _S),
    StructField("unitid_attr", _S),
    StructField("name_text", _S),
    StructField("class_tokens", ArrayType(_S)),
    StructField("has_price_node", BooleanType()),
    StructField("min_price_attr", _S),
    StructField("list_price_attr", _S),
    StructField("storeid_attr", _S),
    StructField("tier_attr", _S),
    StructField("promo_img_alt", _S),
    StructField("promo_detail_text", _S),
    StructField("label_text", _S),
    StructField("encoded_attr", _S),
    StructField("discount_text", _S),
    StructField("original_text", _S),
    StructField("data_price_attr", _S),
    StructField("data_unitprice_attr", _S),
    StructField("promotions_text", _S),
])

LD_STRUCT = StructType([
    StructField("position", IntegerType()),
    StructField("ld_type", _S),
    StructField("object_json", _S),
])

PAGE_KEY_FIELDS = [
    StructField("run_id", _S),
    StructField("company", _S),
    StructField("source_url", _S),
    StructField("rendered", BooleanType()),
    StructField("fetched_at", TimestampType()),
    StructField("html_latitude", _S),
    StructField("html_longitude", _S),
]

PAGE_FACTS = StructType(PAGE_KEY_FIELDS + [
    StructField("ld_objects", ArrayType(LD_STRUCT)),
    StructField("next_data_ok", BooleanType()),
    StructField("next_units_json", _S),
    StructField("cards", ArrayType(CARD_STRUCT)),
    StructField("admin_top_text", _S),
    StructField("admin_below_text", _S),
])

_KEY_NAMES = [f.name for f in PAGE_KEY_FIELDS]


def _read_batches(batches):
    import pyarrow as pa

    arrow_schema = None
    for batch in batches:
        companies = batch.column("company").to_pylist()
        htmls = batch.column("html").to_pylist()
        facts = [html_cards.read_page(c, h) for c, h in zip(companies, htmls)]
        if arrow_schema is None:
            from pyspark.sql.pandas.types import to_arrow_schema

            arrow_schema = to_arrow_schema(PAGE_FACTS)
        keys = [batch.column(name) for name in _KEY_NAMES]
        extra = [
            pa.array([f["ld_objects"] for f in facts], type=arrow_schema.field("ld_objects").type),
            pa.array([f["next_data_ok"] for f in facts], type=pa.bool_()),
            pa.array([f["next_units_json"] for f in facts], type=pa.string()),
            pa.array([f["cards"] for f in facts], type=arrow_schema.field("cards").type),
            pa.array([f["admin_top_text"] for f in facts], type=pa.string()),
            pa.array([f["admin_below_text"] for f in facts], type=pa.string()),
        ]
        cols = []
        for field, arr in zip(arrow_schema, keys + extra):
            cols.append(arr.cast(field.type) if arr.type != field.type else arr)
        yield pa.RecordBatch.from_arrays(cols, schema=arrow_schema)


def _ship_parser_by_value() -> None:
    """Send the parser code with the task, so executors need no installed package."""
    import sys

    from pyspark import cloudpickle

    for module in (html_cards, sys.modules[__name__]):
        try:
            cloudpickle.register_pickle_by_value(module)
        except ValueError:
            pass


# Pages per parse partition: with pages up to about a megabyte this bounds the
# HTML one Python worker holds, whatever the session's Arrow batch size.
PAGES_PER_PARTITION = 128


def page_facts(pages: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per landed page with HTML: key columns plus what its HTML holds.

    Pages are hash-partitioned by URL before parsing: a page file is often a single
    Parquet row group, and parsing is the costly step, so it is spread over all
    cores rather than left in one task per file. The partition count grows with
    the number of pages (a count that reads no HTML), so a partition holds at most
    about ``PAGES_PER_PARTITION`` pages.
    """
    _ship_parser_by_value()
    with_html = pages.where(F.col("html").isNotNull())
    if partitions is None:
        floor = max(8, 2 * pages.sparkSession.sparkContext.defaultParallelism)
        # Counting all page rows needs no HTML column, unlike counting those with HTML.
        partitions = max(floor, -(-pages.select("company").count() // PAGES_PER_PARTITION))
    prepared = with_html.repartition(partitions, "company", "source_url").select(
        "run_id", "company", "source_url", "rendered", "fetched_at",
        F.regexp_extract("html", LATITUDE_PATTERN, 1).alias("html_latitude"),
        F.regexp_extract("html", LONGITUDE_PATTERN, 1).alias("html_longitude"),
        "html",
    )
    return prepared.mapInArrow(_read_batches, PAGE_FACTS)
