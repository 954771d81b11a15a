"""Sitemap documents -> location URLs.

Each fetched document is parsed once in Python (``xml.etree``) inside
``mapInArrow``; a document that failed to fetch or does not parse yields no URLs
and is flagged, so discovery can tell a failed company from an empty one.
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

# Namespace of sitemap protocol elements.
SITEMAP_NS = "http://www.sitemaps.org/schemas/sitemap/0.9"

SITEMAP_FACTS = StructType([
    StructField("run_id", StringType()),
    StructField("company", StringType()),
    StructField("sitemap_url", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("parsed", BooleanType()),
    StructField("locs", ArrayType(StructType([
        StructField("position", IntegerType()),
        StructField("url", StringType()),
    ]))),
])


def read_locations(xml: str | None) -> tuple[bool, list]:
    """(parsed, [(position, url)]) for one document: every sitemap-namespace ``loc``
    element at any depth, numbered in document order, with stripped non-empty text."""
    import xml.etree.ElementTree as ET

    if xml is None:
        return False, []
    try:
        root = ET.fromstring(xml)
    except (ET.ParseError, ValueError):
        return False, []
    out = []
    for position, node in enumerate(root.iter(f"{{{SITEMAP_NS}}}loc"), start=1):
        text = (node.text or "").strip()
        if text:
            out.append({"position": position, "url": text})
    return True, out


def _read_batches(batches):
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(SITEMAP_FACTS)
    for batch in batches:
        xmls = batch.column("xml").to_pylist()
        errors = batch.column("error").to_pylist()
        results = [read_locations(x) if e is None else (False, []) for x, e in zip(xmls, errors)]
        cols = [batch.column(n) for n in ("run_id", "company", "sitemap_url", "fetched_at")]
        cols.append(pa.array([r[0] for r in results], type=pa.bool_()))
        cols.append(pa.array([r[1] for r in results], type=schema.field("locs").type))
        cols = [c.cast(f.type) if c.type != f.type else c for c, f in zip(cols, schema)]
        yield pa.RecordBatch.from_arrays(cols, schema=schema)


def sitemap_facts(docs: DataFrame) -> DataFrame:
    """One row per sitemap document: whether it parsed, and its location URLs."""
    import sys

    from pyspark import cloudpickle

    try:
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except ValueError:
        pass
    return docs.select("run_id", "company", "sitemap_url", "fetched_at", "xml", "error").mapInArrow(
        _read_batches, SITEMAP_FACTS)


def sitemap_urls(docs: DataFrame) -> DataFrame:
    """Every location URL of the documents, in document order (no dedup)."""
    facts = sitemap_facts(docs)
    return facts.select(
        "run_id", "company", "sitemap_url", "fetched_at", F.posexplode("locs").alias("_i", "_loc")
    ).select(
        "run_id", "company", "sitemap_url", "fetched_at",
        F.col("_loc.position").cast("bigint").alias("position"), F.col("_loc.url").alias("url"),
    )


def discovery_status(docs: DataFrame) -> DataFrame:
    """Per (run_id, company): whether every sitemap document fetched and parsed."""
    facts = sitemap_facts(docs)
    return facts.groupBy("run_id", "company").agg(F.bool_and("parsed").alias("discovery_ok"))
