"""The facility dimension: discovery from sitemap URLs, enrichment from page
structured data, the run's facility universe, upserts and deactivation.

Site profiles are data: each company names its URL grammar and state lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowlens import schemas
from stowlens.functions.text import city_state, title_case

# State names used in the first company's URL paths, and their codes.
STATE_CODES_BY_NAME = {
    "Alabama": "AL", "Arizona": "AZ", "California": "CA", "Colorado": "CO", "Connecticut": "CT",
    "Florida": "FL", "Georgia": "GA", "Illinois": "IL", "Indiana": "IN", "Kansas": "KS",
    "Kentucky": "KY", "Louisiana": "LA", "Maryland": "MD", "Massachusetts": "MA", "Michigan": "MI",
    "Minnesota": "MN", "Missouri": "MO", "Nevada": "NV", "New Jersey": "NJ", "New York": "NY",
    "North Carolina": "NC", "Ohio": "OH", "Oklahoma": "OK", "Oregon": "OR", "Pennsylvania": "PA",
    "South Carolina": "SC", "Tennessee": "TN", "Texas": "TX", "Utah": "UT", "Virginia": "VA",
    "Washington": "WA",
}

# State slugs used in the third company's URL paths, and their codes.
STATE_CODES_BY_SLUG = {
    "alabama": "AL", "arizona": "AZ", "california": "CA", "colorado": "CO", "connecticut": "CT",
    "florida": "FL", "georgia": "GA", "illinois": "IL", "indiana": "IN", "kentucky": "KY",
    "louisiana": "LA", "maryland": "MD", "massachusetts": "MA", "michigan": "MI", "missouri": "MO",
    "nevada": "NV", "new-jersey": "NJ", "new-york": "NY", "north-carolina": "NC", "ohio": "OH",
    "oklahoma": "OK", "oregon": "OR", "pennsylvania": "PA", "south-carolina": "SC",
    "tennessee": "TN", "texas": "TX", "utah": "UT", "virginia": "VA", "washington": "WA",
}

# URL grammars (case-insensitive searches on the whole URL).
STATE_CITY_ID_PATTERN = r"(?i)/self-storage-([a-z]{2})-([^/]+)/(\d+)\.html"
SLUG_PATTERN_TEMPLATE = r"(?i)https://{host}/([a-z-]+)-self-storage/([a-z-]+)-self-storage/(\d+)\.html"

# Company -> URL grammar. "path" reads id, city and state name from the path
# segments; "state_city_id" and "slug" are the two URL patterns above.
SITE_PROFILES = {
    "roomvault": {"grammar": "path"},
    "stowhouse": {"grammar": "state_city_id"},
    "boxnest": {"grammar": "slug", "host": r"www\.boxnest\.example"},
}
COMPANIES = list(SITE_PROFILES)


def _lookup(mapping: dict, key: Column) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


def _url_path(url: Column) -> Column:
    """The path part of a URL (no query or fragment), as urllib would split it."""
    return F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)", 1)


def parse_facility_url(company: Column, url: Column) -> Column:
    """Struct (matched, facility_id, city, state) from a facility URL by its company's grammar."""
    segs = F.split(F.regexp_replace(_url_path(url), r"^/+|/+$", ""), "/", -1)
    n = F.size(segs)
    path_id = F.element_at(segs, -1)
    path_city = F.when(n >= 3, title_case(F.replace(F.element_at(segs, -2), F.lit("_"), F.lit(" "))))
    path_state_name = F.when(n >= 4, title_case(F.replace(F.element_at(segs, -3), F.lit("_"), F.lit(" "))))
    path_state = _lookup(STATE_CODES_BY_NAME, path_state_name)

    sci = STATE_CITY_ID_PATTERN
    sci_ok = url.rlike(sci)
    sci_city = title_case(F.replace(F.regexp_extract(url, sci, 2), F.lit("-"), F.lit(" ")))
    sci_state = F.upper(F.regexp_extract(url, sci, 1))
    sci_id = F.regexp_extract(url, sci, 3)

    slug = SLUG_PATTERN_TEMPLATE.format(host=SITE_PROFILES["boxnest"]["host"])
    slug_ok = url.rlike(slug)
    slug_city = title_case(F.replace(F.regexp_extract(url, slug, 2), F.lit("-"), F.lit(" ")))
    slug_state = _lookup(STATE_CODES_BY_SLUG, F.regexp_extract(url, slug, 1))
    slug_id = F.regexp_extract(url, slug, 3)

    def build(ok, fid, city, state):
        return F.struct(ok.alias("matched"), fid.alias("facility_id"), city.cast("string").alias("city"),
                        state.cast("string").alias("state"))

    grammar = F.coalesce(_lookup({k: v["grammar"] for k, v in SITE_PROFILES.items()}, company), F.lit(""))
    return (
        F.when(grammar == "path", build(F.lit(True), path_id, path_city, path_state))
        .when(grammar == "state_city_id", build(sci_ok, sci_id, sci_city, sci_state))
        .when(grammar == "slug", build(slug_ok, slug_id, slug_city, slug_state))
        .otherwise(build(F.lit(False), F.lit(None).cast("string"), F.lit(None), F.lit(None)))
    )


def discover_facilities(urls: DataFrame, observed_at: DataFrame) -> DataFrame:
    """Facility rows from sitemap URLs; repeated URLs stay repeated.

    ``observed_at`` has (run_id, requested_at): the run's request time becomes
    first and last seen. discovery_order ranks a company's rows by fetch time,
    sitemap URL and position. It is computed without sorting a whole company in
    one task: each document's rows are ranked within the document (a few hundred
    rows), and the document's offset is the running count of the company's earlier
    documents, a window over one row per document.
    """
    parsed = urls.withColumn("_f", parse_facility_url(F.col("company"), F.col("url"))).where(
        F.col("_f.matched"))
    doc = ["company", "fetched_at", "sitemap_url"]
    within = Window.partitionBy(*doc).orderBy("position")
    docs = parsed.groupBy(*doc).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("company").orderBy("fetched_at", "sitemap_url").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = docs.select(*doc, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    seen = observed_at.select("run_id", F.col("requested_at").alias("_seen"))
    return (
        parsed.withColumn("_rank", F.row_number().over(within))
        .join(offsets, doc, "left")
        .join(seen, "run_id", "left")
        .select(
            "company",
            F.col("_f.facility_id").alias("facility_id"),
            F.col("url").alias("source_url"),
            F.col("_f.city").alias("city"),
            F.col("_f.state").alias("state"),
            city_state(F.col("_f.city"), F.col("_f.state")).alias("market_key"),
            city_state(F.col("_f.city"), F.col("_f.state")).alias("msa"),
            F.col("_seen").alias("first_seen_at"),
            F.col("_seen").alias("last_seen_at"),
            F.lit(True).alias("active_flag"),
            (F.col("_offset") + F.col("_rank")).cast("bigint").alias("discovery_order"),
            "run_id",
        )
    )


def _nonblank(c: Column) -> Column:
    return F.when(c.isNull() | (c == ""), F.lit(None).cast("string")).otherwise(c)


def _positive_float(text: Column) -> Column:
    """A coordinate from JSON text: NULL when missing, non-numeric or 0."""
    v = text.try_cast("double")
    return F.when(v.isNull() | (v == 0) | F.isnan(v), F.lit(None).cast("double")).otherwise(v)


STORAGE_TYPE_WORDS = ("selfstorage", "localbusiness", "storage")


def storage_object(ld_objects: DataFrame, page_keys: list[str]) -> DataFrame:
    """Per page, the lowest-position JSON-LD object whose type names a storage business."""
    low = F.lower(F.col("ld_type"))
    cond = F.lit(False)
    for w in STORAGE_TYPE_WORDS:
        cond = cond | low.contains(w)
    hits = ld_objects.where(F.coalesce(cond, F.lit(False)))
    return hits.groupBy(*page_keys).agg(
        F.min_by("object_json", "position").alias("object_json"),
        F.min_by("ld_type", "position").alias("ld_type"),
    )


def enrich_facilities(discovered: DataFrame, pages: DataFrame) -> DataFrame:
    """Overlay discovered rows with their page's structured data.

    ``pages`` has (company, source_url, object_json, ld_type, html_latitude,
    html_longitude): one enrichment page per URL, object_json NULL when the page
    has no storage object. Name, street, locality, region, postal code and
    coordinates replace discovered values unless missing, empty or zero; market
    and metro area are recomputed when city and state are both known; missing
    coordinates fall back to the first decimal latitude/longitude in the page.
    """
    j = F.col("object_json")
    joined = discovered.join(pages, ["company", "source_url"], "inner")
    name = _nonblank(F.get_json_object(j, "$.name"))
    street = _nonblank(F.get_json_object(j, "$.address.streetAddress"))
    locality = _nonblank(F.get_json_object(j, "$.address.addressLocality"))
    region = _nonblank(F.get_json_object(j, "$.address.addressRegion"))
    postal = _nonblank(F.get_json_object(j, "$.address.postalCode"))
    lat = _positive_float(F.get_json_object(j, "$.geo.latitude"))
    lon = _positive_float(F.get_json_object(j, "$.geo.longitude"))
    city = F.coalesce(locality, F.col("city"))
    state = F.coalesce(region, F.col("state"))
    known = city.isNotNull() & (city != "") & state.isNotNull() & (state != "")
    html_lat = F.nullif(F.col("html_latitude"), F.lit("")).try_cast("double")
    html_lon = F.nullif(F.col("html_longitude"), F.lit("")).try_cast("double")
    lat_final = F.coalesce(lat, html_lat)
    lon_final = F.coalesce(lon, html_lon)
    return joined.select(
        "company", "facility_id",
        name.alias("facility_name"),
        street.alias("address"),
        city.alias("city"),
        state.alias("state"),
        postal.alias("zip"),
        lat_final.alias("latitude"),
        lon_final.alias("longitude"),
        "source_url", "first_seen_at", "last_seen_at", "active_flag",
        F.when(known, F.concat(city, F.lit(", "), state)).otherwise(F.col("market_key")).alias("market_key"),
        F.when(known, F.concat(city, F.lit(", "), state)).otherwise(F.col("msa")).alias("msa"),
        F.when(F.col("ld_type").isNotNull(), F.to_json(F.struct(F.col("ld_type").alias("jsonld_type"))))
        .otherwise(F.lit("{}")).alias("raw_metadata"),
        "discovery_order",
    )


def facility_universe(discovered: DataFrame, enriched: DataFrame) -> DataFrame:
    """One row per (company, facility_id): an enriched row replaces the discovered
    row whole; among rows of one kind the greatest discovery_order wins."""
    disc = discovered.select(
        "company", "facility_id", F.lit(None).cast("string").alias("facility_name"),
        F.lit(None).cast("string").alias("address"), "city", "state", F.lit(None).cast("string").alias("zip"),
        F.lit(None).cast("double").alias("latitude"), F.lit(None).cast("double").alias("longitude"),
        "source_url", "first_seen_at", "last_seen_at", "active_flag", "market_key", "msa",
        F.lit("{}").alias("raw_metadata"),
        "discovery_order", F.lit(0).alias("_kind"),
    )
    enr = enriched.select(*schemas.FACILITY_COLUMNS, "discovery_order", F.lit(1).alias("_kind"))
    w = Window.partitionBy("company", "facility_id").orderBy(F.col("_kind").desc(),
                                                            F.col("discovery_order").desc())
    return (
        disc.unionByName(enr)
        .withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .select(*schemas.FACILITY_COLUMNS)
    )


UPSERT_PREFER_SOURCE = ["facility_name", "address", "city", "state", "zip", "latitude", "longitude",
                        "market_key", "msa"]
UPSERT_OVERWRITE = ["source_url", "last_seen_at", "active_flag", "raw_metadata"]


def upsert_facilities(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge source rows into the dimension by (company, facility_id).

    Matched keys take the source's attributes unless NULL, always take its URL,
    last seen, active flag and metadata, and keep the first-seen time; new keys are
    inserted and untouched rows kept.
    """
    keys = ["company", "facility_id"]
    t = target.select(*keys, *[F.col(c).alias(f"t_{c}") for c in schemas.FACILITY_COLUMNS if c not in keys],
                      F.lit(True).alias("_in_t"))
    s = source.select(*keys, *[F.col(c).alias(f"s_{c}") for c in schemas.FACILITY_COLUMNS if c not in keys],
                      F.lit(True).alias("_in_s"))
    merged = t.join(s, keys, "full_outer")
    in_t, in_s = F.col("_in_t").isNotNull(), F.col("_in_s").isNotNull()
    cols = []
    for c in schemas.FACILITY_COLUMNS:
        if c in keys:
            cols.append(F.col(c))
            continue
        tc, sc = F.col(f"t_{c}"), F.col(f"s_{c}")
        if c in UPSERT_PREFER_SOURCE:
            value = F.when(in_s & in_t, F.coalesce(sc, tc)).when(in_s, sc).otherwise(tc)
        elif c in UPSERT_OVERWRITE:
            value = F.when(in_s, sc).otherwise(tc)
        else:
            value = F.when(in_t, tc).otherwise(sc)
        cols.append(value.alias(c))
    return merged.select(*cols)


def deactivate_missing(facilities: DataFrame, discovered_keys: DataFrame, succeeded: DataFrame) -> DataFrame:
    """Clear active_flag on rows of companies whose discovery succeeded but that
    were not rediscovered. ``succeeded`` lists those companies."""
    keys = discovered_keys.select("company", "facility_id").distinct().withColumn("_seen", F.lit(True))
    ok = succeeded.select("company").distinct().withColumn("_ok", F.lit(True))
    out = facilities.join(keys, ["company", "facility_id"], "left").join(ok, "company", "left")
    inactive = F.col("_ok").isNotNull() & F.col("_seen").isNull()
    return out.select(
        *[F.when(inactive, F.lit(False)).otherwise(F.col(c)).alias(c) if c == "active_flag" else F.col(c)
          for c in schemas.FACILITY_COLUMNS]
    )


def overlap_markets(discovered: DataFrame, max_markets: int | None = None) -> DataFrame:
    """Markets where at least two companies have facilities, by facility count
    (repeats counted) descending, then market key."""
    agg = (
        discovered.where(F.col("market_key").isNotNull() & (F.col("market_key") != ""))
        .groupBy("market_key")
        .agg(F.count(F.lit(1)).alias("facilities"), F.count_distinct("company").alias("companies"))
        .where(F.col("companies") >= 2)
    )
    w = Window.orderBy(F.col("facilities").desc(), F.col("market_key").asc())
    ranked = agg.withColumn("rank", F.row_number().over(w).cast("bigint"))
    if max_markets is not None:
        ranked = ranked.where(F.col("rank") <= max_markets)
    return ranked.select("market_key", "facilities", F.col("companies").cast("bigint"), "rank")


def sample_facilities(discovered: DataFrame, n: int = 5, max_markets: int | None = 2) -> DataFrame:
    """A deterministic sample of up to n rows per company.

    Within a company, rows in the top overlap markets come first, then the rest,
    each in discovery order; rows are bucketed by state (NULL as ``NA``) and the
    buckets are visited in state order lap after lap. The lap of a row is its rank
    inside its bucket, so the taking order is (lap, state) and the first n win.
    """
    if n <= 0:
        return discovered.limit(0).select(
            "company", "facility_id", "source_url", "state", "market_key", "discovery_order",
            F.lit(None).cast("bigint").alias("pick"))
    markets = overlap_markets(discovered, max_markets).select("market_key", F.lit(1).alias("_overlap"))
    rows = discovered.join(markets, "market_key", "left").withColumn(
        "_bucket", F.coalesce(F.col("state"), F.lit("NA")))
    within = Window.partitionBy("company", "_bucket").orderBy(
        F.col("_overlap").asc_nulls_last(), F.col("discovery_order").asc())
    # A row whose lap exceeds n is never among the first n picks, so each state
    # bucket keeps at most n rows (a per-group top-n that Spark applies before the
    # shuffle) and the company-wide ordering sees at most n rows per state.
    rows = rows.withColumn("_lap", F.row_number().over(within)).where(F.col("_lap") <= n)
    taking = Window.partitionBy("company").orderBy(F.col("_lap").asc(), F.col("_bucket").asc())
    return (
        rows.withColumn("pick", F.row_number().over(taking).cast("bigint"))
        .where(F.col("pick") <= n)
        .select("company", "facility_id", "source_url", "state", "market_key", "discovery_order", "pick")
    )
