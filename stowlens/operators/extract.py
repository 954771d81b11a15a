"""Offer extraction from page facts: the four offer layouts, page-variant choice,
failures and the run's raw offers.

Input is the output of ``stowlens.sources.pages.page_facts``: one row per page
with the raw texts and attributes of its cards and the JSON of its embedded offer
list. All rules (labels, price text, fallbacks to the embedded offer, dedup,
positional ids, routing) are Spark expressions here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from stowlens import schemas
from stowlens.functions.text import clean, extract_or_null
from stowlens.operators.facilities import parse_facility_url

PAGE_KEYS = ["run_id", "company", "source_url", "rendered", "fetched_at"]

# Class tokens of the second company's cards and the feature each one names, in
# the order they are tested.
CLASS_FEATURES = {
    "ClimateControl": "Climate Controlled",
    "IsDriveUpAccess": "Drive Up Access",
    "IsVehicleUnit": "Vehicle Storage",
    "IsSmall": "Small",
    "IsMedium": "Medium",
    "IsLarge": "Large",
}

# Feature letter codes of the third company's cards, always decoded in this order.
FEATURE_CODES = [
    ("C", "Climate Controlled"),
    ("D", "Drive Up Access"),
    ("E", "Elevator Access"),
    ("N", "Indoor"),
    ("O", "Outdoor"),
    ("P", "Parking"),
]

# A dollar amount in a price element; a comma ends the amount.
CARD_PRICE_PATTERN = r"\$\s*\d+(?:\.\d{1,2})?"

# Zero as JSON writes it: no further leading zeros.
JSON_ZERO = r"^-?0(\.0+)?([eE][+-]?\d+)?$"

_S = StringType()
# Offer entries of the embedded page state; every leaf is read as text.
EMBEDDED_OFFER = ArrayType(StructType([
    StructField("uid", _S),
    StructField("salesforceId", _S),
    StructField("breezeId", _S),
    StructField("legacyCoding", _S),
    StructField("attribute", StructType([StructField("locker", _S), StructField("virtual", _S)])),
    StructField("availability", StructType([
        StructField("available", _S), StructField("showAvailable", _S),
        StructField("showLimited", _S), StructField("showFirstCome", _S),
    ])),
    StructField("dimensions", StructType([StructField("display", _S), StructField("size", _S)])),
    StructField("features", ArrayType(StructType([StructField("display", _S)]))),
    StructField("promotions", ArrayType(StructType([
        StructField("discount", StructType([StructField("description", _S)])),
    ]))),
    StructField("rates", StructType([
        StructField("tier1", _S), StructField("web", _S), StructField("walkIn", _S), StructField("street", _S),
    ])),
]))


def _null_s() -> Column:
    return F.lit(None).cast("string")


def truthy(c: Column) -> Column:
    """JSON leaf read as text is set: not NULL, empty, false or a JSON zero (``000`` is text)."""
    return (
        c.isNotNull() & (c != "") & (F.lower(c) != "false") & (F.lower(c) != "null")
        & ~c.rlike(JSON_ZERO)
    )


def first_truthy(*cols: Column) -> Column:
    out = None
    for c in cols:
        out = F.when(truthy(c), c) if out is None else out.when(truthy(c), c)
    return out.otherwise(_null_s())


def join_text(parts: Column, sep: str) -> Column:
    """Clean each part, drop missing ones, join; NULL if nothing is left."""
    cleaned = F.filter(F.transform(parts, lambda p: clean(p)), lambda p: p.isNotNull())
    joined = F.array_join(cleaned, sep)
    return F.when(joined == "", _null_s()).otherwise(joined)


def labelled_amount(label: str, value: Column, strip_dollar: bool = False) -> Column:
    """``label:$<amount>``: whole amounts without decimals, others to two places;
    NULL for a missing or non-numeric value."""
    text = F.trim(F.replace(value, F.lit("$"), F.lit(""))) if strip_dollar else value
    amount = text.try_cast("double")
    whole = amount == F.floor(amount)
    printed = F.when(whole, amount.cast("decimal(38,0)").cast("string")).otherwise(
        F.call_function("format_number", amount, F.lit("0.00")))
    ok = value.isNotNull() & (value != "") & amount.isNotNull() & ~F.isnan(amount)
    return F.when(ok, F.concat(F.lit(f"{label}:$"), printed)).otherwise(_null_s())


def page_facility_id(company: Column, url: Column) -> Column:
    return parse_facility_url(company, url)["facility_id"]


def run_dates(ledger: DataFrame) -> DataFrame:
    """(run_id, scrape_date): the UTC date of each run's request time."""
    from stowlens.functions.text import utc_date

    return ledger.select("run_id", utc_date("requested_at").alias("scrape_date"))


# -------------------------------------------------------------- embedded offers


def embedded_offer_lookup(facts: DataFrame) -> DataFrame:
    """Embedded offers of the first company's pages by id: virtual and id-less offers
    dropped, a repeated id keeping its last value at its first position."""
    pages = facts.where((F.col("company") == "roomvault") & F.col("next_data_ok")
                        & F.col("next_units_json").isNotNull())
    offers = pages.select(*PAGE_KEYS, F.posexplode(F.from_json("next_units_json", EMBEDDED_OFFER))
                          .alias("_pos", "u"))
    offers = offers.withColumn("_id", first_truthy(F.col("u.uid"), F.col("u.salesforceId"), F.col("u.breezeId")))
    offers = offers.where(F.col("_id").isNotNull() & ~truthy(F.col("u.attribute.virtual")))
    return offers.groupBy(*PAGE_KEYS, "_id").agg(
        F.min("_pos").alias("_pos"), F.max_by("u", "_pos").alias("u"))


def _embedded_fields(u: str = "u") -> dict:
    rates = F.col(f"{u}.rates")
    web = first_truthy(rates["tier1"], rates["web"])
    in_store = first_truthy(rates["walkIn"], rates["street"])
    price = join_text(F.array(
        labelled_amount("web", web), labelled_amount("in_store", in_store),
        labelled_amount("standard", rates["web"])), " | ")
    features = join_text(
        F.transform(F.filter(F.col(f"{u}.features"), lambda f: truthy(f["display"])), lambda f: f["display"]),
        "; ")
    promos = join_text(F.transform(F.col(f"{u}.promotions"), lambda p: p["discount"]["description"]), "; ")
    avail = F.col(f"{u}.availability")
    n = avail["available"].try_cast("double")
    is_int = avail["available"].rlike(r"^-?\d+$")
    availability = (
        F.when(n == 1, F.lit("1 left"))
        .when(is_int & (n > 1) & (n <= 5), F.concat(avail["available"].try_cast("bigint").cast("string"),
                                                    F.lit(" left")))
        .when(truthy(avail["showLimited"]) | truthy(avail["showFirstCome"]), F.lit("limited availability"))
        .when(truthy(avail["showAvailable"]), F.lit("available"))
        .otherwise(_null_s())
    )
    dims = F.col(f"{u}.dimensions")
    size = join_text(F.array(
        F.when(truthy(F.col(f"{u}.attribute.locker")), F.lit("Locker")).otherwise(dims["size"]),
        dims["display"]), " ")
    return {"price": price, "features": features, "promo": promos, "availability": availability, "size": size,
            "legacy": F.col(f"{u}.legacyCoding")}


def _raw_row(cols: dict) -> list[Column]:
    return [cols[name].alias(name) if name in cols else _null_s().alias(name) for name in
            schemas.RAW_COLUMNS] + [F.col("rendered"), F.col("fetched_at")]


def embedded_units(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Offers from the embedded page state of the first company's pages."""
    lookup = embedded_offer_lookup(facts)
    f = _embedded_fields()
    rows = lookup.withColumn("_size", f["size"]).where(F.col("_size").isNotNull())
    rows = rows.join(dates, "run_id", "left")
    cols = {
        "run_id": F.col("run_id"), "company": F.col("company"),
        "facility_id": page_facility_id(F.col("company"), F.col("source_url")),
        "source_url": F.col("source_url"), "scrape_date": F.col("scrape_date"),
        "scrape_timestamp": F.col("fetched_at"),
        "raw_unit_label": F.col("_size"), "raw_size_text": F.col("_size"),
        "raw_feature_text": f["features"], "raw_price_text": f["price"], "raw_promo_text": f["promo"],
        "raw_availability_text": f["availability"], "operator_unit_id": F.col("_id"),
        "raw_metadata": F.to_json(F.struct(F.lit("__NEXT_DATA__").alias("source"),
                                           f["legacy"].alias("legacy_coding")), {"ignoreNullFields": "false"}),
    }
    return rows.select(*_raw_row(cols), F.col("_pos").alias("_order"))


# ------------------------------------------------------------------ card layouts


def _cards(facts: DataFrame, company: str) -> DataFrame:
    return facts.where(F.col("company") == company).select(
        *PAGE_KEYS, F.explode("cards").alias("c"))


def _card_price(label: str, text: Column) -> Column:
    collapsed = F.regexp_replace(text, r"(?U)[\s\x{1c}-\x{1f}]+", " ")
    found = extract_or_null(collapsed, CARD_PRICE_PATTERN, 0)
    return F.when(found.isNotNull(), F.concat(F.lit(f"{label}:"), found)).otherwise(_null_s())


def hybrid_card_units(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Offers from the first company's visible cards, with gaps filled from the
    embedded offer of the same page and id."""
    cards = _cards(facts, "roomvault")
    size = join_text(F.array(F.col("c.size_a"), F.col("c.size_b")), " ")
    cards = cards.withColumn("_size", size).where(F.col("_size").isNotNull())
    lookup = embedded_offer_lookup(facts).select(*PAGE_KEYS, F.col("_id").alias("_card_id"), "u")
    cards = cards.withColumn("_card_id", F.coalesce(F.col("c.id_attr"), F.lit("")))
    joined = cards.join(lookup, [*PAGE_KEYS, "_card_id"], "left").join(dates, "run_id", "left")
    e = _embedded_fields()
    has_next = F.col("u").isNotNull()
    card_features = F.when(F.size(F.col("c.feature_texts")) > 0, join_text(F.col("c.feature_texts"), "; "))
    features = F.when(F.size(F.col("c.feature_texts")) > 0, card_features).otherwise(
        F.when(has_next, e["features"]))
    card_price = join_text(F.array(_card_price("web", F.col("c.web_price_text")),
                                   _card_price("in_store", F.col("c.in_store_price_text"))), " | ")
    price = F.coalesce(card_price, F.when(has_next, e["price"]))
    availability = F.coalesce(clean(F.col("c.highlight_text")), F.when(has_next, e["availability"]))
    metadata = F.to_json(F.struct(
        F.when(has_next, F.lit("dom+__NEXT_DATA__")).otherwise(F.lit("dom")).alias("source"),
        F.lit(".unit-class-card-box").alias("selector"),
        F.when(has_next, e["legacy"]).alias("legacy_coding")), {"ignoreNullFields": "false"})
    cols = {
        "run_id": F.col("run_id"), "company": F.col("company"),
        "facility_id": page_facility_id(F.col("company"), F.col("source_url")),
        "source_url": F.col("source_url"), "scrape_date": F.col("scrape_date"),
        "scrape_timestamp": F.col("fetched_at"),
        "raw_unit_label": F.col("_size"), "raw_size_text": F.col("_size"),
        "raw_feature_text": features, "raw_price_text": price,
        "raw_promo_text": F.when(has_next, e["promo"]), "raw_availability_text": availability,
        "operator_unit_id": F.col("c.id_attr"), "raw_metadata": metadata,
    }
    return joined.select(*_raw_row(cols), F.col("c.position").alias("_order"))


def attribute_card_units(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Offers of the second company's cards: data attributes, card text and class tokens,
    with the page's admin fee on every row."""
    cards = facts.where(F.col("company") == "stowhouse").select(
        *PAGE_KEYS, "admin_top_text", "admin_below_text", F.explode("cards").alias("c"))
    cards = cards.join(dates, "run_id", "left")
    class_map = F.create_map(*[x for k, v in CLASS_FEATURES.items() for x in (F.lit(k), F.lit(v))])
    class_features = F.filter(
        F.transform(F.coalesce(F.col("c.class_tokens"), F.array().cast("array<string>")),
                    lambda t: F.try_element_at(class_map, t)),
        lambda x: x.isNotNull())
    features = join_text(F.concat(F.coalesce(F.col("c.feature_texts"), F.array().cast("array<string>")),
                                  class_features), "; ")
    min_p, list_p = F.col("c.min_price_attr"), F.col("c.list_price_attr")
    price = join_text(F.array(
        F.when(F.col("c.has_price_node") & truthy_text(min_p), F.concat(F.lit("online_only:$"), min_p)),
        F.when(F.col("c.has_price_node") & truthy_text(list_p), F.concat(F.lit("list:$"), list_p)),
    ), " | ")
    promo = join_text(F.array(F.col("c.promo_img_alt"), F.col("c.promo_detail_text")), "; ")
    admin = F.coalesce(clean(F.col("admin_top_text")), clean(F.col("admin_below_text")))
    unit_id = F.when(truthy_text(F.col("c.unitid_attr")), F.col("c.unitid_attr")).otherwise(F.col("c.id_attr"))
    metadata = F.to_json(F.struct(
        F.lit("dom").alias("source"), F.lit(".unit-list-item[data-unitid]").alias("selector"),
        F.col("c.storeid_attr").alias("data_storeid"), F.col("c.tier_attr").alias("data_unit_tier")),
        {"ignoreNullFields": "false"})
    cols = {
        "run_id": F.col("run_id"), "company": F.col("company"),
        "facility_id": page_facility_id(F.col("company"), F.col("source_url")),
        "source_url": F.col("source_url"), "scrape_date": F.col("scrape_date"),
        "scrape_timestamp": F.col("fetched_at"),
        "raw_unit_label": clean(F.col("c.name_text")), "raw_size_text": clean(F.col("c.size_a")),
        "raw_feature_text": features, "raw_price_text": price, "raw_promo_text": promo,
        "raw_availability_text": F.lit("Available"), "raw_admin_fee_text": admin,
        "operator_unit_id": unit_id, "raw_metadata": metadata,
    }
    return cards.select(*_raw_row(cols), F.col("c.position").alias("_order"))


def truthy_text(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def coded_card_units(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Offers of the third company's cards, decoding feature letter codes, with
    positional unit ids."""
    cards = _cards(facts, "boxnest").join(dates, "run_id", "left")
    codes = F.coalesce(F.col("c.encoded_attr"), F.lit(""))
    decoded = F.filter(F.array(*[F.when(codes.contains(code), F.lit(name)) for code, name in FEATURE_CODES]),
                       lambda x: x.isNotNull())
    features = join_text(F.array_distinct(F.concat(
        F.coalesce(F.col("c.feature_texts"), F.array().cast("array<string>")), decoded)), "; ")
    online = F.when(F.col("c.discount_text").isNotNull(), F.concat(F.lit("online_only:"), F.col("c.discount_text"))) \
        .otherwise(labelled_amount("online_only", F.col("c.data_unitprice_attr"), strip_dollar=True))
    in_store = F.when(F.col("c.original_text").isNotNull(), F.concat(F.lit("in_store:"), F.col("c.original_text"))) \
        .otherwise(labelled_amount("in_store", F.col("c.data_price_attr"), strip_dollar=True))
    label = clean(F.col("c.label_text"))
    facility_id = page_facility_id(F.col("company"), F.col("source_url"))
    metadata = F.to_json(F.struct(
        F.lit("dom").alias("source"), F.lit(".csUnitFacilityListing").alias("selector"),
        F.col("c.data_price_attr").alias("data_price"), F.col("c.data_unitprice_attr").alias("data_unitprice"),
        F.col("c.encoded_attr").alias("encoded_features")), {"ignoreNullFields": "false"})
    cols = {
        "run_id": F.col("run_id"), "company": F.col("company"), "facility_id": facility_id,
        "source_url": F.col("source_url"), "scrape_date": F.col("scrape_date"),
        "scrape_timestamp": F.col("fetched_at"),
        "raw_unit_label": label, "raw_size_text": label,
        "raw_feature_text": features, "raw_price_text": join_text(F.array(online, in_store), " | "),
        "raw_promo_text": clean(F.col("c.promotions_text")), "raw_availability_text": F.lit("Available"),
        "operator_unit_id": F.concat(facility_id, F.lit("_"), F.col("c.position").cast("string")),
        "raw_metadata": metadata,
    }
    return cards.select(*_raw_row(cols), F.col("c.position").alias("_order"))


def card_units(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Card offers of every company's pages, each by its own layout."""
    return (hybrid_card_units(facts, dates)
            .unionByName(attribute_card_units(facts, dates))
            .unionByName(coded_card_units(facts, dates)))


# ---------------------------------------------------------------- page variants

ROUTE_CARD_LAYOUT = {"static_cards", "rendered_cards"}


def choose_page_variant(facts: DataFrame, embedded: DataFrame, page: tuple[str, ...] = ("company", "source_url")) -> DataFrame:
    """Per page (facts of several runs: with their ``run_id``), the variant the offers come from.

    Each variant (static or rendered) is its latest fetch with HTML. The static
    variant wins when it shows cards of its layout; else, for the first company,
    when it has embedded offers; else a rendered variant; else the empty static one.
    """
    latest = Window.partitionBy(*page, "rendered").orderBy(F.col("fetched_at").desc())
    variants = (
        facts.select(*PAGE_KEYS, F.size("cards").alias("_cards"))
        .withColumn("_rn", F.row_number().over(latest)).where("_rn = 1").drop("_rn")
    )
    offer_pages = embedded.select(*PAGE_KEYS).distinct().withColumn("_has_embedded", F.lit(True))
    variants = variants.join(offer_pages, PAGE_KEYS, "left")
    static = ~F.col("rendered")
    priority = (
        F.when(static & (F.col("_cards") > 0), F.lit(1))
        .when(static & (F.col("company") == "roomvault") & F.col("_has_embedded").isNotNull(), F.lit(2))
        .when(F.col("rendered"), F.lit(3))
        .otherwise(F.lit(4))
    )
    route = F.element_at(F.array(F.lit("static_cards"), F.lit("static_embedded"), F.lit("rendered_cards"),
                                 F.lit("static_empty")), F.col("_priority"))
    best = Window.partitionBy(*page).orderBy("_priority")
    return (
        variants.withColumn("_priority", priority)
        .withColumn("_rn", F.row_number().over(best)).where("_rn = 1")
        .select(*PAGE_KEYS, route.alias("route"))
    )


def quarantine_failures(discovered: DataFrame, chosen: DataFrame, pages: DataFrame) -> DataFrame:
    """Discovered rows (repeats included) whose page could not be used, with the reason."""
    latest = Window.partitionBy("company", "source_url").orderBy(F.col("fetched_at").desc())
    last_page = (
        pages.select("company", "source_url", "fetched_at", "error")
        .withColumn("_rn", F.row_number().over(latest)).where("_rn = 1")
        .select("company", "source_url", F.col("error").alias("_error"), F.lit(True).alias("_landed"))
    )
    missing = discovered.join(chosen.select("company", "source_url"), ["company", "source_url"], "left_anti")
    out = missing.join(last_page, ["company", "source_url"], "left")
    error = (
        F.when(F.col("_error").isNotNull(), F.col("_error"))
        .when(F.col("_landed").isNull(), F.lit("page not landed"))
        .otherwise(F.lit("empty page"))
    )
    return out.select("company", "facility_id", "source_url", error.alias("error"), "discovery_order")


def extract_raw_units(discovered: DataFrame, chosen: DataFrame, embedded: DataFrame,
                      cards: DataFrame) -> DataFrame:
    """Offers of each discovered row (repeats included) through its chosen page."""
    by_cards = chosen.where(F.col("route").isin(*ROUTE_CARD_LAYOUT)).join(cards, PAGE_KEYS, "inner")
    by_embedded = chosen.where(F.col("route") == "static_embedded").join(embedded, PAGE_KEYS, "inner")
    offers = by_cards.unionByName(by_embedded)
    keys = discovered.select("company", "source_url")
    return offers.join(keys, ["company", "source_url"], "inner").select(*schemas.RAW_COLUMNS)
