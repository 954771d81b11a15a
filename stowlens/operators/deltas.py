"""Week-over-week offer deltas between two normalized snapshots.

Offers are matched on ``unit_key``. Every pair of current and previous rows with
the same key is reported (offers that differ only in price share a key, so such a
key yields m x n rows), plus unmatched current rows as newly available and
unmatched previous rows as no longer available.

The full outer join is written as an inner join plus two anti joins on the same
key. Spark reuses the key shuffle of each side for all three, and unlike a full
outer join the inner and anti joins can have a hot key's partition split by
adaptive skew handling. Counted snapshots have few rows for any key, so they do take
one full outer join, which shuffles each side once and no keys besides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowlens import schemas
from stowlens.functions.text import round_scaled_even

# The normalized columns the diff reads from each side.
DIFF_INPUT_COLUMNS = [
    "run_id", "company", "facility_id", "unit_key", "scrape_date", "normalized_size_bucket",
    "normalized_unit_type", "market_key", "msa", "best_visible_price_monthly", "price_per_sqft_month",
    "promo_text", "admin_fee", "climate_controlled", "indoor_outdoor", "drive_up", "elevator_access",
    "first_floor", "upper_floor", "vehicle_parking", "parking_type",
]

# Columns whose change marks a feature change, compared as text with NULL as empty.
FEATURE_FIELDS = [
    "normalized_unit_type", "climate_controlled", "indoor_outdoor", "drive_up", "elevator_access",
    "first_floor", "upper_floor", "vehicle_parking", "parking_type",
]

CHANGE_FLAGS = ["newly_available", "no_longer_available", "promo_changed", "admin_fee_changed", "feature_changed"]


#: How many offers a row of a counted snapshot stands for.
OFFERS = "offers"


def count_offers(normalized: DataFrame, by: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """A snapshot with one row for all offers that a diff can't tell apart but by their date,
    and their number in ``offers``. A diff of two such snapshots has one row, with ``pairs``,
    for every set of equal rows that the full diff has. With ``scrape_date`` in ``by``, offers
    of different dates are told apart too. ``partitions`` fixes the number of tasks that count:
    left to itself, Spark merges them by compressed size, a small part of what counting holds."""
    by = by or []
    keys = [*by, *[c for c in DIFF_INPUT_COLUMNS if c != "scrape_date" and c not in by]]
    dates = [] if "scrape_date" in by else [F.max("scrape_date").alias("scrape_date")]
    # Few offers are alike, so they are dealt out before they are grouped: a task that groups its
    # own first would hold nearly all of them. A diff of two runs needs no further shuffle.
    return normalized.select(*DIFF_INPUT_COLUMNS, *[c for c in by if c not in DIFF_INPUT_COLUMNS]).repartition(
        *([partitions] if partitions else []), "unit_key").groupBy(*keys).agg(*dates, F.count("*").alias(OFFERS))


def _side(df: DataFrame, prefix: str, group_cols: list[str]) -> DataFrame:
    cols = [F.col(c).alias(f"{prefix}{c}") for c in DIFF_INPUT_COLUMNS]
    cols.append((F.col(OFFERS) if OFFERS in df.columns else F.lit(1)).cast("long").alias(f"{prefix}{OFFERS}"))
    return df.select(*[F.col(g) for g in group_cols], *cols)


def _bool_text(c: Column) -> Column:
    return F.when(c.isNull(), F.lit("")).when(c, F.lit("True")).otherwise(F.lit("False"))


def _feature_text(c: str, prefix: str, dtype_bool: bool) -> Column:
    col = F.col(f"{prefix}{c}")
    return _bool_text(col) if dtype_bool else F.coalesce(col, F.lit(""))


def _delta_columns(matched: Column, current_present: Column, previous_present: Column,
                   group_cols: list[str]) -> list[Column]:
    cp = F.col("c_best_visible_price_monthly")
    pp = F.col("p_best_visible_price_monthly")
    abs_change = F.when(matched, round_scaled_even(cp - pp, 4))
    pct = F.when(matched & (pp > 0), round_scaled_even(abs_change / pp, 6))
    ppsf = F.when(matched, round_scaled_even(F.col("c_price_per_sqft_month") - F.col("p_price_per_sqft_month"), 6))
    promo_changed = matched & (
        F.coalesce(F.col("c_promo_text"), F.lit("")) != F.coalesce(F.col("p_promo_text"), F.lit(""))
    )
    fee_changed = matched & ~F.col("c_admin_fee").eqNullSafe(F.col("p_admin_fee"))
    bool_fields = {"climate_controlled", "drive_up", "elevator_access", "first_floor", "upper_floor",
                   "vehicle_parking"}
    feature_changed = F.lit(False)
    for f in FEATURE_FIELDS:
        is_bool = f in bool_fields
        feature_changed = feature_changed | (_feature_text(f, "c_", is_bool) != _feature_text(f, "p_", is_bool))
    feature_changed = matched & feature_changed
    return [
        *[F.col(g) for g in group_cols],
        F.coalesce(F.col("c_company"), F.col("p_company")).alias("company"),
        F.coalesce(F.col("c_facility_id"), F.col("p_facility_id")).alias("facility_id"),
        F.coalesce(F.col("c_unit_key"), F.col("p_unit_key")).alias("unit_key"),
        F.col("c_scrape_date").alias("current_scrape_date"),
        F.col("p_scrape_date").alias("previous_scrape_date"),
        F.col("c_normalized_size_bucket").alias("normalized_size_bucket"),
        F.col("c_normalized_unit_type").alias("normalized_unit_type"),
        F.col("c_market_key").alias("market_key"),
        F.col("c_msa").alias("msa"),
        cp.alias("current_price"),
        pp.alias("previous_price"),
        abs_change.alias("absolute_price_change"),
        pct.alias("percent_price_change"),
        F.col("c_price_per_sqft_month").alias("current_price_per_sqft_month"),
        F.col("p_price_per_sqft_month").alias("previous_price_per_sqft_month"),
        ppsf.alias("price_per_sqft_change"),
        (current_present & ~previous_present).alias("newly_available"),
        (previous_present & ~current_present).alias("no_longer_available"),
        promo_changed.alias("promo_changed"),
        fee_changed.alias("admin_fee_changed"),
        feature_changed.alias("feature_changed"),
        F.col("c_promo_text").alias("current_promo_text"),
        F.col("p_promo_text").alias("previous_promo_text"),
        F.col("c_admin_fee").alias("current_admin_fee"),
        F.col("p_admin_fee").alias("previous_admin_fee"),
        (F.coalesce(f"c_{OFFERS}", F.lit(1)) * F.coalesce(f"p_{OFFERS}", F.lit(1))).alias("pairs"),
    ]


def _null_side(prefix: str, template: DataFrame) -> list[Column]:
    return [F.lit(None).cast(template.schema[c].dataType).alias(f"{prefix}{c}") for c in DIFF_INPUT_COLUMNS] + [
        F.lit(None).cast("long").alias(f"{prefix}{OFFERS}")]


def diff_grouped(current: DataFrame, previous: DataFrame, group_cols: list[str]) -> DataFrame:
    """Diff current against previous rows within each group of ``group_cols``.

    Both inputs carry the group columns (for example the pair of run ids) and the
    normalized columns in ``DIFF_INPUT_COLUMNS``. A group without previous rows
    gives no rows at all; a group without current rows reports every previous
    row as no longer available.
    """
    cur = _side(current, "c_", group_cols)
    prev = _side(previous, "p_", group_cols)
    # The previous side's group columns get their own names so that the join
    # condition never confuses the two sides when both come from one table.
    prev_renamed = prev.select(*[F.col(g).alias(f"_p_{g}") for g in group_cols],
                               *[c for c in prev.columns if c not in group_cols])
    on_pair = [F.col(g) == F.col(f"_p_{g}") for g in group_cols] + [F.col("c_unit_key") == F.col("p_unit_key")]
    groups_with_previous = prev.select(*group_cols).distinct()
    if OFFERS in current.columns and OFFERS in previous.columns:
        in_current, in_previous = F.col(f"c_{OFFERS}").isNotNull(), F.col(f"p_{OFFERS}").isNotNull()
        both = cur.join(F.broadcast(groups_with_previous), group_cols, "left_semi").join(prev_renamed, on_pair, "full_outer")
        return both.withColumns({g: F.coalesce(g, f"_p_{g}") for g in group_cols}).select(
            *_delta_columns(in_current & in_previous, in_current, in_previous, group_cols))
    matched = (
        cur.join(prev_renamed, on_pair, "inner")
        .drop(*[f"_p_{g}" for g in group_cols])
        .select(*_delta_columns(F.lit(True), F.lit(True), F.lit(True), group_cols))
    )

    prev_key_set = prev.select(*[F.col(g) for g in group_cols], F.col("p_unit_key").alias("c_unit_key")).distinct()
    new_rows = (
        cur.join(groups_with_previous, group_cols, "left_semi")
        .join(prev_key_set, [*group_cols, "c_unit_key"], "left_anti")
        .select(*[F.col(c) for c in cur.columns], *_null_side("p_", current))
        .select(*_delta_columns(F.lit(False), F.lit(True), F.lit(False), group_cols))
    )
    cur_key_set = cur.select(*[F.col(g) for g in group_cols], F.col("c_unit_key").alias("p_unit_key")).distinct()
    removed = (
        prev.join(cur_key_set, [*group_cols, "p_unit_key"], "left_anti")
        .select(*[F.col(c) for c in prev.columns], *_null_side("c_", previous))
        .select(*_delta_columns(F.lit(False), F.lit(False), F.lit(True), group_cols))
    )
    return matched.unionByName(new_rows).unionByName(removed)


def weekly_deltas(current: DataFrame, previous: DataFrame, run_id: str, previous_run_id: str | None) -> DataFrame:
    """Diff two normalized snapshots; no rows when there is no previous run or it is empty.

    Snapshots from ``count_offers`` by ``scrape_date`` give the same rows, with fewer to join.
    """
    if previous_run_id is None:
        return empty_deltas(current.sparkSession)
    cur = current.withColumn("_pair", F.lit(1))
    prev = previous.withColumn("_pair", F.lit(1))
    out = diff_grouped(cur, prev, ["_pair"]).drop("_pair")
    if OFFERS in current.columns and OFFERS in previous.columns:
        out = out.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "pairs")))
    return out.select(
        F.lit(run_id).alias("run_id"), F.lit(previous_run_id).alias("previous_run_id"),
        *[c for c in schemas.DELTA_COLUMNS if c not in ("run_id", "previous_run_id")],
    )


def diff_run_pairs(normalized: DataFrame, pairs: DataFrame) -> DataFrame:
    """Diff many runs at once: ``pairs`` has (run_id, previous_run_id).

    The normalized rows of each current run and of its baseline are tagged with the
    pair and diffed within the pair, all in one distributed join. Snapshots from
    ``count_offers`` give one more column, ``pairs``: how many delta rows a row stands for.
    """
    pairs = pairs.where(F.col("previous_run_id").isNotNull())
    cur = normalized.join(pairs.select(F.col("run_id").alias("_c"), F.col("previous_run_id").alias("_p")),
                          F.col("run_id") == F.col("_c"))
    prev = normalized.join(pairs.select(F.col("run_id").alias("_c"), F.col("previous_run_id").alias("_p")),
                           F.col("run_id") == F.col("_p"))
    out = diff_grouped(cur, prev, ["_c", "_p"])
    return out.select(
        F.col("_c").alias("run_id"), F.col("_p").alias("previous_run_id"),
        *[c for c in schemas.DELTA_COLUMNS if c not in ("run_id", "previous_run_id")],
        *(["pairs"] if OFFERS in normalized.columns else []),
    )


def empty_deltas(spark) -> DataFrame:
    return spark.createDataFrame([], schemas.WEEKLY_DELTAS)


def cheapest_per_key(normalized: DataFrame) -> DataFrame:
    """Keep one row per unit_key: the lowest price (NULLs last), then the smallest promo
    text, admin fee, earliest scrape time and smallest price text (NULLs first)."""
    w = Window.partitionBy("unit_key").orderBy(
        F.col("best_visible_price_monthly").asc_nulls_last(),
        F.col("promo_text").asc_nulls_first(),
        F.col("admin_fee").asc_nulls_first(),
        F.col("scrape_timestamp").asc_nulls_first(),
        F.col("raw_price_text").asc_nulls_first(),
    )
    return normalized.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def changed_units(deltas: DataFrame) -> DataFrame:
    """Delta rows that record a change: any change flag, or a non-zero price move."""
    cond = F.lit(False)
    for flag in CHANGE_FLAGS:
        cond = cond | F.coalesce(F.col(flag), F.lit(False))
    cond = cond | (F.coalesce(F.col("absolute_price_change"), F.lit(0.0)) != 0)
    return deltas.where(cond)
