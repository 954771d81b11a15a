"""Report aggregates over priced snapshot offers and changed deltas.

Every aggregate takes optional leading ``by`` columns (for example ``run_id``), so
the same operator summarizes one run or every run in a single distributed pass.
Medians are exact: Spark's ``median`` keeps a value -> count map per group and
merges partial maps after the map-side aggregation, so a hot group costs memory
in its distinct prices, not in its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRICE = "best_visible_price_monthly"
PPSF = "price_per_sqft_month"


def priced(normalized: DataFrame) -> DataFrame:
    """Snapshot offers that have a visible price."""
    return normalized.where(F.col(PRICE).isNotNull())


def _median(c: str) -> Column:
    return F.median(F.col(c)).cast("double")


def company_summary(offers: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per company: median and mean price, median ppsf, promo incidence, units."""
    by = by or []
    return (
        offers.where(F.col("company").isNotNull())
        .groupBy(*by, "company")
        .agg(
            _median(PRICE).alias("median_best_visible_price_monthly"),
            F.avg(PRICE).alias("average_best_visible_price_monthly"),
            _median(PPSF).alias("median_price_per_sqft_month"),
            F.avg(F.col("promo_flag").cast("double")).alias("promo_incidence"),
            F.count(F.lit(1)).alias("units"),
        )
    )


def size_bucket_summary(offers: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = by or []
    return (
        offers.where(F.col("normalized_size_bucket").isNotNull())
        .groupBy(*by, "normalized_size_bucket")
        .agg(
            _median(PRICE).alias("median_best_visible_price_monthly"),
            _median(PPSF).alias("median_price_per_sqft_month"),
            F.count(F.lit(1)).alias("units"),
        )
    )


def company_size_summary(offers: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = by or []
    return (
        offers.where(F.col("company").isNotNull() & F.col("normalized_size_bucket").isNotNull())
        .groupBy(*by, "company", "normalized_size_bucket")
        .agg(
            _median(PRICE).alias("median_best_visible_price_monthly"),
            _median(PPSF).alias("median_price_per_sqft_month"),
            F.count(F.lit(1)).alias("units"),
        )
    )


def _top_k(df: DataFrame, order: list[Column], k: int | None, by: list[str]) -> DataFrame:
    if k is None:
        return df
    if not by:
        return df.orderBy(*order).limit(k)
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def state_summary(offers: DataFrame, k: int | None = 15, by: list[str] | None = None) -> DataFrame:
    """Per state: median price and ppsf and units; the first k by units, then state."""
    by = by or []
    agg = (
        offers.where(F.col("state").isNotNull())
        .groupBy(*by, "state")
        .agg(
            _median(PRICE).alias("median_best_visible_price_monthly"),
            _median(PPSF).alias("median_price_per_sqft_month"),
            F.count(F.lit(1)).alias("units"),
        )
    )
    return _top_k(agg, [F.col("units").desc(), F.col("state").asc()], k, by)


def msa_summary(offers: DataFrame, k: int | None = 15, by: list[str] | None = None) -> DataFrame:
    """Per metro area: median price and units; the first k by units, then msa."""
    by = by or []
    agg = (
        offers.where(F.col("msa").isNotNull())
        .groupBy(*by, "msa")
        .agg(_median(PRICE).alias("median_best_visible_price_monthly"), F.count(F.lit(1)).alias("units"))
    )
    return _top_k(agg, [F.col("units").desc(), F.col("msa").asc()], k, by)


SUMMARY_COLUMNS = ["section", "metric", "dimension_value", "company", "normalized_size_bucket", "state", "value"]


def snapshot_summary(offers: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One long metric table: company (four metrics), size bucket, company and bucket,
    state and metro area (median price each). NULL group keys and empty metro areas
    are dropped.

    All five groupings come from one pass: a single grouping-sets aggregation
    (Spark expands each row once per set before the partial aggregation), then one
    explode into metric rows.
    """
    by = by or []
    keys = ["company", "normalized_size_bucket", "state", "msa"]
    sets = [[*by, "company"], [*by, "normalized_size_bucket"], [*by, "company", "normalized_size_bucket"],
            [*by, "state"], [*by, "msa"]]
    agg = offers.groupingSets(sets, *by, *keys).agg(
        *[F.grouping(k).alias(f"_g_{k}") for k in keys],
        _median(PRICE).alias("_median_price"),
        F.avg(PRICE).alias("_avg_price"),
        _median(PPSF).alias("_median_ppsf"),
        F.avg(F.col("promo_flag").cast("double")).alias("_promo"),
    )
    g = {k: F.col(f"_g_{k}") == 0 for k in keys}
    section = (
        F.when(g["company"] & g["normalized_size_bucket"], F.lit("company_size_bucket"))
        .when(g["company"], F.lit("company"))
        .when(g["normalized_size_bucket"], F.lit("size_bucket"))
        .when(g["state"], F.lit("state"))
        .otherwise(F.lit("msa"))
    )
    keep = (
        F.when(F.col("section") == "company", F.col("company").isNotNull())
        .when(F.col("section") == "size_bucket", F.col("normalized_size_bucket").isNotNull())
        .when(F.col("section") == "company_size_bucket",
              F.col("company").isNotNull() & F.col("normalized_size_bucket").isNotNull())
        .when(F.col("section") == "state", F.col("state").isNotNull())
        .otherwise(F.col("msa").isNotNull() & (F.col("msa") != ""))
    )
    dimension = (
        F.when(F.col("section") == "company", F.col("company"))
        .when(F.col("section") == "size_bucket", F.col("normalized_size_bucket"))
        .when(F.col("section") == "company_size_bucket",
              F.concat(F.col("company"), F.lit("|"), F.col("normalized_size_bucket")))
        .when(F.col("section") == "state", F.col("state"))
        .otherwise(F.col("msa"))
    )

    def metric(name: str, value: str) -> Column:
        return F.struct(F.lit(name).alias("metric"), F.col(value).cast("double").alias("value"))

    metrics = F.when(F.col("section") == "company", F.array(
        metric("median_best_visible_price_monthly", "_median_price"),
        metric("average_best_visible_price_monthly", "_avg_price"),
        metric("median_price_per_sqft_month", "_median_ppsf"),
        metric("promo_incidence", "_promo"),
    )).otherwise(F.array(metric("median_best_visible_price_monthly", "_median_price")))
    null = F.lit(None).cast("string")
    rows = agg.withColumn("section", section).where(keep).select(
        *by,
        "section",
        dimension.alias("dimension_value"),
        F.when(F.col("section").isin("company", "company_size_bucket"), F.col("company")).otherwise(null)
        .alias("company"),
        F.when(F.col("section").isin("size_bucket", "company_size_bucket"), F.col("normalized_size_bucket"))
        .otherwise(null).alias("normalized_size_bucket"),
        F.when(F.col("section") == "state", F.col("state")).otherwise(null).alias("state"),
        F.explode(metrics).alias("_m"),
    )
    return rows.select(*by, "section", F.col("_m.metric").alias("metric"), "dimension_value", "company",
                       "normalized_size_bucket", "state", F.col("_m.value").alias("value"))


def peer_comparison(offers: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Each company's median price against the unweighted mean of the other
    companies' medians in the same market and cohort (NULL keys form groups).

    Only (market, cohort) groups with at least two companies give rows. The peer
    mean adds the frames before and after the row, which keeps the sum in the same
    order as a plain mean over the other companies.
    """
    by = by or []
    medians = offers.groupBy(*by, "market_key", "normalized_unit_type", "company").agg(
        _median(PRICE).alias("company_median_price")
    )
    group = [*by, "market_key", "normalized_unit_type"]
    ordered = Window.partitionBy(*group).orderBy("company")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    after = ordered.rowsBetween(1, Window.unboundedFollowing)
    whole = Window.partitionBy(*group)
    m = F.col("company_median_price")
    peer_sum = F.when(
        F.sum(m).over(before).isNull(), F.sum(m).over(after)
    ).when(F.sum(m).over(after).isNull(), F.sum(m).over(before)).otherwise(
        F.sum(m).over(before) + F.sum(m).over(after)
    )
    peer_n = F.coalesce(F.count(m).over(before), F.lit(0)) + F.coalesce(F.count(m).over(after), F.lit(0))
    out = (
        medians.withColumn("_companies", F.count(F.lit(1)).over(whole))
        .where(F.col("_companies") >= 2)
        .withColumn("peer_average_price", F.when(peer_n > 0, peer_sum / peer_n))
    )
    peer = F.col("peer_average_price")
    return out.select(
        *by, "market_key", "normalized_unit_type", "company", "company_median_price", "peer_average_price",
        F.when(peer.isNull() | (peer == 0), F.lit(None).cast("double"))
        .otherwise((m - peer) / peer).alias("premium_discount_pct"),
    )


def _ranked_top_k(df: DataFrame, order: list[Column], k: int, by: list[str]) -> DataFrame:
    """The first k rows by `order` (per `by` group), with rank 1..k.

    Without groups the top k is taken first (a distributed take-ordered), so only k
    rows reach the final ranking; with groups the rank filter is a per-group top-k.
    """
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= k)
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_peer_premiums(peers: DataFrame, k: int = 20, by: list[str] | None = None) -> DataFrame:
    """The k largest premiums, ranked 1..k."""
    order = [
        F.col("premium_discount_pct").desc_nulls_last(),
        F.col("market_key").asc_nulls_first(),
        F.col("normalized_unit_type").asc_nulls_first(),
        F.col("company").asc_nulls_first(),
    ]
    return _ranked_top_k(peers, order, k, by or [])


def _moves(changed: DataFrame) -> dict[str, Column]:
    """Count and exact median moves of delta rows, which may stand for several (``pairs``)."""
    pairs = F.col("pairs") if "pairs" in changed.columns else F.lit(1)
    return {
        "units_changed": F.sum(pairs),
        "median_absolute_change": F.percentile("absolute_price_change", F.lit(0.5), pairs),
        "median_percent_change": F.percentile("percent_price_change", F.lit(0.5), pairs),
    }


def company_changes(changed: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per company: counts of each kind of change and the median moves."""
    by = by or []
    move = F.coalesce(F.col("absolute_price_change"), F.lit(0.0))
    pairs = F.col("pairs") if "pairs" in changed.columns else F.lit(1)
    kinds = {
        "price_increases": move > 0, "price_decreases": move < 0, "newly_available": F.col("newly_available"),
        "no_longer_available": F.col("no_longer_available"), "promo_changes": F.col("promo_changed"),
        "admin_fee_changes": F.col("admin_fee_changed"), "feature_changes": F.col("feature_changed"),
    }
    moves = _moves(changed)
    return changed.where(F.col("company").isNotNull()).groupBy(*by, "company").agg(
        moves.pop("units_changed").alias("units_changed"),
        *[F.sum(F.when(is_kind, pairs).otherwise(0)).alias(kind) for kind, is_kind in kinds.items()],
        *[value.alias(name) for name, value in moves.items()])


def market_changes(changed: DataFrame, k: int | None = 15, by: list[str] | None = None) -> DataFrame:
    """Per market (removed offers have none): units changed and median moves; the
    first k by median move (NULLs last), then units, then market."""
    by = by or []
    agg = changed.where(F.col("market_key").isNotNull()).groupBy(*by, "market_key").agg(
        *[value.alias(name) for name, value in _moves(changed).items()])
    order = [F.col("median_absolute_change").desc_nulls_last(), F.col("units_changed").desc(),
             F.col("market_key").asc()]
    if k is None:
        return agg
    return _ranked_top_k(agg, order, k, by)


def top_movers(changed: DataFrame, k: int = 10) -> DataFrame:
    """The k largest rises and k largest falls in dollars."""
    move = F.col("absolute_price_change")
    ties = [F.col("company").asc_nulls_first(), F.col("facility_id").asc_nulls_first(),
            F.col("unit_key").asc_nulls_first(), F.col("percent_price_change").asc_nulls_first(),
            F.col("promo_changed").asc_nulls_first()]
    cols = ["company", "facility_id", "unit_key", "absolute_price_change", "percent_price_change", "promo_changed"]
    up = changed.where(move > 0).orderBy(move.desc(), *ties).limit(k)
    down = changed.where(move < 0).orderBy(move.asc(), *ties).limit(k)
    w_up = Window.orderBy(move.desc(), *ties)
    w_down = Window.orderBy(move.asc(), *ties)
    up = up.select(F.lit("up").alias("direction"), F.row_number().over(w_up).cast("bigint").alias("rank"), *cols)
    down = down.select(F.lit("down").alias("direction"), F.row_number().over(w_down).cast("bigint").alias("rank"),
                       *cols)
    return up.unionByName(down)


def takeaways(companies: DataFrame, changed: DataFrame, top_premiums: DataFrame) -> DataFrame:
    """The report's headlines as rows (kind, company, market_key, value, direction)."""
    null_s = F.lit(None).cast("string")
    priciest = companies.orderBy(F.col("median_best_visible_price_monthly").desc_nulls_last(),
                                 F.col("company").asc()).limit(1).select(
        F.lit("highest_median_price").alias("kind"), F.col("company"), null_s.alias("market_key"),
        F.col("median_best_visible_price_monthly").alias("value"), null_s.alias("direction"))
    promotional = companies.orderBy(F.col("promo_incidence").desc_nulls_last(),
                                    F.col("company").asc()).limit(1).select(
        F.lit("highest_promo_incidence").alias("kind"), F.col("company"), null_s.alias("market_key"),
        F.col("promo_incidence").alias("value"), null_s.alias("direction"))
    moves = changed.where(F.col("absolute_price_change").isNotNull()).agg(
        _median("absolute_price_change").alias("value"), F.count(F.lit(1)).alias("_n"))
    median_move = moves.where(F.col("_n") > 0).select(
        F.lit("median_move").alias("kind"), null_s.alias("company"), null_s.alias("market_key"), F.col("value"),
        F.when(F.col("value") > 0, F.lit("up")).when(F.col("value") < 0, F.lit("down"))
        .otherwise(F.lit("flat")).alias("direction"))
    premium = top_premiums.where(F.col("rank") == 1).select(
        F.lit("largest_peer_premium").alias("kind"), F.col("company"), F.col("market_key"),
        F.col("premium_discount_pct").alias("value"), null_s.alias("direction"))
    return priciest.unionByName(promotional).unionByName(median_move).unionByName(premium)


def unit_price_history(normalized: DataFrame) -> DataFrame:
    """Per run and unit key: how many offers carried the key, the cheapest and dearest
    visible price, and the key's cohort and market, for price trends per unit.

    Few offers share a key, so they are dealt out by key before they are grouped: grouping them
    in each task first would sort nearly all of them there for nothing.
    """
    keys = ["run_id", "company", "facility_id", "unit_key"]
    return normalized.select(*keys, PRICE, "scrape_date", "normalized_unit_type", "market_key").repartition(*keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("offers"),
        F.count(F.col(PRICE)).alias("priced_offers"),
        F.min(PRICE).alias("min_price"),
        F.max(PRICE).alias("max_price"),
        F.max("scrape_date").alias("scrape_date"),
        F.min("normalized_unit_type").alias("normalized_unit_type"),
        F.min("market_key").alias("market_key"),
    )
