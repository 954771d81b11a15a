"""How listings, prices, promotions and facilities develop over many runs.

``runs`` has one row per run to look at: ``run_id`` and what the operator names besides.
Offers are normalized rows. Every operator treats all runs in one pass; what it keeps per
run, company or market is joined or chained afterwards, when only few rows are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowlens.session import materialize

PRICE = "best_visible_price_monthly"
UNIT = ["company", "facility_id", "unit_key"]
#: Facilities that are sent to every task at most, with the runs that saw each.
MOST_SENT = 500_000


def run_order(runs: DataFrame) -> DataFrame:
    """``run_id`` and ``run_no``, counted from 1 in order of ``requested_at``, then id."""
    return runs.select("run_id", F.row_number().over(Window.orderBy("requested_at", "run_id")).alias("run_no"))


def unit_prices(offers: DataFrame) -> DataFrame:
    """Each unit key once per run that lists it, with its lowest price (NULL if it has none).

    Offers are dealt out by unit key before they are grouped, as few share one in a run; what
    follows a key over the runs needs no further shuffle.
    """
    return offers.select("run_id", *UNIT, PRICE).repartition(*UNIT).groupBy("run_id", *UNIT).agg(F.min(PRICE).alias("price"))


def listing_spells(offers: DataFrame, runs: DataFrame) -> DataFrame:
    """The unbroken series of runs that list each unit key.

    Only runs with offers of the key's facility count, so a run that missed the facility
    neither breaks nor lengthens a spell. A key that disappears and returns has several.
    Runs are ordered by ``requested_at``.
    """
    order = F.broadcast(materialize(run_order(runs)))
    visits = materialize(offers.select("run_id", "company", "facility_id").distinct().join(order, "run_id").groupBy(
        "company", "facility_id").agg(F.sort_array(F.collect_list("run_no")).alias("run_nos")))
    # Where they fit, the facilities go to every task, and the offers stay where they are.
    visits = F.broadcast(visits) if visits.count() <= MOST_SENT else visits
    placed = unit_prices(offers).join(order, "run_id").join(visits, ["company", "facility_id"]).withColumns({
        "visit": F.array_position("run_nos", F.col("run_no")), "visits": F.size("run_nos")}).drop("run_nos")
    # Consecutive visits keep the same distance to the count of the key's own appearances.
    series = F.col("visit") - F.row_number().over(Window.partitionBy(*UNIT).orderBy("visit"))
    return placed.withColumn("series", series).groupBy(*UNIT, "series").agg(
        F.min_by("run_id", "visit").alias("first_run_id"), F.max_by("run_id", "visit").alias("last_run_id"),
        F.count("*").alias("runs_listed"),
        F.min_by("price", "visit").alias("first_price"), F.max_by("price", "visit").alias("last_price"),
        (F.max("visit") == F.max("visits")).alias("still_listed"),
    ).select("unit_key", "company", "facility_id", "first_run_id", "last_run_id", "runs_listed", "first_price", "last_price", "still_listed")


def matched_price_index(offers: DataFrame, runs: DataFrame) -> DataFrame:
    """Each company's price level by run, from units that both a run and the one before list.

    ``runs`` names each run's ``previous_run_id``. A company's index starts at 100, also again
    where it has no unit in common with the previous run, and then follows the ratio of the
    summed prices of its common units.
    """
    prices = materialize(unit_prices(offers).where(F.col("price").isNotNull()))
    links = runs.select("run_id", "previous_run_id")
    before = prices.join(links.select(F.col("run_id").alias("next"), F.col("previous_run_id").alias("run_id")), "run_id").select(
        F.col("next").alias("run_id"), *UNIT, F.col("price").alias("old"))
    matched = F.col("old").isNotNull()
    old = F.sum("old")
    level = prices.join(before, ["run_id", *UNIT], "left").groupBy("run_id", "company").agg(
        F.count("old").alias("matched_units"), F.when(old != 0, F.sum(F.when(matched, F.col("price"))) / old).alias("price_ratio"))
    steps = materialize(level.join(links, "run_id"))
    return steps.join(chained(steps), ["run_id", "company"]).select(
        "run_id", "company", "previous_run_id", "matched_units", "price_ratio", "price_index")


def chained(steps: DataFrame, start: float = 100.0) -> DataFrame:
    """The product of ``price_ratio`` along each company's previous runs, times ``start``.

    Each round joins every row to the one it points at and takes over that one's product and
    pointer, so the rounds grow with the logarithm of the number of runs.
    """
    first = F.col("price_ratio").isNull()
    table = materialize(steps.select("run_id", "company", F.when(~first, F.col("previous_run_id")).alias("back"),
                                     F.coalesce("price_ratio", F.lit(start)).alias("price_index")))
    while not table.where(F.col("back").isNotNull()).isEmpty():
        target = table.select(F.col("run_id").alias("back"), "company", F.col("back").alias("further"), F.col("price_index").alias("factor"))
        table = materialize(table.join(target, ["back", "company"], "left").select(
            "run_id", "company", F.col("further").alias("back"), (F.col("price_index") * F.coalesce("factor", F.lit(1.0))).alias("price_index")))
    return table.select("run_id", "company", "price_index")


def promo_incidence_by_market(offers: DataFrame, runs: DataFrame) -> DataFrame:
    """The share of priced offers with a promotion by run, market and company, beside that of
    the run's ``previous_run_id``; ``change_rank`` puts a run's largest rise first."""
    priced = offers.where(F.col(PRICE).isNotNull() & F.col("market_key").isNotNull() & F.col("company").isNotNull())
    keys = ["market_key", "company"]
    share = materialize(priced.groupBy("run_id", *keys).agg(
        F.count("*").alias("priced_units"), F.avg(F.col("promo_flag").cast("int")).alias("promo_incidence")))
    before = share.select(F.col("run_id").alias("previous_run_id"), *keys, F.col("promo_incidence").alias("previous_promo_incidence"))
    change = F.col("incidence_change")
    return share.join(runs.select("run_id", "previous_run_id"), "run_id").join(before, ["previous_run_id", *keys], "left").withColumn(
        "incidence_change", F.round(F.col("promo_incidence") - F.col("previous_promo_incidence"), 10)).select(
        "run_id", *keys, "priced_units", "promo_incidence", "previous_run_id", "previous_promo_incidence", "incidence_change",
        F.when(change.isNotNull(), F.rank().over(Window.partitionBy("run_id").orderBy(change.desc_nulls_last()))).cast("long").alias("change_rank"))


def facility_churn(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Facilities of each company that a run's dimension version knows first, or has closed.

    A facility opens once, in the first version that has it; it closes where it was active in
    the version before and is not in this one, however often. The first run gives no rows.
    """
    facility = Window.partitionBy("company", "facility_id").orderBy("run_no")
    known = versions.select("run_id", "company", "facility_id", "active_flag").distinct().join(run_order(runs.join(versions, "run_id", "left_semi")), "run_id")
    adjacent = F.lag("run_no").over(facility) == F.col("run_no") - 1
    closed = ~F.col("active_flag") & F.when(adjacent, F.lag("active_flag").over(facility))
    return known.select("run_id", "run_no", "company", (F.row_number().over(facility) == 1).alias("new"), closed.alias("closed")).where(
        "run_no > 1").groupBy("run_id", "company").agg(F.count_if(F.col("new")).alias("opened"), F.count_if(F.col("closed")).alias("closed"))


def extraction_health(offers: DataFrame, runs: DataFrame, versions: DataFrame) -> DataFrame:
    """What each run yielded per company, beside its ``previous_run_id``: shares of offers with
    a price, a size and descriptors, and open facilities that fell silent."""
    shares = {"price_share": PRICE, "size_share": "square_feet", "descriptor_share": "important_descriptors"}
    found = materialize(offers.groupBy("run_id", "company", "facility_id").agg(
        F.count("*").alias("n"), *[F.count(c).alias(s) for s, c in shares.items()]))
    yields = found.groupBy("run_id", "company").agg(F.sum("n").alias("offers"), *[(F.sum(s) / F.sum("n")).alias(s) for s in shares])
    links = runs.select("run_id", "previous_run_id")
    follow = links.withColumnsRenamed({"run_id": "next", "previous_run_id": "run_id"})
    before = yields.join(follow, "run_id").select(F.col("next").alias("run_id"), "company", *[F.col(s).alias(f"previous_{s}") for s in shares])
    open_now = versions.where("active_flag").select("run_id", "company", "facility_id").distinct()
    silent = found.join(follow, "run_id").select(F.col("next").alias("run_id"), "company", "facility_id").join(
        found, ["run_id", "company", "facility_id"], "left_anti").join(open_now, ["run_id", "company", "facility_id"], "left_semi").groupBy(
        "run_id", "company").agg(F.count("*").alias("silent_facilities"))
    return yields.join(before, ["run_id", "company"], "full").join(silent, ["run_id", "company"], "left").join(links, "run_id").select(
        "run_id", "company", "previous_run_id", F.coalesce("offers", F.lit(0)).alias("offers"),
        F.coalesce("silent_facilities", F.lit(0)).alias("silent_facilities"), *shares, *[f"previous_{s}" for s in shares])
