"""Offer deltas: the documented matched and unmatched cases, key fan-out, the empty
baseline, and invariants (self-diff, swapped sides)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stowlens.operators import deltas as D

NORM_DDL = (
    "run_id string, company string, facility_id string, unit_key string, scrape_date date, "
    "normalized_size_bucket string, normalized_unit_type string, market_key string, msa string, "
    "best_visible_price_monthly double, price_per_sqft_month double, promo_text string, admin_fee double, "
    "climate_controlled boolean, indoor_outdoor string, drive_up boolean, elevator_access boolean, "
    "first_floor boolean, upper_floor boolean, vehicle_parking boolean, parking_type string"
)


def offer(run, key, price, ppsf=None, promo=None, fee=None, first_floor=False, date=dt.date(2026, 3, 18),
          facility="100"):
    return (run, "roomvault", facility, key, date, "medium", "medium_climate", "Austin, TX", "Austin, TX",
            price, ppsf, promo, fee, True, "indoor", False, False, first_floor, False, False, None)


def diff(spark, current, previous, prev_id="prev"):
    cur = spark.createDataFrame(current, NORM_DDL)
    prev = spark.createDataFrame(previous, NORM_DDL)
    return D.weekly_deltas(cur, prev, "cur", prev_id)


def test_matched_offer_reports_every_change(spark):
    [r] = diff(spark, [offer("cur", "a", 36.0, 0.9, None, 12.0, True)],
               [offer("prev", "a", 48.0, 1.2, "half off", 12.0, True, dt.date(2026, 2, 1))]).collect()
    assert (r.absolute_price_change, r.percent_price_change, r.price_per_sqft_change) == (-12.0, -0.25, -0.3)
    assert (r.promo_changed, r.admin_fee_changed, r.feature_changed) == (True, False, False)
    assert not r.newly_available and not r.no_longer_available and r.previous_scrape_date == dt.date(2026, 2, 1)


def test_offers_of_one_side_only(spark):
    rows = {r.unit_key: r for r in diff(spark, [offer("cur", "b", 71.0), offer("cur", "both", 5.0)],
                                        [offer("prev", "c", 18.0), offer("prev", "c", 19.0), offer("prev", "both", 5.0)]).collect()}
    assert (rows["b"].newly_available, rows["b"].no_longer_available, rows["b"].absolute_price_change) == (True, False, None)
    assert (rows["c"].newly_available, rows["c"].no_longer_available, rows["c"].market_key) == (False, True, None)
    assert not rows["both"].newly_available and not rows["both"].no_longer_available


def test_shared_key_pairs_every_offer(spark):
    out = diff(spark, [offer("cur", "k", 50.0), offer("cur", "k", 60.0)],
               [offer("prev", "k", 50.0), offer("prev", "k", 60.0)]).collect()
    assert sorted(r.absolute_price_change for r in out) == [-10.0, 0.0, 0.0, 10.0]


def test_no_previous_rows_or_run_gives_nothing(spark):
    assert diff(spark, [offer("cur", "k", 50.0)], []).count() == 0
    cur = spark.createDataFrame([offer("cur", "k", 50.0)], NORM_DDL)
    assert D.weekly_deltas(cur, cur, "cur", None).count() == 0


def test_empty_current_reports_previous_as_removed(spark):
    out = diff(spark, [], [offer("prev", "a", 1.0), offer("prev", "b", 2.0)]).collect()
    assert len(out) == 2 and all(r.no_longer_available for r in out)


def test_self_diff_changes_nothing_and_swap_swaps(spark):
    rows = [offer("r", f"k{i}", float(10 + i), promo=None if i % 2 else "x") for i in range(6)]
    same = spark.createDataFrame(rows, NORM_DDL)
    out = D.weekly_deltas(same, same, "r", "r")
    assert D.changed_units(out).count() == 0
    a = [offer("a", "k1", 1.0), offer("a", "k2", 2.0)]
    b = [offer("b", "k2", 2.0), offer("b", "k3", 3.0)]
    ab = {r.unit_key: (r.newly_available, r.no_longer_available) for r in diff(spark, a, b).collect()}
    ba = {r.unit_key: (r.newly_available, r.no_longer_available) for r in diff(spark, b, a).collect()}
    assert {k: (v[1], v[0]) for k, v in ab.items()} == ba


def test_rounding_is_half_even_on_scaled_value(spark):
    out = diff(spark, [offer("cur", "k", 100.00005)], [offer("prev", "k", 100.0)]).collect()
    assert out[0].absolute_price_change == round(100.00005 - 100.0, 4) or out[0].absolute_price_change == 0.0001


def test_cheapest_per_key_keeps_one_row(spark):
    rows = [offer("c", "k", 60.0), offer("c", "k", 50.0), offer("c", "k", None)]
    df = spark.createDataFrame(rows, NORM_DDL).withColumn("scrape_timestamp", F.current_timestamp()) \
        .withColumn("raw_price_text", F.lit("x"))
    out = D.cheapest_per_key(df).collect()
    assert [r.best_visible_price_monthly for r in out] == [50.0]


def test_changed_units_filter(spark):
    out = diff(spark, [offer("cur", "same", 10.0), offer("cur", "up", 12.0), offer("cur", "tonull", None)],
               [offer("prev", "same", 10.0), offer("prev", "up", 10.0), offer("prev", "tonull", 5.0)])
    kept = sorted(r.unit_key for r in D.changed_units(out).collect())
    assert kept == ["up"]


def test_counted_snapshots_give_every_pair(spark):
    current = [offer("cur", "k", 50.0)] * 3 + [offer("cur", "k", 60.0, date=dt.date(2026, 3, 19)), offer("cur", "new", 5.0), offer("cur", "new", 5.0)]
    previous = [offer("prev", "k", 50.0), offer("prev", "k", 50.0), offer("prev", "gone", 7.0), offer("prev", "gone", 7.0)]
    sides = [spark.createDataFrame(rows, NORM_DDL) for rows in (current, previous)]
    rows = lambda df: sorted(df.collect(), key=repr)
    counted = D.weekly_deltas(*[D.count_offers(side, ["scrape_date"]) for side in sides], "cur", "prev")
    assert rows(counted) == rows(D.weekly_deltas(*sides, "cur", "prev")) and counted.count() == 4 * 2 + 2 + 2


def test_offers_are_dealt_out_before_they_are_counted(spark, capsys):
    D.count_offers(spark.createDataFrame([offer("cur", "k", 50.0)], NORM_DDL)).explain()
    before, after = capsys.readouterr().out.rsplit("Exchange hashpartitioning", 1)
    assert "Aggregate" in before and "Aggregate" not in after
