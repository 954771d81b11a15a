"""Baselines and change summaries over many runs, against plain restatements."""

from __future__ import annotations

import datetime as dt
import random

from stowlens.operators import deltas as D
from stowlens.operators import runs as R
from stowlens.operators import summaries as S


def test_baselines_equal_every_pair_compared(spark):
    rng, start = random.Random(6), dt.datetime(2026, 1, 1)
    runs = []
    for i in range(60):
        asked = start + dt.timedelta(hours=rng.randrange(400))
        runs.append((f"r{i}", rng.choice([R.FULL, R.FULL, R.SAMPLED]), asked, rng.choice([None, asked + dt.timedelta(hours=rng.randint(1, 30))])))
    dates = [(r[0], r[2].date() + dt.timedelta(days=d)) for r in runs for d in rng.choice([(), (0,), (0, 1), (0, 2)])]
    ledger = spark.createDataFrame([(*r, R.COMPLETED if r[3] else R.RUNNING) for r in runs],
                                   "run_id string, crawl_mode string, requested_at timestamp, completed_at timestamp, status string")
    expected = {}
    for run, mode, asked, _ in runs:
        fits = [(done, other) for other, m, _, done in runs if m == mode and other != run and done and done < asked
                and any(d[0] == other for d in dates) and (other, asked.date()) not in dates]
        expected[run] = max(fits)[1] if fits else None
    found = R.baselines(ledger, ledger, spark.createDataFrame(dates * 2, "run_id string, scrape_date date")).collect()
    assert len(found) == 60 and {r.run_id: r.previous_run_id for r in found} == expected
    assert sum(v is not None for v in expected.values()) > 40


def test_counted_offers_are_joined_once(spark):
    """Every run and unit is shuffled once a side; a run whose baseline is empty has no rows."""
    def offer(run, key, price):
        known = dict(run_id=run, company="boxnest", facility_id="1", unit_key=key, scrape_date=dt.date(2026, 3, 1), best_visible_price_monthly=price)
        return tuple(known.get(c) for c in D.DIFF_INPUT_COLUMNS)

    kinds = {"scrape_date": "date", "best_visible_price_monthly": "double", "price_per_sqft_month": "double", "admin_fee": "double"} | dict.fromkeys(
        ("climate_controlled", "drive_up", "elevator_access", "first_floor", "upper_floor", "vehicle_parking"), "boolean")
    offers = spark.createDataFrame([offer("a", "gone", 5.0), offer("a", "kept", 7.0), offer("a", "kept", 7.0), offer("b", "kept", 9.0), offer("b", "new", 4.0)],
                                   ", ".join(f"{c} {kinds.get(c, 'string')}" for c in D.DIFF_INPUT_COLUMNS))
    pairs = spark.createDataFrame([("b", "a"), ("a", "empty")], "run_id string, previous_run_id string")
    found = D.diff_run_pairs(D.count_offers(offers), pairs)
    assert sorted((r.run_id, r.previous_run_id, r.unit_key, r.newly_available, r.no_longer_available, r.absolute_price_change, r.pairs) for r in found.collect()) == [
        ("b", "a", "gone", False, True, None, 1), ("b", "a", "kept", False, False, 2.0, 2), ("b", "a", "new", True, False, None, 1)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join FullOuter") == 1 and "LeftAnti" not in plan


def test_offers_are_counted_in_as_many_tasks_as_asked(spark):
    """Few compressed bytes don't merge the tasks; missing keys and repeated offers count as before."""
    columns = ", ".join(f"{c} string" for c in D.DIFF_INPUT_COLUMNS)
    rows = [tuple(str(i % 40) if c == "unit_key" and i % 40 else None for c in D.DIFF_INPUT_COLUMNS) for i in range(120)]
    offers = spark.createDataFrame(rows, columns)
    merged, dealt = D.count_offers(offers), D.count_offers(offers, partitions=7)
    assert merged.rdd.getNumPartitions() < dealt.rdd.getNumPartitions() == 7
    assert sorted(map(str, merged.collect())) == sorted(map(str, dealt.collect()))
    assert [r.offers for r in dealt.collect()] == [3] * 40


def test_changes_of_a_small_week(spark):
    """Two companies' changes, worked out by hand."""
    columns = ("company string, market_key string, absolute_price_change double, percent_price_change double, newly_available boolean, "
               "no_longer_available boolean, promo_changed boolean, admin_fee_changed boolean, feature_changed boolean, facility_id string, unit_key string")
    f, t = False, True
    changed = spark.createDataFrame([
        ("a", "X, TX", 5.0, 0.1, f, f, f, f, f, "1", "k1"), ("a", "X, TX", -3.0, -0.05, f, f, t, f, f, "1", "k2"), ("a", "Y, TX", 0.0, 0.0, f, f, f, t, t, "1", "k3"),
        ("a", "Y, TX", None, None, t, f, f, f, f, "2", "k4"), ("b", None, None, None, f, t, f, f, f, "3", "k5"), (None, "Y, TX", 8.0, 0.2, f, f, f, f, f, "4", "k6")], columns)
    assert sorted(map(tuple, S.company_changes(changed).collect())) == [("a", 4, 1, 1, 1, 0, 1, 1, 1, 0.0, 0.0), ("b", 1, 0, 0, 0, 1, 0, 0, 0, None, None)]
    markets = [tuple(r[c] for c in ("market_key", "units_changed", "median_absolute_change", "rank")) for r in S.market_changes(changed).collect()]
    assert sorted(markets, key=lambda r: r[-1]) == [("Y, TX", 3, 4.0, 1), ("X, TX", 2, 1.0, 2)]
    movers = [(r.direction, r["rank"], r.unit_key) for r in S.top_movers(changed, 1).collect()]
    assert sorted(movers) == [("down", 1, "k2"), ("up", 1, "k6")]
