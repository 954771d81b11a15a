"""Results of discovery, normalization rules and summaries, worked out by hand."""

from __future__ import annotations

import datetime as dt
from stowlens.operators import summaries as S


def test_summaries_of_one_run(spark):
    columns = ("company string, normalized_size_bucket string, state string, msa string, best_visible_price_monthly double, price_per_sqft_month double, "
               "promo_flag boolean")
    offers = S.priced(spark.createDataFrame([
        ("a", "small", "TX", "X, TX", 10.0, 1.0, True), ("a", "small", "TX", "X, TX", 20.0, None, False), ("a", "large", "OK", "Y, OK", 90.0, 0.5, False),
        ("b", "small", "TX", None, 40.0, 2.0, True), ("b", None, None, "Y, OK", 60.0, 3.0, True), ("b", "small", "TX", "X, TX", None, 9.0, True)], columns))
    assert sorted(map(tuple, S.size_bucket_summary(offers).collect())) == [("large", 90.0, 0.5, 1), ("small", 20.0, 1.5, 3)]
    assert sorted(map(tuple, S.company_size_summary(offers).collect())) == [("a", "large", 90.0, 0.5, 1), ("a", "small", 15.0, 1.0, 2), ("b", "small", 40.0, 2.0, 1)]
    assert list(map(tuple, S.state_summary(offers, 1).collect())) == [("TX", 20.0, 1.5, 3)]
    assert sorted(map(tuple, S.msa_summary(offers).collect())) == [("X, TX", 15.0, 2), ("Y, OK", 75.0, 2)]
    metrics = {(r.section, r.metric, r.dimension_value): r.value for r in S.snapshot_summary(offers).collect()}
    price = "median_best_visible_price_monthly"
    assert len(metrics) == 2 * 4 + 2 + 3 + 2 + 2
    assert (metrics["company", "average_best_visible_price_monthly", "a"], metrics["company", "promo_incidence", "b"]) == (40.0, 1.0)
    assert (metrics["company_size_bucket", price, "a|small"], metrics["state", price, "TX"], metrics["msa", price, "Y, OK"]) == (15.0, 20.0, 75.0)


def test_takeaways(spark):
    companies = spark.createDataFrame([("a", 50.0, 0.2), ("b", 50.0, 0.7), ("c", None, None)],
                                      "company string, median_best_visible_price_monthly double, promo_incidence double")
    changed = spark.createDataFrame([(-4.0,), (1.0,), (-2.0,), (None,)], "absolute_price_change double")
    premiums = spark.createDataFrame([(1, "b", "X, TX", 0.4), (2, "a", "Y, TX", 0.3)], "rank long, company string, market_key string, premium_discount_pct double")
    assert sorted(map(tuple, S.takeaways(companies, changed, premiums).collect())) == [
        ("highest_median_price", "a", None, 50.0, None), ("highest_promo_incidence", "b", None, 0.7, None),
        ("largest_peer_premium", "b", "X, TX", 0.4, None), ("median_move", None, None, -2.0, "down")]


def test_run_state_is_its_latest_record(spark):
    from stowlens import schemas
    from stowlens.operators import runs as R

    day = lambda n: dt.datetime(2026, 1, n)
    record = lambda run, done, status, notes: (run, R.FULL, None, False, day(1), day(1), done, status, 0, 0, 0, 0, 0, notes, None)
    log = spark.createDataFrame([record("a", None, "running", "x"), record("a", day(2), "completed", "first"), record("a", day(3), "completed", "again"),
                                 record("b", None, "running", "y"), record("b", None, "running", "y")], schemas.CRAWL_RUNS)
    assert sorted((r.run_id, r.status, r.notes) for r in R.run_ledger(log).collect()) == [("a", "completed", "again"), ("b", "running", "y")]
