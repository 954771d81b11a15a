"""Report aggregates against brute-force pandas computations."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from stowlens.operators import summaries as S

DDL = ("run_id string, company string, market_key string, normalized_unit_type string, "
       "normalized_size_bucket string, state string, msa string, best_visible_price_monthly double, "
       "price_per_sqft_month double, promo_flag boolean")


def test_peer_prices_are_means_of_the_other_companies(spark):
    rows = [("r", c, "M", "small_climate", "small", "TX", "M", p, 1.0, False)
            for c, p in [("a", 100.0), ("b", 120.0), ("c", 80.0)]]
    rows.append(("r", "a", "Solo", "small_climate", "small", "TX", "Solo", 10.0, 1.0, False))
    out = {r.company: r for r in S.peer_comparison(spark.createDataFrame(rows, DDL)).collect()}
    assert {k: v.peer_average_price for k, v in out.items()} == {"a": 100.0, "b": 90.0, "c": 110.0}
    assert out["b"].premium_discount_pct == (120.0 - 90.0) / 90.0
    assert all(r.market_key == "M" for r in out.values())


def test_single_peer_mean_has_no_rounding_artifact(spark):
    rows = [("r", "a", "M", "x", "small", "TX", "M", 53.1, 1.0, False),
            ("r", "b", "M", "x", "small", "TX", "M", 10.0, 1.0, False)]
    out = {r.company: r.peer_average_price for r in S.peer_comparison(spark.createDataFrame(rows, DDL)).collect()}
    assert out == {"a": 10.0, "b": 53.1}


def test_null_market_and_cohort_form_their_own_group(spark):
    rows = [("r", "a", None, None, "small", "TX", None, 10.0, 1.0, False),
            ("r", "b", None, None, "small", "TX", None, 30.0, 1.0, False)]
    out = S.peer_comparison(spark.createDataFrame(rows, DDL)).collect()
    assert len(out) == 2 and all(r.market_key is None for r in out)


def test_company_summary_matches_pandas(spark):
    rows = []
    for i in range(300):
        rows.append(("r", "abc"[i % 3], f"M{i % 7}", "x", ["small", "medium", None][i % 3], ["TX", None][i % 5 == 0],
                     f"M{i % 7}", float((i * 37) % 101) + 0.5 * (i % 2), None if i % 11 == 0 else i / 7.0,
                     i % 4 == 0))
    df = spark.createDataFrame(rows, DDL)
    got = S.company_summary(df).toPandas().set_index("company").sort_index()
    pdf = pd.DataFrame(rows, columns=[c.split()[0] for c in DDL.split(", ")])
    exp = pdf.groupby("company").agg(
        median_best_visible_price_monthly=("best_visible_price_monthly", "median"),
        average_best_visible_price_monthly=("best_visible_price_monthly", "mean"),
        median_price_per_sqft_month=("price_per_sqft_month", "median"),
        promo_incidence=("promo_flag", "mean"),
        units=("run_id", "count"),
    ).sort_index()
    pd.testing.assert_frame_equal(got, exp, check_dtype=False, check_exact=False, rtol=1e-12)
    states = S.state_summary(df, 15).collect()
    assert all(r.state is not None for r in states)
    summary = S.snapshot_summary(df).collect()
    sections = {r.section for r in summary}
    assert sections == {"company", "size_bucket", "company_size_bucket", "state", "msa"}
    assert sum(1 for r in summary if r.section == "company") == 12


def test_unit_price_history_matches_pandas(spark):
    rows = [("r1", "a", "M", "c1", "small", "TX", "M", 10.0, 1.0, False),
            ("r1", "a", "M", "c1", "small", "TX", "M", 12.0, 1.0, False),
            ("r1", "a", "M", "c1", "small", "TX", "M", None, 1.0, False),
            ("r2", "a", "M", "c1", "small", "TX", "M", 11.0, 1.0, True)]
    df = spark.createDataFrame(rows, DDL).withColumn("facility_id", F.lit("f")) \
        .withColumn("unit_key", F.lit("k")).withColumn("scrape_date", F.current_date())
    out = {r.run_id: r for r in S.unit_price_history(df).collect()}
    assert (out["r1"].offers, out["r1"].priced_offers, out["r1"].min_price, out["r1"].max_price) == (3, 2, 10.0, 12.0)
    assert (out["r2"].offers, out["r2"].min_price) == (1, 11.0)


def test_unit_price_history_deals_offers_out_before_grouping(spark, capsys):
    df = spark.createDataFrame([("r1", "a", "f", "k", 10.0, "small", "M")], "run_id string, company string, facility_id string, unit_key string, "
                               "best_visible_price_monthly double, normalized_unit_type string, market_key string").withColumn("scrape_date", F.current_date())
    S.unit_price_history(df).explain()
    before, after = capsys.readouterr().out.rsplit("Exchange hashpartitioning", 1)
    assert "Aggregate" in before and "Aggregate" not in after
