"""Record rules for stored offers, parameterized SQL over the tables, and page routing."""

from __future__ import annotations

import datetime as dt

from stowlens.operators import extract as X
from stowlens.sources.pages import page_facts
from stowlens.sources.tables import sql_over_tables


def test_parameterized_sql_over_tables(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    out = sql_over_tables(spark, root, "SELECT count(*) AS n FROM crawl_run_log WHERE status = :status",
                          status="completed").first()
    assert out.n > 0


PAGES_DDL = ("run_id string, company string, source_url string, rendered boolean, fetched_at timestamp, "
             "html string, error string")
T = dt.datetime(2026, 7, 5, 11, 0)


def test_page_variant_routes(spark):
    # Pages made up for the test.
    state = ('<script id="__NEXT_DATA__">{"props": {"pageProps": {"pageData": {"data": {"unitClasses": '
             '{"data": {"unitClasses": [{"uid": "u1", "dimensions": {"size": "Small"}}]}}}}}}}</script>')
    card = ('<div class="unit-list-item" data-unitid="x"><div class="unit-name">5x5</div></div>')
    rows = [
        ("n", "roomvault", "rv-embedded", False, T, f"<html>{state}</html>", None),
        ("n", "roomvault", "rv-embedded", True, T, "<html></html>", None),
        ("n", "stowhouse", "sh-rendered", False, T, "<html><p>none</p></html>", None),
        ("n", "stowhouse", "sh-rendered", True, T, f"<html>{card}</html>", None),
        ("n", "stowhouse", "sh-static", False, T, f"<html>{card}</html>", None),
        ("n", "stowhouse", "sh-static", False, T - dt.timedelta(hours=1), "<html></html>", None),
        ("n", "stowhouse", "sh-empty", False, T, "<html></html>", None),
        ("n", "stowhouse", "sh-failed", False, T, None, "503"),
    ]
    facts = page_facts(spark.createDataFrame(rows, PAGES_DDL))
    dates = spark.createDataFrame([("n", dt.date(2026, 7, 5))], "run_id string, scrape_date date")
    chosen = {r.source_url: (r.route, r.rendered) for r in
              X.choose_page_variant(facts, X.embedded_units(facts, dates)).collect()}
    assert chosen == {
        "rv-embedded": ("static_embedded", False),
        "sh-rendered": ("rendered_cards", True),
        "sh-static": ("static_cards", False),
        "sh-empty": ("static_empty", False),
    }
    discovered = spark.createDataFrame(
        [("stowhouse", "1", "sh-failed", 1), ("stowhouse", "2", "sh-missing", 2), ("stowhouse", "3", "sh-empty", 3)],
        "company string, facility_id string, source_url string, discovery_order bigint")
    pages = spark.createDataFrame(rows, PAGES_DDL)
    chosen_df = X.choose_page_variant(facts, X.embedded_units(facts, dates))
    failures = {r.source_url: r.error for r in X.quarantine_failures(discovered, chosen_df, pages).collect()}
    assert failures == {"sh-failed": "503", "sh-missing": "page not landed"}
