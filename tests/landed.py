"""Small landed runs, made up for the tests."""

from __future__ import annotations

import datetime as dt

from stowlens import schemas
from stowlens.operators import runs as R
from stowlens.plans.context import Dataset


def unit_card(unit: str, price: int) -> str:
    return (f'<div class="unit-list-item" data-unitid="{unit}"><span class="unit-name">{unit}</span>'
            f'<span class="unit-grid-item unit-size"><span class="unit-size">{unit}</span></span>'
            f'<span class="unit-price label" data-min-price="{price}"></span></div>')


def landed_runs(spark, runs: dict[str, dict[str, dict[str, int]]]) -> Dataset:
    """Made-up runs a week apart: the units and prices of each facility that a run lists."""
    log, sitemaps, pages = [], [], []
    for week, (run, facilities) in enumerate(runs.items()):
        at = dt.datetime(2026, 3, 1, 8) + dt.timedelta(weeks=week)
        log.append((run, R.FULL, None, False, at, at, None, R.RUNNING, 0, 0, 0, 0, 0, None, None))
        urls = {f: f"https://www.stowhouse.example/self-storage-tx-austin/{f}.html" for f in facilities}
        locs = "".join(f"<url><loc>{u}</loc></url>" for u in urls.values())
        sitemaps.append((run, "stowhouse", "map", at, f'<urlset xmlns="http://www.sitemaps.org/schemas/sitemap/0.9">{locs}</urlset>', None))
        pages += [(run, "stowhouse", urls[f], False, at, f"<html><body>{''.join(unit_card(u, p) for u, p in units.items())}</body></html>", None)
                  for f, units in facilities.items()]
    table = spark.createDataFrame
    return Dataset(spark, "unused", {
        "crawl_run_log": table(log, schemas.CRAWL_RUNS), "sitemap_docs": table(sitemaps, schemas.SITEMAP_DOCS),
        "landed_pages": table(pages, schemas.LANDED_PAGES), "unit_offer_history": table([], schemas.RAW_UNITS),
        "facility_registry": table([], schemas.FACILITIES)})
