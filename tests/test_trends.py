"""Developments over many runs, against plain Python over small random histories."""

from __future__ import annotations

import datetime as dt
import random
from statistics import mean

import pytest

from stowlens.operators import trends

FIELDS = ("run_id string, company string, facility_id string, unit_key string, best_visible_price_monthly double, promo_flag boolean, "
          "market_key string, square_feet double, important_descriptors string")
RUNS = [("r3", 1, None), ("r1", 2, "r3"), ("r9", 3, "r1"), ("r2", 4, "r9"), ("r7", 5, "r2"), ("r8", 5, "r2"), ("r0", 6, "r7")]


@pytest.fixture(scope="module")
def offers() -> list[tuple]:
    rng, rows = random.Random(4), []
    for run, _, _ in RUNS:
        for company, facility in (("a", "1"), ("a", "2"), ("b", "1")):
            if rng.random() < 0.25:  # the run missed this facility
                continue
            for unit in range(6):
                for _ in range(rng.choice([0, 1, 1, 2])):
                    rows.append((run, company, facility, f"{company}{facility}-{unit}", rng.choice([None, 10.0, 20.0, 35.0, 0.0]), rng.random() < 0.5,
                                 rng.choice([None, "X, TX", "Y, TX"]), rng.choice([None, 25.0]), rng.choice([None, "climate"])))
    return rows


@pytest.fixture(scope="module")
def tables(spark, offers):
    start = dt.datetime(2026, 1, 1)
    runs = [(r, start + dt.timedelta(days=d), p) for r, d, p in RUNS]
    return spark.createDataFrame(offers, FIELDS), spark.createDataFrame(runs, "run_id string, requested_at timestamp, previous_run_id string")


def rows(df) -> list[tuple]:
    rounded = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()]
    return sorted(rounded, key=repr)


def lowest(offers) -> dict:
    found: dict = {}
    for run, company, facility, key, price, *_ in offers:
        found.setdefault((company, facility, key), {}).setdefault(run, []).append(price)
    return {k: {r: min((p for p in ps if p is not None), default=None) for r, ps in runs.items()} for k, runs in found.items()}


def test_listing_spells(offers, tables):
    order = [r for r, _, _ in sorted(RUNS, key=lambda r: (r[1], r[0]))]
    expected = []
    for (company, facility, key), prices in lowest(offers).items():
        visits = [r for r in order if any(o[:3] == (r, company, facility) for o in offers)]
        spell: list[str] = []
        for run in [*visits, None]:
            if run in prices:
                spell.append(run)
            elif spell:
                expected.append((key, company, facility, spell[0], spell[-1], len(spell), prices[spell[0]], prices[spell[-1]], spell[-1] == visits[-1]))
                spell = []
    assert rows(trends.listing_spells(*tables)) == sorted(expected, key=repr)


def test_matched_price_index(offers, tables):
    prices, index, expected = lowest(offers), {}, []
    for run, _, previous in RUNS:
        for company in "ab":
            own = [p for (c, _, _), p in prices.items() if c == company and p.get(run) is not None]
            if own:
                both = [(p[run], p[previous]) for p in own if p.get(previous) is not None]
                old = sum(b for _, b in both)
                ratio = sum(a for a, _ in both) / old if old else None
                index[run, company] = 100.0 if ratio is None else index[previous, company] * ratio
                expected.append((run, company, previous, len(both), ratio and round(ratio, 6), round(index[run, company], 6)))
    assert rows(trends.matched_price_index(*tables)) == sorted(expected, key=repr)


def test_promo_incidence(offers, tables):
    shares = {}
    for run, company, _, _, price, promo, market, *_ in offers:
        if price is not None and market:
            shares.setdefault((run, market, company), []).append(promo)
    expected = []
    previous = {r: p for r, _, p in RUNS}
    change = {k: round(mean(v) - mean(shares[previous[k[0]], *k[1:]]), 10) for k, v in shares.items() if (previous[k[0]], *k[1:]) in shares}
    for k, v in shares.items():
        old = shares.get((previous[k[0]], *k[1:]))
        rank = 1 + sum(c > change[k] for other, c in change.items() if other[0] == k[0]) if k in change else None
        expected.append((*k, len(v), round(mean(v), 6), previous[k[0]], old and round(mean(old), 6), None if rank is None else round(change[k], 6), rank))
    got = [(*r[:6], r[6], r[7], r[8]) for r in rows(trends.promo_incidence_by_market(*tables))]
    assert [tuple(float(v) if isinstance(v, (int, float)) else v for v in r) for r in got] == [
        tuple(float(v) if isinstance(v, (int, float)) else v for v in r) for r in sorted(expected, key=lambda r: repr(r[:3]))]


def test_churn_counts_reopened_facilities_once(spark, tables):
    state = {  # per run in order: facility -> active
        "r3": {("a", "1"): True, ("a", "2"): True}, "r1": {("a", "1"): False, ("a", "2"): True, ("b", "1"): True},
        "r9": {("a", "1"): True, ("a", "2"): True, ("b", "1"): True}, "r2": {("a", "1"): False, ("a", "2"): False, ("b", "1"): True, ("b", "2"): False}}
    listed = [(run, *f, active) for run, known in state.items() for f, active in known.items()]
    versions = spark.createDataFrame(listed + listed[:3] + [("stopped", "a", "9", True)], "run_id string, company string, facility_id string, active_flag boolean")
    assert rows(trends.facility_churn(versions, tables[1])) == [
        ("r1", "a", 0, 1), ("r1", "b", 1, 0), ("r2", "a", 0, 2), ("r2", "b", 1, 0), ("r9", "a", 0, 0), ("r9", "b", 0, 0)]


def test_extraction_health(spark, offers, tables):
    sites = [("a", "1"), ("a", "2"), ("b", "1")]
    versions = spark.createDataFrame([(r, *s, s != ("a", "2")) for r, _, _ in RUNS for s in sites] * 2, "run_id string, company string, facility_id string, active_flag boolean")
    expected = []
    for run, _, previous in RUNS:
        for company in "ab":
            now, old = ([o for o in offers if o[:2] == (r, company)] for r in (run, previous))
            share = lambda part, i: round(mean(o[i] is not None for o in part), 6) if part else None
            silent = {o[2] for o in old} - {o[2] for o in now} - {"2"}
            if now or old:
                expected.append((run, company, previous, len(now), len(silent), *[share(now, i) for i in (4, 7, 8)], *[share(old, i) for i in (4, 7, 8)]))
    got = rows(trends.extraction_health(*tables, versions))
    number = lambda r: tuple(float(v) if isinstance(v, (int, float)) else v for v in r)
    assert list(map(number, got)) == [number(r) for r in sorted(expected, key=lambda r: repr(r[:2]))]


def test_listing_spells_shuffle_offers_once(tables, capsys):
    trends.listing_spells(*tables).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
