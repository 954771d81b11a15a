"""Neighbouring facilities and rivals' prices against comparing every pair."""

from __future__ import annotations

import random
from math import asin, cos, degrees, radians, sin, sqrt
from statistics import mean, median

from stowlens.operators import nearby


def km(a, b) -> float:
    (la, lo), (lb, lp) = (map(radians, p) for p in (a, b))
    return 2 * 6371 * asin(sqrt(sin((lb - la) / 2) ** 2 + cos(la) * cos(lb) * sin((lp - lo) / 2) ** 2))


def test_rival_prices_equal_every_pair_compared(spark):
    rng, sites = random.Random(8), {}
    # around a city, across the date line, at a pole, on the equator, and exactly on cube borders
    for lat, lon in ((30.27, -97.74), (-17.0, 179.99), (89.95, 40.0), (0.0, 0.0), (degrees(asin(10.01 / 6371)), 0.0)):
        for _ in range(14):
            site = (rng.choice("abc"), str(len(sites)))
            sites[site] = (max(-90.0, min(90.0, lat + rng.gauss(0, 0.07))), (lon + rng.gauss(0, 0.07) / max(cos(radians(lat)), 0.01) + 180) % 360 - 180)
    sites[("a", "x")] = sites[("b", "y")] = (30.27, -97.74)
    sites[("c", "z")] = (30.27, None)
    offers = [(run, *site, rng.choice(["small", "large", None]), rng.choice([None, 0.0, 40.0, 55.0, 70.0])) for run in ("r1", "r2") for site in sites for _ in range(4)]
    facilities = spark.createDataFrame([(*s, *p) for s, p in sites.items()], "company string, facility_id string, latitude double, longitude double")
    table = spark.createDataFrame(offers, "run_id string, company string, facility_id string, normalized_unit_type string, best_visible_price_monthly double")

    own: dict = {}
    for run, company, facility, kind, price in offers:
        if kind and price is not None:
            own.setdefault((run, company, facility, kind), []).append(price)
    expected = []
    for (run, company, facility, kind), prices in own.items():
        here = sites[company, facility]
        rivals = [median(p) for (r, c, f, k), p in own.items()
                  if (r, k) == (run, kind) and c != company and None not in here + sites[c, f] and km(here, sites[c, f]) <= 10]
        if rivals:
            price, other = median(prices), mean(rivals)
            expected.append((run, company, facility, kind, price, len(rivals), round(other, 6), round((price - other) / other, 6) if other else None))
    got = [(*r[:6], round(r[6], 6), None if r[7] is None else round(r[7], 6)) for r in nearby.nearby_rival_prices(table, facilities).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr) and len(got) > 100
    pairs = {tuple(r) for r in nearby.neighbours(facilities).collect()}
    assert pairs == {(*a, *b) for a in sites for b in sites if a != b and None not in sites[a] + sites[b] and km(sites[a], sites[b]) <= 10}
    assert {(c, d, a, b) for a, b, c, d in pairs} == pairs


def test_trade_areas(spark):
    rng = random.Random(3)
    # a chain longer than the distance, a dense town, a facility alone and one without a place
    sites = {("b", f"chain{i}"): (40.0, -100.0 + i * 0.1) for i in range(9)}
    sites |= {(rng.choice("abc"), f"town{i}"): (rng.gauss(30, 0.05), rng.gauss(-97, 0.05)) for i in range(12)}
    sites |= {("c", "alone"): (10.0, 10.0), ("a", "lost"): (None, 10.0)}
    area = {s: "/".join(s) for s, p in sites.items() if None not in p}
    for _ in area:
        area = {s: min(area[o] for o in area if km(sites[s], sites[o]) <= 10) for s in area}
    facilities = spark.createDataFrame([(*s, *p) for s, p in sites.items()], "company string, facility_id string, latitude double, longitude double")
    assert {(r.company, r.facility_id): r.trade_area for r in nearby.trade_areas(facilities).collect()} == area
    assert len({area["b", f"chain{i}"] for i in range(9)}) == 1

    offers = [(run, *site, rng.choice([None, 40.0, 55.0, 70.0])) for run in ("r1", "r2") for site in sites for _ in range(3)]
    table = spark.createDataFrame(offers, "run_id string, company string, facility_id string, best_visible_price_monthly double")
    groups: dict = {}
    for run, company, facility, price in offers:
        if price is not None and (company, facility) in area:
            groups.setdefault((run, area[company, facility]), {}).setdefault(company, []).append((facility, price))
    expected = {(*key, c, len({f for f, _ in own}), len(own), median(p for _, p in own), round(len(own) / sum(map(len, companies.values())), 9))
                for key, companies in groups.items() for c, own in companies.items()}
    assert {(*r[:6], round(r[6], 9)) for r in nearby.trade_area_prices(table, facilities).collect()} == expected


def test_a_dense_town_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(nearby, "BLOCK", 7)
    sites = [("ab"[i % 2], str(i), 30.0 + i * 1e-4, -97.0) for i in range(60)]
    facilities = spark.createDataFrame(sites, "company string, facility_id string, latitude double, longitude double")
    offers = spark.createDataFrame([("r1", c, f, "small", 10.0 if c == "a" else 20.0) for c, f, _, _ in sites],
                                   "run_id string, company string, facility_id string, normalized_unit_type string, best_visible_price_monthly double")
    got = nearby.nearby_rival_prices(offers, facilities).collect()
    assert sorted((r.company, r.facility_id, r.rivals, r.rival_price) for r in got) == sorted((c, f, 30, 20.0 if c == "a" else 10.0) for c, f, _, _ in sites)
