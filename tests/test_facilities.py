"""Discovery grammars, sampling order, overlap markets, upserts and deactivation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stowlens.operators import facilities as FAC

URLS_DDL = "run_id string, company string, sitemap_url string, fetched_at timestamp, position bigint, url string"
T0 = dt.datetime(2026, 7, 5, 11, 0)


def _discover(spark, rows):
    urls = spark.createDataFrame(rows, URLS_DDL)
    seen = spark.createDataFrame([("n", T0)], "run_id string, requested_at timestamp")
    return FAC.discover_facilities(urls, seen)


def test_url_grammars(spark):
    rows = [
        ("n", "roomvault", "s", T0, 1, "https://www.roomvault.example/storage/new_york/o'fallon/1937"),
        ("n", "roomvault", "s", T0, 2, "https://www.roomvault.example/storage/atlantis/twin__oaks/7"),
        ("n", "roomvault", "s", T0, 3, "https://www.roomvault.example/storage-tips/guide"),
        ("n", "stowhouse", "s", T0, 1, "https://www.stowhouse.example/self-storage-FL-cedar-falls/297.html"),
        ("n", "stowhouse", "s", T0, 2, "https://www.stowhouse.example/about"),
        ("n", "boxnest", "s", T0, 1, "https://www.boxnest.example/texas-self-storage/oak-springs-self-storage/4243.html"),
        ("n", "boxnest", "s", T0, 2, "https://www.boxnest.example/Texas-self-storage/oak-self-storage/1.html"),
        ("n", "boxnest", "s", T0, 3, "https://www.other.example/texas-self-storage/oak-self-storage/1.html"),
    ]
    out = {(r.company, r.discovery_order): r for r in _discover(spark, rows).collect()}
    assert (out["roomvault", 1].facility_id, out["roomvault", 1].city, out["roomvault", 1].state) == \
        ("1937", "O'Fallon", "NY")
    assert out["roomvault", 1].market_key == "O'Fallon, NY"
    assert (out["roomvault", 2].city, out["roomvault", 2].state, out["roomvault", 2].market_key) == \
        ("Twin  Oaks", None, None)
    assert out["roomvault", 3].facility_id == "guide" and out["roomvault", 3].state is None
    assert (out["stowhouse", 1].city, out["stowhouse", 1].state) == ("Cedar Falls", "FL")
    assert ("stowhouse", 2) not in out
    assert (out["boxnest", 1].state, out["boxnest", 1].facility_id) == ("TX", "4243")
    assert out["boxnest", 2].state is None
    assert ("boxnest", 3) not in out
    assert all(r.first_seen_at == T0 and r.active_flag for r in out.values())


def test_sample_order_round_robins_states(spark):
    states = ["TX", "TX", "AL", None, "AL", "TX"]
    markets = ["A, TX", "Hub, TX", "B, AL", None, "C, AL", "D, TX"]
    rows = [("a", str(i + 1), f"u{i + 1}", s, m, i + 1) for i, (s, m) in enumerate(zip(states, markets))]
    rows.append(("b", "99", "u99", "TX", "Hub, TX", 1))
    df = spark.createDataFrame(rows, "company string, facility_id string, source_url string, state string, "
                                     "market_key string, discovery_order bigint")
    picks = FAC.sample_facilities(df, n=5, max_markets=1).where(F.col("company") == "a").orderBy("pick").collect()
    assert [int(r.facility_id) for r in picks] == [3, 4, 2, 5, 1]
    assert FAC.sample_facilities(df, n=0).count() == 0
    overlap = FAC.overlap_markets(df).collect()
    assert [(r.market_key, r.facilities, r.companies, r.rank) for r in overlap] == [("Hub, TX", 2, 2, 1)]


FAC_DDL = ("company string, facility_id string, facility_name string, address string, city string, state string, "
           "zip string, latitude double, longitude double, source_url string, first_seen_at timestamp, "
           "last_seen_at timestamp, active_flag boolean, market_key string, msa string, raw_metadata string")


def _fac(fid, name=None, city=None, first=T0, last=T0, active=True, company="a"):
    return (company, fid, name, None, city, "TX", None, None, None, f"u{fid}", first, last, active,
            None, None, "{}")


def test_upsert_keeps_first_seen_and_known_values(spark):
    old = dt.datetime(2025, 1, 1)
    target = spark.createDataFrame([_fac("1", "Old", "Austin", first=old, last=old), _fac("2", "Keep", first=old)],
                                   FAC_DDL)
    source = spark.createDataFrame([_fac("1", None, "Dallas"), _fac("3", "New")], FAC_DDL)
    out = {r.facility_id: r for r in FAC.upsert_facilities(target, source).collect()}
    assert (out["1"].facility_name, out["1"].city, out["1"].first_seen_at, out["1"].last_seen_at) == \
        ("Old", "Dallas", old, T0)
    assert out["2"].facility_name == "Keep" and out["3"].facility_name == "New"
    again = FAC.upsert_facilities(FAC.upsert_facilities(target, source), source)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, FAC.upsert_facilities(target, source).collect()))


def test_deactivate_only_for_successful_companies(spark):
    reg = spark.createDataFrame([_fac("1"), _fac("2"), _fac("9", company="b")], FAC_DDL)
    found = spark.createDataFrame([("a", "1")], "company string, facility_id string")
    ok = spark.createDataFrame([("a",)], "company string")
    out = {(r.company, r.facility_id): r.active_flag for r in FAC.deactivate_missing(reg, found, ok).collect()}
    assert out == {("a", "1"): True, ("a", "2"): False, ("b", "9"): True}
