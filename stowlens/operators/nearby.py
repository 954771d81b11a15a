"""Facilities near each other on the globe, and what their rivals charge.

Positions become points in space, and space is cut into cubes a little wider than the
search distance. Two facilities within the distance lie in the same cube or in neighbouring
ones, whatever their latitude and on either side of the date line, so each facility is sent
to the 27 cubes around it and joined to those in them; the exact distance decides.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowlens.operators.graph import connected
from stowlens.session import materialize

EARTH_KM = 6371.0
SITE = ["company", "facility_id"]
#: Prices are compared within a run and unit type.
KIND = ["run_id", "normalized_unit_type"]
#: Facilities compared with as many others at a time, on average.
BLOCK = 500
RIVAL_SUMS = "company string, facility_id string, kind bigint, own_price double, rivals bigint, total double"


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """The great-circle distance between two positions in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    root = F.sqrt(half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2))
    return 2 * EARTH_KM * F.asin(F.least(root, F.lit(1.0)))


def in_cubes(facilities: DataFrame, km: float) -> DataFrame:
    """The facilities that have both coordinates, with the cube ``x, y, z`` that each lies in."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cube = {axis: F.floor(value * EARTH_KM / (km * 1.001)) for axis, value in point.items()}
    return facilities.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(*SITE, "latitude", "longitude").withColumns(cube)


def _around(placed: DataFrame, cube: list[str]) -> DataFrame:
    """Each row once for its cube and each of the 26 around it, named in ``_x, _y, _z``."""
    for axis in cube:
        placed = placed.withColumn(f"_{axis}", F.explode(F.array(*[F.col(axis) + d for d in (-1, 0, 1)])))
    return placed


def neighbours(facilities: DataFrame, km: float = 10.0) -> DataFrame:
    """Pairs of different facilities at most ``km`` apart, each in both directions:
    ``company, facility_id, other_company, other_facility_id``. Facilities that lack a
    coordinate have no neighbours; a (company, facility_id) must not repeat."""
    cube = ["x", "y", "z"]
    placed = in_cubes(facilities, km)
    around = _around(placed, cube).drop(*cube).withColumnsRenamed({f"_{axis}": axis for axis in cube})
    other = placed.select(*[F.col(c).alias(f"other_{c}") for c in [*SITE, "latitude", "longitude"]], *cube)
    near = distance_km(*map(F.col, ("latitude", "longitude", "other_latitude", "other_longitude"))) <= km
    different = (F.col("company") != F.col("other_company")) | (F.col("facility_id") != F.col("other_facility_id"))
    return around.join(other, list(cube)).where(near & different).select(*SITE, *[f"other_{c}" for c in SITE])


def _blocks(placed: DataFrame, cube: list[str]) -> DataFrame:
    """``placed`` with a ``block``: facilities of one cube in parts of about ``BLOCK``."""
    sizes = placed.groupBy(*cube).agg(F.ceil(F.count("*") / BLOCK).alias("_parts"))
    return placed.join(sizes, cube).withColumn("block", F.pmod(F.xxhash64(*SITE), "_parts")).drop("_parts")


def _rival_sums(km: float):
    """For two blocks of facilities: the number and sum of rivals' prices near each price of the first."""
    def table(sites: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The row in ``sites``, the kind and the value of each price."""
        return np.repeat(np.arange(len(sites)), sites["kinds"].map(len)), np.concatenate([*sites["kinds"]]), np.concatenate([*sites["prices"]])

    def sums(sites: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if sites.empty or others.empty:
            return pd.DataFrame({name.split()[0]: [] for name in RIVAL_SUMS.split(", ")})
        (row, kind, own), (other_row, other_kind, price) = table(sites), table(others)
        half = lambda c: np.sin(np.radians(others[c].to_numpy()[None, :] - sites[c].to_numpy()[:, None]) / 2) ** 2
        cos = lambda f: np.cos(np.radians(f["latitude"].to_numpy()))
        root = np.sqrt(half("latitude") + cos(sites)[:, None] * cos(others)[None, :] * half("longitude"))
        near = 2 * EARTH_KM * np.arcsin(np.minimum(root, 1.0)) <= km
        near = (near & (sites["company"].to_numpy()[:, None] != others["company"].to_numpy()[None, :])).astype(float)
        kinds, column = np.unique(other_kind, return_inverse=True)
        prices, present = np.zeros((2, len(others), len(kinds)))
        prices[other_row, column], present[other_row, column] = price, 1
        at = np.minimum(np.searchsorted(kinds, kind), len(kinds) - 1)
        rivals = np.where(kinds[at] == kind, (near @ present)[row, at], 0).astype("int64")
        out = pd.DataFrame({"company": sites["company"].to_numpy()[row], "facility_id": sites["facility_id"].to_numpy()[row],
                            "kind": kind, "own_price": own, "rivals": rivals, "total": (near @ prices)[row, at]})
        return out[out["rivals"] > 0]

    return sums


def nearby_rival_prices(offers: DataFrame, facilities: DataFrame, km: float = 10.0) -> DataFrame:
    """Each facility's median price of a unit type in a run, beside the mean of what other
    companies' facilities within ``km`` charge for that type in that run.

    Blocks of facilities in neighbouring cubes are compared as matrices: who is near whom, times
    what each charges in every run. No row is made for a pair of facilities and a run.
    """
    # Stored before they are filtered: a filter on derived columns would derive them again.
    priced = materialize(offers.select(*KIND, *SITE, "best_visible_price_monthly"))
    own = materialize(priced.where("best_visible_price_monthly IS NOT NULL AND normalized_unit_type IS NOT NULL").groupBy(
        *KIND, *SITE).agg(F.median("best_visible_price_monthly").alias("own_price")))
    kinds = materialize(own.select(*KIND).distinct().withColumn("kind", F.monotonically_increasing_id()))
    listed = own.join(F.broadcast(kinds), KIND).groupBy(*SITE).agg(F.sort_array(F.collect_list(F.struct("kind", "own_price"))).alias("own"))
    cube = ["x", "y", "z"]
    sites = materialize(_blocks(in_cubes(facilities, km), cube).join(listed, SITE).select(
        *SITE, "latitude", "longitude", *cube, "block", F.col("own.kind").alias("kinds"), F.col("own.own_price").alias("prices")))

    block = [*cube, "block"]
    other_block = [f"other_{c}" for c in block]
    blocks = sites.select(*block).distinct()
    others = blocks.toDF(*other_block)
    pairs = materialize(_around(blocks, cube).join(others, [F.col(f"_{c}") == F.col(f"other_{c}") for c in cube]).select(*block, *other_block))
    first = sites.join(pairs, block).groupBy(*block, *other_block)
    renamed = dict(zip(block, other_block))
    second = sites.select(*[F.col(c).alias(renamed.get(c, c)) for c in sites.columns]).join(pairs, other_block).groupBy(*block, *other_block)
    around = first.cogroup(second).applyInPandas(_rival_sums(km), RIVAL_SUMS).groupBy(*SITE, "kind", "own_price").agg(
        F.sum("rivals").alias("rivals"), (F.sum("total") / F.sum("rivals")).alias("rival_price"))
    rival = F.col("rival_price")
    return around.join(F.broadcast(kinds), "kind").select(
        "run_id", *SITE, "normalized_unit_type", "own_price", "rivals", "rival_price",
        F.when(rival != 0, (F.col("own_price") - rival) / rival).alias("premium_discount_pct"))


def trade_areas(facilities: DataFrame, km: float = 10.0) -> DataFrame:
    """The ``trade_area`` of each facility that has both coordinates.

    Facilities at most ``km`` apart share an area, and so do those joined by others between
    them. An area is named for the least ``company/facility_id`` in it.
    """
    name = lambda company, facility: F.concat_ws("/", company, facility)
    links = neighbours(facilities, km).select(name("company", "facility_id").alias("a"), name("other_company", "other_facility_id").alias("b"))
    placed = facilities.where("latitude IS NOT NULL AND longitude IS NOT NULL").select(*SITE, name(*SITE).alias("node"))
    return placed.join(connected(links.where("a < b")), "node", "left").select(*SITE, F.coalesce("label", "node").alias("trade_area"))


def trade_area_prices(offers: DataFrame, facilities: DataFrame, km: float = 10.0) -> DataFrame:
    """Each company's median price and share of the priced offers in a trade area and run."""
    area = ["run_id", "trade_area"]
    # Stored before they are filtered: a filter on derived columns would derive them again.
    priced = materialize(offers.select("run_id", *SITE, "best_visible_price_monthly"))
    placed = priced.where("best_visible_price_monthly IS NOT NULL").join(trade_areas(facilities, km), SITE)
    found = materialize(placed.groupBy(*area, "company").agg(
        F.count_distinct("facility_id").alias("facilities"), F.count("*").alias("units"), F.median("best_visible_price_monthly").alias("median_price")))
    return found.join(found.groupBy(*area).agg(F.sum("units").alias("all_units")), area).select(
        *area, "company", "facilities", "units", "median_price", (F.col("units") / F.col("all_units")).alias("unit_share"))
