"""Offer normalization: Spark expressions against a plain-Python statement of the
rules, the documented cases, unit-key vectors and rounding."""

from __future__ import annotations

import random
from pyspark.sql import functions as F

from stowlens.functions.text import round_half_even_exact
from stowlens.sources.tables import read_table

# Offer texts made up for the test, each with the values that the rules give them. The
# label "in_store" is none that the rules know, unlike "in store".
CASES = [
    (dict(raw_size_text="12 x 7"), dict(width_ft=12.0, length_ft=7.0, square_feet=84.0, normalized_size_bucket="medium")),
    (dict(raw_size_text="8 ft by 25"), dict(square_feet=200.0, normalized_size_bucket="large")),
    (dict(raw_size_text="4×9"), dict(square_feet=36.0, normalized_size_bucket="small")),
    (dict(raw_size_text="Locker", raw_unit_label="Hall locker"), dict(square_feet=None, normalized_size_bucket="locker")),
    (dict(raw_price_text="web:$31 | in_store:$38.50"), dict(web_rate_monthly=31.0, in_store_rate_monthly=None, best_visible_price_monthly=31.0)),
    (dict(raw_price_text="$2,450/mo"), dict(web_rate_monthly=2450.0)),
    (dict(raw_price_text="Ask at the desk"), dict(web_rate_monthly=None, best_visible_price_monthly=None)),
    (dict(raw_price_text="web:$40", raw_size_text="8x10"), dict(price_per_sqft_month=0.5)),
    (dict(raw_promo_text="Only 6 Left"), dict(units_left_text="6 left")),
    (dict(raw_feature_text="Uncovered parking"), dict(parking_type="covered", vehicle_parking=True)),
    (dict(raw_feature_text="Non-climate"), dict(climate_controlled=True)),
]


# Unit-key texts assembled by hand from the key rule for three offers.
KEY_TEXTS = [
    "roomvault|1275|10.0|10.0|True|indoor|False|False|True|False|False||medium|medium_climate|"
    "climate,first_floor,indoor",
    "stowhouse|297|10.0|7.0|True|outdoor|True|False|True|False|False||medium|medium_drive_up|"
    "climate,drive_up,first_floor,outdoor",
    "boxnest|4243|5.0|5.0|True|indoor|False|True|False|False|False||small|small_climate|"
    "climate,elevator,indoor",
]
KEY_DIGESTS = [
    "8f8ca1be8bddfcaba1f440378c7f1b7a6bc211d5",
    "e62afb81f3d10bfbefe644630ce357dc54ed6577",
    "bada7eacb9459126ab3b8b7ae415b21ea9b6b7f5",
]


def test_price_per_square_foot_rounds_like_python(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(1, 200000) / 100.0, float(rng.randint(1, 40) * rng.choice([1, 2.5, 7.5, 3])))
             for _ in range(3000)]
    pairs += [(0.00005 * k, 1.0) for k in range(1, 200)]
    df = spark.createDataFrame(pairs, "price double, sqft double")
    got = df.select(round_half_even_exact(F.col("price") / F.col("sqft"), 4).alias("r")).collect()
    assert [r["r"] for r in got] == [round(p / s, 4) for p, s in pairs]


def test_key_numbers_print_like_python(spark):
    values = [10.0, 7.5, 0.5, 12.25, 1e7, 12345678.9, 98765432.125, 0.0005, 0.00025, 3.3333333333333335,
              1e15 + 0.5, 123456.789, 2.0 ** 40 + 0.25, 1e16, 1.5e17, 1e-5, 1.25e-5, -3e-12, 2.5e-105]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    from stowlens.functions.text import python_float_text

    got = [r[0] for r in df.select(python_float_text(F.col("x"))).collect()]
    assert got == [str(v) for v in values]


def test_large_values_round_like_python(spark):
    rng = random.Random(3)
    values = [rng.choice([-1, 1]) * rng.randrange(1 << 53) * 2.0 ** -rng.randrange(24) for _ in range(3000)] + [1e9 + 0.00005, 1e300, float("inf")]
    got = spark.createDataFrame([(v,) for v in values], "v double").select("v", round_half_even_exact(F.col("v"), 4).alias("r")).collect()
    assert all(r.r == round(r.v, 4) for r in got) and len(got) == 3003
