"""Exact means and rates against Python's Decimal arithmetic on many random groups."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from faultline.functions.measures import exact_mean, pct, tenths, units


def half_up(value: Decimal, places: str) -> float:
    return float(value.quantize(Decimal(places), rounding=ROUND_HALF_UP))


def test_one_decimal_means_match_decimal_arithmetic(spark):
    rng = random.Random(11)
    rows, expected = [], {}
    for group in range(400):
        values = [round(rng.uniform(0, 80), 1) for _ in range(rng.randint(1, 9))]
        if group % 50 == 0:
            values = [1.1, 5.6]  # a tie that float means round down
        rows += [(group, v) for v in values]
        total = sum(Decimal(str(v)) for v in values)
        expected[group] = half_up(total / len(values), "0.1")
    df = spark.createDataFrame(rows, "g int, h double")
    got = df.groupBy("g").agg(exact_mean(F.sum(tenths("h")), F.count("h"), 1, 1).alias("m")).collect()
    assert {r.g: r.m for r in got} == expected


def test_whole_number_means_round_half_away_from_zero(spark):
    rng = random.Random(5)
    rows, expected = [], {}
    for group in range(300):
        values = [rng.choice([-1, 0, 1440]) if rng.random() < 0.1 else rng.randint(5, 90)
                  for _ in range(rng.randint(1, 8))]
        rows += [(group, v) for v in values]
        mean = Decimal(sum(values)) / len(values)
        magnitude = half_up(abs(mean), "0.1")
        expected[group] = -magnitude if mean < 0 else magnitude
    df = spark.createDataFrame(rows, "g int, m bigint")
    got = df.groupBy("g").agg(exact_mean(F.sum(units("m", 0)), F.count("m"), 0, 1).alias("avg")).collect()
    assert {r.g: r.avg for r in got} == expected


def test_rates_match_decimal_rounding_of_the_double_quotient(spark):
    pairs = [(n, d) for d in range(1, 120) for n in range(0, d + 1)]
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = {(r.n, r.d): r.p for r in df.select("n", "d", pct("n", "d").alias("p")).collect()}
    for (n, d), p in got.items():
        assert p == half_up(Decimal(repr(n / d * 100)), "0.01"), (n, d, p)
