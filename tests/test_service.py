"""Forecasts held against what came, and versions of tables with known differences. The rows compared are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faultline import jobs
from faultline.plans import comparison, service
from tests.conftest import data_dir


@pytest.mark.parametrize("by", [["date_id"], ["region", "order_type"]])
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecasts_come_near_the_orders_that_came(spark, scale, by):
    found = jobs.order_demand_forecast(spark, str(data_dir() / scale))
    sums = found.groupBy(*by).agg(F.sum("forecast_orders").alias("f"), F.sum("actual_orders").alias("a")).collect()
    near = [abs(r.f - r.a) <= 0.1 * r.a + 2 * (r.a + 1) ** 0.5 for r in sums]
    assert sum(near) >= 0.9 * len(near) and all(r.f >= 0 for r in sums)


def test_later_orders_change_no_forecast(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(60)]
    rows = [(f"O{i}", "C" if i % 3 else None, "Repair" if i % 2 else None, int(f"{d:%Y%m%d}")) for i, d in enumerate(days * 3)]
    schema = "order_id string, customer_id string, order_type string, order_date_id bigint"
    customers = spark.createDataFrame([("C", "Wales"), ("C", "Wales")], "customer_id string, region string")

    def forecast(orders):
        found = service.order_demand_forecast(spark.createDataFrame(orders, schema), customers, days[0], days[40], 10).collect()
        return sorted(((r.date_id, r.region, r.order_type, round(r.forecast_orders, 6)) for r in found), key=str), sum(r.actual_orders for r in found)

    until = [r for r in rows if r[3] <= int(f"{days[40]:%Y%m%d}")]
    assert forecast(rows + rows)[0] == forecast(until)[0] and len(forecast(until)[0]) == 40
    assert (forecast(rows)[1], forecast(until)[1]) == (30, 0)
    assert forecast([]) == ([], 0)


def test_every_difference_between_two_versions_is_listed(spark):
    schema = "k string, a string, b double"
    old = spark.createDataFrame([("same", "x", 1.0), ("same", "x", 1.0), ("gone", None, None), ("nulls", None, None), ("both", "x ", None), ("case", "X", 2.0)], schema)
    new = spark.createDataFrame([("same", "x", 1.0), ("here", "y", None), ("nulls", None, None), ("both", "x", 0.5), ("case", "x", 2.0), ("case", "x", 2.0)], schema)
    found = sorted(map(tuple, comparison.compare_tables(old, new, "t", "k").collect()), key=str)
    assert found == sorted([("t", "gone", "missing", None, None, None), ("t", "here", "added", None, None, None), ("t", "both", "changed", "a", "x ", "x"),
                            ("t", "both", "changed", "b", None, "0.5"), ("t", "case", "changed", "a", "X", "x")], key=str)
    back = {"missing": "added", "added": "missing", "changed": "changed"}
    assert sorted(((t, k, back[d], c, n, o) for t, k, d, c, o, n in comparison.compare_tables(new, old, "t", "k").collect()), key=str) == found
    assert comparison.compare_tables(old, old, "t", "k").count() == 0
