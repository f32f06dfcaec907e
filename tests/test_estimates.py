"""Sketch-based estimates checked against brute-force answers."""

from __future__ import annotations

import math

import pytest

from faultline import jobs
from tests.conftest import duck, export_dirs


@pytest.mark.parametrize("export_dir", export_dirs())
def test_distinct_customer_estimates_within_tolerance(spark, export_dir):
    check_distinct_customers(spark, export_dir)


def test_distinct_customer_estimates_on_random_exports(spark, random_exports):
    for folder in random_exports:
        check_distinct_customers(spark, folder)


def check_distinct_customers(spark, export_dir):
    got = {r.region: (r.ticket_rows, r.estimated_customers)
           for r in jobs.approx_faulty_customers_by_region(spark, export_dir).collect()}
    exact = duck(export_dir).sql("""
        SELECT c.region, count(*), count(DISTINCT t.customer_id)
        FROM fact_fault_tickets t LEFT JOIN dim_customers c ON t.customer_id = c.customer_id
        GROUP BY c.region""").fetchall()
    assert len(got) == len(exact)
    for region, rows, distinct in exact:
        ticket_rows, estimate = got[region]
        assert ticket_rows == rows
        allowed = 1 if distinct < 20 else 0.05 * distinct
        assert abs(estimate - distinct) <= allowed, (region, estimate, distinct)


@pytest.mark.parametrize("export_dir", export_dirs())
def test_quantiles_are_values_near_the_exact_rank(spark, export_dir):
    check_quantiles(spark, export_dir)


def test_quantiles_on_random_exports(spark, random_exports):
    for folder in random_exports:
        check_quantiles(spark, folder)


def check_quantiles(spark, export_dir):
    got = {r.fault_type: r for r in jobs.resolution_hours_quantiles(spark, export_dir).collect()}
    con = duck(export_dir)
    groups = con.sql("SELECT DISTINCT fault_type FROM fact_fault_tickets").fetchall()
    assert len(got) == len(groups)
    for (fault_type,) in groups:
        where = "fault_type IS NULL" if fault_type is None else "fault_type = $1"
        params = [] if fault_type is None else [fault_type]
        values = sorted(v for (v,) in con.execute(
            f"SELECT resolution_time_hours FROM fact_fault_tickets WHERE {where} "
            "AND resolution_time_hours IS NOT NULL", params).fetchall())
        row = got[fault_type]
        assert row.tickets_with_hours == len(values)
        for q, answer in ((0.5, row.p50_hours), (0.9, row.p90_hours)):
            if not values:
                assert answer is None
                continue
            exact_pos = math.ceil(q * len(values))
            positions = [i + 1 for i, v in enumerate(values) if v == answer]
            assert positions, (fault_type, q, answer)
            assert min(abs(p - exact_pos) for p in positions) <= 0.01 * len(values) + 1e-9
