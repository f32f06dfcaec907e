"""Single operators: calendar, keys, SLA rule, resolved day, repeat numbering, measures."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from faultline.functions.dates import date_key, day_of_key
from faultline.functions.keys import business_key, key_number
from faultline.functions.measures import exact_mean, pct
from faultline.operators import builders
from faultline.operators.calendar import build_calendar
from faultline.operators.rederive import flag_repeat_faults
from faultline.operators.windows import occurrence_number


def test_calendar_covers_both_years(spark):
    cal = build_calendar(spark)
    assert cal.count() == 731
    assert cal.filter("is_weekend").count() == 208
    leap = cal.filter("date_id = 20240229").collect()[0]
    assert (leap.day, leap.month, leap.month_name, leap.quarter, leap.year, leap.day_of_week) == (
        29, 2, "February", 1, 2024, "Thursday")


def test_calendar_is_empty_when_start_is_after_end(spark):
    assert build_calendar(spark, dt.date(2025, 1, 2), dt.date(2025, 1, 1)).count() == 0


def test_business_key_width_is_a_minimum(spark):
    df = spark.createDataFrame([(123456,), (7,), (None,)], "n bigint")
    got = [r[0] for r in df.select(business_key("CUST", "n", 5)).collect()]
    assert got == ["CUST123456", "CUST00007", None]


def test_key_number_parses_digits_only(spark):
    df = spark.createDataFrame([("TCK000012",), ("TCK1000001",), ("XYZ1",), ("TCKab",), (None,)], "k string")
    assert [r[0] for r in df.select(key_number("TCK", "k")).collect()] == [12, 1000001, None, None, None]


def test_day_keys_round_trip_and_reject_impossible_days(spark):
    df = spark.createDataFrame([(20240229,), (20230229,), (20241301,), (None,)], "k bigint")
    days = [r[0] for r in df.select(day_of_key("k")).collect()]
    assert days == [dt.date(2024, 2, 29), None, None, None]
    assert spark.range(1).select(date_key(F.lit(dt.date(2024, 2, 29)))).first()[0] == 20240229


@pytest.mark.parametrize("status,target,took,days,breached", [
    ("Completed", 2, 2, 2, False),
    ("Completed", 2, 3, 3, True),
    ("Pending", 2, 9, None, False),
    ("completed", 2, 9, None, False),
    (None, 2, 9, None, False),
    ("Completed", 2, None, None, None),
])
def test_sla_rule(spark, status, target, took, days, breached):
    df = spark.createDataFrame([(status, target, took)], "status string, sla_target_days bigint, elapsed_days bigint")
    row = builders.with_sla(df).first()
    assert (row.actual_completion_days, row.sla_breached) == (days, breached)


@pytest.mark.parametrize("day,hours,expected", [
    (20240229, 23.9, 20240229), (20240229, 24.0, 20240301), (20251231, 72.0, 20260103),
    (20240101, 0.0, 20240101), (None, 5.0, None), (20240101, None, None),
])
def test_resolved_day(spark, day, hours, expected):
    df = spark.createDataFrame([(day, hours)], "d bigint, h double")
    assert df.select(builders.resolved_day_key("d", "h")).first()[0] == expected


def test_repeat_flag_numbers_by_ticket_number_not_text(spark):
    rows = [("TCK000001", "C1"), ("TCK000002", "C1"), ("TCK000003", "C2"), ("TCK000004", "C1"),
            ("TCK000005", "C9"), ("TCK000005", "C9"), ("TCK999999", "C2"), ("TCK1000001", "C2"),
            ("TCK000006", None), ("TCK000007", None)]
    df = spark.createDataFrame(rows, "ticket_id string, customer_id string")
    got = {r.ticket_id: (r.occurrence, r.repeat_fault) for r in flag_repeat_faults(df).collect()}
    assert got == {
        "TCK000001": (1, False), "TCK000002": (2, True), "TCK000003": (1, False), "TCK000004": (3, True),
        "TCK000005": (1, False), "TCK999999": (2, True), "TCK1000001": (3, True),
        "TCK000006": (1, False), "TCK000007": (2, True),
    }


def test_occurrence_number_splits_a_hot_key_into_blocks(spark):
    # One key holds most rows and spans many blocks; the numbering must equal a plain row_number.
    keys = ["hot"] * 500 + [f"k{i % 7}" for i in range(120)] + [None] * 30
    numbers = list(range(1000, 1000 + len(keys)))[::-1]
    pdf = pd.DataFrame({"key": keys, "n": numbers, "tag": [f"t{n}" for n in numbers]})
    df = spark.createDataFrame(pdf, "key string, n bigint, tag string")
    got = occurrence_number(df, "key", "n", "tag", block=16).toPandas()
    expected = pdf.sort_values("n").assign(
        occurrence=lambda p: p.groupby(p["key"].fillna("\x00")).cumcount() + 1)
    merged = got.merge(expected, on="tag", suffixes=("", "_exp"))
    assert len(merged) == len(pdf)
    assert (merged["occurrence"] == merged["occurrence_exp"]).all()


def test_build_tickets_applies_gate_and_resolved_day(spark):
    raw = spark.createDataFrame(
        [(1, 5, 1, 1, dt.date(2024, 2, 29), "Line Fault", 24.0, True),
         (2, 5, 1, 1, dt.date(2024, 3, 1), "Line Fault", 1.0, False),
         (3, 5, 1, 1, dt.date(2024, 3, 2), "Line Fault", 1.0, True)],
        "ticket_no bigint, customer_no bigint, exchange_no bigint, engineer_no bigint, reported_date date, "
        "fault_type string, resolution_time_hours double, repeat_gate boolean")
    got = {r.ticket_id: r for r in builders.build_tickets(raw).collect()}
    assert got["TCK000001"].resolved_date_id == 20240301 and got["TCK000001"].repeat_fault is False
    assert got["TCK000002"].repeat_fault is False
    assert got["TCK000003"].repeat_fault is True
    assert got["TCK000003"].customer_id == "CUST00005"


def test_build_visits_routes_parent(spark):
    raw = spark.createDataFrame(
        [(1, "order", 12, 3, dt.date(2024, 1, 1), "Completed", "AM", 10, "Fixed"),
         (2, "ticket", 12, 3, dt.date(2024, 1, 1), "Missed", "PM", 10, "Fixed"),
         (3, None, 12, 3, dt.date(2024, 1, 1), "Missed", "PM", 10, "Fixed")],
        "visit_no bigint, parent_kind string, parent_no bigint, engineer_no bigint, scheduled_date date, "
        "visit_status string, appointment_slot string, travel_time_minutes bigint, visit_outcome string")
    got = [(r.visit_id, r.order_id, r.ticket_id) for r in builders.build_visits(raw).orderBy("visit_id").collect()]
    assert got == [("VIS000001", "ORD000012", None), ("VIS000002", None, "TCK000012"), ("VIS000003", None, None)]


def test_exact_mean_rounds_half_away_from_zero(spark):
    # Float means get some of these wrong: 1.1 and 5.6 average to 3.35 exactly.
    df = spark.createDataFrame([(33, 2), (479, 2), (-33, 2), (7, 0), (2625, 100)], "s bigint, n bigint")
    got = [r[0] for r in df.select(exact_mean("s", "n", 1, 1)).collect()]
    assert got == [1.7, 24.0, -1.7, None, 2.6]
    minutes = spark.createDataFrame([(105, 4)], "s bigint, n bigint").select(exact_mean("s", "n", 0, 1)).first()[0]
    assert minutes == 26.3


def test_pct_is_null_for_zero_denominator(spark):
    df = spark.createDataFrame([(23, 160), (1, 0), (2, 3)], "a bigint, b bigint")
    assert [r[0] for r in df.select(pct("a", "b")).collect()] == [14.37, None, 66.67]


def test_number_rows_matches_a_global_row_number(spark):
    from faultline.operators.windows import number_rows

    values = [(n % 97, f"r{n}") for n in range(400)] + [(None, "z1"), (None, "z0")]
    df = spark.createDataFrame(values, "v bigint, tag string")
    got = {r.tag: r.row_number for r in number_rows(df, "v", "tag", block=8).collect()}
    expected = sorted(values, key=lambda r: (r[0] is None, r[0] if r[0] is not None else 0, r[1]))
    assert got == {tag: i for i, (_, tag) in enumerate(expected, start=1)}


def test_days_since_counts_from_today(spark):
    from faultline.functions.dialect import days_since

    row = spark.range(1).select(
        days_since(F.date_sub(F.current_date(), 3)).alias("three"), days_since(F.current_date()).alias("zero")
    ).first()
    assert (row.three, row.zero) == (3, 0)


def test_running_total_matches_the_monthly_trend(spark):
    from faultline.operators.windows import running_total
    from faultline.plans import views
    from tests.conftest import normalise
    from tests.edge_data import edge_tables

    t = edge_tables(spark)
    trend = views.vw_monthly_order_trend(t["fact_orders"], t["dim_date"])
    again = running_total(trend.drop("running_total"), "monthly_orders", ["order_type"], ["year", "month"])
    assert normalise(again.collect()) == normalise(trend.collect())
