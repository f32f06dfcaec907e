"""Views, datasets and findings on the hand-made schema, against hand-worked answers."""

from __future__ import annotations

import pytest

from faultline.plans import dashboard, findings, views
from tests.conftest import normalise
from tests.edge_data import edge_tables


@pytest.fixture(scope="module")
def t(spark):
    return edge_tables(spark)


def rows(df):
    return normalise(df.collect())


def test_sla_compliance_divides_by_completed_orders(t):
    got = views.vw_sla_compliance(t["fact_orders"], t["dim_customers"])
    assert rows(got) == normalise([
        ("London", "Repair", 4, 3, 1, 33.33, 66.67),
        ("Wales", "Upgrade", 1, 0, 0, None, None),
        (None, "Repair", 1, 1, 0, 0.0, 100.0),
    ])


def test_engineer_fault_performance_merges_namesakes_and_rounds_ties_away(t):
    got = views.vw_engineer_fault_performance(t["fact_fault_tickets"], t["dim_engineers"])
    assert rows(got) == normalise([
        ("Sam Lee", "London", "Repair", 2, 24.0, 23.9, 24.0, 1),
        ("Ali Khan", "Wales", "Field Ops", 2, 36.5, 1.0, 72.0, 0),
        (None, None, None, 1, 10.0, 10.0, 10.0, 0),
    ])


def test_monthly_trend_carries_across_years_with_undated_first(t):
    got = views.vw_monthly_order_trend(t["fact_orders"], t["dim_date"])
    assert rows(got) == normalise([
        (None, None, None, "Repair", 1, 1),
        (2024, 1, "January", "Repair", 2, 3),
        (2024, 3, "March", "Repair", 1, 4),
        (2025, 1, "January", "Repair", 1, 5),
        (2024, 2, "February", "Upgrade", 1, 1),
    ])


def test_visit_performance_counts_cancelled_in_total_and_mean(t):
    got = views.vw_engineer_visit_performance(t["fact_engineer_visits"], t["dim_engineers"])
    assert rows(got) == normalise([
        ("Sam Lee", "London", "Repair", 4, 1, 1, 1, 25.0, 26.3),
        ("Ali Khan", "Wales", "Field Ops", 1, 1, 0, 0, 100.0, 90.0),
    ])


def test_repeat_fault_rate_counts_null_flag_as_fault_not_repeat(t):
    got = views.vw_repeat_fault_rate(t["fact_fault_tickets"], t["dim_customers"])
    assert rows(got) == normalise([
        ("London", "Residential", 3, 1, 33.33, 16.3),
        ("London", "Business", 1, 0, 0.0, 72.0),
        (None, None, 1, 0, 0.0, 10.0),
    ])


def test_kpis_give_mean_of_rates_and_pooled_rate(t):
    got = dashboard.sla_kpis(t["fact_orders"], t["dim_customers"]).collect()
    assert [tuple(r) for r in got] == [(6, 1, 16.67, 25.0)]


def test_kpis_under_region_slicer(t):
    got = dashboard.sla_kpis(t["fact_orders"], t["dim_customers"], ["London"]).collect()
    assert [tuple(r) for r in got] == [(4, 1, 33.33, 33.33)]


def test_slicer_never_selects_null_and_empty_selection_keeps_all(t):
    by_region = dashboard.sla_compliance_by_region(t["fact_orders"], t["dim_customers"], ["Wales"])
    assert rows(by_region) == [("Wales", 1, 0, 0, None)]
    everything = dashboard.sla_compliance_by_region(t["fact_orders"], t["dim_customers"], [])
    assert len(everything.collect()) == 3


def test_findings(t):
    worst = findings.worst_sla_region(t["fact_orders"], t["dim_customers"]).collect()
    assert [tuple(r) for r in worst] == [("London", 3, 1, 33.33)]
    best = findings.best_sla_order_type(t["fact_orders"]).collect()
    assert [tuple(r) for r in best] == [("Repair", 4, 3, 75.0)]
    overall = findings.overall_breach_rate(t["fact_orders"], t["dim_customers"]).collect()
    assert [tuple(r) for r in overall] == [(4, 1, 25.0)]
    hours = findings.overall_resolution_hours(t["fact_fault_tickets"]).collect()
    assert [tuple(r) for r in hours] == [(5, 5, 26.2)]
    share = findings.fault_share_by_customer_type(t["fact_fault_tickets"], t["dim_customers"])
    assert rows(share) == normalise([("Residential", 3, 60.0), ("Business", 1, 20.0), (None, 1, 20.0)])


def test_top_finding_ties_go_to_first_text(spark, t):
    tied = spark.createDataFrame(
        [("O1", "C1", None, None, None, "Zeta", "Completed", None, None, False),
         ("O2", "C2", None, None, None, "Alpha", "Completed", None, None, False)],
        t["fact_orders"].schema)
    best = findings.best_sla_order_type(tied).collect()
    assert best[0]["order_type"] == "Alpha"


def test_combined_scorecard_fills_missing_side(t):
    got = findings.engineer_combined_scorecard(
        t["fact_fault_tickets"], t["fact_engineer_visits"], t["dim_engineers"])
    assert rows(got) == normalise([
        ("Sam Lee", "London", "Repair", 2, 24.0, 1, 4, 25.0, 26.3),
        ("Ali Khan", "Wales", "Field Ops", 2, 36.5, 0, 1, 100.0, 90.0),
        (None, None, None, 1, 10.0, 0, 0, None, None),
    ])


def test_customer_copies_multiply_counts(spark, t):
    doubled = t["dim_customers"].unionByName(t["dim_customers"].filter("customer_id = 'C3'"))
    got = views.vw_sla_compliance(t["fact_orders"], doubled).filter("region = 'Wales'").collect()
    assert got[0]["total_orders"] == 2


@pytest.mark.parametrize("name", sorted(views.VIEWS))
def test_views_over_empty_facts_have_no_rows_and_full_schema(spark, t, name):
    view = views.VIEWS[name]
    inputs = {n: t[n] for n in view.inputs}
    fact = view.inputs[0]
    inputs[fact] = spark.createDataFrame([], t[fact].schema)
    got = view.frame(spark, **inputs)
    assert got.collect() == []
    assert tuple(got.columns) == view.columns


def test_dashboard_page_returns_every_visual(t):
    page = dashboard.dashboard_page(t, 3, ["Residential"])
    assert set(page) == {"order_trend_by_type", "repeat_rate_by_region", "faults_by_customer_type"}
    assert rows(page["faults_by_customer_type"]) == [("Residential", 3)]
    long_form = dashboard.page_rows(3, page)
    assert long_form.columns == ["page", "visual", "row_json"]
    assert long_form.count() == sum(df.count() for df in page.values())
