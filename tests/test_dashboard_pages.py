"""Whole pages equal their visuals computed one by one, with and without a slicer."""

from __future__ import annotations

import pytest

from faultline.operators.calendar import build_calendar
from faultline.plans import dashboard
from faultline.sources.export import read_export
from tests.conftest import data_dir, normalise

SINGLE = {
    "sla_kpis": lambda t, s: dashboard.sla_kpis(t["fact_orders"], t["dim_customers"], s),
    "sla_compliance_by_region": lambda t, s: dashboard.sla_compliance_by_region(
        t["fact_orders"], t["dim_customers"], s),
    "orders_vs_breaches_by_type": lambda t, s: dashboard.orders_vs_breaches_by_type(
        t["fact_orders"], t["dim_customers"], s),
    "engineer_scorecard": lambda t, s: dashboard.engineer_scorecard(t["fact_fault_tickets"], t["dim_engineers"], s),
    "visit_completion_by_engineer": lambda t, s: dashboard.visit_completion_by_engineer(
        t["fact_engineer_visits"], t["dim_engineers"], s),
    "order_trend_by_type": lambda t, s: dashboard.order_trend_by_type(t["fact_orders"], t["dim_date"]),
    "repeat_rate_by_region": lambda t, s: dashboard.repeat_rate_by_region(
        t["fact_fault_tickets"], t["dim_customers"], s),
    "faults_by_customer_type": lambda t, s: dashboard.faults_by_customer_type(
        t["fact_fault_tickets"], t["dim_customers"], s),
}


@pytest.mark.parametrize("page,selection", [
    (1, None), (1, ["London", "Wales"]), (2, None), (2, ["Repair"]), (3, None), (3, ["Business"]),
])
def test_page_equals_single_visuals(spark, page, selection):
    tables = {**read_export(spark, str(data_dir() / "sf0.01")), "dim_date": build_calendar(spark)}
    visuals = dashboard.dashboard_page(tables, page, selection)
    assert set(visuals) == set(dashboard.PAGES[page][1])
    for name, df in visuals.items():
        assert normalise(df.collect()) == normalise(SINGLE[name](tables, selection).collect()), name
