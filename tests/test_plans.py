"""Physical plans: column pruning, broadcast of the calendar only, no Python in the hot path."""

from __future__ import annotations

import pytest

from faultline import jobs
from tests.conftest import data_dir

ROW_JOBS = [
    jobs.vw_sla_compliance, jobs.vw_engineer_fault_performance, jobs.vw_monthly_order_trend,
    jobs.vw_engineer_visit_performance, jobs.vw_repeat_fault_rate, jobs.sla_kpis, jobs.repeat_fault_flag,
    jobs.key_integrity, jobs.domain_check, jobs.engineer_combined_scorecard, jobs.hierarchy_walk,
    jobs.approx_faulty_customers_by_region, jobs.resolution_hours_quantiles,
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ROW_JOBS, ids=[j.__name__ for j in ROW_JOBS])
def test_no_python_evaluation(spark, job):
    text = plan(job(spark, str(data_dir() / "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_scan_reads_only_needed_columns(spark):
    text = plan(jobs.vw_sla_compliance(spark, str(data_dir() / "sf0.001")))
    orders_scan = [line for line in text.splitlines() if "fact_orders.parquet" in line][0]
    assert "order_type" in orders_scan and "sla_breached" in orders_scan
    assert "exchange_id" not in orders_scan and "actual_completion_days" not in orders_scan


def test_only_the_calendar_is_broadcast_by_hint(spark):
    export = str(data_dir() / "sf0.001")

    def hinted(df) -> bool:
        return "BROADCAST" in df._jdf.queryExecution().optimizedPlan().toString().upper()

    assert hinted(jobs.vw_monthly_order_trend(spark, export))
    for job in (jobs.vw_sla_compliance, jobs.vw_engineer_fault_performance, jobs.vw_engineer_visit_performance,
                jobs.vw_repeat_fault_rate, jobs.approx_faulty_customers_by_region, jobs.exchange_fault_rate):
        assert not hinted(job(spark, export)), job.__name__


def test_facts_are_aggregated_before_the_dimension_join(spark):
    text = plan(jobs.vw_repeat_fault_rate(spark, str(data_dir() / "sf0.001")))
    # The partial aggregate by customer_id sits below the join.
    join_at = min(text.find("Join"), text.find("BroadcastHashJoin") if "BroadcastHashJoin" in text else 10**9)
    assert "HashAggregate(keys=[customer_id" in text[join_at:]
