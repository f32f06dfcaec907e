"""Every job with a DuckDB statement of its result, compared on whole exports."""

from __future__ import annotations

import pytest

from faultline import jobs
from faultline.functions import dialect
from faultline.operators import hierarchy, quality, rederive
from faultline.plans import dashboard, findings, operations, service, standard, views
from tests.conftest import assert_matches_sql, export_dirs

CASES = {
    "vw_sla_compliance": (jobs.vw_sla_compliance, views.SLA_COMPLIANCE_DUCKDB),
    "vw_engineer_fault_performance": (jobs.vw_engineer_fault_performance, views.ENGINEER_FAULT_PERFORMANCE_DUCKDB),
    "vw_monthly_order_trend": (jobs.vw_monthly_order_trend, views.MONTHLY_ORDER_TREND_DUCKDB),
    "vw_engineer_visit_performance": (jobs.vw_engineer_visit_performance, views.ENGINEER_VISIT_PERFORMANCE_DUCKDB),
    "vw_repeat_fault_rate": (jobs.vw_repeat_fault_rate, views.REPEAT_FAULT_RATE_DUCKDB),
    "sla_kpis": (jobs.sla_kpis, dashboard.SLA_KPIS_DUCKDB),
    "sla_compliance_by_region": (jobs.sla_compliance_by_region, dashboard.SLA_COMPLIANCE_BY_REGION_DUCKDB),
    "orders_vs_breaches_by_type": (jobs.orders_vs_breaches_by_type, dashboard.ORDERS_VS_BREACHES_BY_TYPE_DUCKDB),
    "engineer_scorecard": (jobs.engineer_scorecard, dashboard.ENGINEER_SCORECARD_DUCKDB),
    "visit_completion_by_engineer": (jobs.visit_completion_by_engineer,
                                     dashboard.VISIT_COMPLETION_BY_ENGINEER_DUCKDB),
    "order_trend_by_type": (jobs.order_trend_by_type, dashboard.ORDER_TREND_BY_TYPE_DUCKDB),
    "repeat_rate_by_region": (jobs.repeat_rate_by_region, dashboard.REPEAT_RATE_BY_REGION_DUCKDB),
    "faults_by_customer_type": (jobs.faults_by_customer_type, dashboard.FAULTS_BY_CUSTOMER_TYPE_DUCKDB),
    "worst_sla_region": (jobs.worst_sla_region, findings.WORST_SLA_REGION_DUCKDB),
    "best_sla_order_type": (jobs.best_sla_order_type, findings.BEST_SLA_ORDER_TYPE_DUCKDB),
    "overall_resolution_hours": (jobs.overall_resolution_hours, findings.OVERALL_RESOLUTION_HOURS_DUCKDB),
    "overall_breach_rate": (jobs.overall_breach_rate, findings.OVERALL_BREACH_RATE_DUCKDB),
    "fault_share_by_customer_type": (jobs.fault_share_by_customer_type, findings.FAULT_SHARE_BY_CUSTOMER_TYPE_DUCKDB),
    "engineer_combined_scorecard": (jobs.engineer_combined_scorecard,
                                    findings.ENGINEER_COMBINED_SCORECARD_DUCKDB),
    "sla_evaluation": (jobs.sla_evaluation, rederive.SLA_EVALUATION_DUCKDB),
    "ticket_resolved_day": (jobs.ticket_resolved_day, rederive.TICKET_RESOLVED_DAY_DUCKDB),
    "repeat_fault_flag": (jobs.repeat_fault_flag, rederive.REPEAT_FAULT_FLAG_DUCKDB),
    "table_scan": (jobs.table_scan, jobs.TABLE_SCAN_DUCKDB),
    "schema_columns": (jobs.schema_columns, jobs.SCHEMA_COLUMNS_DUCKDB),
    "load_overwrite": (jobs.load_overwrite, jobs.LOAD_OVERWRITE_DUCKDB),
    "warehouse_refresh": (jobs.warehouse_refresh, jobs.WAREHOUSE_REFRESH_DUCKDB),
    "published_views": (jobs.published_views, jobs.PUBLISHED_VIEWS_DUCKDB),
    "reporting_refresh": (jobs.reporting_refresh, jobs.REPORTING_REFRESH_DUCKDB),
    "key_integrity": (jobs.key_integrity, quality.KEY_INTEGRITY_DUCKDB),
    "domain_check": (jobs.domain_check, quality.DOMAIN_CHECK_DUCKDB),
    "sla_compliance_stream": (jobs.sla_compliance_stream, views.SLA_COMPLIANCE_DUCKDB),
    "monthly_order_trend_stream": (jobs.monthly_order_trend_stream, views.MONTHLY_ORDER_TREND_DUCKDB),
    "engineer_visit_performance_stream": (jobs.engineer_visit_performance_stream,
                                          views.ENGINEER_VISIT_PERFORMANCE_DUCKDB),
    "repeat_fault_rate_stream": (jobs.repeat_fault_rate_stream, views.REPEAT_FAULT_RATE_DUCKDB),
    "engineer_fault_performance_stream": (jobs.engineer_fault_performance_stream,
                                          views.ENGINEER_FAULT_PERFORMANCE_DUCKDB),
    "hierarchy_walk": (jobs.hierarchy_walk, hierarchy.NETWORK_HIERARCHY_DUCKDB),
    "dialect_expressions": (jobs.dialect_expressions, dialect.ORDER_EXPRESSIONS_DUCKDB),
    "exchange_fault_rate": (jobs.exchange_fault_rate, findings.EXCHANGE_FAULT_RATE_DUCKDB),
    "sla_flag_audit": (jobs.sla_flag_audit, quality.SLA_FLAG_AUDIT_DUCKDB),
    "repeat_flag_audit": (jobs.repeat_flag_audit, quality.REPEAT_FLAG_AUDIT_DUCKDB),
    "overdue_orders": (jobs.overdue_orders, operations.OVERDUE_ORDERS_DUCKDB),
    "first_visit_fix_rate": (jobs.first_visit_fix_rate, operations.FIRST_VISIT_FIX_RATE_DUCKDB),
    "fault_backlog_by_day": (jobs.fault_backlog_by_day, operations.FAULT_BACKLOG_BY_DAY_DUCKDB),
    "calendar_dimension": (jobs.calendar_dimension, operations.CALENDAR_DIMENSION_DUCKDB),
    "customer_service_record": (jobs.customer_service_record, service.CUSTOMER_SERVICE_RECORD_DUCKDB),
    "open_order_ages": (jobs.open_order_ages, service.OPEN_ORDER_AGES_DUCKDB),
    "standardised_load": (jobs.standardised_load, standard.STANDARDISED_LOAD_DUCKDB),
}


@pytest.mark.parametrize("export_dir", export_dirs())
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, export_dir):
    job, sql = CASES[name]
    assert_matches_sql(job(spark, export_dir), sql, export_dir)
