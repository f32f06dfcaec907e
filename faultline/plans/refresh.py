"""The reporting refresh: load the warehouse, publish the views and write every
dashboard dataset as a table of its own name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.operators.calendar import build_calendar
from faultline.plans import dashboard, views
from faultline.sources.export import read_export
from faultline.sources.warehouse import Warehouse, materialize


def source_tables(spark: SparkSession, export_dir: str) -> dict[str, DataFrame]:
    """The six export tables read with their declared schemas, plus the reporting calendar."""
    return {"dim_date": build_calendar(spark), **read_export(spark, export_dir)}


def reporting_refresh(warehouse: Warehouse, tables: dict[str, DataFrame]) -> DataFrame:
    """Load the seven tables, publish the five views, then write the eight dashboard
    datasets. One row per written object: object_name, kind ('table', 'view' or
    'dataset') and row_count. Every object is replaced on each run.

    The SLA and fault rollups are computed once from the loaded tables and
    checkpointed; the datasets of each are derived from it, and each view's row
    count is read from the result that already holds one row per view row, so
    the facts are not scanned again for counting.
    """
    spark = warehouse.spark
    loaded = [(r.table_name, "table", r.row_count) for r in warehouse.refresh(tables).collect()]
    warehouse.define_views()
    read = warehouse.read
    sla = materialize(views.SLA_COMPLIANCE.rollup_frame(
        spark, fact_orders=read("fact_orders"), dim_customers=read("dim_customers")))
    faults = materialize(views.REPEAT_FAULT_RATE.rollup_frame(
        spark, fact_fault_tickets=read("fact_fault_tickets"), dim_customers=read("dim_customers")))
    datasets = {
        "sla_kpis": dashboard.kpis_from_rollup(sla),
        "sla_compliance_by_region": dashboard.compliance_by_region_from_rollup(sla),
        "orders_vs_breaches_by_type": dashboard.orders_vs_breaches_from_rollup(sla),
        "engineer_scorecard": dashboard.engineer_scorecard(read("fact_fault_tickets"), read("dim_engineers")),
        "visit_completion_by_engineer": dashboard.visit_completion_by_engineer(
            read("fact_engineer_visits"), read("dim_engineers")),
        "order_trend_by_type": dashboard.order_trend_by_type(read("fact_orders"), read("dim_date")),
        "repeat_rate_by_region": dashboard.repeat_rate_from_rollup(faults),
        "faults_by_customer_type": dashboard.faults_by_type_from_rollup(faults),
    }
    written = {name: warehouse.write(name, df) for name, df in datasets.items()}
    # One row per view row: the rollups by construction, and three datasets that select view rows.
    view_rows = {
        "vw_sla_compliance": sla.count(),
        "vw_engineer_fault_performance": written["engineer_scorecard"],
        "vw_monthly_order_trend": written["order_trend_by_type"],
        "vw_engineer_visit_performance": written["visit_completion_by_engineer"],
        "vw_repeat_fault_rate": faults.count(),
    }
    published = [(name, "view", view_rows[name]) for name in views.VIEWS]
    rows = loaded + published + [(name, "dataset", count) for name, count in written.items()]
    return spark.createDataFrame(rows, "object_name string, kind string, row_count bigint")
