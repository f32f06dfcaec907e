"""Runnable jobs: one function per report, each taking (spark, export_dir).

`export_dir` is a folder holding the daily export, one Parquet table per name
(`dim_customers.parquet`, `fact_orders.parquet`, ...). Each job reads the
tables it needs with their declared schemas and returns a DataFrame; jobs that
write (loads, refreshes, streams) take their target from the session (see
`faultline.sources.warehouse.default_location`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from faultline.functions import dialect
from faultline.operators import hierarchy, quality, rederive
from faultline.operators.calendar import REPORTING_END, REPORTING_START, build_calendar
from faultline.plans import dashboard, extract, findings, operations, refresh, service, standard, views
from faultline.sources.export import describe_columns, read_export, read_table, table_path
from faultline.sources.warehouse import Warehouse, default_location, stable_name
from faultline.streaming.rollups import IncrementalView, fact_stream


def _tables(spark: SparkSession, export_dir: str, *names: str) -> list[DataFrame]:
    return [build_calendar(spark) if n == "dim_date" else read_table(spark, export_dir, n) for n in names]


# --- published views ---------------------------------------------------------

def _published(name: str, view: DataFrame) -> DataFrame:
    """`view`, which the session's SQL can from now on read under `name`."""
    view.createOrReplaceTempView(name)
    return view


def vw_sla_compliance(spark: SparkSession, export_dir: str) -> DataFrame:
    """SLA breach and compliance rates by customer region and order type."""
    return _published("vw_sla_compliance", views.vw_sla_compliance(*_tables(spark, export_dir, "fact_orders", "dim_customers")))


def vw_engineer_fault_performance(spark: SparkSession, export_dir: str) -> DataFrame:
    """Tickets, resolution hours and repeats per engineer name, region and team."""
    return _published("vw_engineer_fault_performance", views.vw_engineer_fault_performance(*_tables(spark, export_dir, "fact_fault_tickets", "dim_engineers")))


def vw_monthly_order_trend(spark: SparkSession, export_dir: str) -> DataFrame:
    """Monthly orders per type over the 2024-2025 calendar with running totals."""
    return _published("vw_monthly_order_trend", views.vw_monthly_order_trend(*_tables(spark, export_dir, "fact_orders", "dim_date")))


def vw_engineer_visit_performance(spark: SparkSession, export_dir: str) -> DataFrame:
    """Visit counts, completion rate and travel time per engineer name, region and team."""
    return _published("vw_engineer_visit_performance", views.vw_engineer_visit_performance(
        *_tables(spark, export_dir, "fact_engineer_visits", "dim_engineers")
    ))


def vw_repeat_fault_rate(spark: SparkSession, export_dir: str) -> DataFrame:
    """Repeat fault rate and resolution hours by customer region and type."""
    return _published("vw_repeat_fault_rate", views.vw_repeat_fault_rate(*_tables(spark, export_dir, "fact_fault_tickets", "dim_customers")))


# --- dashboard datasets ----------------------------------------------------------

def sla_kpis(spark: SparkSession, export_dir: str, regions: list[str] | None = None) -> DataFrame:
    """Headline SLA figures: orders, breaches, mean of group breach rates, pooled rate."""
    return dashboard.sla_kpis(*_tables(spark, export_dir, "fact_orders", "dim_customers"), regions)


def sla_compliance_by_region(spark: SparkSession, export_dir: str, regions: list[str] | None = None) -> DataFrame:
    """SLA compliance % per customer region."""
    return dashboard.sla_compliance_by_region(*_tables(spark, export_dir, "fact_orders", "dim_customers"), regions)


def orders_vs_breaches_by_type(spark: SparkSession, export_dir: str, regions: list[str] | None = None) -> DataFrame:
    """Orders and SLA breaches per order type."""
    return dashboard.orders_vs_breaches_by_type(
        *_tables(spark, export_dir, "fact_orders", "dim_customers"), regions
    )


def engineer_scorecard(spark: SparkSession, export_dir: str, teams: list[str] | None = None) -> DataFrame:
    """Engineer scorecard: tickets, mean resolution hours and repeat faults."""
    return dashboard.engineer_scorecard(*_tables(spark, export_dir, "fact_fault_tickets", "dim_engineers"), teams)


def visit_completion_by_engineer(spark: SparkSession, export_dir: str, teams: list[str] | None = None) -> DataFrame:
    """Visit completion rate per engineer name, region and team."""
    return dashboard.visit_completion_by_engineer(
        *_tables(spark, export_dir, "fact_engineer_visits", "dim_engineers"), teams
    )


def order_trend_by_type(spark: SparkSession, export_dir: str) -> DataFrame:
    """Monthly order trend per order type with a year-month label."""
    return dashboard.order_trend_by_type(*_tables(spark, export_dir, "fact_orders", "dim_date"))


def repeat_rate_by_region(spark: SparkSession, export_dir: str, customer_types: list[str] | None = None) -> DataFrame:
    """Pooled repeat fault rate per customer region."""
    return dashboard.repeat_rate_by_region(
        *_tables(spark, export_dir, "fact_fault_tickets", "dim_customers"), customer_types
    )


def faults_by_customer_type(spark: SparkSession, export_dir: str, customer_types: list[str] | None = None) -> DataFrame:
    """Fault tickets per customer type."""
    return dashboard.faults_by_customer_type(
        *_tables(spark, export_dir, "fact_fault_tickets", "dim_customers"), customer_types
    )


PAGE_INPUTS = {
    1: ("fact_orders", "dim_customers"),
    2: ("fact_fault_tickets", "fact_engineer_visits", "dim_engineers"),
    3: ("fact_orders", "fact_fault_tickets", "dim_customers", "dim_date"),
}


def dashboard_page(spark: SparkSession, export_dir: str, page: int = 1, selection: list[str] | None = None) -> DataFrame:
    """All visuals of one dashboard page under one slicer selection, one row per
    visual row: page, visual name and the row as JSON."""
    names = PAGE_INPUTS[page]
    tables = dict(zip(names, _tables(spark, export_dir, *names)))
    return dashboard.page_rows(page, dashboard.dashboard_page(tables, page, selection))


def engineer_page(spark: SparkSession, export_dir: str, selection: list[str] | None = None) -> DataFrame:
    """The engineer performance page, for all teams or the selected ones."""
    return dashboard_page(spark, export_dir, 2, selection)


def fault_page(spark: SparkSession, export_dir: str, selection: list[str] | None = None) -> DataFrame:
    """The fault analysis page, for all customer types or the selected ones."""
    return dashboard_page(spark, export_dir, 3, selection)


# --- findings ------------------------------------------------------------------------

def worst_sla_region(spark: SparkSession, export_dir: str) -> DataFrame:
    """The customer region with the highest pooled SLA breach rate."""
    return findings.worst_sla_region(*_tables(spark, export_dir, "fact_orders", "dim_customers"))


def best_sla_order_type(spark: SparkSession, export_dir: str) -> DataFrame:
    """The order type with the highest SLA compliance among Completed orders."""
    return findings.best_sla_order_type(*_tables(spark, export_dir, "fact_orders"))


def overall_resolution_hours(spark: SparkSession, export_dir: str) -> DataFrame:
    """Exact mean fault resolution time over all tickets."""
    return findings.overall_resolution_hours(*_tables(spark, export_dir, "fact_fault_tickets"))


def overall_breach_rate(spark: SparkSession, export_dir: str) -> DataFrame:
    """Share of Completed orders that breached their SLA."""
    return findings.overall_breach_rate(*_tables(spark, export_dir, "fact_orders", "dim_customers"))


def fault_share_by_customer_type(spark: SparkSession, export_dir: str) -> DataFrame:
    """Each customer type's share of all fault tickets."""
    return findings.fault_share_by_customer_type(*_tables(spark, export_dir, "fact_fault_tickets", "dim_customers"))


def approx_faulty_customers_by_region(spark: SparkSession, export_dir: str) -> DataFrame:
    """Estimated distinct customers reporting faults per customer region."""
    return findings.approx_faulty_customers_by_region(
        *_tables(spark, export_dir, "fact_fault_tickets", "dim_customers")
    )


def resolution_hours_quantiles(spark: SparkSession, export_dir: str) -> DataFrame:
    """Approximate median and 90th percentile resolution hours per fault type."""
    return findings.resolution_hours_quantiles(*_tables(spark, export_dir, "fact_fault_tickets"))


def engineer_combined_scorecard(spark: SparkSession, export_dir: str) -> DataFrame:
    """Fault handling and visit performance per engineer name, region and team."""
    return findings.engineer_combined_scorecard(
        *_tables(spark, export_dir, "fact_fault_tickets", "fact_engineer_visits", "dim_engineers")
    )



def exchange_fault_rate(spark: SparkSession, export_dir: str) -> DataFrame:
    """Faults, repeat rate and mean resolution hours per exchange."""
    return findings.exchange_fault_rate(*_tables(spark, export_dir, "fact_fault_tickets", "dim_exchanges"))


# --- work lists and trends ---------------------------------------------------------------

def overdue_orders(spark: SparkSession, export_dir: str, as_of: dt.date = REPORTING_END) -> DataFrame:
    """Pending orders past their SLA target on a day."""
    return operations.overdue_orders(*_tables(spark, export_dir, "fact_orders", "dim_customers"), as_of)


def first_visit_fix_rate(spark: SparkSession, export_dir: str) -> DataFrame:
    """How often work is fixed on the first day an engineer completes a visit for it."""
    return operations.first_visit_fix_rate(
        *_tables(spark, export_dir, "fact_engineer_visits", "fact_orders", "fact_fault_tickets"))


def fault_backlog_by_day(spark: SparkSession, export_dir: str) -> DataFrame:
    """Faults reported, resolved and open on each calendar day per customer region."""
    return operations.fault_backlog_by_day(*_tables(spark, export_dir, "fact_fault_tickets", "dim_customers", "dim_date"))


def calendar_dimension(spark: SparkSession, export_dir: str, first: dt.date = REPORTING_START,
                       last: dt.date = REPORTING_END) -> DataFrame:
    """The reporting calendar, with the number of orders on each day."""
    return operations.calendar_with_orders(build_calendar(spark, first, last), *_tables(spark, export_dir, "fact_orders"))


# --- re-derived columns ----------------------------------------------------------------

def sla_evaluation(spark: SparkSession, export_dir: str) -> DataFrame:
    """Each order's completion days and SLA breach re-derived from status, target and days."""
    return rederive.rederive_sla(*_tables(spark, export_dir, "fact_orders"))


def ticket_resolved_day(spark: SparkSession, export_dir: str) -> DataFrame:
    """Each ticket's resolved day key from its reported day and resolution hours."""
    return rederive.rederive_resolved_day(*_tables(spark, export_dir, "fact_fault_tickets"))


def repeat_fault_flag(spark: SparkSession, export_dir: str) -> DataFrame:
    """Each customer's tickets numbered in ticket order; later ones flagged as repeats."""
    return rederive.flag_repeat_faults(*_tables(spark, export_dir, "fact_fault_tickets"))


# --- loading and publishing -------------------------------------------------------------

def _warehouse(spark: SparkSession, job: str, export_dir: str) -> Warehouse:
    """The job's own warehouse in the session's shared storage, one per export."""
    tag = stable_name(export_dir)
    return Warehouse(spark, default_location(spark, f"{job}/{tag}"), database=f"faultline_{job}_{tag}")


def table_scan(spark: SparkSession, export_dir: str, name: str = "fact_orders") -> DataFrame:
    """Every row of one export table, read with its declared schema."""
    return read_table(spark, export_dir, name)


def schema_columns(spark: SparkSession, export_dir: str) -> DataFrame:
    """Each export table's stored columns and Spark types, to validate a load."""
    return describe_columns(spark, export_dir)


def load_overwrite(spark: SparkSession, export_dir: str, name: str = "fact_orders") -> DataFrame:
    """Replace one warehouse table with an export table's rows; report rows written."""
    warehouse = _warehouse(spark, "load", export_dir)
    return warehouse.load(name, read_table(spark, export_dir, name))


def warehouse_refresh(spark: SparkSession, export_dir: str) -> DataFrame:
    """Load all seven warehouse tables from the export; report rows per table."""
    warehouse = _warehouse(spark, "refresh", export_dir)
    return warehouse.refresh(refresh.source_tables(spark, export_dir))


def published_views(spark: SparkSession, export_dir: str) -> DataFrame:
    """Load the warehouse from the export and publish the five views; report rows per view."""
    warehouse = _warehouse(spark, "publish", export_dir)
    warehouse.refresh(refresh.source_tables(spark, export_dir))
    return warehouse.publish_views()


def reporting_refresh(spark: SparkSession, export_dir: str) -> DataFrame:
    """Load the warehouse, publish the views and write every dashboard dataset."""
    warehouse = _warehouse(spark, "reporting", export_dir)
    return refresh.reporting_refresh(warehouse, refresh.source_tables(spark, export_dir))


def standardised_load(spark: SparkSession, export_dir: str) -> DataFrame:
    """Load the six tables with one row per key and standard category values; report what
    became of each delivered value."""
    warehouse = _warehouse(spark, "standard", export_dir)
    return standard.standardised_load(warehouse, read_export(spark, export_dir))


def dashboard_extract(spark: SparkSession, export_dir: str) -> DataFrame:
    """Write all visuals of the dashboard under every slicer value as one table, and read it."""
    warehouse = _warehouse(spark, "extract", export_dir)
    warehouse.write("dashboard_extract", extract.dashboard_extract(refresh.source_tables(spark, export_dir)))
    return warehouse.read("dashboard_extract")


# --- data quality ----------------------------------------------------------------------

def key_integrity(spark: SparkSession, export_dir: str) -> DataFrame:
    """Orphan references, repeated keys, visits without exactly one parent and day
    keys outside the reporting calendar, as twenty counts."""
    return quality.key_integrity(read_export(spark, export_dir), build_calendar(spark))


def domain_check(spark: SparkSession, export_dir: str) -> DataFrame:
    """NULL and out-of-domain values of each categorical or bounded column."""
    return quality.domain_check(read_export(spark, export_dir))



def sla_flag_audit(spark: SparkSession, export_dir: str) -> DataFrame:
    """Delivered SLA breach flags against the SLA rule, per order status."""
    return quality.sla_flag_audit(*_tables(spark, export_dir, "fact_orders"))



def repeat_flag_audit(spark: SparkSession, export_dir: str) -> DataFrame:
    """Delivered repeat-fault flags against each customer's ticket order."""
    return quality.repeat_flag_audit(*_tables(spark, export_dir, "fact_fault_tickets"))


# --- incremental views over fact streams ------------------------------------------------

STREAMED_VIEWS = {
    "sla_compliance_stream": (views.SLA_COMPLIANCE, "fact_orders", "dim_customers"),
    "monthly_order_trend_stream": (views.MONTHLY_ORDER_TREND, "fact_orders", "dim_date"),
    "engineer_visit_performance_stream": (views.ENGINEER_VISIT_PERFORMANCE, "fact_engineer_visits", "dim_engineers"),
    "repeat_fault_rate_stream": (views.REPEAT_FAULT_RATE, "fact_fault_tickets", "dim_customers"),
    "engineer_fault_performance_stream": (views.ENGINEER_FAULT_PERFORMANCE, "fact_fault_tickets", "dim_engineers"),
}


def incremental_view(spark: SparkSession, export_dir: str, name: str) -> IncrementalView:
    """The incremental view `name` over the export's fact stream, with its checkpoint
    and rollup store in the session's shared storage."""
    view, fact, dimension = STREAMED_VIEWS[name]
    tag = stable_name(export_dir)
    base = default_location(spark, f"incremental/{name}/{tag}")
    store = Warehouse(spark, f"{base}/store", database=f"faultline_{name}_{tag}", keep=3)

    def load(session: SparkSession) -> DataFrame:
        return _tables(session, export_dir, dimension)[0]

    return IncrementalView(view, fact, {dimension: load}, store, f"{base}/checkpoint")


def run_incremental_view(spark: SparkSession, export_dir: str, name: str) -> DataFrame:
    """Process every fact row not yet seen by stream `name`, then return its current result."""
    inc = incremental_view(spark, export_dir, name)
    source = fact_stream(spark, table_path(export_dir, inc.fact), inc.fact)
    inc.start(source, available_now=True).awaitTermination()
    return inc.result(spark)


def sla_compliance_stream(spark: SparkSession, export_dir: str) -> DataFrame:
    """vw_sla_compliance kept current while order rows arrive."""
    return run_incremental_view(spark, export_dir, "sla_compliance_stream")


def monthly_order_trend_stream(spark: SparkSession, export_dir: str) -> DataFrame:
    """vw_monthly_order_trend kept current while order rows arrive."""
    return run_incremental_view(spark, export_dir, "monthly_order_trend_stream")


def engineer_visit_performance_stream(spark: SparkSession, export_dir: str) -> DataFrame:
    """vw_engineer_visit_performance kept current while visit rows arrive."""
    return run_incremental_view(spark, export_dir, "engineer_visit_performance_stream")


def repeat_fault_rate_stream(spark: SparkSession, export_dir: str) -> DataFrame:
    """vw_repeat_fault_rate kept current while ticket rows arrive."""
    return run_incremental_view(spark, export_dir, "repeat_fault_rate_stream")


def engineer_fault_performance_stream(spark: SparkSession, export_dir: str) -> DataFrame:
    """vw_engineer_fault_performance kept current while ticket rows arrive."""
    return run_incremental_view(spark, export_dir, "engineer_fault_performance_stream")


# --- customers and planning ------------------------------------------------------------

def customer_service_record(spark: SparkSession, export_dir: str) -> DataFrame:
    """Orders, faults and visits of every customer, to answer complaints."""
    return service.customer_service_record(*_tables(spark, export_dir, "dim_customers", "fact_orders", "fact_fault_tickets", "fact_engineer_visits"))


def open_order_ages(spark: SparkSession, export_dir: str, as_of: dt.date = REPORTING_END) -> DataFrame:
    """Number, median age and highest age of open orders per region and order type."""
    return service.open_order_ages(*_tables(spark, export_dir, "fact_orders", "dim_customers"), as_of)


def order_demand_forecast(spark: SparkSession, export_dir: str, last_day: dt.date = dt.date(2025, 9, 30), horizon: int = 92) -> DataFrame:
    """Daily orders to expect per region and order type after `last_day`, to plan engineers."""
    return service.order_demand_forecast(*_tables(spark, export_dir, "fact_orders", "dim_customers"), REPORTING_START, last_day, horizon)


# --- notes mapped to Spark -------------------------------------------------------------

def hierarchy_walk(spark: SparkSession, export_dir: str) -> DataFrame:
    """The service network walked from the root through regions to exchanges and customers."""
    return hierarchy.network_hierarchy(*_tables(spark, export_dir, "dim_exchanges", "dim_customers"))


def dialect_expressions(spark: SparkSession, export_dir: str) -> DataFrame:
    """Null defaults, NULLIF, DECODE, year-month labels and casts over the orders."""
    return dialect.order_expressions(*_tables(spark, export_dir, "fact_orders"))


# DuckDB SQL stating the results of the loading and publishing jobs over the
# export tables registered under their names; tests compare the jobs with these.
TABLE_SCAN_DUCKDB = "SELECT * FROM fact_orders"

SCHEMA_COLUMNS_DUCKDB = """
SELECT table_name, column_name, CAST(ordinal_position AS BIGINT) AS ordinal_position,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint'
                      WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(data_type) END
         AS data_type
FROM information_schema.columns
WHERE table_name IN ('dim_customers', 'dim_engineers', 'dim_exchanges', 'fact_orders',
                     'fact_fault_tickets', 'fact_engineer_visits')"""

LOAD_OVERWRITE_DUCKDB = "SELECT 'fact_orders' AS table_name, count(*) AS row_count FROM fact_orders"

_TABLE_COUNTS_DUCKDB = """
SELECT 'dim_date' AS name, CAST(731 AS BIGINT) AS row_count
UNION ALL SELECT 'dim_customers', count(*) FROM dim_customers
UNION ALL SELECT 'dim_engineers', count(*) FROM dim_engineers
UNION ALL SELECT 'dim_exchanges', count(*) FROM dim_exchanges
UNION ALL SELECT 'fact_orders', count(*) FROM fact_orders
UNION ALL SELECT 'fact_fault_tickets', count(*) FROM fact_fault_tickets
UNION ALL SELECT 'fact_engineer_visits', count(*) FROM fact_engineer_visits"""

WAREHOUSE_REFRESH_DUCKDB = f"SELECT name AS table_name, row_count FROM ({_TABLE_COUNTS_DUCKDB})"

_VIEW_COUNTS_DUCKDB = f"""
SELECT 'vw_sla_compliance' AS name, count(*) AS row_count FROM ({views.SLA_COMPLIANCE_DUCKDB})
UNION ALL SELECT 'vw_engineer_fault_performance', count(*) FROM ({views.ENGINEER_FAULT_PERFORMANCE_DUCKDB})
UNION ALL SELECT 'vw_monthly_order_trend', count(*) FROM ({views.MONTHLY_ORDER_TREND_DUCKDB})
UNION ALL SELECT 'vw_engineer_visit_performance', count(*) FROM ({views.ENGINEER_VISIT_PERFORMANCE_DUCKDB})
UNION ALL SELECT 'vw_repeat_fault_rate', count(*) FROM ({views.REPEAT_FAULT_RATE_DUCKDB})"""

PUBLISHED_VIEWS_DUCKDB = f"SELECT name AS view_name, row_count FROM ({_VIEW_COUNTS_DUCKDB})"

_DATASET_COUNTS_DUCKDB = f"""
SELECT 'sla_kpis' AS name, count(*) AS row_count FROM ({dashboard.SLA_KPIS_DUCKDB})
UNION ALL SELECT 'sla_compliance_by_region', count(*) FROM ({dashboard.SLA_COMPLIANCE_BY_REGION_DUCKDB})
UNION ALL SELECT 'orders_vs_breaches_by_type', count(*) FROM ({dashboard.ORDERS_VS_BREACHES_BY_TYPE_DUCKDB})
UNION ALL SELECT 'engineer_scorecard', count(*) FROM ({dashboard.ENGINEER_SCORECARD_DUCKDB})
UNION ALL SELECT 'visit_completion_by_engineer', count(*) FROM ({dashboard.VISIT_COMPLETION_BY_ENGINEER_DUCKDB})
UNION ALL SELECT 'order_trend_by_type', count(*) FROM ({dashboard.ORDER_TREND_BY_TYPE_DUCKDB})
UNION ALL SELECT 'repeat_rate_by_region', count(*) FROM ({dashboard.REPEAT_RATE_BY_REGION_DUCKDB})
UNION ALL SELECT 'faults_by_customer_type', count(*) FROM ({dashboard.FAULTS_BY_CUSTOMER_TYPE_DUCKDB})"""

REPORTING_REFRESH_DUCKDB = f"""
SELECT name AS object_name, 'table' AS kind, row_count FROM ({_TABLE_COUNTS_DUCKDB})
UNION ALL SELECT name, 'view', row_count FROM ({_VIEW_COUNTS_DUCKDB})
UNION ALL SELECT name, 'dataset', row_count FROM ({_DATASET_COUNTS_DUCKDB})"""
