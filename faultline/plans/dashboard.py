"""Datasets behind the three dashboard pages, with their slicers.

Page 1 (SLA performance): KPI cards, compliance by region, orders and breaches
by order type; sliced by customer region.
Page 2 (engineer performance): the engineer scorecard and visit completion by
engineer; sliced by team.
Page 3 (fault analysis): the monthly order trend, repeat fault rate by region
and faults by customer type; sliced by customer type (the trend has no
customer type, so the slicer applies to the other two visuals).

Every dataset re-aggregates a view's rollup, which is already joined and
grouped, so slicing and rolling up never rescans the facts row by row. Rates
are pooled from counts, never averaged, except the KPI card's average breach
rate, which is by definition the mean of the view's per-group rates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.measures import exact_mean, pct, units
from faultline.plans import views
from faultline.sources.warehouse import materialize


def slice_by(df: DataFrame, column: str, selected: Sequence[str] | None) -> DataFrame:
    """Rows whose `column` equals one of the selected texts exactly; NULL is never
    selected. An empty or missing selection keeps every row."""
    if not selected:
        return df
    return df.filter(F.col(column).isin(list(selected)))


def _sum0(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name)


# --- page 1: SLA performance -------------------------------------------------

def _sla_rollup(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return views.SLA_COMPLIANCE.rollup_frame(orders.sparkSession, fact_orders=orders, dim_customers=customers)


def kpis_from_view(v1: DataFrame, *by: str) -> DataFrame:
    """KPI cards from rows of vw_sla_compliance: total orders, breaches, the mean of
    the per-group breach rates (exact, from their 2-decimal values) and the pooled rate.
    One row, or one per value of the columns `by`."""
    return v1.groupBy(*by).agg(
        F.coalesce(F.sum("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.sum("sla_breached_count"), F.lit(0)).cast("bigint").alias("sla_breaches"),
        exact_mean(F.sum(units("sla_breach_pct", 2)), F.count("sla_breach_pct"), 2, 2).alias(
            "avg_breach_rate_pct"
        ),
        pct(F.sum("sla_breached_count"), F.sum("completed_orders")).alias("pooled_breach_rate_pct"),
    )


def kpis_from_rollup(rollup: DataFrame) -> DataFrame:
    """KPI cards from the SLA rollup (one row per region and order type)."""
    return kpis_from_view(views.SLA_COMPLIANCE.finish_frame(rollup.sparkSession, rollup))


def compliance_by_region_from_rollup(rollup: DataFrame, *by: str) -> DataFrame:
    """Compliance % per region (and value of the columns `by`) from the SLA rollup."""
    return (
        rollup.groupBy(*by, "region")
        .agg(_sum0("total_orders"), _sum0("completed_orders"), _sum0("compliant_orders"))
        .withColumn("sla_compliance_pct", pct("compliant_orders", "completed_orders"))
    )


def orders_vs_breaches_from_rollup(rollup: DataFrame, *by: str) -> DataFrame:
    """Orders and breaches per order type (and value of the columns `by`) from the SLA rollup."""
    return rollup.groupBy(*by, "order_type").agg(_sum0("total_orders"), _sum0("sla_breached_count"))


def sla_kpis(orders: DataFrame, customers: DataFrame, regions: Sequence[str] | None = None) -> DataFrame:
    """One row of headline SLA figures, optionally for selected customer regions."""
    return kpis_from_rollup(slice_by(_sla_rollup(orders, customers), "region", regions))


def sla_compliance_by_region(
    orders: DataFrame, customers: DataFrame, regions: Sequence[str] | None = None
) -> DataFrame:
    """Compliance % per customer region: Completed and not breached over Completed."""
    return compliance_by_region_from_rollup(slice_by(_sla_rollup(orders, customers), "region", regions))


def orders_vs_breaches_by_type(
    orders: DataFrame, customers: DataFrame, regions: Sequence[str] | None = None
) -> DataFrame:
    """Orders and SLA breaches (any status) per order type."""
    return orders_vs_breaches_from_rollup(slice_by(_sla_rollup(orders, customers), "region", regions))


# --- page 2: engineer performance --------------------------------------------

def engineer_scorecard(tickets: DataFrame, engineers: DataFrame, teams: Sequence[str] | None = None) -> DataFrame:
    """Tickets, mean resolution hours and repeat faults per engineer name, region and team."""
    v2 = views.vw_engineer_fault_performance(tickets, engineers)
    return slice_by(v2, "team", teams).select(
        "engineer_name", "region", "team", "total_tickets", "avg_resolution_hours", "repeat_faults_handled"
    )


def visit_completion_by_engineer(
    visits: DataFrame, engineers: DataFrame, teams: Sequence[str] | None = None
) -> DataFrame:
    """Visits and completion rate per engineer name, region and team."""
    v4 = views.vw_engineer_visit_performance(visits, engineers)
    return slice_by(v4, "team", teams).select(
        "engineer_name", "region", "team", "total_visits", "completion_rate_pct"
    )


# --- page 3: fault analysis ---------------------------------------------------

def order_trend_by_type(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly orders and running totals per order type with a 'yyyy-MM' label
    (NULL for orders outside the calendar)."""
    v3 = views.vw_monthly_order_trend(orders, calendar)
    label = F.date_format(F.make_date("year", "month", F.lit(1)), "yyyy-MM")
    return v3.select(label.alias("year_month"), "order_type", "monthly_orders", "running_total")


def _fault_rollup(tickets: DataFrame, customers: DataFrame) -> DataFrame:
    return views.REPEAT_FAULT_RATE.rollup_frame(
        tickets.sparkSession, fact_fault_tickets=tickets, dim_customers=customers
    )


def repeat_rate_from_rollup(rollup: DataFrame, *by: str) -> DataFrame:
    """Pooled repeat rate per region (and value of the columns `by`) from the fault rollup,
    which has one row per region and customer type."""
    return (
        rollup.groupBy(*by, "region")
        .agg(_sum0("total_faults"), _sum0("repeat_faults"))
        .withColumn("repeat_fault_rate_pct", pct("repeat_faults", "total_faults"))
    )


def faults_by_type_from_rollup(rollup: DataFrame, *by: str) -> DataFrame:
    """Fault tickets per customer type (and value of the columns `by`) from the fault rollup."""
    return rollup.groupBy(*by, "customer_type").agg(_sum0("total_faults"))


def repeat_rate_by_region(
    tickets: DataFrame, customers: DataFrame, customer_types: Sequence[str] | None = None
) -> DataFrame:
    """Faults, repeat faults and the pooled repeat rate per customer region."""
    return repeat_rate_from_rollup(slice_by(_fault_rollup(tickets, customers), "customer_type", customer_types))


def faults_by_customer_type(
    tickets: DataFrame, customers: DataFrame, customer_types: Sequence[str] | None = None
) -> DataFrame:
    """Fault tickets per customer type."""
    return faults_by_type_from_rollup(slice_by(_fault_rollup(tickets, customers), "customer_type", customer_types))


# --- whole pages ----------------------------------------------------------------

PAGES = {
    1: ("regions", ("sla_kpis", "sla_compliance_by_region", "orders_vs_breaches_by_type")),
    2: ("teams", ("engineer_scorecard", "visit_completion_by_engineer")),
    3: ("customer_types", ("order_trend_by_type", "repeat_rate_by_region", "faults_by_customer_type")),
}


def dashboard_page(tables: dict[str, DataFrame], page: int, selection: Sequence[str] | None = None) -> dict[str, DataFrame]:
    """The visuals of one page (1, 2 or 3) under one slicer selection, by visual name.

    `tables` holds fact_orders, fact_fault_tickets, fact_engineer_visits,
    dim_customers, dim_engineers and dim_date as needed by the page. Visuals of
    one page that share a rollup read it once: it is computed and checkpointed
    first (one row per group), so each fact table is scanned once per page.
    """
    t = tables
    if page == 1:
        rollup = materialize(slice_by(_sla_rollup(t["fact_orders"], t["dim_customers"]), "region", selection))
        return {
            "sla_kpis": kpis_from_rollup(rollup),
            "sla_compliance_by_region": compliance_by_region_from_rollup(rollup),
            "orders_vs_breaches_by_type": orders_vs_breaches_from_rollup(rollup),
        }
    if page == 2:
        return {
            "engineer_scorecard": engineer_scorecard(t["fact_fault_tickets"], t["dim_engineers"], selection),
            "visit_completion_by_engineer": visit_completion_by_engineer(
                t["fact_engineer_visits"], t["dim_engineers"], selection
            ),
        }
    if page == 3:
        faults = materialize(
            slice_by(_fault_rollup(t["fact_fault_tickets"], t["dim_customers"]), "customer_type", selection)
        )
        return {
            "order_trend_by_type": order_trend_by_type(t["fact_orders"], t["dim_date"]),
            "repeat_rate_by_region": repeat_rate_from_rollup(faults),
            "faults_by_customer_type": faults_by_type_from_rollup(faults),
        }
    raise ValueError(f"no dashboard page {page}; pages are 1, 2 and 3")


def page_rows(page: int, visuals: dict[str, DataFrame]) -> DataFrame:
    """A page's visuals as one DataFrame: page, visual name and each visual row as JSON."""
    parts = [
        df.select(
            F.lit(page).cast("bigint").alias("page"),
            F.lit(name).alias("visual"),
            F.to_json(F.struct(*df.columns)).alias("row_json"),
        )
        for name, df in visuals.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# DuckDB SQL stating each dataset over the export tables registered under their
# names; tests compare the Spark datasets with these.
ORDERS_WITH_REGION_DUCKDB = """
SELECT c.region, o.*
FROM fact_orders o LEFT JOIN dim_customers c ON o.customer_id = c.customer_id"""

TICKETS_WITH_CUSTOMER_DUCKDB = """
SELECT c.region, c.customer_type, t.*
FROM fact_fault_tickets t LEFT JOIN dim_customers c ON t.customer_id = c.customer_id"""

SLA_KPIS_DUCKDB = f"""
WITH j AS ({ORDERS_WITH_REGION_DUCKDB}),
v AS ({views.SLA_COMPLIANCE_DUCKDB}),
rates AS (SELECT CAST(sum(CAST(round(sla_breach_pct * 100) AS BIGINT)) AS BIGINT) AS s,
                 count(sla_breach_pct) AS n FROM v)
SELECT (SELECT count(*) FROM j) AS total_orders,
       (SELECT count(*) FILTER (WHERE sla_breached) FROM j) AS sla_breaches,
       (SELECT CASE WHEN n > 0 THEN CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DOUBLE) / 100 END
        FROM rates) AS avg_breach_rate_pct,
       (SELECT round(CAST(count(*) FILTER (WHERE sla_breached) AS DOUBLE)
               / nullif(count(*) FILTER (WHERE status = 'Completed'), 0) * 100, 2) FROM j)
         AS pooled_breach_rate_pct"""

SLA_COMPLIANCE_BY_REGION_DUCKDB = f"""
SELECT region, count(*) AS total_orders,
       count(*) FILTER (WHERE status = 'Completed') AS completed_orders,
       count(*) FILTER (WHERE status = 'Completed' AND sla_breached = false) AS compliant_orders,
       round(CAST(count(*) FILTER (WHERE status = 'Completed' AND sla_breached = false) AS DOUBLE)
             / nullif(count(*) FILTER (WHERE status = 'Completed'), 0) * 100, 2) AS sla_compliance_pct
FROM ({ORDERS_WITH_REGION_DUCKDB})
GROUP BY region"""

ORDERS_VS_BREACHES_BY_TYPE_DUCKDB = f"""
SELECT order_type, count(*) AS total_orders, count(*) FILTER (WHERE sla_breached) AS sla_breached_count
FROM ({ORDERS_WITH_REGION_DUCKDB})
GROUP BY order_type"""

ENGINEER_SCORECARD_DUCKDB = f"""
SELECT engineer_name, region, team, total_tickets, avg_resolution_hours, repeat_faults_handled
FROM ({views.ENGINEER_FAULT_PERFORMANCE_DUCKDB})"""

VISIT_COMPLETION_BY_ENGINEER_DUCKDB = f"""
SELECT engineer_name, region, team, total_visits, completion_rate_pct
FROM ({views.ENGINEER_VISIT_PERFORMANCE_DUCKDB})"""

ORDER_TREND_BY_TYPE_DUCKDB = f"""
SELECT CASE WHEN year IS NOT NULL THEN printf('%04d-%02d', year, month) END AS year_month,
       order_type, monthly_orders, running_total
FROM ({views.MONTHLY_ORDER_TREND_DUCKDB})"""

REPEAT_RATE_BY_REGION_DUCKDB = f"""
SELECT region, count(*) AS total_faults, count(*) FILTER (WHERE repeat_fault) AS repeat_faults,
       round(CAST(count(*) FILTER (WHERE repeat_fault) AS DOUBLE) / count(*) * 100, 2)
         AS repeat_fault_rate_pct
FROM ({TICKETS_WITH_CUSTOMER_DUCKDB})
GROUP BY region"""

FAULTS_BY_CUSTOMER_TYPE_DUCKDB = f"""
SELECT customer_type, count(*) AS total_faults
FROM ({TICKETS_WITH_CUSTOMER_DUCKDB})
GROUP BY customer_type"""
