"""Findings over the whole order and ticket book, and large-volume estimates.

Top-1 findings rank small aggregated results; ties go to the text that sorts
first (Spark compares strings by code point).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.measures import exact_mean, pct, tenths
from faultline.plans import views


def worst_sla_region(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The customer region with the highest pooled breach rate among those with
    Completed orders; no row when none qualifies."""
    rollup = views.SLA_COMPLIANCE.rollup_frame(orders.sparkSession, fact_orders=orders, dim_customers=customers)
    per_region = (
        rollup.filter(F.col("region").isNotNull())
        .groupBy("region")
        .agg(
            F.sum("completed_orders").cast("bigint").alias("completed_orders"),
            F.sum("sla_breached_count").cast("bigint").alias("breached_orders"),
        )
        .filter(F.col("completed_orders") > 0)
        .withColumn("breach_rate_pct", pct("breached_orders", "completed_orders"))
    )
    return per_region.orderBy(F.desc("breach_rate_pct"), F.asc("region")).limit(1)


def best_sla_order_type(orders: DataFrame) -> DataFrame:
    """The order type with the highest compliance among Completed orders, over the
    orders alone (no customer join); no row when no type has Completed orders."""
    completed = F.col("status") == "Completed"
    per_type = (
        orders.filter(F.col("order_type").isNotNull())
        .groupBy("order_type")
        .agg(
            F.count_if(completed).alias("completed_orders"),
            F.count_if(completed & ~F.col("sla_breached")).alias("compliant_orders"),
        )
        .filter(F.col("completed_orders") > 0)
        .withColumn("compliance_pct", pct("compliant_orders", "completed_orders"))
    )
    return per_type.orderBy(F.desc("compliance_pct"), F.asc("order_type")).limit(1)


def overall_resolution_hours(tickets: DataFrame) -> DataFrame:
    """Tickets, tickets with hours and the exact mean resolution time over all tickets."""
    return tickets.agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count("resolution_time_hours").alias("tickets_with_hours"),
        exact_mean(F.sum(tenths("resolution_time_hours")), F.count("resolution_time_hours"), 1, 1).alias(
            "avg_resolution_hours"
        ),
    )


def overall_breach_rate(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Completed orders, breaches and the breach rate over the whole order book,
    counted over the same joined rows as vw_sla_compliance."""
    rollup = views.SLA_COMPLIANCE.rollup_frame(orders.sparkSession, fact_orders=orders, dim_customers=customers)
    return rollup.agg(
        F.coalesce(F.sum("completed_orders"), F.lit(0)).cast("bigint").alias("completed_orders"),
        F.coalesce(F.sum("sla_breached_count"), F.lit(0)).cast("bigint").alias("sla_breaches"),
        pct(F.sum("sla_breached_count"), F.sum("completed_orders")).alias("breach_rate_pct"),
    )


def fault_share_by_customer_type(tickets: DataFrame, customers: DataFrame) -> DataFrame:
    """Each customer type's fault tickets and share of all tickets (%)."""
    rollup = views.REPEAT_FAULT_RATE.rollup_frame(
        tickets.sparkSession, fact_fault_tickets=tickets, dim_customers=customers
    )
    per_type = rollup.groupBy("customer_type").agg(F.sum("total_faults").cast("bigint").alias("total_faults"))
    # The window runs over one row per customer type, already aggregated.
    everything = Window.partitionBy()
    return per_type.withColumn("share_pct", pct("total_faults", F.sum("total_faults").over(everything)))


def approx_faulty_customers_by_region(tickets: DataFrame, customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Ticket rows and an estimate of distinct customers with faults per customer region.

    Tickets are first reduced to one row per customer_id, then joined; the
    distinct count is a HyperLogLog++ sketch per region (relative standard
    deviation `rsd`), merged across partitions without shuffling customers by region.
    Orphan customers count under the NULL region.
    """
    per_customer = tickets.groupBy("customer_id").agg(F.count(F.lit(1)).alias("ticket_rows"))
    joined = per_customer.join(customers.select("customer_id", "region"), "customer_id", "left")
    return joined.groupBy("region").agg(
        F.sum("ticket_rows").cast("bigint").alias("ticket_rows"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("estimated_customers"),
    )


def resolution_hours_quantiles(tickets: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile resolution hours per fault type, from a quantile
    sketch per group (rank error about 1/accuracy of the group's rows)."""
    q = F.percentile_approx("resolution_time_hours", [0.5, 0.9], accuracy)
    return (
        tickets.groupBy("fault_type")
        .agg(F.count("resolution_time_hours").alias("tickets_with_hours"), q.alias("q"))
        .select(
            "fault_type",
            "tickets_with_hours",
            F.col("q")[0].alias("p50_hours"),
            F.col("q")[1].alias("p90_hours"),
        )
    )


def engineer_combined_scorecard(tickets: DataFrame, visits: DataFrame, engineers: DataFrame) -> DataFrame:
    """Fault handling and visit performance side by side per engineer name, region
    and team; a side without the triple gives 0 counts and NULL rates and means."""
    faults = views.vw_engineer_fault_performance(tickets, engineers).select(
        "engineer_name", "region", "team", "total_tickets", "avg_resolution_hours", "repeat_faults_handled"
    ).alias("f")
    visited = views.vw_engineer_visit_performance(visits, engineers).select(
        "engineer_name", "region", "team", "total_visits", "completion_rate_pct", "avg_travel_minutes"
    ).alias("v")
    keys = ("engineer_name", "region", "team")
    on = [F.col(f"f.{k}").eqNullSafe(F.col(f"v.{k}")) for k in keys]
    cond = on[0] & on[1] & on[2]
    joined = faults.join(visited, cond, "full_outer")
    return joined.select(
        *[F.coalesce(F.col(f"f.{k}"), F.col(f"v.{k}")).alias(k) for k in keys],
        F.coalesce("f.total_tickets", F.lit(0)).cast("bigint").alias("total_tickets"),
        F.col("f.avg_resolution_hours"),
        F.coalesce("f.repeat_faults_handled", F.lit(0)).cast("bigint").alias("repeat_faults_handled"),
        F.coalesce("v.total_visits", F.lit(0)).cast("bigint").alias("total_visits"),
        F.col("v.completion_rate_pct"),
        F.col("v.avg_travel_minutes"),
    )


def exchange_fault_rate(tickets: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Fault tickets, repeat faults, repeat rate and exact mean resolution hours per
    exchange named on the tickets (with its name and region; orphans keep their id
    and get NULL attributes, tickets without an exchange form the NULL row).

    Tickets are aggregated per exchange_id before the join, so the join reads one
    row per exchange.
    """
    per_exchange = tickets.groupBy("exchange_id").agg(
        F.count(F.lit(1)).alias("total_faults"),
        F.count_if(F.col("repeat_fault")).alias("repeat_faults"),
        F.sum(tenths("resolution_time_hours")).alias("hours_tenths"),
        F.count("resolution_time_hours").alias("hours_count"),
    )
    named = exchanges.select("exchange_id", "exchange_name", F.col("region").alias("exchange_region"))
    joined = per_exchange.join(named, "exchange_id", "left")
    return joined.groupBy("exchange_id", "exchange_name", "exchange_region").agg(
        F.sum("total_faults").cast("bigint").alias("total_faults"),
        F.sum("repeat_faults").cast("bigint").alias("repeat_faults"),
        F.sum("hours_tenths").alias("hours_tenths"),
        F.sum("hours_count").alias("hours_count"),
    ).select(
        "exchange_id", "exchange_name", "exchange_region", "total_faults", "repeat_faults",
        pct("repeat_faults", "total_faults").alias("repeat_fault_rate_pct"),
        exact_mean("hours_tenths", "hours_count", 1, 1).alias("avg_resolution_hours"),
    )


# DuckDB SQL stating each finding over the export tables registered under
# their names; tests compare the Spark results with these.
WORST_SLA_REGION_DUCKDB = """
SELECT region, completed_orders, breached_orders,
       round(CAST(breached_orders AS DOUBLE) / completed_orders * 100, 2) AS breach_rate_pct
FROM (
  SELECT c.region,
         count(*) FILTER (WHERE o.status = 'Completed') AS completed_orders,
         count(*) FILTER (WHERE o.sla_breached) AS breached_orders
  FROM fact_orders o LEFT JOIN dim_customers c ON o.customer_id = c.customer_id
  WHERE c.region IS NOT NULL
  GROUP BY c.region)
WHERE completed_orders > 0
ORDER BY breach_rate_pct DESC, region ASC
LIMIT 1"""

BEST_SLA_ORDER_TYPE_DUCKDB = """
SELECT order_type, completed_orders, compliant_orders,
       round(CAST(compliant_orders AS DOUBLE) / completed_orders * 100, 2) AS compliance_pct
FROM (
  SELECT order_type,
         count(*) FILTER (WHERE status = 'Completed') AS completed_orders,
         count(*) FILTER (WHERE status = 'Completed' AND sla_breached = false) AS compliant_orders
  FROM fact_orders WHERE order_type IS NOT NULL GROUP BY order_type)
WHERE completed_orders > 0
ORDER BY compliance_pct DESC, order_type ASC
LIMIT 1"""

OVERALL_RESOLUTION_HOURS_DUCKDB = """
SELECT count(*) AS tickets, count(resolution_time_hours) AS tickets_with_hours,
       CASE WHEN count(resolution_time_hours) > 0 THEN
         CAST(sign(s) * ((2 * abs(s) + count(resolution_time_hours)) // (2 * count(resolution_time_hours)))
              AS DOUBLE) / 10 END AS avg_resolution_hours
FROM fact_fault_tickets,
     (SELECT CAST(sum(CAST(round(resolution_time_hours * 10) AS BIGINT)) AS BIGINT) AS s
      FROM fact_fault_tickets)
GROUP BY s"""

OVERALL_BREACH_RATE_DUCKDB = """
SELECT count(*) FILTER (WHERE o.status = 'Completed') AS completed_orders,
       count(*) FILTER (WHERE o.sla_breached) AS sla_breaches,
       round(CAST(count(*) FILTER (WHERE o.sla_breached) AS DOUBLE)
             / nullif(count(*) FILTER (WHERE o.status = 'Completed'), 0) * 100, 2) AS breach_rate_pct
FROM fact_orders o LEFT JOIN dim_customers c ON o.customer_id = c.customer_id"""

FAULT_SHARE_BY_CUSTOMER_TYPE_DUCKDB = """
SELECT customer_type, total_faults,
       round(CAST(total_faults AS DOUBLE) / sum(total_faults) OVER () * 100, 2) AS share_pct
FROM (
  SELECT c.customer_type, count(*) AS total_faults
  FROM fact_fault_tickets t LEFT JOIN dim_customers c ON t.customer_id = c.customer_id
  GROUP BY c.customer_type)"""

ENGINEER_COMBINED_SCORECARD_DUCKDB = f"""
WITH f AS ({views.ENGINEER_FAULT_PERFORMANCE_DUCKDB}),
v AS ({views.ENGINEER_VISIT_PERFORMANCE_DUCKDB})
SELECT coalesce(f.engineer_name, v.engineer_name) AS engineer_name,
       coalesce(f.region, v.region) AS region, coalesce(f.team, v.team) AS team,
       coalesce(f.total_tickets, 0) AS total_tickets, f.avg_resolution_hours,
       coalesce(f.repeat_faults_handled, 0) AS repeat_faults_handled,
       coalesce(v.total_visits, 0) AS total_visits, v.completion_rate_pct, v.avg_travel_minutes
FROM f FULL OUTER JOIN v
  ON f.engineer_name IS NOT DISTINCT FROM v.engineer_name
 AND f.region IS NOT DISTINCT FROM v.region
 AND f.team IS NOT DISTINCT FROM v.team"""

EXCHANGE_FAULT_RATE_DUCKDB = """
SELECT exchange_id, exchange_name, exchange_region, total_faults, repeat_faults,
       round(CAST(repeat_faults AS DOUBLE) / total_faults * 100, 2) AS repeat_fault_rate_pct,
       CASE WHEN n > 0 THEN CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DOUBLE) / 10 END
         AS avg_resolution_hours
FROM (
  SELECT t.exchange_id, x.exchange_name, x.region AS exchange_region, count(*) AS total_faults,
         count(*) FILTER (WHERE t.repeat_fault) AS repeat_faults,
         CAST(sum(CAST(round(t.resolution_time_hours * 10) AS BIGINT)) AS BIGINT) AS s,
         count(t.resolution_time_hours) AS n
  FROM fact_fault_tickets t LEFT JOIN dim_exchanges x ON t.exchange_id = x.exchange_id
  GROUP BY t.exchange_id, x.exchange_name, x.region)"""
