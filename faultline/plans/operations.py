"""Work lists and daily trends for the people who run repairs and orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.dates import day_of_key
from faultline.functions.measures import pct
from faultline.operators.builders import COMPLETED


def _regions(customers: DataFrame) -> DataFrame:
    """One row per customer; copies of a row are one customer."""
    return customers.select("customer_id", "region").distinct()


def overdue_orders(orders: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Orders still exactly 'Pending' on `as_of` that are older than their SLA target.

    Copies of an order count once. Orders without a target or a real order day are left
    out; an order whose customer is unknown has no region.
    """
    due = F.date_add(day_of_key("order_date_id"), F.col("sla_target_days").cast("int"))
    late = orders.where("status = 'Pending'").select(
        "order_id", "order_type", "customer_id", "engineer_id", due.alias("due_date")).where(F.col("due_date") < F.lit(as_of)).distinct()
    return late.join(_regions(customers), "customer_id", "left").select(
        "order_id", "order_type", "region", "engineer_id", "due_date",
        F.date_diff(F.lit(as_of), "due_date").cast("bigint").alias("days_overdue"))


def first_visit_fix_rate(visits: DataFrame, orders: DataFrame, tickets: DataFrame) -> DataFrame:
    """Jobs fixed on the first day with a completed visit, per kind and type of work.

    A job is an order or ticket with a completed, dated visit that names only it. Copies
    of a row count once; a job that is in neither table has no work type.
    """
    kind = F.when(F.col("ticket_id").isNull(), "order").otherwise("ticket")
    counting = visits.where((F.col("visit_status") == COMPLETED) & F.col("scheduled_date_id").isNotNull()
                            & (F.col("order_id").isNull() != F.col("ticket_id").isNull())).distinct()
    days = counting.groupBy(kind.alias("work_kind"), F.coalesce("order_id", "ticket_id").alias("job"), "scheduled_date_id").agg(
        F.count(F.lit(1)).alias("visits"), F.coalesce(F.bool_or(F.col("visit_outcome") == "Fixed"), F.lit(False)).alias("fixed"))
    jobs = days.groupBy("work_kind", "job").agg(
        F.sum("visits").alias("visits"), F.min_by("fixed", "scheduled_date_id").alias("fixed"))
    types = orders.select(F.lit("order").alias("work_kind"), F.col("order_id").alias("job"), F.col("order_type").alias("work_type")).unionByName(
        tickets.select(F.lit("ticket").alias("work_kind"), F.col("ticket_id").alias("job"), F.col("fault_type").alias("work_type"))).distinct()
    counted = jobs.join(types, ["work_kind", "job"], "left").groupBy("work_kind", "work_type").agg(
        F.count(F.lit(1)).alias("jobs"), F.sum("visits").alias("completed_visits"), F.count_if("fixed").alias("fixed_first_day"))
    return counted.withColumn("first_fix_pct", pct(F.col("fixed_first_day"), F.col("jobs")))


def fault_backlog_by_day(tickets: DataFrame, customers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Faults reported, resolved and still open per calendar day and customer region.

    Copies of a ticket count once. A ticket is open from its reported day until the day
    before it is resolved, also if it was reported before the calendar begins; without
    a reported day it is never open. Each ticket is counted on the days its state
    changes, so the work does not grow with how long tickets stay open.
    """
    known = tickets.distinct().join(_regions(customers), "customer_id", "left")
    reported, resolved = F.col("reported_date_id"), F.col("resolved_date_id")
    closed = F.greatest(reported, resolved)  # a ticket resolved before its report is never open
    opens = reported.isNotNull()
    changes = known.select("region", F.explode(F.array(
        F.struct(reported.alias("date_id"), F.lit(1).alias("reported"), F.lit(0).alias("resolved"), F.lit(1).alias("open")),
        F.struct(resolved.alias("date_id"), F.lit(0).alias("reported"), F.lit(1).alias("resolved"), F.lit(0).alias("open")),
        F.struct(F.when(opens & resolved.isNotNull(), closed).alias("date_id"), F.lit(0).alias("reported"), F.lit(0).alias("resolved"),
                 F.lit(-1).alias("open")))).alias("c")).select("region", "c.*").where("date_id is not null")
    daily = changes.groupBy("region", "date_id").agg(*[F.sum(c).alias(c) for c in ("reported", "resolved", "open")])
    regions = known.select("region").distinct()
    days = regions.join(F.broadcast(calendar.select("date_id", F.lit(True).alias("listed"))), F.lit(True))
    zeros = days.select("region", "date_id", *[F.lit(0).cast("bigint").alias(c) for c in ("reported", "resolved", "open")], "listed")
    # Whatever happened before the calendar still counts towards what is open.
    filled = zeros.unionByName(daily.withColumn("listed", F.lit(False))).groupBy("region", "date_id").agg(
        *[F.sum(c).alias(c) for c in ("reported", "resolved", "open")], F.bool_or("listed").alias("listed"))
    so_far = F.sum("open").over(Window.partitionBy("region").orderBy("date_id").rowsBetween(Window.unboundedPreceding, 0))
    return filled.withColumn("open_faults", so_far).where("listed").select(
        "date_id", "region", F.col("reported").alias("reported_faults"), F.col("resolved").alias("resolved_faults"), "open_faults")


def calendar_with_orders(calendar: DataFrame, orders: DataFrame) -> DataFrame:
    """`calendar` with `order_rows`, the delivered order rows of each day."""
    counts = orders.groupBy(F.col("order_date_id").alias("date_id")).agg(F.count(F.lit(1)).alias("order_rows"))
    return calendar.join(counts, "date_id", "left").fillna(0, ["order_rows"])


OVERDUE_ORDERS_DUCKDB = """
WITH parsed AS (SELECT DISTINCT *, CAST(try_strptime(CAST(order_date_id AS VARCHAR), '%Y%m%d') AS DATE) AS named FROM fact_orders),
-- 2024011 would be read as 1 January, but names no day.
o AS (SELECT *, CASE WHEN strftime(named, '%Y%m%d') = CAST(order_date_id AS VARCHAR) THEN named END AS day FROM parsed)
SELECT order_id, order_type, region, engineer_id, CAST(day + CAST(sla_target_days AS INTEGER) AS DATE) AS due_date,
       date_diff('day', day, DATE '2025-12-31') - sla_target_days AS days_overdue
FROM o LEFT JOIN (SELECT DISTINCT customer_id, region FROM dim_customers) USING (customer_id)
WHERE status = 'Pending' AND date_diff('day', day, DATE '2025-12-31') > sla_target_days"""

FIRST_VISIT_FIX_RATE_DUCKDB = """
WITH v AS (SELECT DISTINCT *, coalesce(order_id, ticket_id) AS job, CASE WHEN order_id IS NULL THEN 'ticket' ELSE 'order' END AS work_kind
           FROM fact_engineer_visits WHERE visit_status = 'Completed' AND scheduled_date_id IS NOT NULL
             AND (order_id IS NULL) <> (ticket_id IS NULL)),
f AS (SELECT work_kind, job, min(scheduled_date_id) AS first_day, count(*) AS n FROM v GROUP BY ALL),
j AS (SELECT f.work_kind, f.job, n, EXISTS (SELECT 1 FROM v WHERE v.work_kind = f.work_kind AND v.job = f.job
        AND v.scheduled_date_id = first_day AND visit_outcome = 'Fixed') AS fixed FROM f),
t AS (SELECT DISTINCT 'order' AS work_kind, order_id AS job, order_type AS work_type FROM fact_orders
      UNION ALL SELECT DISTINCT 'ticket', ticket_id, fault_type FROM fact_fault_tickets)
SELECT work_kind, work_type, count(*) AS jobs, CAST(sum(n) AS BIGINT) AS completed_visits, count_if(fixed) AS fixed_first_day,
       round(count_if(fixed) / count(*) * 100, 2) AS first_fix_pct
FROM j LEFT JOIN t USING (work_kind, job) GROUP BY work_kind, work_type"""

FAULT_BACKLOG_BY_DAY_DUCKDB = """
WITH t AS (SELECT DISTINCT f.*, region FROM fact_fault_tickets f
           LEFT JOIN (SELECT DISTINCT customer_id, region FROM dim_customers) USING (customer_id)),
d AS (SELECT CAST(strftime(day, '%Y%m%d') AS BIGINT) AS date_id FROM generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY) s(day))
SELECT date_id, region, count_if(reported_date_id = date_id) AS reported_faults, count_if(resolved_date_id = date_id) AS resolved_faults,
       count_if(reported_date_id <= date_id AND (resolved_date_id IS NULL OR resolved_date_id > date_id)) AS open_faults
FROM d, t GROUP BY ALL"""

CALENDAR_DIMENSION_DUCKDB = """
SELECT CAST(strftime(s.day, '%Y%m%d') AS BIGINT) AS date_id, CAST(s.day AS DATE) AS full_date, day(s.day) AS day, month(s.day) AS month,
       monthname(s.day) AS month_name, quarter(s.day) AS quarter, year(s.day) AS year, dayname(s.day) AS day_of_week,
       isodow(s.day) > 5 AS is_weekend,
       (SELECT count(*) FROM fact_orders WHERE order_date_id = CAST(strftime(s.day, '%Y%m%d') AS BIGINT)) AS order_rows
FROM generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY) s(day)"""
