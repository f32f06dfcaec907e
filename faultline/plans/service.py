"""What each customer went through, how long open orders wait, and what orders to expect."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.dates import date_key, day_of_key
from faultline.sources.warehouse import materialize

PENDING, MISSED = "Pending", "Missed"
CENTS = "decimal(28,4)"


def customer_service_record(customers: DataFrame, orders: DataFrame, tickets: DataFrame, visits: DataFrame) -> DataFrame:
    """One row per customer found in any of the first three tables: orders, breaches, faults,
    hours and visits, with the last day on which anything happened.

    Copies of a row count once. A visit belongs to the customer of the one order or ticket
    that it names. Visits are summed per job and jobs per customer, so a customer with
    very many of either costs one row per task.
    """
    one_parent = visits.where(F.col("order_id").isNull() != F.col("ticket_id").isNull()).select(
        "visit_id", F.col("order_id").isNotNull().alias("is_order"), F.coalesce("order_id", "ticket_id").alias("job"), "visit_status", "scheduled_date_id")
    visited = one_parent.distinct().groupBy("is_order", "job").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(F.col("visit_status") == MISSED).alias("missed_visits"), F.max("scheduled_date_id").alias("visit_day"))
    none = F.lit(0).cast("bigint")
    jobs = orders.select("customer_id", F.col("order_id").alias("job"), F.lit(True).alias("is_order"), F.col("order_date_id").alias("day"),
                         F.coalesce("sla_breached", F.lit(False)).alias("breached"), F.lit(False).alias("open"), none.cast(CENTS).alias("hours")).unionByName(
        tickets.select("customer_id", F.col("ticket_id").alias("job"), F.lit(False).alias("is_order"), F.col("reported_date_id").alias("day"),
                       F.lit(False).alias("breached"), F.col("resolved_date_id").isNull().alias("open"),
                       F.coalesce(F.col("resolution_time_hours").cast(CENTS), F.lit(0)).cast(CENTS).alias("hours")))
    known = jobs.where("customer_id IS NOT NULL").distinct().join(visited, ["is_order", "job"], "left")
    served = known.groupBy("customer_id").agg(
        F.count_if("is_order").alias("orders"), F.count_if("breached").alias("sla_breaches"), F.count_if(~F.col("is_order")).alias("faults"),
        F.count_if("open").alias("open_faults"), F.sum("hours").cast("double").alias("fault_hours"),
        F.coalesce(F.sum("visits"), none).alias("visits"), F.coalesce(F.sum("missed_visits"), none).alias("missed_visits"),
        F.max(F.greatest("day", "visit_day")).alias("last_date_id"))
    named = customers.where("customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.max(F.struct("customer_name", "region", "customer_type")).alias("who"))
    whole = named.join(served, "customer_id", "full").fillna(0, ["orders", "sla_breaches", "faults", "open_faults", "fault_hours", "visits", "missed_visits"])
    return whole.select("customer_id", "who.*", *served.columns[1:])


def open_order_ages(orders: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """How many orders are exactly 'Pending' on `as_of` and how many days they have waited,
    per customer region and order type.

    Copies of a row count once. Orders dated after `as_of` are left out; those without a
    real day are counted but have no age. The median is the lower one of two in the middle.
    Orders are counted by customer and age before they meet the regions.
    """
    age = F.date_diff(F.lit(as_of), day_of_key("order_date_id")).cast("bigint")
    waiting = orders.where(F.col("status") == PENDING).select("order_id", "customer_id", "order_type", age.alias("age")).where(
        "age IS NULL OR age >= 0").distinct()
    by_customer = waiting.groupBy("customer_id", "order_type", "age").agg(F.count(F.lit(1)).alias("n"))
    regions = customers.select("customer_id", "region").distinct()
    group = ["region", "order_type"]
    by_age = by_customer.join(regions, "customer_id", "left").groupBy(*group, "age").agg(F.sum("n").alias("n"))
    dated = F.when(F.col("age").isNotNull(), F.col("n"))
    whole = Window.partitionBy(*group)
    so_far = F.sum(dated).over(whole.orderBy("age").rowsBetween(Window.unboundedPreceding, 0))
    return by_age.withColumns({"so_far": so_far, "all": F.sum(dated).over(whole)}).groupBy(*group).agg(
        F.sum("n").alias("open_orders"), F.coalesce(F.sum(F.when(F.col("age").isNull(), F.col("n"))), F.lit(0)).alias("undated_orders"),
        F.min(F.when(2 * F.col("so_far") >= F.col("all"), F.col("age"))).alias("median_age_days"), F.max("age").alias("oldest_age_days"))


def order_demand_forecast(orders: DataFrame, customers: DataFrame, first_day: dt.date, last_day: dt.date, horizon: int) -> DataFrame:
    """Orders expected on each of the `horizon` days after `last_day`, per customer region and
    order type, beside those that came.

    A straight line through the daily totals since `first_day`, cleared of the weekdays'
    rhythm, gives the volume to come, and each region and type keeps its share of it.
    Only the totals, one for each day of that time, are fitted outside Spark. Copies of a
    row count once; orders without a real day play no part.
    """
    day, group = day_of_key("order_date_id"), ["region", "order_type"]
    dated = orders.select("order_id", "customer_id", "order_type", day.alias("day")).where(
        F.col("day").between(F.lit(first_day), F.lit(last_day + dt.timedelta(horizon)))).distinct()
    daily = materialize(dated.groupBy("customer_id", "order_type", "day").agg(F.count(F.lit(1)).alias("n")).join(
        customers.select("customer_id", "region").distinct(), "customer_id", "left").groupBy(*group, "day").agg(F.sum("n").alias("n")))
    known = daily.where(F.col("day") <= F.lit(last_day))
    expected = _expected_totals(dict(known.groupBy("day").agg(F.sum("n")).collect()), first_day, last_day, horizon)
    days = F.array(*[F.struct(F.lit(d).alias("day"), F.lit(float(n)).alias("total")) for d, n in expected.items()])
    whole = known.agg(F.sum("n")).first()[0] or 1
    ahead = known.groupBy(*group).agg((F.sum("n") / whole).alias("share")).select(*group, "share", F.inline(days))
    came = daily.where(F.col("day") > F.lit(last_day)).toDF("_region", "_type", "_day", "n")
    same = ahead.region.eqNullSafe(came["_region"]) & ahead.order_type.eqNullSafe(came["_type"]) & (ahead.day == came["_day"])
    return ahead.join(came, same, "left").select(
        date_key("day").alias("date_id"), *group, (F.col("share") * F.col("total")).alias("forecast_orders"), F.coalesce("n", F.lit(0)).alias("actual_orders"))


def _expected_totals(found: dict[dt.date, int], first_day: dt.date, last_day: dt.date, horizon: int) -> dict[dt.date, float]:
    """Expected orders on each day after `last_day`, from the daily totals found until then."""
    past = [first_day + dt.timedelta(i) for i in range((last_day - first_day).days + 1)]
    totals = np.array([found.get(d, 0) for d in past], float)
    weekdays = np.array([d.weekday() for d in past])
    rhythm = np.array([totals[weekdays == w].mean() if (weekdays == w).any() else totals.mean() for w in range(7)]) / max(totals.mean(), 1e-9)
    smooth = totals / np.where(rhythm > 0, rhythm, 1)[weekdays]
    slope, level = np.polyfit(np.arange(len(past)), smooth, 1) if len(past) > 1 else (0.0, smooth[0])
    ahead = [last_day + dt.timedelta(i + 1) for i in range(horizon)]
    return {d: max(0.0, level + slope * (len(past) + i)) * rhythm[d.weekday()] for i, d in enumerate(ahead)}


CUSTOMER_SERVICE_RECORD_DUCKDB = """
WITH o AS (SELECT DISTINCT * FROM fact_orders), t AS (SELECT DISTINCT * FROM fact_fault_tickets),
v AS (SELECT DISTINCT * FROM fact_engineer_visits WHERE (order_id IS NULL) <> (ticket_id IS NULL)),
owned AS (SELECT customer_id, v.* EXCLUDE (order_id, ticket_id) FROM v JOIN o USING (order_id)
          UNION ALL SELECT customer_id, v.* EXCLUDE (order_id, ticket_id) FROM v JOIN t USING (ticket_id)),
every AS (SELECT customer_id FROM dim_customers UNION SELECT customer_id FROM o UNION SELECT customer_id FROM t)
SELECT c.customer_id, customer_name, region, customer_type,
       (SELECT count(*) FROM o WHERE o.customer_id = c.customer_id) AS orders,
       (SELECT count(*) FROM o WHERE o.customer_id = c.customer_id AND sla_breached) AS sla_breaches,
       (SELECT count(*) FROM t WHERE t.customer_id = c.customer_id) AS faults,
       (SELECT count(*) FROM t WHERE t.customer_id = c.customer_id AND resolved_date_id IS NULL) AS open_faults,
       (SELECT CAST(coalesce(sum(CAST(resolution_time_hours AS DECIMAL(28, 4))), 0) AS DOUBLE) FROM t WHERE t.customer_id = c.customer_id) AS fault_hours,
       (SELECT count(*) FROM owned v WHERE v.customer_id = c.customer_id) AS visits,
       (SELECT count(*) FROM owned v WHERE v.customer_id = c.customer_id AND visit_status = 'Missed') AS missed_visits,
       greatest((SELECT max(order_date_id) FROM o WHERE o.customer_id = c.customer_id), (SELECT max(reported_date_id) FROM t WHERE t.customer_id = c.customer_id),
                (SELECT max(scheduled_date_id) FROM owned v WHERE v.customer_id = c.customer_id)) AS last_date_id
FROM every c LEFT JOIN (SELECT DISTINCT * EXCLUDE (postcode) FROM dim_customers) USING (customer_id) WHERE c.customer_id IS NOT NULL"""

OPEN_ORDER_AGES_DUCKDB = """
WITH parsed AS (SELECT DISTINCT *, CAST(try_strptime(CAST(order_date_id AS VARCHAR), '%Y%m%d') AS DATE) AS named FROM fact_orders WHERE status = 'Pending'),
o AS (SELECT *, date_diff('day', CASE WHEN strftime(named, '%Y%m%d') = CAST(order_date_id AS VARCHAR) THEN named END, DATE '2025-12-31') AS age FROM parsed)
SELECT region, order_type, count(*) AS open_orders, count(*) FILTER (WHERE age IS NULL) AS undated_orders,
       quantile_disc(age, 0.5) AS median_age_days, max(age) AS oldest_age_days
FROM o LEFT JOIN (SELECT DISTINCT customer_id, region FROM dim_customers) USING (customer_id)
WHERE age IS NULL OR age >= 0 GROUP BY region, order_type"""
