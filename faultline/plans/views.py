"""The five published analytical views.

Each view is defined once, as Spark SQL, in two parts:

* `rollup`: additive measures (counts, sums of whole units, minima, maxima) per
  output group. Facts are first aggregated by the join key, then joined to the
  dimension and re-aggregated. The pre-aggregation keeps the join small and
  removes key skew: a customer or engineer holding a third of all rows becomes
  one row per group before any shuffle by that key, and Spark's partial
  (map-side) aggregation folds the hot key before the first exchange.
* `finish`: the published columns computed from the rollup (rates, exact
  rounded means, running totals).

The same definition serves three uses: a batch DataFrame over given inputs,
the SQL text of a catalog view over loaded tables (so the view reads the
tables' current content whenever it is queried), and incremental streams,
which merge rollups of each micro-batch (see `faultline.streaming`).

Join semantics follow the views: every fact row joins every dimension row with
an equal key (exact text), so a dimension row delivered twice counts its facts
twice; a NULL or unmatched key lands under NULL attributes; NULL is a group.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.measures import exact_mean_sql, pct_sql, units_sql


@dataclass(frozen=True)
class ViewDefinition:
    """A view as rollup SQL plus finishing SQL, with the merge rule of each measure."""

    name: str
    inputs: tuple[str, ...]
    keys: tuple[str, ...]
    merges: dict[str, str]
    rollup: str
    finish: str
    columns: tuple[str, ...] = field(default=())

    def text(self) -> str:
        """Full SQL of the view with `{table}` placeholders for its inputs."""
        return self.finish.replace("{rollup}", f"(\n{self.rollup}\n) AS r")

    def sql_over(self, tables: dict[str, str]) -> str:
        """Full SQL of the view reading the named (possibly qualified) tables."""
        return self.text().format(**{name: tables[name] for name in self.inputs})

    def frame(self, spark: SparkSession, **inputs: DataFrame) -> DataFrame:
        """The view over the given input DataFrames."""
        return spark.sql(self.text(), **self._inputs(inputs))

    def rollup_frame(self, spark: SparkSession, **inputs: DataFrame) -> DataFrame:
        """The additive rollup over the given inputs."""
        return spark.sql(self.rollup, **self._inputs(inputs))

    def finish_frame(self, spark: SparkSession, rollup: DataFrame) -> DataFrame:
        """The published columns over a rollup."""
        return spark.sql(self.finish, rollup=rollup)

    def merge(self, rollups: DataFrame) -> DataFrame:
        """Combine rollup rows of the same group (NULL is a group) into one."""
        rules = {"sum": F.sum, "min": F.min, "max": F.max}
        aggs = [rules[rule](name).alias(name) for name, rule in self.merges.items()]
        return rollups.groupBy(*self.keys).agg(*aggs)

    def _inputs(self, given: dict[str, DataFrame]) -> dict[str, DataFrame]:
        missing = [name for name in self.inputs if name not in given]
        if missing:
            raise ValueError(f"{self.name} needs inputs {missing}")
        return {name: given[name] for name in self.inputs}


HOURS_TENTHS = units_sql("resolution_time_hours", 1)

SLA_COMPLIANCE = ViewDefinition(
    name="vw_sla_compliance",
    inputs=("fact_orders", "dim_customers"),
    keys=("region", "order_type"),
    merges={
        "total_orders": "sum",
        "completed_orders": "sum",
        "sla_breached_count": "sum",
        "compliant_orders": "sum",
    },
    rollup="""
SELECT c.region, p.order_type,
       sum(p.total_orders) AS total_orders,
       sum(p.completed_orders) AS completed_orders,
       sum(p.sla_breached_count) AS sla_breached_count,
       sum(p.compliant_orders) AS compliant_orders
FROM (
  SELECT customer_id, order_type,
         count(*) AS total_orders,
         count_if(status = 'Completed') AS completed_orders,
         count_if(sla_breached) AS sla_breached_count,
         count_if(status = 'Completed' AND NOT sla_breached) AS compliant_orders
  FROM {fact_orders}
  GROUP BY customer_id, order_type
) AS p
LEFT JOIN {dim_customers} AS c ON p.customer_id = c.customer_id
GROUP BY c.region, p.order_type""",
    finish=f"""
SELECT region, order_type, total_orders, completed_orders, sla_breached_count,
       {pct_sql("sla_breached_count", "completed_orders")} AS sla_breach_pct,
       {pct_sql("compliant_orders", "completed_orders")} AS sla_compliance_pct
FROM {{rollup}}""",
    columns=(
        "region", "order_type", "total_orders", "completed_orders", "sla_breached_count",
        "sla_breach_pct", "sla_compliance_pct",
    ),
)

ENGINEER_FAULT_PERFORMANCE = ViewDefinition(
    name="vw_engineer_fault_performance",
    inputs=("fact_fault_tickets", "dim_engineers"),
    keys=("engineer_name", "region", "team"),
    merges={
        "total_tickets": "sum",
        "hours_tenths": "sum",
        "hours_count": "sum",
        "min_hours": "min",
        "max_hours": "max",
        "repeat_faults_handled": "sum",
    },
    rollup=f"""
SELECT e.engineer_name, e.region, e.team,
       sum(p.total_tickets) AS total_tickets,
       sum(p.hours_tenths) AS hours_tenths,
       sum(p.hours_count) AS hours_count,
       min(p.min_hours) AS min_hours,
       max(p.max_hours) AS max_hours,
       sum(p.repeat_faults_handled) AS repeat_faults_handled
FROM (
  SELECT engineer_id,
         count(*) AS total_tickets,
         sum({HOURS_TENTHS}) AS hours_tenths,
         count(resolution_time_hours) AS hours_count,
         min(resolution_time_hours) AS min_hours,
         max(resolution_time_hours) AS max_hours,
         count_if(repeat_fault) AS repeat_faults_handled
  FROM {{fact_fault_tickets}}
  GROUP BY engineer_id
) AS p
LEFT JOIN {{dim_engineers}} AS e ON p.engineer_id = e.engineer_id
GROUP BY e.engineer_name, e.region, e.team""",
    finish=f"""
SELECT engineer_name, region, team, total_tickets,
       {exact_mean_sql("hours_tenths", "hours_count", 1, 1)} AS avg_resolution_hours,
       round(min_hours, 1) AS min_resolution_hours,
       round(max_hours, 1) AS max_resolution_hours,
       repeat_faults_handled
FROM {{rollup}}""",
    columns=(
        "engineer_name", "region", "team", "total_tickets", "avg_resolution_hours",
        "min_resolution_hours", "max_resolution_hours", "repeat_faults_handled",
    ),
)

MONTHLY_ORDER_TREND = ViewDefinition(
    name="vw_monthly_order_trend",
    inputs=("fact_orders", "dim_date"),
    keys=("year", "month", "month_name", "order_type"),
    merges={"monthly_orders": "sum"},
    # The calendar's size is fixed by its date range, so it is broadcast.
    rollup="""
SELECT /*+ BROADCAST(d) */ d.year, d.month, d.month_name, f.order_type,
       count(*) AS monthly_orders
FROM {fact_orders} AS f
LEFT JOIN {dim_date} AS d ON f.order_date_id = d.date_id
GROUP BY d.year, d.month, d.month_name, f.order_type""",
    # Default frame: from the type's first month to this one; undated orders first.
    finish="""
SELECT year, month, month_name, order_type, monthly_orders,
       sum(monthly_orders) OVER (
         PARTITION BY order_type
         ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST
       ) AS running_total
FROM {rollup}""",
    columns=("year", "month", "month_name", "order_type", "monthly_orders", "running_total"),
)

ENGINEER_VISIT_PERFORMANCE = ViewDefinition(
    name="vw_engineer_visit_performance",
    inputs=("fact_engineer_visits", "dim_engineers"),
    keys=("engineer_name", "region", "team"),
    merges={
        "total_visits": "sum",
        "completed_visits": "sum",
        "missed_visits": "sum",
        "rescheduled_visits": "sum",
        "travel_minutes": "sum",
        "travel_count": "sum",
    },
    rollup="""
SELECT e.engineer_name, e.region, e.team,
       sum(p.total_visits) AS total_visits,
       sum(p.completed_visits) AS completed_visits,
       sum(p.missed_visits) AS missed_visits,
       sum(p.rescheduled_visits) AS rescheduled_visits,
       sum(p.travel_minutes) AS travel_minutes,
       sum(p.travel_count) AS travel_count
FROM (
  SELECT engineer_id,
         count(*) AS total_visits,
         count_if(visit_status = 'Completed') AS completed_visits,
         count_if(visit_status = 'Missed') AS missed_visits,
         count_if(visit_status = 'Rescheduled') AS rescheduled_visits,
         sum(travel_time_minutes) AS travel_minutes,
         count(travel_time_minutes) AS travel_count
  FROM {fact_engineer_visits}
  GROUP BY engineer_id
) AS p
LEFT JOIN {dim_engineers} AS e ON p.engineer_id = e.engineer_id
GROUP BY e.engineer_name, e.region, e.team""",
    finish=f"""
SELECT engineer_name, region, team, total_visits, completed_visits, missed_visits,
       rescheduled_visits,
       {pct_sql("completed_visits", "total_visits")} AS completion_rate_pct,
       {exact_mean_sql("travel_minutes", "travel_count", 0, 1)} AS avg_travel_minutes
FROM {{rollup}}""",
    columns=(
        "engineer_name", "region", "team", "total_visits", "completed_visits", "missed_visits",
        "rescheduled_visits", "completion_rate_pct", "avg_travel_minutes",
    ),
)

REPEAT_FAULT_RATE = ViewDefinition(
    name="vw_repeat_fault_rate",
    inputs=("fact_fault_tickets", "dim_customers"),
    keys=("region", "customer_type"),
    merges={"total_faults": "sum", "repeat_faults": "sum", "hours_tenths": "sum", "hours_count": "sum"},
    rollup=f"""
SELECT c.region, c.customer_type,
       sum(p.total_faults) AS total_faults,
       sum(p.repeat_faults) AS repeat_faults,
       sum(p.hours_tenths) AS hours_tenths,
       sum(p.hours_count) AS hours_count
FROM (
  SELECT customer_id,
         count(*) AS total_faults,
         count_if(repeat_fault) AS repeat_faults,
         sum({HOURS_TENTHS}) AS hours_tenths,
         count(resolution_time_hours) AS hours_count
  FROM {{fact_fault_tickets}}
  GROUP BY customer_id
) AS p
LEFT JOIN {{dim_customers}} AS c ON p.customer_id = c.customer_id
GROUP BY c.region, c.customer_type""",
    finish=f"""
SELECT region, customer_type, total_faults, repeat_faults,
       {pct_sql("repeat_faults", "total_faults")} AS repeat_fault_rate_pct,
       {exact_mean_sql("hours_tenths", "hours_count", 1, 1)} AS avg_resolution_hours
FROM {{rollup}}""",
    columns=(
        "region", "customer_type", "total_faults", "repeat_faults", "repeat_fault_rate_pct",
        "avg_resolution_hours",
    ),
)

VIEWS: dict[str, ViewDefinition] = {
    v.name: v
    for v in (
        SLA_COMPLIANCE,
        ENGINEER_FAULT_PERFORMANCE,
        MONTHLY_ORDER_TREND,
        ENGINEER_VISIT_PERFORMANCE,
        REPEAT_FAULT_RATE,
    )
}


def vw_sla_compliance(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """SLA breach and compliance rates by customer region and order type.

    Breaches count any status; both rates divide by Completed orders, so a NULL
    flag counts in neither and the two need not add up to 100.
    """
    return SLA_COMPLIANCE.frame(orders.sparkSession, fact_orders=orders, dim_customers=customers)


def vw_engineer_fault_performance(tickets: DataFrame, engineers: DataFrame) -> DataFrame:
    """Tickets, resolution hours (exact mean, min, max) and repeats handled per
    engineer name, region and team; engineers sharing all three merge."""
    return ENGINEER_FAULT_PERFORMANCE.frame(
        tickets.sparkSession, fact_fault_tickets=tickets, dim_engineers=engineers
    )


def vw_monthly_order_trend(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Orders per calendar month and order type with a running total per type
    that never resets; orders outside the calendar form a NULL month, counted first."""
    return MONTHLY_ORDER_TREND.frame(orders.sparkSession, fact_orders=orders, dim_date=calendar)


def vw_engineer_visit_performance(visits: DataFrame, engineers: DataFrame) -> DataFrame:
    """Visits by status, completion rate and exact mean travel time per engineer
    name, region and team; cancelled visits count in the total and the mean."""
    return ENGINEER_VISIT_PERFORMANCE.frame(
        visits.sparkSession, fact_engineer_visits=visits, dim_engineers=engineers
    )


def vw_repeat_fault_rate(tickets: DataFrame, customers: DataFrame) -> DataFrame:
    """Faults, repeat faults, repeat rate and exact mean resolution hours by
    customer region and type."""
    return REPEAT_FAULT_RATE.frame(tickets.sparkSession, fact_fault_tickets=tickets, dim_customers=customers)


# DuckDB SQL stating each view's result directly from its definition (a plain
# fact-to-dimension join, no pre-aggregation), over tables registered under
# their own names. Tests compare the Spark views with these. Exact means are
# taken in whole units: sum * 2 + count, integer-divided by count * 2.
REPORTING_CALENDAR_DUCKDB = """
SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_id,
       CAST(year(d) AS BIGINT) AS year, CAST(month(d) AS BIGINT) AS month,
       monthname(d) AS month_name
FROM (SELECT CAST(range AS DATE) AS d
      FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY))"""

SLA_COMPLIANCE_DUCKDB = """
SELECT c.region, o.order_type,
       count(*) AS total_orders,
       count(*) FILTER (WHERE o.status = 'Completed') AS completed_orders,
       count(*) FILTER (WHERE o.sla_breached) AS sla_breached_count,
       round(CAST(count(*) FILTER (WHERE o.sla_breached) AS DOUBLE)
             / nullif(count(*) FILTER (WHERE o.status = 'Completed'), 0) * 100, 2) AS sla_breach_pct,
       round(CAST(count(*) FILTER (WHERE o.status = 'Completed' AND o.sla_breached = false) AS DOUBLE)
             / nullif(count(*) FILTER (WHERE o.status = 'Completed'), 0) * 100, 2) AS sla_compliance_pct
FROM fact_orders o
LEFT JOIN dim_customers c ON o.customer_id = c.customer_id
GROUP BY c.region, o.order_type"""

ENGINEER_FAULT_PERFORMANCE_DUCKDB = """
SELECT engineer_name, region, team, total_tickets,
       CASE WHEN n > 0 THEN CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DOUBLE) / 10 END
         AS avg_resolution_hours,
       round(lo, 1) AS min_resolution_hours, round(hi, 1) AS max_resolution_hours,
       repeat_faults_handled
FROM (
  SELECT e.engineer_name, e.region, e.team, count(*) AS total_tickets,
         CAST(sum(CAST(round(t.resolution_time_hours * 10) AS BIGINT)) AS BIGINT) AS s,
         count(t.resolution_time_hours) AS n,
         min(t.resolution_time_hours) AS lo, max(t.resolution_time_hours) AS hi,
         count(*) FILTER (WHERE t.repeat_fault) AS repeat_faults_handled
  FROM fact_fault_tickets t
  LEFT JOIN dim_engineers e ON t.engineer_id = e.engineer_id
  GROUP BY e.engineer_name, e.region, e.team)"""

MONTHLY_ORDER_TREND_DUCKDB = f"""
WITH calendar AS ({REPORTING_CALENDAR_DUCKDB}),
monthly AS (
  SELECT d.year, d.month, d.month_name, o.order_type, count(*) AS monthly_orders
  FROM fact_orders o LEFT JOIN calendar d ON o.order_date_id = d.date_id
  GROUP BY d.year, d.month, d.month_name, o.order_type)
SELECT year, month, month_name, order_type, monthly_orders,
       CAST(sum(monthly_orders) OVER (PARTITION BY order_type
            ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST) AS BIGINT) AS running_total
FROM monthly"""

ENGINEER_VISIT_PERFORMANCE_DUCKDB = """
SELECT engineer_name, region, team, total_visits, completed_visits, missed_visits,
       rescheduled_visits,
       round(CAST(completed_visits AS DOUBLE) / nullif(total_visits, 0) * 100, 2) AS completion_rate_pct,
       CASE WHEN n > 0 THEN CAST(sign(s) * ((20 * abs(s) + n) // (2 * n)) AS DOUBLE) / 10 END
         AS avg_travel_minutes
FROM (
  SELECT e.engineer_name, e.region, e.team, count(*) AS total_visits,
         count(*) FILTER (WHERE v.visit_status = 'Completed') AS completed_visits,
         count(*) FILTER (WHERE v.visit_status = 'Missed') AS missed_visits,
         count(*) FILTER (WHERE v.visit_status = 'Rescheduled') AS rescheduled_visits,
         CAST(sum(v.travel_time_minutes) AS BIGINT) AS s, count(v.travel_time_minutes) AS n
  FROM fact_engineer_visits v
  LEFT JOIN dim_engineers e ON v.engineer_id = e.engineer_id
  GROUP BY e.engineer_name, e.region, e.team)"""

REPEAT_FAULT_RATE_DUCKDB = """
SELECT region, customer_type, total_faults, repeat_faults,
       round(CAST(repeat_faults AS DOUBLE) / nullif(total_faults, 0) * 100, 2) AS repeat_fault_rate_pct,
       CASE WHEN n > 0 THEN CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DOUBLE) / 10 END
         AS avg_resolution_hours
FROM (
  SELECT c.region, c.customer_type, count(*) AS total_faults,
         count(*) FILTER (WHERE t.repeat_fault) AS repeat_faults,
         CAST(sum(CAST(round(t.resolution_time_hours * 10) AS BIGINT)) AS BIGINT) AS s,
         count(t.resolution_time_hours) AS n
  FROM fact_fault_tickets t
  LEFT JOIN dim_customers c ON t.customer_id = c.customer_id
  GROUP BY c.region, c.customer_type)"""
