"""Re-deriving rule-based columns of loaded facts, to audit what was delivered.

The delivered sla_breached, resolved_date_id and repeat_fault columns come from
the source system; these operators recompute them from the rules, so reports
can compare the two or use the rule-based values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.keys import key_number
from faultline.operators.builders import resolved_day_key, with_repeat_fault, with_sla


def rederive_sla(orders: DataFrame) -> DataFrame:
    """order_id, status, and completion days and breach flag re-derived from status,
    target and the stored days; the stored flag plays no part. Repeated rows kept."""
    staged = orders.select(
        "order_id", "status", "sla_target_days", F.col("actual_completion_days").alias("elapsed_days")
    )
    return with_sla(staged).select("order_id", "status", "actual_completion_days", "sla_breached")


def rederive_resolved_day(tickets: DataFrame) -> DataFrame:
    """ticket_id, reported_date_id, resolution_time_hours and the resolved day key
    recomputed as the reported day plus whole days of the hours. Repeated rows kept."""
    return tickets.select(
        "ticket_id",
        "reported_date_id",
        "resolution_time_hours",
        resolved_day_key("reported_date_id", "resolution_time_hours").alias("resolved_date_id"),
    )


def flag_repeat_faults(tickets: DataFrame) -> DataFrame:
    """One row per distinct ticket_id: its customer_id, its occurrence among the
    customer's tickets in ticket-number order (the integer after 'TCK', not text
    order; NULL customer_id is one group) and repeat_fault = occurrence > 1.
    Dates and the stored flag play no part."""
    # Rows sharing a ticket_id are copies of one ticket, so distinct pairs give one row
    # per ticket (a hash aggregate on the two keys, no sort).
    distinct_tickets = tickets.select("ticket_id", "customer_id").distinct()
    numbered = with_repeat_fault(
        distinct_tickets.withColumn("ticket_no", key_number("TCK", "ticket_id")),
        key="customer_id", order_by="ticket_no", tiebreak="ticket_id",
    )
    return numbered.select("ticket_id", "customer_id", "occurrence", "repeat_fault")


SLA_EVALUATION_DUCKDB = """
SELECT order_id, status,
       CASE WHEN status = 'Completed' THEN actual_completion_days END AS actual_completion_days,
       CASE WHEN status = 'Completed' THEN actual_completion_days > sla_target_days ELSE false END
         AS sla_breached
FROM fact_orders"""

TICKET_RESOLVED_DAY_DUCKDB = """
SELECT ticket_id, reported_date_id, resolution_time_hours,
       CAST(strftime(reported_day + CAST(floor(resolution_time_hours / 24) AS INTEGER), '%Y%m%d') AS BIGINT)
         AS resolved_date_id
FROM (SELECT *, (CASE WHEN strftime(try_strptime(CAST(reported_date_id AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(reported_date_id AS VARCHAR) THEN CAST(try_strptime(CAST(reported_date_id AS VARCHAR), '%Y%m%d') AS DATE) END) AS reported_day FROM fact_fault_tickets)"""

REPEAT_FAULT_FLAG_DUCKDB = """
SELECT ticket_id, customer_id, occurrence, occurrence > 1 AS repeat_fault
FROM (
  SELECT ticket_id, customer_id,
         row_number() OVER (PARTITION BY customer_id
                            ORDER BY CAST(substr(ticket_id, 4) AS BIGINT) ASC NULLS LAST, ticket_id)
           AS occurrence
  FROM (SELECT DISTINCT ticket_id, customer_id FROM fact_fault_tickets))"""
