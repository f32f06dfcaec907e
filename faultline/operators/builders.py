"""Shaping raw records with numeric keys and real dates into the star schema.

Raw inputs (integer `*_no` columns, counted from 1):

* customers: customer_no, customer_name, region, postcode, customer_type
* engineers: engineer_no, engineer_name, region, team, experience_years
* exchanges: exchange_no, site_name, region, city
* orders: order_no, customer_no, exchange_no, engineer_no, order_date, order_type,
  status, sla_target_days, elapsed_days
* tickets: ticket_no, customer_no, exchange_no, engineer_no, reported_date,
  fault_type, resolution_time_hours, and optionally a boolean repeat_gate
* visits: visit_no, parent_kind ('order' or 'ticket'), parent_no, engineer_no,
  scheduled_date, visit_status, appointment_slot, travel_time_minutes, visit_outcome

Builders are row-wise projections (no shuffle) except the repeat-fault flag,
which numbers each customer's tickets. Text passes through unchanged: no
trimming, case change or defaulting. Key widths are minimums (see
`faultline.functions.keys`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.dates import date_key, day_of_key
from faultline.functions.keys import business_key
from faultline.operators.windows import occurrence_number
from faultline.schemas import (
    DIM_CUSTOMERS,
    DIM_ENGINEERS,
    DIM_EXCHANGES,
    FACT_ENGINEER_VISITS,
    FACT_FAULT_TICKETS,
    FACT_ORDERS,
)

COMPLETED = "Completed"


def customer_key(n: Column | str) -> Column:
    return business_key("CUST", n, 5)


def engineer_key(n: Column | str) -> Column:
    return business_key("ENG", n, 4)


def exchange_key(n: Column | str) -> Column:
    return business_key("EXC", n, 3)


def order_key(n: Column | str) -> Column:
    return business_key("ORD", n, 6)


def ticket_key(n: Column | str) -> Column:
    return business_key("TCK", n, 6)


def visit_key(n: Column | str) -> Column:
    return business_key("VIS", n, 6)


def build_customers(raw: DataFrame) -> DataFrame:
    """dim_customers from raw customer rows."""
    return raw.select(
        customer_key("customer_no").alias("customer_id"),
        "customer_name", "region", "postcode", "customer_type",
    ).to(DIM_CUSTOMERS)


def build_engineers(raw: DataFrame) -> DataFrame:
    """dim_engineers from raw engineer rows."""
    return raw.select(
        engineer_key("engineer_no").alias("engineer_id"),
        "engineer_name", "region", "team", F.col("experience_years").cast("bigint"),
    ).to(DIM_ENGINEERS)


def build_exchanges(raw: DataFrame) -> DataFrame:
    """dim_exchanges from raw exchange rows; the name is the site name plus ' Exchange'."""
    return raw.select(
        exchange_key("exchange_no").alias("exchange_id"),
        F.concat(F.col("site_name"), F.lit(" Exchange")).alias("exchange_name"),
        "region", "city",
    ).to(DIM_EXCHANGES)


def with_sla(df: DataFrame, status: str = "status", target: str = "sla_target_days",
             elapsed: str = "elapsed_days") -> DataFrame:
    """Add actual_completion_days and sla_breached from status, target and days taken.

    Only rows whose status is exactly 'Completed' keep their days; they are
    breached when the days are strictly above the target (NULL when either
    number is NULL). Every other status, NULL and variant spellings included,
    gets NULL days and no breach.
    """
    done = F.col(status) == F.lit(COMPLETED)
    return df.withColumn("actual_completion_days", F.when(done, F.col(elapsed)).cast("bigint")).withColumn(
        "sla_breached", F.when(done, F.col(elapsed) > F.col(target)).otherwise(F.lit(False))
    )


def build_orders(raw: DataFrame) -> DataFrame:
    """fact_orders from raw order rows, with the SLA outcome derived by `with_sla`."""
    shaped = raw.select(
        order_key("order_no").alias("order_id"),
        customer_key("customer_no").alias("customer_id"),
        exchange_key("exchange_no").alias("exchange_id"),
        engineer_key("engineer_no").alias("engineer_id"),
        date_key("order_date").alias("order_date_id"),
        "order_type", "status",
        F.col("sla_target_days").cast("bigint").alias("sla_target_days"),
        F.col("elapsed_days").cast("bigint").alias("elapsed_days"),
    )
    return with_sla(shaped).drop("elapsed_days").to(FACT_ORDERS)


def resolved_day(reported_day: Column | str, hours: Column | str) -> Column:
    """The day a ticket is resolved: the reported day plus whole days of the hours,
    as if every report were made at midnight (23.9 h stays on the day, 24.0 h is the next)."""
    day = F.col(reported_day) if isinstance(reported_day, str) else reported_day
    h = F.col(hours) if isinstance(hours, str) else hours
    return F.date_add(day, F.floor(h / F.lit(24)).cast("int"))


def resolved_day_key(reported_date_id: Column | str, hours: Column | str) -> Column:
    """resolved_date_id from a reported day key and hours; NULL when either is NULL
    or the key names no real day. May fall outside the reporting calendar."""
    return date_key(resolved_day(day_of_key(reported_date_id), hours))


def with_repeat_fault(df: DataFrame, key: str, order_by: Column | str, tiebreak: str,
                      gate: Column | None = None) -> DataFrame:
    """Add occurrence (1, 2, 3 ... per `key` in `order_by` order) and repeat_fault:
    true for every ticket after the key's first that also passes `gate`."""
    numbered = occurrence_number(df, key, order_by, tiebreak)
    repeat = F.col("occurrence") > 1
    if gate is not None:
        repeat = repeat & gate
    return numbered.withColumn("repeat_fault", repeat)


def build_tickets(raw: DataFrame) -> DataFrame:
    """fact_fault_tickets from raw ticket rows.

    Hours are rounded to one decimal before the resolved day is taken from them. A
    ticket is a repeat fault unless its number is its customer's lowest (customers
    without a number count as one); copies share their flag. The optional repeat_gate
    of the raw rows must hold as well.
    """
    rounded = raw.withColumn("resolution_time_hours", F.round(F.col("resolution_time_hours").cast("double"), 1))
    # Joined by ticket as well as customer, so one customer's many tickets spread over all tasks.
    first = raw.groupBy(F.col("customer_no").alias("_customer_no")).agg(F.min("ticket_no").alias("_first_no"))
    flagged = rounded.join(first, (F.col("ticket_no") == F.col("_first_no")) & F.col("customer_no").eqNullSafe(F.col("_customer_no")), "left")
    repeat = F.col("_first_no").isNull()
    if "repeat_gate" in raw.columns:
        repeat &= F.col("repeat_gate")
    return flagged.select(
        ticket_key("ticket_no").alias("ticket_id"),
        customer_key("customer_no").alias("customer_id"),
        exchange_key("exchange_no").alias("exchange_id"),
        engineer_key("engineer_no").alias("engineer_id"),
        date_key("reported_date").alias("reported_date_id"),
        date_key(resolved_day("reported_date", "resolution_time_hours")).alias("resolved_date_id"),
        "fault_type", "resolution_time_hours",
        repeat.alias("repeat_fault"),
    ).to(FACT_FAULT_TICKETS)


def build_visits(raw: DataFrame) -> DataFrame:
    """fact_engineer_visits from raw visit rows: the parent number becomes an
    order_id or a ticket_id by parent_kind, never both; any other kind gives neither."""
    kind = F.col("parent_kind")
    return raw.select(
        visit_key("visit_no").alias("visit_id"),
        F.when(kind == "order", order_key("parent_no")).alias("order_id"),
        F.when(kind == "ticket", ticket_key("parent_no")).alias("ticket_id"),
        engineer_key("engineer_no").alias("engineer_id"),
        date_key("scheduled_date").alias("scheduled_date_id"),
        "visit_status", "appointment_slot",
        F.col("travel_time_minutes").cast("bigint").alias("travel_time_minutes"),
        "visit_outcome",
    ).to(FACT_ENGINEER_VISITS)
