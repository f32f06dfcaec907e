"""Checks that report problems in delivered tables without rejecting or changing rows.

Both checks count fact rows (repeated rows count each time). Values are counted by
map-side aggregation before any shuffle, so a hot key costs one row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.domains import CHECKED_COLUMNS
from faultline.schemas import KEYS, SOURCE_TABLES

# (fact table, reference column, parent table) for every foreign key.
REFERENCES = (
    ("fact_orders", "customer_id", "dim_customers"),
    ("fact_orders", "exchange_id", "dim_exchanges"),
    ("fact_orders", "engineer_id", "dim_engineers"),
    ("fact_fault_tickets", "customer_id", "dim_customers"),
    ("fact_fault_tickets", "exchange_id", "dim_exchanges"),
    ("fact_fault_tickets", "engineer_id", "dim_engineers"),
    ("fact_engineer_visits", "engineer_id", "dim_engineers"),
    ("fact_engineer_visits", "order_id", "fact_orders"),
    ("fact_engineer_visits", "ticket_id", "fact_fault_tickets"),
)

DAY_KEYS = (
    ("fact_orders", "order_date_id"),
    ("fact_fault_tickets", "reported_date_id"),
    ("fact_fault_tickets", "resolved_date_id"),
    ("fact_engineer_visits", "scheduled_date_id"),
)

RESULT_SCHEMA = "check string, table_name string, column_name string, problem_rows bigint"


CALENDAR = "dim_date"
PARENT_COUNT = "parent_count"

# Prefix and least number of digits of every table's keys.
KEY_FORMS = {"dim_customers": ("CUST", 5), "dim_engineers": ("ENG", 4), "dim_exchanges": ("EXC", 3), "fact_orders": ("ORD", 6),
             "fact_fault_tickets": ("TCK", 6), "fact_engineer_visits": ("VIS", 6)}


def key_number(key: Column, table: str) -> Column:
    """The number in a key of `table` that has the standard form, where number and text
    stand for each other; NULL for any other text."""
    prefix, width = KEY_FORMS[table]
    standard = key.rlike(rf"^{prefix}([0-9]{{{width}}}|[1-9][0-9]{{{width},17}})$")
    return F.when(standard, F.substring(key, len(prefix) + 1, 18).cast("bigint"))


def _referring(parent: str) -> list[tuple[str, str]]:
    """(table, column) of every reference to `parent`."""
    return [(fact, column) for fact, column, p in REFERENCES if p == parent] or (
        list(DAY_KEYS) if parent == CALENDAR else [])


def _cells(table: DataFrame, name: str) -> DataFrame:
    """Every value of `table` that must meet others: (parent, slot, number, other).

    Slot 0 is a table's own key, under its own name. The others are references to the
    parent, in the order of `_referring`, and are left out if NULL. Keys in standard form
    and day keys are numbers, any other text stays as it is.
    """
    parents = {*(parent for _, _, parent in REFERENCES), CALENDAR}
    held = [(name, 0, KEYS[name])] if name in parents else []
    held += [(parent, slot, column) for parent in sorted(parents) for slot, (fact, column) in enumerate(_referring(parent), 1) if fact == name]
    numbers = [F.col(column) if parent == CALENDAR else key_number(F.col(column), parent) for parent, _, column in held]
    # Numbers are columns of their own first, so that every key is looked at once.
    split = table.select(*{column for *_, column in held}, *[n.alias(f"_n{i}") for i, n in enumerate(numbers)])

    def cell(i: int, parent: str, slot: int, column: str) -> Column:
        number = F.col(f"_n{i}")
        found = F.struct(F.lit(parent).alias("parent"), F.lit(slot).alias("slot"), number.alias("number"),
                         F.when(number.isNull(), F.col(column).cast("string")).alias("other"))
        return F.when(F.col(column).isNotNull(), found) if slot else found

    return split.select(F.explode(F.array_compact(F.array(*[cell(i, *of) for i, of in enumerate(held)]))).alias("cell")).select("cell.*")


def surplus_rows(table: DataFrame, name: str) -> DataFrame:
    """Rows of `table` less its distinct keys, as `surplus`.

    Keys in standard form are marked in bitmaps of 32,768 numbers each, which tasks build
    on their own and merge, so no key is shuffled. Only other texts are counted one by one.
    """
    key = F.col(KEYS[name])
    keys = table.select(key_number(key, name).alias("number"), key.alias("key"))
    marked = keys.groupBy(F.bitmap_bucket_number("number").alias("bucket"), F.when(F.col("number").isNull(), F.col("key")).alias("other")).agg(
        F.count(F.lit(1)).alias("rows"), F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("number"))).alias("numbers"))
    distinct = F.when(F.col("bucket").isNotNull(), F.col("numbers")).otherwise(F.col("other").isNotNull().cast("bigint"))
    return marked.agg(F.coalesce(F.sum(F.col("rows") - distinct), F.lit(0)).alias("surplus"))


def key_integrity(tables: dict[str, DataFrame], calendar: DataFrame) -> DataFrame:
    """Twenty counts of problem rows: orphan references, repeated keys, visits
    without exactly one parent, and day keys outside `calendar`.

    Reports problems only; no row is rejected or changed. NULL is never an orphan.

    Keys and references to them meet in one aggregation by (parent, value), which counts
    how often every column holds the value: a reference whose value no key has is an
    orphan, and surplus keys are repeats. Keys that nothing refers to stay out of it.
    """
    parents = sorted({*(parent for _, _, parent in REFERENCES), CALENDAR})
    slots = range(1 + max(len(_referring(parent)) for parent in parents))
    cells = reduce(DataFrame.unionByName, [_cells(df, name) for name, df in {**tables, CALENDAR: calendar}.items()
                                           if name in SOURCE_TABLES or name == CALENDAR])
    counted = cells.groupBy("parent", "number", "other").agg(*[F.count_if(F.col("slot") == i).alias(f"n{i}") for i in slots])
    is_null = F.col("number").isNull() & F.col("other").isNull()
    by_parent = counted.groupBy("parent").agg(
        F.sum(F.when(F.col("n0") > 0, F.col("n0") - F.when(is_null, 0).otherwise(1))).alias("surplus"),
        *[F.sum(F.when(F.col("n0") == 0, F.col(f"n{i}"))).alias(f"orphans{i}") for i in slots if i])

    def row(check: str, table: str, column: str, rows: Column) -> Column:
        return F.struct(F.lit(check).alias("check"), F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                        F.coalesce(rows, F.lit(0)).cast("bigint").alias("problem_rows"))

    found = []
    for parent in parents:
        kind = "outside_calendar" if parent == CALENDAR else "orphan"
        found += [row(kind, fact, column, F.max(F.when(F.col("parent") == parent, F.col(f"orphans{slot}"))))
                  for slot, (fact, column) in enumerate(_referring(parent), 1)]
        if parent != CALENDAR:
            found.append(row("repeated_key", parent, KEYS[parent], F.max(F.when(F.col("parent") == parent, F.col("surplus")))))
    parts = [by_parent.agg(F.array(*found).alias("rows"))]
    parts += [surplus_rows(tables[name], name).select(F.array(row("repeated_key", name, KEYS[name], F.col("surplus"))).alias("rows"))
              for name in SOURCE_TABLES if name not in parents]
    visits = tables["fact_engineer_visits"]
    parts.append(visits.agg(F.array(row(PARENT_COUNT, "fact_engineer_visits", "order_id,ticket_id", F.count_if(
        F.col("order_id").isNull() == F.col("ticket_id").isNull()))).alias("rows")))
    return reduce(DataFrame.union, parts).select(F.inline("rows"))


def _in_domain(column: str, domain: tuple) -> Column:
    c = F.col(column)
    if domain and domain[0] == "range":
        return c.between(domain[1], domain[2])
    return c.isin(list(domain))


def domain_check(tables: dict[str, DataFrame], checked: dict[str, dict[str, tuple]] = CHECKED_COLUMNS) -> DataFrame:
    """Per checked column: NULL values and non-NULL values outside its domain (text
    compared exactly, so case, spacing and spelling variants are out). One scan per table."""
    parts = []
    for table, columns in checked.items():
        cells = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.count_if(F.col(column).isNull()).alias("null_rows"),
                F.count_if(F.col(column).isNotNull() & ~_in_domain(column, domain)).alias("out_of_domain_rows"),
            )
            for column, domain in columns.items()
        ]
        parts.append(tables[table].agg(F.array(*cells).alias("cells")).select(F.explode("cells").alias("c")))
    return reduce(DataFrame.unionByName, parts).select("c.*")


def sla_flag_audit(orders: DataFrame) -> DataFrame:
    """Delivered breach flags against the SLA rule, per order status (exact text,
    NULL a value): rows, rows flagged breached as delivered, rows breached by the
    rule, and rows where the two differ (a NULL on one side only counts as a
    difference)."""
    from faultline.operators.builders import with_sla

    ruled = with_sla(
        orders.select("status", "sla_target_days", F.col("actual_completion_days").alias("elapsed_days"),
                      F.col("sla_breached").alias("delivered"))
    )
    return ruled.groupBy("status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("delivered")).alias("delivered_breaches"),
        F.count_if(F.col("sla_breached")).alias("rule_breaches"),
        F.count_if(~F.col("delivered").eqNullSafe(F.col("sla_breached"))).alias("disagreeing_orders"),
    )


def repeat_flag_audit(tickets: DataFrame) -> DataFrame:
    """Delivered repeat-fault flags against each customer's ticket order, one row:
    distinct tickets, tickets flagged as repeats, flags on a customer's first ticket
    (a contradiction), later tickets (second and after, in ticket-number order),
    later tickets left unflagged (allowed: the source flags only some of them) and
    NULL flags. Copies of a ticket count once."""
    from faultline.functions.keys import key_number
    from faultline.operators.windows import occurrence_number

    distinct_tickets = tickets.select("ticket_id", "customer_id", F.col("repeat_fault").alias("delivered")).distinct()
    numbered = occurrence_number(
        distinct_tickets.withColumn("ticket_no", key_number("TCK", "ticket_id")), "customer_id", "ticket_no",
        "ticket_id")
    first, delivered = F.col("occurrence") == 1, F.col("delivered")
    return numbered.agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(delivered).alias("flagged_repeats"),
        F.count_if(first & delivered).alias("flagged_first_tickets"),
        F.count_if(~first).alias("later_tickets"),
        F.count_if(~first & ~delivered).alias("unflagged_later_tickets"),
        F.count_if(delivered.isNull()).alias("null_flags"),
    )


KEY_INTEGRITY_DUCKDB = """
WITH calendar AS (
  SELECT CAST(strftime(CAST(range AS DATE), '%Y%m%d') AS BIGINT) AS date_id
  FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY))
SELECT 'orphan' AS "check", 'fact_orders' AS table_name, 'customer_id' AS column_name,
       count(*) AS problem_rows FROM fact_orders f
  WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers p WHERE p.customer_id = f.customer_id)
UNION ALL SELECT 'orphan', 'fact_orders', 'exchange_id', count(*) FROM fact_orders f
  WHERE exchange_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_exchanges p WHERE p.exchange_id = f.exchange_id)
UNION ALL SELECT 'orphan', 'fact_orders', 'engineer_id', count(*) FROM fact_orders f
  WHERE engineer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_engineers p WHERE p.engineer_id = f.engineer_id)
UNION ALL SELECT 'orphan', 'fact_fault_tickets', 'customer_id', count(*) FROM fact_fault_tickets f
  WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers p WHERE p.customer_id = f.customer_id)
UNION ALL SELECT 'orphan', 'fact_fault_tickets', 'exchange_id', count(*) FROM fact_fault_tickets f
  WHERE exchange_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_exchanges p WHERE p.exchange_id = f.exchange_id)
UNION ALL SELECT 'orphan', 'fact_fault_tickets', 'engineer_id', count(*) FROM fact_fault_tickets f
  WHERE engineer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_engineers p WHERE p.engineer_id = f.engineer_id)
UNION ALL SELECT 'orphan', 'fact_engineer_visits', 'engineer_id', count(*) FROM fact_engineer_visits f
  WHERE engineer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_engineers p WHERE p.engineer_id = f.engineer_id)
UNION ALL SELECT 'orphan', 'fact_engineer_visits', 'order_id', count(*) FROM fact_engineer_visits f
  WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fact_orders p WHERE p.order_id = f.order_id)
UNION ALL SELECT 'orphan', 'fact_engineer_visits', 'ticket_id', count(*) FROM fact_engineer_visits f
  WHERE ticket_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fact_fault_tickets p WHERE p.ticket_id = f.ticket_id)
UNION ALL SELECT 'repeated_key', 'dim_customers', 'customer_id', count(*) - count(DISTINCT customer_id) FROM dim_customers
UNION ALL SELECT 'repeated_key', 'dim_engineers', 'engineer_id', count(*) - count(DISTINCT engineer_id) FROM dim_engineers
UNION ALL SELECT 'repeated_key', 'dim_exchanges', 'exchange_id', count(*) - count(DISTINCT exchange_id) FROM dim_exchanges
UNION ALL SELECT 'repeated_key', 'fact_orders', 'order_id', count(*) - count(DISTINCT order_id) FROM fact_orders
UNION ALL SELECT 'repeated_key', 'fact_fault_tickets', 'ticket_id', count(*) - count(DISTINCT ticket_id) FROM fact_fault_tickets
UNION ALL SELECT 'repeated_key', 'fact_engineer_visits', 'visit_id', count(*) - count(DISTINCT visit_id) FROM fact_engineer_visits
UNION ALL SELECT 'parent_count', 'fact_engineer_visits', 'order_id,ticket_id', count(*) FROM fact_engineer_visits
  WHERE (order_id IS NULL) = (ticket_id IS NULL)
UNION ALL SELECT 'outside_calendar', 'fact_orders', 'order_date_id', count(*) FROM fact_orders
  WHERE order_date_id IS NOT NULL AND order_date_id NOT IN (SELECT date_id FROM calendar)
UNION ALL SELECT 'outside_calendar', 'fact_fault_tickets', 'reported_date_id', count(*) FROM fact_fault_tickets
  WHERE reported_date_id IS NOT NULL AND reported_date_id NOT IN (SELECT date_id FROM calendar)
UNION ALL SELECT 'outside_calendar', 'fact_fault_tickets', 'resolved_date_id', count(*) FROM fact_fault_tickets
  WHERE resolved_date_id IS NOT NULL AND resolved_date_id NOT IN (SELECT date_id FROM calendar)
UNION ALL SELECT 'outside_calendar', 'fact_engineer_visits', 'scheduled_date_id', count(*) FROM fact_engineer_visits
  WHERE scheduled_date_id IS NOT NULL AND scheduled_date_id NOT IN (SELECT date_id FROM calendar)"""

_REGIONS = "'London', 'South East', 'South West', 'Midlands', 'North West', 'North East', 'Scotland', 'Wales'"

DOMAIN_CHECK_DUCKDB = f"""
SELECT 'dim_customers' AS table_name, 'region' AS column_name, count(*) FILTER (WHERE region IS NULL) AS null_rows,
       count(*) FILTER (WHERE region NOT IN ({_REGIONS})) AS out_of_domain_rows FROM dim_customers
UNION ALL SELECT 'dim_customers', 'customer_type', count(*) FILTER (WHERE customer_type IS NULL),
       count(*) FILTER (WHERE customer_type NOT IN ('Residential', 'Business')) FROM dim_customers
UNION ALL SELECT 'dim_engineers', 'region', count(*) FILTER (WHERE region IS NULL),
       count(*) FILTER (WHERE region NOT IN ({_REGIONS})) FROM dim_engineers
UNION ALL SELECT 'dim_engineers', 'team', count(*) FILTER (WHERE team IS NULL),
       count(*) FILTER (WHERE team NOT IN ('Provisioning', 'Repair', 'Field Ops')) FROM dim_engineers
UNION ALL SELECT 'dim_engineers', 'experience_years', count(*) FILTER (WHERE experience_years IS NULL),
       count(*) FILTER (WHERE experience_years NOT BETWEEN 1 AND 20) FROM dim_engineers
UNION ALL SELECT 'dim_exchanges', 'region', count(*) FILTER (WHERE region IS NULL),
       count(*) FILTER (WHERE region NOT IN ({_REGIONS})) FROM dim_exchanges
UNION ALL SELECT 'fact_orders', 'order_type', count(*) FILTER (WHERE order_type IS NULL),
       count(*) FILTER (WHERE order_type NOT IN ('New Connection', 'Repair', 'Upgrade')) FROM fact_orders
UNION ALL SELECT 'fact_orders', 'status', count(*) FILTER (WHERE status IS NULL),
       count(*) FILTER (WHERE status NOT IN ('Completed', 'Pending', 'Cancelled')) FROM fact_orders
UNION ALL SELECT 'fact_orders', 'sla_target_days', count(*) FILTER (WHERE sla_target_days IS NULL),
       count(*) FILTER (WHERE sla_target_days NOT IN (1, 2, 3, 5, 7)) FROM fact_orders
UNION ALL SELECT 'fact_orders', 'actual_completion_days', count(*) FILTER (WHERE actual_completion_days IS NULL),
       count(*) FILTER (WHERE actual_completion_days NOT BETWEEN 1 AND 12) FROM fact_orders
UNION ALL SELECT 'fact_fault_tickets', 'fault_type', count(*) FILTER (WHERE fault_type IS NULL),
       count(*) FILTER (WHERE fault_type NOT IN ('Line Fault', 'No Dial Tone', 'Slow Speed',
                                                 'Intermittent Connection', 'No Broadband Signal'))
  FROM fact_fault_tickets
UNION ALL SELECT 'fact_fault_tickets', 'resolution_time_hours', count(*) FILTER (WHERE resolution_time_hours IS NULL),
       count(*) FILTER (WHERE resolution_time_hours NOT BETWEEN 1.0 AND 72.0) FROM fact_fault_tickets
UNION ALL SELECT 'fact_engineer_visits', 'visit_status', count(*) FILTER (WHERE visit_status IS NULL),
       count(*) FILTER (WHERE visit_status NOT IN ('Completed', 'Missed', 'Rescheduled', 'Cancelled'))
  FROM fact_engineer_visits
UNION ALL SELECT 'fact_engineer_visits', 'appointment_slot', count(*) FILTER (WHERE appointment_slot IS NULL),
       count(*) FILTER (WHERE appointment_slot NOT IN ('AM', 'PM', 'All Day')) FROM fact_engineer_visits
UNION ALL SELECT 'fact_engineer_visits', 'travel_time_minutes', count(*) FILTER (WHERE travel_time_minutes IS NULL),
       count(*) FILTER (WHERE travel_time_minutes NOT BETWEEN 5 AND 90) FROM fact_engineer_visits
UNION ALL SELECT 'fact_engineer_visits', 'visit_outcome', count(*) FILTER (WHERE visit_outcome IS NULL),
       count(*) FILTER (WHERE visit_outcome NOT IN ('Fixed', 'Parts Needed', 'Customer No Show', 'Access Issue'))
  FROM fact_engineer_visits"""

SLA_FLAG_AUDIT_DUCKDB = """
SELECT status, count(*) AS orders, count(*) FILTER (WHERE sla_breached) AS delivered_breaches,
       count(*) FILTER (WHERE ruled) AS rule_breaches,
       count(*) FILTER (WHERE sla_breached IS DISTINCT FROM ruled) AS disagreeing_orders
FROM (SELECT status, sla_breached,
             CASE WHEN status = 'Completed' THEN actual_completion_days > sla_target_days ELSE false END AS ruled
      FROM fact_orders)
GROUP BY status"""

REPEAT_FLAG_AUDIT_DUCKDB = """
SELECT count(*) AS tickets,
       count(*) FILTER (WHERE delivered) AS flagged_repeats,
       count(*) FILTER (WHERE occurrence = 1 AND delivered) AS flagged_first_tickets,
       count(*) FILTER (WHERE occurrence > 1) AS later_tickets,
       count(*) FILTER (WHERE occurrence > 1 AND NOT delivered) AS unflagged_later_tickets,
       count(*) FILTER (WHERE delivered IS NULL) AS null_flags
FROM (
  SELECT delivered,
         row_number() OVER (PARTITION BY customer_id
                            ORDER BY TRY_CAST(substr(ticket_id, 4) AS BIGINT) ASC NULLS LAST, ticket_id) AS occurrence
  FROM (SELECT DISTINCT ticket_id, customer_id, repeat_fault AS delivered FROM fact_fault_tickets))"""
