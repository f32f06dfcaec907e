"""Declared schemas of the seven warehouse tables.

The export delivers six tables; the calendar (dim_date) is built by the library.
Every reader and writer checks data against these declarations instead of
inferring types from the files.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, B = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


DIM_DATE = _schema(
    ("date_id", L),
    ("full_date", T.DateType()),
    ("day", L),
    ("month", L),
    ("month_name", S),
    ("quarter", L),
    ("year", L),
    ("day_of_week", S),
    ("is_weekend", B),
)

DIM_CUSTOMERS = _schema(
    ("customer_id", S),
    ("customer_name", S),
    ("region", S),
    ("postcode", S),
    ("customer_type", S),
)

DIM_ENGINEERS = _schema(
    ("engineer_id", S),
    ("engineer_name", S),
    ("region", S),
    ("team", S),
    ("experience_years", L),
)

DIM_EXCHANGES = _schema(
    ("exchange_id", S),
    ("exchange_name", S),
    ("region", S),
    ("city", S),
)

FACT_ORDERS = _schema(
    ("order_id", S),
    ("customer_id", S),
    ("exchange_id", S),
    ("engineer_id", S),
    ("order_date_id", L),
    ("order_type", S),
    ("status", S),
    ("sla_target_days", L),
    ("actual_completion_days", L),
    ("sla_breached", B),
)

FACT_FAULT_TICKETS = _schema(
    ("ticket_id", S),
    ("customer_id", S),
    ("exchange_id", S),
    ("engineer_id", S),
    ("reported_date_id", L),
    ("resolved_date_id", L),
    ("fault_type", S),
    ("resolution_time_hours", D),
    ("repeat_fault", B),
)

FACT_ENGINEER_VISITS = _schema(
    ("visit_id", S),
    ("order_id", S),
    ("ticket_id", S),
    ("engineer_id", S),
    ("scheduled_date_id", L),
    ("visit_status", S),
    ("appointment_slot", S),
    ("travel_time_minutes", L),
    ("visit_outcome", S),
)

# Tables delivered by the daily export, dimensions first.
SOURCE_TABLES: dict[str, T.StructType] = {
    "dim_customers": DIM_CUSTOMERS,
    "dim_engineers": DIM_ENGINEERS,
    "dim_exchanges": DIM_EXCHANGES,
    "fact_orders": FACT_ORDERS,
    "fact_fault_tickets": FACT_FAULT_TICKETS,
    "fact_engineer_visits": FACT_ENGINEER_VISITS,
}

# All warehouse tables in load order: dimensions before facts.
WAREHOUSE_TABLES: dict[str, T.StructType] = {"dim_date": DIM_DATE, **SOURCE_TABLES}

DIMENSIONS = ("dim_date", "dim_customers", "dim_engineers", "dim_exchanges")
FACTS = ("fact_orders", "fact_fault_tickets", "fact_engineer_visits")

# Key column of each table (the first column).
KEYS: dict[str, str] = {name: schema.fieldNames()[0] for name, schema in WAREHOUSE_TABLES.items()}


class SchemaMismatch(ValueError):
    """A DataFrame or stored table does not match its declared schema."""


def schema_problems(actual: T.StructType, declared: T.StructType) -> list[str]:
    """Differences that make `actual` unusable as `declared`: missing columns and other types.

    Nullability is not compared; extra columns are reported too, since a load must
    replace a table with exactly the declared columns.
    """
    problems = []
    have = {f.name: f.dataType for f in actual.fields}
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name} ({field.dataType.simpleString()})")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    extra = [name for name in have if name not in declared.fieldNames()]
    problems.extend(f"undeclared column {name}" for name in extra)
    return problems


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise SchemaMismatch when `actual` does not match `declared`."""
    problems = schema_problems(actual, declared)
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
