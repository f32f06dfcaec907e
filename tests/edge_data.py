"""A small hand-made star schema with known answers.

C9 and E9 are orphan references; C4 and E4 have no facts; E1 and E2 are
namesakes with the same region and team; one order is dated before the
calendar. Columns no view reads are NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.operators.calendar import build_calendar
from faultline.schemas import (
    DIM_CUSTOMERS,
    DIM_ENGINEERS,
    FACT_ENGINEER_VISITS,
    FACT_FAULT_TICKETS,
    FACT_ORDERS,
)


def edge_tables(spark: SparkSession) -> dict[str, DataFrame]:
    customers = [("C1", None, "London", None, "Residential"), ("C2", None, "London", None, "Business"),
                 ("C3", None, "Wales", None, "Residential"), ("C4", None, "Scotland", None, "Residential")]
    engineers = [("E1", "Sam Lee", "London", "Repair", None), ("E2", "Sam Lee", "London", "Repair", None),
                 ("E3", "Ali Khan", "Wales", "Field Ops", None), ("E4", "Jo Park", "Scotland", "Provisioning", None)]
    orders = [
        ("O1", "C1", None, None, 20240105, "Repair", "Completed", None, None, False),
        ("O2", "C1", None, None, 20240120, "Repair", "Completed", None, None, True),
        ("O3", "C2", None, None, 20240301, "Repair", "Completed", None, None, False),
        ("O4", "C2", None, None, 20250101, "Repair", "Cancelled", None, None, False),
        ("O5", "C3", None, None, 20240229, "Upgrade", "Pending", None, None, False),
        ("O6", "C9", None, None, 20231231, "Repair", "Completed", None, None, False),
    ]
    tickets = [
        ("T1", "C1", None, "E1", None, None, None, 23.9, False),
        ("T2", "C1", None, "E2", None, None, None, 24.0, True),
        ("T3", "C2", None, "E3", None, None, None, 72.0, False),
        ("T4", "C1", None, "E3", None, None, None, 1.0, False),
        ("T5", "C9", None, "E9", None, None, None, 10.0, None),
    ]
    visits = [
        ("X1", None, None, "E1", None, "Completed", None, 10, None),
        ("X2", None, None, "E2", None, "Missed", None, 20, None),
        ("X3", None, None, "E1", None, "Rescheduled", None, 30, None),
        ("X4", None, None, "E2", None, "Cancelled", None, 45, None),
        ("X5", None, None, "E3", None, "Completed", None, 90, None),
    ]
    return {
        "dim_customers": spark.createDataFrame(customers, DIM_CUSTOMERS),
        "dim_engineers": spark.createDataFrame(engineers, DIM_ENGINEERS),
        "fact_orders": spark.createDataFrame(orders, FACT_ORDERS),
        "fact_fault_tickets": spark.createDataFrame(tickets, FACT_FAULT_TICKETS),
        "fact_engineer_visits": spark.createDataFrame(visits, FACT_ENGINEER_VISITS),
        "dim_date": build_calendar(spark),
    }
