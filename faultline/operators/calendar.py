"""The reporting calendar (dim_date): one row per day, both ends included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.dates import date_key
from faultline.schemas import DIM_DATE

# The reporting calendar of the warehouse.
REPORTING_START = dt.date(2024, 1, 1)
REPORTING_END = dt.date(2025, 12, 31)


def calendar_days(start: dt.date, end: dt.date) -> int:
    """Rows of the calendar from start to end inclusive; 0 when start is after end."""
    return max(0, (end - start).days + 1)


def build_calendar(
    spark: SparkSession, start: dt.date = REPORTING_START, end: dt.date = REPORTING_END
) -> DataFrame:
    """dim_date for start..end: key, date, day, month, full month name, quarter,
    year, full weekday name and a weekend flag (Saturday or Sunday).

    Its size is fixed by the date range, so joins may broadcast it.
    """
    days = spark.range(calendar_days(start, end), numPartitions=1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date")
    )
    d = F.col("full_date")
    out = days.select(
        date_key(d).alias("date_id"),
        d,
        F.dayofmonth(d).cast("bigint").alias("day"),
        F.month(d).cast("bigint").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).cast("bigint").alias("quarter"),
        F.year(d).cast("bigint").alias("year"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    )
    return out.to(DIM_DATE)
