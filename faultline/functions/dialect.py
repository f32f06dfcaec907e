"""The warehouse dialect's expressions named in the migration notes, as Spark expressions.

| Other dialects            | Spark                                   |
| ------------------------- | --------------------------------------- |
| NVL, IFNULL, COALESCE     | `F.coalesce` (also `ifnull`, `nvl`)      |
| NULLIF                    | `F.nullif`                              |
| DECODE (NULL matches NULL)| SQL `decode(x, search, result, ..., default)` |
| CASE WHEN                 | `F.when(...).otherwise(...)`            |
| TO_CHAR(d, 'YYYY-MM'), FORMAT_DATE('%Y-%m', d) | `F.date_format(d, "yyyy-MM")` |
| SAFE_DIVIDE               | `F.try_divide`                          |
| COUNTIF, SUM(CASE ...)    | `F.count_if`                            |
| ROWNUM, ROW_NUMBER() OVER() | `F.row_number()` over an explicit order |
| CAST to text, number, date | `Column.cast`                          |
| SYSDATE, CURRENT_DATE()   | `F.current_date()` (the session's time zone) |
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.dates import day_of_key


def decode(value: Column, *pairs_and_default: str) -> Column:
    """DECODE: the result paired with the first search value equal to `value`
    (NULL matches NULL), else the trailing default, else NULL."""
    return F.call_function("decode", value, *[F.lit(v) for v in pairs_and_default])


def year_month(day: Column) -> Column:
    """TO_CHAR(day, 'YYYY-MM'): a 'yyyy-MM' label."""
    return F.date_format(day, "yyyy-MM")


def days_since(day: Column) -> Column:
    """Whole days from `day` to today (CURRENT_DATE), e.g. the age of an open order."""
    return F.datediff(F.current_date(), day)


# Short codes of the order types.
ORDER_TYPE_CODES = ("New Connection", "NC", "Repair", "RP", "Upgrade", "UP")


def order_expressions(orders: DataFrame) -> DataFrame:
    """Per order: completion days defaulted to 0 (NVL), the status unless Completed
    (NULLIF), an order-type code (DECODE, 'OTHER' for variants and NULL), the
    year-month of the order day (TO_CHAR), and casts of the target and days."""
    order_day = day_of_key("order_date_id")
    return orders.select(
        "order_id",
        F.coalesce(F.col("actual_completion_days"), F.lit(0)).alias("days_taken"),
        F.nullif(F.col("status"), F.lit("Completed")).alias("open_status"),
        decode(F.col("order_type"), *ORDER_TYPE_CODES, "OTHER").alias("order_type_code"),
        year_month(order_day).alias("year_month"),
        F.col("sla_target_days").cast("string").alias("sla_target_text"),
        F.col("actual_completion_days").cast("double").alias("completion_days_double"),
        order_day.alias("order_date"),
    )


ORDER_EXPRESSIONS_DUCKDB = """
SELECT order_id,
       coalesce(actual_completion_days, 0) AS days_taken,
       nullif(status, 'Completed') AS open_status,
       CASE WHEN order_type = 'New Connection' THEN 'NC' WHEN order_type = 'Repair' THEN 'RP'
            WHEN order_type = 'Upgrade' THEN 'UP' ELSE 'OTHER' END AS order_type_code,
       strftime(order_day, '%Y-%m') AS year_month,
       CAST(sla_target_days AS VARCHAR) AS sla_target_text,
       CAST(actual_completion_days AS DOUBLE) AS completion_days_double,
       order_day AS order_date
FROM (SELECT *, (CASE WHEN strftime(try_strptime(CAST(order_date_id AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(order_date_id AS VARCHAR) THEN CAST(try_strptime(CAST(order_date_id AS VARCHAR), '%Y%m%d') AS DATE) END) AS order_day FROM fact_orders)"""
