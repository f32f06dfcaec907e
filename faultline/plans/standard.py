"""Loading the export with one row per key and standard category values.

Delivered categories vary in case, spacing and hyphens, which splits every report
that groups by them. A value that equals a standard one apart from those becomes it.
Any other value is rejected: it loads as NULL and is listed in a table of its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.domains import CHECKED_COLUMNS
from faultline.schemas import KEYS
from faultline.sources.warehouse import Warehouse, materialize

REJECTED = "rejected_values"

# Unicode white space and hyphens, which do not tell values apart.
IGNORED = r"[\p{IsWhite_Space}\-‐‑]"

# The columns with a list of allowed texts, by table.
CATEGORIES = {
    table: {column: domain for column, domain in columns.items() if all(isinstance(v, str) for v in domain)}
    for table, columns in CHECKED_COLUMNS.items()
}


def standard_value(column: str, domain: tuple[str, ...]) -> Column:
    """The value of `domain` that `column` stands for, or NULL."""
    known = F.create_map(*[F.lit(text) for value in domain for text in (value.lower().replace(" ", ""), value)])
    return F.try_element_at(known, F.lower(F.regexp_replace(column, IGNORED, "")))


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """Copies of a row as one. Should rows of one key differ, the greatest stays."""
    others = [c for c in df.columns if c != key]
    best = df.groupBy(key).agg(F.max(F.struct(*others)).alias("row"))
    return best.select(*[F.col(c) if c == key else F.col(f"row.{c}").alias(c) for c in df.columns])


def with_standard_values(rows: DataFrame, name: str) -> DataFrame:
    """`rows` of table `name` with standard values in its category columns, NULL for others."""
    return rows.withColumns({c: standard_value(c, domain) for c, domain in CATEGORIES[name].items()})


def standardised_load(warehouse: Warehouse, tables: dict[str, DataFrame]) -> DataFrame:
    """Replace the warehouse's tables with the standardised rows of `tables`, and its
    table of rejected values (table, row key, column and delivered text).

    Returns what became of each distinct delivered value: table_name, column_name,
    delivered_value, standard_value and row_count, the loaded rows that had it.
    """
    found = []
    for name, delivered in tables.items():
        key, domains = KEYS[name], CATEGORIES[name]
        rows = materialize(one_row_per_key(delivered, key))
        warehouse.write(name, with_standard_values(rows, name))
        values = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("delivered_value"),
                     standard_value(c, domain).alias("standard_value"))
            for c, domain in domains.items()]))
        found.append(rows.select(F.lit(name).alias("table_name"), F.col(key).alias("row_key"), values.alias("v")).select(
            "table_name", "row_key", "v.*"))
    every = reduce(DataFrame.unionByName, found)
    warehouse.write(REJECTED, every.where("delivered_value IS NOT NULL AND standard_value IS NULL").drop("standard_value"))
    return every.groupBy("table_name", "column_name", "delivered_value", "standard_value").agg(
        F.count(F.lit(1)).alias("row_count"))


def _column_duckdb(table: str, column: str, domain: tuple[str, ...]) -> str:
    values = ", ".join(f"('{v}')" for v in domain)
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, value AS delivered_value,
       (SELECT s FROM (VALUES {values}) AS known(s)
        WHERE lower(replace(s, ' ', '')) = lower(regexp_replace(value, '[\\s\\v\\x{{85}}\\p{{Z}}\\x{{2010}}\\x{{2011}}-]', '', 'g')))
         AS standard_value, row_count
FROM (SELECT {column} AS value, count(DISTINCT {KEYS[table]}) AS row_count FROM {table} GROUP BY {column})"""


# DuckDB SQL stating what became of each delivered value.
STANDARDISED_LOAD_DUCKDB = "\nUNION ALL".join(
    _column_duckdb(table, column, domain) for table, columns in CATEGORIES.items() for column, domain in columns.items())
