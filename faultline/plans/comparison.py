"""Comparing two versions of a warehouse row by row and value by value."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.plans.standard import one_row_per_key
from faultline.schemas import KEYS


def compare_tables(old: DataFrame, new: DataFrame, name: str, key: str) -> DataFrame:
    """What differs between two versions of table `name`, matched by `key`: table_name,
    row_key, difference, column_name, old_value and new_value.

    'missing' is a key only in the old version, 'added' one only in the new, and 'changed'
    each column whose values differ. Copies of a row count once. Values are shown as text
    and compared as stored; NULL equals NULL only. Both versions have the same columns.
    """
    others = [c for c in old.columns if c != key]
    sides = [one_row_per_key(df, key).select(F.col(key).alias("row_key"), F.struct(*others).alias(side)) for df, side in ((old, "old"), (new, "new"))]
    # Equal rows end here, so that only differences are taken apart by column.
    joined = sides[0].join(sides[1], sides[0]["row_key"].eqNullSafe(sides[1]["row_key"]), "full").select(
        F.coalesce(sides[0]["row_key"], sides[1]["row_key"]).cast("string").alias("row_key"), "old", "new").where(~F.col("old").eqNullSafe(F.col("new")))

    def row(difference: str, column: str | None = None):
        values = [F.col(f"{side}.{column}").cast("string") if column else F.lit(None).cast("string") for side in ("old", "new")]
        return F.struct(F.lit(difference).alias("difference"), F.lit(column).cast("string").alias("column_name"),
                        values[0].alias("old_value"), values[1].alias("new_value"))

    changed = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), row("changed", c)) for c in others]))
    found = F.when(F.col("new").isNull(), F.array(row("missing"))).when(F.col("old").isNull(), F.array(row("added"))).otherwise(changed)
    return joined.select(F.lit(name).alias("table_name"), "row_key", F.inline(found))


def compare_warehouses(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Every difference between two versions of the same tables (see `compare_tables`)."""
    return reduce(DataFrame.unionByName, [compare_tables(old[name], new[name], name, KEYS[name]) for name in old])
