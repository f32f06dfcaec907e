"""Numbering rows within a group in a total order, without one task per group.

A plain `row_number() OVER (PARTITION BY key ...)` sends every row of a key to
one task; a customer holding a third of all tickets would then be sorted by a
single core. `occurrence_number` splits each group into blocks of the numeric
ordering column, numbers rows inside each (key, block) window, and adds the
count of the key's rows in earlier blocks, taken from a small per-block count
table. No window partition holds more rows than one block's range of values.

`number_in_order` numbers all rows, in blocks that hold about as many rows each
whatever values the order has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.sources.warehouse import materialize

DEFAULT_BLOCK = 1 << 20
UNORDERED = (1 << 63) - 1
"""Block of rows without an ordering value, behind all others."""


def occurrence_number(
    df: DataFrame,
    key: str,
    order_by: Column | str,
    tiebreak: str,
    name: str = "occurrence",
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add `name`: 1, 2, 3 ... within each `key` (NULL is one group), ascending by
    the integer `order_by` (NULLs last), then by `tiebreak`.

    `block` bounds the rows a single window partition can hold when order_by
    values are distinct.
    """
    # Group and block as columns that are never NULL: window and join then ask for the
    # same distribution, and the rows are shuffled once.
    order_col = (F.col(order_by) if isinstance(order_by, str) else order_by).cast("bigint")
    split = ["_keyless", "_key", "_block"]
    staged = df.withColumns({
        "_order": order_col,
        "_keyless": F.col(key).isNull(),
        "_key": F.coalesce(F.col(key).cast("string"), F.lit("")),
        "_block": F.coalesce(F.floor(order_col / F.lit(block)).cast("bigint"), F.lit(UNORDERED)),
    })
    counts = staged.groupBy(*split).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("_keyless", "_key").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*split, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*split).orderBy(F.col("_order").asc_nulls_last(), F.col(tiebreak))
    return (
        staged.withColumn("_local", F.row_number().over(within))
        .join(offsets, split)
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .select(*[c for c in df.columns if c != name], name)
    )


def number_in_order(df: DataFrame, *order_by: Column, name: str = "row_number", blocks: int | None = None) -> DataFrame:
    """Add `name`: 1, 2, 3 ... over all rows in the order of the columns `order_by`.

    Rows are dealt to `blocks` ranges of that order (by default one per shuffle
    partition), cut at quantiles that Spark samples, and sorted there. A row's number is
    its place in its block after the rows of earlier blocks. The order takes in every
    column given, so a value that many rows share is cut as well, wherever a later
    column tells those rows apart.
    """
    blocks = blocks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The upper bits of this id number the partition, the lower 33 the row in it.
    placed = materialize(df.repartitionByRange(blocks, *order_by).sortWithinPartitions(*order_by).withColumn(
        "_place", F.monotonically_increasing_id()))
    block = F.shiftright("_place", 33)
    # One row per block, so neither the window nor the broadcast grows with the rows.
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(block.alias("_block")).agg(F.count(F.lit(1)).alias("_rows")).select(
        "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    return placed.join(F.broadcast(offsets), block == F.col("_block")).withColumn(
        name, F.col("_offset") + F.col("_place").bitwiseAND((1 << 33) - 1) + 1).select(*[c for c in df.columns if c != name], name)


def number_rows(df: DataFrame, order_by: Column | str, tiebreak: str, name: str = "row_number", block: int | None = None) -> DataFrame:
    """ROW_NUMBER() over the whole DataFrame (the ROWNUM of other dialects): 1, 2, 3 ...
    ascending by the integer `order_by` (NULLs last), then by `tiebreak`.

    `Window.orderBy` without a partition would sort every row in one task; here the
    rows are numbered in blocks of about `block` rows (see `number_in_order`).
    """
    order = (F.col(order_by) if isinstance(order_by, str) else order_by).cast("bigint")
    blocks = None if block is None else -(-df.count() // block) or 1
    return number_in_order(df, order.asc_nulls_last(), F.col(tiebreak), name=name, blocks=blocks)


def running_total(
    df: DataFrame, value: str, partition_by: list[str], order_by: list[str], name: str = "running_total"
) -> DataFrame:
    """Add the cumulative sum of `value` within each `partition_by` group, in
    `order_by` order with NULLs first; rows that tie on the order count together
    (the SQL default frame). Meant for aggregated rows, such as one row per month."""
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn(name, F.sum(value).over(window))
