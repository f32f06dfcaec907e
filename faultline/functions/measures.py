"""Rates and exact rounded means.

Rates follow the published views: numerator over denominator in double
precision, times 100, rounded half away from zero to two decimals, NULL when
the denominator is 0. Spark's `round` on a double rounds half up (away from
zero) on the value's shortest decimal form.

Means of fixed-precision measures (hours with one decimal, whole minutes,
two-decimal percentages) are computed exactly: the values are summed as whole
units (tenths, minutes, hundredths) next to a count of values, and the quotient
is rounded half away from zero in integer arithmetic. A float mean would round
3.35 down to 3.3 on some inputs and could change with the partitioning; sums
and counts are additive, so the integer form gives one answer on any
partitioning and survives merging partial results, as the streams do.

Each helper has a SQL-text form (used inside view definitions) and a Column form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct_sql(num: str, den: str) -> str:
    """SQL for round(num / den * 100, 2), NULL when den is 0 or NULL."""
    return f"round(try_divide({num}, {den}) * 100, 2)"


def pct(num: Column | str, den: Column | str) -> Column:
    """num / den * 100 rounded half away from zero to 2 decimals; NULL when den is 0."""
    return F.round(F.try_divide(_col(num), _col(den)) * F.lit(100), 2)


def units_sql(value: str, decimals: int) -> str:
    """SQL turning a value with at most `decimals` decimals into whole units (a bigint)."""
    if decimals == 0:
        return f"CAST({value} AS BIGINT)"
    return f"CAST(round({value} * {10 ** decimals}) AS BIGINT)"


def units(value: Column | str, decimals: int) -> Column:
    """Column form of `units_sql`."""
    c = _col(value)
    if decimals == 0:
        return c.cast("bigint")
    return F.round(c * F.lit(10**decimals)).cast("bigint")


def tenths(value: Column | str) -> Column:
    """A one-decimal value as whole tenths (bigint)."""
    return units(value, 1)


def exact_mean_sql(units_sum: str, count: str, decimals_in: int, decimals_out: int) -> str:
    """SQL for the exact mean of values summed as `units_sum` (in 10^-decimals_in units)
    over `count` values, rounded half away from zero to `decimals_out` decimals.

    NULL when `count` is 0. Requires decimals_out >= decimals_in.
    """
    scale = _scale(decimals_in, decimals_out)
    scaled = units_sum if scale == 1 else f"({units_sum}) * {scale}"
    half_away = (
        f"(CASE WHEN {scaled} < 0 THEN -1 ELSE 1 END) * "
        f"((2 * abs({scaled}) + {count}) div (2 * {count}))"
    )
    return (
        f"CASE WHEN {count} > 0 THEN CAST({half_away} AS DOUBLE) / "
        f"CAST({10 ** decimals_out} AS DOUBLE) END"
    )


def exact_mean(units_sum: Column | str, count: Column | str, decimals_in: int, decimals_out: int) -> Column:
    """Column form of `exact_mean_sql`; the arguments are aggregated sums and counts."""
    scale = _scale(decimals_in, decimals_out)
    s, n = _col(units_sum), _col(count)
    scaled = s * F.lit(scale) if scale > 1 else s
    sign = F.when(scaled < 0, F.lit(-1)).otherwise(F.lit(1))
    quotient = F.call_function("div", F.lit(2) * F.abs(scaled) + n, F.lit(2) * n)
    return F.when(n > 0, (sign * quotient).cast("double") / F.lit(float(10**decimals_out)))


def _scale(decimals_in: int, decimals_out: int) -> int:
    if decimals_out < decimals_in:
        raise ValueError("decimals_out must be at least decimals_in")
    return 10 ** (decimals_out - decimals_in)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
