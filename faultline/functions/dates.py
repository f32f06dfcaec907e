"""Day keys: a calendar day as the bigint yyyymmdd (2024-02-29 is 20240229)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(day: Column | str) -> Column:
    """The yyyymmdd bigint of a date; NULL for NULL."""
    d = F.col(day) if isinstance(day, str) else day
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def day_of_key(key: Column | str) -> Column:
    """The date named by a yyyymmdd key; NULL when the key names no real day."""
    k = F.col(key) if isinstance(key, str) else key
    day = F.try_to_date(k.cast("string"), "yyyyMMdd")
    # The round trip rejects texts the parser would accept loosely.
    return F.when(date_key(day) == k, day)
