"""Business keys: a text prefix followed by a zero-padded number.

The width is a minimum: numbers with more digits keep them all (CUST123456),
so text order of keys is not numeric order once keys outgrow the width.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def business_key(prefix: str, number: Column | str, width: int) -> Column:
    """prefix + number zero-padded to at least `width` digits; NULL number gives NULL."""
    n = F.col(number) if isinstance(number, str) else number
    pattern = prefix.replace("%", "%%") + f"%0{width}d"
    return F.when(n.isNotNull(), F.format_string(pattern, n.cast("bigint")))


def key_number(prefix: str, key: Column | str) -> Column:
    """The integer after `prefix` in a business key; NULL when the key lacks the prefix
    or the rest is not a whole number."""
    k = F.col(key) if isinstance(key, str) else key
    digits = F.substring(k, len(prefix) + 1, 1 << 20)
    return F.when(k.startswith(prefix) & digits.rlike("^[0-9]+$"), digits.try_cast("bigint"))
