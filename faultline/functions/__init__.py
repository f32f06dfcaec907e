"""Column expressions shared by the operators: keys, day keys, rates and exact means."""

from faultline.functions.dates import date_key, day_of_key
from faultline.functions.keys import business_key, key_number
from faultline.functions.measures import exact_mean, pct, tenths

__all__ = ["business_key", "date_key", "day_of_key", "exact_mean", "key_number", "pct", "tenths"]
