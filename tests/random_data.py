"""Small random exports full of odd rows, written as Parquet for the tests.

The rows are made up for the test: NULLs in every non-key column, exact copies,
orphan references, day keys outside the calendar or naming no day, spelling
variants, namesakes, out-of-range numbers and visits with both or neither parent.
"""

from __future__ import annotations

import random
import tempfile

from pyspark.sql import SparkSession

from faultline.schemas import SOURCE_TABLES

REGIONS = ["London", "Wales", "Scotland", "North East", "london", " Wales", None]
TYPES = ["Residential", "Business", "residential", None]
TEAMS = ["Repair", "Field Ops", "Provisioning", "repair", None]
ORDER_TYPES = ["New Connection", "Repair", "Upgrade", "repair", None]
STATUSES = ["Completed", "Completed", "Pending", "Cancelled", "completed", " Completed", None]
VISIT_STATUSES = ["Completed", "Missed", "Rescheduled", "Cancelled", "Complete", None]
FAULTS = ["Line Fault", "No Dial Tone", "Slow Speed", "No Access", None]


def day_key(rng: random.Random):
    roll = rng.random()
    if roll < 0.05:
        return None
    if roll < 0.08:
        return rng.choice([20240230, 20231231, 20260103, 2024011])
    year = rng.choice([2023, 2024, 2025])
    return year * 10000 + rng.randint(1, 12) * 100 + rng.randint(1, 28)


def maybe(rng: random.Random, value, p_null=0.06):
    return None if rng.random() < p_null else value


def with_copies(rng: random.Random, rows: list[tuple], p=0.05) -> list[tuple]:
    return rows + [r for r in rows if rng.random() < p]


def make_export(seed: int, hot: float = 0.0) -> dict[str, list[tuple]]:
    """Rows of the six tables; with `hot`, that share of references points at key 1."""
    rng = random.Random(seed)
    customers = with_copies(rng, [
        (f"CUST{i:05d}", maybe(rng, f"Name {i % 9}"), maybe(rng, rng.choice(REGIONS)), maybe(rng, "AB1 2CD"),
         maybe(rng, rng.choice(TYPES))) for i in range(1, 41)])
    engineers = [(f"ENG{i:04d}", maybe(rng, rng.choice(["Sam Lee", "Ali Khan", "Jo Park"])),
                  maybe(rng, rng.choice(REGIONS)), maybe(rng, rng.choice(TEAMS)),
                  maybe(rng, rng.choice([1, 5, 20, 25, 0]))) for i in range(1, 13)]
    exchanges = [(f"EXC{i:03d}", f"Town {i} Exchange", rng.choice(REGIONS[:4]), maybe(rng, f"City {i}"))
                 for i in range(1, 7)]

    def ref(prefix, width, top):
        roll = rng.random()
        if roll < 0.05:
            return None
        return f"{prefix}{1 if roll < 0.05 + hot else rng.randint(1, top):0{width}d}"

    orders = with_copies(rng, [
        (f"ORD{i:06d}", ref("CUST", 5, 45), ref("EXC", 3, 7), ref("ENG", 4, 14), day_key(rng),
         maybe(rng, rng.choice(ORDER_TYPES)), maybe(rng, rng.choice(STATUSES)),
         maybe(rng, rng.choice([1, 2, 3, 5, 7, 4])), maybe(rng, rng.randint(0, 14), 0.2),
         maybe(rng, rng.random() < 0.3, 0.08)) for i in range(1, 301)])
    tickets = with_copies(rng, [
        (f"TCK{i:06d}", ref("CUST", 5, 45), ref("EXC", 3, 7), ref("ENG", 4, 14), day_key(rng), day_key(rng),
         maybe(rng, rng.choice(FAULTS)),
         maybe(rng, rng.choice([0.0, 900.0, round(rng.uniform(1, 72), 1), round(rng.uniform(1, 72), 1)])),
         maybe(rng, rng.random() < 0.3, 0.08)) for i in list(range(1, 201)) + [999999, 1000001]])
    visits = []
    for i in range(1, 301):
        kind = rng.random()
        order = f"ORD{rng.randint(1, 320):06d}" if kind < 0.6 or kind > 0.95 else None
        ticket = f"TCK{rng.randint(1, 210):06d}" if 0.55 < kind else None
        visits.append((f"VIS{i:06d}", order, ticket, ref("ENG", 4, 14), day_key(rng),
                       maybe(rng, rng.choice(VISIT_STATUSES)), maybe(rng, rng.choice(["AM", "PM", "All Day"])),
                       maybe(rng, rng.choice([-1, 0, 1440, rng.randint(5, 90), rng.randint(5, 90)])),
                       maybe(rng, rng.choice(["Fixed", "Parts Needed", "No Access"]))))
    visits = with_copies(rng, visits)
    return {"dim_customers": customers, "dim_engineers": engineers, "dim_exchanges": exchanges,
            "fact_orders": orders, "fact_fault_tickets": tickets, "fact_engineer_visits": visits}


def write_export(spark: SparkSession, seed: int, hot: float = 0.0) -> str:
    """A folder holding one random export (seeded, so reproducible)."""
    folder = tempfile.mkdtemp(prefix=f"random-export-{seed}-", dir="/tmp")
    for name, rows in make_export(seed, hot).items():
        spark.createDataFrame(rows, SOURCE_TABLES[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
