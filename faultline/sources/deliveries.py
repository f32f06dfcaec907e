"""Loading facts delivery by delivery, holding back rows whose references are not loaded yet.

A row is loaded once every key that it names is loaded: customers, exchanges and
engineers from the dimensions, orders and tickets from this load itself. Until then it
is held, and the first delivery that completes its references releases it.

Each delivery is one version of two warehouse tables, with the rows that it loads and all
rows on hold after it: first orders and tickets, then visits. It counts once the second is
written. So a stop leaves the facts as before the delivery or as after it, and never a
visit without its order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.schemas import FACTS, KEYS, WAREHOUSE_TABLES, check_schema
from faultline.sources.warehouse import Warehouse

NAMED, TABLE = "fact_deliveries_named", "fact_deliveries"
PARTS = {NAMED: ("fact_orders", "fact_fault_tickets"), TABLE: ("fact_engineer_visits",)}
"""Stored tables of a delivery and the fact tables in them, in the order of writing. Visits
come last, as they name orders and tickets."""
MANY = ("dim_customers", "fact_orders", "fact_fault_tickets")
"""Tables with too many keys to send them all to every task."""
PARENTS = {"customer_id": "dim_customers", "exchange_id": "dim_exchanges", "engineer_id": "dim_engineers",
           "order_id": "fact_orders", "ticket_id": "fact_fault_tickets"}


_COLUMNS = {f.name: f for name in FACTS for f in WAREHOUSE_TABLES[name]}
_PLACE = {"delivery": T.StringType(), "table_name": T.StringType(), "arrived": T.StringType(), "ready": T.BooleanType()}
SCHEMA = T.StructType([*[T.StructField(*column) for column in _PLACE.items()], *_COLUMNS.values()])
"""Columns of a delivery: where a row belongs, the delivery it came with, whether it is
loaded, and the columns of all fact tables."""


def references(name: str) -> list[str]:
    """Columns of fact table `name` that hold keys of other tables."""
    return [c for c in WAREHOUSE_TABLES[name].fieldNames() if c in PARENTS and c != KEYS[name]]


class DeliveryLoad:
    """Loads deliveries into `store`, a warehouse with one writer at a time.

    `dimensions` holds the three dimension tables, loaded beforehand.
    """

    def __init__(self, store: Warehouse, dimensions: dict[str, DataFrame]):
        self.store, self.dimensions = store, dimensions
        self.versions = {}
        version = store.current_version(TABLE)
        while version is not None:
            first = self._read([version]).select("delivery").first()
            if first:
                self.versions[first.delivery] = version
            version = store.latest_before(TABLE, version)

    def _read(self, versions: list[int], *parts: str) -> DataFrame:
        if not versions:
            return self.store.spark.createDataFrame([], SCHEMA)
        # Deliveries of the former layout have all their rows in one table.
        paths = dict.fromkeys(self.store.version_path(part if self.store.is_committed(part, v) else TABLE, v)
                              for part in parts or PARTS for v in versions)
        return self.store.spark.read.schema(SCHEMA).parquet(*paths)

    def _newest(self) -> DataFrame:
        return self._read(sorted(self.versions.values())[-1:])

    def loaded(self, name: str) -> DataFrame:
        """The rows of fact table `name` that are loaded; every reference in them resolves."""
        return _rows_of(self._read([*self.versions.values()]), name, F.col("ready"))

    def held(self, name: str) -> DataFrame:
        """The rows of fact table `name` that wait for a reference."""
        return _rows_of(self._newest(), name, ~F.col("ready"))

    def deliver(self, delivery: str, facts: dict[str, DataFrame]) -> bool:
        """Load the rows in `facts` under the name `delivery`, and release what they complete.

        Copies of a row count once. A name that was delivered before changes nothing,
        and False is returned.
        """
        if delivery in self.versions:
            return False
        for name in FACTS:
            check_schema(facts[name].schema, WAREHOUSE_TABLES[name], f"delivery of {name}")
        version, waiting = self.store.next_version(*PARTS), self._newest()
        keys = {name: df.select(F.col(KEYS[name]).alias("_key")) for name, df in self.dimensions.items()}
        for part, names in PARTS.items():
            if part == TABLE:
                loaded = self._read([*self.versions.values(), version], NAMED).where("ready")
                keys |= {name: loaded.where(F.col("table_name") == name).select(F.col(KEYS[name]).alias("_key")) for name in PARTS[NAMED]}
            rows = [self._checked(delivery, name, facts[name], waiting, keys) for name in names]
            self.store.write(part, reduce(DataFrame.union, rows), version)
        self.versions[delivery] = version
        return True

    def _checked(self, delivery: str, name: str, new: DataFrame, waiting: DataFrame, keys: dict[str, DataFrame]) -> DataFrame:
        """New and waiting rows of fact table `name`, and whether all keys that they name are in `keys`."""
        columns = WAREHOUSE_TABLES[name].fieldNames()
        rows = new.select(*columns).distinct().withColumn("arrived", F.lit(delivery)).unionByName(
            _rows_of(waiting, name, ~F.col("ready"), "arrived"))
        ready = F.lit(True)
        for column in references(name):
            known = keys[PARENTS[column]].where("_key IS NOT NULL")
            if PARENTS[column] in MANY:
                known = known.hint("shuffle_hash")
            # A row without this reference needs no match. It looks for its own key, so that such rows don't all meet in one task.
            rows = rows.withColumn(f"_{column}", F.coalesce(column, KEYS[name]).isin(known))
            ready &= F.col(column).isNull() | F.col(f"_{column}")
        values = {"delivery": F.lit(delivery), "table_name": F.lit(name), "arrived": F.col("arrived"), "ready": ready, **{c: F.col(c) for c in columns}}
        return rows.select(*[values.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in SCHEMA])

    def report(self) -> DataFrame:
        """Rows delivered, loaded at once, released and still on hold, per delivery and fact table."""
        arrived, ready = F.col("arrived") == F.col("delivery"), F.col("ready")
        counts = [F.struct(F.lit(name).alias("table_name"), *[
            F.count_if((F.col("table_name") == name) & counted).alias(f"{what}_rows")
            for what, counted in (("delivered", arrived), ("loaded", arrived & ready), ("released", ~arrived & ready), ("held", ~ready))])
            for name in FACTS]
        return self._read([*self.versions.values()]).groupBy("delivery").agg(F.array(*counts).alias("counts")).select("delivery", F.inline("counts"))


def _rows_of(rows: DataFrame, name: str, chosen: Column, *more: str) -> DataFrame:
    return rows.where((F.col("table_name") == name) & chosen).select(*WAREHOUSE_TABLES[name].fieldNames(), *more)
