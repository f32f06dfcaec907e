"""The reporting warehouse: versioned Parquet tables with catalog entries.

Layout: `<location>/<table>/v000000001/`, `v000000002/`, ... Each load writes
a new version folder with Spark's Parquet writer; the folder counts once the
write job has committed (its `_SUCCESS` marker exists). Readers always take the
newest committed version, so:

* replacing a table is atomic: a load that stops midway leaves an uncommitted
  folder that readers ignore, and the table reads as before;
* a rerun after a stop simply writes the next version;
* a merge can read the current version while writing the next.

Earlier versions stay in place as history. A warehouse opened with `keep` removes
those beyond that number which it wrote itself; expiring others is left to the
storage's retention policy.

Each committed version is also registered in the Spark catalog as an external
table `<database>.<table>`, and the published views are catalog views defined in
SQL over those names, so a view always reads its tables' current content.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.plans.views import VIEWS
from faultline.schemas import DIMENSIONS, FACTS, WAREHOUSE_TABLES, SchemaMismatch, check_schema

_VERSION = re.compile(r"^v(\d{9})$")
COMMIT_MARKER = "_SUCCESS"


def default_location(spark: SparkSession, name: str) -> str:
    """A folder for warehouse `name` in the session's shared storage.

    Uses `faultline.warehouse.dir` when set, else the session's checkpoint folder
    (see `checkpoint_dir`).
    """
    base = spark.conf.get("faultline.warehouse.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/faultline/{name}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (`spark.checkpoint.dir`), or where that is unset,
    a folder in its warehouse (`spark.sql.warehouse.dir`). A cluster shares both."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return configured or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and cut its lineage, checkpointing it to the session's
    checkpoint folder (shared storage on a cluster), so that later steps read the
    stored result instead of recomputing it."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def stable_name(*parts: str) -> str:
    """A short, stable folder name for a combination of inputs."""
    return hashlib.sha1("\x00".join(parts).encode()).hexdigest()[:12]


class Warehouse:
    """Versioned tables under `location`, registered in catalog database `database`.

    `keep` is the number of versions left of those that this object writes to a
    table; by default all of them stay.
    """

    def __init__(self, spark: SparkSession, location: str, database: str = "faultline", keep: int | None = None):
        if keep is not None and keep < 1:
            raise ValueError("at least the newest version of a table must be kept")
        self.keep, self._written = keep, {}
        self.spark = spark
        self.location = location.rstrip("/")
        self.database = database
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.location).getFileSystem(spark._jsc.hadoopConfiguration())
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.location}/_catalog'"
        )

    # --- storage -----------------------------------------------------------

    def _versions(self, name: str) -> list[int]:
        """Versions of `name`, committed or not, from the newest down."""
        root = self._Path(f"{self.location}/{name}")
        if not self._fs.exists(root):
            return []
        found = (_VERSION.match(s.getPath().getName()) for s in self._fs.listStatus(root) if s.isDirectory())
        return sorted((int(m.group(1)) for m in found if m), reverse=True)

    def current_version(self, name: str) -> int | None:
        """Newest committed version of `name`, or None when it was never loaded."""
        return next((v for v in self._versions(name) if self.is_committed(name, v)), None)

    def version_path(self, name: str, version: int) -> str:
        """Folder of one version of `name`, committed or not."""
        return f"{self.location}/{name}/v{version:09d}"

    def path(self, name: str) -> str:
        """Folder of the current version of `name`."""
        version = self.current_version(name)
        if version is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.location}")
        return self.version_path(name, version)

    def read(self, name: str) -> DataFrame:
        """Current content of table `name` (with its declared schema when it has one)."""
        schema = WAREHOUSE_TABLES.get(name)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(self.path(name))

    def is_committed(self, name: str, version: int) -> bool:
        """Whether `version` of `name` has committed."""
        return self._fs.exists(self._Path(self.version_path(name, version), COMMIT_MARKER))

    def latest_before(self, name: str, version: int) -> int | None:
        """Newest committed version of `name` below `version`."""
        return next((v for v in self._versions(name) if v < version and self.is_committed(name, v)), None)

    def next_version(self, *names: str) -> int:
        """The first version that none of the tables `names` has, nor any above it, committed or not."""
        return max((v for name in names for v in self._versions(name)), default=0) + 1

    def read_version(self, name: str, version: int, session: SparkSession | None = None) -> DataFrame:
        """Content of one committed version of `name`, read in `session` (default: the warehouse's)."""
        return (session or self.spark).read.parquet(self.version_path(name, version))

    def write(self, name: str, df: DataFrame, version: int | None = None) -> int:
        """Write `df` as the next version of `name` (or as the given version, which
        must not exist yet), register it, and return the rows written.

        Declared tables must match their schema exactly (names and types); the
        rows are written as given, nothing cleaned. Returns after the write commits.
        """
        declared = WAREHOUSE_TABLES.get(name)
        if declared is not None:
            check_schema(df.schema, declared, f"load of {name}")
            df = df.select(*declared.fieldNames())
        if version is None:
            version = self.next_version(name)
        observation = Observation(f"rows_{name}_{version}")
        counted = df.observe(observation, F.count(F.lit(1)).alias("rows"))
        counted.write.mode("errorifexists").parquet(self.version_path(name, version))
        self._register(name, version, declared or df.schema)
        self._expire(name, version)
        return int(observation.get["rows"])

    def _expire(self, name: str, version: int) -> None:
        """Remove the oldest versions that this object wrote, beyond the number to keep."""
        written = self._written.setdefault(name, [])
        written.append(version)
        while self.keep is not None and len(written) > self.keep:
            self._fs.delete(self._Path(self.version_path(name, written.pop(0))), True)

    def _register(self, name: str, version: int, schema: T.StructType) -> None:
        """Point the table's catalog entry at `version`. An entry with the same columns is
        changed in one step, so the table can be read throughout."""
        qualified = f"`{self.database}`.`{name}`"
        if self.spark.catalog.tableExists(qualified):
            columns = [(f.name, f.dataType) for f in self.spark.table(qualified).schema]
            if columns == [(f.name, f.dataType) for f in schema]:
                self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{self.version_path(name, version)}'")
                self.spark.catalog.refreshTable(qualified)
                return
            self.spark.sql(f"DROP TABLE {qualified}")
        self.spark.catalog.createTable(
            f"{self.database}.{name}", path=self.version_path(name, version), source="parquet", schema=schema
        )

    def sync_catalog(self) -> None:
        """Point the catalog at the newest committed version of every stored table."""
        root = self._Path(self.location)
        if not self._fs.exists(root):
            return
        for status in self._fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and not name.startswith("_"):
                version = self.current_version(name)
                if version is not None:
                    schema = WAREHOUSE_TABLES.get(name) or self.spark.read.parquet(
                        self.version_path(name, version)).schema
                    self._register(name, version, schema)

    def table_name(self, name: str) -> str:
        """Qualified catalog name of a table or view."""
        return f"`{self.database}`.`{name}`"

    # --- jobs ----------------------------------------------------------------

    def load(self, name: str, df: DataFrame) -> DataFrame:
        """Truncate and load: replace table `name` with exactly these rows.

        Returns one row (table_name, row_count) once the write has committed.
        """
        rows = self.write(name, df)
        return self.spark.createDataFrame([(name, rows)], "table_name string, row_count bigint")

    def refresh(self, tables: dict[str, DataFrame]) -> DataFrame:
        """Full load of the seven tables: check every schema first, then write
        dimensions before facts. One row per table (table_name, row_count).

        Either every input passes the schema check or nothing is written. The
        seven writes are separate commits: a stop between them leaves some tables
        on their new version and the rest on their previous one, and a rerun
        brings all seven to the new content.
        """
        missing = [name for name in WAREHOUSE_TABLES if name not in tables]
        if missing:
            raise SchemaMismatch(f"refresh needs tables {missing}")
        for name, declared in WAREHOUSE_TABLES.items():
            check_schema(tables[name].schema, declared, f"load of {name}")
        counts = [(name, self.write(name, tables[name])) for name in (*DIMENSIONS, *FACTS)]
        return self.spark.createDataFrame(counts, "table_name string, row_count bigint")

    def define_views(self) -> list[str]:
        """Create or replace the five analytical views over the loaded tables; their names."""
        names = {name: self.table_name(name) for name in WAREHOUSE_TABLES}
        for view in VIEWS.values():
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.table_name(view.name)} AS {view.sql_over(names)}")
        return list(VIEWS)

    def publish_views(self) -> DataFrame:
        """Create or replace the five analytical views over the loaded tables.

        One row per view (view_name, row_count) with the rows it returns now.
        """
        counts = [(name, self.spark.table(self.table_name(name)).count()) for name in self.define_views()]
        return self.spark.createDataFrame(counts, "view_name string, row_count bigint")

    def upsert(self, name: str, delivery: DataFrame, key: str) -> DataFrame:
        """Merge a later delivery into table `name` by `key`, in place of the table.

        The result has one row per key found in either: the delivered row where
        the delivery has the key, else the loaded one (NULL keys match each
        other). Repeated rows collapse; when one side holds different rows under
        one key, the greatest row wins, so the merge is deterministic. Merging the
        same delivery again changes nothing, and a stop during the merge leaves
        the table as before (the new version commits in one step).
        """
        declared = WAREHOUSE_TABLES.get(name)
        if declared is not None:
            check_schema(delivery.schema, declared, f"delivery for {name}")
        loaded = self.read(name)
        both = loaded.withColumn("_delivered", F.lit(False)).unionByName(
            delivery.select(*loaded.columns).withColumn("_delivered", F.lit(True)))
        others = [c for c in loaded.columns if c != key]
        best = both.groupBy(key).agg(F.max(F.struct("_delivered", *others)).alias("_row"))
        self.write(name, best.select(*[F.col(c) if c == key else F.col(f"_row.{c}").alias(c) for c in loaded.columns]))
        return self.read(name)
