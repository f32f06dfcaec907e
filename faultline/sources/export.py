"""Reading tables of a daily export: one Parquet file or folder per table.

Tables are read with their declared schemas; a stored column that is missing
or of another type fails the read instead of being inferred or cast.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from faultline.schemas import SOURCE_TABLES, WAREHOUSE_TABLES, SchemaMismatch, schema_problems
from faultline.sources.warehouse import checkpoint_dir


def table_path(location: str, name: str) -> str:
    """Path of table `name` in an export folder."""
    return f"{location.rstrip('/')}/{name}.parquet"


# Stored schemas already read, by path and a fingerprint of the stored files.
_SCHEMAS: dict[tuple[str, tuple[int, ...]], T.StructType] = {}


def _fingerprint(spark: SparkSession, path: str) -> tuple[int, ...] | None:
    """Bytes, files and modification time of the data under `path`; any rewrite
    changes it. None when the session has no JVM gateway (Spark Connect)."""
    try:
        jvm = spark._jvm
    except AttributeError:
        return None
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    status = fs.getFileStatus(jpath)
    if not status.isDirectory():
        return (status.getLen(), 1, status.getModificationTime())
    summary = fs.getContentSummary(jpath)
    return (summary.getLength(), summary.getFileCount(), status.getModificationTime())


def stored_schema(spark: SparkSession, path: str) -> T.StructType:
    """Schema of stored Parquet data, read from file footers.

    Reading footers runs a small Spark job, so the schema is remembered for as
    long as the stored files keep the same size, count and modification time.
    """
    fingerprint = _fingerprint(spark, path)
    if fingerprint is None:
        return spark.read.parquet(path).schema
    key = (path, fingerprint)
    if key not in _SCHEMAS:
        _SCHEMAS[key] = spark.read.parquet(path).schema
    return _SCHEMAS[key]


def _missing_or_wrong(stored: T.StructType, declared: T.StructType) -> list[str]:
    return [p for p in schema_problems(stored, declared) if not p.startswith("undeclared")]


# Part-file problems already looked for, by path, a fingerprint of the files and the schema.
_CHECKED: dict[tuple, list[str]] = {}
UNREADABLE = "unreadable"
FILES_PER_TASK = 64


def part_file_problems(spark: SparkSession, path: str, declared: T.StructType) -> list[str]:
    """Problems of single part files, which Spark would read as NULL columns.

    Spark takes a table's schema from one of its files. Here the footers of all of
    them are read, by tasks that return only what is wrong. That is done once for a
    table as it is stored: tables found right are noted in the session's checkpoint
    folder, and later sessions read none of their footers until a file changes.
    """
    key = (path, _fingerprint(spark, path), declared.json())
    if key not in _CHECKED and _noted(spark, key):
        _CHECKED[key] = []
    if key[1] is None or key not in _CHECKED:
        files = spark.read.schema(declared).parquet(path).inputFiles()

        def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                for file in batch.column("file").to_pylist():
                    try:
                        filesystem, name = FileSystem.from_uri(file)
                    except (pa.ArrowException, OSError, NotImplementedError):
                        found.append((file, UNREADABLE))
                        continue
                    stored = from_arrow_schema(pq.read_schema(name, filesystem=filesystem))
                    found += [(file, p) for p in _missing_or_wrong(stored, declared)]
                yield pa.RecordBatch.from_pylist([{"file": f, "problem": p} for f, p in found],
                                                 pa.schema([("file", pa.string()), ("problem", pa.string())]))

        problems = []
        if len(files) > 1:
            listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(-(-len(files) // FILES_PER_TASK))
            for file, problem in listed.mapInArrow(check, "file string, problem string").collect():
                # A store that only Spark can open: its own reader tells the schema.
                found = _missing_or_wrong(spark.read.parquet(file).schema, declared) if problem == UNREADABLE else [problem]
                problems += [f"{file}: {p}" for p in found]
            if not problems:
                _noted(spark, key, note=True)
        _CHECKED[key] = problems
    return _CHECKED[key]


def _noted(spark: SparkSession, key: tuple, note: bool = False) -> bool:
    """Whether a table, known by its path, files and schema, is noted as checked; `note` notes it."""
    if key[1] is None:
        return False
    name = hashlib.sha256(repr(key).encode()).hexdigest()
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_dir(spark).rstrip('/')}/faultline/checked/{name}")
    fs = mark.getFileSystem(spark._jsc.hadoopConfiguration())
    if note:
        fs.create(mark, True).close()
    return note or fs.exists(mark)


def read_table(spark: SparkSession, location: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Every row of table `name` with its declared column names, order and types.

    Raises SchemaMismatch when a declared column is missing from any stored file
    or is stored with another type. Extra stored columns are not read.
    """
    declared = schema or WAREHOUSE_TABLES[name]
    path = table_path(location, name)
    stored = stored_schema(spark, path)
    problems = _missing_or_wrong(stored, declared) or part_file_problems(spark, path, declared)
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))
    return spark.read.schema(declared).parquet(path)


def read_export(spark: SparkSession, location: str, names: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    """The export's tables by name (all six by default), each read by `read_table`."""
    return {name: read_table(spark, location, name) for name in (names or tuple(SOURCE_TABLES))}


def describe_columns(spark: SparkSession, location: str, names: tuple[str, ...] | None = None) -> DataFrame:
    """One row per stored column of each table: table_name, column_name,
    ordinal_position (from 1, in stored order) and data_type (Spark's simple type name).

    This is the listing used to validate a load against the declared schemas.
    """
    rows = []
    for name in names or tuple(SOURCE_TABLES):
        for position, field in enumerate(stored_schema(spark, table_path(location, name)).fields, start=1):
            rows.append((name, field.name, position, field.dataType.simpleString()))
    schema = "table_name string, column_name string, ordinal_position bigint, data_type string"
    return spark.createDataFrame(rows, schema)
