"""Intermediate tables in the session's shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from faultline.sources.warehouse import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """`df` written as a table and read again. Unlike a checkpoint, a table has a known
    size, from which Spark chooses how to join it."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/faultline/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
