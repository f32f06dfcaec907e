"""Incremental views over append-only fact streams.

Each micro-batch of new fact rows is rolled up with the view's own definition
(pre-aggregated by join key, joined to the whole dimension, grouped), then
merged into the running rollup: counts and sums add, minima and maxima combine.
The merged rollup is small (one row per output group) and is written as the
store's next committed version. The published columns (rates,
exact means, running totals) are computed from the newest rollup on read.

Exactly-once: Structured Streaming's checkpoint records which files each batch
read, and every stored rollup carries the id of the last batch merged into it,
so a batch replayed after a restart is recognised and skipped; rows are
neither lost nor counted twice.
No watermark is used and nothing is dropped: a late row adds to its group.
Each batch joins the dimension as it is at that moment, so the result equals the
batch view as long as the dimension's rows were there before the facts.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faultline.plans.views import ViewDefinition
from faultline.schemas import WAREHOUSE_TABLES
from faultline.sources.warehouse import Warehouse

ROLLUP = "rollup"
BATCH = "applied_batch"
STREAM = "applied_stream"
ANY_AGE = "36500d"


def fact_stream(spark: SparkSession, path: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Rows of fact table `name` appended under `path` (a folder of Parquet files, or
    a single Parquet file whose folder is watched for that file name).

    Files count however old they are: Spark would otherwise pass over those a week
    older than the newest. The stream's record of files it has seen grows with them.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(WAREHOUSE_TABLES[name]).option("maxFileAge", ANY_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fs.exists(jvm_path) and not fs.getFileStatus(jvm_path).isDirectory():
        return reader.option("pathGlobFilter", jvm_path.getName()).parquet(str(jvm_path.getParent()))
    return reader.parquet(path)


class IncrementalView:
    """A view kept current over a stream of one fact table.

    `dimensions` load the view's other inputs in a given session (each batch
    reads them whole, in the batch's own session); `store` keeps the merged
    rollup versions; `checkpoint` is the stream's checkpoint folder.
    """

    def __init__(self, view: ViewDefinition, fact: str,
                 dimensions: dict[str, Callable[[SparkSession], DataFrame]],
                 store: Warehouse, checkpoint: str):
        self.view, self.fact, self.dimensions = view, fact, dimensions
        self.store, self.checkpoint = store, checkpoint

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the rollup; a batch already applied is skipped.

        Each merged rollup is written as the store's next version with the batch
        id in every row, so a replayed batch finds its id already stored. A write
        that stopped midway leaves an uncommitted folder that is never read, and
        the replay simply writes the next version.

        Batch ids only mean something within one stream. A rollup that another
        stream wrote (one with another checkpoint) raises an error.
        """
        spark = batch.sparkSession
        stream = self._stream_id(spark)
        previous = self.store.current_version(ROLLUP)
        if previous is not None:
            stored = self.store.read_version(ROLLUP, previous, session=spark)
            last, owner = stored.agg(F.max(BATCH), F.max(STREAM)).first()
            if last is not None and owner != stream:
                raise ValueError(f"the rollup in {self.store.location} belongs to stream {owner}, not to {stream}: "
                                 "use its checkpoint, or a new store for a new checkpoint")
            if last is not None and last >= batch_id:
                return
        delta = self.view.rollup_frame(spark, **{self.fact: batch}, **self._dimensions(spark))
        if previous is not None:
            delta = delta.unionByName(stored.drop(BATCH, STREAM))
        merged = self.view.merge(delta).withColumns(
            {BATCH: F.lit(batch_id).cast("bigint"), STREAM: F.lit(stream)})
        self.store.write(ROLLUP, merged)

    def start(self, source: DataFrame, available_now: bool = True,
              processing_time: str | None = None) -> StreamingQuery:
        """Start the stream: every `processing_time` interval until stopped when
        given; else all available rows then stop (the default), or, with
        `available_now=False`, one micro-batch after another until stopped."""
        writer = source.writeStream.foreachBatch(self.apply_batch).option("checkpointLocation", self.checkpoint)
        if processing_time:
            writer = writer.trigger(processingTime=processing_time)
        elif available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def result(self, spark: SparkSession) -> DataFrame:
        """The view's current result: the newest rollup, finished."""
        version = self.store.current_version(ROLLUP)
        if version is None:
            empty = spark.createDataFrame([], WAREHOUSE_TABLES[self.fact])
            rollup = self.view.rollup_frame(spark, **{self.fact: empty}, **self._dimensions(spark))
        else:
            rollup = self.store.read_version(ROLLUP, version, session=spark).drop(BATCH, STREAM)
        return self.view.finish_frame(spark, rollup)

    def _stream_id(self, spark: SparkSession) -> str:
        """Id that Spark keeps in the checkpoint; empty for batches applied by hand."""
        metadata = spark._jvm.org.apache.hadoop.fs.Path(f"{self.checkpoint}/metadata")
        if not metadata.getFileSystem(spark._jsc.hadoopConfiguration()).exists(metadata):
            return ""
        return json.loads(spark.read.text(metadata.toString()).first()[0])["id"]

    def _dimensions(self, spark: SparkSession) -> dict[str, DataFrame]:
        return {name: load(spark) for name, load in self.dimensions.items()}
