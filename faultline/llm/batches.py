"""Running per-text Python inside Spark tasks, in slices of bounded size."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SLICE_BYTES = 4 << 20
"""Texts handed to Python at once; a longer text is handed over alone."""


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of `batch` holding about `limit` bytes of `column` each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def map_texts(df: DataFrame, column: str, added: str,
              start: Callable[[], Callable[..., Sequence]], beside: Sequence[str] = ()) -> DataFrame:
    """`df` with the columns `added` (a DDL string) computed from the text in `column`.

    `start()` runs once per task and returns the function that maps a list of
    texts (None for null), and a list for each column named in `beside`, to one
    sequence of values per added column. A column of `df` that has the name of an
    added one is replaced.
    """
    new = T.StructType.fromDDL(added)
    kept = df.select(*[F.col(f"`{c}`") for c in df.columns if c not in new.fieldNames()])
    schema = T.StructType([*kept.schema.fields, *new.fields])
    types = [f.type for f in to_arrow_schema(new)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = start()
        for batch in batches:
            for part in slices(batch, column):
                values = apply(*(part.column(c).to_pylist() for c in (column, *beside)))
                arrays = [v if isinstance(v, pa.Array) else pa.array(v, t) for v, t in zip(values, types)]
                yield pa.RecordBatch.from_arrays([*part.columns, *arrays], names=schema.fieldNames())

    return kept.mapInArrow(run, schema)


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept from every fit: crc32 of its id as text leaves 0 modulo 5."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def ids_crc32(ids: np.ndarray) -> int:
    """Unsigned crc32 of token ids stored as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


class WordTable:
    """Sums of per-word vectors over texts, describing each distinct word once.

    `describe` maps a list of distinct words to an array with a row for each.
    Rows are remembered until `limit` words are known; then the table starts
    anew, which bounds memory and changes no result.
    """

    def __init__(self, split: Callable[[str], list[str]], describe: Callable[[list[str]], np.ndarray],
                 limit: int = 600_000):
        self.split, self.describe, self.limit = split, describe, limit
        self._clear()

    def _clear(self) -> None:
        self.index, self.rows = _Index(), None

    def totals(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """For each text: the sum of its words' rows, and its number of words."""
        if len(self.index) > self.limit:
            self._clear()
        get = self.index.__getitem__
        codes = [np.fromiter(map(get, self.split(t or "")), np.int32) for t in texts]
        if self.index.new or self.rows is None:
            rows = self.describe(self.index.new)
            self.rows = rows if self.rows is None else np.concatenate([self.rows, rows])
            self.index.new = []
        counts = np.array([len(c) for c in codes], np.int64)
        out = np.zeros((len(texts), self.rows.shape[1]))
        for i, c in enumerate(codes):
            if len(c):
                out[i] = self.rows[c].sum(axis=0, dtype=np.float64)
        return out, counts


class _Index(dict):
    """Numbers words in order of appearance and lists those not yet described."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        n = self[word] = len(self)
        return n
