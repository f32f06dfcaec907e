"""Token ids in binary shards with constant-time access by document key.

A shard holds the raw ids of consecutive documents and an index into them. The
index is a minimal perfect hash: each key has its own slot, no slot is empty, and
a slot stores a fingerprint of its key beside the document's position, so a key
that the shard does not hold is turned away without keys being stored for lookup.

Layout, little-endian: eight bytes of magic, one 64-bit length per section, then
the sections of SECTIONS in their order. Anything after the last is ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.llm.batches import ids_crc32, slices
from faultline.llm.tokens import encoder
from faultline.sources.warehouse import checkpoint_dir, materialize

MAGIC = b"TOKSHRD1"
SECTIONS = (("seed", "<u8"), ("shifts", "<u4"), ("fingerprints", "<u4"), ("positions", "<u4"), ("starts", "<i8"),
            ("keys", "<i8"), ("ids", "<u2"))
"""`keys` lists the keys in document order for full scans; lookups do not read it.
Documents without a key come first and are missing from it."""
KEYS_PER_BUCKET = 3
SHARD_IDS = 4 << 20
"""Ids after which a shard is closed; a longer document has a shard of its own."""
SHARD_DOCUMENTS = 50_000


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread 64-bit values of integer keys."""
    x = keys.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hashes(keys: np.ndarray, seed: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket, place before shifting, and fingerprint of each key."""
    mixed = _mix(keys, seed)
    return ((mixed % np.uint64(buckets)).astype(np.int64), (_mix(keys, seed + 1) >> np.uint64(32)).astype(np.int64),
            (mixed >> np.uint64(32)).astype(np.uint32))


def perfect_hash(keys: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Seed, shift of each bucket and slot of each key, for distinct integer `keys`.

    Keys fall into buckets, and every bucket gets a shift that moves its keys to
    free slots, the largest buckets first. Where two keys of a bucket would share
    every slot, another seed is tried.
    """
    n = len(keys)
    buckets = max(1, -(-n // KEYS_PER_BUCKET))
    for seed in range(1 << 20):
        bucket, place, _ = _hashes(keys, seed, buckets)
        place %= max(n, 1)
        if len(np.unique(bucket * n + place)) == n and (shifts := _shifts(bucket, place, n, buckets)) is not None:
            return seed, shifts, (place + shifts[bucket]) % max(n, 1)
    raise ValueError("keys are not distinct")


def _shifts(bucket: np.ndarray, place: np.ndarray, n: int, buckets: int) -> np.ndarray | None:
    shifts = np.zeros(buckets, np.uint32)
    free = np.ones(n, bool)
    order = np.argsort(bucket, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
    last_free = 0
    for group in sorted(groups, key=len, reverse=True):
        places = place[group]
        if len(group) == 1:
            last_free += int(free[last_free:].argmax())
            shift = (last_free - int(places[0])) % n
        else:
            shift = next((start + int(fits.argmax()) for start in range(0, n, 2048) if
                          (fits := free[(places[:, None] + np.arange(start, min(start + 2048, n))) % n].all(axis=0)).any()), None)
            if shift is None:
                return None
        free[(places + shift) % n] = False
        shifts[bucket[group[0]]] = shift
    return shifts


@dataclass
class Shard:
    """A shard's sections as arrays over its bytes."""

    seed: np.ndarray
    shifts: np.ndarray
    fingerprints: np.ndarray
    positions: np.ndarray
    starts: np.ndarray
    keys: np.ndarray
    ids: np.ndarray

    @classmethod
    def build(cls, keys: list[int | None], documents: list[np.ndarray]) -> Shard:
        """A shard of documents in ascending order of their keys, null keys first.
        The index leads a repeated key to its first document."""
        known = np.array([k for k in keys if k is not None], np.int64)
        distinct, first = np.unique(known, return_index=True)
        seed, shifts, slots = perfect_hash(distinct) if len(distinct) else (0, np.zeros(1, np.uint32), np.zeros(0, np.int64))
        fingerprints, positions = np.zeros(len(distinct), np.uint32), np.zeros(len(distinct), np.uint32)
        fingerprints[slots] = _hashes(distinct, seed, len(shifts))[2]
        positions[slots] = first + len(keys) - len(known)
        starts = np.cumsum([0, *map(len, documents)], dtype=np.int64)
        return cls(np.array([seed], np.uint64), shifts, fingerprints, positions, starts, known, np.concatenate(documents))

    def to_bytes(self) -> bytes:
        if len(self.ids) and self.ids.max() >= 1 << 16:
            raise ValueError("token ids over 65535 do not fit this format")
        sections = [np.asarray(getattr(self, name)).astype(kind) for name, kind in SECTIONS]
        return b"".join([MAGIC, np.array([len(s) for s in sections], "<u8").tobytes(), *(s.tobytes() for s in sections)])

    @classmethod
    def from_bytes(cls, content: bytes) -> Shard:
        if content[:len(MAGIC)] != MAGIC:
            raise ValueError("not a token shard")
        lengths = np.frombuffer(content, "<u8", len(SECTIONS), len(MAGIC)).tolist()
        at, sections = len(MAGIC) + 8 * len(SECTIONS), []
        for (_, kind), length in zip(SECTIONS, lengths):
            sections.append(np.frombuffer(content, kind, length, at))
            at += sections[-1].nbytes
        return cls(*sections)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key's document; -1 for a key whose fingerprint is not here."""
        if not len(self.positions):
            return np.full(len(keys), -1)
        bucket, place, fingerprint = _hashes(keys, int(self.seed[0]), len(self.shifts))
        slots = (place % len(self.positions) + self.shifts[bucket]) % len(self.positions)
        return np.where(self.fingerprints[slots] == fingerprint, self.positions[slots].astype(np.int64), -1)

    def document(self, position: int) -> np.ndarray:
        """Token ids of the document at `position`."""
        return self.ids[self.starts[position]:self.starts[position + 1]]


def write_shards(docs: DataFrame, tokenizer: str, folder: str | None = None, key: str = "doc_id", text: str = "text") -> str:
    """Write the token ids of all `docs` as shards in ascending order of `key`, an
    integer column; returns the folder, by default a new one in the session's shared
    storage.

    Each document ends with the end id, which is all that a null or empty text has.
    Spark's own writer commits the files, so a lost executor leaves no partial shard.
    """
    folder = folder or f"{checkpoint_dir(docs.sparkSession).rstrip('/')}/faultline/shards-{uuid.uuid4().hex}"
    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    ordered = source.repartitionByRange(max(1, source.rdd.getNumPartitions()), "key").sortWithinPartitions("key")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        keys: list[int | None] = []
        documents: list[np.ndarray] = []
        held = 0

        def shard() -> pa.RecordBatch:
            content = Shard.build(keys, documents).to_bytes()
            keys.clear()
            documents.clear()
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])

        for batch in batches:
            for part in slices(batch, "text"):
                for document_key, ids in zip(part.column("key").to_pylist(), words.encode(part.column("text").to_pylist())):
                    if documents and (held + len(ids) > SHARD_IDS or len(documents) == SHARD_DOCUMENTS):
                        yield shard()
                        held = 0
                    keys.append(document_key)
                    documents.append(ids)
                    held += len(ids)
        if documents:
            yield shard()

    # The text writer stores a string's bytes as they are and needs one column of it.
    contents = ordered.mapInArrow(build, "content binary").select(F.col("content").cast("string"))
    contents.write.option("maxRecordsPerFile", 1).text(folder)
    return folder


def read_shards(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """One row per stored document: `doc_id`, `start` (ids of all documents before
    it), `n_tokens`, `ids_crc32` and, unless left out, `ids`, each found through its
    shard's index."""
    files = spark.read.format("binaryFile").load(folder).select("path", "content")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                shard = Shard.from_bytes(content.as_buffer())
                count, unkeyed = len(shard.starts) - 1, len(shard.starts) - 1 - len(shard.keys)
                # Copies of a key follow the document that the index leads to.
                copy = np.arange(len(shard.keys)) - np.searchsorted(shard.keys, shard.keys)
                positions = np.concatenate([np.arange(unkeyed), shard.find(shard.keys) + copy])
                for k in range(0, count, 1000):
                    at = positions[k:k + 1000]
                    documents = [shard.document(p) for p in at]
                    ends = np.cumsum([0, *map(len, documents)], dtype=np.int32)
                    columns = [
                        pa.array([path.as_py()] * len(at)),
                        pa.array([None if p < unkeyed else int(shard.keys[p - unkeyed]) for p in at], pa.int64()),
                        pa.array(shard.starts[at]), pa.array(np.diff(ends).astype(np.int64)),
                        pa.array(map(ids_crc32, documents), pa.int64()),
                    ]
                    if with_ids:
                        columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(documents).astype(np.int32))))
                    yield pa.RecordBatch.from_arrays(columns, names)

    schema = "path string, doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<int>" if with_ids else "")
    names = [column.split()[0] for column in schema.split(", ")]
    return files.mapInArrow(read, schema)


def number_documents(stored: DataFrame) -> DataFrame:
    """`stored`, rows of `read_shards` without their ids, with `start` counted from the
    first shard on instead of from the start of each shard."""
    stored = materialize(stored)
    file = [F.regexp_extract("path", r"part-(\d+)-.*-c(\d+)", g).cast("long") for g in (1, 2)]
    sizes = stored.groupBy("path").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy(*file).rowsBetween(Window.unboundedPreceding, -1))
    return stored.join(sizes.select("path", F.coalesce(before, F.lit(0)).alias("before")), "path").withColumn(
        "start", F.col("start") + F.col("before")).drop("path", "before")
