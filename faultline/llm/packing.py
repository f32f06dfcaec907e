"""Packing token sequences of bounded length into as few bins as possible.

Best-two-fit: a bin is filled greedily, each time with the longest piece that
still fits. If a gap remains, its smallest piece is exchanged for two unpacked
pieces that fill the widened gap more tightly.

Only lengths decide how a bin is filled, so the rule runs over the counts of the
lengths, of which there are at most as many as a bin has tokens. A filled bin is a
pattern that repeats for as long as its lengths last, so planning takes the same
time for a thousand pieces and for a trillion. Pieces then find their places by
their number among those of equal length, in parallel.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.llm.batches import ids_crc32, slices
from faultline.llm.tokens import encoder
from faultline.sources.warehouse import materialize


def cut_into_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, key: str = "doc_id",
                    text: str = "text", with_ids: bool = True) -> DataFrame:
    """Token pieces of every document: `key`, `piece` (from 0), `start` (tokens of the
    document before it), `length`, `ids_crc32` and, if asked for, `ids`.

    A document ends with the end id. Only one longer than `capacity` is cut. A null
    or empty text is the end id alone.
    """
    source = docs.select(key, text)
    fields = "piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    schema = T.StructType([source.schema[key], *T.StructType.fromDDL(fields).fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        for batch in batches:
            for part in slices(batch, text):
                encoded = words.encode(part.column(text).to_pylist())
                rows = [(i, k // capacity, k, ids[k:k + capacity])
                        for i, ids in enumerate(encoded) for k in range(0, len(ids), capacity)]
                at, piece, start, ids = zip(*rows)
                columns = [part.column(key).take(pa.array(at)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                           pa.array(map(len, ids), pa.int64()), pa.array(map(ids_crc32, ids), pa.int64())]
                if with_ids:
                    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())

    return source.mapInArrow(cut, schema)


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """How to fill bins with `counts` pieces of each length: (bins, lengths in each)."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    patterns = []
    while left.any():
        gap, taken = capacity, []
        while gap and (fits := np.flatnonzero(left[1:gap + 1])).size:
            longest = int(fits[-1]) + 1
            times = min(int(left[longest]), gap // longest)
            left[longest] -= times
            taken += [longest] * times
            gap -= longest * times
        if gap and (pair := _tighter_pair(left, taken[-1], gap)):
            left[taken.pop()] += 1
            for length in pair:
                left[length] -= 1
                taken.append(length)
        used = Counter(taken)
        more = min(int(left[length]) // n for length, n in used.items())
        for length, n in used.items():
            left[length] -= more * n
        patterns.append((1 + more, taken))
    return patterns


def _tighter_pair(left: np.ndarray, smallest: int, gap: int) -> tuple[int, int] | None:
    """The two unpacked lengths that best fill `gap` and the place of the bin's
    smallest piece, if they fill more of it than that piece does."""
    room = gap + smallest
    lengths = np.arange(room)
    available = left[:room] > 0
    available[0] = False
    longest = np.maximum.accumulate(np.where(available, lengths, 0))
    first = np.flatnonzero(available)
    second = longest[room - first]
    alone = (second == first) & (left[first] < 2)
    second = np.where(alone, longest[first - 1], second)
    total = np.where(second > 0, first + second, 0)
    if not total.size or total.max() <= smallest:
        return None
    best = int(total.argmax())
    return int(first[best]), int(second[best])


def pack(pieces: DataFrame, capacity: int = 4096, order: tuple[str, ...] = ("doc_id", "piece"),
         length: str = "length") -> DataFrame:
    """`pieces` with `sequence_id` and `offset`, their place in a sequence of at most
    `capacity` tokens. Offsets in a sequence leave no gap.

    `order` names columns that tell pieces apart; repeated rows are packed once for
    each time they occur. A length that is null, below one or over `capacity` is an
    error. Columns of the two new names are replaced.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    counts = dict(pieces.groupBy(length).count().collect())
    wrong = [n for n in counts if n is None or not 0 < n <= capacity]
    if wrong:
        raise ValueError(f"pieces have lengths that no sequence of {capacity} tokens holds: {wrong[:5]}")
    places = pieces.sparkSession.sparkContext.broadcast(_places(plan_bins(counts, capacity)))

    # Pieces of one length are numbered in groups, so that no length is one task's.
    groups = max(64, pieces.rdd.getNumPartitions() * 4)
    spread = pieces.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    sizes = spread.groupBy(length, "_group").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(length).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select(length, "_group", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy(length, "_group").orderBy(*order)
    numbered = spread.withColumn("_number", F.row_number().over(within) - 1).join(firsts, [length, "_group"]).select(
        *pieces.columns, (F.col("_first") + F.col("_number")).alias("_number"))
    schema = T.StructType([*pieces.schema.fields, *T.StructType.fromDDL("sequence_id long, offset long").fields])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, numbers = (batch.column(c).to_numpy(zero_copy_only=False) for c in (length, "_number"))
            sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
            order_by = np.argsort(lengths, kind="stable")
            for rows in np.split(order_by, np.flatnonzero(np.diff(lengths[order_by])) + 1):
                if len(rows):
                    starts, bins, offsets = places.value[int(lengths[rows[0]])]
                    run = np.searchsorted(starts, numbers[rows], side="right") - 1
                    since = numbers[rows] - starts[run]
                    each = np.array([len(o) for o in offsets])[run]
                    sequence[rows] = bins[run] + since // each
                    offset[rows] = [offsets[r][s] for r, s in zip(run, since % each)]
            kept = [c for name, c in zip(batch.schema.names, batch.columns) if name != "_number"]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)], names=schema.fieldNames())

    return numbered.mapInArrow(place, schema)


def _places(patterns: list[tuple[int, list[int]]]) -> dict[int, tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Per length, for each pattern that holds it: the number of its first piece
    there, the first bin, and the piece's offsets in such a bin."""
    found = defaultdict(list)
    taken: Counter[int] = Counter()
    first_bin = 0
    for bins, lengths in patterns:
        offsets = defaultdict(list)
        at = 0
        for n in lengths:
            offsets[n].append(at)
            at += n
        for n, own in offsets.items():
            found[n].append((taken[n], first_bin, np.array(own)))
            taken[n] += bins * len(own)
        first_bin += bins
    return {n: (np.array([s for s, _, _ in runs]), np.array([b for _, b, _ in runs]), [o for _, _, o in runs])
            for n, runs in found.items()}


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: `sequence_id` and its token `ids`, from pieces
    that carry their `ids`. A sequence gathers at most its capacity in tokens."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
