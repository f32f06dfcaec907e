"""Letter trigrams over a fixed alphabet of character classes, smoothed by Kneser-Ney.

The alphabet bounds the table of probabilities at SYMBOLS ** 3, whatever the size of
the text it is learned from, so it can be sent to every task.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.batches import slices

SYMBOLS = 64
SPACE = 0
_PUNCTUATION = ".,'\"-:;!?()/"


@cache
def symbol_classes() -> np.ndarray:
    """Class of every code point: white space 0, the letters a-z 1 to 26 in either
    case, other letters spread over 27 to 46, digits 47, common punctuation marks
    one class each, all else spread over 60 to 63."""
    table = 60 + np.arange(0x110000, dtype=np.int64) % 4
    for code in range(0x110000):
        kind = unicodedata.category(chr(code))
        if kind[0] in "LM":
            lower = ord(chr(code).lower()[0])
            table[code] = lower - 96 if 97 <= lower <= 122 else 27 + lower % 20
        elif kind[0] == "N":
            table[code] = 47
        elif kind[0] == "Z" or chr(code).isspace():
            table[code] = SPACE
    for i, mark in enumerate(_PUNCTUATION):
        table[ord(mark)] = 48 + i
    return table.astype(np.uint8)


def trigrams(text: str) -> np.ndarray:
    """Trigrams of `text` as numbers, with white space before its start and after its end."""
    codes = np.frombuffer(f"  {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = symbol_classes()[codes].astype(np.int32)
    return (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]


def discounts(sizes: Sequence[int]) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of one, two, and three or more.
    `sizes` says how many n-grams were counted once, twice, three and four times."""
    base = sizes[0] / (sizes[0] + 2 * sizes[1]) if sizes[0] and sizes[1] else 0.5
    steps = [k - (k + 1) * base * sizes[k] / sizes[k - 1] if sizes[k - 1] else k / 2 for k in (1, 2, 3)]
    return np.clip(steps, 0.1, (0.9, 1.8, 2.7))


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """Log probability of each trigram's last symbol after its first two.

    Interpolated modified Kneser-Ney: the given counts at the top order, numbers of
    different preceding symbols below it, three discounts per order, and an even
    distribution under the lowest order.
    """
    orders = [counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)]
    while orders[-1].ndim > 1:
        orders.append((orders[-1] > 0).sum(axis=0))
    chance = np.full(SYMBOLS, 1 / SYMBOLS)
    for seen in reversed(orders):
        discount = np.array([0, *discounts([np.count_nonzero(seen == k) for k in range(1, 5)])])[np.minimum(seen, 3)]
        total = seen.sum(axis=-1, keepdims=True)
        left = discount.sum(axis=-1, keepdims=True)
        chance = np.where(total > 0, (seen - discount + left * chance) / np.maximum(total, 1), chance)
    return np.log(chance).astype(np.float32).ravel()


def fit(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log probabilities of trigrams, learned from every text of `docs`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(SYMBOLS ** 3, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                for value in filter(None, part.column("text").to_pylist()):
                    np.add.at(found, trigrams(value), 1)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["trigram", "n"])

    rows = docs.select(F.col(text).alias("text")).mapInArrow(count, "trigram long, n long")
    summed = rows.groupBy("trigram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(SYMBOLS ** 3, np.int64)
    counts[summed["trigram"]] = summed["n"]
    return kneser_ney(counts)
