"""Near-duplicate detection by 64-bit SimHash and pigeonring filtering.

Documents whose fingerprints differ in few bits are linked, and linked documents
form groups. Equal fingerprints are folded first, so copies cost one row each.
Candidates come from the pigeonring principle: with the fingerprint's segments
laid in a ring and at most `bits` differences in all, some chain of consecutive
segments has, at every length, no more than its share of the differences. Chains
therefore start with segments that agree exactly, which gives the join keys, and
the growing sums prune the pairs before their full distance is taken.

A key that very many fingerprints share would still mean all pairs among them.
Such keys are linked another way, exact as well: two fingerprints within two
bits of each other always meet in a value one bit from both, so each is linked
to its one-bit variants, a number of rows that does not depend on its partners.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.batches import map_texts
from faultline.llm.components import connected_components
from faultline.sources.warehouse import materialize

SEED = 42
SEGMENTS = 5
MOST_PAIRED = 32
"""Fingerprints under one key that are compared pair by pair; more are linked
through their one-bit variants."""


def shingle_hashes(text: str, words: int) -> np.ndarray:
    """XXH64 of each shingle of `words` consecutive words, repeats included. A-Z are
    lower-cased and words end at ASCII white space. A shorter text is one shingle."""
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    if len(found) < words:
        return np.array([xxhash.xxh64_intdigest(b" ".join(found), SEED)], np.uint64)
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words))))
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)


def fingerprint(hashes: np.ndarray) -> int:
    """The 64 bits that are set in over half the hashes; zero for none."""
    counts = np.zeros(64, np.int64)
    lanes = np.uint64(0x0101010101010101)
    for start in range(0, len(hashes), 255 * 256):
        part = hashes[start:start + 255 * 256]
        edges = np.arange(0, len(part), 255)
        for bit in range(8):
            # Eight counters of one byte each, which 255 hashes cannot overflow.
            sums = np.add.reduceat((part >> np.uint64(bit)) & lanes, edges)
            counts[bit::8] += sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * counts > len(hashes)).tolist())


def add_fingerprints(docs: DataFrame, words: int = 3, text: str = "text") -> DataFrame:
    """`docs` with `fingerprint`, a long that holds the 64 bits; null text counts as empty."""

    def start():
        def apply(texts):
            prints = np.array([fingerprint(shingle_hashes(t or "", words)) for t in texts], np.uint64)
            return [prints.view(np.int64)]

        return apply

    return map_texts(docs, text, "fingerprint long", start)


def segment_masks(segments: int = SEGMENTS) -> list[int]:
    """Bit masks that cut 64 bits into consecutive segments of nearly equal length."""
    edges = [64 * i // segments for i in range(segments + 1)]
    return [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]


def _long(value: int) -> Column:
    return F.lit(value - (1 << 64) if value >> 63 else value).cast("long")


def _chain(start: int, length: int) -> int:
    masks = segment_masks()
    return sum(masks[(start + i) % SEGMENTS] for i in range(length))


def near_pairs(prints: DataFrame, bits: int = 2) -> DataFrame:
    """Links (a, b) that join all of the distinct `fingerprint`s within `bits` of each other.

    Some links lead over values that are no fingerprint of a document; they never
    join fingerprints that a chain of near ones does not join as well.
    """
    if bits > 2:
        raise ValueError("one-bit variants meet only up to a distance of two bits")
    exact = next(n for n in range(SEGMENTS, 0, -1) if n * bits < SEGMENTS)
    keyed = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("start"), F.col("fingerprint").bitwiseAND(_long(_chain(i, exact))).alias("key"))
        for i in range(SEGMENTS)])).alias("k")).select("fingerprint", "k.*")
    sizes = keyed.groupBy("start", "key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = materialize(keyed.join(sizes, ["start", "key"]))

    few = shared.where(F.col("size") <= MOST_PAIRED).drop("size")
    pairs = few.withColumnRenamed("fingerprint", "a").join(few.withColumnRenamed("fingerprint", "b"), ["start", "key"])
    differing = F.col("a").bitwiseXOR(F.col("b"))
    within = F.col("a") < F.col("b")
    for length in range(exact + 1, SEGMENTS):
        budget = F.lit(length * bits // SEGMENTS)
        share = F.lit(False)
        for i in range(SEGMENTS):
            share |= (F.col("start") == i) & (F.bit_count(differing.bitwiseAND(_long(_chain(i, length)))) <= budget)
        within &= share
    compared = pairs.where(within).where(F.bit_count(differing) <= bits).select("a", "b")

    many = shared.where(F.col("size") > MOST_PAIRED).select("fingerprint").distinct()
    flips = F.array(_long(0), *[_long(1 << i) for i in range(64)])
    variants = many.select(F.col("fingerprint").alias("a"), F.explode(flips).alias("flip")).select(
        "a", F.col("a").bitwiseXOR(F.col("flip")).alias("b"))
    met = variants.groupBy("b").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("b")
    return compared.union(variants.join(met, "b", "left_semi").select("a", "b").where("a <> b")).distinct()


def group_near_duplicates(docs: DataFrame, words: int = 3, bits: int = 2, key: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """One row per row of `docs`: `key`, `fingerprint` (16 hex digits) and
    `component_id`, the smallest key of its group.

    Fingerprints that differ in at most `bits` bits are linked, and a group is all
    that links reach. Documents without words share fingerprint zero. Rows with a
    null key take part; they do not give a group its name unless it has no other.
    """
    seen = materialize(add_fingerprints(docs.select(key, text), words, text).select(key, "fingerprint"))
    classes = materialize(seen.groupBy("fingerprint").agg(F.min(key).alias("first")))
    groups = connected_components(near_pairs(classes.select("fingerprint"), bits))
    named = classes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    members = materialize(named.join(smallest, "component").select("fingerprint", "component_id"))
    return seen.join(members, "fingerprint").select(
        key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
