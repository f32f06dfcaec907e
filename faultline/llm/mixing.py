"""Mixing sources of documents to target weights by systematic sampling.

Every source gets a target in words. Its documents stand in a row, each taking up as
much of it as the copies that the mix expects of it, and the whole numbers along the
row, moved by one random offset, say how often each document is taken. Documents stand
in order of size, so that small and large ones are taken alike and a source misses its
target by little more than one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.storage import stored
from faultline.operators.windows import number_in_order

COPY = 24
"""Expected copies are whole numbers of units of 2 ** -COPY, so that sums are exact."""


def word_count(text: str):
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def set_targets(sources: DataFrame, percent: int = 150, most: int = 2, weights: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """`sources` with `target`, from one row per `source` and its `source_size`.

    All targets together make up `percent` of all sizes. Sources share this by their
    weights, which repeat `weights` in the order of the names, null last. No target is
    above `most` times the source's size; what that cuts off is shared among the others.
    """
    kinds = F.array(*map(F.lit, weights))
    placed = number_in_order(sources, F.col("source").asc_nulls_last(), name="_place")
    weighed = stored(placed.withColumn("_weight", F.get(kinds, ((F.col("_place") - 1) % len(weights)).cast("int"))))
    limit = F.col("source_size") * most
    totals = weighed.agg(F.sum("source_size").alias("size"), F.sum("_weight").alias("weight")).first()
    share, full, before = (totals.size or 0) * percent / 100 / (totals.weight or 1), 0, -1
    # A higher share fills further sources, until the rest can take all that is left.
    while full != before:
        is_full = limit <= share * F.col("_weight")
        found = weighed.agg(F.count_if(is_full).alias("full"), F.sum(F.when(is_full, limit)).alias("held"),
                            F.sum(F.when(~is_full, F.col("_weight"))).alias("weight")).first()
        before, full = full, found.full
        if not found.weight:
            break
        share = (totals.size * percent / 100 - (found.held or 0)) / found.weight
    target = F.least(limit.cast("double"), F.lit(float(share)) * F.col("_weight"))
    return weighed.withColumn("target", target).drop("_place", "_weight")


def mix_sources(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), text: str = "text", source: str = "source",
                percent: int = 150, most: int = 2, weights: tuple[int, ...] = (3, 1, 2), seed: int = 42) -> DataFrame:
    """How often the mix takes every document: the columns `keep`, `source`, `size` (words),
    `source_size`, `target` (words that the mix wants of the source) and `copies`.

    The same rows and `seed` give the same mix, however they are partitioned. A null text
    has no words; a source without any gets no copies. A null source is one source.
    Repeated rows are documents of their own. Kept columns named like an added one are
    replaced.
    """
    kept = [c for c in keep if c not in ("source", "size", "source_size", "target", "copies")]
    sized = stored(docs.select(*kept, F.col(source).alias("source"), word_count(text).alias("size")))
    order = [F.col("source").asc_nulls_last(), F.col("size"), F.xxhash64(F.lit(seed), *kept), *map(F.col, kept)]
    ordered = number_in_order(sized, *order, name="_place")
    sources = ordered.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("_place").alias("_first"))
    targets = stored(set_targets(sources, percent, most, weights).withColumns({
        "_copies": F.coalesce(F.round(F.try_divide("target", "source_size") * (1 << COPY)).cast("long"), F.lit(0)),
        "_offset": F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << COPY))}).withColumnRenamed("source", "_source"))
    joined = ordered.join(targets, F.col("source").eqNullSafe(F.col("_source")))
    start = (F.col("_place") - F.col("_first")) * F.col("_copies") + F.col("_offset")
    crossed = F.shiftright(start + F.col("_copies"), COPY) - F.shiftright(start, COPY)
    return joined.select(*kept, "source", "size", "source_size", "target", crossed.alias("copies"))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: every row of `mix_sources` as often as it is taken, with `copy` from 1."""
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
