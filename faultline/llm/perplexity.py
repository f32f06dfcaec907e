"""Document quality by perplexity under a Kneser-Ney model of trusted text.

The model is an interpolated modified Kneser-Ney model of five character classes in
a row, one per language, from all trusted documents. Its table of n-grams grows with
that text, so it is never held in one place: counts are summed in shards, and
documents meet their n-grams' weights in a join.

Written as weights, the model is a sum. The log probability of a symbol is that of
the shorter context, plus a weight for the context it backs off from, plus one for the
n-gram if it was seen; an n-gram without a weight adds nothing. Contexts up to three
symbols have a table of fixed size. Longer n-grams are looked up in a table of fixed
size that holds the commonest. The others are joined, but for those that a bit map of
all rare n-grams shows to have no weight.

Texts are read as rings, the end leading over a space to the start. Every n-gram is
then also a context, as often as it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.batches import held_out, map_texts, slices
from faultline.llm.letters import SYMBOLS, discounts, kneser_ney, symbol_classes
from faultline.llm.storage import stored

ORDER = 5
SLOTS = (2_097_143, 1_048_573)
"""Places in the tables of common n-grams, prime numbers. An n-gram has one place in a
table, and the commonest of those that share it is kept there. The others try the next."""
MARKS = 16_777_213
"""Bits that mark which n-grams may be rare ones with a weight, a prime number. Where rare
n-grams are very many, more of the n-grams without a weight are joined in vain."""
STEP = 1 << 20
"""Characters of a text that are looked up at once."""
SALTS = 16
"""Parts that the rows of one n-gram are dealt into when they are joined."""
LEAST_TRUSTED = 100_000
"""Characters of trusted text a language needs for a model of its own. Others share
one model of all trusted text."""


def ring_grams(text: str) -> Iterator[np.ndarray]:
    """The n-grams of ORDER symbols around the ring of `text`, as numbers, in parts."""
    codes = np.frombuffer(f"{text} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    ring = np.resize(symbol_classes()[codes], len(codes) + ORDER - 1)
    for start in range(0, len(codes), STEP):
        part = ring[start:start + STEP + ORDER - 1].astype(np.int64)
        size = len(part) - ORDER + 1
        grams = part[:size]
        for i in range(1, ORDER):
            grams = grams * SYMBOLS + part[i:i + size]
        yield grams


def count_grams(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Occurrences `n` of each `gram` per `lang`; null is a language of its own."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found: dict[str | None, list[np.ndarray]] = {}
                for language, value in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                    if value:
                        found.setdefault(language, []).extend(ring_grams(value))
                for language, grams in found.items():
                    distinct, n = np.unique(np.concatenate(grams).astype(np.int32), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([language] * len(n), pa.string()), pa.array(distinct.astype(np.int64)), pa.array(n)],
                        ["lang", "gram", "n"])

    rows = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    return rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass
class PerplexityModel:
    """`rare` holds the n-grams that are not among the common ones; the arrays are of fixed size."""

    languages: list[str]
    trigrams: np.ndarray
    common: list[tuple[int, np.ndarray, np.ndarray]]  # places, n-grams and weights of each table
    marks: np.ndarray
    rare: DataFrame


def _columns(table: DataFrame) -> dict[str, np.ndarray]:
    """A table of bounded size in the driver, at a few bytes a row."""
    found = table.toArrow()
    return {name: found.column(name).to_numpy() for name in found.column_names}


def _suffix(order: int) -> Column:
    return F.col("gram").bitwiseAND(F.lit(SYMBOLS ** (order - 1) - 1))


def _preceded(counts: DataFrame, order: int) -> DataFrame:
    """Counts of the next lower order: the different symbols found before each n-gram."""
    return counts.groupBy("model", _suffix(order).alias("gram")).agg(F.count(F.lit(1)).alias("n"))


def _weigh(counts: DataFrame, below: DataFrame, order: int, models: int) -> tuple[DataFrame, DataFrame]:
    """One order of the model from its `counts` and the chances of the order `below`:
    its n-grams with their `chance` and `weight`, and its contexts with theirs."""
    sizes = np.zeros((models, 4), np.int64)
    for row in counts.where("n <= 4").groupBy("model", "n").agg(F.count(F.lit(1)).alias("size")).collect():
        sizes[row.model, row.n - 1] = row["size"]
    cuts = F.array(*[F.array(*map(F.lit, discounts(s).tolist())) for s in sizes.tolist()])
    cut = counts.withColumns({"context": F.shiftright("gram", 6), "suffix": _suffix(order),
                              "cut": cuts[F.col("model")][F.least("n", F.lit(3)).cast("int") - 1]})
    # At most SYMBOLS n-grams share a context.
    alike = Window.partitionBy("model", "context")
    shared = cut.withColumns({"total": F.sum("n").over(alike), "left": F.sum("cut").over(alike) / F.sum("n").over(alike)})
    backed = F.col("left") * F.col("below")
    chances = stored(shared.join(
        below.select("model", F.col("gram").alias("suffix"), F.col("chance").alias("below")), ["model", "suffix"]).withColumn(
        "chance", (F.col("n") - F.col("cut")) / F.col("total") + backed).select(
        "model", "gram", "n", "chance", F.log(F.col("chance") / backed).alias("weight"), "context", "total", "left"))
    contexts = chances.groupBy("model", "context").agg(F.first("total").alias("n"), F.first("left").alias("left"))
    return chances, contexts.select("model", F.col("context").alias("gram"), "n", F.log("left").alias("weight"))


def _key(order: int) -> Column:
    """One number for a model and an n-gram of four or five symbols."""
    return (F.col("model") * 2 + (order - 4)) * SYMBOLS ** ORDER + F.col("gram")


def fit(trusted: DataFrame, text: str = "text", lang: str = "lang", slots: tuple[int, ...] = SLOTS) -> PerplexityModel:
    """Learn from all of `trusted`. Model 0 is of all languages together; it serves
    those with little trusted text, and rows without a language."""
    counted = stored(count_grams(trusted, text, lang))
    languages = sorted(r.lang for r in counted.where("lang is not null").groupBy("lang").agg(F.sum("n").alias("n"))
                       .where(F.col("n") >= LEAST_TRUSTED).collect())
    own = F.array_position(F.array(*map(F.lit, languages)).cast("array<string>"), F.col("lang")).cast("long")
    top = stored(counted.select(own.alias("model"), "gram", "n").where("model > 0").union(
        counted.groupBy("gram").agg(F.sum("n").alias("n")).select(F.lit(0).cast("long").alias("model"), "gram", "n")))
    fours = stored(_preceded(top, 5))
    threes = _columns(_preceded(fours, 4))

    counts = np.zeros((len(languages) + 1, SYMBOLS ** 3), np.int64)
    counts[threes["model"], threes["gram"]] = threes["n"]
    trigrams = np.stack([kneser_ney(c) for c in counts])
    chances = pd.DataFrame({"model": threes["model"], "gram": threes["gram"],
                            "chance": np.exp(trigrams[threes["model"], threes["gram"]].astype(np.float64))})
    below = trusted.sparkSession.createDataFrame(chances, "model long, gram long, chance double")
    four, contexts = _weigh(fours, below, 4, len(counts))
    five, long_contexts = _weigh(top, four, 5, len(counts))
    short = _columns(contexts)
    trigrams[short["model"], short["gram"]] += short["weight"]

    # A four is as frequent as the context that it is; its own count is of symbols before it.
    parts = [four.select(_key(4).alias("key"), F.lit(0).alias("n"), "weight"), long_contexts.select(_key(4), "n", "weight"),
             five.select(_key(5), "n", "weight")]
    weights = stored(parts[0].union(parts[1]).union(parts[2]).groupBy("key").agg(
        F.sum("n").alias("n"), F.sum("weight").alias("weight")))
    common = []
    for count in slots:
        best = stored(weights.groupBy((F.col("key") % count).alias("slot")).agg(
            F.max(F.struct("n", "key", "weight")).alias("best")).select("best.key", "best.weight"))
        weights = stored(weights.join(best.hint("merge"), "key", "left_anti"))
        found = _columns(best)
        common.append((count, found["key"], found["weight"].astype(np.float32)))
    rare = weights.drop("n")
    mark = F.col("key") % MARKS
    bits = _columns(rare.groupBy(F.shiftright(mark, 6).alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (mark % 64).cast("int"))).alias("bits")))
    marks = np.zeros(MARKS // 64 + 1, np.int64)
    marks[bits["at"]] = bits["bits"]
    return PerplexityModel(languages, trigrams, common, marks, rare)


def add_perplexity(docs: DataFrame, model: PerplexityModel, text: str = "text", lang: str = "lang") -> DataFrame:
    """`docs` without its text, stored, with `model` (the language whose model was used, null
    for the shared one) and `perplexity` per character, null where the text is null or empty."""
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.trigrams, model.common, model.marks))

    def start():
        languages, trigrams, common, marks = shared.value
        number = {name: i for i, name in enumerate(languages, 1)}
        tables = []
        for count, found, own_weights in common:
            keys, weights = np.full(count, -1), np.zeros(count, np.float32)
            keys[found % count], weights[found % count] = found, own_weights
            tables.append((count, keys, weights))

        def measure(value: str | None, own: int) -> tuple[int, float, np.ndarray, np.ndarray]:
            size, total, missed = 0, 0.0, []
            for grams in ring_grams(value) if value else ():
                size += len(grams)
                total += trigrams[own][grams >> 12].sum(dtype=np.float64)
                for order, found in ((4, grams >> 6), (5, grams)):
                    wanted = found + (own * 2 + order - 4) * SYMBOLS ** ORDER
                    for count, keys, weights in tables:
                        slots = wanted % count
                        known = keys[slots] == wanted
                        total += weights[slots[known]].sum(dtype=np.float64)
                        wanted = wanted[~known]
                    bits = wanted % MARKS
                    missed.append(wanted[(marks[bits >> 6] >> (bits & 63)) & 1 == 1])
            return size, total, *np.unique(np.concatenate(missed or [np.zeros(0, np.int64)]), return_counts=True)

        def apply(texts, spoken):
            own = [number.get(x, 0) for x in spoken]
            return [languages[m - 1] if m else None for m in own], *zip(*map(measure, texts, own))

        return apply

    added = "model string, _size long, _total double, _missed array<long>, _times array<long>"
    seen = stored(map_texts(docs, text, added, start, beside=(lang,)).drop(text).withColumn("_row", F.monotonically_increasing_id()))
    # The rows of a frequent n-gram are dealt out, and its weight goes to each part.
    wanted = seen.select("_row", F.explode(F.arrays_zip("_missed", "_times")).alias("g")).select(
        "_row", F.col("g._missed").alias("key"), F.col("g._times").alias("times"), (F.col("_row") % SALTS).alias("salt"))
    dealt = model.rare.select("key", "weight", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))).alias("salt"))
    joined = wanted.join(dealt, ["key", "salt"]).groupBy("_row").agg(F.sum(F.col("times") * F.col("weight")).alias("_more"))
    total = F.col("_total") + F.coalesce("_more", F.lit(0.0))
    return seen.join(joined, "_row", "left").withColumn(
        "perplexity", F.when(F.col("_size") > 0, F.exp(-total / F.col("_size")))).drop(
        "_row", "_size", "_total", "_missed", "_times", "_more")


def classify(docs: DataFrame, trusted_ids: DataFrame, quantile: float = 0.999, key: str = "doc_id",
             text: str = "text", lang: str = "lang") -> DataFrame:
    """`docs` with `model`, `perplexity`, `threshold` and `accepted`.

    `trusted_ids` holds the keys of documents known to be good. Four fifths of them
    train the models. Each model's threshold is `quantile` of the perplexities of all
    trusted documents, or of those that it has not seen, whichever is higher. A document
    above it is not accepted. A null or empty text has no perplexity and is not accepted.
    Without any trusted text nothing can be judged: there is no threshold, and every
    document with text is accepted.
    """
    ids = trusted_ids.select(F.col(key).alias(key)).distinct()
    # Merging sorts text by key at every size; the ids are too many to send everywhere.
    trusted = docs.select(key, text, lang).join(ids.where(~held_out(key)).hint("merge"), key, "left_semi")
    same = F.xxhash64(key, text, lang)
    rated = stored(add_perplexity(docs.select(F.col(key).alias("_key"), F.col(text).alias("text"), F.col(lang).alias("lang"),
                                                   same.alias("_same")), fit(trusted, text, lang)).drop("lang"))
    unseen = F.when(held_out("_key"), F.col("perplexity"))
    limits = rated.join(ids, F.col("_key") == F.col(key), "left_semi").groupBy(F.col("model").alias("_model")).agg(
        F.greatest(*[F.percentile_approx(c, quantile, 100_000) for c in (F.col("perplexity"), unseen)]).alias("threshold"))
    # Copies of a row have one perplexity, and meet it once.
    once = rated.groupBy("_key", "_same").agg(F.first("model").alias("model"), F.first("perplexity").alias("perplexity"))
    judged = once.join(F.broadcast(limits), F.col("model").eqNullSafe(F.col("_model")), "left").drop("_model")
    accepted = F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))
    judged = judged.withColumn("accepted", accepted)
    rest = docs.drop("model", "perplexity", "threshold", "accepted")
    return rest.withColumn("_row", same).join(judged, (F.col("_row") == F.col("_same")) & F.col(key).eqNullSafe(F.col("_key")), "left").drop(
        "_row", "_same", "_key")
