"""Quality rules whose limits follow the data: quantile sketches per language and source.

Each text gets a few base counts. In place of fixed cutoffs, a document is
compared with others of its language and source: a feature far outside the middle
half of its group is refused. The quartiles come from mergeable sketches, so a
group of any size costs a few kilobytes. The limits of a small group lean on those of
its language, and these on the whole corpus's, the less the more documents it has.

Everything runs on built-in functions. The arrays of one text are bound to names
by `_let`, as a higher-order function would otherwise compute them once per element.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.sources.warehouse import materialize

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
WINDOW = 3
LEAST_WORDS = 50
HALFWAY = 30
"""Documents with which a group's own limits count as much as those it leans on."""
REACH = 3.0
"""How many times the width of the middle half a feature may lie beyond it."""
SLACK = {"symbol_share": 0.02, "duplicate_lines": 0.1, "repeated_words": 0.1, "word_length": 1.0}
"""Features, and the distance from the middle half that is always allowed."""


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Words between ASCII white space."""
    return F.array_remove(F.split(text, SPACE + "+"), "")


def repeated_words(found: Column) -> Column:
    """Number of words in windows of three words that occur at least twice in the text."""

    def count(hashes: Column) -> Column:
        def positions(ordered: Column) -> Column:
            twice = F.filter(ordered, lambda x, i: (x["h"] == F.get(ordered, i - 1)["h"])
                             | F.coalesce(x["h"] == F.get(ordered, i + 1)["h"], F.lit(False)))
            return F.array_sort(F.transform(twice, lambda x: x["i"]))

        def covered(at: Column) -> Column:
            # A window covers its words up to the start of the next one that repeats.
            return F.aggregate(F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)),
                                                                     F.lit(WINDOW))), F.lit(0), lambda a, b: a + b)

        marked = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        repeated = _let(_let(F.array_sort(marked), positions), covered)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(repeated)

    def windows(w: Column) -> Column:
        first = F.slice(w, F.lit(1), F.greatest(F.size(w) - (WINDOW - 1), F.lit(0)))
        return F.transform(first, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, WINDOW)]))

    return _let(_let(found, windows), count)


def add_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    A null text has no words: every count is 0. Columns of these names are replaced.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda line: F.translate(line, " \t\n\x0b\x0c\r", "") != "")

    def measure(w: Column) -> Column:
        letters = F.array_join(w, "")
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(letters).cast("long").alias("word_chars"),
            _let(letters, lambda x: F.char_length(x) - F.char_length(F.translate(x, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            repeated_words(w).cast("long").alias("n_repeat_words"))

    duplicates = _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    measured = docs.drop(*names, "_counts").withColumns({"_counts": _let(words(value), measure), "n_dup_lines": duplicates})
    return measured.select("*", *[F.col(f"_counts.{n}") for n in names if n != "n_dup_lines"]).drop("_counts")


def _features() -> dict[str, Column]:
    n = F.greatest("n_words", F.lit(1))
    return {"symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)), "duplicate_lines": F.col("n_dup_lines") / n,
            "repeated_words": F.col("n_repeat_words") / n, "word_length": F.col("word_chars") / n}


def features_of(counted: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """The features of each row, with its group as `_lang` and `_source`."""
    return counted.select(F.col(lang).alias("_lang"), F.col(source).alias("_source"),
                          *[c.cast("double").alias(f) for f, c in _features().items()])


def _own_limits() -> list[Column]:
    """Least and greatest allowed value of each feature, from the quartiles in its sketch."""
    limits = []
    for f, slack in SLACK.items():
        low, high = (F.kll_sketch_get_quantile_double(f, F.lit(q)) for q in (0.25, 0.75))
        limits += [low - REACH * (high - low) - slack, high + REACH * (high - low) + slack]
    return limits


def _leaning_on(above: Column) -> Column:
    n = F.kll_sketch_get_n_double(next(iter(SLACK)))
    return F.array(*[(n * own + HALFWAY * above[i]) / (n + HALFWAY) for i, own in enumerate(_own_limits())]).alias("limits")


def limits_by_group(valued: DataFrame) -> DataFrame:
    """The `limits` of every group in `valued`, a result of `features_of`: the least and the
    greatest allowed value of each feature in the order of SLACK."""
    by_source = materialize(valued.groupBy("_lang", "_source").agg(*[F.kll_sketch_agg_double(f).alias(f) for f in SLACK]))
    merged = [F.kll_merge_agg_double(f).alias(f) for f in SLACK]
    # An empty sketch has no quartiles.
    some = F.kll_sketch_get_n_double(next(iter(SLACK))) > 0
    corpus = by_source.agg(*merged).where(some).select(F.array(*_own_limits())).first()
    by_lang = by_source.groupBy("_lang").agg(*merged).select(
        F.col("_lang").alias("_of"), _leaning_on(F.array(*map(F.lit, corpus[0] if corpus else [0.0] * 2 * len(SLACK)))).alias("_above"))
    return by_source.join(by_lang, F.col("_lang").eqNullSafe(F.col("_of"))).select("_lang", "_source", _leaning_on(F.col("_above")))


def judge(counted: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """`counted`, a result of `add_counts`, with `base_failed` and `kept`.

    A document fails the base rules with under 50 words, or if over half its words
    repeat. Others are kept if no feature lies beyond the limits of their group.
    A null language or source is a group like any other.
    """
    counted = materialize(counted.drop("base_failed", "kept").withColumn(
        "base_failed", (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))))
    limits = limits_by_group(features_of(counted.where(~F.col("base_failed")), lang, source))
    same = F.col(lang).eqNullSafe(F.col("_lang")) & F.col(source).eqNullSafe(F.col("_source"))
    within = ~F.col("base_failed")
    for i, value in enumerate(_features().values()):
        within &= value.between(F.col("limits")[2 * i], F.col("limits")[2 * i + 1])
    return counted.join(limits, same, "left").select(*counted.columns, within.alias("kept"))
