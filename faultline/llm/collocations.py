"""Phrases whose words stand together more often than chance, per language.

Counts are kept as stripes: every prefix has a counter of the words that follow it.
Stripes of the same prefix are merged by adding their counters, and one merged set of
stripes answers all questions. An entry is the count of a longer phrase, the sum of a
stripe is the count of its prefix, and the greatest entries say whether a phrase
occurs outside a longer one.

Most word sequences are rare, and their stripes would outgrow the text. So words and pairs
are first counted by hash, then longer sequences of frequent pairs. This can only count
too many: what it finds below the least count is rare for sure. Every block of text gets
back the frequent hashes that occur in it, and only their real words are put into
stripes. No step needs a table of all frequent words in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.storage import stored

BLOCK_BYTES = 6 << 20
"""Text that is counted at once; a longer text is a block of its own."""
UNDETERMINED = "und"
"""Language of texts without one."""
REST = b""
"""Entry of a stripe for the end of a piece of text and for all rare words after the prefix."""

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + _BREAKS, b"abcdefghijklmnopqrstuvwxyz" + b"." * len(_BREAKS))

STRIPES = "lang string, prefix binary, next array<binary>, n array<long>"
BUNDLES = "block long, part long, stripes binary"
"""Stripes on their way to others of the same prefixes travel as one compressed table for each part."""


def in_blocks(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The texts as `block`, `lang` and `text` (bytes), a few megabytes to a block."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, filled = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            ends = filled + np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False), dtype=np.int64)
            filled = int(ends[-1]) if len(ends) else filled
            yield pa.RecordBatch.from_arrays([pa.array(first + ends // BLOCK_BYTES), *batch.columns], ["block", "lang", "text"])

    source = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNDETERMINED)).alias("lang"),
                         F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    return source.mapInArrow(number, "block long, lang string, text binary")


class _Numbers(dict):
    """Numbers a language's words in order of appearance, after those already in `known`."""

    def __init__(self, known: list[tuple[str, bytes]], lang: str):
        super().__init__({b".": 0})
        self.known, self.lang = known, lang

    def __missing__(self, word: bytes) -> int:
        n = self[word] = len(self.known)
        self.known.append((self.lang, word))
        return n


class Sequence:
    """The words of one block of texts as numbers, 0 wherever a piece of text ends."""

    def __init__(self, table: pa.Table, longest: int):
        by_lang: dict[str, list[bytes]] = {}
        for lang, value in zip(table.column("lang").to_pylist(), table.column("text").to_pylist()):
            by_lang.setdefault(lang, []).append(value)
        self.block, self.words, parts = table.column("block")[0].as_py(), [("", REST)], []
        for lang, values in by_lang.items():
            number = _Numbers(self.words, lang)
            written = b".".join(values).translate(_LOWER).replace(b".", b" . ").split()
            parts += [np.fromiter(map(number.__getitem__, written), np.int64, len(written)), np.zeros(1, np.int64)]
        self.codes = np.concatenate([*parts, np.zeros(longest, np.int64)])
        self.hashes = np.array([xxhash.xxh64_intdigest(word, xxhash.xxh32_intdigest(lang)) for lang, word in self.words], np.uint64)

    def further(self, at: np.ndarray, hashes: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the `size` words from each place `at`, from the hashes of all but the last."""
        found = hashes * np.uint64(0x9E3779B97F4A7C15) + self.hashes[self.codes[at + size - 1]]
        return (found ^ found >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Places where two words follow each other, and the hashes of the pairs."""
        at = np.flatnonzero((self.codes[:-1] > 0) & (self.codes[1:] > 0))
        return at, self.further(at, self.hashes[self.codes[at]], 2)


def _shares(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """The range of hash values, out of `ranges` alike ones, that each hash lies in."""
    return (hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)


def _low(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(0xFFFFFFFF)).astype("<u4")


class Frequent:
    """The frequent hashes that a block was sent, out of `ranges` ranges."""

    def __init__(self, table: pa.Table, ranges: int):
        self.ranges = ranges
        self.known = np.sort(np.concatenate([np.zeros(1, np.uint64), *(
            np.frombuffer(held, "<u4").astype(np.uint64) | np.uint64(share << 32)
            for share, held in zip(table.column("share").to_pylist(), table.column("hashes").to_pylist()))]))

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        sought = _shares(hashes, self.ranges) << np.uint64(32) | _low(hashes)
        return self.known[np.minimum(np.searchsorted(self.known, sought), len(self.known) - 1)] == sought


def _by_share(block: int, hashes: np.ndarray, counts: np.ndarray, ranges: int) -> pa.Table:
    order = np.argsort(hashes)
    hashes, counts = hashes[order], counts[order]
    edges = np.searchsorted(_shares(hashes, ranges), np.arange(ranges + 1))
    low = _low(hashes)
    rows = [(k, low[a:b].tobytes(), counts[a:b].tobytes()) for k, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
    share, held, times = zip(*rows) if rows else ((), (), ())
    return pa.table({"block": pa.array([block] * len(rows), pa.int64()), "share": pa.array(share, pa.int32()),
                     "hashes": pa.array(held, pa.binary()), "counts": pa.array(times, pa.binary())})


COUNTED = "block long, share int, hashes binary, counts binary"
FREQUENT = "block long, share int, hashes binary"


def _kind(least: int) -> type:
    """Counts are only compared with `least`, so a block's own need not go beyond it."""
    return np.uint8 if least < 256 else np.uint32


def count_pairs(blocks: DataFrame, ranges: int, least: int) -> DataFrame:
    """How often every block holds each word and each pair of words, by hash."""

    def count(table: pa.Table) -> pa.Table:
        found = Sequence(table, 1)
        pairs, many = np.unique(found.pairs()[1], return_counts=True)
        counts = np.concatenate([np.bincount(found.codes, minlength=len(found.words))[1:], many])
        return _by_share(found.block, np.concatenate([found.hashes[1:], pairs]), np.minimum(counts, least).astype(_kind(least)), ranges)

    return blocks.groupBy("block").applyInArrow(count, COUNTED)


def count_longer(blocks: DataFrame, frequent: DataFrame, ranges: int, least: int, longest: int) -> DataFrame:
    """How often every block holds each sequence of three to `longest` words in which all
    pairs are frequent, by hash."""

    def count(texts: pa.Table, kept: pa.Table) -> pa.Table:
        if not len(texts) or not len(kept):
            return _by_share(0, np.zeros(0, np.uint64), np.zeros(0, _kind(least)), ranges)
        found, is_frequent = Sequence(texts, longest), Frequent(kept, ranges)
        at, hashes = found.pairs()
        common = is_frequent(hashes)
        at, hashes = at[common], hashes[common]
        linked = np.zeros(len(found.codes), bool)
        linked[at] = True
        parts = []
        for size in range(3, longest + 1):
            on = linked[at + size - 2]
            at, hashes = at[on], found.further(at[on], hashes[on], size)
            parts.append(hashes)
        held, counts = np.unique(np.concatenate([*parts, np.zeros(0, np.uint64)]), return_counts=True)
        return _by_share(found.block, held, np.minimum(counts, least).astype(_kind(least)), ranges)

    return blocks.groupBy("block").cogroup(frequent.groupBy("block")).applyInArrow(count, COUNTED)


def frequent_hashes(counted: DataFrame, least: int) -> DataFrame:
    """Of each block's hashes those that all blocks together hold at least `least` times."""

    def compare(table: pa.Table) -> pa.Table:
        held = [np.frombuffer(h, "<u4") for h in table.column("hashes").to_pylist()]
        counts = np.concatenate([np.frombuffer(c, _kind(least)) for c in table.column("counts").to_pylist()])
        _, place = np.unique(np.concatenate(held), return_inverse=True)
        enough = (np.bincount(place, counts) >= least)[place]
        kept = [h[e].tobytes() for h, e in zip(held, np.split(enough, np.cumsum([*map(len, held)])[:-1]))]
        return pa.table({"block": table.column("block"), "share": table.column("share"), "hashes": pa.array(kept, pa.binary())})

    return counted.groupBy("share").applyInArrow(compare, FREQUENT).where("length(hashes) > 0")


def count_stripes(blocks: DataFrame, frequent: DataFrame, ranges: int, longest: int, parts: int) -> DataFrame:
    """Every block's stripes for prefixes of up to `longest` - 1 words whose hash is frequent,
    in `parts` bundles. The empty prefix has the number of all words."""

    def count(texts: pa.Table, kept: pa.Table) -> pa.Table:
        found, is_frequent = Sequence(texts, longest), Frequent(kept, ranges)
        codes = found.codes
        words = pa.array([word for _, word in found.words], pa.binary())
        langs = pa.array([lang for lang, _ in found.words])
        often = is_frequent(found.hashes)
        often[0] = False
        at = np.flatnonzero(often[codes])
        prefix, hashes = codes[at], found.hashes[codes[at]]
        stripes = [_all_words(found)]
        for size in range(1, longest):
            hashes = found.further(at, hashes, size + 1)
            after = np.where(is_frequent(hashes), codes[at + size], 0)
            entries, first, place, n = np.unique(prefix * len(words) + after, return_index=True, return_inverse=True, return_counts=True)
            starts = np.flatnonzero(np.diff(entries // len(words), prepend=-1))
            heads = at[first[starts]]
            text = pc.binary_join_element_wise(*[words.take(pa.array(codes[heads + k])) for k in range(size)], b" ")
            ends = pa.array(np.append(starts, len(entries)).astype(np.int32))
            stripes.append([langs.take(pa.array(codes[heads])), text, pa.ListArray.from_arrays(ends, words.take(pa.array(entries % len(words)))),
                          pa.ListArray.from_arrays(ends, pa.array(n.astype(np.int64)))])
            on = after > 0
            at, prefix, hashes = at[on], place[on], hashes[on]
        columns = [pa.concat_arrays(c) for c in zip(*stripes)]
        return _bundled(pa.table(columns, names=["lang", "prefix", "next", "n"]), found.block, parts)

    return blocks.groupBy("block").cogroup(frequent.groupBy("block")).applyInArrow(count, BUNDLES)


def _bundled(stripes: pa.Table, block: int, parts: int) -> pa.Table:
    """`stripes` dealt by their prefixes to `parts` bundles."""
    part = np.fromiter(map(xxhash.xxh64_intdigest, stripes.column("prefix").to_pylist()), np.uint64, len(stripes)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    stripes, numbers = stripes.take(pa.array(order)), part[order]
    edges = [*np.flatnonzero(np.diff(numbers, prepend=-1.0)).tolist(), len(numbers)]
    held = []
    for start, end in zip(edges, edges[1:]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, stripes.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as bundle:
            bundle.write_table(stripes.slice(start, end - start).combine_chunks())
        held.append(sink.getvalue().to_pybytes())
    return pa.table({"block": pa.array([block] * len(held), pa.int64()), "part": pa.array(numbers[edges[:-1]].astype(np.int64)),
                     "stripes": pa.array(held, pa.binary())})


def _all_words(found: Sequence) -> list[pa.Array]:
    """Stripes of the empty prefix: the number of all words in each language."""
    totals: dict[str, int] = {}
    for (lang, _), n in zip(found.words[1:], np.bincount(found.codes, minlength=len(found.words))[1:].tolist()):
        totals[lang] = totals.get(lang, 0) + n
    return [pa.array([*totals], pa.string()), pa.array([b""] * len(totals), pa.binary()),
            pa.array([[REST]] * len(totals), pa.list_(pa.binary())), pa.array([[n] for n in totals.values()], pa.list_(pa.int64()))]


def merge_stripes(bundles: DataFrame, groups: int, least: int) -> DataFrame:
    """One stripe for every prefix found at least `least` times, its counters added up.

    Stripes of a common prefix come from every block. They are added in two steps, at
    first in several places for each part, so that no task gets all of them.
    """
    partly = bundles.groupBy("part", F.pmod(F.xxhash64("block"), F.lit(isqrt(groups) + 1)).alias("_place")).applyInArrow(
        lambda table: _bundled(_added(table, 0), table.column("block")[0].as_py(), groups), BUNDLES)
    return partly.groupBy("part").applyInArrow(lambda table: _added(table, least), STRIPES)


def _added(bundles: pa.Table, least: int) -> pa.Table:
    """Stripes with one row per language and prefix. From `least` on, entries below it
    go to the rest, and rare prefixes are left out."""
    table = pa.concat_tables(pa.ipc.open_stream(held).read_all() for held in bundles.column("stripes").to_pylist()).combine_chunks()
    row = pc.list_parent_indices(table.column("next"))
    entries = pa.table({"lang": table.column("lang").take(row), "prefix": table.column("prefix").take(row),
                        "next": pc.list_flatten(table.column("next")), "n": pc.list_flatten(table.column("n"))})
    keys = ["lang", "prefix", "next"]
    entries = entries.group_by(keys).aggregate([("n", "sum")]).rename_columns([*keys, "n"])
    if least:
        common = pc.greater_equal(entries.column("n"), least)
        entries = entries.set_column(2, "next", pc.if_else(common, entries.column("next"), pa.scalar(REST, pa.binary())))
    merged = entries.group_by(keys[:2]).aggregate([("next", "list"), ("n", "list"), ("n", "sum")])
    if least:
        merged = merged.filter(pc.or_(pc.greater_equal(merged.column("n_sum"), least), pc.equal(merged.column("prefix"), b"")))
    return merged.select(["lang", "prefix", "next_list", "n_list"]).rename_columns(["lang", "prefix", "next", "n"])


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, longest: int = 5,
                 subsumed_percent: int = 100, top: int = 2000) -> DataFrame:
    """The `top` phrases of every language: `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n`, `score`.

    Texts are cut at line ends and at . , ; : ! ? and then into words at spaces and tabs,
    with A-Z in lower case. A phrase has two to `longest` words and occurs at least
    `least` times (`a`). It is left out if a longer such phrase contains it and occurs at
    least `subsumed_percent` per cent as often. Its score is 1000 a n / (l r), rounded
    down: `n` counts the language's words, `l` and `r` the two parts of the phrase at the
    cut that scores lowest, the first such one. Order is by score, then `a`, both
    descending, then by phrase.

    A null text is empty, a null language is "und". Repeated rows count each time. Other
    columns are not read. Without frequent phrases the result has no rows.
    """
    blocks = stored(in_blocks(docs, text, lang))
    number = blocks.select("block").distinct().count()
    ranges = min(max(number, 8), 1 << 14)
    frequent = stored(frequent_hashes(count_pairs(blocks, ranges, least), least))
    longer = frequent_hashes(count_longer(blocks, frequent, ranges, least, longest), least)
    groups = max(number, 8)
    bundles = count_stripes(blocks, frequent.union(longer), ranges, longest, isqrt(groups) + 1)
    stripes = stored(merge_stripes(bundles, groups, least))
    return rank_phrases(stripes, least, subsumed_percent, top)


def rank_phrases(stripes: DataFrame, least: int, subsumed_percent: int, top: int) -> DataFrame:
    """The phrases that `collocations` returns, from merged stripes."""
    parts = stripes.select("lang", F.col("prefix").cast("string").alias("part"), F.aggregate("n", F.lit(0).cast("long"), lambda a, b: a + b).alias("f"))
    entries = stripes.select("lang", "prefix", F.explode(F.arrays_zip("next", "n")).alias("e")).where(
        (F.length("e.next") > 0) & (F.col("e.n") >= least))
    phrases = entries.select("lang", F.concat_ws(" ", F.col("prefix").cast("string"), F.col("e.next").cast("string")).alias("phrase"),
                             F.col("e.n").alias("a")).withColumn("words", F.split("phrase", " "))
    size = F.size("words")

    def joined(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    # A phrase within a much longer one lies within one that is a word longer and no rarer.
    inner = phrases.where(size > 2).select("lang", "a", F.explode(F.array(joined(1, size - 1), joined(2, size - 1))).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    free = phrases.join(longer, ["lang", "phrase"], "left").where(
        F.col("most").isNull() | (100 * F.col("most") < subsumed_percent * F.col("a")))
    cuts = free.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", joined(1, F.col("k")).alias("left"), joined(F.col("k") + 1, size - F.col("k")).alias("right"))
    scored = cuts.join(parts.select("lang", F.col("part").alias("left"), F.col("f").alias("l")), ["lang", "left"]).join(
        parts.select("lang", F.col("part").alias("right"), F.col("f").alias("r")), ["lang", "right"]).join(
        parts.where("part = ''").select("lang", F.col("f").alias("n")), "lang")
    # Products of three counts pass 64 bits, so they are decimals without a fraction.
    exact = "(1000BD * cast(a as decimal(17,0)) * cast(n as decimal(17,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))"
    lowest = scored.withColumn("score", F.expr(exact)).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").alias("score"))
