"""Toxicity scores over text restored from disguised spelling.

A noisy channel stands between the word meant and the word written: letters
turned into look-alike digits and signs, stretched by repetition, or set apart by
spaces and marks. Every written word is a lattice of the letters it may stand for,
and a Viterbi search finds the likeliest under a character language model of the
corpus. In a stretch of letters that stand apart, every gap may also be the end of a
word, and the corpus's common words count besides. Restored words, and their
beginnings, feed a logistic regression.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.batches import WordTable, map_texts, slices
from faultline.llm.letters import SPACE, SYMBOLS, symbol_classes
from faultline.sources.warehouse import materialize

# Letters that digits and signs are commonly written for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
              "!": "i", "|": "il", "+": "t", "€": "e"}
SUBSTITUTED, DROPPED, REPEATED, IGNORED = 1.5, 1.5, 0.5, 6.0
"""Costs, in nats, of a look-alike, of a mark between letters, of a stretched letter
and of taking a sign that looks like a letter for a mere mark."""
WIDE_GAP, UNKNOWN = 3.0, 2.0
"""Costs, in nats, among letters that stand apart: of a gap of several characters inside
a word, and of a word that is not a common one."""
COMMON = 100_000
"""At most so many words help, by their frequency, to tell where words begin among letters
that stand apart."""
NUMBERS = 8
"""So many items in a row without a letter, among letters that stand apart, are numbers."""
FEATURES = 1 << 20
MOST_FITTED = 50_000
"""Labelled documents that the regression is fitted on. Features are chosen from all, and
their weights start from the counts of the others."""

# Two or more written words in a row without two letters or digits side by side.
_APART = r"(?:(?![^\W_]{2})\S)++(?!\S)"
_STRETCH = re.compile(rf"(?<!\S){_APART}(?:\s+{_APART})+")
_GAP = re.compile(rf"(?:[^\w{re.escape(''.join(LOOKALIKES))}]|_)+")
_EDGES = " \t\n.,;:!?\"'()[]{}«»…-–—*#%&/\\|<>$_~"


@dataclass
class Channel:
    """Restores written words under a table of trigram log probabilities."""

    table: np.ndarray
    words: dict[str, float] = field(default_factory=dict)
    """Log probabilities of common words, in the order of the words."""
    chances: list = field(init=False)
    classes: bytes = field(init=False)
    begun: set[str] = field(init=False)
    """Every beginning of a common word."""

    def __post_init__(self):
        self.chances, self.classes = self.table.tolist(), symbol_classes().tobytes()
        self.begun = {word[:n] for word in self.words for n in range(len(word) + 1)} | {""}

    def restore(self, word: str) -> list[str]:
        """The likeliest words meant by `word`, an item of `written_words`, in lower case.
        A plain word stands for itself."""
        core = word.strip(_EDGES)
        if core.isalpha() and not _stretched(core):
            return [core]
        if not any(map(_may_be_letter, word)):
            return []
        if " " in word:
            meant = [w for part in _without_numbers(word.rstrip("! ")) for w in self._search_apart(part)]
        else:
            meant = [self._search(word.rstrip("!?.,;:"))]
        return [w for w in ("".join(filter(str.isalpha, m)) for m in meant) if w]

    def _search_apart(self, letters: str) -> list[str]:
        # Best path for each word begun: its cost, the part of that for the word's letters,
        # the word, and the words before. Words that begin no common one differ by their end only.
        paths = {"": (0.0, 0.0, "", None)}
        for char, run in groupby(letters + " "):
            length, found = len(list(run)), {}
            for cost, spelled, word, before in paths.values():
                if char == " ":
                    self._keep(found, (cost + WIDE_GAP * (length > 1), spelled, word, before))
                    if word:
                        whole = spelled + self._price(word, " ")
                        known = self.words.get(word)
                        self._keep(found, (cost - spelled + (whole + UNKNOWN if known is None else -known), 0.0, "", (before, word)))
                    continue
                options = [(char, 0.0)]
                if word[-1:] == char:
                    options.append(("", REPEATED))
                if not char.isalpha():
                    options.append(("", IGNORED))
                    options += [(letter, SUBSTITUTED) for letter in LOOKALIKES.get(char, "")]
                for letter, price in options:
                    more = self._price(word, letter) if letter else 0.0
                    self._keep(found, (cost + price + more, spelled + more, word + letter, before))
            paths = found
        return _listed(paths[""][3]) if "" in paths else []

    def _price(self, word: str, letter: str) -> float:
        a, b, c = [self.classes[ord(char)] for char in f"  {word[-2:]}{letter}"[-3:]]
        return -self.chances[(a * SYMBOLS + b) * SYMBOLS + c]

    def _keep(self, found: dict, path: tuple) -> None:
        word = path[2]
        key = word if word in self.begun else (word[-2:],)
        if key not in found or path[0] < found[key][0]:
            found[key] = path

    def _search(self, word: str) -> str:
        # Best cost and spelling for each pair of last symbols.
        paths = {(SPACE, SPACE): (0.0, [])}
        for char, run in groupby(word):
            length = len(list(run))
            options = [(char * length, 0.0)]
            if char.isalpha() and length > 2:
                options = [(char, REPEATED), (char * 2, REPEATED)]
            elif not char.isalpha():
                options.append(("", IGNORED if char in LOOKALIKES else DROPPED))
                options += [(letter * n, SUBSTITUTED) for letter in LOOKALIKES.get(char, "") for n in {1, min(length, 2)}]
            paths = self._extend(paths, options)
        return "".join(_listed(min(self._extend(paths, [(" ", 0.0)]).values(), key=lambda p: p[0])[1]))

    def _extend(self, paths: dict, options: list[tuple[str, float]]) -> dict:
        found = {}
        for (before, last), (cost, spelling) in paths.items():
            for letters, price in options:
                a, b, total = before, last, cost + price
                for c in [self.classes[ord(char)] for char in letters]:
                    total -= self.chances[(a * SYMBOLS + b) * SYMBOLS + c]
                    a, b = b, c
                if (a, b) not in found or total < found[a, b][0]:
                    found[a, b] = (total, (spelling, letters) if letters else spelling)
        return found


def _without_numbers(letters: str) -> list[str]:
    """The parts of a stretch of letters that stand apart, cut where numbers lie between."""
    parts, kept = [], []
    for has_letter, items in groupby(letters.split(" "), lambda item: not item or any(map(str.isalpha, item))):
        items = [*items]
        if has_letter or len(items) < NUMBERS:
            kept += items
        elif kept:
            parts, kept = [*parts, " ".join(kept)], []
    return [part for part in (*parts, " ".join(kept)) if part.strip()]


def _listed(path: tuple | None) -> list[str]:
    parts = []
    while path:
        path, last = path
        parts.append(last)
    return parts[::-1]


def _stretched(word: str) -> bool:
    return any(a == b == c for a, b, c in zip(word, word[1:], word[2:]))


def _may_be_letter(char: str) -> bool:
    return char.isalpha() or char in LOOKALIKES


def written_words(text: str) -> list[str]:
    """Lower-case words in order. Letters that stand apart from each other stay together
    as one item, with one space for a single space or mark between them and two for more."""
    text, words, at = text.lower(), [], 0
    for found in _STRETCH.finditer(text):
        words += text[at:found.start()].split()
        words.append(_GAP.sub(lambda gap: " " * min(len(gap[0]), 2), found[0]).strip())
        at = found.end()
    return words + text[at:].split()


def features_of(words: list[str]) -> tuple[int, ...]:
    """Restored words and their beginnings of four, five and six letters, hashed."""
    return tuple(zlib.crc32(f.encode("utf-8", "replace")) % FEATURES
                 for word in words for f in (word, *(f"{word[:n]}*" for n in (4, 5, 6) if len(word) > n)))


@dataclass
class ToxicityModel:
    """Weights of the selected features, and the trigrams and common words of the channel."""

    table: np.ndarray
    words: dict[str, float]
    weights: dict[int, float]
    intercept: float


class _Known(dict):
    """What `describe` says of each word, asked once per word and kept for a while."""

    def __init__(self, describe: Callable[[str], tuple[int, ...]], limit: int = 500_000):
        super().__init__()
        self.describe, self.limit = describe, limit

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= self.limit:
            self.clear()
        found = self[word] = self.describe(word)
        return found


def common_words(texts: DataFrame, most: int = COMMON) -> dict[str, float]:
    """Log probabilities of the most frequent words in the column `text`, sorted by word.

    Words as frequent as each other are taken together or not at all, so that there are
    at most `most`."""
    counts = materialize(texts.select(F.explode(F.split(F.lower("text"), r"[^\p{L}\p{N}]+")).alias("word")).where(
        "word <> ''").groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    # How many words there are of each frequency says where to stop, so only words taken are sent.
    least, taken = 1, 0
    for row in counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n")).limit(most + 1).collect():
        taken += row.words
        if taken > most:
            least = row.n + 1
            break
    found = counts.where(F.col("n") >= least).toPandas()
    return dict(sorted(zip(found["word"], np.log(found["n"] / found["n"].sum()).tolist())))


def fit(docs: DataFrame, labels: DataFrame, table: np.ndarray, text: str = "text", label: str = "toxic",
        key: str = "doc_id") -> ToxicityModel:
    """Learn from the `docs` that `labels` marks, with 1 for a toxic text and 0 for others.

    Rows with a null text or label are left out. A feature has a weight if toxic texts hold
    it more often than chance explains, in all labelled documents; by chance about one gets in.
    The regression is fitted on at most MOST_FITTED of them. Without both labels present, every text scores the share of toxic ones (a half if there are none).
    """
    marked = labels.select(F.col(key).alias("key"), F.col(label).alias("label")).dropna()
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null")
    words = common_words(texts)
    shared = docs.sparkSession.sparkContext.broadcast((table, words))

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        channel = Channel(*shared.value)
        known = _Known(lambda word: features_of(channel.restore(word)))
        counts = np.zeros((2, FEATURES + 1), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                for value, toxic in zip(part.column("text").to_pylist(), part.column("label").to_pylist()):
                    found = {FEATURES}.union(*map(known.__getitem__, set(written_words(value))))
                    counts[int(toxic == 1), np.fromiter(found, np.int64)] += 1
        used = np.flatnonzero(counts.sum(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[1, used]), pa.array(counts[0, used])],
                                         ["feature", "toxic", "clean"])

    # The last feature is in every document. Merging works alike for any number of labels.
    counts = materialize(
        texts.join(marked.hint("merge"), "key").select("text", "label")
        .mapInArrow(present, "feature long, toxic long, clean long").groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    total = counts.where(F.col("feature") == FEATURES).first()
    if total is None or not total.toxic or not total.clean:
        share = 0.5 if total is None else total.toxic / (total.toxic + total.clean)
        return ToxicityModel(table, words, {}, {0.0: -20.0, 0.5: 0.0, 1.0: 20.0}[share])
    # Twice the log likelihood ratio of a feature's own share of toxic texts and the common one.
    held, share = F.col("toxic") + F.col("clean"), total.toxic / (total.toxic + total.clean)
    surprise = sum(2 * F.col(c) * F.log(F.greatest(F.col(c), F.lit(1)) / (held * s)) for c, s in (("toxic", share), ("clean", 1 - share)))
    telling = counts.where((F.col("feature") != FEATURES) & (F.col("toxic") > held * share)
                           & (surprise > 2 * np.log(counts.count()))).orderBy("feature").toPandas()
    chosen = telling["feature"].tolist()
    odds = np.log(total.toxic / total.clean)
    outside = 1 - min(1, MOST_FITTED / (total.toxic + total.clean))
    start = np.append(outside * (np.log((telling["toxic"] + share) / (telling["clean"] + 1 - share)) - odds), odds)

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        channel, column = Channel(*shared.value), {f: i for i, f in enumerate(chosen)}
        known = _Known(lambda word: tuple(column[f] for f in features_of(channel.restore(word)) if f in column))
        for batch in batches:
            for part in slices(batch, "text"):
                counted = [[c for columns in map(known.__getitem__, written_words(value)) for c in columns]
                           for value in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("label").cast(pa.int32()), *_as_counts(counted)], ["label", "found", "times"])

    sample = marked.orderBy(F.xxhash64("key"), "key", "label").limit(MOST_FITTED)
    fitted = texts.join(F.broadcast(sample), "key").select("text", "label").mapInArrow(
        occurrences, "label int, found array<int>, times array<int>").toArrow()
    found, times = (fitted.column(c).combine_chunks() for c in ("found", "times"))
    rows = np.repeat(np.arange(len(found)), found.value_lengths().to_numpy(zero_copy_only=False))
    toxic = fitted.column("label").to_numpy() == 1
    weights = logistic_regression(rows, found.flatten().to_numpy(), times.flatten().to_numpy().astype(np.float64), toxic.astype(np.float64), start)
    return ToxicityModel(table, words, dict(zip(chosen, weights[:-1].tolist())), float(weights[-1]))


def _as_counts(lists: list[list[int]]) -> tuple[pa.Array, pa.Array]:
    """The different numbers in each list, and how often each is there."""
    counts = [Counter(numbers) for numbers in lists]
    return tuple(pa.array([[*of(c)] for c in counts], pa.list_(pa.int32())) for of in (dict.keys, dict.values))


def logistic_regression(rows: np.ndarray, columns: np.ndarray, times: np.ndarray, y: np.ndarray, start: np.ndarray,
                        ridge: float = 1.0, rounds: int = 20, steps: int = 40) -> np.ndarray:
    """Weights and, last, the intercept by Newton's method, with a ridge penalty on how far
    the weights move from `start`. A text in `rows` holds a feature in `columns` so many `times`.

    Each of the `rounds` solves for its step by at most `steps` conjugate gradients, as a
    matrix of all pairs of features would be too large.
    """
    penalty = np.append(np.full(len(start) - 1, ridge), 1e-6)

    def scores(beta: np.ndarray) -> np.ndarray:
        return np.bincount(rows, beta[columns] * times, len(y)) + beta[-1]

    def summed(values: np.ndarray, times: np.ndarray = times) -> np.ndarray:
        return np.append(np.bincount(columns, values[rows] * times, len(start) - 1), values.sum())

    beta = start.astype(np.float64)
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(scores(beta), -30, 30)))
        spread = chance * (1 - chance)
        step, left = np.zeros(len(start)), penalty * (beta - start) + summed(chance - y)
        scale = 1 / (penalty + summed(spread, times ** 2))
        along, size = scale * left, left @ (scale * left)
        enough = 1e-6 * size
        for _ in range(steps):
            if size <= enough:
                break
            curved = penalty * along + summed(spread * scores(along))
            far = size / (along @ curved)
            step, left = step + far * along, left - far * curved
            before, size = size, left @ (scale * left)
            along = scale * left + size / before * along
        beta = beta - step * min(1, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-3:
            break
    return beta


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """`docs` with `score`, the chance that a text is toxic, and `predicted`, 1 from
    one half on. A null text scores like an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        m = shared.value
        channel, weight = Channel(m.table, m.words), m.weights

        def describe(words: list[str]) -> np.ndarray:
            return np.array([[sum(weight.get(f, 0.0) for f in features_of(channel.restore(w)))] for w in words]).reshape(-1, 1)

        table = WordTable(written_words, describe)

        def apply(texts):
            totals, _ = table.totals(texts)
            chance = 1 / (1 + np.exp(-np.clip(totals[:, 0] + m.intercept, -50, 50)))
            return chance, (chance >= 0.5).astype(np.int32)

        return apply

    return map_texts(docs, text, "score double, predicted int", start)
