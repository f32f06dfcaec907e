"""Language identification by unigram pieces, summed over all segmentations.

Each language has its own probabilities over the pieces of a fixed public
vocabulary. A word's probability in a language is the sum over every way to
write it as pieces, which the forward algorithm gives in one pass; a text's is
the product over its words. Probabilities are learned as expected piece counts
(the backward pass beside the forward one) over labelled documents.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.batches import WordTable, map_texts, slices

UNDETERMINED = "und"
LONGEST_RUN = 32
"""Letter runs are scored in stretches of this length, so scripts without spaces
need bounded memory; no letter is left out."""
FLOOR = 1e-7
"""Probability of a character outside the vocabulary, and least probability of a piece."""

_LETTERS = re.compile(r"[^\W\d_]{1,%d}" % LONGEST_RUN)
_BASE = 0x9E3779B97F4A7C15
_FILTER_BITS = 20

Span = tuple[int, int, np.ndarray, np.ndarray]
"""Start, end, the words that have a piece there, and those pieces."""


def words_of(text: str) -> list[str]:
    """Lower-case words between white space, punctuation included."""
    return text.lower().split()


@dataclass
class Pieces:
    """Vocabulary pieces made of letters, found by a 64-bit polynomial hash."""

    hashes: np.ndarray  # sorted
    present: np.ndarray  # whether any hash starts with these bits
    longest: int

    @classmethod
    def load(cls, model_file: str) -> Pieces:
        sp = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = {sp.id_to_piece(i) for i in range(sp.get_piece_size())}
        letters = [p for p in pieces if p.removeprefix("▁").isalpha() and p == p.lower()]
        hashes = np.unique(np.array([_hash(p) for p in letters], np.uint64))
        present = np.zeros(1 << _FILTER_BITS, bool)
        present[hashes >> np.uint64(64 - _FILTER_BITS)] = True
        return cls(hashes, present, max(map(len, letters)))

    @property
    def other(self) -> int:
        """Index that stands for a character that is no piece."""
        return len(self.hashes)

    def lattice(self, words: list[str]) -> tuple[int, list[Span]]:
        """Every piece in words of one length, each word marked at its start."""
        n, width = len(words), len(words[0]) + 1
        marked = "▁" + "▁".join(words)
        codes = np.frombuffer(marked.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(n, width)
        prefix = np.zeros((width + 1, n), np.uint64)
        for j in range(width):
            prefix[j + 1] = prefix[j] * np.uint64(_BASE) + codes[:, j]
        spans = []
        for length in range(1, min(self.longest, width) + 1):
            power = np.uint64(pow(_BASE, length, 1 << 64))
            for start in range(width - length + 1):
                wanted = prefix[start + length] - prefix[start] * power
                rows = np.flatnonzero(self.present[wanted >> np.uint64(64 - _FILTER_BITS)])
                wanted = wanted[rows]
                piece = np.minimum(np.searchsorted(self.hashes, wanted), self.other - 1)
                found = self.hashes[piece] == wanted
                rows, piece = rows[found], piece[found]
                if length == 1 and len(rows) < n:
                    every = np.full(n, self.other)
                    every[rows] = piece
                    rows, piece = np.arange(n), every
                if len(rows):
                    spans.append((start, start + length, rows, piece))
        return width, spans


def _hash(piece: str) -> int:
    value = 0
    for c in piece:
        value = (value * _BASE + ord(c)) & 0xFFFFFFFFFFFFFFFF
    return value


def _by_length(runs: list[str], most: int = 1 << 14) -> Iterator[np.ndarray]:
    """Positions of letter runs of equal length, at most `most` at a time."""
    lengths = np.fromiter(map(len, runs), np.int64, len(runs))
    order = np.argsort(lengths, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        for k in range(0, len(group), most):
            yield group[k:k + most]


def _forward(width: int, spans: list[Span], probabilities: np.ndarray, n: int) -> np.ndarray:
    forward = np.zeros((width + 1, n, probabilities.shape[1]))
    forward[0] = 1
    for start, end, rows, piece in sorted(spans, key=lambda s: s[1]):
        forward[end][rows] += forward[start][rows] * probabilities[piece]
    return forward


def _letter_runs(words: list[str]) -> tuple[list[str], np.ndarray]:
    """The runs of letters in `words`, and the word that each comes from."""
    found = [_LETTERS.findall(w) for w in words]
    return [r for runs in found for r in runs], np.repeat(np.arange(len(words)), list(map(len, found)))


def log_likelihoods(pieces: Pieces, probabilities: np.ndarray, words: list[str]) -> np.ndarray:
    """Log probability of each word's letters in each language, over all segmentations.

    `probabilities` has a row per piece and a last row for characters that are
    no piece; its columns are languages.
    """
    runs, word = _letter_runs(words)
    out = np.zeros((len(words), probabilities.shape[1]))
    for at in _by_length(runs):
        width, spans = pieces.lattice([runs[i] for i in at])
        np.add.at(out, word[at], np.log(_forward(width, spans, probabilities, len(at))[width]))
    return out


def expected_counts(pieces: Pieces, words: list[str], weights: np.ndarray) -> np.ndarray:
    """Expected uses of each piece over all segmentations of `words`, every piece
    as likely as any other, with `weights` saying how often each word occurs."""
    runs, word = _letter_runs(words)
    out = np.zeros(pieces.other + 1)
    even = np.full((pieces.other + 1, 1), 1 / (pieces.other + 1))
    even[pieces.other] = FLOOR
    for at in _by_length(runs):
        width, spans = pieces.lattice([runs[i] for i in at])
        forward = _forward(width, spans, even, len(at))[:, :, 0]
        backward = np.zeros_like(forward)
        backward[width] = 1
        for start, end, rows, piece in sorted(spans, key=lambda s: -s[0]):
            backward[start][rows] += even[piece, 0] * backward[end][rows]
        scale = weights[word[at]] / forward[width]
        for start, end, rows, piece in spans:
            used = forward[start][rows] * even[piece, 0] * backward[end][rows] * scale[rows]
            out += np.bincount(piece, used, len(out))
    return out


@dataclass
class LanguageModel:
    """Piece probabilities by language."""

    languages: list[str]
    pieces: Pieces
    probabilities: np.ndarray


def fit(docs: DataFrame, model_file: str, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn piece probabilities from every row of `docs` with a text and a language.

    Tasks return expected counts, at most one row per language and piece of the
    vocabulary, so what reaches the driver has a fixed bound per language.
    """
    labelled = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces.load(model_file)
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            seen: dict[str, dict[str, int]] = defaultdict(lambda: defaultdict(int))
            for part in slices(batch, "text"):
                for language, value in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                    counts = seen[language]
                    for word in words_of(value):
                        counts[word] += 1
            for language, counts in seen.items():
                weights = np.fromiter(counts.values(), np.float64)
                found = expected_counts(pieces, list(counts), weights)
                totals[language] = totals.get(language, 0) + found
        for language, found in totals.items():
            used = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(used)), pa.array(used), pa.array(found[used])], ["lang", "piece", "uses"])

    uses = labelled.mapInArrow(count, "lang string, piece long, uses double")
    rows = uses.groupBy("lang", "piece").agg(F.sum("uses").alias("uses")).toPandas()
    pieces = Pieces.load(model_file)
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((pieces.other + 1, len(languages)))
    counts[rows["piece"], [languages.index(x) for x in rows["lang"]]] = rows["uses"]
    shares = (counts + 0.1) / (counts + 0.1).sum(axis=0, keepdims=True)
    probabilities = np.maximum(shares, FLOOR)
    probabilities[-1] = FLOOR
    return LanguageModel(languages, pieces, probabilities)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """`docs` with `lang_pred` and `score`, the language's share of the likelihood.

    A text that is null or has no letter gets the language `und` and score 0; so
    does every text when the model has no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        m = shared.value
        table = WordTable(words_of, lambda words: log_likelihoods(m.pieces, m.probabilities, words))

        def apply(texts):
            if not m.languages:
                return [UNDETERMINED] * len(texts), [0.0] * len(texts)
            totals, _ = table.totals(texts)
            best = totals.argmax(axis=1)
            share = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
            known = [t is not None and any(c.isalpha() for c in t) for t in texts]
            return ([m.languages[b] if k else UNDETERMINED for b, k in zip(best, known)],
                    np.where(known, share, 0.0))

        return apply

    return map_texts(docs, text, "lang_pred string, score double", start)
