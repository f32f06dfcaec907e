"""Collocations against counts made one phrase at a time. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from faultline.llm import collocations

SCHEMA = "doc_id long, text string, lang string, n long, phrase string"


def slow_collocations(rows, least, longest, share, top):
    words, counts = Counter(), {}
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            found = tuple(re.findall(r"[^\x20\x09]+", piece))
            words[lang] += len(found)
            of = counts.setdefault(lang, Counter())
            of.update(found[i:i + k] for k in range(1, longest + 1) for i in range(len(found) - k + 1))
    result = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= share * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in candidates.items()):
                continue
            score, _, l, r = min((1000 * a * words[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), l, r))
        result += [(lang, n + 1, p.decode(), -a, l, r, words[lang], -score) for n, (score, a, p, l, r) in enumerate(sorted(kept)[:top])]
    return sorted(result)


def texts(seed):
    rng = random.Random(seed)
    words = ["the", "Old", "river", "boat", "a|b", "é", "ÉÀ", "x y", "\x1c", "of", "#"]
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ". ", "\n", "\r", "!", " \x85 "]) for _ in range(rng.randint(0, 60))),
             rng.choice(["en", "en", "en", "de", None, "und", ""])) for _ in range(120)]
    copies = [("New York City hall stands here today", "en")] * 40 + [("york", "en"), ("hall hall hall hall hall hall hall", "de")]
    return rows + copies + [(None, "en"), ("", None), (" \t\n", "fr"), ("w " * 5000, "de")]


@pytest.mark.parametrize(("block", "least", "share", "top"), [(6 << 20, 5, 100, 2000), (400, 3, 100, 7), (2000, 300, 80, 50)])
def test_phrases_match_plain_counts(spark, monkeypatch, block, least, share, top):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", block)
    rows = texts(least)
    table = spark.createDataFrame([(i, t, lang, i, "p") for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(3)
    found = collocations.collocations(table, least=least, subsumed_percent=share, top=top)
    assert sorted(map(tuple, found.collect())) == slow_collocations(rows, least, 5, share, top)


def test_scores_beyond_64_bits_are_exact(spark):
    n, a, l, r = 987_654_321_987_654, 123_456_789_123, 223_456_789_127, 323_456_789_129
    stripes = spark.createDataFrame([("en", b"", [b""], [n]), ("en", b"x", [b"y", b""], [a, l - a]), ("en", b"y", [b""], [r])],
                                    "lang string, prefix binary, next array<binary>, n array<long>")
    [row] = collocations.rank_phrases(stripes, 100, 100, 10).collect()
    assert (row.phrase, row.a, row.l, row.r, row.n, row.score) == ("x y", a, l, r, n, 1000 * a * n // (l * r))


def test_no_rows_give_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
