"""Mixes of made-up sources against their targets."""

from __future__ import annotations

import random
from collections import defaultdict
from fractions import Fraction

import pytest

from faultline.llm import mixing

SCHEMA = "doc_id long, text string, source string, size long, copies string"


def slow_targets(sizes, percent, most, weights):
    """Shares the whole by weight and hands round the excess until no source is over its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, left = {}, Fraction(sum(sizes.values()) * percent, 100)
    while free := [s for s in names if s not in full]:
        share = left / sum(weight[s] for s in free)
        over = [s for s in free if share * weight[s] > most * sizes[s]]
        if not over:
            return {**full, **{s: share * weight[s] for s in free}}
        full |= {s: Fraction(most * sizes[s]) for s in over}
        left = Fraction(sum(sizes.values()) * percent, 100) - sum(full.values())
    return full


def documents(seed):
    rng = random.Random(seed)
    names = [None, "", "a", "b", "é", "z", "hot"]
    rows = [(i, "wörd\t" * min(int(rng.paretovariate(1)), 3000), "hot" if rng.random() < 0.4 else rng.choice(names), 7, "x") for i in range(900)]
    return [*rows, (None, None, "nothing", 1, None), (901, " \n", "nothing", None, None), rows[3], rows[3]]


@pytest.mark.parametrize(("seed", "percent"), [(1, 150), (2, 150), (3, 40), (4, 200)])
def test_every_source_comes_near_its_target(spark, seed, percent):
    rows = documents(seed)
    sizes = defaultdict(int)
    for _, text, source, _, _ in rows:
        sizes[source] += len((text or "").split())
    table = spark.createDataFrame(rows, SCHEMA)
    found = mixing.mix_sources(table.repartition(3), percent=percent).collect()
    assert sorted(r.doc_id for r in found if r.doc_id is not None) == sorted(r[0] for r in rows if r[0] is not None) and len(found) == len(rows)
    targets, taken, largest = slow_targets(sizes, percent, 2, (3, 1, 2)), defaultdict(int), defaultdict(int)
    for r in found:
        assert r.source_size == sizes[r.source] and abs(r.target - targets[r.source]) < 1e-6 and 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
        largest[r.source] = max(largest[r.source], r.size)
    for source, target in targets.items():
        assert abs(taken[source] - target) <= largest[source] + 1
    again = mixing.mix_sources(table.repartition(7), percent=percent)
    assert sorted(map(str, again.collect())) == sorted(map(str, found))
    assert mixing.repeat_documents(again).count() == sum(r.copies for r in found)


def test_no_documents_give_an_empty_mix(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
