"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.sources.warehouse import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component` (its smallest node) for every node in the links (a, b).

    Links are rewired in turns until each node hangs directly under the smallest
    of its component: every node passes its smallest neighbour to its larger ones,
    then to its smaller ones. The number of links does not grow, the number of
    turns grows with the logarithm of the nodes, and the minima are taken by
    partial aggregation, so a node with very many links is no burden to one task.
    """
    links = materialize(_downward(links))
    state = _state(links)
    while True:
        links = materialize(_to_smaller(_to_larger(links)))
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.join(links.select(F.col("a").alias("node")), "node", "left_anti"))


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node `a` to its smaller node `b`."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def _to_larger(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    larger = links.select(F.col("b").alias("a"), F.col("a").alias("v"))
    return _downward(larger.join(least, "a").select(F.col("v").alias("a"), F.col("m").alias("b")))


def _to_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _downward(moved.union(least.select("a", F.col("m").alias("b"))))
