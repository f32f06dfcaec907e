"""Walking the service network from its root to every exchange and customer.

Ways up are doubled from join to join, so the number of joins grows with the logarithm
of the depth, and circles come to light instead of going on forever. Only inner nodes
take part; exchanges and customers, by far the most nodes, are attached to their regions
by one ordinary join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.sources.warehouse import materialize

NETWORK_ROOT = "United Kingdom"
NO_REGION = "No region"

NODE = ("node_kind", "node_id")
UP = ("up_kind", "up_id")


def _climb(edges: DataFrame) -> DataFrame:
    """Every way up from every node: `edges` with `depth` and `path` from the way's upper
    end, and the node where it goes on (`up_kind`, `up_id`, NULL at a root).

    Each turn doubles the ways by joining them to those of the node where they go on. A
    turn that brings no further node to its end leaves only nodes in or below a circle.
    """
    up = F.col("parent_id").isNotNull()
    ways = materialize(edges.select(*NODE, "parent_id", F.when(up, F.col("parent_kind")).alias("up_kind"), F.col("parent_id").alias("up_id"),
                                    up.cast("bigint").alias("depth"), F.col("node_id").alias("path")))
    before, left = None, _open_nodes(ways).count()
    while left and left != before:
        above = ways.select(*[F.col(n).alias(u) for n, u in zip(NODE, UP)], *[F.col(u).alias(f"next_{u}") for u in UP],
                            F.col("depth").alias("more"), F.col("path").alias("start"))
        longer = ways.where("up_id is not null").join(above, [*UP]).select(
            *NODE, "parent_id", *[F.col(f"next_{u}").alias(u) for u in UP],
            (F.col("depth") + F.col("more")).alias("depth"), F.concat("start", F.lit(" / "), "path").alias("path"))
        ways = materialize(ways.where("up_id is null").unionByName(longer))
        before, left = left, _open_nodes(ways).count()
    return ways


def _open_nodes(ways: DataFrame) -> DataFrame:
    return ways.where("up_id is not null").select(*NODE).distinct()


def walk_down(edges: DataFrame) -> DataFrame:
    """Every node reachable from a root, with its depth (roots are 0) and the path
    of node ids from its root. `edges` has parent_kind, parent_id, node_kind and
    node_id; a node is known by its kind and id together, and rows with a NULL
    parent_id are the roots.

    A tree of a thousand levels takes ten joins. Nodes that no root leads to are left
    out; `nodes_in_circles` names those that are their own ancestors."""
    return _climb(edges).where("up_id is null").select("node_id", "node_kind", "parent_id", "depth", "path")


def nodes_in_circles(edges: DataFrame) -> DataFrame:
    """`node_kind` and `node_id` of the nodes that are their own ancestors, once each.

    `edges` is as for `walk_down`. What hangs below a circle is not part of it."""
    stuck = materialize(_open_nodes(_climb(edges)))
    steps, nodes = 1, stuck.count()
    jumps = edges.select(*NODE, *[F.col(c).alias(u) for c, u in zip(("parent_kind", "parent_id"), UP)]).join(
        stuck, [*NODE], "left_semi").join(stuck.toDF(*UP), [*UP], "left_semi").distinct()
    # As many steps as there are nodes lead from anywhere into a circle, and to all of it.
    while steps < nodes:
        jumps = materialize(jumps)
        on = jumps.select(*[F.col(n).alias(u) for n, u in zip(NODE, UP)], *[F.col(u).alias(f"next_{u}") for u in UP])
        jumps, steps = jumps.join(on, [*UP]).select(*NODE, *[F.col(f"next_{u}").alias(u) for u in UP]).distinct(), 2 * steps
    return jumps.select(*UP).distinct().toDF(*NODE)


def network_hierarchy(exchanges: DataFrame, customers: DataFrame, root: str = NETWORK_ROOT) -> DataFrame:
    """The network from the root over its regions (as found on exchanges and
    customers, text compared exactly) to exchanges and customers.

    Those without a region hang under a node of their own kind, 'unassigned'.
    Repeated rows give one node.
    """
    leaves = exchanges.select("region", F.lit("exchange").alias("kind"), F.col("exchange_id").alias("leaf")).unionByName(
        customers.select("region", F.lit("customer").alias("kind"), F.col("customer_id").alias("leaf"))).distinct()
    region_id, region_kind = F.coalesce("region", F.lit(NO_REGION)), F.when(F.col("region").isNull(), "unassigned").otherwise("region")
    regions = leaves.select("region").distinct().select(
        F.lit("network").alias("parent_kind"), F.lit(root).alias("parent_id"), region_kind.alias("node_kind"), region_id.alias("node_id"))
    top = exchanges.sparkSession.createDataFrame(
        [(None, None, "network", root)], "parent_kind string, parent_id string, node_kind string, node_id string")
    inner = walk_down(materialize(top.unionByName(regions)))
    attached = leaves.withColumns({"node_id": region_id, "node_kind": region_kind}).join(
        inner.select("node_id", "node_kind", "depth", "path"), ["node_id", "node_kind"])
    return inner.unionByName(attached.select(
        F.col("leaf").alias("node_id"), F.col("kind").alias("node_kind"), F.col("node_id").alias("parent_id"),
        (F.col("depth") + 1).alias("depth"), F.concat("path", F.lit(" / "), F.col("leaf")).alias("path")))


NETWORK_HIERARCHY_DUCKDB = """
WITH leaves AS (
  SELECT DISTINCT region, 'exchange' AS kind, exchange_id AS leaf FROM dim_exchanges
  UNION ALL SELECT DISTINCT region, 'customer', customer_id FROM dim_customers)
SELECT 'United Kingdom' AS node_id, 'network' AS node_kind, CAST(NULL AS VARCHAR) AS parent_id,
       CAST(0 AS BIGINT) AS depth, 'United Kingdom' AS path
UNION ALL SELECT DISTINCT coalesce(region, 'No region'), CASE WHEN region IS NULL THEN 'unassigned' ELSE 'region' END,
       'United Kingdom', 1, 'United Kingdom / ' || coalesce(region, 'No region') FROM leaves
UNION ALL SELECT leaf, kind, coalesce(region, 'No region'), 2,
       'United Kingdom / ' || coalesce(region, 'No region') || ' / ' || leaf FROM leaves"""
