"""The prefix trie of conversations: which ones begin alike, and what sharing their
beginnings saves.

A node is a sequence of first turns. Its key is a sum of hashes, one for each turn in its
place, so a long conversation gets its keys in parts of bounded length.

Figures over whole subtrees are added up by centroid decomposition. The centroid of a
component is the lowest node that still has half of the component's rows below it. What
lies below is added up and credited to the centroid and every node from there to the
component's top; without the centroid, the component falls into parts of at most half the
rows. So a chain of a million turns takes twenty rounds instead of a million. Components
that have become small are finished in one task each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.mixing import word_count
from faultline.llm.storage import stored
from faultline.operators.windows import number_in_order, occurrence_number

PART = 256
"""Turns of a conversation, or ends of conversations at one node, handled at once."""
SMALL = 512
"""Rows of a component that one task finishes."""
ROOT = hashlib.md5(b"").digest()
SUMS = ("_s0", "_s1", "_s2", "_s3")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn",
                       role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation and node on its way down: `conv_id`, `depth`, `node`,
    `parent`, `words` (in the node's last text) and `length` (turns of the conversation)."""
    said = [F.coalesce(F.col(c), F.lit("")) for c in (role, text)]
    # Turns are told apart by 128 bits. The order of turns with equal numbers is fixed, too.
    narrow = turns.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("conv_id"), F.coalesce(F.col(turn).cast("long"), F.lit(-(1 << 63))).alias("_turn"),
        F.struct(F.xxhash64(F.lit(0), *said), F.xxhash64(F.lit(1), *said)).alias("_said"), word_count(text).alias("words"))
    placed = occurrence_number(narrow, "conv_id", "_turn", "_said", name="depth", block=PART)
    hashes = [F.shiftrightunsigned(F.xxhash64(F.lit(i), "depth", "_said"), 32).alias(f"_h{i}") for i in range(len(SUMS))]
    placed = stored(placed.select("conv_id", "depth", "words", F.floor((F.col("depth") - 1) / PART).alias("_part"), *hashes))

    by_part = placed.groupBy("conv_id", "_part").agg(F.count(F.lit(1)).alias("_n"), *[F.sum(f"_h{i}").alias(s) for i, s in enumerate(SUMS)])
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = by_part.select("conv_id", "_part", F.sum("_n").over(whole).alias("length"), *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(s) for s in SUMS])
    so_far = Window.partitionBy("conv_id", "_part").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.withColumns({f"_t{i}": F.sum(f"_h{i}").over(so_far) for i in range(len(SUMS))}).join(parts, ["conv_id", "_part"])

    def node(depth: Column, sums: list[Column]) -> Column:
        return F.when(depth == 0, F.lit(ROOT)).otherwise(F.unhex(F.md5(F.concat_ws(",", depth, *sums).cast("binary"))))

    here = [F.col(s) + F.col(f"_t{i}") for i, s in enumerate(SUMS)]
    below_root = summed.select("conv_id", "depth", node(F.col("depth"), here).alias("node"), node(
        F.col("depth") - 1, [total - F.col(f"_h{i}") for i, total in enumerate(here)]).alias("parent"), "words", "length")
    lengths = by_part.select("conv_id", F.col("_n").alias("length"))
    if conversations is not None:
        lengths = lengths.unionByName(conversations.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("length")))
    at_root = lengths.groupBy("conv_id").agg(F.sum("length").alias("length")).select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"),
        F.lit(0).cast("long").alias("words"), "length")
    return below_root.unionByName(at_root)


def end_digests(paths: DataFrame) -> DataFrame:
    """`node` and `ends_sha256`: the SHA-256 of the ids of conversations that end there,
    in ascending order and joined by commas.

    The ids are joined in parts and the parts hashed one after the other, so no node's
    ids are ever in one place."""
    ends = number_in_order(paths.where("depth = length").select("node", "conv_id"), F.col("node"), F.col("conv_id"), name="_place")
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string"))
    parts = ends.groupBy("node", F.floor(F.col("_place") / PART).alias("_part")).agg(F.array_join(ids, ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, found = None, None
        for batch in batches:
            done = []
            for at, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if at == node:
                    found.update(b"," + ids.encode())
                    continue
                if found:
                    done.append((node, found.hexdigest()))
                node, found = at, hashlib.sha256(ids.encode())
            yield _rows(done)
        yield _rows([(node, found.hexdigest())] if found else [])

    def _rows(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], ["node", "ends_sha256"])

    return parts.repartition("node").sortWithinPartitions("node", "_part").select("node", "ids").mapInArrow(digest, "node binary, ends_sha256 string")


def sum_over_subtrees(nodes: DataFrame, paths: DataFrame, values: tuple[str, ...], small: int = SMALL) -> DataFrame:
    """`node` and the `values` of each node summed over its subtree.

    `nodes` has one row per `node` with its `parent`, its `conv_id` (any conversation on
    it), its `depth` and `size`, the rows of `paths` at it and below.
    """
    live = nodes.select("node", "parent", "conv_id", "depth", "size", F.lit(ROOT).alias("top"), *values)
    finished, credited = [], []
    while True:
        tops = live.where((F.col("node") == F.col("top")) & (F.col("size") > small)).select("top", F.col("size").alias("_total"))
        if tops.isEmpty():
            finished.append(live)
            break
        tops = stored(tops)
        finished.append(live.join(tops, "top", "left_anti"))
        live = live.join(tops, "top")
        # Nodes with at least half of a component below them lie on one way down from its top.
        way = stored(live.where(2 * F.col("size") >= F.col("_total")).select("top", "node", "depth", "size"))
        centroids = stored(way.groupBy("top").agg(F.max_by(F.struct("node", "size", "depth"), "depth").alias("c")).select(
            "top", F.col("c.node").alias("_centroid"), F.col("c.size").alias("_size"), F.col("c.depth").alias("_depth")))
        # Conversations through a centroid, and the node that each goes on to.
        through = paths.join(centroids.select("top", "_centroid"), F.col("parent") == F.col("_centroid")).select("top", "conv_id", F.col("node").alias("_child"))
        split = live.join(centroids, "top").join(through, ["top", "conv_id"], "left")
        child = F.when(F.col("depth") > F.col("_depth"), F.col("_child"))
        above = (2 * F.col("size") >= F.col("_total")) & child.isNull()
        split = stored(split.select(
            "node", "parent", "conv_id", "depth", (F.col("size") - F.when(above, F.col("_size")).otherwise(0)).alias("size"),
            "top", child.alias("_child"), (F.col("node") == F.col("_centroid")).alias("_is_centroid"), *values))
        totals = split.where("_is_centroid or _child is not null").groupBy("top").agg(*[F.sum(v).alias(v) for v in values])
        credited.append(way.select("top", "node").join(totals, "top").select("node", *values))
        live = split.where("not _is_centroid").withColumn("top", F.coalesce("_child", "top")).drop("_child", "_is_centroid")
    rest = reduce(DataFrame.unionByName, [part.select("node", "parent", "top", "size", *values) for part in finished])
    groups = max(1, nodes.count() // small)
    schema = "node binary, " + ", ".join(f"{v} long" for v in values)
    local = rest.groupBy(F.pmod(F.xxhash64("top"), F.lit(groups)).alias("_group")).applyInArrow(lambda table: _finish(table, values), schema)
    return reduce(DataFrame.unionByName, credited, local).groupBy("node").agg(*[F.sum(v).alias(v) for v in values])


def _finish(table: pa.Table, values: tuple[str, ...]) -> pa.Table:
    """Sums over the subtrees of whole components, by the same decomposition."""
    nodes, parents, tops, size = (table.column(c).to_pylist() for c in ("node", "parent", "top", "size"))
    own = [*zip(*(table.column(v).to_pylist() for v in values))]
    place = {node: i for i, node in enumerate(nodes)}
    children: list[list[int]] = [[] for _ in nodes]
    waiting = []
    for i, (node, parent, top) in enumerate(zip(nodes, parents, tops)):
        (waiting if node == top else children[place[parent]]).append(i)
    sums = [[0] * len(values) for _ in nodes]
    while waiting:
        top = waiting.pop()
        way = [top]
        while heavy := [c for c in children[way[-1]] if 2 * size[c] >= size[top]]:
            way += heavy
        centroid, below = way[-1], [way[-1]]
        for i in below:
            below += children[i]
        total = [*map(sum, zip(*(own[i] for i in below)))]
        for i in way:
            sums[i] = [a + b for a, b in zip(sums[i], total)]
        waiting += children[centroid]
        if centroid != top:
            children[way[-2]].remove(centroid)
            for i in way[:-1]:
                size[i] -= size[centroid]
            waiting.append(top)
    return pa.table([table.column("node"), *[pa.array(column, pa.int64()) for column in zip(*sums)]], names=["node", *values])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text", small: int = SMALL) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included: `conv_id` (its
    smallest conversation), `depth`, `parent_conv_id`, `n_convs`, `n_children`, `n_leaves`
    (nodes without children in its subtree), `saved_tokens` (words that conversations after
    the first share, summed over its subtree) and `ends_sha256` (see `end_digests`).

    Turns stand in the order of their numbers, null first. A null role or text is empty. Turns
    without a conversation id are left out; repeated rows are turns of their own.
    `conversations` may name further ids, whose conversations have no turns. Without any
    conversation the result has no rows. Other columns are not read.
    """
    paths = stored(conversation_paths(turns, conversations, key, turn, role, text))
    nodes = stored(paths.groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.max("words").alias("words"), F.sum(F.col("length") - F.col("depth") + 1).alias("size")))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tree = stored(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))).withColumns(
        {"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("words")}))
    sums = sum_over_subtrees(tree, paths, ("n_leaves", "saved_tokens"), small)
    return tree.drop("n_leaves", "saved_tokens").join(parents, "parent", "left").join(sums, "node").join(end_digests(paths), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
