"""The prefix tree of conversations, found from its leaves up by truncation peeling.

A node is a distinct sequence of first turns; its members are the conversations that begin with it.
Equal conversations are merged first. Then, from the greatest depth up, the conversations that end
at a depth join the nodes that survive from below; each loses its last turn, and those that have
become equal are merged. One such pass finds every node, and its counts and sums on the way.

A tail that no other conversation shares is a chain of nodes without anything to merge. Such tails
are recognised at depths 8, 16, 32 and so on and leave at once, so the number of merges follows
the deepest turn that different conversations share, not the longest conversation. A first turn
that most conversations share is merged by partial aggregation, and its node's children find its
smallest member through a broadcast of the few nodes with that many children. The ids that end
at a node are read in order by one task, in packed pieces, as the digest of a list demands.

Null roles and texts are empty, turns are ordered by number (null first), then role, then text.
Repeated rows are turns of their own. Rows without a ``conv_id`` take no part. Other columns are
ignored, whatever their names. Without conversations there is no node, not even the root. The keys
and lengths of one conversation's turns, 24 bytes each, are held together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exposure_stats.llm.turns import ordered_turns
from exposure_stats.session import scratch_path

#: First depth at which unshared tails are cut; the others double it.
FIRST_CUT = 8
#: Conversation ids joined into one piece before the pieces of a node are read in order.
PIECE_IDS = 256
#: A node with more than this share of all nodes as children is one of a few, and broadcast.
MANY_CHILDREN = 1e-3

_KEY = ["depth", "a", "b"]


def _stored(frame: DataFrame, name: str) -> DataFrame:
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _paths(turns: DataFrame, turnless: DataFrame | None) -> DataFrame:
    """``conv_id, depth, a, b, path`` of every conversation.

    ``path[d]`` has the key of its first ``d`` turns and the characters in them; ``depth, a, b`` is
    the key of the whole conversation.
    """
    upto = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = ordered_turns(turns.where("conv_id is not null"))
    ordered = ordered.withColumn("chars", F.sum(F.length("text")).over(upto))
    steps = F.array_sort(F.collect_list(F.struct("place", "a", "b", "chars")))
    paths = ordered.groupBy("conv_id").agg(steps.alias("steps"))
    if turnless is not None:
        none = F.array().cast(paths.schema["steps"].dataType)
        paths = paths.unionByName(turnless.where("conv_id is not null").select("conv_id", none.alias("steps")))
    root = F.array(F.struct(*(F.lit(0).cast("long").alias(name) for name in ("a", "b", "chars"))))
    path = F.concat(root, F.transform("steps", lambda s: F.struct(s["a"], s["b"], s["chars"])))
    last = F.element_at("path", -1)
    depth = F.size("path") - 1
    return paths.select(F.col("conv_id").cast("long"), path.alias("path")).select(
        "conv_id", depth.alias("depth"), last["a"].alias("a"), last["b"].alias("b"), "path"
    )


def _runs(batch: pa.RecordBatch) -> list[tuple[int, int]]:
    """Where rows with equal keys (the first three columns) begin and end."""
    keys = [column.to_numpy() for column in batch.columns[:3]]
    edges = np.flatnonzero(np.any([np.diff(key) != 0 for key in keys], axis=0)) + 1
    return list(zip([0, *edges.tolist()], [*edges.tolist(), batch.num_rows], strict=True)) if batch.num_rows else []


def _ends(paths: DataFrame) -> DataFrame:
    """``conv_id, n_convs, ends`` of each distinct conversation: its smallest id, number and digest of ids."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(3).to_pylist()
            cuts = [(a, min(a + PIECE_IDS, end)) for begin, end in _runs(batch) for a in range(begin, end, PIECE_IDS)]
            starts = pa.array([a for a, _ in cuts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    *(column.take(starts) for column in batch.columns),
                    pa.array([b - a for a, b in cuts], pa.int64()),
                    pa.array([",".join(map(str, ids[a:b])) for a, b in cuts], pa.string()),
                ],
                names=[*_KEY, "conv_id", "n_convs", "ids"],
            )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_convs", "ends"]
        open_key, first, count, running = None, 0, 0, hashlib.sha256()
        for batch in batches:
            keys = list(zip(*(column.to_pylist() for column in batch.columns[:3]), strict=True))
            done = []
            for key, conv_id, n, ids in zip(keys, *(c.to_pylist() for c in batch.columns[3:]), strict=True):
                if key != open_key:
                    if open_key is not None:
                        done.append((first, count, running.hexdigest()))
                    open_key, first, count, running = key, conv_id, n, hashlib.sha256(ids.encode())
                else:
                    count += n
                    running.update(b"," + ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in done], schema=schema)
        if open_key is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (first, count, running.hexdigest())))], schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends", pa.string())])
    members = paths.select(*_KEY, "conv_id").repartitionByRange(*_KEY, "conv_id").sortWithinPartitions(*_KEY, "conv_id")
    pieces = members.mapInArrow(pack, "depth int, a long, b long, conv_id long, n_convs long, ids string")
    together = pieces.repartition(*_KEY).sortWithinPartitions(*_KEY, "conv_id")
    return together.mapInArrow(digest, "conv_id long, n_convs long, ends string")


def _cut_tails(distinct: DataFrame) -> DataFrame:
    """The distinct conversations with ``kept``: the depth below which no other conversation follows them."""
    deepest = distinct.agg(F.max("depth")).first()[0] or 0
    depths = [FIRST_CUT << k for k in range(32) if FIRST_CUT << k < deepest]
    if not depths:
        return distinct.withColumn("kept", F.col("depth"))
    # Every conversation appears once for each of these depths that it reaches.
    passed = distinct.select("conv_id", "path", F.explode(F.array(*map(F.lit, depths))).alias("at"))
    passed = passed.where(F.col("at") < F.size("path")).withColumn("step", F.get("path", F.col("at")))
    groups = passed.groupBy("at", "step.a", "step.b").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"))
    alone = groups.where("n = 1").groupBy("conv_id").agg(F.min("at").alias("alone"))
    return distinct.join(alone, "conv_id", "left").select("*", F.least("depth", "alone").alias("kept")).drop("alone")


def _chars(depth: Column | str) -> Column:
    """Characters in the first turns of ``path``, up to a depth."""
    return F.get("path", F.col(depth) if isinstance(depth, str) else depth)["chars"]


def _tail_nodes(distinct: DataFrame) -> DataFrame:
    """The nodes below ``kept``: chains that only copies of one conversation follow."""
    tails = distinct.where("kept < depth").withColumn("at", F.explode(F.sequence(F.col("kept") + 1, "depth")))
    return tails.select(
        "conv_id",
        F.col("at").alias("depth"),
        F.col("conv_id").alias("parent_conv_id"),
        "n_convs",
        (F.col("at") < F.col("depth")).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * (_chars("depth") - _chars(F.col("at") - 1))).alias("saved_tokens"),
        F.when(F.col("at") == F.col("depth"), F.col("ends")).alias("ends"),
    )


def _waiting(distinct: DataFrame) -> DataFrame:
    """The conversations as they join the pass at depth ``kept``, with what their tails have below it."""
    below = (F.col("kept") < F.col("depth")).cast("long")
    return distinct.select(
        F.col("kept").alias("depth"),
        "conv_id",
        F.slice("path", 1, F.col("kept") + 1).alias("path"),
        "n_convs",
        below.alias("n_children"),
        below.alias("n_leaves"),
        ((F.col("n_convs") - 1) * (_chars("depth") - _chars("kept"))).alias("saved_tokens"),
        F.when(below == 0, F.col("ends")).alias("ends"),
    )


def _merge(rows: DataFrame) -> DataFrame:
    """The nodes of one depth from the conversations that end there and the survivors from below."""
    last = F.element_at("path", -1)
    merged = rows.groupBy("depth", last["a"].alias("a"), last["b"].alias("b")).agg(
        F.min_by("path", "conv_id").alias("path"),
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.max("ends").alias("ends"),  # at most one row has any
    )
    own = F.when(F.col("depth") > 0, _chars("depth") - _chars(F.col("depth") - 1)).otherwise(0)
    return merged.withColumns(
        {
            "n_leaves": F.greatest("n_leaves", F.lit(1)),
            "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * own,
        }
    )


def _survivors(nodes: DataFrame) -> DataFrame:
    """The nodes of one depth without their last turn, each a child of the node it becomes."""
    return nodes.select(
        (F.col("depth") - 1).alias("depth"),
        "conv_id",
        F.slice("path", 1, F.col("depth")).alias("path"),
        "n_convs",
        F.lit(1).cast("long").alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.lit(None).cast("string").alias("ends"),
    )


def _with_parents(nodes: DataFrame) -> DataFrame:
    """The nodes with ``parent_conv_id``, the smallest member of the node one turn above."""
    above = F.get("path", F.col("depth") - 1)
    children = nodes.withColumns({"up": F.col("depth") - 1, "up_a": above["a"], "up_b": above["b"]}).drop("path")
    parents = nodes.select(
        F.col("depth").alias("up"),
        F.col("a").alias("up_a"),
        F.col("b").alias("up_b"),
        F.col("conv_id").alias("parent_conv_id"),
        "n_children",
    )
    many = MANY_CHILDREN * nodes.count()
    # Every node is a child of one other, so fewer than 1 / MANY_CHILDREN nodes have so many.
    few = F.broadcast(parents.where(F.col("n_children") > many).drop("n_children"))
    other = parents.where(F.col("n_children") <= many).drop("n_children")
    key = ["up", "up_a", "up_b"]
    return children.join(few, key).unionByName(children.join(few, key, "left_anti").join(other, key, "left"))


def prefix_tree(turns: DataFrame, turnless: DataFrame | None = None) -> DataFrame:
    """One row per node of the tree of ``turns`` (``conv_id, turn, role, text``).

    ``turnless`` has the ``conv_id`` of conversations without turns. A node is identified by
    ``depth`` and ``conv_id``, its smallest member; ``parent_conv_id`` is that of its parent.
    ``n_convs`` counts its members, ``n_children`` its children, ``n_leaves`` the childless nodes
    of its subtree. ``saved_tokens`` are the characters that its subtree saves by holding each
    shared turn once. ``ends_sha256`` is the digest of the ids of members without further turns.
    """
    spark = turns.sparkSession
    paths = _stored(_paths(turns, turnless), "conversation-paths")
    distinct = paths.join(_ends(paths), "conv_id")
    distinct = _stored(_cut_tails(_stored(distinct, "distinct-conversations")), "cut-conversations")
    waiting = _waiting(distinct)
    deepest = distinct.agg(F.max("kept")).first()[0]
    levels, below = [], None
    for depth in range(-1 if deepest is None else deepest, -1, -1):
        rows = waiting.where(F.col("depth") == depth)
        levels.append(scratch_path(spark, f"nodes-{depth}"))
        _merge(rows.unionByName(_survivors(below)) if below else rows).write.parquet(levels[-1])
        below = spark.read.parquet(levels[-1])
    tails = _tail_nodes(distinct)
    if levels:
        found = _with_parents(spark.read.parquet(*levels)).select(tails.columns).unionByName(tails)
    else:
        found = tails
    empty = hashlib.sha256(b"").hexdigest()
    return found.select(
        "conv_id",
        F.col("depth").cast("long"),
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends", F.lit(empty)).alias("ends_sha256"),
    )
