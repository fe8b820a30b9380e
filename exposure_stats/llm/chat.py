r"""Chat formatting with a prefix tree: turns that conversations share are emitted once.

Conversations that begin with the same turns share those turns' nodes of a tree. The tree is laid
out depth-first in one stream of characters, so a subtree is one range of it. Each turn comes with
its range in the stream, the position its first character has in its conversation, and the interval
of characters whose ancestor it is, which alone attend to it. Training on the stream with these
masks equals training on every conversation apart, without repeating shared turns.

A turn reads ``<turn role>text</turn>`` and a line break. Backslashes and angle brackets inside
roles and texts are preceded by a backslash, so no text can imitate a marker and ``unescape``
gives back what was written. Only texts of the assistant are under the loss.

Turns are ordered by number, then role, then text; repeated rows are turns of their own. Null
roles and texts are empty, a null turn number comes first. A conversation without rows does not
exist; rows without a conversation id are one conversation. Other columns are ignored, whatever
their names.

A turn is emitted by the smallest conversation that begins with it and all before it. So each
conversation emits the turns after a certain one, without a gap, and conversations hang on each
other like branches. They are laid out by the branches that lead to them, not by their turns: the
work grows with the number of turns, however long a conversation is. A first turn may be shared by
most conversations; nodes are therefore counted by partial aggregation and never gathered by tree.
Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exposure_stats.llm.turns import ordered_turns
from exposure_stats.session import scratch_path

LEARNED_ROLE = "assistant"
_TAIL = "</turn>\n"
#: Stands for a missing conversation id; the largest, so it emits only what no other shares.
_NO_ID = 2**63 - 1
_NODE = ["place", "a", "b"]


def escape(text: Column) -> Column:
    """Precede backslashes and angle brackets by a backslash."""
    for mark in "\\<>":
        text = F.replace(text, F.lit(mark), F.lit("\\" + mark))
    return text


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, place, a, b, head, body, learned, length, position`` of every turn, stored.

    ``place``, ``a`` and ``b`` identify the turn and all turns before it.
    """
    conv_id = F.coalesce(F.col("conv_id").cast("long"), F.lit(_NO_ID)).alias("conv_id")
    turns = ordered_turns(conversations.select(conv_id, "turn", "role", "text")).select(
        "conv_id",
        *_NODE,
        F.concat(F.lit("<turn "), escape(F.col("role")), F.lit(">")).alias("head"),
        escape(F.col("text")).alias("body"),
        (F.col("role") == LEARNED_ROLE).alias("learned"),
    )
    turns = turns.withColumn("length", (F.length("head") + F.length("body") + len(_TAIL)).cast("long"))
    before = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    path = scratch_path(turns.sparkSession, "turns")
    turns.withColumn("position", F.coalesce(F.sum("length").over(before), F.lit(0))).write.parquet(path)
    return turns.sparkSession.read.parquet(path)


def lay_out(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where the turns lie in the stream: ``conv_id, shift, reach`` for those that one conversation has
    alone, and ``place, a, b, owner, shift, reach`` for shared ones.

    A turn starts at its position plus ``shift`` and is an ancestor of all that follows up to ``reach``.
    """
    spark = turns.sparkSession
    shared = turns.groupBy(_NODE).agg(F.min("conv_id").alias("owner"), F.count("*").alias("n")).where("n > 1")
    path = scratch_path(spark, "shared-turns")
    turns.select("conv_id", *_NODE, "length").join(shared.drop("n"), _NODE).write.parquet(path)
    members = spark.read.parquet(path)

    # The conversations that emit the beginning of another, each with the place where it takes over.
    # Of the branches on one conversation, those that leave it last follow it first.
    def branch(first: Column, owner: str) -> Column:
        return F.struct((-first.cast("long")).alias("first"), F.col(owner).alias("owner"))

    others = members.where("owner != conv_id").groupBy("conv_id", "owner")
    others = others.agg(F.min("place").alias("first"), F.count("*").alias("n"), F.sum("length").alias("length"))
    others = others.groupBy("conv_id").agg(
        F.sum("n").alias("n_before"),
        F.sum("length").alias("before"),
        F.sort_array(F.collect_list(branch(F.col("first"), "owner")), asc=False).alias("branches"),
    )
    chains = turns.groupBy("conv_id").agg(F.count("*").alias("n"), F.sum("length").alias("length"))
    chains = chains.join(others, "conv_id", "left").fillna(0, ["n_before", "before"]).where("n > n_before")
    own = F.array(branch(F.col("n_before") + 1, "conv_id"))
    chains = chains.select(
        "conv_id",
        "before",
        (F.col("length") - F.col("before")).alias("length"),
        F.when(F.col("branches").isNull(), own).otherwise(F.concat("branches", own)).alias("branches"),
    )
    path = scratch_path(spark, "turn-tree")
    chains.repartitionByRange("branches").withColumn("part", F.spark_partition_id()).write.parquet(path)
    chains = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    parts = chains.groupBy("part").agg(F.sum("length").alias("total"))
    parts = parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("part").orderBy("branches").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = chains.withColumn("upto", F.sum("length").over(inside)).join(F.broadcast(parts), "part")
    reach = F.col("base") + F.col("upto")
    path = scratch_path(spark, "conversation-places")
    placed.select("conv_id", (reach - F.col("length") - F.col("before")).alias("shift"), reach.alias("reach")).write.parquet(path)
    alone = spark.read.parquet(path)

    reached = members.join(alone.select("conv_id", "reach"), "conv_id").groupBy(_NODE)
    reached = reached.agg(F.min("conv_id").alias("owner"), F.max("reach").alias("reach"))
    return alone, reached.join(alone.select(F.col("conv_id").alias("owner"), "shift"), "owner")


def packed_turns(conversations: DataFrame) -> DataFrame:
    """One row per turn of every conversation, in terms of the packed stream.

    ``start, past`` is the turn's range in the stream and ``text_start, text_past`` that of its
    text, ``position`` the position id of its first character, ``learned`` whether the text is under
    the loss. The characters from ``start`` to ``reach`` attend to the turn, and no others.
    ``formatted`` holds the characters of the range in the row that emits them, and is null where
    another conversation does.
    """
    turns = format_turns(conversations)
    alone, shared = lay_out(turns)
    shared = shared.withColumnsRenamed({"shift": "shared_shift", "reach": "shared_reach"})
    turns = turns.join(shared, _NODE, "left").join(alone, "conv_id", "left")
    start = F.col("position") + F.coalesce("shared_shift", "shift")
    emits = F.coalesce("owner", "conv_id") == F.col("conv_id")
    return turns.select(
        F.nullif("conv_id", F.lit(_NO_ID)).alias("conv_id"),
        "place",
        start.alias("start"),
        (start + F.col("length")).alias("past"),
        (start + F.length("head")).alias("text_start"),
        (start + F.length("head") + F.length("body")).alias("text_past"),
        "position",
        F.coalesce("shared_reach", "reach").alias("reach"),
        "learned",
        F.when(emits, F.concat("head", "body", F.lit(_TAIL))).alias("formatted"),
    )


def read_back(packed: DataFrame) -> DataFrame:
    """``conv_id, place, role, text, learned, formatted`` of every turn, from the packed stream alone."""
    emitted = packed.where("formatted is not null").select("start", "formatted")
    turns = packed.drop("formatted").join(emitted, "start")
    head = len("<turn ")
    role = F.substr("formatted", F.lit(head + 1), (F.col("text_start") - F.col("start") - head - 1).cast("int"))
    first = (F.col("text_start") - F.col("start") + 1).cast("int")
    text = F.substr("formatted", first, (F.col("text_past") - F.col("text_start")).cast("int"))
    return turns.select(
        "conv_id", "place", unescape(role).alias("role"), unescape(text).alias("text"), "learned", "formatted"
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of the text under the loss, read back when packed.

    They show that packing kept every turn, and that exactly the assistant's texts are learned.
    """
    spark = conversations.sparkSession
    path = scratch_path(spark, "packed-turns")
    packed_turns(conversations).write.parquet(path)
    turns = read_back(spark.read.parquet(path))
    row = F.struct("place", "role", "text", "learned", F.length("formatted").alias("length"))
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join(F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: t["text"]), "")
    lengths = F.aggregate("turns", F.lit(0).cast("long"), lambda total, t: total + t["length"])
    return whole.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        lengths.alias("formatted_chars"),
    )
