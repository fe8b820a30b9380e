"""Turns of conversations in order, with keys of all that was said up to each."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, place, role, text, a, b`` of every turn.

    Turns are ordered by number (null first), then role, then text, and counted from 1; null roles
    and texts are empty. ``a`` and ``b`` together identify the turn and all before it: each is an
    exclusive or of hashes of place, role and text, so a conversation of any length streams through.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    turns = turns.withColumn("place", F.row_number().over(order))
    upto = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    a, b = (F.bit_xor(F.xxhash64(F.lit(seed), "place", "role", "text")).over(upto) for seed in (1, 2))
    return turns.select("conv_id", "place", "role", "text", a.alias("a"), b.alias("b"))
