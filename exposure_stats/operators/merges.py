"""Town merges: resolve merge chains and move readings onto current towns.

A merge table lists each vanished town code once with the code it merged into, which may
itself have vanished later. Chains are resolved by pointer doubling: each round joins the
table with itself so that every link jumps twice as far, so a chain of length L needs about
log2(L) rounds. Each round is checkpointed to the shared folder to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure_stats.session import checkpoint_dir

# Longest chain resolved before giving up (the rounds double the reach, so 2^64 links).
MAX_ROUNDS = 64


def resolve_town_merges(town_merges: DataFrame) -> DataFrame:
    """Per ``old_town_id``: ``final_town_id``, ``hops`` and ``last_merge_date``.

    ``final_town_id`` is reached by following ``new_town_id`` until a code that is not itself
    an ``old_town_id``; ``hops`` counts the steps; ``last_merge_date`` is the date of the
    final step. The table must have no cycles (a cycle fails after ``MAX_ROUNDS`` rounds).
    """
    spark = town_merges.sparkSession
    checkpoint_dir(spark)
    links = town_merges.select(
        F.col("old_town_id"),
        F.col("new_town_id").alias("target"),
        F.lit(1).alias("hops"),
        F.col("merge_date").alias("last_merge_date"),
    ).checkpoint()
    old_ids = links.select(F.col("old_town_id").alias("_old"))
    for _ in range(MAX_ROUNDS):
        open_links = links.join(old_ids, links.target == old_ids._old, "left_semi")
        if open_links.isEmpty():
            return links.select(
                "old_town_id",
                F.col("target").alias("final_town_id"),
                F.col("hops").cast("int"),
                "last_merge_date",
            )
        step = links.select(
            F.col("old_town_id").alias("_via"),
            F.col("target").alias("_target"),
            F.col("hops").alias("_hops"),
            F.col("last_merge_date").alias("_date"),
        )
        links = (
            links.join(step, links.target == step._via, "left")
            .select(
                "old_town_id",
                F.coalesce("_target", "target").alias("target"),
                (F.col("hops") + F.coalesce("_hops", F.lit(0))).alias("hops"),
                F.coalesce("_date", "last_merge_date").alias("last_merge_date"),
            )
            .checkpoint()
        )
    raise RuntimeError("town merge chains did not resolve; the merge table has a cycle")


def remap_towns(readings: DataFrame, resolved: DataFrame) -> DataFrame:
    """Replace each ``town_id`` that vanished in a merge by its final town; others stay."""
    mapping = resolved.select(
        F.col("old_town_id").alias("_old"), F.col("final_town_id").alias("_new")
    )
    columns = [
        F.coalesce(F.col("_new"), F.col("town_id")).alias("town_id") if c == "town_id" else c
        for c in readings.columns
    ]
    return readings.join(mapping, readings.town_id == mapping._old, "left").select(*columns)
