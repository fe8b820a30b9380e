"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words. A document's expected number of copies is its
source's target over the source's size. These expectations are summed up along the source, one
random offset is added, and a document is emitted once for every integer boundary its share of the sum
crosses. Walking a source in order of document size makes the words taken come close to the
target, and a seeded offset makes reruns agree.

A source may hold most of the rows, so it is never ordered in one task: documents fall into
buckets by source, magnitude of size and a hash, buckets are counted first, and only ranks inside
a bucket are computed by a window.

A null text has no words. A null source is a source of its own, the last one. Documents without
words are copied as often as others of their source, which takes no words. Repeated rows are
documents of their own. Columns named like the results are replaced. An empty table gives an
empty result. Only built-in column functions are used.
"""

from __future__ import annotations

from random import Random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from exposure_stats.session import scratch_path

#: Code-point ordered sources take these weights in turn.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of all words.
TOTAL_SHARE = 1.5
#: No source, and so no document, is taken more often than this.
MOST_COPIES = 2.0
#: Hash buckets of a source's documents of one magnitude for every ``BUCKETED_ROWS`` documents; a
#: window ranks one bucket at a time, so none grows with the corpus.
BUCKETS = 256
BUCKETED_ROWS = 1 << 24
#: Seed of the random offset; reruns with one seed agree.
SEED = 42


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _keyed(docs: DataFrame, buckets: int) -> DataFrame:
    """``docs`` with its word count and the cell it falls in: source, magnitude of size, hash."""
    return (
        docs.withColumn("_size", word_count(F.col("text")))
        .withColumn("_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
        .withColumn("_magnitude", F.floor(F.log2(F.col("_size") + 1) * 32).cast("int"))
        .withColumn("_bucket", F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(buckets)).cast("int"))
    )


def source_targets(
    sizes: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most_copies: float = MOST_COPIES,
) -> DataFrame:
    """Add ``target`` to ``source, source_size`` (one row per source).

    Sources share ``total_share`` of all words by weight. A source stops at ``most_copies`` times
    its size and the excess is shared by the others, again by weight: sources are filled in the
    order in which they reach their limit, and the first that stays below it sets the level.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights) + 1)
    limit = F.col("source_size") * most_copies
    filling = Window.orderBy(limit / F.col("_weight"), F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("_total") - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))
    below = F.col("_share") * F.col("_weight") <= limit
    return (
        sizes.withColumn("_weight", weight)
        .withColumn("_total", F.sum("source_size").over(Window.partitionBy()) * total_share)
        .withColumn("_share", left / F.sum("_weight").over(onward))
        .withColumn("_level", F.max(F.when(below, F.col("_share"))).over(Window.partitionBy()))
        .withColumn("target", F.least(limit, F.coalesce(F.col("_level") * F.col("_weight"), limit)))
        .drop("_weight", "_total", "_share", "_level")
    )


def sampled_copies(docs: DataFrame, seed: int = SEED, **settings: object) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``: how often each is emitted.

    ``settings`` are those of ``source_targets``.
    """
    spark, offset = docs.sparkSession, Random(seed).random()
    docs = docs.drop("size", "source_size", "target", "copies")
    keyed = _keyed(docs, BUCKETS * (1 + docs.count() // BUCKETED_ROWS))
    cell = ["_key", "_magnitude", "_bucket"]
    path = scratch_path(spark, "mix-cells")
    counts = keyed.groupBy("source", *cell)
    counts.agg(F.count("*").alias("_rows"), F.sum("_size").alias("_words")).write.parquet(path)
    cells = spark.read.parquet(path)
    sizes = cells.groupBy("source", "_key").agg(F.sum("_words").alias("source_size"))

    def rows_before(order: WindowSpec) -> Column:
        return F.coalesce(F.sum("_rows").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    # A source has few magnitudes, however many cells; the cells of a magnitude are ordered apart.
    magnitudes = cells.groupBy("_key", "_magnitude").agg(F.sum("_rows").alias("_rows"))
    smaller = rows_before(Window.partitionBy("_key").orderBy("_magnitude"))
    magnitudes = magnitudes.select("_key", "_magnitude", smaller.alias("_smaller"))
    earlier = rows_before(Window.partitionBy("_key", "_magnitude").orderBy("_bucket"))
    starts = cells.select(*cell, earlier.alias("_earlier")).join(magnitudes, ["_key", "_magnitude"])
    starts = starts.select(*cell, (F.col("_smaller") + F.col("_earlier")).alias("_start"))
    lookup = starts.join(source_targets(sizes, **settings).drop("source"), "_key")
    inside = Window.partitionBy(*cell).orderBy("_size", F.xxhash64(F.lit(2), "doc_id"), "doc_id")
    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    upto = F.col("_start") + F.col("_rank")
    crossed = F.floor(upto * expected + offset) - F.floor((upto - 1) * expected + offset)
    return (
        keyed.join(lookup, cell)
        .withColumn("_rank", F.row_number().over(inside))
        .select(
            *docs.columns,
            F.col("_size").alias("size"),
            "source_size",
            "target",
            crossed.cast("int").alias("copies"),
        )
    )


def mixed(docs: DataFrame, **settings: object) -> DataFrame:
    """The mix itself: each document repeated ``copies`` times, numbered by ``copy`` from 1."""
    columns = [c for c in docs.columns if c not in ("copy", "size", "source_size", "target", "copies")]
    return sampled_copies(docs.select(columns), **settings).select(
        *columns, F.explode(F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies"))).alias("copy")
    )
