"""Near-duplicate detection with 64-bit SimHash fingerprints and a Gray-ordered hierarchical index.

Each document gets the bitwise majority of the hashes of its word shingles. Fingerprints that
differ in at most ``max_bits`` bits are linked, and linked documents form one component.

How links are found without comparing all pairs: two fingerprints within ``max_bits`` bits agree
on at least one of ``max_bits + 1`` bit ranges, so every distinct fingerprint is filed under one
upper node (a bit mask and the pattern its members share there) per range. Nodes that hold more
than ``NODE_LIMIT`` fingerprints are split again on their remaining bits in the same way, so no
task gets an unbounded node. Below an upper node, members are sorted by Gray rank, runs of
``FANOUT`` are factored into nodes that store the bits their members share beyond the parent's,
and a search adds up differences on the way down, dropping a whole group once they exceed the
limit. Only a spanning forest of each node's links leaves its task, never all pairs.

Null and empty texts have fingerprint zero and are linked like any other. Repeated rows and equal
texts share a fingerprint. Only the id and text columns are read; other columns, whatever their
names, do not matter. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure_stats.llm.text import LOWER_ASCII, encoded
from exposure_stats.session import scratch_path

#: Fingerprints searched together below one upper node; larger nodes are split on further bits.
NODE_LIMIT = 16384
FANOUT = 16
SEED = 42
_PAIRS_AT_ONCE = 1 << 21
_ROWS_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Bits set in more than half of the XXH64 hashes of the text's word shingles, as int64."""
    words = text.translate(LOWER_ASCII).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends[:-1]]
    ends = ends[min(shingle_words, len(words)) - 1 :]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), 1 << 16):
        some = zip(starts[at : at + (1 << 16)], ends[at : at + (1 << 16)], strict=False)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a : b - 1], SEED) for a, b in some], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, a ``text_hash`` and the ``bits`` of its fingerprint (both long) for every document."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(text, shingle_words) for text in encoded(batch.column(2))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(bits, pa.int64())], names=["doc_id", "text_hash", "bits"]
            )

    return docs.select(*_row_key(docs), F.col("text").cast("string")).mapInArrow(
        compute, "doc_id long, text_hash long, bits long"
    )


def _row_key(docs: DataFrame) -> list[Column]:
    """Id and hash of the text: rows equal in both are copies, even where ids are null or used twice."""
    return [docs["doc_id"].cast("long").alias("doc_id"), F.xxhash64(docs["text"].cast("string")).alias("text_hash")]


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """Position of each pattern in the Gray code sequence."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _index_levels(bits: np.ndarray, group: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Levels from single members up to one node per group.

    Each level holds the nodes' first children (one entry more than nodes), the bits all members
    share and their pattern.
    """
    every = np.full(len(bits), ~np.uint64(0))
    levels = [(np.arange(len(bits) + 1), every, bits)]
    low, high = bits, bits
    while True:
        begins = np.flatnonzero(np.diff(group, prepend=group[0] - 1))
        place = np.arange(len(group)) - np.repeat(begins, np.diff(np.append(begins, len(group))))
        first = np.flatnonzero(place % FANOUT == 0)
        low, high = np.bitwise_and.reduceat(low, first), np.bitwise_or.reduceat(high, first)
        levels.append((np.append(first, len(group)), ~(low ^ high), low))
        group = group[first]
        if len(np.unique(group)) == len(group):
            return levels


def close_pairs(bits: np.ndarray, group: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Pairs of positions within ``max_bits`` bits and in one group, in bounded portions.

    ``group`` is non-decreasing, and members of a group are in Gray order.
    """
    levels = _index_levels(bits, group)
    sizes = np.diff(np.flatnonzero(np.diff(group, prepend=group[0] - 1, append=group[-1] + 1)))
    top = np.repeat(np.arange(len(sizes)), sizes)
    step = max(16, _PAIRS_AT_ONCE // int(sizes.max()))
    for at in range(0, len(bits), step):
        query = np.arange(at, min(at + step, len(bits)))
        node = top[query]
        differing = np.zeros(len(query), np.uint8)
        known = levels[-1][1][node]
        for level in range(len(levels) - 1, 0, -1):
            first = levels[level][0]
            count = first[node + 1] - first[node]
            child = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            child += np.repeat(first[node], count)
            query, known = np.repeat(query, count), np.repeat(known, count)
            shared, pattern = levels[level - 1][1][child], levels[level - 1][2][child]
            differing = np.repeat(differing, count)
            differing += np.bitwise_count((bits[query] ^ pattern) & shared & ~known)
            keep = differing <= max_bits
            query, node, known, differing = query[keep], child[keep], shared[keep], differing[keep]
        keep = node < query
        yield np.stack([query[keep], node[keep]])


def _roots(size: int, portions: Iterator[np.ndarray]) -> np.ndarray:
    """Smallest position reachable from each position over the pairs."""
    root = np.arange(size)
    for a, b in portions:
        while True:
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
            if not len(a):
                break
            lower = np.minimum(root[a], root[b])
            upper = np.maximum(root[a], root[b])
            np.minimum.at(root, upper, lower)
            while not np.array_equal(shorter := root[root], root):
                root = shorter
    return root


def _link_sorted(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Spanning links of each upper node; rows arrive sorted by mask and pattern."""
    held: list[np.ndarray] = []

    def linked(rows: np.ndarray) -> pa.RecordBatch:
        new = np.any(np.diff(rows[:2], axis=1, prepend=rows[:2, :1] - 1), axis=0)
        group = np.cumsum(new)
        several = np.bincount(group)[group] > 1
        group, bits = group[several], rows[2][several].view(np.uint64)
        order = np.lexsort([gray_rank(bits), group])
        group, bits = group[order], bits[order]
        if len(bits):
            root = _roots(len(bits), close_pairs(bits, group, max_bits))
            moved = np.flatnonzero(root != np.arange(len(bits)))
        else:
            root = moved = np.empty(0, np.int64)
        pair = bits[moved].view(np.int64), bits[root[moved]].view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in pair], names=["a", "b"])

    for batch in batches:
        held.append(np.stack([column.to_numpy() for column in batch.columns]))
        if sum(rows.shape[1] for rows in held) >= _ROWS_AT_ONCE:
            rows = np.concatenate(held, axis=1)
            last = np.flatnonzero(np.any(rows[:2] != rows[:2, -1:], axis=0))
            cut = last[-1] + 1 if len(last) else 0  # the last node may go on in the next batch
            if cut:
                yield linked(rows[:, :cut])
            held = [rows[:, cut:]]
    if held and sum(rows.shape[1] for rows in held):
        yield linked(np.concatenate(held, axis=1))


def _split_masks(fixed: int, parts: int) -> list[int]:
    """``fixed`` with each of ``parts`` equal shares of its free bits added, as int64."""
    free = [bit for bit in range(64) if not fixed >> bit & 1]
    shares = [free[len(free) * i // parts : len(free) * (i + 1) // parts] for i in range(parts)]
    masks = [fixed | sum(1 << bit for bit in share) for share in shares]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def close_links(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a, b`` that connect every two ``bits`` within ``max_bits`` bits of each other."""
    spark = distinct.sparkSession
    parts, links = max_bits + 1, None
    filed = distinct.select(F.lit(0).cast("long").alias("mask"), "bits")
    masks = [0]
    while True:
        finer = [(m, child) for m in masks for child in _split_masks(m & (1 << 64) - 1, parts)]
        masks = [child for _, child in finer]
        # One row per mask: 3, 9, 27 ... by construction.
        children = F.broadcast(spark.createDataFrame(finer, "mask long, finer long"))
        filed = filed.join(children, "mask").select(
            F.col("finer").alias("mask"), F.col("finer").bitwiseAND(F.col("bits")).alias("pattern"), "bits"
        )
        path = scratch_path(spark, "fingerprint-nodes")
        filed.write.parquet(path)
        filed = spark.read.parquet(path)
        large = filed.groupBy("mask", "pattern").count().where(F.col("count") > NODE_LIMIT)
        path = scratch_path(spark, "fingerprint-large-nodes")
        large.select("mask", "pattern").write.parquet(path)
        large = spark.read.schema("mask long, pattern long").parquet(path)
        split = not large.isEmpty()
        found = (
            (filed.join(large, ["mask", "pattern"], "left_anti") if split else filed)
            .repartition("mask", "pattern")
            .sortWithinPartitions("mask", "pattern")
            .mapInArrow(lambda batches: _link_sorted(batches, max_bits), "a long, b long")
        )
        links = found if links is None else links.unionAll(found)
        if not split:
            return links
        filed = filed.join(large, ["mask", "pattern"], "left_semi").select("mask", "bits")


def connected(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node reachable from it, ``root``, for every node but the roots.

    Alternates two steps until nothing changes: neighbours above a node move to its smallest
    neighbour, then those below do. Each pass is written to the shared folder, so a lost executor
    costs one pass at most.
    """
    spark: SparkSession = links.sparkSession

    def stored(frame: DataFrame) -> tuple[DataFrame, tuple]:
        path = scratch_path(spark, "fingerprint-links")
        frame.write.parquet(path)
        frame = spark.read.schema("node long, root long").parquet(path)
        seen = frame.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)")))
        return frame, tuple(seen.first())

    edges, seen = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    )
    while seen[0]:
        both = edges.unionAll(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("lowest"))
        above = both.where("root > node").join(lowest, "node").select(F.col("root").alias("node"), F.col("lowest").alias("root"))
        above = above.distinct()
        lowest = above.groupBy("node").agg(F.min("root").alias("lowest"))
        below = above.join(lowest, "node").select(F.col("root").alias("node"), F.col("lowest").alias("root"))
        merged = below.unionAll(lowest.select("node", F.col("lowest").alias("root"))).where("node != root")
        before = seen
        edges, seen = stored(merged.distinct())
        if seen == before:
            break
    return edges


def _with_roots(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``distinct`` fingerprints with the ``root`` that all linked ones share."""
    roots = connected(close_links(distinct, max_bits)).withColumnRenamed("node", "bits")
    return distinct.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))


def _stored_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    path = scratch_path(docs.sparkSession, "fingerprints")
    fingerprints(docs, shingle_words).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, its ``bits`` and ``component_id``, the smallest id linked to it over any chain."""
    prints = _stored_fingerprints(docs, shingle_words)
    members = _with_roots(prints.groupBy("bits").agg(F.min("doc_id").alias("first")), max_bits)
    smallest = members.groupBy("root").agg(F.min("first").alias("component_id"))
    components = members.join(smallest, "root").select("bits", "component_id")
    return prints.join(components, "bits").select("doc_id", "bits", "component_id")


def keep_first_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of every component, that with the smallest id, all columns unchanged.

    Null ids come last. Of rows that repeat both id and text one stays; an id used for different
    texts is decided for each text.
    """
    spark = docs.sparkSession
    prints = _stored_fingerprints(docs, shingle_words)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"))
    members = _with_roots(prints.groupBy("bits").agg(first.alias("first")), max_bits)
    chosen = members.groupBy("root").agg(F.min("first").alias("chosen"))
    found = prints.join(members.join(chosen, "root").select("bits", "chosen"), "bits")
    stays = F.col("doc_id").eqNullSafe(F.col("chosen.doc_id")) & (F.col("text_hash") == F.col("chosen.text_hash"))
    rows = found.groupBy("doc_id", "text_hash").agg(F.bool_or(stays).alias("stays"), F.count(F.lit(1)).alias("copies"))
    path = scratch_path(spark, "repeated-documents")
    rows.where("not stays or copies > 1").write.parquet(path)
    rows = spark.read.schema("doc_id long, text_hash long, stays boolean, copies long").parquet(path)

    def same(other: DataFrame) -> Column:
        doc_id, text_hash = _row_key(docs)
        return doc_id.eqNullSafe(other["doc_id"]) & (text_hash == other["text_hash"])

    kept = docs.join(rows, same(rows), "left_anti")
    repeated = rows.where("stays")
    if repeated.isEmpty():
        return kept
    # Columns travel in a struct, so their names cannot clash with the key's.
    copies = docs.join(repeated, same(repeated), "left_semi").select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), *_row_key(docs))
    return kept.unionAll(copies.dropDuplicates(["doc_id", "text_hash"]).select("row.*"))
