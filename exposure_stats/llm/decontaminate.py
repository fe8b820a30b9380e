"""Benchmark decontamination by a prefix-filtered set join.

A benchmark item is cut into windows of ``WINDOW_WORDS`` consecutive words (a shorter item is one
window), and a document is contaminated by every item of which a whole window occurs in it. To
find those, each window is seen as the set of its short word shingles, ordered from rare to common
over the whole corpus. As all of a window's shingles must occur, its prefix, the one rarest
shingle, must: documents are joined on that shingle alone. A match fixes where the window would
lie; it is dropped if it would reach over either end of the text, and all its words are then
compared.

Only windows travel to the tasks, in blocks of at most ``BLOCK_BYTES`` of benchmark text; a larger
benchmark takes more passes over the documents, not more memory. Documents are never shuffled; with
several blocks, what each finds in a document is stored and meets by the number of its row.

Words are compared by 64-bit hashes. Null and empty texts have no words and match nothing, and
neither do items without words. Items that share an id count as one; a null id reads as an empty
one. Repeated documents and null ids are rows of their own. Other columns are ignored, whatever their
names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure_stats.llm.text import NOT_ALPHANUMERIC, counted, encoded, hashed_words, text_groups
from exposure_stats.session import scratch_path

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: Benchmark text held by a task at once.
BLOCK_BYTES = 8 << 20
_SLOTS = 1 << 20

FOUND = "doc_id long, n_words long, spans array<struct<first:long,past:long>>, items array<string>"


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for every ``size`` consecutive words."""
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for place in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[place : place + len(total)]
        total ^= total >> np.uint64(31)
    return total


class _Lookup:
    """Finds which of many hashes are among a few sorted ones; most are ruled out by one table."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = keys
        self.slots = np.zeros(_SLOTS, bool)
        self.slots[keys & np.uint64(_SLOTS - 1)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` that match, and the first matching position in the keys."""
        at = np.flatnonzero(self.slots[hashes & np.uint64(_SLOTS - 1)])
        key = np.searchsorted(self.keys, hashes[at])
        same = self.keys[np.minimum(key, len(self.keys) - 1)] == hashes[at]
        return at[same], key[same]


@dataclass
class Windows:
    """All windows of a block of items, with the words of the items in one array."""

    words: np.ndarray
    start: np.ndarray
    length: np.ndarray
    item: np.ndarray
    ids: list[str]

    @classmethod
    def of(cls, ids: list[str], texts: list[bytes], window_words: int) -> Windows:
        words, at = hashed_words(texts, NOT_ALPHANUMERIC)
        counts = np.diff(at)
        windows = np.where(counts > 0, np.maximum(1, counts - window_words + 1), 0)
        item = np.repeat(np.arange(len(ids)), windows)
        start = np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows) + at[item]
        return cls(words, start, np.minimum(window_words, counts[item]), item, ids)

    def sizes(self) -> list[int]:
        """Shingle lengths in use: windows shorter than a shingle have shorter ones."""
        return sorted({int(size) for size in np.minimum(self.length, SHINGLE_WORDS)})


class PrefixIndex:
    """Windows sorted by their rarest shingle, one table per shingle length."""

    def __init__(self, windows: Windows, frequency: dict[int, int]) -> None:
        self.windows, self.tables = windows, []
        for size in windows.sizes():
            own = np.flatnonzero(np.minimum(windows.length, SHINGLE_WORDS) == size)
            every = shingles(windows.words, size)
            often = np.array([frequency.get(int(x), 0) for x in every], np.int64)
            start, last = windows.start[own], windows.length[own] - size
            rarest, offset = every[start], np.zeros(len(own), np.int64)
            least = often[start]
            for place in range(1, int(last.max()) + 1):
                at = np.minimum(start + place, len(every) - 1)
                better = (place <= last) & (often[at] < least)
                rarest, least = np.where(better, every[at], rarest), np.where(better, often[at], least)
                offset[better] = place
            order = np.argsort(rarest, kind="stable")
            self.tables.append((size, _Lookup(rarest[order]), own[order], offset[order]))

    def matches(self, words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, first word and window of every occurrence; ``at`` bounds the documents."""
        found = [np.empty((3, 0), np.int64)]
        for size, lookup, window, offset in self.tables:
            place, key = lookup.find(shingles(words, size))
            if not len(place):
                continue
            many = np.searchsorted(lookup.keys, lookup.keys[key], "right") - key
            key = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(key, many)
            place = np.repeat(place, many)
            doc = np.searchsorted(at, place, "right") - 1
            first, chosen = place - offset[key], window[key]
            length = self.windows.length[chosen]
            fits = (first >= at[doc]) & (first + length <= at[doc + 1])
            doc, first, chosen, length = doc[fits], first[fits], chosen[fits], length[fits]
            same = np.ones(len(doc), bool)
            for step in range(int(length.max(initial=0))):
                inside = step < length
                theirs = self.windows.words[np.where(inside, self.windows.start[chosen] + step, 0)]
                same &= ~inside | (words[np.where(inside, first + step, 0)] == theirs)
            found.append(np.stack([doc[same], first[same], chosen[same]]))
        doc, first, chosen = np.concatenate(found, axis=1)
        return doc, first, chosen


def block_count(benchmark: DataFrame) -> int:
    """Blocks of about ``BLOCK_BYTES`` that the benchmark makes."""
    size = benchmark.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    return -(-size // BLOCK_BYTES)


def _blocks(benchmark: DataFrame, parts: int, window_words: int) -> Iterator[Windows]:
    """The benchmark in parts, dealt by a hash of the text."""
    benchmark = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    for part in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).where("text is not null").collect()
        windows = Windows.of([row.item_id or "" for row in rows], [row.text.encode("utf-8", "surrogatepass") for row in rows], window_words)
        if len(windows.start):
            yield windows


def _frequencies(docs: DataFrame, windows: Windows) -> dict[int, int]:
    """How often each shingle of the windows occurs in all documents."""
    sizes = windows.sizes()
    lookups = [_Lookup(np.unique(shingles(windows.words, size))) for size in sizes]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = []
            for group in text_groups(encoded(batch.column(0))):
                words, _ = hashed_words(group, NOT_ALPHANUMERIC)
                for size, lookup in zip(sizes, lookups, strict=True):
                    seen.append(lookup.keys[lookup.find(shingles(words, size))[1]])
            values, counts = counted(np.concatenate(seen) if seen else np.empty(0, np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], names=["shingle", "n"])

    rows = docs.select(F.col("text").cast("string")).mapInArrow(count, "shingle long, n long")
    # At most one row per shingle of the block.
    return {row.shingle % 2**64: row.n for row in rows.groupBy("shingle").agg(F.sum("n").alias("n")).collect()}


def prefix_indexes(docs: DataFrame, benchmark: DataFrame, parts: int, window_words: int) -> Iterator[PrefixIndex]:
    """One index per block of the benchmark, ordered by what is rare in ``docs``."""
    for windows in _blocks(benchmark, parts, window_words):
        yield PrefixIndex(windows, _frequencies(docs, windows))


def _stored(rows: DataFrame) -> DataFrame:
    path = scratch_path(rows.sparkSession, "documents")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _find(docs: DataFrame, index: PrefixIndex | None) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, spans, items = [], [], []
            for group in text_groups(encoded(batch.column(1))):
                words, at = hashed_words(group, NOT_ALPHANUMERIC)
                n_words.extend(np.diff(at).tolist())
                begin = len(spans)
                spans.extend([] for _ in group)
                items.extend([] for _ in group)
                if index is None:
                    continue
                doc, first, window = index.matches(words, at)
                lengths, item = index.windows.length, index.windows.item
                for d, start, w in sorted(zip(doc.tolist(), first.tolist(), window.tolist(), strict=True)):
                    own, start, past = spans[begin + d], start - int(at[d]), start - int(at[d]) + int(lengths[w])
                    if own and own[-1]["past"] >= start:
                        own[-1]["past"] = max(own[-1]["past"], past)
                    else:
                        own.append({"first": start, "past": past})
                    items[begin + d].append(index.windows.ids[item[w]])
            span = pa.list_(pa.struct([("first", pa.int64()), ("past", pa.int64())]))
            unique = pa.array([sorted(set(own)) for own in items], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(spans, span), unique],
                names=["doc_id", "n_words", "spans", "items"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(find, FOUND)


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, the ``spans`` of words hit and the ids of the ``items`` found."""
    parts = block_count(benchmark)
    if parts < 2:
        return _find(docs, next(prefix_indexes(docs, benchmark, parts, window_words), None))
    docs = _stored(docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id()))
    texts = docs.select(F.col("row").alias("doc_id"), "text")
    path = scratch_path(docs.sparkSession, "benchmark-windows")
    _find(texts, None).write.parquet(path)
    for index in prefix_indexes(docs, benchmark, parts, window_words):
        _find(texts, index).where("size(items) > 0").write.mode("append").parquet(path)
    found = docs.sparkSession.read.parquet(path).groupBy(F.col("doc_id").alias("row"))
    found = found.agg(
        F.max("n_words").alias("n_words"),
        F.flatten(F.collect_list("spans")).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
    )
    return docs.select("row", F.col("doc_id").cast("long")).join(found, "row").drop("row")


def words_hit(spans: Column) -> Column:
    """Words covered by the spans, each counted once."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("past"))

    def cover(seen: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0).cast("long"), span["past"] - F.greatest(span["first"], seen["past"]))
        return F.struct((seen["n"] + new).alias("n"), F.greatest(seen["past"], span["past"]).alias("past"))

    return F.aggregate(F.array_sort(spans), start, cover, lambda seen: seen["n"])


def keep_clean(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """The documents without any window of the benchmark, all columns unchanged."""
    at = docs.columns.index("text")

    def without(index: PrefixIndex, rows: DataFrame) -> DataFrame:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = [np.empty(0, bool)]
                for group in text_groups(encoded(batch.column(at))):
                    words, bounds = hashed_words(group, NOT_ALPHANUMERIC)
                    clean.append(np.bincount(index.matches(words, bounds)[0], minlength=len(group)) == 0)
                yield batch.filter(pa.array(np.concatenate(clean)))

        return rows.mapInArrow(keep, docs.schema)

    kept, parts = docs, block_count(benchmark)
    for index in prefix_indexes(docs, benchmark, parts, window_words):
        kept = without(index, kept)
        if parts > 1:  # else the tasks of the last pass would hold the windows of all blocks
            kept = _stored(kept)
    return kept
