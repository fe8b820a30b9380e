r"""Language-model scores from a probabilistic suffix tree.

The model reads a text as its words, lower-cased and each followed by one space, one byte after
the other, with a line break as the end. Its contexts have variable length: every context of up to
``DEPTH`` bytes that was met ``LEAST_COUNT`` times is a state if the distribution of the next byte
diverges from that of its longest proper suffix, so the tree grows with the corpus. Distributions
are smoothed with those of their suffixes down to equal chances for all bytes, so every text has a
probability. A byte is scored by the longest suffix of what precedes it that is a state.

The tree is a table of its contexts, with every byte met after each. A byte and the ``DEPTH`` bytes
before it determine its chance, so each such sequence of the corpus has its chance worked out once.
The most frequent sequences, a bounded number, travel to the tasks in a hash table of fixed size; the
few others in the scored texts, known or never met, find their chances in the tree by joins.

Frequent words are known better as a whole than from their spelling. The chance of a word is
therefore the weighted mean of what the tree gives for its bytes and of its frequency with one
added to each count. All words never met share one count, divided among them by their spelling, so
the chances of all texts add up to one at most. The score from the frequencies alone, where each
word never met takes the whole shared count, is returned as a base to compare with. Counts cover
all training documents. The most frequent words, a bounded number, travel to the tasks; all other
words find their counts by a join.

Null and empty texts consist of the end alone. Repeated rows are scored alike. Words are compared
by 64-bit hashes. Without training documents all bytes are equally likely. Other columns are
ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exposure_stats.llm.text import LOWER_ASCII, SPACES, encoded, hashed_words, text_groups
from exposure_stats.session import scratch_path

DEPTH = 5
#: Times that a context must be met to be a state.
LEAST_COUNT = 2
#: Log-likelihood (in nats) that a distribution of its own must gain.
LEAST_GAIN = 10.0
DISCOUNT = 0.5
#: Weight of word frequencies beside the tree.
WORD_WEIGHT = 0.4
#: Words whose counts every task holds.
HEAD_WORDS = 1 << 18
#: Sequences of bytes whose chances every task holds, and the bits that number their places.
HEAD_SEQUENCES = 1 << 20
PLACE_BITS = 22
_END = ord("\n")
_GROUP_BYTES = 1 << 20
_PIECE_BYTES = 1 << 20
_HELD = 1 << 21


def normalized(text: bytes) -> bytes:
    """The bytes that the model reads for a text."""
    return b" ".join([*text.translate(LOWER_ASCII).split(), b"\n"])


def context_symbols(data: np.ndarray) -> np.ndarray:
    """Each byte but the first, with up to ``DEPTH`` bytes before it, packed into one number.

    Contexts do not reach back over the end of the previous text.
    """
    padded = np.concatenate([np.zeros(DEPTH - 1, np.uint8), data]).astype(np.uint64)
    size = len(data) - 1
    packed = np.zeros(size, np.uint64)
    for place in range(DEPTH):
        byte = padded[place : place + size]
        packed[byte == _END] = 0
        packed = packed << np.uint64(8) | byte
    return packed << np.uint64(8) | data[1:]


def sequence_pieces(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """What ``context_symbols`` gives, in pieces of bounded size, each with its place in the whole."""
    for at in range(0, len(data) - 1, _PIECE_BYTES):
        begin = max(0, at - DEPTH + 1)
        yield at, context_symbols(data[begin : at + _PIECE_BYTES + 1])[at - begin :]


def _added_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[first], np.add.reduceat(counts, first)


class _Counter:
    """Counts keys in sorted arrays and hands them over before they take too much memory."""

    def __init__(self, kind: int) -> None:
        self.kind, self.parts, self.size = kind, [], 0

    def add(self, keys: np.ndarray) -> None:
        """Count each key once more."""
        if len(keys):
            self.parts.append(np.unique(keys, return_counts=True))
            self.size += len(self.parts[-1][0])

    def take(self, least: int) -> Iterator[pa.RecordBatch]:
        """The counts so far, if there are more than ``least`` of them even when added up."""
        if self.size <= least:
            return
        keys, counts = _added_up(*(np.concatenate(column) for column in zip(*self.parts, strict=True)))
        self.parts, self.size = [(keys, counts)], len(keys)
        if len(keys) > least // 2:
            self.parts, self.size = [], 0
            kind = pa.array(np.full(len(keys), self.kind, np.int32))
            columns = [kind, pa.array(keys.view(np.int64)), pa.array(counts.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["kind", "key", "n"])


def corpus_counts(docs: DataFrame) -> DataFrame:
    """``kind, key, n`` over all documents: 0 counts words, 1 bytes in context, 2 texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, contexts, texts = _Counter(0), _Counter(1), _Counter(2)
        for batch in batches:
            for group in text_groups(map(normalized, encoded(batch.column(0))), _GROUP_BYTES):
                words.add(hashed_words(group, SPACES)[0])
                for _, sequences in sequence_pieces(np.frombuffer(b"\n" + b"".join(group), np.uint8)):
                    contexts.add(sequences)
                    yield from contexts.take(_HELD)
                texts.add(np.zeros(len(group), np.uint64))
                yield from words.take(_HELD)
        for counter in (words, contexts, texts):
            yield from counter.take(0)

    path = scratch_path(docs.sparkSession, "corpus-counts")
    rows = docs.select(F.col("text").cast("string")).mapInArrow(count, "kind int, key long, n long")
    rows.groupBy("kind", "key").agg(F.sum("n").alias("n")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


@dataclass(frozen=True)
class HeldSequences:
    """Log10 chances of the frequent sequences, in a table with two places for each.

    A sequence that finds both places taken by others is left out, like a rare one.
    """

    sequence: np.ndarray
    log_chance: np.ndarray

    @staticmethod
    def _places(sequences: np.ndarray, size: int) -> Iterator[np.ndarray]:
        for factor in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F):
            yield sequences * np.uint64(factor) >> np.uint64(65 - size.bit_length())

    @classmethod
    def of(cls, sequences: np.ndarray, log_chances: np.ndarray) -> HeldSequences:
        """The table of sequences given from the rarest to the most frequent."""
        held = np.full(1 << PLACE_BITS, 2**64 - 1, np.uint64), np.zeros(1 << PLACE_BITS, np.float32)
        out = np.arange(len(sequences))
        for places in cls._places(sequences, 1 << PLACE_BITS):
            out = out[held[0][places[out]] == 2**64 - 1]
            held[0][places[out]], held[1][places[out]] = sequences[out], log_chances[out]
            out = np.flatnonzero(held[0][places] != sequences)
        return cls(*held)

    def __call__(self, sequences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log10 chance of each sequence, 0 if it is not held, and the positions of those not held."""
        first, second = self._places(sequences, len(self.sequence))
        found = np.where(self.sequence[first] == sequences, self.log_chance[first], np.float32(1))
        missing = np.flatnonzero(found == 1)
        other = second[missing]
        found[missing] = np.where(self.sequence[other] == sequences[missing], self.log_chance[other], np.float32(1))
        missing = missing[found[missing] == 1]
        found[missing] = 0
        return found, missing


def grow_tree(counts: DataFrame) -> DataFrame:
    """``length, context, symbol, n, own, unseen, chance``: every context with the bytes met after it.

    ``chance`` is that of the byte after the longest suffix of the context that is a state; ``own``
    tells whether that is the context itself. A byte never met after a state has ``unseen`` times
    the chance that it has after the next shorter one.
    """
    spark = counts.sparkSession
    path = scratch_path(spark, "states")
    of_context = Window.partitionBy("context")
    for length in range(DEPTH + 1):
        context = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * length) - 1).cast("long"))
        level = counts.where("kind = 1").select(
            context.alias("context"), F.col("key").bitwiseAND(F.lit(255)).alias("symbol"), "n"
        )
        if length:
            level = level.where(F.shiftright("context", 8 * (length - 1)) > 0)  # else the text began later
        level = level.groupBy("context", "symbol").agg(F.sum("n").alias("n"))
        if length:
            suffix = F.col("context").bitwiseAND(F.lit((1 << 8 * (length - 1)) - 1).cast("long"))
            known = spark.read.parquet(f"{path}/length={length - 1}")
            known = known.select(F.col("context").alias("suffix"), "symbol", F.col("chance").alias("shorter"))
            level = level.withColumn("suffix", suffix).join(known, ["suffix", "symbol"])
        else:
            level = level.withColumn("shorter", F.lit(1 / 256))
        level = level.select(
            "context",
            "symbol",
            "n",
            "shorter",
            F.sum("n").over(of_context).alias("total"),
            F.count("*").over(of_context).alias("met"),
            F.sum(F.col("n") * F.log(F.col("n") / F.col("shorter"))).over(of_context).alias("gain"),
        )
        gain = F.col("gain") - F.col("total") * F.log("total")
        own = (F.col("total") >= LEAST_COUNT) & (gain >= LEAST_GAIN) if length else F.lit(True)
        unseen = DISCOUNT * F.col("met") / F.col("total")
        smoothed = (F.col("n") - DISCOUNT) / F.col("total") + unseen * F.col("shorter")
        level.select(
            "context",
            "symbol",
            "n",
            own.alias("own"),
            unseen.alias("unseen"),
            F.when(own, smoothed).otherwise(F.col("shorter")).alias("chance"),
        ).write.parquet(f"{path}/length={length}")
    return spark.read.parquet(path)


def frequent_sequences(tree: DataFrame) -> HeldSequences:
    """The sequences that tasks hold."""
    begins = F.expr("shiftright(context, 8 * (length - 1))") == _END
    whole = tree.where((F.col("length") == DEPTH) | (F.col("length") > 0) & begins)  # no longer context exists
    head = whole.where(is_frequent(whole, HEAD_SEQUENCES, F.col("n"))).select(
        (F.shiftleft("context", 8) + F.col("symbol")).alias("sequence"),
        F.log10("chance").cast("float").alias("log_chance"),
        "n",
    )
    head = head.toArrow()
    order = np.argsort(head["n"].to_numpy(), kind="stable")
    return HeldSequences.of(head["sequence"].to_numpy()[order].view(np.uint64), head["log_chance"].to_numpy()[order])


def sequence_chances(sequences: DataFrame, tree: DataFrame) -> DataFrame:
    """``sequence, log_chance`` of each distinct ``sequence``, known or never met, by the longest states."""
    lengths = F.explode(F.sequence(F.lit(0), F.lit(DEPTH))).alias("length")
    asked = sequences.select("sequence").distinct().select("sequence", lengths)
    context = F.expr("shiftright(sequence, 8) & (shiftleft(1L, 8 * length) - 1)")
    asked = asked.withColumns({"context": context, "symbol": F.col("sequence").bitwiseAND(F.lit(255))})
    asked = asked.where((F.col("length") == 0) | (F.expr("shiftright(context, 8 * (length - 1))") > 0))
    states = tree.where("own").groupBy("length", "context").agg(F.max("unseen").alias("unseen"))
    met = tree.select("length", "context", "symbol", "chance")
    # A byte met after a context was met after its suffixes, too: the longest such context counts,
    # and all longer states pass on a part of its chance.
    found = asked.join(met, ["length", "context", "symbol"], "left").join(states, ["length", "context"], "left")
    longest = F.max_by("chance", F.when(F.col("chance").isNotNull(), F.col("length")))
    passed_on = F.sum(F.when(F.col("chance").isNull(), F.log10("unseen")).otherwise(0.0))
    chance = F.log10(F.coalesce(longest, F.lit(1 / 256))) + F.coalesce(passed_on, F.lit(0.0))
    return found.groupBy("sequence").agg(chance.alias("log_chance"))


def is_frequent(counts: DataFrame, most: int, n: Column) -> Column:
    """Whether ``n`` is above the frequency that at most ``most`` rows of ``counts`` reach.

    The limit comes from a histogram of frequencies, so nothing is sorted or gathered.
    """

    def magnitude(n: Column) -> Column:
        return F.floor(F.log2(n) * 16)

    histogram = counts.groupBy(magnitude(F.col("n")).alias("magnitude")).count().orderBy(F.desc("magnitude")).collect()
    sizes = np.cumsum([row["count"] for row in histogram])
    fitting = int(np.searchsorted(sizes, most, "right"))
    least = histogram[fitting - 1].magnitude if fitting else np.iinfo(np.int32).max
    return magnitude(n) >= int(least)


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every document.

    Tokens are the words and the end. ``score`` is the model's log10 probability of the text,
    ``base_score`` that from word frequencies alone, ``n_known`` counts tokens seen in training.
    """
    spark = docs.sparkSession
    counts = corpus_counts(training)
    tree = grow_tree(counts)
    held = frequent_sequences(tree)
    words = counts.where("kind = 0")
    distinct, occurrences = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    texts = counts.where("kind = 2").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    train_tokens = occurrences + texts
    size = float(train_tokens + distinct + bool(texts) + 1)
    head = words.where(is_frequent(words, HEAD_WORDS, F.col("n"))).select("key", "n").toArrow()
    order = np.argsort(head["key"].to_numpy().view(np.uint64))
    keys = np.append(head["key"].to_numpy().view(np.uint64)[order], np.uint64(2**64 - 1))
    chances = np.append((head["n"].to_numpy()[order] + 1.0) / size, 1.0)
    end_chance = (texts + 1) / size

    word = pa.struct({"token": pa.int64(), "key": pa.int64(), "chance": pa.float64(), "spelled": pa.float64()})
    other = pa.struct({"token": pa.int64(), "sequence": pa.int64(), "times": pa.int64()})

    def lists(kind: pa.StructType, columns: list[pa.Array], bounds: np.ndarray) -> pa.Array:
        rows = pa.StructArray.from_arrays(columns, fields=list(kind))
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for group in text_groups(map(normalized, encoded(batch.column(1))), _GROUP_BYTES):
                data = np.frombuffer(b"\n" + b"".join(group), np.uint8)
                ends = np.flatnonzero((data[1:] == 32) | (data[1:] == _END))  # of all tokens
                by_byte = np.empty(len(data) - 1, np.float32)
                others = [np.empty((2, 0), np.int64)]
                for at, sequences in sequence_pieces(data):
                    by_byte[at : at + len(sequences)], missing = held(sequences)
                    others.append(np.stack([np.searchsorted(ends, at + missing), sequences[missing].view(np.int64)]))
                spelled = np.add.reduceat(by_byte, np.append(0, ends[:-1] + 1), dtype=np.float64)
                is_end = data[1:][ends] == _END
                hashes = np.zeros(len(ends), np.uint64)
                hashes[~is_end], _ = hashed_words(group, SPACES)
                key = np.searchsorted(keys[:-1], hashes)
                known = is_end | (keys[key] == hashes)
                chance = np.where(is_end, end_chance, chances[key])
                (token, sequence), times = np.unique(np.hstack(others), axis=1, return_counts=True)
                settled = known.copy()
                settled[token] = False
                both = WORD_WEIGHT * chance + (1 - WORD_WEIGHT) * 10**spelled
                past = np.flatnonzero(is_end) + 1
                first = np.append(0, past[:-1])
                rest = np.flatnonzero(~settled)
                word_columns = [
                    pa.array(rest),
                    pa.array(hashes[rest].view(np.int64)),
                    pa.array(chance[rest], mask=~known[rest]),
                    pa.array(spelled[rest]),
                ]
                other_columns = [pa.array(x) for x in (token, sequence, times)]
                arrays = [
                    batch.column(0).slice(done, len(group)),
                    pa.array(past - first),
                    pa.array(np.add.reduceat(known & ~is_end, first, dtype=np.int64)),
                    pa.array(np.add.reduceat(np.where(known, np.log10(chance), 0), first)),
                    pa.array(np.add.reduceat(np.where(settled, np.log10(both), 0), first)),
                    lists(word, word_columns, np.searchsorted(rest, np.append(0, past))),
                    lists(other, other_columns, np.searchsorted(token, np.append(0, past))),
                ]
                names = ["doc_id", "n_tokens", "known", "base", "model", "rest", "others"]
                yield pa.RecordBatch.from_arrays(arrays, names=names)
                done += len(group)

    path = scratch_path(spark, "scored-texts")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score,
        "doc_id long, n_tokens long, known long, base double, model double, "
        "rest array<struct<token: long, key: long, chance: double, spelled: double>>, "
        "others array<struct<token: long, sequence: long, times: long>>",
    )
    rows.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    scored = spark.read.parquet(path)
    rest = scored.select("row", F.inline("rest"))
    others = scored.select("row", F.inline("others"))
    spelled = others.join(sequence_chances(others, tree), "sequence").groupBy("row", "token")
    rest = rest.join(spelled.agg(F.sum(F.col("times") * F.col("log_chance")).alias("more")), ["row", "token"], "left")
    rest = rest.withColumn("spelled", F.col("spelled") + F.coalesce("more", F.lit(0.0))).drop("more")
    found = rest.where("chance is null").join(words.select("key", "n"), "key", "left")
    # Frequent words already have their chance.
    found = found.unionByName(rest.where("chance is not null"), allowMissingColumns=True)
    from_count = (F.coalesce("n", F.lit(0)) + 1.0) / size
    met = F.log10(WORD_WEIGHT * F.coalesce("chance", from_count) + (1 - WORD_WEIGHT) * F.pow(F.lit(10.0), "spelled"))
    # Words never met share one count: each gets the part that its spelling has.
    never_met = F.col("spelled") + float(np.log10(WORD_WEIGHT / size + 1 - WORD_WEIGHT))
    rest = found.groupBy("row").agg(
        F.count("n").alias("more_known"),
        F.sum(F.when(F.col("chance").isNull(), F.log10(from_count)).otherwise(0.0)).alias("more_base"),
        F.sum(F.when(F.coalesce("chance", "n").isNull(), never_met).otherwise(met)).alias("more_model"),
    )
    none = F.lit(0)
    return (
        scored.drop("rest", "others")
        .join(rest, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (F.col("known") + F.coalesce("more_known", none) + int(bool(texts))).alias("n_known"),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            (F.col("base") + F.coalesce("more_base", none)).alias("base_score"),
            (F.col("model") + F.coalesce("more_model", none)).alias("score"),
        )
    )
