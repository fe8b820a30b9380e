"""Document quality from pairwise preferences (Bradley-Terry).

A document's score is a weighted sum of measures of its writing: which kinds of characters follow
each other, how varied its words are, how often lines repeat, how long words are. The weights are
learned from pairs of one good and one bad document: the chance that the good one is preferred is
the logistic function of the difference of their scores. All labelled documents are then scored:
the score below which as large a share of them lies as was labelled bad becomes the threshold, and
scores are mapped to 0 to 1 with the threshold at ``ACCEPTED``.

The weights are fitted on at most ``LABELLED_ROWS`` documents of each label, chosen by a hash of
their id; texts are read whole. Null and empty texts get a score like any other. Without both kinds of labels nothing
can be learned and every document scores ``ACCEPTED``. Other columns are ignored, whatever their
names; repeated rows are scored alike.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure_stats.llm.linear import fit_logistic, sample_ids
from exposure_stats.llm.text import LOWER_ASCII, encoded
from exposure_stats.session import scratch_path

#: Labelled documents that the model is fitted on, at most, of each label.
LABELLED_ROWS = 2000
#: Preference pairs drawn from them.
PAIRS = 10_000
#: One over the share of labelled documents by which the threshold's rank may be off.
RANK_ACCURACY = 100_000
#: Scores from here on count as good.
ACCEPTED = 0.7

# Kinds of characters: lower case, upper case, digit, space, line break, each mark on its own, other.
_MARKS = b".,;:!?'\"|#$%&*()-_/<>=@"
_KINDS = np.full(256, 5 + len(_MARKS), np.uint16)
for _kind, _bytes in enumerate([range(97, 123), range(65, 91), range(48, 58), b" \t", b"\r\n", *([m] for m in _MARKS)]):
    _KINDS[list(_bytes)] = _kind
_KINDS[128:] = 0
_N = int(_KINDS.max()) + 1
_PIECE = 1 << 20


def measures(text: bytes) -> np.ndarray:
    """The measures of one whole text."""
    kinds = np.zeros(_N * _N)
    data = np.frombuffer(b"\n" + text + b"\n", np.uint8)
    for at in range(0, len(data) - 1, _PIECE):
        codes = _KINDS[data[at : at + _PIECE + 1]]
        kinds += np.bincount(codes[:-1] * np.uint16(_N) + codes[1:], minlength=_N * _N)
    words = text.translate(LOWER_ASCII).split()
    lines = [line for line in text.split(b"\n") if line]
    often = Counter(words)
    n = max(1, len(words))
    lengths = np.fromiter(map(len, often), np.float64, len(often)) if often else np.zeros(1)
    repeats = sum(a == b for a, b in zip(words, words[1:], strict=False))
    words_measures = [
        np.log1p(len(words)) / 10,
        np.log1p(len(often)) / np.log1p(n),
        max(often.values(), default=0) / n,
        repeats / n,
        len(set(lines)) / max(1, len(lines)),
        min(lengths.mean(), 50) / 10,
        min(lengths.std(), 50) / 10,
        float(not words),
    ]
    return np.concatenate([np.sqrt(kinds / kinds.sum()), words_measures])


@dataclass(frozen=True)
class QualityModel:
    """Weights of the measures, the threshold and the spread of scores around it."""

    weights: np.ndarray
    threshold: float
    spread: float

    def score(self, text: bytes) -> float:
        """From 0 to 1; good from ``ACCEPTED`` on."""
        if not self.spread:
            return ACCEPTED
        above = (float(measures(text) @ self.weights) - self.threshold) / self.spread
        if above >= 0:
            return 1 - (1 - ACCEPTED) * float(np.exp(-above))
        return min(ACCEPTED * float(np.exp(max(above, -500))), float(np.nextafter(ACCEPTED, 0)))


def fit_quality(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> QualityModel:
    """Fit on the texts of ``docs`` that ``labels`` (``doc_id, quality``) marks as 1 or 0."""
    labels = labels.select("doc_id", F.col("quality").cast("int").alias("label")).where("label in (0, 1)")
    shares = {row.label: row["count"] for row in labels.groupBy("label").count().collect()}
    if len(shares) < 2:
        return QualityModel(np.zeros(0), 0.0, 0.0)
    chosen = sample_ids(labels, labelled_rows)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measures(text).astype(np.float32).tobytes() for text in encoded(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], names=["label", "row"])

    # Two labels, each with a bounded number of ids, so the side is safe to broadcast.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
    rows = sample.mapInArrow(measure, "label int, row binary").collect()
    labels_found = np.array([row.label for row in rows])
    good, bad = np.flatnonzero(labels_found == 1), np.flatnonzero(labels_found == 0)
    if not len(good) or not len(bad):
        return QualityModel(np.zeros(0), 0.0, 0.0)
    x = np.stack([np.frombuffer(row.row, np.float32) for row in rows])
    draw = np.random.default_rng(11)
    preferred, other = draw.choice(good, PAIRS), draw.choice(bad, PAIRS)
    # Each pair is shown in a random order, so that both outcomes occur.
    first = draw.integers(0, 2, PAIRS)
    difference = (x[preferred] - x[other]) * np.where(first, 1, -1).astype(np.float32)[:, None]
    weights = fit_logistic(difference, first, penalty=1e-5)
    threshold = _threshold(docs, labels, weights)
    return QualityModel(weights, threshold, float(max((x @ weights).std() / 4, 1e-9)))


def _threshold(docs: DataFrame, labels: DataFrame, weights: np.ndarray) -> float:
    """The score that as large a share of all labelled documents stays below as is labelled bad."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([float(measures(text) @ weights) for text in encoded(batch.column(1))], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], names=["doc_id", "score"])

    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    path = scratch_path(spark, "labelled-scores")
    # Only ids and scores are joined with the labels, never texts.
    rows.mapInArrow(weigh, "doc_id long, score double").join(labels, "doc_id").write.parquet(path)
    scores = spark.read.schema("score double, label int").parquet(path)
    # Half a document less than were labelled bad, so that rounding never reaches the next rank.
    share = scores.agg((F.sum(1 - F.col("label")) - 0.5) / F.count(F.lit(1))).first()[0]
    last = scores.agg(F.percentile_approx("score", float(share), RANK_ACCURACY)).first()[0]
    following = scores.where(F.col("score") > last).agg(F.min("score")).first()[0]
    return last if following is None else (last + following) / 2


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` for every document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(map(model.score, encoded(batch.column(1))), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], names=["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(score, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents that score at least ``ACCEPTED``, all columns unchanged."""
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [model.score(text) >= ACCEPTED for text in encoded(batch.column(at))]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
