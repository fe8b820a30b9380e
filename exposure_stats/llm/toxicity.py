"""Toxicity by multiple-instance learning: documents are labelled, sentences are judged.

A sentence is toxic with a chance that depends on the telling words it holds (logistic); one
without such words is not. A document is toxic unless none of its sentences is (noisy-or), or for
reasons that no sentence shows, which get one small chance of their own. Words and chances are
learned from document labels alone: the words are those that documents of one label hold
significantly more often, the weights maximise the likelihood of the labels under a penalty that
drops the words without effect. The learned chances then tell which sentences offend.

At most ``LABELLED_ROWS`` labelled documents are used of each label, chosen by a hash of their id;
texts are read whole. Null and empty texts hold no sentence and score like any other. With one
kind of label only, every document scores as that kind; without labels, 0. Other columns are
ignored, whatever their names; repeated rows are scored alike, null ids kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure_stats.llm.linear import sample_ids
from exposure_stats.llm.text import NOT_ALPHANUMERIC, counted, encoded, placed_words, text_groups
from exposure_stats.session import scratch_path

#: Labelled documents that the model is fitted on, at most, of each label.
LABELLED_ROWS = 4000
#: Words that the model knows, at most.
TELLING_WORDS = 2000
#: Standard errors by which a telling word's share of documents differs between the labels.
SIGNIFICANT = 5.0
#: Scores from here on count as toxic.
TOXIC = 0.5

#: Steps of the fit, and what it costs to move a weight away from what its word alone tells.
STEPS = 500
PENALTY = 1e-5
#: A sentence whose words have no effect is toxic with a log odds of this, at most.
MOST_BASE = -5.0
#: Words that change the log odds by less are left out of the model.
LEAST_WEIGHT = 1.0

_ENDS = np.isin(np.arange(256), list(b".!?\n"))


def _sentence_ends(texts: list[bytes]) -> np.ndarray:
    """Where the sentences of the texts, joined by line breaks, are past."""
    return np.flatnonzero(_ENDS[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]) + 1


@dataclass(frozen=True)
class ToxicityModel:
    """Hashes of the telling words in ascending order, their weights, and the chances without them.

    ``base`` is the weight that every sentence with a telling word starts from, ``unseen`` the
    chance that a document is toxic without a toxic sentence.
    """

    words: np.ndarray
    weights: np.ndarray
    base: float
    unseen: float

    def telling(self, starts: np.ndarray, hashes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The telling words of each sentence, once each: sentences in order, and the words' numbers."""
        if not len(self.words):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        number = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        found = self.words[number] == hashes
        once = np.unique(np.searchsorted(ends, starts[found], "right") * len(self.words) + number[found])
        return once // len(self.words), once % len(self.words)

    def held(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The same for one text."""
        starts, hashes, _ = placed_words([text], NOT_ALPHANUMERIC)
        return self.telling(starts, hashes, _sentence_ends([text]))

    def judge(self, texts: list[bytes]) -> list[tuple[float, list[dict]]]:
        """Score of every text, and the offending sentences of toxic ones."""
        starts, hashes, bounds = placed_words(texts, NOT_ALPHANUMERIC)
        ends = _sentence_ends(texts)
        sentence, number = self.telling(starts, hashes, ends)
        first = np.flatnonzero(np.diff(sentence, prepend=-1))
        logit = np.add.reduceat(self.weights[number], first) + self.base if len(first) else np.zeros(0)
        sentence = sentence[first]
        of_text = np.searchsorted(bounds, ends[sentence], "left") - 1
        rate = np.bincount(of_text, np.logaddexp(0, logit), len(texts))
        scores = 1 - (1 - self.unseen) * np.exp(-rate)
        judged: list[tuple[float, list[dict]]] = [(float(score), []) for score in scores]
        chance = 1 / (1 + np.exp(-logit))
        for text in np.unique(of_text[scores[of_text] >= TOXIC]):
            own = of_text == text
            worst = own & (chance >= chance[own].max() / 2)
            # Offsets in bytes become offsets in characters of the text.
            opens = (np.frombuffer(texts[text], np.uint8) & 0xC0) != 0x80
            characters = np.append(0, np.cumsum(opens))
            start, past = (np.clip(x - bounds[text], 0, len(opens)) for x in (np.append(0, ends)[sentence], ends[sentence]))
            judged[text][1].extend(
                {"start": int(a), "past": int(b), "score": float(c)}
                for a, b, c in zip(characters[start[worst]], characters[past[worst]], chance[worst], strict=True)
            )
        return judged


def _word_shares(sample: DataFrame, rows: dict[int, int]) -> DataFrame:
    """``word, toxic, clean``: words with the documents of each label that hold them, if telling."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(0).to_numpy(zero_copy_only=False)
            at = 0
            for texts in text_groups(encoded(batch.column(1))):
                starts, hashes, bounds = placed_words(texts, NOT_ALPHANUMERIC)
                places = np.searchsorted(starts, bounds)
                held = [np.unique(hashes[a:b]) for a, b in zip(places, places[1:])]
                for label in (0, 1):
                    of_label = [words for words, own in zip(held, labels[at:]) if own == label]
                    words, documents = counted(np.concatenate([np.empty(0, np.uint64), *of_label]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(words.view(np.int64)), pa.array(np.full(len(words), label)), pa.array(documents)],
                        names=["word", "label", "documents"],
                    )
                at += len(texts)

    counts = sample.mapInArrow(count, "word long, label long, documents long").groupBy("word")
    toxic, clean = (F.coalesce(F.sum(F.when(F.col("label") == k, F.col("documents"))), F.lit(0)) for k in (1, 0))
    shares = counts.agg(toxic.alias("toxic"), clean.alias("clean"))
    n1, n0 = F.lit(float(rows[1])), F.lit(float(rows[0]))
    pooled = (F.col("toxic") + F.col("clean") + 1) / (n1 + n0 + 2)
    error = F.sqrt(pooled * (1 - pooled) * (1 / n1 + 1 / n0))
    return shares.withColumn("errors", F.abs(F.col("toxic") / n1 - F.col("clean") / n0) / error)


def _fit_weights(held: list[tuple], alone: np.ndarray, share: float) -> tuple[np.ndarray, float, float]:
    """Weights, base and unseen chance, by penalised maximum likelihood.

    ``held`` has, per document, its label and the sentence and number of each telling word in it;
    ``alone`` the log odds ratio that each word has on its own, from which its weight starts, so that
    words which always come together share their effect; ``share`` is the share of toxic documents
    among all labelled ones.
    """
    toxic = np.array([label == 1 for label, _, _ in held])
    number = np.concatenate([numbers for _, _, numbers in held]).astype(np.int64)
    document = np.repeat(np.arange(len(held)), [len(numbers) for _, _, numbers in held])
    sentence = np.concatenate([sentences for _, sentences, _ in held])
    # A row is a sentence: it begins where the document or the sentence changes.
    begins = (np.diff(document, prepend=-1) != 0) | (np.diff(sentence, prepend=-1) != 0)
    row, of_row = np.cumsum(begins) - 1, document[begins]
    # The samples of the labels are of like size, the labels themselves may not be.
    importance = np.where(toxic, share / toxic.sum(), (1 - share) / (~toxic).sum())
    # Weights of the words, then the base, then the log of the rate at which documents are toxic unseen.
    at = np.append(alone, [MOST_BASE, -4.0])
    mean, spread = np.zeros(len(at)), np.zeros(len(at))
    for step in range(1, STEPS + 1):
        logit = np.bincount(row, at[number], len(of_row)) + at[-2]
        rate = np.bincount(of_row, np.logaddexp(0, logit), len(held)) + np.exp(at[-1])
        # A clean document costs its rate, a toxic one -log(1 - exp(-rate)).
        slope = importance * np.where(toxic, -1 / np.expm1(np.clip(rate, 1e-12, 500)), 1)
        by_row = slope[of_row] / (1 + np.exp(-logit))
        by_word = np.bincount(number, by_row[row], len(alone)) + PENALTY * (at[:-2] - alone)
        gradient = np.append(by_word, [by_row.sum(), slope.sum() * np.exp(at[-1])])
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        pace = 0.1 * (1 - step / (STEPS + 1)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
        at = at - pace * mean / (1 - 0.9**step)
        at[-2:] = np.clip(at[-2:], -20, [MOST_BASE, 2])
    return at[:-2], float(at[-2]), float(-np.expm1(-np.exp(at[-1])))


def fit_toxicity(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> ToxicityModel:
    """Fit on the texts of ``docs`` that ``labels`` (``doc_id, toxic``) marks as 1 or 0."""
    spark = docs.sparkSession
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("label")).where("label in (0, 1)")
    rows = {row.label: row["count"] for row in labels.groupBy("label").count().collect()}
    nothing = np.empty(0, np.uint64)
    if len(rows) < 2:
        return ToxicityModel(nothing, np.zeros(0), 0.0, float(1 in rows))
    chosen = sample_ids(labels, labelled_rows)
    path = scratch_path(spark, "labelled-texts")
    # Two labels, each with a bounded number of ids, so the side is safe to broadcast.
    sample = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
    sample.select("label", "text").write.parquet(path)
    sample = spark.read.parquet(path)
    sampled = {row.label: row["count"] for row in sample.groupBy("label").count().collect()}
    share = rows[1] / (rows[0] + rows[1])
    if len(sampled) < 2:
        return ToxicityModel(nothing, np.zeros(0), 0.0, share)
    telling = _word_shares(sample, sampled).where(F.col("errors") >= SIGNIFICANT)
    best = telling.orderBy(F.desc("errors"), "word").limit(TELLING_WORDS).collect()
    words = np.array([row.word for row in best], np.int64).view(np.uint64)
    toxic, clean = (np.array([row[label] for row in best]) for label in ("toxic", "clean"))
    alone = np.log((toxic + 0.5) / (sampled[1] + 1)) - np.log((clean + 0.5) / (sampled[0] + 1))
    words, alone = words[np.argsort(words)], alone[np.argsort(words)]
    known = ToxicityModel(words, np.zeros(len(words)), 0.0, share)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [known.held(text) for text in encoded(batch.column(1))]
            parts = [pa.array([part[k].astype(np.int32).tobytes() for part in rows], pa.binary()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *parts], names=["label", "sentences", "numbers"])

    found = sample.mapInArrow(find, "label int, sentences binary, numbers binary").collect()
    held = [(r.label, np.frombuffer(r.sentences, np.int32), np.frombuffer(r.numbers, np.int32)) for r in found]
    weights, base, unseen = _fit_weights(held, alone, share)
    matter = np.abs(weights) >= LEAST_WEIGHT
    return ToxicityModel(words[matter], weights[matter], base, unseen)


def judge_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, offending`` of every document.

    ``offending`` lists the sentences that make a toxic document toxic: where each starts and ends
    in the text, in characters, and its own chance. It is empty for other documents.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = [found for texts in text_groups(encoded(batch.column(1))) for found in model.judge(texts)]
            scores, offending = zip(*judged, strict=True) if judged else ((), ())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("past", pa.int64()), ("score", pa.float64())]))
            columns = [batch.column(0), pa.array(scores, pa.float64()), pa.array(offending, kind)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "score", "offending"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(
        judge, "doc_id long, score double, offending array<struct<start: long, past: long, score: double>>"
    )
