"""Language identification by hierarchical discrimination.

Texts are described by hashed runs of one to three lower-case letters. Languages with similar
letter statistics are grouped into families. A text's family is decided first, by one linear
support vector machine per family against the rest; inside the family every two languages are
told apart by a machine of their own, and the language that wins most of its duels is returned.

Training uses at most ``PER_LANGUAGE`` documents of each language, chosen by a hash of their id.
Texts are always read whole. A text that is null or has no letter is undetermined (``und``, score
0), and so is every text when there is nothing to learn from. Rows with a null language or
repeated rows do no harm; other columns are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure_stats.llm.linear import fit_svm, sample_ids

#: Documents of each language that the model is fitted on, at most.
PER_LANGUAGE = 400
FEATURES = 2048
UNDETERMINED = "und"
#: Mean similarity of letter statistics from which languages form one family.
FAMILY_SHARE = 0.5

_LETTER = regex.compile(r"\p{L}")
_IN_WORD = np.zeros(256, np.uint32)
_IN_WORD[list(range(97, 123)) + list(range(128, 256))] = list(range(1, 155))
_PIECE = 1 << 20


def features(text: str) -> np.ndarray | None:
    """Relative frequencies of hashed letter runs, scaled to length 1; None without letters."""
    if not _LETTER.search(text):
        return None
    data = np.frombuffer(b" " + text.lower().encode("utf-8", "surrogatepass") + b" ", np.uint8)
    total = np.zeros(FEATURES)
    for at in range(0, len(data), _PIECE):
        codes = _IN_WORD[data[at : at + _PIECE + 2]]
        if len(codes) < 3:
            break
        pairs = codes[:-1] * np.uint32(2654435761) + codes[1:] * np.uint32(40503)
        threes = pairs[:-1] * np.uint32(97) + codes[2:] * np.uint32(2246822519)
        for runs in (pairs[:-1], threes):
            total += np.bincount((runs ^ runs >> 15) & np.uint32(FEATURES - 1), minlength=FEATURES)
    total = np.sqrt(total)
    return total / np.linalg.norm(total)


@dataclass(frozen=True)
class LanguageModel:
    """Families of languages, a machine for each family and one for each pair inside a family."""

    families: tuple[tuple[str, ...], ...]
    family_weights: np.ndarray
    pair_weights: dict[tuple[str, str], np.ndarray]

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language of the text and how clear the decision was, from 0 to 1."""
        found = features(text) if text and self.families else None
        if found is None:
            return UNDETERMINED, 0.0
        found = np.append(found, 1.0)
        margins = self.family_weights @ found
        best = int(np.argmax(margins))
        family, score = self.families[best], _clearness(margins[best])
        wins = dict.fromkeys(family, 0)
        margin = {}
        for a, b in combinations(family, 2):
            margin[a, b] = float(self.pair_weights[a, b] @ found)
            wins[a if margin[a, b] > 0 else b] += 1
        language = max(family, key=lambda name: (wins[name], name))
        duels = [abs(value) for pair, value in margin.items() if language in pair]
        return language, score * (_clearness(min(duels)) if duels else 1.0)


def _clearness(margin: float) -> float:
    return float(1 / (1 + np.exp(-4 * np.clip(margin, -8, 8))))


def group_families(centres: dict[str, np.ndarray]) -> tuple[tuple[str, ...], ...]:
    """Merge the most similar groups until about the square root of the number of languages is left."""
    groups = [(name,) for name in sorted(centres)]
    likeness = lambda a, b: np.mean([centres[x] @ centres[y] for x in a for y in b])
    while len(groups) > max(1, round(len(centres) ** FAMILY_SHARE)):
        a, b = max(combinations(groups, 2), key=lambda pair: likeness(*pair))
        groups = [g for g in groups if g not in (a, b)] + [tuple(sorted(a + b))]
    return tuple(sorted(groups))


def fit_languages(docs: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Fit on ``text`` and ``lang`` of a bounded sample of ``docs``."""
    docs = docs.select("doc_id", "text", F.col("lang").alias("label")).where("label is not null")
    chosen = sample_ids(docs, per_language)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(label, features(text or "")) for text, label in zip(*map(pa.Array.to_pylist, batch.columns), strict=True)]
            rows = [(label, row.astype(np.float32).tobytes()) for label, row in rows if row is not None]
            yield pa.RecordBatch.from_pylist(
                [{"label": label, "row": row} for label, row in rows],
                pa.schema([("label", pa.string()), ("row", pa.binary())]),
            )

    # A bounded number of ids by construction, so the side is safe to broadcast.
    sample = docs.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
    rows = sample.select("text", "label").mapInArrow(describe, "label string, row binary").collect()
    if not rows:
        return LanguageModel((), np.empty((0, FEATURES + 1)), {})
    x = np.stack([np.frombuffer(row.row, np.float32) for row in rows])
    labels = np.array([row.label for row in rows])
    families = group_families({str(name): x[labels == name].mean(axis=0) for name in set(labels)})
    member = [np.isin(labels, family) for family in families]
    weights = [fit_svm(x, np.where(inside, 1, -1)) if not inside.all() else np.zeros(FEATURES + 1) for inside in member]
    pairs = {}
    for family in families:
        for a, b in combinations(family, 2):
            both = np.isin(labels, (a, b))
            pairs[a, b] = fit_svm(x[both], np.where(labels[both] == a, 1, -1))
    return LanguageModel(families, np.stack(weights), pairs)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every document."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column(1)]
            names, scores = pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), names, scores], names=["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language can be determined, all columns unchanged."""
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [model.predict(text.as_py())[0] != UNDETERMINED for text in batch.column(at)]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
