"""Severity of toxic language by cumulative-link ordinal regression.

One weight for each text feature gives a document its position on a scale, and
ordered thresholds cut the scale into grades: the weights are shared by all
thresholds.  Features are the document's distinct words and their beginnings.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mise.llm.sampling import in_sample

# Labelled documents to learn from, at most about this many of each grade.
TEXTS_PER_LABEL = 4000
# Beginnings of words that count as features beside the words.
PREFIXES = (5, 7)
MIN_DOCUMENTS = 4
STEPS = 300
PENALTY = 0.0006
_CACHED_WORDS = 500_000
_WORD = re.compile(r"[^\W\d_]+")

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def words_in(text: str | None) -> set[str]:
    """The distinct words of a text, in lower case."""
    return set(_WORD.findall((text or "").lower()))


def features_of(word: str) -> list[str]:
    """A word, and its beginnings marked with a hyphen."""
    return [word, *[word[:n] + "-" for n in PREFIXES if len(word) >= n]]


class _WordScores(dict):
    """Total weight of each word's features, worked out when a word is first seen."""

    def __init__(self, weights: dict[str, float]) -> None:
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        score = self[word] = sum(self.weights.get(f, 0.0) for f in features_of(word))
        return score


@dataclass
class SeverityModel:
    """Weights of the features that matter, and the thresholds between grades in rising order."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def positions(self, documents: list[set[str]]) -> np.ndarray:
        scores = _WordScores(self.weights)
        return np.array([sum(map(scores.__getitem__, words)) for words in documents])

    def above(self, positions: np.ndarray) -> np.ndarray:
        """Probability that a document's grade lies above each threshold."""
        return _logistic(positions[:, None] - self.thresholds)


# Two thresholds that no text reaches.
ALL_CLEAN = SeverityModel({}, np.array([np.inf, np.inf]))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_grades(documents: list[set[str]], grades: np.ndarray) -> SeverityModel:
    """Fit weights and thresholds to graded documents (accelerated proximal gradient steps).

    ``grades`` run from 0 without gaps.  An absolute-value penalty sets the weight
    of most features to exactly zero, so ordinary words do not add up in long texts.
    """
    seen = Counter(f for words in documents for f in {f for w in words for f in features_of(w)})
    names = sorted(f for f, n in seen.items() if n >= MIN_DOCUMENTS)
    index = {f: i for i, f in enumerate(names)}
    cells = [np.array([index[f] for w in words for f in features_of(w) if f in index], np.int32) for words in documents]
    row = np.repeat(np.arange(len(cells)), [len(c) for c in cells])
    column = np.concatenate(cells).astype(np.int64)
    del seen, cells
    top, n = int(grades.max()), len(documents)
    at_most = np.array([(grades <= k).mean() for k in range(top)]).clip(1e-3, 1 - 1e-3)
    cuts = np.log(at_most / (1 - at_most))
    weights = np.zeros(len(names))
    ahead, momentum = weights.copy(), 1.0
    # Steps small enough for each feature's own share of documents and for long documents.
    length = np.bincount(row, minlength=n).astype(float)
    rate = 4 * n / np.maximum(np.bincount(column, weights=length[row], minlength=len(names)), 1)
    for _ in range(STEPS):
        position = np.bincount(row, weights=ahead[column], minlength=n)
        below = np.column_stack([np.zeros(n), _logistic(cuts - position[:, None]), np.ones(n)])
        low, high = below[np.arange(n), grades], below[np.arange(n), grades + 1]
        slope = 1 - low - high
        gradient = np.bincount(column, weights=slope[row], minlength=len(names)) / n
        moved = ahead - rate * gradient
        moved = np.sign(moved) * np.maximum(np.abs(moved) - rate * PENALTY, 0)
        momentum, before = (1 + np.sqrt(1 + 4 * momentum**2)) / 2, momentum
        ahead = moved + (before - 1) / momentum * (moved - weights)
        weights = moved
        likely = np.maximum(high - low, 1e-9)
        for k in range(top):
            bend = below[:, k + 1] * (1 - below[:, k + 1]) / likely
            cuts[k] += 2 * (bend[grades == k].sum() - bend[grades == k + 1].sum()) / n
        cuts = np.maximum.accumulate(cuts + np.arange(top) * 1e-6)
    return SeverityModel({f: float(w) for f, w in zip(names, weights) if w}, cuts)


def grade_by_wording(documents: list[set[str]], toxic: np.ndarray) -> np.ndarray:
    """Severity grades for yes-or-no labels: 0 for no, 1 or 2 for yes.

    A toxic document has grade 2 if it holds more of the words that are typical of
    toxic documents than the median toxic document does.
    """
    bad = Counter(w for words, t in zip(documents, toxic) if t for w in words)
    good = Counter(w for words, t in zip(documents, toxic) if not t for w in words)
    ratio = max(1, (toxic == 0).sum()) / max(1, (toxic == 1).sum())
    typical = {w for w, n in bad.items() if n >= MIN_DOCUMENTS and n * ratio > 20 * (good[w] + 1)}
    hits = np.array([len(words & typical) for words in documents])
    severe = hits > np.median(hits[toxic == 1]) if toxic.any() else np.zeros(len(toxic), bool)
    return np.where(toxic == 1, 1 + severe, 0)


def learn_severity(docs: DataFrame, id_col: str, text_col: str, labels: DataFrame, label_id_col: str, toxic_col: str) -> SeverityModel:
    """Train on labelled documents, at most about ``TEXTS_PER_LABEL`` of each label.

    The sample is drawn by a hash of the id, so it is the same in every run and
    bounded however large the tables are.  Rows without id, text or label are left out.
    Unless documents of both labels are left, as in an empty table, nothing can be told
    apart and the model finds every text clean.
    """
    known = labels.select(F.col(f"`{label_id_col}`").alias("doc"), (F.col(f"`{toxic_col}`") > 0).cast("int").alias("toxic")).dropna().distinct()
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if set(counts) != {0, 1}:
        return ALL_CLEAN
    sample = known.where(in_sample(F.col("toxic"), counts, TEXTS_PER_LABEL, F.col("doc")))
    texts = docs.select(F.col(f"`{id_col}`").alias("doc"), F.col(f"`{text_col}`").alias("text")).where("text is not null")
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    # The sample is bounded, so it can be broadcast.  Equal words are kept once, to spare the driver's memory.
    documents, toxic = [], []
    for r in texts.join(F.broadcast(sample), "doc").select("toxic", words.alias("words")).toLocalIterator():
        documents.append(set(map(sys.intern, r["words"])))
        toxic.append(r["toxic"])
    return fit_grades(documents, grade_by_wording(documents, np.array(toxic))) if len(set(toxic)) == 2 else ALL_CLEAN


def score_severity(docs: DataFrame, id_col: str, text_col: str, model: SeverityModel) -> DataFrame:
    """Severity of every whole text: ``(id, severity, grade, toxic)``, one row for each input row.

    ``severity`` is the expected grade, ``grade`` the most probable one, and ``toxic``
    says that a grade above 0 is more likely than not.  Null and empty texts are
    scored as texts without features.  Ids may repeat or be null; other columns are ignored.
    """
    schema = docs.select(F.col(f"`{id_col}`"), F.lit(0.0).alias("severity"), F.lit(0).alias("grade"), F.lit(True).alias("toxic")).schema

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _WordScores(model.weights)
        for batch in batches:
            position = np.array([sum(map(scores.__getitem__, words_in(t.as_py()))) for t in batch.column(1)])
            above = model.above(position.reshape(-1))
            ends = np.column_stack([np.ones(len(above)), above, np.zeros(len(above))])
            grade = (ends[:, :-1] - ends[:, 1:]).argmax(axis=1).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(above.sum(axis=1)), pa.array(grade), pa.array(above[:, 0] > 0.5)], schema.names
            )

    return docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).mapInArrow(of_batches, schema)
