"""Language identification with a small convolutional network over bytes.

Texts are cut into windows of a fixed number of bytes.  Each byte has a short
vector, filters of several widths slide over them, every filter keeps its
strongest response in the window, and a softmax turns those into a probability
for each language.  The network is trained here, in numpy.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mise.llm.sampling import in_sample

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
VECTOR = 8
UNKNOWN = "und"
# Labelled texts to learn from, for each language, and windows taken from each.
TEXTS_PER_LANGUAGE = 1500
WINDOWS_PER_TEXT = 2
EPOCHS = 4
# Windows scored together; bounds the memory for a very long text.
_WINDOWS_AT_ONCE = 256
# Texts copied out of a batch at a time.
_TEXTS_AT_ONCE = 1000

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class ByteNetwork:
    """The weights, and the language that each output stands for."""

    languages: list[str]
    vectors: np.ndarray  # 256 x VECTOR; byte 0 is padding and stays zero
    filters: np.ndarray  # (longest width * VECTOR) x filters, zero beyond a filter's own width
    bias: np.ndarray
    weights: np.ndarray  # filters x languages
    offset: np.ndarray

    def patches(self, windows: np.ndarray) -> np.ndarray:
        """The vectors of every run of bytes as long as the widest filter: windows x places x values."""
        vectors = self.vectors[windows]
        count, places = windows.shape[0], windows.shape[1] - max(WIDTHS) + 1
        step = vectors.strides
        runs = np.lib.stride_tricks.as_strided(vectors, (count, places, max(WIDTHS) * VECTOR), (step[0], step[1], step[2]))
        return np.ascontiguousarray(runs)

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled + self.bias, 0) @ self.weights + self.offset
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def predict_windows(self, windows: np.ndarray) -> np.ndarray:
        """Probability of each language for each window of bytes."""
        out = []
        for at in range(0, len(windows), _WINDOWS_AT_ONCE):
            patches = self.patches(windows[at : at + _WINDOWS_AT_ONCE])
            responses = patches.reshape(-1, patches.shape[2]) @ self.filters
            out.append(self.probabilities(responses.reshape(*patches.shape[:2], -1).max(axis=1)))
        return np.concatenate(out) if out else np.zeros((0, len(self.languages)))

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Probability of each language for each non-empty text: the mean over its windows, by their bytes."""
        padded = [t.ljust(-(-len(t) // WINDOW) * WINDOW, b"\0") for t in texts]
        counts = np.array([len(t) // WINDOW for t in padded])
        windows = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, WINDOW)
        used = (windows != 0).sum(axis=1, keepdims=True)
        sums = np.add.reduceat(self.predict_windows(windows) * used, np.cumsum(counts) - counts)
        return sums / sums.sum(axis=1, keepdims=True)


def _filter_mask() -> np.ndarray:
    width = np.repeat(WIDTHS, FILTERS)
    return (np.arange(max(WIDTHS) * VECTOR)[:, None] < width * VECTOR).astype(np.float32)


def train(texts: list[str], languages: list[str], seed: int = 0) -> ByteNetwork:
    """Fit the network to labelled texts (Adam, cross-entropy).  Half of the texts are shortened at random,
    so that short documents are learned too."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    label = np.array([names.index(x) for x in languages])
    raw = [t.lower().encode("utf-8", "replace")[:WINDOW] for t in texts]
    keep = np.where(rng.random(len(raw)) < 0.5, WINDOW, rng.integers(16, WINDOW, len(raw)))
    windows = np.frombuffer(b"".join(t[:k].ljust(WINDOW, b"\0") for t, k in zip(raw, keep)), np.uint8).reshape(-1, WINDOW)
    mask, total = _filter_mask(), len(WIDTHS) * FILTERS

    def normal(*shape: int) -> np.ndarray:
        return rng.normal(0, 1, shape).astype(np.float32)

    model = ByteNetwork(
        names,
        normal(256, VECTOR) * np.float32(0.5),
        normal(*mask.shape) * mask * np.float32(0.3),
        np.zeros(total, np.float32),
        normal(total, len(names)) * np.float32(0.1),
        np.zeros(len(names), np.float32),
    )
    model.vectors[0] = 0
    params = [model.vectors, model.filters, model.bias, model.weights, model.offset]
    first, second, step, size = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0, 64
    for _ in range(EPOCHS):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), size):
            rows = order[at : at + size]
            patches = model.patches(windows[rows])
            responses = (patches.reshape(-1, patches.shape[2]) @ model.filters).reshape(*patches.shape[:2], -1)
            where = responses.argmax(axis=1)
            pooled = np.take_along_axis(responses, where[:, None], axis=1)[:, 0]
            error = model.probabilities(pooled)
            error[np.arange(len(rows)), label[rows]] -= 1
            error /= len(rows)
            active = np.maximum(pooled + model.bias, 0)
            back = (error @ model.weights.T) * (active > 0)
            best = patches[np.arange(len(rows))[:, None], where]
            to_vectors = (back[:, :, None] * model.filters.T).reshape(-1, VECTOR)
            at_bytes = windows[rows][np.arange(len(rows))[:, None, None], where[:, :, None] + np.arange(max(WIDTHS))]
            vectors = np.zeros_like(model.vectors)
            np.add.at(vectors, at_bytes.ravel(), to_vectors)
            vectors[0] = 0
            slopes = [vectors, np.einsum("bf,bfk->kf", back, best) * mask, back.sum(axis=0), active.T @ error, error.sum(axis=0)]
            step += 1
            for p, g, m, v in zip(params, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= (0.005 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return model


def learn_languages(labelled: DataFrame, id_col: str, text_col: str, lang_col: str) -> ByteNetwork | None:
    """Train on a sample of ``labelled``: about ``TEXTS_PER_LANGUAGE`` texts of each language.

    The sample is drawn by a hash of id and text, so it is the same in every run.
    The driver gets ``WINDOWS_PER_TEXT`` windows from evenly spread places of
    each sampled text and no more, however large the table is.  Rows without
    text or language are left out.  Without any others, as in an empty table,
    there is nothing to learn and the result is None.
    """
    text, lang = F.col(f"`{text_col}`"), F.col(f"`{lang_col}`")
    rows = labelled.where(lang.isNotNull() & text.rlike(r"\p{L}"))
    counts = {r[0]: r[1] for r in rows.groupBy(lang).count().collect()}
    if not counts:
        return None
    drawn = in_sample(lang, counts, TEXTS_PER_LANGUAGE, F.col(f"`{id_col}`"), text)
    starts = [F.length(text) * k / WINDOWS_PER_TEXT + 1 for k in range(WINDOWS_PER_TEXT)]
    pieces = F.explode(F.array(*[F.substring(text, s.cast("int"), F.lit(WINDOW)) for s in starts]))
    sample = rows.where(drawn).select(lang.alias("lang"), pieces.alias("text"))
    found = sorted((r["lang"], r["text"]) for r in sample.where("text != ''").collect())
    return train([t for _, t in found], [k for k, _ in found])


def identify(docs: DataFrame, id_col: str, text_col: str, model: ByteNetwork | None) -> DataFrame:
    """The language of every whole text: ``(id, lang_pred, score)``, one row for each input row.

    A text that is null or has no letter gets ``und`` with score 0, as every text does without a model.  Ids may
    repeat or be null; other columns are ignored.
    """
    def of_texts(texts: pa.Array) -> pa.Array:
        pred, score, known, raw = [UNKNOWN] * len(texts), np.zeros(len(texts)), [], []
        for i, cell in enumerate(texts):
            text = cell.as_py()
            if model and text and any(map(str.isalpha, text)):
                known.append(i)
                raw.append(text.lower().encode("utf-8", "replace"))
        if known:
            found = model.predict(raw)
            score[known] = found.max(axis=1)
            for i, k in zip(known, found.argmax(axis=1)):
                pred[i] = model.languages[k]
        return pa.StructArray.from_arrays([pa.array(pred, pa.string()), pa.array(score)], ["lang_pred", "score"])

    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.chunked_array([of_texts(texts.slice(at, _TEXTS_AT_ONCE)) for at in range(0, max(len(texts), 1), _TEXTS_AT_ONCE)]).combine_chunks()

    # Only the texts go to Python.  Not deterministic for the optimizer, or a filter on the language would run the network twice.
    predict = F.arrow_udf(of_batches, "lang_pred string, score double").asNondeterministic()
    found = docs.select(F.col(f"`{id_col}`"), predict(F.col(f"`{text_col}`")).alias("_found"))
    return found.select(F.col(f"`{id_col}`"), "_found.lang_pred", "_found.score")
