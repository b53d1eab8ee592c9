"""Linear classifiers for all folds of a cross-validation, trained together.

Fitting a pipeline per fold hashes and stores the rows again each time, and every
iteration of every fit is a Spark job.  Here the rows are hashed and stored once for a
width, and one pass over them gives the losses and gradients of the models of all folds.

Model g learns from every fold but g: its class sizes, IDF and feature scale come from
those folds alone.  Features are scaled to unit variance (logistic regression) or to a
mean square of one (support vectors) after they are weighed.  So an IDF above zero
cancels out, and a term that all training rows have counts for nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mise.operators import one_vs_rest


@dataclass
class Objective:
    """What a classifier minimises; ``judge`` is ``hinge`` or ``log_loss``."""

    judge: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    reg_param: float
    max_iter: int


def hinge(margins: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Losses of ``margins`` (row, fold, class) and their derivatives, each class against the rest."""
    sign = np.full(margins.shape, -1.0)
    sign[np.arange(len(own)), :, own] = 1.0
    loss = np.maximum(1.0 - sign * margins, 0.0)
    return loss, np.where(loss > 0, -sign, 0.0)


def log_loss(margins: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Multinomial log-losses, each in the place of the row's own class, and their derivatives."""
    rows, loss = np.arange(len(own)), np.zeros(margins.shape)
    share = np.exp(margins - margins.max(axis=2, keepdims=True))
    share /= share.sum(axis=2, keepdims=True)
    loss[rows, :, own] = -np.log(np.maximum(share[rows, :, own], 1e-300))
    share[rows, :, own] -= 1.0
    return loss, share


def held_out_counts(rows: DataFrame, width: int, classes: int, num_folds: int, objective: Objective) -> np.ndarray:
    """How often each fold's model takes a row of that fold, which it never saw, for each class: ``[fold, actual, predicted]``.

    ``rows``: ``label`` (0, 1, ... below ``classes``), ``fold`` and the term frequencies ``tf`` at ``width``.
    """
    terms = rows.select((F.col("fold") * classes + F.col("label")).cast("int").alias("own"), F.unwrap_udt("tf").alias("f"))
    packed = terms.select("own", "f.indices", "f.values").mapInArrow(one_vs_rest.pack, "rows binary")
    packed = packed.rdd.map(lambda r: bytes(r[0])).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit_and_count(packed, (width, num_folds, classes), objective)
    finally:
        packed.unpersist()


def _fit_and_count(packed: RDD, shape: tuple[int, int, int], objective: Objective) -> np.ndarray:
    width, folds, classes = shape
    found = packed.map(lambda block: _statistics(block, shape)).treeReduce(np.add)
    sizes, terms = found[: folds * classes].reshape(folds, classes), found[folds * classes :].reshape(3, width, folds)
    # What the other folds have is what all have less the fold's own.
    sizes, (having, sums, squares) = sizes.sum(axis=0) - sizes, terms.sum(axis=2, keepdims=True) - terms
    count = np.maximum(sizes.sum(axis=1), 1.0)
    multinomial = objective.judge is log_loss
    spread = (squares - sums**2 / count) / np.maximum(count - 1, 1) if multinomial else squares / count
    usable = (spread > 1e-12) & (having < count)
    inverse = np.vstack([np.where(usable, 1 / np.sqrt(np.where(usable, spread, 1.0)), 0.0), np.ones(folds)])[:, :, None]
    absent = np.where(sizes > 0, 0.0, -np.inf)
    judge, context, lines = objective.judge, packed.context, (width + 1, folds, classes)
    penalty = np.full((width + 1, 1, 1), objective.reg_param)
    if multinomial:
        penalty[-1] = 0.0

    def passed(weights: np.ndarray, over: Callable) -> np.ndarray:
        sent = context.broadcast((weights * inverse).reshape(width + 1, -1))
        total = packed.mapPartitions(lambda blocks: over(blocks, sent.value)).treeReduce(np.add)
        sent.destroy()
        return total

    def pull(own: np.ndarray, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        fold, label = np.divmod(own, classes)
        margins = margins.reshape(-1, folds, classes)
        loss, slope = judge(margins + absent if multinomial else margins, label)
        unseen = np.arange(len(own)), fold
        loss[unseen] = slope[unseen] = 0.0
        return loss.reshape(len(own), -1), slope.reshape(len(own), -1)

    def evaluate(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        total = passed(weights, lambda blocks, sent: one_vs_rest.losses_and_gradients(blocks, sent, pull))
        total = total.reshape(width + 2, folds, classes) / count[:, None]
        return total[-1] + (penalty / 2 * weights**2).sum(axis=0), total[:-1] * inverse + penalty * weights

    def by_fold(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # The classes of a multinomial model depend on each other, so a fold is one function.
        value, gradient = evaluate(columns.reshape(width + 1, classes, folds).transpose(0, 2, 1))
        return value.sum(axis=1), gradient.transpose(0, 2, 1).reshape(-1, folds)

    def by_class(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        value, gradient = evaluate(columns.reshape(lines))
        return value.ravel(), gradient.reshape(width + 1, -1)

    start = np.zeros(lines)
    if multinomial:
        start[-1] = np.log(np.maximum(sizes, 1.0) / count[:, None])
        fitted = one_vs_rest.minimise_columns(by_fold, start.transpose(0, 2, 1).reshape(-1, folds), objective.max_iter)
        fitted = fitted.reshape(width + 1, classes, folds).transpose(0, 2, 1)
    else:
        fitted = one_vs_rest.minimise_columns(by_class, start.reshape(width + 1, -1), objective.max_iter).reshape(lines)
    return passed(fitted, lambda blocks, sent: _held_out(blocks, sent, absent)).reshape(folds, classes, classes)


def _statistics(block: bytes, shape: tuple[int, int, int]) -> np.ndarray:
    """Rows by fold and class, then by term and fold how many rows have it, its sum and its sum of squares."""
    width, folds, classes = shape
    own, sizes, indices, values = one_vs_rest.unpack(block)
    at = indices.astype(np.int64) * folds + np.repeat(own // classes, sizes)
    sums = [np.bincount(at, weights, width * folds) for weights in (None, values, values**2)]
    return np.concatenate([np.bincount(own, minlength=folds * classes), *sums]).astype(float)


def _held_out(blocks: Iterator[bytes], weights: np.ndarray, absent: np.ndarray) -> Iterator[np.ndarray]:
    """Rows by fold, class and predicted class; a class that a model never saw is never predicted."""
    folds, classes = absent.shape
    for block in blocks:
        own, sizes, indices, values = one_vs_rest.unpack(block)
        fold = own // classes
        margins = one_vs_rest.margins_of(sizes, indices, values, weights).reshape(-1, folds, classes)
        predicted = (margins[np.arange(len(own)), fold] + absent[fold]).argmax(axis=1)
        yield np.bincount(own.astype(np.int64) * classes + predicted, minlength=folds * classes**2)
