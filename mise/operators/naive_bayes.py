"""Multinomial Naive Bayes over long-form TF-IDF features.

With N training documents, K classes, D buckets and smoothing s::

    prior(c)   = ln((n_c + s) / (N + K s))
    lik(c, j)  = ln((S_cj + s) / (T_c + D s)),  S_cj = sum of x over class c,  T_c = sum_j S_cj
    score(d,c) = prior(c) + sum_j x_dj lik(c, j)

and the prediction is the highest score, ties to the lower label index (the
more frequent class).  These are the formulas of MLlib's multinomial
``NaiveBayes``; with row weights, n_c, N and S_cj become weighted sums.

Fitting is two aggregations: class sizes and per-(class, bucket) sums.  The model
keeps only the non-zero sums; every other bucket of a class has the same
likelihood ``ln(s / (T_c + D s))``.  Scoring therefore rewrites::

    score(d,c) = prior(c) + X_d (ln s - ln(T_c + D s)) + sum_{j: S_cj > 0} x_dj (ln(S_cj + s) - ln s)

with ``X_d = sum_j x_dj``.  A document without features is decided by the prior.

There are two ways to score.  ``predict_terms`` takes documents with their term
vectors.  While the sums of all classes and buckets fit ``MAX_TABLE_BYTES``, they
are sent to the executors once and documents are scored where they are, without a
shuffle.  Beyond that size, and for features that come as rows, ``predict_many``
joins features to sums by bucket and adds up one row per document and class.

The sums do not depend on s, so one scoring pass evaluates several smoothing
values at once, and a ``group`` column lets one pass score several models
(for example the five fold models of a cross-validation) side by side.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from mise.operators import sparse
from mise.operators.joins import join_checked
from mise.session import materialize

# Scores are compared after rounding to this many decimals, so that summation
# order cannot break a tie; ties go to the lower label index.
SCORE_DECIMALS = 8
GROUP = "group"
# The largest table of sums, one number per bucket and class of every group, that is sent to each executor.
MAX_TABLE_BYTES = 256 * 1024 * 1024
# Documents scored at a time, which bounds the memory of a task.
SLICE_ROWS = 4096


def comparable(score: Column) -> Column:
    """``score`` as it is compared, in units of the last decimal that counts."""
    return F.rint(score * F.lit(10.0**SCORE_DECIMALS))


@dataclass
class NaiveBayesModel:
    """A fitted model: its class table and the non-zero per-(class, bucket) sums.

    ``classes``: group, label, cuisine, weight, total (T_c).
    ``sums``: group, label, bucket, sum.
    """

    classes: DataFrame
    sums: DataFrame
    num_features: int
    smoothing: float
    # Width of each group's model when groups differ (cross-validation over widths).
    group_widths: dict[int, int] | None = None

    def width_of(self, group: int) -> int:
        if self.group_widths is not None:
            return self.group_widths[group]
        return self.num_features

    def class_rows(self) -> list:
        return sorted(self.classes.collect(), key=lambda r: (r[GROUP], r["label"]))

    def class_table(self, smoothing: float | None = None) -> DataFrame:
        """``group, label, cuisine, prior, log_denominator`` at one smoothing value."""
        s = float(self.smoothing if smoothing is None else smoothing)
        per_group = Window.partitionBy(GROUP)
        n = F.sum("weight").over(per_group)
        k = F.count(F.lit(1)).over(per_group)
        return self.classes.select(
            GROUP,
            "label",
            "cuisine",
            (F.log(F.col("weight") + F.lit(s)) - F.log(n + k * F.lit(s))).alias("prior"),
            F.log(F.col("total") + F.lit(self.num_features * s)).alias("log_denominator"),
        )

    def label_names(self) -> list[str | None]:
        """Class names by label; labels are shared by all groups."""
        names = {int(r["label"]): r["cuisine"] for r in self.class_rows()}
        return [names.get(label) for label in range(max(names, default=-1) + 1)]

    def table_bytes(self) -> int:
        """Size of the sums of every bucket and class as a dense table over all groups."""
        groups = {int(r[GROUP]) for r in self.class_rows()}
        return 8 * len(self.label_names()) * sum(self.width_of(g) for g in groups)

    def likelihoods(self) -> DataFrame:
        """``cuisine, label_index, prior, bucket, log_likelihood`` for every class and bucket.

        The K x D grid is generated from a distributed range of buckets, each
        bucket row expanding into the K classes (a literal array built from
        the class table), so no task produces more than its share of buckets.
        """
        s = self.smoothing
        spark = self.classes.sparkSession
        classes = [r for r in self.class_table().collect()]
        entries = F.array(*[
            F.struct(
                F.lit(int(r[GROUP])).alias("group"),
                F.lit(int(r["label"])).alias("label"),
                F.lit(r["cuisine"]).alias("cuisine"),
                F.lit(float(r["prior"])).alias("prior"),
                F.lit(float(r["log_denominator"])).alias("log_denominator"),
            )
            for r in classes
        ])
        grid = spark.range(self.num_features).select(
            F.col("id").cast("int").alias("bucket"), F.explode(entries).alias("c")
        ).select("bucket", "c.*")
        joined = grid.join(self.sums, [GROUP, "label", "bucket"], "left")
        lik = F.log(F.coalesce(F.col("sum"), F.lit(0.0)) + F.lit(s)) - F.col("log_denominator")
        return joined.select(
            "cuisine",
            F.col("label").alias("label_index"),
            "prior",
            "bucket",
            lik.alias("log_likelihood"),
        )

    def save(self, path: str) -> None:
        """Write the class table, the sums and the parameters under ``path``."""
        self.classes.write.mode("errorifexists").parquet(f"{path}/classes")
        self.sums.write.mode("errorifexists").parquet(f"{path}/sums")
        params = self.classes.sparkSession.createDataFrame(
            [(self.num_features, float(self.smoothing))], "num_features int, smoothing double"
        )
        params.write.mode("errorifexists").parquet(f"{path}/params")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "NaiveBayesModel":
        params = spark.read.parquet(f"{path}/params").first()
        return NaiveBayesModel(
            spark.read.parquet(f"{path}/classes"),
            spark.read.parquet(f"{path}/sums"),
            int(params["num_features"]),
            float(params["smoothing"]),
        )


def _with_group(df: DataFrame) -> DataFrame:
    return df if GROUP in df.columns else df.withColumn(GROUP, F.lit(0))


def fit(
    labelled_docs: DataFrame,
    features: DataFrame,
    labels: DataFrame,
    num_features: int,
    smoothing: float,
    doc_col: str = "_c0",
    weight_col: str | None = None,
) -> NaiveBayesModel:
    """Fit from ``labelled_docs`` (doc, cuisine[, weight][, group]) and ``features`` (doc, bucket, value[, group]).

    ``labels`` is the class dictionary (``cuisine, label``).  With a ``group``
    column, one independent model is fitted per group.  Features that carry their
    document's ``cuisine`` and weight are added up as they are, without a join to the documents.
    """
    weight = F.col(weight_col) if weight_col else F.lit(1.0)
    docs = _with_group(labelled_docs).select(GROUP, doc_col, "cuisine", weight.cast("double").alias("_w"))
    docs = join_checked(docs, labels.select("cuisine", "label"), "cuisine", "inner")
    sizes = docs.groupBy(GROUP, "label", "cuisine").agg(F.sum("_w").alias("weight"))
    feats = _with_group(features)
    if "cuisine" in features.columns:
        weighted = join_checked(feats.withColumn("_w", weight.cast("double")), labels.select("cuisine", "label"), "cuisine", "inner")
    else:
        weighted = feats.join(docs.select(GROUP, doc_col, "label", "_w"), [GROUP, doc_col], "inner")
    sums = weighted.groupBy(GROUP, "label", "bucket").agg(F.sum(F.col("value") * F.col("_w")).alias("sum"))
    sums = materialize(sums.where(F.col("sum") != 0), "naive_bayes_sums")
    totals = sums.groupBy(GROUP, "label").agg(F.sum("sum").alias("total"))
    classes = sizes.join(totals, [GROUP, "label"], "left").select(
        GROUP, "label", "cuisine", "weight", F.coalesce(F.col("total"), F.lit(0.0)).alias("total")
    )
    # One row per class and group: kept as a local relation so later uses do
    # not recompute the fit.
    spark = labelled_docs.sparkSession
    classes = spark.createDataFrame(classes.collect(), classes.schema)
    return NaiveBayesModel(classes, sums, num_features, float(smoothing))


def predict(
    model: NaiveBayesModel,
    docs: DataFrame,
    features: DataFrame,
    doc_col: str = "_c0",
) -> DataFrame:
    """``docs`` plus ``label, predicted_cuisine, score`` at the model's smoothing."""
    scored = predict_many(model, docs, features, [model.smoothing], doc_col)
    best = F.col("_predictions")[0]
    return scored.withColumns(
        {"label": best["label"], "predicted_cuisine": best["cuisine"], "score": best["score"]}
    ).drop("_predictions")


def predict_many(
    model: NaiveBayesModel,
    docs: DataFrame,
    features: DataFrame,
    smoothings: list[float],
    doc_col: str = "_c0",
) -> DataFrame:
    """``docs`` plus ``_predictions``: one ``struct(label, cuisine, score)`` per smoothing value.

    Rows of ``docs`` and ``features`` may carry a ``group`` column naming the
    model group that scores them.
    """
    scored = class_scores(model, docs, features, smoothings, doc_col)
    names = F.array(*[F.lit(name).cast("string") for name in model.label_names()])
    scores = [F.get("_scores", F.lit(i)) for i in range(len(smoothings))]
    rounded = {f"_r{i}": F.transform(x, comparable) for i, x in enumerate(scores)}
    best = {f"_b{i}": F.array_position(r, F.array_max(r)).cast("int") - 1 for i, r in enumerate(map(F.col, rounded))}
    picks = [
        F.struct(F.col(b).alias("label"), F.get(names, F.col(b)).alias("cuisine"), F.get(x, F.col(b)).alias("score"))
        for b, x in zip(best, scores)
    ]
    out = scored.withColumns(rounded).withColumns(best).withColumn("_predictions", F.array(*picks))
    return out.drop("_scores", *rounded, *best)


def class_scores(
    model: NaiveBayesModel,
    docs: DataFrame,
    features: DataFrame,
    smoothings: list[float],
    doc_col: str = "_c0",
) -> DataFrame:
    """``docs`` plus ``_scores``: per smoothing value an array of the scores of all labels.

    A label that the row's model group has no class for scores null.

    What the seen buckets say is added up per document and class, before and
    after one shuffle, so a task never holds more than one number per class of a document.
    """
    had_group = GROUP in docs.columns
    count = range(len(smoothings))
    feats = _with_group(features).select(GROUP, doc_col, "bucket", "value")
    seen = join_checked(feats, model.sums.select(GROUP, "bucket", "label", "sum"), [GROUP, "bucket"], "inner")
    parts = seen.select(GROUP, doc_col, "label", *[(F.col("value") * F.log1p(F.col("sum") / s)).alias(f"_p{i}") for i, s in enumerate(smoothings)])
    # A document's total travels along under a label of its own.
    totals = feats.select(GROUP, doc_col, F.lit(-1).alias("label"), *[F.col("value").alias(f"_p{i}") for i in count])
    added = parts.unionByName(totals).groupBy(GROUP, doc_col, "label").agg(*[F.sum(f"_p{i}").alias(f"_p{i}") for i in count])
    by_label = F.map_from_entries(F.collect_list(F.struct("label", F.array(*[f"_p{i}" for i in count]))))
    out = _with_group(docs).join(added.groupBy(GROUP, doc_col).agg(by_label.alias("_parts")), [GROUP, doc_col], "left")
    out = join_checked(out, _class_parameters(model, smoothings), GROUP, "left")

    def part(label: Column, i: int) -> Column:
        return F.coalesce(F.get(F.try_element_at("_parts", label), F.lit(i)), F.lit(0.0))

    labels = F.sequence(F.lit(0), F.lit(len(model.label_names()) - 1)) if model.label_names() else F.array().cast("array<int>")
    def scores(i: int) -> Column:
        return F.transform(labels, lambda c: F.get(f"_prior{i}", c) + part(F.lit(-1), i) * F.get(f"_slope{i}", c) + part(c, i))

    out = out.withColumn("_scores", F.array(*map(scores, count))).drop("_parts", *[f"_{name}{i}" for i in count for name in ("prior", "slope")])
    return out if had_group else out.drop(GROUP)


def _parameter_rows(model: NaiveBayesModel, smoothings: list[float]) -> list[list]:
    """Per group: its number, then for every smoothing the priors and slopes ``ln s - ln(T_c + D s)`` by label."""
    by_group: dict[int, dict[int, Row]] = {}
    for r in model.class_rows():
        by_group.setdefault(int(r[GROUP]), {})[int(r["label"])] = r
    labels = range(len(model.label_names()))
    rows = []
    for group, members in sorted(by_group.items()):
        n, k, width = sum(r["weight"] for r in members.values()), len(members), model.width_of(group)
        row = [group]
        for s in smoothings:
            row.append([math.log(members[c]["weight"] + s) - math.log(n + k * s) if c in members else None for c in labels])
            row.append([math.log(s) - math.log(members[c]["total"] + width * s) if c in members else None for c in labels])
        rows.append(row)
    return rows


def _class_parameters(model: NaiveBayesModel, smoothings: list[float]) -> DataFrame:
    """``_parameter_rows`` as a table, one row per group."""
    arrays = [f"_prior{i} array<double>, _slope{i} array<double>" for i in range(len(smoothings))]
    return model.classes.sparkSession.createDataFrame(_parameter_rows(model, smoothings), ", ".join(["group int", *arrays]))


# --- scoring term vectors in place -------------------------------------------------------


@dataclass
class ScoringTable:
    """What scoring needs of all model groups, as arrays.

    ``row_of_group`` is a group's first row in ``idf`` and ``sums``, which have a
    row per bucket; ``priors`` and ``slopes`` are by group, smoothing and label.
    """

    row_of_group: np.ndarray
    idf: np.ndarray
    sums: np.ndarray
    smoothings: list[float]
    priors: np.ndarray
    slopes: np.ndarray

    def scores(self, group: np.ndarray, sizes: np.ndarray, bucket: np.ndarray, tf: np.ndarray) -> Iterator[np.ndarray]:
        """For one smoothing after the other the scores by document and label; document i owns the next ``sizes[i]`` of the terms."""
        row = np.repeat(self.row_of_group[group], sizes) + bucket
        value = tf * self.idf[row]
        used, at = np.unique(row, return_inverse=True)
        sums, batches = self.sums[used], sparse.batches_by_size(sizes)
        mass = np.bincount(np.repeat(np.arange(len(sizes)), sizes), value, len(sizes))
        for i, s in enumerate(self.smoothings):
            scores = sparse.weighted_sums(batches, len(sizes), value, at, np.log1p(sums / s))
            scores += self.priors[group, i]
            scores += mass[:, None] * self.slopes[group, i]
            yield scores


def scoring_table(model: NaiveBayesModel, idf: DataFrame, unseen_idf: dict[int, float], smoothings: list[float]) -> ScoringTable:
    """The model with its IDF (``[group, ]bucket, idf``); buckets without one take their group's ``unseen_idf``."""
    rows = _parameter_rows(model, smoothings)
    groups = [row[0] for row in rows]
    widths = np.array([model.width_of(g) for g in groups])
    row_of_group = np.zeros(max(groups) + 1, np.int64)
    row_of_group[groups] = np.cumsum(widths) - widths
    weights = np.repeat([unseen_idf[g] for g in groups], widths)
    known = _with_group(idf).select(GROUP, "bucket", "idf").toArrow()
    weights[row_of_group[known[GROUP].to_numpy()] + known["bucket"].to_numpy()] = known["idf"].to_numpy()
    sums = np.zeros((int(widths.sum()), len(model.label_names())))
    found = model.sums.select(GROUP, "bucket", "label", "sum").toArrow()
    sums[row_of_group[found[GROUP].to_numpy()] + found["bucket"].to_numpy(), found["label"].to_numpy()] = found["sum"].to_numpy()
    parameters = np.full((2, max(groups) + 1, len(smoothings), sums.shape[1]), np.nan)
    for group, *arrays in rows:
        for i, array in enumerate(arrays):
            parameters[i % 2, group, i // 2] = np.array(array, float)
    return ScoringTable(row_of_group, weights, sums, smoothings, parameters[0], parameters[1])


def predict_terms(
    model: NaiveBayesModel,
    idf: DataFrame,
    unseen_idf: dict[int, float],
    docs: DataFrame,
    smoothings: list[float],
    all_classes: bool = False,
) -> DataFrame:
    """Score documents from ``terms``, their ``struct(indices, values)`` of term frequencies.

    Gives ``docs`` without ``terms``, plus ``_predictions`` as ``predict_many`` does or,
    with ``all_classes``, ``_scores`` as ``class_scores`` does.  A ``group`` column names
    the model group that scores a row.
    """
    if not 0 < model.table_bytes() <= MAX_TABLE_BYTES:
        return _predict_terms_by_join(model, idf, unseen_idf, docs, smoothings, all_classes)
    table = docs.sparkSession.sparkContext.broadcast(scoring_table(model, idf, unseen_idf, smoothings))

    def score(group: pa.Array, indices: pa.Array, values: pa.Array) -> pa.Array:
        found = []
        for at in range(0, len(group), SLICE_ROWS):
            some = [x.slice(at, SLICE_ROWS) for x in (group, indices, values)]
            sizes = some[1].value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            terms = [x.flatten().to_numpy(zero_copy_only=False) for x in some[1:]]
            scores = table.value.scores(some[0].to_numpy(zero_copy_only=False), sizes, *terms)
            found.append(_as_lists(scores) if all_classes else _best(scores))
        return pa.concat_arrays(found) if found else pa.array([], _SCORES if all_classes else _BEST)

    group = F.col(GROUP) if GROUP in docs.columns else F.lit(0)
    returned = "array<array<double>>" if all_classes else "array<struct<label:int,score:double>>"
    scored = docs.withColumn("_found", F.arrow_udf(score, returned)(group, F.col("terms.indices"), F.col("terms.values")))
    if all_classes:
        return scored.withColumnRenamed("_found", "_scores").drop("terms")
    names = F.array(*[F.lit(name).cast("string") for name in model.label_names()])
    named = F.transform("_found", lambda p: F.struct(p["label"].alias("label"), F.get(names, p["label"]).alias("cuisine"), p["score"].alias("score")))
    return scored.withColumn("_predictions", named).drop("terms", "_found")


_SCORES = pa.list_(pa.list_(pa.float64()))
_BEST = pa.list_(pa.struct([("label", pa.int32()), ("score", pa.float64())]))


def _offsets(count: int, size: int) -> pa.Array:
    return pa.array(np.arange(count + 1, dtype="int32") * size)


def _as_lists(scores: Iterator[np.ndarray]) -> pa.Array:
    found = np.stack(list(scores), axis=1)
    docs, smoothings, labels = found.shape
    inner = pa.ListArray.from_arrays(_offsets(docs * smoothings, labels), pa.array(found.ravel(), from_pandas=True))
    return pa.ListArray.from_arrays(_offsets(docs, smoothings), inner)


def _best(scores: Iterator[np.ndarray]) -> pa.Array:
    """Per document and smoothing the first label of the highest comparable score."""
    labels, best = [], []
    for found in scores:
        rounded = np.rint(found * 10.0**SCORE_DECIMALS)
        rounded[np.isnan(rounded)] = -np.inf
        labels.append(rounded.argmax(axis=1))
        best.append(found[np.arange(len(found)), labels[-1]])
    label, score = np.stack(labels, axis=1), np.stack(best, axis=1)
    pairs = pa.StructArray.from_arrays([pa.array(label.ravel().astype(np.int32)), pa.array(score.ravel())], fields=list(_BEST.value_type))
    return pa.ListArray.from_arrays(_offsets(*label.shape), pairs)


def _predict_terms_by_join(
    model: NaiveBayesModel, idf: DataFrame, unseen_idf: dict[int, float], docs: DataFrame, smoothings: list[float], all_classes: bool
) -> DataFrame:
    """``predict_terms`` for models of any size."""
    had_group = GROUP in docs.columns
    rows = materialize(_with_group(docs).withColumn("_row", F.monotonically_increasing_id()), "rows_to_score")
    unseen = docs.sparkSession.createDataFrame(sorted(unseen_idf.items()), "group int, _unseen double")
    terms = rows.select(GROUP, "_row", F.inline(F.arrays_zip("terms.indices", "terms.values")).alias("bucket", "tf"))
    terms = join_checked(join_checked(terms, _with_group(idf).select(GROUP, "bucket", "idf"), [GROUP, "bucket"], "left"), unseen, GROUP, "left")
    values = terms.select(GROUP, "_row", "bucket", (F.col("tf") * F.coalesce("idf", "_unseen")).alias("value"))
    score = class_scores if all_classes else predict_many
    scored = score(model, rows.drop("terms"), values, smoothings, "_row").drop("_row")
    return scored if had_group else scored.drop(GROUP)
