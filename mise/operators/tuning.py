"""Grid search of hashed TF-IDF Naive Bayes by k-fold cross-validation.

Refitting the pipeline for every grid point and fold repeats the same work:
the per-fold statistics of a width D do not depend on the smoothing, and the
statistics of "every fold but g" are the sums over the other folds.  So this
computes, in one pass over the hashed training rows and for all widths at
once,

* term-frequency sums per (width, fold, class, bucket) and document
  frequencies per (width, fold, bucket),
* from them, for each width and held-out fold g, the IDF and class sums of a
  model trained on the other folds (IDF refitted per fold, as a pipeline refit
  does) -- one model group per (width, fold),
* and scores every row of fold g under every width and all smoothing values
  in one scoring pass.

Each grid point's score is the mean over folds of the support-weighted F1 of
the held-out predictions, the same number a ``CrossValidator`` over the
pipeline reports for the same folds.

A learning curve uses the same sums: its models learn from growing shares of the rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mise.operators import features, metrics, naive_bayes
from mise.operators.joins import join_checked
from mise.session import materialize

GROUP = naive_bayes.GROUP


@dataclass
class PartModels:
    """Models that learned from different parts of the same rows, one model group each."""

    model: naive_bayes.NaiveBayesModel
    idf: DataFrame  # group, bucket, idf
    unseen_idf: dict[int, float]
    rows: dict[int, int]  # training rows by group; a group without any is missing

    def predict(self, docs: DataFrame, smoothings: list[float], all_classes: bool = False) -> DataFrame:
        """``docs`` (``group, terms, ...``) scored as ``naive_bayes.predict_terms`` does."""
        return naive_bayes.predict_terms(self.model, self.idf, self.unseen_idf, docs, smoothings, all_classes)


def _group_of(width_index: Column, model: Column, num_models: int) -> Column:
    return (width_index * F.lit(num_models) + model).cast("int")


def fit_on_parts(
    spark: SparkSession,
    docs: DataFrame,
    widths: list[int],
    num_models: int,
    smoothing: float,
    learns: Callable[[Column, Column], Column],
) -> PartModels:
    """Fit ``num_models`` models per width, each on its own choice of parts, from one set of sums by part.

    ``docs``: ``_c0, cuisine, label, tokens, part``.  ``learns(model, part)`` says whether a
    model, numbered from 0, learns from a part.  IDF, priors and likelihoods come from
    those parts alone.  The group of a model is width index x ``num_models`` + its number.
    """
    sizes = docs.groupBy("part", "label", "cuisine").agg(F.count(F.lit(1)).alias("n"))
    sizes = spark.createDataFrame(sizes.collect(), sizes.schema)
    group_widths = {wi * num_models + g: w for wi, w in enumerate(widths) for g in range(num_models)}
    learners = F.explode(F.filter(F.array(*map(F.lit, range(num_models))), lambda g: learns(g, F.col("part")))).alias("_g")
    all_widths = F.posexplode(F.array(*[F.lit(w) for w in widths])).alias("_wi", "_width")
    group = _group_of(F.col("_wi"), F.col("_g"), num_models).alias(GROUP)

    class_sizes = (
        sizes.select(learners, "label", "cuisine", "n")
        .groupBy("_g", "label", "cuisine").agg(F.sum("n").cast("double").alias("weight"))
        .select(all_widths, "_g", "label", "cuisine", "weight")
        .select(group, "label", "cuisine", "weight")
    )
    train_docs = class_sizes.groupBy(GROUP).agg(F.sum("weight").alias("_n"))

    tf = features.term_frequencies_by_width(docs, widths, ["_c0", "part", "label"])
    per_part = tf.groupBy(F.col("width_index").alias("_wi"), "part", "label", "bucket").agg(
        F.sum("tf").alias("tf_sum"), F.count(F.lit(1)).alias("df")
    )
    trained_on = materialize(per_part, "part_statistics").select("_wi", learners, "label", "bucket", "tf_sum", "df").select(
        group, "label", "bucket", "tf_sum", "df"
    )
    tf_sums = trained_on.groupBy(GROUP, "label", "bucket").agg(F.sum("tf_sum").alias("tf_sum"))
    doc_freq = trained_on.groupBy(GROUP, "bucket").agg(F.sum("df").alias("df"))
    idf = join_checked(doc_freq, train_docs, GROUP, "inner").select(
        GROUP, "bucket", F.log((F.col("_n") + 1.0) / (F.col("df") + 1.0)).alias("idf")
    )
    idf = materialize(idf, "part_idf")
    sums = tf_sums.join(idf, [GROUP, "bucket"], "inner").select(
        GROUP, "label", "bucket", (F.col("tf_sum") * F.col("idf")).alias("sum")
    ).where(F.col("sum") != 0)
    sums = materialize(sums, "part_sums")
    totals = sums.groupBy(GROUP, "label").agg(F.sum("sum").alias("total"))
    classes = class_sizes.join(totals, [GROUP, "label"], "left").select(
        GROUP, "label", "cuisine", "weight", F.coalesce(F.col("total"), F.lit(0.0)).alias("total")
    )
    classes = spark.createDataFrame(classes.collect(), classes.schema)
    model = naive_bayes.NaiveBayesModel(classes, sums, max(widths), smoothing, group_widths)
    rows = {int(r[GROUP]): int(r["_n"]) for r in train_docs.collect()}
    return PartModels(model, idf, {g: math.log(n + 1.0) for g, n in rows.items()}, rows)


def learning_curve(spark: SparkSession, rows: DataFrame, test: DataFrame, num_features: int, smoothing: float, steps: int = 10) -> DataFrame:
    """Macro F1 of models trained on growing shares of ``rows``, on their own rows and on ``test``.

    ``rows``: ``_c0, cuisine, tokens, part`` with parts 0 to ``steps`` - 1; share k holds the parts
    below k, so each share contains the one before.  ``test``: ``cuisine, tokens``.
    Gives ``tenths, training_rows, train_macro_f1, test_macro_f1``, one row per share; a
    share without rows has null scores.
    """
    # By name, so that classes of equal size in a share are told apart as in a model of that share alone.
    names = sorted(r[0] for r in rows.select("cuisine").distinct().collect())
    labels = spark.createDataFrame(list(enumerate(names)), "label int, cuisine string")
    docs = join_checked(rows.select("_c0", "cuisine", "tokens", "part"), labels, "cuisine", "inner")
    fitted = fit_on_parts(spark, docs, [num_features], steps, smoothing, lambda g, part: part <= g)
    sides = docs.select("cuisine", "tokens", "part", F.lit("train").alias("side")).unionByName(
        test.select("cuisine", "tokens", F.lit(0).alias("part"), F.lit("test").alias("side"))
    )
    terms = features.term_vectors_by_width(sides, [num_features], ["side", "cuisine", "part"])
    scored_by = F.explode(F.array(*[F.lit(g) for g in sorted(fitted.rows)]).cast("array<int>")).alias(GROUP)
    terms = terms.select(scored_by, "side", "cuisine", "part", "terms").where(F.col("part") <= F.col(GROUP))
    pairs = fitted.predict(terms.drop("part"), [smoothing]).select(
        GROUP, "side", F.col("cuisine").alias("actual"), F.get("_predictions", F.lit(0))["cuisine"].alias("predicted")
    )
    counts = materialize(pairs.groupBy(GROUP, "side", "actual", "predicted").agg(F.count(F.lit(1)).alias("n")), "confusion_counts")
    macro = metrics.grouped_f1(counts, [GROUP, "side"]).groupBy(GROUP, "side").agg(F.avg("f1").alias("macro_f1"))
    found = {(r[GROUP], r["side"]): r["macro_f1"] for r in macro.collect()}
    return spark.createDataFrame(
        [(g + 1, fitted.rows.get(g, 0), found.get((g, "train")), found.get((g, "test"))) for g in range(steps)],
        "tenths int, training_rows bigint, train_macro_f1 double, test_macro_f1 double",
    )


def cross_validate(
    spark: SparkSession,
    rows: DataFrame,
    labels: DataFrame,
    widths: list[int],
    smoothings: list[float],
    num_folds: int,
) -> DataFrame:
    """``num_features, smoothing, mean_weighted_f1`` for every grid point.

    ``rows``: ``_c0, cuisine, tokens, fold`` of the training rows.  ``labels``:
    ``cuisine, label`` over all of them (the label order breaks ties between classes).
    """
    docs = join_checked(rows.select("_c0", "cuisine", "tokens", "fold"), labels.select("cuisine", "label"), "cuisine", "inner")
    # Model g of a width learns from every fold but g.
    fitted = fit_on_parts(spark, docs.withColumnRenamed("fold", "part"), widths, num_folds, smoothings[0], lambda g, part: g != part)

    # Width by width and fold by fold, so that documents scored together share a model.
    by_fold = materialize(docs.select("cuisine", "tokens", "fold").sortWithinPartitions("fold"), "rows_by_fold")
    held = reduce(DataFrame.unionByName, [
        features.term_vectors_by_width(by_fold, [width], ["cuisine", "fold"]).select(
            _group_of(F.lit(i), F.col("fold"), num_folds).alias(GROUP), "cuisine", "terms"
        )
        for i, width in enumerate(widths)
    ])
    scored = fitted.predict(held, smoothings)
    # An inner explode would filter on the predictions first, and so score every row twice.
    pairs = scored.select(GROUP, "cuisine", F.posexplode_outer("_predictions").alias("i", "p"))
    counts = pairs.groupBy(GROUP, "i", F.col("cuisine").alias("actual"), F.col("p.cuisine").alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )
    # Small, and read twice by the F1 computation: stored so scoring runs once.
    counts = materialize(counts, "fold_confusion_counts")
    per_fold_f1 = metrics.grouped_weighted_f1(counts, [GROUP, "i"])
    width_of_group = F.element_at(
        F.create_map(*[x for g, w in sorted(fitted.model.group_widths.items()) for x in (F.lit(g), F.lit(w))]), F.col(GROUP)
    )
    mean = per_fold_f1.groupBy(width_of_group.alias("num_features"), "i").agg(
        F.avg("weighted_f1").alias("mean_weighted_f1")
    )
    smoothing_of = F.element_at(F.array(*[F.lit(float(v)) for v in smoothings]), F.col("i") + 1)
    grid = mean.select(F.col("num_features").cast("int"), smoothing_of.alias("smoothing"), "mean_weighted_f1")
    grid = spark.createDataFrame(grid.collect(), grid.schema)
    best = Window.orderBy(F.desc("mean_weighted_f1"), F.asc("num_features"), F.asc("smoothing"))
    return grid.withColumn("is_best", F.row_number().over(best) == 1)
