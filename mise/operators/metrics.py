"""Multiclass metrics from one ``groupBy(actual, predicted).count()``.

Every metric is derived from the confusion counts, which have at most K x K
rows, so after the first aggregation all work is on a table the size of the
class set.  For class c: precision = TP/(TP+FP) (0 if c is never predicted),
recall = TP/(TP+FN), F1 = 2TP/(2TP+FP+FN), FPR = FP/(pairs whose actual is
not c).  Weighted values average over classes present among actual labels,
weighted by support; macro F1 is their plain mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def confusion_counts(pairs: DataFrame, actual_col: str = "actual", predicted_col: str = "predicted") -> DataFrame:
    """``actual, predicted, n`` for every pair that occurs."""
    return pairs.groupBy(
        F.col(actual_col).alias("actual"), F.col(predicted_col).alias("predicted")
    ).agg(F.count(F.lit(1)).alias("n"))


def class_index(counts: DataFrame) -> DataFrame:
    """Every class seen as actual or predicted, indexed by actual pairs (desc), ties by name."""
    as_actual = counts.select(F.col("actual").alias("cls"), "n")
    as_predicted = counts.select(F.col("predicted").alias("cls"), F.lit(0).cast("bigint").alias("n"))
    support = as_actual.unionByName(as_predicted).groupBy("cls").agg(F.sum("n").alias("support"))
    order = Window.orderBy(F.desc("support"), F.asc("cls"))
    return support.select("cls", "support", (F.row_number().over(order) - 1).cast("int").alias("index"))


def per_class_metrics(counts: DataFrame) -> DataFrame:
    """``cuisine, support, tp, fp, fn, precision, recall, f1, fpr`` for every class."""
    total = counts.agg(F.sum("n")).scalar()
    actual = counts.groupBy(F.col("actual").alias("cls")).agg(
        F.sum("n").alias("support"), F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).alias("tp")
    )
    predicted = counts.groupBy(F.col("predicted").alias("cls")).agg(F.sum("n").alias("predicted_n"))
    joined = actual.join(predicted, "cls", "full_outer")
    support = F.coalesce(F.col("support"), F.lit(0)).cast("bigint")
    tp = F.coalesce(F.col("tp"), F.lit(0)).cast("bigint")
    predicted_n = F.coalesce(F.col("predicted_n"), F.lit(0)).cast("bigint")
    fp = predicted_n - tp
    fn = support - tp
    negatives = total - support
    return joined.select(
        F.col("cls").alias("cuisine"),
        support.alias("support"),
        tp.alias("tp"),
        fp.alias("fp"),
        fn.alias("fn"),
        F.when(predicted_n > 0, tp / predicted_n).otherwise(F.lit(0.0)).alias("precision"),
        F.when(support > 0, tp / support).alias("recall"),
        F.when(2 * tp + fp + fn > 0, 2 * tp / (2 * tp + fp + fn)).otherwise(F.lit(0.0)).alias("f1"),
        F.when(negatives > 0, fp / negatives).alias("fpr"),
    )


def summary_metrics(counts: DataFrame) -> DataFrame:
    """One row: ``test_rows, accuracy, weighted_* , macro_f1`` (and ``classes``)."""
    per_class = per_class_metrics(counts).where(F.col("support") > 0)
    total = counts.agg(F.sum("n")).scalar()
    correct = counts.agg(F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0))).scalar()
    w = F.col("support") / total

    def weighted(col: str):
        return F.sum(w * F.col(col))

    return per_class.agg(
        total.cast("bigint").alias("test_rows"),
        correct.cast("bigint").alias("correct"),
        (correct / total).alias("accuracy"),
        weighted("precision").alias("weighted_precision"),
        weighted("recall").alias("weighted_recall"),
        weighted("f1").alias("weighted_f1"),
        F.when(F.count_if(F.col("fpr").isNull()) == 0, weighted("fpr")).alias("weighted_fpr"),
        F.avg("f1").alias("macro_f1"),
        F.count(F.lit(1)).alias("classes"),
    )


def confusion_long(counts: DataFrame) -> DataFrame:
    """``actual, predicted, actual_index, predicted_index, n`` over all class pairs, zeros included."""
    index = class_index(counts)
    listed = index.agg(F.collect_list(F.struct("index", "cls")).alias("_all"))
    grid = listed.select(F.explode("_all").alias("a"), "_all").select("a", F.explode("_all").alias("p"))
    grid = grid.select(
        F.col("a.cls").alias("actual"),
        F.col("p.cls").alias("predicted"),
        F.col("a.index").alias("actual_index"),
        F.col("p.index").alias("predicted_index"),
    )
    joined = grid.join(counts, ["actual", "predicted"], "left")
    return joined.select(
        "actual", "predicted", "actual_index", "predicted_index", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def confusion_wide(counts: DataFrame) -> DataFrame:
    """One row per class as actual: ``actual_index, actual, cells`` in predicted-index order."""
    long = confusion_long(counts)
    rows = long.groupBy("actual_index", "actual").agg(
        F.sort_array(F.collect_list(F.struct("predicted_index", "n"))).alias("_cells")
    )
    return rows.select("actual_index", "actual", F.transform("_cells", lambda c: c["n"]).alias("cells"))


def grouped_f1(counts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, cls, support, f1`` for every class present among actual labels of each group.

    ``counts`` holds ``keys, actual, predicted, n``; each group is scored on its own.
    """
    actual = counts.groupBy(*keys, F.col("actual").alias("cls")).agg(
        F.sum("n").alias("support"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).alias("tp"),
    )
    predicted = counts.groupBy(*keys, F.col("predicted").alias("cls")).agg(F.sum("n").alias("predicted_n"))
    joined = actual.join(predicted, [*keys, "cls"], "left")
    predicted_n = F.coalesce(F.col("predicted_n"), F.lit(0))
    # 2TP + FP + FN = predicted + support
    return joined.select(
        *keys, "cls", "support", (2 * F.col("tp") / (predicted_n + F.col("support"))).alias("f1")
    )


def grouped_weighted_f1(counts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, weighted_f1``: support-weighted F1 of each group."""
    f1 = grouped_f1(counts, keys)
    return f1.groupBy(*keys).agg((F.sum(F.col("support") * F.col("f1")) / F.sum("support")).alias("weighted_f1"))

