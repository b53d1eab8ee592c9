"""Multiclass metrics against hand-computed values and MLlib."""

from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from mise.operators import metrics

# Made-up (actual, predicted) pairs for the test.
PAIRS = [("0", "0"), ("0", "2"), ("1", "1"), ("1", "0"), ("1", "1")]


def _counts(spark, pairs=PAIRS):
    df = spark.createDataFrame(pairs, "actual string, predicted string")
    return metrics.confusion_counts(df)


def test_per_class(spark):
    rows = {r.cuisine: r for r in metrics.per_class_metrics(_counts(spark)).collect()}
    c0, c1, c2 = rows["0"], rows["1"], rows["2"]
    assert (c0.support, c0.precision, c0.recall, c0.f1) == (2, 0.5, 0.5, 0.5)
    assert abs(c0.fpr - 1 / 3) < 1e-12
    assert (c1.support, c1.precision, c1.fpr) == (3, 1.0, 0.0)
    assert abs(c1.recall - 2 / 3) < 1e-12 and abs(c1.f1 - 0.8) < 1e-12
    assert (c2.support, c2.precision, c2.recall, c2.f1) == (0, 0.0, None, 0.0)


def test_summary(spark):
    s = metrics.summary_metrics(_counts(spark)).first()
    assert s.test_rows == 5 and abs(s.accuracy - 0.6) < 1e-12
    assert abs(s.weighted_precision - 0.8) < 1e-12
    assert abs(s.weighted_recall - s.accuracy) < 1e-12
    assert abs(s.weighted_f1 - 0.68) < 1e-12
    assert abs(s.weighted_fpr - 0.133333333333) < 1e-9
    assert abs(s.macro_f1 - 0.65) < 1e-12 and s.classes == 2


def test_single_class_fpr_is_null(spark):
    s = metrics.summary_metrics(_counts(spark, [("a", "a"), ("a", "b")])).first()
    assert s.weighted_fpr is None


def test_confusion_matrix(spark):
    long = metrics.confusion_long(_counts(spark)).collect()
    assert len(long) == 9 and sum(r.n for r in long) == 5
    index = {r.actual: r.actual_index for r in long}
    assert index == {"1": 0, "0": 1, "2": 2}
    wide = {r.actual: list(r.cells) for r in metrics.confusion_wide(_counts(spark)).collect()}
    assert wide == {"1": [2, 1, 0], "0": [0, 1, 1], "2": [0, 0, 0]}


def test_agrees_with_mllib_evaluator(spark):
    pairs = [(float(a), float(p)) for a, p in [(0, 0), (0, 2), (1, 1), (1, 0), (1, 1), (2, 2), (2, 1), (0, 0)]]
    df = spark.createDataFrame(pairs, "label double, prediction double")
    s = metrics.summary_metrics(
        metrics.confusion_counts(df.selectExpr("cast(label as string) actual", "cast(prediction as string) predicted"))
    ).first()
    for name, value in [("accuracy", s.accuracy), ("weightedPrecision", s.weighted_precision),
                        ("weightedRecall", s.weighted_recall), ("weightedFMeasure", s.weighted_f1),
                        ("weightedFalsePositiveRate", s.weighted_fpr)]:
        expected = MulticlassClassificationEvaluator(metricName=name).evaluate(df)
        assert abs(value - expected) < 1e-12, name
