"""Classifiers that MLlib trains, and the choice between them."""

from pathlib import Path

import numpy as np
import pytest
from test_naive_bayes import _made_up_recipes


def _tuned(spark, rows, widths):
    """Naive Bayes tuned on ``rows``, as the tuning job returns it."""
    from mise.operators import tuning
    from mise.operators.profile import label_dictionary
    from mise.plans import classifier

    grid = tuning.cross_validate(spark, rows, label_dictionary(rows), widths, [1.0, 2.0], 3)
    best = grid.where("is_best").first()
    return classifier.TuningResult(grid, best.num_features, best.smoothing, classifier.train(spark, rows, best.num_features, best.smoothing), None)


def test_the_best_of_all_classifiers_is_kept(spark, tmp_path):
    from mise.plans import classifier

    rows, test = _made_up_recipes(spark).coalesce(1), _made_up_recipes(spark, 8)
    tuned = _tuned(spark, rows, [3, 30])
    found = classifier.choose_classifier(tuned, rows.select("cuisine", "tokens", "fold"), test, str(tmp_path / "selected")).collect()
    assert len(found) == 2 * 2 + 2 + 2 and sum(r.is_best for r in found) == 1
    assert next(r for r in found if r.is_best).mean_weighted_f1 == max(r.mean_weighted_f1 for r in found)
    assert {(r.num_features, r.parameter, r.mean_weighted_f1) for r in found if r.classifier == "naive_bayes"} == {tuple(r)[:3] for r in tuned.grid.collect()}
    summary = spark.read.parquet(str(tmp_path / "selected" / "metrics")).first()
    assert summary.test_rows == 150 and summary.accuracy > 0.6
    assert (tmp_path / "selected" / "model").exists()


def test_missing_cuisines_are_filled_in_by_name(spark, tmp_path):
    from mise.plans import classifier

    trained = classifier.train(spark, _made_up_recipes(spark), 40)
    trained.save(str(tmp_path / "model"))
    # Made-up recipes: labelled, blank, unlabelled, empty, broken off, and without a list.
    rows = [
        (1, "East ", "['basil']", 0), (2, " ", "['miso']", 0), (3, None, "['miso', 'soy', 'miso']", 0), (4, None, "[]", 0),
        (5, None, "['miso', 'so", 0), (6, None, None, 0), (7, None, "['never heard of']", 0), (None, None, "['miso', 'soy', 'miso']", 0),
    ]
    spark.createDataFrame(rows, "id bigint, cuisine string, ingredients string, score int").write.option("path", str(tmp_path / "stored")).saveAsTable("stored_recipes")
    done = classifier.complete_labels(spark, "stored_recipes", str(tmp_path / "model"), "completed_recipes")
    found = {r.id: r for r in done.collect()}
    assert [(found[i].cuisine, found[i].label_source) for i in (1, 2, 3, 5, 6)] == [("East ", "given"), (" ", "given"), ("east", "model"), (None, "none"), (None, "none")]
    assert {i for i, r in found.items() if r.score is not None} == {3, 4, 7, None}
    prior = max(trained.labels.collect(), key=lambda r: r.rows).cuisine
    assert found[4].cuisine == prior and found[3].score == found[None].score
    assert spark.table("completed_recipes").count() == len(rows)
    spark.sql("DROP TABLE stored_recipes")
    spark.sql("DROP TABLE completed_recipes")


def test_confusion_matrix_is_also_written_in_numbered_columns(spark, tmp_path):
    from mise.plans import classifier

    pairs = [("a", "a"), ("a", "b"), ("a", "a"), ("b", "a"), ("b", "c")]
    matrix = classifier.confusion_table(spark.createDataFrame(pairs, "actual string, predicted_cuisine string"), str(tmp_path / "matrix"))
    assert sorted(map(tuple, matrix.collect())) == [(0, "a", [2, 1, 0]), (1, "b", [1, 0, 1]), (2, "c", [0, 0, 0])]
    written = spark.read.parquet(str(tmp_path / "matrix"))
    assert written.columns == ["actual_index", "actual", "_1", "_2", "_3"]
    assert sorted(map(tuple, written.collect())) == [(0, "a", 2, 1, 0), (1, "b", 1, 0, 1), (2, "c", 0, 0, 0)]
