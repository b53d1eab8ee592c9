"""Jobs that keep watch on the model and its labels."""

from pyspark.sql import functions as F

from mise.operators import profile
from mise.plans import classifier


def test_array_spreads_into_numbered_columns(spark):
    frame = spark.createDataFrame([("a", [1, 2, 3]), ("b", [4]), (None, None)], "k string, v array<int>")
    assert [tuple(r) for r in profile.array_to_columns(frame, "v", 2).collect()] == [("a", 1, 2), ("b", 4, None), (None, None, None)]


def test_audit_lists_records_that_their_model_labels_otherwise(spark, small_tables):
    rows = classifier.audit_recipe_labels(spark, small_tables).collect()
    assert rows and len({r._c0 for r in rows}) == len(rows)
    assert all(r.cuisine != r.predicted_cuisine and (r.label_score is None or r.label_score <= r.predicted_score + 1e-7) for r in rows)


def test_weekly_agreement_adds_up(spark, small_tables):
    weeks = classifier.model_drift_on_uploads(spark, small_tables).collect()
    scored = classifier.score_uploads(spark, small_tables).agg(F.count_if("agrees"), F.count("agrees")).first()
    assert (sum(r.agreed for r in weeks), sum(r.scored for r in weeks)) == tuple(scored) and scored[0] > 0
    assert all(r.week.weekday() == 0 and r.agreed <= r.scored <= r.uploads for r in weeks)


def test_retraining_chooses_the_better_model(spark, small_tables):
    current, retrained = classifier.retrain_on_uploads(spark, small_tables).collect()
    assert current.test_rows == retrained.test_rows > 0
    assert (retrained.weighted_f1 > current.weighted_f1) == retrained.chosen != current.chosen


def test_prepared_tables_hold_each_list_once(spark, small_tables):
    prepared = classifier.prepare(spark, small_tables)
    for table in (prepared.annotated, prepared.train, prepared.test):
        assert table.columns == ["_c0", "id", "cuisine", "tokens", "split", "dropped"]
