"""Accepting suggestions by their lead, explaining them, and training on growing shares."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from mise.operators import metrics, review, tuning
from mise.plans import classifier
from test_naive_bayes import _made_up_recipes


def _threshold(rows, precision):
    passing = []
    for lead, _ in rows:
        above = [right for other, right in rows if other >= lead]
        if sum(above) / len(above) >= precision:
            passing.append(lead)
    return min(passing, default=None)


@pytest.mark.parametrize("seed, precision", [(1, 0.95), (2, 0.8), (3, 0.5), (4, 1.0)])
def test_threshold_matches_trying_every_lead(spark, seed, precision):
    rnd = random.Random(seed)
    rows = [(lead, rnd.random() < 0.4 + lead / 8) for lead in (rnd.randrange(0, 40) / 8 for _ in range(300))]
    found = review.lead_threshold(spark.createDataFrame(rows, "lead double, right boolean"), precision)
    assert found == _threshold(rows, precision)


def test_no_threshold_without_right_rows(spark):
    assert review.lead_threshold(spark.createDataFrame([(1.0, False), (None, True)], "lead double, right boolean"), 0.95) is None


@pytest.fixture(scope="module")
def trained(spark):
    return classifier.train(spark, _made_up_recipes(spark), 30)


def test_contributions_add_up_to_the_lead(spark, trained):
    docs = _made_up_recipes(spark, 8).select("_c0", "tokens").unionByName(
        spark.createDataFrame([(9001, ["never seen", "never seen", "x"]), (9002, [])], "_c0 long, tokens array<string>")
    )
    rows = classifier.explain(trained, docs).collect()
    priors = {r.cuisine: r.prior for r in trained.model.class_table().collect()}
    added, pair, seen = defaultdict(float), {}, defaultdict(list)
    for r in rows:
        added[r._c0] += r.contribution
        pair[r._c0] = (r.predicted_cuisine, r.runner_up)
        seen[r._c0].append(r.ingredient)
    for r in trained.two_best(docs).collect():
        if not r.tokens:
            assert r._c0 not in added
            continue
        best, second = pair[r._c0]
        assert sorted(seen[r._c0]) == sorted(set(r.tokens))
        assert math.isclose(added[r._c0] + priors[best] - priors[second], r.lead, abs_tol=1e-7) and r.lead >= -1e-7


def test_triage_accepts_only_leads_above_the_threshold(spark, trained, tmp_path):
    docs = _made_up_recipes(spark, 5).select("_c0", F.col("_c0").alias("id"), "tokens", F.lit("ok").alias("status")).unionByName(
        spark.createDataFrame([(9001, 1, [], "malformed"), (9002, 2, [], "empty")], "_c0 long, id long, tokens array<string>, status string")
    )
    rows = classifier.triage(trained, _made_up_recipes(spark, 8), docs, str(tmp_path), 0.9).collect()
    assert len(rows) == docs.count() and len({r.threshold for r in rows}) == 1 and rows[0].threshold is not None
    assert all((r.decision == "accept") == (r.lead is not None and r.lead >= r.threshold) for r in rows)
    unreadable = next(r for r in rows if r._c0 == 9001)
    assert (unreadable.predicted_cuisine, unreadable.lead, unreadable.decision) == (None, None, "review")
    written = [spark.read.parquet(str(tmp_path / name)).count() for name in ("accepted", "to_review")]
    assert written == [sum(r.decision == d for r in rows) for d in ("accept", "review")] and min(written) > 0


def test_learning_curve_equals_a_model_of_each_share(spark):
    rows = _made_up_recipes(spark).withColumn("part", F.when(F.col("_c0") % 4 == 0, 3).otherwise(1)).select("_c0", "cuisine", "tokens", "part")
    test = _made_up_recipes(spark, 8)
    curve = tuning.learning_curve(spark, rows, test, 30, 2.0, steps=4).collect()
    assert (curve[0].training_rows, curve[0].train_macro_f1, curve[0].test_macro_f1) == (0, None, None)
    for row in curve[1:]:
        share = rows.where(F.col("part") < row.tenths)
        model = classifier.train(spark, share, 30)
        assert row.training_rows == share.count()
        for side, score in ((share, row.train_macro_f1), (test, row.test_macro_f1)):
            counts = metrics.confusion_counts(model.predict(side), "cuisine", "predicted_cuisine")
            assert math.isclose(metrics.summary_metrics(counts).first().macro_f1, score, abs_tol=1e-9)
