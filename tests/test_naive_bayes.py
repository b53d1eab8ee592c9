"""Relational Naive Bayes against known values and against MLlib."""

import math

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, StringIndexer
from pyspark.sql import functions as F

from mise.operators import features, naive_bayes
from mise.operators.profile import label_dictionary

# Made-up recipes and a one-bucket-per-token layout for the test.
BUCKET = {"basil": 0, "miso": 1, "pasta": 2, "salt": 3}
TRAIN = [
    (1, "north", ["basil", "pasta"]),
    (2, "north", ["basil", "salt"]),
    (3, "north", ["pasta", "salt"]),
    (4, "east", ["miso", "salt"]),
]


def _tf(spark, rows):
    flat = [(doc, BUCKET[t]) for doc, _, tokens in rows for t in tokens]
    df = spark.createDataFrame(flat, "_c0 long, bucket int")
    return df.groupBy("_c0", "bucket").agg(F.count(F.lit(1)).cast("double").alias("tf"))


def _fit(spark, smoothing=2.0):
    docs = spark.createDataFrame(TRAIN, "_c0 long, cuisine string, tokens array<string>")
    tf = _tf(spark, TRAIN)
    idf = features.idf_table(spark, tf, 4, 4, dense=True)
    values = features.tf_idf(tf, idf)
    model = naive_bayes.fit(docs, values, label_dictionary(docs), 4, smoothing)
    return model, idf


def test_idf_and_likelihoods(spark):
    model, idf = _fit(spark)
    got_idf = {r.bucket: r.idf for r in idf.collect()}
    for token, value in {"basil": 0.510826, "miso": 0.916291, "pasta": 0.510826, "salt": 0.223144}.items():
        assert abs(got_idf[BUCKET[token]] - value) < 1e-6
    lik = {(r.cuisine, r.bucket): (r.prior, r.log_likelihood) for r in model.likelihoods().collect()}
    expected = {
        "north": (-0.470004, {"basil": -1.244580, "miso": -1.657236, "pasta": -1.244580, "salt": -1.455812}),
        "east": (-0.980829, {"basil": -1.519451, "miso": -1.142286, "pasta": -1.519451, "salt": -1.413676}),
    }
    for cls, (prior, table) in expected.items():
        for token, value in table.items():
            p, ll = lik[(cls, BUCKET[token])]
            assert abs(p - prior) < 1e-6 and abs(ll - value) < 1e-6


@pytest.mark.parametrize(
    "tokens, north, east, winner",
    [
        (["basil"], -1.105767, -1.757004, "north"),
        (["miso"], -1.988514, -2.027495, "north"),
        (["miso", "miso"], -3.507024, -3.074161, "east"),
        ([], -0.470004, -0.980829, "north"),
    ],
)
def test_scores(spark, tokens, north, east, winner):
    model, idf = _fit(spark)
    doc = spark.createDataFrame([(99, tokens)], "_c0 long, tokens array<string>")
    tf = _tf(spark, [(99, None, tokens)]) if tokens else spark.createDataFrame([], "_c0 long, bucket int, tf double")
    values = features.tf_idf(tf, idf)
    scored = naive_bayes.predict(model, doc, values).first()
    assert scored.predicted_cuisine == winner
    assert abs(scored.score - max(north, east)) < 1e-6


def test_absent_class_is_never_predicted(spark):
    rows = [(1, "a", ["x"]), (2, "a", ["x", "y"]), (3, "c", ["z"]), (4, "c", ["z", "y"])]
    docs = spark.createDataFrame(rows, "_c0 long, cuisine string, tokens array<string>")
    tf = features.term_frequencies(docs, 16)
    idf = features.idf_table(spark, tf, 4, 16, dense=False)
    model = naive_bayes.fit(docs, features.tf_idf(tf, idf), label_dictionary(docs), 16, 1.0)
    test = spark.createDataFrame([(9, ["z"]), (10, ["x"])], "_c0 long, tokens array<string>")
    test_tf = features.term_frequencies(test, 16)
    scored = naive_bayes.predict(model, test, features.tf_idf(test_tf, idf, unseen_idf=F.lit(math.log(5.0))))
    assert {r._c0: r.predicted_cuisine for r in scored.collect()} == {9: "c", 10: "a"}


def test_agrees_with_mllib_pipeline(spark, small_tables):
    from mise.plans import classifier

    corpus = classifier.build_corpus(spark, small_tables)
    records = corpus.parsed.where(F.col("cuisine").isNotNull() & (F.size("tokens") > 0))
    train = records.where(F.col("_c0") % 4 != 0).select("_c0", "cuisine", "tokens")
    test = records.where(F.col("_c0") % 4 == 0).select("_c0", "cuisine", "tokens")
    width = 500
    trained = classifier.train(spark, train, width, 2.0)
    mine = {r._c0: (r.predicted_cuisine, r.score) for r in trained.predict(test).collect()}
    indexer = StringIndexer(inputCol="cuisine", outputCol="label", stringOrderType="frequencyDesc")
    pipeline = Pipeline(stages=[
        indexer,
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=width),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(smoothing=2.0),
    ]).fit(train)
    labels = pipeline.stages[0].labels
    theirs = {
        r._c0: (labels[int(r.prediction)], max(r.rawPrediction.toArray()))
        for r in pipeline.transform(test).collect()
    }
    assert mine.keys() == theirs.keys()
    agree = sum(mine[k][0] == theirs[k][0] for k in mine)
    assert agree == len(mine)
    diffs = sorted((abs(mine[k][1] - theirs[k][1]), k, mine[k], theirs[k]) for k in mine)
    assert diffs[-1][0] < 1e-6, diffs[-3:]


def test_smoothing_curve_agrees_with_untuned_evaluation(spark, small_tables):
    from mise.plans import classifier

    curve = {r.smoothing: r for r in classifier.smoothing_curve(spark, small_tables).collect()}
    assert sorted(curve) == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0]
    untuned = classifier.fit_and_evaluate_untuned(spark, small_tables).first()
    assert abs(curve[2.0].test_macro_f1 - untuned.macro_f1) < 1e-12


def test_scores_of_any_size_rank_and_ties_go_to_the_lower_label(spark):
    model, idf = _fit(spark)
    values = spark.createDataFrame([(1, 1, 3e6), (2, 0, 9e12)], "_c0 long, bucket int, value double")
    docs = spark.createDataFrame([(1,), (2,), (3,)], "_c0 long")
    found = {r._c0: r for r in naive_bayes.predict(model, docs, values).collect()}
    assert [found[i].predicted_cuisine for i in (1, 2, 3)] == ["east", "north", "north"] and found[1].score < -3e6
    even = spark.createDataFrame([(1, "b", ["x"]), (2, "a", ["x"])], "_c0 long, cuisine string, tokens array<string>")
    tf = features.term_frequencies(even, 8).withColumnRenamed("tf", "value")
    tied = naive_bayes.predict(naive_bayes.fit(even, tf, label_dictionary(even), 8, 1.0), even, tf)
    assert {(r.label, r.predicted_cuisine) for r in tied.collect()} == {(0, "a")}


def _made_up_recipes(spark, seed=3):
    """Made-up recipes of three cuisines that share some ingredients, dealt to three folds."""
    import random

    rng = random.Random(seed)
    kinds = {"north": "basil pasta salt oil", "east": "miso rice salt soy", "west": "beans corn oil lime"}
    rows = []
    for i in range(150):
        cuisine = rng.choice(["north", "north", "east", "west"])
        words = kinds[cuisine].split() + ["salt", "sugar", "oil", "rice"]
        rows.append((i, cuisine, [rng.choice(words) for _ in range(rng.randint(1, 6))], i % 3))
    return spark.createDataFrame(rows, "_c0 long, cuisine string, tokens array<string>, fold int")


def test_cross_validation_agrees_with_mllib(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

    from mise.operators import tuning

    rows = _made_up_recipes(spark)
    labels = label_dictionary(rows)
    mine = {(r.num_features, r.smoothing): r.mean_weighted_f1 for r in tuning.cross_validate(spark, rows, labels, [5, 40], [1.0, 4.0], 3).collect()}
    tf, model = HashingTF(inputCol="tokens", outputCol="tf"), NaiveBayes()
    grid = ParamGridBuilder().addGrid(tf.numFeatures, [5, 40]).addGrid(model.smoothing, [1.0, 4.0]).build()
    search = CrossValidator(
        estimator=Pipeline(stages=[tf, IDF(inputCol="tf", outputCol="features"), model]),
        estimatorParamMaps=grid,
        evaluator=MulticlassClassificationEvaluator(metricName="weightedFMeasure"),
        numFolds=3,
        foldCol="fold",
    )
    indexed = rows.join(labels.select("cuisine", F.col("label").cast("double")), "cuisine")
    theirs = {(p[tf.numFeatures], p[model.smoothing]): score for p, score in zip(grid, search.fit(indexed).avgMetrics)}
    assert mine.keys() == theirs.keys() and len(set(mine.values())) > 1
    assert all(abs(mine[k] - theirs[k]) < 1e-9 for k in mine)


def test_weighted_model_agrees_with_mllib(spark):
    from mise.operators.profile import class_weights
    from mise.plans import classifier

    rows = class_weights(_made_up_recipes(spark))
    trained = classifier.train(spark, rows, 40, 2.0, weight_col="weight")
    mine = {(r.cuisine, r.bucket): (r.prior, r.log_likelihood) for r in trained.model.likelihoods().collect()}
    fitted = Pipeline(stages=[
        StringIndexer(inputCol="cuisine", outputCol="label"),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=40),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(smoothing=2.0, weightCol="weight"),
    ]).fit(rows)
    theta, pi = fitted.stages[3].theta.toArray(), fitted.stages[3].pi.toArray()
    for i, cuisine in enumerate(fitted.stages[0].labels):
        for bucket in range(40):
            prior, likelihood = mine[cuisine, bucket]
            assert abs(prior - pi[i]) < 1e-9 and abs(likelihood - theta[i, bucket]) < 1e-9


def test_models_too_large_to_send_score_alike(spark, monkeypatch):
    from mise.plans import classifier

    trained = classifier.train(spark, _made_up_recipes(spark).where("cuisine != 'west' or fold > 0"), 20)
    odd = spark.createDataFrame([(200, "x", [], 0), (201, "x", None, 0), (201, None, ["unheard of", "miso"], 0), (None, "x", ["basil"] * 900, 0)], "_c0 long, cuisine string, tokens array<string>, fold int")
    docs = _made_up_recipes(spark, 4).unionByName(odd)

    def found():
        every = trained.class_scores(docs).collect()
        best = trained.predict_many(docs, [1.0, 5.0]).collect()
        rounded = [[round(x, 6) for x in r.label_scores] for r in every], [[(p.label, p.cuisine, round(p.score, 6)) for p in r._predictions] for r in best]
        return [sorted(zip([(r._c0 or -1, r.cuisine or "") for r in rows], values)) for rows, values in zip((every, best), rounded)]

    in_place = found()
    monkeypatch.setattr(naive_bayes, "MAX_TABLE_BYTES", 0)
    assert found() == in_place and len(in_place[0]) == 154


def test_each_row_is_scored_once(spark, capsys):
    from mise.plans import classifier

    trained = classifier.train(spark, _made_up_recipes(spark), 20)
    scored = trained.predict_many(_made_up_recipes(spark), [1.0, 2.0]).select("cuisine", F.posexplode_outer("_predictions").alias("i", "p"))
    scored.groupBy("cuisine", "i", "p.cuisine").count().explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and plan.count("Exchange") == 1


def test_features_that_carry_their_class_need_no_documents(spark):
    docs = spark.createDataFrame([(1, "north", 2.0), (2, "east", 1.0), (3, "north", 0.5)], "_c0 bigint, cuisine string, weight double")
    values = spark.createDataFrame([(1, 0, 1.0), (1, 1, 2.0), (2, 1, 3.0), (3, 0, 4.0)], "_c0 bigint, bucket int, value double")
    labels = spark.createDataFrame([("north", 0), ("east", 1)], "cuisine string, label int")
    carried = values.join(docs, "_c0").drop("_c0")
    found = [naive_bayes.fit(docs, x, labels, 2, 1.0, weight_col="weight") for x in (values, carried)]
    sums = [sorted((r.label, r.bucket, r["sum"]) for r in model.sums.collect()) for model in found]
    assert sums[0] == sums[1] == [(0, 0, 4.0), (0, 1, 4.0), (1, 1, 3.0)]
