"""Feature, training, tuning and scoring jobs of the cuisine classifier.

Shared conventions:

* tokens come from ``parse_item_list``; the default feature width V is the
  number of distinct tokens over all rows of the export;
* training rows are records (non-null cuisine) with at least one token, minus
  every row of a content key with several cuisines or on the block list, then
  one row per key (lowest ``_c0``);
* the model is hashed TF-IDF multinomial Naive Bayes (``operators.naive_bayes``)
  with IDF learned on the training rows.

Intermediate tables that later stages reuse (the parsed export, the training
rows, IDF and model sums) are written to the shared
checkpoint folder and read back, which cuts their lineage and survives the
loss of an executor.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.functions.days import utc_day
from mise.operators import clean, features, metrics, models, naive_bayes, review, split
from mise.operators.joins import join_checked
from mise.operators.profile import array_to_columns, label_dictionary
from mise.operators.records import with_tokens
from mise.plans import feed
from mise.session import materialize, new_run_dir
from mise.sources.recipes import read_blocked, read_named_table, read_recipes, read_unlabelled, read_uploads

SMOOTHING = 2.0
GRID_WIDTHS = (100, 500, 1000, 3000)
GRID_SMOOTHING = (1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0)


@dataclass
class Corpus:
    """The parsed export and its vocabulary."""

    parsed: DataFrame  # every export row with tokens, malformed, status
    vocabulary: int  # distinct tokens over all export rows


def build_corpus(spark: SparkSession, tables_dir: str) -> Corpus:
    """Parse the export once, store it, and count its distinct tokens."""
    parsed = with_tokens(read_recipes(spark, tables_dir)).select("_c0", "id", "cuisine", "tokens", "malformed", "status")
    parsed = materialize(parsed, "parsed_recipes")
    return Corpus(parsed, parsed.select(F.explode("tokens")).distinct().count())


def training_rows(records: DataFrame, blocked: DataFrame) -> DataFrame:
    """Cleaned training rows: ``_c0, id, cuisine, tokens, content_key``."""
    return clean.cleaned_training_rows(records, blocked)


def with_terms(records: DataFrame, num_features: int) -> DataFrame:
    """``records`` with the ``terms`` of a model and the ``content_key`` in place of ``tokens``.

    Cleaning shuffles every row, and term vectors are much smaller than the tokens.
    """
    keep = [c for c in records.columns if c not in ("tokens", "content_key")]
    keyed = records.withColumn("content_key", F.sort_array("tokens"))
    return features.term_vectors_by_width(keyed, [num_features], [*keep, "content_key"]).drop("width_index")


@dataclass
class TrainedModel:
    model: naive_bayes.NaiveBayesModel
    idf: DataFrame  # bucket, idf (non-empty training buckets)
    unseen_idf: float  # ln(N + 1)
    labels: DataFrame  # cuisine, rows, label

    def predict_many(self, docs: DataFrame, smoothings: list[float]) -> DataFrame:
        """``docs`` plus ``_predictions``: the best class at each smoothing value, from ``tokens``."""
        return naive_bayes.predict_terms(self.model, self.idf, {0: self.unseen_idf}, self._with_terms(docs), smoothings)

    def predict(self, docs: DataFrame) -> DataFrame:
        """``docs`` plus ``label, predicted_cuisine, score`` from its ``tokens``; rows may repeat or lack a key."""
        best = F.get("_predictions", F.lit(0))
        scored = self.predict_many(docs, [self.model.smoothing])
        return scored.withColumns(
            {"label": best["label"], "predicted_cuisine": best["cuisine"], "score": best["score"]}
        ).drop("_predictions")

    def class_scores(self, docs: DataFrame) -> DataFrame:
        """``docs`` plus ``label_scores``: the score of every class, by label."""
        terms = self._with_terms(docs)
        scored = naive_bayes.predict_terms(self.model, self.idf, {0: self.unseen_idf}, terms, [self.model.smoothing], all_classes=True)
        return scored.withColumn("label_scores", F.get("_scores", F.lit(0))).drop("_scores")

    def two_best(self, docs: DataFrame) -> DataFrame:
        """``docs`` plus ``label, runner_up_label`` of the two best classes and ``lead``, how far their scores are apart.

        Ties go to the lower label.  With a single class there is no runner-up and no lead.
        """
        place = lambda scores: F.array_position(scores, F.array_max(scores)).cast("int") - 1
        scored = self.class_scores(docs).withColumn("_rounded", F.transform("label_scores", naive_bayes.comparable))
        scored = scored.withColumn("label", place(F.col("_rounded")))
        scored = scored.withColumn("_others", F.transform("_rounded", lambda x, i: F.when(i != F.col("label"), x)))
        scored = scored.withColumn("runner_up_label", place(F.col("_others")))
        lead = F.get("label_scores", "label") - F.get("label_scores", "runner_up_label")
        return scored.withColumn("lead", lead).drop("_rounded", "_others", "label_scores")

    def class_name(self, label: Column) -> Column:
        return F.get(F.array(*[F.lit(name).cast("string") for name in self.model.label_names()]), label)

    def _with_terms(self, docs: DataFrame) -> DataFrame:
        return features.term_vectors_by_width(docs, [self.model.num_features], docs.columns).drop("width_index")

    def save(self, path: str) -> None:
        self.model.save(os.path.join(path, "naive_bayes"))
        self.idf.write.mode("errorifexists").parquet(os.path.join(path, "idf"))
        self.labels.write.mode("errorifexists").parquet(os.path.join(path, "labels"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "TrainedModel":
        model = naive_bayes.NaiveBayesModel.load(spark, os.path.join(path, "naive_bayes"))
        labels = spark.read.parquet(os.path.join(path, "labels"))
        n = int(labels.agg(F.sum("rows")).first()[0])
        return TrainedModel(model, spark.read.parquet(os.path.join(path, "idf")), math.log(n + 1.0), labels)


def train(
    spark: SparkSession,
    rows: DataFrame,
    num_features: int,
    smoothing: float = SMOOTHING,
    weight_col: str | None = None,
) -> TrainedModel:
    """Fit IDF and Naive Bayes on ``rows`` (``_c0, cuisine[, weight]`` and ``tokens`` or ``terms``)."""
    keep = ["_c0", "cuisine", "terms" if "terms" in rows.columns else "tokens"] + ([weight_col] if weight_col else [])
    rows = materialize(rows.select(*keep), "training_rows")
    n = rows.count()
    labels = label_dictionary(rows)
    labels = spark.createDataFrame(labels.collect(), labels.schema)
    tf = features.term_frequencies_by_width(rows, [num_features], keep[:2] + keep[3:]).drop("width_index")
    idf = materialize(features.idf_table(spark, tf, n, num_features, dense=False), "idf")
    values = features.tf_idf(tf, idf)
    model = naive_bayes.fit(rows, values, labels, num_features, smoothing, weight_col=weight_col)
    return TrainedModel(model, idf, math.log(n + 1.0), labels)


# --- features ---------------------------------------------------------------------------


def _documents(corpus: Corpus) -> DataFrame:
    return corpus.parsed.where(F.col("status").isin("ok", "empty")).select("_c0", "tokens")


def hashed_term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``_c0, bucket, tf`` for every export row, D = vocabulary size."""
    corpus = build_corpus(spark, tables_dir)
    return features.term_frequencies(corpus.parsed, corpus.vocabulary)


def _corpus_tf_idf(spark: SparkSession, corpus: Corpus) -> tuple[DataFrame, DataFrame, int]:
    docs = _documents(corpus)
    n = docs.count()
    tf = features.term_frequencies(docs, corpus.vocabulary)
    idf = features.idf_table(spark, tf, n, corpus.vocabulary, dense=True)
    return tf, idf, n


def idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``bucket, doc_freq, idf`` for every bucket 0..V-1 over the parsed export rows."""
    corpus = build_corpus(spark, tables_dir)
    _, idf, _ = _corpus_tf_idf(spark, corpus)
    return idf


def tfidf_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``_c0, bucket, value`` (tf x idf) for every parsed export row."""
    corpus = build_corpus(spark, tables_dir)
    tf, idf, _ = _corpus_tf_idf(spark, corpus)
    return features.tf_idf(tf, idf).select("_c0", "bucket", "value")


def scale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``_c0, bucket, scaled``: TF-IDF divided by each bucket's standard deviation."""
    corpus = build_corpus(spark, tables_dir)
    tf, idf, n = _corpus_tf_idf(spark, corpus)
    values = features.tf_idf(tf, idf).select("_c0", "bucket", "value")
    return features.scale_to_unit_variance(values, n)


def hash_bucket_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per candidate width: buckets used, tokens sharing a bucket, fullest bucket."""
    corpus = build_corpus(spark, tables_dir)
    widths = sorted(set(GRID_WIDTHS) | {corpus.vocabulary})
    terms = corpus.parsed.select(F.explode("tokens").alias("token")).distinct().select(F.array("token").alias("tokens"))
    buckets = features.term_frequencies_by_width(terms, widths, []).groupBy(
        F.get(F.array(*map(F.lit, widths)), "width_index").alias("num_features"), "bucket"
    ).agg(F.count(F.lit(1)).alias("tokens"))
    return buckets.groupBy("num_features").agg(
        F.count(F.lit(1)).alias("used_buckets"),
        F.sum(F.when(F.col("tokens") > 1, F.col("tokens")).otherwise(0)).cast("bigint").alias("shared_tokens"),
        F.max("tokens").cast("bigint").alias("max_tokens_per_bucket"),
    ).select(F.col("num_features").cast("int"), "used_buckets", "shared_tokens", "max_tokens_per_bucket")


# --- models -----------------------------------------------------------------------------


def _cleaned(spark: SparkSession, tables_dir: str, corpus: Corpus) -> DataFrame:
    """Cleaned records of the export with their ``terms`` at width V."""
    records = corpus.parsed.where(F.col("cuisine").isNotNull() & F.col("status").isin("ok", "empty"))
    records = with_terms(records.select("_c0", "id", "cuisine", "tokens"), corpus.vocabulary)
    return training_rows(records, read_blocked(spark, tables_dir))


def train_on_export(spark: SparkSession, tables_dir: str) -> TrainedModel:
    """The production model: all cleaned records of the export, D = V, smoothing 2."""
    corpus = build_corpus(spark, tables_dir)
    return train(spark, _cleaned(spark, tables_dir, corpus), corpus.vocabulary)


def naive_bayes_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priors and log-likelihoods of every (cuisine, bucket), D = V, smoothing 2; the model is saved."""
    trained = train_on_export(spark, tables_dir)
    trained.save(new_run_dir(spark, "naive_bayes_model"))
    return trained.model.likelihoods()


def naive_bayes_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``naive_bayes_model`` with inverse-frequency row weights ``N / (K * n_c)``."""
    from mise.operators.profile import class_weights

    corpus = build_corpus(spark, tables_dir)
    rows = class_weights(_cleaned(spark, tables_dir, corpus))
    trained = train(spark, rows, corpus.vocabulary, weight_col="weight")
    return trained.model.likelihoods()


def score_table(trained: TrainedModel, docs: DataFrame) -> DataFrame:
    """Parsed ``docs`` plus ``predicted_cuisine, score``, null where the text is null or malformed."""
    readable = F.col("status").isin("ok", "empty")
    scored = trained.predict(docs).drop("label")
    return scored.withColumns({c: F.when(readable, F.col(c)) for c in ("predicted_cuisine", "score")})


def classify_unlabelled_recipes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict a cuisine for every unlabelled recipe with the model of all cleaned records."""
    trained = train_on_export(spark, tables_dir)
    run = new_run_dir(spark, "classify_unlabelled_recipes")
    trained.save(os.path.join(run, "model"))
    predictions = score_table(trained, with_tokens(read_unlabelled(spark, tables_dir))).select(
        "_c0", "id", "predicted_cuisine", "score"
    )
    predictions.write.parquet(os.path.join(run, "predictions"))
    return spark.read.parquet(os.path.join(run, "predictions"))


def explain_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every ingredient of an unlabelled recipe spoke for its suggested cuisine against the runner-up."""
    return explain(train_on_export(spark, tables_dir), with_tokens(read_unlabelled(spark, tables_dir)))


def explain(trained: TrainedModel, docs: DataFrame) -> DataFrame:
    """``_c0, ingredient, predicted_cuisine, runner_up, contribution`` for every distinct token of ``docs`` (``_c0, tokens``).

    A contribution is the token's part of the difference between the two classes' scores,
    so with the difference of the priors they add up to it.  Documents without tokens have no rows.
    """
    model, keys = trained.model, ["_c0", "ingredient", "label", "runner_up_label"]
    best = trained.two_best(docs.where(F.size("tokens") > 0).select("_c0", "tokens"))
    used = best.select("_c0", "label", "runner_up_label", F.explode("tokens").alias("ingredient"))
    used = used.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    used = features.term_vectors_by_width(used.withColumn("tokens", F.array("ingredient")), [model.num_features], [*keys, "n"])
    used = used.select(*keys, "n", F.get("terms.indices", F.lit(0)).alias("bucket"))
    used = join_checked(used, trained.idf.select("bucket", "idf"), "bucket", "left")

    denominators = {r["label"]: r["log_denominator"] for r in model.class_table().collect()}
    denominator = F.array(*[F.lit(denominators.get(i)).cast("double") for i in range(len(model.label_names()))])
    for label in ("label", "runner_up_label"):
        sums = model.sums.select("bucket", F.col("label").alias(label), F.col("sum").alias("_sum"))
        seen = F.log(F.coalesce("_sum", F.lit(0.0)) + F.lit(model.smoothing))
        used = join_checked(used, sums, ["bucket", label], "left").withColumn(f"_{label}", seen - F.get(denominator, label)).drop("_sum")
    weight = F.col("n") * F.coalesce("idf", F.lit(trained.unseen_idf))
    return used.select(
        "_c0", "ingredient",
        trained.class_name(F.col("label")).alias("predicted_cuisine"),
        trained.class_name(F.col("runner_up_label")).alias("runner_up"),
        (weight * (F.col("_label") - F.col("_runner_up_label"))).alias("contribution"),
    )


def triage(trained: TrainedModel, test: DataFrame, docs: DataFrame, folder: str, precision: float = 0.95) -> DataFrame:
    """Decide which suggestions for ``docs`` (parsed, with ``_c0, id``) can be accepted without a review.

    A suggestion's ``lead`` is the best class's score minus the second best's, to 6 decimals.  The
    threshold is the smallest lead from which on at least ``precision`` of the predictions for
    ``test`` (``cuisine, tokens``) are right.  Lists that are null or malformed get no suggestion
    and are reviewed, as is everything where no threshold exists.  Writes ``accepted`` and
    ``to_review`` under ``folder``.
    """
    def suggest(rows: DataFrame) -> DataFrame:
        # Adding zero turns a negative zero into zero.
        return trained.two_best(rows).withColumns({"predicted_cuisine": trained.class_name(F.col("label")), "lead": F.round("lead", 6) + 0.0})

    tested = suggest(test.select("cuisine", "tokens")).select("lead", (F.col("cuisine") == F.col("predicted_cuisine")).alias("right"))
    threshold = F.lit(review.lead_threshold(tested, precision)).cast("double")
    readable = F.col("status").isin("ok", "empty")
    suggested = suggest(docs).withColumns({c: F.when(readable, F.col(c)) for c in ("predicted_cuisine", "lead")})
    decision = F.when(F.col("lead") >= threshold, "accept").otherwise("review")
    decided = materialize(suggested.select("_c0", "id", "predicted_cuisine", "lead", threshold.alias("threshold"), decision.alias("decision")), "triage")
    for name, kept in (("accepted", "accept"), ("to_review", "review")):
        decided.where(F.col("decision") == kept).write.parquet(os.path.join(folder, name))
    return decided


def complete_labels(spark: SparkSession, table: str, model_dir: str, completed: str) -> DataFrame:
    """Fill in missing cuisines of the catalog table ``table`` with a saved model; write the result as table ``completed``.

    Gives ``id, ingredients, cuisine, label_source, score``.  A cuisine that is given
    stays as it is, blank text included (``given``).  Others are predicted
    (``model``), unless the ingredients are null or malformed (``none``).
    """
    stored = read_named_table(spark, table, {"id": "bigint", "cuisine": "string", "ingredients": "string"})
    missing = F.col("cuisine").isNull()
    # Only lists without a cuisine are parsed and scored.
    parsed = with_tokens(stored.withColumn("_text", F.when(missing, F.col("ingredients"))), "_text")
    scored = score_table(TrainedModel.load(spark, model_dir), parsed)
    source = F.when(~missing, "given").when(F.col("predicted_cuisine").isNotNull(), "model").otherwise("none")
    filled = scored.select("id", "ingredients", F.coalesce("cuisine", "predicted_cuisine").alias("cuisine"), source.alias("label_source"), "score")
    filled.write.saveAsTable(completed)
    return spark.table(completed)


def score_upload_table(trained: TrainedModel, uploads: DataFrame) -> DataFrame:
    """Parsed ``uploads`` plus ``predicted_cuisine, score, agrees``."""
    return score_table(trained, uploads).withColumn("agrees", F.col("cuisine") == F.col("predicted_cuisine"))


def score_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest a cuisine for every distinct upload with the model of all cleaned records."""
    uploads = with_tokens(read_uploads(spark, tables_dir).dropDuplicates(["upload_id"]))
    scored = score_upload_table(train_on_export(spark, tables_dir), uploads)
    return scored.select("upload_id", "id", "predicted_cuisine", "score", "agrees")


def model_drift_on_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the submitted cuisine and the model's suggestion agree, per week and submitted cuisine.

    Weeks begin on Monday in UTC.  The rate is null where no upload of the week could be scored.
    """
    uploads = read_uploads(spark, tables_dir).dropDuplicates(["upload_id"]).where(F.col("cuisine").isNotNull())
    scored = score_upload_table(train_on_export(spark, tables_dir), with_tokens(uploads))
    weekly = scored.groupBy(F.trunc(utc_day("event_time"), "week").alias("week"), "cuisine").agg(
        F.count(F.lit(1)).alias("uploads"),
        F.count("predicted_cuisine").alias("scored"),
        F.count_if("agrees").alias("agreed"),
    )
    return weekly.withColumn("agreement_rate", F.try_divide("agreed", "scored"))


def audit_recipe_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled recipes whose cuisine differs from that of a model that never saw their id.

    Ids are dealt to five folds; each fold is scored by a model of the other four.
    ``label_score`` is the score of the recipe's own cuisine, null if the model has no such class.
    """
    corpus = build_corpus(spark, tables_dir)
    return audit_labels(corpus.parsed, read_blocked(spark, tables_dir), corpus.vocabulary)


def audit_labels(parsed: DataFrame, blocked: DataFrame, num_features: int) -> DataFrame:
    """``audit_recipe_labels`` for parsed recipes (``_c0, id, cuisine, tokens``)."""
    from mise.operators import tuning

    spark, folds = parsed.sparkSession, split.NUM_FOLDS
    fold = F.coalesce(F.pmod("id", F.lit(folds)), F.lit(0)).cast("int")
    records = parsed.where(F.col("cuisine").isNotNull() & (F.size("tokens") > 0)).select("_c0", "id", "cuisine", "tokens", fold.alias("fold"))
    rows = clean.training_rows_without_each_fold(with_terms(records.drop("id"), num_features), blocked, folds)
    rows = materialize(rows.select("_c0", "cuisine", "terms", F.col("models").alias("part")), "training_rows")
    classes = sorted(r[0] for r in rows.select("cuisine").distinct().collect())
    labels = spark.createDataFrame(list(enumerate(classes)), "label int, cuisine string")
    learns = lambda g, part: F.get(F.array(*[part.bitwiseAND(F.lit(1 << i)) != 0 for i in range(folds)]), g)
    fitted = tuning.fit_on_parts(spark, join_checked(rows, labels, "cuisine"), [num_features], folds, SMOOTHING, learns)

    # A fold whose model has nothing to learn from can't be judged.
    judged = records.where(F.col("fold").isin(list(fitted.rows))).withColumnRenamed("fold", naive_bayes.GROUP)
    terms = features.term_vectors_by_width(judged, [num_features], ["_c0", "id", "cuisine", naive_bayes.GROUP]).drop("width_index")
    scored = fitted.predict(terms, [SMOOTHING], all_classes=True).withColumn("_scores", F.get("_scores", F.lit(0)))
    names = F.array(*map(F.lit, classes)).cast("array<string>")
    rounded = F.transform("_scores", naive_bayes.comparable)
    scored = scored.withColumn("_best", F.array_position(rounded, F.array_max(rounded)).cast("int") - 1)
    own = F.array_position(names, F.col("cuisine")).cast("int") - 1
    return scored.select(
        "_c0", "id", "cuisine",
        F.get(names, "_best").alias("predicted_cuisine"),
        F.get("_scores", "_best").alias("predicted_score"),
        F.get("_scores", own).alias("label_score"),
    ).where("cuisine != predicted_cuisine")


# --- prepared split ---------------------------------------------------------------------


@dataclass
class PreparedData:
    annotated: DataFrame  # _c0, id, cuisine, tokens, split, dropped
    train: DataFrame  # kept train rows
    test: DataFrame
    corpus: Corpus
    folder: str


def prepare(spark: SparkSession, tables_dir: str, folder: str | None = None) -> PreparedData:
    """Split 80/20 by cuisine, check leakage, clean the training side and write the tables.

    Writes under ``folder``: ``annotated``, ``train`` (kept train rows),
    ``test``, ``leaked_ids``, ``leaked_content`` and ``cleaning_counts``.  The
    job fails if any export row is on both sides.
    """
    folder = folder or new_run_dir(spark, "prepare_training_data")
    corpus = build_corpus(spark, tables_dir)
    records = corpus.parsed.where(F.col("cuisine").isNotNull() & F.col("status").isin("ok", "empty"))
    records = records.withColumn("content_key", F.sort_array("tokens")).select(
        "_c0", "id", "cuisine", "tokens", "content_key"
    )
    sides = split.split_stratified(records)
    train_side = sides.where(F.col("split") == "train")
    test_side = sides.where(F.col("split") == "test")
    annotated_train = clean.annotate_cleaning(train_side, read_blocked(spark, tables_dir))
    annotated = annotated_train.unionByName(test_side.withColumn("dropped", F.lit(None).cast("string")))
    # Content keys are made from the tokens where they are needed, so they are neither shuffled nor stored.
    annotated.select("_c0", "id", "cuisine", "tokens", "split", "dropped").write.parquet(os.path.join(folder, "annotated"))
    stored = spark.read.parquet(os.path.join(folder, "annotated"))
    train_rows = stored.where((F.col("split") == "train") & F.col("dropped").isNull())
    test_rows = stored.where(F.col("split") == "test")
    train_rows.write.parquet(os.path.join(folder, "train"))
    test_rows.write.parquet(os.path.join(folder, "test"))
    all_train = stored.where(F.col("split") == "train")
    split.assert_no_row_leakage(all_train, test_rows)
    split.ids_on_both_sides(all_train, test_rows).write.parquet(os.path.join(folder, "leaked_ids"))
    keyed = [side.withColumn("content_key", F.sort_array("tokens")) for side in (all_train, test_rows)]
    split.content_on_both_sides(*keyed).write.parquet(os.path.join(folder, "leaked_content"))
    _prepared_counts(stored).write.parquet(os.path.join(folder, "cleaning_counts"))
    return PreparedData(
        stored,
        spark.read.parquet(os.path.join(folder, "train")),
        spark.read.parquet(os.path.join(folder, "test")),
        corpus,
        folder,
    )


def _prepared_counts(annotated: DataFrame) -> DataFrame:
    train_side = F.col("split") == "train"
    dropped = F.coalesce(F.col("dropped"), F.lit(""))
    totals = annotated.agg(
        F.count_if(train_side).alias("train"),
        F.count_if(train_side & (dropped != "conflict")).alias("no_conflicts"),
        F.count_if(train_side & ~dropped.isin("conflict", "blocked")).alias("not_blocked"),
        F.count_if(train_side & (dropped == "")).alias("deduplicated"),
        F.count_if(~train_side).alias("test"),
    )
    return totals.selectExpr(
        "stack(5, 1, 'train', train, 2, 'no_conflicts', no_conflicts, 3, 'not_blocked', not_blocked, "
        "4, 'deduplicated', deduplicated, 5, 'test', test) as (step, stage, rows)"
    )


def prepare_training_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed record with its split side and, on the training side, why it was dropped."""
    prepared = prepare(spark, tables_dir)
    return prepared.annotated.select("_c0", "id", "cuisine", "tokens", "split", "dropped")


def cv_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five reproducible folds over the kept training rows."""
    prepared = prepare(spark, tables_dir)
    return split.assign_folds(prepared.train).select("_c0", "fold")


# --- evaluation -------------------------------------------------------------------------


def _evaluate(trained: TrainedModel, test: DataFrame, folder: str) -> DataFrame:
    scored = trained.predict(test.select("_c0", "cuisine", "tokens"))
    pairs = scored.select("_c0", F.col("cuisine").alias("actual"), F.col("predicted_cuisine").alias("predicted"), "score")
    pairs.write.parquet(os.path.join(folder, "predictions"))
    pairs = pairs.sparkSession.read.parquet(os.path.join(folder, "predictions"))
    counts = materialize(metrics.confusion_counts(pairs), "confusion_counts")
    metrics.per_class_metrics(counts).write.parquet(os.path.join(folder, "per_class_metrics"))
    metrics.confusion_long(counts).write.parquet(os.path.join(folder, "confusion_matrix"))
    return metrics.summary_metrics(counts).select(
        "test_rows", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1", "weighted_fpr", "macro_f1"
    )


def fit_and_evaluate_untuned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Width V, smoothing 2, no tuning: metrics on the held-out rows."""
    prepared = prepare(spark, tables_dir)
    corpus = prepared.corpus
    trained = train(spark, prepared.train, corpus.vocabulary)
    return _evaluate(trained, prepared.test, os.path.join(prepared.folder, "untuned"))


def smoothing_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test macro F1 for smoothing 1..7 at width V, from one set of sums."""
    prepared = prepare(spark, tables_dir)
    corpus = prepared.corpus
    trained = train(spark, prepared.train, corpus.vocabulary)
    values = list(GRID_SMOOTHING)
    # The two sides are disjoint, so one scoring pass covers both.
    docs = prepared.train.select("_c0", "cuisine", "tokens", F.lit("train").alias("side")).unionByName(
        prepared.test.select("_c0", "cuisine", "tokens", F.lit("test").alias("side"))
    )
    # An inner explode would filter on the predictions first, and so score every row twice.
    pairs = trained.predict_many(docs, values).select(
        "side", F.col("cuisine").alias("actual"), F.posexplode_outer("_predictions").alias("i", "p")
    ).select("side", "i", "actual", F.col("p.cuisine").alias("predicted"))
    # The confusion counts are tiny and read twice by the F1 computation;
    # storing them keeps the scoring from running twice.
    counts = materialize(pairs.groupBy("side", "i", "actual", "predicted").agg(F.count(F.lit(1)).alias("n")), "counts")
    f1 = metrics.grouped_f1(counts, ["side", "i"])
    macro = f1.groupBy("side", "i").agg(F.avg("f1").alias("macro_f1"))
    wide = macro.groupBy("i").pivot("side", ["train", "test"]).agg(F.first("macro_f1"))
    smoothing_of = F.element_at(F.array(*[F.lit(v) for v in values]), F.col("i") + 1)
    return wide.select(
        smoothing_of.alias("smoothing"), F.col("train").alias("train_macro_f1"), F.col("test").alias("test_macro_f1")
    )


def classes_and_pairs(trained: TrainedModel, test: DataFrame) -> DataFrame:
    """``_c0, actual, predicted_cuisine, score`` for held-out rows."""
    scored = trained.predict(test.select("_c0", "cuisine", "tokens"))
    return scored.select("_c0", F.col("cuisine").alias("actual"), "predicted_cuisine", "score")


def retrain_on_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the export's model with one of the table that the uploads have updated; save the better.

    Ids divisible by five are held out of both models, and their updated rows test
    both.  The higher weighted F1 is chosen, the current model on a tie.
    """
    folder = new_run_dir(spark, "retrain_on_uploads")
    corpus = build_corpus(spark, tables_dir)
    updated = with_tokens(feed.upsert_recipes_from_uploads(spark, tables_dir)).withColumn("_c0", F.col("id"))
    updated = materialize(updated.select("_c0", "id", "cuisine", "tokens", "status"), "updated_recipes")
    held_out = F.coalesce(F.col("id") % 5 == 0, F.lit(False))
    test = parsed_test_rows(updated.where(held_out & F.col("cuisine").isNotNull()))
    models, rows = {}, []
    for name, table in (("current", corpus.parsed), ("retrained", updated)):
        records = table.where(~held_out & F.col("cuisine").isNotNull())
        training = cleaned_holdout_training(records, read_blocked(spark, tables_dir), corpus.vocabulary)
        models[name] = train(spark, training, corpus.vocabulary)
        found = _evaluate(models[name], test, os.path.join(folder, name)).first()
        rows.append((name, models[name].labels.agg(F.sum("rows")).first()[0], found))
    chosen, _, _ = max(rows, key=lambda row: row[2]["weighted_f1"] or 0.0)
    models[chosen].save(os.path.join(folder, "model"))
    return spark.createDataFrame(
        [(name, n, m["test_rows"], m["accuracy"], m["weighted_f1"], m["macro_f1"], name == chosen) for name, n, m in rows],
        "model string, training_rows bigint, test_rows bigint, accuracy double, weighted_f1 double, macro_f1 double, chosen boolean",
    )


# --- tuning -----------------------------------------------------------------------------


@dataclass
class TuningResult:
    grid: DataFrame  # num_features, smoothing, mean_weighted_f1, is_best
    best_width: int
    best_smoothing: float
    model: TrainedModel
    prepared: PreparedData


def tune(spark: SparkSession, tables_dir: str, num_folds: int = split.NUM_FOLDS) -> TuningResult:
    """Cross-validate the grid on the prepared training rows, refit the best point and save it."""
    from mise.operators import tuning

    prepared = prepare(spark, tables_dir)
    corpus = prepared.corpus
    rows = materialize(split.assign_folds(prepared.train.select("_c0", "cuisine", "tokens"), num_folds), "folds")
    labels = label_dictionary(rows)
    labels = spark.createDataFrame(labels.collect(), labels.schema)
    widths = sorted(set(GRID_WIDTHS) | {corpus.vocabulary})
    grid = tuning.cross_validate(spark, rows, labels, widths, list(GRID_SMOOTHING), num_folds)
    best = grid.where(F.col("is_best")).first()
    width, smoothing = int(best["num_features"]), float(best["smoothing"])
    model = train(spark, prepared.train, width, smoothing)
    model.save(os.path.join(prepared.folder, "tuned_model"))
    grid.write.parquet(os.path.join(prepared.folder, "grid"))
    return TuningResult(grid, width, smoothing, model, prepared)


def select_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare Naive Bayes, logistic regression and one-vs-rest SVC on the same folds at every width.

    The best candidate, refitted on all training rows, is saved and tested on the
    held-out rows; its metrics are written beside it.
    """
    tuned = tune(spark, tables_dir)
    prepared = tuned.prepared
    folder = os.path.join(prepared.folder, "selected")
    rows = split.assign_folds(prepared.train.select("_c0", "cuisine", "tokens")).select("cuisine", "tokens", F.col("fold").cast("int").alias("fold"))
    return choose_classifier(tuned, models.sized_for_iteration(rows), prepared.test.select("_c0", "cuisine", "tokens"), folder)


def choose_classifier(tuned: TuningResult, rows: DataFrame, test: DataFrame, folder: str) -> DataFrame:
    """``select_classifier`` for a tuned Naive Bayes model and its training ``rows`` (``cuisine, tokens, fold``)."""
    spark = rows.sparkSession
    found = [("naive_bayes", r["num_features"], r["smoothing"], r["mean_weighted_f1"]) for r in tuned.grid.collect()]
    widths, num_folds = sorted({width for _, width, _, _ in found}), rows.agg(F.max("fold") + 1).first()[0]
    rows = rows.persist()
    for name in ("logistic_regression", "one_vs_rest_svc"):
        pipeline = models.classifier_pipeline(name, widths[0], models.SEARCH_ITER)
        scores = models.cross_validate(rows, pipeline, widths, num_folds).avgMetrics
        found += [(name, width, models.REG_PARAM, float(score)) for width, score in zip(widths, scores)]
    best = max(found, key=lambda row: row[3])
    if best[0] != "naive_bayes":
        model = models.classifier_pipeline(best[0], best[1]).fit(rows)
        model.write().save(os.path.join(folder, "model"))
        scored = models.predict_with_classes(model, test)
    else:
        tuned.model.save(os.path.join(folder, "model"))
        scored = tuned.model.predict(test)
    rows.unpersist()
    counts = materialize(metrics.confusion_counts(scored, "cuisine", "predicted_cuisine"), "confusion_counts")
    metrics.summary_metrics(counts).write.parquet(os.path.join(folder, "metrics"))
    return spark.createDataFrame(
        [(*row, row is best) for row in found],
        "classifier string, num_features int, parameter double, mean_weighted_f1 double, is_best boolean",
    )


def tune_cuisine_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean 5-fold weighted F1 of every (width, smoothing) grid point, best one flagged."""
    return tune(spark, tables_dir).grid


def cv_best_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning width and smoothing of the grid search, with its mean weighted F1."""
    return tune(spark, tables_dir).grid.where(F.col("is_best")).drop("is_best")


def evaluate_tuned_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall metrics of the tuned model on the held-out rows; writes the detail tables."""
    result = tune(spark, tables_dir)
    prepared = result.prepared
    return _evaluate(result.model, prepared.test, os.path.join(prepared.folder, "tuned"))


def cuisine_classifier_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read, parse, profile, split, check leakage, clean, tune, score and evaluate in one run.

    Returns one row: the chosen width and smoothing next to the held-out
    metrics.  The profile, the prepared tables, the tuning grid, the model and
    the evaluation tables are written under the run's folder.
    """
    from mise.operators import profile

    result = tune(spark, tables_dir)
    prepared = result.prepared
    folder = prepared.folder
    parsed = prepared.corpus.parsed
    profile.top_tokens(parsed).write.parquet(os.path.join(folder, "profile_top_ingredients"))
    profile.class_profile(parsed.select("cuisine")).write.parquet(os.path.join(folder, "profile_cuisines"))
    summary = _evaluate(result.model, prepared.test, os.path.join(folder, "tuned"))
    return summary.select(
        F.lit(result.best_width).cast("int").alias("num_features"),
        F.lit(result.best_smoothing).alias("smoothing"),
        "*",
    )


# --- held-out evaluation on a given split ------------------------------------------------


def cleaned_holdout_training(train_records: DataFrame, blocked: DataFrame, num_features: int | None = None) -> DataFrame:
    """Training rows of a given split: at least one token, conflicts and blocked lists out, one per key.

    With ``num_features`` they carry their ``terms`` at that width instead of ``tokens``.
    """
    records = train_records.where(F.col("status").isin("ok", "empty")).select("_c0", "id", "cuisine", "tokens")
    keyed = with_terms(records, num_features) if num_features else records.withColumn("content_key", F.sort_array("tokens"))
    return training_rows(keyed, blocked)


def parsed_test_rows(test_records: DataFrame) -> DataFrame:
    """Held-out records whose text parses (empty lists included)."""
    return test_records.where(F.col("status").isin("ok", "empty")).select("_c0", "cuisine", "tokens")


def naive_bayes_holdout(
    spark: SparkSession, corpus: Corpus, train_records: DataFrame, test_records: DataFrame, blocked: DataFrame
) -> DataFrame:
    """``_c0, actual, predicted_cuisine, score`` of held-out rows, model trained on the other side."""
    rows = cleaned_holdout_training(train_records, blocked, corpus.vocabulary)
    trained = train(spark, rows, corpus.vocabulary)
    return classes_and_pairs(trained, parsed_test_rows(test_records))


def holdout_metrics(pairs: DataFrame) -> dict[str, DataFrame]:
    """Every metric table of ``actual, predicted_cuisine`` pairs, keyed by name."""
    # Tiny and read many times below: stored so that the pairs are scored once.
    counts = materialize(metrics.confusion_counts(pairs, "actual", "predicted_cuisine"), "confusion_counts")
    summary = metrics.summary_metrics(counts)
    return {
        "accuracy": summary.select(F.col("test_rows").alias("pairs"), "correct", "accuracy"),
        "weighted_precision": summary.select("weighted_precision"),
        "weighted_recall": summary.select("weighted_recall"),
        "weighted_f1": summary.select("weighted_f1"),
        "weighted_fpr": summary.select("weighted_fpr"),
        "macro_f1": summary.select("classes", "macro_f1"),
        "per_class_metrics": metrics.per_class_metrics(counts),
        "confusion_matrix": metrics.confusion_long(counts),
    }


def confusion_table(pairs: DataFrame, folder: str) -> DataFrame:
    """The square confusion matrix of ``actual, predicted_cuisine`` pairs, one row per class as actual.

    Also written to ``folder``, with the counts in columns ``_1`` to ``_K``.
    """
    counts = materialize(metrics.confusion_counts(pairs, "actual", "predicted_cuisine"), "confusion_counts")
    matrix = materialize(metrics.confusion_wide(counts), "confusion_matrix")
    array_to_columns(matrix, "cells", matrix.count()).write.parquet(folder)
    return matrix
