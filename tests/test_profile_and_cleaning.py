"""Profiles and cleaning on small tables built here."""

from pyspark.sql import functions as F

from mise.operators import clean, profile

# Made-up recipes for the test.
PROFILE_ROWS = [
    (1, "north", ["basil", "pasta"]),
    (2, "north", ["basil", "salt"]),
    (3, "north", ["pasta", "salt"]),
    (4, "east", ["miso", "salt"]),
]


def _records(spark, rows):
    df = spark.createDataFrame(rows, "_c0 long, cuisine string, tokens array<string>")
    return df.withColumn("id", F.col("_c0")).withColumn("content_key", F.sort_array("tokens"))


def test_token_counts_and_shares(spark):
    records = _records(spark, PROFILE_ROWS)
    counts = {r.ingredient: (r.occurrences, r.recipes) for r in profile.token_counts(records).collect()}
    assert counts == {"salt": (3, 3), "basil": (2, 2), "pasta": (2, 2), "miso": (1, 1)}
    top = profile.top_tokens(records, 2).orderBy("rank").collect()
    assert [r.ingredient for r in top] == ["salt", "basil"]
    assert abs(top[0].percent_count - 37.5) < 1e-9 and abs(top[0].record_percent - 75.0) < 1e-9
    vocab = profile.vocabulary_size(records).first()
    assert (vocab.vocabulary, vocab.occurrences, vocab.recipes) == (4, 8, 4)


def test_token_rank_is_total_and_gapless(spark):
    records = _records(spark, PROFILE_ROWS)
    ranked = profile.token_rank(records.repartition(3)).orderBy("rank").collect()
    assert [r.rank for r in ranked] == [1, 2, 3, 4]
    assert [r.ingredient for r in ranked] == ["salt", "basil", "pasta", "miso"]
    assert abs(sum(r.percent_count for r in ranked) - 100.0) < 1e-9


def test_class_profile_labels_and_weights(spark):
    records = _records(spark, PROFILE_ROWS)
    labels = {r.cuisine: r.label for r in profile.label_dictionary(records).collect()}
    assert labels == {"north": 0, "east": 1}
    shares = {r.cuisine: r.percent_count for r in profile.class_profile(records).collect()}
    assert shares == {"north": 75.0, "east": 25.0}
    weights = {r._c0: r.weight for r in profile.class_weights(records).collect()}
    assert abs(weights[1] - 2 / 3) < 1e-12 and abs(weights[4] - 2.0) < 1e-12
    assert abs(sum(weights.values()) - 4) < 1e-12


def test_class_profile_null_last(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), (None,), ("a",)], "cuisine string")
    rows = profile.class_profile(df).orderBy("rank").collect()
    assert [(r.rank, r.cuisine) for r in rows] == [(1, "a"), (2, None), (3, "b")]


CLEANING_ROWS = [
    (1, "a", ["x", "y"]),
    (2, "a", ["y", "x"]),
    (3, "a", ["z"]),
    (4, "b", ["z"]),
    (5, "a", ["w"]),
    (6, "a", ["w"]),
    (7, "b", ["w"]),
    (8, "b", ["x", "x", "y"]),
    (9, "b", ["x y"]),
]


def test_duplicates_and_conflicts(spark):
    records = _records(spark, CLEANING_ROWS)
    assert clean.duplicates_within_class(records).count() == 2
    assert clean.duplicates_overall(records).count() == 3
    conflicts = {tuple(r.content_key): list(r.cuisines) for r in clean.label_conflicts(records).collect()}
    assert conflicts == {("z",): ["a", "b"], ("w",): ["a", "b"]}


def test_drop_steps(spark):
    records = _records(spark, CLEANING_ROWS)
    kept = sorted(r._c0 for r in clean.drop_conflicts(records).collect())
    assert kept == [1, 2, 8, 9]
    deduped = clean.drop_duplicates(records)
    assert sorted(r._c0 for r in deduped.collect()) == [1, 8, 9]
    again = clean.drop_duplicates(deduped)
    assert sorted(r._c0 for r in again.collect()) == [1, 8, 9]


def test_blocked_and_counts(spark):
    records = _records(spark, CLEANING_ROWS)
    blocked = spark.createDataFrame([(1, ["x", "y"])], "block_id long, ingredients array<string>")
    kept = sorted(r._c0 for r in clean.drop_blocked(records, blocked).collect())
    assert kept == [3, 4, 5, 6, 7, 8, 9]
    labelled = records.withColumn("status", F.lit("ok"))
    counts = {r.stage: r.rows for r in clean.cleaning_row_counts(labelled, blocked).collect()}
    assert counts == {
        "input": 9, "records": 9, "parsed": 9, "no_conflicts": 4, "not_blocked": 2, "deduplicated": 2,
    }


def test_digests_tell_lists_apart_as_their_items_do(spark):
    from mise.operators.clean import key_digest

    lists = [["a", "bc"], ["ab", "c"], ["abc"], ["a", "b", "c"], ["a1:b"], ["a", "b"], [], [""], ["é"], ["a", "bc"]]
    rows = spark.createDataFrame([(x,) for x in lists], "key array<string>").select(key_digest(F.col("key"))).collect()
    digests = [bytes(r[0]) for r in rows]
    assert digests[0] == digests[-1] and len(set(digests)) == len(lists) - 1 and {len(d) for d in digests} == {16}


def test_rows_of_models_without_a_fold_equal_cleaning_the_other_folds(spark):
    # Made-up lists: few enough that many repeat or conflict, in one fold or across folds.
    rows = [(i, f"c{i * 7 % 11 % 3}", [f"t{i * 5 % 17}", f"t{i % 4}"], i * 3 % 5) for i in range(90)] + [(90, "c1", [], 0)]
    records = spark.createDataFrame(rows, "_c0 long, cuisine string, tokens array<string>, fold int")
    records = records.withColumn("content_key", F.sort_array("tokens"))
    blocked = spark.createDataFrame([(sorted(rows[0][2]),)], "ingredients array<string>")
    together = clean.training_rows_without_each_fold(records, blocked, 5).select("_c0", "models").collect()
    for g in range(5):
        alone = clean.cleaned_training_rows(records.where(F.col("fold") != g), blocked)
        assert sorted(r._c0 for r in together if r.models >> g & 1) == sorted(r._c0 for r in alone.select("_c0").collect())


def test_pairs_are_told_apart_when_tokens_share_a_number(spark, monkeypatch):
    number = profile.token_number
    monkeypatch.setattr(profile, "token_number", lambda token, seed: F.length(token).cast("bigint") if seed == 0 else number(token, seed))
    lists = [["salt", "miso", "salt"], ["miso", "salt", "egg"], ["rice"], []]
    found = profile.pairs_in_lists(spark.createDataFrame([(x,) for x in lists], "tokens array<string>"), 1)
    assert sorted(map(tuple, found.collect())) == [("egg", "miso", 1), ("egg", "salt", 1), ("miso", "salt", 2)]
