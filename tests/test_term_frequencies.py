"""Bucketed term frequencies."""

from collections import Counter

from pyspark.ml.feature import HashingTF

from mise.operators.features import term_frequencies_by_width

TERMS = ["", "a", "ab", "abc", "abcd", "abcde", "salt", "crème fraîche", "a\U0001F600", "olive\xa0oil", "x" * 37,
         "日本語テキスト", "\tcumin", " sea salt ", "ﬁne"]


def test_every_width_counts_tokens_in_their_buckets(spark):
    docs = {1: TERMS + ["salt", "salt"], 2: [], 3: None, 4: ["ab"]}
    frame = spark.createDataFrame(list(docs.items()), "doc int, tokens array<string>").repartition(3)
    widths = [1, 100, 6028, 1 << 20]
    found = {(r.doc, r.width_index, r.bucket): r.tf for r in term_frequencies_by_width(frame, widths, ["doc"]).collect()}
    expected = Counter((d, i, HashingTF(numFeatures=w).indexOf(t)) for i, w in enumerate(widths) for d, ts in docs.items() for t in ts or [])
    assert found == dict(expected)
