"""Splits, folds and leakage checks: exact counts and stability under repartitioning."""

import math

import pytest
from pyspark.sql import functions as F

from mise.operators import split


def _records(spark, n_per_class):
    """Made-up records for the tests: n rows per class, two rows per id."""
    rows = []
    c0 = 0
    for cls, n in n_per_class.items():
        for _ in range(n):
            rows.append((c0, c0 // 2, cls))
            c0 += 1
    return spark.createDataFrame(rows, "_c0 long, id long, cuisine string")


def test_stratified_counts_are_exact(spark):
    sizes = {"a": 1, "b": 2, "c": 5, "d": 7, "e": 1003, "f": 10}
    records = _records(spark, sizes)
    sides = split.split_stratified(records)
    counts = {(r.cuisine, r.split): r["count"] for r in sides.groupBy("cuisine", "split").count().collect()}
    for cls, n in sizes.items():
        train = math.floor(0.8 * n + 0.5)
        assert counts.get((cls, "test"), 0) == n - train, cls
        assert counts.get((cls, "train"), 0) == train, cls
    assert sides.count() == sum(sizes.values())


def test_stratified_split_ignores_partitioning(spark):
    records = _records(spark, {"a": 400, "b": 333})
    one = {r._c0: r.split for r in split.split_stratified(records.repartition(1)).collect()}
    many = {r._c0: r.split for r in split.split_stratified(records.repartition(7, "_c0")).collect()}
    assert one == many


def test_random_split_within_bounds(spark):
    records = _records(spark, {"a": 5000})
    test_rows = split.split_random(records).where(F.col("split") == "test").count()
    n = 5000
    assert abs(test_rows - 0.2 * n) <= 4 * math.sqrt(0.16 * n)


def test_folds_balanced_and_stable(spark):
    records = _records(spark, {"a": 3000})
    folds = split.assign_folds(records)
    counts = [r["count"] for r in folds.groupBy("fold").count().collect()]
    assert len(counts) == 5
    assert all(abs(c - 600) <= 4 * math.sqrt(0.16 * 3000) for c in counts)
    again = {r._c0: r.fold for r in split.assign_folds(records.repartition(5)).collect()}
    assert again == {r._c0: r.fold for r in folds.collect()}


def test_leakage_checks(spark):
    records = _records(spark, {"a": 50, "b": 50})
    sides = split.split_stratified(records)
    train = sides.where(F.col("split") == "train")
    test = sides.where(F.col("split") == "test")
    assert split.assert_no_row_leakage(train, test).count() == 0
    with pytest.raises(split.LeakageError):
        split.assert_no_row_leakage(train, test.unionByName(train.limit(1)))
    ids = split.ids_on_both_sides(train, test).collect()
    brute = set(r.id for r in train.collect()) & set(r.id for r in test.collect())
    assert {r.id for r in ids} == brute


def test_complement_drops_whole_ids(spark):
    records = spark.createDataFrame([(1, 10, "a"), (2, 10, "a"), (3, 11, "a"), (4, 12, "b")], "_c0 long, id long, cuisine string")
    sample = records.where(F.col("_c0") == 1)
    assert sorted(r._c0 for r in split.split_complement(records, sample).collect()) == [3, 4]
