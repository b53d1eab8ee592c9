"""Reproducible train/test splits, folds and leakage checks.

Every assignment is a pure function of a seed and the row's ``_c0``, through
Spark's 64-bit xxHash, so it does not change with partitioning, row order or
reruns.

The stratified split gives each class exactly ``n - round((1 - f) * n)`` test
rows: those behind a cut in the class's hash order.  The cut is found by
counting rows per hash range, ten bits at a time, and keeping only the range
that holds it.  So no class is sorted as a whole, and the rows themselves are
only compared with their class's cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mise.operators.clean import key_digest
from mise.operators.joins import join_checked
from mise.session import materialize

SEED = 42
TEST_FRACTION = 0.2
NUM_FOLDS = 5
# The hash has 63 bits; its ranges are searched so many bits at a time, so often.
HASH_BITS = 63
STEP_BITS = 10
STEPS = 2
_MAX_LONG = (1 << 63) - 1


def row_hash(seed: int, salt: str, key: Column) -> Column:
    """A non-negative 63-bit hash of ``key`` under ``seed`` and ``salt``."""
    return F.xxhash64(F.lit(seed), F.lit(salt), key).bitwiseAND(F.lit(_MAX_LONG))


def unit_interval(seed: int, salt: str, key: Column) -> Column:
    """A deterministic pseudo-uniform value in [0, 1) for ``key``."""
    return row_hash(seed, salt, key) / F.lit(float(1 << 63))


def _class_cuts(keyed: DataFrame, train_fraction: float) -> DataFrame:
    """The last training row of each class in hash order: ``_class, _cut_h, _cut_key``.

    ``keyed`` has ``_class, _h, _key``.  A class without training rows has no cut.
    """
    left = keyed
    share = F.lit(str(train_fraction)).cast("decimal(20,10)")
    for step in range(STEPS):
        part = F.shiftright("_h", HASH_BITS - STEP_BITS * (step + 1))
        sums = left.groupBy("_class", *([] if step == 0 else ["_rest"]), part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
        if step == 0:
            whole = F.sum("_n").over(Window.partitionBy("_class"))
            sums = sums.withColumn("_rest", F.round(share * whole).cast("bigint"))
        before = F.sum("_n").over(Window.partitionBy("_class").orderBy("_part")) - F.col("_n")
        holds = sums.withColumn("_before", before).where("_before < _rest and _before + _n >= _rest")
        chosen = holds.select("_class", F.col("_part").alias("_at"), (F.col("_rest") - F.col("_before")).alias("_rest"))
        rows = left.select("_class", "_h", "_key").withColumn("_at", part)
        left = materialize(join_checked(rows, chosen, ["_class", "_at"]).drop("_at"), "split_cut")
    place = F.row_number().over(Window.partitionBy("_class").orderBy("_h", "_key"))
    return left.withColumn("_place", place).where("_place = _rest").select(
        "_class", F.col("_h").alias("_cut_h"), F.col("_key").alias("_cut_key")
    )


def split_stratified(
    records: DataFrame,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    class_col: str = "cuisine",
    key_col: str = "_c0",
) -> DataFrame:
    """Add ``split`` = 'train' / 'test' with exact per-class test counts.

    Rows that share a key get the same side, so where keys repeat a class can be
    off by the repeats of one key.  Rows without a class are 'test'.
    """
    h = row_hash(seed, "split", F.col(key_col))
    slim = records.select(F.col(class_col).alias("_class"), h.alias("_h"), F.col(key_col).alias("_key"))
    cuts = _class_cuts(materialize(slim.where("_class is not null"), "split_keys"), 1 - test_fraction)
    joined = join_checked(records, cuts.withColumnRenamed("_class", class_col), class_col, "left")
    in_train = (h < F.col("_cut_h")) | ((h == F.col("_cut_h")) & (F.col(key_col) <= F.col("_cut_key")))
    split = F.when(in_train, F.lit("train")).otherwise(F.lit("test"))
    return joined.withColumn("split", split).drop("_cut_h", "_cut_key")


def split_random(
    records: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED, key_col: str = "_c0"
) -> DataFrame:
    """Add ``split``: each row independently 'test' with probability ``test_fraction``."""
    u = unit_interval(seed, "split", F.col(key_col))
    return records.withColumn("split", F.when(u < test_fraction, F.lit("test")).otherwise(F.lit("train")))


def assign_folds(rows: DataFrame, num_folds: int = NUM_FOLDS, seed: int = SEED, key_col: str = "_c0") -> DataFrame:
    """Add ``fold`` in 0..num_folds-1, independent of the train/test split."""
    return rows.withColumn("fold", F.pmod(row_hash(seed, "fold", F.col(key_col)), F.lit(num_folds)).cast("int"))


def split_complement(records: DataFrame, sample: DataFrame, key_col: str = "id") -> DataFrame:
    """Records whose ``key_col`` value appears in no row of ``sample``."""
    kept = records.join(sample.select(key_col).distinct(), key_col, "left_anti")
    return kept.select(*records.columns)


class LeakageError(AssertionError):
    """A row sits on both sides of a train/test split."""


def rows_on_both_sides(train: DataFrame, test: DataFrame) -> DataFrame:
    """``_c0, id`` of export rows present in both ``train`` and ``test``."""
    return train.select("_c0", "id").join(test.select("_c0"), "_c0", "inner")


def assert_no_row_leakage(train: DataFrame, test: DataFrame) -> DataFrame:
    """Raise ``LeakageError`` when any ``_c0`` is on both sides; return the (empty) overlap."""
    overlap = rows_on_both_sides(train, test)
    found = overlap.limit(20).collect()
    if found:
        raise LeakageError(f"{len(found)}+ rows on both sides of the split, e.g. _c0={found[0]['_c0']}")
    return overlap


def ids_on_both_sides(train: DataFrame, test: DataFrame) -> DataFrame:
    """Ids with rows on both sides, with the row count of each side."""
    t = train.groupBy("id").agg(F.count(F.lit(1)).alias("train_rows"))
    v = test.groupBy("id").agg(F.count(F.lit(1)).alias("test_rows"))
    return t.join(v, "id", "inner")


def content_on_both_sides(train: DataFrame, test: DataFrame, class_col: str = "cuisine") -> DataFrame:
    """Content keys on both sides, row counts per side, and whether all share one class."""
    sides = train.select("content_key", class_col, F.lit(1).alias("_train")).unionByName(
        test.select("content_key", class_col, F.lit(0).alias("_train"))
    ).withColumn("_key", key_digest(F.col("content_key")))
    of_class = F.xxhash64(class_col)
    per_key = sides.groupBy("_key").agg(
        F.sum("_train").cast("bigint").alias("train_rows"),
        F.sum(1 - F.col("_train")).cast("bigint").alias("test_rows"),
        (F.min(of_class) == F.max(of_class)).alias("same_cuisine"),
    )
    shared = materialize(per_key.where((F.col("train_rows") > 0) & (F.col("test_rows") > 0)), "shared_content")
    # Only the lists on both sides are looked up; the test side has all of them.
    keys = test.select("content_key", key_digest(F.col("content_key")).alias("_key"))
    found = join_checked(keys, shared, "_key").dropDuplicates(["_key"])
    return found.select("content_key", "train_rows", "test_rows", "same_cuisine")
