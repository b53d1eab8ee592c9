"""Finding and removing duplicate, conflicting and blocked ingredient lists.

All cleaning works on the content key (tokens sorted, repeats kept), so two
lists equal up to order or case are one key.  Statistics are computed once per
key, pre-aggregated inside each task before the shuffle; every record then meets
its key's statistics in one join.  Both go by a digest of the key, so whole lists
are not shuffled where only their equality counts.  A key shared by a third of all rows is split across
tasks by adaptive skew-join handling instead of landing on one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mise.operators.joins import join_checked

KEY = "content_key"


def key_digest(key: Column) -> Column:
    """16 bytes that stand for a sorted list of tokens: two hashes of its length and items, null for no list."""
    halves = [F.lpad(F.hex(F.xxhash64(F.lit(seed), F.size(key), key)), 16, "0") for seed in (1, 2)]
    return F.when(key.isNotNull(), F.unhex(F.concat(*halves)))


def _key_class_counts(records: DataFrame, class_col: str = "cuisine") -> DataFrame:
    return records.groupBy(KEY, class_col).agg(
        F.count(F.lit(1)).alias("rows"), F.min("_c0").alias("min_c0")
    )


def duplicates_within_class(records: DataFrame, class_col: str = "cuisine") -> DataFrame:
    """(key, class) pairs held by two or more records."""
    counts = records.groupBy(KEY, class_col).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") > 1).select(KEY, F.col(class_col).alias("cuisine"), "rows")


def duplicates_overall(records: DataFrame, class_col: str = "cuisine") -> DataFrame:
    """Keys held by two or more records, with their number of distinct classes."""
    per_key = _key_class_counts(records, class_col).groupBy(KEY).agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("cuisines")
    )
    return per_key.where(F.col("rows") > 1)


def label_conflicts(records: DataFrame, class_col: str = "cuisine") -> DataFrame:
    """Keys whose records carry two or more distinct class values."""
    per_key = _key_class_counts(records, class_col).groupBy(KEY).agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("_classes"),
        F.sort_array(F.collect_list(class_col)).alias("cuisines"),
    )
    return per_key.where(F.col("_classes") > 1).select(KEY, "rows", "cuisines")


def key_statistics(records: DataFrame, blocked: DataFrame | None, class_col: str = "cuisine") -> DataFrame:
    """One row per key, named by its digest ``_key``: ``conflict``, ``blocked`` and the lowest ``_c0`` holding it."""
    of_class = F.xxhash64(class_col)
    stats = records.select(key_digest(F.col(KEY)).alias("_key"), of_class.alias("_class"), "_c0").groupBy("_key").agg(
        (F.min("_class") != F.max("_class")).alias("conflict"), F.min("_c0").alias("key_min_c0")
    )
    if blocked is None:
        return stats.withColumn("blocked", F.lit(False))
    lists = blocked.select(key_digest(F.col("ingredients")).alias("_key"), F.lit(True).alias("blocked")).distinct()
    marked = join_checked(stats, lists, "_key", "left")
    return marked.withColumn("blocked", F.coalesce(F.col("blocked"), F.lit(False)))


def annotate_cleaning(records: DataFrame, blocked: DataFrame | None, class_col: str = "cuisine") -> DataFrame:
    """Add ``dropped``: 'conflict', 'blocked', 'duplicate' or null (kept).

    A conflicting key loses all of its records; a blocked key too; every other
    key keeps exactly its record with the lowest ``_c0``.
    """
    stats = key_statistics(records, blocked, class_col)
    joined = records.withColumn("_key", key_digest(F.col(KEY))).join(stats, "_key", "left")
    dropped = (
        F.when(F.col("conflict"), F.lit("conflict"))
        .when(F.col("blocked"), F.lit("blocked"))
        .when(F.col("_c0") != F.col("key_min_c0"), F.lit("duplicate"))
    )
    return joined.withColumn("dropped", dropped).drop("_key", "conflict", "blocked", "key_min_c0")


def drop_conflicts(records: DataFrame, class_col: str = "cuisine") -> DataFrame:
    """Records whose key has exactly one class; repeated rows kept."""
    annotated = annotate_cleaning(records, None, class_col)
    return annotated.where(F.coalesce(F.col("dropped"), F.lit("")) != "conflict").drop("dropped")


def drop_duplicates(records: DataFrame, class_col: str = "cuisine") -> DataFrame:
    """After dropping conflicts, the lowest-``_c0`` record of each key."""
    annotated = annotate_cleaning(records, None, class_col)
    return annotated.where(F.col("dropped").isNull()).drop("dropped")


def drop_blocked(records: DataFrame, blocked: DataFrame) -> DataFrame:
    """Records whose key equals no blocked list; repeated rows kept."""
    lists = blocked.select(F.col("ingredients").alias(KEY)).distinct()
    return join_checked(records, lists, KEY, "left_anti")


def training_rows_without_each_fold(records: DataFrame, blocked: DataFrame, num_folds: int, class_col: str = "cuisine") -> DataFrame:
    """The cleaned training rows of ``num_folds`` models, model g learning from every ``fold`` of ``records`` but g.

    Gives the records that any model keeps, with ``models``: bit g says that model g does.
    Each model's conflicts and repeated lists are judged among its own folds, for all
    models in one pass, so lists are shuffled once and not once per model.
    """
    with_tokens = records.where(F.size(KEY) > 0).withColumn("_key", key_digest(F.col(KEY)))
    of_class = F.xxhash64(class_col)
    found = []
    for g in range(num_folds):
        own = F.col("fold") != g
        found += [(F.min(F.when(own, of_class)) != F.max(F.when(own, of_class))).alias(f"_conflict{g}"), F.min(F.when(own, F.col("_c0"))).alias(f"_min{g}")]
    stats = with_tokens.groupBy("_key").agg(*found)
    lists = blocked.select(key_digest(F.col("ingredients")).alias("_key")).distinct()
    joined = with_tokens.join(join_checked(stats, lists, "_key", "left_anti"), "_key")
    models = F.lit(0)
    for g in range(num_folds):
        repeated = F.coalesce(F.col("_c0") != F.col(f"_min{g}"), F.lit(False))
        kept = (F.col("fold") != g) & ~F.col(f"_conflict{g}") & ~repeated
        models = models + F.when(kept, 1 << g).otherwise(0)
    kept_columns = [c for c in records.columns if c != KEY]
    return joined.withColumn("models", models).where("models > 0").select(*kept_columns, "models")


def cleaned_training_rows(records: DataFrame, blocked: DataFrame | None, class_col: str = "cuisine") -> DataFrame:
    """Records with at least one token that survive every cleaning step."""
    with_tokens = records.where(F.size(KEY) > 0)
    annotated = annotate_cleaning(with_tokens, blocked, class_col)
    return annotated.where(F.col("dropped").isNull()).drop("dropped")


def cleaning_row_counts(labelled: DataFrame, blocked: DataFrame, class_col: str = "cuisine") -> DataFrame:
    """Rows left after each cleaning step, from one pass over the parsed table.

    ``labelled`` is every input row with ``status`` and ``content_key``.  Rows are
    counted by key and class, then by key, and each key says how many of its rows
    every step keeps, so no row is joined back to its key.
    """
    is_record = F.col(class_col).isNotNull()
    is_parsed = is_record & F.col("status").isin("ok", "empty")
    per_class = labelled.groupBy(KEY, class_col).agg(
        F.count(F.lit(1)).alias("input"), F.count_if(is_record).alias("records"), F.count_if(is_parsed).alias("parsed")
    )
    per_key = per_class.groupBy(KEY).agg(
        F.sum("input").alias("input"),
        F.sum("records").alias("records"),
        F.sum("parsed").alias("parsed"),
        F.count_if(F.col("parsed") > 0).alias("classes"),
    )
    lists = blocked.select(F.col("ingredients").alias(KEY), F.lit(True).alias("blocked")).distinct()
    marked = join_checked(per_key, lists, KEY, "left")
    one_class = F.col("classes") == 1
    kept = one_class & F.col("blocked").isNull()
    stages = {
        "input": F.sum("input"),
        "records": F.sum("records"),
        "parsed": F.sum("parsed"),
        "no_conflicts": F.sum(F.when(one_class, F.col("parsed"))),
        "not_blocked": F.sum(F.when(kept, F.col("parsed"))),
        "deduplicated": F.count_if(kept),
    }
    totals = marked.agg(*[F.coalesce(n, F.lit(0)).alias(stage) for stage, n in stages.items()])
    pairs = ", ".join(f"{i + 1}, '{s}', {s}" for i, s in enumerate(stages))
    return totals.selectExpr(f"stack({len(stages)}, {pairs}) as (step, stage, rows)").select(
        F.col("step").cast("int"), "stage", F.col("rows").cast("bigint")
    )
