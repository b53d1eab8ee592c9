"""Profiles of tokens and classes.

Token counts use partial (map-side) aggregation, so a token present in a large
share of rows, such as ``salt``, is pre-counted inside every task before the
shuffle and never lands on one reducer as raw rows.  Class-level tables have
one row per class; they are the only tables ranked with an unpartitioned
window, since the number of classes is small by nature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mise.operators.joins import join_checked
from mise.operators.ordering import global_row_number
from mise.operators.records import explode_tokens
from mise.session import materialize

TOP_K = 20


def token_counts(parsed: DataFrame, token_col: str = "tokens") -> DataFrame:
    """``ingredient, occurrences, recipes`` over every row of ``parsed``."""
    exploded = explode_tokens(parsed.select(token_col), token_col)
    return exploded.groupBy("ingredient").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_if(F.col("first")).alias("recipes"),
    )


def _counts_and_rows(parsed: DataFrame) -> DataFrame:
    """``ingredient, occurrences, recipes, starts``: token counts that also account for every row.

    ``starts`` counts the rows that begin with the token, and rows without tokens
    under a null ingredient with no occurrences.  So it adds up to the rows of
    ``parsed``, and totals need no second parse.
    """
    items = parsed.select("tokens", F.posexplode_outer("tokens").alias("position", "ingredient"))
    first = F.array_position("tokens", F.col("ingredient")) == F.col("position") + 1
    return items.groupBy("ingredient").agg(
        F.count("position").alias("occurrences"),
        F.count_if(first).alias("recipes"),
        F.count_if(F.coalesce(F.col("position"), F.lit(0)) == 0).alias("starts"),
    )


def token_rank(parsed: DataFrame) -> DataFrame:
    """Every token ranked by occurrences (desc), ties by token, with its share in percent."""
    counts = token_counts(parsed).select("ingredient", "occurrences")
    ranked = global_row_number(counts, [F.desc("occurrences"), F.asc("ingredient")])
    total = ranked.agg(F.sum("occurrences")).scalar()
    return ranked.select(
        F.col("rank").cast("bigint").alias("rank"),
        "ingredient",
        "occurrences",
        (F.lit(100.0) * F.col("occurrences") / total).alias("percent_count"),
    )


def top_tokens(parsed: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent tokens with their share of occurrences and of rows."""
    counts = materialize(_counts_and_rows(parsed), "token_counts")
    top = counts.where("occurrences > 0").orderBy(F.desc("occurrences"), F.asc("ingredient")).limit(k)
    all_occurrences = counts.agg(F.sum("occurrences")).scalar()
    all_rows = counts.agg(F.sum("starts")).scalar()
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("occurrences"), F.asc("ingredient")))
    )
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "ingredient",
        "occurrences",
        (F.lit(100.0) * F.col("occurrences") / all_occurrences).alias("percent_count"),
        (F.lit(100.0) * F.col("recipes") / all_rows).alias("record_percent"),
    )


def vocabulary_size(parsed: DataFrame) -> DataFrame:
    """``vocabulary, occurrences, recipes``: distinct tokens, all tokens, all rows."""
    return _counts_and_rows(parsed).agg(
        F.count_if(F.col("occurrences") > 0).alias("vocabulary"),
        F.coalesce(F.sum("occurrences"), F.lit(0)).cast("bigint").alias("occurrences"),
        F.coalesce(F.sum("starts"), F.lit(0)).cast("bigint").alias("recipes"),
    )


def class_counts(df: DataFrame, class_col: str = "cuisine") -> DataFrame:
    """Rows per class value, null included as its own class."""
    return df.groupBy(class_col).agg(F.count(F.lit(1)).alias("rows"))


def class_profile(df: DataFrame, class_col: str = "cuisine") -> DataFrame:
    """``rank, cuisine, recipes, percent_count`` with ranks 1..n, null class last."""
    counts = class_counts(df, class_col)
    whole = Window.partitionBy()
    order = Window.orderBy(F.desc("rows"), F.asc_nulls_last(class_col))
    return counts.select(
        F.row_number().over(order).cast("int").alias("rank"),
        F.col(class_col).alias("cuisine"),
        F.col("rows").alias("recipes"),
        (F.lit(100.0) * F.col("rows") / F.sum("rows").over(whole)).alias("percent_count"),
    )


def label_dictionary(records: DataFrame, class_col: str = "cuisine") -> DataFrame:
    """Classes indexed 0..K-1 by row count (desc), ties by value; ``cuisine, rows, label``."""
    counts = class_counts(records.where(F.col(class_col).isNotNull()), class_col)
    order = Window.orderBy(F.desc("rows"), F.asc(class_col))
    return counts.select(
        F.col(class_col).alias("cuisine"),
        "rows",
        (F.row_number().over(order) - 1).cast("int").alias("label"),
    )


def distinct_classes(records: DataFrame, class_col: str = "cuisine") -> DataFrame:
    """Non-null classes in ascending order with their position and label index."""
    labels = label_dictionary(records, class_col)
    return labels.select(
        "cuisine",
        (F.row_number().over(Window.orderBy(F.asc("cuisine"))) - 1).cast("int").alias("position"),
        F.col("label").alias("label_index"),
    )


def tokens_by_class(records: DataFrame, class_col: str = "cuisine") -> DataFrame:
    """Occurrences, containing rows and share of the class's rows per (class, token)."""
    exploded = explode_tokens(records.select(class_col, "tokens"))
    counts = exploded.groupBy(class_col, "ingredient").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_if(F.col("first")).alias("recipes")
    )
    sizes = class_counts(records, class_col).withColumnRenamed("rows", "_class_rows")
    return join_checked(counts, sizes, class_col).select(
        F.col(class_col).alias("cuisine"),
        "ingredient",
        "occurrences",
        "recipes",
        (F.lit(100.0) * F.col("recipes") / F.col("_class_rows")).alias("share_of_cuisine"),
    )


def top_tokens_per_class(records: DataFrame, k: int = 10, class_col: str = "cuisine") -> DataFrame:
    """The ``k`` most frequent tokens of each class, ties by token."""
    exploded = explode_tokens(records.select(class_col, "tokens"))
    counts = exploded.groupBy(class_col, "ingredient").agg(F.count(F.lit(1)).alias("occurrences"))
    order = Window.partitionBy(class_col).orderBy(F.desc("occurrences"), F.asc("ingredient"))
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(
        F.col(class_col).alias("cuisine"), F.col("rank").cast("int").alias("rank"), "ingredient", "occurrences"
    )


def list_length_profile(records: DataFrame, class_col: str = "cuisine") -> DataFrame:
    """Per class: rows, empty rows and min / max / mean / lower median of list length."""
    lengths = records.select(class_col, F.size("tokens").alias("n"))
    return lengths.groupBy(class_col).agg(
        F.count(F.lit(1)).alias("recipes"),
        F.count_if(F.col("n") == 0).alias("empty"),
        F.min("n").cast("int").alias("min_items"),
        F.max("n").cast("int").alias("max_items"),
        F.avg("n").alias("avg_items"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY n)").cast("int").alias("median_items"),
    ).withColumnRenamed(class_col, "cuisine")


def class_size_per_row(records: DataFrame, class_col: str = "cuisine") -> DataFrame:
    """Each record with the number of records of its class.

    The class sizes are one row per class, so they are broadcast instead of
    windowing over each class, which would put a whole class in one task.
    """
    sizes = class_counts(records, class_col).withColumnRenamed("rows", "cuisine_count")
    return join_checked(records, sizes, class_col)


def class_weights(records: DataFrame, class_col: str = "cuisine") -> DataFrame:
    """Each record with weight ``N / (K * n_c)``; each class's weights sum to N / K."""
    sizes = class_counts(records, class_col)
    whole = Window.partitionBy()
    sizes = sizes.select(
        class_col,
        (F.sum("rows").over(whole) / (F.count(F.lit(1)).over(whole) * F.col("rows"))).alias("weight"),
    )
    return join_checked(records, sizes, class_col)


def numbered_tokens(tokens: DataFrame) -> tuple[DataFrame, int]:
    """``token, number`` of distinct ``tokens`` and the seed that ``token_number`` needs to give each a number of its own."""
    seed = 0
    while True:
        numbered = tokens.select("token", token_number(F.col("token"), seed).alias("number"))
        if numbered.groupBy("number").count().where("count > 1").isEmpty():
            return numbered, seed
        seed += 1


def token_number(token: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), token)


def pairs_in_lists(parsed: DataFrame, min_rows: int) -> DataFrame:
    """``a, b, recipes``: pairs of different tokens, a before b, that at least ``min_rows`` lists hold.

    A list makes its own pairs, and pairs are counted inside each task before
    the shuffle, so a token that most lists hold does not gather its rows anywhere.
    Numbers stand for the tokens until the pairs are counted, as they are
    compared and shuffled much faster than text.
    """
    lists = materialize(parsed.where(F.size("tokens") > 1).select(F.array_distinct("tokens").alias("tokens")), "token_lists")
    tokens = materialize(lists.select(F.explode("tokens").alias("token")).distinct(), "tokens")
    names, seed = numbered_tokens(tokens)
    items = lists.select(F.sort_array(F.transform("tokens", lambda t: token_number(t, seed))).alias("items"))
    firsts = items.select("items", F.posexplode("items").alias("at", "x"))
    pairs = firsts.select("x", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("y"))
    found = pairs.groupBy("x", "y").agg(F.count(F.lit(1)).alias("recipes")).where(F.col("recipes") >= min_rows)
    for number, token in (("x", "_x"), ("y", "_y")):
        found = join_checked(found, names.select(F.col("number").alias(number), F.col("token").alias(token)), number)
    return found.select(F.least("_x", "_y").alias("a"), F.greatest("_x", "_y").alias("b"), "recipes")


def array_to_columns(df: DataFrame, array_col: str, width: int) -> DataFrame:
    """Replace an array by columns ``_1`` to ``_width``; elements that an array lacks are null."""
    return df.select("*", *[F.get(array_col, F.lit(i)).alias(f"_{i + 1}") for i in range(width)]).drop(array_col)
