"""Sketch-based profiles: one pass, memory bounded per task, mergeable partials.

* distinct counts use HyperLogLog++ (``approx_count_distinct``) at 1% relative
  standard deviation;
* heavy hitters use the frequent-items sketch behind ``approx_top_k``: with
  10,000 tracked items its count error is at most 3.5 / 10,000 of all
  occurrences, so thresholding the estimates at 0.95% returns every token above
  1% and nothing below 0.9%;
* quantiles use ``percentile_approx`` with accuracy 10,000 (rank error at most
  n / 10,000).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mise.operators.records import explode_tokens

DISTINCT_RSD = 0.01
TRACKED_ITEMS = 10_000
HEAVY_SHARE = 0.01
HEAVY_CUTOFF = 0.0095
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000


def approx_distinct_tokens(parsed: DataFrame, class_col: str = "cuisine") -> DataFrame:
    """Estimated distinct tokens per class, plus one row (class null) over all rows; no rows for an empty table.

    One pass feeds both kinds of sketch.  Classes without any token count 0.
    """
    items = parsed.select(F.col(class_col).alias("cuisine"), F.explode_outer("tokens").alias("ingredient"))
    counts = items.rollup("cuisine").agg(
        F.grouping("cuisine").alias("overall"), F.approx_count_distinct("ingredient", DISTINCT_RSD).alias("distinct_ingredients")
    )
    return counts.where("overall = 1 or cuisine is not null").select("cuisine", "distinct_ingredients")


def heavy_hitters(parsed: DataFrame, k: int = 200) -> DataFrame:
    """Tokens above 1% of all occurrences with their estimated counts, in one pass."""
    exploded = explode_tokens(parsed.select("tokens"))
    sketch = exploded.agg(
        F.expr(f"approx_top_k(ingredient, {k}, {TRACKED_ITEMS})").alias("top"),
        F.count(F.lit(1)).alias("total"),
    )
    items = sketch.select(F.explode("top").alias("t"), "total")
    return items.where(F.col("t.count") > F.col("total") * HEAVY_CUTOFF).select(
        F.col("t.item").alias("ingredient"), F.col("t.count").cast("bigint").alias("estimated_occurrences")
    )


def approx_length_quantiles(records: DataFrame, class_col: str = "cuisine") -> DataFrame:
    """``cuisine, q, items``: approximate quantiles of list length per class."""
    lengths = records.select(class_col, F.size("tokens").alias("n"))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    per_class = lengths.groupBy(class_col).agg(F.percentile_approx("n", qs, QUANTILE_ACCURACY).alias("v"))
    return per_class.select(
        F.col(class_col).alias("cuisine"),
        F.posexplode("v").alias("i", "items"),
    ).select(
        "cuisine",
        F.element_at(qs, F.col("i") + 1).alias("q"),
        F.col("items").cast("int").alias("items"),
    )
