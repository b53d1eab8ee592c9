"""Which predictions can be accepted without a review, and why a prediction was made."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mise.session import materialize


def lead_threshold(scored: DataFrame, precision: float) -> float | None:
    """The smallest ``lead`` from which on at least ``precision`` of the rows are right; None if there is none.

    ``scored``: ``lead`` and the boolean ``right``.  Rows are added up from the highest lead down:
    within ranges of leads, and over the totals of the ranges, one row each.
    """
    by_lead = scored.where(F.col("lead").isNotNull()).groupBy("lead").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("right").alias("right")
    )
    n = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = by_lead.repartitionByRange(n, F.desc("lead")).withColumn("_part", F.spark_partition_id())
    ranged = materialize(ranged, "leads")
    totals = ranged.groupBy("_part").agg(F.sum("rows").alias("_rows"), F.sum("right").alias("_right"))
    higher = Window.orderBy("_part")
    above = F.broadcast(totals.select(
        "_part",
        (F.sum("_rows").over(higher) - F.col("_rows")).alias("_rows"),
        (F.sum("_right").over(higher) - F.col("_right")).alias("_right"),
    ))
    inside = Window.partitionBy("_part").orderBy(F.desc("lead"))
    running = ranged.withColumns({"rows": F.sum("rows").over(inside), "right": F.sum("right").over(inside)}).join(above, "_part")
    share = (F.col("right") + F.col("_right")) / (F.col("rows") + F.col("_rows"))
    return running.where(share >= precision).agg(F.min("lead")).first()[0]
