"""The upload feed: redelivery removal, merging into the recipe table, lateness.

Merging is a pure function ``merge(table, uploads) -> table``: every candidate
row of an id is ranked by (is an upload, event time, upload id) and the
highest wins.  The ranking is a max, which is associative, commutative and
idempotent, so applying the same uploads again, in any order or in several
batches, gives the same table, and a stream can replay a batch after a
restart without applying anything twice.  Per-id maxima are pre-aggregated
inside each task, so an id with a large share of the uploads does not pile
its raw rows onto one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mise.functions.days import utc_day
from mise.session import materialize

MERGED_COLUMNS = ["id", "cuisine", "ingredients", "source", "upload_id", "event_time"]
LATE_SECONDS = 3600


def dedupe_redeliveries(uploads: DataFrame) -> DataFrame:
    """One row per ``upload_id``; redeliveries repeat the whole row, so any copy will do."""
    return uploads.dropDuplicates(["upload_id"])


def export_table(recipes: DataFrame) -> DataFrame:
    """The export as a merged table: per id, the row with the highest ``_c0``."""
    latest = recipes.groupBy("id").agg(F.max(F.struct("_c0", "cuisine", "ingredients")).alias("_r"))
    return latest.select(
        "id",
        F.col("_r.cuisine").alias("cuisine"),
        F.col("_r.ingredients").alias("ingredients"),
        F.lit("export").alias("source"),
        F.lit(None).cast("bigint").alias("upload_id"),
        F.lit(None).cast("timestamp").alias("event_time"),
    )


def _rank(source: Column, event_time: Column, upload_id: Column) -> Column:
    return F.struct(
        (source == F.lit("upload")).alias("is_upload"),
        event_time.alias("event_time"),
        upload_id.alias("upload_id"),
    )


def merge_uploads(table: DataFrame, uploads: DataFrame) -> DataFrame:
    """Apply ``uploads`` to a merged ``table``: the latest event per id wins.

    An upload replaces the stored row only if its event time is later, or
    equal with a higher upload id; export rows lose to any upload.
    """
    stored = table.select(*MERGED_COLUMNS)
    incoming = uploads.select(
        "id", "cuisine", "ingredients", F.lit("upload").alias("source"), "upload_id", "event_time"
    )
    candidates = stored.unionByName(incoming)
    ranked = candidates.select(
        "id",
        F.struct(
            _rank(F.col("source"), F.col("event_time"), F.col("upload_id")).alias("rank"),
            *[F.col(c) for c in MERGED_COLUMNS if c != "id"],
        ).alias("_c"),
    )
    best = ranked.groupBy("id").agg(F.max("_c").alias("_c"))
    return best.select("id", *[F.col(f"_c.{c}").alias(c) for c in MERGED_COLUMNS if c != "id"])


def recipe_history(recipes: DataFrame, uploads: DataFrame) -> DataFrame:
    """Every version of each recipe with the time it was valid.

    The versions of an id are its export row with the highest ``_c0``, valid from the
    beginning (``valid_from`` null), then its distinct uploads by event time and upload
    id.  A version ends when the next begins; the last has no end.

    One recipe may hold a large share of all uploads, so no task orders the versions of a
    whole id.  Versions are spread over ranges of (id, time), numbered within their
    range, and the few ids that reach over several ranges get what the others add.
    """
    versions = export_table(recipes).unionByName(
        dedupe_redeliveries(uploads).select("id", "cuisine", "ingredients", F.lit("upload").alias("source"), "upload_id", "event_time")
    ).withColumnRenamed("event_time", "valid_from")
    n = int(recipes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = versions.repartitionByRange(n, "id", "valid_from", "upload_id").withColumn("_part", F.spark_partition_id())
    ranged = materialize(ranged, "versions")

    # An id in several ranges is the first or last of each: at most two rows per range from here on.
    ends = ranged.groupBy("_part").agg(F.array(F.min("id"), F.max("id")).alias("_ends"))
    ends = ends.select("_part", F.explode(F.array_distinct("_ends")).alias("id"))
    shared = ends.groupBy("id").agg(F.count(F.lit(1)).alias("_parts")).where("_parts > 1").select("id")
    pieces = ranged.join(F.broadcast(shared), "id").groupBy("id", "_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("valid_from").alias("_first")
    )
    by_part = Window.partitionBy("id").orderBy("_part")
    pieces = pieces.select(
        "id", "_part", (F.sum("_rows").over(by_part) - F.col("_rows")).alias("_before"), F.lead("_first").over(by_part).alias("_next")
    )

    inside = Window.partitionBy("_part", "id").orderBy("valid_from", "upload_id")
    numbered = ranged.withColumns({"_row": F.row_number().over(inside), "_until": F.lead("valid_from").over(inside)})
    joined = numbered.join(F.broadcast(pieces), ["id", "_part"], "left")
    return joined.select(
        "id",
        (F.col("_row") + F.coalesce("_before", F.lit(0))).cast("bigint").alias("version"),
        "source", "upload_id", "cuisine", "ingredients", "valid_from",
        F.coalesce("_until", "_next").alias("valid_to"),
    )


def recipes_as_of(history: DataFrame, moment: Column) -> DataFrame:
    """The recipe table as it was at ``moment``, in the columns of a merged table."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= moment)
    valid = history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
    return valid.withColumnRenamed("valid_from", "event_time").select(*MERGED_COLUMNS)


def late_upload_report(uploads: DataFrame) -> DataFrame:
    """Per arrival day: uploads, late ones, the largest delay and out-of-order arrivals.

    An upload is out of order when some upload with a smaller id has a later
    event time.  The running maximum of event time over upload ids is computed
    without a global window: rows are range-partitioned by upload id, each
    partition's maximum goes to a table with one row per partition, and a
    row's running maximum is the maximum of the earlier partitions combined
    with a window inside its own partition.
    """
    distinct = dedupe_redeliveries(uploads).select("upload_id", "event_time", "arrival_time")
    delay = F.unix_micros("arrival_time") - F.unix_micros("event_time")
    with_delay = distinct.withColumn("delay_seconds", delay / F.lit(1_000_000.0))
    prior = earlier_maximum(with_delay, "upload_id", "event_time")
    flagged = prior.withColumn("out_of_order", F.coalesce(F.col("event_time") < F.col("_earlier_max"), F.lit(False)))
    return flagged.groupBy(utc_day("arrival_time").alias("day")).agg(
        F.count(F.lit(1)).alias("uploads"),
        F.count_if(F.col("delay_seconds") > LATE_SECONDS).alias("late"),
        F.max("delay_seconds").alias("max_delay_seconds"),
        F.count_if(F.col("out_of_order")).alias("out_of_order"),
    )


def earlier_maximum(df: DataFrame, order_col: str, value_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``_earlier_max``: the maximum of ``value_col`` over rows with a smaller ``order_col``."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, order_col).withColumn("_part", F.spark_partition_id())
    ranged = materialize(ranged, "range_partitioned")
    maxima = ranged.groupBy("_part").agg(F.max(value_col).alias("_max"))
    earlier_parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = F.broadcast(maxima.select("_part", F.max("_max").over(earlier_parts).alias("_before")))
    inside = Window.partitionBy("_part").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    within = F.max(value_col).over(inside)
    joined = ranged.join(before, "_part")
    return joined.withColumn("_earlier_max", F.greatest("_before", within)).drop("_part", "_before")
