"""Structured Streaming jobs over the upload feed.

Every job reads the feed with a declared schema and keeps its progress in a
checkpoint folder, so a stopped job restarts where it left off.  Sinks are
either Spark's file sink (exactly-once through its commit log) or a
``foreachBatch`` writer that writes each micro-batch to a folder named by the
batch id with overwrite.  A batch replayed after a restart rewrites the same
folder instead of adding rows twice.  Tables whose batches replace one
another (running counts) keep one folder per batch, and the newest complete
one is the current table.  The merged recipe table is divided into buckets of
ids: a batch writes only the buckets it changes, and the newest complete copy
of each bucket belongs to the current table.

Redelivered uploads repeat the whole row, arrival time included, so
de-duplication keeps one row per ``upload_id`` with state bounded by a
watermark: a copy arriving after the watermark has passed its time is late
and dropped, and one arriving before it is caught by the state.  A first
delivery that is late is dropped as well; ``start_late_log`` records such rows
and ``missed_uploads`` finds those that no other delivery made up for.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mise.functions.days import utc_day
from mise.operators import uploads as upload_ops
from mise.operators.records import explode_tokens, with_tokens
from mise.session import list_dir, materialize, path_exists, scratch_tables
from mise.sources.recipes import UPLOADS_SCHEMA

ARRIVAL_WATERMARK = "1 day"
ARRIVAL_WATERMARK_MICROS = 24 * 3600 * 1_000_000
LATENESS_ALLOWANCE = "10 days"
LATE_SECONDS = 3600
ID_BUCKETS = 64


def read_upload_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The feed as a stream of Parquet files in ``source_dir``, read with the declared schema."""
    reader = spark.readStream.schema(UPLOADS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def dedupe_stream(stream: DataFrame) -> DataFrame:
    """Each ``upload_id`` once; copies share the arrival time, so the watermark bounds the state."""
    return stream.withWatermark("arrival_time", ARRIVAL_WATERMARK).dropDuplicatesWithinWatermark(["upload_id"])


def _epoch(batch_id: int) -> str:
    return f"epoch={batch_id:012d}"


def epoch_writer(table_dir: str, write: Callable[[DataFrame, str], None] | None = None):
    """A ``foreachBatch`` function writing batch N to ``table_dir/epoch=N`` with overwrite."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        target = os.path.join(table_dir, _epoch(batch_id))
        if write is None:
            batch.write.mode("overwrite").parquet(target)
        else:
            write(batch, target)

    return handle


def _complete_epochs(spark: SparkSession, table_dir: str) -> list[str]:
    return sorted(
        name for name in list_dir(spark, table_dir)
        if name.startswith("epoch=") and path_exists(spark, os.path.join(table_dir, name, "_SUCCESS"))
    )


def latest_epoch(spark: SparkSession, table_dir: str) -> str | None:
    """The folder of the newest completely written batch of an epoch table."""
    done = _complete_epochs(spark, table_dir)
    return os.path.join(table_dir, done[-1]) if done else None


def read_epoch_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The current state of an epoch table whose batches replace one another."""
    latest = latest_epoch(spark, table_dir)
    return spark.read.parquet(latest) if latest else None


def read_appended_epochs(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """All rows of an epoch table whose batches add to one another."""
    done = _complete_epochs(spark, table_dir)
    if not done:
        return None
    return spark.read.parquet(*[os.path.join(table_dir, d) for d in done])


def start_dedupe(stream: DataFrame, output_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Append the first arrival of each upload to a Parquet table."""
    return (
        dedupe_stream(stream)
        .writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .start()
    )


def start_late_log(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Record every arrival that ``dedupe_stream`` may drop as late.

    ``table_dir/rows`` gets the arrivals a day or more behind the newest one up to
    and including their own batch, redeliveries among them.
    ``table_dir/newest`` keeps the newest arrival time in microseconds.
    """
    newest_dir = os.path.join(table_dir, "newest")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = F.unix_micros("arrival_time")
        seen = batch.select(arrived.alias("newest"))
        previous = _epoch_before(spark, newest_dir, batch_id)
        if previous:
            seen = seen.unionByName(spark.read.parquet(previous))
        newest = seen.agg(F.max("newest").alias("newest")).first()["newest"]
        late = batch.where(arrived <= F.lit(newest).cast("bigint") - ARRIVAL_WATERMARK_MICROS)
        late.write.mode("overwrite").parquet(os.path.join(table_dir, "rows", _epoch(batch_id)))
        known = spark.range(1).select(F.lit(newest).cast("bigint").alias("newest"))
        known.write.mode("overwrite").parquet(os.path.join(newest_dir, _epoch(batch_id)))

    return stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir).start()


def missed_uploads(late: DataFrame, stored: DataFrame) -> DataFrame:
    """The uploads among the ``late`` arrivals that are not in ``stored``, each once."""
    kept = stored.select(F.col("upload_id").alias("_kept"))
    return upload_ops.dedupe_redeliveries(late).join(kept, F.col("upload_id").eqNullSafe(F.col("_kept")), "left_anti")


def parsed_uploads(stream: DataFrame) -> DataFrame:
    """Deduplicated uploads with ``tokens`` and ``status``."""
    return with_tokens(dedupe_stream(stream)).select(
        "upload_id", "id", "cuisine", "tokens", "status", "ingredients", "event_time", "arrival_time"
    )


def start_ingest(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Write parsed uploads to ``records`` and non-ok uploads to ``quarantine``, per batch."""
    records_dir = os.path.join(table_dir, "records")
    quarantine_dir = os.path.join(table_dir, "quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        name = _epoch(batch_id)
        batch = batch.persist()
        batch.drop("ingredients").write.mode("overwrite").parquet(os.path.join(records_dir, name))
        batch.where(F.col("status") != "ok").write.mode("overwrite").parquet(os.path.join(quarantine_dir, name))
        batch.unpersist()

    return (
        parsed_uploads(stream)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .start()
    )


def ingredient_counts_stream(stream: DataFrame) -> DataFrame:
    """Running ``ingredient, occurrences, uploads`` over distinct uploads."""
    parsed = with_tokens(dedupe_stream(stream))
    exploded = explode_tokens(parsed.select("upload_id", "tokens"))
    return exploded.groupBy("ingredient").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_if(F.col("first")).alias("uploads")
    )


def start_ingredient_counts(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Keep the running counts in checkpointed state; write the whole table each batch."""
    return (
        ingredient_counts_stream(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(epoch_writer(table_dir))
        .option("checkpointLocation", checkpoint_dir)
        .start()
    )


def cuisine_counts_by_day_stream(stream: DataFrame) -> DataFrame:
    """Uploads and late uploads per (event day, cuisine), accepting rows up to 10 days late."""
    watermarked = stream.withWatermark("event_time", LATENESS_ALLOWANCE).dropDuplicatesWithinWatermark(["upload_id"])
    delay = F.unix_micros("arrival_time") - F.unix_micros("event_time")
    counted = watermarked.groupBy(F.window("event_time", "1 day").alias("w"), "cuisine").agg(
        F.count(F.lit(1)).alias("uploads"),
        F.count_if(delay > LATE_SECONDS * 1_000_000).alias("late"),
    )
    return counted.select(utc_day(F.col("w.start")).alias("day"), "cuisine", "uploads", "late")


def start_cuisine_counts_by_day(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Merge each batch's updated (day, cuisine) counts into an epoch table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with scratch_tables(spark):
            updated = materialize(batch, "updated_counts")
            merged = updated
            previous = _epoch_before(spark, table_dir, batch_id)
            if previous is not None:
                old = spark.read.parquet(previous)
                keys = updated.select(F.col("day").alias("_day"), F.col("cuisine").alias("_cuisine"))
                same = old["day"].eqNullSafe(keys["_day"]) & old["cuisine"].eqNullSafe(keys["_cuisine"])
                merged = old.join(keys, same, "left_anti").unionByName(updated)
            merged.write.mode("overwrite").parquet(os.path.join(table_dir, _epoch(batch_id)))

    return (
        cuisine_counts_by_day_stream(stream)
        .writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .start()
    )


def _epoch_before(spark: SparkSession, table_dir: str, batch_id: int) -> str | None:
    done = [d for d in _complete_epochs(spark, table_dir) if d < _epoch(batch_id)]
    return os.path.join(table_dir, done[-1]) if done else None


def _newest_buckets(spark: SparkSession, table_dir: str, before: str | None = None) -> dict[str, str]:
    """Each bucket's newest complete folder, of batches earlier than ``before`` if given."""
    newest: dict[str, str] = {}
    for epoch in _complete_epochs(spark, table_dir):
        if before is None or epoch < before:
            folder = os.path.join(table_dir, epoch)
            newest |= {b: os.path.join(folder, b) for b in list_dir(spark, folder) if b.startswith("bucket=")}
    return newest


def read_merged_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The current recipe table that ``start_upsert`` keeps; none before its first rows."""
    folders = _newest_buckets(spark, table_dir).values()
    return spark.read.parquet(*folders) if folders else None


def start_upsert(
    stream: DataFrame, base: DataFrame, table_dir: str, checkpoint_dir: str, buckets: int = ID_BUCKETS
) -> StreamingQuery:
    """Merge each batch of distinct uploads into the recipe table (latest event per id wins).

    ``base`` is the table before the first batch, which writes all of it.  Later
    batches read and write only the buckets of ids that they hold uploads of, so
    choose more ``buckets`` for a large table with small batches, and keep
    their number for as long as the table lives.  Batch N starts from what the
    batches before it wrote, so replaying it after a restart produces the same table again.
    """
    bucket = F.pmod(F.hash("id"), F.lit(buckets))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with scratch_tables(spark):
            uploads = materialize(batch, "new_uploads")
            stored = _newest_buckets(spark, table_dir, before=_epoch(batch_id))
            current = base
            if stored:
                touched = [f"bucket={r.bucket}" for r in uploads.select(bucket.alias("bucket")).distinct().collect()]
                if not touched:
                    return
                folders = [stored[b] for b in touched if b in stored]
                current = spark.read.parquet(*folders) if folders else base.where(F.lit(False))
            merged = upload_ops.merge_uploads(current, uploads).withColumn("bucket", bucket)
            # Small buckets share a task and large ones are split.
            even = merged.hint("rebalance", F.col("bucket"))
            even.write.mode("overwrite").partitionBy("bucket").parquet(os.path.join(table_dir, _epoch(batch_id)))

    return (
        dedupe_stream(stream)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .start()
    )


def start_scoring(
    stream: DataFrame,
    score: Callable[[DataFrame], DataFrame],
    output_dir: str,
    checkpoint_dir: str,
) -> StreamingQuery:
    """Append ``score(batch)`` of each batch of distinct, parsed uploads to an epoch table.

    ``score`` closes over a model loaded once before the stream starts.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        with scratch_tables(batch.sparkSession):
            score(batch).write.mode("overwrite").parquet(os.path.join(output_dir, _epoch(batch_id)))

    return (
        parsed_uploads(stream)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .start()
    )
