"""Jobs over the upload feed, ingestion of the export, and sketch profiles."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mise.functions.days import utc_day
from mise.operators import approx, standardise, uploads
from mise.operators.joins import join_checked
from mise.operators.records import labelled_records, with_tokens
from mise.plans.profiling import PARSED_RECIPES
from mise.session import new_run_dir
from mise.sources.recipes import read_recipes, read_unlabelled, read_uploads


def dedupe_upload_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each upload once, all columns unchanged."""
    return uploads.dedupe_redeliveries(read_uploads(spark, tables_dir))


def upsert_recipes_from_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export merged with the feed: the latest upload of each id wins; the table is written."""
    merged = uploads.merge_uploads(
        uploads.export_table(read_recipes(spark, tables_dir)), read_uploads(spark, tables_dir)
    )
    path = new_run_dir(spark, "merged_recipes")
    merged.write.parquet(path)
    return spark.read.parquet(path)


def recipe_history(spark: SparkSession, tables_dir: str, days_back: int = 30) -> DataFrame:
    """Every version of each recipe with the time it was valid.

    Writes the history and, rebuilt from it, the recipe table as it was ``days_back`` days
    before the newest event.
    """
    folder = new_run_dir(spark, "recipe_history")
    path = os.path.join(folder, "history")
    uploads.recipe_history(read_recipes(spark, tables_dir), read_uploads(spark, tables_dir)).write.parquet(path)
    history = spark.read.parquet(path)
    newest = history.agg(F.unix_micros(F.max("valid_from"))).first()[0] or 0
    moment = F.timestamp_micros(F.lit(newest - days_back * 86_400_000_000))
    uploads.recipes_as_of(history, moment).write.parquet(os.path.join(folder, "recipes_as_of"))
    return history


def standardise_recipe_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recipes of all three tables with one spelling for every cuisine and ingredient.

    Writes the standardised recipes, with cuisine and items also as they were, and the
    list of spellings that were merged.
    """
    labelled = read_recipes(spark, tables_dir).select(F.lit("recipes").alias("source"), F.col("_c0").alias("row_key"), "id", "cuisine", "ingredients")
    unlabelled = read_unlabelled(spark, tables_dir).select(
        F.lit("unlabelled_recipes").alias("source"), F.col("_c0").alias("row_key"), "id", F.lit(None).cast("string").alias("cuisine"), "ingredients"
    )
    submitted = uploads.dedupe_redeliveries(read_uploads(spark, tables_dir)).select(
        F.lit("recipe_uploads").alias("source"), F.col("upload_id").alias("row_key"), "id", "cuisine", "ingredients"
    )
    folder = new_run_dir(spark, "standardise_recipe_text")
    path = os.path.join(folder, "recipes")
    standardise.standardise_recipes(labelled.unionByName(unlabelled).unionByName(submitted)).write.parquet(path)
    stored = spark.read.parquet(path)
    standardise.merged_spellings(stored).write.parquet(os.path.join(folder, "merged_spellings"))
    return stored.select("source", "row_key", "id", "cuisine", "tokens")


def late_upload_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: uploads, late uploads, largest delay, out-of-order arrivals."""
    return uploads.late_upload_report(read_uploads(spark, tables_dir))


def cuisine_drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cuisine's share of distinct uploads per event month, next to its share of the export.

    ``month`` is the first day of the UTC event month; shares are percentages of
    the rows with a non-null cuisine (uploads of the month, or the export).
    ``drift`` is the upload share minus the export share, in points.  A cuisine
    absent from the export has export share 0.
    """
    distinct = uploads.dedupe_redeliveries(read_uploads(spark, tables_dir)).where(F.col("cuisine").isNotNull())
    monthly = distinct.groupBy(F.trunc(utc_day("event_time"), "month").alias("month"), "cuisine").agg(
        F.count(F.lit(1)).alias("uploads")
    )
    in_month = Window.partitionBy("month")
    monthly = monthly.withColumn("upload_share", F.lit(100.0) * F.col("uploads") / F.sum("uploads").over(in_month))
    export = read_recipes(spark, tables_dir).where(F.col("cuisine").isNotNull()).groupBy("cuisine").agg(
        F.count(F.lit(1)).alias("_n")
    )
    export = export.select("cuisine", (F.lit(100.0) * F.col("_n") / F.sum("_n").over(Window.partitionBy())).alias("export_share"))
    joined = join_checked(monthly, export, "cuisine", "left")
    share = F.coalesce(F.col("export_share"), F.lit(0.0))
    return joined.select(
        "month", "cuisine", "uploads", "upload_share", share.alias("export_share"),
        (F.col("upload_share") - share).alias("drift"),
    )


def ingest_export(recipes: DataFrame, folder: str) -> DataFrame:
    """Parse the export, write the records and quarantine tables and the status counts.

    Writes ``records`` (id, class, tokens of the ok rows), ``quarantine``
    (every row whose status is not 'ok', with its raw text) and
    ``status_counts`` under ``folder``, and returns one row per input row with
    its tokens and status.  The output depends only on the input, so a rerun
    into a new folder reproduces it.
    """
    spark = recipes.sparkSession
    parsed = with_tokens(recipes).select("_c0", "id", "cuisine", "ingredients", "tokens", "status")
    parsed.write.parquet(os.path.join(folder, "parsed"))
    stored = spark.read.parquet(os.path.join(folder, "parsed"))
    stored.where(F.col("status") == "ok").select(
        "_c0", "id", F.col("cuisine").alias("class"), "tokens"
    ).write.parquet(os.path.join(folder, "records"))
    stored.where(F.col("status") != "ok").select("_c0", "id", "cuisine", "status", "ingredients").write.parquet(
        os.path.join(folder, "quarantine")
    )
    stored.groupBy("status").agg(F.count(F.lit(1)).alias("rows")).write.parquet(os.path.join(folder, "status_counts"))
    return stored.select("_c0", "id", "cuisine", "tokens", "status")


def ingest_recipe_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the export with its declared schema, classify each row and write records and quarantine."""
    return ingest_export(read_recipes(spark, tables_dir), new_run_dir(spark, "ingest_recipe_export"))


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct ingredients per cuisine and over the whole export."""
    return approx.approx_distinct_tokens(with_tokens(read_recipes(spark, tables_dir)))


def approx_top_ingredients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingredients above 1% of all occurrences, from a frequent-items sketch."""
    return approx.heavy_hitters(with_tokens(read_recipes(spark, tables_dir)))


def approx_list_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of list length per cuisine."""
    return approx.approx_length_quantiles(labelled_records(read_recipes(spark, tables_dir)))


# --- DuckDB SQL stating the same results, used by the tests as oracles -----------------

DEDUPE_UPLOAD_REDELIVERIES_SQL = """
SELECT DISTINCT upload_id, id, cuisine, ingredients, event_time, arrival_time FROM recipe_uploads
"""

UPSERT_RECIPES_FROM_UPLOADS_SQL = """
WITH export AS (
  SELECT id, cuisine, ingredients FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _c0 DESC) AS rn FROM recipes) WHERE rn = 1
), latest AS (
  SELECT id, cuisine, ingredients, upload_id, event_time FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY event_time DESC, upload_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM recipe_uploads)) WHERE rn = 1
)
SELECT coalesce(l.id, e.id) AS id,
       CASE WHEN l.id IS NULL THEN e.cuisine ELSE l.cuisine END AS cuisine,
       CASE WHEN l.id IS NULL THEN e.ingredients ELSE l.ingredients END AS ingredients,
       CASE WHEN l.id IS NULL THEN 'export' ELSE 'upload' END AS source,
       l.upload_id, l.event_time
FROM export e FULL OUTER JOIN latest l ON e.id = l.id
"""

RECIPE_HISTORY_SQL = """
WITH versions AS (
  SELECT id, 'export' AS source, NULL::BIGINT AS upload_id, cuisine, ingredients, NULL::TIMESTAMPTZ AS valid_from
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _c0 DESC) AS rn FROM recipes) WHERE rn = 1
  UNION ALL
  SELECT id, 'upload', upload_id, cuisine, ingredients, event_time FROM (SELECT DISTINCT * FROM recipe_uploads)
)
SELECT id, row_number() OVER w AS version, source, upload_id, cuisine, ingredients, valid_from, lead(valid_from) OVER w AS valid_to
FROM versions WINDOW w AS (PARTITION BY id ORDER BY valid_from NULLS FIRST, upload_id NULLS FIRST)
"""

LATE_UPLOAD_REPORT_SQL = """
WITH d AS (SELECT DISTINCT upload_id, event_time, arrival_time FROM recipe_uploads),
w AS (
  SELECT *, (epoch_us(arrival_time) - epoch_us(event_time)) / 1e6 AS delay,
         max(event_time) OVER (ORDER BY upload_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM d
)
SELECT CAST(arrival_time AS DATE) AS day, count(*) AS uploads, count(*) FILTER (WHERE delay > 3600) AS late,
       max(delay) AS max_delay_seconds, count(*) FILTER (WHERE event_time < earlier) AS out_of_order
FROM w GROUP BY 1
"""

INGEST_RECIPE_EXPORT_SQL = f"SELECT _c0, id, cuisine, tokens, status FROM {PARSED_RECIPES}"

CUISINE_DRIFT_BY_MONTH_SQL = """
WITH monthly AS (
  SELECT date_trunc('month', CAST(event_time AS DATE)) AS month, cuisine, count(*) AS uploads
  FROM (SELECT DISTINCT * FROM recipe_uploads) WHERE cuisine IS NOT NULL GROUP BY 1, 2
), shares AS (
  SELECT *, 100.0 * uploads / sum(uploads) OVER (PARTITION BY month) AS upload_share FROM monthly
), export AS (
  SELECT cuisine, 100.0 * count(*) / sum(count(*)) OVER () AS export_share
  FROM recipes WHERE cuisine IS NOT NULL GROUP BY cuisine
)
SELECT CAST(s.month AS DATE) AS month, s.cuisine, s.uploads, s.upload_share,
       coalesce(e.export_share, 0.0) AS export_share, s.upload_share - coalesce(e.export_share, 0.0) AS drift
FROM shares s LEFT JOIN export e ON s.cuisine = e.cuisine
"""
