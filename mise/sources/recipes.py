"""Readers for the recipe tables, each with a declared schema.

Reading with a declared schema means a file whose columns do not match fails
the job instead of being cast silently.  Only the columns a job needs reach
the Parquet scan, because Catalyst prunes the rest after these reads.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RECIPES_SCHEMA = StructType(
    [
        StructField("_c0", LongType()),
        StructField("id", LongType()),
        StructField("cuisine", StringType()),
        StructField("ingredients", StringType()),
    ]
)

UNLABELLED_SCHEMA = StructType(
    [
        StructField("_c0", LongType()),
        StructField("id", LongType()),
        StructField("ingredients", StringType()),
    ]
)

UPLOADS_SCHEMA = StructType(
    [
        StructField("upload_id", LongType()),
        StructField("id", LongType()),
        StructField("cuisine", StringType()),
        StructField("ingredients", StringType()),
        StructField("event_time", TimestampType()),
        StructField("arrival_time", TimestampType()),
    ]
)

BLOCKED_SCHEMA = StructType(
    [
        StructField("block_id", LongType()),
        StructField("ingredients", ArrayType(StringType())),
    ]
)

SCHEMAS = {
    "recipes": RECIPES_SCHEMA,
    "unlabelled_recipes": UNLABELLED_SCHEMA,
    "recipe_uploads": UPLOADS_SCHEMA,
    "blocked_lists": BLOCKED_SCHEMA,
}


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def _same_shape(actual: StructType, declared: StructType) -> bool:
    if len(actual.fields) != len(declared.fields):
        return False
    for a, d in zip(actual.fields, declared.fields):
        if a.name != d.name:
            return False
        if isinstance(d.dataType, ArrayType):
            if not isinstance(a.dataType, ArrayType) or a.dataType.elementType != d.dataType.elementType:
                return False
        elif a.dataType != d.dataType:
            return False
    return True


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A table stored as one file with one row group is read by a single task,
    and every per-row step after it (parsing above all) would run on one
    core.  Large tables span many files and row groups and pass through
    unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with ``schema``; fail when the stored columns differ."""
    stored = spark.read.parquet(path).schema
    if not _same_shape(stored, schema):
        raise SchemaMismatch(f"{path}: stored schema {stored.simpleString()} is not {schema.simpleString()}")
    return spread(spark.read.schema(schema).parquet(path))


def read_named_table(spark: SparkSession, name: str, columns: dict[str, str]) -> DataFrame:
    """Read ``columns`` (name to type) of a table of the catalog; fail when it lacks one or has it with another type."""
    stored = spark.table(name)
    found = dict(stored.dtypes)
    wrong = [f"{column} {kind}" for column, kind in columns.items() if found.get(column) != kind]
    if wrong:
        raise SchemaMismatch(f"{name}: {stored.schema.simpleString()} lacks {', '.join(wrong)}")
    return spread(stored.select(*columns))


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_recipes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled export: ``_c0, id, cuisine, ingredients``."""
    return read_table(spark, table_path(tables_dir, "recipes"), RECIPES_SCHEMA)


def read_unlabelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recipes to classify: ``_c0, id, ingredients``."""
    return read_table(spark, table_path(tables_dir, "unlabelled_recipes"), UNLABELLED_SCHEMA)


def read_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The upload feed, redeliveries included."""
    return read_table(spark, table_path(tables_dir, "recipe_uploads"), UPLOADS_SCHEMA)


def read_blocked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reviewed list of ingredient lists to keep out of training."""
    return read_table(spark, table_path(tables_dir, "blocked_lists"), BLOCKED_SCHEMA)


CSV_ROWS_PER_FILE = 500_000

# What the CSV reader yields for a quoted empty field before it is turned back
# into an empty string; no real value contains these control characters.
_QUOTED_EMPTY = "\u0000\u0001empty\u0001\u0000"


def read_recipe_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Load a labelled CSV export whose first header is empty.

    The file is UTF-8 with a header line ``,id,cuisine,ingredients``; fields that
    hold commas, quotes, tabs or line breaks are quoted with ``"`` and inner
    quotes doubled; an empty unquoted field is null.  The unnamed first column
    becomes ``_c0``.  Values are kept exactly: no trimming, and backslashes are
    ordinary characters.

    Fields may hold ``line_breaks``, so one task reads each file.  A single large file
    known to have none is read by many tasks with ``line_breaks=False``; a row
    broken over lines then fails the read.
    """
    raw = (
        spark.read.schema(RECIPES_SCHEMA)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("mode", "FAILFAST")
        .option("multiLine", line_breaks)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("emptyValue", _QUOTED_EMPTY)
        .csv(path)
    )
    # The reader compares every field with the null marker, so a quoted empty
    # field must come through as a marker of its own to stay an empty string.
    strings = {
        f.name: F.when(F.col(f.name) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(f.name))
        for f in RECIPES_SCHEMA.fields
        if isinstance(f.dataType, StringType)
    }
    return raw.withColumns(strings)


def write_recipe_csv(df: DataFrame, path: str, rows_per_file: int = CSV_ROWS_PER_FILE) -> None:
    """Write recipes in the export's CSV dialect (see ``read_recipe_csv``), in files that one task each can read back."""
    (
        df.withColumnRenamed("_c0", "")
        .write.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", "false")
        .option("escapeQuotes", "true")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .option("maxRecordsPerFile", rows_per_file)
        .mode("errorifexists")
        .csv(path)
    )
