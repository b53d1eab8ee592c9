"""Declared-schema reads and the CSV round trip."""

import os
import tempfile

import pytest

from mise.sources.recipes import RECIPES_SCHEMA, SchemaMismatch, read_recipe_csv, read_recipes, read_table, write_recipe_csv


def test_declared_schema_and_mismatch(spark, small_tables):
    df = read_recipes(spark, small_tables)
    assert df.schema == RECIPES_SCHEMA
    with pytest.raises(SchemaMismatch):
        read_table(spark, os.path.join(small_tables, "recipe_uploads.parquet"), RECIPES_SCHEMA)


def test_csv_round_trip_is_identity(spark, odd_tables):
    recipes = read_recipes(spark, odd_tables)
    # Made-up rows with the awkward characters a CSV export must carry.
    extra = spark.createDataFrame(
        [
            (10**9, 1, "italian ", "['a, b', \"it's\"]\t"),
            (10**9 + 1, 2, "", '[\'say "hi"\', \'x\\\\y\']'),
            (10**9 + 2, 3, None, "['line\nbreak']"),
            (10**9 + 3, None, " ", None),
        ],
        RECIPES_SCHEMA,
    )
    source = recipes.unionByName(extra)
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "export")
    write_recipe_csv(source, folder)
    back = read_recipe_csv(spark, folder)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == sorted(
        map(tuple, source.collect()), key=lambda r: r[0]
    )


def test_one_large_csv_file_is_read_by_many_tasks(spark, tmp_path):
    rows = [f"{i},{i * 2},greek,\"['olives', 'say \"\"hi\"\"']\"" for i in range(2000)]
    path = tmp_path / "export.csv"
    path.write_text("\n".join([",id,cuisine,ingredients", *rows]) + "\n", encoding="utf-8")
    whole = read_recipe_csv(spark, str(path))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        split = read_recipe_csv(spark, str(path), line_breaks=False)
        assert split.rdd.getNumPartitions() > 4 and whole.rdd.getNumPartitions() == 1
        assert sorted(map(tuple, split.collect())) == sorted(map(tuple, whole.collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert whole.count() == 2000 and whole.first()["ingredients"] == "['olives', 'say \"hi\"']"


def test_csv_exports_come_in_files_of_bounded_size(spark, tmp_path):
    recipes = spark.range(0, 1000, 1, 1).selectExpr("id as _c0", "id", "'thai' as cuisine", "'[]' as ingredients")
    write_recipe_csv(recipes, str(tmp_path / "export"), rows_per_file=300)
    assert len(list((tmp_path / "export").glob("*.csv"))) == 4
    assert read_recipe_csv(spark, str(tmp_path / "export")).count() == 1000
