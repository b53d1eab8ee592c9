"""Versions of recipes over time, and one spelling for every word."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from mise.operators import standardise, uploads
from mise.plans import feed
from mise.sources.recipes import read_recipes, read_uploads
from test_feed import T0, _feed, _upload


def _made_up_history(spark):
    recipes = spark.createDataFrame([(0, 1, "old", None), (5, 1, "new", "[]"), (2, 9, None, "['z']")], "_c0 long, id long, cuisine string, ingredients string")
    # Recipe 1 holds most uploads, so that it reaches over several ranges; two of them come at the same instant.
    rows = [_upload(100 + i, 1, f"c{i}", (i * 7) % 50) for i in range(60)] + [_upload(10, 3, "x", 2), _upload(11, 3, None, 2)]
    return recipes, rows


def test_versions_of_a_hot_recipe_follow_each_other(spark):
    recipes, rows = _made_up_history(spark)
    found = uploads.recipe_history(recipes, _feed(spark, rows + rows[:9])).collect()
    for recipe in (1, 3, 9):
        expected = sorted((r for r in rows if r[1] == recipe), key=lambda r: (r[4], r[0]))
        expected = [(r[0], r[2], r[4]) for r in expected]
        if recipe != 3:
            expected.insert(0, (None, "new" if recipe == 1 else None, None))
        versions = sorted((r for r in found if r.id == recipe), key=lambda r: r.version)
        assert [r.version for r in versions] == list(range(1, len(expected) + 1))
        assert [(r.upload_id, r.cuisine, r.valid_from) for r in versions] == expected
        assert [r.valid_to for r in versions] == [e[2] for e in expected[1:]] + [None]


def test_the_table_as_of_a_moment_holds_what_was_uploaded_by_then(spark):
    recipes, rows = _made_up_history(spark)
    history = uploads.recipe_history(recipes, _feed(spark, rows))
    for hours in (-1, 2, 20, 1000):
        moment = T0 + dt.timedelta(hours=hours)
        merged = uploads.merge_uploads(uploads.export_table(recipes), _feed(spark, rows).where(F.col("event_time") <= F.lit(moment)))
        found = uploads.recipes_as_of(history, F.lit(moment))
        assert sorted(map(repr, found.collect())) == sorted(map(repr, merged.collect()))


def test_history_of_empty_tables_is_empty(spark, small_tables):
    none = read_recipes(spark, small_tables).limit(0), read_uploads(spark, small_tables).limit(0)
    assert uploads.recipe_history(*none).collect() == []


@pytest.mark.parametrize("text, form", [
    ("Italian ", "italian"),
    ("\tOlive\xa0 Oil ", "olive oil"),
    ("ﬁsh Ｓauce", "fish sauce"),
    ("jalapeño", "jalapeño"),
    ("H̱", "ẖ"),
    ("a\x1fb", "a\x1fb"),
    ("　", ""),
])
def test_standard_form(text, form):
    assert standardise.standard_form(text) == form == standardise.standard_form(form)


def test_spellings_are_merged_and_counted(spark):
    rows = spark.createDataFrame(
        [(1, "Thai ", r"['Fish\xa0Sauce', 'ﬁsh sauce', ' ', 'lime']"), (2, "thai", "['fish sauce', 'fish  sauce']"), (3, " ", None), (4, None, "['cut")],
        "k long, cuisine string, ingredients string",
    )
    found = standardise.standardise_recipes(rows).cache()
    assert [(r.cuisine, r.tokens) for r in found.orderBy("k").collect()] == [
        ("thai", ["fish sauce", "fish sauce", "lime"]), ("thai", ["fish sauce", "fish sauce"]), (None, []), (None, [])
    ]
    merged = {(r.field, r.spelling): (r.standard_form, r.uses) for r in standardise.merged_spellings(found).collect()}
    assert merged == {
        ("cuisine", "Thai "): ("thai", 1),
        ("ingredient", "fish\xa0sauce"): ("fish sauce", 1),
        ("ingredient", "ﬁsh sauce"): ("fish sauce", 1),
        ("ingredient", "fish  sauce"): ("fish sauce", 1),
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_recipe_is_standardised_once(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    found = feed.standardise_recipe_text(spark, tables)
    counts = {r.source: r["count"] for r in found.groupBy("source").count().collect()}
    assert counts["recipes"] == read_recipes(spark, tables).count()
    assert counts["recipe_uploads"] == read_uploads(spark, tables).select("upload_id").distinct().count()
    again = {t for r in found.select(F.explode("tokens").alias("t")).distinct().collect() for t in r}
    assert again and all(standardise.standard_form(t) == t for t in again)
