"""Jobs that read, parse and profile the recipe export.

Each job takes a session and the folder holding the tables, and returns a
DataFrame; nothing is collected.  Parsing is the same column expression in
every job, so Catalyst prunes each scan to the columns the job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.functions.lists import content_key, letter_words, parsed_table_sql
from mise.operators import profile
from mise.operators.records import explode_tokens, labelled_records, with_tokens
from mise.sources.recipes import read_recipes, read_unlabelled, read_uploads

COMMON_PAIR_RECIPES = 10


def scan_recipes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled export as stored, read with its declared schema."""
    return read_recipes(spark, tables_dir)


def parse_ingredient_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``_c0, tokens, malformed`` for every row of the export."""
    return with_tokens(read_recipes(spark, tables_dir)).select("_c0", "tokens", "malformed")


def malformed_ingredient_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine report over the export, the unlabelled recipes and the upload feed.

    Redelivered uploads repeat a whole row, so the feed is reduced to one row
    per ``upload_id`` before reporting.
    """
    uploads = read_uploads(spark, tables_dir).dropDuplicates(["upload_id"])
    sources = [
        ("recipes", read_recipes(spark, tables_dir).select(F.col("_c0").alias("row_key"), "ingredients")),
        ("unlabelled_recipes", read_unlabelled(spark, tables_dir).select(F.col("_c0").alias("row_key"), "ingredients")),
        ("recipe_uploads", uploads.select(F.col("upload_id").alias("row_key"), "ingredients")),
    ]
    report = None
    for name, df in sources:
        bad = with_tokens(df).where(F.col("status").isin("null", "malformed"))
        bad = bad.select(F.lit(name).alias("source"), "row_key", F.col("status").alias("reason"), "ingredients")
        report = bad if report is None else report.unionByName(bad)
    return report


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``_c0, words``: lower-case letter runs of the raw text, escapes left as written."""
    return read_recipes(spark, tables_dir).select("_c0", letter_words(F.col("ingredients")).alias("words"))


def explode_ingredients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence with its position and the recipe's columns."""
    parsed = with_tokens(read_recipes(spark, tables_dir))
    exploded = explode_tokens(parsed.select("_c0", "id", "cuisine", "tokens"))
    return exploded.select("_c0", F.col("position").cast("int"), "id", "cuisine", "ingredient")


def ingredient_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingredient pairs that appear together in at least ten recipes."""
    return profile.pairs_in_lists(with_tokens(read_recipes(spark, tables_dir)), COMMON_PAIR_RECIPES)


def canonical_ingredient_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``_c0, content_key``: sorted tokens, repeats kept."""
    parsed = with_tokens(read_recipes(spark, tables_dir))
    return parsed.select("_c0", content_key(F.col("tokens")).alias("content_key"))


def repeated_recipe_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids found in two or more export rows, and whether those rows disagree.

    Two-level aggregation: (id, cuisine, ingredients) first, then id, so a hot
    id is pre-aggregated within each task.
    """
    recipes = read_recipes(spark, tables_dir)
    versions = recipes.groupBy("id", "cuisine", "ingredients").agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("id").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.array_sort(F.collect_set("cuisine")).alias("cuisines"),
    )
    return per_id.where(F.col("rows") > 1).select(
        "id", F.col("rows").cast("bigint"), F.col("distinct_versions").cast("bigint"), "cuisines"
    )


def profile_top_ingredients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most frequent ingredients, their share of occurrences and of recipes."""
    return profile.top_tokens(with_tokens(read_recipes(spark, tables_dir)), 20)


def profile_cuisines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recipes and percentage per cuisine value, ranked; null cuisine last."""
    return profile.class_profile(read_recipes(spark, tables_dir).select("cuisine"))


def ingredient_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and containing recipes of every ingredient."""
    return profile.token_counts(with_tokens(read_recipes(spark, tables_dir)))


def ingredient_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ingredients in a stable frequency order with their share of occurrences."""
    return profile.token_rank(with_tokens(read_recipes(spark, tables_dir)))


def vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ingredients, all occurrences and all rows of the export."""
    return profile.vocabulary_size(with_tokens(read_recipes(spark, tables_dir)))


def distinct_cuisines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class values in ascending order with their label index."""
    return profile.distinct_classes(read_recipes(spark, tables_dir).select("cuisine"))


def ingredients_by_cuisine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (cuisine, ingredient): occurrences, recipes and share of the cuisine's recipes."""
    return profile.tokens_by_class(labelled_records(read_recipes(spark, tables_dir)))


def top_ingredients_per_cuisine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent ingredients of each cuisine."""
    return profile.top_tokens_per_class(labelled_records(read_recipes(spark, tables_dir)), 10)


def list_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cuisine: recipes, empty lists and the spread of list lengths."""
    return profile.list_length_profile(labelled_records(read_recipes(spark, tables_dir)))


def cuisine_size_per_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with the size of its cuisine."""
    records = read_recipes(spark, tables_dir).where(F.col("cuisine").isNotNull())
    return profile.class_size_per_row(records.select("_c0", "id", "cuisine")).select(
        "_c0", "id", "cuisine", "cuisine_count"
    )


def cuisine_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with its inverse-frequency weight ``N / (K * n_c)``."""
    records = read_recipes(spark, tables_dir).where(F.col("cuisine").isNotNull())
    return profile.class_weights(records.select("_c0", "cuisine")).select("_c0", "cuisine", "weight")


# --- DuckDB SQL stating the same results, used by the tests as oracles -----------------

PARSED_RECIPES = parsed_table_sql("recipes", "_c0, id, cuisine, ingredients")
_OCCURRENCES = f"""(SELECT _c0, cuisine, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS position,
    id, unnest(tokens) AS ingredient FROM {PARSED_RECIPES})"""

SCAN_RECIPES_SQL = "SELECT _c0, id, cuisine, ingredients FROM recipes"

PARSE_INGREDIENT_LISTS_SQL = f"SELECT _c0, tokens, malformed FROM {PARSED_RECIPES}"

MALFORMED_INGREDIENT_LISTS_SQL = f"""
SELECT 'recipes' AS source, _c0 AS row_key, status AS reason, ingredients
FROM {PARSED_RECIPES} WHERE status IN ('null', 'malformed')
UNION ALL
SELECT 'unlabelled_recipes', _c0, status, ingredients
FROM {parsed_table_sql("unlabelled_recipes", "_c0, ingredients")} WHERE status IN ('null', 'malformed')
UNION ALL
SELECT 'recipe_uploads', upload_id, status, ingredients
FROM {parsed_table_sql("(SELECT DISTINCT upload_id, ingredients FROM recipe_uploads)", "upload_id, ingredients")}
WHERE status IN ('null', 'malformed')
"""

TOKENIZE_WORDS_SQL = r"""
SELECT _c0, coalesce(regexp_extract_all(lower(ingredients), '\p{L}+'), []::VARCHAR[]) AS words FROM recipes
"""

EXPLODE_INGREDIENTS_SQL = f"SELECT _c0, position, id, cuisine, ingredient FROM {_OCCURRENCES}"

CANONICAL_INGREDIENT_LISTS_SQL = f"SELECT _c0, list_sort(tokens) AS content_key FROM {PARSED_RECIPES}"

INGREDIENT_COOCCURRENCE_SQL = f"""
SELECT a, b, count(*) AS recipes FROM (
  SELECT a, unnest(items) AS b FROM (
    SELECT items, unnest(items) AS a FROM (SELECT list_distinct(tokens) AS items FROM {PARSED_RECIPES})))
WHERE a < b GROUP BY a, b HAVING count(*) >= {COMMON_PAIR_RECIPES}
"""

REPEATED_RECIPE_IDS_SQL = """
SELECT id, count(*) AS rows, count(DISTINCT row(cuisine, ingredients)) AS distinct_versions,
       list_sort(list_distinct(list(cuisine))) AS cuisines
FROM recipes GROUP BY id HAVING count(*) > 1
"""

INGREDIENT_COUNTS_SQL = f"""
SELECT ingredient, count(*) AS occurrences, count(DISTINCT _c0) AS recipes FROM {_OCCURRENCES} GROUP BY ingredient
"""

INGREDIENT_RANK_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, ingredient) AS BIGINT) AS rank, ingredient,
       count(*) AS occurrences, 100.0 * count(*) / sum(count(*)) OVER () AS percent_count
FROM {_OCCURRENCES} GROUP BY ingredient
"""

VOCABULARY_SIZE_SQL = f"""
SELECT (SELECT count(DISTINCT ingredient) FROM {_OCCURRENCES}) AS vocabulary,
       (SELECT count(*) FROM {_OCCURRENCES}) AS occurrences,
       (SELECT count(*) FROM recipes) AS recipes
"""

PROFILE_TOP_INGREDIENTS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, ingredient) AS INTEGER) AS rank, ingredient,
         count(*) AS occurrences,
         100.0 * count(*) / (SELECT count(*) FROM {_OCCURRENCES}) AS percent_count,
         100.0 * count(DISTINCT _c0) / (SELECT count(*) FROM recipes) AS record_percent
  FROM {_OCCURRENCES} GROUP BY ingredient
) WHERE rank <= 20
"""

PROFILE_CUISINES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, cuisine ASC NULLS LAST) AS INTEGER) AS rank, cuisine,
       count(*) AS recipes, 100.0 * count(*) / sum(count(*)) OVER () AS percent_count
FROM recipes GROUP BY cuisine
"""

DISTINCT_CUISINES_SQL = """
SELECT cuisine, CAST(row_number() OVER (ORDER BY cuisine) - 1 AS INTEGER) AS position,
       CAST(row_number() OVER (ORDER BY count(*) DESC, cuisine) - 1 AS INTEGER) AS label_index
FROM recipes WHERE cuisine IS NOT NULL GROUP BY cuisine
"""

INGREDIENTS_BY_CUISINE_SQL = f"""
SELECT o.cuisine, ingredient, count(*) AS occurrences, count(DISTINCT _c0) AS recipes,
       100.0 * count(DISTINCT _c0) / any_value(s.n) AS share_of_cuisine
FROM {_OCCURRENCES} o
JOIN (SELECT cuisine, count(*) AS n FROM recipes WHERE cuisine IS NOT NULL GROUP BY cuisine) s ON o.cuisine = s.cuisine
GROUP BY o.cuisine, ingredient
"""

TOP_INGREDIENTS_PER_CUISINE_SQL = f"""
SELECT * FROM (
  SELECT cuisine, CAST(row_number() OVER (PARTITION BY cuisine ORDER BY count(*) DESC, ingredient) AS INTEGER) AS rank,
         ingredient, count(*) AS occurrences
  FROM {_OCCURRENCES} WHERE cuisine IS NOT NULL GROUP BY cuisine, ingredient
) WHERE rank <= 10
"""

LIST_LENGTH_PROFILE_SQL = f"""
SELECT cuisine, count(*) AS recipes, count(*) FILTER (WHERE len(tokens) = 0) AS empty,
       CAST(min(len(tokens)) AS INTEGER) AS min_items, CAST(max(len(tokens)) AS INTEGER) AS max_items,
       avg(len(tokens)) AS avg_items, CAST(quantile_disc(len(tokens), 0.5) AS INTEGER) AS median_items
FROM {PARSED_RECIPES} WHERE cuisine IS NOT NULL GROUP BY cuisine
"""

CUISINE_SIZE_PER_ROW_SQL = """
SELECT _c0, id, cuisine, count(*) OVER (PARTITION BY cuisine) AS cuisine_count FROM recipes WHERE cuisine IS NOT NULL
"""

CUISINE_WEIGHTS_SQL = """
SELECT _c0, cuisine,
       count(*) OVER () / ((SELECT count(DISTINCT cuisine) FROM recipes) * count(*) OVER (PARTITION BY cuisine)) AS weight
FROM recipes WHERE cuisine IS NOT NULL
"""
