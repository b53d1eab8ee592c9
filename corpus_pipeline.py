"""From raw documents to token files: the stages of a training corpus.

Each stage takes (spark, docs, tables folder) and returns a DataFrame.  All but the
last return the columns of ``documents``, so a stage works on what the ones before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.llm import decontaminate, language, mixing, queries, simhash, token_files
from mise.session import materialize, new_run_dir, scratch_tables
from mise.sources.recipes import table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, stored so that the numbers stay, since ids may repeat or be null."""
    return materialize(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")), "numbered")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give documents without a language label the language recognised in their text.

    Documents without a recognisable language, that is without text or a letter
    in it, are dropped.  Learns from the labels of the documents themselves.  If
    none has one, nothing can be recognised and the others stay without a label.
    """
    has_letter = F.col("text").rlike(r"\p{L}")
    if docs.where(F.col("lang").isNotNull() & has_letter).isEmpty():
        return docs.where(has_letter).select(*COLUMNS)
    model = language.learn_languages(docs.withColumn("row", F.monotonically_increasing_id()), "row", "text", "lang")
    # Each document goes along whole in place of an id, so nothing has to be joined back.
    whole = docs.select(F.struct(*COLUMNS).alias("doc"), "text")
    found = language.identify(whole, "doc", "text", model).where(F.col("lang_pred") != language.UNKNOWN)
    return found.select("doc.*", "lang_pred").withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    rows = _numbered(docs)
    groups = simhash.near_duplicate_groups(rows, "row", "text", queries.SHINGLE_WORDS, queries.MAX_BITS)
    extra = groups.where("doc != component_id").select(F.col("doc").alias("row"))
    return rows.join(extra, "row", "left_anti").select(*COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    found = materialize(decontaminate.benchmark_matches(docs, "doc_id", "text", benchmark, "item_id", "text"), "leaks")
    return decontaminate.without_benchmark(docs, "doc_id", "text", found).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Choose documents so that domains, languages and sources follow their weights.

    A document that the mix uses in several epochs comes back as often.
    """
    return mixing.mix(docs, "doc_id", "text", queries.mix_levels(), queries.MIX_WEIGHTS, queries.MIX_SHARE, tokens=queries.token_counts(spark)).select(*COLUMNS)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the corpus as token files; returns each document's file, place and length in them."""
    out_dir = new_run_dir(spark, "corpus-tokens")
    index = token_files.write_token_files(docs, "doc_id", "text", queries.tokenizer_file(), out_dir)
    return index.withColumnRenamed("doc", "doc_id").withColumn("folder", F.lit(out_dir))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each one's result stored before the next reads it.

    Tables that a stage needs only on its way are deleted when its result is stored.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        result = new_run_dir(spark, name)
        with scratch_tables(spark):
            stage(spark, docs, tables_dir).write.parquet(result)
        docs = spark.read.parquet(result)
    return docs
