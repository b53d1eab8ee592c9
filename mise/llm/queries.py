"""The operators over a folder of tables, with the settings used in production.

Each function takes a session and the folder, and covers all rows and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.llm import decontaminate, html_text, language, mixing, packing, search, secret_scan, simhash, token_files, toxicity
from mise.llm.token_counts import count_tokens
from mise.session import new_run_dir
from mise.sources.recipes import spread, table_path

SHINGLE_WORDS = 4
MAX_BITS = 4
# Domains by source.  Sources that are not listed are the open web.
REFERENCE_SOURCES = ("src1", "src2", "src3", "src4")
FORUM_SOURCES = ("src5", "src6", "src7")
MIX_WEIGHTS = {
    ("reference",): 3.0,
    ("forum",): 1.0,
    ("web",): 4.0,
    **{(domain, "en"): 3.0 for domain in ("reference", "forum", "web")},
}
# As many tokens as there are: the weights shift them between branches and take none away.
MIX_SHARE = 1.0


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spread(spark.read.parquet(table_path(tables_dir, name)))


def token_counts(spark: SparkSession) -> Column:
    """Tokens in a document's text, by the vocabulary that ``tokenizer_file`` has too."""
    return count_tokens(spark, F.col("text"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a fifth of them is held out from learning, to measure accuracy."""
    docs = read(spark, tables_dir, "documents")
    model = language.learn_languages(docs.where(~_held_out(F.col("doc_id"))), "doc_id", "text", "lang")
    found = language.identify(docs, "doc_id", "text", model)
    return found.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def mix_levels() -> dict[str, Column]:
    """Domain, language and source of a document."""
    source = F.col("source")
    domain = F.when(source.isin(*REFERENCE_SOURCES), "reference").when(source.isin(*FORUM_SOURCES), "forum").otherwise("web")
    return {"domain": domain, "lang": F.col("lang"), "source": source}


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents a training mix takes, how often, and from which branch."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    mixed = mixing.mix(docs, "doc_id", "text", mix_levels(), MIX_WEIGHTS, MIX_SHARE, tokens=token_counts(spark))
    return mixed.select("doc_id", "mix_epoch", "mix_tokens", *[F.get("mix_leaf", i).alias(f"mix_{k}") for i, k in enumerate(mix_levels())])


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, and return each document's place, length and checksum read from them."""
    out_dir = new_run_dir(spark, "token-files")
    token_files.write_token_files(read(spark, tables_dir, "documents"), "doc_id", "text", tokenizer_file(), out_dir)
    return token_files.token_digests(spark, out_dir)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = html_text.extract_text(read(spark, tables_dir, "pages"), "html", ["page_id", "url"])
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    docs = read(spark, tables_dir, "documents")
    model = toxicity.learn_severity(docs, "doc_id", "text", read(spark, tables_dir, "labels"), "doc_id", "toxic")
    return toxicity.score_severity(docs, "doc_id", "text", model)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, from a ledger that this run begins."""
    ledger = new_run_dir(spark, "secret-ledger")
    return secret_scan.span_digests(secret_scan.secrets_by_path(read(spark, tables_dir, "documents"), "doc_id", "text", ledger))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    groups = simhash.near_duplicate_groups(read(spark, tables_dir, "documents"), "doc_id", "text", SHINGLE_WORDS, MAX_BITS)
    return groups.select(F.col("doc").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the item and the place."""
    docs, benchmark = read(spark, tables_dir, "documents"), spark.read.parquet(table_path(tables_dir, "benchmark"))
    found = decontaminate.benchmark_matches(docs, "doc_id", "text", benchmark, "item_id", "text")
    return found.select(F.col("doc").alias("doc_id"), "item_id", "start_word", "n_words", "bits", "similarity").distinct()


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best, by BM25."""
    docs, benchmark = read(spark, tables_dir, "documents"), spark.read.parquet(table_path(tables_dir, "benchmark"))
    found = search.search(docs, "doc_id", "text", benchmark, "item_id", "text")
    return found.select(F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 1024 tokens."""
    packed = packing.pack(read(spark, tables_dir, "documents"), "doc_id", "text", tokenizer_file())
    return packed.select(F.col("doc").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
