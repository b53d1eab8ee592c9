"""Hashed term frequencies, IDF and TF-IDF in long form ``(doc, bucket, value)``.

MLlib's ``HashingTF`` gives each token its bucket.  Its sparse vectors are spread
into rows, so a recipe contributes one row per non-empty bucket at any width,
never a dense vector, and any table of tokens can be hashed without a dictionary.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.operators.joins import join_checked


def term_vectors_by_width(docs: DataFrame, widths: list[int], doc_cols: list[str]) -> DataFrame:
    """``doc columns, width_index, terms``: each doc once per width, ``terms`` being ``struct(indices, values)`` of its tokens."""
    hashed = docs.select(*doc_cols, F.coalesce("tokens", F.array().cast("array<string>")).alias("_tokens"))
    for i, width in enumerate(widths):
        hashed = HashingTF(inputCol="_tokens", outputCol=f"_tf{i}", numFeatures=width).transform(hashed)
    vectors = F.array(*[F.unwrap_udt(f"_tf{i}") for i in range(len(widths))])
    return hashed.select(*doc_cols, F.posexplode(vectors).alias("width_index", "_tf")).select(
        *doc_cols, "width_index", F.struct("_tf.indices", "_tf.values").alias("terms")
    )


def term_frequencies_by_width(docs: DataFrame, widths: list[int], doc_cols: list[str]) -> DataFrame:
    """``doc columns, width_index, bucket, tf``: tokens of each doc per non-empty bucket, for every width.

    For a single width, docs may bring their ``terms`` instead of tokens.
    """
    if "terms" in docs.columns and len(widths) == 1:
        vectors = docs.select(*doc_cols, F.lit(0).alias("width_index"), "terms")
    else:
        vectors = term_vectors_by_width(docs, widths, doc_cols)
    return vectors.select(
        *doc_cols, "width_index", F.inline(F.arrays_zip("terms.indices", "terms.values")).alias("bucket", "tf")
    )


def term_frequencies(docs: DataFrame, num_features: int, doc_col: str = "_c0") -> DataFrame:
    """``doc, bucket, tf``: tokens of each doc per bucket, only non-zero buckets."""
    return term_frequencies_by_width(docs, [num_features], [doc_col]).drop("width_index")


def document_frequencies(tf: DataFrame) -> DataFrame:
    """``bucket, doc_freq``: documents with at least one token in each non-empty bucket."""
    return tf.groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq"))


def idf_table(
    spark: SparkSession, tf: DataFrame, num_documents, num_features: int, dense: bool = True
) -> DataFrame:
    """``bucket, doc_freq, idf`` with ``idf = ln((N + 1) / (df + 1))``.

    ``num_documents`` is an int or a scalar column.  With ``dense`` every bucket
    0..D-1 gets a row (an unseen bucket has ``ln(N + 1)``); otherwise only
    non-empty buckets appear.
    """
    df = document_frequencies(tf)
    if dense:
        df = spark.range(num_features).select(F.col("id").cast("int").alias("bucket")).join(
            df, "bucket", "left"
        )
    n = num_documents if not isinstance(num_documents, int) else F.lit(num_documents)
    doc_freq = F.coalesce(F.col("doc_freq"), F.lit(0)).cast("bigint")
    return df.select(
        "bucket",
        doc_freq.alias("doc_freq"),
        F.log((n + F.lit(1.0)) / (doc_freq + F.lit(1.0))).alias("idf"),
    )


def tf_idf(tf: DataFrame, idf: DataFrame, doc_col: str = "_c0", unseen_idf=None) -> DataFrame:
    """``doc, bucket, tf, value`` with ``value = tf * idf``; no length normalisation.

    A bucket missing from ``idf`` (never seen when the IDF was learned) takes
    ``unseen_idf``, which is ``ln(N + 1)`` for an IDF learned on N documents.
    """
    weights = idf.select("bucket", "idf")
    joined = join_checked(tf, weights, "bucket", "left")
    weight = F.col("idf") if unseen_idf is None else F.coalesce(F.col("idf"), unseen_idf)
    keep = [c for c in tf.columns if c not in ("bucket", "tf")]
    return joined.select(*keep, "bucket", "tf", (F.col("tf") * weight).alias("value"))


def scale_to_unit_variance(values: DataFrame, num_documents, doc_col: str = "_c0") -> DataFrame:
    """Divide each value by its bucket's sample standard deviation over all documents.

    Missing entries count as zeros, so the sums over non-zero entries suffice.
    A bucket with zero deviation scales to 0.  There is no centring, so zero
    entries stay zero and the result stays sparse.
    """
    n = num_documents if not isinstance(num_documents, int) else F.lit(num_documents)
    moments = values.groupBy("bucket").agg(
        F.sum("value").alias("_s1"), F.sum(F.col("value") * F.col("value")).alias("_s2")
    )
    variance = (F.col("_s2") - F.col("_s1") * F.col("_s1") / n) / (n - F.lit(1))
    moments = moments.select(
        "bucket", F.sqrt(F.greatest(variance, F.lit(0.0))).alias("_sd")
    )
    joined = join_checked(values, moments, "bucket", "inner")
    scaled = F.when(F.col("_sd") > 0, F.col("value") / F.col("_sd")).otherwise(F.lit(0.0))
    return joined.select(doc_col, "bucket", scaled.alias("scaled"))
