"""Benchmark passages inside documents: SimHash windows, block lookup, exact check.

Everything here is a built-in DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mise.llm.simhash import BITS, part_values
from mise.operators.joins import join_checked
from mise.session import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# Texts of similarity 0.8 differ in about 10 of 64 bits, and in more than 17 less
# than once in 250.  Six blocks of 10 or 11 bits: of 17 differing bits, one block has 2 at most.
MAX_BITS = 17
BLOCKS = 6


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits; an empty array for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingle_hashes(words: Column, n: int) -> Column:
    """Hashes of all runs of ``n`` words in order; of all the words if there are fewer; none for no words."""
    hashed = F.transform(F.sequence(F.lit(0), F.size(words) - n), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(n)]))
    whole = F.xxhash64(F.array_join(words, " "))
    return F.when(F.size(words) >= n, hashed).when(F.size(words) > 0, F.array(whole)).otherwise(F.array().cast("array<bigint>"))


def fingerprint_of(hashes: Column) -> Column:
    """SimHash of an array of hashes: each bit is the majority over them, repeats included."""
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(BITS - 1)),
        F.lit(0).cast("bigint"),
        lambda bits, k: F.when(
            F.size(F.filter(hashes, lambda h: F.getbit(h, k) == 1)) * 2 > F.size(hashes),
            bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), k)),
        ).otherwise(bits),
    )


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two non-empty shingle arrays; a shingle weighs as often as it occurs."""

    def times(shingles: Column, s: Column) -> Column:
        return F.size(F.filter(shingles, lambda x: x == s))

    shared = F.aggregate(F.array_distinct(b), F.lit(0), lambda n, s: n + F.least(times(a, s), times(b, s)))
    return shared / (F.size(a) + F.size(b) - shared)


def _blocks() -> list[list[int]]:
    return [list(range(BITS * k // BLOCKS, BITS * (k + 1) // BLOCKS)) for k in range(BLOCKS)]


def _items(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    words = benchmark.select(F.col(f"`{id_col}`").alias("item_id"), words_of(F.col(f"`{text_col}`")).alias("words"))
    items = words.where(F.size("words") > 0).select(
        "item_id", F.size("words").alias("n_words"), shingle_hashes(F.col("words"), SHINGLE_WORDS).alias("item_shingles")
    )
    return items.distinct().withColumn("item_print", fingerprint_of(F.col("item_shingles")))


def _anchors(items: DataFrame) -> DataFrame:
    """Shingles that any similar window must share: ``(hash, at, n_words)``.

    A window of similarity s shares at least that part of an item's shingles, so it
    has one of any 1 - s of them and one more.  Taking those that the fewest
    items have keeps stock phrases from matching everywhere.
    """
    at = items.select("item_id", "n_words", "item_shingles", F.posexplode("item_shingles").alias("at", "hash"))
    known = at.groupBy("hash").agg(F.count_distinct("item_id").alias("items"))
    ranked = at.join(known, "hash").groupBy("item_id", "n_words", "item_shingles").agg(
        F.array_sort(F.collect_list(F.struct("items", "hash", "at"))).alias("rarest")
    )
    needed = F.floor(F.size("rarest") * (1 - MIN_SIMILARITY) + 1e-9).cast("int") + 1
    return ranked.select("n_words", F.inline(F.slice("rarest", F.lit(1), needed))).select("hash", "at", "n_words").distinct()


def benchmark_matches(
    docs: DataFrame, id_col: str, text_col: str, benchmark: DataFrame, item_id_col: str, item_text_col: str
) -> DataFrame:
    """Windows of documents that repeat a benchmark item.

    Returns ``(doc, text_key, item_id, start_word, n_words, bits, similarity)``: one
    row for each document, item and window of the item's length whose five-word
    shingles reach a similarity of 0.8.  ``text_key`` is a hash of the text, for
    joining back where ids repeat or are null.

    Windows are cut only where a document shares one of the shingles that a
    similar window cannot lack, so no similar window goes missing there.  A window
    stays inside its document, and a document shorter than the item is one window.  Each
    gets a SimHash fingerprint, and blocks of its bits are looked up among the
    values near the items' own blocks.  That finds all items of the same length
    within 17 bits, which the exact similarity then confirms.

    Null and empty texts, on either side, match nothing.  An item of fewer than
    five words matches only a document that consists of just these words.
    Repeated rows give one match; other columns are ignored.
    """
    items = materialize(_items(benchmark, item_id_col, item_text_col), "benchmark-items")
    text = F.col(f"`{text_col}`")
    keyed = docs.select(F.col(f"`{id_col}`").alias("doc"), F.xxhash64(text).alias("text_key"), words_of(text).alias("words"))
    # The length is taken before the words are spread, or every shingle's row would carry all words.
    sized = keyed.withColumn("length", F.size("words"))
    hashed = sized.select("doc", "text_key", "length", F.posexplode(shingle_hashes(F.col("words"), SHINGLE_WORDS)).alias("pos", "hash"))
    # A document may begin or end inside an item: the window then moves to the document's edge.
    last = F.greatest(F.col("length") - F.col("n_words"), F.lit(0))
    start = F.least(F.greatest(F.col("pos") - F.col("at"), F.lit(0)), last)
    starts = join_checked(hashed, _anchors(items), "hash").select("doc", "text_key", start.alias("start"), "n_words")
    starts = materialize(starts.distinct(), "benchmark-windows")

    # Only the documents with windows are split into words again.
    texts = docs.select(F.col(f"`{id_col}`").alias("doc"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    same = texts.doc.eqNullSafe(starts.doc) & (texts.text_key == starts.text_key)
    cut = texts.join(starts, same).select(
        starts.doc, starts.text_key, "start", "n_words",
        F.slice(words_of(F.col("text")), F.col("start") + 1, F.col("n_words")).alias("words"),
    )
    windows = materialize(cut.distinct(), "window-words").select(
        "doc", "text_key", "start", "n_words", shingle_hashes(F.col("words"), SHINGLE_WORDS).alias("shingles")
    ).distinct()
    windows = windows.withColumn("print", fingerprint_of(F.col("shingles")))

    parts = [(bits, MAX_BITS // BLOCKS) for bits in _blocks()]
    stored = items.select("*", F.inline(part_values(F.col("item_print"), parts, probe=True)))
    looked_up = windows.select("*", F.inline(part_values(F.col("print"), parts, probe=False)))
    bits = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print")))
    found = looked_up.join(stored, ["n_words", "part", "value"]).where(bits <= MAX_BITS)
    found = found.drop("part", "value").distinct()
    return (
        found.withColumn("similarity", similarity(F.col("shingles"), F.col("item_shingles")))
        .where(F.col("similarity") >= MIN_SIMILARITY)
        .select("doc", "text_key", "item_id", F.col("start").alias("start_word"), "n_words", bits.alias("bits"), "similarity")
    )


def without_benchmark(docs: DataFrame, id_col: str, text_col: str, matches: DataFrame) -> DataFrame:
    """``docs`` without the documents in ``matches``; all other rows and all columns stay as they are."""
    hit = matches.select(F.col("doc").alias("_hit_doc"), F.col("text_key").alias("_hit_key")).distinct()
    same = docs[id_col].eqNullSafe(hit["_hit_doc"]) & (F.xxhash64(docs[text_col]) == hit["_hit_key"])
    return docs.join(hit, same, "left_anti")
