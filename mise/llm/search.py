"""Ranked lexical search the other way round: documents stream past the queries.

There are few items to search for and many documents.  So the index is made of
the items: for each term, the items that hold it.  It is sent to every task, and
each document's term counts run through it once, which gives the document's
score for all items that share a term with it.  A task keeps a heap of the best
documents of each item, and the heaps are merged at the end.

Scores follow BM25 in whole numbers, so they do not depend on the order of
additions.
"""

from __future__ import annotations

import heapq
import math
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Items are indexed in blocks of about this much text, and the documents pass each block once.
BLOCK_BYTES = 8 << 20
# Letters and digits are kept, A-Z in lower case, and so is all that is not ASCII; the rest parts terms.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a whole text, repeats included."""
    return (text or "").encode().translate(_LETTERS).split()


@dataclass
class ItemIndex:
    """The items of a block by term.

    ``starts`` delimits each term's part of ``items`` and ``repeats``: which
    items hold the term, and how often.
    """

    count: int
    terms: dict[bytes, int]
    starts: np.ndarray
    items: np.ndarray
    repeats: np.ndarray

    @staticmethod
    def of(texts: list[str | None]) -> ItemIndex:
        holders: dict[bytes, list[tuple[int, int]]] = {}
        for item, text in enumerate(texts):
            for term, repeats in Counter(terms_of(text)).items():
                holders.setdefault(term, []).append((item, repeats))
        pairs = np.array([pair for held in holders.values() for pair in held], np.int64).reshape(-1, 2)
        starts = np.cumsum([0, *map(len, holders.values())])
        return ItemIndex(len(texts), {term: i for i, term in enumerate(holders)}, starts, pairs[:, 0], pairs[:, 1])

    def scores(self, known: np.ndarray, gains: np.ndarray) -> np.ndarray:
        """Each item's score from the gains of the terms ``known``."""
        sizes = self.starts[known + 1] - self.starts[known]
        at = np.repeat(self.starts[known] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        scores = np.zeros(self.count, np.int64)
        np.add.at(scores, self.items[at], self.repeats[at] * np.repeat(gains, sizes))
        return scores


def search(docs: DataFrame, id_col: str, text_col: str, items: DataFrame, item_col: str, item_text_col: str, best: int = 20) -> DataFrame:
    """The ``best`` documents for each item: ``item, rank, doc, score``, equal scores by ascending id.

    Only documents that share a term with the item are ranked.  Null texts have
    no terms.  Rows with equal or null ids are ranked each on its own, those
    without id last among equals.  An item row that comes twice is answered
    twice.  Other columns are ignored, and empty tables give no rows.
    """
    wanted = items.select(F.col(f"`{item_col}`").alias("item"), F.col(f"`{item_text_col}`").alias("text"))
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    rows = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("doc"), F.col(f"`{text_col}`").alias("text"))
    block = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    return reduce(DataFrame.unionByName, [_search_block(rows, wanted.where(block == i), best) for i in range(blocks)])


def _search_block(docs: DataFrame, items: DataFrame, best: int) -> DataFrame:
    spark, held = docs.sparkSession, items.toArrow()
    index = spark.sparkContext.broadcast(ItemIndex.of(held["text"].to_pylist()))
    terms = len(index.value.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Documents with each term of the index, then documents with any term, then terms.
        found, known = np.zeros(terms + 2, np.int64), index.value.terms
        for batch in batches:
            for text in batch.column(0):
                all_terms = terms_of(text.as_py())
                if all_terms:
                    found[[*map(known.get, known.keys() & set(all_terms)), terms]] += 1
                    found[terms + 1] += len(all_terms)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(terms + 2)), pa.array(found)], ["at", "n"])

    counted = docs.select("text").mapInArrow(count, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(terms + 2, np.int64)
    totals[counted["at"].to_numpy()] = counted["n"].to_numpy()
    *holding, n_docs, n_terms = totals.tolist()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding], np.int64)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, ids = index.value, index.value.terms
        heaps: list[list] = [[] for _ in range(items.count)]
        # The score that a document needs to enter each heap.
        needed = np.ones(items.count, np.int64)
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                all_terms = terms_of(text.as_py())
                counts = Counter(all_terms)
                shared = list(ids.keys() & counts.keys())
                if not shared:
                    continue
                length = 100 - 25 + 25 * len(all_terms) * n_docs // n_terms
                known = np.array([ids[t] for t in shared])
                tf = np.array([counts[t] for t in shared], np.int64)
                scores = items.scores(known, weights[known] * (1_000_000_000 * tf // (1000 * tf + 12 * length)))
                for i in np.flatnonzero(scores >= needed).tolist():
                    entry = (int(scores[i]), doc is not None, -(doc or 0))
                    if len(heaps[i]) < best:
                        heapq.heappush(heaps[i], entry)
                    else:
                        heapq.heappushpop(heaps[i], entry)
                    if len(heaps[i]) == best:
                        needed[i] = heaps[i][0][0]
        kept = [(i, -doc if has_id else None, score) for i, heap in enumerate(heaps) for score, has_id, doc in heap]
        columns = [pa.array([row[c] for row in kept], pa.int64()) for c in range(3)]
        yield pa.RecordBatch.from_arrays(columns, ["at", "doc", "score"])

    heaps = docs.mapInArrow(rank, "at bigint, doc bigint, score bigint")
    order = Window.partitionBy("at").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    merged = heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    names = spark.createDataFrame(held.select(["item"]).append_column("at", pa.array(np.arange(len(held)))))
    return merged.join(F.broadcast(names), "at").select("item", "rank", "doc", "score")
