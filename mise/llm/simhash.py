"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is a 64-bit majority vote over the hashes of a text's word
shingles, so texts that share most shingles differ in few bits.  Finding all
pairs within a few bits uses the generalised pigeonhole principle: split the
bits into parts and give part ``i`` a threshold ``t_i`` so that the sum of
``t_i + 1`` is one more than the distance.  Two fingerprints within the distance
then agree on at least one part up to its threshold, whatever the bits are.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mise.llm.components import connected_components
from mise.session import materialize

BITS = 64
HASH_SEED = 42
# Hashes turned into bit votes at a time, which bounds the memory for a very long text.
_VOTES_AT_ONCE = 1 << 16
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

# Workers get these functions with the task and need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def simhash(text: str | None, shingle_words: int) -> int:
    """The unsigned 64-bit fingerprint of a text; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text with fewer words than a shingle has one shingle, all its words.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(spaces + 1).tolist()]
    ends = [*spaces.tolist(), len(joined)][min(shingle_words, len(words)) - 1 :]
    votes = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_digest
    for at in range(0, len(ends), _VOTES_AT_ONCE):
        part = slice(at, at + _VOTES_AT_ONCE)
        hashes = b"".join([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[part], ends[part])])
        votes += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(ends)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``(doc, fingerprint)`` for every row: its BIGINT id and its fingerprint as a signed BIGINT."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc", "fingerprint"])

    rows = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("doc"), F.col(f"`{text_col}`").alias("text"))
    return rows.mapInArrow(of_batches, "doc bigint, fingerprint bigint")


def signed(value: int) -> int:
    """An unsigned 64-bit number as the BIGINT with the same bits."""
    return value - (1 << BITS) if value >> (BITS - 1) else value


def ball(width: int, radius: int) -> int:
    """How many values differ from a given one of ``width`` bits in at most ``radius`` bits."""
    return sum(comb(width, r) for r in range(radius + 1))


def flips(bits: list[int], radius: int) -> list[int]:
    """All 64-bit masks that flip at most ``radius`` of ``bits``."""
    return [sum(1 << b for b in some) for r in range(radius + 1) for some in combinations(bits, r)]


def bit_correlations(prints: DataFrame) -> np.ndarray:
    """Absolute correlation of each pair of bits over all fingerprints (64 x 64).

    Every task adds up one matrix of joint counts for its rows, and Spark adds
    those, so only 64 x 64 sums reach the driver.
    """

    def joint_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for at in range(0, len(values), _VOTES_AT_ONCE):
                some = values[at : at + _VOTES_AT_ONCE].astype("<i8").view(np.uint8).reshape(-1, 8)
                bits = np.unpackbits(some, axis=1, bitorder="little").astype(np.float32)
                both += bits.T @ bits
        cells = [pa.array(np.arange(BITS * BITS)), pa.array(both.ravel().astype(np.int64))]
        yield pa.RecordBatch.from_arrays(cells, ["cell", "n"])

    sums = prints.select("fingerprint").mapInArrow(joint_counts, "cell bigint, n bigint")
    joint = np.zeros(BITS * BITS)
    for cell, n in sums.groupBy("cell").agg(F.sum("n")).collect():
        joint[cell] = n
    joint = joint.reshape(BITS, BITS) / max(1, prints.count())
    mean = np.diag(joint)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    return np.abs(joint - np.outer(mean, mean)) / np.outer(spread, spread)


def group_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` groups of nearly equal size, correlated bits together.

    Bits that move together tell little apart from each other.  Kept in one
    part, they spoil only that part, and the thresholds can avoid it.
    """
    left, groups = set(range(BITS)), []
    for k in range(parts):
        room = len(left) // (parts - k)
        first = max(sorted(left), key=lambda b: sum(correlation[b, c] for c in left if c != b))
        group = [first]
        left.remove(first)
        while len(group) < room:
            best = max(sorted(left), key=lambda b: correlation[b, group].mean())
            group.append(best)
            left.remove(best)
        groups.append(sorted(group))
    return groups


def allocate(costs: list[list[float]], distance: int) -> list[int]:
    """Thresholds ``t_i >= -1`` (-1: unused) of least total cost whose ``t_i + 1`` add up to ``distance + 1``.

    ``costs[i][t]`` is the expected work of part ``i`` at threshold ``t``.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        best_next: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for more in range(distance + 2 - used):
                total = cost + (part[more - 1] if more else 0.0)
                if used + more not in best_next or total < best_next[used + more][0]:
                    best_next[used + more] = (total, [*chosen, more - 1])
        best = best_next
    return best[distance + 1][1]


def plan_parts(prints: DataFrame, distance: int) -> list[tuple[list[int], int]]:
    """The parts to probe, ``(bits, threshold)``, for distinct ``prints``.

    The number of parts follows from the number of fingerprints, as for evenly
    spread bits.  The thresholds come from the pairs that share each part's
    value, counted over all fingerprints.
    """
    n = max(1, prints.count())

    def work(width: int, threshold: int, pairs: float) -> float:
        """Rows to move and pairs to compare, the latter a tenth of the work of the former."""
        return ball(width, threshold) * (n + pairs / 10)

    def even_work(parts: int) -> float:
        width = BITS // parts
        row = [work(width, t, n * n / 2.0**width) for t in range(distance + 1)]
        return sum(row[t] for t in allocate([row] * parts, distance) if t >= 0)

    parts = min(range(2, distance + 2), key=even_work) if distance else 1
    groups = group_bits(bit_correlations(prints), parts)
    masks = [signed(sum(1 << b for b in bits)) for bits in groups]
    values = prints.select(F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])))
    shared = values.groupBy("pos", "col").count().groupBy("pos").agg(F.sum(F.col("count").cast("double") ** 2).alias("pairs"))
    pairs = {r["pos"]: r["pairs"] for r in shared.collect()}
    costs = [[work(len(b), t, pairs.get(i, 0.0)) for t in range(distance + 1)] for i, b in enumerate(groups)]
    return [(b, t) for b, t in zip(groups, allocate(costs, distance)) if t >= 0]


def part_values(fingerprint: Column, parts: list[tuple[list[int], int]], probe: bool) -> Column:
    """Array of ``(part, value)``: each part's own bits, and with ``probe`` all values within its threshold."""
    keys = [
        F.struct(F.lit(i).alias("part"), F.lit(signed(sum(1 << b for b in bits))).alias("mask"), F.lit(signed(flip)).alias("flip"))
        for i, (bits, threshold) in enumerate(parts)
        for flip in (flips(bits, threshold) if probe else [0])
    ]
    return F.transform(
        F.array(*keys),
        lambda k: F.struct(k["part"].alias("part"), fingerprint.bitwiseAND(k["mask"]).bitwiseXOR(k["flip"]).alias("value")),
    )


def links_within(prints: DataFrame, distance: int) -> DataFrame:
    """All pairs ``(a, b)``, ``a < b``, of distinct ``prints`` that differ in at most ``distance`` bits."""
    parts = plan_parts(prints, distance)
    stored = prints.select(F.col("fingerprint").alias("a"), F.inline(part_values(F.col("fingerprint"), parts, False)))
    probes = prints.select(F.col("fingerprint").alias("b"), F.inline(part_values(F.col("fingerprint"), parts, True)))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    return probes.join(stored, (probes.part == stored.part) & (probes.value == stored.value) & near).select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_distance: int) -> DataFrame:
    """Every document's fingerprint and group: ``(doc, fingerprint, component_id)``.

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` bits.  ``component_id`` is the smallest id that links lead
    to, the document's own included.  One row comes back for each input row.

    A null text counts as empty; texts without words have fingerprint 0 and are
    linked like any other.  Rows with a null id take part and get their group's
    smallest id, null if it has none.  Other columns are ignored.

    Exact copies share one fingerprint and are linked once, not pair by pair.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc").alias("first_doc")), "distinct-fingerprints")
    roots = connected_components(links_within(distinct.select("fingerprint"), max_distance))
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root")
    )
    firsts = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    groups = rooted.join(firsts, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc", "fingerprint", "component_id")
