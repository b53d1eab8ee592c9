"""Connected components of a link table, as DataFrame joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mise.session import materialize


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``(node, root)``.

    ``links`` has two BIGINT columns; direction, repeats, self links and links
    with a null end do not matter.  A node without a link to another node is
    not in the result, and an empty table gives an empty result.

    Each step hangs a node's larger neighbours, then its smaller ones, on the
    smallest node next to it, until only stars are left.  That takes few steps
    even for long chains.  Every step is a grouped minimum joined back to the
    links, so no node's neighbours are ever gathered in one place, and its
    result is written to the shared folder, which cuts the lineage.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), (a != b).alias("two"))
    edges = materialize(edges.where("two").select("u", "v").distinct(), "links")
    seen = _signature(edges)
    while seen[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.min("v").alias("low"))
        hung = (
            both.join(nearest, "u")
            .where("v > u")
            .select(F.col("v").alias("u"), F.least("u", "low").alias("v"))
            .distinct()
        )
        lowest = hung.groupBy("u").agg(F.min("v").alias("low"))
        again = hung.join(lowest, "u").select(
            F.when(F.col("v") == F.col("low"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("low").alias("v")
        )
        # A node keeps its own link to the lowest neighbour through the row of that neighbour.
        edges = materialize(again.distinct(), "links")
        now = _signature(edges)
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
