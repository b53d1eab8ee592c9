"""Ranking helpers that stay distributed.

A ``row_number()`` over an unpartitioned window pulls every row into one
task.  ``global_row_number`` instead range-partitions and sorts the rows,
counts each sorted partition, and adds each partition's offset to the row's
position inside it.  The table of offsets has one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mise.session import materialize

_ROW_BITS = 33


def global_row_number(df: DataFrame, order: list[Column], out_col: str = "rank") -> DataFrame:
    """Add ``out_col`` = 1-based position of each row in ``order`` (no ties, no gaps).

    ``order`` must be a total order over the rows.  The sorted rows are
    written once to the shared folder, so the ids and the partition counts
    come from one materialised sort.
    """
    sorted_rows = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    sorted_rows = materialize(sorted_rows, "sorted")
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")
    offsets = F.broadcast(counts.select("_part", before.alias("_before")))
    position = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    numbered = sorted_rows.withColumn("_part", part).join(offsets, "_part")
    return numbered.withColumn(out_col, F.col("_before") + position + 1).drop("_part", "_before", "_mid")
