"""Bounded samples of labelled rows to learn from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DRAWS = 1 << 63


def highest_draw(rows: int, wanted: int) -> int:
    """The highest of 2^63 equally likely draws that lets about ``wanted`` of ``rows`` rows in."""
    return _DRAWS * min(rows, wanted) // max(1, rows) - 1


def in_sample(group: Column, sizes: dict, wanted: int, *key: Column) -> Column:
    """Whether a row is drawn, so that about ``wanted`` rows of each group are.

    ``sizes`` has the number of rows of every group.  The draw is a hash of ``key``,
    so it is the same in every run.
    """
    highest = F.create_map(*[x for k, n in sizes.items() for x in (F.lit(k), F.lit(highest_draw(n, wanted)).cast("bigint"))])
    return F.shiftrightunsigned(F.xxhash64(*key), 1) <= F.element_at(highest, group)
