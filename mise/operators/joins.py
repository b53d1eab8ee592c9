"""Join helpers that broadcast only a side whose size has been checked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A side is broadcast when the optimizer's estimate of its size is at most this
# many bytes.  Scans of written tables report their (compressed) file sizes.
ESTIMATED_BYTES = 32 * 1024 * 1024
# When the estimate is larger (for example an aggregate over a big input with
# few groups), the side is measured, and broadcast up to this size as text.
MEASURED_BYTES = 128 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's estimate of the size of ``df``'s result, in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``df`` is proven small enough to broadcast."""
    if estimated_bytes(df) <= ESTIMATED_BYTES:
        return True
    measured = df.agg(F.sum(F.octet_length(F.to_json(F.struct(*df.columns))))).first()[0]
    return (measured or 0) <= MEASURED_BYTES


def join_checked(big: DataFrame, small: DataFrame, on: str | list[str] | Column, how: str = "inner") -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only when its size is proven small."""
    return big.join(F.broadcast(small) if fits_broadcast(small) else small, on, how)
