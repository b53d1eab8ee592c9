"""Numbers of tokens, for budgets."""

from __future__ import annotations

import base64
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# How the vocabulary parts a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_tokens(spark: SparkSession, text: Column, ranks_file: str) -> Column:
    """Tokens in each whole text, 0 for null, by a vocabulary of base64 tokens and ranks.

    ``ranks_file`` is read once, on the driver.
    """
    with open(ranks_file, "rb") as f:
        ranks = spark.sparkContext.broadcast({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)})

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import tiktoken

        # Large, so it lives no longer than the task.
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        for texts in batches:
            yield pa.array([len(encoding.encode_ordinary(x.as_py() or "")) for x in texts], pa.int64())

    return F.arrow_udf(count, "bigint")(text)
