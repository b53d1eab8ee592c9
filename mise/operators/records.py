"""Parsed recipe records: the shared first step of every job.

A *record* is a labelled row with a non-null class.  A record is *parsed* when
its ingredient text is neither null nor malformed; only parsed records take
part in cleaning, splitting and training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mise.functions.lists import content_key, list_status, parse_item_list


def with_tokens(df: DataFrame, text_col: str = "ingredients") -> DataFrame:
    """Add ``tokens``, ``malformed`` and ``status`` parsed from ``text_col``.

    The parse runs inside a generator (``inline`` of a one-element array).
    Catalyst substitutes a projected expression into every filter and
    projection above it that reads its outputs, which would repeat the regular
    expression work once per use; a generator's output is a fresh attribute,
    so the parse runs exactly once per row.
    """
    parsed = df.select("*", F.inline(F.array(parse_item_list(F.col(text_col)))))
    return parsed.withColumn("status", list_status(F.col(text_col), F.col("tokens"), F.col("malformed")))


def labelled_records(recipes: DataFrame, class_col: str = "cuisine") -> DataFrame:
    """Rows with a non-null class, parsed."""
    return with_tokens(recipes.where(F.col(class_col).isNotNull()))


def parsed_records(recipes: DataFrame, class_col: str = "cuisine") -> DataFrame:
    """Records whose ingredient text parses, with their content key.

    Empty lists are kept: they parse, they just carry no tokens.
    """
    records = labelled_records(recipes, class_col)
    return records.where(F.col("status").isin("ok", "empty")).withColumn(
        "content_key", content_key(F.col("tokens"))
    )


def explode_tokens(df: DataFrame, token_col: str = "tokens", out_col: str = "ingredient") -> DataFrame:
    """One row per token occurrence with its 0-based ``position``.

    ``first`` marks the first occurrence of a token within its row, so that
    counting rows that contain a token needs no second distinct pass.
    """
    exploded = df.select("*", F.posexplode(F.col(token_col)).alias("position", out_col))
    first = F.array_position(F.col(token_col), F.col(out_col)) == F.col("position") + 1
    return exploded.withColumn("first", first)
