"""One spelling for every cuisine and ingredient.

The standard form of a text is its Unicode compatibility form (NFKC) in lower case,
with every run of white space made one space and none at either end.  Accents
stay, so they keep words apart.

Spark has no function for NFKC, so whole Arrow batches go through Python.  There each
distinct text of a batch is standardised once; recipes share most of their words.
"""

from __future__ import annotations

import re
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mise.operators.records import with_tokens

# The characters with the Unicode property White_Space; "\s" would add control characters.
_WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def standard_form(text: str) -> str:
    """The standard form of one text; a text in standard form stays as it is."""
    lowered = unicodedata.normalize("NFKC", text).lower()
    # A small letter may have a composed form that its capital lacks.
    return _WHITE_SPACE.sub(" ", unicodedata.normalize("NFKC", lowered)).strip(" ")


def _standard_texts(texts: pa.Array) -> pa.Array:
    coded = texts.dictionary_encode()
    forms = pa.array([None if t is None else standard_form(t) for t in coded.dictionary.to_pylist()], pa.string())
    return forms.take(coded.indices)


def standard_text(text: Column) -> Column:
    """Standard form of a text column; null stays null."""

    def run(texts: pa.Array) -> pa.Array:
        return _standard_texts(texts)

    return F.arrow_udf(run, "string")(text)


def standard_items(items: Column) -> Column:
    """Standard form of every item of an array column, in place; items may become empty, null gives an empty array."""

    def run(lists: pa.Array) -> pa.Array:
        sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), _standard_texts(lists.flatten()))

    return F.arrow_udf(run, "array<string>")(items)


def standardise_recipes(recipes: DataFrame) -> DataFrame:
    """``recipes`` with ``cuisine`` in standard form and ``tokens``, the standardised items of ``ingredients``.

    ``written_cuisine`` and ``written_items`` (one for each item, before empty ones are dropped
    from ``tokens``) keep the spellings, ``standard_items`` their standard forms.  Blank cuisines
    become null; null and malformed lists have no items.
    """
    parsed = with_tokens(recipes).drop("ingredients", "malformed", "status").withColumnsRenamed({"cuisine": "written_cuisine", "tokens": "written_items"})
    formed = parsed.withColumns({"cuisine": standard_text(F.col("written_cuisine")), "standard_items": standard_items(F.col("written_items"))})
    return formed.withColumns({
        "cuisine": F.when(F.col("cuisine") != "", F.col("cuisine")),
        "tokens": F.filter("standard_items", lambda t: t != ""),
    })


def merged_spellings(standardised: DataFrame) -> DataFrame:
    """``field, spelling, standard_form, uses``: every spelling that differs from its standard form, with its number of uses."""
    pair = lambda field, spelling, form: F.struct(F.lit(field).alias("field"), spelling.alias("spelling"), form.alias("standard_form"))
    items = F.transform(F.arrays_zip("written_items", "standard_items"), lambda x: pair("ingredient", x["written_items"], x["standard_items"]))
    cuisine = F.array(pair("cuisine", F.col("written_cuisine"), F.col("cuisine")))
    found = standardised.select(F.inline(F.concat(items, cuisine)))
    merged = found.where((F.col("standard_form") != "") & (F.col("spelling") != F.col("standard_form")))
    return merged.groupBy("field", "spelling", "standard_form").agg(F.count(F.lit(1)).alias("uses"))
