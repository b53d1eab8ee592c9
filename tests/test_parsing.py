"""List-literal parsing, word tokenizing and content keys."""

import ast

import pytest
from pyspark.sql import functions as F

from mise.functions.lists import content_key, letter_words, parse_item_list
from mise.sources.recipes import read_recipes, read_unlabelled, read_uploads


def literal_eval_parse(text):
    """Brute-force parse with the scripting language's own literal evaluator."""
    if text is None:
        return [], False
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError, MemoryError, RecursionError):
        return [], True
    if not isinstance(value, list) or not all(isinstance(v, str) for v in value):
        return [], True
    return [v.lower() for v in value if v != ""], False


def _parse(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, raw string")
    rows = df.select("i", parse_item_list(F.col("raw")).alias("p")).orderBy("i").collect()
    return [(r.p.tokens, r.p.malformed) for r in rows]


# Made-up list texts for the test; several are deliberately malformed.
CASES = [
    ("['Sea Salt', \"baker's yeast\", '']", ["sea salt", "baker's yeast"], False),
    ("['a, b']", ["a, b"], False),
    ("['(8 oz.) beans', 'rice']", ["(8 oz.) beans", "rice"], False),
    ("['it\\'s']", ["it's"], False),
    ("['a', '']", ["a"], False),
    ("[]", [], False),
    ("['open", [], True),
    ("['a\\xa0b']", ["a\xa0b"], False),
    ("['a\\U0001F600']", ["a\U0001F600"], False),
    ("['cr\\u00e8me fra\\u00eeche']", ["crème fraîche"], False),
    ("['x', None]", [], True),
    ("['\\tpadded ', '  Garlic  ']", ["\tpadded ", "  garlic  "], False),
    ("['salt', 'salt']", ["salt", "salt"], False),
    ("[ 'a' , \"b\" , ]", ["a", "b"], False),
    ("['\\xZZ']", [], True),
    ("['ﬁne', 'ＦＵＬＬ']", ["ﬁne", "ｆｕｌｌ"], False),
    (None, [], False),
]


def test_fixture_cases(spark):
    got = _parse(spark, [c[0] for c in CASES])
    for (text, tokens, malformed), (t, m) in zip(CASES, got):
        assert (t, m) == (tokens, malformed), text
        if text is not None:
            assert (tokens, malformed) == literal_eval_parse(text), text


@pytest.mark.parametrize("reader", [read_recipes, read_unlabelled, read_uploads])
def test_matches_literal_evaluator_on_every_row(spark, small_tables, odd_tables, reader):
    for tables in (small_tables, odd_tables):
        df = reader(spark, tables).select("ingredients")
        texts = [r.ingredients for r in df.collect()]
        got = _parse(spark, texts)
        for text, result in zip(texts, got):
            assert result == literal_eval_parse(text), text


def test_case_does_not_matter(spark):
    a, b = _parse(spark, ["['Sea SALT', 'Basil']", "['sea salt', 'basil']"])
    assert a == b


def test_letter_words(spark):
    df = spark.createDataFrame([("['Crème Fraîche', 'x2']",), (None,), ("['cr\\u00e8me']",)], "raw string")
    rows = df.select(letter_words(F.col("raw")).alias("w")).collect()
    assert rows[0].w == ["crème", "fraîche", "x"]
    assert rows[1].w == []
    assert rows[2].w == ["cr", "u", "e", "me"]


def test_content_key_laws(spark):
    df = spark.createDataFrame(
        [(1, ["x", "y"]), (2, ["y", "x"]), (3, ["x", "x", "y"]), (4, ["x y"])], "i int, tokens array<string>"
    )
    keys = {r.i: r.k for r in df.select("i", content_key(F.col("tokens")).alias("k")).collect()}
    assert keys[1] == keys[2] == ["x", "y"]
    assert keys[3] != keys[1]
    assert keys[4] != keys[1]


def test_escapes_for_no_character_and_bare_letters(spark):
    # Made-up list texts: a pair of escapes for one emoji, halves of one, a number beyond Unicode, a bare item.
    texts = [r"['a\ud83d\ude00']", r"['a\ud83d', 'b\ude00c']", r"['\U00110000']", "['salt', Q]", "[Q]", "['', 'x',]"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    found = frame.select("i", parse_item_list(F.col("text")).alias("p")).orderBy("i").collect()
    expected = [["a\U0001f600"], ["a\ufffd", "b\ufffdc"], ["\ufffd"], [], [], ["x"]]
    assert [r.p.tokens for r in found] == expected
    assert [r.p.malformed for r in found] == [False, False, False, True, True, False]


def test_plain_lists_are_split_without_looking_at_each_item(spark):
    # Made-up lists, written plainly; the last is far longer than any recipe's.
    texts = ["['a']", "['Sea Salt', 'a, b', 'ΑΣ', '😀']", "[' ', '  ']", "[" + ", ".join(["'x y'"] * 50_000) + "]"]
    assert _parse(spark, texts) == [literal_eval_parse(t) for t in texts]
    # Nearly plain ones, which take the longer way.
    texts = ["['a']\n", "['a' , 'b']", "['', 'a']", "['a', \"b', 'c\"]", "['a', 'b'", "['a''b', 'c']x"]
    assert _parse(spark, texts) == [literal_eval_parse(t) for t in texts]
    plan = spark.createDataFrame([("",)], "t string").select(parse_item_list(F.col("t")))._jdf.queryExecution().analyzed().toString()
    assert "split(" in plan
