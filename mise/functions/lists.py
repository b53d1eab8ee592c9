"""Column functions that turn raw ingredient text into tokens.

Ingredient lists arrive as list literals in the style of a scripting language,
for example ``['Sea Salt', "baker's yeast", 'cr\\u00e8me fra\\u00eeche']``.
Everything here is built from Spark SQL expressions (regular expressions,
higher-order array functions, ``decode``), so parsing runs inside the JVM and
whole-stage code generation, with no Python on the per-row path.

Rules of ``parse_item_list``:

* a well-formed text is ``[`` item ``,`` item ... ``]`` with optional white space
  and an optional trailing comma, each item a single- or double-quoted string;
* escapes inside items are decoded as the scripting language does: ``\\'``,
  ``\\"``, ``\\\\``, ``\\n`` and the other one-letter escapes, octal ``\\ooo``,
  ``\\xNN``, ``\\uNNNN`` and ``\\UNNNNNNNN``; an unknown escape stays as written;
* items are lower-cased after decoding, empty items are dropped, and white
  space, repeats and order are kept;
* null text gives no tokens and is not flagged; any other text that is not a
  well-formed list (a truncated list, a bare ``None`` item, a bad ``\\x``
  escape) gives no tokens and is flagged malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid escape inside a quoted item: hex, 16- and 32-bit unicode, a named
# character, or any other single character except the letters that must start
# one of the numeric forms.
_ESCAPE = r"\\(?:x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U[0-9a-fA-F]{8}|N\{[^}\r\n]+\}|[^xuUN])"

# One quoted item, quotes included.  Possessive quantifiers keep matching linear
# on long items.
ITEM_PATTERN = (
    r"'(?:[^'\\\r\n]++|" + _ESCAPE + r")*+'"
    + r'|"(?:[^"\\\r\n]++|' + _ESCAPE + r')*+"'
)

# What is left of a well-formed list once every item is replaced by an empty one
# and all white space is removed.  An empty item cannot be left over from the
# text itself, because it would have been an item.
_SKELETON_PATTERN = r"^\[(?:''(?:,'')*,?)?\]$"

# The usual way to write a list: items in single quotes, a comma and a space between them.  Such a
# text has no escapes and no empty items, so it only needs to be split.
_PLAIN_LIST_PATTERN = r"^\['[^'\\\r\n]++'(?:, '[^'\\\r\n]++')*+\]\z"

# Pieces of an item body: one escape sequence, two that form one character beyond
# U+FFFF, or a run without backslashes.
_PAIR = r"\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"
_PIECE_PATTERN = (
    _PAIR + r"|\\(?:x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U[0-9a-fA-F]{8}|N\{[^}]*\}|[0-7]{1,3}|[\s\S])"
    r"|[^\\]++"
)

# One-character escapes and the characters they stand for.
_SIMPLE_ESCAPES = {
    "\\": "\\",
    "'": "'",
    '"': '"',
    "a": "\x07",
    "b": "\x08",
    "f": "\x0c",
    "n": "\n",
    "r": "\r",
    "t": "\t",
    "v": "\x0b",
    "\n": "",
}

LETTER_WORD_PATTERN = r"\p{L}+"


def _hex4(value: Column) -> Column:
    return F.lpad(F.hex(value), 4, "0")


def codepoint_to_string(code: Column) -> Column:
    """The one-character string of a Unicode code point (a BIGINT column).

    Half of a surrogate pair and numbers above 10FFFF stand for no character and give U+FFFD.
    """
    code = F.when(code.between(0xD800, 0xDFFF) | (code > 0x10FFFF), F.lit(0xFFFD)).otherwise(code)
    bmp = F.decode(F.unhex(_hex4(code)), "UTF-16BE")
    offset = code - F.lit(0x10000)
    high = F.lit(0xD800) + F.shiftright(offset, 10)
    low = F.lit(0xDC00) + offset.bitwiseAND(F.lit(0x3FF))
    astral = F.decode(F.unhex(F.concat(_hex4(high), _hex4(low))), "UTF-16BE")
    return F.when(code < 0x10000, bmp).otherwise(astral)


def _decode_piece(piece: Column) -> Column:
    kind = F.substring(piece, 2, 1)
    numeric = F.conv(F.substring(piece, 3, 8), 16, 10).cast("bigint")
    octal = F.conv(F.substring(piece, 2, 3), 8, 10).cast("bigint")
    high, low = (F.conv(F.substring(piece, at, 4), 16, 10).cast("bigint") for at in (3, 9))
    paired = (high - 0xD800) * 0x400 + (low - 0xDC00) + 0x10000
    decoded = F.when(F.substring(piece, 1, 1) != F.lit("\\"), piece)
    decoded = decoded.when(F.length(piece) == 12, codepoint_to_string(paired))
    decoded = decoded.when(kind.isin("x", "u", "U"), codepoint_to_string(numeric))
    decoded = decoded.when(kind.rlike("^[0-7]$"), codepoint_to_string(octal))
    for letter, text in _SIMPLE_ESCAPES.items():
        decoded = decoded.when(piece == F.lit("\\" + letter), F.lit(text))
    return decoded.otherwise(piece)


def decode_escapes(body: Column) -> Column:
    """Decode the escape sequences of one quoted item body."""
    pieces = F.regexp_extract_all(body, F.lit(_PIECE_PATTERN), 0)
    return F.array_join(F.transform(pieces, _decode_piece), "")


def is_well_formed_list(text: Column) -> Column:
    """True when ``text`` is a complete list literal of quoted strings; null for null."""
    skeleton = F.regexp_replace(F.regexp_replace(text, ITEM_PATTERN, "''"), r"\s+", "")
    return skeleton.rlike(_SKELETON_PATTERN)


def _item_body(quoted: Column) -> Column:
    return F.substring(quoted, F.lit(2), F.length(quoted) - 2)


def parse_item_list(text: Column) -> Column:
    """Parse a list literal into ``struct<tokens: array<string>, malformed: boolean>``.

    Most lists are written plainly and are split after one look.  Other text
    without a backslash holds no escapes, so it is lower-cased whole and
    its items only lose their quotes; decoding item by item is kept for the
    rare text that needs it (lower-casing first would corrupt escapes such as
    ``\\U0001F600``).
    """
    has_escape = text.contains("\\")
    plain = F.transform(F.regexp_extract_all(F.lower(text), F.lit(ITEM_PATTERN), 0), _item_body)
    escaped = F.transform(
        F.regexp_extract_all(text, F.lit(ITEM_PATTERN), 0),
        lambda q: F.lower(decode_escapes(_item_body(q))),
    )
    items = F.when(has_escape, escaped).otherwise(plain)
    lowered = F.lower(text)
    between_quotes = F.substring(lowered, F.lit(3), F.length(lowered) - 4)

    def parsed(tokens: Column, malformed: Column) -> Column:
        return F.struct(tokens.alias("tokens"), malformed.alias("malformed"))

    return (
        F.when(text.rlike(_PLAIN_LIST_PATTERN), parsed(F.split(between_quotes, "', '"), F.lit(False)))
        .when(is_well_formed_list(text), parsed(F.filter(items, lambda t: F.length(t) > 0), F.lit(False)))
        .otherwise(parsed(F.array().cast("array<string>"), text.isNotNull()))
    )


def list_status(text: Column, tokens: Column, malformed: Column) -> Column:
    """'null', 'malformed', 'empty' or 'ok' for a raw list and its parse."""
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(malformed, F.lit("malformed"))
        .when(F.size(tokens) == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )


def letter_words(text: Column) -> Column:
    """Lower-case ``text`` and return every maximal run of Unicode letters."""
    words = F.regexp_extract_all(F.lower(text), F.lit(LETTER_WORD_PATTERN), 0)
    return F.coalesce(words, F.array().cast("array<string>"))


def content_key(tokens: Column) -> Column:
    """The order-free key of a token list: tokens sorted by code point, repeats kept."""
    return F.sort_array(tokens)


# --- the same parse in DuckDB SQL, used as an independent oracle in tests ---------------

_SQL_PIECE_PATTERN = r"\\(?:x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U[0-9a-fA-F]{8}|[\s\S])|[^\\]+"
_SQL_ESCAPE = r"\\(?:x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U[0-9a-fA-F]{8}|N\{[^}\r\n]+\}|[^xuUN])"
_SQL_ITEM_PATTERN = r"'(?:[^'\\\r\n]|" + _SQL_ESCAPE + r")*'|" + r'"(?:[^"\\\r\n]|' + _SQL_ESCAPE + r')*"'


def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def _sql_decode(body: str) -> str:
    simple = "\n".join(
        f"      WHEN p = chr(92) || chr({ord(letter)}) THEN chr({ord(text)})" if text else
        f"      WHEN p = chr(92) || chr({ord(letter)}) THEN ''"
        for letter, text in _SIMPLE_ESCAPES.items()
    )
    return f"""CASE WHEN contains({body}, chr(92)) THEN array_to_string(list_transform(
      regexp_extract_all({body}, {_sql_text(_SQL_PIECE_PATTERN)}), lambda p: CASE
      WHEN p[1] <> chr(92) THEN p
      WHEN p[2] IN ('x', 'u', 'U') THEN chr(('0x' || p[3:])::INTEGER)
{simple}
      ELSE p END), '') ELSE {body} END"""


def parsed_table_sql(table: str, columns: str) -> str:
    """DuckDB SQL for ``columns`` of ``table`` plus ``tokens``, ``malformed`` and ``status``."""
    item = _sql_text(_SQL_ITEM_PATTERN)
    well_formed = (
        f"regexp_full_match(regexp_replace(regexp_replace(ingredients, {item}, 'Q', 'g'), '\\s+', '', 'g'), "
        f"'\\[(Q(,Q)*,?)?\\]')"
    )
    body = "x[2:length(x) - 1]"
    tokens = (
        f"list_filter(list_transform(regexp_extract_all(ingredients, {item}), lambda x: lower({_sql_decode(body)})), "
        "lambda t: length(t) > 0)"
    )
    return f"""(
  SELECT {columns}, tokens, malformed,
    CASE WHEN ingredients IS NULL THEN 'null' WHEN malformed THEN 'malformed'
         WHEN len(tokens) = 0 THEN 'empty' ELSE 'ok' END AS status
  FROM (
    SELECT {columns},
      coalesce(NOT well_formed, false) AS malformed,
      CASE WHEN well_formed THEN {tokens} ELSE []::VARCHAR[] END AS tokens
    FROM (SELECT *, {well_formed} AS well_formed FROM {table})
  )
)"""
