"""Chat transcripts as training text, checked by reading them back.

Everything here is a built-in DataFrame expression.  A turn is written as
``<|im_start|>role``, a line break, its text and ``<|im_end|>`` with another
line break.  The reader splits a transcript at those two marks alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_MARK = r"<\|im_(?:start|end)\|>"


def escape(text: Column) -> Column:
    r"""Put a backslash into every ``<|``, and one more into every ``<\|``, ``<\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _role_out(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")), F.lit("<"), F.lit("%3C"))


def _role_in(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("%3C"), F.lit("<")), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(START), _role_out(turn["role"]), F.lit("\n"))


def render(turns: Column) -> Column:
    """The transcript of an array of ``(role, text)``, with the texts as they are."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit(END + "\n"))), "")


def parse(transcript: Column) -> Column:
    """The turns ``(role, text)`` that a transcript holds, unescaped."""
    pieces = F.filter(F.split(transcript, _MARK), lambda piece, i: i % 2 == 1)

    def role(piece: Column) -> Column:
        return F.substring_index(piece, "\n", 1)

    return F.transform(
        pieces,
        lambda p: F.struct(
            _role_in(role(p)).alias("role"), unescape(F.substring(p, F.length(role(p)) + 2, F.length(p))).alias("text")
        ),
    )


def format_chats(turns: DataFrame, chat_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """One training text for each conversation.

    Returns ``(chat, formatted, loss_spans, escaped_turns, exact)``.  ``loss_spans``
    are the ``(start, length)`` of the assistant's texts in ``formatted``, in code
    points; ``escaped_turns`` counts the texts that had to be escaped.

    Each turn is first written as it is and read back.  Where that does not
    return the turn, because its text holds a mark or looks escaped, the text
    is escaped.  ``exact`` says that the finished transcript reads back as the source.

    A null role or text counts as empty.  Turns go by turn number, nulls first,
    then role and text, so ties and repeated rows keep a fixed order and are all
    kept.  Rows with a null conversation id form one conversation.  Other columns are ignored.
    """
    turn = F.struct(
        F.col(f"`{turn_col}`").alias("turn"),
        F.coalesce(F.col(f"`{role_col}`"), F.lit("")).alias("role"),
        F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"),
    )
    read_back = parse(render(F.array(F.struct("turn.role", "turn.text"))))
    written = turns.select(F.col(f"`{chat_col}`").alias("chat"), turn.alias("turn")).withColumn(
        "clash", ~read_back.eqNullSafe(F.array(F.struct("turn.role", "turn.text")))
    )
    safe = F.when(F.col("clash"), escape(F.col("turn.text"))).otherwise(F.col("turn.text"))
    chats = written.groupBy("chat").agg(
        F.sort_array(F.collect_list(F.struct("turn.turn", "turn.role", "turn.text", safe.alias("safe"), "clash"))).alias("turns")
    )
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    output = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["safe"].alias("text")))
    spans = F.aggregate(
        "turns",
        F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda done, t: F.struct(
            (done["end"] + F.length(_head(t)) + F.length(t["safe"]) + len(END) + 1).alias("end"),
            F.when(
                t["role"] == "assistant",
                F.concat(
                    done["spans"],
                    F.array(F.struct((done["end"] + F.length(_head(t))).alias("start"), F.length(t["safe"]).alias("length"))),
                ),
            ).otherwise(done["spans"]).alias("spans"),
        ),
        lambda done: done["spans"],
    )
    return chats.select(
        "chat",
        render(output).alias("formatted"),
        spans.alias("loss_spans"),
        F.size(F.filter("turns", lambda t: t["clash"])).alias("escaped_turns"),
        source.alias("source"),
    ).select("chat", "formatted", "loss_spans", "escaped_turns", parse(F.col("formatted")).eqNullSafe(F.col("source")).alias("exact"))


def read_chats(formatted: DataFrame) -> DataFrame:
    """What :func:`format_chats` wrote, read from its transcripts: ``(chat, turns, loss_text, formatted_chars)``."""
    texts = F.transform(
        "loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))
    )
    return formatted.select(
        "chat", parse(F.col("formatted")).alias("turns"), F.array_join(texts, "").alias("loss_text"), F.length("formatted").alias("formatted_chars")
    )


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of the turns and of the text to learn, for comparing a written set with its source."""
    all_turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_chats(formatted).select(
        F.col("chat").alias("conv_id"),
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(all_turns, 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("bigint").alias("formatted_chars"),
    )
