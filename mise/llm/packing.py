"""Documents packed into training sequences of equal length.

A document is its token ids and an end id.  Only a document longer than a
sequence is cut: every piece but the first then fills a sequence, so just the
first competes for room with other documents.

Pieces are placed one after the other by best fit: each goes to the open
sequence with the least room that still holds it.  A fixed number of sequences
stay open, in a bit set keyed by their free room, and when one too many is open
the fullest closes.  So memory and the work for a piece stay the same however
many there are.  Each batch of pieces is placed longest first, so that short
pieces fill what the long ones leave.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mise.llm.token_files import END_ID, Encoder
from mise.session import materialize

SEQUENCE = 1024
OPEN_SEQUENCES = 16384
# Pieces packed by one task, about.  A task leaves some sequences unfilled at its end, so tasks are large.
PIECES_PER_TASK = 100_000
# Documents whose ids are held at a time, and pieces that are placed longest first.
_SLICE = 1000
_AHEAD = 10_000
_PIECES = "doc bigint, piece int, start bigint, length bigint, ids binary"
_PLACED = f"{_PIECES}, sequence_id bigint, offset bigint"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class OpenSequences:
    """The sequences that still take pieces, by free room."""

    def __init__(self, size: int = SEQUENCE, limit: int = OPEN_SEQUENCES) -> None:
        self.size, self.limit = size, limit
        self.rooms = 0  # Bit r is set while a sequence with r free places is open.
        self.by_room: dict[int, list[int]] = {}
        self.open = self.made = 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece of ``length`` and the piece's offset in it."""
        fitting = self.rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            room, sequence = self.size, self.made
            self.made += 1
        left = room - length
        if left:
            self.by_room.setdefault(left, []).append(sequence)
            self.rooms |= 1 << left
            self.open += 1
            if self.open > self.limit:
                self._take((self.rooms & -self.rooms).bit_length() - 1)
        return sequence, self.size - room

    def _take(self, room: int) -> int:
        same = self.by_room[room]
        sequence = same.pop()
        if not same:
            self.rooms ^= 1 << room
        self.open -= 1
        return sequence


def pieces_of(n_tokens: int, size: int = SEQUENCE) -> list[tuple[int, int]]:
    """Start and length of a document's pieces; only the first may be shorter than ``size``."""
    first = (n_tokens - 1) % size + 1
    return [(0, first), *((at, size) for at in range(first, n_tokens, size))]


def encode_pieces(docs: DataFrame, id_col: str, text_col: str, tokenizer_file: str) -> DataFrame:
    """``doc, piece, start, length, ids``: the pieces of every whole text; ``ids`` are little-endian 32-bit numbers.

    A null text counts as empty and holds just the end id.  Rows with equal or
    null ids are all kept, and other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(definition.value)
        for batch in batches:
            for at in range(0, len(batch), _SLICE):
                rows: list[list] = [[], [], [], [], []]
                some = batch.slice(at, _SLICE)
                for doc, text in zip(some.column(0).to_pylist(), some.column(1)):
                    ids = np.append(np.frombuffer(encoder.encode(text.as_py() or ""), encoder.dtype), END_ID).astype("<u4")
                    for i, (start, length) in enumerate(pieces_of(len(ids))):
                        for column, value in zip(rows, (doc, i, start, length, ids[start : start + length].tobytes())):
                            column.append(value)
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(rows, kinds)], ["doc", "piece", "start", "length", "ids"])

    return docs.select(F.col(f"`{id_col}`").cast("bigint"), F.col(f"`{text_col}`")).mapInArrow(of_partition, _PIECES)


def pack(docs: DataFrame, id_col: str, text_col: str, tokenizer_file: str) -> DataFrame:
    """The pieces of ``encode_pieces`` with their ``sequence_id`` and ``offset``.

    The pieces are stored first and packed in the order of the stored files, so a
    repeated task places them alike.  An empty table gives no pieces.
    """
    pieces = materialize(encode_pieces(docs, id_col, text_col, tokenizer_file), "token_pieces")
    tasks = max(1, round(pieces.count() / PIECES_PER_TASK))

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        bins, first = OpenSequences(), TaskContext.get().partitionId() << 40
        for batch in batches:
            lengths = batch.column(3).to_numpy()
            places = np.zeros((len(lengths), 2), np.int64)
            for at in range(0, len(lengths), _AHEAD):
                for i in at + np.argsort(-lengths[at : at + _AHEAD], kind="stable"):
                    places[i] = bins.place(int(lengths[i]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(places[:, 0] + first), pa.array(places[:, 1])], [*batch.schema.names, "sequence_id", "offset"]
            )

    return pieces.coalesce(tasks).mapInArrow(of_partition, _PLACED)
