"""Token ids in Arrow stream files of equal-length sequences.

A data set is a folder of stream files and an index table.  The documents are
in ascending id order, each file holding a range of them.  A file's record
batches have two columns of fixed-size lists: ``ids``, and ``mask``, which is
false for the padding after the last document.  Since every sequence has the
same length, any one is found by arithmetic and read from a memory map without
copying.  The index says where each document begins.
"""

from __future__ import annotations

import os
import re
import sys
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SEQUENCE = 2048
END_ID = 2
# Sequences in a record batch.
BATCH = 64
_CACHED_PIECES = 300_000
# Characters in a file, about, where there is enough text to keep all cores busy.
FILE_CHARS = 1 << 26
_INDEX = "doc bigint, file string, shard int, file_start bigint, n_tokens bigint"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Encoder:
    """Encodes whole texts with a byte-level BPE tokenizer, remembering words it has seen.

    Where white space never comes twice in a row, such a tokenizer splits a text
    before every space, on both sides of a line break, and between a word and
    the punctuation after it.  The ids are then those of the pieces, most of
    which recur.  Texts with longer white space or a special token's string go to
    the tokenizer whole, which gives such a string the special token's id.
    """

    _LONG_SPACE = re.compile(r"\s\s")
    _PUNCTUATION = ".,;:!?"

    def __init__(self, tokenizer: str) -> None:
        """``tokenizer`` is the tokenizer's JSON definition."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        # The tokenizer looks for these in a text before it parts it.
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        # The vocabulary writes printable bytes as themselves and the others from U+0100 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self.letters = {b: chr(256 + i) for i, b in enumerate(others)}
        self.known: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def _marks(self, marks: str) -> bytes:
        if marks not in self.marks:
            self.marks[marks] = self._whole(marks)
        return self.marks[marks]

    def _piece(self, piece: str) -> bytes:
        """The ids of a space and ``piece``, or of ``piece`` alone if it begins with a line break."""
        line = piece[:1] == "\n"
        text = piece.rstrip(self._PUNCTUATION)
        word = text[line:]
        if not word.isalpha():
            return self._whole(piece if line else " " + piece)
        if text not in self.known:
            written = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
            found = self.tokenizer.model.tokenize(written if line else self.letters[32] + written)
            self.known[text] = self._marks("\n") * line + array(self.dtype.char, [t.id for t in found]).tobytes()
        return self.known[text] + self._marks(piece[len(text) :]) if text != piece else self.known[text]

    def encode(self, text: str) -> bytes:
        """The ids of a text, as the bytes of little-endian numbers of ``dtype``."""
        if self._LONG_SPACE.search(text) or any(s in text for s in self.special):
            return self._whole(text)
        first, *pieces = text.replace("\n", " \n").split(" ")
        known = self.known
        try:
            return self._whole(first) + b"".join(map(known.__getitem__, pieces))
        except KeyError:
            if len(known) > _CACHED_PIECES:
                known.clear()
                self.marks.clear()
            for piece in pieces:
                if piece not in known:
                    known[piece] = self._piece(piece)
            return self._whole(first) + b"".join(map(known.__getitem__, pieces))


class _Writer:
    """Packs ids into sequences and writes them in batches, so that memory does not grow with the file."""

    def __init__(self, sink: pa.NativeFile, dtype: np.dtype) -> None:
        self.dtype, self.waiting, self.size = dtype, [], 0
        kind = pa.from_numpy_dtype(dtype)
        self.schema = pa.schema([("ids", pa.list_(kind, SEQUENCE)), ("mask", pa.list_(pa.bool_(), SEQUENCE))])
        self.out = pa.ipc.new_stream(sink, self.schema)

    def add(self, ids: bytes) -> None:
        self.waiting.append(ids)
        self.size += len(ids) // self.dtype.itemsize
        if self.size >= SEQUENCE * BATCH:
            self.flush(self.size // SEQUENCE * SEQUENCE)

    def flush(self, upto: int) -> None:
        ids = np.frombuffer(b"".join(self.waiting), self.dtype)
        self.waiting, self.size = [ids[upto:].tobytes()], max(0, len(ids) - upto)
        full = -(-min(upto, len(ids)) // SEQUENCE) * SEQUENCE
        padded = np.zeros(full, self.dtype)
        padded[: min(upto, len(ids))] = ids[:upto]
        mask = np.arange(full) < len(ids)
        for at in range(0, full, SEQUENCE * BATCH):
            some = slice(at, at + SEQUENCE * BATCH)
            columns = [pa.FixedSizeListArray.from_arrays(pa.array(x[some]), SEQUENCE) for x in (padded, mask)]
            self.out.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))

    def close(self) -> None:
        if self.size:
            self.flush(self.size)
        self.out.close()


def write_token_files(docs: DataFrame, id_col: str, text_col: str, tokenizer_file: str, out_dir: str) -> DataFrame:
    """Encode every whole text, end each with id 2, and write the files to ``out_dir``.

    Returns the index ``(doc, file, shard, file_start, n_tokens)``, also stored
    there.  ``out_dir`` must be a folder that all executors and pyarrow can
    reach, and must not exist.  ``tokenizer_file`` is read once, on the driver.

    A task that is repeated writes a new file, and the index names only the
    files of tasks that succeeded.  A null text counts as empty and holds just
    the end id.  Rows with equal or null ids are all kept, nulls first, ordered
    by a hash of their text.  Other columns are ignored, and an empty table
    gives an empty index.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, shard = Encoder(definition.value), TaskContext.get().partitionId()
        end = np.array([END_ID], encoder.dtype).tobytes()
        name = f"ids-{shard:06d}-{uuid.uuid4().hex}.arrows"
        files, folder = fs.FileSystem.from_uri(out_dir)
        files.create_dir(folder)
        writer, start = None, 0
        with files.open_output_stream(f"{folder}/{name}") as sink:
            writer = _Writer(sink, encoder.dtype)
            for batch in batches:
                counts = []
                for cell in batch.column(1):
                    ids = encoder.encode(cell.as_py() or "") + end
                    writer.add(ids)
                    counts.append(len(ids) // encoder.dtype.itemsize)
                n_tokens = np.array(counts, np.int64)
                starts = start + np.cumsum(n_tokens) - n_tokens
                start += int(n_tokens.sum())
                same = [pa.array([x] * len(counts), kind) for x, kind in ((name, pa.string()), (shard, pa.int32()))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *same, pa.array(starts), pa.array(n_tokens)], ["doc", "file", "shard", "file_start", "n_tokens"]
                )
            writer.close()

    rows = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("doc"), F.col(f"`{text_col}`").alias("text"))
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = max(spark.sparkContext.defaultParallelism, chars // FILE_CHARS)
    order = [F.col("doc"), F.xxhash64("text")]
    sorted_rows = rows.repartitionByRange(shards, *order).sortWithinPartitions(*order)
    sorted_rows.mapInArrow(of_partition, _INDEX).write.parquet(f"{out_dir}/index")
    return read_index(spark, out_dir)


def read_index(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored index of a data set."""
    return spark.read.schema(_INDEX).parquet(f"{out_dir}/index")


def read_ids(path: str) -> Iterator[np.ndarray]:
    """The ids of a file without its padding, a record batch at a time; views of the file where it is local."""
    files, inner = fs.FileSystem.from_uri(path)
    local = isinstance(files, fs.LocalFileSystem)
    with pa.memory_map(inner) if local else files.open_input_stream(inner) as source, pa.ipc.open_stream(source) as stream:
        for batch in stream:
            ids = batch.column("ids").flatten().to_numpy()
            yield ids[: batch.column("mask").flatten().true_count]


def token_digests(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each document as the files hold it: ``(doc_id, start, n_tokens, ids_crc32)``.

    ``start`` counts the ids of all documents before it, and ``ids_crc32`` is over
    the ids as little-endian unsigned 32-bit numbers.
    """
    index = read_index(spark, out_dir)
    sizes = index.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    # One row for each file, so this window stays small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, rest, parts = None, np.zeros(0, np.uint32), iter(())
        for batch in batches:
            crcs = []
            for file, count in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if file != name:
                    name, rest, parts = file, np.zeros(0, np.uint32), read_ids(f"{out_dir}/{file}")
                crc = 0
                while count:
                    if not len(rest):
                        rest = next(parts)
                    some, rest = rest[:count], rest[count:]
                    crc, count = zlib.crc32(some.astype("<u4").tobytes(), crc), count - len(some)
                crcs.append(crc)
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in (0, 2, 3, 4)), pa.array(crcs, pa.int64())], names)

    names = ["doc_id", "n_tokens", "shard", "file_start", "ids_crc32"]
    rows = index.select("doc", "file", "n_tokens", "shard", "file_start")
    shards = index.select("shard").distinct().count()
    whole_files = rows.repartition(max(1, shards), "file").sortWithinPartitions("file", "file_start")
    read = whole_files.mapInArrow(of_partition, "doc_id bigint, n_tokens bigint, shard int, file_start bigint, ids_crc32 bigint")
    return read.join(F.broadcast(offsets), "shard").select(
        "doc_id", (F.col("offset") + F.col("file_start")).alias("start"), "n_tokens", "ids_crc32"
    )
