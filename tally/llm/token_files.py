"""Token ids of a corpus as Arrow stream files of equally long sequences.

Each file holds record batches of ``rows`` sequences of ``length`` ids.  Both columns
are fixed-size lists, ``ids`` and ``mask`` (false only for the padding at the end of
a file), so sequence ``i`` is found by arithmetic and a memory-mapped file gives it
without copying.  Documents run on from one sequence into the next.  A second
small file beside it says where each document starts.
"""

from __future__ import annotations

import posixpath
import uuid
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tally.llm.memo import Memo, PieceMemo
from tally.llm.merges import merge_file
from tally.llm.rows import read_shared, small_batches
from tally.sources.tables import new_run_dir, write_table

LENGTH = 2048
ROWS = 64
FILES_SCHEMA = "part int, path string, n_documents bigint, n_tokens bigint"


class Encoder:
    """Token ids of texts from the tokenizers library, which is asked once per distinct word."""

    def __init__(self, content: str):
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.kind = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.model = self.tokenizer.model
        self.file = merge_file(content)
        self.words = Memo(self._encode_word)
        self.pieces = PieceMemo(self._encode_piece)

    def _encode_word(self, word: str) -> bytes:
        # The library's model alone: there is nothing left to normalize or split in a word.
        return array(self.kind, [token.id for token in self.model.tokenize(self.file.as_symbols(word))]).tobytes()

    def _encode_piece(self, piece: str) -> bytes:
        if piece.isascii() and piece[1:].isalpha() and piece[0] == " ":
            return self._encode_word(piece)
        if self.file.parts(piece) != [piece] or piece in self.file.special:
            return array(self.kind, self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.words.__getitem__, self.file.words.findall(piece)))

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned integers of two bytes, or four for a large vocabulary."""
        return b"".join(self.pieces.values(text))

    def count(self, text: str) -> int:
        """The number of ids of a text."""
        return len(self.encode(text)) // array(self.kind).itemsize

    def forget(self) -> None:
        """Drop the remembered words, for a worker that goes on to other tasks."""
        self.words.forget()
        self.pieces.forget()


@lru_cache(maxsize=2)
def encoder(content: str) -> Encoder:
    return Encoder(content)


def _filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(path)


class _SequenceWriter:
    """Cuts a stream of ids into sequences and writes them in full batches."""

    def __init__(self, sink, kind: str, length: int, rows: int):
        self.width, self.length, self.rows = np.dtype(kind), length, rows
        self.schema = pa.schema([
            ("ids", pa.list_(pa.from_numpy_dtype(self.width), length)), ("mask", pa.list_(pa.bool_(), length)),
        ])
        self.writer = pa.ipc.new_stream(sink, self.schema)
        self.buffer = bytearray()

    def add(self, ids: bytes) -> None:
        self.buffer += ids
        batch = self.rows * self.length * self.width.itemsize
        whole = len(self.buffer) // batch * batch
        for at in range(0, whole, batch):
            self._write(np.frombuffer(bytes(self.buffer[at:at + batch]), self.width), self.rows * self.length)
        del self.buffer[:whole]

    def _write(self, ids: np.ndarray, n_real: int) -> None:
        mask = np.arange(len(ids)) < n_real
        self.writer.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(pa.array(column), self.length) for column in (ids, mask)],
            schema=self.schema,
        ))

    def close(self) -> None:
        if self.buffer:
            ids = np.frombuffer(bytes(self.buffer), self.width)
            padded = np.zeros(-(-len(ids) // self.length) * self.length, self.width)
            padded[:len(ids)] = ids
            self._write(padded, len(ids))
        self.writer.close()


class TokenFile:
    """Random access to the sequences of one file; local files are mapped into memory."""

    def __init__(self, path: str):
        filesystem, inner = _filesystem(path)
        local = isinstance(filesystem, pafs.LocalFileSystem)
        self.source = pa.memory_map(inner) if local else filesystem.open_input_file(inner)
        with pa.ipc.open_stream(self.source) as reader:
            self.batches = list(reader)
        self.rows = self.batches[0].num_rows if self.batches else 0

    def __len__(self) -> int:
        return sum(batch.num_rows for batch in self.batches)

    def _column(self, name: str, i: int) -> pa.Array:
        batch, row = divmod(i, self.rows)
        return self.batches[batch][name][row].values

    def sequence(self, i: int) -> np.ndarray:
        """The ids of sequence ``i``, a view of the file."""
        return self._column("ids", i).to_numpy()

    def mask(self, i: int) -> np.ndarray:
        """Which ids of sequence ``i`` are real."""
        return self._column("mask", i).to_numpy(zero_copy_only=False)

    def flat(self) -> Iterator[np.ndarray]:
        """All ids batch by batch, each a view of the file."""
        return (batch["ids"].flatten().to_numpy() for batch in self.batches)


def write_token_files(
    docs: DataFrame, tokenizer_path: str, out_dir: str | None = None, end_id: int = 0,
    length: int = LENGTH, rows: int = ROWS, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Encode all documents in ascending order of their id and write them as token files.

    ``end_id`` follows every document.  Null and empty texts consist of that id alone;
    rows with a null id come first; an empty table gives no documents.  Each task writes
    one range of ids.  A task that is run again writes new files, and the returned
    table names only the files of the run that counted: ``part`` (their order),
    ``path``, ``n_documents`` and ``n_tokens``.
    """
    spark = docs.sparkSession
    content = read_shared(spark, tokenizer_path)
    folder = new_run_dir(spark, out_dir, "token-files")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        path = f"{folder}/ids/part-{part:06d}-{uuid.uuid4().hex[:8]}.arrows"
        tokens = encoder(content.value)
        end = array(tokens.kind, [end_id]).tobytes()
        filesystem, inner = _filesystem(path)
        doc_ids, sizes, writer = [], [], None
        for batch in small_batches(batches):
            if writer is None:
                filesystem.create_dir(posixpath.dirname(inner), recursive=True)
                sink = filesystem.open_output_stream(inner)
                writer = _SequenceWriter(sink, tokens.kind, length, rows)
            doc_ids.append(batch["id"])
            for text in batch["text"].to_pylist():
                ids = tokens.encode(text or "") + end
                sizes.append(len(ids) // writer.width.itemsize)
                writer.add(ids)
        if writer is None:
            return
        writer.close()
        sink.close()
        index = pa.table({"id": pa.chunked_array(doc_ids), "n_tokens": pa.array(sizes, pa.int64())})
        with filesystem.open_output_stream(inner + ".index") as file, pa.ipc.new_stream(file, index.schema) as out:
            out.write_table(index)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([part], pa.int32()), "path": [path], "n_documents": [len(sizes)], "n_tokens": [sum(sizes)],
        })

    ordered = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).repartitionByRange("id")
    written = ordered.sortWithinPartitions("id").mapInArrow(run, FILES_SCHEMA)
    return write_table(written, f"{folder}/files")


def read_documents(
    files: DataFrame, columns: str, value_of: Callable[[np.ndarray], tuple], id_type: str = "bigint"
) -> DataFrame:
    """One row per document read back from token files.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and what
    ``value_of`` makes of the document's ids, described by ``columns``.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file, so a single task can add them up.
    based = files.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    names = [part.split()[0] for part in columns.split(",")]

    def documents(path: str, base: int) -> Iterator[pa.RecordBatch]:
        filesystem, inner = _filesystem(path)
        with filesystem.open_input_stream(inner + ".index") as file, pa.ipc.open_stream(file) as reader:
            index = reader.read_all()
        flat, held = TokenFile(path).flat(), np.empty(0)
        sizes = index["n_tokens"].to_numpy()
        values = []
        for size in sizes:
            while len(held) < size:
                more = next(flat)
                held = np.concatenate([held, more]) if len(held) else more
            values.append(value_of(held[:size]))
            held = held[size:]
        starts = base + np.cumsum(sizes) - sizes
        made = [pa.array(column) for column in zip(*values, strict=True)]
        table = pa.Table.from_arrays(
            [index["id"], pa.array(starts), index["n_tokens"], *made], names=["doc_id", "start", "n_tokens", *names]
        )
        yield from table.to_batches(max_chunksize=10_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from documents(row["path"], row["base"])

    # A stated number of partitions, one for each file: small rows here stand for much reading.
    return based.select("part", "path", "base").repartition(max(1, files.count()), "part").mapInArrow(
        run, f"doc_id {id_type}, start bigint, n_tokens bigint, {columns}"
    )

