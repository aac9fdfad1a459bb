"""Words and phrases of many texts at once, in Arrow batches.

Texts are split at U+0020 only, and pieces are numbered from 1, empty ones included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.functions import tokens as tokf
from tally.llm.hashing import RangeHashes
from tally.llm.rows import small_batches

#: Bits of a phrase filter for each phrase, and the most and fewest bits that it has.
BITS_EACH, MOST_BITS, FEWEST_BITS = 32, 1 << 28, 1 << 15
#: A filter is put together from parts of so many bits, as Spark's bitmap functions make them.
PART_BITS = 1 << 15


def _bounds(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of some texts, and for each piece its start, its end and the number of its text."""
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    spaces = np.flatnonzero(data == ord(tokf.SPACE))
    starts = np.sort(np.concatenate([offsets[:-1], spaces + 1]))
    ends = np.sort(np.concatenate([offsets[1:], spaces]))
    return data, starts, ends, np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(spaces, offsets)) + 1)


def placed_words(articles: DataFrame) -> DataFrame:
    """``(line_id, word, n_tokens, positions)`` for each row of ``articles`` and each distinct word of its text.

    ``positions`` ascend; ``n_tokens`` counts all words of the text.  The words of a text are
    gathered within its row, so nothing is shuffled or kept from one batch to the next.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            pieces = pc.split_pattern(batch["text"], tokf.SPACE)
            sizes = pc.fill_null(pc.list_value_length(pieces), 0).to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(sizes)), sizes)
            position = np.arange(1, len(row) + 1) - (np.cumsum(sizes) - sizes)[row]
            coded = pieces.flatten().dictionary_encode()
            full = pc.binary_length(coded.dictionary).to_numpy(zero_copy_only=False) > 0
            code = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            kept = full[code]
            row, position, code = row[kept], position[kept], code[kept]
            key = row * len(full) + code
            order = np.argsort(key, kind="stable")
            first = np.flatnonzero(np.diff(key[order], prepend=-1))
            n_tokens = np.bincount(row, minlength=len(sizes))
            ends = np.append(first, len(order)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch["line_id"].take(pa.array(row[order[first]])), coded.dictionary.take(pa.array(code[order[first]])),
                pa.array(n_tokens[row[order[first]]].astype(np.int32)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(position[order].astype(np.int32))),
            ], names=["line_id", "word", "n_tokens", "positions"])

    line_id = articles.schema["line_id"].dataType.simpleString()
    return articles.select("line_id", "text").mapInArrow(
        place, f"line_id {line_id}, word string, n_tokens int, positions array<int>")


def _slots(hashes: np.ndarray, n_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of a filter that stand for a hash."""
    return tuple((part & np.uint64(n_bits - 1)).astype(np.int64) for part in (hashes, hashes >> np.uint64(32)))


def phrase_filter(phrases: DataFrame, n_phrases: int) -> np.ndarray:
    """A bit map of bounded size that tells most texts from those in the only column of ``phrases``.

    It never misses a phrase, but lets some others pass.
    """
    n_bits = min(max(1 << (BITS_EACH * n_phrases).bit_length(), FEWEST_BITS), MOST_BITS)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1 << 14):
            texts = batch.column(0).to_pylist()
            ends = np.cumsum([0, *(len(text.encode()) for text in texts)])
            hashes = RangeHashes(np.frombuffer("".join(texts).encode(), np.uint8)).of(ends[:-1], ends[1:])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(_slots(hashes, n_bits)))], names=["slot"])

    slots = phrases.mapInArrow(mark, "slot bigint")
    parts = slots.groupBy(F.floor(F.col("slot") / PART_BITS).alias("part")).agg(
        F.bitmap_construct_agg(F.col("slot") % PART_BITS).alias("bits"))
    found = np.zeros((n_bits // PART_BITS, PART_BITS // 8), np.uint8)
    for row in parts.toLocalIterator():
        found[row.part] = np.frombuffer(row.bits, np.uint8)
    return found.ravel()


def phrases_in(articles: DataFrame, bits: np.ndarray, lengths: list[int]) -> DataFrame:
    """``(line_id, title, phrase)`` for the runs of pieces of each text that pass a phrase filter.

    ``lengths`` are the numbers of pieces that a phrase can have.  The hash of a run comes from
    running sums over the bytes, so a run becomes a string only if it passes.
    """
    shared = articles.sparkSession.sparkContext.broadcast(bits)

    def has(slots: np.ndarray) -> np.ndarray:
        return shared.value[slots >> 3] >> (slots & 7).astype(np.uint8) & 1 > 0

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            data, starts, ends, row = _bounds(batch["text"])
            hashes, text, found = RangeHashes(data), data.tobytes(), {}
            for length in lengths:
                last = np.arange(length - 1, len(row))
                last = last[row[last] == row[last - length + 1]]
                first = last - length + 1
                one, other = _slots(hashes.of(starts[first], ends[last]), len(bits) * 8)
                passed = np.flatnonzero(has(one))
                passed = passed[has(other[passed])]
                places = zip(row[first[passed]].tolist(), starts[first[passed]].tolist(), ends[last[passed]].tolist(), strict=True)
                found.update(dict.fromkeys((at, text[start:end]) for at, start, end in places))
            rows = pa.array([at for at, _ in found], pa.int64())
            phrases = pa.array([phrase for _, phrase in found], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch["line_id"].take(rows), batch["title"].take(rows), phrases], names=["line_id", "title", "phrase"])

    schema = T.StructType([articles.schema["line_id"], articles.schema["title"], T.StructField("phrase", T.StringType())])
    return articles.select("line_id", "title", "text").mapInArrow(find, schema)
