"""Packing training examples into sequences under several limits at once.

A sequence of instruction data is limited by its tokens, by the number of examples it
holds, since each is a segment for attention, and by its tokens that bear loss, so that
no sequence dominates a step.  That is vector bin packing.  The heuristic fills one
sequence at a time: of all examples that fit, it takes the one whose demands point most
into the direction of the room that is left, by their dot product.

Where no whole example fits, one is cut, so that sequences are full.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.rows import read_shared, small_batches
from tally.llm.token_files import encoder

#: Tokens that one task gathers and packs together.
GROUP = 1_000_000


class Limits(NamedTuple):
    """What one sequence may hold."""

    tokens: int = 2048
    examples: int = 256
    loss_tokens: int = 2048


class Piece(NamedTuple):
    """Tokens ``start`` to ``end`` of an example."""

    example: int
    start: int
    end: int


class Waiting:
    """Pieces that are in no sequence yet, by what they demand: tokens, and tokens that bear loss.

    The last ``n_loss`` tokens of an example bear loss: its response, behind the prompt.
    """

    def __init__(self, n_tokens: np.ndarray, n_loss: np.ndarray, limits: Limits):
        self.limits, self.prompts = limits, (n_tokens - n_loss).tolist()
        self.held: dict[tuple[int, int], list[Piece]] = {}
        for example, size in enumerate(n_tokens.tolist()):
            at = 0
            while at < size:
                end = at + self.fitting(Piece(example, at, size), limits.tokens, limits.loss_tokens)
                piece = Piece(example, at, end)
                self.held.setdefault((end - at, self.loss(piece)), []).append(piece)
                at = end
        self.demands = sorted(self.held)

    def loss(self, piece: Piece) -> int:
        return max(0, piece.end - max(piece.start, self.prompts[piece.example]))

    def fitting(self, piece: Piece, room: int, room_loss: int) -> int:
        """How many tokens of a piece fit, from its start."""
        prompt = max(0, self.prompts[piece.example] - piece.start)
        return min(room, prompt + room_loss, piece.end - piece.start)

    def add(self, piece: Piece) -> None:
        demand = piece.end - piece.start, self.loss(piece)
        if demand not in self.held:
            self.held[demand] = []
            insort(self.demands, demand)
        self.held[demand].append(piece)

    def take(self, room: int, room_loss: int, whole: bool) -> Piece | None:
        """The best match for the room that is left, of the pieces that fit as a whole or of all.

        Demands and room count as shares of their limits, and the one example adds the same to
        every dot product.  No more tokens bear loss than there are, so the search from the
        most tokens downwards ends where even a piece full of loss would match less well.
        """
        weight, weight_loss = room / self.limits.tokens**2, room_loss / self.limits.loss_tokens**2
        best, chosen = 0.0, None
        for at in range(bisect_left(self.demands, (room + 1, 0)) if whole else len(self.demands), 0, -1):
            tokens, loss = self.demands[at - 1]
            if tokens * (weight + weight_loss) <= best:
                break
            score = tokens * weight + loss * weight_loss
            if score > best and (loss <= room_loss or not whole):
                best, chosen = score, at - 1
        if chosen is None:
            return None
        same = self.held[self.demands[chosen]]
        piece = same.pop()
        if not same:
            del self.held[self.demands.pop(chosen)]
        return piece


def sequences(n_tokens: np.ndarray, n_loss: np.ndarray, limits: Limits = Limits(), cut: bool = True) -> Iterator[list[Piece]]:
    """Pack examples of given sizes; yields the pieces of one sequence after another.

    Examples over a limit by themselves are always cut into the largest parts that fit.
    With ``cut``, one more is cut wherever a sequence has room that no whole piece fits.  A
    sequence that still ends up neither full nor a power of two long is cut back to the next
    such length, since neither needs padding.  Examples without tokens are in no sequence.
    """
    waiting = Waiting(n_tokens, n_loss, limits)
    while waiting.demands:
        room, room_loss, pieces = limits.tokens, limits.loss_tokens, []
        while room and waiting.demands and len(pieces) < limits.examples:
            piece = waiting.take(room, room_loss, whole=True) or (waiting.take(room, room_loss, whole=False) if cut else None)
            if piece is None:
                break
            middle = piece.start + waiting.fitting(piece, room, room_loss)
            if middle < piece.end:
                waiting.add(piece._replace(start=middle))
            if middle == piece.start:
                break
            piece = piece._replace(end=middle)
            pieces.append(piece)
            room, room_loss = room - (middle - piece.start), room_loss - waiting.loss(piece)
        over = limits.tokens - room
        over = over - (1 << over.bit_length() - 1) if cut and room else 0
        while over:
            last = pieces.pop()
            middle = max(last.start, last.end - over)
            waiting.add(last._replace(start=middle))
            over -= last.end - middle
            if middle > last.start:
                pieces.append(last._replace(end=middle))
        yield pieces


PACKED = "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, n_loss bigint, ids binary"


def pack_examples(
    docs: DataFrame, tokenizer_path: str, limits: Limits = Limits(), end_id: int = 1, cut: bool = True,
    id_col: str = "doc_id", text_col: str = "text", prompt_col: str | None = None,
) -> DataFrame:
    """Encode examples and pack them into training sequences.

    An example is its prompt, if ``prompt_col`` names one, its text and ``end_id``.  All but
    the prompt bears loss.  One row per piece: ``doc_id``, ``start`` (ids of the example
    before the piece), ``length``, ``doc_tokens`` (ids of the whole example),
    ``sequence_id``, ``offset`` (of the piece in its sequence, without gaps), ``n_loss`` and
    ``ids`` (little-endian, four bytes each).  See :func:`sequences` for ``cut``.

    Null and empty texts consist of ``end_id`` alone.  Repeated rows are packed each by
    itself.  An empty table gives no rows.

    Every task packs the rows it reads, in groups, so texts are not shuffled.  Sequence ids
    are led by the number of the partition.
    """
    content = read_shared(docs.sparkSession, tokenizer_path)
    prompt = F.lit("") if prompt_col is None else F.coalesce(docs[prompt_col], F.lit(""))
    rows = docs.select(docs[id_col].alias("id"), prompt.alias("prompt"), F.coalesce(docs[text_col], F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(content.value)
        end = array(tokens.kind, [end_id]).tobytes()
        number = TaskContext.get().partitionId() << 33
        held, doc_ids, n_loss, n_bytes = [], [], [], 0
        for batch in chain(small_batches(batches), [None]):
            if batch is not None:
                doc_ids.append(batch["id"])
                for before, text in zip(batch["prompt"].to_pylist(), batch["text"].to_pylist(), strict=True):
                    response = tokens.encode(text) + end
                    held.append((tokens.encode(before) if before else b"") + response)
                    n_loss.append(len(response) // len(end))
                    n_bytes += len(held[-1])
            if held and (batch is None or n_bytes >= GROUP * len(end)):
                for packed, n_sequences in packed_group(pa.chunked_array(doc_ids), held, np.array(n_loss), np.dtype(tokens.kind), number):
                    yield packed
                    number += n_sequences
                held, doc_ids, n_loss, n_bytes = [], [], [], 0

    def packed_group(
        doc_ids: pa.ChunkedArray, held: list[bytes], n_loss: np.ndarray, kind: np.dtype, number: int
    ) -> Iterator[tuple[pa.RecordBatch, int]]:
        """The rows of some hundred sequences at a time, with the number of sequences."""
        sizes = np.array([len(ids) for ids in held]) // kind.itemsize
        pieces, ends = [], []
        for sequence in chain(sequences(sizes, n_loss, limits, cut), [None]):
            if sequence is not None:
                pieces += sequence
                ends.append(len(pieces))
            if pieces and (sequence is None or len(ends) == 256):
                example, start, stop = np.array(pieces).T
                length = stop - start
                per_sequence = np.diff([0, *ends])
                firsts = np.repeat([0, *ends[:-1]], per_sequence)
                before = np.cumsum(length) - length
                ids = [np.frombuffer(held[i], kind)[a:b].astype("<u4").tobytes() for i, a, b in pieces]
                prompts = sizes[example] - n_loss[example]
                columns = [
                    start, length, sizes[example], number + np.repeat(np.arange(len(ends)), per_sequence),
                    before - before[firsts], np.maximum(0, stop - np.maximum(start, prompts)),
                ]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(example)).combine_chunks(), *map(pa.array, columns), pa.array(ids, pa.binary())],
                    names=["id", "start", "length", "doc_tokens", "sequence_id", "offset", "n_loss", "ids"],
                ), len(ends)
                number += len(ends)
                pieces, ends = [], []

    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, {PACKED}").withColumnRenamed("id", id_col)
