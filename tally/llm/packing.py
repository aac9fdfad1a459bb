"""Packing documents into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Iterator, Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.rows import per_document, read_shared
from tally.llm.token_files import encoder

#: Permitted sequence lengths and the cost of computing one sequence of each: in
#: proportion to its length, plus the share of attention that grows with its square.
COSTS = {length: length * (1 + length / 32768) for length in (512, 1024, 2048, 4096, 8192)}
#: Pieces that one task packs together.
GROUP = 100_000


def best_fit(sizes: np.ndarray, costs: Mapping[int, float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cheapest of the packings whose bins open with at least each permitted length.

    Which length pays depends on all pieces together: the pieces that a bin could hold may
    go to others.
    """
    packings = (_best_fit(sizes, costs, least) for least in sorted(costs))
    return min(packings, key=lambda packing: sum(costs[length] for length in packing[2].tolist()))


def _best_fit(sizes: np.ndarray, costs: Mapping[int, float], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack pieces by decreasing size; returns each piece's bin, its offset and the bins' lengths.

    A piece goes to the open bin that it leaves with the least room.  If it fits none, a
    bin opens.  Its length, ``least`` or more, is the one that costs least for each token
    when filled with the largest pieces that fit, from this one on.  At the end every bin
    shrinks to the cheapest length that holds its contents.  Pieces must not exceed the
    largest length.
    """
    lengths = sorted(costs)
    final = {shortest: min(lengths[i:], key=lambda n: (costs[n], n)) for i, shortest in enumerate(lengths)}
    order = np.argsort(-sizes, kind="stable")
    negated = (-sizes[order]).tolist()

    def filled(length: int, at: int) -> int:
        """The tokens that a bin holds when filled from the pieces from ``at`` on."""
        free = length
        while free and (at := bisect_left(negated, -free, at)) < len(negated) and negated[at]:
            size = -negated[at]
            end = bisect_right(negated, -size, at)
            free -= min(end - at, free // size) * size
            at = end
        return length - free

    def opened(at: int) -> int:
        def cost(length: int) -> tuple[float, int]:
            tokens = filled(length, at)
            return costs[final[lengths[bisect_left(lengths, tokens)]]] / max(tokens, 1), -length

        return min(lengths[bisect_left(lengths, max(least, -negated[at])):], key=cost)

    room: list[tuple[int, int]] = []
    used: list[int] = []
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    for rank, piece in enumerate(order.tolist()):
        size = int(sizes[piece])
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, number = room.pop(at)
        else:
            free, number = opened(rank), len(used)
            used.append(0)
        bins[piece], offsets[piece] = number, used[number]
        used[number] += size
        if free > size:
            insort(room, (free - size, number))
    return bins, offsets, np.array([final[lengths[bisect_left(lengths, n)]] for n in used], np.int64)


def pack(sized: DataFrame, costs: Mapping[int, float] = COSTS, group: int = GROUP) -> DataFrame:
    """Assign every document to training sequences.

    ``sized`` has ``doc_id`` and ``n_tokens``.  A document longer than the largest
    permitted length is cut into pieces of that length and a rest.  One row per piece:
    ``doc_id``, ``piece`` (from 0), ``n_tokens`` of the piece, ``sequence_id``,
    ``sequence_length`` and ``start`` of the piece in its sequence.  Sequences are numbered
    within each partition, whose number leads the id, so ids are unique without
    coordination and the same when a task runs again.
    Documents without tokens, or with a null count, form one piece of no tokens; repeated
    rows are packed each by itself.

    Tasks pack groups of pieces on their own; a group is large enough that the few
    sequences it leaves open at the end do not matter.
    """
    longest = max(costs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        held, n_held = [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch)
                n_held += batch.num_rows
            if n_held >= group or batch is None and n_held:
                table = pa.Table.from_batches(held)
                bins, offsets, lengths = best_fit(table["n_tokens"].to_numpy(), costs)
                for name, column in (
                    ("sequence_id", number + bins), ("sequence_length", lengths[bins]), ("start", offsets)
                ):
                    table = table.append_column(name, pa.array(column))
                yield from table.to_batches(max_chunksize=10_000)
                number += len(lengths)
                held, n_held = [], 0

    total = F.coalesce(F.col("n_tokens"), F.lit(0)).cast("bigint")
    last = F.greatest(F.ceil(total / longest) - 1, F.lit(0)).cast("bigint")
    pieces = sized.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), total.alias("total"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("piece"),
    ).select(
        "doc_id", "piece",
        F.least(F.col("total") - F.col("piece") * longest, F.lit(longest)).cast("bigint").alias("n_tokens"),
    )
    return pieces.mapInArrow(
        run, "doc_id bigint, piece bigint, n_tokens bigint, sequence_id bigint, sequence_length bigint, start bigint"
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, costs: Mapping[int, float] = COSTS, end_tokens: int = 1
) -> DataFrame:
    """Count the tokens of every document and pack the documents into training sequences.

    Each document takes ``end_tokens`` more than its text, room for the id that ends it.
    Null and empty texts take that room alone.  The columns are those of :func:`pack`.
    """
    content = read_shared(docs.sparkSession, tokenizer_path)

    def make() -> Callable[[str], tuple]:
        tokens = encoder(content.value)
        return lambda text: (tokens.count(text) + end_tokens,)

    def release() -> None:
        # Workers are used again, by other stages too, and would hold these words as long as they live.
        encoder(content.value).forget()

    return pack(per_document(docs, "doc_id", "text", "n_tokens bigint", make, release), costs)
