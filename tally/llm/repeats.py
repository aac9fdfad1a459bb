"""Removing long passages that occur earlier in the corpus.

A passage of ``length`` bytes that starts at a smaller (document, position) makes every
later copy of it redundant.  Comparing all positions with all others is not possible, so
passages meet by their seed: the run of ``SEED`` bytes with the smallest hash inside them.
Equal passages have equal seeds.

* Neighbouring passages mostly share their seed; together they form a region.  Of regions
  with the same bytes all but the first are copies, which their hashes tell.
* Regions that share a seed but differ elsewhere agree only in part.  Their bytes are
  gathered and put into suffix order.  A suffix has a previous factor of full length if a
  smaller position with the same first bytes stands next to it in that order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.hashing import RangeHashes
from tally.llm.rows import small_batches
from tally.sources.tables import new_run_dir, write_table

LENGTH = 100
SEED = 32
#: Regions that a task gathers before it drops those it has seen and passes on the rest.
GATHERED = 500_000
#: Passages with seeds this close to the same place of the seed are compared together.
STEP = 16

REGION = np.dtype([("seed", "<u8"), ("bytes", "<u8"), ("doc", "<i8"), ("start", "<u4"), ("n", "u1")])
MARKS = "doc bigint, start bigint, n bigint, unclear boolean"


def seed_positions(hashes: RangeHashes, size: int, length: int) -> np.ndarray:
    """For each passage of a text, by its start, the position of its seed."""
    at = np.arange(size - SEED + 1)
    # The hash in the upper half decides, the position in the lower half breaks ties to the left.
    lowest = hashes.of(at, at + SEED) >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)
    wanted, width = length - SEED + 1, 1
    while width * 2 <= wanted:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if width < wanted:
        lowest = np.minimum(lowest[:len(lowest) - (wanted - width)], lowest[wanted - width:])
    return (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)


def regions(doc: int, text: bytes, length: int = LENGTH) -> np.ndarray:
    """The regions of a document: seed, hash of the bytes, first passage and number of passages."""
    data = np.frombuffer(text, np.uint8)
    if len(data) < length:
        return np.empty(0, REGION)
    hashes = RangeHashes(data)
    seeds = seed_positions(hashes, len(data), length)
    first = np.flatnonzero(np.concatenate([[True], seeds[1:] != seeds[:-1]]))
    n = np.diff(np.concatenate([first, [len(seeds)]]))
    out = np.empty(len(first), REGION)
    out["seed"] = hashes.of(seeds[first], seeds[first] + SEED)
    out["bytes"] = hashes.of(first, first + n - 1 + length)
    out["doc"], out["start"], out["n"] = doc, first, n
    return out


def split_copies(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first region of each content, ordered by seed, and the later ones.

    Rows that occur twice have each region twice.  That is one place, not a copy of itself.
    """
    ordered = found[np.lexsort((found["start"], found["doc"], found["bytes"], found["seed"]))]
    again = np.concatenate([[False], ordered[1:] == ordered[:-1]])[:len(ordered)]
    ordered = ordered[~again]
    same = (ordered["seed"][1:] == ordered["seed"][:-1]) & (ordered["bytes"][1:] == ordered["bytes"][:-1])
    later = np.concatenate([[False], same])[:len(ordered)]
    return ordered[~later], ordered[later]


def previous_factors(data: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
    """Those of ``positions`` whose ``length`` bytes also start at a smaller one of them.

    There must be ``length`` bytes at each position, and positions must ascend.
    Suffixes whose hash no other one shares are left out first.  The others are put into
    suffix order by ``length`` bytes, equal ones by position, so that the nearest smaller
    position is the one before.
    """
    hashes = RangeHashes(data).of(positions, positions + length)
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    shared = np.zeros(len(positions), bool)
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    positions = positions[shared]
    if not len(positions):
        return positions
    suffixes = np.lib.stride_tricks.sliding_window_view(data, length)[positions].view(f"S{length}").ravel()
    order = np.argsort(suffixes, kind="stable")
    return np.sort(positions[order[1:][suffixes[order[1:]] == suffixes[order[:-1]]]])


def steps_of(seeds: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut runs of passages where their distance from the seed enters another step.

    Returns the first passage of each piece, the number of passages, and the place from
    which on all passages of that step share their bytes.  Steps are counted from the
    seed, so equal passages fall into the same step.
    """
    at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    steps = (seeds[at] - at) // STEP
    new = np.concatenate([[True], (steps[1:] != steps[:-1]) | (seeds[at[1:]] != seeds[at[:-1]]) | (np.diff(at) != 1)])
    first = np.flatnonzero(new)
    return at[first], np.diff(np.concatenate([first, [len(at)]])), seeds[at[first]] - steps[first] * STEP


def _as_marks(docs: np.ndarray, starts: np.ndarray, n: np.ndarray, unclear: bool) -> pa.RecordBatch:
    columns = [docs, starts.astype(np.int64), n.astype(np.int64), np.full(len(docs), unclear)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc", "start", "n", "unclear"])


def _bytes_of(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def mark_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Find all passages of ``length`` bytes that also start earlier.

    ``docs`` has ``id`` and ``text``.  Returns ``doc`` and ``marks``, an array of the first
    start ``start`` and the number ``n`` of consecutive passages, for documents with any.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, None, "repeats")
    bits = max(6, (4 * int(spark.conf.get("spark.sql.shuffle.partitions"))).bit_length())

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held = [], 0
        for batch in small_batches(batches):
            for doc, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                held.append(regions(doc, _bytes_of(text), length))
                n_held += len(held[-1])
                if n_held >= GATHERED:
                    yield from passed_on(held)
                    held, n_held = [], 0
        if n_held:
            yield from passed_on(held)

    def passed_on(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        first, later = split_copies(np.concatenate(held))
        groups = (first["seed"] >> np.uint64(64 - bits)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(groups)) + 1
        parts = np.split(first, cuts)
        yield pa.RecordBatch.from_arrays([
            pa.array(groups[np.concatenate([[0], cuts])].astype(np.int32)),
            pa.array([part.tobytes() for part in parts], pa.binary()),
            pa.array([part.tobytes() for part in np.array_split(later, len(parts))], pa.binary()),
        ], names=["part", "first", "later"])

    def compare(table: pa.Table) -> pa.Table:
        first, later = (np.frombuffer(b"".join(table[c].to_pylist()), REGION) for c in ("first", "later"))
        first, more = split_copies(first)
        same = first["seed"][1:] == first["seed"][:-1]
        unclear = np.concatenate([[False], same]) | np.concatenate([same, [False]]) if len(first) else np.zeros(0, bool)
        found = (later, False), (more, False), (first[unclear], True)
        return pa.Table.from_batches([_as_marks(f["doc"], f["start"], f["n"], is_unclear) for f, is_unclear in found])

    gathered = docs.mapInArrow(gather, "part int, first binary, later binary")
    marks = write_table(gathered.groupBy("part").applyInArrow(compare, MARKS), f"{folder}/marks")

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            keys, ids, starts, pieces = [], [], [], []
            for doc, text, places in zip(*(batch[c].to_pylist() for c in ("id", "text", "places")), strict=True):
                data = _bytes_of(text)
                hashes = RangeHashes(np.frombuffer(data, np.uint8))
                runs = np.array([(place["start"], place["n"]) for place in places])
                first, n, inner = steps_of(seed_positions(hashes, len(data), length), runs[:, 0], runs[:, 1])
                keys.append(hashes.of(inner, inner - STEP + 1 + length) >> np.uint64(64 - bits))
                ids.append(np.full(len(first), doc))
                starts.append(first)
                pieces += [data[a:b] for a, b in zip(first.tolist(), (first + n - 1 + length).tolist(), strict=True)]
            if pieces:
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate(keys).astype(np.int32)), pa.array(np.concatenate(ids)),
                    pa.array(np.concatenate(starts)), pa.array(pieces, pa.binary()),
                ], names=["part", "doc", "start", "bytes"])

    def order_suffixes(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc", "ascending"), ("start", "ascending")])
        docs, starts = table["doc"].to_numpy(), table["start"].to_numpy()
        # Rows that occur twice bring each piece twice.
        table = table.filter(pa.array(np.concatenate([[True], (docs[1:] != docs[:-1]) | (starts[1:] != starts[:-1])])))
        texts = table["bytes"].to_pylist()
        sizes = np.array([len(text) for text in texts])
        ends = np.cumsum(sizes)
        data = np.frombuffer(b"".join(texts), np.uint8)
        row = np.repeat(np.arange(len(sizes)), sizes)
        whole = np.flatnonzero(np.arange(len(data)) + length <= ends[row])
        at = previous_factors(data, whole, length)
        row = row[at]
        docs, starts = table["doc"].to_numpy()[row], table["start"].to_numpy()[row] + at - (ends - sizes)[row]
        first = np.flatnonzero(np.concatenate([[True], (docs[1:] != docs[:-1]) | (np.diff(starts) != 1)])[:len(at)])
        n = np.diff(np.concatenate([first, [len(at)]]))
        return pa.Table.from_batches([_as_marks(docs[first], starts[first], n, False)])

    unclear = marks.where("unclear").groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("places"))
    cut = docs.join(unclear, docs["id"] == unclear["doc"]).select("id", "text", "places")
    pieces = cut.mapInArrow(cut_out, "part int, doc bigint, start bigint, bytes binary")
    factors = pieces.groupBy("part").applyInArrow(order_suffixes, MARKS)
    everything = marks.where("not unclear").union(factors)
    return everything.groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("marks"))


def removed_bytes(size: int, marks: list[dict] | None, length: int = LENGTH) -> np.ndarray:
    """Which bytes of a text its marked passages cover."""
    change = np.zeros(size + 1, np.int64)
    if marks:
        starts = np.array([m["start"] for m in marks])
        np.add.at(change, starts, 1)
        np.add.at(change, starts + np.array([m["n"] for m in marks]) - 1 + length, -1)
    return np.cumsum(change[:-1]) > 0


def repeat_report(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What removing repeated passages leaves of every document.

    One row per row with an id: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes) and ``kept_sha256`` of the remaining bytes.  Null and short texts lose
    nothing.  A row that occurs twice is no copy of itself; rows with the same id must have
    the same text.
    """
    rows = docs.select(docs[id_col].cast("bigint").alias("id"), docs[text_col].alias("text")).where("id is not null")
    marked = mark_repeats(rows, length)
    joined = rows.join(marked, rows["id"] == marked["doc"], "left").select("id", "text", "marks")

    def digest(data: bytes, gone: np.ndarray) -> tuple:
        spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (len(gone) > 0 and gone[0]))
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        return len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            results = []
            for text, marks in zip(batch["text"].to_pylist(), batch["marks"].to_pylist(), strict=True):
                data = _bytes_of(text)
                results.append(digest(data, removed_bytes(len(data), marks, length)))
            columns = [batch["id"], *(pa.array(c) for c in zip(*results, strict=True))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return joined.mapInArrow(run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def _remaining(text: str | None, marks: list[dict] | None, length: int) -> str | None:
    if not marks:
        return text
    data = _bytes_of(text)
    values, gone = np.frombuffer(data, np.uint8), removed_bytes(len(data), marks, length)
    char = np.cumsum((values & 0xC0) != 0x80) - 1
    kept = np.bincount(char, weights=~gone) > 0
    return values[kept[char]].tobytes().decode("utf-8", "surrogatepass")


def without_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The same rows and columns with repeated passages taken out of the text.

    A character of several bytes goes only if all its bytes are repeated, so texts stay
    valid.  Texts that are repeated in full become empty.  Rows with a null id stay as they
    are.  A row that occurs twice is no copy of itself; rows with the same id must have the
    same text.
    """
    rows = docs.select(docs[id_col].cast("bigint").alias("id"), docs[text_col].alias("text")).where("id is not null")
    marked = mark_repeats(rows, length).toDF("marked id", "repeat marks")
    joined = docs.join(marked, docs[id_col].cast("bigint") == marked["marked id"], "left").drop("marked id")
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            *columns, marks = batch.columns
            pairs = zip(columns[at].to_pylist(), marks.to_pylist(), strict=True)
            columns[at] = pa.array([_remaining(text, places, length) for text, places in pairs], pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])

    return joined.mapInArrow(run, docs.schema)
