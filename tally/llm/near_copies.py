"""Near copies among documents, by MinHash, bands and odd sketches.

A document is the set of its word shingles.  MinHash samples, taken in bands, bring
documents that may be alike into common groups.  Within a group the samples are folded
into parity bitmaps, odd sketches: the number of bits in which two of them differ gives a
close estimate of a high similarity.  Pairs that the estimate does not rule out are
confirmed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.components import components, write_links
from tally.llm.hashing import RangeHashes, mix
from tally.llm.rows import small_batches
from tally.sources.tables import new_run_dir, write_table

WORDS = 5
PERCENT = 80
#: Bands and samples per band: two documents of similarity 0.85 miss each other once in 300,000 times.
BANDS, BAND_ROWS = 40, 8
SKETCH_BITS = 1024
#: How far below the wanted similarity an estimate may lie and still be checked, about five standard errors.
MARGIN = 0.1
#: Documents of a group that one task compares with as many others.
BLOCK = 1_024

_MULTIPLIERS = np.random.default_rng(7).integers(1 << 62, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def shingles(text: str, words: int) -> np.ndarray:
    """The distinct hashed shingles of a text, in order.

    A-Z count as lower case, and words end at ASCII white space.  A text of fewer words
    is one shingle; a text without words has none.
    """
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8)
    blank = np.concatenate([[True], _BLANK[data], [True]])
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    hashes = RangeHashes(data).of(starts, ends)
    size = min(words, len(hashes))
    total = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        total = mix(total + hashes[i:i + len(total)])
    return np.unique(total)


def samples(shingle_set: np.ndarray) -> np.ndarray:
    """One MinHash sample for each multiplier."""
    lows = [(shingle_set[at:at + 2048, None] * _MULTIPLIERS).min(axis=0) for at in range(0, len(shingle_set), 2048)]
    return np.minimum.reduce(lows)


def band_keys(sampled: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in sampled.reshape(BANDS, BAND_ROWS).T:
        keys = mix(keys * np.uint64(31) + column)
    return keys.view(np.int64)


def odd_sketch(sampled: np.ndarray) -> np.ndarray:
    """The parity, for each bit, of the samples that fall on it."""
    bits = mix(sampled + np.arange(len(sampled), dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    odd = np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def most_differing_bits(similarity: float) -> int:
    """The number of differing bits expected of two sketches at a similarity."""
    differing = 2 * BANDS * BAND_ROWS * (1 - similarity)
    return math.ceil(SKETCH_BITS / 2 * (1 - math.exp(-2 * differing / SKETCH_BITS)))


def links_within(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Confirmed links that connect whatever similar sets connect.

    Sets already connected are not compared again, so a group of copies costs about one
    comparison for each of them.
    """
    sketches = np.stack([odd_sketch(samples(s)) for s in sets])
    most = most_differing_bits(max(0.0, percent / 100 - MARGIN))
    labels = np.arange(len(sets))
    links = []
    for i in range(1, len(sets)):
        differing = np.bitwise_count(sketches[:i] ^ sketches[i]).sum(axis=1)
        near = np.flatnonzero(differing <= most)
        near = near[np.argsort(differing[near], kind="stable")]
        while len(near):
            j, near = near[0], near[1:]
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                links.append((i, int(j)))
                labels[labels == labels[j]] = labels[i]
                near = near[labels[near] != labels[i]]
    return links


def near_copies(
    docs: DataFrame, words: int = WORDS, percent: int = PERCENT, block: int = BLOCK,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    One row per row with an id: ``doc_id``, ``n_shingles``, ``component_id`` (smallest id
    reachable by links, itself included) and ``kept`` (whether that is the row itself).
    Null texts and texts without words have no shingles and link with nothing.  A row that
    occurs twice is returned twice; rows with the same id must have the same text.

    Documents with equal sets are one node.  The others meet where they share a band; who
    is connected by bands forms a group.  Groups are compared exactly, large ones block by
    block in different tasks.
    """
    folder = new_run_dir(docs.sparkSession, None, "near-copies")
    texts = docs.select(docs[id_col].cast("bigint").alias("id"), docs[text_col].alias("text")).where("id is not null")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, keys, digests = [], [], []
            for text in batch["text"].to_pylist():
                found = shingles(text or "", words)
                sizes.append(len(found))
                keys.append(band_keys(samples(found)) if len(found) else None)
                digests.append(f"{found.sum():016x}{mix(found).sum():016x}" if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.string()), pa.array(keys, pa.list_(pa.int64()))],
                names=["id", "n", "digest", "bands"],
            )

    described = write_table(texts.mapInArrow(describe, "id bigint, n bigint, digest string, bands array<bigint>"), f"{folder}/described")
    distinct = write_table(
        described.where("n > 0").groupBy("digest").agg(F.min("id").alias("id"), F.first("bands").alias("bands")), f"{folder}/distinct"
    )

    in_band = distinct.select("id", F.explode("bands").alias("band"))
    bands = in_band.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("band", "first")
    met = in_band.join(write_links(bands, f"{folder}/bands"), "band").where("id != first").select("id", "first").distinct()
    groups = components(met)
    grouped = groups.select(F.col("node").alias("id"), F.col("component").alias("in_group"))
    grouped = write_links(grouped.union(groups.select("component", "component").distinct()), f"{folder}/groups")

    sizes = grouped.groupBy("in_group").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    sizes = write_links(sizes, f"{folder}/sizes")
    placed = grouped.join(sizes, "in_group").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    # Every block meets every other one; a single block meets itself.
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: (i != F.col("own")) | (F.col("blocks") == 1))
    pairs = F.transform(others, lambda i: F.struct(F.least(i, F.col("own")).alias("a"), F.greatest(i, F.col("own")).alias("b")))

    def as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = pa.array([shingles(text, words).tobytes() for text in batch["text"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["in_group"], batch["pairs"], sets], names=["id", "in_group", "pairs", "set"])

    member_texts = texts.join(placed.select("id", "in_group", pairs.alias("pairs")), "id").select("id", "in_group", "pairs", "text")
    member_sets = member_texts.mapInArrow(as_sets, "id bigint, in_group bigint, pairs array<struct<a:int,b:int>>, set binary")
    meetings = member_sets.select("id", "in_group", "set", F.explode("pairs").alias("pair")).select("id", "in_group", "pair.a", "pair.b", "set")

    def compare(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        order = np.argsort(ids)
        stored = table["set"].to_pylist()
        found = links_within([np.frombuffer(stored[i], np.uint64) for i in order], percent)
        ends = ids[order][np.array(found, np.int64).reshape(-1, 2)]
        return pa.table({"x": ends[:, 0], "y": ends[:, 1]})

    links = meetings.groupBy("in_group", "a", "b").applyInArrow(compare, "x bigint, y bigint")
    linked = components(links).withColumnRenamed("node", "id")
    classes = distinct.select("id", "digest").join(linked, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    classes = write_table(classes, f"{folder}/classes")
    component = F.coalesce("component", "id")
    return described.select("id", "n", "digest").join(classes, "digest", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"), (component == F.col("id")).alias("kept")
    )
