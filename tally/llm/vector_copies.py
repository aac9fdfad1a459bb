"""Near copies among embeddings, found with a forest of random projection trees.

Each tree splits the vectors again and again along random directions at the median.
Vectors near a split go to both sides, so close pairs rarely part, and several trees make
up for the rest.  All pairs within a leaf are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.components import components
from tally.llm.vectors import is_whole, matrix
from tally.sources.tables import new_run_dir, write_table

TREES = 8
#: Vectors per leaf, those of neighbouring leaves included, that the depth of the trees aims at.
LEAF = 2_000
#: Leaves that a vector is in per tree on average.  Deeper trees send fewer vectors to both
#: sides of each split, so this holds for tables of any size.
COPIES = 3.0
#: Share of the vectors that go to both sides of a split at most.
ZONE = 0.25
#: Vectors that the splits are fitted on at most.
SAMPLE_ROWS = 20_000
#: Vectors of a leaf that one task compares with as many others at a time.
BLOCK = 2_048


@dataclass(frozen=True)
class Forest:
    """One direction and zone width for each level of a tree, one threshold for each node.

    Vectors that lie closer to a threshold than the width go to both sides.
    """

    directions: np.ndarray
    thresholds: np.ndarray
    widths: np.ndarray

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and leaf numbers; a row has a leaf in every tree, and more where it spilled."""
        trees, depth, _ = self.directions.shape
        rows_out, leaves_out = [], []
        for tree in range(trees):
            projected = vectors @ self.directions[tree].T
            rows, nodes = np.arange(len(vectors)), np.ones(len(vectors), np.int64)
            for level in range(depth):
                beyond = projected[rows, level] - self.thresholds[tree, nodes]
                width = self.widths[tree, level]
                left, right = beyond < width, beyond >= -width
                rows = np.concatenate([rows[left], rows[right]])
                nodes = np.concatenate([nodes[left] * 2, nodes[right] * 2 + 1])
            rows_out.append(rows)
            leaves_out.append(nodes + (tree << depth + 1))
        return np.concatenate(rows_out), np.concatenate(leaves_out)


def fit_forest(sample: np.ndarray, n_total: int, trees: int = TREES, leaf: int = LEAF, seed: int = 11) -> Forest:
    """Random unit directions with the sample's median in each node, deep enough for ``n_total`` vectors.

    Nodes that hold less than eight vectors of the sample take the median of the whole sample.
    """
    depth = math.ceil(math.log2(n_total * COPIES / leaf)) if n_total > leaf else 0
    rng = np.random.default_rng(seed)
    directions = rng.standard_normal((trees, depth, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    thresholds, widths = np.zeros((trees, 1 << depth)), np.zeros((trees, depth))
    zone = min(ZONE, COPIES ** (1 / depth) - 1) if depth else 0.0
    for tree in range(trees):
        projected = sample @ directions[tree].T
        nodes = np.ones(len(sample), np.int64)
        for level in range(depth):
            order = np.argsort(nodes, kind="stable")
            bounds = np.searchsorted(nodes[order], np.arange(1 << level, (2 << level) + 1))
            of_nodes = thresholds[tree, 1 << level:2 << level]
            of_nodes[:] = np.median(projected[:, level])
            for i in np.flatnonzero(np.diff(bounds) >= 8):
                of_nodes[i] = np.median(projected[order[bounds[i]:bounds[i + 1]], level])
            beyond = projected[:, level] - thresholds[tree, nodes]
            widths[tree, level] = np.quantile(np.abs(beyond), zone)
            nodes = nodes * 2 + (beyond >= 0)
    return Forest(directions, thresholds, widths)


def _met_before(leaves: list[np.ndarray], others: list[np.ndarray], leaf: int) -> np.ndarray:
    """Which pairs also share a leaf of a smaller number, where they were counted already."""
    earlier = [[x[x < leaf] for x in side] for side in (leaves, others)]
    shared = np.intersect1d(*(np.concatenate([*side, np.empty(0, np.int64)]) for side in earlier))
    marks = []
    for side in earlier:
        mark = np.zeros((len(side), len(shared)), np.float32)
        row = np.repeat(np.arange(len(side)), [len(x) for x in side])
        flat = np.concatenate([*side, np.empty(0, np.int64)])
        at = np.searchsorted(shared, flat)
        known = np.flatnonzero(at < len(shared))
        known = known[shared[at[known]] == flat[known]]
        mark[row[known], at[known]] = 1
        marks.append(mark)
    return marks[0] @ marks[1].T > 0


def _join(linked: np.ndarray, ids: np.ndarray, other_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spread the smallest id along the links until nothing changes."""
    labels, other_labels = ids.copy(), other_ids.copy()
    a, b = np.nonzero(linked)
    while True:
        before = labels.copy(), other_labels.copy()
        np.minimum.at(other_labels, b, labels[a])
        np.minimum.at(labels, a, other_labels[b])
        if np.array_equal(before[0], labels) and np.array_equal(before[1], other_labels):
            return labels, other_labels


def _compare(leaf: int, first: pa.RecordBatch, second: pa.RecordBatch | None, at_least: float) -> pa.RecordBatch | None:
    """Count the new links between two blocks of a leaf, or within one, and name a linked vector for each."""
    other = second or first
    ids, other_ids = first["id"].to_numpy(), other["id"].to_numpy()
    linked = matrix(first["vector"]) @ matrix(other["vector"]).T >= at_least
    if second is None:
        np.fill_diagonal(linked, False)
    rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    if not len(rows):
        return None
    linked = linked[np.ix_(rows, columns)]
    lists = [x["leaves"].take(pa.array(at)) for x, at in ((first, rows), (other, columns))]
    leaves = [[np.asarray(x) for x in side.to_pylist()] for side in lists]
    new = linked & ~_met_before(*leaves, leaf)
    labels, other_labels = _join(linked, ids[rows], other_ids[columns])
    found = [(ids[rows], new.sum(axis=1), labels)]
    if second is not None:
        found.append((other_ids[columns], new.sum(axis=0), other_labels))
    columns_out = [np.concatenate(column) for column in zip(*found)]
    return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns_out], names=["id", "n", "near"])


def vector_copies(
    embeddings: DataFrame, at_least: float = 0.9, trees: int = TREES, leaf: int = LEAF, block: int = BLOCK,
    sample_rows: int = SAMPLE_ROWS, id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """Link vectors whose cosine is ``at_least`` or more.

    One row per row with an id: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable by links, itself included) and ``kept``
    (whether that is the row itself).  Vectors that are null, empty, zero or hold a null
    or a number that is not finite link with nothing.  All vectors must have the same
    length.  Rows with the same id count as one vector, and each of them gets its result.

    The trees are fitted on at most about ``sample_rows`` vectors and hold all of them.  A
    leaf with more than ``block`` vectors is compared block by block in different tasks.
    No pairs are written: tasks return counts and one linked vector for each.
    """
    spark = embeddings.sparkSession
    folder = new_run_dir(spark, None, "vector-copies")
    rows = embeddings.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where("id is not null")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    whole = rows.where(is_whole(F.col("vector"))).withColumn("norm", norm).where("norm > 0")
    unit = whole.select("id", F.transform("vector", lambda x: x / F.col("norm")).alias("vector"))
    n_total = unit.select("id").distinct().count()
    share = int(min(1.0, sample_rows / max(n_total, 1)) * 1_000_000)
    sample = unit.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share).dropDuplicates(["id"]).select("vector").toArrow()["vector"]
    nothing = rows.select(F.col("id").alias("vec_id"), F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    if not len(sample):
        return nothing
    forest = spark.sparkContext.broadcast(fit_forest(matrix(sample.combine_chunks()), n_total, trees, leaf))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, leaves = forest.value.leaves(matrix(batch["vector"]))
            order = np.lexsort((leaves, at))
            ends = np.searchsorted(at[order], np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(leaves[order]))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], lists], names=["id", "vector", "leaves"])

    placed = write_table(unit.dropDuplicates(["id"]).mapInArrow(place, "id bigint, vector array<double>, leaves array<bigint>"), f"{folder}/placed")
    in_leaf = placed.withColumn("leaf", F.explode("leaves"))
    sizes = in_leaf.groupBy("leaf").count().where("count > 1").select("leaf", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    sizes = write_table(sizes, f"{folder}/sizes")
    own = F.pmod(F.xxhash64("id", "leaf"), F.col("blocks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(
        F.least(i, F.col("own")).alias("a"), F.greatest(i, F.col("own")).alias("b")
    ))
    meetings = in_leaf.join(sizes, "leaf").withColumn("own", own).withColumn("pair", F.explode(meets)).select(
        "leaf", "pair.a", "pair.b", "own", "id", "vector", "leaves"
    )

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        leaf_number, a, b = (x.as_py() for x in key)
        of = table["own"].to_numpy()
        first, second = (
            pa.Table.from_batches(table.filter(pa.array(of == i)).combine_chunks().to_batches(), table.schema) for i in (a, b)
        )
        if not first.num_rows or not second.num_rows:
            return EMPTY
        found = _compare(leaf_number, first.to_batches()[0], None if a == b else second.to_batches()[0], at_least)
        return pa.Table.from_batches([found]) if found else EMPTY

    counted = meetings.groupBy("leaf", "a", "b").applyInArrow(compare, "id bigint, n bigint, near bigint")
    links = write_table(counted, f"{folder}/links")
    counts = links.groupBy("id").agg(F.sum("n").alias("n_links"))
    groups = components(links.where("id != near").select("id", "near"))
    joined = rows.select("id").join(counts, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
    component = F.coalesce("component", "id")
    return joined.select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"),
    )


EMPTY = pa.table({name: pa.array([], pa.int64()) for name in ("id", "n", "near")})
