"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are leaves.  Within each part of the dataset they are ordered, and every eight
neighbours become the digest of their digests, until one is left: the part's root.  The
parts' roots become the root of the dataset in the same way.

A node keeps a copy of the hash state before each of its children.  When a child changes,
hashing resumes at the state before it, with the new child and those to its right only.

Tasks work on blocks of ``BLOCK`` neighbours, three levels of the tree at once.  A first
pass goes up and leaves one digest for each block, a second one comes down and gives each
block the way from there to the root.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.sources.tables import new_run_dir, write_table

FANOUT = 8
LEVELS = 3
BLOCK = FANOUT**LEVELS

NODES = "tree string, position bigint, size bigint, digest string"
WAYS = "tree string, position bigint, subroot string, way array<struct<slot:int,run:array<string>>>"


class Node:
    """A digest of up to eight child digests, which resumes where a child changes."""

    def __init__(self, run: list[str]):
        self.run = run
        state, self.states = sha256(), []
        for child in run:
            self.states.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()
        self.right = ["".join(run[slot + 1:]).encode() for slot in range(len(run))]

    def others(self, slot: int) -> str:
        """The digests of all children but one."""
        return "".join(self.run[:slot] + self.run[slot + 1:])

    def replaced(self, slot: int, child: str) -> str:
        """The digest of this node if one child had another digest."""
        state = self.states[slot].copy()
        state.update(child.encode())
        state.update(self.right[slot])
        return state.hexdigest()


def levels_of(digests: list[str], size: int) -> list[list[Node]]:
    """The nodes above neighbours of a tree of ``size`` nodes, level by level.

    A tree that is one block ends at its root, however low; in a larger one every block
    has all its levels.
    """
    levels: list[list[Node]] = []
    while len(levels) < LEVELS and (size > BLOCK or len(digests) > 1):
        levels.append([Node(digests[at:at + FANOUT]) for at in range(0, len(digests), FANOUT)])
        digests = [node.digest for node in levels[-1]]
    return levels


def leaf_digest(*fields: str | Column) -> Column:
    """The SHA-256 digest of some columns of a row, each led by its size, so that no two rows look alike."""

    def written(field: str | Column) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, fields)), 256)


def _numbered(rows: DataFrame, folder: str, *order: str) -> DataFrame:
    """Add the ``position`` of every row in its ``tree``, from 0, and the ``size`` of the tree.

    Rows are range-partitioned and counted per partition, so a tree of any size is spread.
    """
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    stored = write_table(ordered.withColumn("at", F.monotonically_increasing_id()), folder)
    # The upper bits of these ids number the partitions, the lower 33 the rows of each.
    stored = stored.withColumn("partition", F.shiftright("at", 33))
    spans = stored.groupBy("tree", "partition").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    shifts = spans.select(
        "tree", "partition", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("size"),
    )
    placed = stored.join(shifts, ["tree", "partition"])
    return placed.withColumn("position", F.col("at") + F.col("shift")).drop("partition", "at", "shift")


def _block() -> Column:
    return F.floor(F.col("position") / BLOCK).alias("block")


def _in_order(table: pa.Table) -> tuple[pa.Table, list[list[Node]]]:
    table = table.sort_by("position")
    return table, levels_of(table["digest"].to_pylist(), table["size"][0].as_py())


def _layers(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """The given nodes, then one node for each of their blocks, and so on, until every tree has one."""

    def top(table: pa.Table) -> pa.Table:
        table, levels = _in_order(table)
        first = table.slice(0, 1).to_pylist()[0]
        return pa.Table.from_pydict({
            "tree": [first["tree"]], "position": pa.array([first["position"] // BLOCK]),
            "size": pa.array([-(-first["size"] // BLOCK)]), "digest": [levels[-1][0].digest if levels else first["digest"]],
        })

    layers = [nodes]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        blocks = layers[-1].select("tree", "position", "size", "digest").groupBy("tree", _block())
        layers.append(write_table(blocks.applyInArrow(top, NODES), f"{folder}-{len(layers)}"))
        largest = -(-largest // BLOCK)
    return layers


def _downwards(nodes: DataFrame, ways: DataFrame, schema: str, rows_of: Callable[..., pa.Table]) -> DataFrame:
    """Give each block of nodes the way from its top to the root."""

    def run(block: pa.Table, above: pa.Table) -> pa.Table:
        block, levels = _in_order(block)
        top = above.to_pylist()[0]
        return rows_of(block, levels, top["subroot"], top["way"])

    return nodes.groupBy("tree", _block()).cogroup(ways.groupBy("tree", "position")).applyInArrow(run, schema)


def _ways(block: pa.Table, levels: list[list[Node]], subroot: str | None, way: list[dict]) -> pa.Table:
    """The way to the root from every node of a block: at each level its slot and the children of its parent."""
    found = []
    for at in range(block.num_rows):
        own = [{"slot": at // FANOUT**i % FANOUT, "run": nodes[at // FANOUT ** (i + 1)].run} for i, nodes in enumerate(levels)]
        found.append(own + way)
    way_type = pa.list_(pa.struct([("slot", pa.int32()), ("run", pa.list_(pa.string()))]))
    return pa.Table.from_arrays(
        [block["tree"], block["position"], pa.array([subroot] * len(found), pa.string()), pa.array(found, way_type)],
        names=["tree", "position", "subroot", "way"],
    )


def _proofs(block: pa.Table, levels: list[list[Node]], subroot: str, way: list[dict]) -> pa.Table:
    """Fold every claimed leaf of a block into the root it would give."""
    above = [(step["slot"], Node(step["run"])) for step in way]
    root = above[-1][1].digest if above else subroot
    # What the proofs of all leaves below a node have in common, from the top down.
    common = ["".join(node.others(slot) for slot, node in above)]
    for nodes in reversed(levels[1:]):
        common = [
            node.others(slot) + common[at] for at, node in enumerate(nodes) for slot in range(len(node.run))
        ]
    proofs, folded = [], []
    for at, claimed in enumerate(block["claimed"].to_pylist()):
        place = at
        for nodes in levels:
            place, slot = divmod(place, FANOUT)
            claimed = nodes[place].replaced(slot, claimed)
        for slot, node in above:
            claimed = node.replaced(slot, claimed)
        folded.append(claimed)
        proofs.append((levels[0][at // FANOUT].others(at % FANOUT) if levels else "") + common[at // FANOUT if levels else 0])
    columns = [
        block["id"], block["digest"], *(pa.array([value] * len(folded), pa.string()) for value in (subroot, root)),
        pa.array(proofs, pa.string()), pa.array(folded, pa.string()),
    ]
    return pa.Table.from_arrays(columns, names=["id", "leaf", "subroot", "root", "proof", "folded_root"])


def prove(leaves: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Build the manifest of a dataset and check what is claimed of its rows against it.

    ``leaves`` has ``doc_id``, ``part`` (which part of the dataset a row belongs to),
    ``leaf`` (its digest, see :func:`leaf_digest`) and ``claimed`` (the digest of the row as
    it was found later, null if nobody looked).  Leaves are ordered by id, parts by name.

    One row per leaf: ``doc_id``, ``leaf``, the ``subroot`` of its part, the ``root``,
    ``proof`` (the digests beside its way to the root, from the leaf upwards, left to right,
    64 characters each), ``folded_root`` (what the claimed leaf and the proof give) and
    ``verified`` (whether that is the root).

    Rows without a part form a part of their own, which comes first; so do rows without an
    id within their part.  Repeated rows are leaves of their own.  An empty dataset gives
    no rows.  The digests of all levels are stored under ``out_dir``.
    """
    folder = new_run_dir(leaves.sparkSession, out_dir, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), F.col("part").cast("string")), F.lit("-"))
    digests = write_table(leaves.select(
        tree.alias("tree"), F.col("doc_id").alias("id"), F.col("leaf").alias("digest"),
        F.coalesce("claimed", "leaf").alias("claimed"),
    ), f"{folder}/digests")
    layers = _layers(_numbered(digests, f"{folder}/leaves", "id", "digest", "claimed"), f"{folder}/nodes")
    parts = layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("part"), "digest")
    upper = _layers(_numbered(parts, f"{folder}/parts", "part"), f"{folder}/part-nodes")

    none = F.array().cast("array<struct<slot:int,run:array<string>>>")
    ways = upper[-1].select("tree", "position", F.lit(None).cast("string").alias("subroot"), none.alias("way"))
    for nodes in reversed(upper[:-1]):
        ways = _downwards(nodes.select("tree", "position", "size", "digest"), ways, WAYS, _ways)
    ways = upper[0].select("part", "position", F.col("digest").alias("own")).join(ways, "position").select(
        F.col("part").alias("tree"), F.lit(0).cast("bigint").alias("position"), F.col("own").alias("subroot"), "way"
    )
    for nodes in reversed(layers[1:-1]):
        ways = _downwards(nodes, ways, WAYS, _ways)
    id_type = leaves.schema["doc_id"].dataType.simpleString()
    schema = f"id {id_type}, leaf string, subroot string, root string, proof string, folded_root string"
    proofs = _downwards(layers[0].select("tree", "position", "size", "digest", "id", "claimed"), ways, schema, _proofs)
    return proofs.withColumnRenamed("id", "doc_id").withColumn("verified", F.col("folded_root") == F.col("root"))
