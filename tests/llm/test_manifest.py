"""The manifest against digests folded by hand, row by row."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from tally.llm.manifest import Node, leaf_digest, prove


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest("".join(found[-1][at:at + 8])) for at in range(0, len(found[-1]), 8)])
    return found


def walk(tree: list[list[str]], at: int, value: str) -> tuple[str, str]:
    """The digests beside the way up from a leaf, and what the way gives for another value there."""
    beside = ""
    for nodes in tree[:-1]:
        run, slot = list(nodes[at // 8 * 8:at // 8 * 8 + 8]), at % 8
        beside += "".join(run[:slot] + run[slot + 1:])
        run[slot] = value
        value, at = digest("".join(run)), at // 8
    return beside, value


def proofs_by_hand(rows: list[tuple]) -> list[tuple]:
    parts: dict = {}
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        parts.setdefault(row[1], []).append(row)
    names = sorted(parts, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: levels([row[2] for row in parts[name]]) for name in names}
    top = levels([trees[name][-1][0] for name in names])
    found = []
    for number, name in enumerate(names):
        for at, (doc_id, _, leaf, claimed) in enumerate(parts[name]):
            beside, value = walk(trees[name], at, claimed or leaf)
            above, value = walk(top, number, value)
            root = top[-1][0]
            found.append((doc_id, leaf, trees[name][-1][0], root, beside + above, value, value == root))
    return found


SCHEMA = "doc_id long, part string, leaf string, claimed string"


def test_proofs_equal_those_folded_by_hand(spark):
    # Parts of one leaf, of one block, and of several with a last one that holds a single leaf.
    sizes = {None: 3, "": 1, "b": 9, "a": 512, "é": 64, "z": 1025, **{f"p{i}": 2 for i in range(8)}}
    rows, number = [], 0
    for part, size in sizes.items():
        for _ in range(size):
            number += 1
            rows.append((number * 7919 % 100_003, part, digest(f"row {number}"), digest("x") if number % 3 == 0 else None))
    rows.append((None, "b", digest("no id"), None))
    got = prove(spark.createDataFrame(rows[::-1], SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(proofs_by_hand(rows), key=str)
    assert {row.verified for row in got} == {True, False}


def test_repeated_rows_and_small_datasets(spark):
    twice = [(1, "a", digest("1"), None)] * 2
    assert sorted(map(tuple, prove(spark.createDataFrame(twice, SCHEMA)).collect())) == sorted(proofs_by_hand(twice))
    single = prove(spark.createDataFrame(twice[:1], SCHEMA)).first()
    assert tuple(single) == (1, digest("1"), digest("1"), digest("1"), "", digest("1"), True)
    assert prove(spark.createDataFrame([], SCHEMA)).count() == 0


def test_leaf_digest_writes_sizes_and_nulls(spark):
    row = spark.createDataFrame([(12, "é", None, "")], "a long, b string, c string, d string")
    assert row.select(leaf_digest("a", F.col("b"), "c", "d")).first()[0] == digest("2:122:é-0:")


def test_resumed_state_equals_hashing_anew():
    run = [digest(str(i)) for i in range(8)]
    node = Node(run)
    for slot in range(8):
        assert node.replaced(slot, digest("new")) == digest("".join([*run[:slot], digest("new"), *run[slot + 1:]]))
