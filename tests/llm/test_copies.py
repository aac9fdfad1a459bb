"""Deduplication and search, against brute force over small tables."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from tally.llm.components import components
from tally.llm.near_copies import near_copies
from tally.llm.repeats import repeat_report, without_repeats
from tally.llm.top_matches import quantised_top_matches, top_matches
from tally.llm.vector_copies import fit_forest, vector_copies


def roots(links: list[tuple[int, int]]) -> dict[int, int]:
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def corpus() -> list[str | None]:
    """Made up for the tests: families of copies with changed words, a shared passage and odd texts."""
    rng = random.Random(3)
    words = [f"w{i}é" for i in range(400)]
    passage = " ".join(rng.choices(words, k=60))
    texts: list[str | None] = [None, "", "  \t\n", "one", "ONE", "one two", "one two", "ab " * 400, "ab " * 300]
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(60, 200))
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [f"{' '.join(rng.choices(words, k=30))} {passage} {' '.join(rng.choices(words, k=30))}" for _ in range(20)]
    return texts


def table(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n long, id string")


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(300, 200 + i) for i in range(30)] + [(7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {x: r for x, r in roots(links).items() if x != r}


def test_near_copies(spark):
    texts, sets = corpus(), []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i:i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set()))
    links = [(i, i) for i in range(len(texts))]
    links += [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 85 * len(a | b)]
    want = [(i, len(sets[i]), r, i == r) for i, r in sorted(roots(links).items())]
    for block in (1024, 4):
        got = near_copies(table(spark, texts), 3, 85, block).orderBy("doc_id").collect()
        assert [tuple(r) for r in got] == want
    assert near_copies(table(spark, texts).limit(0)).count() == 0


def test_repeated_passages(spark):
    texts, seen, want = corpus(), set(), []
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(data[at:at + 100])
        want.append((i, len(data), int(gone.sum()), int(np.count_nonzero(np.diff([0, *gone.astype(int)]) == 1))))
    got = repeat_report(table(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r)[:4] for r in got] == want
    left = without_repeats(table(spark, texts)).orderBy("doc_id").collect()
    assert left[0].asDict() == {"doc_id": 0, "text": None, "n": 1, "id": "x"}
    for row, (_, size, removed, spans) in zip(left, want, strict=True):
        assert size - removed <= len((row.text or "").encode()) <= size - removed + 2 * spans


def test_repeated_rows_keep_their_text(spark):
    """Every row twice: nothing more is removed than from the rows once."""
    once = table(spark, corpus())
    want = [tuple(r) for r in repeat_report(once).orderBy("doc_id").collect()]
    got = [tuple(r) for r in repeat_report(once.union(once)).orderBy("doc_id").collect()]
    assert got == [row for row in want for _ in range(2)]


def test_repeated_rows_are_near_copies(spark):
    once = table(spark, corpus())
    want = sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, once, "").collect())
    twice = corpus_pipeline.drop_near_copies(spark, once.union(once), "")
    assert twice.columns == once.columns
    assert sorted(r.doc_id for r in twice.collect()) == want


def test_vector_copies_and_top_matches(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((300, 16))
    vectors = np.concatenate([centres, centres[0] + 0.02 * rng.standard_normal((150, 16)), centres[:20] * 2]).tolist()
    # Made up for the tests: vectors that cannot be compared.
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    df = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>, vector string")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    counts = [*linked.sum(axis=1).tolist(), *[0] * len(odd)]
    component = roots([(i, i) for i in range(len(counts))] + np.argwhere(linked).tolist())
    for leaf, block in ((1000, 2048), (1000, 60), (100, 2048)):
        got = vector_copies(df, 0.9, leaf=leaf, block=block).orderBy("vec_id").collect()
        assert all(r.n_links <= n for r, n in zip(got, counts, strict=True))
        assert sum(r.n_links for r in got) >= 0.95 * sum(counts)
        if leaf == 1000:
            assert [(r.n_links, r.component_id) for r in got] == [(n, component[i]) for i, n in enumerate(counts)]

    whole = np.round(np.array(vectors) * 3)
    ints = spark.createDataFrame([(i, v) for i, v in enumerate(whole.tolist() + odd[:2])], "vec_id long, vector array<double>")
    want = []
    for i in range(0, len(whole), 7):
        scores = whole @ whole[i]
        order = [j for j in np.lexsort((np.arange(len(whole)), -scores)).tolist() if j != i][:5]
        want += [(i, rank, j, scores[j]) for rank, j in enumerate(order, 1)]
    got = top_matches(ints, ints["vec_id"] % 7 == 0).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got if r.query_id < len(whole)] == want


def test_repeated_vectors_change_nothing(spark):
    """Every row twice: the same links and the same matches, the latter by whole steps of 1/256."""
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.standard_normal((40, 8)), 3, axis=0) + 0.05 * rng.standard_normal((120, 8))
    once = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    want = sorted(tuple(r) for r in vector_copies(once).collect())
    assert any(n for _, n, *_ in want)
    assert sorted(tuple(r) for r in vector_copies(once.union(once)).collect()) == sorted(want * 2)
    steps, want = np.floor(vectors * 256).astype(int), []
    for i in range(0, len(steps), 50):
        scores = steps @ steps[i]
        order = [j for j in np.lexsort((np.arange(len(steps)), -scores)).tolist() if j != i][:5]
        want += [(i, rank, j, scores[j]) for rank, j in enumerate(order, 1)]
    assert sorted(tuple(r) for r in quantised_top_matches(once.union(once)).collect()) == want


def test_leaves_per_vector_stay_bounded():
    """Pairs at the threshold still meet in a leaf of trees that are deep enough for a million vectors."""
    rng = np.random.default_rng(6)
    unit = rng.standard_normal((2, 4000, 64))
    unit[1] -= (unit[0] * unit[1]).sum(axis=1, keepdims=True) / (unit[0] ** 2).sum(axis=1, keepdims=True) * unit[0]
    first, across = unit / np.linalg.norm(unit, axis=2, keepdims=True)
    for n_total in (10_000, 1_000_000):
        forest = fit_forest(first, n_total)
        places = []
        for vectors in (first, 0.9 * first + np.sqrt(0.19) * across):
            rows, leaves = forest.leaves(vectors)
            assert len(rows) < 26 * len(vectors)
            places.append(set(zip(rows.tolist(), leaves.tolist(), strict=True)))
        assert len({row for row, _ in places[0] & places[1]}) >= 0.98 * len(first)
