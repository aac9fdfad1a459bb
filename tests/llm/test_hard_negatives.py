"""Hard negatives against a comparison of all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.llm import hard_negatives as mining

SCHEMA = "vec_id long, label long, embedding array<float>, id string, score string"


def clustered(n: int, seed: int = 2) -> list[tuple]:
    """Rows around a few centres, with labels that mostly follow them, ties and exact copies."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 8))
    near = rng.integers(0, 6, n)
    vectors = np.round(centres[near] + rng.normal(scale=0.3, size=(n, 8)), 1)
    vectors[n // 2:n // 2 + n // 5] = vectors[0]
    labels = np.where(rng.random(n) < 0.2, rng.integers(0, 6, n), near)
    return [(i, int(label), vector.tolist(), "x", "y") for i, (label, vector) in enumerate(zip(labels, vectors, strict=True))]


def by_comparing_all(rows: list[tuple], every: int) -> list[tuple]:
    good = [r for r in rows if r[1] is not None and r[2] and all(x is not None and np.isfinite(x) for x in r[2])]
    vectors = np.floor(np.array([r[2] for r in good], np.float32).astype(float) * 256)
    found = []
    for a, anchor in enumerate(good):
        if anchor[0] % every:
            continue
        scores = vectors @ vectors[a]
        ranked = sorted((-scores[i], r[0], r[1]) for i, r in enumerate(good) if i != a)
        for positive, positive_id, _ in [r for r in ranked if r[2] == anchor[1]][:5]:
            fitting = [r for r in ranked if r[2] != anchor[1] and -30 * positive <= -100 * r[0] <= -90 * positive][:10]
            found += [(anchor[0], positive_id, i + 1, r[1], -positive, -r[0]) for i, r in enumerate(fitting)]
    return sorted(found)


@pytest.mark.parametrize("shard", [8192, 50])
def test_equal_to_comparing_all_rows(spark, monkeypatch, shard):
    monkeypatch.setattr(mining, "SHARD", shard)
    rows = clustered(600)
    whole = rows[0][2]
    odd = [
        (600, None, whole, None, None), (610, 1, None, None, None), (620, 1, [], None, None),
        (630, 1, [float("nan"), *whole[1:]], None, None), (640, 1, [None, *whole[1:]], None, None),
        (650, 99, whole, None, None), (660, 1, [0.0] * 8, None, None),
    ]
    table = spark.createDataFrame([*rows, *odd, *rows[:40]], SCHEMA)
    got = mining.hard_negatives(table, F.col("vec_id") % 10 == 0, levels=256)
    want = by_comparing_all([*rows, *odd], 10)
    assert len(want) > 1000
    assert sorted(map(tuple, got.collect())) == want


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mining.hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0


def test_ranges_hold_all_products():
    rng = np.random.default_rng(1)
    vectors, asked = rng.normal(size=(50, 5)), rng.normal(size=5)
    norm2 = (vectors**2).sum(axis=1).max()
    points = mining.augmented(vectors, norm2)
    assert np.allclose((points**2).sum(axis=1), norm2)
    radius = np.linalg.norm(points - points[0], axis=1).max()
    distance = np.linalg.norm(points[0] - np.append(asked, 0))
    least, greatest = mining.product_range(distance, radius, asked @ asked + norm2)
    assert least <= (vectors @ asked).min() and (vectors @ asked).max() <= greatest
