"""Mining hard negatives: rows of other labels that resemble an anchor, but less than its positives do.

The search for the highest inner products becomes one for the nearest vectors when every
candidate gets one more component that gives all the same norm.  A cover tree over these
candidates then knows, for each node, a centre and the radius that covers all below it,
and with them the least and the greatest inner product that an anchor can have there.

The top of the tree is spread over tasks.  A bounded number of pivots divides the candidates
into cells, and large cells into shards of equal size.  A question first goes to the
shard of its anchor.  What it finds there bounds what it still needs, and it visits only
those other shards whose radius leaves room for better answers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from heapq import heappop, heappush
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.vectors import is_whole, matrix
from tally.sources.tables import new_run_dir, write_table

#: Candidates of one shard, and the most pivots that divide them; all pivots are sent to every task.
SHARD = 8192
PIVOTS = 1024
#: Candidates below one leaf, and children of one node.
LEAF = 512
CHILDREN = 16
#: Questions that descend a tree together.
QUESTIONS = 1024

QUESTION = "anchor bigint, ref bigint, label string, vector array<double>, same boolean, low double, high double, home int"
ANSWER = "anchor bigint, ref bigint, id bigint, score double"


def augmented(vectors: np.ndarray, norm2: float) -> np.ndarray:
    """Vectors with one more component, which gives each the squared norm ``norm2``."""
    rest = np.maximum(norm2 - np.einsum("ij,ij->i", vectors, vectors), 0)
    return np.column_stack([vectors, np.sqrt(rest)])


def product_range(distance: np.ndarray, radius: np.ndarray, norms2: float | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest inner product with anything within ``radius`` of a centre.

    ``norms2`` is the sum of the squared norms of both sides.  Both ends leave room for rounding.
    """
    room = 1e-9 * norms2 + 1e-6
    return (norms2 - (distance + radius) ** 2) / 2 - room, (norms2 - np.maximum(distance - radius, 0) ** 2) / 2 + room


class Inner(NamedTuple):
    centres: np.ndarray
    radii: np.ndarray
    children: list[Any]


class CoverTree:
    """Candidates below nested centres, whose covering radii shrink from level to level.

    The centres below a node are its own and then, one after another, the candidate
    farthest from all so far, until half the radius of the node covers everything or there are
    ``CHILDREN``.  Candidates are kept in the order of the leaves, so a leaf is a slice.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, norm2: float):
        self.norm2, self.points, self.order = norm2, augmented(vectors, norm2), []
        self.root = self._node(np.arange(len(ids)), 0)
        order = np.concatenate(self.order)
        names, codes = np.unique(labels, return_inverse=True)
        self.codes = {name: code for code, name in enumerate(names.tolist())}
        self.ids, self.labels, self.vectors = ids[order], codes[order], vectors[order]

    def _leaf(self, rows: np.ndarray) -> slice:
        start = sum(map(len, self.order))
        self.order.append(rows)
        return slice(start, start + len(rows))

    def _node(self, rows: np.ndarray, centre: int) -> slice | Inner:
        if len(rows) <= LEAF:
            return self._leaf(rows)
        points, centres = self.points[rows], [centre]
        nearest = np.linalg.norm(points - self.points[centre], axis=1)
        owner, radius = np.zeros(len(rows), np.int64), nearest.max()
        if not radius:
            return self._leaf(rows)
        while len(centres) < CHILDREN and nearest.max() > radius / 2:
            centres.append(int(rows[nearest.argmax()]))
            distance = np.linalg.norm(points - self.points[centres[-1]], axis=1)
            closer = distance < nearest
            owner[closer], nearest[closer] = len(centres) - 1, distance[closer]
        radii = np.array([nearest[owner == i].max() for i in range(len(centres))])
        return Inner(self.points[centres], radii, [self._node(rows[owner == i], c) for i, c in enumerate(centres)])

    def search(self, questions: pa.RecordBatch, k: int) -> BestAnswers:
        """The ``k`` best answers to each question with a score within its limits.

        All questions descend together.  The node that can hold the greatest product is opened
        next, for those questions only that its range leaves room for: it must reach into their
        limits and above the answers they have.
        """
        asked, high = matrix(questions["vector"]), questions["high"].to_numpy()
        anchors, same = questions["anchor"].to_numpy(), questions["same"].to_numpy(zero_copy_only=False)
        codes = np.array([self.codes.get(label, -1) for label in questions["label"].to_pylist()])
        points = np.column_stack([asked, np.zeros(len(asked))])
        norms2 = np.einsum("ij,ij->i", asked, asked) + self.norm2
        best = BestAnswers(questions["low"].to_numpy().copy(), k)
        everything = np.arange(len(asked))
        waiting: list[tuple[float, int, Any, np.ndarray, np.ndarray]] = [
            (-np.inf, 0, self.root, everything, np.full(len(asked), np.inf))
        ]
        n_seen = 0
        while waiting:
            _, _, node, active, greatest = heappop(waiting)
            active = active[greatest >= best.low[active]]
            if isinstance(node, Inner):
                for centre, radius, child in zip(*node, strict=True):
                    distance = np.linalg.norm(points[active] - centre, axis=1)
                    least, greatest = product_range(distance, radius, norms2[active])
                    inside = (greatest >= best.low[active]) & (least <= high[active])
                    if inside.any():
                        n_seen += 1
                        heappush(waiting, (-greatest[inside].max(), n_seen, child, active[inside], greatest[inside]))
            elif len(active):
                scores = asked[active] @ self.vectors[node].T
                fits = (scores >= best.low[active, None]) & (scores <= high[active, None])
                fits &= (self.labels[node] == codes[active, None]) == same[active, None]
                fits &= self.ids[node] != anchors[active, None]
                best.add(active, np.where(fits, scores, -np.inf), self.ids[node])
        return best


class BestAnswers:
    """The best ``k`` answers so far of each question; ``low`` is the score that another one needs."""

    def __init__(self, low: np.ndarray, k: int):
        self.low, self.k = low, k
        self.scores = np.full((len(low), k), -np.inf)
        self.ids = np.full((len(low), k), np.iinfo(np.int64).max)

    def add(self, questions: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer some candidates to some questions; a score of minus infinity is no offer."""
        if scores.shape[1] > self.k:
            enough = np.partition(scores, -self.k, axis=1)[:, -self.k]
            scores = np.where(scores >= enough[:, None], scores, -np.inf)
        row, column = np.nonzero(scores > -np.inf)
        if not len(row):
            return
        changed = np.unique(row)
        at = questions[changed]
        rows = np.concatenate([np.repeat(changed, self.k), row])
        all_scores = np.concatenate([self.scores[at].ravel(), scores[row, column]])
        all_ids = np.concatenate([self.ids[at].ravel(), ids[column]])
        order = np.lexsort((all_ids, -all_scores, rows))
        first = np.searchsorted(rows[order], changed)
        kept = order[first[:, None] + np.arange(self.k)]
        self.scores[at], self.ids[at] = all_scores[kept], all_ids[kept]
        self.low[at] = np.maximum(self.low[at], self.scores[at, -1])


def _nearest(pivots: np.ndarray, norm2: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = augmented(matrix(batch["vector"]), norm2)
        nearest, cell = np.full(len(points), np.inf), np.zeros(len(points), np.int32)
        for i, pivot in enumerate(pivots):
            distance = np.linalg.norm(points - pivot, axis=1)
            closer = distance < nearest
            nearest[closer], cell[closer] = distance[closer], i
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(nearest)], names=[*batch.schema.names, "cell", "distance"])


class Candidates(NamedTuple):
    """Candidates dealt to shards, and the cells that the shards belong to."""

    rows: DataFrame
    pivots: np.ndarray
    radii: np.ndarray
    first_shard: np.ndarray
    n_shards: np.ndarray
    norm2: float


def deal_out(rows: DataFrame, folder: str) -> Candidates | None:
    """Assign ``(id, label, vector)`` rows to the cell of their nearest pivot, and split large cells by a hash."""
    spark = rows.sparkSession
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    n, norm2 = rows.agg(F.count("*"), F.max(squares)).first()
    if not n:
        return None
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(min(PIVOTS, -(-n // SHARD))).select("vector").collect()
    pivots = augmented(np.unique(np.array([row.vector for row in chosen]), axis=0), norm2)
    schema = "id bigint, label string, vector array<double>, cell int, distance double"
    placed = write_table(rows.mapInArrow(partial(_nearest, pivots, norm2), schema), f"{folder}/cells")
    sizes, radii = np.zeros(len(pivots), np.int64), np.zeros(len(pivots))
    for row in placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).collect():
        sizes[row.cell], radii[row.cell] = row.n, row.radius
    n_shards = -(-sizes // SHARD)
    first = np.cumsum(n_shards) - n_shards
    cells = spark.createDataFrame(
        [(i, int(a), int(b)) for i, (a, b) in enumerate(zip(first, n_shards, strict=True))], "cell int, first int, shards int"
    )
    shard = (F.col("first") + F.pmod(F.xxhash64("id"), F.col("shards"))).cast("int")
    dealt = placed.where("cell is not null").join(F.broadcast(cells), "cell").select("id", "label", "vector", shard.alias("shard"))
    return Candidates(dealt, pivots, radii, first, n_shards, norm2)


def _answers(norm2: float, k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answer the questions of each shard; its candidates come first."""
    shard, held, tree = None, [], None
    for batch in batches:
        shards, asks = batch["shard"].to_numpy(), batch["ref"].is_valid().to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(shards) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(shards)], strict=True):
            if shards[a] != shard:
                shard, held, tree = shards[a], [], None
            part = batch.slice(a, b - a)
            if not asks[a]:
                held.append((part["anchor"].to_numpy(), np.array(part["label"].to_pylist(), object), matrix(part["vector"])))
                continue
            if tree is None:
                if not held:
                    continue
                tree = CoverTree(*(np.concatenate(column) for column in zip(*held, strict=True)), norm2)
                held = []
            for at in range(0, part.num_rows, QUESTIONS):
                questions = part.slice(at, QUESTIONS)
                best = tree.search(questions, k)
                question, rank = np.nonzero(best.scores > -np.inf)
                asked = pa.array(question)
                yield pa.RecordBatch.from_arrays([
                    questions["anchor"].take(asked), questions["ref"].take(asked),
                    pa.array(best.ids[question, rank]), pa.array(best.scores[question, rank]),
                ], names=["anchor", "ref", "id", "score"])


def _ask(candidates: Candidates, questions: DataFrame, k: int) -> DataFrame:
    """Bring questions, which name their ``shard``, together with its candidates."""
    offered = candidates.rows.selectExpr(
        "shard", "id as anchor", "null as ref", "label", "vector", "null as same", "null as low", "null as high",
    )
    asked = questions.select("shard", "anchor", "ref", "label", "vector", "same", "low", "high")
    met = offered.union(asked).repartition("shard").sortWithinPartitions("shard", F.col("ref").asc_nulls_first())
    return met.mapInArrow(partial(_answers, candidates.norm2, k), ANSWER)


def _first(answers: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor", "ref").orderBy(F.desc("score"), "id")
    return answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _elsewhere(candidates: Candidates, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeat each question for every shard but its home that can hold an answer."""
    _, pivots, radii, first_shard, n_shards, norm2 = candidates
    for batch in batches:
        vectors, home = matrix(batch["vector"]), batch["home"].to_numpy()
        low, high = batch["low"].to_numpy(), batch["high"].to_numpy()
        points, norms2 = np.column_stack([vectors, np.zeros(len(vectors))]), np.einsum("ij,ij->i", vectors, vectors) + norm2
        for cell, pivot in enumerate(pivots):
            least, greatest = product_range(np.linalg.norm(points - pivot, axis=1), radii[cell], norms2)
            useful = (greatest >= low) & (least <= high)
            for shard in range(first_shard[cell], first_shard[cell] + n_shards[cell]):
                rows = np.flatnonzero(useful & (home != shard))
                if len(rows):
                    part = batch.take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, pa.array(np.full(len(rows), shard, np.int32))], names=[*part.schema.names, "shard"]
                    )


def best_answers(candidates: Candidates, questions: DataFrame, k: int, folder: str) -> DataFrame:
    """The ``k`` best answers to each question among all candidates, ranked from 1; ties go to the smaller id."""
    at_home = write_table(_first(_ask(candidates, questions.withColumn("shard", F.col("home")), k), k), f"{folder}-home")
    needed = at_home.where(F.col("rank") == k).select("anchor", "ref", F.col("score").alias("least"))
    rest = questions.join(needed, ["anchor", "ref"], "left").withColumn("low", F.greatest("low", "least"))
    rest = rest.select("anchor", "ref", "label", "vector", "same", "low", "high", "home")
    # The candidates' own rows stay here; only what describes the cells goes to the tasks.
    spread = rest.mapInArrow(partial(_elsewhere, candidates._replace(rows=None)), f"{QUESTION}, shard int")
    return _first(at_home.drop("rank").union(_ask(candidates, spread, k)), k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, n_positives: int = 5, k: int = 10, window: tuple[int, int] = (30, 90),
    id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding", levels: int | None = None,
) -> DataFrame:
    """For each anchor and positive, the ``k`` most similar rows of other labels within a window.

    Rows are compared by inner product.  An anchor's positives are the ``n_positives`` other
    rows of its label with the highest scores.  A negative must score from ``window[0]`` to
    ``window[1]`` percent of the positive's score: closer ones may be positives with a wrong
    label, farther ones teach nothing.  With ``levels``, components are first rounded down to
    steps of ``1 / levels`` and count in these steps, so scores are whole numbers.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Equal scores go to the smaller id.  Where
    there are fewer rows than asked for, there are fewer results; a positive with a score
    below zero has no negatives.

    Rows with a null id or label, and vectors that are null, empty or hold a null or a number
    that is not finite, take no part.  Rows with equal ids count once.  All vectors must have
    the same length.  An empty table gives no rows.
    """
    folder = new_run_dir(vectors.sparkSession, None, "hard-negatives")
    whole = vectors.where(is_whole(F.col(vector_col)) & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    values = F.col(vector_col).cast("array<double>")
    if levels:
        values = F.transform(values, lambda x: F.floor(x * levels).cast("double"))
    rows = whole.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("string").alias("label"), values.alias("vector"),
        is_anchor.alias("asks"),
    ).dropDuplicates(["id"])
    rows = write_table(rows, f"{folder}/rows")
    result = "anchor as anchor_id, ref as positive_id, rank, id as negative_id, positive_score, score as negative_score"
    candidates = deal_out(rows.select("id", "label", "vector"), folder)
    if candidates is None:
        empty = "anchor bigint, ref bigint, rank int, id bigint, positive_score double, score double"
        return rows.sparkSession.createDataFrame([], empty).selectExpr(*result.split(", "))

    anchors = candidates.rows.withColumnRenamed("shard", "home").join(rows.where("asks").select("id"), "id")
    anchors = write_table(anchors.withColumnRenamed("id", "anchor"), f"{folder}/anchors")
    for_positives = anchors.selectExpr(
        "anchor", "anchor as ref", "label", "vector", "true as same",
        "double('-infinity') as low", "double('infinity') as high", "home",
    )
    positives = write_table(best_answers(candidates, for_positives, n_positives, f"{folder}/positives"), f"{folder}/positives")
    scored = positives.select("anchor", F.col("id").alias("ref"), F.col("score").alias("positive_score"))
    least, most = (F.col("positive_score") * percent / 100 for percent in window)
    for_negatives = scored.join(anchors, "anchor").select(
        "anchor", "ref", "label", "vector", F.lit(False).alias("same"), least.alias("low"), most.alias("high"), "home",
    ).where("low <= high")
    negatives = best_answers(candidates, for_negatives, k, f"{folder}/negatives")
    return negatives.join(scored, ["anchor", "ref"]).selectExpr(*result.split(", "))
