"""Exact search for the vectors with the highest inner products.

Vectors are summed up at several resolutions: cut into segments, each by its mean and
deviation.  Within a segment the inner product of two vectors is at most ``n`` times the
product of their means plus the product of their deviations, so the summaries bound the
inner product from above, which is the distance from below.  Candidates are bounded
from coarse to fine, and only those that could still enter a query's list are computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.vectors import is_whole, matrix
from tally.sources.tables import store

#: Numbers of segments, from coarse to fine.
RESOLUTIONS = (4, 16)
#: Queries that a task holds.  Candidates are sent once for each block of queries, so blocks are large.
QUERY_BLOCK = 32_768
#: Queries and candidates that a task compares at a time.
TILE = 1024
CANDIDATE_BLOCK = 4096


def summaries(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of the segments, scaled so that the product of two summaries bounds the inner product."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    columns = [f(part, axis=1) * np.sqrt(part.shape[1]) for part in parts for f in (np.mean, np.std)]
    return np.stack(columns, axis=1)


def products(left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Inner products of the given pairs, through the whole matrix where most pairs are asked for."""
    if len(rows) > len(left) * len(right) // 64:
        return (left @ right.T)[rows, columns]
    return np.einsum("ij,ij->i", left[rows], right[columns])


class TopList:
    """The best ``k`` candidates of each query so far; equal scores go to the smaller id."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = query_ids, queries, k
        self.summaries = [summaries(queries, segments) for segments in RESOLUTIONS]
        self.scores = np.full((len(query_ids), k), -np.inf)
        self.found = np.full((len(query_ids), k), np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        least = self.scores[:, -1]
        rows, columns = np.indices((len(self.ids), len(ids))).reshape(2, -1)
        for segments, queries in zip(RESOLUTIONS, self.summaries, strict=True):
            bound = products(queries, summaries(vectors, segments), rows, columns)
            # Room for rounding, so that no candidate is lost to it.
            alive = bound + 1e-9 * np.abs(bound) + 1e-6 >= least[rows]
            rows, columns = rows[alive], columns[alive]
        scores, ids_at = products(self.queries, vectors, rows, columns), ids[columns]
        scores = np.where(ids_at == self.ids[rows], -np.inf, scores)
        starts = np.searchsorted(rows, np.arange(len(self.ids) + 1))
        for query in np.flatnonzero(np.diff(starts)):
            at = np.arange(starts[query], starts[query + 1])
            at = at[scores[at] >= self.scores[query, -1]]
            if not len(at):
                continue
            all_scores = np.concatenate([self.scores[query], scores[at]])
            all_ids = np.concatenate([self.found[query], ids_at[at]])
            best = np.lexsort((all_ids, -all_scores))[:self.k]
            self.scores[query], self.found[query] = all_scores[best], all_ids[best]

    def rows(self) -> pa.RecordBatch:
        query, rank = np.nonzero(np.isfinite(self.scores))
        return pa.RecordBatch.from_pydict({
            "query_id": self.ids[query], "vec_id": self.found[query, rank], "score": self.scores[query, rank],
        })


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The ``k`` rows with the highest inner product for each query row, itself excluded.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (double); equal
    scores go to the smaller id.  Queries with fewer candidates get fewer rows.  Rows
    with a null id, and vectors that are null, empty or hold a null or a number that is
    not finite, take no part.  Rows with the same id count once.  All vectors must have
    the same length.

    Queries are gathered in blocks, and each partition of candidates meets each block once.
    A task holds one block of queries with its lists; only the lists leave it.
    """
    whole = vectors.where(is_whole(F.col(vector_col)) & F.col(id_col).isNotNull())
    rows = whole.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks"))
    rows = store(rows.dropDuplicates(["id"]), "vectors")
    queries = rows.where("asks")
    n_blocks = -(-queries.count() // QUERY_BLOCK)
    if not n_blocks:
        return rows.limit(0).selectExpr("id as query_id", "0 as rank", "id as vec_id", "0D as score")
    n_tasks = max(rows.sparkSession.sparkContext.defaultParallelism, n_blocks)
    shares = -(-n_tasks // n_blocks)
    block = F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    every_share = F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))
    asked = queries.select("id", "vector", block.alias("block"), every_share.alias("share"), F.lit(True).alias("asks"))
    share = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(shares)).cast("int")
    offered = rows.select("id", "vector", every_block.alias("block"), share.alias("share"), F.lit(False).alias("asks"))
    key = ("block", "share")
    met = asked.union(offered).repartition(n_blocks * shares, *key).sortWithinPartitions(*key, F.desc("asks"), "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, asking, lists = None, [], []
        for batch in batches:
            for at in range(0, batch.num_rows, CANDIDATE_BLOCK):
                piece = batch.slice(at, CANDIDATE_BLOCK)
                keys = piece["block"].to_numpy() * shares + piece["share"].to_numpy()
                asks = piece["asks"].to_numpy(zero_copy_only=False)
                cuts = np.flatnonzero((np.diff(keys) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
                for a, b in zip([0, *cuts], [*cuts, len(keys)]):
                    ids, values = piece["id"][a:b].to_numpy(), matrix(piece["vector"][a:b])
                    if keys[a] != current:
                        yield from (top.rows() for top in lists)
                        current, asking, lists = keys[a], [], []
                    if asks[a]:
                        asking.append((ids, values))
                        continue
                    if asking:
                        ids_asked, asked = (np.concatenate(column) for column in zip(*asking, strict=True))
                        lists = [TopList(ids_asked[i:i + TILE], asked[i:i + TILE], k) for i in range(0, len(asked), TILE)]
                        asking = []
                    for top in lists:
                        top.add(ids, values)
        yield from (top.rows() for top in lists)

    lists = met.mapInArrow(run, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lists.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def quantised_top_matches(embeddings: DataFrame, every: int = 50, k: int = 5, levels: int = 256) -> DataFrame:
    """Top matches of every ``every``-th vector after rounding components down to steps of ``1 / levels``.

    Scores are whole numbers.
    """
    steps = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * levels).cast("double"))
    whole = F.when(is_whole(F.col("embedding")), steps)
    found = top_matches(embeddings.select("vec_id", whole.alias("vector")), F.col("vec_id") % every == 0, k)
    return found.withColumn("score", F.col("score").cast("bigint"))
