"""Exact search for the vectors with the highest inner products, by a pivot table.

The distances of every vector to a few dozen pivots are worked out once.  By
the triangle inequality, a query and a candidate are at least as far apart as
their distances to any pivot differ, and the largest difference over all pivots
gives an upper bound on their inner product:

    2 * score = |q|^2 + |x|^2 - distance^2 <= |q|^2 + |x|^2 - bound^2

Candidates are evaluated from the highest bound down, until the next one can't
reach the k-th best score found.  So the result is exact for any pivots.

Queries and candidates are dealt out in blocks of bounded size; each pair of
blocks is one group, and the best of all groups are ranked at the end.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stackpulse.llm import tables

PIVOTS = 32
QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 16384
# Candidates evaluated before the first look at the bounds, as a multiple of k.
FIRST_STEP = 16


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def best_by_bounds(queries: np.ndarray, candidates: np.ndarray, own: np.ndarray, ids: np.ndarray,
                   pivots: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the positions and scores of its k best candidates, ties to the smaller id.

    ``own`` has the query's own id, which doesn't count.
    """
    to_query = _distances(queries, pivots).astype(np.float32)
    to_candidate = _distances(candidates, pivots).astype(np.float32).T.copy()
    norms = (candidates ** 2).sum(1)
    # Single precision is exact while no partial sum can pass 2**24.
    largest = max(np.abs(queries).max(initial=0), 1) * max(np.abs(candidates).max(initial=0), 1)
    exact = np.float32 if largest * candidates.shape[1] < 1 << 24 else np.float64
    table, asked = candidates.astype(exact), queries.astype(exact)
    found, gap, part = [], np.empty(len(candidates), np.float32), np.empty(len(candidates), np.float32)
    for query, sought, near, self_id in zip(queries, asked, to_query, own):
        gap[:] = 0
        for pivot, distance in enumerate(near):
            np.subtract(to_candidate[pivot], distance, out=part)
            np.maximum(gap, np.abs(part, out=part), out=gap)
        # Room for rounding: the bound may only be too high.
        lower = np.maximum(gap.astype(np.float64) * (1 - 1e-5) - 1e-2, 0)
        bounds = (query @ query + norms - lower ** 2) / 2
        bounds[ids == self_id] = -np.inf
        step = min(FIRST_STEP * k, len(ids))
        least = -np.partition(-bounds, step - 1)[step - 1]
        while True:
            chosen = np.flatnonzero((bounds >= least) & (bounds > -np.inf))
            # Picking many single rows costs more than a product with all of them.
            scores = table[chosen] @ sought if 8 * len(chosen) < len(ids) else (table @ sought)[chosen]
            if len(scores) > k:
                high = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
                chosen, scores = chosen[high], scores[high]
            order = np.lexsort((ids[chosen], -scores))[:k]
            best, best_scores = chosen[order], scores[order]
            # Done once no other bound reaches the k-th score, ties included.
            reach = best_scores[-1] if len(best) == k else -np.inf
            if reach >= least or least == -np.inf:
                break
            least = reach
        found.append((best, best_scores))
    return found


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The k best candidates of each query, both given as (id long, vector array<long>).

    Returns query_id, rank (from 1), id and score.  A candidate with the
    query's id is the query itself and left out.  Equal scores go to the
    smaller id.  Rows that repeat an id take part each; of a query's repeated
    rows one counts.  Vectors are compared with those of their own length.
    """
    spark = queries.sparkSession
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    pivots = [(len(row[0]), row[0]) for row in
              candidates.orderBy(F.xxhash64("id", "vector")).limit(PIVOTS).select("vector").collect()]
    n_queries = math.ceil(max(queries.count(), 1) / QUERY_BLOCK)
    n_candidates = math.ceil(max(candidates.count(), 1) / CANDIDATE_BLOCK)
    dealt = lambda df, n: F.pmod(F.xxhash64(df["id"]), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("id", "vector", F.size("vector").alias("width"), dealt(queries, n_queries).alias("q"),
                          every(n_candidates).alias("c"))
    right = candidates.select("id", "vector", F.size("vector").alias("width"), every(n_queries).alias("q"),
                              dealt(candidates, n_candidates).alias("c"))

    def compare(asked: pa.Table, offered: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query_id": [], "id": [], "score": []}
        if asked.num_rows and offered.num_rows:
            vectors, ids = _matrix(offered["vector"]), offered["id"].to_numpy()
            own = asked["id"].to_numpy()
            fitting = [v for width, v in pivots if width == vectors.shape[1]] or vectors[:1]
            best = best_by_bounds(_matrix(asked["vector"]), vectors, own, ids, np.array(fitting, np.float64), k)
            for query, (at, scores) in zip(own, best):
                out["query_id"].append(np.full(len(at), query))
                out["id"].append(ids[at])
                out["score"].append(scores.astype(np.int64))
        return pa.table({name: pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int64), pa.int64())
                         for name, parts in out.items()})

    scores = left.groupBy("q", "c", "width").cogroup(right.groupBy("q", "c", "width")).applyInArrow(
        compare, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def whole_vectors(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """(id, vector) with each component times ``scale``, rounded down to an integer.

    Vectors that are null or empty, or hold a null or a component that isn't
    finite, are left out, and so are rows without an id.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (embeddings.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
                             & F.forall("embedding", lambda x: F.coalesce(finite(x), F.lit(False))))
            .select(F.col("vec_id").cast("long").alias("id"), F.transform(
                "embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector")))


def corpus_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best partners of every twentieth row of the ``embeddings`` table, among all rows."""
    vectors = tables.stored(whole_vectors(tables.read(spark, folder, "embeddings")), "whole-vectors")
    found = top_inner_products(vectors.where("id % 20 = 0"), vectors, 20)
    return found.withColumnRenamed("id", "vec_id")
