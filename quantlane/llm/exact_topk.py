"""Exact best-k search by inner product of whole numbers, after Fagin's threshold algorithm.

A block of candidates keeps one list per dimension, sorted by value. A query reads all lists from the
end that suits the sign of its weight, and scores each candidate when it first appears. No unread
candidate can beat the inner product with the values last read, so reading stops once the kth best
score is above that bound.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantlane.llm.tables import staged
from quantlane.llm.vectors import best_rows, matrix, search_in_blocks, usable_vectors

#: Entries first read from each list; the depth then doubles.
FIRST_DEPTH = 32


class SortedLists:
    """The per-dimension lists of one block of candidates, which must come in order of their ids."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.vectors, self.ids = vectors, ids
        self._rising = np.argsort(vectors, axis=0, kind="stable").T.astype(np.int32)
        self._values = np.sort(vectors, axis=0).T

    def best(self, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best candidates other than `own_id`, ties to smaller ids."""
        n = len(self.ids)
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        seen = self.ids == own_id
        scored, scores = np.empty(0, dtype=np.int64), np.empty(0)
        depth, done = FIRST_DEPTH, 0
        while True:
            depth = min(depth, n)
            fresh = np.zeros(n, dtype=bool)
            fresh[self._rising[up, n - depth:n - done].ravel()] = True
            fresh[self._rising[down, done:depth].ravel()] = True
            fresh &= ~seen
            if depth == n:
                fresh = ~seen
            seen |= fresh
            new = np.flatnonzero(fresh)
            scored = np.append(scored, new)
            scores = np.append(scores, self.vectors[new] @ query)
            if len(scores) > k:
                _, kept = best_rows(scores[None], self.ids[scored], k)
                scored, scores = scored[kept], scores[kept]
            bound = query[up] @ self._values[up, n - depth] + query[down] @ self._values[down, depth - 1]
            if seen.all() or len(scores) == k and scores.min() > bound:
                return self.ids[scored], scores
            depth, done = 2 * depth, depth


def top_k(table: DataFrame, is_query: Column, k: int, scale: int = 256,
          key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k other rows with the largest integer inner product.

    Components become floor(scale * x); products must stay below 2^53. `is_query` is a condition on
    the column id. See `usable_vectors` for the rows that take no part. With fewer than k candidates
    all are returned; ties go to smaller ids.
    """
    rows = usable_vectors(table, key, vector, zero=True)
    rows = staged(rows.withColumn("vector", F.expr(
        f"transform(vector, x -> cast(floor({scale} * x) as double))")), "whole-vectors")

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("id")
        lists = SortedLists(matrix(candidates["vector"]), candidates["id"].to_numpy())
        found = [lists.best(q, i, k) for q, i in zip(
            matrix(queries["vector"]), queries["id"].to_pylist(), strict=True)]
        return pa.table({
            "query_id": np.repeat(queries["id"].to_numpy(), [len(ids) for ids, _ in found]),
            "vec_id": np.concatenate([ids for ids, _ in found]),
            "score": np.concatenate([scores for _, scores in found])})

    best = search_in_blocks(rows.filter(is_query), rows, search, k)
    return best.withColumn("score", F.col("score").cast("long"))
