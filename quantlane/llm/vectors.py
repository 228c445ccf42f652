"""What both vector searches share: usable rows, blocks of queries and candidates, best-k merging."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Rows of each side that one task holds at once.
QUERIES_PER_BLOCK = 8192
CANDIDATES_PER_BLOCK = 8192

FOUND = "query_id long, vec_id long, score double"


def usable_vectors(table: DataFrame, key: str, vector: str, zero: bool) -> DataFrame:
    """(id, vector) as doubles, without nulls, empty vectors and null or non-finite components.

    Rows that share an id count as one, with the smallest vector; rows without an id take no part.
    Zero vectors stay only if `zero` is set.
    """
    rows = table.select(F.col(key).cast("long").alias("id"),
                        F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.filter("id IS NOT NULL AND size(vector) > 0 AND "
                       "forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))")
    if not zero:
        rows = rows.filter("exists(vector, x -> x != 0)")
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))


def matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    flat = lists.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def best_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the k best finite scores of each row, ties to smaller ids."""
    if scores.shape[1] > k:
        least = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k]
    else:
        least = np.full(len(scores), -np.inf)
    rows, columns = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    order = np.lexsort((ids[columns], -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[rank < k], columns[rank < k]


def search_in_blocks(queries: DataFrame, candidates: DataFrame,
                     search: Callable[[pa.Table, pa.Table], pa.Table], k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best of what `search` finds in every pair of blocks.

    Both sides have columns id and vector, and only vectors of equal length meet. `search` gets a
    block of each side and returns rows of `FOUND`; it must give each query its k best of the block.
    """
    def blocks(df: DataFrame, size: int) -> int:
        return max(1, -(-df.count() // size))

    per_query, per_candidate = blocks(queries, QUERIES_PER_BLOCK), blocks(candidates, CANDIDATES_PER_BLOCK)
    keys = ["_length", "_queries", "_candidates"]
    asked = queries.withColumns({
        "_length": F.size("vector"), "_queries": F.pmod(F.xxhash64("id"), F.lit(per_query)),
        "_candidates": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(per_candidate - 1).cast("long")))})
    offered = candidates.withColumns({
        "_length": F.size("vector"), "_candidates": F.pmod(F.xxhash64("id"), F.lit(per_candidate)),
        "_queries": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(per_query - 1).cast("long")))})

    def both(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        return search(left, right)

    found = asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInArrow(both, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
