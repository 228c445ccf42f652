"""Approximate nearest neighbours by inner product with an inverted multi-index.

Both halves of a vector are quantised separately, so two small codebooks span a fine grid of cells.
A query visits cells in order of the summed nearness of their two centroids, taken from a heap, until
they hold enough vectors, and reranks what lies in them by the exact measure. How much is enough is
measured on the sample that the codebooks are fitted on.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantlane.llm.tables import staged
from quantlane.llm.vectors import best_rows, matrix, search_in_blocks, usable_vectors

#: Vectors that codebooks are fitted on at most, and those used to measure recall.
SAMPLE = 20_000
MEASURED = 300
CENTROIDS = 32
#: Share of true neighbours that the visited cells must hold on the sample.
RECALL = 0.96
#: Queries scored at once within a block.
ROWS_AT_ONCE = 512


def _centroids(points: np.ndarray, k: int, turns: int = 12) -> np.ndarray:
    """k-means from evenly spaced points."""
    centres = points[np.linspace(0, len(points) - 1, k).astype(int)].copy()
    for _ in range(turns):
        nearest = _nearest(points, centres)
        for c in np.unique(nearest):
            centres[c] = points[nearest == c].mean(axis=0)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centres.T - (centres ** 2).sum(axis=1) / 2, axis=1)


@dataclass
class MultiIndex:
    """Two codebooks, the number of vectors in each cell, and how many to gather for a query."""

    first: np.ndarray
    second: np.ndarray
    sizes: np.ndarray
    gathered: float

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        half = self.first.shape[1]
        return _nearest(vectors[:, :half], self.first) * len(self.second) + _nearest(
            vectors[:, half:], self.second)

    def visited(self, query: np.ndarray) -> list[int]:
        """Cells from the nearest on, until they hold enough vectors."""
        half = self.first.shape[1]
        a, b = self.first @ query[:half], self.second @ query[half:]
        order_a, order_b = np.argsort(-a).tolist(), np.argsort(-b).tolist()
        a, b = np.sort(-a).tolist(), np.sort(-b).tolist()
        sizes, width = self.sizes, len(b)
        heap, reached, cells, total = [(a[0] + b[0], 0, 0)], [0] * len(a), [], 0
        while heap and total < self.gathered:
            _, i, j = heapq.heappop(heap)
            cell = order_a[i] * width + order_b[j]
            cells.append(cell)
            total += sizes[cell]
            # Row i has been visited up to column j. A pair enters once those before it are out.
            reached[i] = j + 1
            if j + 1 < width and (i == 0 or reached[i - 1] > j + 1):
                heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if i + 1 < len(a) and reached[i + 1] == j:
                heapq.heappush(heap, (a[i + 1] + b[j], i + 1, j))
        return cells


def fit(sample: np.ndarray, k: int) -> MultiIndex:
    """Codebooks for a sample, and the share of all vectors to gather for `RECALL` of k neighbours."""
    half = max(1, sample.shape[1] // 2)
    count = min(CENTROIDS, len(sample))
    index = MultiIndex(_centroids(sample[:, :half], count), _centroids(sample[:, half:], count),
                       np.zeros(count * count), np.inf)
    cells = index.cells(sample)
    index.sizes = np.bincount(cells, minlength=count * count)
    asked = np.linspace(0, len(sample) - 1, min(MEASURED, len(sample))).astype(int)
    scores = sample[asked] @ sample.T
    scores[np.arange(len(asked)), asked] = -np.inf
    rows, neighbours = best_rows(scores, np.arange(len(sample)), k)
    needed = []
    for row, i in enumerate(asked):
        order = np.array(index.visited(sample[i]))
        before = np.zeros(count * count)
        before[order] = np.cumsum(index.sizes[order])
        needed.append(before[cells[neighbours[rows == row]]])
    needed = np.concatenate(needed)
    index.gathered = float(np.quantile(needed, RECALL)) / len(sample) if len(needed) else 1.0
    return index


def nearest_neighbours(table: DataFrame, is_query: Column, k: int,
                       key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): k near rows by inner product for every query, nearest first.

    Scores are exact; a few true neighbours may be missing (see `RECALL`). `is_query` is a condition on
    the column id. See `usable_vectors` for the rows that take no part; zero vectors are among them.
    Vectors meet only those of their own length, each length having its own index.
    """
    rows = staged(usable_vectors(table, key, vector, zero=False), "vectors")
    indexes = {}
    for length in [r[0] for r in rows.select(F.size("vector")).distinct().collect()]:
        of_length = rows.filter(F.size("vector") == length)
        sample = of_length.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()
        indexes[length] = fit(matrix(sample["vector"]), k)

    def with_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            cells = [int(indexes[len(v)].cells(v[None])[0]) for v in _rows(vectors)]
            yield batch.append_column("cell", pa.array(cells, pa.int32()))

    index = staged(rows.mapInArrow(with_cell, "id long, vector array<double>, cell int"), "multi-index")
    # At most one row per cell.
    counted = index.groupBy(F.size("vector").alias("length"), "cell").count().collect()
    for length, fitted in indexes.items():
        fitted.sizes = np.zeros(len(fitted.sizes), dtype=np.int64)
        for row in counted:
            if row["length"] == length:
                fitted.sizes[row["cell"]] = row["count"]
        fitted.gathered = max(fitted.gathered * fitted.sizes.sum(), k + 1)

    def with_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [indexes[len(v)].visited(v) for v in _rows(batch.column("vector"))]
            yield batch.append_column("cells", pa.array(cells, pa.list_(pa.int32())))

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by([("cell", "ascending"), ("id", "ascending")])
        ids, vectors = candidates["id"].to_numpy(), matrix(candidates["vector"])
        cells, starts = np.unique(candidates["cell"].to_numpy(), return_index=True)
        ends = np.append(starts[1:], len(ids))
        parts = []
        for at in range(0, queries.num_rows, ROWS_AT_ONCE):
            part = queries.slice(at, ROWS_AT_ONCE)
            asked, own = matrix(part["vector"]), part["id"].to_numpy()
            visits = np.zeros((len(own), max(int(cells[-1]) + 1, CENTROIDS ** 2)), dtype=bool)
            for row, visited in enumerate(part["cells"].to_pylist()):
                visits[row, visited] = True
            scores = np.full((len(own), len(ids)), -np.inf)
            for cell, start, end in zip(cells, starts, ends, strict=True):
                rows = np.flatnonzero(visits[:, cell])
                scores[rows, start:end] = asked[rows] @ vectors[start:end].T
            scores[own[:, None] == ids] = -np.inf
            rows, columns = best_rows(scores, ids, k)
            parts.append(pa.table({"query_id": own[rows], "vec_id": ids[columns],
                                   "score": (asked[rows] * vectors[columns]).sum(axis=1)}))
        return pa.concat_tables(parts)

    queries = rows.filter(is_query).mapInArrow(
        with_visits, "id long, vector array<double>, cells array<int>")
    return search_in_blocks(queries, index, search, k)


def _rows(lists: pa.ListArray) -> Iterator[np.ndarray]:
    flat, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
    for start, end in zip(ends[:-1], ends[1:], strict=True):
        yield flat[start:end]
