"""Vector searches against scoring every candidate."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quantlane.llm.exact_topk import top_k
from quantlane.llm.multi_index import nearest_neighbours


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    found = rng.normal(size=(600, 16))
    found[50:90] = found[50]
    return found


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(1000, None), (1001, []), (1002, [None] * 16), (1003, [float("nan")] * 16),
           (1004, [float("inf")] * 16), (None, [1.0] * 16), (10, vectors[10].tolist()), (1005, [1.0, 2.0])]
    return spark.createDataFrame([*enumerate(vectors.tolist()), *odd], "vec_id long, embedding array<double>")


def expected(vectors, every, k):
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    return {i: np.lexsort((np.arange(len(vectors)), -scores[i]))[:k].tolist()
            for i in range(0, len(vectors), every)}


def results(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append(r["vec_id"])
    return out


def test_exact_search_equals_scoring_everything(table, vectors):
    found = results(top_k(table, F.col("id") % 50 == 0, k=5))
    assert {q: v for q, v in found.items() if q < 600} == expected(np.floor(256 * vectors), 50, 5)


def test_multi_index_finds_most_neighbours(table, vectors):
    found = results(nearest_neighbours(table, F.col("id") % 20 == 0, k=10))
    wanted = expected(vectors, 20, 10)
    assert found.keys() == wanted.keys()
    assert np.mean([len({*found[q]} & {*v}) / 10 for q, v in wanted.items()]) >= 0.9


def test_empty_tables_and_few_candidates(table):
    for search in (top_k, nearest_neighbours):
        assert search(table.limit(0), F.lit(True), k=3).count() == 0
        assert search(table.filter("vec_id < 2"), F.lit(True), k=3).count() == 2
