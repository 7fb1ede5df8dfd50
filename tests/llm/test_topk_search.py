import math

import pytest
from pyspark.sql import functions as F

from tripmart.llm import jobs
from tripmart.llm.topk_search import top_inner_products


def expected(vectors, queries, k=5, scale=256):
    whole = [(i, [math.floor(scale * float(x)) for x in v]) for i, v in vectors
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in whole:
        if queries(q):
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole if i != q)[:k]
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return sorted(out)


def test_all_vectors(spark, corpus_dir):
    vectors = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{corpus_dir}/embeddings.parquet").collect()]
    assert sorted(map(tuple, jobs.nearest_vectors(spark, corpus_dir).collect())) == expected(vectors, lambda i: i % 50 == 0)


@pytest.mark.parametrize("rows", [
    [],
    [(0, [1.0, 2.0])],
    [(0, [1.0, 2.0]), (1, None), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (None, [1.0, 1.0])],
    [(i, [0.5, -0.5]) for i in range(9)] + [(9, [0.0, 0.0]), (10, [-3.0, 1.0]), (11, [1.0]), (12, [])],
    [(i, [1e6 * i, -2e6, 0.3]) for i in range(8)],
])
def test_odd_vectors(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = top_inner_products(df, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == expected(rows, lambda i: i % 5 == 0)


def test_several_blocks(spark, monkeypatch):
    monkeypatch.setattr("tripmart.llm.topk_search.CANDIDATES", 16)
    monkeypatch.setattr("tripmart.llm.topk_search.QUERIES", 8)
    monkeypatch.setattr("tripmart.llm.topk_search.LONGEST", 6)
    rows = [(i, [math.sin(i * j) * (1 + i % 7) for j in range(1, 9)]) for i in range(200)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, top_inner_products(df, F.col("vec_id") % 5 == 0).collect())) == expected(rows, lambda i: i % 5 == 0)
