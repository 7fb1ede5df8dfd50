"""Exact top-k inner-product search over vectors in order of length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.tables import saved

#: Vectors in one block of candidates, and in one block of queries.
CANDIDATES, QUERIES = 8192, 1024
#: Vectors that the rotation is fitted on, and the longest ones that give each
#: query its first bound. Neither changes the result, only how much is skipped.
FITTED, LONGEST = 4096, 2048
#: Share of the squared length that the leading rotated components hold.
LEADING_SHARE = 0.8


def whole_numbers(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component; null if one is null or not finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_inner_products(vectors: DataFrame, queries: Column, id_col: str = "vec_id",
                       vector_col: str = "embedding", k: int = 5, scale: int = 256) -> DataFrame:
    """The k candidates with the highest inner product for each query.

    Returns query_id, rank (from 1), id_col and score; equal scores rank by the
    smaller id. Vectors become whole numbers, floor(scale * x), so scores are
    exact. queries selects the rows used as queries; every row but those with
    the query's own id is a candidate. Rows with a null id, or whose vector is
    null or has a null or non-finite component, take no part. A shorter vector
    counts as followed by zeros.

    Candidates are dealt into blocks by descending length and every block of
    queries meets every block of candidates. A block whose longest vector can't
    reach a query's bound is skipped; otherwise the leading rotated components
    and the lengths of what is left bound each score from above (Cauchy-Schwarz),
    and only pairs that can still reach the bound are computed in full.
    """
    whole = vectors.select(F.col(id_col).alias("id"), whole_numbers(F.col(vector_col), scale).alias("v"),
                           F.coalesce(queries, F.lit(False)).alias("asks"))
    squares = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    points = saved(whole.where("id is not null and v is not null").withColumn("norm", F.sqrt(squares)), "vectors")
    size = points.agg(F.coalesce(F.max(F.size("v")), F.lit(0))).first()[0]
    rotation, leading = _rotation(_matrix(
        points.orderBy(F.xxhash64("id")).limit(FITTED).select("v").toPandas()["v"], size))
    longest = points.orderBy(F.desc("norm"), "id").limit(LONGEST).select("id", "v").toPandas()

    blocks = saved(_blocked(points.repartitionByRange(F.desc("norm"), "id").sortWithinPartitions(F.desc("norm"), "id"),
                            CANDIDATES, size), "candidate-blocks")
    numbered = blocks.select("block").distinct().agg(F.collect_list("block").alias("every")).first()[0]
    asked = _with_bounds(_blocked(points.where("asks"), QUERIES, size), longest, size, k)
    dealt = asked.select(F.explode(F.array(*map(F.lit, numbered)) if numbered else F.array().cast("array<long>")).alias("block"),
                         F.col("ids").alias("query_ids"), F.col("data").alias("queries"), "bounds")

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples():
                yield _search_block(row, size, rotation, leading, k)

    best = dealt.join(blocks, "block").mapInPandas(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def _matrix(vectors, size: int) -> np.ndarray:
    out = np.zeros((len(vectors), size), dtype=np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def _rotation(sample: np.ndarray) -> tuple[np.ndarray, int]:
    """Principal directions, and how many of them hold most of the length."""
    if not sample.size:
        return np.eye(sample.shape[1]), sample.shape[1]
    _, s, directions = np.linalg.svd(sample.astype(float), full_matrices=True)
    share = np.cumsum(s ** 2) / max((s ** 2).sum(), 1e-300)
    return directions.T, int(min(np.searchsorted(share, LEADING_SHARE) + 1, sample.shape[1]))


def _blocked(points: DataFrame, rows: int, size: int) -> DataFrame:
    """Vectors packed into rows (block, ids, data) of at most so many vectors."""
    def pack(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for at in range(0, len(part), rows):
                some = part.iloc[at:at + rows]
                yield pd.DataFrame({"ids": [some["id"].to_numpy(np.int64).tobytes()],
                                    "data": [_matrix(some["v"], size).tobytes()]})

    return (points.select("id", "v").mapInPandas(pack, "ids binary, data binary")
            .withColumn("block", F.monotonically_increasing_id()))


def _unpacked(ids: bytes, data: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    own = np.frombuffer(ids, dtype=np.int64)
    return own, np.frombuffer(data, dtype=np.int64).reshape(len(own), size)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b.T without rounding; floats are exact below 2**53 and much faster."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(a.shape[1], 1)
    if largest < 2 ** 53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def _with_bounds(asked: DataFrame, longest: pd.DataFrame, size: int, k: int) -> DataFrame:
    """Adds each query's k-th best score among the longest vectors."""
    ids, data = longest["id"].to_numpy(np.int64), _matrix(longest["v"], size)

    def bound(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lowest = np.iinfo(np.int64).min
        for part in parts:
            bounds = []
            for own, packed in zip(part["ids"], part["data"], strict=True):
                query_ids, queries = _unpacked(own, packed, size)
                scores = np.where(query_ids[:, None] == ids[None, :], lowest, _products(queries, data))
                kth = np.partition(scores, -k, axis=1)[:, -k] if len(ids) >= k else np.full(len(query_ids), lowest)
                bounds.append(kth.astype(np.int64).tobytes())
            yield part.assign(bounds=bounds)

    return asked.mapInPandas(bound, "ids binary, data binary, block long, bounds binary")


def _search_block(row, size: int, rotation: np.ndarray, leading: int, k: int) -> pd.DataFrame:
    query_ids, queries = _unpacked(row.query_ids, row.queries, size)
    ids, data = _unpacked(row.ids, row.data, size)
    bounds = np.frombuffer(row.bounds, dtype=np.int64)
    found = []
    turned = data @ rotation
    length = np.sqrt((turned ** 2).sum(axis=1))
    left = np.sqrt((turned[:, leading:] ** 2).sum(axis=1))
    for at in range(0, len(queries), 128):
        some, asked, least = queries[at:at + 128], query_ids[at:at + 128], bounds[at:at + 128]
        spun = some @ rotation
        reach = np.sqrt((spun ** 2).sum(axis=1))
        slack = 1e-6 * (1 + reach * length.max(initial=0))
        can = np.flatnonzero(reach * length.max(initial=0) + slack >= least)
        if not len(can):
            continue
        most = (spun[can, :leading] @ turned[:, :leading].T
                + np.outer(np.sqrt((spun[can, leading:] ** 2).sum(axis=1)), left) + slack[can, None])
        open_ = most >= least[can, None]
        columns = np.flatnonzero(open_.any(axis=0))
        scores = _products(some[can], data[columns])
        ok = open_[:, columns] & (scores >= least[can, None]) & (asked[can, None] != ids[None, columns])
        for q, (mine, good) in enumerate(zip(scores, ok, strict=True)):
            here = np.flatnonzero(good)
            top = here[np.lexsort((ids[columns[here]], -mine[here]))[:k]]
            found.append((np.full(len(top), asked[can[q]]), ids[columns[top]], mine[top]))
    parts = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 3
    return pd.DataFrame(dict(zip(("query_id", "id", "score"), parts, strict=True)))
