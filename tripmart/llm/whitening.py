"""Whitening of embeddings: exact covariances from variances alone, then one rotation."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.tables import saved
from tripmart.llm.topk_search import whole_numbers

#: Vectors whose squares are added up at once.
BLOCK = 4096


@dataclass(frozen=True)
class Whitening:
    """The fitted rotation of whole-number vectors x, and the exact figures behind it."""

    n: int
    sums: list[int]
    variances: np.ndarray  # Of the components, in falling order.
    directions: np.ndarray  # One component a column.
    trace: float


def whiten(vectors: DataFrame, components: int, id_col: str = "vec_id", vector_col: str = "embedding",
           scale: int = 256) -> DataFrame:
    """The leading whitened components of every vector, one row for each.

    Vectors become whole numbers, floor(scale * x). The fit counts each distinct
    vector once. Returns id, component (from 1, by falling variance), n (distinct
    vectors), deviation (n squared times the squared distance from the mean, exact),
    whitened, explained (share of the total variance) and identity_error (the largest
    difference of whitened's covariance from the identity).

    Rows whose vector is null or empty or has a null or non-finite entry are left out;
    repeated rows and null ids each keep their rows; a shorter vector counts as
    followed by zeros. A component without variance has null in whitened and takes no
    part in identity_error. Other columns are ignored, and no vectors give no rows.
    """
    points = saved(vectors.select(F.col(id_col).alias("id"), whole_numbers(F.col(vector_col), scale).alias("v"))
                   .where("size(v) > 0"), "whole-vectors")
    fitted = saved(points.select("v").distinct(), "distinct-vectors")
    model = fit(fitted)
    components = min(components, len(model.sums))
    error = identity_error(fitted, model, components)
    schema = points.select(F.col("id").alias(id_col)).schema.simpleString().removeprefix("struct<").removesuffix(">")

    def project(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for at in range(0, len(part), BLOCK):
                some = part.iloc[at:at + BLOCK]
                x = _matrix(some["v"], len(model.sums))
                white = _projected(x, model, components)
                yield pd.DataFrame({
                    id_col: np.repeat(some["id"].to_numpy(), components),
                    "component": np.tile(np.arange(1, components + 1, dtype=np.int32), len(some)),
                    "deviation": np.repeat([Decimal(int(d)) for d in _deviations(x, model)], components),
                    "whitened": white.ravel()})

    rows = points.mapInPandas(project, f"{schema}, component int, deviation decimal(38,0), whitened double")
    shares = F.array(*(F.lit(float(v / model.trace) if model.trace else 0.0) for v in model.variances[:components]))
    return rows.select(id_col, "component", F.lit(model.n).cast("long").alias("n"), "deviation",
                       F.when(~F.isnan("whitened"), F.col("whitened")).alias("whitened"),
                       F.get(shares, F.col("component") - 1).alias("explained"), F.lit(error).alias("identity_error"))


def fit(distinct: DataFrame) -> Whitening:
    """Means, covariance and its eigenvectors from distinct whole-number vectors (v).

    For each dimension and each sum of two dimensions, the squared distances from a
    whole number next to the mean are added up, exactly. A variance of a sum less the
    two variances is twice the covariance, so all of them follow without products of
    different dimensions. Only these totals reach the driver: size * (size + 3) / 2.
    """
    entries = distinct.select(F.posexplode("v").alias("place", "x"))
    totals = {r.place: r for r in entries.groupBy("place").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("s")).collect()}
    n = distinct.count()
    sums = [int(totals[i].s) for i in range(len(totals))]
    size = len(sums)
    centre = [(2 * s + n) // (2 * n) for s in sums]
    pairs = list(combinations_with_replacement(range(size), 2))

    def squares(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size), dtype=object)
        for part in parts:
            for at in range(0, len(part), BLOCK):
                total += _squared_sums(_matrix(part["v"].iloc[at:at + BLOCK], size) - np.array(centre, dtype=np.int64))
        yield pd.DataFrame({"pair": range(len(pairs)), "total": [Decimal(int(total[i, j])) for i, j in pairs]})

    added = distinct.mapInPandas(squares, "pair int, total decimal(38,0)").groupBy("pair").agg(F.sum("total").alias("total"))
    total = {pairs[r.pair]: int(r.total) for r in added.collect()}
    # From the whole number to the mean: what is left of each sum, n times as large.
    rest = [s - n * c for s, c in zip(sums, centre, strict=True)]
    alone = [n * total.get((i, i), 0) - rest[i] ** 2 for i in range(size)]
    covariance = np.zeros((size, size))
    for i, j in pairs:
        both = n * total.get((i, j), 0) - (rest[i] + rest[j]) ** 2 if i != j else 4 * alone[i]
        covariance[i, j] = covariance[j, i] = (both - alone[i] - alone[j]) / (2 * n * n)
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")
    return Whitening(n, sums, np.maximum(values[order], 0), vectors[:, order], float(np.trace(covariance)))


def _squared_sums(centred: np.ndarray) -> np.ndarray:
    """Sums over rows of (a + b)^2 for each pair of columns, and of a^2 for a column with itself."""
    largest = int(np.abs(centred).max(initial=0))
    if 4 * largest ** 2 * max(len(centred), 1) >= 1 << 63:
        centred = centred.astype(object)  # Python's whole numbers have no limit.
    out = np.zeros((centred.shape[1],) * 2, dtype=object)
    columns = np.ascontiguousarray(centred.T)
    for i, column in enumerate(columns):
        out[i, i] = (column * column).sum()
        both = columns[i + 1:] + column
        out[i, i + 1:] = (both * both).sum(axis=1)
    return out


def _deviations(x: np.ndarray, model: Whitening) -> np.ndarray:
    """For each row, the sum over dimensions of (n * x - sum)^2, as Python's whole numbers."""
    largest = model.n * int(np.abs(x).max(initial=0)) + max(map(abs, model.sums), default=0)
    kind = np.int64 if largest ** 2 * max(x.shape[1], 1) < 1 << 63 else object
    distance = x.astype(kind) * model.n - np.array(model.sums, dtype=kind)
    return (distance * distance).sum(axis=1)


def _projected(x: np.ndarray, model: Whitening, components: int) -> np.ndarray:
    """Whitened components; nan where a component has no variance."""
    variance = model.variances[:components]
    flat = variance <= model.trace * 1e-12
    mean = np.array([s / model.n for s in model.sums])
    return (x - mean) @ model.directions[:, :components] / np.where(flat, np.nan, np.sqrt(np.where(flat, 1, variance)))


def identity_error(distinct: DataFrame, model: Whitening, components: int) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity.

    Each part of the table gives its own means and centred products, which are merged
    around the mean of all.
    """
    size = len(model.sums)

    def moments(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for at in range(0, len(part), BLOCK):
                white = np.nan_to_num(_projected(_matrix(part["v"].iloc[at:at + BLOCK], size), model, components))
                mean = white.mean(axis=0)
                centred = white - mean
                yield pd.DataFrame({"n": [len(white)], "mean": [mean], "products": [(centred.T @ centred).ravel()]})

    parts = saved(distinct.mapInPandas(moments, "n long, mean array<double>, products array<double>"), "whitened-moments")
    means = parts.select("n", F.posexplode("mean").alias("i", "m")).groupBy("i").agg((F.sum(F.col("n") * F.col("m")) / model.n).alias("m"))
    mean = {r.i: r.m for r in means.collect()}
    if not mean:
        return 0.0
    off = F.transform("mean", lambda m, i: m - F.get(F.array(*(F.lit(mean[i]) for i in range(components))), i))
    cells = parts.select("n", off.alias("off"), F.posexplode("products").alias("cell", "p"))
    between = F.get("off", F.floor(F.col("cell") / components).cast("int")) * F.get("off", F.col("cell") % components)
    found = {r.cell: r.c for r in cells.groupBy("cell").agg((F.sum(F.col("p") + F.col("n") * between) / model.n).alias("c")).collect()}
    covariance = np.array([found[c] for c in range(components ** 2)]).reshape(components, components)
    real = model.variances[:components] > model.trace * 1e-12
    return float(np.abs(covariance - np.eye(components))[np.ix_(real, real)].max(initial=0.0))


def _matrix(vectors, size: int) -> np.ndarray:
    out = np.zeros((len(vectors), size), dtype=np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out
