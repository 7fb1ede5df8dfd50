from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripmart.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n int"


def plain(vectors):
    """Covariance of the distinct whole-number vectors, from exact fractions."""
    x = sorted({tuple(int(np.floor(256 * float(np.float32(c)))) for c in v) for v in vectors})
    n, size = len(x), len(x[0])
    mean = [Fraction(sum(v[i] for v in x), n) for i in range(size)]
    cov = [[float(sum((v[i] - mean[i]) * (v[j] - mean[j]) for v in x) / n) for j in range(size)] for i in range(size)]
    return n, mean, np.array(cov)


@pytest.mark.parametrize("scale", [1.0, 1e11])
def test_equals_a_plain_fit(spark, scale):
    rng = np.random.default_rng(4)
    data = (rng.normal(size=(60, 5)) @ rng.normal(size=(5, 5)) + 3) * scale
    rows = [(i, v.tolist(), 0) for i, v in enumerate(data)] + [(90 + i, data[0].tolist(), 0) for i in range(20)]
    n, mean, cov = plain([r[1] for r in rows])
    values, directions = np.linalg.eigh(cov)
    got = whiten(spark.createDataFrame(rows, SCHEMA), 4).toPandas()
    assert len(got) == 4 * len(rows) and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    for k in range(1, 5):
        part = got[got["component"] == k].set_index("vec_id")
        e, v = values[-k], directions[:, -k]
        assert part["explained"].iloc[0] == pytest.approx(e / np.trace(cov))
        for i, vector, _ in rows:
            x = [int(np.floor(256 * float(np.float32(c)))) for c in vector]
            assert int(part["deviation"][i]) == sum((n * a - n * m) ** 2 for a, m in zip(x, mean))
            want = np.array([float(a - m) for a, m in zip(x, mean)]) @ v / np.sqrt(e)
            assert abs(part["whitened"][i]) == pytest.approx(abs(want), abs=1e-6)


def test_odd_rows(spark):
    nan = float("nan")
    rows = [(1, [1.0, 2.0], 0), (1, [1.0, 2.0], 0), (None, [3.0, 2.0], 0), (4, None, 0), (5, [nan, 1.0], 0), (6, [None, 1.0], 0), (7, [], 0)]
    got = whiten(spark.createDataFrame(rows, SCHEMA), 4).orderBy("vec_id", "component").collect()
    assert [(r.vec_id, r.component) for r in got] == [(None, 1), (None, 2), (1, 1), (1, 1), (1, 2), (1, 2)]
    assert [r.whitened is None for r in got] == [False, True, False, False, True, True]  # The second never varies.
    assert whiten(spark.createDataFrame(rows[:0], SCHEMA), 4).count() == 0
    assert whiten(spark.createDataFrame(rows[:2], SCHEMA), 4).where(F.col("whitened").isNotNull()).count() == 0
