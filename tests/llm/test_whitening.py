import math
from fractions import Fraction

import numpy as np
import pytest

from txnflow.llm.whitening import deviations, whiten_rows

SCHEMA = "vec_id long, embedding array<float>, n string, whitened int"


def made_up_vectors(n=300, width=12, seed=5):
    """Vectors with unequal spread, a third of them copies of one, and some unusable ones."""
    rng = np.random.default_rng(seed)
    vectors = (rng.normal(size=(n, width)) * np.linspace(0.1, 2, width)).astype(np.float32)
    vectors[::3] = vectors[0]
    odd = [None, [], [1.0], [None] * width, [math.nan] * width, [1.0] * (width - 1) + [math.inf]]
    return vectors, [*map(lambda v: [float(c) for c in v], vectors), *odd]


@pytest.mark.parametrize("count_copies", [True, False])
def test_matches_a_direct_fit(spark, count_copies):
    vectors, given = made_up_vectors()
    docs = spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(given)], SCHEMA)
    rows = {r.row.vec_id: r for r in whiten_rows(docs, count_copies=count_copies).collect()}
    assert sorted(rows) == list(range(len(vectors)))
    x = np.floor(1024 * vectors.astype(float)).astype(int) + 100_000
    fitted = x if count_copies else np.unique(x, axis=0)
    sums, n = fitted.sum(axis=0), len(fitted)
    variances, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    want = (x - sums / n) @ axes[:, ::-1][:, :8] / np.sqrt(variances[::-1][:8])
    got = np.array([rows[i].whitened for i in range(len(x))])
    assert np.allclose(got * np.sign(got[1]), want * np.sign(want[1]), atol=1e-8)
    assert np.allclose(rows[0].explained, variances[::-1][:8] / variances.sum())
    assert 0 <= rows[0].identity_error < 1e-9 and rows[0].n == n
    assert all(int(rows[i].deviation) == sum((n * int(c) - int(s)) ** 2 for c, s in zip(v, sums)) for i, v in enumerate(x))


def test_deviations_stay_exact_beyond_64_bits():
    x = np.array([[100_000, 5], [7, 3_000_000_000]])
    n, sums = 10**9 + 7, [10**14 + 3, 10**18 + 1]
    want = [sum((Fraction(n * int(c)) - s) ** 2 for c, s in zip(v, sums)) for v in x]
    assert deviations(x, n, sums) == want


def test_constant_vectors_and_empty_table(spark):
    same = spark.createDataFrame([(1, [0.5, 0.25], "", 0), (1, [0.5, 0.25], "", 0), (None, [0.5, 0.25], "", 0)], SCHEMA)
    assert [(r.n, int(r.deviation), r.whitened) for r in whiten_rows(same).collect()] == [(3, 0, [])] * 3
    assert whiten_rows(same.where("vec_id = 9")).count() == 0
