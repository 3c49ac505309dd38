"""Vector codes and whitening against plain calculations, with odd rows."""

from __future__ import annotations

import hashlib
from fractions import Fraction

import numpy as np
import pytest

from tallyforge.llm.vector_codes import compressed_embeddings, vector_codes
from tallyforge.llm.whitening import whitened_embeddings, whitened_vectors
from tallyforge.sources.tables import read_table

SCHEMA = "vec_id long, embedding array<float>, label int"
ODD = [
    (-9, None, 0), (-8, [], 0), (-7, [float("nan")] * 24, 0), (-6, [None] * 24, 0), (-5, [float("-inf")] * 24, None),
    (-4, [1.0] * 23, 0), (-3, [1e20] * 24, 0),
]


def _vectors(n: int, width: int = 24) -> np.ndarray:
    rng = np.random.default_rng(4)
    x = rng.standard_normal((n, width)) * np.linspace(2, 0.3, width) + rng.integers(0, 5, (n, 1))
    x[n // 2 : n // 2 + n // 4] = x[min(3, n - 1)]  # a quarter of all rows are copies of one
    return x.astype(np.float32)


def _frame(spark, x):
    return spark.createDataFrame([(i, v.tolist(), [0, 1, None][i % 3]) for i, v in enumerate(x)] + ODD, SCHEMA)


def plain_codes(x: np.ndarray, entries: int = 16, rounds: int = 6):
    """k-means of every part by full comparison."""
    pieces = np.floor(4096 * x.astype(float)).astype(np.int64).reshape(len(x), 8, -1)
    books = pieces[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        squares = ((pieces[:, :, None, :] - books[None]) ** 2).sum(axis=3)
        code = squares.argmin(axis=2)
        if turn < rounds:
            for p in range(8):
                for e in range(len(books[p])):
                    own = pieces[code[:, p] == e, p]
                    if len(own):
                        books[p, e] = own.sum(axis=0) // len(own)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return ["".join(f"{c:02x}" for c in row) for row in code], squares.min(axis=2).sum(axis=1).tolist(), digest


@pytest.mark.parametrize("n", [1, 9, 3000])
def test_vector_codes_match_full_comparison(spark, n):
    x = _vectors(n)
    got = vector_codes(_frame(spark, x).repartition(5), carry=["label"]).orderBy("vec_id").collect()
    code, error, digest = plain_codes(x)
    assert [r.vec_id for r in got] == list(range(n)) and [r.label for r in got] == [[0, 1, None][i % 3] for i in range(n)]
    assert [r.code for r in got] == code and [r.error for r in got] == error
    assert {r.codebooks_sha256 for r in got} == {digest}


def test_errors_of_equal_labels_are_added_up(spark, odd_dir):
    got = compressed_embeddings(spark, odd_dir).collect()
    labels = {r.vec_id: r.label for r in read_table(spark, odd_dir, "embeddings").collect()}
    sums = {}
    for r in got:
        sums[labels[r.vec_id]] = sums.get(labels[r.vec_id], 0) + r.error
    assert len(got) > 400 and all(r.label_error == sums[labels[r.vec_id]] for r in got)


def test_whitening_matches_exact_covariances(spark):
    vectors = _vectors(1200)
    got = whitened_vectors(_frame(spark, vectors).repartition(5)).orderBy("vec_id", "component").toPandas()
    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    once = np.unique(x, axis=0)
    n, total = len(once), once.sum(axis=0)
    assert len(got) == 1200 * 16 and (got.n == n).all() and list(got.component[:16]) == list(range(1, 17))
    assert (got.deviation[::16].to_numpy() == ((n * x - total) ** 2).sum(axis=1)).all()
    centred = n * once - total
    exact = (centred.T.astype(object) @ centred.astype(object)) / Fraction(n) ** 3
    values, axes = np.linalg.eigh(exact.astype(float))
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    assert np.allclose(got.explained[:16], values / float(np.trace(exact)), rtol=1e-9)
    white = got.whitened.to_numpy().reshape(-1, 16)
    plain = ((n * x - total) / n) @ axes / np.sqrt(values)
    assert np.allclose(white * np.sign((white * plain).sum(axis=0)), plain, atol=1e-7)
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9


def test_whitening_leaves_out_axes_without_variance(spark):
    flat = np.outer([1.0, 2.0, 3.0, 3.0], np.ones(24))
    rows = whitened_vectors(_frame(spark, flat.astype(np.float32))).collect()
    assert len(rows) == 4 and {r.component for r in rows} == {1} and {r.n for r in rows} == {3}
    assert whitened_vectors(_frame(spark, np.ones((5, 24), dtype=np.float32))).count() == 0


def test_large_whole_numbers_stay_exact(spark):
    rows = [(i, [float(1 << 39) * (i % 2), float(i)], 0) for i in range(6)]
    got = whitened_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).orderBy("vec_id", "component").collect()
    assert len(got) == 6 and all(r.deviation is None and abs(abs(r.whitened) - 1) < 1e-9 for r in got)


def test_empty_and_odd_tables(spark, odd_dir):
    none = _frame(spark, _vectors(4)).limit(0)
    assert vector_codes(none).count() == whitened_vectors(none).count() == 0
    rows = whitened_embeddings(spark, odd_dir)
    assert rows.count() == 16 * compressed_embeddings(spark, odd_dir).count()
