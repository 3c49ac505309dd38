"""Vector searches against brute force, with odd rows."""

from __future__ import annotations

import numpy as np

from tallyforge.llm import inner_product_search
from tallyforge.llm.inner_product_search import largest_products
from tallyforge.llm.neighbour_graph import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"
ODD = [(1000, None, 0), (1100, [], 0), (1200, [float("nan")] * 8, 0), (1300, [None] * 8, 0), (1400, [float("inf")] * 8, 0)]


def _vectors(n: int, width: int = 8, spread: float = 1.0):
    rng = np.random.default_rng(8)
    x = rng.standard_normal((n, width)) * np.exp(spread * rng.standard_normal((n, 1)))
    x[5], x[6], x[7] = x[0], x[0], 0
    return x.astype(np.float32)


def _frame(spark, x):
    return spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)] + ODD, SCHEMA)


def test_largest_products_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(inner_product_search, "BUCKET", 64)
    x = _vectors(900)
    got = [tuple(r) for r in largest_products(_frame(spark, x), query_every=20).collect()]
    whole = np.floor(1024 * x.astype(float))
    expected = []
    for q in range(0, 900, 20):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:10]
        expected += [(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(order)]
    assert sorted(got) == expected


def test_few_candidates_are_all_returned(spark):
    x = _vectors(8)
    assert largest_products(_frame(spark, x), query_every=4).count() == 2 * 7
    assert nearest_neighbours(_frame(spark, x[:4]), query_every=2).count() == 2 * 3
    assert largest_products(_frame(spark, x).limit(0)).count() == 0
    assert nearest_neighbours(_frame(spark, x).limit(0)).count() == 0


def test_nearest_neighbours_reach_the_recall(spark):
    x = _vectors(3000, width=24, spread=0.3)
    rows = nearest_neighbours(_frame(spark, x), query_every=50).collect()
    unit = x.astype(float) / np.maximum(np.linalg.norm(x.astype(float), axis=1), 1e-30)[:, None]
    hits = 0
    for q in range(0, 3000, 50):
        scores = unit @ unit[q]
        scores[[q, 7]] = -2
        own = sorted((r for r in rows if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in own], scores[[r.vec_id for r in own]], atol=1e-12)
        hits += len({r.vec_id for r in own} & set(np.lexsort((np.arange(3000), -scores))[:5].tolist()))
    assert hits / 300 >= 0.9
