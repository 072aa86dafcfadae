"""Near-duplicate vectors against all pairs."""

from __future__ import annotations

import numpy as np

from tillscope.llm.vector_dedup import similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, component_id int"


def test_links_against_all_pairs(spark, monkeypatch):
    random = np.random.default_rng(1)
    base = random.standard_normal((60, 32))
    near = np.repeat(base[:20], 12, axis=0) + random.standard_normal((240, 32)) * 0.09
    rows = [(k, v, k % 2) for k, v in enumerate(np.concatenate([base, near, np.repeat(base[:1], 30, axis=0)]).astype(np.float32))]
    odd = [(1000, None, 1), (1001, [], 1), (1002, [0.0] * 32, 1), (1003, [float("nan")] * 32, 1), (1004, rows[0][1].tolist(), None),
           (1005, [None] + [1.0] * 31, 1), (1006, rows[0][1].tolist()[:16], 0), (1007, [float("inf")] * 32, 1)]
    vectors = spark.createDataFrame([(k, v.tolist(), label, 0) for k, v, label in rows] + [(*r, 0) for r in odd], SCHEMA).repartition(3)
    found = {r.vec_id: r for r in similar_vectors(vectors).collect()}
    assert len(found) == len(rows) + len(odd)
    assert all((found[k].n_links, found[k].component_id, found[k].kept) == (0, k, True) for k, *_ in odd)

    units = np.array([v for _, v, _ in rows], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (units @ units.T >= 0.98) & (label[:, None] == label)
    exact = linked.sum(axis=1) - 1
    links = np.array([found[k].n_links for k in range(len(rows))])
    assert (links <= exact).all() and links.sum() >= 0.97 * exact.sum() > 1000
    for k, row in enumerate(linked):
        assert found[k].component_id <= k and found[k].kept == (found[k].component_id == k)
    assert {found[k].component_id for k in range(300, 330) if k % 2 == 0} == {0}


def test_empty_table(spark):
    assert similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
