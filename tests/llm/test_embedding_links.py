"""Near-duplicate vectors against all pairs compared one by one."""

from __future__ import annotations

import numpy as np
import pytest

from conftest import rows_of
from wardline.llm import embedding_links
from wardline.llm.embedding_links import similar_vectors


def expected(rows, similar=0.93):
    units = []
    for _, vector, label in rows:
        v = np.array([np.nan if x is None else x for x in vector or []], float)
        ok = label is not None and len(v) and np.isfinite(v).all() and v.any()
        v = v / np.abs(v).max() if ok else None
        units.append(v / np.linalg.norm(v) if ok else None)
    n = len(rows)
    links = [[j for j in range(n) if j != i and units[i] is not None and units[j] is not None and rows[i][2] == rows[j][2]
              and len(units[i]) == len(units[j]) and units[i] @ units[j] >= similar] for i in range(n)]
    least = [np.inf if r[0] is None else r[0] for r in rows]
    changed = True
    while changed:
        new = [min([least[i], *[least[j] for j in links[i]]]) for i in range(n)]
        changed, least = new != least, new
    ids = [None if m == np.inf else int(m) for m in least]
    return [(r[0], len(x), c, r[0] == c) for r, x, c in zip(rows, links, ids, strict=True)]


def cloud(seed, n, dims):
    """Clusters of similar vectors, chains of links among them, and vectors of their own."""
    pick = np.random.default_rng(seed)
    centres = pick.normal(size=(6, dims))
    spread = pick.choice([0.1, 0.25, 0.4, 2.0], size=(n, 1))
    return (centres[pick.integers(6, size=n)] + spread * pick.normal(size=(n, dims))).tolist()


@pytest.fixture(scope="module")
def vectors():
    rows = [(i, v, int(i % 3 == 0)) for i, v in enumerate(cloud(1, 400, 20))]
    v = rows[5][1]
    return rows + [
        (1000, v, rows[5][2]), (1000, v, rows[5][2]), (None, v, rows[5][2]), (1001, [2 * x for x in v], rows[5][2]),
        (1002, v, None), (1003, None, 0), (1004, [0.0] * 20, 0), (1005, [0.0] * 20, 0), (1006, [float("nan"), *v[1:]], 0),
        (1007, [None, *v[1:]], 0), (1008, [float("inf"), *v[1:]], 0), (1009, v[:3], 0), (1010, v[:3], 0), (1011, [], 0),
        (None, None, None), (1012, [1e200 * x for x in v], 7), (1013, [1e-200 * x for x in v], 7)]


@pytest.mark.parametrize("tile,block", [(8192, 512), (16, 8)])
def test_links_equal_brute_force(spark, vectors, monkeypatch, tile, block):
    monkeypatch.setattr(embedding_links, "TILE", tile)
    monkeypatch.setattr(embedding_links, "BLOCK", block)
    table = spark.createDataFrame([(*r, "x", 1) for r in vectors],
                                  "vec_id long, embedding array<double>, label int, node string, size int").repartition(3)
    found = similar_vectors(table)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert rows_of(found.collect()) == rows_of(expected(vectors))


def test_few_or_no_vectors(spark):
    for rows in ([], [(1, None, 1)], [(1, [1.0, 2.0], 1)], [(2, [1.0], 1), (3, [2.0], 1)]):
        table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
        assert rows_of(similar_vectors(table).collect()) == rows_of(expected(rows))
