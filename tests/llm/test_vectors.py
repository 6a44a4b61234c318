"""Vector operators against all pairs on small odd inputs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.llm import forest, topk
from foldwise.llm.graph import components
from foldwise.llm.vectors import finite_vectors


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(300, 16))
    x[100:180] = x[:80] + rng.normal(size=(80, 16)) * 0.05
    x[200:220] = x[5]
    x[250] = 0
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    rows += [(300, None, 1), (301, [float("nan")] * 16, 1), (302, [None] * 16, 1), (303, [], 1)]
    return x, spark.createDataFrame(rows, "vec_id long, embedding array<double>, node int")


def test_forest_finds_all_links(vectors, monkeypatch):
    monkeypatch.setattr(forest, "LEAF_ROWS", 100)
    x, table = vectors
    norm = np.linalg.norm(x, axis=1)
    near = x @ x.T >= 0.95 * np.outer(norm, norm)
    near[norm == 0] = near[:, norm == 0] = False
    np.fill_diagonal(near, False)
    got = {r.vec_id: r.n_links for r in forest.link_vectors(finite_vectors(table)).collect()}
    found = np.array([got.get(i, 0) for i in range(len(x))])
    assert (found <= near.sum(axis=1)).all() and found.sum() >= 0.9 * near.sum()


def test_forest_links_equal_directions_of_any_length(spark, monkeypatch):
    monkeypatch.setattr(forest, "LEAF_ROWS", 100)
    x = np.random.default_rng(3).normal(size=(600, 16)) + 1
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([x, x * 3]))]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = {r.vec_id: r.component_id for r in forest.link_vectors(table, 0.99999).collect()}
    assert got == {i: i % 600 for i in range(1200)}


def test_forest_links_a_large_group_of_near_copies(spark, monkeypatch):
    monkeypatch.setattr(forest, "LEAF_ROWS", 100)
    rng = np.random.default_rng(8)
    x = rng.normal(size=(4000, 16))
    x[:3000] = x[0] / np.linalg.norm(x[0]) + rng.normal(size=(3000, 16)) * 0.045
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)],
                                  "vec_id long, vector array<double>")
    got = {r.vec_id: r.n_links for r in forest.link_vectors(table).collect()}
    found = np.array([got[i] for i in range(len(x))])
    assert (found <= near).all() and found.sum() >= 0.9 * near.sum(), found.sum() / near.sum()


@pytest.mark.parametrize("rows", [8192, 40])
def test_top_k_is_exact(vectors, monkeypatch, rows):
    monkeypatch.setattr(topk, "BLOCK_ROWS", rows)
    x, table = vectors
    whole = finite_vectors(table).select("vec_id", F.transform(
        "vector", lambda v: F.floor(v * 256).cast("int")).alias("vector"))
    z = np.floor(x * 256).astype(int)
    got: dict = {}
    for r in topk.nearest_rows(whole, whole.where("vec_id % 10 = 0")).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, 300, 10):
        score = z @ z[q]
        best = sorted((-s, i) for i, s in enumerate(score.tolist()) if i != q)[:5]
        assert got[q] == [(i, -s) for s, i in best]


def test_components_of_chains_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (7, 7), (None, 3)]
    got = {r.node: r.component for r in components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {90: 90, 100: 90}


def test_no_vectors(spark, vectors):
    none = finite_vectors(vectors[1].where("false"))
    assert forest.link_vectors(none).count() == 0
    assert topk.nearest_rows(none, none).count() == 0


def test_vectors_of_other_lengths_and_large_components(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.integers(-5, 6, 4).tolist()) for i in range(20)]
    rows += [(20 + i, [v * 10 ** 8 for v in rng.integers(-9, 10, 3).tolist()]) for i in range(3)] + [(23, [7])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got: dict = {}
    for r in topk.nearest_rows(table, table).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for i, q in rows:
        best = sorted((-sum(a * b for a, b in zip(q, v, strict=True)), j) for j, v in rows
                      if j != i and len(v) == len(q))[:5]
        assert got.get(i, []) == [(j, -s) for s, j in best]
    pairs = spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 4.0]), (3, [1.0, 2.0, 0.0]), (4, [3.0, 6.0, 0.0])],
                                  "vec_id long, embedding array<double>")
    linked = {r.vec_id: (r.n_links, r.component_id) for r in forest.link_vectors(finite_vectors(pairs)).collect()}
    assert linked == {1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3)}
