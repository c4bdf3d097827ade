"""Nearest neighbours against a full scan."""

import numpy as np
import pytest

from tidemark.llm import nearest
from tidemark.llm.nearest import search

KIND = "vec_id long, embedding array<float>, label int"


def full_scan(vectors: dict, query: int, k: int) -> list[int]:
    q = np.asarray(vectors[query], np.float64)
    scores = {i: float((np.asarray(v, np.float64) * q).sum()) for i, v in vectors.items() if i != query}
    return sorted(scores, key=lambda i: (-scores[i], i))[:k]


def test_recall_and_scores(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 24))
    vectors = {i: (centres[i % 8] + rng.normal(size=24)).astype(np.float32) * (1 + i % 3) for i in range(6000)}
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in vectors.items()], KIND)
    found = search(table, table.where("vec_id % 100 = 0"), k=10, probes=2).toPandas().sort_values(["query_id", "rank"])
    hits = sum(len(set(own.vec_id) & set(full_scan(vectors, q, 10))) for q, own in found.groupby("query_id"))
    assert len(found) == 600 and hits >= 540
    for r in found.head(50).itertuples():
        assert r.score == pytest.approx(float((vectors[r.query_id].astype(float) * vectors[r.vec_id]).sum()), rel=1e-12)


def test_recall_with_many_lists(spark, monkeypatch):
    """Neighbours of unrelated vectors are spread over most of the lists."""
    monkeypatch.setattr(nearest, "LIST_ROWS", 50)
    x = np.random.default_rng(5).normal(size=(8000, 48)).astype(np.float32)
    vectors = dict(enumerate(x / np.linalg.norm(x, axis=1, keepdims=True)))
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in vectors.items()], KIND)
    found = search(table, table.where("vec_id % 80 = 0"), k=10).toPandas()
    hits = sum(len(set(own.vec_id) & set(full_scan(vectors, q, 10))) for q, own in found.groupby("query_id"))
    assert len(found) == 1000 and hits >= 900


def test_odd_vectors(spark):
    good = {0: [1.0, 0.0], 1: [1.0, 0.0], 2: [1.0, 0.0], 3: [0.5, 0.5], 4: [-1.0, 0.0], 5: [2.0, 1.0]}
    bad = [(6, None), (7, [0.0, 0.0]), (8, [float("nan"), 1.0]), (9, [float("inf"), 1.0]), (10, [None, 1.0]), (11, [1.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame([(i, v, 0) for i, v in [*good.items(), *bad, (3, good[3])]], KIND)
    for k in (2, 20):
        found = search(table, table, k=k).toPandas().sort_values(["query_id", "rank"])
        assert {q: own.vec_id.tolist() for q, own in found.groupby("query_id")} == {q: full_scan(good, q, k) for q in good}
    assert search(table.limit(0), table, k=2).count() == 0
