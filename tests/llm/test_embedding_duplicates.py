"""Near-duplicate embeddings against all cosines."""

from __future__ import annotations

import numpy as np
import pytest

from worksight.llm import embedding_duplicates

SCHEMA = "vec_id long, embedding array<double>, node int, weight string"


def found(spark, vectors, ids=None):
    rows = [(i, v, 1, "w") for i, v in zip(ids or range(len(vectors)), vectors)]
    return sorted(map(tuple, embedding_duplicates.near_duplicates(
        spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding").collect()), key=str)


def by_cosines(vectors: np.ndarray) -> list[tuple[int, int, int]]:
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = units @ units.T >= embedding_duplicates.SIMILARITY
    component = np.arange(len(units))
    while (lower := np.array([component[row].min() for row in linked])).tolist() != component.tolist():
        component = lower
    return sorted(((i, int(n) - 1, int(c)) for i, (n, c) in enumerate(zip(linked.sum(axis=1), component))), key=str)


@pytest.mark.parametrize("block", [16, embedding_duplicates.BLOCK])
def test_equals_all_cosines(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_duplicates, "BLOCK", block)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(200, 24))
    # Groups of near copies of several widths, a chain of links, and exact and scaled copies.
    for k, spread in enumerate((0.02, 0.1, 0.16, 0.2)):
        vectors = np.r_[vectors, vectors[k] + rng.normal(size=(90, 24)) * spread]
    steps = np.arange(12)[:, None] * 0.25
    vectors = np.r_[vectors, np.cos(steps) * np.eye(24)[0] + np.sin(steps) * np.eye(24)[1]]
    vectors = np.r_[vectors, vectors[:40], vectors[:40] * 3, vectors[:1].repeat(60, axis=0)]
    got, expected = found(spark, vectors.tolist()), by_cosines(vectors)
    # Pairs right at the limit may be missed, but for one in many.
    links = [sum(row[1] for row in rows) for rows in (got, expected)]
    assert links[1] * 0.999 <= links[0] <= links[1]
    assert sum(a[2] != b[2] for a, b in zip(got, expected)) <= 2


def test_unusable_vectors_and_ids(spark):
    bad = [None, [], [0.0, 0.0], [float("nan"), 1.0], [1.0, None], [float("inf"), 0.0]]
    assert found(spark, bad + bad) == sorted(((i, 0, i) for i in range(12)), key=str)
    ids = [7, 7, None, None, 3, 9]
    vectors = [[1.0, 0.0], [0.0, 1.0], [1.0], [-1.0, 0.0], [0.0, 2.0], [0.0, 1.0]]
    assert found(spark, vectors, ids) == sorted(
        [(7, 1, 7), (7, 2, 3), (None, 1, 7), (None, 0, None), (3, 2, 3), (9, 2, 3)], key=str)
    assert found(spark, []) == []
