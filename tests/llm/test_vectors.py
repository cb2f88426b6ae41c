from __future__ import annotations

import math

import numpy as np
import pytest

from shoplens.llm import vectors as vec

SCHEMA = "vec_id long, embedding array<float>, label int, key string, id long, cell int"


def compare_all(rows: list) -> list[tuple]:
    """Links and components by the cosine of every pair."""
    def direction(vector):
        good = vector and all(x is not None and math.isfinite(x) for x in vector) and any(vector)
        return np.array(vector, float) / np.linalg.norm(np.array(vector, float)) if good else None

    units = [direction(row.embedding) if row.label is not None else None for row in rows]
    width = max(len(unit) for unit in units if unit is not None)
    matrix = np.zeros((len(rows), width))
    for at, unit in enumerate(units):
        if unit is not None:
            matrix[at, :len(unit)] = unit
    labels = np.array([-1 if row.label is None else row.label for row in rows])
    near = (matrix @ matrix.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, True)
    lowest = np.array([row.vec_id for row in rows])
    while True:
        new = np.array([lowest[own].min() for own in near])
        if (new == lowest).all():
            return sorted((row.vec_id, int(own.sum()) - 1, int(low), row.vec_id == low)
                          for row, own, low in zip(rows, near, lowest))
        lowest = new


@pytest.fixture(scope="module")
def clustered(spark):
    """Chains of near vectors, copies, a dense group and scattered vectors in two labels."""
    rnd, rows = np.random.default_rng(5), []
    for group in range(30):
        vector = rnd.normal(size=12)
        for _ in range(rnd.integers(1, 25)):
            rows.append(vector.copy())
            if rnd.random() < 0.8:
                vector = vector + rnd.normal(size=12) * np.linalg.norm(vector) * 0.04
    rows += [rows[3] * 1.0] * 40 + list(rnd.normal(size=(150, 12)))
    return spark.createDataFrame(
        [(1000 - at, [float(x) for x in row], at % 7 // 6, "k", 1, 1) for at, row in enumerate(rows)],
        SCHEMA).repartition(5)


@pytest.mark.parametrize("cell_rows, block", [(1024, 16384), (20, 16384), (60, 9)])
def test_links_equal_all_pairs_for_any_cells(clustered, monkeypatch, cell_rows, block):
    monkeypatch.setattr(vec, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(vec, "OWN_BLOCK", block)
    monkeypatch.setattr(vec, "BLOCK", 2 * block)
    got = sorted(tuple(row) for row in vec.near_vectors(clustered).collect())
    assert got == compare_all(clustered.collect())
    assert sum(row[1] for row in got) > 500


def test_a_pair_across_a_boundary_shares_a_cell():
    rnd = np.random.default_rng(2)
    draw = lambda n: (lambda m: m / np.linalg.norm(m, axis=1, keepdims=True))(rnd.normal(size=(n, 5)))
    pivots, one = draw(9), draw(2000)
    two = one + 0.19 * draw(2000)
    two /= np.linalg.norm(two, axis=1, keepdims=True)
    left, right = (vec.cells_of(side, pivots, 0.2) for side in (one, two))
    near = np.linalg.norm(one - two, axis=1) <= 0.2
    crossing = [(a, b) for a, b, close in zip(left, right, near) if close and a[0] != b[0]]
    assert len(crossing) > 100
    assert all(max(a[0], b[0]) in a and max(a[0], b[0]) in b for a, b in crossing)


@pytest.mark.parametrize("table", ["odd", "sf001"])
def test_given_vectors(request, spark, table):
    rows = spark.read.parquet(f"{request.getfixturevalue(table)}/embeddings.parquet")
    got = sorted(tuple(row) for row in vec.near_vectors(rows).collect())
    assert got == compare_all(rows.collect())


def test_vectors_without_a_direction_or_label_link_nothing(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0]] * 2
    rows = [(at, vector, 1, "k", 1, 1) for at, vector in enumerate(odd)]
    rows += [(20, [1.0, 2.0], None, "k", 1, 1), (21, [1.0, 2.0], None, "k", 1, 1),
             (22, [3e38, 0.0], 1, "k", 1, 1), (23, [1.0], 1, "k", 1, 1), (23, [1.0], 1, "k", 1, 1)]
    got = {tuple(row) for row in vec.near_vectors(spark.createDataFrame(
        [*rows, (None, [1.0], 1, "k", 1, 1)], SCHEMA)).collect()}
    assert got == {(row[0], 0, row[0], True) for row in rows[:14]} | {
        (22, 2, 22, True), (23, 2, 22, False), (None, 0, None, True)}


def test_no_vectors(spark):
    assert vec.near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
