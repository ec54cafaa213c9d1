"""Whitening against exact small cases and numpy's eigenvalues."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest

from shelfmark.llm import whitening as w


def plain_determinant(m):
    """By expansion over the first row."""
    return sum((-1) ** j * m[0][j] * plain_determinant([r[:j] + r[j + 1:] for r in m[1:]]) for j in range(len(m))) if m else 1


def test_polynomial_takes_the_values_of_the_determinant(spark):
    rng = random.Random(1)
    for size in (1, 2, 5, 6):
        rows = [[rng.randint(-9, 9) * rng.randint(0, 1) for _ in range(size)] for _ in range(4)]
        matrix = [[sum(r[i] * r[j] for r in rows) for j in range(size)] for i in range(size)]
        found = w.characteristic_polynomial(spark, matrix)
        for x in range(-2, size):
            moved = [[(x if i == j else 0) - v for j, v in enumerate(row)] for i, row in enumerate(matrix)]
            assert sum(c * x ** k for k, c in enumerate(found)) == plain_determinant(moved)


def test_roots_are_counted_and_found_with_repetitions():
    polynomial = [1]
    for root in (0, 0, 3, 7, 7, 10 ** 6):
        polynomial = [a - root * b for a, b in zip([0, *polynomial], [*polynomial, 0])]
    assert [w.roots_above(polynomial, x) for x in (-1, 0, 3, 6, 7, 10 ** 6)] == [6, 4, 3, 3, 1, 0]
    found = w.largest_roots(polynomial, 16)
    assert [round(r) for r in found] == [10 ** 6, 7, 7, 3] and found[1] == found[2]
    assert all(abs(r - round(r)) < Fraction(1, 2 ** 90) for r in found)


def test_repeated_eigenvalues_get_orthogonal_components():
    matrix = [[5, 0, 0, 0], [0, 5, 0, 0], [0, 0, 5, 0], [0, 0, 0, 1]]
    vectors = np.array(w.null_vectors(matrix, Fraction(5), 3))
    assert np.allclose(vectors @ vectors.T, np.eye(3), atol=1e-15) and np.allclose(vectors[:, 3], 0)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    found = (rng.normal(size=(300, 20)) * np.linspace(1, 0.05, 20)) @ np.linalg.qr(rng.normal(size=(20, 20)))[0] + 3
    return found.tolist()


def test_whitened_vectors_equal_a_direct_computation(spark, vectors):
    odd = [(900, None, 1), (901, [], 1), (902, [1.0] * 19 + [None], 1), (903, [float("nan")] * 20, 1), (904, [float("inf")] * 20, 1), (905, [1.0], 1)]
    rows = [(i, v, 1) for i, v in enumerate(vectors)] + [(7, vectors[7], 1), (300, vectors[7], 1), *odd]
    got = w.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int")).collect()
    assert sorted(r.vec_id for r in got) == sorted([*range(301), 7])
    x = np.floor(np.array(vectors) * 64) + 1_000_000
    centred = x - x.mean(axis=0)
    values, components = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ components[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    by_id = {r.vec_id: r for r in got}
    for k in range(16):
        column = np.array([by_id[i].whitened[k] for i in range(300)])
        assert min(np.abs(column - want[:, k]).max(), np.abs(column + want[:, k]).max()) < 1e-9
    assert np.allclose(by_id[0].explained, values[::-1][:16] / values.sum())
    assert all(r.n == 300 and r.identity_error < 1e-9 for r in got)
    exact = [sum((300 * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0))) for row in x]
    assert [by_id[i].deviation for i in range(300)] == exact


def test_tables_without_variation_have_no_components(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert w.whiten(frame).count() == 0
    assert w.whiten(frame.limit(0)).count() == 0
    flat = spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0]) for i in range(4)], "vec_id long, embedding array<double>")
    assert {len(r.whitened) for r in w.whiten(flat).collect()} == {1}
