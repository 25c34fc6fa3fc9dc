"""Whitened components against covariances worked out in plain exact fractions."""

from __future__ import annotations

from fractions import Fraction
from math import floor, inf, nan

import numpy as np
import pytest

from fundspark.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, component int, _x string"


def made_up(n=60, size=5):
    """Vectors with correlated entries, made up for the test."""
    rng = np.random.default_rng(3)
    mixed = rng.normal(size=(n, size)) @ rng.normal(size=(size, size)) + 40
    return mixed.astype(np.float32).tolist()


def exact_covariance(vectors):
    n, size = len(vectors), len(vectors[0])
    means = [Fraction(sum(v[i] for v in vectors), n) for i in range(size)]
    return np.array([
        [float(sum((v[i] - means[i]) * (v[j] - means[j]) for v in vectors) / n) for j in range(size)]
        for i in range(size)
    ])


@pytest.mark.parametrize("shift", [0, 1e5], ids=["small", "beyond 64 bits"])
def test_components_match_plain_fractions(spark, shift):
    vectors = [[entry + shift * (i == 0) * (row % 3) for i, entry in enumerate(v)] for row, v in enumerate(made_up())]
    vectors = np.array(vectors, np.float32).tolist()
    rows = [(i, v, 7, "kept out") for i, v in enumerate(vectors)]
    rows += [(100, vectors[0], 7, None), (None, vectors[1], None, None)]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(4), components=3).collect()
    whole = [[floor(64 * entry) + 1_000_000 for entry in v] for v in vectors]
    n = len(whole)
    sums = [sum(column) for column in zip(*whole)]
    covariance = exact_covariance(whole)
    values, directions = np.linalg.eigh(covariance)
    assert len(got) == 3 * len(rows)
    by_row = {(r["vec_id"], r["component"]): r for r in got}
    for place in range(3):
        direction, variance = directions[:, -1 - place], values[-1 - place]
        expected = [sum((x - s / n) * d for x, s, d in zip(v, sums, direction)) / variance**0.5 for v in whole]
        found = [by_row[i, place + 1]["whitened"] for i in range(n)]
        sign = np.sign(np.dot(expected, found))
        assert np.allclose(np.multiply(found, sign), expected, atol=1e-5)
        assert by_row[0, place + 1]["explained"] == pytest.approx(variance / np.trace(covariance), rel=1e-6)
    for i, v in enumerate(whole):
        assert by_row[i, 1]["deviation"] == sum((n * x - s) ** 2 for x, s in zip(v, sums))
    assert {r["n"] for r in got} == {n}
    assert got[0]["identity_error"] < 1e-6
    assert by_row[100, 2]["whitened"] == by_row[0, 2]["whitened"]


def test_unusable_vectors_are_left_out(spark):
    rows = [(1, [1.0, 2.0]), (2, [3.0, 1.0]), (3, None), (4, [1.0, None]), (5, [nan, 1.0]), (6, [inf, 1.0]),
            (7, []), (8, [1.0, 2.0, 3.0]), (9, [1e30, 0.0])]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    # Two different vectors vary along one line only.
    assert sorted((r["vec_id"], r["component"], r["n"]) for r in got) == [(1, 1, 2), (2, 1, 2)]
    assert sorted(r["whitened"] for r in got) == pytest.approx([-1, 1])


def test_nothing_varies_in_equal_or_missing_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    assert whiten(spark.createDataFrame([], schema)).count() == 0
