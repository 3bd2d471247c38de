"""Whitening and hard negatives against plain computations on small rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerlake.llm.eigen import leading_eigen
from tickerlake.llm.hard_negatives import hard_negatives, merge, strassen
from tickerlake.llm.whitening import exact_gram, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, id string, component int"
#: Vectors that take no part, with extra columns named as operators name theirs.
UNFIT = [(900, None, 1, "x", 1), (901, [1.0, None], 1, None, 2), (902, [float("nan"), 1.0], 2, "y", None), (903, [float("inf"), 0.0], 2, "z", 3)]


def vectors(spark, count: int, dims: int, seed: int):
    random = np.random.default_rng(seed)
    x = random.normal(size=(count, dims)).round(2).astype(np.float32)
    x[5:9] = x[4]  # equal vectors, so that scores tie
    rows = [(k, v.tolist(), int(random.integers(3)), None, None) for k, v in enumerate(x)]
    return x.astype(float), [r[2] for r in rows], spark.createDataFrame(rows + UNFIT, SCHEMA).repartition(3)


@pytest.mark.parametrize("matrix", [np.eye(6), np.diag([3.0, 3, 3, 1, 1, 0]), np.zeros((4, 4)), np.ones((5, 5)), np.array([[2.0]]), np.cov(np.random.default_rng(1).normal(size=(40, 90)))])
def test_leading_eigen(matrix):
    values, vectors = leading_eigen(matrix, 8)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:8], atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12)


def test_products_stay_exact_beyond_doubles():
    x = np.array([[2**40 + 1, -3], [2**41 + 5, 7]])
    assert exact_gram(x).tolist() == [[(2**40 + 1) ** 2 + (2**41 + 5) ** 2, 7 * (2**41 + 5) - 3 * (2**40 + 1)], [7 * (2**41 + 5) - 3 * (2**40 + 1), 58]]


def test_whitened_rows_are_uncorrelated(spark):
    x, _, rows = vectors(spark, 200, 12, 3)
    got = whiten(rows, components=5, offset=7).orderBy("vec_id", "component").toPandas()
    counted = np.floor(x * 1024).astype(np.int64) + 7
    values, directions = np.linalg.eigh(np.cov(counted.T, bias=True))
    wanted = (counted - counted.mean(axis=0)) @ directions[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    found = got.whitened.to_numpy().reshape(200, 5)
    assert np.allclose(found * np.sign(found[0] * wanted[0]), wanted, atol=1e-9)
    assert np.allclose(got.explained[:5], values[::-1][:5] / values.sum())
    assert got.deviation[::5].astype(object).map(int).tolist() == [sum((200 * int(c) - int(s)) ** 2 for c, s in zip(row, counted.sum(axis=0), strict=True)) for row in counted]
    assert got.n.unique().tolist() == [200] and got.identity_error.max() < 1e-10


def test_whitening_of_few_directions(spark):
    line = spark.createDataFrame([(k, [float(k), 2.0 * k, 0.0]) for k in range(9)] + [(None, [4.0, 8.0])], "vec_id long, embedding array<double>")
    assert whiten(line).groupBy("component").count().collect() == [(1, 10)]
    for rows in (line.limit(0), line.limit(1), line.where("vec_id is null").unionAll(line.where("vec_id is null"))):
        assert whiten(rows).count() == 0
    with pytest.raises(Exception, match="too large"):
        whiten(line.select("vec_id", F.array(F.lit(1e300)).alias("embedding"))).count()


@pytest.mark.parametrize("shape", [(3, 5, 7), (33, 65, 100), (1, 64, 5), (0, 4, 9), (70, 40, 37)])
def test_strassen_is_exact(shape):
    random = np.random.default_rng(sum(shape))
    a, b = random.integers(-(2**25), 2**25, shape[:2]), random.integers(-(2**25), 2**25, shape[1:])
    assert (strassen(a, b) == a @ b).all()


def test_heaps_merge_in_any_order():
    random = np.random.default_rng(2)
    parts = [(random.integers(0, 6, (4, 3)), random.permutation(99)[:12].reshape(4, 3) + 100 * k) for k in range(4)]
    one, other = parts[0], parts[3]
    for k in (1, 2, 3):
        one = merge(*one, *parts[k])
    for k in (1, 0, 2):
        other = merge(*other, *parts[k])
    assert (one[0] == other[0]).all() and (one[1] == other[1]).all()


def test_hard_negatives_equal_brute_force(spark):
    x, labels, rows = vectors(spark, 230, 6, 4)
    x = np.floor(x * 256).astype(np.int64)
    wanted = []
    for a in range(0, 230, 10):
        scores = x @ x[a]
        ranked = sorted(range(230), key=lambda k, s=scores: (-s[k], k))
        for p in [k for k in ranked if labels[k] == labels[a] and k != a][:5]:
            near = [k for k in ranked if labels[k] != labels[a] and 30 * scores[p] <= 100 * scores[k] <= 90 * scores[p]][:10]
            wanted += [(a, p, r, k, int(scores[p]), int(scores[k])) for r, k in enumerate(near, 1)]
    anchor = F.col("vec_id") % 10 == 0
    assert sorted(map(tuple, hard_negatives(rows, anchor).collect())) == sorted(wanted)
    # Repeated rows change nothing, and rows without id or label take no part.
    more = rows.union(rows).union(rows.withColumn("vec_id", F.lit(None))).union(rows.selectExpr("vec_id + 1000", "embedding", "null", "id", "component"))
    assert sorted(map(tuple, hard_negatives(more, anchor).collect())) == sorted(wanted)
    assert hard_negatives(rows.limit(0), anchor).count() == 0
    with pytest.raises(ValueError, match="too large"):
        hard_negatives(rows.select("vec_id", "label", F.array(F.lit(1e12)).alias("embedding")), anchor)
