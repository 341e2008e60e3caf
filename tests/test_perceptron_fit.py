"""The distributed perceptron fit against finite differences and the fit of ``pyspark.ml``, on made-up rows."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors

from flowlearn.operators import perceptron_fit as P

SIZES = [3, 4, 5, 3]


def _rows(n: int):
    """Three overlapping classes, so that the best loss is well above 0."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3, n))
    return x, (x[0] + rng.normal(size=n) > 0).astype(int) + (x[2] + rng.normal(size=n) > 1)


def test_gradient_matches_finite_differences():
    x, y = _rows(50)
    w = np.random.default_rng(6).normal(size=sum(a * b + b for a, b in zip(SIZES, SIZES[1:])))
    loss = lambda v: P.loss_and_gradient(x, y, v, SIZES)[0]
    want = [(loss(w + e) - loss(w - e)) / 2e-5 for e in np.eye(len(w)) * 1e-5]
    np.testing.assert_allclose(P.loss_and_gradient(x, y, w, SIZES)[1:], want, rtol=1e-4, atol=1e-5)


def test_fit_is_as_close_as_the_library(spark):
    x, y = _rows(3000)
    vectors = spark.createDataFrame([(Vectors.dense(v), float(c)) for v, c in zip(x.T, y)], ["features", "label"])
    arrays = spark.createDataFrame([(v.tolist(), float(c)) for v, c in zip(x.T, y)], "x array<double>, y double")
    fit = lambda steps: MultilayerPerceptronClassifier(layers=SIZES, maxIter=steps, tol=1e-5, seed=1).fit(vectors).weights.toArray()
    got = P.fit_weights(arrays, fit(0), SIZES, 100, 1e-5, 128)
    start, ours, theirs = (P.loss_and_gradient(x, y, w, SIZES)[0] for w in (fit(0), got, fit(100)))
    assert ours < 0.8 * start and ours < 1.02 * theirs
