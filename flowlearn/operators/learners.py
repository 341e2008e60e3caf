"""Base learners from ``pyspark.ml`` with the conventions the ensembles rely on.

* Features stay ``array<double>`` in tables and become vectors only next to a
  fit or a transform (``array_to_vector``); null, NaN and infinite elements
  become 0.0 there, since the solvers cannot take them.
* Labels carry nominal ``ml_attr`` metadata with the number of classes, so a
  tree or forest always has K outputs even when a class is missing from a
  batch.
* ``predict`` adds one integer prediction column and skips the raw and
  probability columns, so chaining many members stays cheap.
"""

from __future__ import annotations

import time

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlearn.functions.classes import NUM_CLASSES
from flowlearn.operators.perceptron_fit import fit_weights


def finite(x: Column) -> Column:
    """Null, NaN and infinite elements as 0.0."""
    return F.transform(x, lambda v: F.when(v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf"))),
                                           F.lit(0.0)).otherwise(v))


def to_vector(x: Column) -> Column:
    return array_to_vector(finite(x))


def class_label(label: Column, k: int = NUM_CLASSES, name: str = "label") -> Column:
    """The label as double with nominal metadata declaring k classes."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": int(k), "name": name}}
    return label.cast("double").alias(name, metadata=meta)


def training_frame(df: DataFrame, x: str = "x", label: str = "label", k: int = NUM_CLASSES) -> DataFrame:
    return df.select(to_vector(F.col(x)).alias("features"), class_label(F.col(label), k))


def fit_tree(train: DataFrame, depth: int = 3, bins: int = 32, impurity: str = "gini", seed: int = 0,
             x: str = "x", label: str = "label", k: int = NUM_CLASSES):
    """Decision tree over k classes (depth 3, 32 bins, gini by default; depth 1, 6 bins for a stump)."""
    est = DecisionTreeClassifier(maxDepth=depth, maxBins=bins, impurity=impurity, seed=seed)
    return est.fit(training_frame(train, x, label, k))


def fit_forest(train: DataFrame, seed: int = 0, trees: int = 2, depth: int = 20, bins: int = 34,
               impurity: str = "entropy", x: str = "x", label: str = "label", k: int = NUM_CLASSES):
    """Random forest over k classes; feature subsets chosen automatically."""
    est = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=bins, impurity=impurity,
                                 featureSubsetStrategy="auto", seed=seed)
    return est.fit(training_frame(train, x, label, k))


def _apply(model, df: DataFrame, out: str, features: str) -> DataFrame:
    m = model.copy()
    for setter in ("setRawPredictionCol", "setProbabilityCol"):
        if hasattr(m, setter):
            getattr(m, setter)("")
    m.setPredictionCol("_pred").setFeaturesCol(features)
    return m.transform(df).withColumn(out, F.col("_pred").cast("int")).drop("_pred")


def _to_codes(out: str, codes: list[int] | None) -> Column:
    if codes is None:
        return F.col(out)
    return F.element_at(F.array(*[F.lit(int(c)) for c in codes]), F.col(out) + 1).cast("int")


def predict(model, df: DataFrame, out: str, x: str = "x", codes: list[int] | None = None) -> DataFrame:
    """Adds ``out``: the model's class as int.  Raw scores and probabilities are not materialised.

    ``codes`` maps a model fitted on re-indexed classes (index i is codes[i]) back to class codes.
    """
    scored = _apply(model, df.withColumn("_features", to_vector(F.col(x))), out, "_features").drop("_features")
    return scored.withColumn(out, _to_codes(out, codes)) if codes is not None else scored


def predict_many(models, df: DataFrame, outs: list[str], x: str = "x",
                 codes: list[list[int] | None] | None = None) -> DataFrame:
    """Adds one prediction column per model; the feature vector is built once for all of them."""
    scored = df.withColumn("_features", to_vector(F.col(x)))
    codes = codes or [None] * len(outs)
    for model, out, c in zip(models, outs, codes):
        scored = _apply(model, scored, out, "_features")
        if c is not None:
            scored = scored.withColumn(out, _to_codes(out, c))
    return scored.drop("_features")


class NaiveBayesClassifier:
    """Multinomial naive Bayes (smoothing 1) over the classes present in the training rows.

    MLlib fits the classes it sees as indices 0..C-1 in ascending label order,
    with score ln((n_c+1)/(n+C)) + sum_j x_j ln((s_cj+1)/(s_c+d)); predictions
    map back to the original codes.  Ties go to the lowest index, hence the
    lowest code.  Features must be non-negative (sanitise them first).
    """

    def __init__(self, smoothing: float = 1.0):
        self.smoothing = smoothing
        self.model = None
        self.classes: list[int] = []

    def fit(self, train: DataFrame, x: str = "x", label: str = "label") -> "NaiveBayesClassifier":
        self.classes = sorted(int(r[0]) for r in train.select(label).distinct().collect())
        index = F.array_position(F.array(*[F.lit(c) for c in self.classes]), F.col(label).cast("int")) - 1
        frame = train.select(to_vector(F.col(x)).alias("features"), index.cast("double").alias("label"))
        self.model = NaiveBayes(modelType="multinomial", smoothing=self.smoothing).fit(frame)
        return self

    def predict(self, df: DataFrame, out: str, x: str = "x") -> DataFrame:
        scored = predict(self.model, df, "_idx", x)
        codes = F.array(*[F.lit(c) for c in self.classes])
        return scored.withColumn(out, F.element_at(codes, F.col("_idx") + 1).cast("int")).drop("_idx")


class LinearSVMClassifier:
    """One-vs-rest linear SVMs, one per class present; the highest margin wins.

    A single class is predicted for every row, without a model.
    """

    def __init__(self, max_iter: int = 100, reg: float = 0.01):
        self.max_iter, self.reg = max_iter, reg
        self.model = None
        self.classes: list[int] = []

    def fit(self, train: DataFrame, x: str = "x", label: str = "label") -> "LinearSVMClassifier":
        self.classes = sorted(int(r[0]) for r in train.select(label).distinct().collect())
        if len(self.classes) > 1:
            index = F.array_position(F.array(*[F.lit(c) for c in self.classes]), F.col(label).cast("int")) - 1
            frame = train.select(to_vector(F.col(x)).alias("features"), index.cast("double").alias("label"))
            est = OneVsRest(classifier=LinearSVC(maxIter=self.max_iter, regParam=self.reg), parallelism=4)
            self.model = est.fit(frame)
        return self

    def predict(self, df: DataFrame, out: str, x: str = "x") -> DataFrame:
        if self.model is None:
            return df.withColumn(out, F.lit(self.classes[0]))
        m = self.model.copy()
        m.setPredictionCol("_pred")
        scored = m.transform(df.withColumn("features", to_vector(F.col(x))))
        return scored.withColumn(out, F.element_at(F.array(*[F.lit(c) for c in self.classes]), F.col("_pred").cast("int") + 1)).drop("_pred", m.getRawPredictionCol(), "features")


class PerceptronClassifier:
    """Multilayer perceptron on standardised features; ``hidden`` are the inner layer sizes.

    The first weights and the fitted model are those of ``pyspark.ml``; ``perceptron_fit`` takes the steps between,
    in a fraction of its time a row.
    """

    def __init__(self, hidden=(100,), max_iter: int = 200, seed: int = 1234, block_size: int = 128,
                 tol: float = 1e-6):
        self.hidden, self.max_iter, self.seed = tuple(hidden), max_iter, seed
        self.block_size, self.tol = block_size, tol
        self.scaler = None
        self.model = None

    def fit(self, train: DataFrame, x: str = "x", label: str = "label", k: int | None = None):
        frame = train.select(to_vector(F.col(x)).alias("raw"), F.col(label).cast("double").alias("label"))
        self.scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(frame)
        scaled = self.scaler.transform(frame)
        d = frame.first()["raw"].size
        k = k if k is not None else int(frame.agg(F.max("label")).first()[0]) + 1
        sizes = [d, *self.hidden, k]
        est = MultilayerPerceptronClassifier(layers=sizes, maxIter=0, seed=self.seed)
        one_row = train.sparkSession.createDataFrame([(Vectors.dense([0.0] * d), 0.0)], ["features", "label"])
        start = est.fit(one_row).weights.toArray()
        rows = scaled.select(vector_to_array("features").alias("x"), F.col("label").alias("y"))
        weights = fit_weights(rows, start, sizes, self.max_iter, self.tol, self.block_size)
        self.model = est.setInitialWeights(Vectors.dense(weights)).fit(one_row)
        return self

    def predict(self, df: DataFrame, out: str, x: str = "x") -> DataFrame:
        s = self.scaler.copy()
        s.setInputCol("_raw").setOutputCol("_features")
        scaled = s.transform(df.withColumn("_raw", to_vector(F.col(x))))
        m = self.model.copy()
        m.setRawPredictionCol("").setProbabilityCol("").setPredictionCol("_pred").setFeaturesCol("_features")
        return (m.transform(scaled).withColumn(out, F.col("_pred"))
                .drop("_pred", "_features", "_raw"))


def timed(fn, *args, **kwargs):
    """(result, seconds) of a call, for fit-time records."""
    t0 = time.perf_counter()
    out = fn(*args, **kwargs)
    return out, time.perf_counter() - t0
