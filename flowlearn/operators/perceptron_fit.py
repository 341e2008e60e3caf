"""Full-batch fits of multilayer perceptrons: gradients in Spark tasks, L-BFGS steps between the jobs.

The training rows are packed once into matrices, dealt evenly over the cores and kept.  Each step is one job that
sends the weights to the tasks and gets back one sum per task, so the rows never leave them.  Weights have the order of
``pyspark.ml``: per layer the matrix by input, then the intercepts; sigmoid inside, softmax at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row

# Rows that are stored and dealt out together.
PACKED_ROWS = 8192
# Blocks of rows that a task multiplies at once.
BLOCKS = 8
_PACKED = "matrix binary, n int"


def _layers(w: np.ndarray, sizes: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per layer the matrix (inputs x outputs) and the intercepts, as views of ``w``."""
    out, at = [], 0
    for a, b in zip(sizes, sizes[1:]):
        out.append((w[at:at + a * b].reshape(a, b), w[at + a * b:at + a * b + b]))
        at += a * b + b
    return out


def loss_and_gradient(x: np.ndarray, y: np.ndarray, w: np.ndarray, sizes: list[int]) -> np.ndarray:
    """Summed cross-entropy of the rows (columns of ``x``), followed by its gradient."""
    out = np.empty(len(w) + 1)
    layers, gradients = _layers(w, sizes), _layers(out[1:], sizes)
    values = [x]
    for i, (matrix, intercepts) in enumerate(layers):
        z = matrix.T @ values[-1]
        z += intercepts[:, None]
        if i < len(layers) - 1:
            z *= 0.5
            np.tanh(z, out=z)
            z += 1.0
            z *= 0.5
        values.append(z)
    z = values.pop()
    z -= z.max(axis=0)
    rows = np.arange(len(y))
    right = z[y, rows].sum()
    np.exp(z, out=z)
    total = z.sum(axis=0)
    out[0] = np.log(total).sum() - right
    z /= total
    z[y, rows] -= 1.0
    for (matrix, _), (by_matrix, by_intercepts), v in zip(layers[::-1], gradients[::-1], values[::-1]):
        by_matrix[:] = v @ z.T
        by_intercepts[:] = z.sum(axis=1)
        if v is not x:
            z = matrix @ z
            z *= v
            z *= 1.0 - v
    return out


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of features ``x`` and class ``y`` as matrices with a column a row, the class last."""
    for batch in batches:
        for at in range(0, batch.num_rows, PACKED_ROWS):
            part = batch.slice(at, PACKED_ROWS)
            x = part.column("x").flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)
            matrix = np.vstack([x.T, part.column("y").to_numpy(zero_copy_only=False)])
            yield pa.RecordBatch.from_arrays([pa.array([matrix.tobytes()], pa.binary()), pa.array([part.num_rows], pa.int32())],
                                             names=["matrix", "n"])


def _matrix(row: Row) -> np.ndarray:
    return np.frombuffer(row["matrix"]).reshape(-1, row["n"])


def _sums(w: np.ndarray, sizes: list[int], block_size: int):
    def run(matrices: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        total = np.zeros(len(w) + 1)
        for matrix in matrices:
            classes = matrix[-1].astype(np.int64)
            for at in range(0, len(classes), BLOCKS * block_size):
                some = slice(at, at + BLOCKS * block_size)
                total += loss_and_gradient(matrix[:-1, some], classes[some], w, sizes)
        yield total
    return run


def minimise(f: Callable[[np.ndarray], tuple[float, np.ndarray]], w: np.ndarray, max_iter: int, tol: float,
             memory: int = 10) -> np.ndarray:
    """L-BFGS; ends when 20 steps gain less than ``tol`` of the first value, or the gradient is as small.

    A step's length must lower the value enough and flatten the slope (Wolfe's conditions); it is found by halving
    and doubling.
    """
    value, gradient = f(w)
    values, pairs = [value], []
    for _ in range(max_iter):
        if np.linalg.norm(gradient) <= max(tol * abs(value), 1e-8):
            break
        step, factors = -gradient, []
        for s, y in reversed(pairs):
            factors.append(s @ step / (s @ y))
            step = step - factors[-1] * y
        if pairs:
            s, y = pairs[-1]
            step = step * (s @ y / (y @ y))
        for (s, y), a in zip(pairs, reversed(factors)):
            step = step + (a - y @ step / (s @ y)) * s
        slope = gradient @ step
        low, high, length = 0.0, np.inf, 1.0 if pairs else 1.0 / np.linalg.norm(gradient)
        for _ in range(30):
            new_value, new_gradient = f(w + length * step)
            if not new_value <= value + 1e-4 * length * slope:
                high = length
            elif new_gradient @ step < 0.9 * slope:
                low = length
            else:
                break
            length = (low + high) / 2 if np.isfinite(high) else 2 * low
        else:
            break
        pairs = [*pairs, (length * step, new_gradient - gradient)][-memory:]
        w, value, gradient = w + length * step, new_value, new_gradient
        values = [*values[-19:], value] if len(values) > 1 else [values[0], value]
        if len(values) == 20 and max(values) - value <= tol * abs(values[0]):
            break
    return w


def fit_weights(rows: DataFrame, w: np.ndarray, sizes: list[int], max_iter: int, tol: float, block_size: int) -> np.ndarray:
    """Weights that minimise the mean cross-entropy over ``rows`` (x array<double>, y double), from ``w`` on."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    packed = rows.mapInArrow(_pack, _PACKED).repartition(cores).rdd.map(_matrix).persist(StorageLevel.MEMORY_AND_DISK)
    n = packed.map(lambda matrix: matrix.shape[1]).sum()

    def mean(now: np.ndarray) -> tuple[float, np.ndarray]:
        total = np.sum(packed.mapPartitions(_sums(now, sizes, block_size)).collect(), axis=0) / n
        return float(total[0]), total[1:]

    try:
        return minimise(mean, w, max_iter, tol)
    finally:
        packed.unpersist()
