"""Member weights as column expressions.

* Weibull weight of a member: the Weibull density of its holdout accuracy,
  times a geometric recency factor of its batch number.
* Log-error weight: log10 of the member's error count (worse members weigh
  more; a perfect member weighs 0).
* Boosting: beta from the weighted error and the vote weight ln(1/beta), plus
  alternative betas.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weibull weight parameters: scale h, shape k, the base b used in place of e, and recency ratio r.
WEIBULL_SCALE = 1.0
WEIBULL_SHAPE = 3.0
WEIBULL_BASE = 2.71
RECENCY_RATIO = 1.04

# Bounds that keep boosting errors away from 0 and 1.
ERROR_FLOOR = 1e-10
ERROR_CEIL = 1.0 - 1e-10


def weibull_density(a: Column, shape: float = WEIBULL_SHAPE, scale: float = WEIBULL_SCALE,
                    base: float = WEIBULL_BASE) -> Column:
    """(k/h)(a/h)^(k-1) b^(-(a/h)^k), with the sign outside the power."""
    z = a / F.lit(scale)
    return F.lit(shape / scale) * F.pow(z, F.lit(shape - 1.0)) * F.pow(F.lit(base), -F.pow(z, F.lit(shape)))


def weibull_weight(accuracy: Column, position: Column, shape: float = WEIBULL_SHAPE, scale: float = WEIBULL_SCALE,
                   base: float = WEIBULL_BASE, ratio: float = RECENCY_RATIO) -> Column:
    """Weibull density of the accuracy times ratio^position (3a^2 2.71^(-a^3) 1.04^i by default)."""
    return weibull_density(accuracy, shape, scale, base) * F.pow(F.lit(ratio), position.cast("double"))


def log_error_weight(n_errors: Column) -> Column:
    """log10 of the error count, floored at one error so a perfect member weighs 0."""
    return F.log10(F.greatest(n_errors.cast("double"), F.lit(1.0)))


def clamp_error(e: Column) -> Column:
    return F.least(F.greatest(e, F.lit(ERROR_FLOOR)), F.lit(ERROR_CEIL))


def beta_ratio(e: Column) -> Column:
    return e / (F.lit(1.0) - e)


def vote_weight(beta: Column) -> Column:
    """ln(1/beta); negative when beta > 1, i.e. when the error exceeds one half."""
    return F.log(F.lit(1.0) / beta)


def beta_weibull_density(e: Column) -> Column:
    """5e^4 2.71^(-e^5)."""
    return weibull_density(e, shape=5.0)


def beta_weibull_cdf(e: Column) -> Column:
    """1 - 2.71^(-e^5)."""
    return F.lit(1.0) - F.pow(F.lit(WEIBULL_BASE), -F.pow(e, F.lit(5.0)))


def weibull_value(accuracy: float, position: int, shape: float = WEIBULL_SHAPE, scale: float = WEIBULL_SCALE,
                  base: float = WEIBULL_BASE, ratio: float = RECENCY_RATIO) -> float:
    """The Weibull weight of one member, for driver-side ledgers of fitted models."""
    z = accuracy / scale
    return (shape / scale) * z ** (shape - 1.0) * base ** (-(z ** shape)) * ratio ** position


def log_weibull_value(accuracy: float, position: int, shape: float = WEIBULL_SHAPE, scale: float = WEIBULL_SCALE,
                      base: float = WEIBULL_BASE, ratio: float = RECENCY_RATIO) -> float | None:
    """ln of the Weibull weight; finite for any position, None when the weight is 0."""
    z = accuracy / scale
    if z <= 0:
        return None
    return (math.log(shape / scale) + (shape - 1.0) * math.log(z) - (z ** shape) * math.log(base)
            + position * math.log(ratio))


def log_error_value(n_errors: int) -> float:
    return math.log10(max(float(n_errors), 1.0))
