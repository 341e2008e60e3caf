"""Vote arithmetic on class totals.

Votes are reduced to one total per class (K columns), either by a grouped
aggregate over a vote log (``class_total_aggs``) or by a sum over member
prediction columns of one row (``class_totals_from_columns``).  Totals are
rounded to 6 decimals before the arg-max so that summation order can never
flip a tie.  Ties go to the lowest class code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlearn.functions.classes import NUM_CLASSES

ROUND_DIGITS = 6


def class_total_aggs(prediction: Column, weight: Column, k: int = NUM_CLASSES,
                     prefix: str = "t") -> list[Column]:
    """Aggregate expressions: per class c, the rounded sum of weights of votes for c.

    A class nobody voted for (with a non-null weight) gets a null total.
    """
    return [
        F.round(F.sum(F.when(prediction == F.lit(c), weight)), ROUND_DIGITS).alias(f"{prefix}{c}")
        for c in range(k)
    ]


def class_totals_from_columns(predictions: Sequence[Column], weights: Sequence[float | Column],
                              k: int = NUM_CLASSES) -> list[Column]:
    """Per class c, the rounded sum of weights of the prediction columns equal to c (null if none).

    Materialise these in their own projection before taking an arg-max, so
    the arg-max refers to columns instead of repeating the sums.
    """
    if not predictions:
        return [F.lit(None).cast("double") for _ in range(k)]
    if all(isinstance(p, str) for p in predictions) and all(not isinstance(w, Column) for w in weights):
        return _totals_sql(list(predictions), [float(w) for w in weights], k)
    voted = F.array(*predictions)
    totals = []
    for c in range(k):
        s = None
        for p, w in zip(predictions, weights):
            wc = w if isinstance(w, Column) else F.lit(float(w))
            term = F.when(p == F.lit(c), wc).otherwise(F.lit(0.0))
            s = term if s is None else s + term
        hit = F.coalesce(F.array_contains(voted, F.lit(c)), F.lit(False))
        totals.append(F.when(hit, F.round(s, ROUND_DIGITS)))
    return totals


def _totals_sql(names: list[str], weights: list[float], k: int) -> list[Column]:
    """The same totals for named prediction columns and constant weights, as one SQL expression per class."""
    arr = "array(" + ", ".join(f"`{n}`" for n in names) + ")"
    out = []
    for c in range(k):
        s = " + ".join(f"IF(`{n}` = {c}, CAST({w!r} AS DOUBLE), 0D)" for n, w in zip(names, weights))
        out.append(F.expr(f"CASE WHEN coalesce(array_contains({arr}, {c}), false) "
                          f"THEN round({s}, {ROUND_DIGITS}) END"))
    return out


def _first_index_of_max(totals: Sequence[Column], best: Column) -> Column:
    expr = None
    for c, t in enumerate(totals):
        cond = t == best
        expr = F.when(cond, F.lit(c)) if expr is None else expr.when(cond, F.lit(c))
    return expr


def positive_argmax(totals: Sequence[Column], default_class: int = 0) -> Column:
    """The class with the greatest positive total, lowest code on ties; default_class if none is positive."""
    filled = [F.coalesce(t, F.lit(0.0)) for t in totals]
    best = F.greatest(*filled)
    return F.when(best > 0, _first_index_of_max(filled, best)).otherwise(F.lit(default_class)).cast("int")


def signed_argmax(totals: Sequence[Column], default_class: int = 0) -> Column:
    """The greatest total among classes with a (non-null) total, even if negative; default_class if none."""
    best = F.greatest(*totals)
    return F.coalesce(_first_index_of_max(totals, best), F.lit(default_class)).cast("int")


def count_argmax(counts: Sequence[Column], default_class: int = 0) -> Column:
    """Plurality: the class with the most votes, lowest code on ties; default_class when no votes."""
    return positive_argmax(counts, default_class)
