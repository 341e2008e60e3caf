"""Number grammars for text statistics.

Two grammars are in use:

* strict (capture lines and stream records): optional sign, digits with an
  optional point and fraction or a point and digits, optional exponent,
  surrounding blanks allowed; ``NaN`` and ``Infinity`` spelled exactly so,
  optionally signed.
* lenient (the named-column table): after trimming blanks, optional sign,
  digits with an optional fraction, optional exponent; ``NaN``, ``Inf`` and
  ``Infinity`` in any case, the last two optionally signed.

Both are regular expressions evaluated on the JVM, so parsing stays inside
whole-stage code generation rather than in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
STRICT_NUMBER = rf"^\s*([+-]?{_DECIMAL}|[+-]?NaN|[+-]?Infinity)\s*$"
# The strict grammar without anchors or capturing groups, for matching many fields in one pattern.  No part of a
# number can be read in two ways, so the possessive quantifiers only save the matcher its way back.
NUMBER_BODY = r"\s*+(?>[+-]?+(?:\d++(?:\.\d*+)?+|\.\d++)(?:[eE][+-]?+\d++)?+|[+-]?+NaN|[+-]?+Infinity)\s*+"
LENIENT_NUMBER = r"^\s*([+-]?\d+(\.\d*)?([eE][+-]?\d+)?|(?i:nan)|[+-]?(?i:inf|infinity))\s*$"


def is_strict_number(text: Column) -> Column:
    return F.coalesce(text.rlike(STRICT_NUMBER), F.lit(False))


def _to_double(text: Column) -> Column:
    t = F.lower(F.trim(F.regexp_replace(text, r"^\s+|\s+$", "")))
    return (
        F.when(t.rlike(r"^[+-]?nan$"), F.lit(float("nan")))
        .when(t.rlike(r"^-inf(inity)?$"), F.lit(float("-inf")))
        .when(t.rlike(r"^\+?inf(inity)?$"), F.lit(float("inf")))
        .otherwise(F.regexp_replace(t, r"^\+", "").try_cast("double"))
    )


def strict_double(text: Column) -> Column:
    """The value of a strictly formed number, null for anything else.

    Spark's cast reads every strict form exactly (blanks, signs, NaN, Infinity).
    """
    return F.when(is_strict_number(text), text.try_cast("double"))


def lenient_double(text: Column) -> Column:
    """The value of a leniently formed number, null for anything else."""
    return F.when(F.coalesce(text.rlike(LENIENT_NUMBER), F.lit(False)), _to_double(text))
