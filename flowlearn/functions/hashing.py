"""Reproducible per-row randomness.

``uniform(salt, key)`` maps a salt and a row key to a number in (0, 1) by
hashing, so a draw depends only on the row's key and the seed: it is the same
whatever the partitioning, file layout or row order, and another seed gives
an independent draw.  The hash is md5, so the same numbers can be reproduced
by any SQL engine that has md5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_52 = 4503599627370496.0


def uniform(salt: str | Column, key: Column) -> Column:
    """(first 52 bits of md5(salt ':' key) + 0.5) / 2^52, a uniform number in (0, 1).

    52 bits keep draws distinct (and exactly representable) for tables of
    billions of rows, where 32 bits would give many ties.
    """
    salt_col = salt if isinstance(salt, Column) else F.lit(str(salt))
    digest = F.md5(F.concat(salt_col, F.lit(":"), key.cast("string")))
    top = F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint")
    return (top.cast("double") + F.lit(0.5)) / F.lit(_TWO_52)


def salt(*parts: object) -> str:
    """A salt string from parts such as (name, seed, trial, batch)."""
    return "/".join(str(p) for p in parts)
