"""Fingerprints of whole texts by consistent weighted sampling.

A text is a set of words, each weighing as much as it occurs.  A word has draws of its own that depend on
nothing else: r and c from the gamma distribution of shape 2, and b uniform from 0 to 1.  With a weight of
w it counts as

    t = floor(ln(w) / r + b),    a = c * exp(-r * (t - b + 1))

and the word with the smallest a wins.  Two texts have the same winner, at the same t, with a chance equal
to their generalised Jaccard similarity: the sum of the smaller weights of all words over the sum of the
larger ones.  Since a differs between any two words and t, a winner needs no more than a digest of its a.

A fingerprint needs many such winners.  Letting every word compete for each of them costs words times
winners.  Instead the words are dealt over BINS bins by their digest, and each bin has its own winner
(bin-wise consistent weighted sampling).  A bin without words stays empty, and it doesn't count where both
texts leave it empty, so short texts compare as well as long ones.

Everything is Spark SQL functions inside the row: no shuffle, and memory bounded by the text itself.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 128  # a power of two
DIGITS = 3
EMPTY = "." * DIGITS
WORDS = r"[^\x20\x09-\x0D]+"
# A bin's number and a, as one whole number that sorts by both: a has 48 bits after the point and 7 before.
A_BITS, POINT = 55, 2.0 ** 48


def _gamma(bits: Column) -> Column:
    """A number of the gamma distribution of shape 2: minus the logarithm of the product of two uniform halves of 62 bits."""
    half = lambda x: x.bitwiseOR(F.lit(1))
    return F.lit(62 * math.log(2)) - F.log(half(F.shiftrightunsigned(bits, 33)) * half(bits.bitwiseAND(F.lit(0x7FFFFFFF))))


def _draws(term: Column) -> Column:
    """A word's bin, the logarithm of its weight, and its r, c and b.  Bin and b come from bits of the word's own digest."""
    word, weight = term["word"], term["weight"]
    return F.struct(word.bitwiseAND(F.lit(BINS - 1)).alias("bin"),
                    F.when(weight == 1, F.lit(0.0)).otherwise(F.log(weight)).alias("weight"),
                    _gamma(term["one"]).alias("r"), _gamma(term["two"]).alias("c"),
                    (F.shiftrightunsigned(word, 11) * F.lit(2.0 ** -53)).alias("b"))


def _entry(draws: Column) -> Column:
    """The word's bin and its a, as one whole number."""
    r, b = draws["r"], draws["b"]
    a = draws["c"] * F.exp(r * (b - F.floor(draws["weight"] / r + b) - 1))
    return F.shiftleft(draws["bin"], A_BITS) + F.floor(F.least(a, F.lit(100.0)) * POINT)


def with_fingerprint(texts: DataFrame, text: str, name: str = "fingerprint") -> DataFrame:
    """``texts`` with the column ``name``: DIGITS hexadecimal digits, or EMPTY, for each of the BINS places.

    Equal texts have equal fingerprints.  A null text counts as an empty one; in a text without words every
    place is empty.  Words are what white space separates, so text in a script without spaces compares by its
    runs between them.  All other columns stay, except that one called ``name`` is replaced.
    """
    rows = texts.select(F.struct("*").alias("row"), F.sort_array(F.transform(
        F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(WORDS), F.lit(0)), lambda w: F.xxhash64(w))).alias("words"))
    # Sorted, equal words stand together: the last place of a run, counted from 1, and that of the run before give its length.
    places = F.when(F.size("words") > 0, F.sequence(F.lit(1), F.size("words")))
    rows = rows.withColumn("ends", F.filter(places, lambda i: ~F.get("words", i).eqNullSafe(F.get("words", i - 1))))
    terms = F.transform("ends", lambda end, i: F.struct(
        F.get("words", end - 1).alias("word"), F.xxhash64(F.get("words", end - 1), F.lit(1)).alias("one"),
        F.xxhash64(F.get("words", end - 1), F.lit(2)).alias("two"), (end - F.coalesce(F.get("ends", i - 1), F.lit(0))).alias("weight")))
    rows = rows.select("row", terms.alias("terms"))
    entries = F.transform(F.transform("terms", _draws), _entry)
    # One last entry for each bin, so that every bin has a run of its own: its first entry is the winner.
    lasts = F.transform(F.sequence(F.lit(1), F.lit(BINS)), lambda p: F.shiftleft(p.cast("long"), A_BITS) - 1)
    rising = F.sort_array(F.concat(F.coalesce(entries, F.array().cast("array<bigint>")), lasts))
    rows = rows.select("row", rising.alias("entries"))
    bin_of = lambda e: F.shiftright(e, A_BITS)
    firsts = F.filter("entries", lambda e, i: (i == 0) | (bin_of(F.get("entries", i - 1)) != bin_of(e)))
    digits = F.transform(firsts, lambda e: F.when(bin_of(e) != bin_of(e + 1), F.lit(EMPTY)).otherwise(
        F.substring(F.lpad(F.hex(F.xxhash64(e)), 16, "0"), 1, DIGITS)))
    return rows.select(*[F.col("row")[c].alias(c) for c in texts.columns if c != name], F.array_join(digits, "").alias(name))


def likeness(one: Column, other: Column) -> Column:
    """Estimated generalised Jaccard similarity of two texts, from 0 to 1: equal places among those not empty in both.

    Two texts without words are alike (1), and one without words is unlike any other (0).
    """
    part = lambda fingerprint, at: F.substr(fingerprint, at, F.lit(DIGITS))
    places = F.filter(F.sequence(F.lit(1), F.lit(BINS * DIGITS), F.lit(DIGITS)),
                      lambda at: (part(one, at) != EMPTY) | (part(other, at) != EMPTY))
    equal = F.filter(places, lambda at: part(one, at) == part(other, at))
    return F.when(one == other, F.lit(1.0)).otherwise(F.size(equal) / F.size(places))
