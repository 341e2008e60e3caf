"""Words of a text column as flat numpy arrays, with a 64-bit hash for each.

The functions run inside Arrow-batched tasks.  They work on the UTF-8 bytes of
many texts at once, so no Python object is made for a word.  A word is a run of
bytes other than the six ASCII white-space characters.

A hash is a polynomial over the bytes modulo 2**64, taken from prefix sums and
then mixed.  Equal words have equal hashes; two different ones collide with a
chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_BLOCK = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


class Words(NamedTuple):
    """``row``: index of the text; ``start``, ``end``: its bytes in ``data``; ``first``: each text's first word."""

    data: np.ndarray
    offsets: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def slices(batch: pa.RecordBatch, *column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows with about ``size`` bytes of text, or one longer text, to bound memory.

    ``column`` names the text column, "text" if not given; more names lead to a field inside a struct.
    """
    lengths = np.asarray(pc.fill_null(pc.binary_length(field(batch, *column or ("text",))), 0))
    total, start = np.cumsum(lengths), 0
    while start < batch.num_rows:
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + size, "right")))
        yield batch.slice(start, end - start)
        start = end


def field(batch: pa.RecordBatch, column: str, *inside: str) -> pa.Array:
    values = batch.column(column)
    for name in inside:
        values = pc.struct_field(values, name)
    return values


def text_bytes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts and the offsets of each; null counts as empty; ``lower`` maps A-Z to a-z."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return (_LOWER[data] if lower else data), offsets - offsets[0]


def words(texts: pa.Array, lower: bool = False) -> Words:
    data, offsets = text_bytes(texts, lower)
    inside = ~_SPACE[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(data, offsets, row, start, end, np.searchsorted(row, np.arange(len(offsets))))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, _BLOCK), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def hash_ranges(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair of positions; both arrays ascend.  Ranges may overlap."""
    out, k = np.empty(len(start), np.uint64), 0
    while k < len(start):
        stop = max(k + 1, int(np.searchsorted(end, start[k] + _BLOCK, "right")))
        a, b = int(start[k]), int(end[stop - 1])
        total = np.zeros(b - a + 1, np.uint64)
        np.cumsum((values[a:b].astype(np.uint64) + np.uint64(1)) * _power(_BASE, b - a), out=total[1:])
        first = start[k:stop] - a
        out[k:stop] = (total[end[k:stop] - a] - total[first]) * _power(_INVERSE, b - a)[first]
        k = stop
    return mix(out)


def word_hashes(w: Words) -> np.ndarray:
    return hash_ranges(w.data, w.start, w.end)
