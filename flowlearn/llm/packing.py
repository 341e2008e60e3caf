"""Packing documents into training sequences without changing their order.

The ids of a task's documents form one long stream.  Windows of at most ``length`` ids cut
it into sequences.  A cut costs nothing between two documents, a little after a sentence
and more inside one; an unfilled place costs one each.  Dynamic programming finds the cuts
with the least total cost.  The best earlier cut for a position is the minimum over a
sliding window, which a monotone queue yields in constant time.

The stream is cut in blocks of bounded size: the last window of a block opens the next one.
Only the end of each task's stream is padded as a rule.
"""

from __future__ import annotations

import functools
import zlib
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlearn.llm.vocabulary import load_tokenizer, token_ids

LENGTH, END_ID = 2048, 1
SENTENCE_COST, INSIDE_COST = 8, 64
BLOCK_TOKENS, STRIDE = 1 << 19, 128


class Piece(NamedTuple):
    """A part of a document in a sequence; ``document`` is its index in the stream."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


@functools.lru_cache(maxsize=2)
def sentence_ends(path: str) -> np.ndarray:
    """For each id whether its token closes a sentence."""
    tokenizer = load_tokenizer(path)
    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    for token, i in tokenizer.get_vocab().items():
        ends[i] = token.removesuffix("</w>").endswith((".", "!", "?"))
    return ends


def choose_cuts(position: list[int], cost: list[int], length: int) -> list[int]:
    """Indices of the cheapest cuts from the first position to the last, both included.

    ``position`` ascends in steps of at most ``length``; ``cost`` is the price of a cut there.
    """
    best, came_from = [0] * len(position), [0] * len(position)
    queue: deque[int] = deque([0])
    value = [position[0]] + [0] * (len(position) - 1)
    for j in range(1, len(position)):
        at = position[j]
        while at - position[queue[0]] > length:
            queue.popleft()
        came_from[j] = i = queue[0]
        best[j] = value[i] + length - at + cost[j]
        value[j] = now = best[j] + at
        while queue and value[queue[-1]] >= now:
            queue.pop()
        queue.append(j)
    cuts, j = [len(position) - 1], len(position) - 1
    while j:
        j = came_from[j]
        cuts.append(j)
    return cuts[::-1]


def cut_places(documents: list[np.ndarray], ends: np.ndarray, stride: int = STRIDE) -> tuple[list[int], list[int]]:
    """Positions in the joined documents where a window may end, at most ``stride`` apart, and what each costs."""
    size = np.array([len(d) for d in documents])
    close = np.cumsum(size)
    whole = np.concatenate(documents)
    places = np.concatenate(([0], close, np.flatnonzero(ends[np.minimum(whole, len(ends) - 1)]) + 1))
    # A long stretch without a sentence end gets emergency exits.
    places = np.unique(places)
    gaps = np.diff(places)
    wide = np.flatnonzero(gaps > stride)
    exits = [np.arange(places[i] + stride, places[i + 1], stride) for i in wide]
    cost = np.full(close[-1] + 1, SENTENCE_COST, np.int16)
    cost[close] = 0
    if exits:
        exits = np.concatenate(exits)
        cost[exits] = INSIDE_COST
        places = np.union1d(places, exits)
    return places.tolist(), cost[places].tolist()


def pack_stream(documents: Iterator[np.ndarray], ends: np.ndarray, length: int = LENGTH,
                block: int = BLOCK_TOKENS) -> Iterator[Piece]:
    """Places the documents, none of them empty, one after another in sequences numbered from 0."""
    held: list[np.ndarray] = []  # documents, or their rests, that aren't placed yet
    first, begun, total, sequence = 0, 0, 0, 0  # index of held[0], how much of it is placed, ids held, next number

    def place(last: bool) -> Iterator[Piece]:
        nonlocal held, first, begun, total, sequence
        position, cost = cut_places(held, ends, min(STRIDE, length))
        cuts = choose_cuts(position, cost, length)
        if not last and len(cuts) > 2:
            cuts.pop()
        edges = [position[c] for c in cuts]
        k, used, at = 0, 0, 0
        for a, b in zip(edges, edges[1:]):
            while at < b:
                part = min(b - at, len(held[k]) - used)
                yield Piece(first + k, used + (begun if k == 0 else 0), part, sequence, at - a)
                at, used = at + part, used + part
                if used == len(held[k]):
                    k, used = k + 1, 0
            sequence += 1
        begun = used + (begun if k == 0 else 0)
        held = [held[k][used:], *held[k + 1:]] if k < len(held) else []
        first, total = first + k, total - edges[-1]

    for document in documents:
        held.append(document)
        total += len(document)
        while total >= block:
            yield from place(False)
    if held:
        yield from place(True)


def _pack(path: str, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, known = token_ids(path), deque()
        base = TaskContext.get().partitionId() << 40

        def documents() -> Iterator[np.ndarray]:
            for batch in batches:
                for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                    found = np.append(ids(text.as_py()), np.uint32(END_ID)).astype("<u4")
                    known.append((doc_id.as_py(), found))
                    yield found

        rows, done = [], 0
        for p in pack_stream(documents(), sentence_ends(path), length):
            while done < p.document:
                known.popleft()
                done += 1
            doc_id, found = known[0]
            part = found[p.start:p.start + p.length]
            rows.append((doc_id, p.start, p.length, zlib.crc32(part), len(found), base + p.sequence, p.offset, part))
            if len(rows) >= 2000:
                yield _rows(rows)
                rows = []
        yield _rows(rows)
    return run


_SCHEMA = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(),
           "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64()}


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * (len(_SCHEMA) + 1)
    made = {name: pa.array(values, kind) for (name, kind), values in zip(_SCHEMA.items(), columns)}
    parts = columns[-1]
    at = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    values = np.concatenate(parts).view("<i4") if parts else np.empty(0, "<i4")
    return pa.record_batch({**made, "ids": pa.ListArray.from_arrays(pa.array(at), pa.array(values))})


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = LENGTH) -> DataFrame:
    """Cuts all of ``docs`` into sequences of at most ``length`` ids; every id lies in exactly one piece.

    A document's ids are those of its whole text (null counts as empty) and a final END_ID.
    Documents stay in the order in which the table is read.  Returns one row per piece: doc_id,
    start (ids of the document before it), length, ids_crc32 (of the ids as little-endian 32-bit
    numbers), doc_tokens (ids of the document), sequence_id, offset (place in the sequence) and ids.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(
        _pack(tokenizer_path, length),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>")
