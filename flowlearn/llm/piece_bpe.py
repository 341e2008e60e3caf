"""SentencePiece ids for merge-type (BPE) vocabularies, and texts back from ids.

The encoder keeps an agenda of adjacent symbol pairs that a piece of the vocabulary
covers.  The pair with the highest score merges first, the leftmost among equals, until
no pair is left; symbols outside the vocabulary become their bytes.  No piece has a word
start behind another character, so words are encoded one by one and kept per worker.
Each new word is compared with what the sentencepiece library says.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from flowlearn.llm.word_cache import WordCache

START = "▁"
_LONG = 64
_NO_PAIR = float("inf")
_WORD = re.compile(f"{START}*[^{START}]+|{START}+")


class Vocabulary(NamedTuple):
    """``order`` is the rank of a piece in the agenda: the higher its score, the smaller."""

    ids: dict[str, int]
    order: dict[str, float]
    pieces: list[bytes]
    byte_ids: list[int]


@functools.lru_cache(maxsize=2)
def load_library(path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


@functools.lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    """The pieces of a model with byte fallback that leaves texts as they are but for the word starts."""
    library = load_library(path)
    size = library.get_piece_size()
    names = [library.id_to_piece(i) for i in range(size)]
    plain = [not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))
             for i in range(size)]
    if any(START in name.lstrip(START) for name, ok in zip(names, plain) if ok):
        raise ValueError("a piece spans two words")
    if library.normalize(" a  b ") != f"{START}{START}a{START}{START}b{START}":
        raise ValueError("the model changes white space")
    pieces = [bytes([int(name[3:5], 16)]) if library.is_byte(i) else b"" if library.is_control(i)
              else name.replace(START, " ").encode() for i, name in enumerate(names)]
    return Vocabulary({name: i for i, name in enumerate(names) if plain[i]},
                      {name: -library.get_score(i) for i, name in enumerate(names) if plain[i]}, pieces,
                      [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)])


def _merge_short(symbols: list[str], order: dict[str, float]) -> list[str]:
    """The agenda as a list of the order of each adjacent pair, searched anew for each merge."""
    agenda = [order.get(a + b, _NO_PAIR) for a, b in zip(symbols, symbols[1:])]
    while agenda and (best := min(agenda)) < _NO_PAIR:
        i = agenda.index(best)
        symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]
        del agenda[i]
        if i < len(agenda):
            agenda[i] = order.get(symbols[i] + symbols[i + 1], _NO_PAIR)
        if i:
            agenda[i - 1] = order.get(symbols[i - 1] + symbols[i], _NO_PAIR)
    return symbols


def _merge_long(symbols: list[str], order: dict[str, float]) -> list[str]:
    """The agenda as a heap, for long runs without a space: time grows with n log n."""
    after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
    agenda: list[tuple[float, int, str]] = []

    def propose(left: int, right: int) -> None:
        pair = symbols[left] + symbols[right]
        if pair in order:
            heapq.heappush(agenda, (order[pair], left, pair))

    for i in range(len(symbols) - 1):
        propose(i, i + 1)
    while agenda:
        _, left, pair = heapq.heappop(agenda)
        right = after[left]
        # Either side may have merged since the pair was proposed.
        if not symbols[left] or right == len(symbols) or symbols[left] + symbols[right] != pair:
            continue
        symbols[left], symbols[right] = pair, ""
        after[left] = after[right]
        if after[left] < len(symbols):
            before[after[left]] = left
            propose(left, after[left])
        if before[left] >= 0:
            propose(before[left], left)
    return [s for s in symbols if s]


def encode_word(word: str, vocabulary: Vocabulary) -> list[int]:
    """Merges the symbols of one word in order of score."""
    symbols = (_merge_short if len(word) < _LONG else _merge_long)(list(word), vocabulary.order)
    out: list[int] = []
    for symbol in symbols:
        if symbol in vocabulary.ids:
            out.append(vocabulary.ids[symbol])
        else:
            out.extend(vocabulary.byte_ids[b] for b in symbol.encode())
    return out


def decode(ids: list[int], vocabulary: Vocabulary) -> str:
    """The text of the ids, without the word start that encoding puts before the first word."""
    text = b"".join(map(vocabulary.pieces.__getitem__, ids)).decode(errors="replace")
    return text[1:] if text[:1] == " " else text


class _Words(WordCache):
    """Per word the number of its ids, the ids as text, the text of the ids and whether the library agrees.

    A word without a leading START stands for the same word after one space.
    """

    limit = 300_000

    def __init__(self, path: str):
        super().__init__()
        self.vocabulary, self.library = load_vocabulary(path), load_library(path)

    def compute(self, word: str) -> tuple[int, str, str, bool]:
        bare = word[0] != START
        ids = encode_word(START + word if bare else word, self.vocabulary)
        said = self.library.encode(word if bare else word[1:]) if word != START else [self.library.piece_to_id(START)]
        decoded = b"".join(map(self.vocabulary.pieces.__getitem__, ids)).decode()[bare:]
        return len(ids), ",".join(map(str, ids)), word if decoded == word else decoded, ids == said


@functools.lru_cache(maxsize=2)
def _words(path: str) -> _Words:
    return _Words(path)


def _encode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(path)
        for batch in batches:
            counts, ids, decoded, agrees = [], [], [], []
            for text in batch.column("text"):
                text = text.as_py()
                plain = text and text[0] != " " and text[-1] != " " and "  " not in text and START not in text
                if plain:
                    found = list(map(words.__getitem__, text.split(" ")))
                else:
                    found = list(map(words.__getitem__, _WORD.findall(START + text.replace(" ", START) if text else "")))
                counts.append(sum(f[0] for f in found))
                ids.append(",".join([f[1] for f in found]))
                decoded.append(" ".join([f[2] for f in found]) if plain else "".join([f[2] for f in found])[1:])
                agrees.append(all(f[3] for f in found))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_tokens": pa.array(counts, pa.int64()), "ids": pa.array(ids, pa.string()),
                "decoded": pa.array(decoded, pa.string()), "agrees": pa.array(agrees, pa.bool_())})
    return run


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Encodes every whole text of ``docs`` and decodes the ids again; null counts as empty.

    ``model_path`` is a sentencepiece BPE model that every executor can read.  Returns one
    row per row of ``docs``: doc_id, n_tokens, ids (decimal, joined by commas), decoded (the
    text of the ids) and agrees (the library encodes each of its words the same).  No begin
    or end ids are added.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(_encode(model_path), "doc_id long, n_tokens long, ids string, decoded string, agrees boolean")
