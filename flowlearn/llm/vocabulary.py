"""Token ids by the tokenizers library, kept per word.

Encoding is the same work for each occurrence of a word.  Both helpers cut a text at
places that no token can cross, ask the library about each piece once per Python
worker, and join what it said.  A text that the cuts don't suit goes whole to the
library.  The results equal those of encoding whole texts.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from array import array

import numpy as np
from tokenizers import Tokenizer

from flowlearn.llm.word_cache import WordCache

# White space outside ASCII, control characters that count as white space, and marks that join the letter before.
_UNUSUAL = re.compile("[\x1c-\x1f\x85\xa0\u0300-\u036f\u1680\u2000-\u200f\u2028-\u202f\u205f\u3000\ufeff]")
# Marks that never join the letters before them in one token.
_MARKS = ".,;:!?*#$%&|()\"-"
# Letters that Python and the library turn into the same small ones.
_LATIN = re.compile("[\x00-\u012f\u0131-\u024f]*")


@functools.lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a JSON file, without truncation or padding, on one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def version(path: str) -> str:
    """A digest of the file, which tells tokenizers and their versions apart."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


class TokenIds(WordCache):
    """Ids of texts for a vocabulary of lower-case words that drops the white space between them."""

    limit = 1_000_000

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = load_tokenizer(path)
        self.special = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def compute(self, word: str) -> bytes:
        letters = word.rstrip(_MARKS)
        if letters and len(letters) < len(word) and letters.lower().isalpha():
            return self[letters] + self[word[len(letters):]]
        return self.encode(word)

    def __call__(self, text: str) -> np.ndarray:
        if _UNUSUAL.search(text):
            return np.frombuffer(self.encode(text), "<u4")
        words = text.lower() if _LATIN.fullmatch(text) else text
        # The library takes a special token only as it is written, so small letters could make one.
        if words is not text and any(token in words for token in self.special):
            return np.frombuffer(self.encode(text), "<u4")
        return np.frombuffer(b"".join(map(self.__getitem__, words.split())), "<u4")


class TokenCounts(WordCache):
    """Numbers of tokens for a byte-level vocabulary, where a single space belongs to the word after it."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = load_tokenizer(path)

    def compute(self, word: str) -> int:
        return len(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def __call__(self, text: str) -> int:
        if _UNUSUAL.search(text):
            return self.compute(text)
        return sum(map(self.__getitem__, re.findall(r"\s*\S+|\s+", text)))


@functools.lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    return TokenIds(path)


@functools.lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounts:
    return TokenCounts(path)
