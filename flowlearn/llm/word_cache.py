"""Results kept per word inside a Python worker."""

from __future__ import annotations


class WordCache(dict):
    """A dictionary that computes what it lacks and stays within a bound.

    When it is full, its entries become the older half and are looked up there once more
    before they are computed again.  Frequent words thus stay, rare ones go.
    """

    limit = 400_000

    def __init__(self):
        super().__init__()
        self.older: dict = {}

    def compute(self, word: str):
        raise NotImplementedError

    def __missing__(self, word: str):
        value = self.older.get(word)
        if value is None:
            value = self.compute(word)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[word] = value
        return value
