"""Numbers looked up by word, for operators that read whole texts word by word."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark import Broadcast, SparkContext

# Words longer than this are computed anew each time instead of being kept.
LONGEST_KEPT = 64
WORDS_AT_ONCE = 500_000


class WordRows(dict):
    """One row of numbers per distinct word, computed when the word is first met.

    Natural text repeats its words, so most look-ups cost one dictionary access.
    At most ``limit`` words are kept between two pieces of text, which bounds the
    memory of a task whatever the size of the vocabulary.
    """

    def __init__(self, compute: Callable[[str], object], width: int, dtype=np.float32, limit: int = 500_000):
        super().__init__()
        self.compute, self.limit = compute, limit
        self.rows = np.zeros((4096, width), dtype)
        self.used = 0

    def __missing__(self, word: str) -> int:
        place = self.used
        if place == len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        self.rows[place] = self.compute(word)
        self.used += 1
        if len(word) <= LONGEST_KEPT:
            self[word] = place
        return place

    def pieces(self, words: list[str]) -> Iterator[np.ndarray]:
        """The rows of the words in order, in pieces of bounded length."""
        for start in range(0, len(words), WORDS_AT_ONCE):
            if self.used > self.limit:
                self.clear()
                self.used = 0
            piece = words[start:start + WORDS_AT_ONCE]
            places = np.fromiter(map(self.__getitem__, piece), np.int64, len(piece))
            yield self.rows[places]

    def total(self, words: list[str]) -> np.ndarray:
        """The sum of the words' rows."""
        total = np.zeros(self.rows.shape[1], np.float64)
        for piece in self.pieces(words):
            total += piece.sum(axis=0, dtype=np.float64)
        return total


def share(context: SparkContext, source: object) -> Broadcast:
    """Send what :func:`made_once` needs to the executors."""
    return context.broadcast({"source": source})


def made_once(shared: Broadcast, make: Callable[[object], object]) -> object:
    """``make(source)``, made once in each Python worker and kept for its later tasks.

    A worker loads a broadcast value once, so what is put there outlives the task.
    """
    if "made" not in shared.value:
        shared.value["made"] = make(shared.value["source"])
    return shared.value["made"]
