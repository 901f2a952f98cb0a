"""Word-piece counts in one pass over the characters.

Greedy longest-match tokenisation takes the longest vocabulary piece at each place.
A trie of the pieces with failure links does this without going back: where no piece
goes on, the link leads to the node of what is left after the pieces that are now
certain, and each link knows how many pieces that is.  Only these counts are added
up; no piece is ever built.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylens.llm.words import WordRows, made_once, share

WORD_START = "▁"


def read_pieces(path: str) -> list[str]:
    """The pieces of a sentencepiece model file, without control and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


class PieceCounter:
    """Counts the pieces of words.  A character that no piece begins with counts as its UTF-8 bytes."""

    def __init__(self, pieces: Iterable[str]):
        pieces = {p for p in pieces if p}
        self.next: list[dict[str, int]] = [{}]
        self.fail, self.popped, depth, ends = [0], [0], [0], [False]
        # Each character that occurs is itself a node that can end, if only as bytes.
        for piece in sorted(pieces | {c for p in pieces for c in p}):
            node = 0
            for char in piece:
                if char not in self.next[node]:
                    self.next[node][char] = len(self.next)
                    self.next.append({})
                    self.fail.append(0)
                    self.popped.append(0)
                    depth.append(depth[node] + 1)
                    ends.append(False)
                node = self.next[node][char]
            ends[node] = True
        queue = deque((0, char, node) for char, node in self.next[0].items())
        while queue:
            parent, char, node = queue.popleft()
            if ends[node]:
                self.popped[node] = 1 if depth[node] > 1 or char in pieces else len(char.encode())
            else:
                at, count = self.fail[parent], self.popped[parent]
                while char not in self.next[at]:
                    count += self.popped[at]
                    at = self.fail[at]
                self.fail[node], self.popped[node] = self.next[at][char], count
            queue.extend((node, c, n) for c, n in self.next[node].items())

    def count(self, word: str) -> int:
        """The number of pieces of a word that begins with its word-start mark."""
        following, fail, popped, node, total = self.next, self.fail, self.popped, 0, 0
        for char in word:
            while (after := following[node].get(char)) is None:
                if not node:
                    total += len(char.encode("utf-8", "replace"))
                    after = 0
                    break
                total += popped[node]
                node = fail[node]
            node = after
        while node:
            total += popped[node]
            node = fail[node]
        return total


def word_counts(pieces: list[str]) -> WordRows:
    counter = PieceCounter(pieces)
    return WordRows(lambda word: counter.count(WORD_START + word), 1, np.int64)


def count_tokens(docs: DataFrame, pieces: list[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, n_words and n_tokens of the whole text for every row.

    Words are what white space separates.  Null and empty texts have 0 of both;
    repeated rows stay, and other columns play no part.
    """
    shared = share(docs.sparkSession.sparkContext, pieces)

    def count(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        rows = made_once(shared, word_counts)
        for series in texts:
            words = [(text or "").split() for text in series]
            yield pd.DataFrame({"n_words": [len(w) for w in words],
                                "n_tokens": [sum(int(r.sum()) for r in rows.pieces(w)) for w in words]})

    found = F.pandas_udf(count, "n_words long, n_tokens long")(F.col(text))
    return docs.select(F.col(key), found.alias("found")).select(key, "found.n_words", "found.n_tokens")
