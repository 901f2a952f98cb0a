"""The best documents for each of many queries, by the words they share.

The documents are indexed in shards.  A shard lists for each term the documents that hold
it, in compressed blocks.  For every block it also keeps the most occurrences and the
shortest document, which together bound what the block can add to a score; documents are
numbered by length, so that these bounds are close.

A query reads whole lists from the most to the least promising, until documents that were
in none of them can't reach the results any more.  Of the other lists only those blocks are
unpacked that hold a document which could still get there by the bounds of its blocks.
Each shard keeps the best documents of a query, and these are merged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from studylens.config import ensure_checkpoint_dir

# ASCII capitals in lower case, and a space for every other ASCII character that is no letter or digit.
LETTERS = bytes(ord(chr(c).lower()) if c > 127 or chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))
BLOCK = 128
SHARD_DOCS = 1 << 15
SHARD_POSTINGS = 1 << 22
QUERIES_AT_ONCE = 10_000

SHARD = ("docs long, words long, ids array<long>, sizes array<long>, terms array<int>, holders array<long>, "
         "blocks array<int>, last array<int>, most array<long>, least array<long>, ends array<int>, packed binary")


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of letters, digits and anything beyond ASCII."""
    return (text or "").encode("utf-8", "replace").translate(LETTERS).split()


def _starts(groups: np.ndarray) -> np.ndarray:
    """Where a new value begins in a sorted array."""
    return np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]])) if len(groups) else np.zeros(0, np.int64)


class _Shard:
    """Documents gathered for one shard."""

    def __init__(self) -> None:
        self.docs = self.words = self.postings = 0
        self.ids: list[int] = []
        self.sizes: list[int] = []
        self.found: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, key: int, size: int, terms: list[int]) -> None:
        self.docs, self.words = self.docs + (size > 0), self.words + size
        if terms:
            self.ids.append(key)
            self.sizes.append(size)
            self.found.append(np.unique(np.array(terms, np.int32), return_counts=True))
            self.postings += len(self.found[-1][0])

    def full(self) -> bool:
        return len(self.ids) >= SHARD_DOCS or self.postings >= SHARD_POSTINGS

    def row(self) -> pd.DataFrame:
        sizes = np.array(self.sizes, np.int64)
        order = np.argsort(sizes, kind="stable")
        number = np.argsort(order)
        doc = np.repeat(number, [len(terms) for terms, _ in self.found]) if self.found else np.zeros(0, np.int64)
        term = np.concatenate([terms for terms, _ in self.found] or [np.zeros(0, np.int32)])
        times = np.concatenate([n for _, n in self.found] or [np.zeros(0, np.int64)])
        place = np.lexsort((doc, term))
        doc, term, times = doc[place], term[place], times[place]
        sizes = sizes[order]
        lists = _starts(term)
        holders = np.diff(np.append(lists, len(term)))
        # The number of each posting's block within its list.
        within = (np.arange(len(term)) - np.repeat(lists, holders)) // BLOCK
        starts = _starts(term.astype(np.int64) * (SHARD_DOCS // BLOCK + 1) + within)
        ends = np.append(starts[1:], len(term))[:len(starts)]
        pack = ZstdCompressor(level=1).compress
        packed = [pack(doc[a:b].astype(np.uint16).tobytes() + times[a:b].astype(np.uint32).tobytes())
                  for a, b in zip(starts.tolist(), ends.tolist())]
        ends_packed = np.cumsum([len(p) for p in packed]).astype(np.int32)
        return pd.DataFrame([{
            "docs": self.docs, "words": self.words, "ids": np.array(self.ids, np.int64)[order], "sizes": sizes,
            "terms": term[lists], "holders": holders, "blocks": (-(-holders // BLOCK)).astype(np.int32),
            "last": doc[ends - 1].astype(np.int32), "most": np.maximum.reduceat(times, starts) if len(starts) else times,
            "least": sizes[doc[starts]], "ends": ends_packed, "packed": b"".join(packed)}])


def build_index(docs: DataFrame, vocabulary: Broadcast, key: str, text: str) -> DataFrame:
    """One row for each shard, with the lists of the terms in ``vocabulary`` (term to number)."""
    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, shard = vocabulary.value.get, _Shard()
        for batch in batches:
            for id_, content in zip(batch["id"].tolist(), batch["text"]):
                words = terms_of(content)
                shard.add(id_, len(words), [n for n in map(number, words) if n is not None])
                if shard.full():
                    yield shard.row()
                    shard = _Shard()
        if shard.docs:
            yield shard.row()

    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.mapInPandas(shards, SHARD)


def _impact(times: np.ndarray, sizes: np.ndarray, docs: int, words: int) -> np.ndarray:
    """How much the occurrences of a term count in documents of these sizes; more if there are more or the text is shorter."""
    return 1_000_000_000 * times // (1000 * times + 12 * (75 + 25 * sizes * docs // words))


class _Lists:
    """The posting lists of a shard, unpacked block by block when a query needs them."""

    def __init__(self, shard, weights: dict[int, int], docs: int, words: int) -> None:
        self.shard, self.docs, self.words = shard, docs, words
        ends = np.cumsum(shard.blocks)
        self.blocks = {t: (int(a), int(b)) for t, a, b in zip(shard.terms.tolist(), ends - shard.blocks, ends)}
        self.weights = np.repeat(np.array([weights[t] for t in shard.terms.tolist()], np.int64), shard.blocks)
        self.bounds = self.weights * _impact(shard.most, shard.least, docs, words)
        self.unpack = ZstdDecompressor().decompress
        self.open: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, b: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents of a block and what the term adds to their scores."""
        if b not in self.open:
            raw = self.unpack(self.shard.packed[self.shard.ends[b - 1] if b else 0:self.shard.ends[b]])
            n = len(raw) // 6
            doc, times = np.frombuffer(raw, np.uint16, n), np.frombuffer(raw[2 * n:], np.uint32)
            added = self.weights[b] * _impact(times.astype(np.int64), self.shard.sizes[doc], self.docs, self.words)
            self.open[b] = doc, added
        return self.open[b]

    def read(self, blocks: list[int]) -> tuple[np.ndarray, np.ndarray]:
        parts = [self.block(b) for b in blocks]
        return np.concatenate([doc for doc, _ in parts]), np.concatenate([added for _, added in parts])


def _kth(scores: np.ndarray, k: int) -> int:
    """The kth best score; 1 with fewer, as only scores above 0 count."""
    return max(1, int(np.partition(scores, len(scores) - k)[len(scores) - k])) if len(scores) >= k else 1


def _best(lists: _Lists, query: dict[int, int], k: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers and scores of the ``k`` best documents of a shard for a query (term to occurrences)."""
    shard = lists.shard
    terms = [(times, *lists.blocks[t]) for t, times in query.items() if t in lists.blocks]
    terms.sort(key=lambda t: -t[0] * int(lists.bounds[t[1]:t[2]].max()))
    # What the lists from each one on can add at most.
    bounds = [times * int(lists.bounds[a:b].max()) for times, a, b in terms]
    beyond = np.append(np.cumsum(bounds[::-1])[::-1], 0)
    scores, least, read = np.zeros(len(shard.ids), np.int64), 1, 0
    while read < len(terms) and beyond[read] >= least:
        times, a, b = terms[read]
        doc, added = lists.read(range(a, b))
        scores[doc] += times * added
        least, read = _kth(scores, k), read + 1
    alive = np.flatnonzero((scores > 0) & (scores + beyond[read] >= least))
    rest = terms[read:]
    # For each of the other lists, the block that would hold each document, and what that block can add.
    places = [a + np.searchsorted(shard.last[a:b], alive) for _, a, b in rest]
    most = np.array([np.where(p < b, times * lists.bounds[np.minimum(p, b - 1)], 0) for p, (times, _, b) in zip(places, rest)],
                    np.int64).reshape(len(rest), len(alive))
    open_ = most.sum(axis=0)
    keep = np.arange(len(alive))
    for (times, _, _), place, bound in zip(rest, places, most):
        keep = keep[scores[alive[keep]] + open_[keep] >= least]
        needed = keep[bound[keep] > 0]
        if len(needed):
            doc, added = lists.read(np.unique(place[needed]).tolist())
            at = np.minimum(np.searchsorted(doc, alive[needed]), len(doc) - 1)
            scores[alive[needed]] += np.where(doc[at] == alive[needed], times * added[at], 0)
        open_ -= bound
        least = max(least, _kth(scores[alive[keep]], k))
    found = alive[keep]
    found = found[scores[found] >= least]
    order = np.lexsort((shard.ids[found], -scores[found]))[:k]
    return found[order], scores[found[order]]


def _search(docs: DataFrame, queries: dict[int, Counter], key: str, text: str, k: int) -> DataFrame:
    """item, id and score of the ``k`` best documents of every shard for each query."""
    context = docs.sparkSession.sparkContext
    vocabulary = {term: n for n, term in enumerate(sorted(set().union(*queries.values())))}
    index = build_index(docs, context.broadcast(vocabulary), key, text).checkpoint()
    total = index.agg(F.sum("docs").alias("docs"), F.sum("words").alias("words")).first()
    n_docs, n_words = total["docs"] or 0, total["words"] or 0
    holders = index.select(F.explode(F.arrays_zip("terms", "holders")).alias("t")).groupBy("t.terms").agg(F.sum("t.holders"))
    weights = {term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1))) for term, held in holders.collect()}
    asked = context.broadcast((weights, {item: {vocabulary[t]: n for t, n in terms.items()} for item, terms in queries.items()}))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, queries = asked.value
        for batch in batches:
            for shard in batch.itertuples():
                lists = _Lists(shard, weights, n_docs, n_words)
                for item, query in queries.items():
                    found, scores = _best(lists, query, k)
                    yield pd.DataFrame({"item": item, "id": shard.ids[found], "score": scores})

    return index.mapInPandas(search, "item long, id long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                     k: int = 20) -> DataFrame:
    """``item``, rank, ``key`` and score of the ``k`` best documents with a score above 0 for each query.

    A score adds up, over the terms of the query with repeats, the rarity of the term times
    its share in the document, which counts less in long documents.  All of it is done in
    whole numbers.  Ties go to the smaller key.

    Documents and queries without a key take no part, not even in the counts that scores
    are made from.  The texts of queries with the same key are one query.  Null texts and texts
    without terms have no results.  Repeated documents are all found.  Other columns play
    no part.  Queries are read in groups of about ``QUERIES_AT_ONCE``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    asked = queries.select(F.col(item).cast("long").alias("item"), F.col(text).alias("text")).dropna().distinct().checkpoint()
    groups = asked.count() // QUERIES_AT_ONCE + 1
    results = []
    for group in range(groups):
        found: dict[int, Counter] = {}
        for row in asked.where(F.pmod(F.xxhash64("item"), F.lit(groups)) == group).collect():
            found.setdefault(row["item"], Counter()).update(terms_of(row["text"]))
        results.append(_search(docs, found, key, text, k))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    best = reduce(DataFrame.unionByName, results).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select(F.col("item").alias(item), "rank", F.col("id").alias(key), "score")
