"""Toxicity scores from a convolutional text classifier.

Words become sums of hashed embeddings.  Filters over one, two and three words in a
row respond to them, the strongest response of each filter in the whole text counts,
and a logistic layer turns these into a score.  Every labelled document is learned from:
in each round the tasks train copies of the network on their documents, and the mean of
the copies starts the next.  Its cut-off is set for each language, which is told from the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from string import punctuation
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studylens.llm import language_id
from studylens.operators.joins import join_small, written_once

BUCKETS = 1 << 17
WIDTHS = (1, 2, 3)
FILTERS, SIZE = 4, 5
# The part of a window that each filter reaches.
REACHED = np.repeat([np.arange(max(WIDTHS) * SIZE) < width * SIZE for width in WIDTHS], FILTERS, axis=0)
AT_ONCE = 1 << 14
WORDS_AT_ONCE = 1 << 16
# Words of more bytes than this are summed one by one.
LONG_WORD = 64
CRC_TABLE = np.array([crc32(bytes([255 ^ i])) ^ 0xFF000000 for i in range(256)], np.uint32)
# About so many documents train each copy of the network.
DOCUMENTS_A_COPY = 4000
# The tasks add up the copies' embeddings in so many parts.
PARTS = 8


def _crc_step(state: np.ndarray, byte: np.ndarray) -> np.ndarray:
    return CRC_TABLE[(state ^ byte) & np.uint32(255)] ^ (state >> np.uint32(8))


def buckets(words: pa.Array) -> np.ndarray:
    """Where the embeddings of lower-case words are: each one's own and those of its first four and five letters.  0 is padding.

    The buckets are CRC-32 sums, worked out for all words at once, byte by byte.
    """
    words = pc.ascii_trim(words, characters=punctuation)
    starts = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    letters = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    sizes = np.diff(starts)
    # The longest words come first, so that those with a further byte are always the first ones.
    steps = np.minimum(sizes, LONG_WORD + 1).astype(np.uint8)
    order = np.argsort(steps, kind="stable")[::-1]
    longer = len(words) - np.cumsum(np.bincount(steps, minlength=LONG_WORD + 2))
    starts, sizes = starts[order], sizes[order]
    state, beginnings = np.full(len(words), 0xFFFFFFFF, np.uint32), {4: b"*", 5: b"+"}
    sums = [state]
    for k in range(LONG_WORD):
        if k in beginnings:
            sums.append(_crc_step(state, np.uint32(ord(beginnings[k]))))
        state[:longer[k]] = _crc_step(state[:longer[k]], letters[starts[:longer[k]] + k])
        if not longer[k] and k >= max(beginnings):
            break
    for i in range(longer[LONG_WORD]):
        state[i] = ~np.uint32(crc32(letters[starts[i]:starts[i] + sizes[i]]))
    found = np.empty((len(words), len(sums)), np.int32)
    for column, total in enumerate(sums):
        found[order, column] = ~total % np.uint32(BUCKETS - 1) + 1
    return found


def few_at_once(texts: Iterable[str | None], most: int = 64, characters: int = 1 << 19) -> Iterator[list[str]]:
    """The texts in groups of bounded size; null texts are empty."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if len(group) == most or size >= characters:
            yield group
            group, size = [], 0
    if group:
        yield group


def places(texts: list[str]) -> Iterator[np.ndarray]:
    """For each text the buckets of all its words, padded so that the widest filter fits."""
    lowered = (text.lower().strip().encode("utf-8", "replace") for text in texts)
    split = pc.utf8_split_whitespace(pa.array([text or None for text in lowered], pa.string()))
    words, start = split.flatten(), 0
    found = np.concatenate([np.zeros((0, 3), np.int32), *(buckets(words.slice(i, WORDS_AT_ONCE)) for i in range(0, len(words), WORDS_AT_ONCE))])
    for size in pc.fill_null(pc.list_value_length(split), 0).to_pylist():
        yield np.concatenate([found[start:start + size], np.zeros((max(WIDTHS), 3), np.int32)])
        start += size


@dataclass
class Network:
    """``embeddings`` has a row for each bucket; ``filters`` one for each filter, over so many words as the widest spans."""
    embeddings: np.ndarray
    filters: np.ndarray    # zero where a filter doesn't reach
    bias: np.ndarray
    out: np.ndarray
    base: float

    def windows(self, ids: np.ndarray) -> np.ndarray:
        """The embeddings of each word and those after it, as far as the widest filter spans."""
        first, *others = ids.T.astype(np.int64)
        words = self.embeddings.take(first, axis=0)
        for column in others:
            words += self.embeddings.take(column, axis=0)
        # The rows follow each other in memory, so a window is a longer row from the same start.
        shape = len(words) - max(WIDTHS) + 1, max(WIDTHS) * SIZE
        return np.ascontiguousarray(np.lib.stride_tricks.as_strided(words, shape, words.strides))

    def logit(self, ids: np.ndarray) -> float:
        """Reads long texts in pieces that overlap by the widest filter."""
        best = np.full(len(self.filters), -np.inf)
        for start in range(0, max(1, len(ids) - max(WIDTHS) + 1), AT_ONCE):
            piece = ids[start:start + AT_ONCE + max(WIDTHS) - 1]
            best = np.maximum(best, (self.filters @ self.windows(piece).T).max(axis=1))
        return float(np.maximum(best + self.bias, 0) @ self.out + self.base)


def _pooled(found: np.ndarray, sharpness: float, count: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """A soft maximum of each filter's responses, between their mean and the strongest, and each one's share in it.

    ``count`` says how many responses each filter has, if not all.  The shares take the place of ``found``.
    """
    top = found.max(axis=1)
    found -= top[:, None]
    found *= found.dtype.type(sharpness)
    # No number of responses this weak adds up to anything, and sums with still smaller numbers are many times slower.
    np.maximum(found, -50, out=found)
    share = np.exp(found, out=found)
    total = share.sum(axis=1)
    share /= total[:, None]
    return top + np.log(total / (found.shape[1] if count is None else count)) / sharpness, share


def untrained(seed: int = 5) -> Network:
    """A network with random embeddings and filters."""
    rng = np.random.default_rng(seed)
    net = Network(rng.normal(0, 0.01, (BUCKETS, SIZE)).astype(np.float32), np.zeros(REACHED.shape, np.float32),
                  np.full(len(REACHED), 0.1), np.full(len(REACHED), 0.5), -1.0)
    for i, width in enumerate(WIDTHS):
        start = rng.normal(0, 0.5, (width * SIZE, FILTERS)) / width
        net.filters[i * FILTERS:(i + 1) * FILTERS, :width * SIZE] = start.T
    net.embeddings[0] = 0
    return net


def telling_piece(net: Network, ids: np.ndarray) -> np.ndarray:
    """The piece of a very long text that the network finds most toxic; other texts as they are."""
    longest = AT_ONCE + max(WIDTHS) - 1
    if len(ids) <= longest:
        return ids
    return max((ids[start:start + longest] for start in range(0, len(ids) - max(WIDTHS) + 1, AT_ONCE)), key=net.logit)


def learn(net: Network, examples: Iterable[tuple[np.ndarray, int]], share_toxic: float, sharp: float, slower: float,
          rng: np.random.Generator, rate: float = 0.1, kept: float = 0.6) -> tuple[np.ndarray, int]:
    """Train a network in place on texts given as buckets; in how many texts each bucket was, and how many there were.

    Each time a text is seen with a random part of its buckets, so that no single one is
    learned by heart.
    """
    step, seen, count = rate * slower, np.zeros(BUCKETS, np.float32), 0
    columns, beyond = [net.embeddings.reshape(-1)[k:] for k in range(SIZE)], np.repeat(WIDTHS, FILTERS) - 1
    for whole, label in examples:
        ids = telling_piece(net, whole)
        padded = np.zeros((len(ids) + max(WIDTHS) - 1, ids.shape[1]), ids.dtype)
        np.multiply(ids, rng.random(ids.shape) < kept, out=padded[:len(ids)])
        places = np.flatnonzero(padded)
        used = padded.reshape(-1).take(places).astype(np.int64)
        seen[used] += 1
        count += 1
        windows = net.windows(padded)
        found = net.filters @ windows.T
        for i, width in enumerate(WIDTHS):
            # A filter stops where it would reach beyond the text.
            found[i * FILTERS:(i + 1) * FILTERS, len(ids) - width + 1:] = -np.inf
        best, pull = _pooled(found, sharp, len(ids) - beyond)
        best = best + net.bias
        pooled = np.maximum(best, 0)
        weight = 0.5 / share_toxic if label else 0.5 / (1 - share_toxic)
        error = weight * (1 / (1 + np.exp(-min(30.0, max(-30.0, pooled @ net.out + net.base)))) - label)
        back = error * net.out * (best > 0)
        net.out -= step * error * pooled / (1 + pooled)
        net.base -= step * error
        net.bias -= step * back
        pull *= back.astype(np.float32)[:, None]
        spread = pull.T @ net.filters
        net.filters -= step * (pull @ windows) * REACHED
        change = np.zeros((len(padded), SIZE), np.float32)
        for k in range(max(WIDTHS)):
            change[k:k + len(spread)] += spread[:, k * SIZE:(k + 1) * SIZE]
        change *= np.float32(slower)
        # Flat indices, a column at a time, are several times faster here than rows.
        used *= SIZE
        for column, moved in zip(columns, change.T.take(places // ids.shape[1], axis=1)):
            np.subtract.at(column, used, moved)
    return seen, count


def fit(examples: RDD, share_toxic: float, rounds: int = 8, sharpness: tuple[float, float] = (0.3, 10.0),
        seed: int = 5) -> Network:
    """Train embeddings, filters and the logistic layer on all (buckets as bytes, label), from random starts.

    The first rounds learn from all words of a text nearly alike, later ones more and more
    from the strongest responses, which alone count in the end.  Each task trains a copy.
    In the mean of the copies an embedding counts by the texts that had it, so a word
    that only one task has met keeps what was learned there.
    """
    net = untrained(seed)
    if examples.isEmpty():
        return net
    for turn, sharp in enumerate(np.geomspace(*sharpness, rounds)):
        before = examples.context.broadcast(net)

        def train_copy(part: int, rows: Iterator, turn=turn, sharp=sharp, before=before) -> Iterator[list]:
            old = before.value
            own = Network(old.embeddings.copy(), old.filters.copy(), old.bias.copy(), old.out.copy(), old.base)
            texts = ((np.frombuffer(words, np.int32).reshape(-1, 3), label) for words, label in rows)
            seen, count = learn(own, texts, share_toxic, sharp, 1 - turn / rounds, np.random.default_rng([seed, turn, part]))
            yield -1, [count, *(count * np.asarray(x, np.float64) for x in (own.filters, own.bias, own.out, own.base))]
            moved = (own.embeddings - old.embeddings) * seen[:, None]
            yield from enumerate(map(list, zip(np.split(seen, PARTS), np.split(moved, PARTS))))

        # Summed in parts by the tasks, so the driver gets one network however many copies there are.
        sums = examples.mapPartitionsWithIndex(train_copy).reduceByKey(
            lambda a, b: [np.add(x, y, dtype=np.float64) for x, y in zip(a, b)], PARTS).collectAsMap()
        before.unpersist()
        count, *rest = sums.pop(-1)
        filters, bias, out, base = (x / count for x in rest)
        seen, moved = (np.concatenate(x) for x in zip(*(sums[i] for i in range(PARTS))))
        net = Network((net.embeddings + moved / np.maximum(seen, 1)[:, None]).astype(np.float32),
                      filters.astype(np.float32), bias, out, float(base))
    return net


def _places(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for series in texts:
        yield pd.Series([words.tobytes() for group in few_at_once(series) for words in places(group)])


def judged(text: Column, network: Network, languages: language_id.LanguageModel, context: SparkContext) -> Column:
    """A struct column (lang, logit): the language as told from the text, and how toxic the network finds it."""
    shared = context.broadcast((network, languages))

    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        (net, model), letters = shared.value, language_id.letter_table()
        known_languages = language_id.ready(model)
        for series in texts:
            out = [found for group in few_at_once(series)
                   for found in zip(language_id.nearest(known_languages, group, letters), map(net.logit, places(group)))]
            yield pd.DataFrame(out, columns=["lang", "logit"])

    return F.pandas_udf(judge, "lang string, logit double")(text)


def cutoff(logits: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the gap between neighbouring logits that tells the classes apart best.

    ``clean`` and ``toxic`` count the documents at each of the ascending logits.
    """
    if not clean.sum() or not toxic.sum():
        return 0.0
    right = np.cumsum(clean) / clean.sum() + 1 - np.cumsum(toxic) / toxic.sum()
    best = int(np.argmax(right))
    return float((logits[best] + logits[min(best + 1, len(logits) - 1)]) / 2)


def cutoffs(counts: dict[tuple[str, int, int], int]) -> dict[str, float]:
    """The cut-off of each language and, as '', the common one, from documents by language, label and logit in hundredths.

    A language with few documents of a class keeps close to the common cut-off.
    """
    def table(name: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = [(logit, label, n) for (lang, label, logit), n in counts.items() if name in (None, lang)]
        levels, place = np.unique([x[0] for x in own], return_inverse=True)
        labels, numbers = np.array([x[1] for x in own], int), np.array([x[2] for x in own], float)
        return levels / 100, *(np.bincount(place[labels == c], numbers[labels == c], len(levels)) for c in (0, 1))

    if not counts:
        return {"": 0.0}
    found = {"": cutoff(*table(None))}
    for name in sorted({lang for lang, _, _ in counts}):
        levels, clean, toxic = table(name)
        trust = min(clean.sum(), toxic.sum())
        found[name] = float((trust * cutoff(levels, clean, toxic) + 20 * found[""]) / (trust + 20))
    return found


@dataclass
class ToxicityModel:
    network: Network
    languages: language_id.LanguageModel
    cutoffs: dict[str, float]


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
          label: str = "toxic") -> ToxicityModel:
    """Train on all labelled documents: two thirds train the network, the others set the cut-offs.

    Rows without key, text or label are not trained on.  The driver gets networks and
    counts, whose sizes don't depend on the number of documents, and no texts.
    """
    rated = written_once(labels.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(label).cast("int").alias("label"))
                         .where("label in (0, 1)"))
    sizes = {r["label"]: r["count"] for r in rated.groupBy("label").count().collect()}
    total = sum(sizes.values())
    known = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    # Dealt and ordered by a hash, so that every task gets documents of all kinds and reruns agree.
    order = F.xxhash64("key", F.lit("toxicity"))
    copies = total // DOCUMENTS_A_COPY + 1
    dealt = written_once(join_small(known, rated.withColumnRenamed(key, "key"), "key", rows=total)
                         .select("text", "lang", "label", order.alias("order"))
                         .repartition(copies, "order").sortWithinPartitions("order", "text")).coalesce(copies)
    languages = language_id.train_on_all(dealt)
    checked = F.pmod("order", F.lit(3)) == 0
    examples = written_once(dealt.where(~checked).select(F.pandas_udf(_places, "binary")("text").alias("words"), "label"))
    network = fit(examples.rdd, float(np.clip(sizes.get(1, 0) / max(1, total), 0.01, 0.99)))
    found = dealt.where(checked).select("label", judged(F.col("text"), network, languages, docs.sparkSession.sparkContext).alias("found"))
    levels = found.groupBy("found.lang", "label", F.rint(100 * F.col("found.logit")).cast("long").alias("logit")).count()
    counts = {(r["lang"], r["label"], r["logit"]): r["count"] for r in levels.collect()}
    return ToxicityModel(network, languages, cutoffs(counts))


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, lang (as told from the text) and score for every row; toxic texts have 0.5 or more.

    Null and empty texts are scored as texts without words.  Repeated rows stay, and
    no other column plays a part.
    """
    found = judged(F.col(text), model.network, model.languages, docs.sparkSession.sparkContext)
    own = F.create_map(*[F.lit(x) for pair in model.cutoffs.items() for x in pair])
    logit = F.col("found.logit") - F.coalesce(own[F.col("found.lang")], F.lit(model.cutoffs[""]))
    score = 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), logit))))
    return docs.select(F.col(key), found.alias("found")).select(key, "found.lang", score.alias("score"))
