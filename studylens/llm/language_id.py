"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  One linear classifier per bit, trained on
hashed character n-grams, predicts that bit; the language whose codeword loses
least against all predicted bits wins, so a few wrong bits do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 13
BUCKETS = 1 << BITS
SLICE = 1 << 20
UNKNOWN = "und"
RESULT = "lang string, score double, ambiguous boolean"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray       # languages x bits, -1 or 1
    weights: np.ndarray     # BUCKETS x bits
    bias: np.ndarray        # bits
    trust: np.ndarray       # bits: how well each classifier does, sums to the number of bits


def letter_table() -> np.ndarray:
    """For each character its own number if it is a letter, else 0."""
    return np.fromiter((i if chr(i).isalpha() else 0 for i in range(0x110000)), np.uint32, 0x110000)


def ngram_counts(text: str, letters: np.ndarray) -> np.ndarray:
    """How often each bucket of 1- to 3-letter pieces occurs in a text.

    Anything but a letter counts as a gap between words, and a piece may begin or
    end with one gap.  Long texts are read in slices that overlap by two characters.
    """
    counts, lowered = np.zeros(BUCKETS, np.int64), f" {text.lower()} "
    for start in range(0, len(lowered), SLICE):
        part = lowered[start:start + SLICE + 2].encode("utf-32-le", "surrogatepass")
        one = letters.take(np.frombuffer(part, np.int32))
        two = one[:-1] * np.uint32(0x9E3779B1) + one[1:] * np.uint32(0x85EBCA77)
        three = two[:-1] * np.uint32(0xC2B2AE3D) + one[2:] * np.uint32(0x27D4EB2F)
        word = one > 0
        left_out = ~np.concatenate((word[:SLICE], (word[:-1] | word[1:])[:SLICE], word[1:-1][:SLICE]))
        found = np.concatenate((one[:SLICE], two[:SLICE] ^ np.uint32(1), three[:SLICE] ^ np.uint32(2)))
        # Pieces that don't count go to buckets of their own, which is faster than picking out the others.
        places = found * np.uint32(0x2C1B3C6D) >> np.uint32(32 - BITS) | left_out * np.uint32(BUCKETS)
        counts += np.bincount(places.astype(np.int64), minlength=2 * BUCKETS)[:BUCKETS]
    return counts


def codewords(count: int, seed: int = 11) -> np.ndarray:
    """A codeword per language, far apart from each other.

    Up to six languages get every split of the languages in two as a bit; more get
    the best of several random codes.
    """
    if count <= 6:
        splits = np.arange(1, max(2, 1 << (count - 1)))
        return np.where(splits[None, :] >> np.arange(count)[:, None] & 1, 1, -1)
    rng, bits = np.random.default_rng(seed), 15 + 4 * int(np.ceil(np.log2(count)))
    tried = [rng.choice([-1, 1], (count, bits)) for _ in range(50)]
    return max(tried, key=lambda code: -np.max(code @ code.T - 2 * bits * np.eye(count)))


def _profiles(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The shares of each text's n-grams as bytes; their size does not depend on the text's."""
    letters = letter_table()
    for series in texts:
        counts = (ngram_counts(text, letters) for text in series)
        yield pd.Series([(c / max(1, c.sum())).astype(np.float32).tobytes() for c in counts])


def draw(known: DataFrame, sizes: dict[str, int], text: str, lang: str, key: str, per_language: int, most: int) -> DataFrame:
    """The lang and n-gram profile of about ``per_language`` documents of each language, and about ``most`` in all."""
    each = min(per_language, most / len(sizes))
    share = F.create_map(*[F.lit(x) for l, n in sizes.items() for x in (l, min(1.0, each / n))])
    drawn = F.pmod(F.xxhash64(F.col(key), F.lit("language sample")), F.lit(1 << 30)) / float(1 << 30)
    profile = F.pandas_udf(_profiles, "binary")
    return known.where(drawn < share[F.col(lang)]).select(F.col(lang).alias("lang"), profile(F.col(text)).alias("profile"))


def train(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          per_language: int = 400, most: int = 4000, ridge: float = 0.02) -> LanguageModel:
    """Fit the bit classifiers on about ``per_language`` documents of each language, and about ``most`` in all.

    The sample is chosen by a hash of ``key``, so reruns agree.  Rows without a
    language or text are left out.  One task fits the model on the sample's profiles of
    32 kB each, whose number depends neither on the size of the table nor on the number
    of languages; the driver gets the model alone.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(lang).count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, 1)), np.zeros((BUCKETS, 1)), np.zeros(1), np.ones(1))
    languages = sorted(sizes)
    codes, number = codewords(len(languages)), {name: i for i, name in enumerate(languages)}

    def fit(rows: Iterator) -> Iterator[LanguageModel]:
        which = []

        def profiles() -> Iterator[np.ndarray]:
            for name, profile in rows:
                which.append(number[name])
                yield np.frombuffer(profile, np.float32)

        x = np.fromiter(profiles(), np.dtype((np.float32, BUCKETS)))
        if which:
            yield _fit(x, np.array(which), languages, codes, ridge)

    sample = draw(known, sizes, text, lang, key, per_language, most)
    found = sample.repartition(1).sortWithinPartitions("lang", "profile").rdd.mapPartitions(fit).collect()
    return found[0] if found else LanguageModel(languages, codes, np.zeros((BUCKETS, codes.shape[1])),
                                                np.zeros(codes.shape[1]), np.ones(codes.shape[1]))


def train_on_all(docs: DataFrame, text: str = "text", lang: str = "lang", at_once: int = 500, ridge: float = 0.02) -> LanguageModel:
    """Fit the bit classifiers on every document that has a language and a text.

    The model is the mean of fits on ``at_once`` documents each, so the rows of a
    partition should be in random order.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(text, lang)
    languages = sorted(r[0] for r in known.select(lang).distinct().collect())
    if not languages:
        return LanguageModel([], np.zeros((0, 1)), np.zeros((BUCKETS, 1)), np.zeros(1), np.ones(1))
    codes, number = codewords(len(languages)), {name: i for i, name in enumerate(languages)}

    def fits(rows: Iterator) -> Iterator[list]:
        letters, total = letter_table(), [0, 0.0, 0.0, 0.0]
        while block := [(number[name], ngram_counts(text, letters)) for text, name in islice(rows, at_once)]:
            x = np.array([counts / max(1, counts.sum()) for _, counts in block], np.float32)
            part = _fit(x, np.array([i for i, _ in block]), languages, codes, ridge)
            total = [a + len(block) * b for a, b in zip(total, (1, part.weights.astype(float), part.bias, part.trust))]
        yield total

    count, weights, bias, trust = known.rdd.mapPartitions(fits).treeReduce(lambda a, b: [x + y for x, y in zip(a, b)])
    return LanguageModel(languages, codes, (weights / count).astype(np.float32), bias / count, trust / count)


def _fit(x: np.ndarray, which: np.ndarray, languages: list[str], codes: np.ndarray, ridge: float) -> LanguageModel:
    """Least squares with a penalty, every language weighing the same.  ``x`` is changed in place to save memory."""
    even = np.sqrt(len(which) / (len(languages) * np.bincount(which, minlength=len(languages))[which]))
    even = even.astype(np.float32)[:, None]
    y = codes[which].astype(np.float64)
    mean = (even[:, 0] ** 2 @ x) / np.float32(len(x))
    x -= mean
    x *= even
    gram = (x @ x.T).astype(np.float64)
    gram[np.diag_indices_from(gram)] += ridge * np.trace(gram) / len(gram) + 1e-12
    offset = (y * even ** 2).mean(axis=0)
    weights = x.T @ np.linalg.solve(gram, (y - offset) * even)
    bias = offset - mean @ weights
    right = ((x @ weights / even + offset) * y > 0).mean(axis=0)
    trust = np.maximum(right - 0.5, 0.01)
    return LanguageModel(languages, codes, weights.astype(np.float32), bias, trust / trust.mean())


def decode(model: LanguageModel, margins: np.ndarray, closest: float = 0.02) -> tuple[str, float, bool]:
    """The language with the least weighted loss, its share, and whether a second one is as near.

    The loss of a bit grows the further its prediction lies on the wrong side.
    """
    loss = (np.maximum(0, 1 - model.codes * margins) * model.trust).sum(axis=1)
    share = np.exp(-2 * (loss - loss.min()))
    share /= share.sum()
    best = np.argsort(-share, kind="stable")[:2]
    return model.languages[best[0]], float(share[best[0]]), bool(len(best) > 1 and share[best[0]] - share[best[1]] < closest)


def ready(model: LanguageModel) -> LanguageModel:
    """The model for many guesses: its weights have the type of the products, so no text converts them anew."""
    return replace(model, weights=model.weights.astype(np.float64))


def guess(model: LanguageModel, text: str | None, letters: np.ndarray) -> tuple[str, float, bool]:
    """Language, score and ambiguity of one text."""
    counts = ngram_counts(text, letters) if text and model.languages else np.zeros(1)
    if not counts.any():
        return UNKNOWN, 0.0, False
    return decode(model, counts / counts.sum() @ model.weights + model.bias)


def nearest(model: LanguageModel, texts: list[str], letters: np.ndarray) -> list[str]:
    """The languages of a few texts at once, as :func:`guess` tells them."""
    if not model.languages:
        return [UNKNOWN] * len(texts)
    counts = np.array([ngram_counts(text, letters) for text in texts], np.float64)
    totals = counts.sum(axis=1)
    margins = counts / np.maximum(totals, 1)[:, None] @ model.weights + model.bias
    loss = (np.maximum(0, 1 - model.codes * margins[:, None]) * model.trust).sum(axis=2)
    return [model.languages[i] if total else UNKNOWN for i, total in zip(loss.argmin(axis=1), totals)]


def language(model: LanguageModel, text: Column) -> Column:
    """A struct column (lang, score, ambiguous) predicted from the whole text.

    A null text, an empty one and one without any letter are ``und`` with score 0,
    as is everything when no language was learned.  ``ambiguous`` marks texts whose
    two nearest codewords are about equally near.
    """
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        letters, own = letter_table(), ready(model)
        for series in texts:
            out = [guess(own, text, letters) for text in series]
            yield pd.DataFrame(out, columns=["lang", "score", "ambiguous"])

    return F.pandas_udf(predict, RESULT)(text)


def predict_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, lang_pred, score and ambiguous for every row; other columns play no part."""
    return docs.select(F.col(key), language(model, F.col(text)).alias("found")).select(
        key, F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")
