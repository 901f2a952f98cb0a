"""The trained network against a count of words, on labelled documents that neither has learned from."""

import os
import tracemalloc
from collections import Counter
from math import log
from string import punctuation
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from studylens.llm import toxicity


def ranked_right(scores, labels):
    """How often a toxic text scores higher than another one."""
    ranks, labels = pd.Series(scores).rank(), pd.Series(labels)
    toxic = labels.sum()
    return (ranks[labels == 1].sum() - toxic * (toxic + 1) / 2) / (toxic * (len(labels) - toxic))


def most_telling_word(known):
    """Scores a text by the word that toxic texts have most oftener than others."""
    counts, sizes = (Counter(), Counter()), known.toxic.value_counts()
    for text, label in zip(known.text, known.toxic):
        counts[label].update(set(text.lower().split()))
    odds = {w: log((n + 1) / sizes[1]) - log((counts[0][w] + 1) / sizes[0]) for w, n in counts[1].items()}
    return lambda text: max((odds.get(w, 0.0) for w in text.lower().split()), default=0.0)


def test_network_beats_counting_on_held_out_documents(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{d}/labels.parquet").where("toxic is not null")
    docs = spark.read.parquet(f"{d}/documents.parquet").join(labels.select("doc_id"), "doc_id").where("text is not null").checkpoint()
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    model = toxicity.train(docs, labels.where(~held_out))
    found = toxicity.score_toxicity(docs.where(held_out), model).join(labels, "doc_id").select("doc_id", "score", "toxic")
    rows = found.join(docs, "doc_id").select("text", "score", "toxic").toPandas()
    counted = most_telling_word(docs.where(~held_out).join(labels, "doc_id").select("text", "toxic").toPandas())
    assert len(rows) > 500
    trained = ranked_right(rows.score, rows.toxic)
    assert trained > 0.9
    assert trained > ranked_right(rows.text.map(counted), rows.toxic)


def test_long_documents_are_learned_from(spark):
    # Made up for the test: nonsense words, one of which stands for an insult and is in long documents only.
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    rows = [(i, " ".join([words[(i * k) % 149] for k in range(3, 15)] + (["zuxxo", " " * 20_000] if i % 3 == 0 else [])), "en", int(i % 3 == 0))
            for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.train(docs, docs.select("doc_id", "toxic"))
    probes = spark.createDataFrame([(1, f"{words[5]} {words[70]} zuxxo {words[9]}"), (2, f"{words[5]} {words[70]} {words[9]}")], "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(probes, model).collect()}
    assert score[1] >= 0.5 > score[2]


def test_driver_memory_does_not_grow_with_the_copies(spark):
    ids = np.arange(1, 31, dtype=np.int32).reshape(-1, 3).tobytes()

    def most(copies):
        examples = spark.sparkContext.parallelize([(ids, i % 2) for i in range(copies)], copies)
        tracemalloc.start()
        toxicity.fit(examples, 0.5, rounds=1)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return peak

    most(2)
    assert most(64) < 1.2 * most(4)


def test_one_step_follows_the_slope_of_the_loss():
    net, rng = toxicity.untrained(), np.random.default_rng(3)
    ids = np.concatenate([rng.integers(1, 30, (12, 3)), np.zeros((3, 3), int)]).astype(np.int32)
    net.embeddings[1:30] = rng.normal(0, 0.3, (29, toxicity.SIZE))

    def loss():
        words = net.embeddings[ids].sum(axis=1)
        kernels = np.split(net.filters, len(toxicity.WIDTHS))
        best = np.concatenate([
            toxicity._pooled(kernel[:, :width * toxicity.SIZE] @ np.array([words[i:i + width].ravel() for i in range(len(ids) - width + 1)]).T, 2.0)[0]
            for width, kernel in zip(toxicity.WIDTHS, kernels)])
        return np.log1p(np.exp(np.maximum(best + net.bias, 0) @ net.out + net.base))

    before = loss()
    slopes = {}
    for place in [(i, j) for i in range(1, 30, 4) for j in range(toxicity.SIZE)]:
        net.embeddings[place] += 0.01
        slopes[place] = (loss() - before) / 0.01
        net.embeddings[place] -= 0.01
    old = net.embeddings.copy()
    toxicity.learn(net, [(ids, 0)], 0.5, 2.0, 1.0, rng, rate=0.0, kept=1.0)
    moved = old - net.embeddings
    assert max(abs(moved[place] - slope) for place, slope in slopes.items()) < 0.02
    assert max(map(abs, slopes.values())) > 0.1


def test_weak_responses_make_no_subnormal_numbers():
    # Sums with them are many times slower.
    shares = toxicity._pooled(np.array([[0, -5, -20, -np.inf]], np.float32), 5.0, np.array([3]))[1]
    assert shares.min() >= np.finfo(np.float32).tiny
    assert np.allclose(shares, [[1, 0, 0, 0]], atol=1e-10)


def test_words_are_summed_as_one_by_one():
    # Made up for the test: blanks of many kinds, and words around the lengths that are treated apart.
    texts = [None, "", " \n", "--- Abc, (ABCD) abcde! abcdef", "\u0391\u03a3 \u0130x\x1cy\x85z\u3000w ", "x" * 64 + " " + "y" * 65, "\u65e5\u672c" * 99]

    def bucket(letters):
        return crc32(letters) % (toxicity.BUCKETS - 1) + 1

    found = [words for group in toxicity.few_at_once(texts, 3) for words in toxicity.places(group)]
    for text, rows in zip(texts, found, strict=True):
        words = [word.lower().strip(punctuation).encode() for word in (text or "").split()]
        expected = [[bucket(w), bucket(w[:4] + b"*"), bucket(w[:5] + b"+")] for w in words]
        assert rows.tolist() == expected + [[0, 0, 0]] * max(toxicity.WIDTHS)
