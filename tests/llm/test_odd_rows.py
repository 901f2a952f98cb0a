"""Every operator on nulls, empty and very long texts, repeated rows, clashing columns and empty tables."""

import os

import pytest
from pyspark.sql import functions as F

from studylens.config import new_work_dir
from studylens.llm import (decontamination, language_id, mixing, sharding, simhash, surrogates, token_counts, token_files,
                           toxicity, vector_search)

# Made up for the tests: these columns carry names that the operators use themselves.
CLASHES = ["score", "shard", "slot", "print", "key", "part", "size", "target", "rank", "place", "hash", "found", "id", "doc"]
TEXTS = [None, "", " \n\t", "green apples fall from old trees", "green apples fall from old trees", "??? 12 !!!",
         "wörter über wörter " * 40_000, "x" * 300_000, "한국어 рус ́ <|endoftext|>"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "en" if i % 2 else None, "a" if i % 3 else None) for i, t in enumerate(TEXTS)]
    rows += [rows[3], (None, "without an id", "de", "b"), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return docs.withColumns({c: F.lit("clash") for c in CLASHES})


def pieces():
    return token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def write_and_read(docs):
    spark = docs.sparkSession
    folder = new_work_dir(spark, "test-tokens")
    token_files.write_tokens(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_files.read_index(spark, folder)


def toxicity_scores(docs):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    return toxicity.score_toxicity(docs, toxicity.train(docs, labels))


PER_ROW = {
    "languages": lambda docs: language_id.predict_languages(docs, language_id.train(docs)),
    "near-duplicates": simhash.near_duplicates,
    "token counts": lambda docs: token_counts.count_tokens(docs, pieces()),
    "toxicity": toxicity_scores,
    "shards": lambda docs: sharding.assign_shards(docs, 3),
    "mix": lambda docs: mixing.words_taken(mixing.mix_sources(docs)),
    "token files": write_and_read,
    "surrogates": lambda docs: surrogates.replace_personal_data(docs, b"test"),
}


@pytest.mark.parametrize("name", PER_ROW)
def test_every_row_gets_a_result(odd_docs, name):
    found = PER_ROW[name](odd_docs).collect()
    ids = sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in found)
    assert ids == sorted((r[0] is None, r[0] or 0) for r in odd_docs.select("doc_id").collect())


@pytest.mark.parametrize("name", PER_ROW)
def test_empty_table(odd_docs, name):
    assert PER_ROW[name](odd_docs.limit(0)).collect() == []


def test_leaks_of_odd_rows(spark, odd_docs):
    items = spark.createDataFrame([(1, TEXTS[3]), (2, None), (3, ""), (4, "too short"), (None, TEXTS[3])],
                                  "item_id long, text string")
    found = decontamination.find_leaks(odd_docs, items).collect()
    assert [(r["doc_id"], r["item_id"], r["changed"]) for r in sorted(found)] == [(3, 1, 0), (4, 1, 0)]
    assert decontamination.find_leaks(odd_docs.limit(0), items).collect() == []
    assert decontamination.find_leaks(odd_docs, items.limit(0)).collect() == []


def test_search_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (1, None), (2, [nan, 1.0]), (3, [inf, 1.0]), (4, [None, 1.0]), (5, []), (6, [1.0, 2.0]),
            (7, [1.0, 2.0, 3.0]), (8, [-1.0, 0.5]), (8, [-1.0, 0.5]), (None, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit(1))
    found = vector_search.top_inner_products(vectors, F.col("vec_id") == 0).collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in found] == [(1, 6, 5 * 1024 ** 2), (2, 8, 0)]
    assert vector_search.top_inner_products(vectors.limit(0), F.col("vec_id") == 0).collect() == []
