"""The operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and covers the whole of its table.  The
classifiers learn from a fixed part of the documents, and ``held_out`` marks the rest,
on which they can be judged.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studylens.config import new_work_dir
from studylens.llm import (chat_format, decontamination, language_id, lexical_search, mixing, phrases, sharding, simhash,
                           surrogates, token_counts, token_files, toxicity, vector_search)

SHARDS = 8


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Which fold a document is in, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenizer_file(name: str) -> str:
    """A vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold, also with other numbers, names or units."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many word pieces each document has."""
    pieces = token_counts.read_pieces(tokenizer_file("piece_bpe_32k.model"))
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), pieces)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; a fifth of the labels is held out."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.train(docs, labels.where(_fold(5) != 0))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "lang")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents dealt to eight shards whose row counts differ by one at most."""
    found = sharding.assign_shards(_table(spark, data_dir, "documents"), SHARDS)
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to compressed files, and list what the files hold."""
    folder = new_work_dir(spark, "tokens")
    token_files.write_tokens(_table(spark, data_dir, "documents"), folder, tokenizer_file("word_bpe_49k.json"))
    return token_files.read_index(spark, folder)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector with all others."""
    return vector_search.top_inner_products(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document as told from its text; a third of the documents is held out."""
    docs = _table(spark, data_dir, "documents")
    model = language_id.train(docs.where(_fold(3) != 1))
    return language_id.predict_languages(docs, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "ambiguous")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.words_taken(mixing.mix_sources(_table(spark, data_dir, "documents")))


def documents_without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with surrogates in place of personal data.

    The secret key comes from the setting ``studylens.surrogate.key``; without it the
    surrogates are still distinct and consistent, but anyone can make them again.
    """
    key = spark.conf.get("studylens.surrogate.key", "studylens").encode()
    return surrogates.replace_personal_data(_table(spark, data_dir, "documents"), key)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by three-word shingles and at most two differing bits."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), words=3, bits=2)


def documents_like_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty best documents for each benchmark item by the words they share."""
    return lexical_search.search_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together far more often than chance."""
    return phrases.find_phrases(_table(spark, data_dir, "documents"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format all conversations of a table with a row for each turn, and read back what the marked texts say."""
    chats = chat_format.canonical_turns(chat_format.records_of_rows(rows), "conv_id", "record")
    formatted = chat_format.format_chats(chats, "conv_id")
    told = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return formatted.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                            chat_format.read_turns(F.col("formatted")).alias("turns"),
                            chat_format.read_learned(F.col("formatted"), F.col("loss")).alias("learned")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
