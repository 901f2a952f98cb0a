"""From raw documents to token files for training.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps; the
last one returns what its files hold.  :func:`run` writes every stage's result as
Parquet in the shared folder before the next one reads it, so that a lost executor
costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studylens.config import new_work_dir
from studylens.llm import decontamination, language_id, mixing, simhash, token_files
from studylens.llm.queries import tokenizer_file


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language can't be told."""
    guess = language_id.language(language_id.train(docs), F.col("text"))
    kept = docs.select(F.struct("*").alias("doc"), guess.alias("guess"))
    return kept.where((F.col("guess.lang") != language_id.UNKNOWN) & ~F.col("guess.ambiguous")).select("doc.*")


def _with_key(docs: DataFrame) -> DataFrame:
    """The documents in column doc, and id, a key that differs where texts do, even if ids are repeated or null."""
    return docs.select(F.struct("*").alias("doc"), F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("id"))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and one of repeated rows."""
    rows = _with_key(docs)
    groups = simhash.near_duplicates(rows.select("id", "doc.text"), "id", words=3, bits=2)
    found = groups.groupBy("id").agg(F.min("component_id").alias("first"), F.count("*").alias("copies"))
    found = found.where("id <> first or copies > 1").checkpoint()
    kept = rows.join(found.select("id"), "id", "left_anti")
    repeated = found.where("id = first").select("id")
    if not repeated.isEmpty():
        kept = kept.unionByName(rows.join(repeated, "id", "left_semi").dropDuplicates(["id"]))
    return kept.select("doc.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    rows = _with_key(docs)
    leaks = decontamination.find_leaks(rows.select("id", "doc.text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"), "id")
    return rows.join(leaks.select("id").distinct(), "id", "left_anti").select("doc.*")


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents as the source mix takes them, rounded to whole documents.

    Documents without words go.  Repeated rows share evenly in what is taken of them.
    """
    rows = _with_key(docs)
    taken = mixing.words_taken(mixing.mix_sources(rows.select("id", "doc.text", "doc.source"), "id"), "id").where("size > 0")
    copies = taken.groupBy("id").agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("copies")).where("copies > 0")
    return rows.join(copies.select("id", F.explode(F.sequence(F.lit(1), "copies"))), "id").select("doc.*")


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents' token ids to compressed files."""
    folder = new_work_dir(spark, "tokens")
    token_files.write_tokens(docs, folder, tokenizer_file("word_bpe_49k.json"))
    return token_files.read_index(spark, folder)


STAGES = [
    ("language ID", known_language),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("source mix", mixed),
    ("token files", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    folder, docs = new_work_dir(spark, "corpus"), spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
