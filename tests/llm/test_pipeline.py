"""The stages that turn raw documents into token files, on rows made up for the tests."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

LEAK = "the quick brown fox jumps over the lazy dog near the old river bank today"
ROWS = [(1, LEAK, "en", "a"), (2, "green apples fall from old trees in the late summer wind", "en", "a"),
        (3, "green apples fall from old trees in the late summer wind", "en", None), (4, None, None, "b"), (5, "", "en", "b"),
        (6, "seven ships sailed slowly into a quiet harbour at dawn", "en", "b"),
        (6, "seven ships sailed slowly into a quiet harbour at dawn", "en", "b"),
        (3, "another text that has the id of a copy but says other things", "en", "a"),
        (None, "nobody gave this page an id and yet it should be kept", None, None), (None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string")
    return rows.withColumns({c: F.lit("clash") for c in ("id", "doc", "row", "first", "copies", "col", "size", "taken", "guess")})


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, LEAK), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def texts(found):
    return sorted((r["text"] or "", r["doc_id"] or 0) for r in found.collect())


def kept(*places):
    return sorted((ROWS[i][1] or "", ROWS[i][0] or 0) for i in places)


def test_one_document_of_each_group_stays(spark, docs, data_dir):
    found = corpus_pipeline.one_of_each(spark, docs, data_dir)
    assert found.columns == docs.columns
    # The three texts without words are one group, whose smallest id is the missing one.
    assert texts(found) == kept(0, 1, 5, 7, 8, 9)


def test_only_leaking_documents_go(spark, docs, data_dir):
    found = corpus_pipeline.without_benchmarks(spark, docs, data_dir)
    assert found.columns == docs.columns
    assert texts(found) == kept(*range(1, len(ROWS)))


def test_mix_repeats_rows_up_to_twice(spark, docs, data_dir):
    found = corpus_pipeline.mixed(spark, docs, data_dir)
    assert found.columns == docs.columns
    words = sum(len((r[1] or "").split()) for r in ROWS)
    assert abs(sum(len(t.split()) for t, _ in texts(found)) - 1.5 * words) < 0.2 * words
    assert max(texts(found).count(t) / kept(*range(len(ROWS))).count(t) for t in texts(found)) <= 2


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_table(spark, docs, data_dir, name, stage):
    assert stage(spark, docs.limit(0), data_dir).collect() == []


def test_all_stages(spark, docs, data_dir):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    found = corpus_pipeline.run(spark, data_dir)
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert 1 not in {r["doc_id"] for r in found.collect()}
