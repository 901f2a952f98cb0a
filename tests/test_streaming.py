"""Streaming jobs equal their batch forms, whatever the micro-batch boundaries, and
restarts from the checkpoint neither lose nor repeat work."""

import os

from pyspark.sql import functions as F

from studylens import queries as q
from studylens.config import new_work_dir
from studylens.functions.labels import status_label
from studylens.operators import upsert
from studylens.plans import ingest, load
from studylens.sources import tables
from studylens.streaming import ingest as stream_ingest
from studylens.streaming import monitors

import oracle


def _dir(folder="sf0.001"):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def _land(df, folder, parts=2, by=None):
    (df.repartition(parts, by) if by else df.repartition(parts)).write.mode("append").parquet(folder)


def test_incremental_ingest_equals_batch_whatever_the_order(spark):
    d = _dir()
    pages, runs = tables.study_pages(spark, d), tables.ingest_runs(spark, d)
    t = upsert.study_table(tables.study_loads(spark, d))
    root = new_work_dir(spark, "t-stream-ingest")
    # The pages of a run are spread over files, micro-batches and stops.
    tagged = pages.withColumn("wave", F.pmod(F.xxhash64("run_id", "page_no"), F.lit(2)))
    _land(tagged.where("wave = 1").drop("wave"), f"{root}/landing", parts=3)
    args = (f"{root}/landing", f"{root}/state")
    stream_ingest.run_incremental_ingest(spark, *args, f"{root}/cp", runs, t, files_per_trigger=1)
    _land(tagged.where("wave = 0").drop("wave"), f"{root}/landing", parts=3)
    out = stream_ingest.run_incremental_ingest(spark, *args, f"{root}/cp", runs, t, files_per_trigger=1)
    want = oracle.rows_of_spark(q.ingest_batch(spark, d))
    oracle.assert_same_rows(oracle.rows_of_spark(out), want)
    # With nothing new, with pages landed again and with a new checkpoint the table stays the same.
    _land(tagged.where("wave = 1").drop("wave"), f"{root}/landing", parts=1)
    for checkpoint in ("cp", "cp", "cp2"):
        again = stream_ingest.run_incremental_ingest(spark, *args, f"{root}/{checkpoint}", runs, t)
        oracle.assert_same_rows(oracle.rows_of_spark(again), want)


def test_a_micro_batch_writes_only_its_own_rows(spark):
    d = _dir()
    pages, runs = tables.study_pages(spark, d), tables.ingest_runs(spark, d)
    t = upsert.study_table(tables.study_loads(spark, d))
    root = new_work_dir(spark, "t-stream-small")
    last = pages.agg(F.max("run_id")).first()[0]
    counts = []
    for part in (pages.where(F.col("run_id") < last), pages.where(F.col("run_id") == last)):
        _land(part, f"{root}/landing", parts=1)
        stream_ingest.run_incremental_ingest(spark, f"{root}/landing", f"{root}/state", f"{root}/cp", runs, t)
        counts.append(spark.read.parquet(f"{root}/state/pages").count())
    assert counts[1] - counts[0] == ingest.parsed_rows(pages.where(F.col("run_id") == last)).count()


def test_run_quality_monitor_totals(spark):
    d = _dir()
    loads = tables.study_loads(spark, d)
    root = new_work_dir(spark, "t-stream-quality")
    parts = loads.withColumn("w", (F.rand(1) * 3).cast("int"))
    out = None
    for w in range(3):
        _land(parts.where(F.col("w") == w).drop("w"), f"{root}/landing")
        out = monitors.run_quality_monitor(spark, f"{root}/landing", root, files_per_trigger=1)
    again = monitors.run_quality_monitor(spark, f"{root}/landing", root)
    from studylens.operators.upsert import key_counts
    k = key_counts(loads)
    dup = k.where("nct_id IS NOT NULL AND n > 1").groupBy("run_id").agg(F.count(F.lit(1)).alias("n_dup_keys"))
    base = monitors.run_totals(loads).join(dup, "run_id", "left").select(
        "run_id", "n_rows", "n_null_key", F.coalesce("n_dup_keys", F.lit(0)).cast("bigint").alias("n_dup_keys"),
        "n_blank_status", "n_bad_start")
    want = oracle.rows_of_spark(base)
    oracle.assert_same_rows(oracle.rows_of_spark(out), want)
    oracle.assert_same_rows(oracle.rows_of_spark(again), want)


def test_status_distribution_follows_newest_row(spark):
    d = _dir()
    loads = tables.study_loads(spark, d)
    root = new_work_dir(spark, "t-stream-status")
    parts = loads.withColumn("w", (F.rand(5) * 3).cast("int"))
    out = None
    for w in (2, 0, 1):
        _land(parts.where(F.col("w") == w).drop("w"), f"{root}/landing")
        out = monitors.status_distribution_monitor(spark, f"{root}/landing", root, files_per_trigger=1)
    want = (load.latest_rows(loads).groupBy(status_label("overall_status").alias("overall_status"))
            .agg(F.count(F.lit(1)).alias("n")))
    oracle.assert_same_rows(oracle.rows_of_spark(out), oracle.rows_of_spark(want))


def test_page_monitor_counts_duplicate_landings_once(spark):
    d = _dir()
    pages = tables.study_pages(spark, d)
    root = new_work_dir(spark, "t-stream-pages")
    _land(pages, f"{root}/landing")
    monitors.page_landing_monitor(spark, f"{root}/landing", root)
    _land(pages.limit(40), f"{root}/landing", parts=1)
    out = monitors.page_landing_monitor(spark, f"{root}/landing", root)
    want = (pages.dropDuplicates(["run_id", "page_no"])
            .groupBy("run_id").agg(F.count(F.lit(1)).alias("n_pages"),
                                   F.count_if(F.try_parse_json("body").isNull()).alias("n_bad"))
            .join(pages.groupBy("run_id").agg(F.min("landed_at").alias("first_landed_at")), "run_id"))
    oracle.assert_same_rows(oracle.rows_of_spark(out), oracle.rows_of_spark(want))
