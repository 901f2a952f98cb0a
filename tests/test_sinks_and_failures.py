"""Sinks keep values intact; checks fire on dirty input and refuse bad loads."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from studylens import queries as q
from studylens.config import new_work_dir
from studylens.operators import quality, upsert
from studylens.plans import models
from studylens.schemas import STUDY_COLUMNS, STUDY_LOADS, STUDY_TABLE
from studylens.sources import  warehouse

import oracle

T0 = dt.datetime(2024, 1, 1, 12, 0, 0, 123456, tzinfo=dt.timezone.utc)

# Rows invented for the test with values that break naive CSV: commas, quotes,
# line breaks, tabs, padding, non-ASCII text, '' and NULL.
ODD_VALUES = ['a,b', 'say "hi"', "two\nlines", "tab\there", "  padded  ", " ", "", None, "Côte d'Ivoire",
              "back\\slash", "\r\n", '"', "日本"]


def _odd_loads(spark):
    rows = []
    for i, v in enumerate(ODD_VALUES):
        rows.append((7, i, T0, f"K{i}", v, v, v, v, v, v, v))
        rows.append((8, i, T0, f"K{i}", v, "x", None, "", v, "y", v))
    rows.append((8, 0, T0, "K0", "a,b", "x", None, "", "a,b", "y", "a,b"))
    return spark.createDataFrame(rows, STUDY_LOADS)


def test_ensure_table_is_idempotent(spark):
    root = new_work_dir(spark, "t-tables")
    name, snap = f"t_{uuid.uuid4().hex[:8]}", f"s_{uuid.uuid4().hex[:8]}"
    warehouse.ensure_table(spark, name, STUDY_TABLE, f"{root}/{name}")
    spark.createDataFrame([("A",) + (None,) * 7 + (T0,)], STUDY_TABLE).write.insertInto(name)
    warehouse.ensure_table(spark, name, STUDY_TABLE, f"{root}/{name}")
    warehouse.ensure_clone(spark, snap, name, f"{root}/{snap}")
    warehouse.ensure_clone(spark, snap, name, f"{root}/{snap}")
    assert spark.table(name).count() == 1 and spark.table(snap).count() == 0
    cols = [tuple(r) for r in warehouse.table_columns(spark, name).collect()]
    assert cols[0] == (1, "nct_id", "string") and cols[-1] == (9, "_loaded_at", "timestamp")


def test_key_checks_fire_and_refuse(spark):
    loads = _odd_loads(spark)
    viol = {(r.run_id, r.nct_id, r.n) for r in quality.key_violations(loads).collect()}
    assert viol == {(8, "K0", 2)}
    with pytest.raises(quality.RejectedBatches):
        quality.assert_valid_batches(loads)
    nulls = loads.withColumn("nct_id", F.when(F.col("row_no") == 3, None).otherwise(F.col("nct_id")))
    assert (7, None, 1) in {(r.run_id, r.nct_id, r.n) for r in quality.key_violations(nulls).collect()}


def test_rejected_batch_leaves_table_intact(spark):
    loads = _odd_loads(spark).where("run_id = 7")
    bad = _odd_loads(spark).where("run_id = 8").withColumn("loaded_at", F.lit(T0) + F.expr("INTERVAL 1 DAY"))
    a = oracle.rows_of_spark(upsert.study_table(loads))
    b = oracle.rows_of_spark(upsert.study_table(loads.unionByName(bad)))
    oracle.assert_same_rows(a, b)


def test_model_checks_fail_on_dirty_models(spark):
    frames = {"staging_model": spark.createDataFrame([("A",), ("A",), (None,)], "nct_id string"),
              "mart_status_distribution": spark.createDataFrame([(None, 1)], "overall_status string, n int"),
              "mart_countries": spark.createDataFrame([("X", None)], "country string, n int"),
              "mart_starts_by_status_month": spark.createDataFrame(
                  [(None, "a", 1)], "month date, overall_status string, trials_started int")}
    report = {(r.model, r.column_name, r.test): r.failures for r in models.check_report(frames).collect()}
    assert report[("staging_model", "nct_id", "unique")] == 1
    assert report[("staging_model", "nct_id", "not_null")] == 1
    assert report[("mart_countries", "n", "not_null")] == 1
    with pytest.raises(models.ModelCheckFailed):
        models.assert_checks_pass(models.check_report(frames))


def test_data_profile_on_built_rows(spark):
    rows = [(1, 1, T0, "A", None, "", " t", "x", "2023-02-30", None, "2023-01-01"),
            (1, 2, T0, "A", "c", "t", "t", "x", "2023-01-01", None, " 2023-01-01")]
    prof = {r.column_name: tuple(r)[1:] for r in quality.column_profile(spark.createDataFrame(rows, STUDY_LOADS))
            .collect()}
    assert prof["brief_title"] == (2, 0, 1, 0, 0, 2)
    assert prof["overall_status"] == (2, 0, 0, 1, 0, 2)
    assert prof["start_date"] == (2, 0, 0, 0, 1, 2)
    assert prof["last_update_post_date"] == (2, 0, 0, 1, 1, 2)
    assert prof["nct_id"] == (2, 0, 0, 0, 0, 1)


def test_published_models_are_named_tables(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    counts = {r.model: r.rows for r in q.build_models(spark, d).collect()}
    assert set(counts) == {"staging_model", "mart_monthly_keyword", "mart_status_distribution",
                           "mart_starts_by_status_month", "mart_countries"}
    assert spark.table("studylens_staging.staging_model").count() == counts["staging_model"]
    assert spark.table("studylens_marts.mart_countries").count() == counts["mart_countries"]


def test_upsert_job_publishes_snapshot_and_rejects(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    t = q.upsert_by_key(spark, d)
    assert spark.table("study_table").count() == t.count()
    rejected = spark.table("rejected_batches").collect()
    assert rejected and all(r.reason in ("null key", "repeated key") for r in rejected)
    assert STUDY_COLUMNS == t.columns[:8]
