"""Plan shape: no Python evaluation, no shuffle where none is needed, limits before shuffles."""

import datetime as dt
import os

from studylens import queries as q
from studylens.sources import pages as pg
from studylens.sources import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_flatten_runs_without_python(spark):
    p = plan(pg.flatten_documents(pg.study_documents(tables.study_pages(spark, _dir()))))
    assert "Python" not in p and "ArrowEval" not in p and "BatchEval" not in p
    assert "Exchange" not in p


def test_filter_runs_without_shuffle_or_python(spark):
    spec = q._report_filter(statuses=("recruiting",), countries=("Spain",), search="cancer")
    loads = tables.study_loads(spark, _dir())
    p = plan(loads.where(spec.column()))
    assert "Exchange" not in p and "Python" not in p


def test_fold_limits_groups_before_the_shuffle(spark):
    p = plan(q.study_table(spark, _dir()))
    assert p.count("WindowGroupLimit") >= 2
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
    assert "Python" not in p


def scans(df) -> list[str]:
    """The file scans of a plan, with the columns they read and the filters pushed to them."""
    text = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return [part for part in text.split("\n\n") if "Scan parquet" in part and "ReadSchema" in part]


def test_scan_prunes_columns(spark):
    found = scans(q.mart_status_distribution(spark, _dir()))
    assert found and all("overall_status" in s and "brief_title" not in s for s in found)


def test_window_cut_reaches_the_scan(spark):
    found = scans(q.snapshot_as_of(spark, _dir(), as_of=dt.datetime(2023, 9, 30, tzinfo=dt.timezone.utc)))
    assert found and all("LessThanOrEqual(loaded_at" in s for s in found)
