"""The nightly job and the incremental fold: durable tables, late pages, and work only where something is new."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from studylens import queries as q
from studylens.config import new_work_dir
from studylens.operators import upsert
from studylens.plans import models, refresh
from studylens.sources import durable, tables
from studylens.streaming import ingest as stream_ingest

import oracle
import page_rules


def _dir(folder="sf0.001"):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def _copy(df, folder, parts=1):
    df.repartition(parts).write.mode("append").parquet(folder)


def test_readers_keep_the_last_good_tables(spark):
    root = new_work_dir(spark, "t-durable")
    durable.commit(spark, root, {n: durable.write(spark.range(3), root, n) for n in ("a", "b")})
    broken = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        durable.commit(spark, root, {"a": durable.write(spark.range(9), root, "a"), "b": durable.write(broken, root, "b")})
    other = spark.newSession()
    assert durable.read(other, root, "a").count() == durable.read(other, root, "b").count() == 3
    durable.commit(spark, root, {"b": durable.write(spark.range(0), root, "b")}, {"a": durable.write(spark.range(2), root, "a")})
    assert durable.open_tables(other, root) == ["a", "b"]
    assert other.table("a").count() == 5 and other.table("b").count() == 0 and durable.version(other, root) == 2
    with pytest.raises(LookupError):
        durable.read(other, root, "c")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_nightly_refresh_in_two_nights(spark, monkeypatch, folder):
    d, root, landed = _dir(folder), new_work_dir(spark, "t-nightly"), new_work_dir(spark, "t-landed")
    loads, pages, runs = tables.study_loads(spark, d), tables.study_pages(spark, d), tables.ingest_runs(spark, d)
    late = F.pmod(F.xxhash64("run_id", "page_no"), F.lit(5)) == 0
    old_runs = F.col("run_id") < 20240201000000
    for name, first in (("study_loads", loads.where(old_runs)), ("study_pages", pages.where(~late)), ("ingest_runs", runs)):
        _copy(first, f"{landed}/{name}.parquet")
    q.nightly_refresh(spark, landed, root)
    before = oracle.rows_of_spark(durable.read(spark, root, "study_table"))

    _copy(loads.where(~old_runs), f"{landed}/study_loads.parquet")
    _copy(pages.where(late), f"{landed}/study_pages.parquet")
    # A night whose checks fail leaves the tables of the last one.
    with monkeypatch.context() as m:
        m.setattr(models, "DECLARED_CHECKS", [("staging_model", "start_date", "not_null")])
        m.setattr(models.check_report, "__defaults__", (models.DECLARED_CHECKS,))
        with pytest.raises(models.ModelCheckFailed):
            q.nightly_refresh(spark, landed, root)
    assert oracle.rows_of_spark(durable.read(spark.newSession(), root, "study_table")) == before

    marts = oracle.rows_of_spark(q.nightly_refresh(spark, landed, root))
    other = spark.newSession()
    table = durable.read(other, root, "study_table")
    oracle.assert_same_rows(oracle.rows_of_spark(table), oracle.rows_of_spark(q.ingest_batch(spark, d)))
    assert sum(r[3] for r in marts if r[0] == "mart_status_distribution") == table.count()
    assert durable.read(other, root, "model_checks").count() == 9
    refused = {(r["source"], r["run_id"], r["reason"]) for r in durable.read(other, root, "quarantined_runs").collect()}
    assert refused == {(r["source"], r["run_id"], r["reason"]) for r in q.quarantined_runs(spark, d).collect()}

    version = durable.version(spark, root)
    assert oracle.rows_of_spark(q.nightly_refresh(spark, landed, root)) == marts and durable.version(spark, root) == version
    other.conf.set(q.NIGHTLY_SETTING, root)
    assert sum(r["n"] for r in q.mart_status_distribution(other, "no such folder").collect()) == table.count()


def expected_changes(table, pages, runs):
    """The change feed by applying runs one after another; ``table`` maps nct_id to its attributes."""
    verdicts, out = page_rules.run_verdicts(pages, runs), []
    for run in sorted(verdicts, key=lambda r: (verdicts[r]["landed"], r)):
        for study in verdicts[run]["studies"] if verdicts[run]["accepted"] else ():
            new = tuple(study[c] for c in page_rules.ATTRS)
            old = table.get(study["nct_id"])
            if new != old:
                out.append((run, study["nct_id"], "inserted" if old is None else "updated", oracle._norm(verdicts[run]["landed"])))
            table[study["nct_id"]] = new
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_change_feed_with_late_pages_and_restarts(spark, folder):
    d, root = _dir(folder), new_work_dir(spark, "t-feed")
    pages, runs = tables.study_pages(spark, d), tables.ingest_runs(spark, d)
    t = upsert.study_table(tables.study_loads(spark, d))
    wave = F.pmod(F.xxhash64("page_no", "run_id"), F.lit(3))
    for part in (2, 0, 1):
        _copy(pages.where(wave == part), f"{root}/landing", parts=2)
        stream_ingest.run_incremental_ingest(spark, f"{root}/landing", f"{root}/state", f"{root}/cp", runs, t, files_per_trigger=1)
    stream_ingest.run_incremental_ingest(spark, f"{root}/landing", f"{root}/state", f"{root}/cp", runs, t)
    table = {r["nct_id"]: tuple(r[c] for c in page_rules.ATTRS) for r in t.collect()}
    want = expected_changes(table, page_rules.load(d, "study_pages"), page_rules.load(d, "ingest_runs"))
    got = oracle.rows_of_spark(stream_ingest.change_feed(spark.newSession(), f"{root}/state"))
    oracle.assert_same_rows(got, [(r, k, c, at.to_pydatetime() if isinstance(at, pd.Timestamp) else at) for r, k, c, at in want])


def test_a_small_run_writes_only_its_studies(spark, monkeypatch):
    d, root = _dir(), new_work_dir(spark, "t-small")
    pages, runs = tables.study_pages(spark, d), tables.ingest_runs(spark, d)
    t = upsert.study_table(tables.study_loads(spark, d))
    last = pages.agg(F.max("run_id")).first()[0]
    args = (f"{root}/landing", f"{root}/state", f"{root}/cp", runs, t)
    _copy(pages.where(F.col("run_id") < last), f"{root}/landing")
    stream_ingest.run_incremental_ingest(spark, *args)
    _copy(pages.where(F.col("run_id") == last), f"{root}/landing")
    stream_ingest.run_incremental_ingest(spark, *args)
    history = durable.read(spark, f"{root}/state", "history")
    newest = history.where(F.col("version") == durable.version(spark, f"{root}/state"))
    named = {r["nct_id"] for r in q.flatten_studies(spark, d).where(F.col("run_id") == last).collect()} - {None}
    assert {r["nct_id"] for r in newest.select("nct_id").distinct().collect()} == named
    before = oracle.rows_of_spark(stream_ingest.study_history(spark, f"{root}/state").drop("version"))
    monkeypatch.setattr(stream_ingest, "MOST_PARTS", 2)
    _copy(pages.where(F.col("run_id") == last), f"{root}/landing")
    stream_ingest.run_incremental_ingest(spark, *args)
    assert durable.parts(spark, f"{root}/state", "history") == 1
    oracle.assert_same_rows(oracle.rows_of_spark(stream_ingest.study_history(spark, f"{root}/state").drop("version")), before)
