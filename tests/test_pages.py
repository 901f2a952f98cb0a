"""Page jobs against a plain-Python statement of the page rules."""

import os

import pytest
from pyspark.sql import functions as F

from studylens import queries as q
from studylens.config import new_work_dir
from studylens.operators.upsert import study_table_sql
from studylens.schemas import STUDY_PAGES
from studylens.sources import pages as pg
from studylens.sources import tables

import oracle
import page_rules as ref

FOLDERS = ["sf0.01", "odd"]


def _dir(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@pytest.fixture(scope="module", params=FOLDERS)
def landed(request):
    d = _dir(request.param)
    return d, ref.load(d, "study_pages"), ref.load(d, "ingest_runs")


def test_flatten_studies(spark, landed):
    d, pages, _ = landed
    want = [tuple(oracle._norm(r[c]) for c in ["run_id", "page_no", "position", "nct_id"] + ref.ATTRS)
            for r in ref.flattened(pages)]
    oracle.assert_same_rows(oracle.rows_of_spark(q.flatten_studies(spark, d)), want)


def test_scan_study_pages(spark, landed):
    d, pages, _ = landed
    want = [(r["run_id"], r["page_no"], r["position"], r["nct_id"]) for r in ref.flattened(pages)]
    oracle.assert_same_rows(oracle.rows_of_spark(q.scan_study_pages(spark, d)), want)


def test_extract_fields(spark, landed):
    d, pages, _ = landed
    want_c, want_l, want_d = [], [], []
    for r in ref.distinct_pages(pages).itertuples():
        ok, page = ref.parse(r.body)
        if not ok or not isinstance(page, dict) or not isinstance(page.get("studies"), list):
            continue
        for i, s in enumerate(page["studies"]):
            key = (r.run_id, r.page_no, i, ref.flatten_study(s)["nct_id"])
            full = ref.condition_full(s)
            want_c.append(key + (ref.nz(full[:1000]) if full is not None else None,
                                 full is not None and len(full) > 1000))
            cs = ref.countries(s)
            want_l.append(key + (ref.nz("|".join(cs)) if cs else None, len(cs) if cs else 0))
            status = ref.get(s, "protocolSection", "statusModule")
            dstruct = ref.get(status, "startDateStruct")
            if not isinstance(dstruct, dict) or "date" not in dstruct:
                kind = "missing"
            else:
                v = dstruct["date"]
                kind = ("null" if v is None else "string" if isinstance(v, str) else "boolean"
                        if isinstance(v, bool) else "object" if isinstance(v, dict) else "array"
                        if isinstance(v, list) else "number")
            want_d.append(key + (ref.nz(ref.string_only(ref.get(dstruct, "date"))),
                                 ref.nz(ref.string_only(ref.get(status, "lastUpdateSubmitDate"))), kind))
    oracle.assert_same_rows(oracle.rows_of_spark(q.extract_conditions(spark, d)), want_c)
    oracle.assert_same_rows(oracle.rows_of_spark(q.extract_countries(spark, d)), want_l)
    oracle.assert_same_rows(oracle.rows_of_spark(q.extract_dates(spark, d)), want_d)


def test_page_cap(spark, landed):
    d, pages, runs = landed
    assert set(oracle.rows_of_spark(q.scan_page_cap(spark, d))) == ref.kept_pages(pages, runs)


def test_page_run_summary(spark, landed):
    d, pages, runs = landed
    want = [(r, x["n_pages"], x["n_kept"], x["bad"], len(x["studies"]), oracle._norm(x["landed"]), x["accepted"])
            for r, x in ref.run_verdicts(pages, runs).items()]
    oracle.assert_same_rows(oracle.rows_of_spark(q.page_run_summary(spark, d)), want)


def test_check_batch_keys(spark, landed):
    d, pages, _ = landed
    loads = ref.load(d, "study_loads")
    want = []
    for (run_id, key), g in loads.groupby(["run_id", "nct_id"], dropna=False):
        key = None if isinstance(key, float) else key
        if key is None or len(g) > 1:
            want.append(("loads", run_id, key, len(g)))
    import collections
    per = collections.Counter((r["run_id"], r["nct_id"]) for r in ref.flattened(pages))
    want += [("pages", r, k, n) for (r, k), n in per.items() if k is None or n > 1]
    oracle.assert_same_rows(oracle.rows_of_spark(q.check_batch_keys(spark, d)), want)


def test_ingest_batch(spark, landed):
    d, pages, runs = landed
    t = {r[0]: tuple(r[1:]) for r in oracle.rows_of_duck(oracle.duck(d), study_table_sql())}
    want = [(k,) + tuple(oracle._norm(x) for x in v) for k, v in ref.ingest(t, pages, runs).items()]
    oracle.assert_same_rows(oracle.rows_of_spark(q.ingest_batch(spark, d)), want)


def test_ingest_rerun_gives_same_table(spark):
    d = _dir("sf0.01")
    a = oracle.rows_of_spark(q.ingest_batch(spark, d))
    b = oracle.rows_of_spark(q.ingest_batch(spark, d))
    oracle.assert_same_rows(a, b)


def test_scan_lists_bad_pages(spark, landed):
    d, pages, _ = landed
    q.scan_study_pages(spark, d).collect()
    got = {(r.run_id, r.page_no) for r in spark.table("bad_pages").collect()}
    want = {(r.run_id, r.page_no) for r in ref.distinct_pages(pages).itertuples() if not ref.parse(r.body)[0]}
    assert got == want and want


def test_quarantined_runs(spark, landed):
    d, pages, runs = landed
    got = oracle.rows_of_spark(q.quarantined_runs(spark, d))
    want = []
    for run_id, v in ref.run_verdicts(pages, runs).items():
        if v["accepted"]:
            continue
        keys = [s["nct_id"] for s in v["studies"]]
        reason = "invalid page" if v["bad"] else "null key" if None in keys else "repeated key"
        want.append(("pages", run_id, len(v["studies"]), reason))
    from studylens.operators import reports_sql
    flat = oracle.rows_of_duck(oracle.duck(d), reports_sql.REJECTED_BATCHES_SQL)
    want += [("loads", r[0], r[1], r[4]) for r in flat]
    oracle.assert_same_rows(got, want)


@pytest.mark.parametrize("body, valid", [
    ('{"studies": [], "studies": [{}]}', True), ('{"studies": []}\n', True), ('{"studies": []} <html>', False),
    ('{"studies": []} {"studies": []}', False), ("", False), ('{"studies": [', False), ("null", True)])
def test_json_validity(spark, body, valid):
    """Bodies made up for the test."""
    pages = spark.createDataFrame([(1, 1, None, None, None, body)], STUDY_PAGES)
    assert pg.bad_pages(pages).count() == (0 if valid else 1)


def test_new_runs_are_seen_in_a_running_session(spark):
    d, root = _dir("sf0.001"), new_work_dir(spark, "t-landing")
    whole = {name: tables.read_table(spark, d, name) for name in ("study_loads", "study_pages", "ingest_runs")}
    jobs = (q.study_table, q.scan_study_pages, q.scan_page_cap)
    counts = []
    for part in (0, 1):
        for name, rows in whole.items():
            rows.where(F.col("run_id") % 2 == part).write.mode("append").parquet(f"{root}/{name}.parquet")
        counts.append([job(spark, root).count() for job in jobs])
    assert counts[1] == [job(spark, d).count() for job in jobs]
    assert all(a < b for a, b in zip(*counts))
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
