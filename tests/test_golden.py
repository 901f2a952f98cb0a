"""Hand-written cases with known answers, including odd rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from studylens.functions import documents as doc
from studylens.functions.dates import parse_full_date
from studylens.functions.text import like_pattern, like_pattern_literal
from studylens.operators import filters, marts, panels, upsert
from studylens.operators.filters import FilterSpec
from studylens.plans import explorer
from studylens.schemas import STUDY_COLUMNS, STUDY_LOADS
from studylens.sources import pages as pg

D = dt.date

# A seven-row study table invented for these tests; '' cells are NULL.
SEVEN = [
    ("G1", "Breast Cancer; Fatigue", "Immunotherapy trial", "RECRUITING", "INTERVENTIONAL", "2023-01-15",
     "Portugal|Spain", "2024-02-01"),
    ("G2", "Lung CANCER", "Dose 100% study", "COMPLETED", "INTERVENTIONAL", "2023-01-31",
     "Korea, Republic of|Moldova, Republic of|Portugal", "2024-01-10"),
    ("G3", "Melanoma", "Cancer registry", "RECRUITING", "OBSERVATIONAL", "2023-03-01", "France", "2023-12-05"),
    ("G4", "Colon Cancer", "Month-only start", "COMPLETED", None, "2023-02", "Spain", "2023-06"),
    ("G5", None, None, None, None, "2023-02-10", None, None),
    ("G6", "Skin cancer", "Late in end month", "UNKNOWN", "OBSERVATIONAL", "2023-03-02", "None|Portugal",
     "2023-04-01"),
    ("G7", "Cancer", "No start", "WITHDRAWN", "INTERVENTIONAL", None, "Spain", "2022-11-30"),
]
W = FilterSpec(start=D(2023, 1, 1), end=D(2023, 3, 1))


@pytest.fixture(scope="module")
def seven(spark):
    return spark.createDataFrame(SEVEN, ", ".join(f"{c} string" for c in STUDY_COLUMNS))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_marts_on_seven(seven):
    staged = marts.staging_model(seven)
    assert rows(marts.mart_monthly_keyword(staged).orderBy("month")) == [(D(2023, 1, 1), 2), (D(2023, 3, 1), 1)]
    assert sorted(rows(marts.mart_status_distribution(seven))) == [
        ("completed", 2), ("recruiting", 2), ("unknown", 2), ("withdrawn", 1)]
    assert rows(marts.mart_starts_by_status_month(seven).orderBy("month", "overall_status")) == [
        (D(2023, 1, 1), "completed", 1), (D(2023, 1, 1), "recruiting", 1), (D(2023, 2, 1), "unknown", 1),
        (D(2023, 3, 1), "recruiting", 1), (D(2023, 3, 1), "unknown", 1)]
    assert rows(marts.mart_countries(seven).orderBy(F.desc("n"), "country")) == [
        ("Portugal", 3), ("Spain", 3), ("Republic of", 2), ("France", 1), ("Korea", 1), ("Moldova", 1)]


def test_facets_on_seven(seven):
    assert sorted(rows(panels.facet_statuses(seven))) == [("completed",), ("recruiting",), ("unknown",),
                                                          ("withdrawn",)]
    assert sorted(rows(panels.facet_study_types(seven))) == [("INTERVENTIONAL",), ("OBSERVATIONAL",),
                                                             ("Unknown",)]
    assert [r[0] for r in rows(panels.facet_countries(seven))] == [
        "Portugal", "Spain", "Republic of", "France", "Korea", "Moldova", "None"]


def listing_ids(df):
    return [r[0] for r in df.collect()]


def test_panels_under_window(seven):
    f = W.apply(seven)
    assert listing_ids(panels.recent_listing(f)) == ["G3", "G5", "G2", "G1"]
    assert rows(panels.monthly(f).orderBy("month")) == [(D(2023, 1, 1), 2), (D(2023, 2, 1), 1), (D(2023, 3, 1), 1)]
    assert sorted(rows(panels.status(f))) == [("completed", 1), ("recruiting", 2), ("unknown", 1)]
    grid = panels.month_status_pivot(f).orderBy("month")
    assert grid.columns == ["month", "completed", "recruiting", "unknown"]
    assert rows(grid) == [(D(2023, 1, 1), 1, 1, 0), (D(2023, 2, 1), 0, 0, 1), (D(2023, 3, 1), 0, 1, 0)]


@pytest.mark.parametrize("kw,expected", [
    ({"search": "cancer"}, ["G3", "G2", "G1"]),
    ({"search": "b_east"}, ["G1"]),
    ({"countries": ("Portugal",)}, ["G2", "G1"]),
    ({"statuses": (" ",)}, []),
])
def test_listing_with_selection(seven, kw, expected):
    spec = FilterSpec(start=W.start, end=W.end, **kw)
    assert listing_ids(panels.recent_listing(spec.apply(seven))) == expected


def test_top_countries_with_selected_country(seven):
    spec = FilterSpec(start=W.start, end=W.end, countries=("Portugal",))
    assert rows(panels.top_countries(spec.apply(seven))) == [
        ("Portugal", 2), ("Republic of", 2), ("Korea", 1), ("Moldova", 1), ("Spain", 1)]


def test_default_view_keeps_null_status_only_with_real_unknown(seven):
    ids = {r.nct_id for r in explorer.default_view(seven, W).filtered.collect()}
    assert "G5" in ids
    without_g6 = seven.where("nct_id <> 'G6'")
    ids = {r.nct_id for r in explorer.default_view(without_g6, W).filtered.collect()}
    assert "G5" not in ids


def test_window_end_is_day_one(seven):
    inside = {r.nct_id for r in seven.where(filters.window_predicate(W.start, W.end)).collect()}
    assert inside == {"G1", "G2", "G3", "G5"}
    whole = {r.nct_id for r in seven.where(filters.window_predicate(W.start, W.end, whole_end_month=True)).collect()}
    assert whole == inside | {"G6"}


def test_default_window():
    assert filters.default_window(D(2024, 2, 15)) == (D(2021, 2, 1), D(2024, 2, 1))
    assert filters.default_window(D(2000, 1, 31)) == (D(1997, 1, 1), D(2000, 1, 1))


@pytest.mark.parametrize("text,ok", [
    ("2023-01-15", True), ("2023-02", False), ("2023", False), ("2023-1-5", False),
    ("2023-01-15T10:00", False), (" 2023-01-15", False), ("2023-01-15\n", False), ("2023-02-30", False),
    (None, False)])
def test_parse_full_date(spark, text, ok):
    got = spark.createDataFrame([(text,)], "s string").select(parse_full_date("s")).first()[0]
    assert (got is not None) == ok


@pytest.mark.parametrize("term,pattern", [
    ("  Lung_Cancer ", "%lung_cancer%"), ("100%", "%100%%"), ("c\\ancer", "%cancer%"),
    ("a\\_b", "%a\\_b%"), ("x\\", "%x\\\\%"), ("   ", None)])
def test_like_pattern(spark, term, pattern):
    assert like_pattern_literal(term) == pattern
    got = spark.createDataFrame([(term,)], "t string").select(like_pattern("t")).first()[0]
    assert got == pattern


def _docs(spark, studies):
    body = json.dumps({"studies": studies})
    p = spark.createDataFrame([(1, 1, dt.datetime(2024, 1, 1), None, None, body)],
                              "run_id bigint, page_no bigint, landed_at timestamp, page_token string, "
                              "next_page_token string, body string")
    return pg.flatten_studies(p).orderBy("position").collect()


def test_extraction_cases(spark):
    # Study documents invented for the test, with loosely typed fields.
    studies = [
        {"protocolSection": {"identificationModule": {"nctId": "A"},
                             "conditionsModule": {"conditions": ["B", None, "", "A", "B"]},
                             "contactsLocationsModule": {"locations": [
                                 {"country": " Spain\t"}, 7, {}, {"country": "France"}, {"country": "Spain"}]},
                             "statusModule": {"startDateStruct": {"date": "2023-02"},
                                              "lastUpdateSubmitDate": 20230201}}},
        {"protocolSection": {"identificationModule": {"nctId": 5},
                             "conditionsModule": {"conditions": "Melanoma"},
                             "contactsLocationsModule": {"locations": "Spain"},
                             "statusModule": {"startDateStruct": {"date": ""}}}},
        {"protocolSection": {"conditionsModule": {"conditions": ["x" * 995, "Cancer"]},
                             "designModule": None, "contactsLocationsModule": {"locations": {"country": "X"}}}},
        {"protocolSection": {"conditionsModule": {"conditions": []}}},
        {"protocolSection": None},
    ]
    r = _docs(spark, studies)
    assert (r[0].nct_id, r[0].condition, r[0].location_country, r[0].start_date, r[0].last_update_post_date) == (
        "A", "B; A; B", "France|Spain", "2023-02", None)
    assert (r[1].nct_id, r[1].condition, r[1].location_country, r[1].start_date) == (None, "Melanoma", None, None)
    assert len(r[2].condition) == 1000 and r[2].condition.endswith("; Can") and r[2].location_country is None
    assert r[3].condition is None
    assert all(getattr(r[4], c) is None for c in STUDY_COLUMNS)


def test_page_without_studies_and_bad_page(spark):
    # Page bodies made up for the test, one of them truncated on purpose.
    bodies = ['{"studies": null}', '{"nextPageToken": "x"}', '{"studies": [', '{"studies": [{}]}']
    p = spark.createDataFrame([(1, i, dt.datetime(2024, 1, 1), None, None, b) for i, b in enumerate(bodies)],
                              "run_id bigint, page_no bigint, landed_at timestamp, page_token string, "
                              "next_page_token string, body string")
    assert pg.flatten_studies(p).count() == 1
    assert [r.page_no for r in pg.bad_pages(p).collect()] == [2]


# --- upsert on a tiny table ---------------------------------------------------------

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)


def _loads(spark, rows):
    # Flat batches made up for the test: keys A, B, C with a title each.
    full = []
    for run_id, row_no, at, key, title in rows:
        full.append((run_id, row_no, at, key, None, title, None, None, None, None, None))
    return spark.createDataFrame(full, STUDY_LOADS)


def _table(df):
    return sorted((r.nct_id, r.brief_title, r._loaded_at) for r in df.collect())


def test_upsert_cases(spark):
    base = [(1, 1, T0, "A", "old"), (1, 2, T0, "B", "keep")]
    t = upsert.study_table(_loads(spark, base + [(2, 1, T1, "A", None), (2, 2, T1, "C", "new")]))
    got = _table(t)
    assert [(k, v) for k, v, _ in got] == [("A", None), ("B", "keep"), ("C", "new")]
    assert [a.replace(tzinfo=None) for _, _, a in got] == [T1.replace(tzinfo=None), T0.replace(tzinfo=None),
                                                           T1.replace(tzinfo=None)]
    same = _table(upsert.study_table(_loads(spark, base + [(2, 1, T1, "A", "old")])))
    assert [(k, v) for k, v, _ in same] == [("A", "old"), ("B", "keep")]
    assert same[0][2].replace(tzinfo=None) == T1.replace(tzinfo=None)
    for bad in ([(2, 1, T1, "A", "x"), (2, 2, T1, "A", "y")], [(2, 1, T1, None, "x")], [(2, 1, T1, "", "x")]):
        got = _table(upsert.study_table(_loads(spark, base + bad)))
        assert [(k, v) for k, v, _ in got] == [("A", "old"), ("B", "keep")]


def test_upsert_operator(spark):
    target = spark.createDataFrame([("A", "old"), ("B", "keep")], "nct_id string, brief_title string")
    for c in STUDY_COLUMNS:
        if c not in target.columns:
            target = target.withColumn(c, F.lit(None).cast("string"))
    target = target.withColumn("_loaded_at", F.lit(T0))
    batch = spark.createDataFrame([("A", None), ("C", "new")], "nct_id string, brief_title string")
    for c in STUDY_COLUMNS:
        if c not in batch.columns:
            batch = batch.withColumn(c, F.lit(None).cast("string"))
    out = sorted((r.nct_id, r.brief_title) for r in upsert.upsert(target.select(*STUDY_COLUMNS, "_loaded_at"),
                                                                   batch, T1).collect())
    assert out == [("A", None), ("B", "keep"), ("C", "new")]


def test_json_type_names(spark):
    vals = ['"s"', "1", "1.5", "true", "{}", "[]", "null"]
    df = spark.createDataFrame([(v,) for v in vals], "j string")
    got = [r[0] for r in df.select(doc.json_type(F.parse_json("j"))).collect()]
    assert got == ["string", "number", "number", "boolean", "object", "array", "null"]


def test_parameterised_query(spark):
    import os
    from studylens.sources import tables
    tables.register_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    n = tables.query(spark, "SELECT count(*) FROM study_loads WHERE overall_status = :s", s="RECRUITING").first()[0]
    m = tables.study_loads(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).where(
        "overall_status = 'RECRUITING'").count()
    assert n == m and n > 0
    # a value that looks like SQL stays a value
    assert tables.query(spark, "SELECT count(*) FROM study_loads WHERE nct_id = :k",
                        k="x' OR '1'='1").first()[0] == 0


def test_empty_batch_changes_nothing(spark):
    schema = ", ".join(f"{c} string" for c in STUDY_COLUMNS)
    # A two-row table made up for the test.
    target = spark.createDataFrame([("A",) + (None,) * 7, ("B",) + ("x",) * 7], schema).withColumn(
        "_loaded_at", F.lit(T0))
    empty = spark.createDataFrame([], schema)
    out = sorted(tuple(r) for r in upsert.upsert(target, empty, T1).collect())
    assert out == sorted(tuple(r) for r in target.collect())
