"""Versions, alerts, exports, country names, sites and sponsors against plain loops over the same tables."""

import datetime as dt
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from studylens import queries as q
from studylens.config import new_work_dir
from studylens.operators import countries, saved_views
from studylens.schemas import STUDY_COLUMNS
from studylens.sources import durable, tables

import oracle
import page_rules

FOLDERS = ["sf0.01", "odd"]


def _dir(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_versions_agree_with_the_table_at_any_moment(spark, folder):
    d = _dir(folder)
    versions = q.study_versions(spark, d).checkpoint()
    rng = random.Random(8)
    start = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    for moment in [start + dt.timedelta(minutes=rng.randrange(700_000)) for _ in range(3)]:
        then = versions.where((F.col("valid_from") <= F.lit(moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment))))
        want = q.snapshot_as_of(spark, d, moment).select(STUDY_COLUMNS)
        oracle.assert_same_rows(oracle.rows_of_spark(then.select(STUDY_COLUMNS)), oracle.rows_of_spark(want))


@pytest.mark.parametrize("folder", FOLDERS)
def test_alerts_equal_filtering_both_tables(spark, folder):
    d = _dir(folder)
    views = tables.saved_filters(spark, d)
    before, after = ({(r["filter_id"], r["nct_id"]) for r in saved_views.matched_studies(t, views).select("filter_id", "nct_id").collect()}
                     for t in (q.study_table(spark, d), q.ingest_batch(spark, d)))
    owners = {r["filter_id"]: r["owner"] for r in views.collect()}
    want = [(f, owners[f], k, "entered") for f, k in after - before] + [(f, owners[f], k, "left") for f, k in before - after]
    assert want
    oracle.assert_same_rows(oracle.rows_of_spark(q.saved_view_alerts(spark, d)), want)


def names_of(text):
    out = []
    for part in re.split("[|;]", text or ""):
        names = []
        for piece in filter(None, map(str.strip, part.split(","))):
            if names and piece.split()[-1].lower() == "of":
                names[-1] += ", " + piece
            else:
                names.append(piece)
        out += names
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_country_names_and_their_review(spark, folder):
    d, root = _dir(folder), new_work_dir(spark, "t-countries")
    texts = {r["nct_id"]: r["location_country"] for r in q.study_table(spark, d).collect()}
    counts, best = Counter(n for t in texts.values() for n in names_of(t) if n.lower() != "none"), defaultdict(list)
    for name, n in counts.items():
        best[name.lower()].append((-n, name))
    want = {(k, min(best[n.lower()])[1]) for k, t in texts.items() for n in names_of(t) if n.lower() != "none"}
    found = q.country_name_cleanup(spark, d, root)
    oracle.assert_same_rows(oracle.rows_of_spark(found), list(want))
    mapping = durable.read(spark, root, "country_mapping")
    assert {r["spelling"]: r["n"] for r in mapping.collect()} == counts
    q.review_country(spark, root, "France", "French Republic")
    for _ in range(2):
        again = {tuple(r) for r in q.country_name_cleanup(spark, d, root).collect()}
        assert again == {(k, "French Republic" if c.lower() == "france" else c) for k, c in want}


def test_odd_country_texts(spark):
    texts = ["Korea, Republic of", "France, Spain", "of, Korea", "Congo, the Democratic Republic OF ; Spain|,|", "a,b of,c of", "roof, x", None, ""]
    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "nct_id string, location_country string")
    found = rows.select("nct_id", F.coalesce(countries.country_names("location_country"), F.array())).collect()
    assert [r[1] for r in found] == [names_of(t) for t in texts]


def newest(d):
    """nct_id to (run_id, document) by applying the accepted runs in order."""
    pages, runs = page_rules.load(d, "study_pages"), page_rules.load(d, "ingest_runs")
    verdicts, kept, found = page_rules.run_verdicts(pages, runs), page_rules.kept_pages(pages, runs), {}
    rows = defaultdict(list)
    for r in page_rules.distinct_pages(pages).itertuples():
        rows[r.run_id].append(r)
    for run in sorted(verdicts, key=lambda r: (verdicts[r]["landed"], r)):
        for r in rows[run] if verdicts[run]["accepted"] else ():
            page = page_rules.parse(r.body)[1] if (run, r.page_no) in kept else None
            studies = page.get("studies") if isinstance(page, dict) else None
            for study in studies if isinstance(studies, list) else ():
                found[page_rules.flatten_study(study)["nct_id"]] = run, study
    return found


def text(v):
    return (v.strip() or None) if isinstance(v, str) else None


@pytest.mark.parametrize("folder", FOLDERS)
def test_sites_of_the_newest_document(spark, folder):
    want = []
    for key, (run, study) in newest(_dir(folder)).items():
        sites = page_rules.get(study, "protocolSection", "contactsLocationsModule", "locations")
        want += [(key, i, *(text(s.get(f)) for f in ("facility", "city", "country", "status")), run)
                 for i, s in enumerate(sites if isinstance(sites, list) else []) if isinstance(s, dict)]
    oracle.assert_same_rows(oracle.rows_of_spark(q.study_site_directory(spark, _dir(folder))), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_sponsors_by_phase(spark, folder):
    totals = defaultdict(lambda: [0] * 5)
    for _, study in newest(_dir(folder)).values():
        part = lambda *path: page_rules.get(study, "protocolSection", *path)
        phases, status = part("designModule", "phases"), part("statusModule", "overallStatus")
        status, planned = status.lower() if isinstance(status, str) else None, part("designModule", "enrollmentInfo", "count")
        for phase in {p for p in phases if isinstance(p, str)} if isinstance(phases, list) and any(isinstance(p, str) for p in phases) else {None}:
            t = totals[text(part("sponsorCollaboratorsModule", "leadSponsor", "name")), phase]
            done = status == "completed"
            for i, n in enumerate((1, status == "recruiting", done, done and study.get("hasResults") is not True,
                                   planned if type(planned) is int and planned >= 0 else 0)):
                t[i] += int(n)
    oracle.assert_same_rows(oracle.rows_of_spark(q.sponsor_portfolio(spark, _dir(folder))), [(*k, *v) for k, v in totals.items()])
