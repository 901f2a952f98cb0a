"""The typed table, the rebuilt table and the shape of documents against plain loops over the same tables."""

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pytest

from studylens import queries as q
from studylens.functions import dates, labels
from studylens.schemas import ATTRIBUTES, STUDY_COLUMNS

import oracle
import page_rules

FOLDERS = ["sf0.01", "odd"]


def _dir(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def code(text):
    return re.sub(r"\s+", "_", (text or "").strip()).upper() or None


def partial_date(text):
    found = re.fullmatch(r"([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:T.*)?)?)?", (text or "").strip(), re.S)
    try:
        day = dt.date(*(int(part or 1) for part in found.groups())) if found else None
    except ValueError:
        day = None
    return day, ["year", "month", "day"][sum(part is not None for part in found.groups()) - 1] if day else None


def names_of(text):
    for part in re.split("[|;]", text or ""):
        names = []
        for piece in filter(None, map(str.strip, part.split(","))):
            if names and piece.split()[-1].lower() == "of":
                names[-1] += ", " + piece
            else:
                names.append(piece)
        yield from (name for name in names if name.lower() != "none")


@pytest.mark.parametrize("folder", FOLDERS)
def test_typed_table(spark, folder):
    rows = q.ingest_batch(spark, _dir(folder)).collect()
    counts, best = Counter(name for r in rows for name in names_of(r["location_country"])), defaultdict(list)
    for name, n in counts.items():
        best[name.lower()].append((-n, name))
    want = []
    for r in rows:
        terms = {t.strip().lower() for t in (r["condition"] or "").split("; ")} - {""}
        places = {min(best[name.lower()])[1] for name in names_of(r["location_country"])}
        want.append((r["nct_id"], r["brief_title"], code(r["overall_status"]), code(r["study_type"]), *partial_date(r["start_date"]),
                     partial_date(r["last_update_post_date"])[0], tuple(sorted(terms)), tuple(sorted(places))))
    found = q.clean_study_table(spark, _dir(folder))
    oracle.assert_same_rows(oracle.rows_of_spark(found), want)
    assert spark.table("studylens_marts.clean_study_table").count() == len(want)


def test_odd_dates_and_codes(spark):
    texts = ["2023", "2023-2", " 2023-02-5 ", "2023-02-30", "2023-02-05T10:00\nx", "2023-02T10", "2023-", "23-1-1", "٢٠٢٣", "2023-13", "",
             " ", None, "a \t b", "straße x", "2023-02-05\n", "2023-02-05 10:00", "2024-2-29T"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = rows.select("t", dates.parse_partial_date("t"), dates.date_precision("t"), labels.code_label("t")).collect()
    assert [tuple(r) for r in found] == [(t, *partial_date(t), code(t)) for t in texts]


@pytest.mark.parametrize("folder", FOLDERS)
def test_rebuilt_table(spark, folder):
    d = _dir(folder)
    pages, runs = page_rules.load(d, "study_pages"), page_rules.load(d, "ingest_runs")
    batches, aside = defaultdict(lambda: defaultdict(set)), set()
    for r in page_rules.load(d, "study_loads").astype(object).itertuples():
        row = tuple(v if isinstance(v, str) and v else None for v in (getattr(r, c) for c in STUDY_COLUMNS))
        batches[r.run_id, "loads"][row[0]].add(row)
    for run, verdict in page_rules.run_verdicts(pages, runs).items():
        aside |= {("pages", run, None, "invalid page")} if verdict["bad"] else set()
        for study in verdict["studies"]:
            row = tuple(study[c] for c in STUDY_COLUMNS)
            batches[run, "pages"][row[0]].add(row)
    table = {}
    for (run, source), keys in sorted(batches.items()):
        for key, found in keys.items():
            if key is None or len(found) > 1:
                aside.add((source, run, key, "null key" if key is None else "rows differ"))
            else:
                table[key] = *found, run
    before = {r["nct_id"]: tuple(r[c] for c in ATTRIBUTES) for r in q.ingest_batch(spark, d).collect()}
    assert before.keys() <= table.keys()
    want = [(*row, run, "added" if key not in before else "same" if before[key] == row[1:] else "changed")
            for key, (row, run) in table.items()]
    oracle.assert_same_rows(oracle.rows_of_spark(q.rebuild_study_table(spark, d)), want)
    listed = spark.table("set_aside_rows").select("source", "run_id", "nct_id", "reason").distinct()
    assert set(map(tuple, listed.collect())) == aside


@pytest.mark.parametrize("folder", FOLDERS)
def test_shape_of_documents(spark, folder):
    values, documents, runs = Counter(), Counter(), defaultdict(set)
    names = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}

    def walk(value, path):
        yield path, names[type(value)]
        items = value.items() if isinstance(value, dict) else [("[]", v) for v in value] if isinstance(value, list) else ()
        for name, item in items:
            yield from walk(item, path + name if isinstance(value, list) or not path else f"{path}.{name}")

    for r in page_rules.distinct_pages(page_rules.load(_dir(folder), "study_pages")).itertuples():
        page = page_rules.parse(r.body)[1]
        studies = page.get("studies") if isinstance(page, dict) else None
        for study in studies if isinstance(studies, list) else ():
            found = list(walk(study, ""))
            values.update(found)
            documents.update(set(found))
            for key in set(found):
                runs[key].add(r.run_id)
    want = [(*key, n, documents[key], min(runs[key]), max(runs[key])) for key, n in values.items()]
    oracle.assert_same_rows(oracle.rows_of_spark(q.document_shape_profile(spark, _dir(folder))), want)
