"""Alternatives to stopped studies against a comparison of every stopped study with every recruiting one."""

import datetime as dt
import os
import random
import re

import pytest

from studylens import queries as q
from studylens.operators import alternatives

import oracle


def _full_date(text):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text or ""):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def _countries(text):
    names = []
    for part in re.split(r"[|;]", text or ""):
        own = []
        for piece in filter(None, (p.strip() for p in part.split(","))):
            if own and piece.split()[-1].lower() == "of":
                own[-1] += ", " + piece
            else:
                own.append(piece)
        names += own
    return {n.lower() for n in names} - {"none"}


def compare_all(rows, most=10):
    studies = [(r["nct_id"], (r["overall_status"] or "").strip().lower(),
                {p.strip().lower() for p in (r["condition"] or "").split("; ")} - {""},
                _countries(r["location_country"]), _full_date(r["start_date"])) for r in rows]
    out = []
    for key, status, terms, countries, _ in studies:
        if status not in ("terminated", "withdrawn", "suspended"):
            continue
        near = sorted((-len(terms & t), -len(countries & c), -(d or dt.date.min).toordinal(), k)
                      for k, s, t, c, d in studies if s == "recruiting" and terms & t and countries & c)
        out += [(key, i, k, -t, -c) for i, (t, c, _, k) in enumerate(near[:most], 1)]
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alternatives_equal_comparing_all(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = compare_all(q.ingest_batch(spark, d).collect())
    assert want or folder == "odd"
    oracle.assert_same_rows(oracle.rows_of_spark(q.alternative_studies(spark, d)), want)


def test_common_terms_fill_many_blocks(spark):
    rng = random.Random(4)
    terms, places = ["Asthma", "asthma ", "Flu", "Gout", "", "Ärger"], ["Spain", " spain", "Korea, Republic of", "None", "France, Spain", "Peru"]
    rows = [(f"NCT{i:04}", "; ".join(rng.choices(terms, [9, 2, 2, 1, 1, 1], k=rng.randint(1, 4))),
             rng.choice(["Recruiting ", "RECRUITING", "Withdrawn", "suspended", "terminated", "completed", None]),
             rng.choice(["2023-01-02", "2023-01-03", "2023-02-30", "2023", None]),
             rng.choice([None, "|".join(rng.choices(places, k=rng.randint(1, 4)))])) for i in range(400)]
    t = spark.createDataFrame(rows, "nct_id string, condition string, overall_status string, start_date string, location_country string")
    for block in (7, 1000):
        found = alternatives.alternative_studies(t, most=3, block=block)
        oracle.assert_same_rows(oracle.rows_of_spark(found), compare_all(t.collect(), 3))


def test_no_studies_no_alternatives(spark):
    t = spark.createDataFrame([], "nct_id string, condition string, overall_status string, start_date string, location_country string")
    assert alternatives.alternative_studies(t).isEmpty()
