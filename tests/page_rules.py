"""Plain-Python statement of the page rules, used to check the Spark jobs.

Reads the landed pages with pandas and applies the flattening, capping and
ingest rules one page, study and run at a time; slow, but obviously right.
"""

from __future__ import annotations

import json
import os
import re

import pandas as pd

ATTRS = ["condition", "brief_title", "overall_status", "study_type", "start_date",
         "location_country", "last_update_post_date"]


def load(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def distinct_pages(pages: pd.DataFrame) -> pd.DataFrame:
    return pages.drop_duplicates(subset=["run_id", "page_no"])


def parse(body):
    try:
        return True, json.loads(body)
    except ValueError:
        return False, None


def get(d, *path):
    for p in path:
        if not isinstance(d, dict):
            return None
        d = d.get(p)
    return d


def as_text(v):
    if isinstance(v, str):
        return v
    if v is None:
        return None
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def condition_full(study):
    c = get(study, "protocolSection", "conditionsModule", "conditions")
    if isinstance(c, list):
        items = [as_text(x) for x in c]
        return "; ".join(x for x in items if x not in (None, ""))
    return as_text(c)


def countries(study):
    locs = get(study, "protocolSection", "contactsLocationsModule", "locations")
    if not isinstance(locs, list):
        return None
    out = set()
    for x in locs:
        if isinstance(x, dict) and isinstance(x.get("country"), str):
            s = x["country"].strip()
            if s:
                out.add(s)
    return sorted(out)


def string_only(v):
    return v if isinstance(v, str) else None


def scalar_text(v):
    if v is None:
        return None
    return as_text(v)


def nz(v):
    return None if v == "" else v


def flatten_study(study):
    cond = condition_full(study)
    cs = countries(study)
    return {
        "nct_id": nz(string_only(get(study, "protocolSection", "identificationModule", "nctId"))),
        "condition": nz(cond[:1000] if cond is not None else None),
        "brief_title": nz(scalar_text(get(study, "protocolSection", "identificationModule", "briefTitle"))),
        "overall_status": nz(scalar_text(get(study, "protocolSection", "statusModule", "overallStatus"))),
        "study_type": nz(scalar_text(get(study, "protocolSection", "designModule", "studyType"))),
        "start_date": nz(string_only(get(study, "protocolSection", "statusModule", "startDateStruct", "date"))),
        "location_country": nz("|".join(cs) if cs else ""),
        "last_update_post_date": nz(string_only(get(study, "protocolSection", "statusModule",
                                                    "lastUpdateSubmitDate"))),
    }


def flattened(pages: pd.DataFrame) -> list[dict]:
    out = []
    for r in distinct_pages(pages).itertuples():
        ok, page = parse(r.body)
        if not ok or not isinstance(page, dict) or not isinstance(page.get("studies"), list):
            continue
        for i, s in enumerate(page["studies"]):
            row = {"run_id": r.run_id, "page_no": r.page_no, "position": i}
            row.update(flatten_study(s))
            out.append(row)
    return out


def cap_of(max_pages):
    if isinstance(max_pages, str) and re.fullmatch(r"[0-9]+", max_pages):
        return max(int(max_pages), 1)
    return None


def kept_pages(pages: pd.DataFrame, runs: pd.DataFrame) -> set[tuple[int, int]]:
    caps = {r.run_id: cap_of(r.max_pages) for r in runs.itertuples()}
    kept = set()
    for run_id, g in distinct_pages(pages).groupby("run_id"):
        nums = sorted(g.page_no)
        cap = caps.get(run_id)
        for p in (nums if cap is None else nums[:cap]):
            kept.add((run_id, p))
    return kept


def run_verdicts(pages: pd.DataFrame, runs: pd.DataFrame) -> dict:
    kept = kept_pages(pages, runs)
    dp = distinct_pages(pages)
    out = {}
    first = pages.groupby("run_id").landed_at.min().to_dict()
    for run_id, g in dp.groupby("run_id"):
        studies, bad = [], 0
        for r in g.itertuples():
            if (r.run_id, r.page_no) not in kept:
                continue
            ok, page = parse(r.body)
            if not ok:
                bad += 1
                continue
            if isinstance(page, dict) and isinstance(page.get("studies"), list):
                studies += [flatten_study(s) for s in page["studies"]]
        keys = [s["nct_id"] for s in studies]
        accepted = bad == 0 and None not in keys and len(keys) == len(set(keys))
        out[run_id] = {"landed": first[run_id], "studies": studies, "bad": bad,
                       "n_pages": g.page_no.nunique(),
                       "n_kept": sum(1 for p in g.page_no.unique() if (run_id, p) in kept),
                       "accepted": accepted}
    return out


def ingest(table: dict, pages: pd.DataFrame, runs: pd.DataFrame) -> dict:
    """Apply runs one by one to ``table`` (nct_id -> (attrs..., loaded_at))."""
    t = dict(table)
    verdicts = run_verdicts(pages, runs)
    for run_id in sorted(verdicts, key=lambda r: (verdicts[r]["landed"], r)):
        v = verdicts[run_id]
        if not v["accepted"]:
            continue
        for s in v["studies"]:
            t[s["nct_id"]] = tuple(s[c] for c in ATTRS) + (v["landed"],)
    return t
