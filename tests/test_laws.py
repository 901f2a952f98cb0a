"""Laws the jobs must obey, checked on the given tables and on small built rows."""

import datetime as dt
import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from studylens import queries as q
from studylens.operators import countries, marts, panels, upsert
from studylens.operators.filters import FilterSpec
from studylens.plans import explorer, load
from studylens.schemas import ATTRIBUTES, STUDY_LOADS
from studylens.sources import tables

import oracle


def _dir(folder="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def _fold_matches_sequential(spark, seed):
    """The keyed pick equals applying accepted batches one at a time, in order."""
    # Random batches made up for the test, with blank keys, NULL keys and repeated keys.
    rnd = random.Random(seed)
    rows, keys = [], [f"K{i}" for i in range(12)] + [""]
    for run in range(1, rnd.randint(2, 16)):
        at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=rnd.choice([run, run, 20 - run]))
        chosen = rnd.sample(keys, rnd.randint(0, 6))
        if rnd.random() < 0.2 and chosen:
            chosen.append(chosen[0])
        for i, k in enumerate(chosen):
            rows.append((run, i, at, None if rnd.random() < 0.05 else k,
                         *[rnd.choice([None, "", "a", "b", " "]) for _ in ATTRIBUTES]))
    if not rows:
        return
    df = spark.createDataFrame(rows, STUDY_LOADS)
    table = {}
    by_run = {}
    for r in rows:
        by_run.setdefault(r[0], []).append(r)
    for run in sorted(by_run, key=lambda x: (by_run[x][0][2], x)):
        batch = [tuple(None if v == "" else v for v in r[3:]) + (r[2],) for r in by_run[run]]
        ks = [b[0] for b in batch]
        if None in ks or len(ks) != len(set(ks)):
            continue
        for b in batch:
            table[b[0]] = b
    want = [oracle._norm_row(v) for v in table.values()]
    oracle.assert_same_rows(oracle.rows_of_spark(upsert.study_table(df)), want)


def test_fold_equals_one_by_one_application(spark):
    _fold_matches_sequential(spark, 3)


@settings(max_examples=12, deadline=None)
@given(st.integers(min_value=0, max_value=10_000))
def test_fold_equals_one_by_one_application_on_random_histories(spark, seed):
    _fold_matches_sequential(spark, seed)


def test_applying_a_batch_twice_changes_only_load_time(spark):
    loads = tables.study_loads(spark, _dir())
    last_run = loads.agg(F.max("run_id")).first()[0]
    again = (loads.where(F.col("run_id") == last_run)
             .withColumn("run_id", F.lit(last_run + 1))
             .withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 1 DAY")))
    a = upsert.study_table(loads).drop("_loaded_at")
    b = upsert.study_table(loads.unionByName(again)).drop("_loaded_at")
    oracle.assert_same_rows(oracle.rows_of_spark(a), oracle.rows_of_spark(b))


def test_latest_per_key_is_idempotent(spark):
    loads = tables.study_loads(spark, _dir("odd"))
    once = load.latest_rows(loads)
    as_loads = once.select(F.lit(1).cast("bigint").alias("run_id"), F.lit(1).alias("row_no"),
                           F.col("_loaded_at").alias("loaded_at"), *[c for c in once.columns if c != "_loaded_at"])
    twice = load.latest_rows(as_loads)
    oracle.assert_same_rows(oracle.rows_of_spark(once), oracle.rows_of_spark(twice))


def test_snapshot_after_every_load_is_the_table(spark):
    d = _dir("odd")
    late = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    oracle.assert_same_rows(oracle.rows_of_spark(q.snapshot_as_of(spark, d, as_of=late)),
                            oracle.rows_of_spark(q.study_table(spark, d)))


def test_counts_add_up(spark):
    t = q.study_table(spark, _dir())
    n = t.count()
    assert marts.mart_status_distribution(t).agg(F.sum("n")).first()[0] == n
    f = q._report_filter().apply(t)
    monthly = {r.month: r.trials_started for r in panels.monthly(f).collect()}
    summed = {}
    for r in panels.month_status(f).collect():
        summed[r.month] = summed.get(r.month, 0) + r.trials_started
    assert monthly == summed


def test_keyword_trend_contains_cancer_mart(spark):
    d = _dir()
    trend = {(r.month, r.trials_started) for r in q.keyword_monthly_trends(spark, d).where("keyword = 'cancer'")
             .collect()}
    mart = {(r.month, r.trials_started) for r in q.mart_monthly_keyword(spark, d).collect()}
    assert trend == mart


def test_load_history_matches_table(spark):
    d = _dir("odd")
    t = {r.nct_id: r._loaded_at for r in q.study_table(spark, d).collect()}
    h = {r.nct_id: r.last_loaded_at for r in q.study_load_history(spark, d).collect()}
    assert t == h


def test_run_summary_counts_sum_to_rows(spark):
    for r in q.run_load_summary(spark, _dir("odd")).collect():
        total = r.n_inserted + r.n_updated + r.n_unchanged
        assert total == (r.n_rows if r.accepted else 0)


def test_components_match_union_find(spark):
    t = q.study_table(spark, _dir())
    toks = [[x for x in dict.fromkeys(r[0]) if x.lower() != "none"]
            for r in t.select(countries.country_tokens("location_country")).collect()]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for ts in toks:
        for x in ts:
            find(x)
        for a, b in zip(ts, ts[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    want = [(x, min(g)) for g in groups.values() for x in g]
    got = oracle.rows_of_spark(countries.country_collaboration_components(t))
    oracle.assert_same_rows(got, want)


def test_components_on_built_rows(spark):
    # Invented site lists: two separate groups, an isolated country and a placeholder.
    rows = [("S1", "Aa|Bb"), ("S2", "Bb|Cc"), ("S3", "Dd, Ee"), ("S4", "Ff|None"), ("S5", None)]
    t = spark.createDataFrame(rows, "nct_id string, location_country string")
    got = sorted(tuple(r) for r in countries.country_collaboration_components(t).collect())
    assert got == [("Aa", "Aa"), ("Bb", "Aa"), ("Cc", "Aa"), ("Dd", "Dd"), ("Ee", "Dd"), ("Ff", "Ff")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_counts_within_bounds(spark, folder):
    d = _dir(folder)
    from studylens.operators import reports_sql
    con = oracle.duck(d)
    exact = dict(oracle.rows_of_duck(con, reports_sql.APPROX_DISTINCT_STUDIES_BY_COUNTRY_SQL))
    est = dict(oracle.rows_of_spark(q.approx_distinct_studies_by_country(spark, d)))
    assert set(exact) == set(est)
    for k, v in exact.items():
        assert (est[k] == v) if v < 100 else abs(est[k] - v) <= 0.05 * v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_bounds(spark, folder):
    d = _dir(folder)
    from studylens.operators import reports_sql
    con = oracle.duck(d)
    lags = {r[0]: r[1] for r in oracle.rows_of_duck(con, reports_sql.START_LAG_EXACT_SQL)}
    for r in q.approx_start_lag_quantiles(spark, d).collect():
        xs = lags[r.overall_status]
        assert r.n == len(xs)
        for p, v in ((0.5, r.p50_days), (0.9, r.p90_days)):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            target = p * len(xs)
            slack = 0.01 * len(xs) + 1
            assert lo - slack <= target <= hi + slack


def test_components_on_a_long_chain(spark):
    # Invented site lists forming a chain of 40 countries, listed in reverse.
    names = [f"C{i:03d}" for i in range(40)]
    rows = [(f"S{i}", f"{names[i]}|{names[i + 1]}") for i in reversed(range(39))]
    t = spark.createDataFrame(rows, "nct_id string, location_country string")
    got = {r.country: r.component for r in countries.country_collaboration_components(t).collect()}
    assert got == {n: "C000" for n in names}


def test_default_view_panels_equal_standalone_panels(spark):
    d = _dir()
    t = q.study_table(spark, d)
    spec = q._report_filter()
    view = explorer.default_view(t, spec)
    facet_s = {r.s for r in panels.facet_statuses(t).collect()}
    facet_t = {r.t for r in panels.facet_study_types(t).collect()}
    from studylens.functions.labels import status_label, type_label
    direct = (spec.apply(t).where(status_label("overall_status").isin(list(facet_s)))
              .where(type_label("study_type").isin(list(facet_t))))
    for name, build in (("monthly", panels.monthly), ("status", panels.status),
                        ("month_status", panels.month_status), ("pivot", panels.month_status_grid),
                        ("countries", panels.top_countries), ("listing", panels.recent_listing)):
        oracle.assert_same_rows(oracle.rows_of_spark(view.panels[name]), oracle.rows_of_spark(build(direct)))


def test_panels_of_a_view_count_the_same_studies(spark):
    d = _dir()
    for spec in (None, q._report_filter(countries=("Spain",)), q._report_filter(search="no such study")):
        rows = q.explore_view_panels(spark, d, spec).collect()
        sums = {p: sum(r.n for r in rows if r.panel == p) for p in ("monthly", "status", "month_status", "pivot")}
        assert len(set(sums.values())) == 1 and (sums["pivot"] > 0) == (spec is None or not spec.search)
        places = sorted(r.n for r in rows if r.panel == "listing")
        assert places == list(range(1, min(500, sums["pivot"]) + 1))
        months = {r.month for r in rows if r.panel == "monthly"}
        labels = {r.label for r in rows if r.panel == "status"}
        assert sum(r.panel == "pivot" for r in rows) == len(months) * len(labels)


def test_change_log_agrees_with_run_summary(spark):
    d = _dir("odd")
    log = {}
    for r in q.load_change_log(spark, d).collect():
        log.setdefault(r.run_id, {"inserted": 0, "updated": 0})[r.change] += 1
    for r in q.run_load_summary(spark, d).where("accepted").collect():
        got = log.get(r.run_id, {"inserted": 0, "updated": 0})
        assert (got["inserted"], got["updated"]) == (r.n_inserted, r.n_updated)


def test_a_status_may_have_any_name(spark):
    # Made up: labels that clash with column names.
    rows = [("A", "Month", "2023-01-05"), ("B", "month", "2023-02-05"), ("C", "`n`", "2023-02-06"), ("D", None, "2023-01-07")]
    t = spark.createDataFrame(rows, "nct_id string, overall_status string, start_date string").withColumns(
        {c: F.lit(None).cast("string") for c in ("condition", "brief_title", "study_type", "location_country", "last_update_post_date")})
    view = explorer.explore(t, FilterSpec(start=dt.date(2023, 1, 1), end=dt.date(2023, 3, 1)))
    found = {(r.month.month, r.label): r.n for r in explorer.panel_rows(view).where("panel = 'pivot'").collect()}
    assert found == {(1, "month"): 1, (2, "month"): 1, (1, "`n`"): 0, (2, "`n`"): 1, (1, "unknown"): 1, (2, "unknown"): 0}
