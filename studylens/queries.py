"""Ready-to-run jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the folder holding the landed tables (``study_loads.parquet``,
``study_pages.parquet``, ``ingest_runs.parquet``, ``saved_filters.parquet``).
Parameters that a dashboard or scheduler would pass (windows, selections,
search terms, cut-off times) are keyword arguments whose defaults are the
standard reporting values.  Jobs that publish tables write below the cluster's
shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .config import new_work_dir
from .operators import (alternatives, approx, conditions, countries, cube, document_shape, filters, history, impute,
                        marts, panels, quality, saved_views, typed, upsert)
from .operators.joins import join_small, written_once
from .plans import documents, explorer, ingest, load, models, rebuild, refresh
from .schemas import LOADED_AT, STUDY_COLUMNS
from .sources import pages as pg
from .sources import durable, tables, warehouse

UTC = _dt.timezone.utc
_log = logging.getLogger("studylens")

# Standard reporting window of the panel jobs: January 2021 to January 2024, the
# end bound being day 1 of its month.
REPORT_START = _dt.date(2021, 1, 1)
REPORT_END = _dt.date(2024, 1, 1)


# Names the folder of the nightly job's tables; reports then read its study table.
NIGHTLY_SETTING = "studylens.nightly.root"


def _t(spark: SparkSession, data_dir: str, as_of: _dt.datetime | None = None) -> DataFrame:
    """The study table that reports start from: the nightly job's if the session names one, else folded here."""
    root = spark.conf.get(NIGHTLY_SETTING, None)
    if root and as_of is None:
        return durable.read(spark, root, "study_table")
    return upsert.study_table(tables.study_loads(spark, data_dir), as_of)


def _published(df: DataFrame, name: str) -> DataFrame:
    """``df`` as the named table ``name`` beside the marts."""
    root = new_work_dir(df.sparkSession, name)
    warehouse.ensure_namespace(df.sparkSession, warehouse.MARTS_NAMESPACE, f"{root}/{warehouse.MARTS_NAMESPACE}")
    return warehouse.publish_table(df, warehouse.MARTS_NAMESPACE, name, root)


def _report_filter(**kw) -> filters.FilterSpec:
    return filters.FilterSpec(start=kw.pop("start", REPORT_START), end=kw.pop("end", REPORT_END), **kw)


# --- keyed table and models ---------------------------------------------------

def study_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """T: every accepted flat batch folded by key (not written)."""
    return upsert.study_table(tables.study_loads(spark, data_dir))


def staging_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.staging_model(_t(spark, data_dir))


def mart_monthly_keyword(spark: SparkSession, data_dir: str, keyword: str = marts.CANCER_KEYWORD) -> DataFrame:
    return marts.mart_monthly_keyword(marts.staging_model(_t(spark, data_dir)), keyword)


def mart_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_status_distribution(_t(spark, data_dir))


def mart_starts_by_status_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_starts_by_status_month(_t(spark, data_dir))


def mart_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_countries(_t(spark, data_dir))


def explode_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.explode_countries(_t(spark, data_dir))


# --- explorer filters ---------------------------------------------------------

def filter_month_window(spark: SparkSession, data_dir: str, start: _dt.date = REPORT_START,
                        end: _dt.date = REPORT_END) -> DataFrame:
    return _t(spark, data_dir).where(filters.window_predicate(start, end)).select("nct_id")


def filter_default_window(spark: SparkSession, data_dir: str,
                          as_of: _dt.date = _dt.date(2024, 2, 15)) -> DataFrame:
    start, end = filters.default_window(as_of)
    return _t(spark, data_dir).where(filters.window_predicate(start, end)).select("nct_id")


def filter_text_search(spark: SparkSession, data_dir: str, term: str = "  Lung_Cancer ") -> DataFrame:
    p = filters.search_predicate(term)
    t = _t(spark, data_dir)
    return (t.where(p) if p is not None else t).select("nct_id")


def filter_country_exists(spark: SparkSession, data_dir: str,
                          countries: tuple[str, ...] = ("Portugal", "Korea")) -> DataFrame:
    p = filters.country_predicate(list(countries))
    t = _t(spark, data_dir)
    return (t.where(p) if p is not None else t).select("nct_id")


def filter_combined(spark: SparkSession, data_dir: str, spec: filters.FilterSpec | None = None) -> DataFrame:
    spec = spec or _report_filter(statuses=("recruiting", "completed", " "),
                                  study_types=("INTERVENTIONAL", "Unknown"),
                                  countries=("Spain", "France"), search="cancer")
    return spec.apply(_t(spark, data_dir)).select("nct_id")


# --- explorer panels under the reporting window -------------------------------

def _windowed(spark, data_dir, spec=None):
    return (spec or _report_filter()).apply(_t(spark, data_dir))


def explore_monthly(spark: SparkSession, data_dir: str, spec: filters.FilterSpec | None = None) -> DataFrame:
    return panels.monthly(_windowed(spark, data_dir, spec))


def explore_status(spark: SparkSession, data_dir: str, spec: filters.FilterSpec | None = None) -> DataFrame:
    return panels.status(_windowed(spark, data_dir, spec))


def explore_month_status(spark: SparkSession, data_dir: str, spec: filters.FilterSpec | None = None) -> DataFrame:
    return panels.month_status(_windowed(spark, data_dir, spec))


def explore_month_status_pivot(spark: SparkSession, data_dir: str,
                               spec: filters.FilterSpec | None = None) -> DataFrame:
    """Without a selection, the grid of the standard statuses; with one, of all statuses found."""
    if spec is None:
        return panels.month_status_pivot(_windowed(spark, data_dir), panels.PIVOT_STATUSES)
    return panels.month_status_pivot(spec.apply(_t(spark, data_dir)))


def explore_top_countries(spark: SparkSession, data_dir: str, spec: filters.FilterSpec | None = None) -> DataFrame:
    spec = spec or _report_filter(countries=("Portugal",))
    return panels.top_countries(spec.apply(_t(spark, data_dir)))


def explore_recent_listing(spark: SparkSession, data_dir: str,
                           spec: filters.FilterSpec | None = None) -> DataFrame:
    return panels.recent_listing(_windowed(spark, data_dir, spec))


def explore_last_months(spark: SparkSession, data_dir: str, spec: filters.FilterSpec | None = None) -> DataFrame:
    return panels.last_months(panels.monthly(_windowed(spark, data_dir, spec)))


def facet_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.facet_statuses(_t(spark, data_dir))


def facet_study_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.facet_study_types(_t(spark, data_dir))


def facet_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.facet_countries(_t(spark, data_dir))


# --- saved explorer views -----------------------------------------------------

def saved_view_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved_views.saved_view_monthly(_t(spark, data_dir), tables.saved_filters(spark, data_dir))


def saved_view_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved_views.saved_view_status(_t(spark, data_dir), tables.saved_filters(spark, data_dir))


def saved_view_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved_views.saved_view_top_countries(_t(spark, data_dir), tables.saved_filters(spark, data_dir))


def saved_view_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved_views.saved_view_listing(_t(spark, data_dir), tables.saved_filters(spark, data_dir))


def saved_view_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Studies that entered or left a saved view through the landed JSON runs."""
    t, pages = study_table(spark, data_dir), tables.study_pages(spark, data_dir)
    runs = tables.ingest_runs(spark, data_dir)
    landed = written_once(ingest.landed_rows(pages, runs))
    # Only studies that the runs name can have changed.
    after = written_once(ingest.apply_runs(t.limit(0), *ingest.run_batches(pages, runs, landed)))
    before = join_small(t, after.select("nct_id"), "nct_id", "left_semi")
    return saved_views.view_changes(before, after, tables.saved_filters(spark, data_dir))


# --- keyed load, snapshots and history ------------------------------------------

def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold every flat batch into T, record rejected batches, publish T as a new snapshot."""
    return load.fold_flat_batches(tables.study_loads(spark, data_dir), new_work_dir(spark, "upsert"))


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the newest landed row of every key as the deduplicated snapshot."""
    return load.dedup_snapshot(tables.study_loads(spark, data_dir), new_work_dir(spark, "dedup"))


def snapshot_as_of(spark: SparkSession, data_dir: str,
                   as_of: _dt.datetime = _dt.datetime(2023, 9, 30, 23, 59, 59, 999999, tzinfo=UTC)) -> DataFrame:
    return _t(spark, data_dir, as_of)


def run_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.run_load_summary(tables.study_loads(spark, data_dir))


def load_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys each accepted flat run inserted or changed."""
    return history.load_change_log(tables.study_loads(spark, data_dir))


def study_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state each study has had, with its time span."""
    return history.study_versions(tables.study_loads(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.status_transitions(tables.study_loads(spark, data_dir))


def study_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.study_load_history(tables.study_loads(spark, data_dir))


def changed_studies(spark: SparkSession, data_dir: str,
                    since: _dt.datetime = _dt.datetime(2023, 6, 30, 23, 59, 59, 999999, tzinfo=UTC),
                    until: _dt.datetime = _dt.datetime(2023, 12, 31, 23, 59, 59, 999999, tzinfo=UTC)) -> DataFrame:
    return history.changed_studies(tables.study_loads(spark, data_dir), since, until)


def late_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.late_landings(tables.study_loads(spark, data_dir))


# --- data quality ---------------------------------------------------------------

def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    loads = tables.study_loads(spark, data_dir)
    parts = [quality.duplicate_values(loads, "nct_id").select(F.lit("loads").alias("source"), "nct_id", "n_records"),
             quality.duplicate_values(upsert.study_table(loads), "nct_id").select(
                 F.lit("table").alias("source"), "nct_id", "n_records")]
    return quality.union_all(parts)


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_profile(tables.study_loads(spark, data_dir))


def date_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.date_format_profile(_t(spark, data_dir))


# --- conditions and countries -----------------------------------------------------

def condition_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return conditions.condition_term_counts(_t(spark, data_dir))


def condition_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return conditions.condition_cooccurrence(_t(spark, data_dir))


def keyword_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return conditions.keyword_monthly_trends(marts.staging_model(_t(spark, data_dir)))


def country_status_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return countries.country_status_matrix(_t(spark, data_dir))


def country_month_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    return countries.country_month_starts(_t(spark, data_dir))


def country_name_cleanup(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each study's countries by canonical name.

    The mapping of spellings is kept as the table ``country_mapping`` below ``root`` for
    people to review.  What :func:`review_country` sets there holds from the next run on.
    """
    root = root or new_work_dir(spark, "countries")
    t = _t(spark, data_dir)
    mapping = countries.country_mapping(t, durable.read(spark, root, "country_mapping", countries.MAPPING))
    durable.commit(spark, root, {"country_mapping": durable.write(mapping, root, "country_mapping")})
    return countries.canonical_countries(t, durable.read(spark, root, "country_mapping"))


def review_country(spark: SparkSession, root: str, spelling: str, name: str | None) -> None:
    """Set the canonical name of a country by one of its spellings, or with None take the setting back."""
    mapping = durable.read(spark, root, "country_mapping").withColumn(
        "reviewed", F.when(F.col("spelling") == spelling, F.lit(name)).otherwise(F.col("reviewed")))
    durable.commit(spark, root, {"country_mapping": durable.write(mapping, root, "country_mapping")})


def country_collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return countries.country_collaboration_components(_t(spark, data_dir))


# --- landed JSON pages ------------------------------------------------------------

def scan_study_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landed study document; the view ``bad_pages`` lists the pages that are not valid JSON."""
    bad_pages(spark, data_dir).createOrReplaceTempView("bad_pages")
    return pg.scan_study_pages(tables.study_pages(spark, data_dir))


def bad_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed pages whose body is not valid JSON."""
    return pg.bad_pages(tables.study_pages(spark, data_dir))


def scan_page_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.kept_page_numbers(tables.study_pages(spark, data_dir), tables.ingest_runs(spark, data_dir))


def flatten_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.flatten_studies(tables.study_pages(spark, data_dir))


def extract_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.extract_conditions(tables.study_pages(spark, data_dir))


def extract_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.extract_countries(tables.study_pages(spark, data_dir))


def extract_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.extract_dates(tables.study_pages(spark, data_dir))


def study_site_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each study runs, by its newest document."""
    return documents.site_directory(tables.study_pages(spark, data_dir), tables.ingest_runs(spark, data_dir))


def sponsor_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each lead sponsor runs, by phase."""
    return documents.sponsor_portfolio(tables.study_pages(spark, data_dir), tables.ingest_runs(spark, data_dir))


def document_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of the landed study documents, by JSON type, and the runs that have it."""
    return document_shape.document_shape_profile(tables.study_pages(spark, data_dir))


def page_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.page_run_summary(tables.study_pages(spark, data_dir), tables.ingest_runs(spark, data_dir))


def check_batch_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and repeated keys per run, for flat loads (as stored) and JSON runs (flattened, uncapped)."""
    loads = quality.key_violations(tables.study_loads(spark, data_dir))
    pages = quality.key_violations(pg.flatten_studies(tables.study_pages(spark, data_dir)))
    return (loads.select(F.lit("loads").alias("source"), "run_id", "nct_id", "n")
            .unionByName(pages.select(F.lit("pages").alias("source"), "run_id", "nct_id", "n")))


def ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every landed JSON run onto T; publish the table, its snapshot and the quarantine."""
    t = study_table(spark, data_dir)
    res = ingest.ingest_pages(t, tables.study_pages(spark, data_dir), tables.ingest_runs(spark, data_dir),
                              new_work_dir(spark, "ingest"))
    return res.table


def rebuild_study_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the study table from the whole landing history, and tell what differs from the one that ingest made."""
    return rebuild.rebuild_study_table(
        ingest_batch(spark, data_dir), tables.study_loads(spark, data_dir), tables.study_pages(spark, data_dir),
        tables.ingest_runs(spark, data_dir), new_work_dir(spark, "rebuild"))


def clean_study_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ingested study table with types and one spelling for each code and country."""
    return _published(typed.clean_study_table(ingest_batch(spark, data_dir)), "clean_study_table")


def alternative_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten recruiting studies nearest to each stopped one in condition and country."""
    return alternatives.alternative_studies(ingest_batch(spark, data_dir))


def nightly_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Bring the durable study table and all models up to date with what has landed; all rows of the marts.

    Give the same ``root`` every night.  Set ``studylens.nightly.root`` to it in the
    sessions whose reports should start from its study table.
    """
    root = root or new_work_dir(spark, "nightly")
    # The star lets the stream take a single file as well as a folder of files.
    refresh.nightly_refresh(spark, root, tables.study_loads(spark, data_dir), tables.table_path(data_dir, "study_pages*"),
                            tables.ingest_runs(spark, data_dir))
    return refresh.mart_rows(spark, root)


# --- explorer view, models and sinks ------------------------------------------------

def explore_default_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status panel of the default selection; :func:`explore_view_panels` has all panels."""
    view = explorer.default_view(_t(spark, data_dir), _report_filter())
    return view.panels["status"]


def explore_view_panels(spark: SparkSession, data_dir: str, spec: filters.FilterSpec | None = None) -> DataFrame:
    """Every panel of the explorer for one selection in one table; without one, the default selection."""
    t = _t(spark, data_dir)
    return explorer.panel_rows(explorer.default_view(t, _report_filter()) if spec is None else explorer.explore(t, spec))


def explorer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the explorer's counts for every choice of month, status, study type and country."""
    return _published(cube.explorer_cube(_t(spark, data_dir)), "explorer_cube")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.not_null_report(_t(spark, data_dir))


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging model and the four marts as named tables; rows per model."""
    names = models.build_models(_t(spark, data_dir), new_work_dir(spark, "models"))
    return models.model_row_counts(spark, names)


def test_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models, run the declared checks over the published tables, fail on failures."""
    names = models.build_models(_t(spark, data_dir), new_work_dir(spark, "models"))
    frames = {m: spark.table(full) for m, full in names.items()}
    report = models.check_report(frames)
    models.assert_checks_pass(report)
    return report


def ensure_table(spark: SparkSession, data_dir: str, name: str = "studylens_study_table",
                 snapshot: str = "studylens_study_snapshot") -> DataFrame:
    """Create the study table and its snapshot table when absent; list the table's columns."""
    root = new_work_dir(spark, "tables")
    landed = tables.study_loads(spark, data_dir)
    layout = landed.select(*STUDY_COLUMNS, F.col("loaded_at").alias(LOADED_AT)).schema
    warehouse.ensure_table(spark, name, layout, f"{root}/{name}")
    warehouse.ensure_clone(spark, snapshot, name, f"{root}/{snapshot}")
    return warehouse.table_columns(spark, name)


# --- approximate aggregates and imputation ---------------------------------------------

def approx_distinct_studies_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_studies_by_country(tables.study_loads(spark, data_dir))


def approx_top_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.top_condition_terms(tables.study_loads(spark, data_dir))


def approx_start_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.start_lag_quantiles(_t(spark, data_dir))


def impute_study_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted types for studies without one; the held-out accuracy is logged and kept in
    the view ``study_type_model_report`` beside them."""
    res = impute.impute_study_type(study_table(spark, data_dir), tables.study_loads(spark, data_dir))
    _log.info("study type model: held-out accuracy %.4f vs majority %.4f over %d studies",
              res.holdout_accuracy, res.majority_accuracy, res.holdout_size)
    spark.createDataFrame([(res.holdout_accuracy, res.majority_accuracy, res.holdout_size)],
                          "holdout_accuracy double, majority_accuracy double, holdout_size long"
                          ).createOrReplaceTempView("study_type_model_report")
    return res.predictions


# --- further reports ------------------------------------------------------------------

def rejected_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat runs refused by the key check: rows, NULL keys, repeated keys and the reason."""
    v = upsert.batch_verdicts(upsert.clean_loads(tables.study_loads(spark, data_dir)))
    return v.where(~F.col("accepted")).select(
        "run_id", F.col("n_rows").cast("bigint"), F.col("n_null_key").cast("bigint"),
        F.col("n_dup_keys").cast("bigint"), load.rejection_reason().alias("reason"))


def country_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return countries.country_name_variants(_t(spark, data_dir))


def quarantined_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run the ingest jobs refuse, flat or JSON: source, run_id, n_rows and reason.

    Flat runs are refused for a NULL or repeated key; JSON runs also for a kept
    page that is not valid JSON (pages under the run's cap, copies counted once).
    """
    flat = rejected_batches(spark, data_dir).select(
        F.lit("loads").alias("source"), "run_id", "n_rows", "reason")
    _, verdicts = ingest.run_batches(tables.study_pages(spark, data_dir), tables.ingest_runs(spark, data_dir))
    pages = verdicts.where(~F.col("accepted")).select(
        F.lit("pages").alias("source"), "run_id", F.col("n_rows").cast("bigint").alias("n_rows"), "reason")
    return flat.unionByName(pages)
