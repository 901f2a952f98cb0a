"""Landed registry API pages: parse, unnest, flatten and cap.

Each page body is parsed once to ``VARIANT`` (``try_parse_json``: an invalid
body becomes NULL rather than failing the scan), and the declared page fields
are read from it by path and type.  Study documents stay VARIANT until each of
the eight fields is extracted with an explicit JSON-type test, so loosely typed
values (numeric dates, mixed lists, a string where a list belongs) never null a
whole page and never need a Python UDF.

Pages that landed twice are identical rows.  They are removed after flattening,
where a row is a few short strings, so the large bodies are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import documents as doc
from ..functions.text import blank_to_null
from ..operators.joins import join_small, written_once
from ..schemas import STUDY_COLUMNS

PAGE_KEY = ["run_id", "page_no"]
STUDY_KEY = ["run_id", "page_no", "position"]

BATCH_ROWS = "spark.sql.parquet.columnarReaderBatchSize"
PAGES_AT_ONCE = 32


@contextmanager
def few_pages_at_once(spark: SparkSession) -> Iterator[None]:
    """Jobs and streams started within read Parquet in small batches.

    Spark keeps a batch of rows in memory as a whole.  By default that is thousands of
    page bodies, as many as a row group has, for every core of an executor.
    """
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, str(min(int(before), PAGES_AT_ONCE)))
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Pages with ``page`` (VARIANT, NULL for a body that is not valid JSON) and ``valid``."""
    doc.allow_repeated_keys(pages.sparkSession)
    return (pages.select("run_id", "page_no", "landed_at", doc.parse_body("body").alias("page"))
            .withColumn("valid", F.col("page").isNotNull()))


def bad_pages(pages: DataFrame) -> DataFrame:
    """Distinct (run_id, page_no, landed_at) of pages whose body is not valid JSON."""
    return parsed_pages(pages).where(~F.col("valid")).select("run_id", "page_no", "landed_at").distinct()


def study_documents(pages: DataFrame) -> DataFrame:
    """One row per element of each page's ``studies`` array: run_id, page_no, position, study.

    A missing or null ``studies`` and an invalid body give no rows.  Copies of a
    page are still present; callers deduplicate after extracting fields.
    """
    p = parsed_pages(pages)
    return p.select("run_id", "page_no", F.posexplode(doc.page_studies("page")).alias("position", "study"))


def scan_study_pages(pages: DataFrame) -> DataFrame:
    """(run_id, page_no, position, nct_id) per study document, landed copies counted once."""
    found = study_documents(pages).select(*STUDY_KEY, doc.string_only(doc.at("study", doc.NCT_ID)).alias("nct_id"))
    return dedup_copies(found)


def flat_fields(study: str = "study") -> list[Column]:
    """The eight flat study columns extracted from a study document, before '' becomes NULL."""
    cond = doc.conditions_text(study)
    countries = doc.country_set(study)
    return [
        doc.string_only(doc.at(study, doc.NCT_ID)).alias("nct_id"),
        doc.cut_conditions(cond).alias("condition"),
        doc.at(study, doc.BRIEF_TITLE).cast("string").alias("brief_title"),
        doc.at(study, doc.OVERALL_STATUS).cast("string").alias("overall_status"),
        doc.at(study, doc.STUDY_TYPE).cast("string").alias("study_type"),
        doc.string_only(doc.at(study, doc.START_DATE)).alias("start_date"),
        F.coalesce(F.array_join(countries, "|"), F.lit("")).alias("location_country"),
        doc.string_only(doc.at(study, doc.LAST_UPDATE)).alias("last_update_post_date"),
    ]


def flatten_documents(docs: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Flat eight-column rows (plus run_id, page_no, position and ``extra``) from study documents."""
    keep = STUDY_KEY + list(extra or [])
    flat = docs.select(*keep, *flat_fields("study"))
    return flat.select(*keep, *[blank_to_null(c).alias(c) for c in STUDY_COLUMNS])


def dedup_copies(rows: DataFrame) -> DataFrame:
    """One row per (run_id, page_no, position): copies of a landed page are identical,
    so any one of a key's rows is the row."""
    return rows.dropDuplicates(STUDY_KEY)


def flatten_studies(pages: DataFrame) -> DataFrame:
    """Every landed study as a flat row, landed copies of a page counted once."""
    return dedup_copies(flatten_documents(study_documents(pages)))


def extract_conditions(pages: DataFrame) -> DataFrame:
    """Conditions text per study document, with ``was_cut`` when it exceeded the limit."""
    s = study_documents(pages)
    full = doc.conditions_text("study")
    return s.select(
        *STUDY_KEY, doc.string_only(doc.at("study", doc.NCT_ID)).alias("nct_id"),
        blank_to_null(doc.cut_conditions(full)).alias("condition"),
        F.coalesce(F.length(full) > doc.MAX_CONDITION_CHARS, F.lit(False)).alias("was_cut")).transform(dedup_copies)


def extract_countries(pages: DataFrame) -> DataFrame:
    """Sorted distinct site countries per study document, pipe-joined, with their number."""
    s = study_documents(pages)
    c = doc.country_set("study")
    joined = F.array_join(c, "|")
    return s.select(
        *STUDY_KEY, doc.string_only(doc.at("study", doc.NCT_ID)).alias("nct_id"),
        blank_to_null(joined).alias("location_country"),
        F.coalesce(F.size(c), F.lit(0)).cast("int").alias("n_countries")).transform(dedup_copies)


def extract_dates(pages: DataFrame) -> DataFrame:
    """Start and last-update dates kept only when JSON strings, with the start date's JSON type."""
    s = study_documents(pages)
    start = doc.at("study", doc.START_DATE)
    return s.select(
        *STUDY_KEY, doc.string_only(doc.at("study", doc.NCT_ID)).alias("nct_id"),
        blank_to_null(doc.string_only(start)).alias("start_date"),
        blank_to_null(doc.string_only(doc.at("study", doc.LAST_UPDATE))).alias("last_update_post_date"),
        F.coalesce(doc.json_type(start), F.lit("missing")).alias("start_date_kind")).transform(dedup_copies)


# --- page cap --------------------------------------------------------------------

DIGITS = r"^[0-9]+\z"


def page_caps(runs: DataFrame) -> DataFrame:
    """(run_id, cap) for runs whose configured page cap is all ASCII digits; cap >= 1.

    Any other value (NULL, '', ' 3', 'ten') means no cap.  A number too large for
    a long is no practical cap either.
    """
    m = F.col("max_pages")
    n = F.when(m.rlike(DIGITS), m.try_cast("bigint"))
    # greatest() skips NULLs, so test the parsed number before taking max(N, 1)
    cap = F.when(n.isNotNull(), F.greatest(n, F.lit(1)))
    return runs.select("run_id", cap.alias("cap")).where(F.col("cap").isNotNull())


def checked_caps(runs: DataFrame) -> tuple[DataFrame, int, int | None]:
    """The page caps, materialised once, with their row count and the largest cap."""
    caps = written_once(page_caps(runs))
    stats = caps.agg(F.count(F.lit(1)), F.max("cap")).first()
    return caps, stats[0], stats[1]


def _capped_pages(distinct_pages: DataFrame, caps: DataFrame, n_caps: int, max_cap: int) -> DataFrame:
    """(run_id, page_no) kept under the cap, for capped runs only.

    The rank filter carries the largest cap as a literal, so Spark limits every
    run's group on the map side before the shuffle, even for a run with a great
    many pages.
    """
    w = Window.partitionBy("run_id").orderBy("page_no")
    return (join_small(distinct_pages, caps, "run_id", "inner", rows=n_caps)
            .withColumn("_r", F.row_number().over(w))
            .where((F.col("_r") <= F.lit(int(max_cap))) & (F.col("_r") <= F.col("cap")))
            .select(*PAGE_KEY))


def kept_page_numbers(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """(run_id, page_no) of distinct landed pages under each run's cap; uncapped runs keep all."""
    distinct_pages = pages.select(*PAGE_KEY).distinct()
    caps, n_caps, max_cap = checked_caps(runs)
    uncapped = join_small(distinct_pages, caps.select("run_id"), "run_id", "left_anti", rows=n_caps)
    if max_cap is None:
        return uncapped
    return uncapped.unionByName(_capped_pages(distinct_pages, caps, n_caps, max_cap))


def page_limits(pages: DataFrame, runs: DataFrame) -> tuple[DataFrame, int]:
    """(run_id, last_page): the highest page number kept, for capped runs only, with the row bound."""
    caps, n_caps, max_cap = checked_caps(runs)
    if max_cap is None:
        return caps.select("run_id", F.lit(None).cast("bigint").alias("last_page")).where("false"), 0
    kept = _capped_pages(pages.select(*PAGE_KEY).distinct(), caps, n_caps, max_cap)
    return kept.groupBy("run_id").agg(F.max("page_no").alias("last_page")), n_caps


def apply_page_cap(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Landed page rows under their run's cap.

    The cap becomes a per-run page-number bound joined from a one-row-per-run
    table, so the page bodies are filtered in place and never shuffled.
    """
    limits, n = page_limits(pages, runs)
    # at most one row per capped run, so the bound is the number of caps
    return (join_small(pages, limits, "run_id", "left", rows=n)
            .where(F.col("last_page").isNull() | (F.col("page_no") <= F.col("last_page")))
            .drop("last_page"))


# DuckDB SQL stating the page cap: the max(N, 1) smallest distinct page numbers of
# a run whose cap is all ASCII digits N; every page of any other run.
SCAN_PAGE_CAP_SQL = """
WITH p AS (SELECT DISTINCT run_id, page_no FROM study_pages),
c AS (SELECT run_id, greatest(TRY_CAST(max_pages AS BIGINT), 1) AS cap FROM ingest_runs
      WHERE regexp_full_match(max_pages, '[0-9]+')),
r AS (SELECT p.*, c.cap, row_number() OVER (PARTITION BY p.run_id ORDER BY p.page_no) AS rn
      FROM p LEFT JOIN c USING (run_id))
SELECT run_id, page_no FROM r WHERE cap IS NULL OR rn <= cap
"""
