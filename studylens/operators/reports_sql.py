"""DuckDB SQL for the quality, history, condition and country reports.

Each constant states plainly what the job of the same name returns; the tests
run it over the same Parquet tables as the Spark job and compare the rows.
"""

from __future__ import annotations

from ..functions.text import UNICODE_WHITESPACE
from .marts import STAGING_MODEL_SQL, full_date_sql
from .upsert import CLEANED_AND_ACCEPTED_SQL, study_table_sql

_T = study_table_sql()
_CA = CLEANED_AND_ACCEPTED_SQL.format(where="")
_WS = UNICODE_WHITESPACE

# Accepted rows in apply order with the previous row's status label per key.
_HISTORY = f"""
WITH {_CA},
h AS (
  SELECT c.*, lower(coalesce(overall_status, 'unknown')) AS label,
         row_number() OVER (PARTITION BY nct_id ORDER BY loaded_at, run_id) AS seq,
         lag(lower(coalesce(overall_status, 'unknown'))) OVER (PARTITION BY nct_id ORDER BY loaded_at, run_id) AS prev_label,
         lag(condition) OVER w AS p1, lag(brief_title) OVER w AS p2, lag(overall_status) OVER w AS p3,
         lag(study_type) OVER w AS p4, lag(start_date) OVER w AS p5, lag(location_country) OVER w AS p6,
         lag(last_update_post_date) OVER w AS p7
  FROM cleaned c WHERE run_id IN (SELECT run_id FROM accepted)
  WINDOW w AS (PARTITION BY nct_id ORDER BY loaded_at, run_id))
"""

LATEST_PER_KEY_SQL = """
SELECT nct_id, condition, brief_title, overall_status, study_type, start_date, location_country,
       last_update_post_date, loaded_at AS _loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY nct_id ORDER BY loaded_at DESC, run_id DESC, row_no DESC) AS rn
  FROM study_loads WHERE nct_id IS NOT NULL) WHERE rn = 1
"""

SNAPSHOT_AS_OF_SQL = study_table_sql("2023-09-30 23:59:59.999999+00")

RUN_LOAD_SUMMARY_SQL = f"""
{_HISTORY},
per_run AS (
  SELECT run_id, count(*) FILTER (WHERE seq = 1) AS ins,
         count(*) FILTER (WHERE seq > 1 AND (p1 IS DISTINCT FROM condition OR p2 IS DISTINCT FROM brief_title
            OR p3 IS DISTINCT FROM overall_status OR p4 IS DISTINCT FROM study_type
            OR p5 IS DISTINCT FROM start_date OR p6 IS DISTINCT FROM location_country
            OR p7 IS DISTINCT FROM last_update_post_date)) AS upd
  FROM h GROUP BY run_id),
n_per_run AS (SELECT run_id, count(*) AS n FROM h GROUP BY run_id)
SELECT v.run_id, v.accepted, v.n_rows,
       CASE WHEN v.accepted THEN coalesce(p.ins, 0) ELSE 0 END AS n_inserted,
       CASE WHEN v.accepted THEN coalesce(p.upd, 0) ELSE 0 END AS n_updated,
       CASE WHEN v.accepted THEN coalesce(n.n - p.ins - p.upd, 0) ELSE 0 END AS n_unchanged
FROM verdicts v LEFT JOIN per_run p USING (run_id) LEFT JOIN n_per_run n USING (run_id)
"""

LOAD_CHANGE_LOG_SQL = f"""
{_HISTORY}
SELECT run_id, loaded_at, nct_id, CASE WHEN seq = 1 THEN 'inserted' ELSE 'updated' END AS change FROM h
WHERE seq = 1 OR p1 IS DISTINCT FROM condition OR p2 IS DISTINCT FROM brief_title
   OR p3 IS DISTINCT FROM overall_status OR p4 IS DISTINCT FROM study_type OR p5 IS DISTINCT FROM start_date
   OR p6 IS DISTINCT FROM location_country OR p7 IS DISTINCT FROM last_update_post_date
"""

STUDY_VERSIONS_SQL = f"""
{_HISTORY}
SELECT nct_id, CAST(row_number() OVER v AS INTEGER) AS version_no, condition, brief_title, overall_status, study_type,
       start_date, location_country, last_update_post_date, loaded_at AS valid_from, lead(loaded_at) OVER v AS valid_to
FROM h
WHERE seq = 1 OR p1 IS DISTINCT FROM condition OR p2 IS DISTINCT FROM brief_title
   OR p3 IS DISTINCT FROM overall_status OR p4 IS DISTINCT FROM study_type OR p5 IS DISTINCT FROM start_date
   OR p6 IS DISTINCT FROM location_country OR p7 IS DISTINCT FROM last_update_post_date
WINDOW v AS (PARTITION BY nct_id ORDER BY loaded_at, run_id)
"""

STATUS_TRANSITIONS_SQL = f"""
{_HISTORY}
SELECT prev_label AS from_status, label AS to_status, count(*) AS n FROM h
WHERE seq > 1 AND prev_label <> label GROUP BY 1, 2
"""

STUDY_LOAD_HISTORY_SQL = f"""
{_HISTORY}
SELECT nct_id, count(*) AS n_loads, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(*) FILTER (WHERE seq > 1 AND prev_label <> label) AS n_status_changes
FROM h GROUP BY nct_id
"""

CHANGED_STUDIES_SQL = f"""
WITH a AS ({study_table_sql("2023-06-30 23:59:59.999999+00")}),
b AS ({study_table_sql("2023-12-31 23:59:59.999999+00")})
SELECT b.nct_id, CASE WHEN a.nct_id IS NULL THEN 'inserted' ELSE 'updated' END AS change
FROM b LEFT JOIN a ON a.nct_id = b.nct_id
WHERE a.nct_id IS NULL OR a.condition IS DISTINCT FROM b.condition OR a.brief_title IS DISTINCT FROM b.brief_title
   OR a.overall_status IS DISTINCT FROM b.overall_status OR a.study_type IS DISTINCT FROM b.study_type
   OR a.start_date IS DISTINCT FROM b.start_date OR a.location_country IS DISTINCT FROM b.location_country
   OR a.last_update_post_date IS DISTINCT FROM b.last_update_post_date
"""

LATE_LANDINGS_SQL = """
WITH r AS (SELECT run_id, min(loaded_at) AS loaded_at, count(*) AS n_rows FROM study_loads GROUP BY run_id)
SELECT r.run_id, r.loaded_at, r.n_rows, count(*) AS n_overtaken
FROM r JOIN r o ON o.run_id > r.run_id AND o.loaded_at < r.loaded_at
GROUP BY 1, 2, 3
"""

CHECK_UNIQUE_SQL = f"""
SELECT 'loads' AS source, nct_id, count(*) AS n_records FROM study_loads WHERE nct_id IS NOT NULL
GROUP BY nct_id HAVING count(*) > 1
UNION ALL
SELECT 'table' AS source, nct_id, count(*) AS n_records FROM ({_T}) WHERE nct_id IS NOT NULL
GROUP BY nct_id HAVING count(*) > 1
"""

DATE_FORMAT_PROFILE_SQL = f"""
SELECT CASE WHEN start_date IS NULL THEN 'missing'
            WHEN {full_date_sql('start_date')} IS NOT NULL THEN 'full'
            WHEN regexp_full_match(start_date, '[0-9]{{4}}-[0-9]{{2}}') THEN 'month'
            WHEN regexp_full_match(start_date, '[0-9]{{4}}') THEN 'year'
            ELSE 'other' END AS date_class, count(*) AS n
FROM ({_T}) GROUP BY 1
"""


def _profile_column(c: str, is_date: bool) -> str:
    bad = (f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> '' AND {full_date_sql(c)} IS NULL)"
           if is_date else "0")
    return f"""
SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null,
       count(*) FILTER (WHERE {c} = '') AS n_blank,
       count(*) FILTER (WHERE {c} <> '' AND trim({c}, '{_WS}') <> {c}) AS n_padded,
       {bad} AS n_bad_date, count(DISTINCT {c}) AS n_distinct
FROM study_loads"""


DATA_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    _profile_column(c, c in ("start_date", "last_update_post_date"))
    for c in ["nct_id", "condition", "brief_title", "overall_status", "study_type", "start_date",
              "location_country", "last_update_post_date"])

CHECK_BATCH_KEYS_LOADS_SQL = """
SELECT 'loads' AS source, run_id, nct_id, CAST(count(*) AS INTEGER) AS n FROM study_loads
GROUP BY run_id, nct_id HAVING nct_id IS NULL OR count(*) > 1
"""

_TERMS = f"""
SELECT nct_id, list_distinct(list_filter(list_transform(string_split(condition, '; '),
         lambda x: lower(trim(x, '{_WS}'))), lambda x: x <> '')) AS terms
FROM ({_T}) WHERE condition IS NOT NULL
"""

CONDITION_TERM_COUNTS_SQL = f"""
SELECT term, count(*) AS n_studies FROM (SELECT unnest(terms) AS term FROM ({_TERMS})) GROUP BY term
"""

CONDITION_COOCCURRENCE_SQL = f"""
WITH p AS (SELECT nct_id, unnest(terms) AS term FROM ({_TERMS}))
SELECT a.term AS term_a, b.term AS term_b, count(*) AS n_studies
FROM p a JOIN p b ON a.nct_id = b.nct_id AND a.term < b.term GROUP BY 1, 2
"""

KEYWORD_MONTHLY_TRENDS_SQL = f"""
WITH s AS ({STAGING_MODEL_SQL}),
k AS (SELECT unnest(['cancer', 'leukemia', 'lymphoma', 'melanoma', 'sarcoma']) AS keyword)
SELECT keyword, CAST(date_trunc('month', start_date) AS DATE) AS month, count(*) AS trials_started
FROM s JOIN k ON contains(s.condition, k.keyword) WHERE start_date IS NOT NULL GROUP BY 1, 2
"""

_TOKENS = f"""
SELECT nct_id, lower(coalesce(overall_status, 'unknown')) AS label, {full_date_sql('start_date')} AS d,
       list_filter(list_transform(regexp_split_to_array(coalesce(location_country, ''), '\\s*[|,]\\s*|;\\s*'),
                                  lambda x: trim(x, ' ')), lambda x: x <> '') AS tokens
FROM ({_T})
"""

COUNTRY_STATUS_MATRIX_SQL = f"""
SELECT country, label AS overall_status, CAST(count(*) AS INTEGER) AS n
FROM (SELECT label, unnest(tokens) AS country FROM ({_TOKENS})) WHERE lower(country) <> 'none' GROUP BY 1, 2
"""

COUNTRY_MONTH_STARTS_SQL = f"""
SELECT CAST(date_trunc('month', d) AS DATE) AS month, country, count(DISTINCT nct_id) AS trials_started
FROM (SELECT nct_id, d, unnest(tokens) AS country FROM ({_TOKENS}) WHERE d IS NOT NULL)
WHERE lower(country) <> 'none' GROUP BY 1, 2
"""

# Exact answers for the approximate jobs; the estimates must fall within their
# stated error of these.
APPROX_DISTINCT_STUDIES_BY_COUNTRY_SQL = f"""
SELECT country, CAST(count(DISTINCT nct_id) AS DOUBLE) AS n_studies_est FROM (
  SELECT nct_id, unnest(list_filter(list_transform(
           regexp_split_to_array(coalesce(location_country, ''), '\\s*[|,]\\s*|;\\s*'),
           lambda x: trim(x, ' ')), lambda x: x <> '')) AS country
  FROM study_loads WHERE nct_id IS NOT NULL)
WHERE lower(country) <> 'none' GROUP BY country
"""

APPROX_TOP_CONDITIONS_SQL = f"""
SELECT term, CAST(count(*) AS DOUBLE) AS n_est FROM (
  SELECT unnest(list_filter(list_transform(string_split(condition, '; '), lambda x: lower(trim(x, '{_WS}'))),
                            lambda x: x <> '')) AS term
  FROM study_loads WHERE condition IS NOT NULL)
GROUP BY term ORDER BY n_est DESC, term LIMIT 20
"""

START_LAG_EXACT_SQL = f"""
SELECT lower(coalesce(overall_status, 'unknown')) AS overall_status,
       list_sort(list({full_date_sql('last_update_post_date')} - {full_date_sql('start_date')})) AS lags
FROM ({_T})
WHERE {full_date_sql('start_date')} IS NOT NULL AND {full_date_sql('last_update_post_date')} IS NOT NULL
GROUP BY 1
"""

REJECTED_BATCHES_SQL = f"""
WITH {_CA},
k AS (SELECT run_id, nct_id, count(*) AS n FROM cleaned GROUP BY run_id, nct_id),
r AS (SELECT run_id, sum(n) AS n_rows, coalesce(sum(n) FILTER (WHERE nct_id IS NULL), 0) AS n_null_key,
             count(*) FILTER (WHERE nct_id IS NOT NULL AND n > 1) AS n_dup_keys FROM k GROUP BY run_id)
SELECT run_id, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_null_key AS BIGINT) AS n_null_key,
       CAST(n_dup_keys AS BIGINT) AS n_dup_keys,
       CASE WHEN n_null_key > 0 THEN 'null key' ELSE 'repeated key' END AS reason
FROM r WHERE n_null_key > 0 OR n_dup_keys > 0
"""

COUNTRY_NAME_VARIANTS_SQL = f"""
WITH c AS (SELECT country, count(*) AS n FROM (SELECT unnest(tokens) AS country FROM ({_TOKENS}))
           WHERE lower(country) <> 'none' GROUP BY country),
k AS (SELECT lower(trim(country, '{_WS}')) AS normalised, country, n FROM c)
SELECT normalised, country, n FROM k
WHERE normalised IN (SELECT normalised FROM k GROUP BY normalised HAVING count(*) > 1)
"""
