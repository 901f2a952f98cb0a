"""DuckDB SQL for the explorer filters, panels, facets and saved views.

Each constant states, independently of the Spark code, what the job of the same
name returns; the tests run both over the same Parquet tables and compare.
"""

from __future__ import annotations

from ..functions.text import UNICODE_WHITESPACE
from .marts import full_date_sql
from .upsert import STUDY_TABLE_SQL

_T = STUDY_TABLE_SQL.format(where="")

# T with the parsed start date, status and type labels and the country token list.
_STUDIES = f"""
SELECT t.*, {full_date_sql('start_date')} AS d,
       lower(coalesce(overall_status, 'unknown')) AS label,
       coalesce(study_type, 'Unknown') AS type_label,
       list_filter(list_transform(regexp_split_to_array(coalesce(location_country, ''), '\\s*[|,]\\s*|;\\s*'),
                                  lambda x: trim(x, ' ')), lambda x: x <> '') AS tokens
FROM ({_T}) t
"""


def _window(start: str, end: str) -> str:
    return f"d IS NOT NULL AND d BETWEEN DATE '{start}' AND DATE '{end}'"


_REPORT = _window("2021-01-01", "2024-01-01")

FILTER_MONTH_WINDOW_SQL = f"SELECT nct_id FROM ({_STUDIES}) WHERE {_REPORT}"

FILTER_DEFAULT_WINDOW_SQL = f"SELECT nct_id FROM ({_STUDIES}) WHERE {_window('2021-02-01', '2024-02-01')}"

_SEARCH = ("(lower(coalesce(brief_title, '')) LIKE '{p}' ESCAPE '\\' "
           "OR lower(coalesce(condition, '')) LIKE '{p}' ESCAPE '\\')")

FILTER_TEXT_SEARCH_SQL = f"SELECT nct_id FROM ({_STUDIES}) WHERE {_SEARCH.format(p='%lung_cancer%')}"

FILTER_COUNTRY_EXISTS_SQL = f"""
SELECT nct_id FROM ({_STUDIES}) WHERE len(list_filter(tokens, lambda x: x IN ('Portugal', 'Korea'))) > 0
"""

FILTER_COMBINED_SQL = f"""
SELECT nct_id FROM ({_STUDIES})
WHERE {_REPORT} AND label IN ('recruiting', 'completed') AND type_label IN ('INTERVENTIONAL', 'Unknown')
  AND len(list_filter(tokens, lambda x: x IN ('Spain', 'France'))) > 0 AND {_SEARCH.format(p='%cancer%')}
"""

_W = f"SELECT * FROM ({_STUDIES}) WHERE {_REPORT}"

EXPLORE_MONTHLY_SQL = f"""
SELECT CAST(date_trunc('month', d) AS DATE) AS month, CAST(count(*) AS INTEGER) AS trials_started
FROM ({_W}) GROUP BY 1
"""

EXPLORE_STATUS_SQL = f"SELECT label AS overall_status, CAST(count(*) AS INTEGER) AS n FROM ({_W}) GROUP BY 1"

EXPLORE_MONTH_STATUS_SQL = f"""
SELECT CAST(date_trunc('month', d) AS DATE) AS month, label AS overall_status,
       CAST(count(*) AS INTEGER) AS trials_started
FROM ({_W}) GROUP BY 1, 2
"""

EXPLORE_MONTH_STATUS_PIVOT_SQL = f"""
SELECT CAST(date_trunc('month', d) AS DATE) AS month,
       CAST(count(*) FILTER (WHERE label = 'active_not_recruiting') AS INTEGER) AS active_not_recruiting,
       CAST(count(*) FILTER (WHERE label = 'completed') AS INTEGER) AS completed,
       CAST(count(*) FILTER (WHERE label = 'not_yet_recruiting') AS INTEGER) AS not_yet_recruiting,
       CAST(count(*) FILTER (WHERE label = 'recruiting') AS INTEGER) AS recruiting,
       CAST(count(*) FILTER (WHERE label = 'terminated') AS INTEGER) AS terminated,
       CAST(count(*) FILTER (WHERE label = 'withdrawn') AS INTEGER) AS withdrawn
FROM ({_W})
WHERE label IN ('active_not_recruiting', 'completed', 'not_yet_recruiting', 'recruiting', 'terminated', 'withdrawn')
GROUP BY 1
"""

EXPLORE_TOP_COUNTRIES_SQL = f"""
WITH s AS (SELECT * FROM ({_W}) WHERE len(list_filter(tokens, lambda x: x = 'Portugal')) > 0),
c AS (SELECT unnest(tokens) AS country FROM s)
SELECT country, CAST(count(*) AS INTEGER) AS n FROM c GROUP BY country
ORDER BY n DESC, country LIMIT 20
"""

EXPLORE_RECENT_LISTING_SQL = f"""
SELECT nct_id, brief_title, label AS overall_status, type_label AS study_type, start_date, location_country
FROM ({_W})
ORDER BY coalesce(start_date, last_update_post_date) DESC NULLS LAST, nct_id LIMIT 500
"""

EXPLORE_LAST_MONTHS_SQL = f"""
SELECT * FROM ({EXPLORE_MONTHLY_SQL}) ORDER BY month DESC LIMIT 24
"""

# Blank means empty after stripping every Unicode whitespace character.
_NOT_BLANK = "trim({c}, '" + UNICODE_WHITESPACE + "') <> ''"

FACET_STATUSES_SQL = f"""
SELECT DISTINCT lower(overall_status) AS s FROM ({_T})
WHERE overall_status IS NOT NULL AND {_NOT_BLANK.format(c='overall_status')}
"""

FACET_STUDY_TYPES_SQL = f"""
SELECT DISTINCT coalesce(study_type, 'Unknown') AS t FROM ({_T})
WHERE {_NOT_BLANK.format(c="coalesce(study_type, 'Unknown')")}
"""

FACET_COUNTRIES_SQL = f"""
WITH c AS (SELECT unnest(tokens) AS country FROM ({_STUDIES}))
SELECT country AS c FROM (SELECT country, count(*) AS n FROM c GROUP BY country ORDER BY n DESC, country LIMIT 50)
"""

EXPLORE_DEFAULT_VIEW_SQL = f"""
WITH facet_s AS ({FACET_STATUSES_SQL}), facet_t AS ({FACET_STUDY_TYPES_SQL})
SELECT label AS overall_status, CAST(count(*) AS INTEGER) AS n FROM ({_W})
WHERE label IN (SELECT s FROM facet_s) AND type_label IN (SELECT t FROM facet_t)
GROUP BY 1
"""

# Saved views: every view against every dated study, written plainly.
_VIEW_MATCH = f"""
WITH v AS (
  SELECT filter_id, CAST(date_trunc('month', start_month) AS DATE) AS lo,
         CAST(date_trunc('month', end_month) AS DATE) AS hi,
         len(statuses) = 0 AS any_s, list_filter(statuses, lambda x: trim(x) <> '') AS ss,
         len(study_types) = 0 AS any_t, list_filter(study_types, lambda x: trim(x) <> '') AS ts,
         len(countries) = 0 AS any_c, list_filter(countries, lambda x: trim(x) <> '') AS cs,
         CASE WHEN trim(coalesce(search, '')) <> '' THEN '%' || regexp_replace(lower(trim(search)),
              '\\\\([^_%\\\\])', '\\1', 'g') || '%' END AS p
  FROM saved_filters),
s AS (SELECT * FROM ({_STUDIES}) WHERE d IS NOT NULL)
SELECT v.filter_id, s.* FROM v JOIN s ON s.d BETWEEN v.lo AND v.hi
WHERE (any_s OR list_contains(ss, s.label)) AND (any_t OR list_contains(ts, s.type_label))
  AND (any_c OR len(list_filter(s.tokens, lambda x: list_contains(cs, x))) > 0)
  AND (p IS NULL OR lower(coalesce(s.brief_title, '')) LIKE p ESCAPE '\\'
       OR lower(coalesce(s.condition, '')) LIKE p ESCAPE '\\')
"""

SAVED_VIEW_MONTHLY_SQL = f"""
SELECT filter_id, CAST(date_trunc('month', d) AS DATE) AS month, CAST(count(*) AS INTEGER) AS trials_started
FROM ({_VIEW_MATCH}) GROUP BY 1, 2
"""

SAVED_VIEW_STATUS_SQL = f"""
SELECT filter_id, label AS overall_status, CAST(count(*) AS INTEGER) AS n FROM ({_VIEW_MATCH}) GROUP BY 1, 2
"""

SAVED_VIEW_TOP_COUNTRIES_SQL = f"""
WITH c AS (SELECT filter_id, unnest(tokens) AS country FROM ({_VIEW_MATCH})),
n AS (SELECT filter_id, country, CAST(count(*) AS INTEGER) AS n FROM c GROUP BY 1, 2)
SELECT filter_id, country, n FROM (
  SELECT *, row_number() OVER (PARTITION BY filter_id ORDER BY n DESC, country) AS r FROM n) WHERE r <= 20
"""

SAVED_VIEW_LISTING_SQL = f"""
SELECT filter_id, nct_id, CAST(position AS INTEGER) AS position FROM (
  SELECT filter_id, nct_id, row_number() OVER (PARTITION BY filter_id
         ORDER BY coalesce(start_date, last_update_post_date) DESC NULLS LAST, nct_id) AS position
  FROM ({_VIEW_MATCH})) WHERE position <= 500
"""

EXPORT_LISTING_CSV_SQL = f"""
SELECT NULLIF(nct_id, '') AS nct_id, NULLIF(brief_title, '') AS brief_title,
       NULLIF(overall_status, '') AS overall_status, NULLIF(study_type, '') AS study_type,
       NULLIF(start_date, '') AS start_date, NULLIF(location_country, '') AS location_country
FROM ({EXPLORE_RECENT_LISTING_SQL})
"""
