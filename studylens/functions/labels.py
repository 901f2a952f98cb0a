"""Display labels used by marts and explorer panels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import UNICODE_WHITESPACE, blank_to_null, col_of, strip_unicode


def status_label(c: Column | str = "overall_status") -> Column:
    """NULL becomes 'unknown', then Unicode lower-case; surrounding spaces are kept."""
    return F.lower(F.coalesce(col_of(c), F.lit("unknown")))


def type_label(c: Column | str = "study_type") -> Column:
    """NULL becomes 'Unknown'; case is kept."""
    return F.coalesce(col_of(c), F.lit("Unknown"))


def condition_text(c: Column | str = "condition") -> Column:
    """Lower-cased condition text, NULL as ''."""
    return F.lower(F.coalesce(col_of(c), F.lit("")))


def code_label(c: Column | str) -> Column:
    """An upper-case code with '_' for inner whitespace: ' Not yet  recruiting' is 'NOT_YET_RECRUITING'; blank is NULL."""
    return blank_to_null(F.upper(F.regexp_replace(strip_unicode(c), f"[{UNICODE_WHITESPACE}]+", "_")))
