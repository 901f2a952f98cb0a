"""Condition terms of the '; '-joined ``condition`` text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of, strip_unicode

TERM_SEPARATOR = "; "


def condition_terms(c: Column | str = "condition") -> Column:
    """Array of normalised terms: split at '; ', stripped, lower-cased, empties dropped.

    NULL text gives NULL (no terms); repeats are kept.
    """
    parts = F.split(col_of(c), TERM_SEPARATOR, -1)
    return F.filter(F.transform(parts, lambda p: F.lower(strip_unicode(p))), lambda t: t != F.lit(""))
