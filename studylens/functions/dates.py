"""Date parsing for study dates stored as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of, strip_unicode

# Exactly four ASCII digits, '-', two digits, '-', two digits over the whole text.
# ``\z`` (not ``$``) so a trailing newline does not slip through; Java's ``\d`` is ASCII.
FULL_DATE = r"^\d{4}-\d{2}-\d{2}\z"
MONTH_ONLY = r"^\d{4}-\d{2}\z"
YEAR_ONLY = r"^\d{4}\z"


def parse_full_date(c: Column | str) -> Column:
    """A date only for full ISO ``yyyy-MM-dd`` text naming a real calendar day, else NULL."""
    c = col_of(c)
    return F.when(c.rlike(FULL_DATE), c.try_cast("date"))


def month_start(d: Column | str) -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(col_of(d), "month")


def date_class(c: Column | str) -> Column:
    """How a date text is written: full, month, year, missing or other."""
    c = col_of(c)
    return (F.when(c.isNull(), F.lit("missing"))
            .when(parse_full_date(c).isNotNull(), F.lit("full"))
            .when(c.rlike(MONTH_ONLY), F.lit("month"))
            .when(c.rlike(YEAR_ONLY), F.lit("year"))
            .otherwise(F.lit("other")))


# A year with or without a month and a day of one or two digits; what follows a 'T' after the day is a time.
PARTIAL_DATE = r"(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})(?:T.*)?)?)?\z"


def parse_partial_date(c: Column | str) -> Column:
    """The date of a day, month or year, whose missing parts count as 1; NULL for other text and days that don't exist."""
    text = strip_unicode(c)
    year, month, day = (F.regexp_extract(text, PARTIAL_DATE, i) for i in (1, 2, 3))
    parts = [F.lpad(F.when(part == "", F.lit("1")).otherwise(part), 2, "0") for part in (month, day)]
    return F.when(year != "", F.concat_ws("-", year, *parts).try_cast("date"))


def date_precision(c: Column | str) -> Column:
    """'day', 'month' or 'year', as a date that :func:`parse_partial_date` accepts is written; else NULL."""
    text = strip_unicode(c)
    written = (F.when(F.regexp_extract(text, PARTIAL_DATE, 3) != "", F.lit("day"))
               .when(F.regexp_extract(text, PARTIAL_DATE, 2) != "", F.lit("month")).otherwise(F.lit("year")))
    return F.when(parse_partial_date(c).isNotNull(), written)
