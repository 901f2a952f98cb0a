"""The explorer's filter: month window, status, type, country and free-text search.

A filter is a frozen :class:`FilterSpec` that yields one Spark ``Column``;
inactive parts fold away, and nothing is assembled as SQL text.  Every part is
row-local (the country test is an ``exists`` over the study's own tokens), so
filtering never shuffles.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.countries import country_tokens
from ..functions.dates import parse_full_date
from ..functions.labels import status_label, type_label
from ..functions.text import like_pattern_literal

DEFAULT_WINDOW_MONTHS = 36


def first_of_month(d: _dt.date) -> _dt.date:
    return d.replace(day=1)


def add_months(d: _dt.date, months: int) -> _dt.date:
    m = d.year * 12 + (d.month - 1) + months
    return _dt.date(m // 12, m % 12 + 1, 1)


def default_window(as_of: _dt.date, months: int = DEFAULT_WINDOW_MONTHS) -> tuple[_dt.date, _dt.date]:
    """The explorer's default window: ``months`` back from the first of ``as_of``'s month."""
    end = first_of_month(as_of)
    return add_months(end, -months), end


def clean_selection(values) -> list[str] | None:
    """None for "no filter" (empty selection); else the non-blank items, possibly empty."""
    if not values:
        return None
    return [v for v in values if v is not None and v.strip()]


def window_predicate(start: _dt.date, end: _dt.date, date_col: str = "start_date",
                     whole_end_month: bool = False) -> Column:
    """A full start date between the firsts of the two months, inclusive.

    The end bound is day 1 of the end month, so days 2-31 of that month fall
    outside unless ``whole_end_month`` is set.  Partial or invalid dates never pass.
    """
    d = parse_full_date(date_col)
    lo = first_of_month(start)
    hi = first_of_month(end)
    if whole_end_month:
        return (d >= F.lit(lo)) & (d < F.lit(add_months(hi, 1)))
    return d.between(F.lit(lo), F.lit(hi))


def in_selection(label: Column, values) -> Column | None:
    sel = clean_selection(values)
    if sel is None:
        return None
    return label.isin(sel) if sel else F.lit(False)


def country_predicate(values, tokens: Column | None = None) -> Column | None:
    """Any of the study's tokens equals a selected value exactly (case-sensitive)."""
    sel = clean_selection(values)
    if sel is None:
        return None
    if not sel:
        return F.lit(False)
    tokens = country_tokens("location_country") if tokens is None else tokens
    return F.exists(tokens, lambda t: t.isin(sel))


def search_predicate(term: str | None) -> Column | None:
    """Case-insensitive pattern match on the title or the condition."""
    if term is None:
        return None
    pattern = like_pattern_literal(term)
    if pattern is None:
        return None
    title = F.lower(F.coalesce(F.col("brief_title"), F.lit("")))
    cond = F.lower(F.coalesce(F.col("condition"), F.lit("")))
    return title.like(pattern) | cond.like(pattern)


@dataclass(frozen=True)
class FilterSpec:
    """Explorer selection.  Empty lists disable their filter; a list of blanks matches nothing."""

    start: _dt.date
    end: _dt.date
    statuses: tuple[str, ...] = field(default_factory=tuple)
    study_types: tuple[str, ...] = field(default_factory=tuple)
    countries: tuple[str, ...] = field(default_factory=tuple)
    search: str | None = None
    whole_end_month: bool = False

    @classmethod
    def default(cls, as_of: _dt.date, **kw) -> "FilterSpec":
        start, end = default_window(as_of)
        return cls(start=start, end=end, **kw)

    def predicates(self) -> list[Column]:
        parts = [window_predicate(self.start, self.end, whole_end_month=self.whole_end_month),
                 in_selection(status_label("overall_status"), self.statuses),
                 in_selection(type_label("study_type"), self.study_types),
                 country_predicate(self.countries),
                 search_predicate(self.search)]
        return [p for p in parts if p is not None]

    def column(self) -> Column:
        return reduce(lambda a, b: a & b, self.predicates())

    def apply(self, t: DataFrame) -> DataFrame:
        return t.where(self.column())
