"""Column-level building blocks: text, dates, labels, tokens and document fields."""

from .conditions import TERM_SEPARATOR, condition_terms
from .countries import COUNTRY_SEPARATOR, country_tokens, is_placeholder
from .dates import FULL_DATE, date_class, month_start, parse_full_date
from .labels import condition_text, status_label, type_label
from .text import (UNICODE_WHITESPACE, blank_to_null, is_blank, like_pattern,
                   like_pattern_literal, strip_unicode, trim_spaces)

__all__ = [
    "COUNTRY_SEPARATOR", "FULL_DATE", "TERM_SEPARATOR", "UNICODE_WHITESPACE",
    "blank_to_null", "condition_terms", "condition_text", "country_tokens", "date_class",
    "is_blank", "is_placeholder", "like_pattern", "like_pattern_literal", "month_start",
    "parse_full_date", "status_label", "strip_unicode", "trim_spaces", "type_label",
]
