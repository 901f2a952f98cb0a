"""Country tokens of the pipe-joined ``location_country`` text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import UNICODE_WHITESPACE, col_of, strip_unicode, trim_spaces

# Token separator of every country panel: a pipe or comma with any surrounding
# whitespace, or a semicolon with trailing whitespace.  Commas split too, so
# 'Korea, Republic of' yields 'Korea' and 'Republic of'.
COUNTRY_SEPARATOR = r"\s*[|,]\s*|;\s*"


def country_tokens(c: Column | str = "location_country", separator: str = COUNTRY_SEPARATOR) -> Column:
    """Array of tokens: split, trimmed of spaces, empty pieces dropped, case and repeats kept."""
    parts = F.split(F.coalesce(col_of(c), F.lit("")), separator)
    return F.filter(F.transform(parts, trim_spaces), lambda t: t != F.lit(""))


def is_placeholder(token: Column | str) -> Column:
    """The 'none' placeholder in any case."""
    return F.lower(col_of(token)) == F.lit("none")


def country_names(c: Column | str = "location_country") -> Column:
    """Array of country names, spelled as they are, without surrounding whitespace.

    Parts between '|' or ';' are split at commas, but a piece that ends in the word 'of'
    belongs to the piece before it: 'Korea, Republic of' is one name, 'France, Spain' two.
    """
    ends_in_of = rf"(?i)(^|[{UNICODE_WHITESPACE}])of\z"

    def joined(names: Column, piece: Column) -> Column:
        longer = F.concat_ws(", ", F.element_at(names, -1), piece)
        return F.when((F.size(names) > 0) & piece.rlike(ends_in_of),
                      F.concat(F.slice(names, F.lit(1), F.size(names) - 1), F.array(longer))).otherwise(F.concat(names, F.array(piece)))

    def of_part(part: Column) -> Column:
        pieces = F.filter(F.transform(F.split(part, ","), strip_unicode), lambda piece: piece != F.lit(""))
        return F.aggregate(pieces, F.array().cast("array<string>"), joined)

    return F.flatten(F.transform(F.split(col_of(c), "[|;]"), of_part))
