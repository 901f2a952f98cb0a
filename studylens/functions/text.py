"""String helpers shared by every operator.

All of them return Spark ``Column`` expressions, so they stay inside whole-stage
codegen; none needs a Python UDF.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point that Python's ``str.isspace()`` accepts.  ``str.strip()`` removes
# exactly these, so trimming with this set matches the ingest code's stripping.
UNICODE_WHITESPACE = "".join(ch for ch in map(chr, range(0x110000)) if ch.isspace())


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """'' becomes NULL; whitespace-only text is kept."""
    c = col_of(c)
    return F.when(c != F.lit(""), c)


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (Python ``str.strip()``)."""
    return F.btrim(col_of(c), F.lit(UNICODE_WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True when the text is empty after stripping Unicode whitespace (NULL stays NULL)."""
    return strip_unicode(c) == F.lit("")


def trim_spaces(c: Column | str) -> Column:
    """Trim U+0020 only, as SQL ``trim`` does."""
    return F.btrim(col_of(c), F.lit(" "))


# One LIKE-escape token at a time: an escaped special (kept), a backslash before an
# ordinary character (dropped, the character stays), or a lone trailing backslash
# (doubled, so it matches a literal backslash).
_ESCAPE_TOKEN = r"(?s)(\\[\\_%])|\\([^\\_%])|(\\)\z"


def like_pattern_literal(term: str) -> str:
    """Turn a user search term into a ``LIKE`` pattern, in Python.

    The term is stripped and lower-cased; ``_`` and ``%`` keep their wildcard
    meaning; a backslash before an ordinary character stands for that character
    (Spark's LIKE rejects such an escape, so it is dropped); ``\\_``, ``\\%`` and
    ``\\\\`` stay escapes. Returns None for a blank term, meaning "no search".
    """
    t = term.strip().lower() if term is not None else ""
    if not t:
        return None
    t = re.sub(_ESCAPE_TOKEN.replace(r"\z", r"\Z"),
               lambda m: (m.group(1) or "") + (m.group(2) or "") + (m.group(3) or "") * 2, t)
    return "%" + t + "%"


def like_pattern(term: Column | str) -> Column:
    """Column version of :func:`like_pattern_literal` for terms stored as data.

    Returns NULL when the term is NULL or blank, meaning "no search".
    """
    t = F.regexp_replace(F.lower(strip_unicode(term)), _ESCAPE_TOKEN, "$1$2$3$3")
    return F.when(t != F.lit(""), F.concat(F.lit("%"), t, F.lit("%")))
