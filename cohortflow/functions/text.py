"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of text fields: space, tab, newline, carriage return,
# vertical tab and form feed.
WHITESPACE = " \t\n\r\u000b\u000c"


def clean_text(c: Column | str) -> Column:
    """Trim outer white space; a value that is empty after trimming becomes null. Case and accents are kept."""
    col = F.col(c) if isinstance(c, str) else c
    trimmed = F.trim(col, F.lit(WHITESPACE))
    return F.nullif(trimmed, F.lit(""))


def contains_term(c: Column | str, term: str) -> Column:
    """Case-insensitive containment of a trimmed search term in a trimmed value."""
    col = F.col(c) if isinstance(c, str) else c
    needle = F.lower(F.trim(F.lit(term), F.lit(WHITESPACE)))
    return F.lower(F.trim(col, F.lit(WHITESPACE))).contains(needle)
