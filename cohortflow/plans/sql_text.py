"""Shared fragments for the result SQL constants (DuckDB dialect)."""

# DuckDB expression that trims the same white-space characters as
# cohortflow.functions.text.WHITESPACE and turns an empty result into NULL.
WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"


def t(col: str) -> str:
    """DuckDB text of the trimming rule applied to ``col``."""
    return f"nullif(trim({col}, {WS}), '')"
