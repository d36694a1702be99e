"""Readers and sinks."""

from cohortflow.sources.tables import read_table, TABLE_SCHEMAS
from cohortflow.sources.files import (
    read_delimited,
    read_csv_inferred,
    read_json,
    read_jdbc,
    write_csv,
    write_json,
    write_keyed_text,
    sql_over_views,
)

__all__ = [
    "read_table",
    "TABLE_SCHEMAS",
    "read_delimited",
    "read_csv_inferred",
    "read_json",
    "read_jdbc",
    "write_csv",
    "write_json",
    "write_keyed_text",
    "sql_over_views",
]
