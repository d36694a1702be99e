"""The raw text export of a shop system, read into typed sales.

A line holds twelve comma-separated fields. Names may be quoted and hold commas, prices may hold
thousands commas, and times have two-digit years. Lines that can't be read as a sale are set aside
with a reason, so nothing is lost silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.text import clean_text

FIELDS = (
    "transaction_ts", "product", "price", "payment_type", "name", "city", "state", "country",
    "account_created", "last_login", "latitude", "longitude",
)
TIMES = ("transaction_ts", "account_created", "last_login")
HEADER_FIELD = "Transaction_date"
# Two-digit years below this belong to the 2000s, the others to the 1900s.
CENTURY_PIVOT = 50
# A 64-bit number, its sign and its thousands commas are shorter.
PRICE_CHARS = 32
_FIELD_END = "\x1f"
_TIME = r"^(\d{1,2})/(\d{1,2})/(\d{2})\s+(\d{1,2}):(\d{2})$"


def short_time(text: Column) -> Column:
    """A time such as ``2/14/21 2:50``, zero-padded or not; null for other text and impossible dates."""
    month, day, year, hour, minute = (F.regexp_extract(text, _TIME, i).try_cast("int") for i in range(1, 6))
    century = F.when(year < CENTURY_PIVOT, 2000).otherwise(1900)
    return F.try_make_timestamp_ntz(century + year, month, day, hour, minute, F.lit(0).cast("decimal(16, 6)"))


def whole_price(text: Column) -> Column:
    """A whole number, with or without thousands commas; null for other text."""
    fits = (F.length(text) <= PRICE_CHARS) & text.rlike(r"^-?(\d+|\d{1,3}(,\d{3})+)$")
    return F.when(fits, F.replace(text, F.lit(","), F.lit("")).try_cast("bigint"))


def degrees(text: Column) -> Column:
    """A decimal number; null for other text."""
    return F.when(text.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)$"), text.try_cast("double"))


def _unquoted(field: Column) -> Column:
    inner = F.replace(F.regexp_extract(field, '(?s)^"(.*)"$', 1), F.lit('""'), F.lit('"'))
    return F.when(field.rlike('(?s)^".*"$'), inner).otherwise(field)


def _fields(line: Column) -> Column:
    """The line cut at every comma that an even number of quotes follows, in one pass over the line."""
    backward = F.reverse(F.split(line, '"', -1))
    outside = F.transform(backward, lambda part, i: F.when(i % 2 == 0, F.translate(part, ",", _FIELD_END)).otherwise(part))
    return F.split(F.array_join(F.reverse(outside), '"'), _FIELD_END, -1)


def parse_export(lines: DataFrame) -> DataFrame:
    """``lines(line_id, line)`` with the typed fields and a ``reason`` that is null for readable sales.

    Blank lines and header lines are dropped. Equal lines each give a row.
    """
    fields = F.transform(_fields(F.col("line")), lambda f: clean_text(_unquoted(clean_text(f))))
    split = lines.where(clean_text("line").isNotNull()).select("line_id", "line", fields.alias("_f"))
    split = split.where(~F.get("_f", 0).eqNullSafe(HEADER_FIELD))
    typed = {}
    for i, name in enumerate(FIELDS):
        text = F.get("_f", i)
        if name in TIMES:
            text = short_time(text)
        elif name == "price":
            text = whole_price(text)
        elif name in ("latitude", "longitude"):
            text = degrees(text)
        typed[name] = text
    reason = (
        F.when(F.size("_f") != len(FIELDS), F.lit("wrong number of fields"))
        .when(F.col("transaction_ts").isNull(), F.lit("no readable transaction time"))
        .when(F.col("price").isNull(), F.lit("no readable price"))
    )
    return split.withColumns(typed).withColumn("reason", reason).drop("_f")


def readable_sales(parsed: DataFrame) -> DataFrame:
    """The typed sales."""
    return parsed.where("reason is null").select("line_id", *FIELDS)


def damaged_lines(parsed: DataFrame) -> DataFrame:
    """The lines set aside, with their text and the reason."""
    return parsed.where("reason is not null").select("line_id", "line", "reason")
