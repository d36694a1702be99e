"""Projection, filtering, joins, ordering and set operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(
    df: DataFrame,
    keep: list[str] | None = None,
    drop: list[str] | None = None,
    rename: dict[str, str] | None = None,
    casts: dict[str, str] | None = None,
    literals: dict[str, object] | None = None,
) -> DataFrame:
    """Select, drop, rename and cast columns, and add literal columns. Casts that fail give null."""
    out = df.select(*keep) if keep else df
    if drop:
        out = out.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(rename)
    if casts:
        out = out.withColumns({c: F.col(c).try_cast(t) for c, t in casts.items()})
    if literals:
        out = out.withColumns({c: F.lit(v) for c, v in literals.items()})
    return out


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Keep rows satisfying a Column predicate or a SQL predicate string."""
    return df.where(F.expr(predicate) if isinstance(predicate, str) else predicate)


def drop_incomplete(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``cols`` (all columns by default)."""
    return df.dropna(how="any", subset=cols)


def drop_categories(df: DataFrame, exclude: dict[str, list[str]]) -> DataFrame:
    """Remove rows whose column holds one of the listed values; nulls are kept."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isNull() | ~F.col(c).isin(vals) for c, vals in exclude.items()])
    return df.where(cond)


def join_patient_halves(demo: DataFrame, health: DataFrame) -> DataFrame:
    """Inner join of two halves of one table on ``id``; repeated identical health rows count once.

    The de-duplication hash-partitions the health half by ``id``, and the join reuses that
    partitioning, so the health side is shuffled once.
    """
    return demo.join(health.dropDuplicates(["id"]), "id", "inner")


def join_group_totals(df: DataFrame, count_col: str, within: list[str], out: str = "total") -> DataFrame:
    """Attach each group's total of ``count_col`` by aggregating and joining back."""
    totals = df.groupBy(*within).agg(F.sum(count_col).alias(out))
    return df.join(totals, within, "inner")


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Put the columns of a one-row aggregate, such as ``df.agg(...)``, on every row (a broadcast of one row)."""
    return df.crossJoin(F.broadcast(one_row))


def keep_matching(df: DataFrame, keys_df: DataFrame, on: list[str] | str) -> DataFrame:
    """Semi-join: keep rows whose key occurs in ``keys_df``."""
    return df.join(keys_df, on, "left_semi")


def lookup(df: DataFrame, dictionary: DataFrame, on: list[str] | str, how: str = "left") -> DataFrame:
    """Translate keys through a dictionary table; the planner broadcasts it when it is small."""
    return df.join(dictionary, on, how)


def sort_rows(df: DataFrame, order: list[Column]) -> DataFrame:
    """Rows in the given order (a range-partitioned global sort)."""
    return df.orderBy(*order)


def first_rows(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows in a stated order (an order is required so the result repeats)."""
    return df.orderBy(*order).limit(n)


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """Global top-k; planned as a per-partition top-k followed by a final merge."""
    return df.orderBy(*order).limit(k)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def distinct_rows(df: DataFrame, cols: list[str] | None = None, representative_by: str | None = None) -> DataFrame:
    """Distinct keys, or with ``representative_by`` one whole row per key: the one with the
    smallest value of that column."""
    if representative_by is None:
        return (df.select(*cols) if cols else df).distinct()
    others = [c for c in df.columns if c not in cols and c != representative_by]
    picked = df.groupBy(*cols).agg(F.min(F.struct(representative_by, *others)).alias("_r"))
    return picked.select(*cols, *[F.col(f"_r.{c}").alias(c) for c in [representative_by, *others]])


def to_wide(long: DataFrame, rows: list[str], col: str, value: str, values: list) -> DataFrame:
    """Pivot ``value`` into one column per listed value of ``col``, zero-filled.

    The values are given explicitly, so Spark does not run an extra job to discover them and
    the output columns are fixed.
    """
    wide = long.groupBy(*rows).pivot(col, values).agg(F.sum(value))
    return wide.fillna(0, subset=[str(v) for v in values])
