"""Per-group winners and shares.

These operators are meant to run on *aggregated* rows (one row per group member), where a
window partitioned by the group key is small. ``latest_per_group`` is the variant for raw
rows: it aggregates them with map-side partial aggregation first, so a group holding a third of
all rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(df: DataFrame, keys: list[str], order: list[Column], ties: bool = False) -> DataFrame:
    """Rows ranked first within each group of ``keys`` by ``order``.

    ``ties=True`` keeps every row tied for first (``rank``); otherwise exactly one row per
    group is kept (``row_number``), so ``order`` should end with a tie-breaker. Spark inserts a
    partial group limit before the shuffle for this filter, so only candidate winners move.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranker = F.rank() if ties else F.row_number()
    return df.withColumn("_rank", ranker.over(w)).where(F.col("_rank") == 1).drop("_rank")


def between_extremes(df: DataFrame, keys: list[str], col: str) -> DataFrame:
    """Rows whose ``col`` lies strictly between the minimum and maximum of their group."""
    w = Window.partitionBy(*keys)
    return (
        df.withColumn("_lo", F.min(col).over(w))
        .withColumn("_hi", F.max(col).over(w))
        .where((F.col(col) > F.col("_lo")) & (F.col(col) < F.col("_hi")))
        .drop("_lo", "_hi")
    )


def share_within(df: DataFrame, count_col: str, within: list[str], out: str = "pct", scale: float = 100.0) -> DataFrame:
    """Each count as ``scale * count / total`` of its group of ``within`` (the whole table when empty)."""
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    total = F.sum(count_col).over(w)
    return df.withColumn(out, F.lit(scale) * F.col(count_col) / total)


def latest_per_group(df: DataFrame, keys: list[str], ts: str, name: str) -> DataFrame:
    """For each group, the ``name`` with the latest ``ts``; equal times go to the smallest name.

    The rows are read once: a hash aggregate takes the latest time per group and name, and the
    winner is picked from its result. Rows with a null time never win, and rows with a null key
    or name are left out.
    """
    present = F.col(ts).isNotNull() & F.col(name).isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    latest = df.where(present).groupBy(*keys, name).agg(F.max(ts).alias(ts))
    return top_per_group(latest, keys, [F.col(ts).desc(), F.col(name).asc()])
