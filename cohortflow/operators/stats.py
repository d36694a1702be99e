"""Profiling and descriptive statistics as DataFrame operators.

Every statistic is a grouped aggregate with map-side partial aggregation. Exact quartiles use
Spark's ``percentile``, whose buffer is a value->count map: its memory grows with the number
of *distinct* values, not rows, which suits bounded-precision measurements (ages, glucose,
BMI). ``approx=True`` switches to ``percentile_approx`` (a fixed-size sketch) for columns
with unbounded distinct values.
"""

from __future__ import annotations

import math
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = [0.25, 0.5, 0.75]
# Rows of (column, value, rank) that fit every executor's memory with ease.
BROADCAST_ROWS = 1_000_000


def _long(df: DataFrame, cols: list[str], by: list[str], name: str = "column", value: str = "value") -> DataFrame:
    """Unpivot ``cols`` (as doubles) into (by..., column, value) rows."""
    wide = df.select(*by, *[F.col(c).cast("double").alias(c) for c in cols])
    return wide.unpivot(by, cols, name, value)


def summary_aggs(value: Column, approx: bool = False, accuracy: int = 10000) -> list[Column]:
    """Aggregates of one numeric column: n, mean, sample std, min, quartiles, max."""
    q = F.percentile_approx(value, QUARTILES, accuracy) if approx else F.percentile(value, QUARTILES)
    return [
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"),
        q.alias("_q"),
        F.max(value).alias("max"),
    ]


def _summary_select(keys: list[str]) -> list[Column]:
    return [
        *[F.col(k) for k in keys],
        "n",
        "mean",
        "std",
        "min",
        F.col("_q")[0].cast("double").alias("q1"),
        F.col("_q")[1].cast("double").alias("median"),
        F.col("_q")[2].cast("double").alias("q3"),
        "max",
    ]


def describe(df: DataFrame, cols: list[str], approx: bool = False) -> DataFrame:
    """One row per column: n, mean, sample std, min, quartiles (linear interpolation), max.

    The columns are unpivoted into (column, value) rows and summarised in one grouped
    aggregate, so the input is scanned once whatever the number of columns.
    """
    long = _long(df, cols, [])
    agg = long.groupBy("column").agg(*summary_aggs(F.col("value"), approx))
    return agg.select(*_summary_select(["column"]))


def describe_by(df: DataFrame, keys: list[str], col: str, approx: bool = False) -> DataFrame:
    """The summary of ``describe`` for one column, per group of ``keys``."""
    agg = df.groupBy(*keys).agg(*summary_aggs(F.col(col).cast("double"), approx))
    return agg.select(*_summary_select(keys))


def null_profile(df: DataFrame, missing: dict[str, Column] | None = None, dtypes: dict[str, str] | None = None) -> DataFrame:
    """Per column: type name, missing count and present count, in one aggregate.

    ``missing`` overrides the missing-value test for a column (for example text that must read
    as a number); ``dtypes`` overrides the reported type name.
    """
    missing = missing or {}
    dtypes = dtypes or {}
    structs = []
    for field in df.schema.fields:
        is_missing = missing.get(field.name, F.col(field.name).isNull())
        structs.append(
            F.struct(
                F.lit(dtypes.get(field.name, field.dataType.simpleString())).alias("dtype"),
                F.count_if(is_missing).alias("n_null"),
                F.count_if(~is_missing).alias("n_non_null"),
            ).alias(field.name)
        )
    wide = df.agg(*structs)
    long = wide.unpivot([], df.columns, "column", "s")
    return long.select("column", "s.dtype", "s.n_null", "s.n_non_null")


def distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, value) for each distinct value of each column, nulls included."""
    wide = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    return wide.unpivot([], cols, "column", "value").distinct()


def category_counts(df: DataFrame, cols: list[str], by: str) -> DataFrame:
    """Count of each (column, value as text, ``by``) in one grouped aggregate."""
    wide = df.select(F.col(by), *[F.col(c).cast("string").alias(c) for c in cols])
    long = wide.unpivot([by], cols, "column", "value")
    return long.groupBy("column", "value", by).agg(F.count("*").alias("n"))


def histogram(df: DataFrame, col: str, bins: int, by: str) -> DataFrame:
    """Equal-width histogram from each group's minimum to maximum, empty bins included.

    Bin i covers [lo, hi) and the last bin also holds the maximum. A group whose minimum equals
    its maximum gets one bin with null density. The per-group range (one row per group, fewer
    rows than the result itself) is broadcast to the rows, so the rows are never shuffled onto
    the few group keys; the bin grid is generated from it, not from the data.
    """
    rows = df.where(F.col(col).isNotNull()).select(by, F.col(col).cast("double").alias("x"))
    stats = rows.groupBy(by).agg(F.min("x").alias("_lo"), F.max("x").alias("_hi"), F.count("*").alias("_n"))
    stats = stats.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    flat = F.col("_hi") == F.col("_lo")
    binned = rows.join(F.broadcast(stats), by).select(
        by,
        "_lo",
        "_hi",
        "_n",
        "_w",
        F.when(flat, F.lit(1))
        .otherwise(F.least(F.floor((F.col("x") - F.col("_lo")) / F.col("_w")).cast("int") + 1, F.lit(bins)))
        .alias("bin"),
    )
    # The group's range travels with its counts, so the grid of bins is built from the counts
    # and the rows are read only for the range and for the binning.
    counts = binned.groupBy(by, "_lo", "_hi", "_n", "_w", "bin").agg(F.count("*").alias("n"))
    per_group = counts.groupBy(by, "_lo", "_hi", "_n", "_w").agg(F.collect_list(F.struct("bin", "n")).alias("_counts"))
    grid = per_group.select(
        "*", F.explode(F.sequence(F.lit(1), F.when(flat, F.lit(1)).otherwise(F.lit(bins)))).alias("bin")
    )
    found = F.filter("_counts", lambda e: e["bin"] == F.col("bin"))
    out = grid.withColumn("n", F.aggregate(found, F.lit(0).cast("long"), lambda acc, e: acc + e["n"]))
    lo = F.when(flat, F.col("_lo")).otherwise(F.col("_lo") + (F.col("bin") - 1) * F.col("_w"))
    hi = F.when(flat, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * F.col("_w"))
    out = out.withColumn("lo", lo).withColumn("hi", hi)
    density = F.when(flat, F.lit(None).cast("double")).otherwise(F.col("n") / (F.col("_n") * (F.col("hi") - F.col("lo"))))
    return out.select(by, "bin", "lo", "hi", "n", density.alias("density"))


def density_curve(df: DataFrame, col: str, points: int, by: str) -> DataFrame:
    """Gaussian kernel density per group on an evenly spaced grid from min - 3h to max + 3h.

    Bandwidth ``h = s * n^(-1/5)`` (sample standard deviation s). Groups with fewer than two
    rows or zero spread give no rows. The sum over data points is taken over *distinct* values
    weighted by their counts, so the work is grid size x distinct values, which stays bounded
    for a fixed-precision measurement however many rows there are. The grid (``points`` rows
    per group) is broadcast; the distinct values keep their partitioning.
    """
    rows = df.where(F.col(col).isNotNull()).select(by, F.col(col).cast("double").alias("x"))
    stats = rows.groupBy(by).agg(
        F.count("*").alias("_n"), F.stddev_samp("x").alias("_s"), F.min("x").alias("_lo"), F.max("x").alias("_hi")
    )
    stats = stats.where((F.col("_n") >= 2) & (F.col("_s") > 0)).withColumn(
        "_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    )
    start = F.col("_lo") - F.lit(3.0) * F.col("_h")
    stop = F.col("_hi") + F.lit(3.0) * F.col("_h")
    grid = stats.select(by, "_n", "_h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"), start.alias("_a"), stop.alias("_b"))
    grid = grid.withColumn("x", F.col("_a") + F.col("point") * (F.col("_b") - F.col("_a")) / F.lit(float(points - 1)))
    values = rows.groupBy(by, F.col("x").alias("xi")).agg(F.count("*").alias("k"))
    z = (F.col("x") - F.col("xi")) / F.col("_h")
    kernel = F.col("k") * F.exp(F.lit(-0.5) * z * z) / F.lit(math.sqrt(2.0 * math.pi))
    contrib = values.join(F.broadcast(grid), by).groupBy(by, "point", "x", "_n", "_h").agg(F.sum(kernel).alias("_sum"))
    return contrib.select(by, "point", "x", (F.col("_sum") / (F.col("_n") * F.col("_h"))).alias("density"))


def box_stats(df: DataFrame, col: str, by: str) -> DataFrame:
    """Quartiles, whiskers (extreme values within 1.5 IQR of the box) and outlier counts per group.

    The quartiles (one row per group, the size of the result) are broadcast back to the rows.
    """
    rows = df.where(F.col(col).isNotNull()).select(by, F.col(col).cast("double").alias("x"))
    quart = rows.groupBy(by).agg(F.percentile("x", QUARTILES).alias("_q")).select(
        by, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )
    iqr = F.col("q3") - F.col("q1")
    fences = quart.withColumn("_flo", F.col("q1") - F.lit(1.5) * iqr).withColumn("_fhi", F.col("q3") + F.lit(1.5) * iqr)
    joined = rows.join(F.broadcast(fences), by)
    inside = (F.col("x") >= F.col("_flo")) & (F.col("x") <= F.col("_fhi"))
    return joined.groupBy(by, "q1", "median", "q3").agg(
        F.min(F.when(F.col("x") >= F.col("_flo"), F.col("x"))).alias("whisker_lo"),
        F.max(F.when(F.col("x") <= F.col("_fhi"), F.col("x"))).alias("whisker_hi"),
        F.count_if(~inside).alias("n_outliers"),
    )


def rank_encode(df: DataFrame, cols: list[str], key: str = "id") -> DataFrame:
    """Replace each column by the 0-based dense rank of its value among that column's values.

    The rank table (one row per distinct value of each column, ranked by a window partitioned
    by column) is materialised once with a reliable checkpoint; each column is then translated by
    a join with its part of that table. Spark can't know how small the table is, so its rows are
    counted: up to ``BROADCAST_ROWS`` it is broadcast and the input rows are never shuffled, beyond
    that the join is left to Spark.
    """
    from cohortflow.session import shared_dir

    shared_dir(df.sparkSession)
    values = _long(df, cols, []).select(F.col("column").alias("_column"), F.col("value").alias("_value")).distinct()
    w = Window.partitionBy("_column").orderBy(F.col("_value").asc_nulls_first())
    ranks = values.withColumn("_rank", (F.dense_rank().over(w) - 1).cast("double")).checkpoint()
    small = ranks.count() <= BROADCAST_ROWS
    out = df.select(key, *[F.col(c).cast("double").alias(c) for c in cols])
    for c in cols:
        table = ranks.where(F.col("_column") == F.lit(c)).select(F.col("_value").alias(f"_v_{c}"), F.col("_rank").alias(f"_r_{c}"))
        out = out.join(F.broadcast(table) if small else table,out[c].eqNullSafe(table[f"_v_{c}"]), "left").drop(f"_v_{c}")
    return out.select(key, *[F.col(f"_r_{c}").alias(c) for c in cols])


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns (len(cols)^2 rows).

    One aggregate computes the sample covariance of each unordered pair and the sample
    standard deviation of each column; r is null when either column is constant (the
    diagonal included) and 1 on the diagonal otherwise.
    """
    aggs = [F.stddev_samp(c).alias(f"sd_{i}") for i, c in enumerate(cols)]
    for i, a in enumerate(cols):
        for j in range(i + 1, len(cols)):
            aggs.append(F.covar_samp(a, cols[j]).alias(f"cv_{i}_{j}"))
    wide = df.agg(*aggs)
    cells = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            sd_a, sd_b = F.col(f"sd_{i}"), F.col(f"sd_{j}")
            ok = (sd_a > 0) & (sd_b > 0)
            if i == j:
                r = F.when(ok, F.lit(1.0))
            else:
                cv = F.col(f"cv_{min(i, j)}_{max(i, j)}")
                r = F.when(ok, F.try_divide(cv, sd_a * sd_b))
            cells.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.cast("double").alias("r")))
    return wide.select(F.explode(F.array(*cells)).alias("c")).select("c.col_a", "c.col_b", "c.r")


def log_scale(df: DataFrame, factors: dict[str, float], shift: float = 10.0) -> DataFrame:
    """Replace each column ``c`` by ``k * ln(c + shift)``."""
    return df.withColumns({c: F.lit(float(k)) * F.log(F.col(c) + F.lit(shift)) for c, k in factors.items()})


def standardize(df: DataFrame, cols: list[str]) -> DataFrame:
    """Z-scores with the population standard deviation; a constant column becomes 0.

    The means and deviations are one aggregate row, put on every row by a one-row broadcast.
    """
    moments = df.agg(*[F.avg(c).alias(f"_m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols])
    joined = df.crossJoin(F.broadcast(moments))
    scaled = {
        c: F.coalesce(F.try_divide(F.col(c) - F.col(f"_m_{c}"), F.nullif(F.col(f"_s_{c}"), F.lit(0.0))), F.when(F.col(c).isNotNull(), F.lit(0.0)))
        for c in cols
    }
    return joined.withColumns(scaled).drop(*[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])


def rank_bounds(df: DataFrame, cols: list[str], parts: int) -> DataFrame:
    """One row with an array ``<col>_bounds`` per column: the smallest values that at least 1, 2, ...
    ``parts - 1`` ``parts``-ths of the rows don't exceed. Nulls don't count.

    Rows shrink to counts per distinct value first. Those are added up within narrow ranges of
    values, after the totals of the ranges below, so no task has to hold all distinct values.
    """
    values = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("v")) for c in cols])).alias("m"))
    counts = values.select("m.*").where("v is not null").groupBy("measure", "v").agg(F.count("*").alias("n"))
    counts = counts.withColumn("_range", F.signum("v") * F.floor(F.log1p(F.abs("v")) * 50))
    by_range = counts.groupBy("measure", "_range").agg(F.sum("n").alias("_n"))
    below = Window.partitionBy("measure").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = by_range.select(
        "measure",
        "_range",
        F.coalesce(F.sum("_n").over(below), F.lit(0)).alias("_below"),
        F.sum("_n").over(Window.partitionBy("measure")).alias("_all"),
    )
    inside = Window.partitionBy("measure", "_range").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    reached = counts.withColumn("_upto", F.sum("n").over(inside)).join(totals, ["measure", "_range"])
    reached = reached.withColumn("_upto", F.col("_upto") + F.col("_below"))

    def bound(col, k):
        return F.min(F.when((F.col("measure") == col) & (parts * F.col("_upto") >= k * F.col("_all")), F.col("v")))

    return reached.agg(*[F.array(*[bound(c, k) for k in range(1, parts)]).alias(f"{c}_bounds") for c in cols])
