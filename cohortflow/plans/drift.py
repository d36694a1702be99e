"""Whether the patients on the live feed still resemble those that the stroke models learned from.

Most feed lines never tell the outcome, so the models can't be judged on them. But when the feed's
patients differ from the known ones in a feature, their predictions deserve less trust.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.codebooks import MODEL
from cohortflow.plans.patients import FEATURES
from cohortflow.session import shared_dir
from cohortflow.streaming.feed import MERGE_PATIENT_FEED_SQL


def largest_gaps(known: DataFrame, current: DataFrame, columns: list[str]) -> DataFrame:
    """(column, n_known, n_feed, largest_gap) for each of ``columns``, which both tables have as numbers.

    ``largest_gap`` is the largest difference, over all values, between the two tables' shares of rows
    with at most that value: 0 for equal distributions, 1 for tables that don't overlap. Nulls and NaN
    are left out, and the gap is null where a table has nothing else. Rows are counted per value first.
    The running sums then go over blocks of values, each block starting from the sum of those before it,
    so that no task holds all values of a column.
    """
    spark = known.sparkSession
    shared_dir(spark)
    sides = [
        df.select(*[F.col(c).cast("double").alias(c) for c in columns])
        .unpivot([], columns, "column", "value")
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
        .select("column", "value", F.lit(int(not feed)).alias("known"), F.lit(int(feed)).alias("feed"))
        for df, feed in ((known, False), (current, True))
    ]
    sums = [F.sum(c).alias(c) for c in ("known", "feed")]
    counts = sides[0].union(sides[1]).groupBy("column", "value").agg(*sums).withColumn("block", F.floor("value")).checkpoint()
    earlier = Window.partitionBy("column").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("column")
    blocks = counts.groupBy("column", "block").agg(*sums).select(
        "column",
        "block",
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("known", "feed")],
        *[F.sum(c).over(whole).alias(f"n_{c}") for c in ("known", "feed")],
    )
    so_far = Window.partitionBy("column", "block").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = {c: (F.col(f"{c}_before") + F.sum(c).over(so_far)) / F.nullif(F.col(f"n_{c}"), F.lit(0)) for c in ("known", "feed")}
    gaps = (
        counts.join(blocks, ["column", "block"])
        .select("column", "n_known", "n_feed", F.abs(share["known"] - share["feed"]).alias("gap"))
        .groupBy("column")
        .agg(F.max("n_known").alias("n_known"), F.max("n_feed").alias("n_feed"), F.max("gap").alias("largest_gap"))
    )
    names = spark.createDataFrame([(c,) for c in columns], "column string")
    return names.join(gaps, "column", "left").fillna(0, ["n_known", "n_feed"])


def _code_sql(name: str) -> str:
    cases = " ".join(f"WHEN '{label}' THEN {code}" for label, code in MODEL[name].items())
    return f"CASE {name} {cases} END"


_KNOWN_SQL = {
    **{name: _code_sql(name) for name in MODEL},
    "age": "floor(age + 0.5)",
    "age_range": "CASE WHEN floor(age + 0.5) <= 11 THEN 0 WHEN floor(age + 0.5) <= 18 THEN 1 WHEN floor(age + 0.5) <= 26 THEN 2 "
    "WHEN floor(age + 0.5) <= 59 THEN 3 WHEN age IS NOT NULL THEN 4 END",
    "bmi": "round(TRY_CAST(nullif(trim(bmi), 'N/A') AS DOUBLE), 1)",
}
_KNOWN_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", ({_KNOWN_SQL.get(c, c)})::DOUBLE AS v, 1 AS k, 0 AS f FROM stroke_patients WHERE gender <> 'Other'" for c in FEATURES
)
_FEED_VALUES_SQL = " UNION ALL ".join(f"SELECT '{c}', {c}::DOUBLE, 0, 1 FROM current_patients" for c in FEATURES)
MEASURE_FEED_DRIFT_SQL = f"""
WITH current_patients AS ({MERGE_PATIENT_FEED_SQL}),
v AS ({_KNOWN_VALUES_SQL} UNION ALL {_FEED_VALUES_SQL}),
n AS (SELECT "column", coalesce(sum(k) FILTER (WHERE v IS NOT NULL), 0)::BIGINT AS n_known,
             coalesce(sum(f) FILTER (WHERE v IS NOT NULL), 0)::BIGINT AS n_feed FROM v GROUP BY 1),
r AS (SELECT "column", sum(k) OVER w AS k, sum(f) OVER w AS f FROM v WHERE v IS NOT NULL
      WINDOW w AS (PARTITION BY "column" ORDER BY v RANGE UNBOUNDED PRECEDING))
SELECT "column", n_known, n_feed, max(abs(k / nullif(n_known, 0) - f / nullif(n_feed, 0))) AS largest_gap
FROM n LEFT JOIN r USING ("column") GROUP BY ALL
"""
