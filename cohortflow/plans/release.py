"""The patient table for outside research, in which nobody can be singled out by age, gender and circumstances.

Every released patient shares gender, marriage, work, residence and age band with at least k - 1 others.
Age bands start narrow. Only patients whose group is too small get wider ones, and those whose group stays
too small are withheld.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.plans.patients import bmi_value

GROUP_LABELS = ["gender", "ever_married", "work_type", "residence_type"]
GROUP_SIZE = 5
BAND_YEARS = (5, 10, 20)


def _band(width: int) -> F.Column:
    return (F.floor(F.col("_narrow") / width) * width).cast("int")


def release_widths(raw: DataFrame, k: int = GROUP_SIZE, widths: Sequence[int] = BAND_YEARS) -> DataFrame:
    """One row per group of the narrowest bands: the labels, ``_narrow`` (start of the band), its patients and
    the ``width`` they are released with, null if withheld.

    Each of ``widths`` is a multiple of the one before. Wider bands are then sums of narrow ones, so the
    patients are counted once. The table has a row per combination of labels and band, however many patients there are.
    """
    narrow = (F.floor(F.col("age") / widths[0]) * widths[0]).cast("int").alias("_narrow")
    groups = raw.groupBy(*GROUP_LABELS, narrow).agg(F.count("*").alias("patients")).withColumn("width", F.lit(None).cast("int"))
    for width in widths:
        left = F.when(F.col("width").isNull(), F.col("patients"))
        together = F.sum(left).over(Window.partitionBy(*GROUP_LABELS, _band(width)))
        groups = groups.withColumn("width", F.coalesce("width", F.when(together >= k, F.lit(width))))
    return groups


def release_anonymous(raw: DataFrame, groups: DataFrame, narrow: int = BAND_YEARS[0]) -> DataFrame:
    """The patients that ``groups`` (of ``release_widths``, whose first width is ``narrow``) releases, without ids, sorted by their own values so
    that the order tells nothing about the ids either. BMI is a number, or null where the text is none. An
    unknown label or age is a value of its own."""
    chosen = groups.where("width is not null").select(*[F.col(c).alias(f"_{c}") for c in GROUP_LABELS], "_narrow", "width")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in GROUP_LABELS]
    patients = raw.withColumn("_start", (F.floor(F.col("age") / narrow) * narrow).cast("int"))
    start = (F.floor(F.col("_narrow") / F.col("width")) * F.col("width")).cast("int")
    released = patients.join(chosen, [*same, F.col("_start").eqNullSafe(F.col("_narrow"))]).select(
        "gender",
        start.alias("age_from"),
        (start + F.col("width")).alias("age_to"),
        "ever_married",
        "work_type",
        "residence_type",
        "hypertension",
        "heart_disease",
        "avg_glucose_level",
        bmi_value("bmi").alias("bmi"),
        "smoking_status",
        "stroke",
    )
    return released.orderBy(*released.columns)


RELEASE_ANONYMOUS_PATIENTS_SQL = """
WITH p AS (SELECT * REPLACE (CASE WHEN isnan(TRY_CAST(trim(bmi) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(bmi) AS DOUBLE) END AS bmi)
           FROM stroke_patients),
a AS (SELECT *, count(*) OVER (PARTITION BY gender, ever_married, work_type, residence_type, floor(age / 5)) AS n FROM p),
b AS (SELECT * EXCLUDE (n), count(*) OVER (PARTITION BY gender, ever_married, work_type, residence_type, floor(age / 10)) AS n
      FROM a WHERE n < 5),
c AS (SELECT * EXCLUDE (n), count(*) OVER (PARTITION BY gender, ever_married, work_type, residence_type, floor(age / 20)) AS n
      FROM b WHERE n < 5),
r AS (SELECT *, 5 AS w FROM a WHERE n >= 5 UNION ALL SELECT *, 10 FROM b WHERE n >= 5 UNION ALL SELECT *, 20 FROM c WHERE n >= 5)
SELECT gender, (floor(age / w) * w)::INT AS age_from, (floor(age / w) * w)::INT + w AS age_to, ever_married, work_type, residence_type,
       hypertension, heart_disease, avg_glucose_level, bmi, smoking_status, stroke
FROM r
"""
