"""Matched controls for a case-control study of stroke.

Cases and controls are numbered within their gender and age, and control ``j`` goes to case
``j mod c`` of ``c``. Scarce controls are shared out evenly that way, and matching is an equality
join on unique keys. One gender and age may hold a large share of all patients, so the numbers come
from counts per hashed block of ids and no task has to sort a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCKS = 4096
STRATUM = ["gender", "age"]


def _candidates(raw: DataFrame, blocks: int) -> DataFrame:
    return raw.select(
        "id", "gender", F.col("age").cast("int").alias("age"), "stroke", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")
    )


def _numbered(patients: DataFrame) -> DataFrame:
    """Adds ``number``, counted from 0 within gender, age and outcome, and ``n_cases`` of the gender and age."""
    place = [*STRATUM, "stroke", "block"]
    before = Window.partitionBy(*STRATUM, "stroke").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        patients.groupBy(*place)
        .agg(F.count("*").alias("_n"))
        .withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .withColumn("n_cases", F.sum(F.when(F.col("stroke") == 1, F.col("_n")).otherwise(0)).over(Window.partitionBy(*STRATUM)))
        .drop("_n")
    )
    inside = F.row_number().over(Window.partitionBy(*place).orderBy("id")) - 1
    return patients.withColumn("_inside", inside).join(starts, place).withColumn("number", F.col("_start") + F.col("_inside"))


def match_controls(raw: DataFrame, ratio: int = 4, blocks: int = BLOCKS) -> DataFrame:
    """(case_id, control_id): up to ``ratio`` patients without stroke for every stroke case.

    Both have the same gender and the same age in whole years. A control is used once. The choice
    among fitting controls depends on ids alone, so it is the same on every run. Patients without a
    gender or an age match nobody.
    """
    numbered = _numbered(_candidates(raw, blocks))
    cases = numbered.where("stroke = 1").select(*STRATUM, "number", F.col("id").alias("case_id"))
    controls = numbered.where((F.col("stroke") == 0) & (F.col("number") < ratio * F.col("n_cases"))).select(
        *STRATUM, F.try_mod("number", "n_cases").alias("number"), F.col("id").alias("control_id")
    )
    return controls.join(cases, [*STRATUM, "number"]).select("case_id", "control_id")


def short_cases(raw: DataFrame, ratio: int = 4) -> DataFrame:
    """One row: the number of cases, and of those that get fewer than ``ratio`` controls."""
    cases, controls = F.count_if(F.col("stroke") == 1), F.count_if(F.col("stroke") == 0)
    groups = raw.groupBy("gender", F.col("age").cast("int").alias("age")).agg(cases.alias("c"), controls.alias("k"))
    usable = F.when(F.col("gender").isNotNull() & F.col("age").isNotNull(), F.col("k")).otherwise(0)
    short = F.greatest(F.lit(0), F.least(F.col("c"), ratio * F.col("c") - usable))
    return groups.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n_cases"), F.coalesce(F.sum(short), F.lit(0)).alias("n_short"))
