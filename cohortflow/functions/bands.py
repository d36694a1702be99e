"""Numeric band schemes used by the cohort, model and chart jobs.

A null input gives a null band everywhere. Edges are stated once here so that every job
labels a value the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band(c: Column | str, edges: list[float], labels: list, closed: str = "left") -> Column:
    """Label ``c`` by consecutive ranges.

    ``closed='left'``: labels[0] below edges[0], labels[i] in [edges[i-1], edges[i]),
    labels[-1] from edges[-1] up. ``closed='right'``: labels[0] at most edges[0],
    labels[i] in (edges[i-1], edges[i]], labels[-1] above edges[-1].
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("band needs one more label than edges")
    col = _c(c)
    expr = None
    for edge, label in zip(edges, labels[:-1]):
        cond = col < F.lit(edge) if closed == "left" else col <= F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(col.isNull(), F.lit(None)).otherwise(expr.otherwise(F.lit(labels[-1])))


# Five life stages with gap-free, left-closed edges: child < 11, teen [11, 19),
# young [19, 27), adult [27, 60), senior >= 60.
LIFE_STAGE_5_EDGES = [11, 19, 27, 60]
LIFE_STAGE_5_LABELS = ["child", "teen", "young", "adult", "senior"]


def life_stage_5(age: Column | str) -> Column:
    """Five left-closed life stages from an age."""
    return band(age, LIFE_STAGE_5_EDGES, LIFE_STAGE_5_LABELS, closed="left")


# Six right-closed life stages of the chart job: infant (0, 6], child (6, 12], teen (12, 20],
# young (20, 25], adult (25, 60], senior (60, 100]; ages outside (0, 100] have no stage.
LIFE_STAGE_6 = [(0, 6, "infant"), (6, 12, "child"), (12, 20, "teen"), (20, 25, "young"), (25, 60, "adult"), (60, 100, "senior")]


def life_stage_6(age: Column | str) -> Column:
    """Six right-closed life stages from an age; ages outside (0, 100] give null."""
    col = _c(age)
    expr = None
    for lo, hi, label in LIFE_STAGE_6:
        cond = (col > F.lit(lo)) & (col <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def round_half_up(c: Column | str) -> Column:
    """Whole number nearest to ``c``, halves rounded up (ages are never negative)."""
    return F.floor(_c(c) + F.lit(0.5)).cast("int")


# Model age ranges over the rounded age: 0 at most 11, 1 in (11, 18], 2 in (18, 26],
# 3 in (26, 59], 4 above 59.
AGE_RANGE_EDGES = [11, 18, 26, 59]


def age_range(rounded_age: Column | str) -> Column:
    """Model age range 0-4 from a rounded age."""
    return band(rounded_age, AGE_RANGE_EDGES, [0, 1, 2, 3, 4], closed="right").cast("int")


# Four BMI classes: under at most 18.5, normal (18.5, 25], over (25, 30], obese above 30.
BMI_4_EDGES = [18.5, 25.0, 30.0]
BMI_4_LABELS = ["under", "normal", "over", "obese"]


def bmi_4(bmi: Column | str) -> Column:
    """Four right-closed BMI classes."""
    return band(bmi, BMI_4_EDGES, BMI_4_LABELS, closed="right")


def bmi_3(bmi: Column | str) -> Column:
    """Strict three-way BMI bands: healthy below 25, over strictly between 25 and 30,
    obese above 30; exactly 25 or 30 falls in no band."""
    col = _c(bmi)
    return (
        F.when(col < 25, F.lit("healthy"))
        .when((col > 25) & (col < 30), F.lit("over"))
        .when(col > 30, F.lit("obese"))
    )
