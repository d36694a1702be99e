"""One table of all patients, whichever of the three sources they come from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.codebooks import MODEL, decode
from cohortflow.plans.patients import PATIENT_COLUMNS, bmi_value
from cohortflow.streaming.feed import MERGE_PATIENT_FEED_SQL


def combine_patient_sources(raw: DataFrame, demographics: DataFrame, health: DataFrame, current: DataFrame) -> DataFrame:
    """The patients of the clinical table, the split export and the line feed, one row per source and id.

    Values stay as the source has them, with the feed's codes turned back into labels; nothing is
    imputed or removed. An id found in one half of the export only has nulls for the other half. The
    same id in two sources is two patients.
    """
    halves = demographics.join(health.distinct(), "id", "full")
    labels = {name: decode(name, mapping) for name, mapping in MODEL.items()}
    sources = {
        "stroke_patients": raw.withColumn("bmi", bmi_value("bmi")),
        "patient_halves": halves,
        "patient_feed": current.withColumns({**labels, "age": F.col("age").cast("double")}),
    }
    first, *others = [df.select(F.lit(name).alias("source"), *PATIENT_COLUMNS) for name, df in sources.items()]
    for other in others:
        first = first.unionByName(other)
    return first


def _label_sql(name: str) -> str:
    cases = " ".join(f"WHEN {code} THEN '{label}'" for label, code in MODEL[name].items())
    return f"CASE {name} {cases} END"


COMBINE_PATIENT_SOURCES_SQL = f"""
SELECT 'stroke_patients' AS source, id, gender, age, hypertension, heart_disease, ever_married, work_type, residence_type,
       avg_glucose_level, TRY_CAST(nullif(trim(bmi), 'N/A') AS DOUBLE) AS bmi, smoking_status, stroke
FROM stroke_patients
UNION ALL
SELECT 'patient_halves', id, gender, age, hypertension, heart_disease, ever_married, work_type, residence_type,
       avg_glucose_level, bmi, smoking_status, stroke
FROM patient_demographics FULL JOIN (SELECT DISTINCT * FROM patient_health) USING (id)
UNION ALL
SELECT 'patient_feed', id, {_label_sql('gender')}, age::DOUBLE, hypertension, heart_disease, {_label_sql('ever_married')},
       {_label_sql('work_type')}, {_label_sql('residence_type')}, avg_glucose_level, bmi, {_label_sql('smoking_status')}, stroke
FROM ({MERGE_PATIENT_FEED_SQL})
"""
