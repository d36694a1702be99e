"""Patient profiles, bands, the joined split export, and repeatable splits and samples.

Three profiles of the raw ``stroke_patients`` table feed the analyses:

* complete – patients with a numeric BMI and gender Male or Female, BMI as a number;
* mean     – gender Other removed, whole-year ages, missing BMI filled with the mean;
* model    – gender Other removed, rounded ages, one seeded BMI fill, an age range and
  fixed integer codes, for training, scoring and the graph.

Global statistics (a mean, a standard deviation) are computed as a one-row aggregate and
attached with a one-row broadcast, so they never leave the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.functions import bands
from cohortflow.functions.codebooks import MODEL, encode
from cohortflow.functions.numeric import hash_uniform, parse_double
from cohortflow.operators.ml import sample_by_class
from cohortflow.operators.relational import attach_scalar, join_patient_halves as _join_halves

PATIENT_COLUMNS = [
    "id", "gender", "age", "hypertension", "heart_disease", "ever_married", "work_type",
    "residence_type", "avg_glucose_level", "bmi", "smoking_status", "stroke",
]
MODEL_COLUMNS = [
    "id", "gender", "age", "age_range", "hypertension", "heart_disease", "ever_married", "work_type",
    "residence_type", "avg_glucose_level", "bmi", "smoking_status", "stroke",
]
# Features of every classifier, in this order.
FEATURES = [
    "gender", "age", "age_range", "hypertension", "heart_disease", "ever_married", "work_type",
    "residence_type", "avg_glucose_level", "bmi", "smoking_status",
]


def not_other():
    """Gender is not 'Other' (a null gender is kept)."""
    return F.col("gender").isNull() | (F.col("gender") != F.lit("Other"))


def bmi_value(c: str = "bmi"):
    """Numeric BMI from its text; 'N/A' or any non-number gives null."""
    return parse_double(c)


def complete_profile(raw: DataFrame) -> DataFrame:
    """Patients with a numeric BMI and gender not 'Other'; every other value unchanged."""
    with_bmi = raw.withColumn("bmi", bmi_value("bmi"))
    return with_bmi.where(F.col("bmi").isNotNull() & not_other()).select(*PATIENT_COLUMNS)


PREPARE_PATIENTS_COMPLETE_SQL = """
SELECT id, gender, age, hypertension, heart_disease, ever_married, work_type, residence_type,
       avg_glucose_level, TRY_CAST(trim(bmi) AS DOUBLE) AS bmi, smoking_status, stroke
FROM stroke_patients
WHERE TRY_CAST(trim(bmi) AS DOUBLE) IS NOT NULL AND NOT isnan(TRY_CAST(trim(bmi) AS DOUBLE)) AND gender <> 'Other'
"""
# The complete profile as a DuckDB CTE named ``complete`` for the cohort result SQL.
COMPLETE_CTE = f"complete AS ({PREPARE_PATIENTS_COMPLETE_SQL})"


def mean_profile(raw: DataFrame, bmi: bool = True) -> DataFrame:
    """Gender 'Other' removed, age truncated to whole years, missing BMI filled with the mean BMI
    of the kept patients, and every BMI rounded to one decimal (half away from zero). ``bmi=False``
    leaves that column out and saves the scan for its mean."""
    filled = kept = raw.where(not_other()).withColumn("bmi", bmi_value("bmi"))
    weight = []
    if bmi:
        filled = attach_scalar(kept, kept.agg(F.avg("bmi").alias("_m")))
        weight = [F.round(F.coalesce(F.col("bmi"), F.col("_m")), 1).alias("bmi")]
    return filled.select(
        "id",
        "gender",
        F.col("age").cast("int").alias("age"),
        "hypertension",
        "heart_disease",
        "ever_married",
        "work_type",
        "residence_type",
        "avg_glucose_level",
        *weight,
        "smoking_status",
        "stroke",
    )


PREPARE_PATIENTS_MEAN_SQL = """
WITH k AS (SELECT * REPLACE (TRY_CAST(trim(bmi) AS DOUBLE) AS bmi) FROM stroke_patients WHERE gender <> 'Other'),
m AS (SELECT avg(bmi) FILTER (WHERE NOT isnan(bmi)) AS m FROM k)
SELECT id, gender, trunc(age)::INT AS age, hypertension, heart_disease, ever_married, work_type, residence_type,
       avg_glucose_level, round(coalesce(CASE WHEN isnan(bmi) THEN NULL ELSE bmi END, m), 1) AS bmi, smoking_status, stroke
FROM k, m
"""
MEAN_CTE = f"mean_profile AS ({PREPARE_PATIENTS_MEAN_SQL})"

BMI_FILL_SEED = 42


def model_profile(raw: DataFrame, seed: int = BMI_FILL_SEED, bmi: bool = True, fill_bmi: bool = True) -> DataFrame:
    """Numeric model profile. ``bmi=False`` leaves that column out and saves the scan for its fill;
    ``fill_bmi=False`` keeps it and leaves missing values null.

    Gender 'Other' is removed and ages are rounded half up. Every missing BMI gets the same
    value ``m - s + 2 * s * u``, with ``m`` and ``s`` the mean and sample standard deviation
    of the known BMI values and ``u`` one seeded uniform draw; all BMI are then rounded to one
    decimal. The age range comes from the rounded age, and categories take the model codes.
    """
    kept = raw.where(not_other()).withColumn("bmi", bmi_value("bmi")).withColumn("age", bands.round_half_up("age"))
    filled, weight = kept, [F.round("bmi", 1).alias("bmi")] if bmi else []
    if bmi and fill_bmi:
        stats = kept.agg(F.avg("bmi").alias("_m"), F.stddev_samp("bmi").alias("_s"))
        u = hash_uniform(seed, F.lit("bmi"))
        fill = F.col("_m") - F.col("_s") + F.lit(2.0) * F.col("_s") * u
        filled, weight = attach_scalar(kept, stats), [F.round(F.coalesce(F.col("bmi"), fill), 1).alias("bmi")]
    coded = filled.select(
        "id",
        encode("gender", MODEL["gender"]).alias("gender"),
        F.col("age"),
        bands.age_range("age").alias("age_range"),
        "hypertension",
        "heart_disease",
        encode("ever_married", MODEL["ever_married"]).alias("ever_married"),
        encode("work_type", MODEL["work_type"]).alias("work_type"),
        encode("residence_type", MODEL["residence_type"]).alias("residence_type"),
        "avg_glucose_level",
        *weight,
        encode("smoking_status", MODEL["smoking_status"]).alias("smoking_status"),
        "stroke",
    )
    return coded


MODEL_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(c, T.DoubleType() if c in ("avg_glucose_level", "bmi") else T.IntegerType()) for c in MODEL_COLUMNS[1:]]
)


def read_model_csv(spark, path: str) -> DataFrame:
    """Read the model profile written as headed CSV, with the same schema the writer used."""
    return spark.read.schema(MODEL_SCHEMA).option("header", True).option("enforceSchema", True).csv(path)


def prepare_patients(raw: DataFrame, profile: str) -> DataFrame:
    """One of the three patient profiles by name: 'complete', 'mean' or 'model'."""
    builders = {"complete": complete_profile, "mean": mean_profile, "model": model_profile}
    if profile not in builders:
        raise ValueError(f"unknown profile {profile!r}; expected one of {sorted(builders)}")
    return builders[profile](raw)


def join_halves(demographics: DataFrame, health: DataFrame) -> DataFrame:
    """One row per id present in both halves; demographic columns first, then the health columns."""
    return _join_halves(demographics, health).select(
        "id", "gender", "age", "ever_married", "work_type", "residence_type",
        "hypertension", "heart_disease", "avg_glucose_level", "bmi", "smoking_status", "stroke",
    )


JOIN_PATIENT_HALVES_SQL = """
SELECT d.id, d.gender, d.age, d.ever_married, d.work_type, d.residence_type,
       h.hypertension, h.heart_disease, h.avg_glucose_level, h.bmi, h.smoking_status, h.stroke
FROM patient_demographics d JOIN (SELECT DISTINCT * FROM patient_health) h ON d.id = h.id
"""
JOINED_CTE = f"joined AS ({JOIN_PATIENT_HALVES_SQL})"


def patient_bands(raw: DataFrame) -> DataFrame:
    """Every patient labelled with the five band schemes (null input gives a null band)."""
    bmi = bmi_value("bmi")
    return raw.select(
        "id",
        bands.life_stage_5("age").alias("life_stage_5"),
        bands.life_stage_6("age").alias("life_stage_6"),
        bands.age_range(bands.round_half_up("age")).alias("age_range"),
        bands.bmi_4(bmi).alias("bmi_4"),
        bands.bmi_3(bmi).alias("bmi_3"),
    )


PATIENT_BANDS_SQL = """
WITH p AS (SELECT id, age, CASE WHEN isnan(TRY_CAST(trim(bmi) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(bmi) AS DOUBLE) END AS b,
                  floor(age + 0.5) AS ra FROM stroke_patients)
SELECT id,
  CASE WHEN age IS NULL THEN NULL WHEN age < 11 THEN 'child' WHEN age < 19 THEN 'teen' WHEN age < 27 THEN 'young'
       WHEN age < 60 THEN 'adult' ELSE 'senior' END AS life_stage_5,
  CASE WHEN age > 0 AND age <= 6 THEN 'infant' WHEN age > 6 AND age <= 12 THEN 'child' WHEN age > 12 AND age <= 20 THEN 'teen'
       WHEN age > 20 AND age <= 25 THEN 'young' WHEN age > 25 AND age <= 60 THEN 'adult' WHEN age > 60 AND age <= 100 THEN 'senior'
  END AS life_stage_6,
  (CASE WHEN ra IS NULL THEN NULL WHEN ra <= 11 THEN 0 WHEN ra <= 18 THEN 1 WHEN ra <= 26 THEN 2 WHEN ra <= 59 THEN 3 ELSE 4 END)::INT AS age_range,
  CASE WHEN b IS NULL THEN NULL WHEN b <= 18.5 THEN 'under' WHEN b <= 25 THEN 'normal' WHEN b <= 30 THEN 'over' ELSE 'obese' END AS bmi_4,
  CASE WHEN b < 25 THEN 'healthy' WHEN b > 25 AND b < 30 THEN 'over' WHEN b > 30 THEN 'obese' END AS bmi_3
FROM p
"""

SPLIT_SEED = 5043
TREE_SPLIT_SEED = 50111
SAMPLE_SEED = 1000


def split_parts(df: DataFrame, seed: int = SPLIT_SEED, train_fraction: float = 0.8, key: str = "id") -> DataFrame:
    """Add ``part`` = 'train' or 'test' from a hash-uniform draw of (seed, key).

    A row's part depends only on the seed and its key, never on partitioning, so every job
    and every rerun agrees on the split.
    """
    u = hash_uniform(seed, key)
    return df.withColumn("part", F.when(u < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test")))


def split_patients(raw: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Model-profile patients with their train or test part."""
    return split_parts(model_profile(raw, bmi=False), seed).select("id", "part")


def stratified_sample(df: DataFrame, col: str, fractions: dict[int, float], seed: int = SAMPLE_SEED, key: str = "id") -> DataFrame:
    """Keep each row with the probability given for its class, by a hash-uniform draw of (seed, key)."""
    return sample_by_class(df, col, fractions, seed, key)


def sample_patients(raw: DataFrame, seed: int = SAMPLE_SEED) -> DataFrame:
    """Model-profile patients sampled at one half per stroke class."""
    return stratified_sample(model_profile(raw, bmi=False), "stroke", {0: 0.5, 1: 0.5}, seed).select("id", "stroke")
