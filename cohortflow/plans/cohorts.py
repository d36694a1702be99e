"""Stroke cohort statistics: counts, rates, shares and contingency tables.

``pct`` is on a 0-100 scale and ``share`` on 0-1; a case is a patient with stroke 1. Each
analysis aggregates first and computes shares on the aggregated rows, so windows only ever
see a handful of rows per group. Zero-filled tables are built from the distinct categories
(bounded by the codebooks), never from raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions import bands
from cohortflow.operators.relational import to_wide
from cohortflow.operators.windows import share_within
from cohortflow.plans.patients import COMPLETE_CTE, JOINED_CTE, MEAN_CTE


def is_case():
    """A stroke case: stroke = 1."""
    return F.col("stroke") == F.lit(1)


def count_share(df: DataFrame, keys: list[str], within: list[str]) -> DataFrame:
    """Rows per group of ``keys`` and their percentage within ``within`` (all rows when empty)."""
    counts = df.groupBy(*keys).agg(F.count("*").alias("n"))
    return share_within(counts, "n", within, "pct")


def rate(df: DataFrame, keys: list[str]) -> DataFrame:
    """Patients, cases and the stroke rate in percent per group."""
    agg = df.groupBy(*keys).agg(F.count("*").alias("n"), F.count_if(is_case()).alias("cases"))
    return agg.withColumn("pct", F.try_divide(F.lit(100.0) * F.col("cases"), F.col("n")))


def crosstab(df: DataFrame, rows: list[str], col: str, normalize: bool = True) -> DataFrame:
    """Zero-filled contingency table in long form: row-normalised ``share``, or with
    ``normalize=False`` the count ``n``.

    One row for every row-key combination present and every value of ``col`` present. Built
    from a single grouped count, so the input is scanned once: the set of values comes from a
    window over the aggregated counts (a codebook's worth of rows), and each row-key
    combination gathers its own few counts and fills the missing values with 0.
    """
    counts = df.groupBy(*rows, col).agg(F.count("*").alias("n"))
    with_domain = counts.withColumn("_values", F.collect_set(F.col(col)).over(Window.partitionBy()))
    per_row = with_domain.groupBy(*rows).agg(
        F.collect_list(F.struct(F.col(col).alias("v"), F.col("n").alias("n"))).alias("_counts"),
        F.first("_values").alias("_values"),
    )
    grid = per_row.select(*rows, "_counts", F.explode("_values").alias(col))
    found = F.filter("_counts", lambda e: e["v"].eqNullSafe(F.col(col)))
    filled = grid.select(*rows, col, F.aggregate(found, F.lit(0).cast("long"), lambda acc, e: acc + e["n"]).alias("n"))
    if not normalize:
        return filled
    return share_within(filled, "n", rows, "share", scale=1.0).select(*rows, col, "share")


# ---------------------------------------------------------------- joined halves


def stroke_by_marriage(joined: DataFrame) -> DataFrame:
    """Patients per (ever_married, stroke), with the percentage within each marital status."""
    return count_share(joined, ["ever_married", "stroke"], ["ever_married"])


STROKE_BY_MARRIAGE_SQL = f"""
WITH {JOINED_CTE}
SELECT ever_married, stroke, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY ever_married) AS pct
FROM joined GROUP BY ever_married, stroke
"""


def case_mean_age_by_work(joined: DataFrame) -> DataFrame:
    """Mean age of stroke cases per work type."""
    return joined.where(is_case()).groupBy("work_type").agg(F.avg("age").alias("mean_age"))


CASE_MEAN_AGE_BY_WORK_SQL = f"""
WITH {JOINED_CTE}
SELECT work_type, avg(age) AS mean_age FROM joined WHERE stroke = 1 GROUP BY work_type
"""


def low_risk_cases(joined: DataFrame) -> DataFrame:
    """Cases aged 18+, glucose 70-126 inclusive, no hypertension or heart disease, by work and smoking."""
    kept = joined.where(
        is_case()
        & (F.col("age") >= 18)
        & F.col("avg_glucose_level").between(70, 126)
        & (F.col("hypertension") == 0)
        & (F.col("heart_disease") == 0)
    )
    return kept.groupBy("work_type", "smoking_status").agg(F.count("*").alias("n")).orderBy(
        F.col("n").desc(), "work_type", "smoking_status"
    )


LOW_RISK_CASES_SQL = f"""
WITH {JOINED_CTE}
SELECT work_type, smoking_status, count(*) AS n FROM joined
WHERE stroke = 1 AND age >= 18 AND avg_glucose_level BETWEEN 70 AND 126 AND hypertension = 0 AND heart_disease = 0
GROUP BY work_type, smoking_status ORDER BY n DESC
"""


def mean_age_by_outcome_work(joined: DataFrame, residence: str = "Urban") -> DataFrame:
    """Mean age, rounded to one decimal, per outcome and work type for one residence type."""
    kept = joined.where(F.col("residence_type") == F.lit(residence))
    return kept.groupBy("stroke", "work_type").agg(F.round(F.avg("age"), 1).alias("avg_age"))


MEAN_AGE_BY_OUTCOME_WORK_SQL = f"""
WITH {JOINED_CTE}
SELECT stroke, work_type, round(avg(age), 1) AS avg_age FROM joined WHERE residence_type = 'Urban' GROUP BY stroke, work_type
"""

# ---------------------------------------------------------------- mean profile


def cases_by_life_stage(mean_profile: DataFrame) -> DataFrame:
    """Cases in each of the five life stages, empty stages included, with each stage's share of all cases.

    One aggregate counts every stage at once; the five counts are then unpivoted to rows.
    """
    stage = bands.life_stage_5("age")
    cases = mean_profile.where(is_case())
    labels = bands.LIFE_STAGE_5_LABELS
    wide = cases.agg(*[F.count_if(stage == F.lit(s)).alias(s) for s in labels])
    long = wide.unpivot([], labels, "stage", "n")
    total = F.sum("n").over(Window.partitionBy())
    return long.withColumn("pct", F.try_divide(F.lit(100.0) * F.col("n"), total))


CASES_BY_LIFE_STAGE_SQL = f"""
WITH {MEAN_CTE},
c AS (SELECT CASE WHEN age < 11 THEN 'child' WHEN age < 19 THEN 'teen' WHEN age < 27 THEN 'young'
                  WHEN age < 60 THEN 'adult' ELSE 'senior' END AS stage FROM mean_profile WHERE stroke = 1),
s(stage) AS (VALUES ('child'), ('teen'), ('young'), ('adult'), ('senior')),
j AS (SELECT s.stage, count(c.stage) AS n FROM s LEFT JOIN c USING (stage) GROUP BY s.stage)
SELECT stage, n, CASE WHEN sum(n) OVER () = 0 THEN NULL ELSE 100.0 * n / sum(n) OVER () END AS pct FROM j
"""


def bmi_class_share(mean_profile: DataFrame) -> DataFrame:
    """Patients per (stroke, BMI class), with the percentage within each outcome."""
    df = mean_profile.withColumn("bmi_class", bands.bmi_4("bmi"))
    return count_share(df, ["stroke", "bmi_class"], ["stroke"])


BMI_CLASS_SHARE_SQL = f"""
WITH {MEAN_CTE},
b AS (SELECT stroke, CASE WHEN bmi IS NULL THEN NULL WHEN bmi <= 18.5 THEN 'under' WHEN bmi <= 25 THEN 'normal'
                          WHEN bmi <= 30 THEN 'over' ELSE 'obese' END AS bmi_class FROM mean_profile)
SELECT stroke, bmi_class, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY stroke) AS pct FROM b GROUP BY stroke, bmi_class
"""


def gender_share_by_outcome(mean_profile: DataFrame) -> DataFrame:
    """Patients per (stroke, gender), with the percentage within each outcome."""
    return count_share(mean_profile, ["stroke", "gender"], ["stroke"])


GENDER_SHARE_BY_OUTCOME_SQL = f"""
WITH {MEAN_CTE}
SELECT stroke, gender, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY stroke) AS pct
FROM mean_profile GROUP BY stroke, gender
"""

# ---------------------------------------------------------------- complete profile


def stroke_by_residence(complete: DataFrame) -> DataFrame:
    """Residence type against outcome 0 and 1, zero-filled, from one conditional aggregate."""
    wide = complete.groupBy("residence_type").agg(
        F.count_if(F.col("stroke") == 0).alias("0"), F.count_if(F.col("stroke") == 1).alias("1")
    )
    long = wide.unpivot(["residence_type"], ["0", "1"], "stroke", "n")
    return long.select("residence_type", F.col("stroke").cast("int").alias("stroke"), "n")


def stroke_by_residence_wide(complete: DataFrame) -> DataFrame:
    """The residence-by-outcome counts as one row per residence type, columns ``0`` and ``1``."""
    return to_wide(stroke_by_residence(complete), ["residence_type"], "stroke", "n", [0, 1])


STROKE_BY_RESIDENCE_SQL = f"""
WITH {COMPLETE_CTE},
r AS (SELECT DISTINCT residence_type FROM complete), s(stroke) AS (VALUES (0), (1))
SELECT r.residence_type, s.stroke, count(c.id) AS n
FROM r CROSS JOIN s LEFT JOIN complete c ON c.residence_type IS NOT DISTINCT FROM r.residence_type AND c.stroke = s.stroke
GROUP BY r.residence_type, s.stroke
"""


def smoking_cases_by_gender(complete: DataFrame) -> DataFrame:
    """Current smokers among the cases, per gender, with their percentage."""
    kept = complete.where(is_case() & (F.col("smoking_status") == "smokes"))
    return count_share(kept, ["gender"], [])


SMOKING_CASES_BY_GENDER_SQL = f"""
WITH {COMPLETE_CTE}
SELECT gender, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct FROM complete
WHERE stroke = 1 AND smoking_status = 'smokes' GROUP BY gender
"""


def diabetic_women_outcomes(complete: DataFrame) -> DataFrame:
    """Outcome split of women with average glucose above 140."""
    kept = complete.where((F.col("gender") == "Female") & (F.col("avg_glucose_level") > 140))
    return count_share(kept, ["stroke"], [])


DIABETIC_WOMEN_OUTCOMES_SQL = f"""
WITH {COMPLETE_CTE}
SELECT stroke, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct FROM complete
WHERE gender = 'Female' AND avg_glucose_level > 140 GROUP BY stroke
"""


def stroke_rate_given(complete: DataFrame) -> DataFrame:
    """Stroke rate among patients with hypertension and among those with heart disease (two rows)."""
    conds = ["hypertension", "heart_disease"]
    wide = complete.agg(
        *[F.struct(F.count_if(F.col(c) == 1).alias("n"), F.count_if((F.col(c) == 1) & is_case()).alias("cases")).alias(c) for c in conds]
    )
    long = wide.unpivot([], conds, "condition", "v")
    return long.select(
        "condition",
        F.col("v.n").alias("n"),
        F.col("v.cases").alias("cases"),
        F.try_divide(F.lit(100.0) * F.col("v.cases"), F.col("v.n")).alias("pct"),
    )


STROKE_RATE_GIVEN_SQL = f"""
WITH {COMPLETE_CTE}
SELECT 'hypertension' AS condition, count(*) FILTER (WHERE hypertension = 1) AS n,
       count(*) FILTER (WHERE hypertension = 1 AND stroke = 1) AS cases,
       100.0 * count(*) FILTER (WHERE hypertension = 1 AND stroke = 1) / nullif(count(*) FILTER (WHERE hypertension = 1), 0) AS pct
FROM complete
UNION ALL
SELECT 'heart_disease', count(*) FILTER (WHERE heart_disease = 1),
       count(*) FILTER (WHERE heart_disease = 1 AND stroke = 1),
       100.0 * count(*) FILTER (WHERE heart_disease = 1 AND stroke = 1) / nullif(count(*) FILTER (WHERE heart_disease = 1), 0)
FROM complete
"""


def case_modal_bmi(complete: DataFrame) -> DataFrame:
    """The most frequent BMI among cases (smallest on ties); one row, null when there is no case."""
    counts = complete.where(is_case()).groupBy("bmi").agg(F.count("*").alias("n"))
    best = counts.agg(F.min(F.struct((-F.col("n")).alias("k"), F.col("bmi").alias("bmi"))).alias("m"))
    return best.select(F.col("m.bmi").alias("bmi"))


CASE_MODAL_BMI_SQL = f"""
WITH {COMPLETE_CTE},
c AS (SELECT bmi, count(*) AS n FROM complete WHERE stroke = 1 GROUP BY bmi)
SELECT (SELECT bmi FROM c ORDER BY n DESC, bmi LIMIT 1) AS bmi
"""


def stroke_rate_by_weight(complete: DataFrame) -> DataFrame:
    """Stroke rate per strict BMI band; BMI of exactly 25 or 30 is left out."""
    banded = complete.withColumn("band", bands.bmi_3("bmi")).where(F.col("band").isNotNull())
    return rate(banded, ["band"])


STROKE_RATE_BY_WEIGHT_SQL = f"""
WITH {COMPLETE_CTE},
b AS (SELECT stroke, CASE WHEN bmi < 25 THEN 'healthy' WHEN bmi > 25 AND bmi < 30 THEN 'over' WHEN bmi > 30 THEN 'obese' END AS band
      FROM complete)
SELECT band, count(*) AS n, count(*) FILTER (WHERE stroke = 1) AS cases,
       100.0 * count(*) FILTER (WHERE stroke = 1) / count(*) AS pct
FROM b WHERE band IS NOT NULL GROUP BY band
"""


def stroke_rate_by_gender(complete: DataFrame) -> DataFrame:
    """Stroke rate per gender."""
    return rate(complete, ["gender"])


STROKE_RATE_BY_GENDER_SQL = f"""
WITH {COMPLETE_CTE}
SELECT gender, count(*) AS n, count(*) FILTER (WHERE stroke = 1) AS cases,
       100.0 * count(*) FILTER (WHERE stroke = 1) / count(*) AS pct
FROM complete GROUP BY gender
"""


def stroke_risk_factors(complete: DataFrame) -> DataFrame:
    """Odds ratio of stroke per risk factor, crude and adjusted for gender and age (Mantel-Haenszel).

    One scan counts exposed and unexposed cases and others of all factors per gender and year of age;
    the ratios work on those few groups. A ratio with denominator 0 is null.
    """
    smokes = F.col("smoking_status")
    exposures = {
        "hypertension": F.col("hypertension") == 1,
        "heart_disease": F.col("heart_disease") == 1,
        "high_glucose": F.col("avg_glucose_level") > 140,
        "overweight": F.col("bmi") > 25,
        "married": F.col("ever_married") == "Yes",
        "smoker": smokes == "smokes",
    }

    def counted(factor, exposed):
        exposed = F.coalesce(exposed, F.lit(False))
        other = ~exposed & smokes.eqNullSafe("never smoked") if factor == "smoker" else ~exposed
        cells = {"a": exposed & is_case(), "b": exposed & ~is_case(), "c": other & is_case(), "d": other & ~is_case()}
        return F.struct(F.lit(factor).alias("factor"), *[F.count_if(cell).cast("double").alias(name) for name, cell in cells.items()])

    groups = complete.groupBy("gender", F.floor("age")).agg(F.array(*[counted(*e) for e in exposures.items()]).alias("factors"))
    a, b, c, d = (F.col(name) for name in "abcd")
    size = a + b + c + d
    return groups.select(F.inline("factors")).groupBy("factor").agg(
        F.sum(a + b).cast("long").alias("n_exposed"),
        F.sum(c + d).cast("long").alias("n_unexposed"),
        F.try_divide(F.sum(a) * F.sum(d), F.sum(b) * F.sum(c)).alias("crude_odds_ratio"),
        F.try_divide(F.sum(F.try_divide(a * d, size)), F.sum(F.try_divide(b * c, size))).alias("adjusted_odds_ratio"),
    )


STROKE_RISK_FACTORS_SQL = f"""
WITH {COMPLETE_CTE},
f AS (SELECT unnest(['hypertension', 'heart_disease', 'high_glucose', 'overweight', 'married', 'smoker']) AS factor,
             unnest([hypertension = 1, heart_disease = 1, avg_glucose_level > 140, bmi > 25, ever_married = 'Yes',
                     CASE smoking_status WHEN 'smokes' THEN true WHEN 'never smoked' THEN false END]) AS exposed,
             gender, trunc(age) AS years, stroke
      FROM complete),
g AS (SELECT factor, gender, years, count(*)::DOUBLE AS n,
             (count(*) FILTER (WHERE exposed AND stroke = 1))::DOUBLE AS a, (count(*) FILTER (WHERE exposed AND stroke = 0))::DOUBLE AS b,
             (count(*) FILTER (WHERE NOT exposed AND stroke = 1))::DOUBLE AS c, (count(*) FILTER (WHERE NOT exposed AND stroke = 0))::DOUBLE AS d
      FROM f WHERE exposed IS NOT NULL GROUP BY ALL)
SELECT factor, sum(a + b)::BIGINT AS n_exposed, sum(c + d)::BIGINT AS n_unexposed,
       sum(a) * sum(d) / nullif(sum(b) * sum(c), 0) AS crude_odds_ratio,
       sum(a * d / n) / nullif(sum(b * c / n), 0) AS adjusted_odds_ratio
FROM g GROUP BY factor
"""


def minor_cases(complete: DataFrame) -> DataFrame:
    """Stroke cases younger than 18, all profile columns."""
    return complete.where(is_case() & (F.col("age") < 18))


MINOR_CASES_SQL = f"""
WITH {COMPLETE_CTE}
SELECT * FROM complete WHERE stroke = 1 AND age < 18
"""


def gender_work_crosstab(complete: DataFrame) -> DataFrame:
    """Adults: work-type shares within each (stroke, gender), zero-filled."""
    return crosstab(complete.where(F.col("age") >= 18), ["stroke", "gender"], "work_type")


def gender_smoking_crosstab(complete: DataFrame) -> DataFrame:
    """Smoking-status shares within each (stroke, gender), zero-filled."""
    return crosstab(complete, ["stroke", "gender"], "smoking_status")


def gender_heart_crosstab(complete: DataFrame) -> DataFrame:
    """Heart-disease shares within each (stroke, gender), zero-filled."""
    return crosstab(complete, ["stroke", "gender"], "heart_disease")


def gender_stage_crosstab(complete: DataFrame) -> DataFrame:
    """Six-stage life-stage shares within each (stroke, gender), zero-filled; unstaged ages are left out."""
    staged = complete.withColumn("stage", bands.life_stage_6("age")).where(F.col("stage").isNotNull())
    return crosstab(staged, ["stroke", "gender"], "stage")


def _crosstab_sql(col: str, source: str, where: str = "TRUE") -> str:
    return f"""
WITH {COMPLETE_CTE},
k AS (SELECT stroke, gender, {source} AS {col} FROM complete WHERE {where}),
p AS (SELECT DISTINCT stroke, gender FROM k), v AS (SELECT DISTINCT {col} FROM k),
c AS (SELECT stroke, gender, {col}, count(*) AS n FROM k GROUP BY stroke, gender, {col}),
g AS (SELECT p.stroke, p.gender, v.{col}, coalesce(c.n, 0) AS n FROM p CROSS JOIN v
      LEFT JOIN c ON c.stroke = p.stroke AND c.gender = p.gender AND c.{col} = v.{col})
SELECT stroke, gender, {col}, n / sum(n) OVER (PARTITION BY stroke, gender) AS share FROM g
"""


GENDER_WORK_CROSSTAB_SQL = _crosstab_sql("work_type", "work_type", "age >= 18")
GENDER_SMOKING_CROSSTAB_SQL = _crosstab_sql("smoking_status", "smoking_status")
GENDER_HEART_CROSSTAB_SQL = _crosstab_sql("heart_disease", "heart_disease")
GENDER_STAGE_CROSSTAB_SQL = _crosstab_sql(
    "stage",
    "CASE WHEN age > 0 AND age <= 6 THEN 'infant' WHEN age > 6 AND age <= 12 THEN 'child' WHEN age > 12 AND age <= 20 THEN 'teen' "
    "WHEN age > 20 AND age <= 25 THEN 'young' WHEN age > 25 AND age <= 60 THEN 'adult' WHEN age > 60 AND age <= 100 THEN 'senior' END",
    "age > 0 AND age <= 100",
)


def stroke_prevalence(complete: DataFrame) -> DataFrame:
    """Class balance of the stroke label, with percentages."""
    return count_share(complete, ["stroke"], [])


STROKE_PREVALENCE_SQL = f"""
WITH {COMPLETE_CTE}
SELECT stroke, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct FROM complete GROUP BY stroke
"""


def cases_by_work(complete: DataFrame) -> DataFrame:
    """Work-type split of the stroke cases."""
    return count_share(complete.where(is_case()), ["work_type"], [])


CASES_BY_WORK_SQL = f"""
WITH {COMPLETE_CTE}
SELECT work_type, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct FROM complete WHERE stroke = 1 GROUP BY work_type
"""


def marriage_share_by_outcome(complete: DataFrame) -> DataFrame:
    """Patients per (stroke, ever_married), with the percentage within each outcome."""
    return count_share(complete, ["stroke", "ever_married"], ["stroke"])


MARRIAGE_SHARE_BY_OUTCOME_SQL = f"""
WITH {COMPLETE_CTE}
SELECT stroke, ever_married, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY stroke) AS pct
FROM complete GROUP BY stroke, ever_married
"""


def cases_by_age(complete: DataFrame) -> DataFrame:
    """Stroke cases per exact age, in age order."""
    return complete.where(is_case()).groupBy("age").agg(F.count("*").alias("n")).orderBy("age")


CASES_BY_AGE_SQL = f"""
WITH {COMPLETE_CTE}
SELECT age, count(*) AS n FROM complete WHERE stroke = 1 GROUP BY age ORDER BY age
"""


def case_smoking_share(complete: DataFrame) -> DataFrame:
    """Percent of cases who smoke, and who smoke or formerly smoked; null when there is no case."""
    cases = complete.where(is_case())
    agg = cases.agg(
        F.count("*").alias("n"),
        F.count_if(F.col("smoking_status") == "smokes").alias("cur"),
        F.count_if(F.col("smoking_status").isin("smokes", "formerly smoked")).alias("ever"),
    )
    return agg.select(
        F.try_divide(F.lit(100.0) * F.col("cur"), F.col("n")).alias("pct_current"),
        F.try_divide(F.lit(100.0) * F.col("ever"), F.col("n")).alias("pct_ever"),
    )


CASE_SMOKING_SHARE_SQL = f"""
WITH {COMPLETE_CTE}
SELECT 100.0 * count(*) FILTER (WHERE smoking_status = 'smokes') / nullif(count(*), 0) AS pct_current,
       100.0 * count(*) FILTER (WHERE smoking_status IN ('smokes', 'formerly smoked')) / nullif(count(*), 0) AS pct_ever
FROM complete WHERE stroke = 1
"""


def overweight_smoker_share(complete: DataFrame) -> DataFrame:
    """Percent of cases with BMI above 25 who smoke; null when there is no case."""
    cases = complete.where(is_case())
    agg = cases.agg(
        F.count("*").alias("n"),
        F.count_if((F.col("bmi") > 25) & (F.col("smoking_status") == "smokes")).alias("k"),
    )
    return agg.select(F.try_divide(F.lit(100.0) * F.col("k"), F.col("n")).alias("pct"))


OVERWEIGHT_SMOKER_SHARE_SQL = f"""
WITH {COMPLETE_CTE}
SELECT 100.0 * count(*) FILTER (WHERE bmi > 25 AND smoking_status = 'smokes') / nullif(count(*), 0) AS pct
FROM complete WHERE stroke = 1
"""
