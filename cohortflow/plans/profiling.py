"""Profiles of the patient tables: summaries, missing values, domains, distributions and
the rank-correlation matrix behind the exploratory charts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.codebooks import NOTEBOOK, encode
from cohortflow.functions.numeric import parse_double
from cohortflow.operators import stats
from cohortflow.plans.patients import COMPLETE_CTE

NUMERIC = ["age", "hypertension", "heart_disease", "avg_glucose_level", "bmi", "stroke"]
CATEGORICAL = ["gender", "ever_married", "work_type", "residence_type", "smoking_status"]
COUNTED = ["gender", "hypertension", "heart_disease", "ever_married", "work_type", "residence_type", "smoking_status"]
CORRELATED = [
    "gender", "age", "hypertension", "heart_disease", "ever_married", "work_type", "residence_type",
    "avg_glucose_level", "bmi", "smoking_status", "stroke",
]


def describe_patients(complete: DataFrame, approx: bool = False) -> DataFrame:
    """Numeric summary of the profile's numeric columns, exact or sketch quartiles."""
    return stats.describe(complete, NUMERIC, approx=approx)


DESCRIBE_PATIENTS_SQL = f"""
WITH {COMPLETE_CTE},
l AS (UNPIVOT (SELECT age::DOUBLE AS age, hypertension::DOUBLE AS hypertension, heart_disease::DOUBLE AS heart_disease,
                      avg_glucose_level, bmi, stroke::DOUBLE AS stroke FROM complete)
      ON age, hypertension, heart_disease, avg_glucose_level, bmi, stroke INTO NAME "column" VALUE v)
SELECT "column", count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM l GROUP BY "column"
"""


def describe_case_age_by_marriage(complete: DataFrame) -> DataFrame:
    """Summary of the age of stroke cases per marital status."""
    return stats.describe_by(complete.where(F.col("stroke") == 1), ["ever_married"], "age")


DESCRIBE_CASE_AGE_BY_MARRIAGE_SQL = f"""
WITH {COMPLETE_CTE}
SELECT ever_married, count(age) AS n, avg(age) AS mean, stddev_samp(age) AS std, min(age) AS min,
       quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median, quantile_cont(age, 0.75) AS q3, max(age) AS max
FROM complete WHERE stroke = 1 GROUP BY ever_married
"""


def null_profile(raw: DataFrame) -> DataFrame:
    """Missing counts of the raw table; BMI counts as missing when it does not read as a number."""
    return stats.null_profile(raw, missing={"bmi": parse_double("bmi").isNull()}, dtypes={"bmi": "double"})


NULL_PROFILE_SQL = """
WITH p AS (SELECT * REPLACE (CASE WHEN isnan(TRY_CAST(trim(bmi) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(bmi) AS DOUBLE) END AS bmi)
           FROM stroke_patients),
c AS (SELECT count(*) AS n, count(id) AS id, count(gender) AS gender, count(age) AS age, count(hypertension) AS hypertension,
             count(heart_disease) AS heart_disease, count(ever_married) AS ever_married, count(work_type) AS work_type,
             count(residence_type) AS residence_type, count(avg_glucose_level) AS avg_glucose_level, count(bmi) AS bmi,
             count(smoking_status) AS smoking_status, count(stroke) AS stroke FROM p),
u AS (UNPIVOT c ON id, gender, age, hypertension, heart_disease, ever_married, work_type, residence_type,
      avg_glucose_level, bmi, smoking_status, stroke INTO NAME "column" VALUE nn),
t("column", dtype) AS (VALUES ('id', 'bigint'), ('gender', 'string'), ('age', 'double'), ('hypertension', 'int'),
      ('heart_disease', 'int'), ('ever_married', 'string'), ('work_type', 'string'), ('residence_type', 'string'),
      ('avg_glucose_level', 'double'), ('bmi', 'double'), ('smoking_status', 'string'), ('stroke', 'int'))
SELECT u."column", t.dtype, n - nn AS n_null, nn AS n_non_null FROM u JOIN t USING ("column")
"""


def distinct_values(raw: DataFrame) -> DataFrame:
    """The stored domain of each categorical column, nulls included."""
    return stats.distinct_values(raw, CATEGORICAL)


DISTINCT_VALUES_SQL = """
WITH c AS (SELECT gender, ever_married, work_type, residence_type, smoking_status FROM stroke_patients)
SELECT DISTINCT "column", value
FROM c UNPIVOT INCLUDE NULLS (value FOR "column" IN (gender, ever_married, work_type, residence_type, smoking_status))
"""


def category_counts(complete: DataFrame) -> DataFrame:
    """Patients per category value (as text) and outcome, for every categorical column and flag."""
    return stats.category_counts(complete, COUNTED, "stroke")


CATEGORY_COUNTS_SQL = f"""
WITH {COMPLETE_CTE},
w AS (SELECT stroke, gender, hypertension::VARCHAR AS hypertension, heart_disease::VARCHAR AS heart_disease,
             ever_married, work_type, residence_type, smoking_status FROM complete),
l AS (FROM w UNPIVOT INCLUDE NULLS
      (value FOR "column" IN (gender, hypertension, heart_disease, ever_married, work_type, residence_type, smoking_status)))
SELECT "column", value, stroke, count(*) AS n FROM l GROUP BY "column", value, stroke
"""


def glucose_histogram(complete: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width histogram of average glucose per outcome, with densities."""
    return stats.histogram(complete, "avg_glucose_level", bins, "stroke")


GLUCOSE_HISTOGRAM_SQL = f"""
WITH {COMPLETE_CTE},
s AS (SELECT stroke, min(avg_glucose_level) AS lo0, max(avg_glucose_level) AS hi0, count(*) AS n0,
             (max(avg_glucose_level) - min(avg_glucose_level)) / 20.0 AS w FROM complete GROUP BY stroke),
b AS (SELECT c.stroke, CASE WHEN hi0 = lo0 THEN 1 ELSE least(floor((avg_glucose_level - lo0) / w)::INT + 1, 20) END AS bin
      FROM complete c JOIN s USING (stroke)),
k AS (SELECT stroke, bin, count(*) AS n FROM b GROUP BY stroke, bin),
g AS (SELECT s.*, unnest(range(1, CASE WHEN hi0 = lo0 THEN 2 ELSE 21 END)) AS bin FROM s),
o AS (SELECT g.stroke, g.bin::INT AS bin,
             CASE WHEN hi0 = lo0 THEN lo0 ELSE lo0 + (g.bin - 1) * w END AS lo,
             CASE WHEN hi0 = lo0 THEN hi0 ELSE lo0 + g.bin * w END AS hi,
             coalesce(k.n, 0) AS n, n0, hi0 = lo0 AS flat
      FROM g LEFT JOIN k ON k.stroke = g.stroke AND k.bin = g.bin)
SELECT stroke, bin, lo, hi, n, CASE WHEN flat THEN NULL ELSE n / (n0 * (hi - lo)) END AS density FROM o
"""


def glucose_density(complete: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of average glucose per outcome on an evenly spaced grid."""
    return stats.density_curve(complete, "avg_glucose_level", points, "stroke")


GLUCOSE_DENSITY_SQL = f"""
WITH {COMPLETE_CTE},
s AS (SELECT stroke, count(*) AS n, stddev_samp(avg_glucose_level) AS sd, min(avg_glucose_level) AS lo,
             max(avg_glucose_level) AS hi FROM complete GROUP BY stroke HAVING count(*) >= 2 AND stddev_samp(avg_glucose_level) > 0),
h AS (SELECT *, sd * pow(n::DOUBLE, -0.2) AS bw FROM s),
g AS (SELECT stroke, n, bw, p AS point, (lo - 3 * bw) + p * ((hi + 3 * bw) - (lo - 3 * bw)) / 199.0 AS x
      FROM h, range(0, 200) r(p))
SELECT g.stroke, g.point::INT AS point, g.x,
       sum(exp(-0.5 * ((g.x - c.avg_glucose_level) / g.bw) ^ 2) / sqrt(2 * pi())) / (g.n * g.bw) AS density
FROM g JOIN complete c ON c.stroke = g.stroke GROUP BY g.stroke, g.point, g.x, g.n, g.bw
"""


def case_age_box_by_work(complete: DataFrame) -> DataFrame:
    """Box-plot statistics of the age of adult cases per work type."""
    adults = complete.where((F.col("stroke") == 1) & (F.col("age") > 18))
    return stats.box_stats(adults, "age", "work_type")


CASE_AGE_BOX_BY_WORK_SQL = f"""
WITH {COMPLETE_CTE},
a AS (SELECT work_type, age FROM complete WHERE stroke = 1 AND age > 18),
q AS (SELECT work_type, quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median, quantile_cont(age, 0.75) AS q3
      FROM a GROUP BY work_type),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS flo, q3 + 1.5 * (q3 - q1) AS fhi FROM q)
SELECT f.work_type, q1, median, q3, min(age) FILTER (WHERE age >= flo) AS whisker_lo,
       max(age) FILTER (WHERE age <= fhi) AS whisker_hi, count(*) FILTER (WHERE age < flo OR age > fhi) AS n_outliers
FROM a JOIN f USING (work_type) GROUP BY f.work_type, q1, median, q3
"""


def correlation_matrix(complete: DataFrame) -> DataFrame:
    """Pearson correlation of dense ranks of the eleven chart columns.

    Categories are first put in the exploratory codebook's order, then every column is
    replaced by the 0-based dense rank of its value; this differs from Spearman under ties.
    """
    coded = complete.withColumns({c: encode(c, NOTEBOOK[c]) for c in CATEGORICAL})
    ranked = stats.rank_encode(coded, CORRELATED)
    return stats.correlation_matrix(ranked, CORRELATED)


def _correlation_sql() -> str:
    codes = {
        c: "CASE " + c + " " + " ".join(f"WHEN '{k}' THEN {v}" for k, v in NOTEBOOK[c].items()) + " END"
        for c in CATEGORICAL
    }
    coded = ", ".join(f"{codes.get(c, c)}::DOUBLE AS {c}" for c in CORRELATED)
    ranked = ", ".join(f"(dense_rank() OVER (ORDER BY {c}) - 1)::DOUBLE AS {c}" for c in CORRELATED)
    cells = []
    for a in CORRELATED:
        for b in CORRELATED:
            r = f"CASE WHEN stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 THEN " + (
                "1.0" if a == b else f"covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b}))"
            ) + " END"
            cells.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {r} AS r FROM r")
    return (
        f"WITH {COMPLETE_CTE},\nc AS (SELECT {coded} FROM complete),\nr AS (SELECT {ranked} FROM c)\n"
        + "\nUNION ALL\n".join(cells)
    )


CORRELATION_MATRIX_SQL = _correlation_sql()


def describe_patients_approx(complete: DataFrame) -> DataFrame:
    """The summary of ``describe_patients`` with sketch-based quartiles (rank error below 1/10000)."""
    return stats.describe(complete, NUMERIC, approx=True)
