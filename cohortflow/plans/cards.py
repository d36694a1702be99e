"""Credit-card customer analyses.

All of them start from the cleaned table: rows with an unknown or missing education level,
marital status or income band are removed, a repeated client number counts once, and the
two scores of an old external classifier are dropped. Means are truncated to whole numbers,
as the original reports print them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.codebooks import CARDS, encode
from cohortflow.operators.windows import top_per_group

UNKNOWN_CHECKED = ["education_level", "marital_status", "income_category"]
DROPPED = ["nb_attrition_score_1", "nb_attrition_score_2"]
CODE_COLUMNS = {
    "attrition_code": "attrition_flag",
    "gender_code": "gender",
    "education_code": "education_level",
    "marital_code": "marital_status",
    "income_code": "income_category",
    "card_code": "card_category",
}


def clean_cards(raw: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Known categories only, one row per client, classifier scores dropped.

    With ``cols``, only those columns (and ``clientnum``) are kept, before de-duplication, so
    the scan reads just them. Repeated rows of a client are identical copies, so ``distinct``
    over the projection (a hash aggregate without sorting) leaves one row per client.
    """
    known = F.lit(True)
    for c in UNKNOWN_CHECKED:
        known = known & F.col(c).isNotNull() & (F.col(c) != F.lit("Unknown"))
    kept = raw.where(known).drop(*DROPPED)
    if cols is not None:
        kept = kept.select("clientnum", *[c for c in cols if c != "clientnum"])
    return kept.distinct()


def prepare_card_customers(raw: DataFrame) -> DataFrame:
    """The cleaned table with six integer code columns added (unmapped text codes to null)."""
    cleaned = clean_cards(raw)
    return cleaned.withColumns({code: encode(src, CARDS[src]) for code, src in CODE_COLUMNS.items()})


def labelled_and_coded(prepared: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the prepared table into the labelled version and the coded version.

    The coded version carries the same columns in the same order with each coded category
    replaced by its integer, and both keep ``clientnum``, so the two files can be aligned.
    """
    labelled_cols = [c for c in prepared.columns if c not in CODE_COLUMNS]
    code_of = {src: code for code, src in CODE_COLUMNS.items()}
    labelled = prepared.select(*labelled_cols)
    coded = prepared.select(*[F.col(code_of[c]).alias(c) if c in code_of else F.col(c) for c in labelled_cols])
    return labelled, coded


_CLEAN_SQL = """
cleaned AS (SELECT DISTINCT * EXCLUDE (nb_attrition_score_1, nb_attrition_score_2) FROM card_customers
            WHERE education_level IS NOT NULL AND education_level <> 'Unknown'
              AND marital_status IS NOT NULL AND marital_status <> 'Unknown'
              AND income_category IS NOT NULL AND income_category <> 'Unknown')
"""

PREPARE_CARD_CUSTOMERS_SQL = f"""
WITH {_CLEAN_SQL}
SELECT *,
  CASE attrition_flag WHEN 'Attrited Customer' THEN 0 WHEN 'Existing Customer' THEN 1 END AS attrition_code,
  CASE gender WHEN 'F' THEN 0 WHEN 'M' THEN 1 END AS gender_code,
  CASE education_level WHEN 'Uneducated' THEN 0 WHEN 'High School' THEN 1 WHEN 'Graduate' THEN 2
       WHEN 'College' THEN 3 WHEN 'Post-Graduate' THEN 4 WHEN 'Doctorate' THEN 5 END AS education_code,
  CASE marital_status WHEN 'Single' THEN 0 WHEN 'Married' THEN 1 WHEN 'Divorced' THEN 3 END AS marital_code,
  CASE income_category WHEN 'Less than $40K' THEN 0 WHEN '$40K - $60K' THEN 1 WHEN '$60K - $80K' THEN 2
       WHEN '$80K - $120K' THEN 3 WHEN '$120K +' THEN 4 END AS income_code,
  CASE card_category WHEN 'Blue' THEN 0 WHEN 'Silver' THEN 1 WHEN 'Gold' THEN 2 WHEN 'Platinum' THEN 3 END AS card_code
FROM cleaned
"""


def most_common(cards: DataFrame, group: list[str], value: list[str]) -> DataFrame:
    """Per group, the value combination with the most customers; ties go to the smallest values."""
    counts = cards.dropna(subset=[*group, *value]).groupBy(*group, *value).agg(F.count("*").alias("n"))
    return top_per_group(counts, group, [F.col("n").desc(), *[F.col(v).asc() for v in value]])


def top_card_by_gender(raw: DataFrame) -> DataFrame:
    """Per gender, the most common card category (smallest on ties)."""
    return most_common(clean_cards(raw, ["gender", "card_category"]), ["gender"], ["card_category"])


TOP_CARD_BY_GENDER_SQL = f"""
WITH {_CLEAN_SQL}
SELECT gender, card_category, count(*) AS n FROM cleaned
WHERE gender IS NOT NULL AND card_category IS NOT NULL GROUP BY gender, card_category
QUALIFY row_number() OVER (PARTITION BY gender ORDER BY n DESC, card_category) = 1
"""


def top_income_by_education(raw: DataFrame) -> DataFrame:
    """Per education level, the most common income band (smallest on ties)."""
    return most_common(clean_cards(raw, ["education_level", "income_category"]), ["education_level"], ["income_category"])


TOP_INCOME_BY_EDUCATION_SQL = f"""
WITH {_CLEAN_SQL}
SELECT education_level, income_category, count(*) AS n FROM cleaned GROUP BY education_level, income_category
QUALIFY row_number() OVER (PARTITION BY education_level ORDER BY n DESC, income_category) = 1
"""


def churn_by_age(raw: DataFrame) -> DataFrame:
    """Attrited customers per age: count and truncated mean months on book."""
    attrited = clean_cards(raw, ["attrition_flag", "customer_age", "months_on_book"]).where(
        (F.col("attrition_flag") == "Attrited Customer") & F.col("customer_age").isNotNull() & F.col("months_on_book").isNotNull()
    )
    per_age = attrited.groupBy("customer_age").agg(
        F.count("*").alias("n"), F.sum(F.col("months_on_book").cast("long")).alias("months")
    )
    return per_age.select(
        F.lit("Attrited Customer").alias("attrition_flag"),
        "customer_age",
        "n",
        F.expr("months div n").alias("mean_months"),
    )


def top_churn_age(raw: DataFrame) -> DataFrame:
    """The age with the most attrited customers (smaller age on ties), with its mean tenure."""
    return churn_by_age(raw).orderBy(F.col("n").desc(), F.col("customer_age").asc()).limit(1)


def top_churn_age_by_tenure(raw: DataFrame) -> DataFrame:
    """The age whose attrited customers have the longest truncated mean tenure (smaller age on ties)."""
    return churn_by_age(raw).orderBy(F.col("mean_months").desc(), F.col("customer_age").asc()).limit(1)


_CHURN_SQL = f"""
WITH {_CLEAN_SQL},
a AS (SELECT customer_age, count(*) AS n, sum(months_on_book) // count(*) AS mean_months FROM cleaned
      WHERE attrition_flag = 'Attrited Customer' AND customer_age IS NOT NULL AND months_on_book IS NOT NULL
      GROUP BY customer_age)
SELECT 'Attrited Customer' AS attrition_flag, customer_age, n, mean_months::BIGINT AS mean_months FROM a
"""
TOP_CHURN_AGE_SQL = _CHURN_SQL + "ORDER BY n DESC, customer_age LIMIT 1"
TOP_CHURN_AGE_BY_TENURE_SQL = _CHURN_SQL + "ORDER BY mean_months DESC, customer_age LIMIT 1"


def top_profile_by_attrition(raw: DataFrame) -> DataFrame:
    """Most common (gender, marital status) per attrition flag; 'F' reads Female, anything else Male."""
    cards = clean_cards(raw, ["attrition_flag", "gender", "marital_status"]).withColumn(
        "gender", F.when(F.col("gender") == "F", F.lit("Female")).otherwise(F.lit("Male"))
    )
    return most_common(cards, ["attrition_flag"], ["gender", "marital_status"])


TOP_PROFILE_BY_ATTRITION_SQL = f"""
WITH {_CLEAN_SQL},
g AS (SELECT attrition_flag, CASE WHEN gender = 'F' THEN 'Female' ELSE 'Male' END AS gender, marital_status FROM cleaned)
SELECT attrition_flag, gender, marital_status, count(*) AS n FROM g GROUP BY attrition_flag, gender, marital_status
QUALIFY row_number() OVER (PARTITION BY attrition_flag ORDER BY n DESC, gender, marital_status) = 1
"""


def credit_limit_by_age_band(raw: DataFrame, width: int = 10) -> DataFrame:
    """Truncated mean of truncated credit limits per age band [lo, lo + width - 1]."""
    cards = clean_cards(raw, ["customer_age", "credit_limit"]).dropna(subset=["customer_age", "credit_limit"])
    lo = (F.floor(F.col("customer_age") / F.lit(width)) * F.lit(width)).cast("int")
    per_band = cards.groupBy(lo.alias("lo")).agg(
        F.sum(F.col("credit_limit").cast("long")).alias("s"), F.count("*").alias("c")
    )
    return per_band.select("lo", (F.col("lo") + F.lit(width - 1)).alias("hi"), F.expr("s div c").alias("mean_limit")).orderBy("lo")


CREDIT_LIMIT_BY_AGE_BAND_SQL = f"""
WITH {_CLEAN_SQL},
b AS (SELECT (floor(customer_age / 10) * 10)::INT AS lo, trunc(credit_limit)::BIGINT AS lim FROM cleaned
      WHERE customer_age IS NOT NULL AND credit_limit IS NOT NULL)
SELECT lo, lo + 9 AS hi, (sum(lim) // count(*))::BIGINT AS mean_limit FROM b GROUP BY lo ORDER BY lo
"""


def age_by_utilization_band(raw: DataFrame, width: int = 10) -> DataFrame:
    """Truncated mean age per band of the truncated utilisation percentage, [lo, lo + width]."""
    cards = clean_cards(raw, ["avg_utilization_ratio", "customer_age"]).dropna(subset=["avg_utilization_ratio", "customer_age"])
    pct = (F.col("avg_utilization_ratio") * F.lit(100.0)).cast("int")
    lo = (F.floor(pct / F.lit(width)) * F.lit(width)).cast("int")
    per_band = cards.groupBy(lo.alias("lo")).agg(
        F.sum(F.col("customer_age").cast("long")).alias("s"), F.count("*").alias("c")
    )
    return per_band.select("lo", (F.col("lo") + F.lit(width)).alias("hi"), F.expr("s div c").alias("mean_age"))


AGE_BY_UTILIZATION_BAND_SQL = f"""
WITH {_CLEAN_SQL},
b AS (SELECT (floor(trunc(avg_utilization_ratio * 100.0) / 10) * 10)::INT AS lo, customer_age FROM cleaned
      WHERE avg_utilization_ratio IS NOT NULL AND customer_age IS NOT NULL)
SELECT lo, lo + 10 AS hi, (sum(customer_age) // count(*))::BIGINT AS mean_age FROM b GROUP BY lo
"""


def tenure_survival(raw: DataFrame) -> DataFrame:
    """Share of customers per card category who stay longer than each month, by Kaplan and Meier.

    Customers who are still with the bank count as at risk up to their present month and not after
    it, so they neither pass for leavers nor for customers who stay for ever. Customers without a
    known tenure are left out. The windows run over one row per category and month.
    """
    known = clean_cards(raw, ["card_category", "months_on_book", "attrition_flag"]).where("months_on_book is not null")
    months = known.groupBy("card_category", F.col("months_on_book").cast("int").alias("month")).agg(
        F.count("*").alias("_n"), F.count_if(F.col("attrition_flag") == "Attrited Customer").alias("n_left")
    )
    line = Window.partitionBy("card_category").orderBy("month")
    at_risk = F.sum("_n").over(line.rowsBetween(0, Window.unboundedFollowing))
    stays = F.product(1 - F.col("n_left") / F.col("at_risk")).over(line.rowsBetween(Window.unboundedPreceding, 0))
    return months.withColumn("at_risk", at_risk).select("card_category", "month", "at_risk", "n_left", stays.alias("survival"))


CARD_TENURE_SURVIVAL_SQL = f"""
WITH {_CLEAN_SQL},
m AS (SELECT card_category, months_on_book AS month, count(*) AS n,
                  count(*) FILTER (WHERE attrition_flag = 'Attrited Customer') AS n_left
           FROM cleaned WHERE months_on_book IS NOT NULL GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (PARTITION BY card_category ORDER BY month DESC)::BIGINT AS at_risk FROM m)
SELECT card_category, month, at_risk, n_left,
       product(1 - n_left / at_risk) OVER (PARTITION BY card_category ORDER BY month) AS survival
FROM r
"""
