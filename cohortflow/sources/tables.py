"""The seven raw domain tables, read from Parquet with their declared schemas.

Reading with an explicit schema keeps every job on the same types whatever the writer
inferred, and lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "purchases": T.StructType(
        [
            T.StructField("sale_id", T.LongType()),
            T.StructField("transaction_ts", T.TimestampNTZType()),
            T.StructField("product", T.StringType()),
            T.StructField("price", T.LongType()),
            T.StructField("payment_type", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("city", T.StringType()),
            T.StructField("state", T.StringType()),
            T.StructField("country", T.StringType()),
            T.StructField("account_created", T.TimestampNTZType()),
            T.StructField("last_login", T.TimestampNTZType()),
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType()),
        ]
    ),
    "card_customers": T.StructType(
        [
            T.StructField("clientnum", T.LongType()),
            T.StructField("attrition_flag", T.StringType()),
            T.StructField("customer_age", T.IntegerType()),
            T.StructField("gender", T.StringType()),
            T.StructField("dependent_count", T.IntegerType()),
            T.StructField("education_level", T.StringType()),
            T.StructField("marital_status", T.StringType()),
            T.StructField("income_category", T.StringType()),
            T.StructField("card_category", T.StringType()),
            T.StructField("months_on_book", T.IntegerType()),
            T.StructField("total_relationship_count", T.IntegerType()),
            T.StructField("months_inactive_12_mon", T.IntegerType()),
            T.StructField("contacts_count_12_mon", T.IntegerType()),
            T.StructField("credit_limit", T.DoubleType()),
            T.StructField("total_revolving_bal", T.DoubleType()),
            T.StructField("avg_open_to_buy", T.DoubleType()),
            T.StructField("total_amt_chng_q4_q1", T.DoubleType()),
            T.StructField("total_trans_amt", T.DoubleType()),
            T.StructField("total_trans_ct", T.IntegerType()),
            T.StructField("total_ct_chng_q4_q1", T.DoubleType()),
            T.StructField("avg_utilization_ratio", T.DoubleType()),
            T.StructField("nb_attrition_score_1", T.DoubleType()),
            T.StructField("nb_attrition_score_2", T.DoubleType()),
        ]
    ),
    "stroke_patients": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("gender", T.StringType()),
            T.StructField("age", T.DoubleType()),
            T.StructField("hypertension", T.IntegerType()),
            T.StructField("heart_disease", T.IntegerType()),
            T.StructField("ever_married", T.StringType()),
            T.StructField("work_type", T.StringType()),
            T.StructField("residence_type", T.StringType()),
            T.StructField("avg_glucose_level", T.DoubleType()),
            T.StructField("bmi", T.StringType()),
            T.StructField("smoking_status", T.StringType()),
            T.StructField("stroke", T.IntegerType()),
        ]
    ),
    "patient_demographics": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("gender", T.StringType()),
            T.StructField("age", T.DoubleType()),
            T.StructField("ever_married", T.StringType()),
            T.StructField("work_type", T.StringType()),
            T.StructField("residence_type", T.StringType()),
        ]
    ),
    "patient_health": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("hypertension", T.IntegerType()),
            T.StructField("heart_disease", T.IntegerType()),
            T.StructField("avg_glucose_level", T.DoubleType()),
            T.StructField("bmi", T.DoubleType()),
            T.StructField("smoking_status", T.StringType()),
            T.StructField("stroke", T.IntegerType()),
        ]
    ),
    "patient_feed": T.StructType(
        [
            T.StructField("line_id", T.LongType()),
            T.StructField("feed", T.StringType()),
            T.StructField("received_at", T.TimestampNTZType()),
            T.StructField("line", T.StringType()),
        ]
    ),
    "sales_export": T.StructType([T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType())]),
}


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one domain table ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))
