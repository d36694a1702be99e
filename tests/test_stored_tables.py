"""Streams and models over stored tables: feeds of several files, large ids, tables that change."""

# Every row these tests build by hand (patients, feed lines) is made up for these tests.

import os

import pytest
from pyspark.sql import functions as F
from cohortflow.operators import ml
from cohortflow.plans import models as M

from tests.conftest import scratch
from tests.test_ml import planted

RECORD = "9007199254740993,0,67.0,4,0,1,1,3,1,228.69,36.6,2"


def test_models_follow_the_patient_table(spark):
    base = scratch()
    table = f"{base}/stroke_patients.parquet"
    planted(spark, 600).write.parquet(table)
    before = M.model_path(spark, base, "stroke_tree")
    assert M.model_path(spark, base, "stroke_tree") == before
    planted(spark, 700).where("id >= 600").write.mode("append").parquet(table)
    assert M.model_path(spark, base, "stroke_tree") != before


def test_training_rows_are_dealt_alike_however_stored(spark):
    rows = spark.range(500).withColumn("x", F.col("id") * 2)
    place = lambda df: [(r["p"], r["id"]) for r in ml.balanced(df).select(F.spark_partition_id().alias("p"), "id").collect()]
    assert place(rows.repartition(3)) == place(rows.repartition(11, "x"))


def test_labels_of_cases_alone_stay_one(spark):
    assert {r["label"] for r in ml.index_label(spark.createDataFrame([(1,), (1,)], "stroke int"), "stroke").collect()} == {1.0}
