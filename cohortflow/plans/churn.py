"""Which card customers are about to leave the bank.

A random forest learns from the cleaned customers what those who left had in common. Categories
enter as their codes. The client number only decides the part, and the classes are weighted so that
the few who left count as much as those who stayed.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators import ml
from cohortflow.plans.cards import CODE_COLUMNS, prepare_card_customers
from cohortflow.plans.patients import split_parts

CHURN_SPLIT_SEED = 2207
CHURN_FOREST = dict(numTrees=60, maxDepth=8, minInstancesPerNode=5, seed=41)
# Every real value is 0 or more, so trees can tell a missing one apart.
MISSING = -1.0
NOT_FEATURES = {"clientnum", "attrition_code", *CODE_COLUMNS.values()}


def churn_features(raw: DataFrame) -> tuple[DataFrame, list[str]]:
    """Cleaned customers with ``part``, ``label`` (1 for those who left) and features as doubles; and
    the names of the features."""
    prepared = prepare_card_customers(raw)
    names = [c for c in prepared.columns if c not in NOT_FEATURES]
    values = [F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None)), F.lit(MISSING)).alias(c) for c in names]
    label = (F.col("attrition_flag") == "Attrited Customer").cast("double").alias("label")
    return split_parts(prepared.select("clientnum", label, *values), CHURN_SPLIT_SEED, key="clientnum"), names


def fit_churn(raw: DataFrame) -> PipelineModel:
    """Fit the forest on the train part."""
    customers, names = churn_features(raw)
    train = customers.where("part = 'train'").withColumnRenamed("clientnum", "id")
    share = train.agg(F.avg("label")).first()[0] or 0.5
    weighted = train.withColumn("weight", F.when(F.col("label") == 1, 1 - share).otherwise(share))
    forest = RandomForestClassifier(labelCol="label", weightCol="weight", **CHURN_FOREST)
    return ml.fit_pipeline(weighted, [ml.assemble_features(names), forest])


def churn_scores(model: PipelineModel, raw: DataFrame) -> DataFrame:
    """Every cleaned customer with part, label, probability of leaving and prediction."""
    scored = ml.score(model, churn_features(raw)[0], ["clientnum", "part", F.col("label").cast("int").alias("label")])
    prediction = (F.col("probability") > 0.5).cast("int").alias("prediction")
    return scored.select("clientnum", "part", "label", "probability", prediction)
