"""Stroke probabilities that can be told to a patient: of those given 10 %, one in ten has a stroke.

A forest's share of votes ranks patients well, but it is no probability. An isotonic curve maps it to
the share of such patients who really had a stroke. Trees score the patients they learned from too
well, so the curve learns from scores of patients that a forest hasn't seen: each fold of the train part is scored
by a forest grown on the other folds. The forest that is published learns from the whole train part.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.numeric import hash_uniform
from cohortflow.operators import ml
from cohortflow.operators.relational import attach_scalar
from cohortflow.plans.models import forest_stages, parts

CALIBRATION_FOLDS, CALIBRATION_SEED = 3, 619
#: Decimals of the scores that the curve is fitted to. They bound its size, whatever the number of patients.
SCORE_DECIMALS = 4


def fit_calibrated(model_profile: DataFrame, forest: PipelineModel) -> PipelineModel:
    """``forest``, which is fitted on the train part, followed by its calibration curve."""
    train = ml.balanced(ml.add_folds(parts(model_profile)[0], CALIBRATION_FOLDS, CALIBRATION_SEED)).persist()

    def unseen_scores(fold: int) -> DataFrame:
        model = Pipeline(stages=forest_stages()).fit(train.where(F.col("fold") != fold))
        return ml.score(model, train.where(F.col("fold") == fold), ["label"]).select("label", "probability")

    # A fit is a chain of short jobs, so the folds' fits run side by side.
    with ThreadPoolExecutor(CALIBRATION_FOLDS) as pool:
        scores = reduce(DataFrame.unionByName, pool.map(unseen_scores, range(CALIBRATION_FOLDS)))
    curve_points = scores.groupBy(F.round("probability", SCORE_DECIMALS).alias("probability")).agg(
        F.avg("label").alias("share"), F.count("*").cast("double").alias("patients")
    )
    # The curve is fitted to plain scores and then applied to the second entry of the forest's probability vector.
    curve = IsotonicRegression(
        featuresCol="probability", featureIndex=1, labelCol="share", weightCol="patients", predictionCol="calibrated"
    ).fit(curve_points)
    train.unpersist()
    return PipelineModel([*forest.stages, curve])


def calibrated_test_scores(model: PipelineModel, model_profile: DataFrame) -> DataFrame:
    """id, label, the forest's own probability and the calibrated one for every test patient."""
    scored = model.transform(parts(model_profile)[1])
    # Rounding removes differences in the last bit, which could break the order of the scores.
    return scored.select(
        "id", F.col("label").cast("int").alias("label"), ml.class_one("probability").alias("probability"), F.round("calibrated", 9).alias("calibrated")
    )


def squared_errors(scored: DataFrame) -> DataFrame:
    """One row: patients, cases and the mean squared difference to the label, before and after calibration."""
    return scored.agg(
        F.count("*").alias("patients"),
        F.sum("label").alias("cases"),
        F.avg(F.pow(F.col("probability") - F.col("label"), 2)).alias("error_before"),
        F.avg(F.pow(F.col("calibrated") - F.col("label"), 2)).alias("error_after"),
    )


def reliability(scored: DataFrame, groups: int = 10) -> DataFrame:
    """Predicted and actual stroke rates of about equal groups of patients, from the lowest probability up.

    Patients with the same probability are dealt to neighbouring groups by a draw of their id.
    """
    place = F.round("calibrated", 6) + 1e-6 * hash_uniform(CALIBRATION_SEED, "id")
    placed = scored.withColumn("_place", place)
    steps = F.array(*[F.lit(i / groups) for i in range(1, groups)])
    cuts = placed.agg(F.percentile_approx("_place", steps, 10_000).alias("_cuts"))
    group = F.size(F.filter("_cuts", lambda cut: cut < F.col("_place"))) + 1
    return (
        attach_scalar(placed, cuts)
        .groupBy(group.alias("score_group"))
        .agg(F.count("*").alias("patients"), F.avg("calibrated").alias("predicted_rate"), F.avg("label").alias("actual_rate"))
        .orderBy("score_group")
    )
