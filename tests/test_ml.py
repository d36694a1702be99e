"""Model metrics against exact hand computations, repeatable splits, and a planted signal."""

# Every row these tests build by hand (names, places, patients, feed lines) is made up for these tests.

import pytest
from pyspark.sql import functions as F

from cohortflow.functions.numeric import hash_uniform
from cohortflow.operators import ml
from cohortflow.plans import models as M
from cohortflow.plans import patients as P


def test_confusion_and_class_metrics(spark):
    rows = [(0, 0.0)] * 138 + [(1, 0.0)] * 20 + [(0, 1.0)] * 11 + [(1, 1.0)] * 17
    scored = spark.createDataFrame(rows, "label int, prediction double")
    confusion = {(r["label"], r["prediction"]): r["n"] for r in ml.confusion_matrix(scored).collect()}
    assert confusion == {(0, 0): 138, (0, 1): 11, (1, 0): 20, (1, 1): 17}
    metrics = {r["label"]: r for r in ml.class_metrics(ml.confusion_matrix(scored)).collect()}
    one = metrics[1]
    assert one["precision"] == pytest.approx(17 / 28)
    assert one["recall"] == pytest.approx(17 / 37)
    assert one["f1"] == pytest.approx(34 / 65)
    assert one["fpr"] == pytest.approx(11 / 149)
    assert one["accuracy"] == metrics[0]["accuracy"] == pytest.approx(155 / 186)


def test_class_never_predicted_gives_null_precision(spark):
    scored = spark.createDataFrame([(0, 0.0), (1, 0.0)], "label int, prediction double")
    metrics = {r["label"]: r for r in ml.class_metrics(ml.confusion_matrix(scored)).collect()}
    assert metrics[1]["precision"] is None and metrics[1]["f1"] is None and metrics[1]["recall"] == 0.0


def test_ranking_metrics_exact(spark):
    scored = spark.createDataFrame([(0.9, 1), (0.8, 0), (0.8, 1), (0.3, 1), (0.1, 0)], "score double, label int")
    r = ml.ranking_metrics(scored, "score").first()
    assert r["auc_roc"] == pytest.approx(0.75)
    assert r["auc_pr"] == pytest.approx(0.847222, abs=1e-6)
    single = spark.createDataFrame([(0.9, 1), (0.4, 1)], "score double, label int")
    assert tuple(ml.ranking_metrics(single, "score").first()) == (None, None)


def test_label_index_keeps_zero_when_positives_dominate(spark):
    df = spark.createDataFrame([(1,)] * 5 + [(0,)] * 2, "stroke int")
    labels = {(r["stroke"], r["label"]) for r in ml.index_label(df, "stroke").collect()}
    assert labels == {(0, 0.0), (1, 1.0)}


def planted(spark, n=3000):
    """Made-up patients whose stroke label depends on age and hypertension."""
    df = spark.range(n).select(
        F.col("id"),
        F.when(F.col("id") % 2 == 0, "Male").otherwise("Female").alias("gender"),
        (F.col("id") % 90).cast("double").alias("age"),
        (F.col("id") % 5 == 0).cast("int").alias("hypertension"),
        F.lit(0).alias("heart_disease"),
        F.lit("Yes").alias("ever_married"),
        F.lit("Private").alias("work_type"),
        F.lit("Urban").alias("residence_type"),
        (F.col("id") % 150 + 60).cast("double").alias("avg_glucose_level"),
        F.when(F.col("id") % 17 == 0, "N/A").otherwise("27.5").alias("bmi"),
        F.lit("never smoked").alias("smoking_status"),
    )
    score = F.col("age") / 90 + F.col("hypertension") * 0.4
    return df.withColumn("stroke", (hash_uniform(9, "id") < score * 0.4).cast("int"))


def test_forest_beats_chance_and_reloads(spark, tmp_path):
    model_profile = P.model_profile(planted(spark))
    model = M.fit_forest(model_profile)
    scored = M.forest_test_scores(model, model_profile)
    assert ml.area_under(scored, "probability") > 0.65
    path = str(tmp_path / "forest")
    M.save_model(model, path)
    again = M.forest_test_scores(M.load_model(path), model_profile)
    a = {r["id"]: (r["prediction"], r["probability"]) for r in scored.collect()}
    b = {r["id"]: (r["prediction"], r["probability"]) for r in again.collect()}
    assert a == b
    assert all((p == 1.0) == (prob > 0.5) for p, prob in a.values())


def test_staged_margins_equal_shorter_fits(spark):
    from pyspark.ml.functions import vector_to_array

    model_profile = P.model_profile(planted(spark, 1200))
    train, test = M.boosted_parts(model_profile)
    long_fit = M.fit_boosted(train, 6, 3, 16)
    short_fit = M.fit_boosted(train, 3, 3, 16)
    staged = M.staged_margins(long_fit, test, [3, 6]).select("id", "margin_3", "margin_6")
    direct = short_fit.transform(test).select("id", vector_to_array("rawPrediction")[1].alias("raw"))
    full = long_fit.transform(test).select("id", vector_to_array("rawPrediction")[1].alias("raw6"))
    rows = staged.join(direct, "id").join(full, "id").collect()
    assert rows and all(abs(r["margin_3"] - r["raw"]) < 1e-9 and abs(r["margin_6"] - r["raw6"]) < 1e-9 for r in rows)


def test_model_store_trains_once_and_publishes_whole_folders(spark, tmp_path):
    model_profile = P.model_profile(planted(spark, 800))
    path = str(tmp_path / "store" / "model")
    calls = []

    def train():
        calls.append(1)
        return M.fit_svm(model_profile)

    first = M.stored_model(spark, path, train)
    again = M.stored_model(spark, path, train)
    assert len(calls) == 1
    a = {r["id"]: r["raw_score"] for r in M.svm_test_scores(first, model_profile).collect()}
    b = {r["id"]: r["raw_score"] for r in M.svm_test_scores(again, model_profile).collect()}
    assert a == b
    # A second publisher keeps the first model and leaves no staging folder behind.
    M.publish_model(spark, M.fit_svm(model_profile, max_iter=3), path)
    import os

    assert sorted(os.listdir(tmp_path / "store")) == ["model"]
    assert not [f for f in os.listdir(tmp_path / "store" / "model") if "staging" in f]


def test_split_and_sample_with_and_without_key(spark):
    df = spark.range(4000).withColumn("stroke", (F.col("id") % 5 == 0).cast("int"))
    train, test = ml.train_test_split(df, 0.8, 5043)
    assert train.count() + test.count() == 4000 and not train.join(test, "id").count()
    assert abs(train.count() - 3200) <= 3 * (0.16 * 4000) ** 0.5
    r_train, r_test = ml.train_test_split(df, 0.8, 5043, key=None)
    assert r_train.count() + r_test.count() == 4000
    for key in ("id", None):
        sample = ml.sample_by_class(df, "stroke", {0: 0.5, 1: 0.5}, 1000, key=key)
        for cls, size in ((0, 3200), (1, 800)):
            assert abs(sample.where(f"stroke = {cls}").count() - size / 2) <= 3 * (0.25 * size) ** 0.5


def test_partitions_grow_slower_than_the_training_rows():
    assert [ml.train_partitions(n) for n in (0, 9_999, 48_000, 160_000, 600_000, 5_000_000, 30_000_000)] == [1, 1, 5, 16, 16, 21, 121]


def test_forest_writes_no_checkpoints(spark):
    assert M.forest_stages()[-1].getCheckpointInterval() == -1


def test_areas_of_many_scores_equal_single_ones(spark):
    df = spark.range(3000).select(
        (hash_uniform(3, "id") < 0.2).cast("int").alias("label"),
        hash_uniform(4, "id").alias("fine"),
        F.floor(hash_uniform(5, "id") * 4 + (F.col("id") % 2)).alias("tied"),
        F.lit(1.0).alias("flat"),
    )
    expected = [ml.area_under(df.withColumn("s", F.col(c).cast("double")), "s") for c in ("fine", "tied", "flat")]
    assert ml.areas_under(df, ["fine", "tied", "flat"]) == pytest.approx(expected, abs=1e-12)
    assert ml.areas_under(df.where("label = 1"), ["fine", "tied"]) == [None, None]


def test_fits_that_run_at_once_get_fewer_partitions(spark):
    rows = spark.range(0, 1000, 1, 16)
    assert ml.side_by_side(rows).rdd.getNumPartitions() == 4 and ml.side_by_side(rows).count() == 1000
    assert ml.side_by_side(spark.range(0, 10, 1, 1)).rdd.getNumPartitions() == 1
