"""General projection, filter, join, ordering and set operators."""

# Every row these tests build by hand (names, places, patients, feed lines) is made up for these tests.

from pyspark.sql import functions as F

from cohortflow.operators import relational as R
from cohortflow.operators import windows as W


def frame(spark):
    rows = [(1, "a", "10", "x"), (2, "b", "7.5", None), (3, "a", "oops", "Unknown"), (4, "c", "3", "y")]
    return spark.createDataFrame(rows, "id long, g string, v string, cat string")


def test_project_filter_and_cleaning(spark):
    df = frame(spark)
    out = R.project(df, keep=["id", "g", "v"], rename={"g": "group"}, casts={"v": "double"}, literals={"k": 1})
    assert out.columns == ["id", "group", "v", "k"]
    assert {r["id"]: r["v"] for r in out.collect()} == {1: 10.0, 2: 7.5, 3: None, 4: 3.0}
    assert R.filter_rows(df, "id > 2 AND g = 'a'").count() == 1
    assert R.filter_rows(df, F.col("g").isin("a", "c")).count() == 3
    assert sorted(r["id"] for r in R.drop_incomplete(df).collect()) == [1, 3, 4]
    assert sorted(r["id"] for r in R.drop_categories(df, {"cat": ["Unknown"]}).collect()) == [1, 2, 4]


def test_joins(spark):
    df = frame(spark)
    counts = df.groupBy("g").agg(F.count("*").alias("n"))
    totals = R.join_group_totals(counts.withColumn("all", F.lit(1)), "n", ["all"])
    assert {r["total"] for r in totals.collect()} == {4}
    keys = spark.createDataFrame([("a",)], "g string")
    assert sorted(r["id"] for r in R.keep_matching(df, keys, "g").collect()) == [1, 3]
    names = spark.createDataFrame([("a", "alpha"), ("b", "beta")], "g string, name string")
    looked = {r["id"]: r["name"] for r in R.lookup(df, names, "g").collect()}
    assert looked == {1: "alpha", 2: "beta", 3: "alpha", 4: None}
    scalar = df.agg(F.max("id").alias("top"))
    assert {r["top"] for r in R.attach_scalar(df, scalar).collect()} == {4}


def test_ordering_and_sets(spark):
    df = frame(spark)
    assert [r["id"] for r in R.sort_rows(df, [F.col("id").desc()]).collect()] == [4, 3, 2, 1]
    assert [r["id"] for r in R.first_rows(df, 2, [F.col("id")]).collect()] == [1, 2]
    assert [r["id"] for r in R.top_k(df, 1, [F.col("id").desc()]).collect()] == [4]
    assert R.union_all(df, df, df).count() == 12
    assert sorted(r["g"] for r in R.distinct_rows(df, ["g"]).collect()) == ["a", "b", "c"]
    reps = {r["g"]: r["id"] for r in R.distinct_rows(df, ["g"], representative_by="id").collect()}
    assert reps == {"a": 1, "b": 2, "c": 4}


def test_window_operators(spark):
    rows = [("x", "p", 5), ("x", "q", 5), ("x", "r", 1), ("y", "p", 2), ("z", "p", 1), ("z", "q", 2), ("z", "r", 3)]
    df = spark.createDataFrame(rows, "k string, v string, n long")
    ties = sorted((r["k"], r["v"]) for r in W.top_per_group(df, ["k"], [F.col("n").desc()], ties=True).collect())
    assert ties == [("x", "p"), ("x", "q"), ("y", "p"), ("z", "r")]
    one = sorted((r["k"], r["v"]) for r in W.top_per_group(df, ["k"], [F.col("n").desc(), F.col("v")]).collect())
    assert one == [("x", "p"), ("y", "p"), ("z", "r")]
    mid = [(r["k"], r["v"]) for r in W.between_extremes(df, ["k"], "n").collect()]
    assert mid == [("z", "q")]
    shares = {(r["k"], r["v"]): r["pct"] for r in W.share_within(df, "n", ["k"]).collect()}
    assert shares[("z", "r")] == 50.0 and shares[("y", "p")] == 100.0


def test_wide_form_and_unnormalised_crosstab(spark):
    from cohortflow.plans import cohorts as K

    schema = "id long, residence_type string, stroke int, gender string, work_type string"
    rows = [(1, "Urban", 0, "Male", "Private"), (2, "Urban", 1, "Male", "Private"), (3, "Rural", 0, "Female", "Govt_job")]
    df = spark.createDataFrame(rows, schema)
    wide = {r["residence_type"]: (r["0"], r["1"]) for r in K.stroke_by_residence_wide(df).collect()}
    assert wide == {"Urban": (1, 1), "Rural": (1, 0)}
    counts = {(r["stroke"], r["gender"], r["work_type"]): r["n"] for r in K.crosstab(df, ["stroke", "gender"], "work_type", normalize=False).collect()}
    assert counts[(0, "Male", "Govt_job")] == 0 and counts[(0, "Male", "Private")] == 1 and len(counts) == 6


def test_profile_by_name(spark):
    import pytest

    from cohortflow.plans import patients as P
    from cohortflow.sources.tables import TABLE_SCHEMAS

    raw = spark.createDataFrame([(1, "Male", 30.4, 0, 0, "No", "Private", "Urban", 90.0, "N/A", "smokes", 0)], TABLE_SCHEMAS["stroke_patients"])
    assert P.prepare_patients(raw, "complete").count() == 0
    assert P.prepare_patients(raw, "mean").first()["age"] == 30
    assert P.prepare_patients(raw, "model").first()["smoking_status"] == 1
    with pytest.raises(ValueError):
        P.prepare_patients(raw, "other")
