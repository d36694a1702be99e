"""Card-customer cleaning and truncation, band edges and patient profiles on hand-built rows."""

# Every row these tests build by hand (names, places, patients, feed lines) is made up for these tests.

import pytest
from pyspark.sql import functions as F

from cohortflow.functions import bands
from cohortflow.plans import cards as C
from cohortflow.plans import patients as P
from cohortflow.sources.tables import TABLE_SCHEMAS


def card(clientnum, flag="Existing Customer", age=40, gender="F", edu="Graduate", marital="Married", income="$40K - $60K",
         category="Blue", months=36, limit=1000.0, ratio=0.5):
    return (clientnum, flag, age, gender, 1, edu, marital, income, category, months, 3, 1, 2, limit, 0.0, 0.0, 0.5,
            100.0, 10, 0.5, ratio, 0.1, 0.9)


def cards(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS["card_customers"])


def test_cleaning_removes_unknowns_repeats_and_scores(spark):
    rows = [card(1), card(1), card(2, edu="Unknown"), card(3, marital=None), card(4, category="Teal"), card(5, gender="X")]
    prepared = C.prepare_card_customers(cards(spark, rows))
    got = {r["clientnum"]: r for r in prepared.collect()}
    assert set(got) == {1, 4, 5}
    assert "nb_attrition_score_1" not in prepared.columns
    assert got[4]["card_code"] is None and got[5]["gender_code"] is None
    assert (got[1]["education_code"], got[1]["marital_code"], got[1]["income_code"]) == (2, 1, 1)
    labelled, coded = C.labelled_and_coded(prepared)
    assert labelled.columns == coded.columns
    assert coded.where("clientnum = 1").first()["card_category"] == 0


def test_truncated_means_and_bands(spark):
    rows = [card(1, age=29, limit=1000.9, ratio=0.29), card(2, age=21, limit=1001.9, ratio=0.299), card(3, age=30, limit=5.5, ratio=0.999)]
    limits = sorted(tuple(r) for r in C.credit_limit_by_age_band(cards(spark, rows)).collect())
    assert limits == [(20, 29, 1000), (30, 39, 5)]
    util = sorted(tuple(r) for r in C.age_by_utilization_band(cards(spark, rows)).collect())
    # 0.29 * 100 is 28.999999999999996 in binary floating point, so it lands in band 20.
    assert util == [(20, 30, 25), (90, 100, 30)]


def test_churn_count_and_tenure_rankings_differ(spark):
    a = "Attrited Customer"
    rows = [card(i, flag=a, age=50, months=10) for i in range(3)] + [card(10, flag=a, age=60, months=55), card(11, age=70, months=99)]
    by_count = [tuple(r) for r in C.top_churn_age(cards(spark, rows)).collect()]
    by_tenure = [tuple(r) for r in C.top_churn_age_by_tenure(cards(spark, rows)).collect()]
    assert by_count == [(a, 50, 3, 10)]
    assert by_tenure == [(a, 60, 1, 55)]
    assert C.top_churn_age(cards(spark, [card(1)])).count() == 0


def test_profile_gender_reading(spark):
    rows = [card(1, gender="F", marital="Single"), card(2, gender="M", marital="Single"), card(3, gender="M", marital="Single")]
    got = [tuple(r) for r in C.top_profile_by_attrition(cards(spark, rows)).collect()]
    assert got == [("Existing Customer", "Male", "Single", 2)]


@pytest.mark.parametrize(
    "age,stage5,stage6,age_range",
    [(0.0, "child", None, 0), (11.0, "teen", "child", 0), (18.0, "teen", "teen", 1), (18.5, "teen", "teen", 2),
     (19.0, "young", "teen", 2), (59.5, "adult", "adult", 4), (60.0, "senior", "adult", 4), (101.0, "senior", None, 4), (None, None, None, None)],
)
def test_age_bands(spark, age, stage5, stage6, age_range):
    df = spark.createDataFrame([(age,)], "age double")
    r = df.select(bands.life_stage_5("age"), bands.life_stage_6("age"), bands.age_range(bands.round_half_up("age"))).first()
    assert tuple(r) == (stage5, stage6, age_range)


@pytest.mark.parametrize(
    "bmi,four,three",
    [(18.5, "under", "healthy"), (25.0, "normal", None), (25.1, "over", "over"), (30.0, "over", None), (30.1, "obese", "obese"), (None, None, None)],
)
def test_bmi_bands(spark, bmi, four, three):
    df = spark.createDataFrame([(bmi,)], "bmi double")
    assert tuple(df.select(bands.bmi_4("bmi"), bands.bmi_3("bmi")).first()) == (four, three)


def patient(i, gender="Female", age=50.0, bmi="24", smoking="never smoked", stroke=0, work="Private"):
    return (i, gender, age, 0, 0, "Yes", work, "Urban", 90.0, bmi, smoking, stroke)


def test_profiles(spark):
    rows = [patient(1, bmi="24"), patient(2, bmi="24.0", age=1.5), patient(3, bmi="N/A"), patient(4, gender="Other"), patient(5, bmi="30", age=2.5)]
    raw = spark.createDataFrame(rows, TABLE_SCHEMAS["stroke_patients"])
    complete = {r["id"]: r for r in P.complete_profile(raw).collect()}
    assert set(complete) == {1, 2, 5} and complete[2]["bmi"] == 24.0
    mean = {r["id"]: r for r in P.mean_profile(raw).collect()}
    assert set(mean) == {1, 2, 3, 5}
    assert mean[3]["bmi"] == 26.0 and mean[2]["age"] == 1
    model = {r["id"]: r for r in P.model_profile(raw).collect()}
    assert model[2]["age"] == 2 and model[5]["age"] == 3 and model[1]["gender"] == 1
    m, s = 26.0, (12.0 / 2) ** 0.5
    assert m - s - 0.05 <= model[3]["bmi"] <= m + s + 0.05


def test_split_and_sample_depend_only_on_the_key(spark):
    df = spark.range(0, 5000).withColumn("stroke", (F.col("id") % 7 == 0).cast("int"))
    a = {r["id"]: r["part"] for r in P.split_parts(df).collect()}
    b = {r["id"]: r["part"] for r in P.split_parts(df.repartition(13)).collect()}
    assert a == b
    n_train = sum(1 for v in a.values() if v == "train")
    assert abs(n_train - 4000) <= 3 * (0.16 * 5000) ** 0.5
    sample = P.stratified_sample(df, "stroke", {0: 0.5, 1: 0.5})
    for cls, size in ((0, df.where("stroke = 0").count()), (1, df.where("stroke = 1").count())):
        assert abs(sample.where(f"stroke = {cls}").count() - size / 2) <= 3 * (0.25 * size) ** 0.5


def test_hash_uniform_is_md5_of_seed_and_key(spark):
    import hashlib

    from cohortflow.functions.numeric import hash_uniform

    got = {r["id"]: r["u"] for r in spark.range(5).select("id", hash_uniform(5043, "id").alias("u")).collect()}
    for key, u in got.items():
        assert u == int(hashlib.md5(f"5043:{key}".encode()).hexdigest()[:8], 16) / 2**32
        assert 0.0 <= u < 1.0
