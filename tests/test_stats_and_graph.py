"""Statistics operators and connected components on hand-built inputs."""

# Every row these tests build by hand (names, places, patients, feed lines) is made up for these tests.

import math
import random

import pytest
from pyspark.sql import functions as F

from cohortflow.operators import graph, stats
from cohortflow.plans import cohorts as K


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    r = stats.describe(df, ["x"]).first()
    assert (r["n"], r["q1"], r["median"], r["q3"], r["min"], r["max"]) == (4, 1.75, 2.5, 4.75, 1.0, 10.0)
    one = stats.describe(spark.createDataFrame([(5.0,)], "x double"), ["x"]).first()
    assert one["std"] is None
    approx = stats.describe(df, ["x"], approx=True).first()
    assert approx["min"] <= approx["q1"] <= approx["median"] <= approx["q3"] <= approx["max"]


def test_histogram_flat_group_and_totals(spark):
    rows = [(0, float(v)) for v in range(10)] + [(1, 7.0), (1, 7.0)]
    df = spark.createDataFrame(rows, "g int, x double")
    h = stats.histogram(df, "x", 4, "g").collect()
    flat = [r for r in h if r["g"] == 1]
    assert len(flat) == 1 and flat[0]["n"] == 2 and flat[0]["density"] is None
    spread = sorted((r["bin"], r["n"]) for r in h if r["g"] == 0)
    assert spread == [(1, 3), (2, 2), (3, 2), (4, 3)]
    width = 9.0 / 4
    assert sum(r["density"] * width for r in h if r["g"] == 0) == pytest.approx(1.0)


def test_density_integrates_to_one(spark):
    rng = random.Random(3)
    df = spark.createDataFrame([(0, rng.gauss(100, 15)) for _ in range(400)] + [(1, 5.0)], "g int, x double")
    curve = sorted((r["point"], r["x"], r["density"]) for r in stats.density_curve(df, "x", 200, "g").collect())
    assert {p for p, _, _ in curve} == set(range(200))
    step = curve[1][1] - curve[0][1]
    assert sum(d for _, _, d in curve) * step == pytest.approx(1.0, abs=0.02)


def test_box_whiskers(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [1, 2, 3, 4, 5, 6, 7, 8, 100]], "g string, x double")
    r = stats.box_stats(df, "x", "g").first()
    assert (r["q1"], r["median"], r["q3"]) == (3.0, 5.0, 7.0)
    assert (r["whisker_lo"], r["whisker_hi"], r["n_outliers"]) == (1.0, 8.0, 1)


def test_rank_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(i, float(i % 3), 1.0, float(-i)) for i in range(12)], "id long, a double, c double, b double")
    ranked = stats.rank_encode(df, ["a", "c", "b"])
    cells = {(r["col_a"], r["col_b"]): r["r"] for r in stats.correlation_matrix(ranked, ["a", "c", "b"]).collect()}
    assert len(cells) == 9
    assert cells[("a", "a")] == 1.0 and cells[("c", "c")] is None and cells[("a", "c")] is None
    assert cells[("b", "a")] == cells[("a", "b")]
    assert {r["c"] for r in ranked.collect()} == {0.0}


def test_empty_cohort_shares_are_null(spark):
    schema = "id long, gender string, age double, hypertension int, heart_disease int, ever_married string, work_type string, " \
             "residence_type string, avg_glucose_level double, bmi double, smoking_status string, stroke int"
    df = spark.createDataFrame([(1, "Male", 30.0, 0, 0, "No", "Private", "Urban", 90.0, 22.0, "smokes", 0)], schema)
    assert tuple(K.case_smoking_share(df).first()) == (None, None)
    assert K.case_modal_bmi(df).first()["bmi"] is None
    stages = {r["stage"]: (r["n"], r["pct"]) for r in K.cases_by_life_stage(df.withColumn("age", F.col("age").cast("int"))).collect()}
    assert stages == {s: (0, None) for s in ["child", "teen", "young", "adult", "senior"]}


def test_modal_bmi_tie_goes_to_smallest(spark):
    schema = "bmi double, stroke int"
    df = spark.createDataFrame([(30.0, 1), (30.0, 1), (22.5, 1), (22.5, 1), (40.0, 0), (40.0, 0), (40.0, 0)], schema)
    assert K.case_modal_bmi(df).first()["bmi"] == 22.5


def union_find(n_vertices, edges):
    parent = list(range(n_vertices))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in range(n_vertices):
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


@pytest.mark.parametrize("shape", ["chain", "star", "random"])
def test_components_match_union_find(spark, shape):
    n = 60
    if shape == "chain":
        edges = [(i + 1, i) for i in range(0, 40)]
    elif shape == "star":
        edges = [(i, 59) for i in range(0, 30)] + [(35, 36), (36, 35), (35, 36)]
    else:
        rng = random.Random(11)
        edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(45)]
    vertices = spark.range(n)
    e = spark.createDataFrame(edges, "src long, dst long")
    got = {r["id"]: r["component"] for r in graph.connected_components(vertices, e).collect()}
    assert got == union_find(n, edges)


def test_graph_totals_and_histogram(spark):
    vertices = spark.range(6)
    e = spark.createDataFrame([(0, 1), (1, 2), (4, 5)], "src long, dst long")
    comps = graph.connected_components(vertices, e)
    assert tuple(graph.graph_totals(vertices, e, comps).first()) == (6, 3, 3)
    assert [tuple(r) for r in graph.size_histogram(comps).collect()] == [(1, 1), (2, 1), (3, 1)]
    assert math.isclose(sum(s * n for s, n in [tuple(r) for r in graph.size_histogram(comps).collect()]), 6)


def test_log_scale_and_standardize(spark):
    df = spark.createDataFrame([(0.0, 5.0), (10.0, 5.0), (20.0, 5.0)], "a double, c double")
    logged = [r["a"] for r in stats.log_scale(df, {"a": 3.0}).orderBy("a").collect()]
    assert logged == pytest.approx([3 * math.log(10.0), 3 * math.log(20.0), 3 * math.log(30.0)])
    z = stats.standardize(df, ["a", "c"]).orderBy("a").collect()
    sd = (200.0 / 3) ** 0.5
    assert [r["a"] for r in z] == pytest.approx([-10 / sd, 0.0, 10 / sd])
    assert [r["c"] for r in z] == [0.0, 0.0, 0.0]


def test_components_on_a_long_path_in_few_rounds(spark):
    n = 600
    vertices = spark.range(n)
    # A path visiting the ids in a scrambled order, so labels must travel far.
    order = list(range(n))
    random.Random(5).shuffle(order)
    e = spark.createDataFrame([(order[i], order[i + 1]) for i in range(n - 1)], "src long, dst long")
    labels = {r["component"] for r in graph.connected_components(vertices, e, max_iter=40).collect()}
    assert labels == {0}


def test_approximate_quartiles_are_within_one_percent_in_rank(spark):
    import bisect

    from cohortflow import jobs
    from tests.conftest import data_dir

    base = data_dir("sf0.01")
    approx = {r["column"]: r for r in jobs.describe_patients_approx(spark, base).collect()}
    exact = {r["column"]: r for r in jobs.describe_patients(spark, base).collect()}
    complete = jobs.prepare_patients_complete(spark, base)
    for column, row in approx.items():
        values = sorted(float(r[0]) for r in complete.select(column).collect())
        n = len(values)
        assert (row["n"], row["min"], row["max"]) == (exact[column]["n"], exact[column]["min"], exact[column]["max"])
        assert row["mean"] == pytest.approx(exact[column]["mean"])
        for p, q in ((0.25, row["q1"]), (0.5, row["median"]), (0.75, row["q3"])):
            lo, hi = bisect.bisect_left(values, q), bisect.bisect_right(values, q)
            assert q in values
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_hub_vertex_is_split_among_tasks(spark):
    from pyspark.sql import functions as F

    from cohortflow.operators import graph
    from cohortflow.session import shared_dir

    shared_dir(spark)
    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        # Partitions are split by the tasks that wrote them, so this small input must keep several.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in low}
    try:
        for k, v in low.items():
            spark.conf.set(k, v)
        links = spark.range(1, 60001).select(F.col("id").alias("a"), F.lit(0).cast("long").alias("b")).repartition(8).checkpoint()
        stars = graph._large_star(links)
        assert len(stars.collect()) == 60000
        assert "skew=true" in stars._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_vertex_lookup_reads_the_patients_once(spark):
    from cohortflow import jobs

    from tests.conftest import data_dir

    base = data_dir("sf0.01")
    _, vertices, _ = jobs._graph(spark, base)
    patient = vertices.where("kind = 'patient'").first()
    found = jobs.graph_vertex_lookup(spark, base, ids=(1, 3, 3, 5, patient["vertex_id"]))
    assert sorted(found.collect()) == sorted(vertices.where(vertices["vertex_id"].isin(1, 3, 5, patient["vertex_id"])).collect())
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1
