"""Readers and sinks: lossless round trips and sorted keyed text."""

# Every row these tests build by hand (names, places, patients, feed lines) is made up for these tests.

import glob
import os

from pyspark.sql import types as T

from cohortflow.sources import files
from cohortflow.sources.tables import TABLE_SCHEMAS, read_table

from tests.conftest import canonical, data_dir, scratch


def test_csv_round_trip_is_lossless(spark):
    src = read_table(spark, data_dir("sf0.001"), "stroke_patients")
    out = os.path.join(scratch(), "csv")
    files.write_csv(src, out)
    back = files.read_delimited(spark, out, TABLE_SCHEMAS["stroke_patients"], null_value="\u0000")
    assert canonical(back.collect()) == canonical(src.collect())


def test_csv_reader_drops_headers_keeps_quoted_commas_and_nulls(spark):
    folder = scratch()
    for i in range(2):
        with open(os.path.join(folder, f"part{i}.csv"), "w") as f:
            f.write("id,name,bmi\n")
            f.write(f'{i},"Smith, Jr-{i}",N/A\n')
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("bmi", T.DoubleType())])
    rows = sorted(tuple(r) for r in files.read_delimited(spark, folder, schema).collect())
    assert rows == [(0, "Smith, Jr-0", None), (1, "Smith, Jr-1", None)]


def test_json_round_trip(spark):
    src = read_table(spark, data_dir("sf0.001"), "purchases")
    out = os.path.join(scratch(), "json")
    files.write_json(src, out)
    back = files.read_json(spark, out, TABLE_SCHEMAS["purchases"], multiline=False)
    assert canonical(back.collect()) == canonical(src.collect())


def test_keyed_text_is_sorted_and_tab_separated(spark):
    df = spark.createDataFrame([("b", 2), ("a", 1), ("c", None)], "k string, v long")
    out = os.path.join(scratch(), "keyed")
    files.write_keyed_text(df, out, ["k"])
    lines = []
    for part in sorted(glob.glob(os.path.join(out, "part-*"))):
        lines += open(part).read().splitlines()
    assert lines == ["a\t1", "b\t2", "c\t"]
    out = os.path.join(scratch(), "tuples")
    files.write_keyed_text(df, out, ["k"], tuples=True)
    lines = []
    for part in sorted(glob.glob(os.path.join(out, "part-*"))):
        lines += open(part).read().splitlines()
    assert lines == ["(a,1)", "(b,2)", "(c,)"]


def test_sql_over_views(spark):
    df = spark.createDataFrame([(1, "x"), (2, "y")], "id long, v string")
    assert files.sql_over_views(spark, "SELECT count(*) AS n FROM things WHERE id > 1", things=df).first()["n"] == 1


def test_inferred_csv(spark):
    folder = scratch()
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("id,age\n1,67.0\n2,5.5\n")
    df = files.read_csv_inferred(spark, folder)
    assert dict(df.dtypes) == {"id": "int", "age": "double"}
    assert dict(files.read_csv_inferred(spark, folder, infer=False).dtypes) == {"id": "string", "age": "string"}
