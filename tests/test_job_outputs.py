"""Jobs write their declared outputs when given an output folder."""

import csv
import glob
import os

from cohortflow import jobs
from cohortflow.__main__ import job_names, main
from cohortflow.plans.patients import MODEL_SCHEMA, read_model_csv

from tests.conftest import canonical, data_dir, scratch


def text_lines(folder):
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        lines += open(part).read().splitlines()
    return lines


def test_report_is_key_sorted_text(spark):
    out = scratch()
    result = jobs.top_payment_by_state(spark, data_dir("sf0.001"), out)
    lines = text_lines(os.path.join(out, "top_payment_by_state"))
    assert len(lines) == result.count()
    keys = [tuple(line.split("\t")[:2]) for line in lines]
    assert keys == sorted(keys)


def test_ingest_writes_sales_and_quarantine(spark):
    out = scratch()
    valid = jobs.ingest_purchases(spark, data_dir("sf0.001"), out)
    sales = spark.read.parquet(os.path.join(out, "purchases.parquet"))
    quarantine = spark.read.parquet(os.path.join(out, "purchases_quarantine.parquet"))
    assert sales.count() == valid.count()
    ids_valid = {r[0] for r in sales.select("sale_id").collect()}
    ids_quarantine = {r[0] for r in quarantine.select("sale_id").collect()}
    raw = {r[0] for r in spark.read.parquet(os.path.join(data_dir("sf0.001"), "purchases.parquet")).select("sale_id").collect()}
    assert not ids_valid & ids_quarantine and ids_valid | ids_quarantine == raw
    # A report that needs both a time and a price gives the same rows on the validated copy.
    assert canonical(jobs.top_country_by_day(spark, out).collect()) == canonical(
        jobs.top_country_by_day(spark, data_dir("sf0.001")).collect()
    )


def test_card_tables_are_row_aligned(spark):
    out = scratch()
    jobs.prepare_card_customers(spark, data_dir("sf0.001"), out)
    def rows(name):
        header, body = None, []
        for part in sorted(glob.glob(os.path.join(out, name, "part-*"))):
            with open(part) as f:
                lines = list(csv.reader(f))
            if lines:
                header, body = lines[0], body + lines[1:]
        return header, body

    header_l, labelled = rows("cards_labelled")
    header_c, coded = rows("cards_coded")
    assert header_l == header_c
    key = header_l.index("clientnum")
    assert [r[key] for r in labelled] == [r[key] for r in coded]
    assert len(labelled) == len({r[key] for r in labelled}) > 0
    gender = header_l.index("gender")
    assert {(a[gender], c[gender]) for a, c in zip(labelled, coded)} <= {("F", "0"), ("M", "1")}


def test_profiles_round_trip(spark):
    out = scratch()
    model = jobs.prepare_patients_model(spark, data_dir("sf0.001"), out)
    back = read_model_csv(spark, os.path.join(out, "patients_model"))
    assert back.schema == MODEL_SCHEMA
    assert canonical(back.collect()) == canonical(model.collect())
    mean = jobs.prepare_patients_mean(spark, data_dir("sf0.001"), out)
    as_json = spark.read.schema(mean.schema).json(os.path.join(out, "patients_mean_json"))
    assert canonical(as_json.collect()) == canonical(mean.collect())


def test_command_line(spark, capsys):
    assert "top_payment_by_state" in job_names() and len(job_names()) >= 90
    main(["run", "sales_by_hour", "--input", data_dir("sf0.001"), "--show", "3"])
    assert "hour" in capsys.readouterr().out
