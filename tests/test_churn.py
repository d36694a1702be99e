"""Churn forest: one row per cleaned customer, a fair split, and predictive test scores."""

import math

import pytest

from cohortflow import jobs
from cohortflow.operators import ml
from cohortflow.plans.cards import clean_cards
from cohortflow.sources.tables import read_table

from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_customer_is_scored(spark, folder):
    base = data_dir(folder)
    scored = jobs.predict_card_churn(spark, base).persist()
    rows = scored.collect()
    cleaned = clean_cards(read_table(spark, base, "card_customers"), ["clientnum", "attrition_flag"])
    left = {r["clientnum"]: int(r["attrition_flag"] == "Attrited Customer") for r in cleaned.collect()}
    assert {r["clientnum"]: r["label"] for r in rows} == left and len(rows) == len(left)
    assert all(0 <= r["probability"] <= 1 and r["prediction"] == int(r["probability"] > 0.5) for r in rows)
    n_train = sum(r["part"] == "train" for r in rows)
    assert abs(n_train - 0.8 * len(rows)) <= 3 * math.sqrt(0.16 * len(rows))
    test = scored.where("part = 'test'")
    if sum(r["label"] for r in rows if r["part"] == "test") >= 50:
        assert ml.ranking_metrics(test, "probability").first()["auc_roc"] >= 0.65
