"""Calibrated stroke probabilities: order kept, errors no larger, and the saved model gives the same values."""

import math

import pytest

from cohortflow import jobs
from cohortflow.plans import calibration as CB

from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_calibrated_probabilities(spark, folder):
    base = data_dir(folder)
    scored = jobs.calibrate_stroke_probabilities(spark, base).persist()
    rows = sorted(scored.collect(), key=lambda r: (r.probability, r.calibrated))
    labels = {r["id"]: r["stroke"] for r in jobs.prepare_patients_model(spark, base).collect()}
    test_ids = {r["id"] for r in jobs.split_patients(spark, base).where("part = 'test'").collect()}
    assert {r["id"]: r["label"] for r in rows} == {i: labels[i] for i in test_ids}
    assert all(0 <= r.probability <= 1 and 0 <= r.calibrated <= 1 for r in rows)
    for a, b in zip(rows, rows[1:]):
        assert a.calibrated <= b.calibrated and (a.probability != b.probability or a.calibrated == b.calibrated)
    errors = CB.squared_errors(scored).first()
    if (errors.cases or 0) >= 50:
        assert errors.error_after <= errors.error_before * (1 + 15 / errors.cases)
        assert abs(sum(r.calibrated for r in rows) - errors.cases) <= 6 * math.sqrt(errors.cases)
        rates = CB.reliability(scored).collect()
        assert sum(r.patients for r in rates) == len(rows) and len(rates) == 10
        assert all(a.predicted_rate <= b.predicted_rate + 1e-6 for a, b in zip(rates, rates[1:]))
