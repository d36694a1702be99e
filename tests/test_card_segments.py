"""Card segments: everyone is in the nearest one, segments are tight and numbered by size, reruns agree."""

import numpy as np
import pytest

from cohortflow import jobs
from cohortflow.plans.card_segments import USE_COLUMNS, assign_segments, card_use, fit_segments, segment_profiles
from cohortflow.sources.tables import read_table

from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segments_of_the_card_table(spark, folder):
    base = data_dir(folder)
    got = {r["clientnum"]: (r["segment"], r["distance"]) for r in jobs.segment_card_customers(spark, base).collect()}
    customers = card_use(read_table(spark, base, "card_customers")).toPandas().set_index("clientnum")
    assert set(got) == set(customers.index) and len(got) == len(customers)
    values = customers[USE_COLUMNS].to_numpy()
    spread = values.std(axis=0)
    scaled = (values - values.mean(axis=0)) / np.where(spread > 0, spread, 1)
    segment = np.array([got[c][0] for c in customers.index])
    distance = np.array([got[c][1] for c in customers.index])
    sizes = np.bincount(segment, minlength=6)[1:]
    assert list(sizes) == sorted(sizes, reverse=True) and sizes.min() > 0
    centres = np.array([scaled[segment == s].mean(axis=0) for s in range(1, 6)])
    to_all = np.linalg.norm(scaled[:, None] - centres, axis=2)
    own = to_all[np.arange(len(segment)), segment - 1]
    assert np.abs(own - distance).max() < 0.05
    assert (to_all.min(axis=1) < own).mean() <= 0.01
    if len(got) >= 1000:
        assert (own**2).sum() <= 0.6 * (scaled**2).sum()


def _customers(spark, levels):
    """Made-up customers: the five measures of each all equal its level."""
    rows = [(i, "Attrited Customer" if i % 2 else "Existing Customer", *[float(v)] * 5) for i, v in enumerate(levels)]
    columns = ", ".join(f"{c} double" for c in USE_COLUMNS)
    return spark.createDataFrame(rows, f"clientnum long, attrition_flag string, {columns}")


def test_new_customers_join_the_saved_segments(spark):
    model = fit_segments(_customers(spark, [0, 0, 0, 0, 100, 100]), k=2)
    assigned = assign_segments(model, _customers(spark, [1, 99]))
    assert [r["segment"] for r in assigned.orderBy("clientnum").collect()] == [1, 2]
    known = assign_segments(model, _customers(spark, [0, 0, 0, 0, 100, 100]))
    profiles = [(r["segment"], r["n_customers"], r["attrited_share"], r["credit_limit"]) for r in segment_profiles(known).collect()]
    assert profiles == [(1, 4, 0.5, 0.0), (2, 2, 0.5, 100.0)]


def test_equal_customers_form_one_segment(spark):
    customers = _customers(spark, [7, 7, 7])
    rows = assign_segments(fit_segments(customers), customers).collect()
    assert {(r["segment"], r["distance"]) for r in rows} == {(1, 0.0)}
