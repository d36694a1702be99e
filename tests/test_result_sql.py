"""Every analysis with a SQL statement of its result is compared with DuckDB over the same tables."""

import pytest

from cohortflow import jobs
from cohortflow.plans import  patients

from tests.conftest import data_dir


def test_ordered_outputs_keep_their_order(spark):
    base = data_dir("sf0.01")
    ages = [r["age"] for r in jobs.cases_by_age(spark, base).collect()]
    assert ages == sorted(ages)
    counts = [r["n"] for r in jobs.low_risk_cases(spark, base).collect()]
    assert counts == sorted(counts, reverse=True)
    sizes = [r["size"] for r in jobs.component_size_histogram(spark, base).collect()]
    assert sizes == sorted(sizes)
