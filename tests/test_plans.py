"""Physical plans stay on the JVM and read only the columns they need."""

import inspect

import pytest

from cohortflow import jobs

from tests.conftest import data_dir

# Jobs whose work happens when they are called (model fits, streams, graph rounds) are left out;
# their building blocks are covered by the operator tests.
EAGER = ("train_", "tune_", "score_", "stroke_", "feed_", "archive_", "patient_outcome", "patient_graph",
         "component_size", "hypertensive", "graph_vertex", "formula_features")
LAZY = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and "out_dir" in inspect.signature(fn).parameters
    and not name.startswith(EAGER)
)


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_no_python_evaluation(spark, name):
    plan = physical(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scans_are_pruned(spark):
    plan = physical(jobs.sales_by_hour(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<sale_id:bigint,transaction_ts:timestamp_ntz>" in plan
    plan = physical(jobs.top_card_by_gender(spark, data_dir("sf0.001")))
    assert "nb_attrition_score" not in plan and "credit_limit" not in plan
