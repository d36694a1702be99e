"""Largest gap between two distributions against a plain count over all values."""

import random

from cohortflow.plans.drift import largest_gaps


def test_gaps_equal_brute_force(spark):
    rng = random.Random(3)
    known = [(rng.choice([None, rng.gauss(0, 3)]), 1.0, 5.0, None) for _ in range(200)]
    current = [(rng.gauss(1, 2), 1.0, rng.choice([7.5, float("nan")]), 2.0) for _ in range(90)]
    schema = "a double, same double, apart double, missing double"
    got = {r["column"]: r for r in largest_gaps(*(spark.createDataFrame(t, schema) for t in (known, current)), ["a", "same", "apart", "missing"]).collect()}
    left, right = [r[0] for r in known if r[0] is not None], [r[0] for r in current]
    gap = max(abs(sum(x <= v for x in left) / len(left) - sum(x <= v for x in right) / len(right)) for v in left + right)
    assert abs(got["a"].largest_gap - gap) < 1e-12 and (got["a"].n_known, got["a"].n_feed) == (len(left), 90)
    assert got["same"].largest_gap == 0 and got["apart"].largest_gap == 1
    assert got["missing"].largest_gap is None and (got["missing"].n_known, got["missing"].n_feed) == (0, 90)
