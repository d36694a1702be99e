"""Feed validation reports against brute-force computations over the collected lines."""

import pytest

from cohortflow.plans import feed_reports as FR
from cohortflow.sources.tables import read_table

from tests.conftest import data_dir


@pytest.mark.parametrize("block_lines", [7, 1000, 1_000_000])
def test_late_lines_match_a_sequential_scan(spark, block_lines):
    lines = read_table(spark, data_dir("sf0.01"), "patient_feed")
    got = {r["feed"]: (r["n_lines"], r["n_late"], r["max_late_seconds"]) for r in FR.late_lines(lines, block_lines).collect()}
    expected = {}
    for feed in {r["feed"] for r in lines.select("feed").distinct().collect()}:
        seen, n, late, worst = None, 0, 0, None
        for r in lines.where(lines.feed == feed).orderBy("line_id").collect():
            n += 1
            if seen is not None and r["received_at"] < seen:
                late += 1
                lag = (seen - r["received_at"]).total_seconds()
                worst = lag if worst is None else max(worst, lag)
            seen = r["received_at"] if seen is None else max(seen, r["received_at"])
        expected[feed] = (n, late, worst)
    assert {k: (a, b, None if c is None else round(c, 6)) for k, (a, b, c) in got.items()} == {
        k: (a, b, None if c is None else round(c, 6)) for k, (a, b, c) in expected.items()
    }
    assert all(v[1] > 0 for v in got.values())
