"""Matched controls: exact numbers per gender and age, even shares, and repeatable choices."""

# The patients built here are made up for the test.

from collections import Counter, defaultdict

import pytest

from cohortflow.plans.case_control import match_controls, short_cases
from cohortflow.sources.tables import read_table

from tests.conftest import data_dir

SCHEMA = "id long, gender string, age double, stroke int"


def check(rows, matches, ratio):
    people = {r[0]: r for r in rows}
    stratum = lambda i: (people[i][1], int(people[i][2]))
    groups = defaultdict(Counter)
    for i, _, _, stroke in rows:
        groups[stratum(i)][stroke] += 1
    assert len({control for _, control in matches}) == len(matches)
    for case, control in matches:
        assert people[case][3] == 1 and people[control][3] == 0 and stratum(case) == stratum(control)
    per_case = Counter(case for case, _ in matches)
    numbers = defaultdict(list)
    for i, _, _, stroke in rows:
        if stroke == 1:
            numbers[stratum(i)].append(per_case[i])
    for group, found in numbers.items():
        assert sum(found) == min(ratio * len(found), groups[group][0])
        assert max(found) - min(found) <= 1
    every = [n for found in numbers.values() for n in found]
    return len(every), sum(n < ratio for n in every)


def test_scarce_controls_are_shared_out(spark):
    rows = [(i, "Female", 70.0 + i % 10 / 10, 1) for i in range(5)]
    rows += [(i, "Female", 70.0, 0) for i in range(100, 107)]
    rows += [(i, "Male", 50.0, int(i < 202)) for i in range(200, 230)]
    rows += [(300, "Male", 0.9, 1), (301, "Male", 0.1, 0), (302, "Other", 44.0, 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    for blocks in (1, 3, 4096):
        matches = [tuple(r) for r in match_controls(df, blocks=blocks).collect()]
        assert tuple(short_cases(df).first()) == check(rows, matches, 4) == (9, 7)
    assert match_controls(df.where("stroke = 2")).count() == 0


@pytest.mark.parametrize("ratio", [1, 4])
def test_patient_table(spark, ratio):
    table = read_table(spark, data_dir("sf0.01"), "stroke_patients").select("id", "gender", "age", "stroke")
    rows = [tuple(r) for r in table.collect()]
    matches = sorted(tuple(r) for r in match_controls(table, ratio).collect())
    assert tuple(short_cases(table, ratio).first()) == check(rows, matches, ratio)
    assert matches == sorted(tuple(r) for r in match_controls(table.repartition(5), ratio).collect())
