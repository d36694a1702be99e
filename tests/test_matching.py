"""Farthest buyers, fuzzy names and tenure against brute force. All buyers and customers are made up."""

import math
import random
from datetime import datetime

import pytest

from cohortflow.operators import fuzzy, geometry
from cohortflow.plans.buyer_span import widest_span_by_country
from cohortflow.plans.cards import tenure_survival

SALES = "sale_id long, country string, name string, city string, latitude double, longitude double, transaction_ts timestamp_ntz"


def widest(points):
    pairs = [(-math.dist(p, q), a, b) for a, p in points.items() for b, q in points.items() if a < b]
    if not pairs:
        return (*min(points), None, None, None)
    distance, a, b = min(pairs)
    return (*a, *b, -distance)


def test_widest_span_equals_brute_force(spark):
    rng = random.Random(3)
    homes = {"Big": {}, "Line": {}, "Square": {}, "One": {("A", "x"): (1.0, 2.0)}, "Same": {(n, "x"): (5.0, 5.0) for n in "CAB"}}
    for i in range(400):
        homes["Big"][f"n{i % 90}", f"c{i}"] = (rng.gauss(0, 9), rng.gauss(0, 20))
        homes["Line"][f"n{i}", "c"] = (float(rng.randrange(30)), 1.0)
        homes["Square"][f"n{i}", "c"] = (float(rng.randrange(6)), float(rng.randrange(6)))
    rows = [(country, *who, *place) for country, points in homes.items() for who, place in points.items()]
    rng.shuffle(rows)
    sales = spark.createDataFrame([(i, *r, datetime(2021, 1, 1)) for i, r in enumerate(rows)], SALES).repartition(7)
    got = {r.country: tuple(r)[1:] for r in widest_span_by_country(sales).collect()}
    assert set(got) == set(homes)
    for country, points in homes.items():
        expected = widest(points)
        assert got[country][:4] == expected[:4]
        assert got[country][4] == pytest.approx(expected[4])


def test_hull_of_many_points_is_small():
    rng = geometry.np.random.default_rng(1)
    x, y = rng.normal(size=(2, 20_000))
    assert len(geometry.convex_hull(x, y)) < 60
    assert sorted(geometry.convex_hull(geometry.np.array([0.0, 1, 2, 1]), geometry.np.array([0.0, 0, 0, 1])).tolist()) == [0, 2, 3]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_fuzzy_names_equal_brute_force(spark):
    rng = random.Random(9)
    names = ["".join(rng.choice("abÉ ") for _ in range(rng.choice([0, 1, 2, 3, 6, 9, 30]))) for _ in range(90)]
    for name in names[:60]:
        changed = list(name)
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(changed) + 1)
            changed[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "B", "é"])
        names.append("".join(changed))
    known = [(rng.choice("XY"), n) for n in names] + [(None, "a"), ("X", None)]
    entries = [(g, n) for g, n in known if rng.random() < 0.7]
    table = lambda rows, col: spark.createDataFrame(rows, f"country string, {col} string")
    for limit in (0, 1, 2):
        found = fuzzy.match_names(table(entries, "entry"), table(known, "name"), "country", limit).collect()
        expected = {
            (g, a, b, edits(a.lower(), b.lower())) for g, a in entries for h, b in known if g == h and None not in (g, a, b)
        }
        assert sorted(map(tuple, found)) == sorted(e for e in expected if e[3] <= limit)


def test_keys_of_few_names_are_not_broadcast(spark, capsys):
    names = spark.createDataFrame([("X", "abcd")], "country string, name string")
    fuzzy.match_names(names.withColumnRenamed("name", "entry"), names, "country").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_match_quality(spark):
    matches = spark.createDataFrame([("X", "ab", "ba", 2), ("X", "cd", "cd", 0), ("X", "cd", "dc", 2), ("X", "e", "f", 1)], "country string, entry string, name string, distance int")
    truth = spark.createDataFrame([("X", "ab", "ba"), ("X", "cd", "dc"), ("X", "e", "g"), ("X", "h", "h")], "country string, entry string, name string")
    assert tuple(fuzzy.match_quality(matches, truth, "country").first()) == (4, 2, 2, 1)


def test_tenure_counts_those_who_stay(spark):
    gone, here = "Attrited Customer", "Existing Customer"
    rows = [("Blue", 10, gone), ("Blue", 10, here), ("Blue", 20, gone), ("Blue", 30, here), ("Gold", 5, here), ("Gold", None, gone), ("Red", 7, gone)]
    raw = spark.createDataFrame(
        [(i, *r, "College", "Single", "$120K +") for i, r in enumerate(rows)] + [(0, *rows[0], "College", "Single", "$120K +")],
        "clientnum long, card_category string, months_on_book int, attrition_flag string, education_level string, marital_status string, income_category string",
    )
    assert sorted(map(tuple, tenure_survival(raw).collect())) == [
        ("Blue", 10, 4, 1, 0.75), ("Blue", 20, 2, 1, 0.375), ("Blue", 30, 1, 0, 0.375), ("Gold", 5, 1, 0, 1.0), ("Red", 7, 1, 1, 0.0)
    ]
