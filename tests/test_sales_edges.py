"""Sales analyses on small hand-built rows, including ties, repeats, padding and nulls."""

# Every row these tests build by hand (names, places, patients, feed lines) is made up for these tests.

from datetime import datetime

import pytest

from cohortflow.plans import sales as S
from cohortflow.sources.tables import TABLE_SCHEMAS


def ts(text):
    return datetime.strptime(text, "%Y-%m-%d %H:%M")


def purchases(spark, rows):
    """Rows of (sale_id, ts, product, price, payment, name, city, state, country, created, login, lat, lon)."""
    return spark.createDataFrame(rows, TABLE_SCHEMAS["purchases"])


def row(sale_id, price=100, payment="Visa", name="Ann", city="Rome", state="Lazio", country="Italy",
        t="2021-01-05 10:00", created="2018-01-01 00:00", login="2021-02-01 00:00", lat=0.0, lon=0.0, product="Product1"):
    return (sale_id, ts(t) if t else None, product, price, payment, name, city, state, country,
            ts(created) if created else None, ts(login) if login else None, lat, lon)


def test_top_payment_keeps_every_tie(spark):
    df = purchases(spark, [row(1, 50, "Visa"), row(2, 50, "Amex"), row(3, 20, "Diners"), row(4, 10, "Visa", state="Solo")])
    got = sorted(tuple(r) for r in S.top_payment_by_state(df).collect())
    assert got == [("Lazio", "Amex", 50), ("Lazio", "Visa", 50), ("Solo", "Visa", 10)]


def test_repeated_lines_count_once_and_text_is_trimmed(spark):
    df = purchases(spark, [row(1, 70, " Visa "), row(1, 70, " Visa "), row(2, 30, "Visa", country=" Italy")])
    got = [tuple(r) for r in S.revenue_by_country_payment(df).collect()]
    assert got == [("Italy", "Visa", 100)]


def test_mid_frequency_is_empty_with_two_distinct_counts(spark):
    rows = [row(1, payment="Visa"), row(2, payment="Visa"), row(3, payment="Amex"), row(4, payment="Diners")]
    assert S.mid_frequency_payments(purchases(spark, rows)).count() == 0
    rows += [row(5, payment="Visa"), row(6, payment="Amex"), row(7, payment="Mastercard")] + [row(8 + i, payment="Visa") for i in range(3)]
    got = sorted(tuple(r) for r in S.mid_frequency_payments(purchases(spark, rows)).collect())
    assert got == [("Italy", "Amex", 2)]


def test_newest_account_breaks_ties_by_name_and_ignores_null_times(spark):
    rows = [
        row(1, name="Zed", created="2020-05-01 00:00"),
        row(2, name="Bob", created="2020-05-01 00:00"),
        row(3, name="Old", created="2010-01-01 00:00"),
        row(4, name="Nil", created=None),
        row(5, name="Only", country="Peru", created=None),
    ]
    got = [tuple(r) for r in S.newest_account_by_country(purchases(spark, rows)).collect()]
    assert got == [("Italy", "Bob", ts("2020-05-01 00:00"))]


def test_top_city_single_winner_smallest_name_on_tie(spark):
    rows = [row(1, 10, city="Milan"), row(2, 10, city="Bari"), row(3, 5, city="Como")]
    assert [tuple(r) for r in S.top_city_by_country(purchases(spark, rows)).collect()] == [("Italy", "Bari", 10)]


def test_repeat_buyers_identity_includes_account_time(spark):
    rows = [
        row(1, name="Ann", created="2018-01-01 00:00"),
        row(2, name="Ann", created="2018-01-01 00:00"),
        row(3, name="Ann", created="2019-01-01 00:00"),
        row(4, name="Ann", created="2019-01-01 00:00"),
        row(5, name="Ann", created="2017-01-01 00:00"),
    ]
    got = sorted(tuple(r) for r in S.repeat_buyers(purchases(spark, rows)).collect())
    assert got == [("Ann", "Italy", 2), ("Ann", "Italy", 2)]


def test_multi_country_and_most_cities(spark):
    rows = [row(1, name="Ann", country="Italy"), row(2, name="Ann ", country="Peru"), row(3, name="ann", country="Chile"),
            row(4, city="Rome"), row(5, city="Rome"), row(6, city="Pisa"), row(7, country="Peru", city="Lima")]
    assert [tuple(r) for r in S.multi_country_buyers(purchases(spark, rows)).collect()] == [("Ann", 2)]
    assert [tuple(r) for r in S.country_with_most_cities(purchases(spark, rows)).collect()] == [("Italy", 2)]


def test_farthest_pair_single_point_and_sweep_rule(spark):
    rows = [
        row(1, name="A", city="c1", country="Solo", lat=1.0, lon=1.0),
        row(2, name="P", city="x", lat=0.0, lon=0.0),
        row(3, name="Q", city="x", lat=0.0, lon=10.0),
        row(4, name="R", city="x", lat=8.0, lon=5.0),
        row(5, name="P", city="x", lat=50.0, lon=50.0),  # later sale of an existing point: ignored
    ]
    got = {r["country"]: tuple(r) for r in S.farthest_pair_by_country(purchases(spark, rows)).collect()}
    assert got["Solo"] == ("Solo", "A", "c1", None, None, None)
    country, name_a, city_a, name_b, city_b, distance = got["Italy"]
    # Centroid (2.667, 5): P and Q tie as farthest (5.67 each) and P wins by name; from P,
    # Q (10.0) is farther than R (9.43).
    assert (name_a, name_b) == ("P", "Q")
    assert distance == pytest.approx(10.0)


def test_day_hour_evening_and_search(spark):
    rows = [
        row(1, 10, t="2021-01-03 17:59", country="Brazil"),
        row(2, 20, t="2021-02-03 18:00", country="Brazil"),
        row(3, 25, t="2021-03-03 23:59", country="Peru"),
        row(4, 5, t=None, country="Peru"),
        row(5, None, t="2021-03-04 12:00", country=" Uruguay "),
    ]
    df = purchases(spark, rows)
    assert [tuple(r) for r in S.top_country_by_day(df).collect()] == [(3, "Brazil", 30)]
    evening = sorted(tuple(r) for r in S.evening_revenue(df).collect())
    assert evening == [("Brazil", "Product1", 20), ("Peru", "Product1", 25)]
    hours = sorted((r["hour"] if r["hour"] is not None else -1, r["n"]) for r in S.sales_by_hour(df).collect())
    assert hours == [(-1, 1), (12, 1), (17, 1), (18, 1), (23, 1)]
    for term in ["ul", " UL ", "Ul"]:
        assert S.revenue_by_country_search(df, term).count() == 0
    assert sorted(r["country"] for r in S.revenue_by_country_search(df, "").collect()) == ["Brazil", "Peru"]
    assert [tuple(r) for r in S.revenue_by_country_search(df, " BRA").collect()] == [("Brazil", 30)]


def test_ingest_quarantine_is_disjoint_and_covering(spark):
    rows = [row(1), row(1), row(2, price=None), row(3, t=None), row(4, price=None, t=None), row(5, name="  ")]
    ingested = S.ingest_purchases(purchases(spark, rows))
    valid = {r["sale_id"] for r in S.valid_sales(ingested).collect()}
    quarantined = {r["sale_id"]: r["reason"] for r in S.quarantined_sales(ingested).collect()}
    assert valid == {1, 5}
    assert quarantined == {2: "missing price", 3: "missing transaction_ts", 4: "missing transaction_ts and price"}
    assert S.valid_sales(ingested).where("sale_id = 5").first()["name"] is None
