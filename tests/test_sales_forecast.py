"""Sales forecast: every country and day, learned from the past alone, and no worse than a flat mean."""

from datetime import date, datetime, timedelta

import duckdb
import pytest

from cohortflow import jobs
from cohortflow.plans.sales_forecast import forecast_errors, forecast_sales

from tests.conftest import data_dir

SCHEMA = "sale_id long, transaction_ts timestamp, country string, price double"
# Daily sales per country, with a known first and last day and repeated lines counted once.
DAILY_SQL = """
SELECT country, CAST(transaction_ts AS DATE) AS day, count(DISTINCT sale_id) AS n
FROM (SELECT sale_id, transaction_ts, trim(country) AS country FROM '{path}')
WHERE transaction_ts IS NOT NULL AND country <> '' GROUP BY ALL
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_is_whole_and_beats_the_bar(spark, folder):
    rows = jobs.forecast_sales(spark, data_dir(folder)).collect()
    daily = duckdb.sql(DAILY_SQL.format(path=f"{data_dir(folder)}/purchases.parquet")).fetchall()
    sold = {(country, day): n for country, day, n in daily}
    last = max(day for _, day in sold)
    countries = {country for country, _ in sold}
    days = [last + timedelta(d) for d in range(-27, 29)]
    assert {(r["country"], r["day"]) for r in rows} == {(c, d) for c in countries for d in days}
    assert len(rows) == len(countries) * 56
    off = flat_off = 0.0
    for r in rows:
        assert r["forecast"] >= 0
        assert r["n"] == (sold.get((r["country"], r["day"]), 0) if r["day"] <= last else None)
        if r["day"] <= last:
            flat = sum(sold.get((r["country"], days[0] - timedelta(d)), 0) for d in range(1, 29)) / 28
            off += (r["n"] - r["forecast"]) ** 2
            flat_off += (r["n"] - flat) ** 2
    assert off <= 1.1 * flat_off


def _sales(spark, per_day):
    """Made-up sales: ``per_day`` maps (country, day) to a number of sales."""
    rows = [(c, day) for (c, day), n in per_day.items() for _ in range(n)]
    return spark.createDataFrame([(i, datetime(d.year, d.month, d.day, 12), c, None) for i, (c, d) in enumerate(rows)], SCHEMA)


def test_weekday_pattern_is_found_and_the_test_days_stay_unseen(spark):
    last = date(2024, 6, 30)
    days = [last - timedelta(d) for d in range(200)]
    usual = {("A", d): 40 if d.weekday() == 5 else 10 for d in days}
    changed = {(c, d): 0 if (last - d).days < 27 else n for (c, d), n in usual.items()}
    changed["A", last] = 1
    before = {r["day"]: r["forecast"] for r in forecast_sales(_sales(spark, usual)).collect()}
    after = {r["day"]: r["forecast"] for r in forecast_sales(_sales(spark, changed)).collect()}
    for day, forecast in before.items():
        assert abs(forecast - (40 if day.weekday() == 5 else 10)) < 3
        if day <= last:
            assert after[day] == pytest.approx(forecast)
        else:
            assert after[day] < forecast


def test_few_or_no_sales(spark):
    assert forecast_sales(_sales(spark, {})).count() == 0
    rows = forecast_sales(_sales(spark, {("A", date(2024, 1, 5)): 2, (None, date(2024, 1, 6)): 3})).collect()
    assert len(rows) == 56 and sum(r["n"] or 0 for r in rows) == 2
    assert all(r["forecast"] == 0 for r in rows if r["n"] is not None)


def test_errors_by_country(spark):
    forecast = spark.createDataFrame([("A", 3, 1.0), ("A", 1, 1.0), ("A", None, 9.0)], "country string, n long, forecast double")
    assert [tuple(r) for r in forecast_errors(forecast).collect()] == [("A", 4, 2.0, 1.0, pytest.approx(2**0.5))]
