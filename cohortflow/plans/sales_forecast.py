"""How many sales each country can expect per day over the next four weeks.

A forecast is the country's recent daily level times the share that the weekday usually has. The level
weighs the last year's days, the newest week most and half as much every four weeks further back. The
weekday's share comes from the whole year, and is drawn towards an ordinary day where a country sells
little. The same method, told only what was known four weeks ago, also forecasts the last four weeks,
which shows how far off it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.operators.relational import attach_scalar
from cohortflow.plans.sales import sales
from cohortflow.session import shared_dir

HORIZON_DAYS = 28
HISTORY_DAYS = 364
HALF_LIFE_WEEKS = 4
#: A weekday counts as an ordinary day until it has about this many sales.
ORDINARY_SALES = 20


def daily_sales(purchases: DataFrame) -> DataFrame:
    """(country, day, n) for every day of a country's past year, days without sales included, and n null for
    the days to come; with ``test_start`` and ``next_start``, the first days of the two forecasts."""
    shared_dir(purchases.sparkSession)
    counts = (
        sales(purchases, ["country", "transaction_ts"], ["country", "transaction_ts"])
        .groupBy("country", F.to_date("transaction_ts").alias("day"))
        .agg(F.count("*").alias("n"))
        .checkpoint()
    )
    last = F.max("day")
    bounds = counts.agg(F.date_sub(last, HORIZON_DAYS - 1).alias("test_start"), F.date_add(last, 1).alias("next_start"), F.min("day").alias("_first"))
    # A week before the test days at least, so that every weekday has a past.
    begin = F.greatest(F.date_sub("test_start", HISTORY_DAYS), F.least("_first", F.date_sub("test_start", 7)))
    calendar = attach_scalar(counts.select("country").distinct(), bounds).select(
        "country", "test_start", "next_start", F.explode(F.sequence(begin, F.date_add("next_start", HORIZON_DAYS - 1))).alias("day")
    )
    known = F.when(F.col("day") < F.col("next_start"), F.coalesce("n", F.lit(0)))
    return calendar.join(counts, ["country", "day"], "left").withColumn("n", known)


def forecast_sales(purchases: DataFrame) -> DataFrame:
    """(country, day, n, forecast) for the last 28 days and the 28 after them.

    ``n`` is null for the days to come. The last 28 days are forecast from the days before them alone.
    Sales without a country or a time are left out; those without a price count.
    """
    days = daily_sales(purchases).withColumn("_weekday", F.weekday("day"))
    origin = F.explode(F.array("test_start", "next_start")).alias("origin")
    past = days.select("country", "day", "_weekday", "n", origin).where(
        (F.col("day") < F.col("origin")) & (F.col("day") >= F.date_sub("origin", HISTORY_DAYS))
    )
    weeks_ago = F.floor((F.datediff("origin", "day") - 1) / 7)
    weight = F.pow(F.lit(0.5), weeks_ago / HALF_LIFE_WEEKS)
    by_weekday = past.groupBy("country", "origin", "_weekday").agg(
        F.sum("n").alias("_sold"), F.count("*").alias("_days"), F.sum(F.col("n") * weight).alias("_recent"), F.sum(weight).alias("_weights")
    )
    country = Window.partitionBy("country", "origin")
    level = F.sum("_recent").over(country) / F.sum("_weights").over(country)
    ordinary = F.sum("_sold").over(country) / F.sum("_days").over(country) * F.col("_days")
    share = (F.col("_sold") + ORDINARY_SALES) / (ordinary + ORDINARY_SALES)
    expected = by_weekday.select("country", "origin", "_weekday", (level * share).alias("forecast"))
    wanted = days.where("day >= test_start").withColumn("origin", F.when(F.col("day") < F.col("next_start"), F.col("test_start")).otherwise(F.col("next_start")))
    return wanted.join(expected, ["country", "origin", "_weekday"]).select("country", "day", "n", "forecast")


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """(country, n_sales, n_expected, mean_error, root_mean_square_error) over the days whose sales are known."""
    off = F.col("forecast") - F.col("n")
    return forecast.where("n is not null").groupBy("country").agg(
        F.sum("n").alias("n_sales"),
        F.sum("forecast").alias("n_expected"),
        F.avg(F.abs(off)).alias("mean_error"),
        F.sqrt(F.avg(off * off)).alias("root_mean_square_error"),
    )
