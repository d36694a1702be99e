"""Retail sale analyses over the ``purchases`` export.

Common rules: text fields are trimmed once (an empty value becomes null), a ``sale_id`` that
was delivered several times is one sale, and rows with a null in a column an analysis uses
are left out of it. Rows are filtered and projected before the de-duplication shuffle, and
every per-group winner is picked from aggregated rows, never from raw rows, so a group that
holds a third of the table costs one partial aggregate rather than one huge task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.numeric import planar_distance
from cohortflow.functions.text import clean_text, contains_term
from cohortflow.operators.relational import attach_scalar
from cohortflow.operators.stats import rank_bounds
from cohortflow.operators.windows import between_extremes, latest_per_group, top_per_group
from cohortflow.plans.sql_text import t
from cohortflow.session import shared_dir

TEXT_COLUMNS = ["product", "payment_type", "name", "city", "state", "country"]
SALE_COLUMNS = [
    "sale_id", "transaction_ts", "product", "price", "payment_type", "name", "city", "state",
    "country", "account_created", "last_login", "latitude", "longitude",
]


def trimmed(purchases: DataFrame, cols: list[str]) -> DataFrame:
    """Project ``cols`` with text trimmed; an empty text value becomes null."""
    return purchases.select(*[clean_text(c).alias(c) if c in TEXT_COLUMNS else F.col(c) for c in cols])


def sales(purchases: DataFrame, cols: list[str], required: list[str] | None = None) -> DataFrame:
    """One row per sale_id with ``cols`` trimmed, after dropping rows with nulls in ``required``.

    Repeated lines of a sale are identical copies, so filtering before the de-duplication is
    safe and shrinks the shuffle, and de-duplicating the projected columns (``distinct``, a
    hash aggregate with no buffer) gives one row per sale_id without sorting.
    """
    source = purchases.where(_not_null(required or []))
    df = trimmed(source, ["sale_id", *[c for c in cols if c != "sale_id"]])
    if required:
        df = df.dropna(subset=required)
    return df.distinct()


def _not_null(cols: list[str]):
    """Null checks on the raw columns, which the Parquet scan can push down."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


# ---------------------------------------------------------------- ingestion


def ingest_purchases(purchases: DataFrame) -> DataFrame:
    """Trimmed, typed sales with one row per sale_id and a ``reason`` that is null for valid
    sales and names what is missing for quarantined ones (no sale time, no price or both)."""
    deduped = trimmed(purchases, SALE_COLUMNS).distinct()
    missing_ts = F.col("transaction_ts").isNull()
    missing_price = F.col("price").isNull()
    reason = (
        F.when(missing_ts & missing_price, F.lit("missing transaction_ts and price"))
        .when(missing_ts, F.lit("missing transaction_ts"))
        .when(missing_price, F.lit("missing price"))
    )
    return deduped.withColumn("reason", reason)


def valid_sales(ingested: DataFrame) -> DataFrame:
    """Sales with both a time and a price, in the cleaned columns."""
    return ingested.where(F.col("reason").isNull()).select(*SALE_COLUMNS)


def quarantined_sales(ingested: DataFrame) -> DataFrame:
    """Sales set aside at ingestion, with the reason."""
    return ingested.where(F.col("reason").isNotNull())


INGEST_PURCHASES_SQL = f"""
SELECT DISTINCT sale_id, transaction_ts, {t('product')} AS product, price,
       {t('payment_type')} AS payment_type, {t('name')} AS name, {t('city')} AS city,
       {t('state')} AS state, {t('country')} AS country, account_created, last_login, latitude, longitude
FROM purchases
WHERE transaction_ts IS NOT NULL AND price IS NOT NULL
"""

QUARANTINED_PURCHASES_SQL = f"""
SELECT DISTINCT sale_id, transaction_ts, {t('product')} AS product, price,
       {t('payment_type')} AS payment_type, {t('name')} AS name, {t('city')} AS city,
       {t('state')} AS state, {t('country')} AS country, account_created, last_login, latitude, longitude,
       CASE WHEN transaction_ts IS NULL AND price IS NULL THEN 'missing transaction_ts and price'
            WHEN transaction_ts IS NULL THEN 'missing transaction_ts' ELSE 'missing price' END AS reason
FROM purchases
WHERE transaction_ts IS NULL OR price IS NULL
"""

# ---------------------------------------------------------------- counts and sums


def sales_count_by_payment_place(purchases: DataFrame) -> DataFrame:
    """Distinct sales per payment type, state and country."""
    keys = ["payment_type", "state", "country"]
    return sales(purchases, keys, keys).groupBy(*keys).agg(F.count("*").alias("n"))


SALES_COUNT_BY_PAYMENT_PLACE_SQL = f"""
WITH s AS (SELECT DISTINCT sale_id, {t('payment_type')} AS payment_type, {t('state')} AS state, {t('country')} AS country FROM purchases)
SELECT payment_type, state, country, count(*) AS n FROM s
WHERE payment_type IS NOT NULL AND state IS NOT NULL AND country IS NOT NULL
GROUP BY ALL
"""


def revenue(purchases: DataFrame, keys: list[str], where=None, using: tuple[str, ...] = ()) -> DataFrame:
    """Exact 64-bit revenue per group of ``keys`` over distinct sales, optionally filtered by
    ``where`` over the extra columns ``using``."""
    cols = [*keys, "price", *using]
    df = sales(purchases, cols, cols)
    if where is not None:
        df = df.where(where)
    return df.groupBy(*keys).agg(F.sum("price").alias("total"))


def top_payment_by_state(purchases: DataFrame) -> DataFrame:
    """Payment type(s) with the largest revenue in each state; all tied payment types are kept."""
    totals = revenue(purchases, ["state", "payment_type"])
    return top_per_group(totals, ["state"], [F.col("total").desc()], ties=True)


TOP_PAYMENT_BY_STATE_SQL = f"""
WITH s AS (SELECT DISTINCT sale_id, {t('state')} AS state, {t('payment_type')} AS payment_type, price FROM purchases),
r AS (SELECT state, payment_type, sum(price)::BIGINT AS total FROM s
      WHERE state IS NOT NULL AND payment_type IS NOT NULL AND price IS NOT NULL GROUP BY ALL)
SELECT state, payment_type, total FROM r
QUALIFY total = max(total) OVER (PARTITION BY state)
"""


def mid_frequency_payments(purchases: DataFrame) -> DataFrame:
    """Payment types whose sale count lies strictly between the country's lowest and highest count."""
    keys = ["country", "payment_type"]
    counts = sales(purchases, keys, keys).groupBy(*keys).agg(F.count("*").alias("n"))
    return between_extremes(counts, ["country"], "n")


MID_FREQUENCY_PAYMENTS_SQL = f"""
WITH s AS (SELECT DISTINCT sale_id, {t('country')} AS country, {t('payment_type')} AS payment_type FROM purchases),
c AS (SELECT country, payment_type, count(*) AS n FROM s WHERE country IS NOT NULL AND payment_type IS NOT NULL GROUP BY ALL)
SELECT country, payment_type, n FROM c
QUALIFY n > min(n) OVER (PARTITION BY country) AND n < max(n) OVER (PARTITION BY country)
"""


def newest_account_by_country(purchases: DataFrame) -> DataFrame:
    """Per country, the buyer with the latest account creation (smallest name on ties)."""
    rows = trimmed(purchases, ["country", "name", "account_created"])
    return latest_per_group(rows, ["country"], "account_created", "name")


NEWEST_ACCOUNT_BY_COUNTRY_SQL = f"""
WITH s AS (SELECT {t('country')} AS country, {t('name')} AS name, account_created FROM purchases
           WHERE account_created IS NOT NULL)
SELECT country, arg_min(name, (epoch_us(account_created) * -1, name)) AS name, max(account_created) AS account_created
FROM s WHERE name IS NOT NULL AND country IS NOT NULL GROUP BY country
"""


def latest_login_by_country(purchases: DataFrame) -> DataFrame:
    """Per country, the buyer with the latest login (smallest name on ties)."""
    rows = trimmed(purchases, ["country", "name", "last_login"])
    return latest_per_group(rows, ["country"], "last_login", "name")


LATEST_LOGIN_BY_COUNTRY_SQL = f"""
WITH s AS (SELECT {t('country')} AS country, {t('name')} AS name, last_login FROM purchases
           WHERE last_login IS NOT NULL)
SELECT country, arg_min(name, (epoch_us(last_login) * -1, name)) AS name, max(last_login) AS last_login
FROM s WHERE name IS NOT NULL AND country IS NOT NULL GROUP BY country
"""


def top_city_by_country(purchases: DataFrame) -> DataFrame:
    """Per country, the one city with the largest revenue (smallest name on ties)."""
    totals = revenue(purchases, ["country", "city"])
    return top_per_group(totals, ["country"], [F.col("total").desc(), F.col("city").asc()])


TOP_CITY_BY_COUNTRY_SQL = f"""
WITH s AS (SELECT DISTINCT sale_id, {t('country')} AS country, {t('city')} AS city, price FROM purchases),
r AS (SELECT country, city, sum(price)::BIGINT AS total FROM s
      WHERE country IS NOT NULL AND city IS NOT NULL AND price IS NOT NULL GROUP BY ALL)
SELECT country, city, total FROM r
QUALIFY row_number() OVER (PARTITION BY country ORDER BY total DESC, city) = 1
"""


def repeat_buyers(purchases: DataFrame, min_count: int = 2) -> DataFrame:
    """Buyers, identified by (name, country, account_created), with at least ``min_count`` sales.
    The creation time is not output, so two buyers can give rows that look alike."""
    keys = ["name", "country", "account_created"]
    counts = sales(purchases, keys, keys).groupBy(*keys).agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= min_count).select("name", "country", "n")


REPEAT_BUYERS_SQL = f"""
WITH s AS (SELECT DISTINCT sale_id, {t('name')} AS name, {t('country')} AS country, account_created FROM purchases)
SELECT name, country, count(*) AS n FROM s
WHERE name IS NOT NULL AND country IS NOT NULL AND account_created IS NOT NULL
GROUP BY name, country, account_created HAVING count(*) >= 2
"""


def multi_country_buyers(purchases: DataFrame) -> DataFrame:
    """Trimmed names seen in more than one distinct country, with the number of countries."""
    pairs = trimmed(purchases, ["name", "country"]).dropna().distinct()
    return pairs.groupBy("name").agg(F.count("*").alias("n_countries")).where(F.col("n_countries") > 1)


MULTI_COUNTRY_BUYERS_SQL = f"""
WITH s AS (SELECT DISTINCT {t('name')} AS name, {t('country')} AS country FROM purchases)
SELECT name, count(*) AS n_countries FROM s WHERE name IS NOT NULL AND country IS NOT NULL
GROUP BY name HAVING count(*) > 1
"""


def country_with_most_cities(purchases: DataFrame) -> DataFrame:
    """The country with the most distinct cities (smallest name on ties)."""
    pairs = trimmed(purchases, ["country", "city"]).dropna().distinct()
    per_country = pairs.groupBy("country").agg(F.count("*").alias("n_cities"))
    return per_country.orderBy(F.col("n_cities").desc(), F.col("country").asc()).limit(1)


COUNTRY_WITH_MOST_CITIES_SQL = f"""
WITH s AS (SELECT DISTINCT {t('country')} AS country, {t('city')} AS city FROM purchases),
c AS (SELECT country, count(*) AS n_cities FROM s WHERE country IS NOT NULL AND city IS NOT NULL GROUP BY country)
SELECT country, n_cities FROM c ORDER BY n_cities DESC, country LIMIT 1
"""


def farthest_from(points: DataFrame, anchor: DataFrame, prefix: str) -> DataFrame:
    """Per country, the point farthest from that country's anchor (``a_lat``, ``a_lon``);
    ties go to the smaller name, then city.

    Each task keeps its farthest point per country before anything is shuffled, so a country
    that holds a third of the points costs no more than any other.
    """
    d = planar_distance(F.col("lat"), F.col("lon"), F.col("a_lat"), F.col("a_lon"))
    dist = points.join(anchor, "country").withColumn("d", d)
    best = top_per_group(dist, ["country"], [F.col("d").desc(), F.col("name").asc(), F.col("city").asc()])
    return best.select("country", *[F.col(c).alias(f"{c}_{prefix}") for c in ("name", "city", "lat", "lon", "d")])


def buyer_points(purchases: DataFrame) -> DataFrame:
    """Distinct (country, name, city) with the coordinates (lat, lon) of their lowest sale_id."""
    rows = trimmed(
        purchases.where(_not_null(["name", "city", "latitude", "longitude"])),
        ["sale_id", "country", "name", "city", "latitude", "longitude"],
    ).dropna()
    return rows.groupBy("country", "name", "city").agg(
        F.min_by("latitude", "sale_id").alias("lat"), F.min_by("longitude", "sale_id").alias("lon")
    )


def farthest_pair_by_country(purchases: DataFrame) -> DataFrame:
    """Per country, a far-apart pair of buyer locations by two farthest-point sweeps.

    A is the point farthest from the country's centroid, B the other point farthest from A;
    ties go to the smaller name, then city. Each sweep joins the points with a per-country
    table (one row per country), so no pairs of points are ever formed. The points, an aggregate
    much smaller than the sales, and both per-country tables are checkpointed to the shared
    checkpoint folder: the sales are scanned once, and every step sees the same centroid.
    """
    shared_dir(purchases.sparkSession)
    points = buyer_points(purchases).checkpoint()
    centroid = points.groupBy("country").agg(F.avg("lat").alias("a_lat"), F.avg("lon").alias("a_lon")).checkpoint()
    a = farthest_from(points, centroid, "a").checkpoint()
    anchor_a = a.select("country", "name_a", "city_a", F.col("lat_a").alias("a_lat"), F.col("lon_a").alias("a_lon"))
    others = points.join(anchor_a.select("country", "name_a", "city_a"), "country").where(
        ~((F.col("name") == F.col("name_a")) & (F.col("city") == F.col("city_a")))
    ).select("country", "name", "city", "lat", "lon")
    b = farthest_from(others, anchor_a.drop("name_a", "city_a"), "b")
    return a.join(b, "country", "left").select(
        "country", "name_a", "city_a", "name_b", "city_b", F.col("d_b").alias("distance")
    )


FARTHEST_PAIR_BY_COUNTRY_SQL = f"""
WITH r AS (SELECT sale_id, {t('country')} AS country, {t('name')} AS name, {t('city')} AS city, latitude, longitude FROM purchases),
p AS (SELECT country, name, city, arg_min(latitude, sale_id) AS lat, arg_min(longitude, sale_id) AS lon FROM r
      WHERE country IS NOT NULL AND name IS NOT NULL AND city IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
      GROUP BY ALL),
c AS (SELECT country, avg(lat) AS c_lat, avg(lon) AS c_lon FROM p GROUP BY country),
a AS (SELECT p.country, p.name AS name_a, p.city AS city_a, p.lat AS lat_a, p.lon AS lon_a FROM p JOIN c USING (country)
      QUALIFY row_number() OVER (PARTITION BY p.country ORDER BY sqrt((lat - c_lat) ^ 2 + (lon - c_lon) ^ 2) DESC, p.name, p.city) = 1),
b AS (SELECT p.country, p.name AS name_b, p.city AS city_b, sqrt((lat - lat_a) ^ 2 + (lon - lon_a) ^ 2) AS distance
      FROM p JOIN a ON p.country = a.country AND NOT (p.name = a.name_a AND p.city = a.city_a)
      QUALIFY row_number() OVER (PARTITION BY p.country ORDER BY distance DESC, p.name, p.city) = 1)
SELECT a.country, name_a, city_a, name_b, city_b, distance FROM a LEFT JOIN b USING (country)
"""


def revenue_by_country_payment(purchases: DataFrame) -> DataFrame:
    """Exact revenue per country and payment type."""
    return revenue(purchases, ["country", "payment_type"])


REVENUE_BY_COUNTRY_PAYMENT_SQL = f"""
WITH s AS (SELECT DISTINCT sale_id, {t('country')} AS country, {t('payment_type')} AS payment_type, price FROM purchases)
SELECT country, payment_type, sum(price)::BIGINT AS total FROM s
WHERE country IS NOT NULL AND payment_type IS NOT NULL AND price IS NOT NULL GROUP BY ALL
"""


def top_country_by_day(purchases: DataFrame) -> DataFrame:
    """For each day of the month (all months pooled), the country with the largest revenue."""
    df = sales(purchases, ["transaction_ts", "country", "price"], ["transaction_ts", "country", "price"])
    totals = df.groupBy(F.dayofmonth("transaction_ts").alias("day"), "country").agg(F.sum("price").alias("total"))
    return top_per_group(totals, ["day"], [F.col("total").desc(), F.col("country").asc()])


TOP_COUNTRY_BY_DAY_SQL = f"""
WITH s AS (SELECT DISTINCT sale_id, transaction_ts, {t('country')} AS country, price FROM purchases),
r AS (SELECT day(transaction_ts)::INT AS day, country, sum(price)::BIGINT AS total FROM s
      WHERE transaction_ts IS NOT NULL AND country IS NOT NULL AND price IS NOT NULL GROUP BY ALL)
SELECT day, country, total FROM r
QUALIFY row_number() OVER (PARTITION BY day ORDER BY total DESC, country) = 1
"""


def mean_price(purchases: DataFrame, keys: list[str]) -> DataFrame:
    """Mean price (a double) per group of ``keys`` over distinct sales."""
    df = sales(purchases, [*keys, "price"], [*keys, "price"])
    return df.groupBy(*keys).agg(F.avg(F.col("price").cast("double")).alias("mean_price"))


def mean_price_by_state_payment(purchases: DataFrame) -> DataFrame:
    """Mean sale price per state and payment type."""
    return mean_price(purchases, ["state", "payment_type"])


MEAN_PRICE_BY_STATE_PAYMENT_SQL = f"""
WITH s AS (SELECT DISTINCT sale_id, {t('state')} AS state, {t('payment_type')} AS payment_type, price FROM purchases)
SELECT state, payment_type, avg(price)::DOUBLE AS mean_price FROM s
WHERE state IS NOT NULL AND payment_type IS NOT NULL AND price IS NOT NULL GROUP BY ALL
"""


def evening_revenue(purchases: DataFrame, from_hour: int = 18) -> DataFrame:
    """Revenue per country and product of sales from ``from_hour``:00 until midnight."""
    return revenue(purchases, ["country", "product"], where=F.hour("transaction_ts") >= from_hour, using=("transaction_ts",))


EVENING_REVENUE_SQL = f"""
WITH s AS (SELECT DISTINCT sale_id, transaction_ts, {t('country')} AS country, {t('product')} AS product, price FROM purchases)
SELECT country, product, sum(price)::BIGINT AS total FROM s
WHERE transaction_ts IS NOT NULL AND hour(transaction_ts) >= 18
  AND country IS NOT NULL AND product IS NOT NULL AND price IS NOT NULL
GROUP BY ALL
"""


def cheapest_payment_by_country(purchases: DataFrame) -> DataFrame:
    """Per country, the payment type with the lowest mean price (smallest name on ties)."""
    means = mean_price(purchases, ["country", "payment_type"])
    return top_per_group(means, ["country"], [F.col("mean_price").asc(), F.col("payment_type").asc()])


CHEAPEST_PAYMENT_BY_COUNTRY_SQL = f"""
WITH s AS (SELECT DISTINCT sale_id, {t('country')} AS country, {t('payment_type')} AS payment_type, price FROM purchases),
m AS (SELECT country, payment_type, avg(price)::DOUBLE AS mean_price FROM s
      WHERE country IS NOT NULL AND payment_type IS NOT NULL AND price IS NOT NULL GROUP BY ALL)
SELECT country, payment_type, mean_price FROM m
QUALIFY row_number() OVER (PARTITION BY country ORDER BY mean_price, payment_type) = 1
"""


def sales_by_hour(purchases: DataFrame) -> DataFrame:
    """Sales per hour of day; sales with no time form one row with a null hour."""
    df = sales(purchases, ["transaction_ts"])
    return df.groupBy(F.hour("transaction_ts").alias("hour")).agg(F.count("*").alias("n"))


SALES_BY_HOUR_SQL = """
WITH s AS (SELECT DISTINCT sale_id, transaction_ts FROM purchases)
SELECT hour(transaction_ts)::INT AS hour, count(*) AS n FROM s GROUP BY ALL
"""


def buyer_retention(purchases: DataFrame) -> DataFrame:
    """Per month in which buyers were won and per month after it, how many of them bought again.

    A buyer is a (name, country, account creation). Every cohort has a row for each month up to the
    latest sale of all, with 0 where nobody came back. Buyers are reduced to their active months
    first; what follows works on one row per cohort and month.
    """
    rows = trimmed(purchases.where(_not_null(["transaction_ts", "account_created"])), ["name", "country", "account_created", "transaction_ts"])
    month = F.year("transaction_ts") * 12 + F.month("transaction_ts") - 1
    active = rows.groupBy("name", "country", "account_created").agg(F.collect_set(month).alias("months"))
    won = active.select(F.array_min("months").alias("won"), F.explode("months").alias("month"))
    counts = won.groupBy("won", "month").agg(F.count("*").alias("n_active"))
    last = counts.agg(F.max("month").alias("last"))
    sizes = counts.where("won = month").select("won", F.col("n_active").alias("cohort_size"))
    grid = attach_scalar(sizes, last).withColumn("month", F.explode(F.sequence("won", "last")))
    filled = grid.join(counts, ["won", "month"], "left").withColumn("n_active", F.coalesce("n_active", F.lit(0)))
    return filled.select(
        F.make_date(F.floor(F.col("won") / 12).cast("int"), F.col("won") % 12 + 1, F.lit(1)).alias("cohort"),
        (F.col("month") - F.col("won")).alias("months_after"),
        "cohort_size",
        "n_active",
        (100.0 * F.col("n_active") / F.col("cohort_size")).alias("pct"),
    )


BUYER_RETENTION_SQL = f"""
WITH s AS (SELECT DISTINCT {t('name')} AS name, {t('country')} AS country, account_created, date_trunc('month', transaction_ts)::DATE AS m
           FROM purchases WHERE transaction_ts IS NOT NULL AND account_created IS NOT NULL),
b AS (SELECT m, min(m) OVER (PARTITION BY name, country, account_created) AS cohort FROM s),
g AS (SELECT cohort, count(*) FILTER (WHERE m = cohort) AS cohort_size FROM b GROUP BY cohort),
k AS (SELECT cohort, cohort_size, unnest(range(0, datediff('month', cohort, (SELECT max(m) FROM s)) + 1)) AS months_after FROM g)
SELECT k.cohort, months_after::INT AS months_after, any_value(cohort_size) AS cohort_size, count(b.m) AS n_active,
       100.0 * count(b.m) / any_value(cohort_size) AS pct
FROM k LEFT JOIN b ON b.cohort = k.cohort AND datediff('month', b.cohort, b.m) = months_after
GROUP BY k.cohort, months_after
"""


def segment_buyers(purchases: DataFrame, levels: int = 5) -> DataFrame:
    """Per buyer, a score from 1 to ``levels`` for recency, frequency and value.

    A score says how many ``levels``-ths of all buyers are strictly worse, so equal buyers score
    equally. It takes only ``levels - 1`` bounds per measure, which ``rank_bounds`` finds without
    sorting the buyers; they reach the buyers as one broadcast row.
    """
    shared_dir(purchases.sparkSession)
    keys = ["name", "country", "account_created"]
    sold = sales(purchases, [*keys, "transaction_ts", "price"], ["transaction_ts", "price", "account_created"])
    day = F.unix_date(F.max("transaction_ts").cast("date")).cast("long")
    buyers = sold.groupBy(*keys).agg(day.alias("recency"), F.count("*").alias("frequency"), F.sum("price").alias("value")).checkpoint()
    measures = ["recency", "frequency", "value"]
    scored = attach_scalar(buyers, rank_bounds(buyers, measures, levels)).crossJoin(
        F.broadcast(buyers.agg(F.max("recency").alias("_latest")))
    )

    def score(measure):
        passed = F.filter(f"{measure}_bounds", lambda bound: bound < F.col(measure))
        return (F.size(passed) + 1).alias(f"{measure}_score")

    days_since = (F.col("_latest") - F.col("recency")).cast("int")
    return scored.select(*keys, days_since.alias("days_since"), F.col("frequency").alias("n"), F.col("value").alias("total"), *map(score, measures))


SEGMENT_BUYERS_SQL = f"""
WITH s AS (SELECT DISTINCT sale_id, {t('name')} AS name, {t('country')} AS country, account_created, transaction_ts, price FROM purchases
           WHERE transaction_ts IS NOT NULL AND price IS NOT NULL AND account_created IS NOT NULL),
b AS (SELECT name, country, account_created, max(transaction_ts)::DATE AS last, count(*) AS n, sum(price)::BIGINT AS total FROM s GROUP BY ALL)
SELECT name, country, account_created, datediff('day', last, max(last) OVER ())::INT AS days_since, n, total,
       (1 + 5 * (rank() OVER (ORDER BY last) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY n) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total) - 1) // count(*) OVER ())::INT AS value_score
FROM b
"""


def priced_sales(purchases: DataFrame) -> DataFrame:
    """Sales with a price, beside the exact median price of their product (``usual_price``).

    The median is taken over counts of distinct prices, so a product that holds a third of all
    sales needs no more memory than it has prices.
    """
    priced = sales(purchases, ["product", "price"], ["price"])
    usual = priced.groupBy("product").agg(F.percentile("price", 0.5).alias("usual_price"))
    return priced.join(usual, "product").select("sale_id", "product", "price", "usual_price")


def _far_off(factor: float):
    usual = F.col("usual_price")
    return (usual > 0) & ((F.col("price") > factor * usual) | (F.col("price") < usual / factor))


def price_outliers(priced: DataFrame, factor: float = 10.0) -> DataFrame:
    """Sales above ``factor`` times their product's usual price or below its ``factor``-th part."""
    return priced.where(_far_off(factor))


def revenue_without_outliers(priced: DataFrame, factor: float = 10.0) -> DataFrame:
    """Per product, the revenue of all sales and of those at a usual price."""
    return priced.groupBy("product").agg(
        F.sum("price").alias("total"), F.coalesce(F.sum(F.when(~_far_off(factor), F.col("price"))), F.lit(0)).alias("usual_total")
    )


SCREEN_SALE_PRICES_SQL = f"""
WITH s AS (SELECT DISTINCT sale_id, {t('product')} AS product, price FROM purchases WHERE price IS NOT NULL),
u AS (SELECT product, median(price)::DOUBLE AS usual_price FROM s GROUP BY product)
SELECT sale_id, product, price, usual_price FROM s JOIN u USING (product)
WHERE usual_price > 0 AND (price > 10 * usual_price OR price < usual_price / 10)
"""


def revenue_by_country_search(purchases: DataFrame, term: str = "ul") -> DataFrame:
    """Revenue of countries whose trimmed, lower-cased name contains the trimmed, lower-cased term."""
    df = sales(purchases, ["country", "price"], ["country", "price"]).where(contains_term("country", term))
    return df.groupBy("country").agg(F.sum("price").alias("total"))


REVENUE_BY_COUNTRY_SEARCH_SQL = f"""
WITH s AS (SELECT DISTINCT sale_id, {t('country')} AS country, price FROM purchases)
SELECT country, sum(price)::BIGINT AS total FROM s
WHERE country IS NOT NULL AND price IS NOT NULL AND contains(lower(country), 'ul')
GROUP BY country
"""
