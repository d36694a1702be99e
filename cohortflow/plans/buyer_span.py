"""The two buyers of each country who live farthest apart, exactly."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.geometry import convex_hull, hull_corners
from cohortflow.operators.windows import top_per_group
from cohortflow.plans.sales import buyer_points
from cohortflow.plans.sql_text import t
from cohortflow.session import shared_dir


def _widest(corners: pd.DataFrame) -> pd.DataFrame:
    """The farthest pair among the corners of one country; the first by name and city on ties."""
    corners = corners.iloc[convex_hull(corners["lat"].to_numpy(), corners["lon"].to_numpy())]
    corners = corners.sort_values(["name", "city"], key=lambda c: c.str.encode("utf-8"))
    lat, lon = corners["lat"].to_numpy(), corners["lon"].to_numpy()
    best, a, b = -1.0, 0, 0
    for i in range(len(corners) - 1):
        north, east = lat[i + 1 :] - lat[i], lon[i + 1 :] - lon[i]
        distance = np.sqrt(north * north + east * east)
        j = int(distance.argmax())
        if distance[j] > best:
            best, a, b = float(distance[j]), i, i + 1 + j
    names = [(r.name, r.city) for r in corners.iloc[[a, b]].itertuples(index=False)] if best >= 0 else []
    rows = [(corners["country"].iloc[0], *names[0], *names[1], best)] if names else []
    return pd.DataFrame(rows, columns=["country", "name_a", "city_a", "name_b", "city_b", "distance"])


def widest_span_by_country(purchases: DataFrame) -> DataFrame:
    """(country, name_a, city_a, name_b, city_b, distance): the farthest pair of buyer points per country.

    Points and planar distance are those of ``farthest_pair_by_country``, whose two sweeps can miss the
    widest pair. Each place is represented by its first buyer by name and city. Buyers who all share one
    place are 0 apart. A country with a single buyer has no second one and no distance.
    """
    shared_dir(purchases.sparkSession)
    points = buyer_points(purchases).checkpoint()
    places = points.groupBy("country", "lat", "lon").agg(F.min(F.struct("name", "city")).alias("_first"))
    corners = hull_corners(places.select("country", "lat", "lon", "_first.name", "_first.city"), "country", "lat", "lon")
    apart = corners.groupBy("country").applyInPandas(
        _widest, "country string, name_a string, city_a string, name_b string, city_b string, distance double"
    )
    first = top_per_group(points, ["country"], [F.asc("name"), F.asc("city")]).select("country", "name", "city").checkpoint()
    others = points.join(first.select("country", F.col("name").alias("_n"), F.col("city").alias("_c")), "country")
    others = others.where("name <> _n or city <> _c")
    second = others.groupBy("country").agg(F.min(F.struct("name", "city")).alias("_second"))
    near = first.join(second, "country", "left").join(apart.select("country"), "country", "left_anti")
    together = near.select(
        "country",
        F.col("name").alias("name_a"),
        F.col("city").alias("city_a"),
        F.col("_second.name").alias("name_b"),
        F.col("_second.city").alias("city_b"),
        F.when(F.col("_second").isNotNull(), 0.0).alias("distance"),
    )
    return apart.unionByName(together)


WIDEST_SPAN_BY_COUNTRY_SQL = f"""
WITH r AS (SELECT sale_id, {t('country')} AS country, {t('name')} AS name, {t('city')} AS city, latitude, longitude FROM purchases),
p AS (SELECT country, name, city, arg_min(latitude, sale_id) AS lat, arg_min(longitude, sale_id) AS lon FROM r
      WHERE country IS NOT NULL AND name IS NOT NULL AND city IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
      GROUP BY ALL)
SELECT a.country, a.name AS name_a, a.city AS city_a, b.name AS name_b, b.city AS city_b,
       sqrt((a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon)) AS distance
FROM p a LEFT JOIN p b ON a.country = b.country AND (a.name, a.city) < (b.name, b.city)
QUALIFY row_number() OVER (PARTITION BY a.country ORDER BY distance DESC NULLS LAST, a.name, a.city, b.name, b.city) = 1
"""
