"""Numeric helpers: repeatable randomness, distances and robust parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_uniform(seed: int, key: Column | str) -> Column:
    """A uniform draw in [0, 1) that depends only on ``seed`` and ``key``.

    It is the first 32 bits of md5("<seed>:<key>") divided by 2^32. Unlike ``rand()``, the
    value does not change with partitioning, retries or executor loss, so splits and samples
    are repeatable on any cluster.
    """
    text = F.concat(F.lit(f"{seed}:"), _c(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def planar_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Euclidean distance in degrees, treating latitude and longitude as plane coordinates."""
    dlat = lat1 - lat2
    dlon = lon1 - lon2
    return F.sqrt(dlat * dlat + dlon * dlon)


def parse_double(text: Column | str) -> Column:
    """Finite double value of trimmed text, or null ('N/A', empty, 'abc', 'NaN' and '1e' all give null)."""
    v = F.trim(_c(text)).try_cast("double")
    return F.when(F.isnan(v) | (F.abs(v) == F.lit(float("inf"))), F.lit(None)).otherwise(v)
