"""Points in the plane: convex hulls that grow task by task, and the widest span of each group.

The two points of a set that lie farthest apart are corners of its convex hull. Every task reduces the
points it reads to the corners of one hull per group, so what is left to compare are a few dozen points
per task and group, however many points a group has and however unevenly groups are filled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def convex_hull(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Places of the corners of the hull around different points."""
    order = np.lexsort((y, x)).tolist()
    if len(order) < 3:
        return np.array(order, dtype=np.int64)
    xs, ys = x.tolist(), y.tolist()

    def chain(places: Iterable[int]) -> list[int]:
        corners: list[int] = []
        for p in places:
            while len(corners) > 1:
                a, b = corners[-2], corners[-1]
                if (xs[b] - xs[a]) * (ys[p] - ys[a]) - (ys[b] - ys[a]) * (xs[p] - xs[a]) > 0:
                    break
                corners.pop()
            corners.append(p)
        return corners[:-1]

    return np.array(chain(order) + chain(reversed(order)), dtype=np.int64)


def _task_hulls(key: str, x: str, y: str):
    def reduce(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hulls: dict[str, pd.DataFrame] = {}
        for frame in frames:
            for group, points in frame.groupby(key, sort=False):
                if group in hulls:
                    points = pd.concat([hulls[group], points], ignore_index=True)
                hulls[group] = points.iloc[convex_hull(points[x].to_numpy(), points[y].to_numpy())]
        yield from hulls.values()

    return reduce


def hull_corners(points: DataFrame, key: str, x: str, y: str) -> DataFrame:
    """The rows of ``points`` that may be corners of their group's hull.

    No two points of a group may lie at the same place. Each task keeps one hull per group, so the
    result holds every corner, and besides them only corners of the hulls of single tasks.
    """
    return points.mapInPandas(_task_hulls(key, x, y), points.schema)
