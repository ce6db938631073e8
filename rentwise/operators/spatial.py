"""Nearest metro station for every listing (a nearest-neighbour join)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, ScaleLimits
from ..functions.numeric import round_half_even
from ..sources.tables import usable_stations
from .neighbours import nearest_neighbours

GROUP = 256  # neighbouring points that share their search for near stations


def _vectorised_nearest(st_lat: np.ndarray, st_lng: np.ndarray, cell_budget: int = 250_000):
    """Arrow-batched kernel: least haversine distance from each point to the stations.

    The station arrays travel with the function (their size is checked by the
    caller).  Points are taken in groups of neighbours.  A station farther from
    a group's centre than the nearest one by more than the group's width is
    nobody's nearest, so most stations leave at once.  The angle to the others
    follows from one product of matrices, and the costly haversine distance is
    taken only where the angle is the least one up to rounding.  At most
    ``cell_budget`` products (or one point's) are held at once.
    """

    def unit_vectors(lat: np.ndarray, lng: np.ndarray) -> np.ndarray:
        phi, lam = np.radians(lat), np.radians(lng)
        return np.column_stack([np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)])

    st_cos = np.cos(np.radians(st_lat))
    towards = unit_vectors(st_lat, st_lng).T

    def in_reach(group: np.ndarray) -> np.ndarray:
        """Stations that can be the nearest one of a point in the group."""
        centre = group.mean(axis=0)
        centre /= max(np.linalg.norm(centre), 1e-300)
        width = 2 * np.arccos(np.clip(group @ centre, -1, 1)).max()
        angles = np.arccos(np.clip(centre @ towards, -1, 1))
        return np.flatnonzero(angles <= angles.min() + width + 1e-6)

    @F.pandas_udf("double")
    def nearest(lat: pd.Series, lng: pd.Series) -> pd.Series:
        la = lat.to_numpy(dtype=float, na_value=np.nan)
        lo = lng.to_numpy(dtype=float, na_value=np.nan)
        best = np.full(la.shape[0], np.inf)
        cos1 = np.cos(np.radians(la))
        points = unit_vectors(la, lo)
        placed = np.flatnonzero(np.isfinite(la) & np.isfinite(lo))
        placed = placed[np.lexsort((np.floor(lo[placed] * 8), np.floor(la[placed] * 8)))]
        for first in range(0, placed.shape[0], GROUP):
            group = placed[first : first + GROUP]
            near = in_reach(points[group])
            block = max(1, cell_budget // near.shape[0])
            for start in range(0, group.shape[0], block):
                some = group[start : start + block]
                cosines = points[some] @ towards[:, near]
                p, s = np.nonzero(cosines >= cosines.max(axis=1, keepdims=True) - 1e-14)
                p, s = some[p], near[s]
                s_phi = np.sin(np.radians(st_lat[s] - la[p]) / 2)
                s_lmb = np.sin(np.radians(st_lng[s] - lo[p]) / 2)
                a = s_phi * s_phi + (cos1[p] * st_cos[s]) * (s_lmb * s_lmb)
                np.minimum.at(best, p, 2 * 6371.0 * np.arcsin(np.sqrt(np.minimum(a, 1.0))))
        best[np.isinf(best)] = np.nan  # no position
        return pd.Series(best)

    return nearest


def nearest_station_km(
    points: DataFrame,
    stations: DataFrame,
    lat: str = "lat",
    lng: str = "lng",
    out_col: str = "metro_km",
    decimals: int | None = 2,
    limits: ScaleLimits = DEFAULT.limits,
) -> DataFrame:
    """Add the least haversine distance from (lat, lng) to any usable station.

    Up to ``max_broadcast_stations`` usable stations are shipped to the
    listings with a NumPy kernel, so no listing is shuffled.  More than that
    stay in Spark, where each position is compared only with the stations of
    the grid cells around it.  The minimum is taken before rounding half to
    even; points without coordinates, or no usable station, give null.
    """
    usable = usable_stations(stations).select("lat", "lng")
    collected = usable.limit(limits.max_broadcast_stations + 1).collect()
    n = len(collected)
    null_dist = F.lit(None).cast("double")
    if n == 0:
        return points.withColumn(out_col, null_dist)
    missing = F.col(lat).isNull() | F.col(lng).isNull()
    if n <= limits.max_broadcast_stations:
        kernel = _vectorised_nearest(
            np.array([r["lat"] for r in collected], dtype=float), np.array([r["lng"] for r in collected], dtype=float)
        )
        result = points.withColumn("_d", kernel(F.col(lat), F.col(lng)))
    else:
        placed = points.filter(~missing).select(F.col(lat).alias("lat"), F.col(lng).alias("lng"))
        found = nearest_neighbours(placed, usable.withColumn("item", F.lit(0)), 1)
        found = found.select(F.col("lat").alias("_lat"), F.col("lng").alias("_lng"), F.col("distance_km").alias("_d"))
        result = points.join(found, (F.col(lat) == F.col("_lat")) & (F.col(lng) == F.col("_lng")), "left").drop("_lat", "_lng")
    value = round_half_even(F.col("_d"), decimals) if decimals is not None else F.col("_d")
    return result.withColumn(out_col, F.when(missing, null_dist).otherwise(value)).drop("_d")
