"""Nearest neighbours among any number of points, through grids of growing cubes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_KM, haversine_km
from ..session import materialize
from ..sources.lookups import broadcast_if_small

SMALLEST_CUBE_KM = 2.0**-6
LEVELS = range(0, 21, 2)  # a cube of level n is 2 ** n smallest ones wide; eight of the last level hold the whole Earth
AXES = ["x", "y", "z"]
CUBE = ["level", "cx", "cy", "cz"]


def _axes() -> list[Column]:
    """The point (lat, lng) of the Earth's surface in space, in smallest cubes from the centre."""
    phi, lam = F.radians("lat"), F.radians("lng")
    return [a * (EARTH_RADIUS_KM / SMALLEST_CUBE_KM) for a in (F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi))]


def _at_levels(df: DataFrame, levels: Sequence[int]) -> DataFrame:
    """Each row once per level, with the cube of that level around its smallest cube."""
    cubes = [F.struct(F.lit(n).alias("level"), *[F.shiftright(a, n).alias(f"c{a}") for a in AXES]) for n in levels]
    return df.select("*", F.inline(F.array(*cubes)))


def _candidates_in(cubes: DataFrame, places: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``cubes``, each with every one of ``places`` in its cube as ``_lat`` and ``_lng``."""
    cube = [*keys, *CUBE]
    levels = sorted(r["level"] for r in cubes.select("level").distinct().collect()) or [LEVELS[-1]]
    there = _at_levels(places, levels).join(broadcast_if_small(cubes.select(*cube).distinct()), cube, "left_semi")
    return cubes.join(there.select(*cube, F.col("lat").alias("_lat"), F.col("lng").alias("_lng")), cube)


def nearest_neighbours(points: DataFrame, candidates: DataFrame, k: int, keys: Sequence[str] = ()) -> DataFrame:
    """The ``k`` nearest candidates of every distinct position in ``points``.

    Both tables have ``lat``, ``lng`` (never null) and ``keys``, which must be
    equal; ``candidates`` also has ``item``, which settles equal distances and
    is returned.  Result: ``keys``, ``lat``, ``lng``, ``distance_km``, ``item``.

    The smallest cube around a point that holds k places bounds the distance
    to search: no more than that to the k-th of them.  Only the places in the
    few cubes that this distance reaches are then compared, so crowded and
    empty areas cost about the same, and there is no limit of distance.  The
    items join last; of those at one place only the first k matter.
    """
    keys = list(keys)
    place = [*keys, "lat", "lng"]
    smallest_cube = [F.floor(a).alias(c) for a, c in zip(_axes(), AXES)]
    distance = haversine_km(F.col("lat"), F.col("lng"), F.col("_lat"), F.col("_lng"))

    places = materialize(candidates.select(*place).distinct().select("*", *smallest_cube))
    counts = _at_levels(places.groupBy(*keys, *AXES).agg(F.count(F.lit(1)).alias("n")), LEVELS)
    full = counts.groupBy(*keys, *CUBE).agg(F.sum("n").alias("n")).filter(F.col("n") >= k).select(*keys, *CUBE)
    spots = points.select(*place).distinct().select("*", *smallest_cube)
    home = _at_levels(spots.select(*keys, *AXES).distinct(), LEVELS)
    home = home.join(broadcast_if_small(materialize(full)), [*keys, *CUBE]).groupBy(*keys, *AXES).agg(
        F.min(F.struct(*CUBE)).alias("_home")
    )
    spots = materialize(spots.join(home, [*keys, *AXES], "left").select(*place, "_home"))

    own = spots.filter("_home is not null").select(*place, "_home.*")
    reach = _candidates_in(own, places, keys).groupBy(*keys, *CUBE, "lat", "lng").agg(
        F.get(F.array_sort(F.collect_list(distance)), F.lit(k - 1)).alias("reach")
    )
    everywhere = spots.filter("_home is null").select(*place, F.lit(4 * EARTH_RADIUS_KM).alias("reach"))
    reach = reach.select(*place, "reach").unionByName(everywhere)

    # Cubes at least twice as wide as the reach: mostly one or two of them side by side.
    radius = F.col("reach") * ((1 + 1e-9) / SMALLEST_CUBE_KM) + 1e-3
    level = F.least(F.greatest(F.ceil(F.log2(2 * radius)), F.lit(0)), F.lit(LEVELS[-1])).cast("int")
    around = materialize(reach).withColumns({"radius": F.least(radius, F.lit(2.0 * EARTH_RADIUS_KM / SMALLEST_CUBE_KM)), "level": level})
    for a, c in zip(_axes(), AXES):
        ends = [F.floor(end).cast("bigint") for end in (a - F.col("radius"), a + F.col("radius"))]
        around = around.withColumn(f"c{c}", F.sequence(*[F.call_function("shiftright", end, F.col("level")) for end in ends]))
    for c in AXES:
        around = around.withColumn(f"c{c}", F.explode(f"c{c}"))
    near = _candidates_in(around.select(*place, "reach", *CUBE), places, keys).withColumn("distance_km", distance)
    near = near.filter(F.col("distance_km") <= F.col("reach") * (1 + 1e-9)).select(*place, "_lat", "_lng", "distance_km")

    by_item = Window.partitionBy(*place).orderBy("item")
    items = candidates.select(*place, "item").withColumn("_n", F.row_number().over(by_item)).filter(F.col("_n") <= k)
    items = items.select(*keys, F.col("lat").alias("_lat"), F.col("lng").alias("_lng"), "item")
    nearest_places = near.withColumn("_n", F.rank().over(Window.partitionBy(*place).orderBy("distance_km"))).filter(F.col("_n") <= k)
    nearest = F.row_number().over(Window.partitionBy(*place).orderBy("distance_km", "item"))
    found = nearest_places.drop("_n").join(items, [*keys, "_lat", "_lng"]).withColumn("_n", nearest)
    return found.filter(F.col("_n") <= k).select(*place, "distance_km", "item")
