"""Nearest-place search and distances on a sphere.

Positions become points in space, in metres from the centre of the earth, so that cubes of a grid have no
poles and no date line to take care of.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir
from tessera.sources.io import write_table

RADIUS_M = 6_371_000
#: Edge lengths of the nested cubes in metres.  About a hundred of the largest ones cover the earth.
CUBES_M = tuple(48 * 4**k for k in range(8, -1, -1))
#: A search begins with the smallest cubes of places of which there are at most so many, and ends when so few places could be the nearest.
FIRST_CUBES, LAST_PLACES = 128, 16


def valid_position(lat: Column | str = "lat", lon: Column | str = "lon") -> Column:
    """False for positions outside the globe, null or false for missing ones."""
    return (F.col(lat) if isinstance(lat, str) else lat).between(-90, 90) & (F.col(lon) if isinstance(lon, str) else lon).between(-180, 180)


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two positions in degrees, in whole metres."""
    def half_sine(a: Column, b: Column) -> Column:
        return F.pow(F.sin(F.radians(a - b) / 2), 2)
    h = half_sine(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half_sine(lon_a, lon_b)
    return F.round(2 * RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))).cast("long")


def with_point(df: DataFrame, prefix: str = "") -> DataFrame:
    """Add x, y and z of each row's lat and lon."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return df.withColumns({f"{prefix}x": RADIUS_M * F.cos(lat) * F.cos(lon), f"{prefix}y": RADIUS_M * F.cos(lat) * F.sin(lon), f"{prefix}z": RADIUS_M * F.sin(lat)})


def cube(x: Column, y: Column, z: Column, edge: int) -> Column:
    """Number of the cube that holds a point."""
    parts = [F.floor(c / edge).cast("long") + (1 << 20) for c in (x, y, z)]
    return F.shiftleft(parts[0], 42) + F.shiftleft(parts[1], 21) + parts[2]


def cube_numbers_around(x: Column, y: Column, z: Column, edge: int) -> Column:
    """Numbers of the cubes that hold everything within a quarter of an ``edge`` of a point: one to eight, three on average."""
    low, high = ([c + side * edge / 4 for c in (x, y, z)] for side in (-1, 1))
    return F.array_distinct(F.array(*[cube(*corner, edge) for corner in product(*zip(low, high))]))


def _length(parts: Iterable[Column]) -> Column:
    return F.sqrt(sum(part * part for part in parts))


def _apart(place: Column) -> Column:
    """Distance from the point x, y, z to the point px, py, pz of ``place``."""
    return _length(place[f"p{c}"] - F.col(c) for c in "xyz")


def _gap(place: Column, edge: int) -> Column:
    """Distance from the point x, y, z to the cube that holds ``place``; 0 inside."""
    def outside(c: str) -> Column:
        low = F.floor(place[f"p{c}"] / edge) * edge
        return F.greatest(low - F.col(c), F.col(c) - low - edge, F.lit(0.0))
    return _length(outside(c) for c in "xyz")


def index_places(places: DataFrame, path: str) -> DataFrame:
    """Store a grid index of ``places`` (place_id, lat, lon) at ``path`` and return it.

    One row per edge length and cube that holds a place: the cube's number, that of the cube around it, how many
    positions it holds, and one of them.  Rows of edge 0 are the places themselves, of each position the lowest
    place_id.
    """
    known = with_point(places.where(valid_position()).groupBy("lat", "lon").agg(F.min("place_id").alias("place_id")), "p")
    place_at = [F.col(f"p{c}") for c in "xyz"]
    numbers = F.array(*[F.struct(F.lit(edge).alias("edge"), cube(*place_at, edge).alias("cube"), cube(*place_at, 4 * edge).alias("parent")) for edge in CUBES_M])
    cubes = (known.select("px", "py", "pz", F.inline(numbers)).groupBy("edge", "cube", "parent")
             .agg(F.count(F.lit(1)).alias("held"), F.min(F.struct("px", "py", "pz")).alias("p")).select("edge", "cube", "parent", "held", "p.*"))
    single = known.select(F.lit(0).alias("edge"), F.col("place_id").alias("cube"), F.lit(None).cast("long").alias("parent"), F.lit(1).cast("long").alias("held"), *place_at)
    return write_table(cubes.unionByName(single), path, partition_by=["edge"])


def nearest_place(points: DataFrame, key: str, index: DataFrame) -> DataFrame:
    """``points`` with the place_id of the place nearest to each one's lat and lon, and its distance_m.

    Distances are compared in whole metres; of equally near places the lowest place_id is taken.  Points
    without a valid position are left out, as are such places.  Points that repeat a ``key`` count once.

    The search is for cubes that hold points, not for each point.  Once few places could be the nearest to
    anything in a cube, all its points choose among these.  The other points go on with smaller cubes, which
    look only at what was near the larger one.
    """
    ensure_checkpoint_dir(points.sparkSession)
    columns, point, place_at = points.columns, [F.col(c) for c in "xyz"], [F.col(f"p{c}") for c in "xyz"]
    levels = {r["edge"]: r for r in index.where("edge > 0").groupBy("edge").agg(F.count(F.lit(1)).alias("cubes"), F.max("held").alias("held")).collect()}
    first = min((e for e in levels if levels[e]["cubes"] <= FIRST_CUBES), default=CUBES_M[0])
    last = max((e for e in levels if levels[e]["held"] <= LAST_PLACES), default=min(levels, default=first))
    entries = F.collect_list(F.struct("cube", "held", *place_at)).alias("near")
    nearest = F.array_min(F.transform("choices", lambda p: F.struct(
        distance_m(F.col("lat"), F.col("lon"), p["lat"], p["lon"]).alias("distance_m"), p["place_id"].alias("place_id"))))

    located = points.where(valid_position())
    waiting, near, found = located.dropDuplicates([key]), None, []
    for edge in [e for e in CUBES_M if last <= e <= max(first, last)]:
        place_edge = min(edge, first)
        cells = _cells(located if near is None else waiting, edge)
        if near is None:
            cells = cells.withColumn("near", index.where(F.col("edge") == first).agg(entries).scalar())
        else:
            cells = cells.join(near, cube(*point, 4 * edge) == near["outer"])
        # What is nearest to some point of a cube is at most a diagonal farther from its middle than any other place.
        cells = cells.withColumn("bound", F.array_min(F.transform("near", _apart)) + math.sqrt(3) * edge + 1)
        cells = cells.select("cell", *point, "bound", F.filter("near", lambda p: _gap(p, place_edge) <= F.col("bound")).alias("near")).checkpoint()
        few = F.lit(edge == last) | (F.aggregate("near", F.lit(0).cast("long"), lambda held, p: held + p["held"]) <= LAST_PLACES)

        settled = cells.where(few).select("cell", *point, "bound", F.explode("near.cube").alias("around"))
        choices = settled.join(_places(index, place_edge), "around").where(_apart(F.col("at")) <= F.col("bound")).groupBy("cell").agg(F.collect_list("place").alias("choices"))
        chosen = (with_point(waiting).withColumn("cell", cube(*point, edge)).join(choices, "cell", "inner" if edge == last else "left")
                  .select(*columns, nearest.alias("nearest")))
        if edge > last:
            chosen = chosen.checkpoint()
            waiting = chosen.where("nearest is null").select(*columns)
            inner = index.where(F.col("edge") == edge // 4).select("parent", "cube", "held", *place_at, F.struct(*place_at).alias("at"))
            near = (cells.where(~few).select(F.col("cell").alias("outer"), *point, "bound", F.explode("near.cube").alias("parent"))
                    .join(inner, "parent").where(_gap(F.col("at"), edge // 4) <= F.col("bound")).groupBy("outer").agg(entries))
        found.append(chosen.where("nearest is not null").select(*columns, "nearest.place_id", "nearest.distance_m"))
    return reduce(DataFrame.unionByName, found)


def _cells(points: DataFrame, edge: int) -> DataFrame:
    """Number and middle (x, y, z) of every cube that holds one of ``points``."""
    middle = [((F.floor(F.col(c) / edge) + 0.5) * edge).alias(c) for c in "xyz"]
    return with_point(points).select(*middle).distinct().withColumn("cell", cube(*[F.col(c) for c in "xyz"], edge))


def _places(index: DataFrame, edge: int) -> DataFrame:
    """The places of an index: the cube ``around`` each, its point ``at`` and the ``place`` itself."""
    place_at = [F.col(f"p{c}") for c in "xyz"]
    lat, lon = F.degrees(F.asin(F.col("pz") / RADIUS_M)), F.degrees(F.atan2("py", "px"))
    return index.where("edge = 0").select(cube(*place_at, edge).alias("around"), F.struct(*place_at).alias("at"),
                                          F.struct(F.col("cube").alias("place_id"), lat.alias("lat"), lon.alias("lon")).alias("place"))
