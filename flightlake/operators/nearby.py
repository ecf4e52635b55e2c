"""Joins of points that lie near each other on the globe, through cells of space.

A position is turned into a point of a sphere in three dimensions, where a cube grid has no seams: the antimeridian and
the poles are places like any other. One side of a join is posted in every cell that its search radius touches, the
other side has the one cell it lies in. That makes an equality join, in which each near pair meets exactly once.
Further axes, such as time, work the same way.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.functions import great_circle_km, position_error
from flightlake.functions.geo import sphere_point

#: Width of a cell, in search radiuses. Wider cells hold more pairs to check, narrower ones need more copies of a row.
CELL_WIDTH = 4
#: Search radiuses are widened by this factor, so that rounding hides no pair.
MARGIN = 1.000001


def space_axes(latitude: Column, longitude: Column, radius_km: float) -> dict[str, tuple[Column, float]]:
    """The three axes of a position, each with the search radius."""
    return {axis: (value, radius_km) for axis, value in zip("xyz", sphere_point(latitude, longitude))}


def _cell(value: Column, radius: float) -> Column:
    return F.floor(value / (CELL_WIDTH * radius)).cast("long")


def own_cell(df: DataFrame, axes: Mapping[str, tuple[Column, float]]) -> DataFrame:
    """Add the cell that each row lies in, as one column _<axis> per axis."""
    return df.withColumns({f"_{axis}": _cell(value, radius) for axis, (value, radius) in axes.items()})


def touched_cells(df: DataFrame, axes: Mapping[str, tuple[Column, float]]) -> DataFrame:
    """One copy of each row per cell within its search radius: two at most along each axis, mostly one."""
    for axis, (value, radius) in axes.items():
        reach = radius * MARGIN
        df = df.withColumn(f"_{axis}", F.explode(F.sequence(_cell(value - reach, radius), _cell(value + reach, radius))))
    return df


def nearest_place(points: DataFrame, places: DataFrame, radius_km: float, place_id: str = "airport_id") -> DataFrame:
    """Add `place_id` to every row of `points`: the nearest of `places` at most `radius_km` away, or NULL.

    Both sides have latitude and longitude; equally near places go by the lesser id. Distances are those along the
    surface. Each distinct position is looked up once. Places and points without a valid position match nothing.
    """
    here = [F.col("latitude"), F.col("longitude")]
    valid = position_error(*here).isNull()
    axes = space_axes(*here, radius_km)
    spots = own_cell(points.select("latitude", "longitude").where(valid).distinct(), axes)
    posted = touched_cells(places.where(valid).select(place_id, "latitude", "longitude"), axes)
    posted = posted.withColumnsRenamed({"latitude": "_lat", "longitude": "_lon"})
    apart = great_circle_km(*here, F.col("_lat"), F.col("_lon"))
    near = spots.join(posted, [f"_{axis}" for axis in axes]).withColumn("_km", apart).where(F.col("_km") <= radius_km)
    best = near.groupBy("latitude", "longitude").agg(F.min(F.struct("_km", place_id))[place_id].alias(place_id))
    return points.join(best, ["latitude", "longitude"], "left").select(*points.columns, place_id)
