"""Watch areas: boxes around sites and airports, their validation, and the range join.

Sites and airports are tables, so every step is a column expression over the
whole table. The join of vectors to areas is a range join: each area is
expanded to the grid cells it covers and joined to the one cell of each vector
by equality, then the exact box predicate is applied. That turns a nested-loop
join into a hash join whose cost grows with the data, not with data x areas.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake import schemas
from flightlake.functions import area_error, bounding_box, earth_radius, normalized_bounds, parse_decimal_text, position_error
from flightlake.operators.ordering import keep_last
from flightlake.session import stage

# Grid used by the range join, in degrees. A 200 km box spans about 4 x 5 cells.
DEFAULT_CELL_DEG = 1.0
# Largest expanded area table broadcast to the vector side; beyond it the join shuffles.
BROADCAST_AREA_CELLS = 2_000_000


def with_earth_radius(sites: DataFrame, lat: str = "latitude") -> DataFrame:
    """Add earth_radius_m, the WGS-84 geocentric radius at each row's latitude."""
    return sites.withColumn("earth_radius_m", earth_radius(F.col(lat)))


def with_bounding_box(sites: DataFrame, radius_km=None, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Add corners lat1, lat2, lon1, lon2 of each row's box; radius from a literal or the radius_km column."""
    radius = F.col("radius_km") if radius_km is None else F.lit(float(radius_km))
    return sites.withColumns(bounding_box(F.col(lat), F.col(lon), radius))


def normalize_areas(boxes: DataFrame) -> DataFrame:
    """Add lat_min, lat_max, lon_min, lon_max from the two corners, NULL if any corner is NULL."""
    return boxes.withColumns(normalized_bounds(F.col("lat1"), F.col("lat2"), F.col("lon1"), F.col("lon2")))


def validate_positions(sites: DataFrame, lat: str = "latitude", lon: str = "longitude", strict: bool = False) -> DataFrame:
    """Add `error`: 'bad_latitude', else 'bad_longitude', else NULL.

    In strict mode the result fails on its first invalid row when evaluated.
    """
    out = sites.withColumn("error", position_error(F.col(lat), F.col(lon)))
    if strict:
        out = out.where(F.assert_true(F.col("error").isNull(), F.lit("invalid position")).isNull())
    return out


def validate_areas(boxes: DataFrame) -> DataFrame:
    """Add `error`: the first failing corner check, NULL when both corners are valid."""
    return boxes.withColumn("error", area_error(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2")))


def build_areas(sites: DataFrame, key: Sequence[str], radius_km=None, lat: str = "latitude", lon: str = "longitude") -> tuple[DataFrame, DataFrame]:
    """Build, validate and normalize boxes: (valid areas with bounds, invalid rows with their error).

    The checked boxes are staged in the shared folder: area tables are
    small next to the feed, and cutting the lineage here keeps the box formulas
    from being inlined into every later join condition and filter.
    """
    keys = [F.col(k) for k in key]
    checked = validate_areas(with_bounding_box(sites, radius_km, lat, lon))
    checked = stage(normalize_areas(checked).select(*keys, "error", *schemas.AREA_BOUNDS), "areas")
    valid = checked.where(F.col("error").isNull()).select(*keys, *schemas.AREA_BOUNDS)
    invalid = checked.where(F.col("error").isNotNull()).select(*keys, "error")
    return valid, invalid


def site_boxes(sites: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid site areas (site_id and bounds) and the invalid sites with their error."""
    return build_areas(sites, ["site_id"])


def resolve_airport_list(airport_list: DataFrame) -> DataFrame:
    """One row per airport id from its last line by (file_name, line_no), text untouched."""
    return keep_last(
        airport_list.select("airport_id", "airport_name", "latitude", "longitude", "file_name", "line_no"),
        ["airport_id"],
        ["file_name", "line_no"],
    ).drop("file_name", "line_no")


def airport_positions(airport_list: DataFrame) -> DataFrame:
    """Resolved airports with numeric coordinates: blanks ignored, empty or non-numeric text NULL."""
    return resolve_airport_list(airport_list).select(
        "airport_id",
        "airport_name",
        parse_decimal_text(F.col("latitude")).alias("latitude"),
        parse_decimal_text(F.col("longitude")).alias("longitude"),
    )


def airport_boxes(airport_list: DataFrame, radius_km: float = 200.0) -> tuple[DataFrame, DataFrame]:
    """Valid boxes of half-side radius_km around every airport, and the airports whose box is invalid."""
    return build_areas(airport_positions(airport_list), ["airport_id"], radius_km)


def validate_airports(airport_list: DataFrame) -> DataFrame:
    """Airports whose stored coordinates are missing or out of range, with the first reason."""
    return (
        airport_positions(airport_list)
        .select("airport_id", "latitude", "longitude", position_error(F.col("latitude"), F.col("longitude")).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def _cell(v, cell_deg: float):
    return F.floor(v / F.lit(cell_deg)).cast("long")


def area_cells(areas: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Every (area, grid cell) pair the area's box touches, with the cell as one long key."""
    lat_cells = F.sequence(_cell(F.col("lat_min"), cell_deg), _cell(F.col("lat_max"), cell_deg))
    lon_cells = F.sequence(_cell(F.col("lon_min"), cell_deg), _cell(F.col("lon_max"), cell_deg))
    return (
        areas.withColumn("_clat", F.explode(lat_cells))
        .withColumn("_clon", F.explode(lon_cells))
        .withColumn("_cell", F.col("_clat") * F.lit(1_000_000) + F.col("_clon"))
        .drop("_clat", "_clon")
    )


def area_index(areas: DataFrame, cell_deg: float = DEFAULT_CELL_DEG, broadcast_limit: int | None = BROADCAST_AREA_CELLS) -> DataFrame:
    """The areas expanded to grid cells, marked for broadcast when the cell count is within `broadcast_limit`.

    Build it once and pass it to join_areas as `cells` when the same areas
    are joined repeatedly, as in a stream's micro-batches.
    """
    cells = area_cells(areas, cell_deg)
    if broadcast_limit is not None and cells.count() <= broadcast_limit:
        cells = F.broadcast(cells)
    return cells


def join_areas(vectors: DataFrame, areas: DataFrame | None = None, cell_deg: float = DEFAULT_CELL_DEG, broadcast_limit: int | None = BROADCAST_AREA_CELLS, cells: DataFrame | None = None) -> DataFrame:
    """All (area, vector) pairs with the vector inside the area's box, edges included.

    `areas` carries its key columns and lat_min, lat_max, lon_min, lon_max and
    must hold valid (finite, in-range) boxes. Vectors with a NULL, NaN or
    out-of-range coordinate match nothing. The expanded area table is broadcast only after
    counting it against `broadcast_limit`; above that both sides shuffle on the
    cell key and adaptive execution splits hot cells. A prebuilt `cells`
    (area_index, built with the same `cell_deg`) replaces `areas`.
    """
    if cells is None:
        cells = area_index(areas, cell_deg, broadcast_limit)
    lat, lon = F.col("latitude"), F.col("longitude")
    located = vectors.where(lat.between(-90, 90) & lon.between(-180, 180)).withColumn(
        "_cell", _cell(lat, cell_deg) * F.lit(1_000_000) + _cell(lon, cell_deg)
    )
    joined = located.join(cells, "_cell").where(
        (lat >= F.col("lat_min")) & (lat <= F.col("lat_max")) & (lon >= F.col("lon_min")) & (lon <= F.col("lon_max"))
    )
    return joined.drop("_cell")
