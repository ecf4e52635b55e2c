"""Pairs of airborne aircraft that came too close to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.functions import finite, great_circle_km, position_error
from flightlake.operators.nearby import own_cell, space_axes, touched_cells

#: Five nautical miles, 1000 feet, and the seconds by which two contacts may differ.
APART_KM, APART_M, APART_S = 9.26, 304.8, 10


def separation_losses(contacts: DataFrame, apart_km: float = APART_KM, apart_m: float = APART_M, apart_s: int = APART_S) -> DataFrame:
    """One row per pair of aircraft with a conflict: icao_a, icao_b, conflicts, first_contact, min_distance_m.

    `contacts` holds raw vectors, one per aircraft and second. Only airborne ones with a valid position and a barometric
    altitude count. Two contacts of different aircraft, whose addresses are compared without case, conflict when they
    are less than `apart_km` and `apart_m` apart and at most `apart_s` seconds. They meet in cells of position, altitude
    and time, so that only contacts in one place at one time are compared.
    """
    here = [F.col("latitude"), F.col("longitude")]
    height = F.col("baro_altitude")
    airborne = contacts.where(~F.col("on_ground") & finite(height) & position_error(*here).isNull())
    rows = airborne.select(F.lower("icao24").alias("icao"), "last_contact", *here, height)
    axes = space_axes(*here, apart_km) | {"h": (height, apart_m), "t": (F.col("last_contact"), float(apart_s))}
    one = own_cell(rows, axes)
    other = touched_cells(rows, axes).withColumnsRenamed({c: f"{c}_b" for c in rows.columns})
    distance = great_circle_km(*here, F.col("latitude_b"), F.col("longitude_b"))
    conflict = (
        (F.col("icao") < F.col("icao_b"))
        & (F.abs(F.col("last_contact") - F.col("last_contact_b")) <= apart_s)
        & (F.abs(height - F.col("baro_altitude_b")) < apart_m)
        & (distance < apart_km)
    )
    same_cell = [F.col(f"one._{axis}") == F.col(f"other._{axis}") for axis in axes]
    # the exact test is part of the join, so pairs that only share a cell never leave it
    met = one.alias("one").join(other.alias("other"), [*same_cell, conflict])
    return met.groupBy(F.col("icao").alias("icao_a"), "icao_b").agg(
        F.count(F.lit(1)).alias("conflicts"),
        F.min(F.least("last_contact", "last_contact_b")).alias("first_contact"),
        F.min(distance * 1000).alias("min_distance_m"),
    )
