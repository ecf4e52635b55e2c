"""Traffic around watch areas and per airline, built on the cleaned feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions import utc_date
from flightlake.operators.areas import join_areas
from flightlake.operators.flights import SEGMENT_GAP_S, with_next
from flightlake.operators.ordering import keep_last
from flightlake.operators.vectors import drop_unpositioned, transform_vectors

NEAR_COLUMNS = ["icao", "last_contact", "callsign", "airline", "latitude", "longitude", "baro_altitude", "on_ground"]


def aircraft_near_areas(raw: DataFrame, areas: DataFrame, airlines: DataFrame, key: str = "site_id", id_col: str = "airline_id", keep_order: bool = False, cells: DataFrame | None = None) -> DataFrame:
    """Cleaned, tagged aircraft inside each area's box, one row per (area, icao, last_contact).

    The row kept is the last arrival by (feed_file, feed_pos) among those inside
    that area; `keep_order` also returns its feed_file and feed_pos, and a
    prebuilt `cells` (area_index of `areas`) skips rebuilding the grid. Vectors are cleaned and tagged once, before the range join, so
    overlapping areas do not repeat that work.
    """
    cleaned = transform_vectors(raw, airlines, id_col=id_col)
    if cells is None:
        inside = join_areas(cleaned, areas.select(key, "lat_min", "lat_max", "lon_min", "lon_max"))
    else:
        inside = join_areas(cleaned, cells=cells)
    rows = inside.select(key, *NEAR_COLUMNS, "feed_file", "feed_pos")
    order = ["feed_file", "feed_pos"]
    return keep_last(rows, [key, "icao", "last_contact"], order).select(key, *NEAR_COLUMNS, *(order if keep_order else []))


def daily_traffic(near: DataFrame, key: str = "site_id") -> DataFrame:
    """Per area and UTC day: distinct aircraft (case-sensitive icao) and contacts (rows)."""
    return (
        near.withColumn("contact_date", utc_date(F.col("last_contact")))
        .groupBy(key, "contact_date")
        .agg(F.count_distinct("icao").alias("aircraft"), F.count(F.lit(1)).alias("contacts"))
    )


def approx_daily_traffic(raw: DataFrame, areas: DataFrame, key: str = "site_id", lg_config_k: int = 14) -> DataFrame:
    """Per area and UTC day with a positioned vector inside: approximate distinct icao24.

    Uses DataSketches HLL sketches (2^lg_config_k buckets, about 0.8% relative
    error at the default). Small sets are kept as exact coupon lists, so a day
    with a handful of aircraft is counted exactly rather than suffering a
    bucket collision. Sketches merge map-side, so a busy site never gathers its
    rows in one task. The groups are exact; only the count is estimated, and it
    is never below 1.
    """
    positioned = drop_unpositioned(raw.select("icao24", "last_contact", "latitude", "longitude"))
    inside = join_areas(positioned, areas.select(key, "lat_min", "lat_max", "lon_min", "lon_max"))
    return (
        inside.withColumn("contact_date", utc_date(F.col("last_contact")))
        .groupBy(key, "contact_date")
        .agg(F.hll_sketch_agg("icao24", lg_config_k).alias("_sketch"))
        .select(key, "contact_date", F.greatest(F.hll_sketch_estimate("_sketch"), F.lit(1)).cast("bigint").alias("aircraft_estimate"))
    )


def airline_daily_activity(history: DataFrame) -> DataFrame:
    """Per airline code (NULL its own group) and UTC day: distinct aircraft and stored contacts."""
    return (
        history.withColumn("contact_date", utc_date(F.col("last_contact")))
        .groupBy("airline", "contact_date")
        .agg(F.count_distinct("icao").alias("aircraft"), F.count(F.lit(1)).alias("contacts"))
    )


def hourly_load(near: DataFrame, key: str = "airport_id") -> DataFrame:
    """Per area and UTC hour: distinct aircraft seen on the ground and airborne, and contacts.

    `near` has one row per (area, icao, last_contact), as aircraft_near_areas
    returns. An aircraft seen both on the ground and airborne in the hour counts
    in both columns; a NULL on_ground counts in neither.
    """
    return (
        near.withColumn("hour_start", F.timestamp_seconds(F.floor(F.col("last_contact") / 3600) * 3600))
        .groupBy(key, "hour_start")
        .agg(
            F.count_distinct(F.when(F.col("on_ground"), F.col("icao"))).alias("on_ground"),
            F.count_distinct(F.when(~F.col("on_ground"), F.col("icao"))).alias("airborne"),
            F.count(F.lit(1)).alias("contacts"),
        )
    )


def area_peaks(contacts: DataFrame, areas: DataFrame, gap_s: int = SEGMENT_GAP_S, key: str = "site_id") -> DataFrame:
    """The busiest second of every area on each UTC day: key, contact_date, aircraft and peak_at, the earliest such second.

    `contacts` holds one row per (icao24, last_contact) with a valid position. An aircraft stays in an area from contact
    to contact as long as neighbouring ones lie inside and at most `gap_s` seconds apart. Days without a stay have no row.
    """
    day = 86400
    steps = with_next(contacts.select("icao24", "last_contact", "latitude", "longitude"), "icao24", gap_s)
    inside = join_areas(steps, areas)
    then = F.col("following")
    stays_on = then["latitude"].between(F.col("lat_min"), F.col("lat_max")) & then["longitude"].between(F.col("lon_min"), F.col("lon_max"))
    # each contact answers for the seconds before the next one of its stay, so that no second of a stay counts twice
    spans = inside.select(key, F.col("last_contact").alias("_from"), F.when(stays_on, then["last_contact"]).otherwise(F.col("last_contact") + 1).alias("_to"))
    midnight = (F.floor(F.col("_from") / day) + 1) * day
    pieces = F.when(F.col("_to") > midnight, F.array(F.struct("_from", midnight.alias("_to")), F.struct(midnight.alias("_from"), "_to")))
    pieces = spans.select(key, F.explode(F.coalesce(pieces, F.array(F.struct("_from", "_to")))).alias("_piece"))
    changes = F.array(F.struct(F.col("_piece._from").alias("at"), F.lit(1).alias("n")), F.struct(F.col("_piece._to").alias("at"), F.lit(-1).alias("n")))
    changes = pieces.select(key, utc_date(F.col("_piece._from")).alias("contact_date"), F.explode(changes).alias("_change"))
    # at most one row per second of a day reaches the window, however busy the area is
    seconds = changes.groupBy(key, "contact_date", F.col("_change.at").alias("_at")).agg(F.sum("_change.n").alias("_n")).where("_n <> 0")
    present = seconds.withColumn("_present", F.sum("_n").over(Window.partitionBy(key, "contact_date").orderBy("_at")))
    peak = present.groupBy(key, "contact_date").agg(F.max(F.struct("_present", (-F.col("_at")).alias("_before"))).alias("_peak"))
    return peak.select(key, "contact_date", F.col("_peak._present").alias("aircraft"), (-F.col("_peak._before")).alias("peak_at"))
