"""Table operators over state vectors: cleaning, airline tagging, area filters, dedup.

Every function takes and returns DataFrames, works the same on batch and
streaming inputs (none of them needs a shuffle except keep-last style
aggregates), and keeps the feed location columns it is given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake import schemas
from flightlake.functions import finite, nan_to_null, position_error
from flightlake.operators.ordering import keep_last

# Default watch area: the 200 km box around the default site (38.9519444444,
# -77.4480555556), rounded to 9 decimals.
DEFAULT_SITE = (38.9519444444, -77.4480555556, 200.0)
DEFAULT_BOX = (37.152942091, 40.750946798, -79.761368682, -75.134742429)

MATCH_CLASSES = ["three", "two", "none"]


def is_positioned(lat: Column | None = None, lon: Column | None = None) -> Column:
    """True when both coordinates are present and not NaN."""
    lat = F.col("latitude") if lat is None else lat
    lon = F.col("longitude") if lon is None else lon
    return finite(lon) & finite(lat)


def drop_unpositioned(df: DataFrame) -> DataFrame:
    """Drop rows whose longitude or latitude is NULL or NaN; every other row and value is kept."""
    return df.where(is_positioned(F.col("latitude"), F.col("longitude")))


def project_vector_fields(df: DataFrame, keep: Sequence[str] = ("feed_file", "feed_pos")) -> DataFrame:
    """The 12 fields of interest (icao24 as icao), NaN doubles as NULL, after the `keep` columns."""
    cols: list[Column] = [F.col(c) for c in keep if c in df.columns]
    for f in schemas.CLEANED_FIELDS:
        src = "icao24" if f.name == "icao" else f.name
        c = F.col(src)
        if f.dataType.typeName() == "double":
            c = nan_to_null(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def airline_codes(airlines: DataFrame, id_col: str = "airline_id") -> DataFrame:
    """Distinct non-empty airline ids as a one-column `code` DataFrame."""
    return (
        airlines.select(F.col(id_col).alias("code"))
        .where(F.col("code").isNotNull() & (F.col("code") != ""))
        .distinct()
    )


def prefix_index(codes: DataFrame) -> DataFrame:
    """Index airline codes by their first two characters for a single-join prefix lookup.

    One row per two-character key: whether the key itself is a listed code
    (codes of up to two characters are their own key) and the listed
    three-character codes that extend it. Longer codes can never equal a prefix
    of at most three characters and are left out.
    """
    c = F.col("code")
    return (
        codes.where(F.length(c) <= 3)
        .groupBy(F.substring(c, 1, 2).alias("_key"))
        .agg(
            F.max(F.length(c) <= 2).alias("_key_listed"),
            F.collect_set(F.when(F.length(c) == 3, c)).alias("_codes3"),
        )
    )


def with_airline(df: DataFrame, airlines: DataFrame, id_col: str = "airline_id", with_match: bool = False) -> DataFrame:
    """Add `airline`: the callsign's first 3 characters if listed, else its first 2, else NULL.

    Matching is exact (case and blanks count) and the code, not the name, is
    returned. A NULL or empty callsign gets NULL. The lookup is one left
    equi-join on the two-character prefix, so the row count never changes and
    the small index side is broadcast by the planner when its size allows.
    With `with_match`, a `match` column tells 'three', 'two' or 'none'.
    """
    index = prefix_index(airline_codes(airlines, id_col))
    cs = F.col("callsign")
    keyed = df.withColumn("_key", F.when(cs.isNotNull() & (cs != ""), F.substring(cs, 1, 2)))
    joined = keyed.join(index, "_key", "left")
    p3 = F.substring(cs, 1, 3)
    listed = F.coalesce(F.col("_key_listed"), F.lit(False))
    three = F.when(F.length(cs) >= 3, F.coalesce(F.array_contains(F.col("_codes3"), p3), F.lit(False))).otherwise(listed)
    two = ~three & listed
    out = joined.withColumn("airline", F.when(three, p3).when(two, F.substring(cs, 1, 2)))
    if with_match:
        out = out.withColumn("match", F.when(three, "three").when(two, "two").otherwise("none"))
    return out.drop("_key", "_key_listed", "_codes3")


def tag_airline(vectors: DataFrame, airlines: DataFrame, id_col: str = "airline_id") -> DataFrame:
    """Feed location, callsign and the matched airline code of every vector, row count unchanged."""
    return with_airline(vectors.select("feed_file", "feed_pos", "callsign"), airlines, id_col)


def transform_vectors(raw: DataFrame, airlines: DataFrame, keep: Sequence[str] = ("feed_file", "feed_pos"), id_col: str = "airline_id") -> DataFrame:
    """Clean and tag: positioned rows only, 12 fields with NaN as NULL, then the airline code."""
    cleaned = project_vector_fields(drop_unpositioned(raw), keep)
    return with_airline(cleaned, airlines, id_col).select(*[c for c in keep if c in raw.columns], *schemas.CLEANED_NAMES)


def filter_in_area(df: DataFrame, lat_min=DEFAULT_BOX[0], lat_max=DEFAULT_BOX[1], lon_min=DEFAULT_BOX[2], lon_max=DEFAULT_BOX[3]) -> DataFrame:
    """Rows inside the box, edges included; NULL or NaN coordinates are never inside.

    A NULL bound leaves that side open, so four NULLs return every row. Plain
    comparisons reach the Parquet scan as pushed filters.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    bounds = (lat_min, lat_max, lon_min, lon_max)
    if all(b is None for b in bounds):
        return df
    cond = finite(lat) & finite(lon)
    if lat_min is not None:
        cond = cond & (lat >= F.lit(lat_min))
    if lat_max is not None:
        cond = cond & (lat <= F.lit(lat_max))
    if lon_min is not None:
        cond = cond & (lon >= F.lit(lon_min))
    if lon_max is not None:
        cond = cond & (lon <= F.lit(lon_max))
    return df.where(cond)


def keep_last_vectors(df: DataFrame, keys: Sequence[str] = ("icao24", "last_contact"), order: Sequence[str] = ("feed_file", "feed_pos")) -> DataFrame:
    """The whole row of the last arrival per aircraft and contact second."""
    return keep_last(df, keys, order)


def valid_positions(df: DataFrame) -> DataFrame:
    """Rows whose position is present and in range: those that quarantine_vectors does not list."""
    return df.where(position_error(F.col("latitude"), F.col("longitude")).isNull())


def quarantine_vectors(df: DataFrame) -> DataFrame:
    """Rows failing the position check with the first reason: no_position, bad_latitude, bad_longitude."""
    lat, lon = F.col("latitude"), F.col("longitude")
    reason = F.when(~is_positioned(lat, lon), F.lit("no_position")).otherwise(position_error(lat, lon))
    return (
        df.select("feed_file", "feed_pos", "icao24", "last_contact", "latitude", "longitude", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def current_positions(cleaned: DataFrame) -> DataFrame:
    """Latest cleaned state per aircraft: greatest last_contact, ties by feed order.

    The key is the aircraft alone, so a very busy transponder is one big group;
    keep_last's map-side partial aggregate keeps it from becoming one big task.
    """
    latest = keep_last(cleaned, ["icao"], ["last_contact", "feed_file", "feed_pos"])
    return latest.select(*schemas.CLEANED_NAMES)


def vector_corrections(df: DataFrame) -> DataFrame:
    """Keys delivered with at least two distinct contents of the 17 fields."""
    content = F.struct(*[F.col(c) for c in schemas.RAW_VECTOR_NAMES])
    return (
        df.groupBy("icao24", "last_contact")
        .agg(
            F.count_distinct(content).alias("versions"),
            F.count(F.lit(1)).alias("arrivals"),
            F.min("feed_file").alias("first_file"),
            F.max("feed_file").alias("last_file"),
        )
        .where(F.col("versions") >= 2)
    )


def airline_match_report(raw: DataFrame, airlines: DataFrame, id_col: str = "airline_id") -> DataFrame:
    """Positioned vectors and distinct aircraft per way the airline tag was found; always three rows."""
    spark = raw.sparkSession
    tagged = with_airline(drop_unpositioned(raw).select("icao24", "callsign"), airlines, id_col, with_match=True)
    counts = tagged.groupBy("match").agg(F.count(F.lit(1)).alias("vectors"), F.count_distinct("icao24").alias("aircraft"))
    classes = spark.createDataFrame([(m,) for m in MATCH_CLASSES], "match string")
    return classes.join(counts, "match", "left").select(
        "match",
        F.coalesce("vectors", F.lit(0)).cast("bigint").alias("vectors"),
        F.coalesce("aircraft", F.lit(0)).cast("bigint").alias("aircraft"),
    )
