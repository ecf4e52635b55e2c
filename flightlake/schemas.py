"""Column contracts of every dataset the library reads, stages or stores.

Schemas are declared once here and applied explicitly: nothing is inferred from
the data, so a renamed or missing column fails early instead of turning into
NULLs downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 values of a state vector, in the positional order of a snapshot payload.
RAW_VECTOR_FIELDS: list[T.StructField] = [
    T.StructField("icao24", T.StringType()),
    T.StructField("callsign", T.StringType()),
    T.StructField("origin_country", T.StringType()),
    T.StructField("time_position", T.LongType()),
    T.StructField("last_contact", T.LongType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("baro_altitude", T.DoubleType()),
    T.StructField("on_ground", T.BooleanType()),
    T.StructField("velocity", T.DoubleType()),
    T.StructField("true_track", T.DoubleType()),
    T.StructField("vertical_rate", T.DoubleType()),
    T.StructField("sensors", T.ArrayType(T.IntegerType())),
    T.StructField("geo_altitude", T.DoubleType()),
    T.StructField("squawk", T.StringType()),
    T.StructField("spi", T.BooleanType()),
    T.StructField("position_source", T.IntegerType()),
]
RAW_VECTOR_NAMES = [f.name for f in RAW_VECTOR_FIELDS]

# Decoded feed rows: where the vector landed, then its 17 values.
STATE_VECTORS = T.StructType(
    [T.StructField("feed_file", T.StringType()), T.StructField("feed_pos", T.IntegerType())] + RAW_VECTOR_FIELDS
)

# Vectors decoded from snapshot payloads, keyed by snapshot and place in the payload.
DECODED_VECTORS = T.StructType(
    [T.StructField("snapshot_id", T.StringType()), T.StructField("pos", T.IntegerType())] + RAW_VECTOR_FIELDS
)

# The 12 fields kept by cleaning (icao24 renamed icao), then the airline code.
CLEANED_FIELDS: list[T.StructField] = [
    T.StructField("icao", T.StringType()),
    T.StructField("callsign", T.StringType()),
    T.StructField("time_position", T.LongType()),
    T.StructField("last_contact", T.LongType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("baro_altitude", T.DoubleType()),
    T.StructField("on_ground", T.BooleanType()),
    T.StructField("velocity", T.DoubleType()),
    T.StructField("true_track", T.DoubleType()),
    T.StructField("vertical_rate", T.DoubleType()),
    T.StructField("geo_altitude", T.DoubleType()),
]
AIRLINE_FIELD = T.StructField("airline", T.StringType())
CLEANED_NAMES = [f.name for f in CLEANED_FIELDS] + ["airline"]

FEED_LOCATION = [T.StructField("feed_file", T.StringType()), T.StructField("feed_pos", T.IntegerType())]

# Raw and cleaned staging contracts of the extract and transform steps.
RAW_STAGED = T.StructType(RAW_VECTOR_FIELDS + FEED_LOCATION)
CLEANED_STAGED = T.StructType(FEED_LOCATION + CLEANED_FIELDS + [AIRLINE_FIELD])

# Stored vector history: one row per (icao, last_contact), partitioned by UTC date.
# src_file / src_pos record where the stored row arrived from, so that merges can
# compare arrivals and stay idempotent and order independent.
HISTORY_COLUMNS = CLEANED_NAMES + ["contact_date"]
HISTORY = T.StructType(
    CLEANED_FIELDS
    + [AIRLINE_FIELD, T.StructField("contact_date", T.DateType())]
    + [T.StructField("src_file", T.StringType()), T.StructField("src_pos", T.IntegerType())]
)
HISTORY_KEY = ["icao", "last_contact"]

AIRLINE = T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())])
EQUIPMENT = AIRLINE
AIRPORT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)
ROUTE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("airline", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("codeshare", T.StringType()),
        T.StructField("stops", T.IntegerType()),
        T.StructField("equipment", T.StringType()),
    ]
)

# Landed snapshots and the capture table built from them.
SNAPSHOTS = T.StructType(
    [
        T.StructField("snapshot_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("lamin", T.DoubleType()),
        T.StructField("lamax", T.DoubleType()),
        T.StructField("lomin", T.DoubleType()),
        T.StructField("lomax", T.DoubleType()),
        T.StructField("payload", T.StringType()),
    ]
)
CAPTURES = SNAPSHOTS
BOUNDS = ["lamin", "lamax", "lomin", "lomax"]

# Reference lists as landed: rows of text with the file and line they came from.
AIRLINE_LIST = T.StructType(
    [
        T.StructField("airline_id", T.StringType()),
        T.StructField("airline_name", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
    ]
)
EQUIPMENT_LIST = T.StructType(
    [
        T.StructField("equipment_id", T.StringType()),
        T.StructField("equipment_name", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
    ]
)
AIRPORT_LIST = T.StructType(
    [
        T.StructField("airport_id", T.StringType()),
        T.StructField("airport_name", T.StringType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
    ]
)
ROUTE_LIST = T.StructType(
    [
        T.StructField("airline", T.StringType()),
        T.StructField("from_airport", T.StringType()),
        T.StructField("to_airport", T.StringType()),
        T.StructField("codeshare", T.StringType()),
        T.StructField("stops", T.StringType()),
        T.StructField("equipment", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
    ]
)
SITES = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("site_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("radius_km", T.DoubleType()),
    ]
)

# Header names of the tab-separated reference files.
AIRLINE_HEADER = ["airline-id", "airline-name"]
EQUIPMENT_HEADER = ["equipment-id", "equipment-name"]
AIRPORT_HEADER = ["airport-id", "airport-name", "latitude", "longitude"]
ROUTE_HEADER = ["airline", "from", "to", "codeshare", "stops", "equipment"]

# Areas: normalized bounds of a box, keyed by whatever names the area.
AREA_BOUNDS = ["lat_min", "lat_max", "lon_min", "lon_max"]

LANDED_TABLES = {
    "state_vectors": STATE_VECTORS,
    "track_vectors": STATE_VECTORS,
    "snapshots": SNAPSHOTS,
    "airline_list": AIRLINE_LIST,
    "equipment_list": EQUIPMENT_LIST,
    "airport_list": AIRPORT_LIST,
    "route_list": ROUTE_LIST,
    "sites": SITES,
}
