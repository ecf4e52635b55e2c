"""Runs of contacts: each aircraft's history split at long gaps into flights, or into episodes of one state.

A window over all contacts of an aircraft would put a very busy transponder in one task. Contacts are unique per
(aircraft, second), so an aircraft-hour never holds more than 3,600 rows. The contacts of each hour are first reduced
to pieces without a break; the windows that join pieces over hour borders then see only those. Their number grows with
the time span, not with the data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions.geo import between
from flightlake.operators.nearby import nearest_place

SEGMENT_GAP_S = 1200
#: Greatest distance between a contact on the ground and the airport it is at.
AIRPORT_KM = 10.0


def contact_runs(points: DataFrame, key: str, measures: dict[str, tuple[Column, Callable[[str], Column]]], gap_s: int | None = SEGMENT_GAP_S, same: Sequence[str] = ()) -> DataFrame:
    """One row per longest run of neighbouring contacts of `key`: key, segment, the `same` columns and the measures.

    A run ends where the gap to the next contact exceeds `gap_s` (if given) or one of the columns `same` changes. Runs of a key are
    numbered 1, 2, ... in time order. `points` has one row per (key, last_contact). A measure is an aggregate over contacts and the
    function that combines its values over the pieces of a run, as (F.count("*"), F.sum).
    """
    t = F.col("last_contact")
    apart = (lambda gap: gap > gap_s) if gap_s is not None else (lambda gap: F.lit(False))
    in_hour = Window.partitionBy(key, "_hour").orderBy("last_contact")
    changed = [~F.lag(c).over(in_hour).eqNullSafe(F.col(c)) for c in same]
    new = F.lag(t).over(in_hour).isNull() | apart(t - F.lag(t).over(in_hour))
    for c in changed:
        new = new | c
    marked = points.withColumn("_hour", F.floor(t / 3600)).withColumn("_new", new.cast("int"))
    pieces = marked.withColumn("_piece", F.sum("_new").over(in_hour)).groupBy(key, "_hour", "_piece", *same)
    pieces = pieces.agg(F.min(t).alias("_from"), F.max(t).alias("_to"), *[first.alias(name) for name, (first, _) in measures.items()])

    by_time = Window.partitionBy(key).orderBy("_from")
    new = F.lag("_to").over(by_time).isNull() | apart(F.col("_from") - F.lag("_to").over(by_time))
    for c in same:
        new = new | ~F.lag(c).over(by_time).eqNullSafe(F.col(c))
    numbered = pieces.withColumn("_new", new.cast("int")).withColumn("segment", F.sum("_new").over(by_time))
    return numbered.groupBy(key, "segment", *same).agg(*[combine(name).alias(name) for name, (_, combine) in measures.items()])


def flight_segments(points: DataFrame, gap_s: int = SEGMENT_GAP_S) -> DataFrame:
    """One row per (icao, segment): a new segment starts when the gap to the previous contact exceeds `gap_s`.

    `points` holds one row per (icao, last_contact) with callsign, airline, latitude, longitude and baro_altitude (a
    cleaned, deduplicated history). callsign and airline are those of the first contact; known_airline is that of the
    first contact with one.
    """
    tagged = F.when(F.col("airline").isNotNull(), F.struct("last_contact", "airline"))
    measures = {
        "_first": (F.min(F.struct("last_contact", "callsign", "airline", "latitude", "longitude")), F.min),
        "_last": (F.max(F.struct("last_contact", "latitude", "longitude")), F.max),
        "_tagged": (F.min(tagged), F.min),
        "contacts": (F.count(F.lit(1)), F.sum),
        "max_baro_altitude": (F.max("baro_altitude"), F.max),
    }
    return contact_runs(points, "icao", measures, gap_s).select(
        "icao",
        "segment",
        F.col("_first.last_contact").alias("first_contact"),
        F.col("_last.last_contact").alias("last_contact"),
        "contacts",
        F.col("_first.callsign").alias("callsign"),
        F.col("_first.airline").alias("airline"),
        F.col("_first.latitude").alias("start_latitude"),
        F.col("_first.longitude").alias("start_longitude"),
        F.col("_last.latitude").alias("end_latitude"),
        F.col("_last.longitude").alias("end_longitude"),
        "max_baro_altitude",
        F.col("_tagged.airline").alias("known_airline"),
    )


def with_next(points: DataFrame, key: str, gap_s: int) -> DataFrame:
    """Add `following`, the next contact of `key` as a struct, or NULL where it is more than `gap_s` seconds away.

    Windows go by hour, not by key. The first `gap_s` seconds of an hour are also posted in the hour before, which is
    all that its last contact needs to see; `gap_s` is an hour at most.
    """
    t = F.col("last_contact")
    hour = F.floor(t / 3600)
    posted = points.withColumn("_hour", F.explode(F.when(t - hour * 3600 <= gap_s, F.array(hour, hour - 1)).otherwise(F.array(hour))))
    following = F.lead(F.struct(*points.columns)).over(Window.partitionBy(key, "_hour").orderBy("last_contact"))
    found = posted.withColumn("following", following).where(F.col("_hour") == hour).drop("_hour")
    return found.withColumn("following", F.when(F.col("following.last_contact") - t <= gap_s, F.col("following")))


def minute_positions(points: DataFrame, gap_s: int = SEGMENT_GAP_S) -> DataFrame:
    """Where every aircraft was at each whole UTC minute of its flights: icao, minute_at, callsign, position and altitude.

    `points` holds one row per (icao, last_contact) with a valid position. Flights end at gaps of more than `gap_s`. A
    contact on the minute counts as it is. Between two contacts the aircraft follows the shorter great circle at an even
    speed, and its altitude changes evenly; it is NULL if either contact has none. The callsign is that of the contact before.
    """
    contacts = points.select("icao", "last_contact", "callsign", "latitude", "longitude", "baro_altitude")
    t, then = F.col("last_contact"), F.col("following.last_contact")
    # minutes from this contact on and before the next one, which answers for its own second
    first, last = F.ceil(t / 60), F.ceil(F.coalesce(then, t + 1) / 60) - 1
    minutes = with_next(contacts, "icao", gap_s).withColumn("_minute", F.explode(F.when(first <= last, F.sequence(first, last))))
    second = F.col("_minute") * 60
    share = (second - t) / (then - t)
    latitude, longitude = between(F.col("latitude"), F.col("longitude"), F.col("following.latitude"), F.col("following.longitude"), share)
    altitude = F.col("baro_altitude") + share * (F.col("following.baro_altitude") - F.col("baro_altitude"))
    values = {"latitude": latitude, "longitude": longitude, "baro_altitude": altitude}
    return minutes.select(
        "icao",
        F.timestamp_seconds(second).alias("minute_at"),
        "callsign",
        *[F.when(second == t, F.col(name)).otherwise(value).alias(name) for name, value in values.items()],
    )


def turnarounds(contacts: DataFrame, airports: DataFrame, radius_km: float = AIRPORT_KM) -> DataFrame:
    """Every stop on the ground: icao24, airport_id, first_contact, last_contact, inbound_callsign, outbound_callsign.

    `contacts` holds raw vectors, one per aircraft and second, with valid positions. A stop is a run of neighbouring
    contacts on the ground at one airport, the nearest within `radius_km`, or at none. The callsigns are the last
    one sent in the air just before the stop and the first one just after it.
    """
    narrow = contacts.select("icao24", "last_contact", "callsign", "on_ground", "latitude", "longitude")
    # only contacts on the ground are looked up; the others would all meet on one empty key
    ground = nearest_place(narrow.where("on_ground"), airports, radius_km)
    air = narrow.where("not on_ground").withColumn("airport_id", F.lit(None).cast("string"))
    named = F.when(F.col("callsign") != "", F.struct("last_contact", "callsign"))
    measures = {
        "first_contact": (F.min("last_contact"), F.min),
        "last_contact": (F.max("last_contact"), F.max),
        "_first_named": (F.min(named), F.min),
        "_last_named": (F.max(named), F.max),
    }
    runs = contact_runs(ground.unionByName(air), "icao24", measures, gap_s=None, same=["on_ground", "airport_id"])
    by_time = Window.partitionBy("icao24").orderBy("segment")
    # the neighbouring run is all that was sent between two stops; one on the ground has no part in this
    runs = runs.withColumns({c: F.when(~F.col("on_ground"), F.col(c)["callsign"]) for c in ("_first_named", "_last_named")})
    stops = runs.withColumn("inbound_callsign", F.lag("_last_named").over(by_time)).withColumn("outbound_callsign", F.lead("_first_named").over(by_time))
    return stops.where("on_ground").select("icao24", "airport_id", "first_contact", "last_contact", "inbound_callsign", "outbound_callsign")
