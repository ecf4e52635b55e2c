"""The stored routes at work: readable routes, flights seen on them, and how far they lead."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.functions import great_circle_km, position_error
from flightlake.operators.nearby import nearest_place
from flightlake.session import stage

#: Farthest that an airport may be from a flight's first or last contact.
AIRPORT_KM = 50.0


def located_airports(airports: DataFrame) -> DataFrame:
    """airport_id, latitude, longitude of the stored airports (id, name, latitude, longitude) with a valid position."""
    valid = position_error(F.col("latitude"), F.col("longitude")).isNull()
    return airports.where(valid).select(F.col("id").alias("airport_id"), "latitude", "longitude")


def route_pairs(route_list: DataFrame) -> DataFrame:
    """airline, source, destination of landed route lines, for uses that need no route ids."""
    return route_list.select("airline", F.col("from_airport").alias("source"), F.col("to_airport").alias("destination"))


def _names_in_list(routes: DataFrame, equipment: DataFrame) -> DataFrame:
    """(equipment, equipment_names) for each distinct list of ids: their names in order, NULL for an unknown id."""
    lists = routes.select("equipment").distinct()
    ids = lists.select("equipment", F.posexplode(F.array_remove(F.split("equipment", " "), "")).alias("at", "id"))
    named = ids.join(equipment.select("id", "name"), "id", "left")
    # structs, since an array of bare names would leave out the unknown ones
    return named.groupBy("equipment").agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "name"))), lambda e: e["name"]).alias("equipment_names"))


def route_catalogue(routes: DataFrame, airlines: DataFrame, airports: DataFrame, equipment: DataFrame) -> DataFrame:
    """Every stored route with the names behind its ids and its length in km; unknown ids give NULL.

    All inputs are stored tables, whose ids are unique but for repeated routes, which stay. The length is NULL unless
    both airports have a valid position.
    """
    airline = airlines.select(F.col("id").alias("airline"), F.col("name").alias("airline_name"))
    valid = position_error(F.col("latitude"), F.col("longitude")).isNull()

    def end(name: str) -> DataFrame:
        place = [F.when(valid, F.col(c)).alias(f"_{name}_{c}") for c in ("latitude", "longitude")]
        return airports.select(F.col("id").alias(name), F.col("name").alias(f"{name}_name"), *place)

    found = routes.join(airline, "airline", "left").join(end("source"), "source", "left").join(end("destination"), "destination", "left")
    found = found.join(_names_in_list(routes, equipment), "equipment", "left")
    length = great_circle_km(*[F.col(f"_{name}_{c}") for name in ("source", "destination") for c in ("latitude", "longitude")])
    names = F.coalesce("equipment_names", F.array().cast("array<string>")).alias("equipment_names")
    return found.select("id", "airline", "airline_name", "source", "source_name", "destination", "destination_name", length.alias("distance_km"), names)


def route_observations(flights: DataFrame, airports: DataFrame, routes: DataFrame, radius_km: float = AIRPORT_KM) -> DataFrame:
    """Flights counted per stored route and airline: source, destination, airline, flights, listed.

    `flights` has start and end positions and an airline (flight_segments), `routes` the columns of route_pairs. A flight's
    source and destination are the airports nearest its ends, `radius_km` away at most. It counts if any route leads
    from one to the other; `listed` tells whether its own airline has such a route.
    """
    places = located_airports(airports)
    ends = flights.select("airline", *[F.col(f"{end}_{c}") for end in ("start", "end") for c in ("latitude", "longitude")])
    for end, name in (("start", "source"), ("end", "destination")):
        at = ends.withColumnsRenamed({f"{end}_latitude": "latitude", f"{end}_longitude": "longitude"})
        ends = nearest_place(at, places, radius_km).withColumnRenamed("airport_id", name).drop("latitude", "longitude")
    seen = ends.groupBy("source", "destination", "airline").agg(F.count(F.lit(1)).alias("flights"))
    carriers = routes.groupBy("source", "destination").agg(F.collect_set("airline").alias("_carriers"))
    listed = F.coalesce(F.array_contains("_carriers", F.col("airline")), F.lit(False)).alias("listed")
    return seen.join(carriers, ["source", "destination"]).select("source", "destination", "airline", "flights", listed)


def nearest_airport(airports: DataFrame, latitude: float, longitude: float) -> str | None:
    """The id of the stored airport nearest to a position, the lesser one of equally near; None without airports."""
    apart = great_circle_km(F.col("latitude"), F.col("longitude"), F.lit(latitude), F.lit(longitude))
    first = located_airports(airports).orderBy(apart, "airport_id").first()
    return first and first["airport_id"]


def reachable_airports(routes: DataFrame, airports: DataFrame, origin: str) -> DataFrame:
    """Every airport that flights along `routes` reach from `origin`: airport_id, flights, distance_km.

    flights is the fewest needed, distance_km the least total length of that many. The search goes level by level: the
    airports reached last are joined with the routes that leave them. What is reached so far is written to shared
    storage after each level, so plans stay short however many levels there are. An unknown origin reaches nothing.
    """
    places = located_airports(airports)
    start, end = (places.withColumnsRenamed({"airport_id": name, "latitude": f"{name}_lat", "longitude": f"{name}_lon"}) for name in ("source", "destination"))
    legs = routes.select("source", "destination").where("source <> destination").distinct().join(start, "source").join(end, "destination")
    length = great_circle_km(*[F.col(f"{name}_{c}") for name in ("source", "destination") for c in ("lat", "lon")])
    legs = stage(legs.select("source", "destination", length.alias("km")), "legs")
    reached = stage(places.where(F.col("airport_id") == origin).select("airport_id", F.lit(0).alias("flights"), F.lit(0.0).alias("distance_km")), "reached")
    level = 0
    while reached.where(F.col("flights") == level).limit(1).count():
        last = reached.where(F.col("flights") == level).select(F.col("airport_id").alias("source"), "distance_km")
        level += 1
        onward = last.join(legs, "source").groupBy(F.col("destination").alias("airport_id")).agg(F.min(F.col("distance_km") + F.col("km")).alias("distance_km"))
        new = onward.join(reached.select("airport_id"), "airport_id", "left_anti").select("airport_id", F.lit(level).alias("flights"), "distance_km")
        reached = stage(reached.unionByName(new), "reached")
    return reached
