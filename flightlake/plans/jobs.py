"""Jobs: the library's operators composed over a folder of landed tables.

Each job takes a SparkSession and the folder holding the landed tables
(`state_vectors.parquet`, `snapshots.parquet`, `airline_list.parquet`, ...)
and returns a DataFrame. Jobs that store tables write them into a new folder
under the cluster's shared folder (spark.checkpoint.dir) and return what they
stored, read back. Jobs that also list what they left out or could not use take
`lists=`, the folder for those lists; each is a Parquet table there.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake import schemas
from flightlake.functions import utc_date
from flightlake.operators import areas as A
from flightlake.operators import captures as C
from flightlake.operators import flights as FL
from flightlake.operators import landings as LD
from flightlake.operators import reference as R
from flightlake.operators import routes as RT
from flightlake.operators import separation as SP
from flightlake.operators import traffic as TR
from flightlake.operators import vectors as V
from flightlake.operators.ordering import keep_last
from flightlake.session import run_folder, stage
from flightlake.sinks import audit
from flightlake.sinks import loads as L
from flightlake.sinks import store as K
from flightlake.sources import reference as SR
from flightlake.sources import snapshots as SS
from flightlake.sources.tables import landed_table, stream_landed_table
from flightlake.streaming import alerts, feeds


class RejectedCapture(RuntimeError):
    """The capture chosen for replay cannot be decoded."""


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return landed_table(spark, root, name)


def _list_aside(rows: DataFrame, lists: str | None, name: str) -> None:
    """Write a side list as the table `name` in the folder `lists`, by default a new one."""
    rows.write.mode("overwrite").parquet(f"{lists or run_folder(rows.sparkSession, name)}/{name}")


# ---------------------------------------------------------------- vectors

def drop_unpositioned(spark: SparkSession, root: str) -> DataFrame:
    """State vectors with both coordinates present and not NaN, all 19 columns unchanged."""
    return V.drop_unpositioned(_t(spark, root, "state_vectors"))


def project_vector_fields(spark: SparkSession, root: str) -> DataFrame:
    """Feed location and the 12 fields of interest of every vector, NaN as NULL."""
    return V.project_vector_fields(_t(spark, root, "state_vectors"))


def tag_airline(spark: SparkSession, root: str) -> DataFrame:
    """Airline code of every vector by 3-, else 2-character callsign prefix."""
    return V.tag_airline(_t(spark, root, "state_vectors"), _t(spark, root, "airline_list"))


def transform_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every positioned vector cleaned and tagged, with its feed location."""
    return V.transform_vectors(_t(spark, root, "state_vectors"), _t(spark, root, "airline_list"))


def filter_in_area(spark: SparkSession, root: str, lat_min=V.DEFAULT_BOX[0], lat_max=V.DEFAULT_BOX[1], lon_min=V.DEFAULT_BOX[2], lon_max=V.DEFAULT_BOX[3]) -> DataFrame:
    """State vectors inside a box (default: the 200 km box of the default site), edges included."""
    return V.filter_in_area(_t(spark, root, "state_vectors"), lat_min, lat_max, lon_min, lon_max)


def keep_last_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Raw vectors deduplicated to the last arrival per (icao24, last_contact)."""
    return V.keep_last_vectors(_t(spark, root, "state_vectors"))


def default_area_aircraft(spark: SparkSession, root: str) -> DataFrame:
    """Aircraft seen in the default 200 km box, cleaned and tagged, one row per (icao, last_contact)."""
    inside = V.filter_in_area(_t(spark, root, "state_vectors"))
    cleaned = V.transform_vectors(inside, _t(spark, root, "airline_list"))
    return keep_last(cleaned, schemas.HISTORY_KEY, ["feed_file", "feed_pos"]).select(*schemas.CLEANED_NAMES)


def quarantine_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Vectors with a missing or out-of-range position, written to a quarantine table and read back."""
    out = f"{run_folder(spark, 'quarantine_vectors')}/quarantine"
    V.quarantine_vectors(_t(spark, root, "state_vectors")).write.parquet(out)
    return spark.read.parquet(out)


def current_positions(spark: SparkSession, root: str) -> DataFrame:
    """Latest cleaned and tagged state of every aircraft."""
    return V.current_positions(transform_vectors(spark, root))


def vector_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Keys delivered more than once with different content."""
    return V.vector_corrections(_t(spark, root, "state_vectors"))


def airline_match_report(spark: SparkSession, root: str) -> DataFrame:
    """Positioned vectors and aircraft by how the airline tag was found."""
    return V.airline_match_report(_t(spark, root, "state_vectors"), _t(spark, root, "airline_list"))


# ---------------------------------------------------------------- sites and areas

def _sites(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "sites")


def with_earth_radius(spark: SparkSession, root: str) -> DataFrame:
    """WGS-84 Earth radius at every site's latitude."""
    return A.with_earth_radius(_sites(spark, root)).select("site_id", "earth_radius_m")


def with_bounding_box(spark: SparkSession, root: str) -> DataFrame:
    """Unvalidated box corners of every site."""
    return A.with_bounding_box(_sites(spark, root)).select("site_id", "lat1", "lat2", "lon1", "lon2")


def normalize_areas(spark: SparkSession, root: str) -> DataFrame:
    """Every site's box corners as minimum and maximum latitude and longitude."""
    return A.normalize_areas(A.with_bounding_box(_sites(spark, root))).select("site_id", *schemas.AREA_BOUNDS)


def validate_positions(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """The first invalid coordinate of every site, or NULL; `strict` makes the job fail on any invalid site."""
    return A.validate_positions(_sites(spark, root), strict=strict).select("site_id", "error")


def validate_areas(spark: SparkSession, root: str) -> DataFrame:
    """The first failing corner check of every site's box, or NULL."""
    return A.validate_areas(A.with_bounding_box(_sites(spark, root))).select("site_id", "error")


def site_boxes(spark: SparkSession, root: str, lists: str | None = None) -> DataFrame:
    """Valid site boxes as a table of areas; invalid sites go to the list invalid_sites with their error."""
    valid, invalid = A.site_boxes(_sites(spark, root))
    _list_aside(invalid, lists, "invalid_sites")
    return valid


def airport_boxes(spark: SparkSession, root: str, radius_km: float = 200.0, lists: str | None = None) -> DataFrame:
    """Valid boxes around every airport; airports with an invalid box go to the list invalid_airports."""
    valid, invalid = A.airport_boxes(_t(spark, root, "airport_list"), radius_km)
    _list_aside(invalid, lists, "invalid_airports")
    return valid


def validate_airports(spark: SparkSession, root: str) -> DataFrame:
    """Airports whose coordinates are missing or out of range."""
    return A.validate_airports(_t(spark, root, "airport_list"))


def join_areas(spark: SparkSession, root: str) -> DataFrame:
    """Every (valid site box, raw vector inside it) pair."""
    areas, _ = A.site_boxes(_sites(spark, root))
    vectors = _t(spark, root, "state_vectors").select("feed_file", "feed_pos", "icao24", "last_contact", "latitude", "longitude")
    return A.join_areas(vectors, areas).select("site_id", "feed_file", "feed_pos", "icao24", "last_contact", "latitude", "longitude")


def aircraft_near_sites(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, tagged aircraft in every valid site box, one row per (site, icao, last_contact)."""
    areas, _ = A.site_boxes(_sites(spark, root))
    return TR.aircraft_near_areas(_t(spark, root, "state_vectors"), areas, _t(spark, root, "airline_list"))


def aircraft_near_airports(spark: SparkSession, root: str, radius_km: float = 10.0) -> DataFrame:
    """Cleaned, tagged aircraft in a small box around every airport."""
    areas, _ = A.airport_boxes(_t(spark, root, "airport_list"), radius_km)
    return TR.aircraft_near_areas(_t(spark, root, "state_vectors"), areas, _t(spark, root, "airline_list"), key="airport_id")


def airport_hourly_load(spark: SparkSession, root: str, radius_km: float = 10.0) -> DataFrame:
    """Aircraft on the ground and airborne within a small box of every airport, per UTC hour."""
    return TR.hourly_load(aircraft_near_airports(spark, root, radius_km))


def site_traffic_daily(spark: SparkSession, root: str) -> DataFrame:
    """Distinct aircraft and contacts per valid site and UTC day."""
    return TR.daily_traffic(aircraft_near_sites(spark, root))


def site_traffic_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct aircraft per valid site and UTC day."""
    areas, _ = A.site_boxes(_sites(spark, root))
    return TR.approx_daily_traffic(_t(spark, root, "state_vectors"), areas)


def site_peaks(spark: SparkSession, root: str) -> DataFrame:
    """The most aircraft at once in the box of every valid site on each UTC day, and when that was first so."""
    areas, _ = A.site_boxes(_sites(spark, root))
    contacts = _t(spark, root, "state_vectors").unionByName(_t(spark, root, "track_vectors"))
    return TR.area_peaks(V.keep_last_vectors(V.valid_positions(contacts)), areas)


def flight_segments(spark: SparkSession, root: str) -> DataFrame:
    """Every aircraft's history split into flights at gaps of more than 20 minutes between contacts."""
    cleaned = transform_vectors(spark, root)
    history = keep_last(cleaned, schemas.HISTORY_KEY, ["feed_file", "feed_pos"])
    return FL.flight_segments(history).drop("known_airline")


def separation_losses(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of airborne aircraft that came closer than 5 nautical miles and 1000 feet, with their closest approach."""
    contacts = _t(spark, root, "state_vectors").unionByName(_t(spark, root, "track_vectors"))
    return SP.separation_losses(V.keep_last_vectors(contacts))


def airline_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct aircraft and stored contacts per airline code and UTC day of the history."""
    cleaned = transform_vectors(spark, root)
    history = keep_last(cleaned, schemas.HISTORY_KEY, ["feed_file", "feed_pos"])
    return TR.airline_daily_activity(history)


# ---------------------------------------------------------------- reference lists

def replace_airlines(spark: SparkSession, root: str) -> DataFrame:
    """The stored airline table after a full replace from the airline list."""
    store = run_folder(spark, "replace_airlines")
    return K.replace_airlines(SR.resolve_airline_list(_t(spark, root, "airline_list")), store)


def replace_equipment(spark: SparkSession, root: str) -> DataFrame:
    """The stored equipment table after a full replace from the equipment list."""
    store = run_folder(spark, "replace_equipment")
    return K.replace_equipment(SR.resolve_equipment_list(_t(spark, root, "equipment_list")), store)


def replace_airports(spark: SparkSession, root: str, lists: str | None = None) -> DataFrame:
    """The stored airport table after a full replace; rows with non-numeric coordinates go to the list airport_rejects."""
    store = run_folder(spark, "replace_airports")
    airports = SR.resolve_airport_rows(_t(spark, root, "airport_list"))
    _, not_numbers = K.airport_rows(airports)
    _list_aside(not_numbers, lists, "airport_rejects")
    return K.replace_airports(airports, store)


def replace_routes(spark: SparkSession, root: str) -> DataFrame:
    """The stored route table after a checked full replace, ids 1..N in file order."""
    store = run_folder(spark, "replace_routes")
    return K.replace_routes(SR.sequence_route_list(_t(spark, root, "route_list")), store)


def replace_reference_data(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of route, airport and airline after replacing them from the lists."""
    store = run_folder(spark, "replace_reference_data")
    K.ensure_tables(spark, store)
    bundle = SR.landed_reference_data(_t(spark, root, "route_list"), _t(spark, root, "airline_list"), _t(spark, root, "airport_list"))
    return K.replace_reference_data(bundle, store)


def airline_prefix_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Three-character airline codes that extend a two-character code."""
    return R.airline_prefix_overlaps(SR.resolve_airline_list(_t(spark, root, "airline_list")))


def route_airport_check(spark: SparkSession, root: str) -> DataFrame:
    """Route lines naming an airline or airport missing from the lists."""
    routes = SR.sequence_route_list(_t(spark, root, "route_list"))
    airline_ids = _t(spark, root, "airline_list").select(F.col("airline_id").alias("id"))
    airport_ids = _t(spark, root, "airport_list").select(F.col("airport_id").alias("id"))
    return R.route_airport_check(routes, airline_ids, airport_ids)


def _stored_airports(spark: SparkSession, root: str) -> DataFrame:
    """The airport table as replace_airports stores it."""
    return K.airport_rows(SR.resolve_airport_rows(_t(spark, root, "airport_list")))[0]


def _stored_routes(spark: SparkSession, root: str) -> DataFrame:
    """The route table as replace_routes stores it."""
    return K.route_rows(SR.sequence_route_list(_t(spark, root, "route_list")))


def route_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Every route with the names of its airline, airports and equipment, and its length."""
    airlines = SR.resolve_airline_list(_t(spark, root, "airline_list"))
    equipment = SR.resolve_equipment_list(_t(spark, root, "equipment_list"))
    return RT.route_catalogue(_stored_routes(spark, root), airlines, _stored_airports(spark, root), equipment)


def route_observations(spark: SparkSession, root: str) -> DataFrame:
    """Flights of the tracked aircraft counted per stored route and airline, by the airports nearest their ends."""
    located = V.valid_positions(_t(spark, root, "track_vectors"))
    cleaned = V.transform_vectors(located, _t(spark, root, "airline_list"))
    flights = FL.flight_segments(keep_last(cleaned, schemas.HISTORY_KEY, ["feed_file", "feed_pos"]))
    flights = flights.drop("airline").withColumnRenamed("known_airline", "airline")
    return RT.route_observations(flights, _stored_airports(spark, root), RT.route_pairs(_t(spark, root, "route_list")))


def minute_positions(spark: SparkSession, root: str) -> DataFrame:
    """Position and altitude of every tracked aircraft at each whole minute of its flights."""
    cleaned = V.project_vector_fields(V.valid_positions(_t(spark, root, "track_vectors")))
    return FL.minute_positions(keep_last(cleaned, schemas.HISTORY_KEY, ["feed_file", "feed_pos"]))


def turnarounds(spark: SparkSession, root: str) -> DataFrame:
    """Every stop of a tracked aircraft on the ground, with its airport and the callsigns before and after."""
    contacts = V.keep_last_vectors(V.valid_positions(_t(spark, root, "track_vectors")))
    return FL.turnarounds(contacts, _stored_airports(spark, root).withColumnRenamed("id", "airport_id"))


def landing_estimates(spark: SparkSession, root: str, cut: dt.datetime = dt.datetime(2024, 3, 8, tzinfo=dt.timezone.utc), keep: str | None = None, use: str | None = None, lists: str | None = None) -> DataFrame:
    """Estimated seconds to landing of every tracked contact in the air from `cut` on, learned from those before it.

    The learned model is kept in the folder `keep`, by default a new one. A later call with `use=` that folder learns
    nothing and uses it. The mean error, beside that of the median, goes to the list landing_errors.
    """
    second = int(cut.timestamp())
    airborne = stage(LD.with_landings(V.keep_last_vectors(V.valid_positions(_t(spark, root, "track_vectors")))), "airborne")
    if use is None:
        use = keep or f"{run_folder(spark, 'landing_model')}/model"
        LD.learn_landings(airborne, second).write.mode("overwrite").parquet(use)
    model = spark.read.parquet(use)
    estimates = stage(LD.estimate_landings(airborne, model, second), "landing_estimates")
    _list_aside(LD.landing_errors(estimates, model), lists, "landing_errors")
    return estimates.drop("landed")


def reachable_airports(spark: SparkSession, root: str, origin: str | None = None) -> DataFrame:
    """Every airport that the stored routes reach from `origin`, by default the airport nearest to the default site."""
    airports = _stored_airports(spark, root)
    origin = origin or RT.nearest_airport(airports, *V.DEFAULT_SITE[:2])
    return RT.reachable_airports(RT.route_pairs(_t(spark, root, "route_list")), airports, origin)


# ---------------------------------------------------------------- snapshots and captures

def decode_state_vectors(spark: SparkSession, root: str, lists: str | None = None) -> DataFrame:
    """Typed vectors of every accepted snapshot; rejected ones go to the list rejected_snapshots with the reason."""
    vectors, rejects = SS.decode_state_vectors(_t(spark, root, "snapshots"), reuse=True)
    _list_aside(rejects, lists, "rejected_snapshots")
    return vectors


def quarantine_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots that cannot be decoded, with the reason, written to a quarantine table and read back."""
    _, rejects = SS.decode_state_vectors(_t(spark, root, "snapshots"))
    out = f"{run_folder(spark, 'quarantine_snapshots')}/quarantine"
    rejects.write.parquet(out)
    return spark.read.parquet(out)


def write_captures(spark: SparkSession, root: str) -> DataFrame:
    """The capture table after landing every snapshot."""
    return C.write_captures(_t(spark, root, "snapshots"), f"{run_folder(spark, 'write_captures')}/captures")


def latest_captures(spark: SparkSession, root: str) -> DataFrame:
    """The current capture of every rounded box."""
    return C.latest_captures(_t(spark, root, "snapshots"))


def resolve_snapshots(spark: SparkSession, root: str, lists: str | None = None) -> DataFrame:
    """For every valid site box: replayable from which capture, or to be fetched (also in the list to_fetch)."""
    areas, _ = A.site_boxes(_sites(spark, root))
    resolved = C.resolve_snapshots(areas, _t(spark, root, "snapshots"))
    _list_aside(resolved.where(~F.col("hit")), lists, "to_fetch")
    return resolved


def duplicate_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots repeating an earlier one's bounds and payload."""
    return C.duplicate_snapshots(_t(spark, root, "snapshots"))


def capture_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per valid site box, the days with a capture and the age of the latest one."""
    areas, _ = A.site_boxes(_sites(spark, root))
    return C.capture_coverage(areas, _t(spark, root, "snapshots"))


def capture_box_check(spark: SparkSession, root: str) -> DataFrame:
    """Per boxed snapshot: vectors, unpositioned and outside its box."""
    return C.capture_box_check(_t(spark, root, "snapshots"))


def _decode_or_fail(snapshots: DataFrame, keep: list[str] | None = None) -> DataFrame:
    vectors, rejects = SS.decode_state_vectors(snapshots, keep, reuse=True)
    bad = rejects.limit(1).collect()
    if bad:
        raise RejectedCapture(f"capture {bad[0]['snapshot_id']} rejected: {bad[0]['reason']}")
    return vectors


def _default_area(spark: SparkSession) -> DataFrame:
    """The default watch box, computed and validated by Spark once, then carried as literals."""
    lat, lon, radius = V.DEFAULT_SITE
    site = spark.range(1).select(
        F.lit(0).cast("long").alias("site_id"), F.lit(lat).alias("latitude"), F.lit(lon).alias("longitude"), F.lit(radius).alias("radius_km")
    )
    box = A.normalize_areas(A.validate_areas(A.with_bounding_box(site))).select("error", *schemas.AREA_BOUNDS).first()
    if box["error"] is not None:
        raise ValueError(f"the default watch area is invalid: {box['error']}")
    return spark.range(1).select(F.lit(0).cast("long").alias("site_id"), *[F.lit(box[b]).alias(b) for b in schemas.AREA_BOUNDS])


def extract_default_area(spark: SparkSession, root: str) -> DataFrame:
    """Raw vectors of the default box replayed from its latest capture; fails on a rejected capture."""
    snapshots = _t(spark, root, "snapshots")
    resolved = C.resolve_snapshots(_default_area(spark), snapshots)
    chosen = C.replay_payloads(resolved, snapshots).select("snapshot_id", "payload")
    return _decode_or_fail(chosen)


def extract_live_data(spark: SparkSession, root: str) -> DataFrame:
    """Raw vectors of the default box, persisted under the 17-field contract and read back."""
    raw = extract_default_area(spark, root)
    return K.stage_dataset(raw, schemas.DECODED_VECTORS, f"{run_folder(spark, 'extract_live_data')}/raw")


def extract_around(spark: SparkSession, root: str, lists: str | None = None) -> DataFrame:
    """Raw vectors around every valid site, replayed from the latest capture of exactly its box.

    Sites without a capture go to the list to_fetch, captures that cannot be decoded to the list rejected_captures. Each
    chosen capture is decoded once even when several sites share its box.
    """
    snapshots = _t(spark, root, "snapshots")
    areas, _ = A.site_boxes(_sites(spark, root))
    resolved = stage(C.resolve_snapshots(areas, snapshots), "resolved_areas")
    _list_aside(resolved.where(~F.col("hit")), lists, "to_fetch")
    pairs = resolved.where("hit").select("site_id", "snapshot_id")
    vectors, rejects = SS.decode_state_vectors(C.payloads_of(snapshots, pairs), reuse=True)
    _list_aside(rejects, lists, "rejected_captures")
    return pairs.join(vectors, "snapshot_id").select("site_id", "snapshot_id", "pos", *schemas.RAW_VECTOR_NAMES)


def extract_world(spark: SparkSession, root: str) -> DataFrame:
    """Raw vectors of the latest whole-world capture; fails if that capture is rejected."""
    return _decode_or_fail(C.world_capture(_t(spark, root, "snapshots")))


# ---------------------------------------------------------------- history

def _snapshot_history_rows(spark: SparkSession, root: str, quarantine: str, dates: list[dt.date] | None = None) -> DataFrame:
    vectors, rejects = SS.decode_state_vectors(_t(spark, root, "snapshots").select("snapshot_id", "fetched_at", "payload"), reuse=True)
    rejects.write.mode("overwrite").parquet(quarantine)
    cleaned = V.transform_vectors(vectors, _t(spark, root, "airline_list"), keep=("snapshot_id", "pos"))
    rows = K.history_rows(cleaned, order=("snapshot_id", "pos"))
    if dates is not None:  # a key has one date, so other dates need not reach the shuffle
        rows = rows.where(F.col("contact_date").isin(dates))
    return keep_last(rows.select(*schemas.HISTORY.names), schemas.HISTORY_KEY, K.arrival_order())


def rebuild_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The vector history rebuilt in one batch from every landed snapshot, replacing the stored one.

    `store` names the store whose history is replaced; by default a new one.
    """
    store = store or run_folder(spark, "rebuild_history")
    rows = _snapshot_history_rows(spark, root, f"{store}/snapshot_quarantine")
    K.overwrite(rows, store, "aircraft_vector")
    return K.read_history(spark, store)


def rebuild_history_dates(spark: SparkSession, root: str, dates: Iterable[dt.date] = (dt.date(2024, 3, 5),), store: str | None = None) -> DataFrame:
    """Rebuild only the chosen UTC dates of the history from every snapshot; other dates stay as they are.

    The rebuilt rows of those dates are staged once, then take the place of what is stored for them; a chosen date
    without rows is emptied. Returns the rebuilt rows of the chosen dates.
    """
    dates = sorted(set(dates))
    work = run_folder(spark, "rebuild_history_dates")
    store = store or work
    K.ensure_tables(spark, store)
    staged_path = f"{work}/staged"
    rows = _snapshot_history_rows(spark, root, f"{work}/snapshot_quarantine", dates)
    rows.write.mode("overwrite").parquet(staged_path)
    staged = spark.read.schema(schemas.HISTORY).parquet(staged_path)
    K.replace_dates(staged, store, dates)
    return K.read_history(spark, store).where(F.col("contact_date").isin(dates))


def audit_history(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Differences per date between the history in `store` and all landed snapshots; dates that differ are rebuilt."""
    expected = _snapshot_history_rows(spark, root, f"{run_folder(spark, 'audit_history')}/snapshot_quarantine")
    return audit.audit_history(expected, store)


def upsert_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The history after merging the cleaned feed one UTC feed day at a time, in arrival order."""
    store = run_folder(spark, "upsert_vectors")
    K.ensure_tables(spark, store)
    # the cleaned feed is staged once, by feed day, so that no merge reads the other days
    staged_path = f"{store}/staged_batches"
    found = F.regexp_extract(F.col("feed_file"), r"(\d{4}-\d{2}-\d{2})", 1)
    feed_day = F.when(found != "", found).otherwise("undated")
    transform_vectors(spark, root).withColumn("_feed_day", feed_day).write.partitionBy("_feed_day").parquet(staged_path)
    staged = spark.read.schema(T.StructType(schemas.CLEANED_STAGED.fields + [T.StructField("_feed_day", T.StringType())])).parquet(staged_path)
    for day in sorted(r[0] for r in staged.select("_feed_day").distinct().collect()):
        K.upsert_vectors(staged.where(F.col("_feed_day") == day).drop("_feed_day"), store)
    return K.read_history(spark, store)


def unified_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """One history fed by both decoded feeds and the landed snapshots, the later arrival winning.

    Rejected snapshots are listed with their reason under snapshot_quarantine in the store. With `store`, the sources
    are merged into that store; merging anything again changes nothing.
    """
    store = store or run_folder(spark, "unified_history")
    K.ensure_tables(spark, store)
    airlines = _t(spark, root, "airline_list")
    for feed in ("state_vectors", "track_vectors"):
        K.upsert_vectors(V.transform_vectors(_t(spark, root, feed), airlines), store)
    vectors, rejects = SS.decode_state_vectors(_t(spark, root, "snapshots").select("snapshot_id", "fetched_at", "payload"), reuse=True)
    rejects.write.mode("overwrite").parquet(f"{store}/snapshot_quarantine")
    K.upsert_vectors(V.transform_vectors(vectors, airlines, keep=("snapshot_id", "pos")), store, order=("snapshot_id", "pos"))
    return K.read_table(spark, store, "aircraft_vector").select(*schemas.HISTORY_COLUMNS, F.col("src_file").alias("source_path"))


def run_etl(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The whole batch run: reference tables replaced, default-box vectors replayed and merged.

    The capture is decoded and checked before anything is written, so a
    rejected capture fails the run with every table untouched. Returns the
    vector history.
    """
    store = store or run_folder(spark, "run_etl")
    raw = extract_default_area(spark, root)
    K.ensure_tables(spark, store)
    bundle = SR.landed_reference_data(_t(spark, root, "route_list"), _t(spark, root, "airline_list"), _t(spark, root, "airport_list"))
    K.replace_reference_data(bundle, store, counts=False)
    cleaned = V.transform_vectors(raw, _t(spark, root, "airline_list"), keep=("snapshot_id", "pos"))
    K.upsert_vectors(cleaned, store, order=("snapshot_id", "pos"))
    return K.read_history(spark, store)


def stage_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Raw and cleaned feed staged under their contracts; the cleaned one read back."""
    out = run_folder(spark, "stage_dataset")
    feed = _t(spark, root, "state_vectors")
    K.stage_dataset(feed.select(*schemas.RAW_STAGED.names), schemas.RAW_STAGED, f"{out}/raw")
    cleaned = V.transform_vectors(feed, _t(spark, root, "airline_list"))
    return K.stage_dataset(cleaned, schemas.CLEANED_STAGED, f"{out}/cleaned")


def daily_load(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The log of the daily loads of all landed snapshots, one row per run; a given `store` is resumed."""
    return L.daily_load(_t(spark, root, "snapshots"), _t(spark, root, "airline_list"), store or run_folder(spark, "daily_load"))


# ---------------------------------------------------------------- streams

def ingest_incremental(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The history after streaming every landed snapshot through the incremental merge.

    A later run on the same `store` goes on where the last one ended and merges only what has landed since.
    """
    work = store or run_folder(spark, "ingest_incremental")
    K.ensure_tables(spark, work)
    q = feeds.ingest_incremental(
        stream_landed_table(spark, root, "snapshots"), _t(spark, root, "airline_list"), work, f"{work}/snapshot_quarantine", f"{work}/_checkpoint"
    )
    q.awaitTermination()
    return K.read_history(spark, work)


def stream_transform_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The staged dataset after streaming the whole feed through cleaning and tagging."""
    work = run_folder(spark, "stream_transform_vectors")
    q = feeds.stream_transform_vectors(stream_landed_table(spark, root, "state_vectors"), _t(spark, root, "airline_list"), f"{work}/cleaned", f"{work}/_checkpoint")
    q.awaitTermination()
    return spark.read.schema(schemas.CLEANED_STAGED).parquet(f"{work}/cleaned")


def stream_quarantine_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table after streaming the whole feed through the position check."""
    work = run_folder(spark, "stream_quarantine_vectors")
    q = feeds.stream_quarantine_vectors(stream_landed_table(spark, root, "state_vectors"), f"{work}/quarantine", f"{work}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{work}/quarantine")


def stream_upsert_vectors(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The history after streaming the whole feed through the keyed merge; a given `store` is resumed."""
    work = store or run_folder(spark, "stream_upsert_vectors")
    K.ensure_tables(spark, work)
    q = feeds.stream_upsert_vectors(stream_landed_table(spark, root, "state_vectors"), _t(spark, root, "airline_list"), work, f"{work}/_checkpoint")
    q.awaitTermination()
    return K.read_history(spark, work)


def stream_emergency_alerts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The alerts after streaming all tracked flights through the emergency watch; a given `store` is resumed."""
    work = store or run_folder(spark, "stream_emergency_alerts")
    alerts.stream_emergency_alerts(stream_landed_table(spark, root, "track_vectors"), work, f"{work}/_checkpoint").awaitTermination()
    return alerts.read_alerts(spark, work)


def stream_area_watch(spark: SparkSession, root: str) -> DataFrame:
    """The watch table after streaming the whole feed through the per-site keyed merge."""
    work = run_folder(spark, "stream_area_watch")
    areas, _ = A.site_boxes(_sites(spark, root))
    watch = f"{work}/watch"
    K.empty_frame(spark, feeds.WATCH).write.partitionBy("contact_date").parquet(watch)
    q = feeds.stream_area_watch(stream_landed_table(spark, root, "state_vectors"), areas, _t(spark, root, "airline_list"), watch, f"{work}/_checkpoint")
    q.awaitTermination()
    return feeds.watch_table(watch).read(spark).select(*feeds.WATCH_COLUMNS)
