"""Captures: landed snapshots keyed by the box they were fetched for.

A capture's box is its four bounds rounded to 9 decimals (halves away from
zero); four NULL bounds mean the whole world. The latest capture of a box is
the one with the greatest snapshot_id, since ids sort in arrival order.
Payloads can be large, so every choice of "which capture" is made on the
narrow (bounds, snapshot_id) columns and the payload is joined back only for
the chosen ids.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake import schemas
from flightlake.functions import round_half_away
from flightlake.session import stage
from flightlake.sources.remote import Transport, fetch_snapshots
from flightlake.sources.snapshots import decode_state_vectors, with_payload_check

_KEY = ["_b0", "_b1", "_b2", "_b3"]


def rounded_bounds(cols: list[str] | None = None) -> list[Column]:
    cols = cols or schemas.BOUNDS
    return [round_half_away(F.col(c), 9).alias(c) for c in cols]


def _null_safe_key(df: DataFrame, cols: list[str]) -> DataFrame:
    """Add a join key equal for equal rounded bounds, NULL matching NULL (the world box)."""
    return df.withColumns(
        {k: F.coalesce(round_half_away(F.col(c), 9).cast("string"), F.lit("world")) for k, c in zip(_KEY, cols)}
    )


def write_captures(snapshots: DataFrame, path: str) -> DataFrame:
    """Append snapshots to the capture table with rounded bounds, skipping ids already landed.

    Returns the capture table after the append. Captures of the same box all
    stay; latest_captures resolves them on read.
    """
    spark = snapshots.sparkSession
    rows = snapshots.select("snapshot_id", "fetched_at", *rounded_bounds(), "payload")
    try:
        landed = spark.read.schema(schemas.CAPTURES).parquet(path).select("snapshot_id")
        new = rows.join(landed, "snapshot_id", "left_anti")
    except Exception as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        new = rows
    new.dropDuplicates(["snapshot_id"]).write.mode("append").parquet(path)
    return spark.read.schema(schemas.CAPTURES).parquet(path)


def latest_captures(captures: DataFrame) -> DataFrame:
    """One row per rounded box: bounds, latest snapshot_id, its fetched_at, and the number of captures."""
    narrow = captures.select(*rounded_bounds(), "snapshot_id", "fetched_at")
    keyed = _null_safe_key(narrow, schemas.BOUNDS)
    latest = keyed.groupBy(*_KEY).agg(
        F.max(F.struct("snapshot_id", "fetched_at", *schemas.BOUNDS)).alias("_l"),
        F.count(F.lit(1)).alias("captures"),
    )
    return latest.select(*[F.col(f"_l.{c}").alias(c) for c in schemas.BOUNDS], "_l.snapshot_id", "_l.fetched_at", "captures")


def resolve_snapshots(areas: DataFrame, captures: DataFrame, key: str = "site_id") -> DataFrame:
    """For every area decide offline: replay (hit, latest snapshot_id of exactly its box) or fetch.

    `areas` carries `key` and lat_min, lat_max, lon_min, lon_max.
    """
    boxes = areas.select(key, *[round_half_away(F.col(a), 9).alias(b) for a, b in zip(schemas.AREA_BOUNDS, schemas.BOUNDS)])
    latest = latest_captures(captures).select(*schemas.BOUNDS, "snapshot_id")
    lhs = _null_safe_key(boxes, schemas.BOUNDS)
    rhs = _null_safe_key(latest, schemas.BOUNDS).drop(*schemas.BOUNDS)
    return lhs.join(rhs, _KEY, "left").select(key, *schemas.BOUNDS, F.col("snapshot_id").isNotNull().alias("hit"), "snapshot_id")


def replay_payloads(resolved: DataFrame, captures: DataFrame, key: str = "site_id") -> DataFrame:
    """Attach the chosen capture's payload to each resolved hit: (key, snapshot_id, payload)."""
    hits = resolved.where("hit").select(key, "snapshot_id")
    return hits.join(payloads_of(captures, hits), "snapshot_id")


def payloads_of(captures: DataFrame, chosen: DataFrame, listed: int = 10_000) -> DataFrame:
    """(snapshot_id, payload) of the captures whose id is in `chosen`.

    Up to `listed` ids go into the scan as a filter, which skips the payloads of all other captures; more are joined.
    """
    payloads = captures.select("snapshot_id", "payload")
    ids = [r[0] for r in chosen.select("snapshot_id").distinct().limit(listed + 1).collect()]
    if len(ids) <= listed:
        return payloads.where(F.col("snapshot_id").isin(ids))
    return payloads.join(chosen.select("snapshot_id").distinct(), "snapshot_id", "left_semi")


def world_capture(captures: DataFrame) -> DataFrame:
    """The latest capture fetched without bounds, as (snapshot_id, payload); empty when there is none."""
    world = captures.where(F.col("lamin").isNull() & F.col("lamax").isNull() & F.col("lomin").isNull() & F.col("lomax").isNull())
    latest = world.agg(F.max("snapshot_id").alias("snapshot_id"))
    return payloads_of(captures, latest)


def capture_coverage(areas: DataFrame, captures: DataFrame, key: str = "site_id") -> DataFrame:
    """Per area: the UTC dates of its box's captures, the latest capture, and its age in whole seconds.

    The age counts to the newest fetch of all captures. Payloads are not read, so an empty capture counts. An area
    without a capture has no dates and NULL in the other two columns.
    """
    boxes = areas.select(key, *[round_half_away(F.col(a), 9).alias(b) for a, b in zip(schemas.AREA_BOUNDS, schemas.BOUNDS)])
    seconds = F.unix_micros("fetched_at")
    newest = captures.agg(F.max(seconds)).first()[0]
    day = F.date_from_unix_date(F.floor(seconds / 86_400_000_000).cast("int"))
    seen = _null_safe_key(captures.where("lamin is not null"), schemas.BOUNDS).groupBy(*_KEY).agg(
        F.sort_array(F.collect_set(day)).alias("capture_dates"), F.max(F.struct("snapshot_id", seconds.alias("at"))).alias("_l")
    )
    found = _null_safe_key(boxes, schemas.BOUNDS).join(seen, _KEY, "left")
    age = F.floor((F.lit(newest) - F.col("_l.at")) / 1_000_000).cast("long")
    return found.select(key, F.coalesce("capture_dates", F.array().cast("array<date>")).alias("capture_dates"), "_l.snapshot_id", age.alias("age_seconds"))


def duplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshots repeating an earlier snapshot's rounded bounds and exact payload, with the original id.

    Payloads are compared by their SHA-256, so only narrow rows cross the shuffle, however long the payloads are.
    """
    narrow = snapshots.select("snapshot_id", "fetched_at", *schemas.BOUNDS, F.sha2("payload", 256).alias("_hash"))
    keyed = _null_safe_key(narrow, schemas.BOUNDS)
    group = [*_KEY, "_hash"]
    originals = keyed.groupBy(*group).agg(F.min("snapshot_id").alias("original_id"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return keyed.join(originals, group).where(F.col("snapshot_id") != F.col("original_id")).select("snapshot_id", "original_id", "fetched_at")


def capture_box_check(snapshots: DataFrame) -> DataFrame:
    """Per accepted boxed snapshot: vectors, those without a position, and positioned ones outside the box.

    Counted on the parsed payload array with higher-order functions, one row per
    snapshot, so no vector is exploded and nothing shuffles.
    """
    boxed = snapshots.where(F.col("lamin").isNotNull() & F.col("lamax").isNotNull() & F.col("lomin").isNotNull() & F.col("lomax").isNotNull())
    checked = with_payload_check(boxed).where(F.col("reason").isNull())

    def lat(v):
        return F.get(v, 6).try_cast("double")

    def lon(v):
        return F.get(v, 5).try_cast("double")

    def unpositioned(v):
        return lat(v).isNull() | lon(v).isNull()

    def outside(v):
        inside = (lat(v) >= F.col("lamin")) & (lat(v) <= F.col("lamax")) & (lon(v) >= F.col("lomin")) & (lon(v) <= F.col("lomax"))
        return ~unpositioned(v) & ~inside

    return checked.select(
        "snapshot_id",
        F.size("_vectors").cast("bigint").alias("vectors"),
        F.size(F.filter("_vectors", unpositioned)).cast("bigint").alias("unpositioned"),
        F.size(F.filter("_vectors", outside)).cast("bigint").alias("outside"),
    )


def landed_captures(spark: SparkSession, path: str) -> DataFrame:
    """The capture table at `path`; empty if nothing has landed there."""
    try:
        return spark.read.schema(schemas.CAPTURES).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.CAPTURES.fields])


def replay_or_fetch(areas: DataFrame, captures_path: str, transport: Transport, key: str = "site_id", partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(vectors, rejected captures) of every area: its latest capture replayed, or else its box fetched and kept.

    `areas` carries `key` and lat_min, lat_max, lon_min, lon_max of valid boxes. Each distinct box without a capture is
    fetched once through `transport`, and every answer lands in the capture table at `captures_path`, so that a second
    run fetches nothing. Vectors are (key, fetched, pos, 17 fields); fetched tells whether this run fetched the box. A
    capture that cannot be decoded gives no vectors, is listed with its reason and is not fetched again.
    """
    spark = areas.sparkSession
    # staged before anything lands, since a plan over the capture table would see what is added to it
    known = stage(resolve_snapshots(areas, landed_captures(spark, captures_path), key), "known_captures")
    missing = known.where(~F.col("hit")).select(*schemas.BOUNDS).distinct()
    if missing.limit(1).count():
        write_captures(fetch_snapshots(missing, transport, partitions), captures_path)
    captures = landed_captures(spark, captures_path)
    chosen = resolve_snapshots(areas, captures, key).select(key, "snapshot_id")
    chosen = stage(chosen.join(known.select(key, (~F.col("hit")).alias("fetched")), key), "chosen_captures")
    # areas that share a box share its capture, which is decoded once
    vectors, rejects = decode_state_vectors(payloads_of(captures, chosen), reuse=True)
    return chosen.join(vectors, "snapshot_id").select(key, "fetched", "pos", *schemas.RAW_VECTOR_NAMES), rejects


def snapshots_for_areas(areas: DataFrame, captures_path: str, transport=None, offline: bool = True, capture: bool = True, key: str = "site_id", partitions: int | None = None) -> DataFrame:
    """The snapshot for every area: replayed from its latest capture, else fetched (and landed).

    `areas` carries `key` and lat_min, lat_max, lon_min, lon_max of valid
    boxes. With `offline`, areas whose exact rounded box was captured are
    replayed; the others, or every area without `offline`, are fetched once per
    distinct box through `transport`. With `capture`, fetched snapshots are
    landed in the capture table at `captures_path` (so the next run replays
    them) and read back from it; without, they are staged once, since every
    re-evaluation would fetch again. Returns (key, snapshot_id, payload).
    """
    spark = areas.sparkSession
    captures = landed_captures(spark, captures_path)
    resolved = resolve_snapshots(areas, captures, key)
    # Fix the decision before anything lands: a plan that read the capture table
    # both before and after the append could reuse the stale scan for both.
    to_fetch = stage((resolved.where(~F.col("hit")) if offline else resolved).select(key, *schemas.BOUNDS), "areas_to_fetch")
    boxes = to_fetch.select(*schemas.BOUNDS).distinct()
    if not boxes.limit(1).count():
        return replay_payloads(resolved, captures, key).select(key, "snapshot_id", "payload")
    if transport is None:
        raise ValueError("some areas have no capture and no transport was given to fetch them")
    fetched = fetch_snapshots(boxes, transport, partitions)
    if capture:
        landed = write_captures(fetched, captures_path)
        return replay_payloads(resolve_snapshots(areas, landed, key), landed, key).select(key, "snapshot_id", "payload")
    fetched = stage(fetched, "fetched_snapshots")
    wanted = to_fetch.select(key, *[F.col(b).alias(a) for a, b in zip(schemas.AREA_BOUNDS, schemas.BOUNDS)])
    got = replay_payloads(resolve_snapshots(wanted, fetched, key), fetched, key).select(key, "snapshot_id", "payload")
    if not offline:
        return got
    return replay_payloads(resolved, captures, key).select(key, "snapshot_id", "payload").unionByName(got)
