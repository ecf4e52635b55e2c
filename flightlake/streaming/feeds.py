"""Streaming versions of the batch jobs.

Every stream reads files with a checkpoint, so a restart resumes with the
files not yet committed. Append-only outputs use the Parquet file sink, which
commits each micro-batch exactly once. Keyed outputs use foreachBatch with a
merge by key, which is idempotent: a micro-batch replayed after a failure
leaves the same table. A merge appends; every COMPACT_EVERY batches, partitions
that grew much are compacted. There is no watermark, so rows of any age are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from flightlake import schemas
from flightlake.functions import utc_date
from flightlake.operators.areas import area_index
from flightlake.operators.traffic import NEAR_COLUMNS, aircraft_near_areas
from flightlake.operators.vectors import quarantine_vectors, transform_vectors
from flightlake.sinks.merged import COMPACT_EVERY, KeyedTable
from flightlake.sinks.store import arrival_order, compact_history, upsert_vectors
from flightlake.sources.snapshots import explode_vectors, spread, with_payload_check

WATCH = T.StructType(
    [T.StructField("site_id", T.LongType())]
    + [next(f for f in schemas.CLEANED_FIELDS + [schemas.AIRLINE_FIELD] if f.name == c) for c in NEAR_COLUMNS]
    + [
        T.StructField("contact_date", T.DateType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("src_pos", T.IntegerType()),
    ]
)
WATCH_COLUMNS = ["site_id", *NEAR_COLUMNS]
QUARANTINE_REASONS = T.StructType(
    [
        T.StructField("snapshot_id", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("bad_vectors", T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def watch_table(path: str) -> KeyedTable:
    """The aircraft seen in every area: one row per area, aircraft and contact second."""
    return KeyedTable(path, WATCH, ("site_id", "icao", "last_contact"), arrival_order, "contact_date")


def compaction_due(batch_id: int) -> bool:
    """Whether keyed tables are compacted after this micro-batch."""
    return batch_id % COMPACT_EVERY == COMPACT_EVERY - 1


def start_stream(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a query with a checkpoint: over all that has landed, or going on once a minute."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_transform_vectors(feed: DataFrame, airlines: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Clean and tag the feed as it lands, appending to a staged Parquet dataset."""
    cleaned = transform_vectors(feed, airlines).to(schemas.CLEANED_STAGED)
    return start_stream(cleaned.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint, available_now)


def stream_quarantine_vectors(feed: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append feed rows with a missing or out-of-range position to a quarantine dataset."""
    failing = quarantine_vectors(feed)
    return start_stream(failing.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint, available_now)


def stream_upsert_vectors(feed: DataFrame, airlines: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge the cleaned feed into the vector history of `store`, one merge per micro-batch."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_vectors(transform_vectors(batch, airlines), store, settle=True)
        if compaction_due(batch_id):
            compact_history(batch.sparkSession, store)

    return start_stream(feed.writeStream.foreachBatch(merge), checkpoint, available_now)


def stream_area_watch(feed: DataFrame, areas: DataFrame, airlines: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain the aircraft seen in every area's box, merged by (site_id, icao, last_contact).

    The areas' grid index is built and size-checked once, not per micro-batch.
    """
    cells = area_index(areas.select("site_id", "lat_min", "lat_max", "lon_min", "lon_max"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        near = aircraft_near_areas(batch, areas, airlines, keep_order=True, cells=cells)
        rows = (
            near.withColumn("contact_date", utc_date(F.col("last_contact")))
            .withColumnsRenamed({"feed_file": "src_file", "feed_pos": "src_pos"})
        )
        watch_table(output).append(rows, settle=True)
        if compaction_due(batch_id):
            watch_table(output).compact(batch.sparkSession)

    return start_stream(feed.writeStream.foreachBatch(merge), checkpoint, available_now)


def ingest_incremental(snapshots: DataFrame, airlines: DataFrame, store: str, quarantine: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge each newly landed snapshot into the history; rejected snapshots go to `quarantine`.

    The history keeps the whole row of the latest arrival by (snapshot_id,
    position in payload). Rejects of a micro-batch are written under its batch
    id, so a replayed batch overwrites its own rejects instead of adding copies.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        # a micro-batch is bounded, so its parsed payloads are kept for its two outputs
        parsed = with_payload_check(spread(batch.select("snapshot_id", "payload"))).persist()
        try:
            rejects = parsed.where(F.col("reason").isNotNull()).select("snapshot_id", "reason", "bad_vectors")
            (
                rejects.withColumn("batch_id", F.lit(batch_id).cast("long"))
                .to(QUARANTINE_REASONS)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(quarantine)
            )
            cleaned = transform_vectors(explode_vectors(parsed, ["snapshot_id"]), airlines, keep=("snapshot_id", "pos"))
            upsert_vectors(cleaned, store, order=("snapshot_id", "pos"), settle=True)
            if compaction_due(batch_id):
                compact_history(batch.sparkSession, store)
        finally:
            parsed.unpersist()

    return start_stream(snapshots.writeStream.foreachBatch(merge), checkpoint, available_now)
