"""Scheduled loads of landed snapshots, each with a line in a log.

A run takes what was fetched since the last logged run, merges it into the history and then writes its log line. That
line commits the run: a run without one is repeated in full, and since merges are idempotent and a run never counts its
own earlier rows as held, the repetition gives the same history and the same line. A logged run is never repeated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake import schemas
from flightlake.operators.ordering import keep_last
from flightlake.operators.vectors import transform_vectors
from flightlake.session import stage
from flightlake.sinks.store import arrival_order, compact_history, empty_frame, ensure_tables, exists, history_rows, history_table, read_history, table_path
from flightlake.sources.snapshots import decode_state_vectors

COUNTS = ["snapshots", "rejected", "inserted", "matched", "history_rows"]
LOG = T.StructType([T.StructField("run_at", T.TimestampType()), *[T.StructField(c, T.LongType()) for c in COUNTS]])
REJECTS = T.StructType([T.StructField("snapshot_id", T.StringType()), T.StructField("reason", T.StringType()), T.StructField("run_s", T.LongType())])


def load_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per finished run of the store at `root`."""
    return spark.read.schema(LOG).parquet(table_path(root, "load_log"))


def load_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The snapshots that runs rejected: snapshot_id, reason, run_at."""
    rejects = spark.read.schema(REJECTS).parquet(table_path(root, "load_rejects"))
    return rejects.select("snapshot_id", "reason", F.timestamp_seconds("run_s").alias("run_at"))


def _ensure(spark: SparkSession, root: str) -> None:
    ensure_tables(spark, root)
    for name, schema, partition in (("load_log", LOG, []), ("load_rejects", REJECTS, ["run_s"])):
        if not exists(spark, table_path(root, name), schema):
            empty_frame(spark, schema).write.partitionBy(*partition).parquet(table_path(root, name))


def run_times(first: int, last: int, hour: int = 10) -> Iterator[int]:
    """Daily run times at `hour` UTC, in Unix seconds: from the first at or after `first` to the first at or after `last`."""
    day, at = 86_400, hour * 3600
    run = -(-(first - at) // day) * day + at
    yield run
    while run < last:
        run += day
        yield run


def _counted(rows: DataFrame, taken: DataFrame, root: str) -> tuple[int, int]:
    """How many of the batch's keys are new to the history, and how many it holds from other snapshots."""
    spark = rows.sparkSession
    dates = [r[0] for r in rows.select("contact_date").distinct().collect()]
    held = history_table(root).arrivals(spark).where(F.col("contact_date").isin(dates))
    held = held.join(taken.select(F.col("snapshot_id").alias("src_file")), "src_file", "left_anti")
    known = rows.select(*schemas.HISTORY_KEY).join(held.select(*schemas.HISTORY_KEY), schemas.HISTORY_KEY, "left_semi").count()
    return rows.count() - known, known


def run_load(snapshots: DataFrame, airlines: DataFrame, root: str, run_at: int) -> bool:
    """The load at `run_at` (Unix seconds): merge the snapshots fetched since the last logged run, and log it.

    Rejected snapshots are listed with their reason in the store (load_rejects). Does nothing and returns False if this
    run or a later one is logged.
    """
    spark = snapshots.sparkSession
    _ensure(spark, root)
    before = load_log(spark, root).agg(F.max(F.unix_seconds("run_at"))).first()[0]
    if before is not None and run_at <= before:
        return False
    fetched = F.col("fetched_at")
    taken = snapshots.where(fetched <= F.timestamp_seconds(F.lit(run_at)))
    if before is not None:
        taken = taken.where(fetched > F.timestamp_seconds(F.lit(before)))
    counts = dict.fromkeys(COUNTS, 0)
    counts["snapshots"] = taken.count()
    if counts["snapshots"]:
        vectors, rejects = decode_state_vectors(taken.select("snapshot_id", "payload"), reuse=True)
        counts["rejected"] = rejects.count()
        rejects = rejects.select("snapshot_id", "reason", F.lit(run_at).cast("long").alias("run_s"))
        rejects.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_s").parquet(table_path(root, "load_rejects"))
        rows = history_rows(transform_vectors(vectors, airlines, keep=("snapshot_id", "pos")), order=("snapshot_id", "pos"))
        rows = stage(keep_last(rows.select(*schemas.HISTORY.names), schemas.HISTORY_KEY, arrival_order()), "load_batch")
        counts["inserted"], counts["matched"] = _counted(rows, taken, root)
        history_table(root).append(rows)
    counts["history_rows"] = read_history(spark, root).count()
    _write_log(spark, root, run_at, counts)
    compact_history(spark, root)
    return True


def _write_log(spark: SparkSession, root: str, run_at: int, counts: dict[str, int]) -> None:
    line = spark.range(1).select(F.timestamp_seconds(F.lit(run_at)).alias("run_at"), *[F.lit(counts[c]).cast("long").alias(c) for c in COUNTS])
    line.coalesce(1).write.mode("append").parquet(table_path(root, "load_log"))


def daily_load(snapshots: DataFrame, airlines: DataFrame, root: str, until: dt.datetime | None = None) -> DataFrame:
    """Catch up on all daily runs at 10:00 UTC that landed snapshots call for, up to `until`; returns the log."""
    spark = snapshots.sparkSession
    _ensure(spark, root)
    first, last = snapshots.agg(F.min(F.unix_micros("fetched_at")), F.max(F.unix_micros("fetched_at"))).first()
    if first is not None:
        for run_at in run_times(-(-first // 1_000_000), -(-last // 1_000_000)):
            if until is None or run_at <= until.timestamp():
                run_load(snapshots, airlines, root, run_at)
    return load_log(spark, root)
