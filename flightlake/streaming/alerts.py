"""Emergency alerts kept current while flights land.

An episode is a run of contacts of one aircraft that squawk the same emergency code. A late or corrected contact can
extend an episode, join two, split one or remove it, whatever its age. So every contact is kept, narrow and in buckets of
aircraft, and after each batch the episodes of the aircraft that it may have changed are worked out anew: those in the
batch that squawk an emergency there or have an alert. Only their buckets are read and only their alerts replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from flightlake.operators.flights import contact_runs
from flightlake.sinks.merged import KeyedTable
from flightlake.sinks.store import empty_frame, exists
from flightlake.streaming.feeds import compaction_due, start_stream

#: Unlawful interference, lost communication, general emergency.
EMERGENCIES = ("7500", "7600", "7700")
BUCKETS = 256

ALERTS = T.StructType(
    [
        T.StructField("icao24", T.StringType()),
        T.StructField("first_contact", T.LongType()),
        T.StructField("last_contact", T.LongType()),
        T.StructField("squawk", T.StringType()),
        T.StructField("callsign", T.StringType()),
        T.StructField("contacts", T.LongType()),
    ]
)
_BUCKET = T.StructField("bucket", T.IntegerType())
CONTACTS = T.StructType(
    [f for f in ALERTS.fields if f.name in ("icao24", "last_contact", "squawk", "callsign")]
    + [T.StructField("feed_file", T.StringType()), T.StructField("feed_pos", T.IntegerType()), _BUCKET]
)


def _bucket() -> Column:
    return F.pmod(F.xxhash64("icao24"), F.lit(BUCKETS)).cast("int").alias("bucket")


def emergency_episodes(contacts: DataFrame) -> DataFrame:
    """One row per episode in `contacts`, which hold each aircraft and second once; a NULL squawk is no contact.

    callsign is that of the latest contact with one.
    """
    named = F.when(F.col("callsign") != "", F.struct("last_contact", "callsign"))
    measures = {
        "first_contact": (F.min("last_contact"), F.min),
        "last_contact": (F.max("last_contact"), F.max),
        "_named": (F.max(named), F.max),
        "contacts": (F.count(F.lit(1)), F.sum),
    }
    runs = contact_runs(contacts.where(F.col("squawk").isNotNull()), "icao24", measures, same=["squawk"])
    return runs.where(F.col("squawk").isin(*EMERGENCIES)).withColumn("callsign", F.col("_named.callsign")).select(*ALERTS.names)


def _stored_alerts(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(T.StructType([*ALERTS.fields, _BUCKET])).parquet(f"{store}/alerts")


def read_alerts(spark: SparkSession, store: str) -> DataFrame:
    """The current alerts: one row per aircraft and episode."""
    return _stored_alerts(spark, store).where(F.col("first_contact").isNotNull()).select(*ALERTS.names)


def update_alerts(batch: DataFrame, store: str) -> None:
    """Add a batch of raw vectors to the contacts in `store` and bring the alerts of its aircraft up to date."""
    spark = batch.sparkSession
    contacts = contacts_table(store)
    rows = batch.select(*[c for c in CONTACTS.names if c != "bucket"], _bucket())
    contacts.append(rows)
    stored = _stored_alerts(spark, store)
    alerted = stored.where(F.col("first_contact").isNotNull()).select("icao24").distinct()
    touched = rows.where(F.col("squawk").isin(*EMERGENCIES)).select("icao24", "bucket").unionByName(rows.select("icao24", "bucket").join(alerted, "icao24", "left_semi"))
    touched = touched.distinct().persist()  # bounded by the batch
    try:
        buckets = [r[0] for r in touched.select("bucket").distinct().collect()]
        if not buckets:
            return
        here = F.col("bucket").isin(buckets)
        now = emergency_episodes(contacts.read(spark, here).join(touched.select("icao24"), "icao24", "left_semi")).withColumn("bucket", _bucket())
        others = stored.where(here & F.col("first_contact").isNotNull()).join(touched.select("icao24"), "icao24", "left_anti")
        # a row without an episode for each aircraft, so that a bucket that lost its last alert is replaced too
        none = touched.select("icao24", "bucket", *[F.lit(None).cast(f.dataType).alias(f.name) for f in ALERTS.fields if f.name != "icao24"])
        out = others.unionByName(now).unionByName(none).hint("rebalance", "bucket")
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(f"{store}/alerts")
    finally:
        touched.unpersist()


def contacts_table(store: str) -> KeyedTable:
    """Every contact seen, one per aircraft and second: the last in feed order."""
    return KeyedTable(f"{store}/contacts", CONTACTS, ("icao24", "last_contact"), lambda: [F.col("feed_file"), F.col("feed_pos")], "bucket")


def stream_emergency_alerts(feed: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the alerts in `store` current as `feed` lands; replayed batches leave the same alerts."""
    spark = feed.sparkSession
    schema = T.StructType([*ALERTS.fields, _BUCKET])
    if not exists(spark, f"{store}/alerts", schema):
        empty_frame(spark, schema).write.partitionBy("bucket").parquet(f"{store}/alerts")

    def merge(batch: DataFrame, batch_id: int) -> None:
        update_alerts(batch, store)
        if compaction_due(batch_id):
            contacts_table(store).compact(batch.sparkSession)

    return start_stream(feed.writeStream.foreachBatch(merge), checkpoint, available_now)
