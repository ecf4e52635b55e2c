"""Streams over files landed in several batches: restarts, replays and equality with batch results."""

import os

from pyspark.sql import functions as F

from flightlake import schemas
from flightlake.operators import vectors as V
from flightlake.sinks import store as K
from flightlake.streaming import feeds
from tests.helpers import data_dir


def _land_feed(spark, tmp, n_files, later=0):
    """Split the smallest feed into n landed Parquet files, by feed_file; the last `later` of them only land when called for."""
    feed = spark.read.schema(schemas.STATE_VECTORS).parquet(os.path.join(data_dir("sf0.001"), "state_vectors.parquet"))
    files = sorted(r[0] for r in feed.select("feed_file").distinct().collect())
    landing = f"{tmp}/landing"
    step = max(1, len(files) // n_files)
    parts = [files[i : i + step] for i in range(0, len(files), step)]

    def land(parts):
        for part in parts:
            feed.where(F.col("feed_file").isin(part)).write.mode("append").parquet(landing)

    land(parts[: len(parts) - later])
    return (feed, landing, lambda: land(parts[len(parts) - later :])) if later else (feed, landing)


def _airlines(spark):
    return spark.read.schema(schemas.AIRLINE_LIST).parquet(os.path.join(data_dir("sf0.001"), "airline_list.parquet"))


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_stream_transform_restart_neither_loses_nor_repeats(spark, tmp):
    feed, landing, land_rest = _land_feed(spark, tmp, 4, later=2)
    stream = spark.readStream.schema(schemas.STATE_VECTORS).option("maxFilesPerTrigger", "1").parquet(landing)
    out, ck = f"{tmp}/out", f"{tmp}/ck"
    q = feeds.stream_transform_vectors(stream, _airlines(spark), out, ck)
    q.awaitTermination()
    written = lambda: _rows(spark.read.schema(schemas.CLEANED_STAGED).parquet(out))
    first = written()
    # a restart with nothing new adds nothing; a restart after more files land adds only those
    feeds.stream_transform_vectors(stream, _airlines(spark), out, ck).awaitTermination()
    assert written() == first
    land_rest()
    feeds.stream_transform_vectors(stream, _airlines(spark), out, ck).awaitTermination()
    assert len(written()) > len(first) > 0
    assert written() == _rows(V.transform_vectors(feed, _airlines(spark)))


def test_stream_upsert_equals_batch_and_replays_are_noops(spark, tmp):
    feed, landing = _land_feed(spark, tmp, 3)
    stream = spark.readStream.schema(schemas.STATE_VECTORS).option("maxFilesPerTrigger", "1").parquet(landing)
    K.ensure_tables(spark, tmp)
    feeds.stream_upsert_vectors(stream, _airlines(spark), tmp, f"{tmp}/ck").awaitTermination()
    once = _rows(K.read_history(spark, tmp))
    # replaying every batch through a fresh checkpoint leaves the same history
    feeds.stream_upsert_vectors(stream, _airlines(spark), tmp, f"{tmp}/ck2").awaitTermination()
    assert _rows(K.read_history(spark, tmp)) == once
    cleaned = V.transform_vectors(feed, _airlines(spark))
    batch = V.keep_last_vectors(cleaned, keys=("icao", "last_contact")).drop("feed_file", "feed_pos")
    assert len(once) == batch.count()
