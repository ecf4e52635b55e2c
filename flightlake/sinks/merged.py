"""Tables merged by key without rewriting them: batches are appended, resolved on read and compacted on a schedule.

A keyed table is a plain Parquet folder with one partition column that derives from the key. A merge only appends its
batch, so one late row costs one small file however large its partition is. Of all arrivals of a key the greatest in the
arrival order counts, which makes merges idempotent and free of order: a batch that is merged twice changes nothing.

Appended rows are marked as such. Readers resolve only partitions that hold any; all others are read as they lie,
without a shuffle. Compaction rewrites a partition with one row per key once what was appended is a fair share of it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake.operators.ordering import keep_last

#: True for rows of a compacted partition, which hold each key once.
MERGED = "merged"
#: Appended rows for each compacted row of a partition, from which compaction rewrites it.
COMPACT_SHARE = 0.1
#: Micro-batches of a stream between two compactions.
COMPACT_EVERY = 24


@dataclass(frozen=True)
class KeyedTable:
    """A table at `path` with one row per `keys`: the greatest by `order`. One writer at a time."""

    path: str
    schema: T.StructType
    keys: tuple[str, ...]
    order: Callable[[], list[Column]]
    partition: str

    def arrivals(self, spark: SparkSession) -> DataFrame:
        """The rows as they lie: each key's stored row and whatever was appended since, marked by `MERGED`."""
        return spark.read.schema(T.StructType([*self.schema.fields, T.StructField(MERGED, T.BooleanType())])).parquet(self.path)

    def _write(self, rows: DataFrame, merged: bool, mode: str) -> None:
        # few files for each partition value, and several where it is large
        marked = rows.select(*self.schema.names, F.lit(merged).alias(MERGED)).hint("rebalance", self.partition)
        marked.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(self.partition).parquet(self.path)

    def _empty(self, spark: SparkSession) -> bool:
        try:
            return self.arrivals(spark).isEmpty()
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":
                return True
            raise

    def append(self, batch: DataFrame, settle: bool = False) -> None:
        """Merge a batch: its last arrival of each key is appended.

        With `settle`, the first rows of an empty table count as compacted, since they hold each key once.
        """
        first = settle and self._empty(batch.sparkSession)
        self._write(keep_last(batch.select(*self.schema.names), self.keys, self.order()), first, "append")

    def replace(self, rows: DataFrame) -> None:
        """Put `rows`, one per key, in the place of the partitions they belong to; other partitions stay."""
        self._write(rows, True, "overwrite")

    def read(self, spark: SparkSession, only: Column | None = None) -> DataFrame:
        """One row per key. `only`, a condition on key columns or the partition, also limits which partitions are looked at."""
        stored = self.arrivals(spark)
        if only is not None:
            stored = stored.where(only)
        appended = F.col(MERGED).isNull() | ~F.col(MERGED)
        waiting = [r[0] for r in stored.where(appended).select(self.partition).distinct().collect()]
        stored = stored.select(*self.schema.names)
        if not waiting:
            return stored
        chosen = F.col(self.partition).isin(waiting)
        return stored.where(~chosen).unionByName(keep_last(stored.where(chosen), self.keys, self.order()))

    def compact(self, spark: SparkSession, share: float = COMPACT_SHARE) -> list:
        """Rewrite the partitions whose appended rows are at least `share` of their compacted ones; returns their values."""
        held = F.coalesce(MERGED, F.lit(False))
        counts = self.arrivals(spark).groupBy(self.partition).agg(F.count_if(held).alias("held"), F.count_if(~held).alias("new"))
        due = sorted(r[0] for r in counts.where((F.col("new") > 0) & (F.col("new") >= share * F.col("held"))).collect())
        if due:
            self.replace(self.read(spark, F.col(self.partition).isin(due)))
        return due
