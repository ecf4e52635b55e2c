"""Order-dependent helpers: keep the last arrival per key, and number rows 1..N.

DataFrames are unordered, so "last" and "first" always refer to explicit order
columns (a file path and a position inside it, or a line number).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlake.session import stage


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One whole row per key: the row with the greatest `order` values.

    Written as row_number() == 1 over the key, which Spark plans with a partial
    WindowGroupLimit before the shuffle: every map task keeps only its latest
    row per key, so a key that holds a large share of all rows arrives at its
    reducer as at most one row per map task, never whole. Rows tying on `order`
    must be identical (copies), so ties are harmless.
    """
    latest_first = Window.partitionBy(*keys).orderBy(*[(F.col(c) if isinstance(c, str) else c).desc() for c in order])
    return df.withColumn("_rank", F.row_number().over(latest_first)).where(F.col("_rank") == 1).drop("_rank")


def sequence_rows(df: DataFrame, order: Sequence[str | Column], name: str = "seq") -> DataFrame:
    """Add `name` numbering rows 1..N without gaps in `order`, without a single-task window.

    Rows are range-partitioned and sorted on `order`, each row gets its partition
    id and a position inside the partition, and the staged result is joined
    to the running total of the (few) per-partition counts. Ties keep an
    arbitrary but fixed order, which suits copies of the same line.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = stage(
        df.repartitionByRange(*cols)
        .sortWithinPartitions(*cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id()),
        "sequence",
    )
    per_part = ranged.groupBy("_part").agg(F.min("_row").alias("_row0"), F.count(F.lit(1)).alias("_n"))
    offsets = per_part.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    return (
        ranged.join(offsets, "_part")
        .withColumn(name, (F.col("_offset") + F.col("_row") - F.col("_row0") + 1).cast("bigint"))
        .drop("_part", "_row", "_row0", "_n", "_offset")
    )
