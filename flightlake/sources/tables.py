"""Landed tables: the feed, snapshots, reference lists and sites as Parquet tables in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlake import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def landed_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table `name` (state_vectors, snapshots, airline_list, ...) under `root` with its declared schema."""
    return spark.read.schema(schemas.LANDED_TABLES[name]).parquet(table_path(root, name))


def stream_landed_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Read landed table `name` as a stream of its files, a bounded number per batch; a single-file table is read through a glob."""
    path = table_path(root, name)
    reader = spark.readStream.schema(schemas.LANDED_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A file stream needs a folder or a glob; "[t]" matches the table whether it is one file or a folder of parts.
    return reader.parquet(path[:-1] + "[t]")
