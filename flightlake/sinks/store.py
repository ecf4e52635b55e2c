"""The stored tables of a run and the ways they are written.

A store is a folder with five Parquet tables: aircraft_vector (the vector
history, partitioned by UTC contact date), airline, equipment, airport and
route. Dimension tables are replaced in full; the history is merged by key:
batches are appended, resolved on read and compacted on a schedule.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake import schemas
from flightlake.functions import parse_decimal_text, parse_integer_text, utc_date
from flightlake.session import stage
from flightlake.sinks.merged import COMPACT_SHARE, MERGED, KeyedTable

TABLES: dict[str, T.StructType] = {
    "aircraft_vector": schemas.HISTORY,
    "airline": schemas.AIRLINE,
    "equipment": schemas.EQUIPMENT,
    "airport": schemas.AIRPORT,
    "route": schemas.ROUTE,
}
PARTITIONS = {"aircraft_vector": ["contact_date"]}


def arrival_order() -> list[Column]:
    """Order of stored rows by arrival, whatever the source: the time in the landed path, then path and position.

    Landed files of every source carry their time as YYYYMMDDTHHMMSSZ; a path without one is earlier than any other.
    """
    time = F.regexp_extract("src_file", r"([0-9]{8}T[0-9]{6}Z)", 1)
    return [F.coalesce(time, F.lit("")), F.col("src_file"), F.col("src_pos")]


class LoadCheckError(ValueError):
    """An input failed its check, so the table it would replace was left as it was."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def exists(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    try:
        spark.read.schema(schema).parquet(path)
        return True
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return False
        raise


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty DataFrame of `schema`, built in the JVM (no Python rows to serialize)."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def history_table(root: str) -> KeyedTable:
    """The vector history of a store: one row per aircraft and contact second, the latest arrival."""
    return KeyedTable(table_path(root, "aircraft_vector"), schemas.HISTORY, tuple(schemas.HISTORY_KEY), arrival_order, "contact_date")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table read back with its declared schema."""
    if name == "aircraft_vector":
        return history_table(root).read(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def ensure_tables(spark: SparkSession, root: str) -> list[str]:
    """Create whichever of the five tables are missing, leaving existing ones intact; returns those created."""
    created = []
    for name, schema in TABLES.items():
        path = table_path(root, name)
        if exists(spark, path, schema):
            continue
        writer = empty_frame(spark, schema).write.mode("errorifexists")
        if name in PARTITIONS:
            writer = writer.partitionBy(*PARTITIONS[name])
        writer.parquet(path)
        created.append(name)
    return created


def overwrite(rows: DataFrame, root: str, name: str) -> None:
    """Replace a stored table by `rows`, whose work is done and staged before any old file goes.

    All partitions are replaced, also where the session prefers dynamic overwrites. Rows of the history must hold each
    key once.
    """
    rows = stage(rows, f"new_{name}")
    if name == "aircraft_vector":
        rows = rows.withColumn(MERGED, F.lit(True))
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if name in PARTITIONS:
        writer = writer.partitionBy(*PARTITIONS[name])
    writer.parquet(table_path(root, name))


def _replace(df: DataFrame, root: str, name: str) -> DataFrame:
    overwrite(df.select(*TABLES[name].names).to(TABLES[name]), root, name)
    return read_table(df.sparkSession, root, name)


def replace_airlines(airlines: DataFrame, root: str) -> DataFrame:
    """Full refresh of `airline` from resolved (id, name) rows; returns the stored table."""
    return _replace(airlines, root, "airline")


def replace_equipment(equipment: DataFrame, root: str) -> DataFrame:
    """Full refresh of `equipment` from resolved (id, name) rows; returns the stored table."""
    return _replace(equipment, root, "equipment")


def airport_rows(airports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Resolved airport text rows to stored rows, and the rows whose coordinates are not numbers."""
    stored = airports.select(
        "id",
        "name",
        parse_decimal_text(F.col("latitude")).alias("latitude"),
        parse_decimal_text(F.col("longitude")).alias("longitude"),
    )
    not_numbers = airports.where(
        (F.trim("latitude") != "") & parse_decimal_text(F.col("latitude")).isNull()
        | (F.trim("longitude") != "") & parse_decimal_text(F.col("longitude")).isNull()
    )
    return stored, not_numbers


def replace_airports(airports: DataFrame, root: str) -> DataFrame:
    """Full refresh of `airport` with numeric coordinates (non-numbers stored as NULL); returns the table."""
    stored, _ = airport_rows(airports)
    return _replace(stored, root, "airport")


def route_rows(routes: DataFrame) -> DataFrame:
    """Sequenced route lines (seq, airline, from, to, codeshare, stops, equipment) to stored route rows."""
    return routes.select(
        F.col("seq").alias("id"),
        "airline",
        F.col("from").alias("source"),
        F.col("to").alias("destination"),
        "codeshare",
        parse_integer_text(F.col("stops")).alias("stops"),
        "equipment",
    )


def check_routes(routes: DataFrame) -> None:
    """Fail when a stops value is neither empty nor an integer."""
    bad = routes.where((F.trim("stops") != "") & parse_integer_text(F.col("stops")).isNull()).limit(1).collect()
    if bad:
        raise LoadCheckError(f"route stops is not an integer: {bad[0]['stops']!r}")


def replace_routes(routes: DataFrame, root: str) -> DataFrame:
    """Check, then fully replace `route`; ids are the input's seq 1..N. Returns the stored table."""
    check_routes(routes)
    return _replace(route_rows(routes), root, "route")


def replace_reference_data(bundle, root: str, counts: bool = True) -> DataFrame | None:
    """Replace route, then airport, then airline, each on its own; equipment is untouched.

    Returns one row per table written with its row count after the load (or
    nothing when `counts` is off).
    """
    spark = bundle.routes.sparkSession
    written = []
    for name, load, rows in (
        ("route", replace_routes, bundle.routes),
        ("airport", replace_airports, bundle.airports),
        ("airline", replace_airlines, bundle.airlines),
    ):
        stored = load(rows, root)
        written.append((name, stored.count() if counts else None))
    return spark.createDataFrame(written, "table_name string, row_count bigint") if counts else None


def check_columns(df: DataFrame, expected: Sequence[str], what: str) -> None:
    """Fail unless `df` has exactly the expected column names (order free)."""
    got, want = list(df.columns), list(expected)
    if sorted(got) != sorted(want):
        missing = [c for c in want if c not in got]
        extra = [c for c in got if c not in want]
        raise LoadCheckError(f"{what}: columns differ from the contract (missing {missing}, extra {extra})")


def stage_dataset(df: DataFrame, schema: T.StructType, path: str) -> DataFrame:
    """Write `df` as Parquet under the declared column contract and read it back with that schema.

    A dataset whose names differ from the contract (missing, extra or renamed
    column) is not written: a missing column is never filled with NULLs.
    """
    check_columns(df, schema.names, f"dataset for {path}")
    df.to(schema).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def history_rows(cleaned: DataFrame, order: Sequence[str] = ("feed_file", "feed_pos")) -> DataFrame:
    """Cleaned, tagged vectors (13 columns plus the two order columns) to stored history rows.

    Fails unless exactly the 13 cleaned columns and the order columns are
    present; rows with a NULL icao or last_contact are rejected.
    """
    check_columns(cleaned, [*schemas.CLEANED_NAMES, *order], "vector batch")
    return (
        cleaned.where(F.col("icao").isNotNull() & F.col("last_contact").isNotNull())
        .withColumn("contact_date", utc_date(F.col("last_contact")))
        .withColumnsRenamed({order[0]: "src_file", order[1]: "src_pos"})
        .withColumn("src_file", F.col("src_file").cast("string"))
        .withColumn("src_pos", F.col("src_pos").cast("int"))
    )


def upsert_vectors(cleaned: DataFrame, root: str, order: Sequence[str] = ("feed_file", "feed_pos"), settle: bool = False) -> None:
    """Merge cleaned, tagged vectors into the history by (icao, last_contact); the latest arrival of a key counts.

    With `settle`, what an empty history gets first counts as compacted.
    """
    history_table(root).append(history_rows(cleaned, order), settle)


def compact_history(spark: SparkSession, root: str, share: float = COMPACT_SHARE) -> list:
    """Rewrite the dates of the history to which much was appended since they were last compacted; returns them."""
    return history_table(root).compact(spark, share)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored vector history with its 14 public columns."""
    return read_table(spark, root, "aircraft_vector").select(*schemas.HISTORY_COLUMNS)


def replace_dates(rows: DataFrame, root: str, dates: Sequence) -> None:
    """Put `rows` of the history, a staged table, in the place of what is stored for `dates`; a date without rows is emptied."""
    spark = rows.sparkSession
    present = {r[0] for r in rows.select("contact_date").distinct().collect()}
    history_table(root).replace(rows)
    empty_partitions(spark, table_path(root, "aircraft_vector"), schemas.HISTORY, "contact_date", [d for d in dates if d not in present])


def empty_partitions(spark: SparkSession, path: str, schema: T.StructType, partition: str, values: Sequence) -> None:
    """Leave the given date partitions of the table at `path` empty (static partition overwrite).

    Dynamic overwrite only replaces partitions that receive rows, so a partition
    that must end up empty is overwritten through a catalog table defined over
    the same location; dropping that definition afterwards keeps the data.
    """
    if not values:
        return
    name = f"flightlake_partitions_{uuid.uuid4().hex[:12]}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (`{partition}`) LOCATION '{path}'")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in schema.fields if f.name != partition)
        for v in values:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{partition}` = DATE'{v}') SELECT {nothing} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
