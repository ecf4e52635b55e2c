"""Reference lists: tab-separated airline, equipment, airport and route files.

Files have a header row and every value is text. Columns are bound by header
name, never by position, values are never trimmed, and an empty field is the
empty string. Each row carries its place in the input (file path, split start,
row inside the split) so that "the last line wins" and "number routes in file
order" have a meaning on an unordered DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake import schemas
from flightlake.operators.ordering import keep_last, sequence_rows
from flightlake.session import stage

INPUT_ORDER = ["_file", "_block", "_row"]


def read_tsv(spark: SparkSession, path: str, header: list[str]) -> DataFrame:
    """Read tab-separated files under `path` by header name, all values text, in input order.

    Lines are split at tabs and nothing else, so quotes and blanks stay as written
    and a line of empty fields is a row. Files may order their columns differently:
    each binds by its own header, the first line of the file. The lines are read
    and staged once, and each meets its file's header in a join. Returns the
    `header` columns plus _file, _block, _row (input order); a missing last field is
    the empty string. A file lacking one of the header names fails.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        "value",
    )
    lines = stage(lines, "lines")
    first = lines.where(F.col("_block") == 0).groupBy("_file").agg(F.min(F.struct("_row", "value")).alias("_h"))
    names = F.split(F.col("_h.value"), "\t")
    heads = first.select("_file", F.col("_h._row").alias("_first"), F.array(*[F.array_position(names, h).cast("int") for h in header]).alias("_at"), names.alias("_names"))
    lacking = heads.where(F.array_contains("_at", 0)).first()
    if lacking:
        raise ValueError(f"{lacking['_file']}: the header lacks a name of {header}; found {lacking['_names']}")
    rows = lines.join(heads, "_file").where(F.col("_row") != F.col("_first")).withColumn("_v", F.split("value", "\t", -1))
    fields = [F.coalesce(F.get("_v", F.get("_at", k) - 1), F.lit("")).alias(h) for k, h in enumerate(header)]
    return rows.select(*fields, *INPUT_ORDER)


def _last_per_id(df: DataFrame, id_col: str, order: list[str]) -> DataFrame:
    return keep_last(df, [id_col], order).drop(*order)


def read_airlines(spark: SparkSession, path: str) -> DataFrame:
    """Airline file to (id, name), one row per id, the last line of a repeated id winning."""
    df = read_tsv(spark, path, schemas.AIRLINE_HEADER).select(
        F.col("airline-id").alias("id"), F.col("airline-name").alias("name"), *INPUT_ORDER
    )
    return _last_per_id(df, "id", INPUT_ORDER)


def read_equipment(spark: SparkSession, path: str) -> DataFrame:
    """Equipment file to (id, name), one row per id, the last line winning; ids stay text."""
    df = read_tsv(spark, path, schemas.EQUIPMENT_HEADER).select(
        F.col("equipment-id").alias("id"), F.col("equipment-name").alias("name"), *INPUT_ORDER
    )
    return _last_per_id(df, "id", INPUT_ORDER)


def read_airports(spark: SparkSession, path: str) -> DataFrame:
    """Airport files to (id, name, latitude, longitude) as untrimmed text, the last line winning."""
    df = read_tsv(spark, path, schemas.AIRPORT_HEADER).select(
        F.col("airport-id").alias("id"), F.col("airport-name").alias("name"), "latitude", "longitude", *INPUT_ORDER
    )
    return _last_per_id(df, "id", INPUT_ORDER)


def read_routes(spark: SparkSession, path: str) -> DataFrame:
    """Route files as written: one row per line, seq 1..N in file order, duplicates kept."""
    df = read_tsv(spark, path, schemas.ROUTE_HEADER)
    return sequence_rows(df, INPUT_ORDER).select("seq", *schemas.ROUTE_HEADER)


@dataclass(frozen=True)
class ReferenceData:
    """The reference bundle a run loads: routes, airlines, airports (not equipment)."""

    routes: DataFrame
    airlines: DataFrame
    airports: DataFrame


def read_reference_data(spark: SparkSession, airlines_path: str, airports_path: str, routes_path: str) -> ReferenceData:
    """Read the three lists of the bundle from their files."""
    return ReferenceData(
        routes=read_routes(spark, routes_path),
        airlines=read_airlines(spark, airlines_path),
        airports=read_airports(spark, airports_path),
    )


def bundle_rows(bundle: ReferenceData) -> DataFrame:
    """The bundle as one tagged row set (kind 'airline', 'airport' or 'route')."""
    s = "string"
    airline = bundle.airlines.select(
        F.lit("airline").alias("kind"), "id", F.lit(None).cast("bigint").alias("seq"), "name",
        *[F.lit(None).cast(s).alias(c) for c in ["latitude", "longitude", "airline", "source", "destination", "codeshare", "stops", "equipment"]],
    )
    airport = bundle.airports.select(
        F.lit("airport").alias("kind"), "id", F.lit(None).cast("bigint").alias("seq"), "name", "latitude", "longitude",
        *[F.lit(None).cast(s).alias(c) for c in ["airline", "source", "destination", "codeshare", "stops", "equipment"]],
    )
    route = bundle.routes.select(
        F.lit("route").alias("kind"), F.lit(None).cast(s).alias("id"), "seq",
        *[F.lit(None).cast(s).alias(c) for c in ["name", "latitude", "longitude"]],
        "airline", F.col("from").alias("source"), F.col("to").alias("destination"), "codeshare", "stops", "equipment",
    )
    return airline.unionByName(airport).unionByName(route)


# Landed lists: the same files already loaded as rows with file_name and line_no.

def resolve_airline_list(airline_list: DataFrame) -> DataFrame:
    """Landed airline rows to (id, name), the greatest (file_name, line_no) per id winning."""
    df = airline_list.select(F.col("airline_id").alias("id"), F.col("airline_name").alias("name"), "file_name", "line_no")
    return _last_per_id(df, "id", ["file_name", "line_no"])


def resolve_equipment_list(equipment_list: DataFrame) -> DataFrame:
    """Landed equipment rows to (id, name), the greatest (file_name, line_no) per id winning."""
    df = equipment_list.select(F.col("equipment_id").alias("id"), F.col("equipment_name").alias("name"), "file_name", "line_no")
    return _last_per_id(df, "id", ["file_name", "line_no"])


def resolve_airport_rows(airport_list: DataFrame) -> DataFrame:
    """Landed airport rows to (id, name, latitude, longitude) text, the last line per id winning."""
    df = airport_list.select(F.col("airport_id").alias("id"), F.col("airport_name").alias("name"), "latitude", "longitude", "file_name", "line_no")
    return _last_per_id(df, "id", ["file_name", "line_no"])


def sequence_route_list(route_list: DataFrame) -> DataFrame:
    """Landed route rows with seq 1..N in (file_name, line_no) order, header names restored."""
    df = route_list.select(
        "airline", F.col("from_airport").alias("from"), F.col("to_airport").alias("to"), "codeshare", "stops", "equipment", "file_name", "line_no"
    )
    return sequence_rows(df, ["file_name", "line_no"]).select("seq", *schemas.ROUTE_HEADER)


def landed_reference_data(route_list: DataFrame, airline_list: DataFrame, airport_list: DataFrame) -> ReferenceData:
    """The reference bundle from landed list tables."""
    return ReferenceData(
        routes=sequence_route_list(route_list),
        airlines=resolve_airline_list(airline_list),
        airports=resolve_airport_rows(airport_list),
    )
