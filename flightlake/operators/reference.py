"""Quality and cross checks over the reference lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def airline_prefix_overlaps(airlines: DataFrame) -> DataFrame:
    """Three-character codes whose first two characters are also a code: the pairs behind prefix mislabels.

    `airlines` is resolved (id, name), one row per id.
    """
    three = airlines.where(F.length("id") == 3).select(F.col("id").alias("code3"), F.col("name").alias("name3"))
    two = airlines.where(F.length("id") == 2).select(F.col("id").alias("code2"), F.col("name").alias("name2"))
    return three.join(two, F.substring(F.col("code3"), 1, 2) == F.col("code2")).select("code3", "name3", "code2", "name2")


def route_airport_check(routes: DataFrame, airline_ids: DataFrame, airport_ids: DataFrame) -> DataFrame:
    """Route lines naming an airline or airport absent from the lists; exact comparison.

    `routes` has seq, airline, from, to; `airline_ids` and `airport_ids` have one
    column `id` each (duplicates allowed).
    """
    known_airline = airline_ids.select(F.col("id").alias("_al")).distinct().withColumn("_al_known", F.lit(True))
    known_airport = airport_ids.select(F.col("id").alias("_ap")).distinct()
    from_known = known_airport.select(F.col("_ap").alias("_fr"), F.lit(True).alias("_fr_known"))
    to_known = known_airport.select(F.col("_ap").alias("_to"), F.lit(True).alias("_to_known"))
    checked = (
        routes.join(known_airline, F.col("airline") == F.col("_al"), "left")
        .join(from_known, F.col("from") == F.col("_fr"), "left")
        .join(to_known, F.col("to") == F.col("_to"), "left")
        .select(
            "seq",
            "airline",
            F.col("from").alias("from_airport"),
            F.col("to").alias("to_airport"),
            F.col("_al_known").isNull().alias("unknown_airline"),
            F.col("_fr_known").isNull().alias("unknown_from"),
            F.col("_to_known").isNull().alias("unknown_to"),
        )
    )
    return checked.where(F.col("unknown_airline") | F.col("unknown_from") | F.col("unknown_to"))
