"""How long aircraft in the air take to land, learned from past flights.

Aircraft tend to repeat their flights, so the best guide is how long the same aircraft took to land when it had been in
the air for as long. The model is a table of typical times per aircraft and time in the air, with wider groups for what
has not been seen before. It is one grouped aggregation, and an estimate is a lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Width of a class of time in the air, in seconds.
STEP_S = 600


def with_landings(contacts: DataFrame) -> DataFrame:
    """Airborne contacts as icao24, last_contact, aloft (class of the time since the last contact on the ground) and landed.

    `contacts` has one row per (icao24, last_contact) and on_ground. `landed` is the second of the next contact on the
    ground. Both are NULL where there is none. Windows see one aircraft's hour, or one row per hour of an aircraft.
    """
    t = F.col("last_contact")
    rows = contacts.select("icao24", "last_contact", "on_ground", F.floor(t / 3600).alias("_hour"), F.when(F.col("on_ground"), t).alias("_ground"))
    by_hour = Window.partitionBy("icao24").orderBy("_hour")
    hours = rows.groupBy("icao24", "_hour").agg(F.min("_ground").alias("_first"), F.max("_ground").alias("_last"))
    hours = hours.select(
        "icao24",
        "_hour",
        F.max("_last").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.min("_first").over(by_hour.rowsBetween(1, Window.unboundedFollowing)).alias("_after"),
    )
    in_hour = Window.partitionBy("icao24", "_hour").orderBy("last_contact")
    left = F.coalesce(F.max("_ground").over(in_hour.rowsBetween(Window.unboundedPreceding, -1)), "_before")
    landed = F.coalesce(F.min("_ground").over(in_hour.rowsBetween(1, Window.unboundedFollowing)), "_after")
    found = rows.join(hours, ["icao24", "_hour"]).select("icao24", "last_contact", "on_ground", F.floor((t - left) / STEP_S).alias("aloft"), landed.alias("landed"))
    return found.where("not on_ground").drop("on_ground")


def learn_landings(airborne: DataFrame, cut: int) -> DataFrame:
    """The model: icao24, aloft, known_by and seconds, the median time to land, from contacts that landed before `cut`.

    `known_by` tells what a row is for: 0 one aircraft and time in the air, 1 one aircraft, 2 one time in the air, 3 all.
    """
    past = airborne.where(F.col("landed") < cut).withColumn("_seconds", F.col("landed") - F.col("last_contact"))
    # an approximate median is merged from bounded summaries, so that no group is gathered whole
    model = past.cube("icao24", "aloft").agg(F.grouping_id().cast("int").alias("known_by"), F.percentile_approx("_seconds", 0.5).cast("double").alias("seconds"))
    return model.where("known_by in (1, 3) or aloft is not null")


def _median(model: DataFrame) -> Column:
    """The median over all that landed, NULL if nothing did."""
    overall = model.where("known_by = 3").select("seconds").first()
    return F.lit(overall[0] if overall else None).cast("double")


def estimate_landings(airborne: DataFrame, model: DataFrame, cut: int) -> DataFrame:
    """icao24, last_contact, seconds_to_landing and landed for every airborne contact from `cut` on.

    The estimate comes from the narrowest group that the model knows. It is NULL only if the model is empty.
    """
    out = airborne.where(F.col("last_contact") >= cut)
    for level, keys in enumerate((["icao24", "aloft"], ["icao24"], ["aloft"])):
        out = out.join(model.where(F.col("known_by") == level).select(*keys, F.col("seconds").alias(f"_s{level}")), keys, "left")
    return out.select("icao24", "last_contact", F.coalesce("_s0", "_s1", "_s2", _median(model)).alias("seconds_to_landing"), "landed")


def landing_errors(estimates: DataFrame, model: DataFrame) -> DataFrame:
    """One row: contacts that did land, and the mean absolute error of the estimates and of always saying the median."""
    took = F.col("landed") - F.col("last_contact")
    return estimates.where("landed is not null").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.avg(F.abs(took - F.col("seconds_to_landing"))).alias("mean_error_s"),
        F.avg(F.abs(took - _median(model))).alias("median_error_s"),
    )
