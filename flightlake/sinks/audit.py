"""Audits of the stored vector history against what it should hold, date by date, with repair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake import schemas
from flightlake.session import stage
from flightlake.sinks import store as K


def history_differences(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per date of either history: contact_date and the counts expected, stored, missing, extra and changed.

    Both have one row per aircraft and contact second. A row is changed if any other column differs; NULL equals NULL.
    A row that is stored under a wrong date is extra there and missing where it belongs.
    """
    keys = ["contact_date", *schemas.HISTORY_KEY]
    others = [c for c in schemas.HISTORY_COLUMNS if c not in keys]
    sides = [df.select(*keys, F.struct(*others).alias(name)) for df, name in ((expected, "_expected"), (stored, "_stored"))]
    both = sides[0].join(sides[1], keys, "full")
    due, held = F.col("_expected").isNotNull(), F.col("_stored").isNotNull()
    return both.groupBy("contact_date").agg(
        F.count_if(due).alias("expected"),
        F.count_if(held).alias("stored"),
        F.count_if(due & ~held).alias("missing"),
        F.count_if(held & ~due).alias("extra"),
        F.count_if(due & held & ~F.col("_expected").eqNullSafe(F.col("_stored"))).alias("changed"),
    )


def audit_history(expected: DataFrame, root: str) -> DataFrame:
    """The differences between the history of the store at `root` and `expected`, as found; dates that differ are then replaced.

    `expected` holds whole history rows, one per key. Other dates are not written. A second audit finds no difference.
    """
    spark = expected.sparkSession
    expected = stage(expected, "expected_history")
    found = stage(history_differences(expected, K.read_history(spark, root)), "history_differences")
    # one value per date, so this stays small however long the history is
    dates = sorted(r[0] for r in found.where("missing + extra + changed > 0").select("contact_date").collect())
    if dates:
        K.replace_dates(stage(expected.where(F.col("contact_date").isin(dates)), "repaired_dates"), root, dates)
    return found
