"""Audit and repair of a stored history, on rows made up here."""

import datetime as dt

from pyspark.sql import functions as F

from flightlake import schemas
from flightlake.sinks import store as K
from flightlake.sinks.audit import audit_history

DAY = 19787  # 2024-03-05, in days since 1970


def _rows(spark, rows):
    """rows: (icao, day, callsign)."""
    df = spark.createDataFrame([(i, (DAY + d) * 86400 + 5, c) for i, d, c in rows], "icao string, last_contact long, callsign string")
    given = {"contact_date": F.to_date(F.timestamp_seconds("last_contact")), "src_file": F.lit("f"), "src_pos": F.lit(1)}
    return df.select(*[F.col(f.name) if f.name in df.columns else given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.HISTORY])


def test_audit_counts_and_repairs_only_what_differs(spark, tmp):
    K.ensure_tables(spark, tmp)
    K.history_table(tmp).append(_rows(spark, [("a", 0, None), ("b", 0, "B"), ("a", 1, "x"), ("c", 1, "C"), ("?a", 2, "A"), ("z", 4, "Z")]))
    expected = _rows(spark, [("a", 0, None), ("b", 0, "B"), ("a", 1, None), ("A", 1, "y"), ("a", 2, "A"), ("n", 3, "N")])
    files = {f for f in K.history_table(tmp).arrivals(spark).where(F.col("contact_date") == dt.date(2024, 3, 5)).inputFiles() if "2024-03-05" in f}
    got = {(r.contact_date - dt.date(2024, 3, 5)).days: tuple(r)[1:] for r in audit_history(expected, tmp).collect()}
    assert got == {0: (2, 2, 0, 0, 0), 1: (2, 2, 1, 1, 1), 2: (1, 1, 1, 1, 0), 3: (1, 0, 1, 0, 0), 4: (0, 1, 0, 1, 0)}
    again = audit_history(expected, tmp).collect()
    assert len(again) == 4 and all(r.missing + r.extra + r.changed == 0 for r in again)
    # the date without differences was not written again
    assert files and files <= set(K.history_table(tmp).arrivals(spark).inputFiles())
