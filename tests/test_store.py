"""Stored tables: creation, keyed upserts, full replaces, staging and date repair."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake import schemas
from flightlake.sinks import store as K
from flightlake.sinks.merged import MERGED, KeyedTable

DAY = 86400
MAR5 = 1709596800  # 2024-03-05 00:00 UTC


def _cleaned(spark, rows):
    """rows: (feed_file, feed_pos, icao, callsign, last_contact, baro)."""
    full = [(f, p, icao, cs, lc - 1, lc, 1.0, 2.0, baro, False, 3.0, 4.0, None, baro, None) for f, p, icao, cs, lc, baro in rows]
    return spark.createDataFrame(full, schemas.CLEANED_STAGED)


def _history(spark, root):
    return {(r.icao, r.last_contact): (r.callsign, r.baro_altitude, r.contact_date) for r in K.read_history(spark, root).collect()}


def test_ensure_tables_creates_missing_and_keeps_existing(spark, tmp):
    assert sorted(K.ensure_tables(spark, tmp)) == sorted(K.TABLES)
    K.replace_airlines(spark.createDataFrame([("AA", "American")], schemas.AIRLINE), tmp)
    assert K.ensure_tables(spark, tmp) == []
    assert K.read_table(spark, tmp, "airline").count() == 1


def test_upsert_is_idempotent_and_last_arrival_wins(spark, tmp):
    K.ensure_tables(spark, tmp)
    first = _cleaned(spark, [("f1", 0, "a", "A1", MAR5 + 10, 100.0), ("f1", 1, "b", "B1", MAR5 + DAY + 5, 7.0)])
    second = _cleaned(spark, [("f2", 0, "a", None, MAR5 + 10, None), ("f0", 0, "b", "OLD", MAR5 + DAY + 5, 1.0)])
    K.upsert_vectors(first, tmp)
    assert sorted(d for _, _, d in _history(spark, tmp).values()) == [dt.date(2024, 3, 5), dt.date(2024, 3, 6)]
    K.upsert_vectors(second, tmp)
    once = _history(spark, tmp)
    assert once[("a", MAR5 + 10)] == (None, None, dt.date(2024, 3, 5))  # a later NULL overwrites
    assert once[("b", MAR5 + DAY + 5)] == ("B1", 7.0, dt.date(2024, 3, 6))  # an older arrival never wins
    K.upsert_vectors(second, tmp)
    K.upsert_vectors(first, tmp)
    assert _history(spark, tmp) == once


def _files(spark, root):
    """Files of the history by date."""
    out = {}
    for r in spark.read.parquet(K.table_path(root, "aircraft_vector")).select("contact_date", F.input_file_name().alias("f")).distinct().collect():
        out.setdefault(r.contact_date.day, set()).add(r.f)
    return out


def test_a_late_row_leaves_the_files_of_its_date(spark, tmp):
    K.ensure_tables(spark, tmp)
    K.upsert_vectors(_cleaned(spark, [("f1", k, f"a{k}", "A", MAR5 + k, 1.0) for k in range(30)] + [("f1", 99, "a", "A", MAR5 + DAY, 1.0)]), tmp)
    assert K.compact_history(spark, tmp) == [dt.date(2024, 3, 5), dt.date(2024, 3, 6)]
    before = _files(spark, tmp)
    K.upsert_vectors(_cleaned(spark, [("f2", 0, "a3", "LATE", MAR5 + 3, 2.0)]), tmp)
    after = _files(spark, tmp)
    assert after[6] == before[6] and before[5] < after[5]
    assert _history(spark, tmp)["a3", MAR5 + 3] == ("LATE", 2.0, dt.date(2024, 3, 5)) and len(_history(spark, tmp)) == 31


def test_compaction_waits_for_a_share_and_changes_no_row(spark, tmp):
    K.ensure_tables(spark, tmp)
    K.upsert_vectors(_cleaned(spark, [("f1", k, f"a{k}", "A", MAR5 + k, 1.0) for k in range(30)]), tmp)
    K.compact_history(spark, tmp)
    for n in (2, 3):  # 2, then 4 of 30 rows appended
        K.upsert_vectors(_cleaned(spark, [(f"f{n}", k, f"a{k}", f"V{n}", MAR5 + k, None) for k in range(2)]), tmp)
        once = _history(spark, tmp)
        assert K.compact_history(spark, tmp) == [dt.date(2024, 3, 5)] * (n == 3)
        assert _history(spark, tmp) == once and once["a1", MAR5 + 1][0] == f"V{n}"
    assert spark.read.parquet(K.table_path(tmp, "aircraft_vector")).count() == 30
    assert K.compact_history(spark, tmp, share=0) == []


def test_upsert_rejects_null_keys_and_checks_columns(spark, tmp):
    K.ensure_tables(spark, tmp)
    K.upsert_vectors(_cleaned(spark, [("f", 0, None, "X", MAR5, 1.0), ("f", 1, "a", "X", MAR5, 1.0)]), tmp)
    assert list(_history(spark, tmp)) == [("a", MAR5)]
    with pytest.raises(K.LoadCheckError):
        K.upsert_vectors(_cleaned(spark, [("f", 0, "a", "X", MAR5, 1.0)]).drop("airline"), tmp)


def test_replace_routes_checks_before_overwriting(spark, tmp):
    good = spark.createDataFrame([(1, "C7", "MAO", "CIZ", "", "0", "EMB"), (2, "C7", "MAO", "CIZ", "", "", "EMB")], "seq long, airline string, `from` string, `to` string, codeshare string, stops string, equipment string")
    stored = {r.id: r.stops for r in K.replace_routes(good, tmp).collect()}
    assert stored == {1: 0, 2: None}
    bad = spark.createDataFrame([(1, "C7", "MAO", "CIZ", "", "one", "EMB")], good.schema)
    with pytest.raises(K.LoadCheckError):
        K.replace_routes(bad, tmp)
    assert K.read_table(spark, tmp, "route").count() == 2


def test_replace_airports_parses_numbers_and_lists_rejects(spark, tmp):
    rows = spark.createDataFrame([("A", "x", " 1.5 ", "-2"), ("B", "y", "\\N", ""), ("C", "z", "95.0", "n/a")], "id string, name string, latitude string, longitude string")
    stored = {r.id: (r.latitude, r.longitude) for r in K.replace_airports(rows, tmp).collect()}
    assert stored == {"A": (1.5, -2.0), "B": (None, None), "C": (95.0, None)}
    _, rejects = K.airport_rows(rows)
    assert sorted(r.id for r in rejects.collect()) == ["B", "C"]


def test_empty_input_empties_table(spark, tmp):
    K.replace_airlines(spark.createDataFrame([("AA", "American")], schemas.AIRLINE), tmp)
    assert K.replace_airlines(spark.createDataFrame([], schemas.AIRLINE), tmp).count() == 0


def test_stage_dataset_requires_exact_columns(spark, tmp):
    df = _cleaned(spark, [("f", 0, "a", "A", MAR5, 1.0)])
    assert K.stage_dataset(df, schemas.CLEANED_STAGED, f"{tmp}/ok").count() == 1
    with pytest.raises(K.LoadCheckError):
        K.stage_dataset(df.drop("airline"), schemas.CLEANED_STAGED, f"{tmp}/missing")
    with pytest.raises(K.LoadCheckError):
        K.stage_dataset(df.withColumn("extra", F.lit(1)), schemas.CLEANED_STAGED, f"{tmp}/extra")
    assert K.stage_dataset(df.limit(0), schemas.CLEANED_STAGED, f"{tmp}/empty").columns == schemas.CLEANED_STAGED.names


def test_empty_partitions_clears_only_given_dates(spark, tmp):
    K.ensure_tables(spark, tmp)
    K.upsert_vectors(_cleaned(spark, [("f", 0, "a", "A", MAR5, 1.0), ("f", 1, "a", "A", MAR5 + DAY, 1.0)]), tmp)
    K.empty_partitions(spark, K.table_path(tmp, "aircraft_vector"), schemas.HISTORY, "contact_date", [dt.date(2024, 3, 5)])
    assert [d for (_, _, d) in _history(spark, tmp).values()] == [dt.date(2024, 3, 6)]


def test_first_rows_of_an_empty_table_need_no_resolving(spark, tmp):
    schema = T.StructType.fromDDL("k long, day long, src_file string, src_pos int")
    table = KeyedTable(f"{tmp}/keyed", schema, ("k",), K.arrival_order, "day")
    rows = lambda *values: spark.createDataFrame(values, schema)
    table.append(rows((1, 1, "a", 1), (1, 1, "a", 2), (2, 2, "a", 3)), settle=True)
    assert table.arrivals(spark).where(MERGED).count() == 2
    table.append(rows((1, 1, "b", 1)), settle=True)
    assert table.arrivals(spark).where(f"not {MERGED}").count() == 1
    assert sorted(tuple(r) for r in table.read(spark).select("k", "src_file", "src_pos").collect()) == [(1, "b", 1), (2, "a", 3)]
