"""Tab-separated reference files: header binding, exact text, last line wins, file order."""

import os

import pytest

from flightlake.sources import reference as SR


def _write(path, lines, crlf=True, final_newline=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    sep = "\r\n" if crlf else "\n"
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(sep.join(lines) + (sep if final_newline else ""))


def test_airlines_bind_by_header_and_keep_text(spark, tmp):
    # invented airline lines: reordered header, repeated id, 'NA', empty id, padding, U+FFFD
    _write(f"{tmp}/a/airlines.dat", [
        "airline-name\tairline-id",
        "Zephyr Lines\t7Z",
        "Nord Air\tNA",
        " Padded \tPD",
        "First\tSK",
        "Caf� Air\tCF",
        "\tEM",
        "Nameless id\t",
        "Second\tSK",
    ])
    got = {r.id: r.name for r in SR.read_airlines(spark, f"{tmp}/a").collect()}
    assert got == {"7Z": "Zephyr Lines", "NA": "Nord Air", "PD": " Padded ", "SK": "Second", "CF": "Caf� Air", "EM": "", "": "Nameless id"}


def test_equipment_ids_stay_text(spark, tmp):
    _write(f"{tmp}/e/equipment.dat", ["equipment-id\tequipment-name", "100\tFokker", "073\tBoeing", "100\tFokker 100"], final_newline=True)
    got = {r.id: r.name for r in SR.read_equipment(spark, f"{tmp}/e").collect()}
    assert got == {"100": "Fokker 100", "073": "Boeing"}


def test_airports_last_line_over_files_and_untrimmed(spark, tmp):
    _write(f"{tmp}/p/a.dat", ["airport-id\tlatitude\tlongitude\tairport-name", "AAA\t-12.25\t61.5\t" + "Quiet Field".ljust(40), "BBB\t\\N\tn/a\tB"])
    _write(f"{tmp}/p/b.dat", ["airport-name\tairport-id\tlatitude\tlongitude", "Second A\tAAA\t 1.5 \t2"])
    got = {r.id: (r.name, r.latitude, r.longitude) for r in SR.read_airports(spark, f"{tmp}/p").collect()}
    assert got == {"AAA": ("Second A", " 1.5 ", "2"), "BBB": ("B", "\\N", "n/a")}


def test_routes_keep_duplicates_in_file_order(spark, tmp):
    _write(f"{tmp}/r/a.dat", ["to\tfrom\tairline\tstops\tcodeshare\tequipment", "CIZ\tMAO\tC7\t0\t\tEMB", "CIZ\tMAO\tC7\t0\t\tEMB", "X\tY\t\\N\t\tY\t"])
    _write(f"{tmp}/r/b.dat", ["airline\tfrom\tto\tcodeshare\tstops\tequipment", "ZZ\tP1\tP2\t\t1\t738 320"], crlf=False)
    got = [tuple(r) for r in SR.read_routes(spark, f"{tmp}/r").orderBy("seq").collect()]
    assert got == [
        (1, "C7", "MAO", "CIZ", "", "0", "EMB"),
        (2, "C7", "MAO", "CIZ", "", "0", "EMB"),
        (3, "\\N", "Y", "X", "Y", "", ""),
        (4, "ZZ", "P1", "P2", "", "1", "738 320"),
    ]


def test_route_numbering_is_dense_over_many_splits(spark, tmp):
    lines = ["airline\tfrom\tto\tcodeshare\tstops\tequipment"] + [f"A{i % 7}\tF{i}\tT{i}\t\t0\tE" for i in range(3000)]
    _write(f"{tmp}/big/routes.dat", lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        got = [(r.seq, r["from"]) for r in SR.read_routes(spark, f"{tmp}/big").orderBy("seq").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [(i + 1, f"F{i}") for i in range(3000)]


def test_missing_header_column_fails(spark, tmp):
    _write(f"{tmp}/m/airlines.dat", ["airline-id\tname", "AA\tAmerican"])
    with pytest.raises(ValueError):
        SR.read_airlines(spark, f"{tmp}/m")
