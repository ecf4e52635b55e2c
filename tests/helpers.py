"""Shared test helpers: compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

LANDED = ["state_vectors", "track_vectors", "snapshots", "airline_list", "equipment_list", "airport_list", "route_list", "sites"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=cols, dtype=object)


def _norm(v, digits: int):
    if v is None:
        return "None"
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, digits)
        return repr(0.0 if r == 0 else r)
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return "[" + ",".join(_norm(x, digits) for x in seq) + "]"
    if isinstance(v, dt.datetime):
        return (v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v).isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, int):
        return str(v)
    try:
        if pd.isna(v):
            return "None"
    except (TypeError, ValueError):
        pass
    return str(v)


def normalized_rows(df: pd.DataFrame, digits: int = 6) -> list[tuple]:
    rows = [tuple(_norm(v, digits) for v in rec) for rec in df.itertuples(index=False, name=None)]
    return sorted(rows)


def spark_rows(sdf) -> pd.DataFrame:
    rows = sdf.collect()
    return pd.DataFrame([[r[c] for c in sdf.columns] for r in rows], columns=sdf.columns, dtype=object)


def compare(sdf, sql: str, tables_dir: str, digits: int = 6) -> tuple[bool, str]:
    """Equal multisets of rows (doubles rounded to `digits`), columns by position and name."""
    got = spark_rows(sdf)
    want = duckdb_result(sql, tables_dir)
    if list(got.columns) != list(want.columns):
        return False, f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    g, w = normalized_rows(got, digits), normalized_rows(want, digits)
    if g == w:
        return True, f"{len(g)} rows equal"
    gs, ws = pd.Series(g).value_counts(), pd.Series(w).value_counts()
    only_g = (gs.sub(ws, fill_value=0)).loc[lambda s: s > 0]
    only_w = (ws.sub(gs, fill_value=0)).loc[lambda s: s > 0]
    return False, f"spark {len(g)} rows, sql {len(w)} rows; only spark {int(only_g.sum())} e.g. {list(only_g.index[:2])}; only sql {int(only_w.sum())} e.g. {list(only_w.index[:2])}"
