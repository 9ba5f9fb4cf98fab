"""Row-set comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "grantscope" / "plans" / "sql"
TABLES = ["keyword_taxonomy", "grant_pages", "grant_events", "project_loads", "all_tag_loads", "funder_tag_loads"]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        con.execute("SET threads = 2")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def normalised(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple("" if x is None else str(x) for x in r))


def compare(spark_df, root: str, name: str) -> tuple[bool, str]:
    sql = (SQL_DIR / f"{name}.sql").read_text()
    cols, expected = duckdb_rows(root, sql)
    got_cols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        return False, f"columns differ: {got_cols} vs {cols}"
    got = normalised([tuple(r) for r in spark_df.collect()])
    exp = normalised(expected)
    if got == exp:
        return True, f"{len(got)} rows"
    gs, es = set(got), set(exp)
    return False, f"{len(got)} vs {len(exp)} rows; only spark {sorted(gs - es, key=str)[:3]}; only sql {sorted(es - gs, key=str)[:3]}"
