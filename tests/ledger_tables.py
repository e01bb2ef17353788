"""Where the test tables lie, and results as comparable rows."""

from __future__ import annotations

import decimal
import os
from pathlib import Path

import duckdb
from pyspark.sql import Row

DATA_DIR = Path(os.environ["TEST_DATA_DIR"])
SMALL = DATA_DIR / "sf0.001"
ODD = DATA_DIR / "odd"


def duck(folder: Path) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` (a file or a folder of parts) as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(folder.glob("*.parquet")):
        source = f"{f}/*.parquet" if f.is_dir() else str(f)
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{source}')")
    return con


def _plain(v):
    if isinstance(v, Row):
        return {k: _plain(x) for k, x in v.asDict().items()}
    if isinstance(v, dict):
        return tuple(sorted((k, _plain(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def canonical(rows) -> list[tuple]:
    """Rows as comparable tuples (structs as sorted pairs, decimals normalised), in a fixed order."""
    out = [tuple(_plain(_plain(x)) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return canonical(tuple(r) for r in df.collect())


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    return [d[0] for d in res.description], canonical(res.fetchall())
