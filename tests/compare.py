"""Row comparison between Spark results and DuckDB reference SQL."""

from __future__ import annotations

import datetime
import decimal
import glob
import os

import duckdb


def _norm(value):
    if isinstance(value, float):
        if value != value:
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral() else value
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def same_rows(df, folder: str, sql: str) -> None:
    got = rows_of(df)
    want = duckdb_rows(folder, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
