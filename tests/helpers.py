"""Shared test helpers: DuckDB reference runs and order-insensitive row comparison."""

import math
import os

import duckdb


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if hasattr(value, "asDict"):
        return normalise(tuple(value))
    return value


def rows_of(rows):
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=repr)


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{folder}/{name}'")
    return con.execute(sql).fetchall()


def assert_same_as_sql(df, folder, sql):
    got = rows_of(df.collect())
    want = rows_of(duckdb_rows(folder, sql))
    assert len(got) == len(want)
    assert got == want
