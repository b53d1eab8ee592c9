"""Run DuckDB SQL over the same tables and compare its rows with a DataFrame's."""

import datetime as dt
import math
import os

import duckdb

TABLES = ("recipes", "unlabelled_recipes", "recipe_uploads", "blocked_lists")


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def assert_same_rows(spark_df, tables_dir: str, sql: str) -> None:
    expected = normalized(duckdb_rows(tables_dir, sql))
    got = normalized(spark_df.collect())
    assert len(got) == len(expected)
    assert got == expected
