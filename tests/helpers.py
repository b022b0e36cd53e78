"""Shared helpers: data folders, DuckDB reference runs and result comparison."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROJECT_TABLES = ("movies", "ratings", "post_messages", "control_lines", "control_authors")


def data_folder(scale: str) -> str:
    """Folder of stored tables for a scale such as ``sf0.001`` (or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _norm(v):
    if isinstance(v, str) and v.startswith("{") and v.endswith("}"):
        # Object-valued JSON text compares as JSON, not as characters.
        try:
            return "json:" + json.dumps(json.loads(v), sort_keys=True, ensure_ascii=False)
        except ValueError:
            return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    """Collect with timestamps as epoch microseconds, independent of time zones."""
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType)
            else F.col(f.name) for f in df.schema.fields]
    return [tuple(_norm(x) for x in r) for r in df.select(cols).collect()]


def duckdb_rows(sql: str, folder: str, tables=PROJECT_TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def assert_same_rows(df: DataFrame, sql: str, folder: str, ordered: bool = False) -> int:
    """The Spark result equals the DuckDB statement's rows (as a multiset)."""
    names, expected = duckdb_rows(sql, folder)
    assert df.columns == names, (df.columns, names)
    got = spark_rows(df)
    if ordered:
        assert got == expected
    else:
        missing = Counter(expected) - Counter(got)
        extra = Counter(got) - Counter(expected)
        assert not missing and not extra, (list(missing.items())[:5], list(extra.items())[:5])
    return len(got)
