"""Helpers for comparing Spark results with equivalent SQL and building small inputs."""

from __future__ import annotations

import collections
import datetime as dt
import os

import duckdb
from pyspark.sql import DataFrame, SparkSession

from ratewatch.model import EVENT_SCHEMA, LOG_RECORD_SCHEMA

UTC = dt.timezone.utc


def norm(value):
    """A comparable form of a value: instants as epoch microseconds."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:  # collected by Spark in the process's zone (UTC here)
            value = value.replace(tzinfo=UTC)
        return ("ts", round(value.timestamp() * 1_000_000))
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, tuple):
        return tuple(norm(v) for v in value)
    return value


def spark_rows(df: DataFrame) -> tuple[list[str], collections.Counter]:
    return df.columns, collections.Counter(tuple(norm(v) for v in r) for r in df.collect())


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'Asia/Kolkata'")  # the SQL must not depend on it either
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def sql_rows(con, sql: str, columns: list[str]) -> collections.Counter:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return collections.Counter(tuple(norm(r[i]) for i in idx) for r in cur.fetchall())


def assert_same(df: DataFrame, con, sql: str) -> None:
    cols, got = spark_rows(df)
    want = sql_rows(con, sql, cols)
    extra, missing = got - want, want - got
    assert not extra and not missing, (
        f"{sum(extra.values())} rows only in Spark, e.g. {list(extra)[:3]}; "
        f"{sum(missing.values())} only in SQL, e.g. {list(missing)[:3]}"
    )


def events_df(spark: SparkSession, rows) -> DataFrame:
    """Events (ip, action, epochSeconds) from tuples (ip, epochSeconds) or triples."""
    full = [(r[0], "click", r[1]) if len(r) == 2 else tuple(r) for r in rows]
    return spark.createDataFrame(full, EVENT_SCHEMA)


def log_df(spark: SparkSession, payloads, start_offset: int = 0) -> DataFrame:
    """Log records holding the given raw payloads (str or bytes or None)."""
    base = dt.datetime(2026, 3, 2, tzinfo=UTC)
    rows = []
    for i, p in enumerate(payloads):
        value = p.encode("utf-8") if isinstance(p, str) else p
        rows.append((b"k", value, "events", 0, start_offset + i, base + dt.timedelta(seconds=i)))
    return spark.createDataFrame(rows, LOG_RECORD_SCHEMA)


def window_rows(df: DataFrame) -> list[tuple[int, int, str, int]]:
    """Detections as sorted (start, end, ip, count) with epoch-second bounds."""
    from pyspark.sql import functions as F

    out = df.select(
        F.unix_seconds("window_start").alias("s"), F.unix_seconds("window_end").alias("e"), "ip", "count"
    ).collect()
    return sorted(
        ((r["s"], r["e"], r["ip"], r["count"]) for r in out),
        key=lambda t: (t[0], t[1], t[2] is not None, t[2] or "", t[3]),
    )
