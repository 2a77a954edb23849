"""Compare Spark results with DuckDB results as multisets of normalized rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("corpus_lines", "feature_files", "label_files", "control_charts", "messages",
          "series_points", "model_params", "class_names", "events")


def norm(v, places: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, decimal.Decimal):
        return norm(float(v), places)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, places)) for k, x in v.items()))
    return v


def rows_of(records, places: int = 6) -> list:
    return sorted((tuple(norm(v, places) for v in r) for r in records), key=repr)


def duck(base: str, sql: str) -> tuple[list[str], list]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def assert_same(spark_df, base: str, sql: str, places: int = 6) -> None:
    cols, expected = duck(base, sql)
    assert spark_df.columns == cols, f"columns {spark_df.columns} != {cols}"
    got = rows_of([tuple(r) for r in spark_df.collect()], places)
    want = rows_of(expected, places)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"first difference:\n got  {a!r:.600}\n want {b!r:.600}"
