"""Order-free comparison of query results, from Spark and from DuckDB."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = ("sensor_readings", "telemetry_lines", "sensor_yaml_lines", "rule_files")


def canon(value, digits: int = 9):
    """A hashable, comparable form of one value: NaN as a tag, floats rounded."""
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return float(f"{value:.{digits}g}")
    if isinstance(value, (list, tuple)):
        return tuple(canon(v, digits) for v in value)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return tuple(canon(v, digits) for v in value)
    return value


def spark_rows(df, digits: int = 9) -> Counter:
    return Counter(tuple(canon(v, digits) for v in row) for row in df.collect())


def duck_rows(sql: str, folder: str, digits: int = 9) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return Counter(tuple(canon(v, digits) for v in row) for row in rows)


def assert_same(got: Counter, want: Counter, label: str = "") -> None:
    missing = want - got
    extra = got - want
    if missing or extra:
        lines = [f"{label}: {sum(got.values())} rows, want {sum(want.values())}"]
        lines += [f"  missing {r}" for r in list(missing)[:5]]
        lines += [f"  extra   {r}" for r in list(extra)[:5]]
        raise AssertionError("\n".join(lines))
