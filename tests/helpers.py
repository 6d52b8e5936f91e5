"""Comparison helpers for tests: rows as sorted tuples with doubles rounded."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def normalise(value, places: int = 6):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, places)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, places) for v in value)
    return value


def raw_rows(df) -> list[tuple]:
    return [tuple(normalise(v, 15) for v in r) for r in df.collect()]


def assert_same_rows(got: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    """Equal as multisets: rows sorted by a coarse key, then doubles compared with a relative tolerance."""
    assert len(got) == len(expected)
    key = lambda r: repr(tuple(normalise(v, 3) for v in r))
    for a, b in zip(sorted(got, key=key), sorted(expected, key=key)):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-12), (a, b)
            else:
                assert x == y, (a, b)


def duck_raw(sql: str, data_dir: str, tables: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return [tuple(normalise(v, 15) for v in r) for r in con.execute(sql).fetchall()]
