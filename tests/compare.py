"""Comparing a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
from collections import Counter

import duckdb

RAW = [
    "plan_docs", "unit_courses", "plan_detail_responses", "course_detail_responses",
    "markup_responses", "by_year_responses", "plan_files", "online_course_pages",
    "practices", "assessments",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _plain_numbers(x):
    """JSON numbers compared by value: 7.0 and 7 are the same number."""
    if isinstance(x, float) and x.is_integer():
        return int(x)
    if isinstance(x, list):
        return [_plain_numbers(i) for i in x]
    if isinstance(x, dict):
        return {k: _plain_numbers(i) for k, i in x.items()}
    return x


def _json_canonical(v: str):
    """JSON text compared as a value: key order, spacing and number spelling ignored."""
    if v[:1] in "[{":
        try:
            return "json:" + json.dumps(_plain_numbers(json.loads(v)), sort_keys=True, ensure_ascii=False)
        except ValueError:
            return v
    return v


def _norm(v):
    if isinstance(v, str):
        return _json_canonical(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) if not isinstance(x, tuple) else (False, "t", str(x)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=_key)


def assert_same(df, con, sql: str) -> None:
    cols, expected = rows_of_duck(con, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of_spark(df)
    missing = list((Counter(expected) - Counter(got)).elements())  # repeats count
    extra = list((Counter(got) - Counter(expected)).elements())
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(expected)}; missing {missing[:3]}; extra {extra[:3]}"
    )
