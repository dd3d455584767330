"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("enrolments", "status_log", "trial_records", "sites", "campaigns", "projects", "costs",
          "ad_payloads", "ad_outcomes", "web_events", "people", "scenarios", "gazetteer", "media_plans", "irt_subjects",
          "label_responses")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)) if x is not None else "", x if x is not None else 0)
                 if not isinstance(x, tuple) else (False, "tuple", str(x)) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got, want, rel=1e-9, abs_=1e-9):
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got_s = sorted(got, key=_key)
    want_s = sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got_s, want_s)):
        assert len(g) == len(w), f"width differs at {i}: {g} vs {w}"
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, f"row {i}: {g} != {w}"
                else:
                    assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_), f"row {i}: {g} != {w}"
            else:
                assert a == b, f"row {i}: {g} != {w}"


def check_against_sql(spark_df, root, sql, **tol):
    con = duck(root)
    want = rows_of_sql(con, sql)
    got = rows_of_spark(spark_df)
    assert_same_rows(got, want, **tol)
    return got
