"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb

from tracklink.sources.tables import SCHEMAS


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    for name in SCHEMAS:
        path = f"{root}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm_value(v, json_text=False):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if json_text and isinstance(v, str):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    return v


def norm_rows(rows, json_cols=()):
    out = []
    for r in rows:
        vals = list(r)
        out.append(tuple(norm_value(v, i in json_cols) for i, v in enumerate(vals)))
    return sorted(out, key=repr)


def assert_matches(df, root: str, sql: str, json_cols=()):
    """Same columns and the same multiset of rows as the reference SQL."""
    cols, expected = duck_rows(root, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = norm_rows([tuple(r) for r in df.collect()], json_cols)
    want = norm_rows(expected, json_cols)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(f"rows differ; missing {missing}; extra {extra}")
