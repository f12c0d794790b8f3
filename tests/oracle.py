"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, "", 0))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((0, "n", round(float(v), 6)))
        else:
            out.append((0, type(v).__name__, v))
    return tuple(out)


def _close(a, b, rel=1e-7, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(root: str, sql: str):
    con = duck(root)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same(df, root: str, sql: str, ordered: bool = False, rel: float = 1e-7):
    cols, expected = rows_of_sql(root, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = rows_of_spark(df)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    if not ordered:
        got, expected = sorted(got, key=_key), sorted(expected, key=_key)
    for i, (g, e) in enumerate(zip(got, expected)):
        ok = all(_close(a, b, rel=rel) for a, b in zip(g, e))
        assert ok, f"row {i}: got {g}, expected {e}"


def assert_same_summary(df, root: str, sql: str, rel: float = 1e-7):
    """For large results: equal row counts, per-column non-NULL counts and numeric sums."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    cols, _ = rows_of_sql(root, f"SELECT * FROM ({sql}) LIMIT 0")
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    numeric = {f.name for f in df.schema.fields
               if isinstance(f.dataType, (T.NumericType,)) and not isinstance(f.dataType, T.BooleanType)}
    exprs = [F.count(F.lit(1)).alias("n")]
    sql_exprs = ["count(*)"]
    for c in df.columns:
        exprs.append(F.count(c))
        sql_exprs.append(f'count("{c}")')
        if c in numeric:
            exprs.append(F.sum(F.col(c).cast("double")))
            sql_exprs.append(f'sum("{c}"::DOUBLE)')
    got = [_norm(v) for v in df.agg(*exprs).collect()[0]]
    con = duck(root)
    expected = [_norm(v) for v in con.execute(f"SELECT {', '.join(sql_exprs)} FROM ({sql})").fetchone()]
    for g, e, name in zip(got, expected, ["rows"] + sql_exprs[1:]):
        assert _close(g, e, rel=rel), f"{name}: got {g}, expected {e}"
