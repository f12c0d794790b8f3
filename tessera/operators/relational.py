"""Generic relational operators: dedup, required columns, latest rows, top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedup_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct on the values as they are (one shuffle on all columns)."""
    return df.dropDuplicates()


def require_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``cols``."""
    return df.dropna(subset=list(cols))


def latest_rows(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Rows of each ``key`` whose ``order_col`` equals the key's greatest non-NULL value.

    Ties are all kept; when a key has only NULL values, those rows are kept.
    Implemented as a partial aggregate plus a null-safe equi-join on
    ``(key, order_col)`` instead of a window: the aggregate combines map-side,
    and the join hashes on both columns, so one hot key is spread by date and
    can be split by adaptive skew handling rather than buffered in one task.
    """
    newest = df.groupBy(key).agg(F.max(order_col).alias("_newest"))
    cond = (df[key] == newest[key]) & df[order_col].eqNullSafe(newest["_newest"])
    return df.join(newest, cond, "inner").select(df["*"])


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its
    best ``n``); the rank is then numbered over those ``n`` rows only.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w)).select(rank_col, *df.columns)
