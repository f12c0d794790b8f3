"""Tables that streaming jobs append to without repeating rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def append_new(rows: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows whose ``keys`` aren't in the Parquet table ``path`` yet.

    A streaming step that runs again after a crash so adds only what is
    missing. The last of ``keys`` should grow with time: only the table's
    row groups in the range of the new rows are read.
    """
    spark = rows.sparkSession
    spark.createDataFrame([], rows.schema).write.mode("ignore").parquet(path)
    low, high = rows.agg(F.min(keys[-1]), F.max(keys[-1])).first()
    if low is None:
        return
    known = spark.read.schema(rows.schema).parquet(path).where(F.col(keys[-1]).between(low, high)).select(*keys)
    rows.join(known, keys, "left_anti").select(*rows.columns).write.mode("append").parquet(path)
