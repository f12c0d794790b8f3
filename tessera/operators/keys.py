"""Surrogate keys that are unique, deterministic and assigned without a single-task sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpointed


def assign_surrogate_keys(new: DataFrame, id_col: str, key_col: str, start: int = 0,
                          order_cols: tuple[str, ...] = ()) -> DataFrame:
    """Number ``new`` rows ``start+1, start+2, ...`` in ``(order_cols..., id_col)`` order.

    Rows are dealt into as many ranges of that order as there are shuffle
    partitions, however sparse the ids are, and kept so by a checkpoint. Each
    range is numbered on its own, from the number of rows in those before it.
    ``new`` must hold one row per id.
    """
    order = [*order_cols, id_col]
    ranged = checkpointed(new.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_range").agg(F.count("*").alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranged.withColumn("_place", place).join(F.broadcast(offsets), "_range").select(
        *new.columns, (F.lit(start) + F.col("_before") + F.col("_place")).cast("long").alias(key_col))
