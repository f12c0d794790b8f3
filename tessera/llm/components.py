"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stored


def _lowest(links: DataFrame) -> DataFrame:
    """Every node ``a`` with the lowest node ``low`` among itself and its neighbours ``b``."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked ``node`` with ``root``, the lowest node of its component.

    ``links`` has two columns of one sortable type. In turns, every node hands
    its higher and then its lower neighbours to the lowest one. Each turn is
    written out; they end, after about log2 of the longest path, when only
    links to the roots are left.
    """
    links = links.toDF("a", "b").where("a <> b")
    seen = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = (both.join(_lowest(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct())
        lowest = _lowest(links)
        links = stored(links.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
                       .unionAll(lowest.select("a", "low")).distinct(), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen:
            return links.toDF("node", "root")
        seen = now
