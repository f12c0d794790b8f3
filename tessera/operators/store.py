"""Both shop shards in one store, and order histories that are looked up by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.keys import assign_surrogate_keys

PERSON = ("first_name", "last_name", "email")
SPREAD = 8
"""One id's orders are written by so many tasks at most, each with a file of its own in the id's bucket."""

# ---------------------------------------------------------------- one store


def shard_customers(customers: DataFrame) -> DataFrame:
    """The latest row of each shard's customer."""
    latest = customers.groupBy("shard", "customer_id").agg(F.max_by(F.struct(*customers.columns), "extract_batch").alias("row"))
    return latest.select("row.*")


def store_customers(customers: DataFrame, known: DataFrame) -> DataFrame:
    """Each shard's latest customers with the ``store_customer_id`` of the person they are.

    The same id on both shards is one person only if names and email are equal.
    ``known`` maps ``shard`` and ``customer_id`` to the ids of an earlier run,
    which are kept. If someone known as one person turns out to be two, the
    first shard's keeps the id.
    """
    given = shard_customers(customers).join(known, ["shard", "customer_id"], "left").withColumn("person", F.struct("customer_id", *PERSON))
    people = given.groupBy("person").agg(F.min("store_customer_id").alias("old"), F.min("shard").alias("shard"))
    first = F.row_number().over(Window.partitionBy("old").orderBy("shard"))  # two people at most have had one id
    kept = people.where("old is not null").withColumn("place", first).select("person", F.when(F.col("place") == 1, F.col("old")).alias("old"), "shard")
    new = people.where("old is null").unionByName(kept.where("old is null")).select("person", "shard", F.col("person.customer_id").alias("id"))
    highest = known.agg(F.coalesce(F.max("store_customer_id"), F.lit(0))).first()[0]
    numbered = assign_surrogate_keys(new, "shard", "store_customer_id", highest, ("id",)).select("person", "store_customer_id")
    ids = numbered.unionByName(kept.where("old is not null").select("person", F.col("old").alias("store_customer_id")))
    return given.drop("store_customer_id").alias("g").join(ids.alias("i"), F.expr("g.person <=> i.person")).select(
        *[f"g.{name}" for name in customers.columns], "i.store_customer_id")


def store_orders(orders: DataFrame, people: DataFrame) -> DataFrame:
    """Each order as first delivered, with the person it belongs to: its own shard's customer, or else the other's."""
    first = orders.groupBy("order_id").agg(F.min_by(F.struct(*orders.columns), "extract_batch").alias("row")).select("row.*")
    owner = F.struct("store_customer_id", "email")
    owners = people.groupBy("customer_id").agg(F.map_from_entries(F.collect_list(F.struct("shard", owner))).alias("by_shard"))  # two at most
    own = F.coalesce(F.col("by_shard")[F.col("shard")], F.map_values("by_shard")[0])
    return first.join(owners, "customer_id", "left").withColumn("owner", own).select(
        "order_id", "shard", "customer_id", "owner.store_customer_id", "owner.email", "product_id", "quantity", "total_price", "order_date")


# ---------------------------------------------------------------- lookups


def store_history(history: DataFrame, id_col: str, table: str, path: str, buckets: int) -> None:
    """Write an order history as catalog table ``table`` under ``path``, in buckets of ``id_col``, newest orders last in each file."""
    (history.repartition(buckets, id_col, F.col("order_id") % SPREAD).write.option("path", path)
     .bucketBy(buckets, id_col).sortBy(id_col, "order_date").saveAsTable(table))


def busiest_id(history: DataFrame, id_col: str) -> int | None:
    """The id with the most rows, the least of them on ties."""
    row = history.groupBy(id_col).count().orderBy(F.desc("count"), id_col).first()
    return row[0] if row else None


def look_up(spark: SparkSession, table: str, id_col: str, asked: int | None) -> DataFrame:
    """All rows of one id, numbered from the newest. Only the id's bucket is read.

    Rows are numbered within their day, from the number of rows on later days,
    so a busy id isn't put in order by a single task.
    """
    rows = spark.table(table).where(F.col(id_col) == F.lit(asked).cast("long"))
    later = Window.orderBy(F.desc("order_date")).rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("order_date").agg(F.count("*").alias("n")).select("order_date", F.coalesce(F.sum("n").over(later), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("order_date").orderBy(F.desc("order_id")))
    return rows.withColumn("place", place).join(days.withColumnRenamed("order_date", "day"), F.expr("order_date <=> day")).select(
        F.lit(asked).cast("long").alias("asked_id"), (F.col("before") + F.col("place")).cast("int").alias("position"), *rows.columns)
