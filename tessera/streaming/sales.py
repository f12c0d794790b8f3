"""Sales totals that follow the orders as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.shop import first_delivery, latest_per_id
from tessera.streaming.tables import append_new

TRIGGER = "30 seconds"
DAY_TOTALS = "order_date date, product_id long, orders long, units long, revenue decimal(20,2), step long"


def start_sales(orders: DataFrame, out: str, **trigger):
    """Start the job that counts each order once and renews the totals of the days it touches.

    ``orders`` is a stream of deliveries in order of extract. Orders go to
    ``out``/orders at their first delivery. The totals of all days in a step
    are then added up from that table and appended to ``out``/totals, so a
    step repeated after a crash gives the same totals.
    """

    def count(batch: DataFrame, step: int) -> None:
        spark = batch.sparkSession
        first = first_delivery(batch, "order_id").select("order_date", "product_id", "quantity", "total_price", "order_id").persist()
        append_new(first, f"{out}/orders", ["order_id"])
        counted = spark.read.schema(first.schema).parquet(f"{out}/orders")
        days = first.select("order_date").distinct()
        (counted.join(days, "order_date", "left_semi").groupBy("order_date", "product_id")
         .agg(F.count("*").alias("orders"), F.sum("quantity").alias("units"), F.sum("total_price").alias("revenue"))
         .withColumn("step", F.lit(step).cast("long")).write.mode("append").parquet(f"{out}/totals"))
        first.unpersist()

    return (orders.writeStream.foreachBatch(count).option("checkpointLocation", f"{out}/_checkpoint")
            .trigger(**(trigger or {"processingTime": TRIGGER})).start())


def current_sales(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Newest totals per order day and product category; unknown products have no category."""
    newest = totals.groupBy("order_date").agg(F.max("step").alias("step"))
    rows = totals.join(newest, ["order_date", "step"]).dropDuplicates(["order_date", "product_id"])
    category = latest_per_id(products, "product_id").select("product_id", "category")
    return rows.join(category, "product_id", "left").groupBy("order_date", "category").agg(
        F.sum("orders").alias("orders"), F.sum("units").alias("units"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
