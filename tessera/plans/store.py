"""Shop jobs around one store: consolidation of both shards, and order histories looked up by customer or product."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import shop as op
from tessera.operators import store
from tessera.plans import shop
from tessera.session import new_run_dir
from tessera.sources import current_version, path_exists, publish_version, read_table

ID_MAP = "shard string, customer_id long, store_customer_id long"
BUCKETS = 32


def shard_consolidation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """All orders of both shards, each with the person it belongs to in the common store.

    A run writes customers, products, orders (each customer's together), orders
    without a customer, and the map from old to new ids as a new version under
    ``out_dir``. The next run keeps the ids of the version published last.
    """
    base = out_dir or new_run_dir(spark, "store")
    customers, products, orders = (read_table(spark, root, f"shop_{name}") for name in ("customers", "products", "orders"))
    known = spark.createDataFrame([], ID_MAP)
    if path_exists(spark, f"{base}/published"):
        known = spark.read.schema(ID_MAP).parquet(f"{current_version(spark, base)}/id_map")
    version = f"{base}/version={uuid.uuid4().hex}"
    people = store.store_customers(customers, known)
    people.write.parquet(f"{version}/shard_customers")
    people = spark.read.schema(people.schema).parquet(f"{version}/shard_customers")
    people.select("shard", "customer_id", "store_customer_id").write.parquet(f"{version}/id_map")
    op.latest_per_id(people, "store_customer_id").drop("shard", "customer_id").write.parquet(f"{version}/customers")
    op.latest_per_id(products, "product_id").write.parquet(f"{version}/products")
    owned = store.store_orders(orders, people).withColumn("owned", F.col("store_customer_id").isNotNull()).persist()
    (owned.where("owned").drop("owned").repartitionByRange("store_customer_id", "order_id")
     .sortWithinPartitions("store_customer_id", "order_id").write.parquet(f"{version}/orders"))
    owned.where("not owned").drop("owned").write.parquet(f"{version}/orders_without_customer")
    owned.unpersist()
    publish_version(spark, base, version)
    return spark.read.schema(owned.drop("owned").schema).parquet(f"{version}/orders", f"{version}/orders_without_customer")


def order_history_lookup(spark: SparkSession, root: str, customer_id: int | None = None, product_id: int | None = None,
                         buckets: int = BUCKETS) -> DataFrame:
    """All orders of one customer and all of one product, newest first; by default of those with the most orders."""
    out, run = new_run_dir(spark, "order_histories"), uuid.uuid4().hex
    found = []
    for lookup, history, asked in (("customer", shop.orders_by_customer(spark, root), customer_id), ("product", shop.orders_by_product(spark, root), product_id)):
        table, id_col = f"orders_by_{lookup}_{run}", f"{lookup}_id"
        store.store_history(history, id_col, table, f"{out}/{lookup}", buckets)
        asked = store.busiest_id(spark.table(table), id_col) if asked is None else asked
        found.append(store.look_up(spark, table, id_col, asked).select(
            F.lit(lookup).alias("lookup"), "asked_id", "position", "order_date", "order_id", "customer_id", "product_id", "customer_name", "quantity", "total_price"))
    return found[0].unionAll(found[1])


# ---------------------------------------------------------------- DuckDB statements of the results

SHARD_CONSOLIDATION_SQL = """
WITH c AS (SELECT shard, customer_id, unnest(arg_max({'first_name': first_name, 'last_name': last_name, 'email': email}, extract_batch))
           FROM shop_customers GROUP BY shard, customer_id),
o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders ORDER BY order_id, extract_batch)
SELECT o.order_id, o.shard, o.customer_id, coalesce(own.shard, other.shard) IS NOT NULL AS known,
       CASE WHEN own.shard IS NOT NULL THEN own.email ELSE other.email END AS email, o.product_id, o.quantity, o.total_price, o.order_date
FROM o LEFT JOIN c own ON own.customer_id = o.customer_id AND own.shard = o.shard
LEFT JOIN c other ON other.customer_id = o.customer_id AND other.shard <> o.shard
"""

ORDER_HISTORY_LOOKUP_SQL = " UNION ALL ".join(f"""
SELECT '{lookup}' AS lookup, {lookup}_id AS asked_id, (row_number() OVER (ORDER BY order_date DESC, order_id DESC))::INT AS position,
       order_date, order_id, customer_id, product_id, customer_name, quantity, total_price
FROM ({history}) WHERE {lookup}_id = (SELECT {lookup}_id FROM ({history}) GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""
    for lookup, history in (("customer", shop.ORDERS_BY_CUSTOMER_SQL), ("product", shop.ORDERS_BY_PRODUCT_SQL)))
