"""One store of both shards, and lookups in stored order histories."""

import pytest
from pyspark.sql import functions as F

from tessera.operators import store
from tessera.plans import store as plans
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_orders_meet_their_own_customer(spark, which, sf001, odd, tmp_path):
    root = sf001 if which == "sf0.01" else odd
    orders = plans.shard_consolidation(spark, root, str(tmp_path))
    again = plans.shard_consolidation(spark, root, str(tmp_path))
    assert orders.exceptAll(again).isEmpty() and orders.count() == again.count()
    assert_same(orders.withColumn("store_customer_id", F.col("store_customer_id").isNotNull()).withColumnRenamed("store_customer_id", "known"),
                root, plans.SHARD_CONSOLIDATION_SQL)


def test_ids_of_people(spark):
    columns = "customer_id long, first_name string, last_name string, email string, shard string, extract_batch int"
    rows = [(1, "A", "B", "a@x", "se", 1), (1, "A", "B", "a@x", "ne", 1), (2, "C", None, "c@x", "se", 1), (2, "C", None, "c@x", "ne", 1),
            (3, "D", "E", "d@x", "se", 1), (3, "D", "E", "other@x", "ne", 1), (4, "A", "B", "a@x", "se", 1)]
    ids = lambda rows, known: {(r["shard"], r["customer_id"]): r["store_customer_id"]
                               for r in store.store_customers(spark.createDataFrame(rows, columns), known).collect()}
    first = ids(rows, spark.createDataFrame([], plans.ID_MAP))
    assert first["se", 1] == first["ne", 1] and first["se", 2] == first["ne", 2] and first["se", 3] != first["ne", 3]
    assert sorted(set(first.values())) == [1, 2, 3, 4, 5]
    known = spark.createDataFrame([(*key, value) for key, value in first.items()], plans.ID_MAP)
    # Later, customer 1 turns out to be two people, customer 3 to be one, and someone new comes.
    second = ids([*rows, (1, "A", "B", "new@x", "se", 2), (3, "D", "E", "d@x", "ne", 2), (5, "N", "N", None, "se", 2)], known)
    assert {second["ne", 1], second["se", 1]} > {first["ne", 1]} and max(second["ne", 1], second["se", 1]) > 5
    assert second["se", 3] == second["ne", 3] == min(first["se", 3], first["ne", 3])
    assert all(second[key] == first[key] for key in [("se", 2), ("ne", 2), ("se", 4)]) and len(set(second.values())) == 6


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_lookup_matches_sql(spark, which, sf001, odd):
    root = sf001 if which == "sf0.01" else odd
    assert_same(plans.order_history_lookup(spark, root, buckets=4), root, plans.ORDER_HISTORY_LOOKUP_SQL)


def test_a_lookup_reads_one_bucket(spark, sf001):
    history = spark.createDataFrame([(i % 50, i, None) for i in range(500)], "product_id long, order_id long, order_date date")
    path = plans.new_run_dir(spark, "tests/history")
    store.store_history(history, "product_id", "history_for_test", path, 8)
    found = store.look_up(spark, "history_for_test", "product_id", 7)
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")  # the plan then names the buckets it reads
    plan = store.look_up(spark, "history_for_test", "product_id", 7)._jdf.queryExecution().toString()
    spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    assert "SelectedBucketsCount: 1 out of 8" in plan
    assert [row["order_id"] for row in found.orderBy("position").collect()] == list(range(457, 0, -50))
    assert store.look_up(spark, "history_for_test", "product_id", 99).count() == 0
    spark.sql("drop table history_for_test")
