import pytest
from pyspark.sql import functions as F

from tessera.plans import shop
from tests.oracle import assert_same

CASES = [
    ("live_sales_stream", shop.LIVE_SALES_STREAM_SQL),
    ("merge_shards", shop.MERGE_SHARDS_SQL),
    ("employee_departments", shop.EMPLOYEE_DEPARTMENTS_SQL),
    ("date_dimension", shop.DATE_DIMENSION_SQL),
    ("upsert_customer_dimension", shop.UPSERT_CUSTOMER_DIMENSION_SQL),
    ("upsert_product_dimension", shop.UPSERT_PRODUCT_DIMENSION_SQL),
    ("upsert_employee_dimension", shop.UPSERT_EMPLOYEE_DIMENSION_SQL),
    ("orphan_orders", shop.ORPHAN_ORDERS_SQL),
    ("load_audit", shop.LOAD_AUDIT_SQL),
    ("route_shards", shop.ROUTE_SHARDS_SQL),
    ("orders_by_customer", shop.ORDERS_BY_CUSTOMER_SQL),
    ("orders_by_product", shop.ORDERS_BY_PRODUCT_SQL),
    ("shard_id_collisions", shop.SHARD_ID_COLLISIONS_SQL),
    ("federated_extract", shop.FEDERATED_EXTRACT_SQL),
    ("constraint_violations", shop.CONSTRAINT_VIOLATIONS_SQL),
    ("warehouse_refresh", shop.WAREHOUSE_REFRESH_SQL),
    ("daily_sales_summary", shop.DAILY_SALES_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, name, sql, which, sf001, odd):
    root = sf001 if which == "sf0.01" else odd
    assert_same(getattr(shop, name)(spark, root), root, sql)


def test_rerun_of_loaded_batches_changes_nothing(spark, sf001, tmp_path):
    out = str(tmp_path / "wh")
    first = shop.refresh_warehouse(spark, sf001, out)
    commits = first.committed()
    facts = sorted(first.table("fact_sales").collect())
    again = shop.refresh_warehouse(spark, sf001, out)
    assert again.committed() == commits
    assert sorted(again.table("fact_sales").collect()) == facts
    audit = {r["extract_batch"]: r for r in again.table("load_audit").collect()}
    expected = {r["extract_batch"]: r for r in shop.load_audit(spark, sf001).collect()}
    assert {b: tuple(r) for b, r in audit.items()} == {b: tuple(r) for b, r in expected.items()}


def test_wide_orders_keep_one_row_per_order(spark, odd):
    import os

    from tessera.sources import scan_wide_orders
    df = scan_wide_orders(spark, "parquet", path=os.path.join(odd, "shop_orders.parquet"))
    assert df.columns == ["order_id", "customer_id", "product_id", "quantity", "total_price", "order_date"]
    raw = spark.read.parquet(os.path.join(odd, "shop_orders.parquet"))
    assert df.count() == raw.select("order_id").distinct().count()


def test_live_totals_do_not_depend_on_portions(spark, odd, tmp_path):
    from tessera.streaming import sales
    from tests.oracle import assert_same
    orders = spark.read.parquet(f"{odd}/shop_orders.parquet")
    for batch in sorted(r[0] for r in orders.select("extract_batch").distinct().collect()):
        orders.where(F.col("extract_batch") == batch).coalesce(1).write.mode("append").parquet(str(tmp_path / "orders"))
        stream = spark.readStream.schema(orders.schema).parquet(str(tmp_path / "orders"))
        sales.start_sales(stream, str(tmp_path / "out"), availableNow=True).awaitTermination()
    totals = spark.read.parquet(str(tmp_path / "out" / "totals"))
    assert_same(sales.current_sales(totals, spark.read.parquet(f"{odd}/shop_products.parquet")), odd, shop.LIVE_SALES_STREAM_SQL)


def test_histories_lie_whole_in_one_file(spark, sf001, tmp_path):
    for name, key in (("orders_by_customer", "customer_id"), ("orders_by_product", "product_id")):
        getattr(shop, name)(spark, sf001).write.parquet(str(tmp_path / name))
        files = spark.read.parquet(str(tmp_path / name)).select(key, F.input_file_name().alias("file")).distinct()
        assert files.count() == files.select(key).distinct().count()


def test_repeated_wide_orders_keep_the_latest_delivery(spark, tmp_path):
    from tessera.sources import scan_wide_orders
    spark.createDataFrame([(1, 5.0, 1), (1, 7.0, 2), (1, None, 2), (1, 9.0, 1)], "order_id long, total_price double, batch int") \
        .write.parquet(str(tmp_path / "wide"))
    rows = scan_wide_orders(spark, "parquet", path=str(tmp_path / "wide"), columns=("order_id", "total_price"), latest_by=["batch"])
    assert [tuple(r) for r in rows.collect()] == [(1, 7.0)]
