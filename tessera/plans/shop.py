"""Shop warehouse queries: shard merges, dimensions, the batch-by-batch star-schema load, audits."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import shop as op
from tessera.session import new_run_dir, run_concurrently, shared_dir
from tessera.sources import read_table, scan_parquet
from tessera.streaming import sales
from tessera.streaming.telemetry import stream_table


def _src(spark, root):
    return (read_table(spark, root, "shop_customers"), read_table(spark, root, "shop_products"),
            read_table(spark, root, "shop_orders"), read_table(spark, root, "staff"))


def _batches(*frames: DataFrame) -> list[int]:
    """The extract batch numbers present (a handful of values, gathered to plan the loop)."""
    u = None
    for f in frames:
        b = f.select("extract_batch").distinct()
        u = b if u is None else u.union(b)
    return sorted(r[0] for r in u.distinct().collect() if r[0] is not None)


def _max_key(df: DataFrame | None, key: str) -> int:
    if df is None:
        return 0
    v = df.agg(F.max(key)).first()[0]
    return int(v or 0)


def _upsert_all(spark: SparkSession, rows: DataFrame, batch_rows, id_col: str, source_col: str,
                key_col: str, attrs) -> DataFrame:
    """Apply every batch in order; each step is checkpointed so the plan stays one step deep."""
    shared_dir(spark)
    target = None
    for b in _batches(rows):
        target = op.upsert_dimension(target, batch_rows(rows, b), id_col, source_col, key_col,
                                     attrs, _max_key(target, key_col)).checkpoint()
    return target


# ---------------------------------------------------------------- simple queries

def merge_shards(spark: SparkSession, root: str) -> DataFrame:
    """One customer per id across shards and extracts."""
    return op.merge_shards(read_table(spark, root, "shop_customers"))


def employee_departments(spark: SparkSession, root: str) -> DataFrame:
    """Staff with a known department name and location."""
    return op.employee_departments(read_table(spark, root, "staff"))


def date_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Calendar covering every whole year in which an order falls."""
    return op.date_dimension(read_table(spark, root, "shop_orders"))


def upsert_customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Type-1 customer dimension after all extracts."""
    return _upsert_all(spark, read_table(spark, root, "shop_customers"), op.batch_customers,
                       "customer_id", "source_customer_id", "customer_key", op.CUSTOMER_ATTRS)


def upsert_product_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Type-1 product dimension after all extracts."""
    return _upsert_all(spark, read_table(spark, root, "shop_products"), op.batch_products,
                       "product_id", "source_product_id", "product_key", op.PRODUCT_ATTRS)


def upsert_employee_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Type-1 employee dimension after both HR extracts."""
    return _upsert_all(spark, read_table(spark, root, "staff"), op.batch_employees,
                       "employee_id", "source_employee_id", "employee_key", op.EMPLOYEE_ATTRS)


def orphan_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders the fact load skips for a missing customer or product."""
    c, p, o, _ = _src(spark, root)
    return op.orphan_orders(o, c, p)


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per extract batch: orders inserted, already present, orphaned."""
    c, p, o, _ = _src(spark, root)
    return op.load_audit(op.order_load_status(o, c, p))


def route_shards(spark: SparkSession, root: str) -> DataFrame:
    """Home shard per customer by state, with its order count."""
    c, _, o, _ = _src(spark, root)
    return op.route_shards(op.merge_shards(c), o)


def orders_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Denormalised order history per customer, newest first."""
    c, p, o, _ = _src(spark, root)
    return op.orders_by_customer(o, op.merge_shards(c), op.latest_per_id(p, "product_id"))


def orders_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Order history per product with the buyer's name, newest first."""
    c, _, o, _ = _src(spark, root)
    return op.orders_by_product(o, op.merge_shards(c))


def live_sales_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Sales per order day and product category, kept current while orders arrive."""
    out = out_dir or new_run_dir(spark, "live_sales")
    orders = stream_table(spark, root, "shop_orders", read_table(spark, root, "shop_orders").schema)
    sales.start_sales(orders, out, availableNow=True).awaitTermination()
    return sales.current_sales(spark.read.schema(sales.DAY_TOTALS).parquet(f"{out}/totals"), read_table(spark, root, "shop_products"))


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the source schema's constraints."""
    c, p, o, s = _src(spark, root)
    return op.constraint_violations(c, p, o, s)


def shard_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids both shards use in one extract."""
    return op.shard_id_collisions(read_table(spark, root, "shop_customers"))


def federated_extract(spark: SparkSession, root: str, batch: int = 1) -> DataFrame:
    """Alternative extract of one batch: both shards' customers, first shard's products, orders."""
    c, p, o, _ = _src(spark, root)
    return op.federated_extract(c, p, o, batch)


# ---------------------------------------------------------------- incremental star-schema load

class WarehouseLoader:
    """Loads extract batches into a star schema under ``out_dir``, one atomic commit per batch.

    Each batch attempt writes complete new snapshots of the four dimensions,
    the batch's new facts and its audit counts into a fresh attempt folder;
    a commit marker naming the attempt is written last. Readers follow the
    markers only, so a failed attempt is invisible and a rerun of a
    committed batch does nothing. Nothing is ever overwritten or deleted.
    """

    DIMS = ("dim_date", "dim_customer", "dim_product", "dim_employee")

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.out).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path(path)))

    def committed(self) -> dict[int, str]:
        """Committed batch number -> attempt folder."""
        marks = f"{self.out}/_commits"
        if not self._exists(marks):
            return {}
        rows = self.spark.read.schema("batch int, attempt string").json(marks).collect()
        return {int(r["batch"]): r["attempt"] for r in rows}

    def _attempt_dir(self, b: int, attempt: str) -> str:
        return f"{self.out}/batches/batch={b}/attempt={attempt}"

    def table(self, name: str) -> DataFrame | None:
        """Current committed snapshot of a dimension, or all committed facts / audits."""
        done = self.committed()
        if not done:
            return None
        if name in self.DIMS:
            b = max(done)
            return scan_parquet(self.spark, f"{self._attempt_dir(b, done[b])}/{name}")
        parts = [scan_parquet(self.spark, f"{self._attempt_dir(b, a)}/{name}") for b, a in sorted(done.items())]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def load(self, customers: DataFrame, products: DataFrame, orders: DataFrame,
             staff: DataFrame) -> None:
        done = self.committed()
        for b in _batches(customers, products, orders, staff):
            if b in done:
                continue
            self._load_batch(b, customers, products, orders, staff)

    def _load_batch(self, b, customers, products, orders, staff) -> None:
        spark = self.spark
        cur = {n: self.table(n) for n in self.DIMS}
        facts = self.table("fact_sales")
        attempt = uuid.uuid4().hex
        adir = self._attempt_dir(b, attempt)

        o_b = op.order_rows(orders.where(F.col("extract_batch") == b))
        new_dates = op.date_dimension(o_b)
        dim_date = new_dates if cur["dim_date"] is None else cur["dim_date"].unionByName(
            new_dates.join(cur["dim_date"].select("date_key"), "date_key", "left_anti"))

        dim_customer = op.upsert_dimension(
            cur["dim_customer"], op.batch_customers(customers, b), "customer_id",
            "source_customer_id", "customer_key", op.CUSTOMER_ATTRS,
            _max_key(cur["dim_customer"], "customer_key"))
        dim_product = op.upsert_dimension(
            cur["dim_product"], op.batch_products(products, b), "product_id",
            "source_product_id", "product_key", op.PRODUCT_ATTRS,
            _max_key(cur["dim_product"], "product_key"))
        dim_employee = op.upsert_dimension(
            cur["dim_employee"], op.batch_employees(staff, b), "employee_id",
            "source_employee_id", "employee_key", op.EMPLOYEE_ATTRS,
            _max_key(cur["dim_employee"], "employee_key"))
        dims = {"dim_date": dim_date, "dim_customer": dim_customer, "dim_product": dim_product,
                "dim_employee": dim_employee}
        run_concurrently(lambda name: dims[name].write.mode("errorifexists").parquet(f"{adir}/{name}"), dims)

        # Facts are resolved against the dimensions just written (their stable keys).
        dc = scan_parquet(spark, f"{adir}/dim_customer")
        dp = scan_parquet(spark, f"{adir}/dim_product")
        known_c = dc.select(F.col("source_customer_id").alias("customer_id"), F.lit(True).alias("_c"))
        known_p = dp.select(F.col("source_product_id").alias("product_id"), F.lit(True).alias("_p"))
        s = o_b.join(known_c, "customer_id", "left").join(known_p, "product_id", "left")
        if facts is not None:
            loaded = facts.select(F.col("source_order_id").alias("order_id"), F.lit(True).alias("_f"))
            s = s.join(loaded, "order_id", "left")
        else:
            s = s.withColumn("_f", F.lit(None).cast("boolean"))
        status = (F.when(F.col("_c").isNull() | F.col("_p").isNull(), "orphaned")
                  .when(F.col("_f"), "already_present").otherwise("inserted"))
        s = s.withColumn("status", status)
        s.write.mode("errorifexists").parquet(f"{adir}/_status")
        s = scan_parquet(spark, f"{adir}/_status")
        new_facts = op.fact_rows(s, dc, dp).drop("extract_batch")
        from tessera.operators.keys import assign_surrogate_keys
        keyed = assign_surrogate_keys(new_facts, "source_order_id", "sale_key",
                                      _max_key(facts, "sale_key"))
        outputs = {"fact_sales": keyed.select(*FACT_COLUMNS), "load_audit": op.load_audit(s)}
        run_concurrently(lambda name: outputs[name].write.mode("errorifexists").parquet(f"{adir}/{name}"),
                         outputs)

        marker = spark.createDataFrame([(b, attempt)], "batch int, attempt string")
        # a load that stopped here may have left the folder without a marker
        marker.coalesce(1).write.mode("append").json(f"{self.out}/_commits/batch={b}")


FACT_COLUMNS = ("source_order_id", "date_key", "source_customer_id", "source_product_id",
                "quantity", "unit_price", "total_price", "sale_key", "customer_key", "product_key")


def refresh_warehouse(spark: SparkSession, root: str, out_dir: str | None = None) -> WarehouseLoader:
    """Load every extract batch of the shop sources under ``out_dir`` (a new run folder if None)."""
    loader = WarehouseLoader(spark, out_dir or new_run_dir(spark, "warehouse"))
    c, p, o, s = _src(spark, root)
    loader.load(c, p, o, s)
    return loader


def warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Sales facts after loading all extract batches into a fresh star schema."""
    return refresh_warehouse(spark, root).table("fact_sales").select(*FACT_COLUMNS)


def daily_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Loaded sales per calendar day with weekday and weekend flags."""
    wh = refresh_warehouse(spark, root)
    facts, dates = wh.table("fact_sales"), wh.table("dim_date")
    per_day = facts.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("total_price").cast("decimal(20,2)").alias("revenue"))
    return per_day.join(dates.select("date_key", "full_date", "day_name", "is_weekend"), "date_key") \
        .select("date_key", "full_date", "day_name", "is_weekend", "orders", "units", "revenue")


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Loaded sales by quarter, product category and customer state, with all subtotals.

    The flags ``by_*`` say what a row is grouped by, which tells a missing
    category or state from a subtotal.
    """
    wh = refresh_warehouse(spark, root)
    quarter = F.concat_ws("-Q", "year", "quarter").alias("quarter")
    sales = (wh.table("fact_sales").select("date_key", "product_key", "customer_key", "source_customer_id", "quantity", "total_price")
             .join(wh.table("dim_date").select("date_key", quarter), "date_key")
             .join(wh.table("dim_product").select("product_key", "category"), "product_key")
             .join(wh.table("dim_customer").select("customer_key", "state"), "customer_key"))
    groups = ("quarter", "category", "state")
    return sales.cube(*groups).agg(
        *[(F.grouping(name) == 0).alias(f"by_{name}") for name in groups],
        F.count("*").alias("orders"), F.count_distinct("source_customer_id").alias("customers"),
        F.sum("quantity").alias("units"), F.sum("total_price").cast("decimal(20,2)").alias("revenue"),
    ).select(*[f"by_{name}" for name in groups], *groups, "orders", "customers", "units", "revenue")


# ---------------------------------------------------------------- DuckDB statements of the results

_PREC = "extract_batch * 2 + CASE WHEN shard = 'ne' THEN 1 ELSE 0 END"

MERGE_SHARDS_SQL = f"""
SELECT customer_id, first_name, last_name, email, city, state, created_at, shard, extract_batch
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {_PREC} DESC) AS rn
      FROM shop_customers) WHERE rn = 1
"""

EMPLOYEE_DEPARTMENTS_SQL = """
SELECT employee_id, first_name, last_name, email, department_name, department_location, hire_date,
       job_title, extract_batch
FROM staff WHERE department_id IS NOT NULL AND department_name IS NOT NULL
"""

DATE_DIMENSION_SQL = """
SELECT (year(d) * 10000 + month(d) * 100 + day(d))::INT AS date_key, d::DATE AS full_date,
       year(d)::INT AS year, quarter(d)::INT AS quarter, month(d)::INT AS month,
       strftime(d, '%B') AS month_name, day(d)::INT AS day_of_month,
       (isodow(d) - 1)::INT AS day_of_week, strftime(d, '%A') AS day_name, isodow(d) >= 6 AS is_weekend
FROM (SELECT unnest(generate_series(make_date(year(min(order_date))::INT, 1, 1),
                                    make_date(year(max(order_date))::INT, 12, 31),
                                    INTERVAL 1 DAY))::DATE AS d FROM shop_orders)
"""

_FIRST_KEYS = """
(SELECT {id}, row_number() OVER (ORDER BY fb, {id}) AS {key}
 FROM (SELECT {id}, min(extract_batch) AS fb FROM {src} GROUP BY {id}))
"""

UPSERT_CUSTOMER_DIMENSION_SQL = f"""
SELECT k.customer_key, m.customer_id AS source_customer_id, m.first_name, m.last_name, m.email,
       m.city, m.state
FROM ({MERGE_SHARDS_SQL}) m
JOIN {_FIRST_KEYS.format(id="customer_id", key="customer_key", src="shop_customers")} k USING (customer_id)
"""

UPSERT_PRODUCT_DIMENSION_SQL = f"""
SELECT k.product_key, m.product_id AS source_product_id, m.product_name, m.category, m.unit_price
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY {_PREC} DESC) AS rn
                     FROM shop_products) WHERE rn = 1) m
JOIN {_FIRST_KEYS.format(id="product_id", key="product_key", src="shop_products")} k USING (product_id)
"""

UPSERT_EMPLOYEE_DIMENSION_SQL = f"""
WITH e AS ({EMPLOYEE_DEPARTMENTS_SQL}),
m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY extract_batch DESC) AS rn
                     FROM e) WHERE rn = 1)
SELECT k.employee_key, m.employee_id AS source_employee_id, m.first_name, m.last_name, m.email,
       m.job_title, m.department_name, m.department_location
FROM m JOIN {_FIRST_KEYS.format(id="employee_id", key="employee_key", src="e")} k USING (employee_id)
"""

ORPHAN_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id, extract_batch) order_id, extract_batch, customer_id, product_id
           FROM shop_orders),
c AS (SELECT customer_id, min(extract_batch) AS cb FROM shop_customers GROUP BY 1),
p AS (SELECT product_id, min(extract_batch) AS pb FROM shop_products GROUP BY 1),
j AS (SELECT o.*, (cb IS NULL OR cb > o.extract_batch) AS no_c, (pb IS NULL OR pb > o.extract_batch) AS no_p
      FROM o LEFT JOIN c USING (customer_id) LEFT JOIN p USING (product_id))
SELECT order_id, extract_batch, customer_id, product_id,
       CASE WHEN no_c AND no_p THEN 'both' WHEN no_c THEN 'customer' ELSE 'product' END AS reason
FROM j WHERE no_c OR no_p
"""

_LOAD_STATUS_SQL = f"""
WITH o AS (SELECT DISTINCT ON (order_id, extract_batch) * FROM shop_orders),
orph AS (SELECT order_id, extract_batch FROM ({ORPHAN_ORDERS_SQL})),
s AS (SELECT o.*, orph.order_id IS NOT NULL AS orphan FROM o
      LEFT JOIN orph ON o.order_id = orph.order_id AND o.extract_batch = orph.extract_batch),
f AS (SELECT order_id, min(extract_batch) AS first_load FROM s WHERE NOT orphan GROUP BY 1)
SELECT s.*, CASE WHEN orphan THEN 'orphaned' WHEN first_load < extract_batch THEN 'already_present'
                 ELSE 'inserted' END AS status
FROM s LEFT JOIN f USING (order_id)
"""

LOAD_AUDIT_SQL = f"""
SELECT extract_batch, count(*) FILTER (WHERE status = 'inserted') AS inserted,
       count(*) FILTER (WHERE status = 'already_present') AS already_present,
       count(*) FILTER (WHERE status = 'orphaned') AS orphaned
FROM ({_LOAD_STATUS_SQL}) GROUP BY extract_batch
"""

ROUTE_SHARDS_SQL = f"""
SELECT m.customer_id, m.state, m.shard AS current_shard,
       CASE WHEN m.state IN ('FL', 'GA', 'TN') THEN 'se' ELSE 'ne' END AS target_shard,
       m.shard <> CASE WHEN m.state IN ('FL', 'GA', 'TN') THEN 'se' ELSE 'ne' END AS misplaced,
       coalesce(n.order_count, 0)::BIGINT AS order_count
FROM ({MERGE_SHARDS_SQL}) m
LEFT JOIN (SELECT customer_id, count(DISTINCT order_id) AS order_count FROM shop_orders GROUP BY 1) n
USING (customer_id)
"""

_FIRST_ORDERS = f"""(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {_PREC}) AS rn
                    FROM shop_orders) WHERE rn = 1)"""

ORDERS_BY_CUSTOMER_SQL = f"""
SELECT o.customer_id, o.order_date, o.order_id, o.product_id, p.product_name,
       p.category AS product_category, o.quantity, p.unit_price, o.total_price,
       concat_ws(' ', c.first_name, c.last_name) AS customer_name, c.state AS customer_state
FROM {_FIRST_ORDERS} o
JOIN ({MERGE_SHARDS_SQL}) c ON o.customer_id = c.customer_id
JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY {_PREC} DESC) AS rn
                     FROM shop_products) WHERE rn = 1) p ON o.product_id = p.product_id
ORDER BY o.customer_id, o.order_date DESC, o.order_id DESC
"""

ORDERS_BY_PRODUCT_SQL = f"""
SELECT o.product_id, o.order_date, o.order_id, o.customer_id,
       concat_ws(' ', c.first_name, c.last_name) AS customer_name, o.quantity, o.total_price
FROM {_FIRST_ORDERS} o JOIN ({MERGE_SHARDS_SQL}) c ON o.customer_id = c.customer_id
ORDER BY o.product_id, o.order_date DESC, o.order_id DESC
"""

SHARD_ID_COLLISIONS_SQL = """
SELECT s.customer_id, s.extract_batch, s.email AS se_email, n.email AS ne_email,
       (s.first_name IS NOT DISTINCT FROM n.first_name AND s.last_name IS NOT DISTINCT FROM n.last_name
        AND s.email IS NOT DISTINCT FROM n.email) AS same_person
FROM shop_customers s JOIN shop_customers n
  ON s.customer_id = n.customer_id AND s.extract_batch = n.extract_batch
WHERE s.shard = 'se' AND n.shard = 'ne'
"""

FEDERATED_EXTRACT_SQL = """
SELECT 'customer' AS entity, customer_id AS entity_id, shard FROM shop_customers WHERE extract_batch = 1
UNION ALL
SELECT 'product', product_id, shard FROM shop_products WHERE extract_batch = 1 AND shard = 'se'
UNION ALL
SELECT 'order', order_id, any_value(shard) FROM shop_orders WHERE extract_batch = 1 GROUP BY order_id
"""

CONSTRAINT_VIOLATIONS_SQL = f"""
WITH m AS ({MERGE_SHARDS_SQL}),
shared AS (SELECT email FROM m GROUP BY email HAVING count(DISTINCT customer_id) > 1),
last AS (SELECT DISTINCT employee_id, email FROM staff WHERE extract_batch = (SELECT max(extract_batch) FROM staff)),
eshared AS (SELECT email FROM last GROUP BY email HAVING count(DISTINCT employee_id) > 1)
SELECT 'customer_email_unique' AS rule, (SELECT count(*) FROM m WHERE email IN (SELECT email FROM shared))::BIGINT AS violations
UNION ALL SELECT 'customer_state_length', (SELECT count(*) FROM m WHERE state IS NOT NULL AND length(state) <> 2)
UNION ALL SELECT 'order_quantity_positive', (SELECT count(DISTINCT order_id) FROM shop_orders WHERE quantity <= 0)
UNION ALL SELECT 'order_total_not_null', (SELECT count(DISTINCT order_id) FROM shop_orders WHERE total_price IS NULL)
UNION ALL SELECT 'order_customer_fk', (SELECT count(DISTINCT order_id) FROM shop_orders
                                        WHERE customer_id NOT IN (SELECT customer_id FROM shop_customers))
UNION ALL SELECT 'order_product_fk', (SELECT count(DISTINCT order_id) FROM shop_orders
                                       WHERE product_id NOT IN (SELECT product_id FROM shop_products))
UNION ALL SELECT 'employee_email_unique', (SELECT count(DISTINCT employee_id) FROM last WHERE email IN (SELECT email FROM eshared))
UNION ALL SELECT 'employee_department_fk', (SELECT count(*) FROM staff WHERE department_id IS NOT NULL AND department_name IS NULL)
"""

WAREHOUSE_REFRESH_SQL = f"""
WITH st AS ({_LOAD_STATUS_SQL}),
ins AS (SELECT * FROM st WHERE status = 'inserted'),
pr AS (SELECT *, {_PREC} AS prec FROM shop_products),
price AS (SELECT i.order_id, arg_max(pr.unit_price, pr.prec) AS unit_price
          FROM ins i JOIN pr ON pr.product_id = i.product_id AND pr.extract_batch <= i.extract_batch
          GROUP BY i.order_id),
ck AS {_FIRST_KEYS.format(id="customer_id", key="customer_key", src="shop_customers")},
pk AS {_FIRST_KEYS.format(id="product_id", key="product_key", src="shop_products")}
SELECT i.order_id AS source_order_id,
       (year(i.order_date) * 10000 + month(i.order_date) * 100 + day(i.order_date))::INT AS date_key,
       i.customer_id AS source_customer_id, i.product_id AS source_product_id, i.quantity,
       price.unit_price, i.total_price,
       row_number() OVER (ORDER BY i.extract_batch, i.order_id) AS sale_key,
       ck.customer_key, pk.product_key
FROM ins i JOIN price USING (order_id) JOIN ck USING (customer_id) JOIN pk USING (product_id)
"""

DAILY_SALES_SUMMARY_SQL = f"""
SELECT f.date_key, d.full_date, d.day_name, d.is_weekend, count(*) AS orders,
       sum(f.quantity)::BIGINT AS units, sum(f.total_price)::DECIMAL(20,2) AS revenue
FROM ({WAREHOUSE_REFRESH_SQL}) f JOIN ({DATE_DIMENSION_SQL}) d USING (date_key)
GROUP BY ALL
"""

SALES_CUBE_SQL = f"""
WITH s AS (SELECT d.year || '-Q' || d.quarter AS quarter, p.category, c.state, f.*
           FROM ({WAREHOUSE_REFRESH_SQL}) f JOIN ({DATE_DIMENSION_SQL}) d USING (date_key)
           JOIN ({UPSERT_PRODUCT_DIMENSION_SQL}) p USING (source_product_id)
           JOIN ({UPSERT_CUSTOMER_DIMENSION_SQL}) c USING (source_customer_id))
SELECT grouping(quarter) = 0 AS by_quarter, grouping(category) = 0 AS by_category, grouping(state) = 0 AS by_state,
       quarter, category, state, count(*) AS orders, count(DISTINCT source_customer_id) AS customers,
       sum(quantity)::BIGINT AS units, sum(total_price)::DECIMAL(20, 2) AS revenue
FROM s GROUP BY CUBE (quarter, category, state)
"""

LIVE_SALES_STREAM_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders ORDER BY order_id, extract_batch),
p AS (SELECT DISTINCT ON (product_id) product_id, category FROM shop_products ORDER BY product_id, extract_batch DESC, shard = 'ne' DESC)
SELECT order_date, category, count(*) AS orders, sum(quantity)::BIGINT AS units, sum(total_price)::DECIMAL(20,2) AS revenue
FROM o LEFT JOIN p USING (product_id) GROUP BY order_date, category
"""
