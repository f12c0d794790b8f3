"""Shop warehouse transforms: shard merging, type-1 dimensions, fact loading and audits.

Sources arrive as two database shards (``se``, ``ne``) extracted in numbered
batches. The star schema has date, customer, product and employee
dimensions with integer surrogate keys and a sales fact keyed by order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import calendar_parts
from tessera.operators.keys import assign_surrogate_keys

SOUTH_EAST_STATES = ("FL", "GA", "TN")  # states served by the south-east shard

CUSTOMER_ATTRS = ("first_name", "last_name", "email", "city", "state")
PRODUCT_ATTRS = ("product_name", "category", "unit_price")
EMPLOYEE_ATTRS = ("first_name", "last_name", "email", "job_title", "department_name",
                  "department_location")


def _precedence() -> F.Column:
    """Ordering of deliveries: later extract first wins, and within one the north-east shard."""
    return F.col("extract_batch") * 2 + F.when(F.col("shard") == "ne", 1).otherwise(0)


def latest_per_id(df: DataFrame, id_col: str) -> DataFrame:
    """One row per id: the delivery with the greatest (extract_batch, shard 'ne' over 'se').

    A partial ``max_by`` aggregate, so a hot id is combined map-side.
    """
    cols = df.columns
    best = df.groupBy(id_col).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), _precedence()).alias("_row"))
    return best.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def merge_shards(customers: DataFrame) -> DataFrame:
    """One customer row per id across shards and extracts (latest extract, then 'ne')."""
    return latest_per_id(customers, "customer_id")


def first_delivery(df: DataFrame, id_col: str) -> DataFrame:
    """One row per id from its earliest delivery (lowest extract_batch, then 'se' over 'ne')."""
    cols = df.columns
    best = df.groupBy(id_col).agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), _precedence()).alias("_row"))
    return best.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def employee_departments(staff: DataFrame) -> DataFrame:
    """Staff rows whose department is known (id and name present)."""
    return staff.where(F.col("department_id").isNotNull() & F.col("department_name").isNotNull()) \
        .select("employee_id", "first_name", "last_name", "email", "department_name",
                "department_location", "hire_date", "job_title", "extract_batch")


def upsert_dimension(target: DataFrame | None, batch: DataFrame, id_col: str, source_col: str,
                     key_col: str, attrs: Sequence[str], start_key: int) -> DataFrame:
    """Type-1 upsert of one batch (one row per id) into ``target``.

    Existing members keep their key and take every attribute from the batch,
    NULLs included; members absent from the batch are kept unchanged; new ids
    get keys after ``start_key``. A presence flag, not ``coalesce``, decides
    which side an attribute comes from, so a NULL update is applied.
    """
    incoming = batch.select(F.col(id_col).alias(source_col), *attrs).withColumn("_in", F.lit(True))
    if target is None:
        return assign_surrogate_keys(incoming.drop("_in"), source_col, key_col, start_key) \
            .select(key_col, source_col, *attrs)
    old = target.select(key_col, source_col, *[F.col(a).alias(f"_old_{a}") for a in attrs])
    j = old.join(incoming, source_col, "full_outer")
    merged = j.select(
        key_col, source_col,
        *[F.when(F.col("_in"), F.col(a)).otherwise(F.col(f"_old_{a}")).alias(a) for a in attrs])
    existing = merged.where(F.col(key_col).isNotNull())
    fresh = assign_surrogate_keys(merged.where(F.col(key_col).isNull()).drop(key_col),
                                  source_col, key_col, start_key)
    return existing.unionByName(fresh.select(key_col, source_col, *attrs))


def batch_customers(customers: DataFrame, b: int) -> DataFrame:
    """A batch's customers merged per id, 'ne' winning over 'se'."""
    return latest_per_id(customers.where(F.col("extract_batch") == b), "customer_id")


def batch_products(products: DataFrame, b: int) -> DataFrame:
    """A batch's products merged per id, 'ne' winning over 'se'."""
    return latest_per_id(products.where(F.col("extract_batch") == b), "product_id")


def batch_employees(staff: DataFrame, b: int) -> DataFrame:
    """A batch's employees with known departments, one row per id."""
    rows = employee_departments(staff).where(F.col("extract_batch") == b)
    return rows.groupBy("employee_id").agg(
        *[F.first(a).alias(a) for a in EMPLOYEE_ATTRS])


def date_dimension(orders: DataFrame) -> DataFrame:
    """Calendar rows from 1 January of the first order year to 31 December of the last.

    The bounds are one aggregate row; the calendar (at most 366 rows per
    year spanned) is generated from it.
    """
    bounds = orders.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence(
        F.make_date(F.year("lo"), F.lit(1), F.lit(1)),
        F.make_date(F.year("hi"), F.lit(12), F.lit(31)),
        F.expr("INTERVAL 1 DAY"))).alias("d"))
    parts = calendar_parts("d")
    return days.select(*[v.alias(k) for k, v in parts.items()])


def order_rows(orders: DataFrame) -> DataFrame:
    """Distinct (order_id, extract_batch) deliveries; repeats inside a batch are copies."""
    return orders.dropDuplicates(["order_id", "extract_batch"])


def orphan_orders(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders per batch whose customer or product has not been delivered by that batch."""
    cust_first = customers.groupBy("customer_id").agg(F.min("extract_batch").alias("_cb"))
    prod_first = products.groupBy("product_id").agg(F.min("extract_batch").alias("_pb"))
    o = order_rows(orders).select("order_id", "extract_batch", "customer_id", "product_id")
    j = o.join(cust_first, "customer_id", "left").join(prod_first, "product_id", "left")
    no_c = F.col("_cb").isNull() | (F.col("_cb") > F.col("extract_batch"))
    no_p = F.col("_pb").isNull() | (F.col("_pb") > F.col("extract_batch"))
    return j.where(no_c | no_p).select(
        "order_id", "extract_batch", "customer_id", "product_id",
        F.when(no_c & no_p, "both").when(no_c, "customer").otherwise("product").alias("reason"))


def order_load_status(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Each (order_id, batch) delivery with its fact-load status.

    ``orphaned`` if its customer or product is not yet delivered;
    ``already_present`` if an earlier batch loaded it; ``inserted`` otherwise.
    """
    o = order_rows(orders)
    orph = orphan_orders(orders, customers, products).select(
        "order_id", "extract_batch", F.lit(True).alias("_orphan"))
    j = o.join(orph, ["order_id", "extract_batch"], "left")
    ok = j.where(F.col("_orphan").isNull())
    first = ok.groupBy("order_id").agg(F.min("extract_batch").alias("_first"))
    s = j.join(first, "order_id", "left")
    status = (F.when(F.col("_orphan"), "orphaned")
              .when(F.col("_first") < F.col("extract_batch"), "already_present")
              .otherwise("inserted"))
    return s.select(*o.columns, status.alias("status"))


def load_audit(status: DataFrame) -> DataFrame:
    """Per batch: orders inserted, already present and orphaned."""
    return status.groupBy("extract_batch").agg(
        F.count_if(F.col("status") == "inserted").alias("inserted"),
        F.count_if(F.col("status") == "already_present").alias("already_present"),
        F.count_if(F.col("status") == "orphaned").alias("orphaned"))


def route_shards(merged: DataFrame, orders: DataFrame) -> DataFrame:
    """Home shard of each customer by state and how many orders follow it there."""
    n_orders = orders.select("customer_id", "order_id").distinct() \
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count"))
    target = F.when(F.col("state").isin(*SOUTH_EAST_STATES), "se").otherwise("ne")
    m = merged.select("customer_id", "state", F.col("shard").alias("current_shard"),
                      target.alias("target_shard"))
    return m.join(n_orders, "customer_id", "left").select(
        "customer_id", "state", "current_shard", "target_shard",
        (F.col("current_shard") != F.col("target_shard")).alias("misplaced"),
        F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"))


def orders_by_customer(orders: DataFrame, merged_customers: DataFrame,
                       latest_products: DataFrame) -> DataFrame:
    """Denormalised order history per customer, newest first.

    Rows are dealt by ranges of the customer id alone and sorted within them:
    the result is in order as a whole, and written as it is, each customer's
    history lies in one file, as in a wide-column table keyed by customer.
    """
    o = first_delivery(orders, "order_id").select(
        "order_id", "customer_id", "product_id", "quantity", "total_price", "order_date")
    c = merged_customers.select(
        "customer_id", F.concat_ws(" ", "first_name", "last_name").alias("customer_name"),
        F.col("state").alias("customer_state"))
    p = latest_products.select("product_id", "product_name",
                               F.col("category").alias("product_category"), "unit_price")
    j = o.join(c, "customer_id").join(p, "product_id")
    return j.select("customer_id", "order_date", "order_id", "product_id", "product_name",
                    "product_category", "quantity", "unit_price", "total_price", "customer_name",
                    "customer_state") \
        .repartitionByRange("customer_id") \
        .sortWithinPartitions("customer_id", F.col("order_date").desc(), F.col("order_id").desc())


def orders_by_product(orders: DataFrame, merged_customers: DataFrame) -> DataFrame:
    """Order history per product with the buyer's name, newest first, dealt by ranges of the product id."""
    o = first_delivery(orders, "order_id").select(
        "order_id", "customer_id", "product_id", "quantity", "total_price", "order_date")
    c = merged_customers.select(
        "customer_id", F.concat_ws(" ", "first_name", "last_name").alias("customer_name"))
    return o.join(c, "customer_id").select(
        "product_id", "order_date", "order_id", "customer_id", "customer_name", "quantity",
        "total_price").repartitionByRange("product_id") \
        .sortWithinPartitions("product_id", F.col("order_date").desc(), F.col("order_id").desc())


def shard_id_collisions(customers: DataFrame) -> DataFrame:
    """Customer ids used on both shards in the same extract, and whether they are one person."""
    se = customers.where(F.col("shard") == "se").select(
        "customer_id", "extract_batch", F.col("email").alias("se_email"),
        F.col("first_name").alias("_sf"), F.col("last_name").alias("_sl"))
    ne = customers.where(F.col("shard") == "ne").select(
        "customer_id", "extract_batch", F.col("email").alias("ne_email"),
        F.col("first_name").alias("_nf"), F.col("last_name").alias("_nl"))
    j = se.join(ne, ["customer_id", "extract_batch"])
    same = (F.col("_sf").eqNullSafe(F.col("_nf")) & F.col("_sl").eqNullSafe(F.col("_nl"))
            & F.col("se_email").eqNullSafe(F.col("ne_email")))
    return j.select("customer_id", "extract_batch", "se_email", "ne_email", same.alias("same_person"))


def federated_extract(customers: DataFrame, products: DataFrame, orders: DataFrame,
                      batch: int = 1) -> DataFrame:
    """One batch extracted the alternative way: customers from both shards, products from the
    first shard only, and one row per distinct order."""
    c = customers.where(F.col("extract_batch") == batch).select(
        F.lit("customer").alias("entity"), F.col("customer_id").alias("entity_id"), "shard")
    p = products.where((F.col("extract_batch") == batch) & (F.col("shard") == "se")).select(
        F.lit("product").alias("entity"), F.col("product_id").alias("entity_id"), "shard")
    o = orders.where(F.col("extract_batch") == batch).dropDuplicates(["order_id"]).select(
        F.lit("order").alias("entity"), F.col("order_id").alias("entity_id"), "shard")
    return c.unionByName(p).unionByName(o)


def constraint_violations(customers: DataFrame, products: DataFrame, orders: DataFrame,
                          staff: DataFrame) -> DataFrame:
    """Row counts breaking each constraint of the source schema (all rules listed, 0 if clean)."""
    merged = merge_shards(customers)
    shared = merged.groupBy("email").agg(F.count_distinct("customer_id").alias("_ids")) \
        .where(F.col("_ids") > 1).select("email")
    email_dup = merged.join(shared, "email", "left_semi").agg(F.count(F.lit(1)).alias("v"))
    state_len = merged.agg(F.count_if(F.col("state").isNotNull() & (F.length("state") != 2)).alias("v"))
    per_order = orders.groupBy("order_id").agg(
        F.max(F.col("quantity") <= 0).alias("_badq"),
        F.max(F.col("total_price").isNull()).alias("_nullp"),
        F.first("customer_id").alias("customer_id"), F.first("product_id").alias("product_id"))
    qty = per_order.agg(F.count_if("_badq").alias("v"))
    tot = per_order.agg(F.count_if("_nullp").alias("v"))
    known_c = customers.select("customer_id").distinct()
    known_p = products.select("product_id").distinct()
    cust_fk = orders.select("order_id", "customer_id").distinct() \
        .join(known_c, "customer_id", "left_anti").select("order_id").distinct() \
        .agg(F.count(F.lit(1)).alias("v"))
    prod_fk = orders.select("order_id", "product_id").distinct() \
        .join(known_p, "product_id", "left_anti").select("order_id").distinct() \
        .agg(F.count(F.lit(1)).alias("v"))
    last = staff.agg(F.max("extract_batch").alias("_last"))
    last_rows = staff.join(last, staff["extract_batch"] == last["_last"], "left_semi") \
        .select("employee_id", "email").distinct()
    emp_shared = last_rows.groupBy("email").agg(F.count_distinct("employee_id").alias("_ids")) \
        .where(F.col("_ids") > 1).select("email")
    emp_dup = last_rows.join(emp_shared, "email", "left_semi").select("employee_id").distinct() \
        .agg(F.count(F.lit(1)).alias("v"))
    dept_fk = staff.agg(F.count_if(F.col("department_id").isNotNull()
                                   & F.col("department_name").isNull()).alias("v"))
    rules = [("customer_email_unique", email_dup), ("customer_state_length", state_len),
             ("order_quantity_positive", qty), ("order_total_not_null", tot),
             ("order_customer_fk", cust_fk), ("order_product_fk", prod_fk),
             ("employee_email_unique", emp_dup), ("employee_department_fk", dept_fk)]
    out = None
    for name, df in rules:
        row = df.select(F.lit(name).alias("rule"), F.col("v").cast("long").alias("violations"))
        out = row if out is None else out.unionByName(row)
    return out


def fact_rows(status: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Resolve surrogate keys and the product's current unit price for inserted orders."""
    ins = status.where(F.col("status") == "inserted")
    c = dim_customer.select(F.col("source_customer_id").alias("customer_id"), "customer_key")
    p = dim_product.select(F.col("source_product_id").alias("product_id"), "product_key",
                           "unit_price")
    j = ins.join(c, "customer_id").join(p, "product_id")
    return j.select(
        F.col("order_id").alias("source_order_id"),
        calendar_parts("order_date")["date_key"].alias("date_key"),
        F.col("customer_id").alias("source_customer_id"),
        F.col("product_id").alias("source_product_id"),
        "quantity", "unit_price", "total_price", "customer_key", "product_key", "extract_batch")
