"""Explicit schemas of the raw tables as the jobs receive them.

Schemas are fixed rather than inferred: inference costs a full pass over the
data and silently changes types when a file holds only malformed values.
"""

from pyspark.sql import types as T

S, D, I, L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SENSOR_READINGS = _schema(
    ("machine_id", S), ("factory_id", S), ("reading_timestamp", S), ("temperature_c", D),
    ("vibration_mm_s", D), ("pressure_bar", D), ("power_consumption_kw", D), ("status", S))

PRODUCTION_RUNS = _schema(
    ("production_line_id", S), ("factory_id", S), ("shift_date", S), ("shift", S),
    ("product_id", S), ("supplier_id", S), ("units_produced", I), ("units_defective", I),
    ("downtime_minutes", D))

STOCK_SNAPSHOTS = _schema(
    ("product_id", S), ("snapshot_date", S), ("stock_level", I), ("reorder_point", I),
    ("lead_time_days", I), ("daily_usage_rate", D))

MEASUREMENTS = _schema(("dimension_mm", D), ("tolerance_mm", D), ("deviation_mm", D))

INSPECTIONS = _schema(
    ("inspection_id", S), ("product_id", S), ("inspection_date", S), ("defect_count", I),
    ("defect_code", S), ("severity", S), ("measurements", MEASUREMENTS))

SUPPLIER_REPORTS = _schema(
    ("supplier_id", S), ("report_month", S), ("supplier_name", S), ("country", S),
    ("on_time_delivery_rate", D), ("supplier_defect_rate", D), ("avg_lead_time_days", D))

SHOP_CUSTOMERS = _schema(
    ("customer_id", L), ("first_name", S), ("last_name", S), ("email", S), ("city", S),
    ("state", S), ("created_at", T.TimestampNTZType()), ("shard", S), ("extract_batch", I))

SHOP_PRODUCTS = _schema(
    ("product_id", L), ("product_name", S), ("category", S), ("unit_price", T.DecimalType(10, 2)),
    ("created_at", T.TimestampNTZType()), ("shard", S), ("extract_batch", I))

SHOP_ORDERS = _schema(
    ("order_id", L), ("customer_id", L), ("product_id", L), ("quantity", I),
    ("total_price", T.DecimalType(10, 2)), ("order_date", T.DateType()), ("shard", S),
    ("extract_batch", I))

STAFF = _schema(
    ("employee_id", L), ("first_name", S), ("last_name", S), ("email", S), ("department_id", I),
    ("department_name", S), ("department_location", S), ("hire_date", T.DateType()),
    ("job_title", S), ("extract_batch", I))

PRICE_BARS = _schema(
    ("symbol", S), ("ts", T.TimestampType()), ("open", D), ("high", D), ("low", D),
    ("close", D), ("volume", D))

LOANS = _schema(
    ("loan_id", L), ("application_date", T.DateType()), ("amount", D), ("balance", D),
    ("interest_rate", D), ("term_months", I), ("grade", S), ("segment", S), ("purpose", S),
    ("annual_income", D), ("debt_to_income", D), ("employment_years", I),
    ("delinquencies_2y", I), ("defaulted", I))

PROGRAMS = _schema(
    ("institution", S), ("institution_type", S), ("cip_code", S), ("degree_level", S),
    ("year", I), ("graduates", L), ("unemployed", L), ("median_debt", D), ("median_earnings", D))

# The telemetry message as the broker carries it: eight nullable fields.
TELEMETRY_MESSAGE = _schema(
    ("machine_id", S), ("factory_id", S), ("timestamp", S), ("temperature_c", D),
    ("vibration_mm_s", D), ("power_consumption_kw", D), ("oil_pressure_psi", D), ("status", S))

RAW = {
    "sensor_readings": SENSOR_READINGS,
    "production_runs": PRODUCTION_RUNS,
    "stock_snapshots": STOCK_SNAPSHOTS,
    "inspections": INSPECTIONS,
    "supplier_reports": SUPPLIER_REPORTS,
    "shop_customers": SHOP_CUSTOMERS,
    "shop_products": SHOP_PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "staff": STAFF,
    "price_bars": PRICE_BARS,
    "loans": LOANS,
    "programs": PROGRAMS,
}
