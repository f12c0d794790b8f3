"""Conform the data dictionary's raw layout to the batch job's raw layout.

The landing files can arrive in the layout the data dictionary describes
(pressure in psi, inspections with a timestamp and a defect type, supplier
performance as one row per delivery, inventory per warehouse). These
functions map each to the raw columns, units and grain the cleaning step
reads, so the same cleaning and reports run on either layout. Text stays raw
(trimming and case folding are the cleaning step's job) and dates become the
``yyyy-MM-dd`` / ``yyyy-MM`` strings the batch layout carries. Columns the
dictionary layout cannot supply are taken from the caller, NULL by default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import lenient_date, lenient_timestamp
from tessera.operators.plant import PSI_PER_BAR
from tessera.sources.schemas import (
    INSPECTIONS,
    MEASUREMENTS,
    PRODUCTION_RUNS,
    SENSOR_READINGS,
    STOCK_SNAPSHOTS,
    SUPPLIER_REPORTS,
)


def _given(value, dtype) -> Column:
    return (value if isinstance(value, Column) else F.lit(value)).cast(dtype)


def _day_text(ts: str) -> Column:
    """The calendar day of a timestamp text as ``yyyy-MM-dd``.

    Text that does not parse keeps its raw date part (what precedes a space
    or ``T``), so cleaning sees the same bad value the batch layout carries.
    """
    raw_day = F.nullif(F.regexp_extract(F.trim(ts), r"^([^ T]*)", 1), F.lit(""))
    return F.coalesce(F.date_format(lenient_timestamp(ts), "yyyy-MM-dd"), raw_day)


def conform_sensors(raw: DataFrame) -> DataFrame:
    """Readings with ``timestamp`` and ``oil_pressure_psi`` to ``reading_timestamp`` and ``pressure_bar``."""
    return raw.select(
        "machine_id", "factory_id", F.col("timestamp").alias("reading_timestamp"),
        F.col("temperature_c").cast("double").alias("temperature_c"),
        F.col("vibration_mm_s").cast("double").alias("vibration_mm_s"),
        (F.col("oil_pressure_psi").cast("double") / F.lit(PSI_PER_BAR)).alias("pressure_bar"),
        F.col("power_consumption_kw").cast("double").alias("power_consumption_kw"),
        "status").select(*SENSOR_READINGS.fieldNames())


def conform_quality(raw: DataFrame, defect_count=None) -> DataFrame:
    """Inspections with ``timestamp``, ``defect_type`` and nested measurements to the batch layout.

    The nested measurements are re-typed field by field into the fixed
    struct (JSON numbers may arrive as integers or text). The dictionary
    records no defect count: by default an inspection counts one defect when
    it names a defect type and its severity is not 'none', else zero; pass
    ``defect_count`` (a column or number) to use a known count instead.
    """
    named = ~F.lower(F.trim(F.coalesce("defect_type", F.lit("")))).isin("", "none")
    found = named & (F.lower(F.trim(F.coalesce(F.col("severity"), F.lit("")))) != "none")
    count = F.when(found, 1).otherwise(0) if defect_count is None else defect_count
    m = F.col("measurements")
    measurements = F.when(m.isNotNull(), F.struct(
        *[m[f.name].cast(f.dataType).alias(f.name) for f in MEASUREMENTS.fields]))
    return raw.select(
        "inspection_id", "product_id", _day_text("timestamp").alias("inspection_date"),
        _given(count, "int").alias("defect_count"), F.col("defect_type").alias("defect_code"),
        "severity", measurements.alias("measurements")).select(*INSPECTIONS.fieldNames())


def conform_supplier(deliveries: DataFrame, supplier_name=None) -> DataFrame:
    """Per-delivery supplier rows rolled up to one report per supplier and month.

    The month is the expected delivery's month. ``on_time_delivery_rate`` is
    the share of delivered orders that arrived on or before the expected
    date; ``supplier_defect_rate`` is one minus the mean quality score (a
    score above 1 is read as a percentage); ``avg_lead_time_days`` is the mean
    days from order to delivery when an ``order_date`` column is present,
    else NULL. One shuffle on (supplier, month) with partial aggregation.
    """
    expected = lenient_date("expected_delivery_date")
    actual = lenient_date("actual_delivery_date")
    score = F.col("quality_score").cast("double")
    score = F.when(score > 1.0, score / 100.0).otherwise(score)
    lead = F.datediff(actual, lenient_date("order_date")).cast("double") \
        if "order_date" in deliveries.columns else F.lit(None).cast("double")
    d = deliveries.select(
        F.col("supplier_id"), F.date_format(expected, "yyyy-MM").alias("report_month"),
        F.col("country"), F.when(actual.isNotNull() & expected.isNotNull(),
                                 (actual <= expected).cast("double")).alias("_on_time"),
        score.alias("_score"), lead.alias("_lead"))
    monthly = d.where(F.col("report_month").isNotNull()).groupBy("supplier_id", "report_month").agg(
        F.max("country").alias("country"), F.avg("_on_time").alias("on_time_delivery_rate"),
        (1.0 - F.avg("_score")).alias("supplier_defect_rate"), F.avg("_lead").alias("avg_lead_time_days"))
    return monthly.withColumn("supplier_name", _given(supplier_name, "string")) \
        .select(*SUPPLIER_REPORTS.fieldNames())


def supplier_months(deliveries: DataFrame) -> DataFrame:
    """Deliveries rolled up to one report per supplier, country and month of actual delivery.

    Repeated rows count once. Defects are weighted by the quantity delivered;
    a rate is NULL where no delivery tells it.
    """
    ordered, expected, actual = (lenient_date(f"{name}_date") for name in ("order", "expected_delivery", "actual_delivery"))
    score, quantity = F.col("quality_score"), F.col("quantity_delivered")
    scored = score.between(0, 100) & (quantity > 0)
    rows = deliveries.distinct().select(
        F.trim("supplier_id").alias("supplier_id"), F.date_format(actual, "yyyy-MM").alias("report_month"),
        F.upper(F.trim("country")).alias("country"), (actual <= expected).cast("double").alias("on_time"),
        F.when(scored, (1 - score / 100) * quantity).alias("defective"), F.when(scored, quantity).alias("weight"),
        F.date_diff(actual, ordered).alias("days"))
    return (rows.where("supplier_id is not null and report_month is not null").groupBy("supplier_id", "report_month", "country")
            .agg(F.avg("on_time").alias("on_time_delivery_rate"), (F.sum("defective") / F.sum("weight")).alias("supplier_defect_rate"),
                 F.avg("days").alias("avg_lead_time_days"))
            .withColumn("supplier_name", F.lit(None).cast("string")).select(*SUPPLIER_REPORTS.fieldNames()))


def conform_production(raw: DataFrame, supplier_id=None, downtime_minutes=None) -> DataFrame:
    """Production records with ``line_id``, ``timestamp`` and ``defect_count`` to the batch layout.

    Supplier and downtime are not in the dictionary layout; pass them as
    columns or constants (NULL otherwise, and cleaning drops rows without a
    downtime).
    """
    return raw.select(
        F.col("line_id").alias("production_line_id"), "factory_id",
        _day_text("timestamp").alias("shift_date"), "shift", "product_id",
        _given(supplier_id, "string").alias("supplier_id"),
        F.col("units_produced").cast("int").alias("units_produced"),
        F.col("defect_count").cast("int").alias("units_defective"),
        _given(downtime_minutes, "double").alias("downtime_minutes")).select(*PRODUCTION_RUNS.fieldNames())


def conform_inventory(raw: DataFrame, daily_usage_rate=None) -> DataFrame:
    """Per-warehouse stock to one snapshot per product and day.

    Stock is what is free to use (on hand minus reserved) summed over
    warehouses, the reorder point is the sum of the warehouses' points and
    the lead time the longest. Usage is not in the dictionary layout.
    """
    free = F.col("quantity_on_hand").cast("long") - F.coalesce(F.col("quantity_reserved").cast("long"), F.lit(0))
    agg = raw.select("product_id", F.col("date").alias("snapshot_date"), free.alias("_free"),
                     "reorder_point", "lead_time_days") \
        .groupBy("product_id", "snapshot_date").agg(
            F.sum("_free").cast("int").alias("stock_level"), F.sum("reorder_point").cast("int").alias("reorder_point"),
            F.max("lead_time_days").cast("int").alias("lead_time_days"))
    return agg.withColumn("daily_usage_rate", _given(daily_usage_rate, "double")) \
        .select(*STOCK_SNAPSHOTS.fieldNames())


CONFORMERS = {
    "sensor_readings": conform_sensors,
    "inspections": conform_quality,
    "supplier_reports": conform_supplier,
    "production_runs": conform_production,
    "stock_snapshots": conform_inventory,
}


def conform_raw(raw: DataFrame, dataset: str, **defaults) -> DataFrame:
    """Conform one landing dataset (named by its batch table) from the dictionary layout."""
    return CONFORMERS[dataset](raw, **defaults)
