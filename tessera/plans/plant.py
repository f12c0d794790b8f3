"""Manufacturing queries: cleaned plant datasets, joins and quality/inventory/supplier reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import lenient_date, lenient_timestamp
from tessera.operators import layout
from tessera.operators import plant as op
from tessera.operators.relational import top_n
from tessera.sources import read_table


# ---------------------------------------------------------------- cleaning

def clean_production(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned production runs."""
    return op.clean_production(read_table(spark, root, "production_runs"))


def clean_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned stock snapshots."""
    return op.clean_inventory(read_table(spark, root, "stock_snapshots"))


def clean_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned sensor readings with UTC reading time and date."""
    return op.clean_sensors(read_table(spark, root, "sensor_readings"))


def clean_quality(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned inspections."""
    return op.clean_quality(read_table(spark, root, "inspections"))


def clean_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned monthly supplier reports with rates as fractions."""
    return op.clean_supplier(read_table(spark, root, "supplier_reports"))


CLEANERS = {
    "production": ("production_runs", op.clean_production),
    "inventory": ("stock_snapshots", op.clean_inventory),
    "sensors": ("sensor_readings", op.clean_sensors),
    "quality": ("inspections", op.clean_quality),
    "supplier": ("supplier_reports", op.clean_supplier),
}


def cleaning_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows before and after cleaning for each plant dataset."""
    frames = []
    for name, (table, clean) in CLEANERS.items():
        raw = read_table(spark, root, table)
        raw_n = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
        clean_n = clean(raw).agg(F.count(F.lit(1)).alias("clean_rows"))
        frames.append(raw_n.crossJoin(clean_n).select(
            F.lit(name).alias("dataset"), "raw_rows", "clean_rows",
            (F.col("raw_rows") - F.col("clean_rows")).alias("dropped_rows")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------- reports

def daily_sensor_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per factory and day sensor statistics."""
    return op.daily_sensor_stats(clean_sensors(spark, root))


def defect_by_line_shift(spark: SparkSession, root: str) -> DataFrame:
    """Defect rate, output and downtime per factory, line and shift."""
    return op.defect_by_line_shift(clean_production(spark, root))


def defect_code_summary(spark: SparkSession, root: str) -> DataFrame:
    """Inspections and defects per defect code and severity."""
    return op.defect_code_summary(clean_quality(spark, root))


def latest_stock_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each product's newest cleaned snapshot rows."""
    return op.latest_stock_snapshot(clean_inventory(spark, root))


def inventory_risk(spark: SparkSession, root: str) -> DataFrame:
    """Stock gap, at-risk flag and days to stock-out on the latest snapshots."""
    return op.inventory_risk(latest_stock_snapshot(spark, root))


def supplier_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Supplier performance status and risk level."""
    return op.supplier_scorecard(clean_supplier(spark, root))


def supplier_vs_production(spark: SparkSession, root: str) -> DataFrame:
    """Supplier rates beside the output and defect rate of the production they supplied."""
    return op.supplier_vs_production(clean_production(spark, root), clean_supplier(spark, root))


def equipment_monitoring(spark: SparkSession, root: str) -> DataFrame:
    """Production runs with the same factory-day sensor statistics."""
    return op.equipment_monitoring(daily_sensor_stats(spark, root), clean_production(spark, root))


def sensor_anomaly_impact(spark: SparkSession, root: str) -> DataFrame:
    """Downtime and defect rate on days with and without sensor anomalies."""
    return op.sensor_anomaly_impact(equipment_monitoring(spark, root))


def production_quality_join(spark: SparkSession, root: str) -> DataFrame:
    """Each production run beside every inspection of its product."""
    return op.production_quality(clean_production(spark, root), clean_quality(spark, root))


def production_supplier_join(spark: SparkSession, root: str) -> DataFrame:
    """Each production run beside every monthly report of its supplier."""
    return op.production_supplier(clean_production(spark, root), clean_supplier(spark, root))


def defect_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Factory by shift matrix of mean line defect rates."""
    return op.defect_pivot(defect_by_line_shift(spark, root))


def night_shift_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Night-shift defect rate relative to the day shift per factory."""
    return op.night_shift_uplift(defect_pivot(spark, root))


def defect_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line and correlation of production on supplier defect rate."""
    return op.defect_trend(supplier_vs_production(spark, root))


def stockout_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts of latest snapshots at risk and running out within a week."""
    return op.stockout_summary(inventory_risk(spark, root))


def top_line_shift_defects(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The line and shift groups with the highest defect rate."""
    report = defect_by_line_shift(spark, root).select(
        "factory_id", "production_line_id", "shift", "total_units_produced",
        "total_units_defective", "defect_rate_pct")
    order = [F.col("defect_rate_pct").desc_nulls_last(), F.col("factory_id").asc_nulls_first(),
             F.col("production_line_id").asc_nulls_first(), F.col("shift").asc_nulls_first()]
    return top_n(report, order, n).withColumn("rank", F.col("rank").cast("int"))


def top_defect_codes(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The defect code and severity pairs with the most defects."""
    summary = defect_code_summary(spark, root).select(
        "defect_code", "severity", "total_defects", "inspection_count")
    order = [F.col("total_defects").desc_nulls_last(), F.col("defect_code").asc_nulls_last(),
             F.col("severity").asc_nulls_last()]
    return top_n(summary, order, n).withColumn("rank", F.col("rank").cast("int"))


def most_urgent_stock(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """At-risk products that run out soonest."""
    risk = inventory_risk(spark, root).where(F.col("at_risk")).select(
        "product_id", "snapshot_date", "stock_level", "reorder_point", "days_to_stockout")
    order = [F.col("days_to_stockout").asc_nulls_last(), F.col("product_id").asc_nulls_last(),
             F.col("snapshot_date").asc_nulls_last()]
    return top_n(risk, order, n).withColumn("rank", F.col("rank").cast("int"))


def defect_share(spark: SparkSession, root: str) -> DataFrame:
    """Share and cumulative share of defects per code and severity."""
    return op.defect_share(defect_code_summary(spark, root))


def machine_baselines(spark: SparkSession, root: str) -> DataFrame:
    """Per machine temperature and vibration baselines from raw readings."""
    return op.machine_baselines(read_table(spark, root, "sensor_readings"))


def maintenance_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each machine's temperature and vibration peaks a week ahead, and whether it needs service before."""
    return op.maintenance_forecast(clean_sensors(spark, root))


def approx_vibration_p95(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based per machine vibration p95."""
    return op.approx_vibration_p95(read_table(spark, root, "sensor_readings"))


def tolerance_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Per product, measured inspections outside their tolerance, and those that passed all the same."""
    rows = read_table(spark, root, "inspections").where("inspection_id is not null and product_id is not null").distinct()
    size = F.col("measurements")
    measured = rows.select(F.trim("product_id").alias("product_id"), F.lower(F.trim("severity")).alias("severity"),
                           (F.abs(size["deviation_mm"]) > size["tolerance_mm"]).alias("breach")).where("breach is not null")
    return measured.groupBy("product_id").agg(
        F.count("*").alias("measured"), F.count_if("breach").alias("breaches"),
        (F.count_if("breach") / F.count("*") * 100).alias("breach_pct"),
        F.count_if(F.col("breach") & F.col("severity").eqNullSafe("none")).alias("passed_breaches"))


def conform_quality_layout(spark: SparkSession, root: str) -> DataFrame:
    """Timestamped inspections in the columns of the batch job's inspections."""
    raw = read_table(spark, root, "quality_inspections")
    readable = F.when(lenient_timestamp("timestamp").isNotNull(), F.col("timestamp"))
    rows = layout.conform_quality(raw.withColumn("timestamp", readable))
    return rows.select("inspection_id", "product_id", lenient_date("inspection_date").alias("inspection_date"),
                       "defect_count", "defect_code", "severity", "measurements.*")


def conform_supplier_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Supplier deliveries rolled up to one report per supplier, country and month of delivery."""
    return layout.supplier_months(read_table(spark, root, "supplier_deliveries"))


# ---------------------------------------------------------------- DuckDB statements of the results

CLEAN_PRODUCTION_SQL = """
SELECT production_line_id, trim(factory_id) AS factory_id,
       try_strptime(shift_date, '%Y-%m-%d')::DATE AS shift_date,
       lower(trim(shift)) AS shift, product_id, supplier_id,
       units_produced, units_defective, downtime_minutes
FROM (SELECT DISTINCT * FROM production_runs)
WHERE production_line_id IS NOT NULL AND factory_id IS NOT NULL AND shift_date IS NOT NULL
  AND units_produced >= 0 AND units_defective >= 0 AND downtime_minutes >= 0
"""

CLEAN_INVENTORY_SQL = """
SELECT trim(product_id) AS product_id, try_strptime(snapshot_date, '%Y-%m-%d')::DATE AS snapshot_date,
       stock_level, reorder_point, lead_time_days, daily_usage_rate
FROM (SELECT DISTINCT * FROM stock_snapshots)
WHERE product_id IS NOT NULL AND snapshot_date IS NOT NULL AND stock_level >= 0 AND reorder_point >= 0
"""

_SENSOR_TS = """CASE WHEN regexp_full_match(reading_timestamp,
        '\\d{4}-\\d{2}-\\d{2}( \\d{2}:\\d{2}:\\d{2}|T\\d{2}:\\d{2}:\\d{2}Z?)')
     THEN try_strptime(replace(replace(reading_timestamp, 'T', ' '), 'Z', ''), '%Y-%m-%d %H:%M:%S') END"""

CLEAN_SENSORS_SQL = f"""
SELECT trim(machine_id) AS machine_id, trim(factory_id) AS factory_id,
       {_SENSOR_TS} AS reading_timestamp,
       ({_SENSOR_TS})::DATE AS reading_date,
       temperature_c, vibration_mm_s, pressure_bar
FROM (SELECT DISTINCT * FROM sensor_readings)
WHERE machine_id IS NOT NULL AND factory_id IS NOT NULL AND reading_timestamp IS NOT NULL
  AND temperature_c BETWEEN -20 AND 500 AND vibration_mm_s >= 0 AND pressure_bar >= 0
"""

CLEAN_QUALITY_SQL = """
SELECT inspection_id, trim(product_id) AS product_id,
       try_strptime(inspection_date, '%Y-%m-%d')::DATE AS inspection_date, defect_count,
       lower(trim(defect_code)) AS defect_code, lower(trim(severity)) AS severity
FROM (SELECT DISTINCT * FROM inspections)
WHERE inspection_id IS NOT NULL AND product_id IS NOT NULL AND inspection_date IS NOT NULL
  AND defect_count >= 0
"""

CLEAN_SUPPLIER_SQL = """
SELECT trim(supplier_id) AS supplier_id,
       CASE WHEN regexp_full_match(report_month, '\\d{4}-\\d{2}')
            THEN try_strptime(report_month || '-01', '%Y-%m-%d')::DATE END AS report_month,
       supplier_name, trim(country) AS country, on_time_delivery_rate, supplier_defect_rate,
       avg_lead_time_days
FROM (SELECT supplier_id, report_month, supplier_name, country,
             CASE WHEN on_time_delivery_rate > 1 THEN on_time_delivery_rate / 100.0
                  ELSE on_time_delivery_rate END AS on_time_delivery_rate,
             CASE WHEN supplier_defect_rate > 1 THEN supplier_defect_rate / 100.0
                  ELSE supplier_defect_rate END AS supplier_defect_rate,
             avg_lead_time_days
      FROM (SELECT DISTINCT * FROM supplier_reports))
WHERE supplier_id IS NOT NULL AND report_month IS NOT NULL
  AND on_time_delivery_rate BETWEEN 0 AND 1 AND supplier_defect_rate BETWEEN 0 AND 1
"""

CLEANING_COUNTS_SQL = f"""
SELECT 'production' AS dataset, (SELECT count(*) FROM production_runs) AS raw_rows,
       (SELECT count(*) FROM ({CLEAN_PRODUCTION_SQL})) AS clean_rows
UNION ALL SELECT 'inventory', (SELECT count(*) FROM stock_snapshots), (SELECT count(*) FROM ({CLEAN_INVENTORY_SQL}))
UNION ALL SELECT 'sensors', (SELECT count(*) FROM sensor_readings), (SELECT count(*) FROM ({CLEAN_SENSORS_SQL}))
UNION ALL SELECT 'quality', (SELECT count(*) FROM inspections), (SELECT count(*) FROM ({CLEAN_QUALITY_SQL}))
UNION ALL SELECT 'supplier', (SELECT count(*) FROM supplier_reports), (SELECT count(*) FROM ({CLEAN_SUPPLIER_SQL}))
"""
CLEANING_COUNTS_SQL = f"""SELECT dataset, raw_rows, clean_rows, raw_rows - clean_rows AS dropped_rows
FROM ({CLEANING_COUNTS_SQL})"""

DAILY_SENSOR_STATS_SQL = f"""
SELECT factory_id, reading_date, avg(temperature_c) AS avg_temp_c, max(temperature_c) AS max_temp_c,
       avg(vibration_mm_s) AS avg_vibration, max(vibration_mm_s) AS max_vibration,
       avg(pressure_bar) AS avg_pressure, count(machine_id) AS sensor_readings_count
FROM ({CLEAN_SENSORS_SQL}) GROUP BY factory_id, reading_date
"""

DEFECT_BY_LINE_SHIFT_SQL = f"""
SELECT factory_id, production_line_id, shift, p AS total_units_produced, d AS total_units_defective,
       total_downtime_minutes, shift_count,
       CASE WHEN p > 0 THEN ((20000 * d + p) // (2 * p)) / 100.0 END AS defect_rate_pct
FROM (SELECT factory_id, production_line_id, shift, sum(units_produced)::BIGINT AS p,
             sum(units_defective)::BIGINT AS d, sum(downtime_minutes) AS total_downtime_minutes,
             count(shift_date) AS shift_count
      FROM ({CLEAN_PRODUCTION_SQL}) GROUP BY ALL)
ORDER BY defect_rate_pct DESC NULLS LAST, factory_id, production_line_id, shift
"""

DEFECT_CODE_SUMMARY_SQL = f"""
SELECT defect_code, severity, count(*) AS inspection_count, sum(defect_count)::BIGINT AS total_defects,
       avg(defect_count) AS avg_defects_per_inspection
FROM ({CLEAN_QUALITY_SQL}) GROUP BY defect_code, severity
"""

LATEST_STOCK_SNAPSHOT_SQL = f"""
SELECT product_id, snapshot_date, stock_level, reorder_point, lead_time_days, daily_usage_rate
FROM (SELECT *, max(snapshot_date) OVER (PARTITION BY product_id) AS newest FROM ({CLEAN_INVENTORY_SQL}))
WHERE snapshot_date = newest OR newest IS NULL
"""

INVENTORY_RISK_SQL = f"""
SELECT *, stock_level - reorder_point AS stock_gap, stock_level <= reorder_point AS at_risk,
       CASE WHEN daily_usage_rate > 0 THEN
            sign(stock_level / daily_usage_rate) * floor(abs(stock_level / daily_usage_rate) * 10.0 + 0.5) / 10.0
       END AS days_to_stockout
FROM ({LATEST_STOCK_SNAPSHOT_SQL})
ORDER BY stock_gap, product_id
"""

SUPPLIER_SCORECARD_SQL = f"""
SELECT *, CASE WHEN avg_on_time_delivery_rate < 0.90 THEN 'BELOW_TARGET' ELSE 'OK' END AS delivery_status,
       CASE WHEN avg_supplier_defect_rate > 0.05 THEN 'HIGH_DEFECT' ELSE 'OK' END AS quality_status,
       CASE WHEN avg_on_time_delivery_rate < 0.90 AND avg_supplier_defect_rate > 0.05 THEN 'HIGH'
            WHEN avg_on_time_delivery_rate < 0.90 OR avg_supplier_defect_rate > 0.05 THEN 'MEDIUM'
            ELSE 'LOW' END AS risk_level
FROM (SELECT supplier_id, supplier_name, country,
             avg(on_time_delivery_rate) AS avg_on_time_delivery_rate,
             avg(supplier_defect_rate) AS avg_supplier_defect_rate,
             avg(avg_lead_time_days) AS avg_lead_time_days, count(report_month) AS months_reported
      FROM ({CLEAN_SUPPLIER_SQL}) GROUP BY ALL)
ORDER BY avg_supplier_defect_rate DESC
"""

PRODUCTION_SUPPLIER_JOIN_SQL = f"""
SELECT p.production_line_id, p.factory_id, p.shift_date, p.shift, p.product_id, p.supplier_id,
       p.units_produced, p.units_defective, s.supplier_name, s.country, s.on_time_delivery_rate,
       s.supplier_defect_rate
FROM ({CLEAN_PRODUCTION_SQL}) p JOIN ({CLEAN_SUPPLIER_SQL}) s ON p.supplier_id = s.supplier_id
"""

SUPPLIER_VS_PRODUCTION_SQL = f"""
SELECT supplier_id, supplier_name, country, avg(supplier_defect_rate) AS avg_supplier_defect_rate,
       avg(on_time_delivery_rate) AS avg_on_time_delivery_rate,
       sum(units_produced)::BIGINT AS total_units_produced,
       sum(units_defective)::BIGINT AS total_units_defective,
       CASE WHEN sum(units_produced) > 0 THEN
            ((20000 * sum(units_defective) + sum(units_produced)) // (2 * sum(units_produced)))::BIGINT / 100.0
       END AS production_defect_rate_pct
FROM ({PRODUCTION_SUPPLIER_JOIN_SQL}) GROUP BY supplier_id, supplier_name, country
"""

PRODUCTION_QUALITY_JOIN_SQL = f"""
SELECT p.*, q.inspection_id, q.inspection_date, q.defect_count, q.defect_code, q.severity
FROM ({CLEAN_PRODUCTION_SQL}) p LEFT JOIN ({CLEAN_QUALITY_SQL}) q ON p.product_id = q.product_id
"""

EQUIPMENT_MONITORING_SQL = f"""
SELECT p.factory_id, p.shift_date, p.production_line_id, p.shift, p.units_produced, p.units_defective,
       p.downtime_minutes, d.avg_temp_c, d.max_temp_c, d.avg_vibration, d.max_vibration,
       d.avg_pressure, d.sensor_readings_count
FROM ({CLEAN_PRODUCTION_SQL}) p
JOIN ({DAILY_SENSOR_STATS_SQL}) d ON p.factory_id = d.factory_id AND p.shift_date = d.reading_date
"""

SENSOR_ANOMALY_IMPACT_SQL = f"""
SELECT coalesce(max_temp_c > 200 OR max_vibration > 15, false) AS any_anomaly, count(*) AS shift_count,
       avg(downtime_minutes) AS avg_downtime_minutes,
       avg(CASE WHEN units_produced <> 0 THEN units_defective / units_produced * 100.0 END) AS avg_defect_rate_pct
FROM ({EQUIPMENT_MONITORING_SQL}) GROUP BY 1
"""

DEFECT_PIVOT_SQL = f"""
SELECT factory_id, avg(defect_rate_pct) FILTER (WHERE shift = 'day') AS day,
       avg(defect_rate_pct) FILTER (WHERE shift = 'evening') AS evening,
       avg(defect_rate_pct) FILTER (WHERE shift = 'night') AS night
FROM ({DEFECT_BY_LINE_SHIFT_SQL}) GROUP BY factory_id
"""

NIGHT_SHIFT_UPLIFT_SQL = f"""
SELECT factory_id, day, night, CASE WHEN day <> 0 THEN night / day END AS uplift_ratio
FROM ({DEFECT_PIVOT_SQL})
"""

DEFECT_TREND_SQL = f"""
WITH xy AS (SELECT avg_supplier_defect_rate AS x, production_defect_rate_pct AS y
            FROM ({SUPPLIER_VS_PRODUCTION_SQL}) WHERE avg_supplier_defect_rate IS NOT NULL
              AND production_defect_rate_pct IS NOT NULL),
     s AS (SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, corr(y, x) AS correlation,
                  min(x) AS lo, max(x) AS hi, count(DISTINCT x) AS nx FROM xy),
     g AS (SELECT i::INT AS point_no, CASE WHEN i = 99 THEN hi ELSE lo + i * ((hi - lo) / 99.0) END AS x,
                  slope, intercept, correlation, nx FROM s, range(100) t(i))
SELECT point_no, x, CASE WHEN nx >= 2 THEN intercept + slope * x END AS y_fit,
       CASE WHEN nx >= 2 THEN slope END AS slope, CASE WHEN nx >= 2 THEN intercept END AS intercept,
       CASE WHEN nx >= 2 THEN correlation END AS correlation
FROM g ORDER BY point_no
"""

STOCKOUT_SUMMARY_SQL = f"""
SELECT count(*) AS total_rows, count(*) FILTER (WHERE at_risk) AS at_risk_rows,
       count(*) FILTER (WHERE at_risk AND days_to_stockout < 7) AS under_7_days
FROM ({INVENTORY_RISK_SQL})
"""

TOP_LINE_SHIFT_DEFECTS_SQL = f"""
SELECT (row_number() OVER (ORDER BY defect_rate_pct DESC NULLS LAST, factory_id NULLS FIRST,
        production_line_id NULLS FIRST, shift NULLS FIRST))::INT AS rank,
       factory_id, production_line_id, shift, total_units_produced, total_units_defective, defect_rate_pct
FROM ({DEFECT_BY_LINE_SHIFT_SQL}) ORDER BY rank LIMIT 20
"""

TOP_DEFECT_CODES_SQL = f"""
SELECT (row_number() OVER (ORDER BY total_defects DESC NULLS LAST, defect_code NULLS LAST,
        severity NULLS LAST))::INT AS rank, defect_code, severity, total_defects, inspection_count
FROM ({DEFECT_CODE_SUMMARY_SQL}) ORDER BY rank LIMIT 10
"""

MOST_URGENT_STOCK_SQL = f"""
SELECT (row_number() OVER (ORDER BY days_to_stockout NULLS LAST, product_id, snapshot_date))::INT AS rank,
       product_id, snapshot_date, stock_level, reorder_point, days_to_stockout
FROM ({INVENTORY_RISK_SQL}) WHERE at_risk ORDER BY rank LIMIT 20
"""

DEFECT_SHARE_SQL = f"""
WITH s AS (SELECT defect_code, severity, total_defects, sum(total_defects) OVER () AS total
           FROM ({DEFECT_CODE_SUMMARY_SQL}))
SELECT (row_number() OVER w)::INT AS position, defect_code, severity, total_defects,
       CASE WHEN total <> 0 THEN total_defects * 100.0 / total END AS share_pct,
       CASE WHEN total <> 0 THEN sum(total_defects) OVER (w ROWS UNBOUNDED PRECEDING) * 100.0 / total END
         AS cumulative_pct
FROM s WINDOW w AS (ORDER BY total_defects DESC, defect_code NULLS LAST, severity NULLS LAST)
"""

_BASELINE_ROWS = """(SELECT * FROM sensor_readings
   WHERE temperature_c BETWEEN -20 AND 500 AND vibration_mm_s >= 0)"""

MACHINE_BASELINES_SQL = f"""
WITH r AS {_BASELINE_ROWS},
m AS (SELECT machine_id, avg(temperature_c) AS temp_mean, stddev_samp(temperature_c) AS temp_std,
             avg(vibration_mm_s) AS vib_mean, stddev_samp(vibration_mm_s) AS vib_std,
             count(machine_id) AS reading_count, count(*) AS n
      FROM r GROUP BY machine_id),
c AS (SELECT machine_id, vibration_mm_s AS v,
             count(*) OVER (PARTITION BY machine_id ORDER BY vibration_mm_s
                            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le
      FROM r),
p AS (SELECT c.machine_id, min(v) AS vib_p95 FROM c JOIN m ON c.machine_id IS NOT DISTINCT FROM m.machine_id
      WHERE le * 100 >= 95 * n GROUP BY c.machine_id)
SELECT m.machine_id, temp_mean, temp_std, vib_mean, vib_std, vib_p95, reading_count
FROM m LEFT JOIN p ON m.machine_id IS NOT DISTINCT FROM p.machine_id
"""

TOLERANCE_BREACHES_SQL = """
WITH m AS (SELECT trim(product_id) AS product_id, lower(trim(severity)) AS severity,
                  abs(measurements.deviation_mm) > measurements.tolerance_mm AS breach
           FROM (SELECT DISTINCT * FROM inspections) WHERE inspection_id IS NOT NULL AND product_id IS NOT NULL)
SELECT product_id, count(*) AS measured, count(*) FILTER (breach) AS breaches,
       count(*) FILTER (breach) / count(*) * 100 AS breach_pct,
       count(*) FILTER (breach AND severity = 'none') AS passed_breaches
FROM m WHERE breach IS NOT NULL GROUP BY product_id
"""

CONFORM_SUPPLIER_DELIVERIES_SQL = """
WITH d AS (SELECT trim(supplier_id) AS supplier_id, upper(trim(country)) AS country, quality_score, quantity_delivered,
                  try_strptime(order_date, '%Y-%m-%d')::DATE AS ordered,
                  try_strptime(expected_delivery_date, '%Y-%m-%d')::DATE AS expected,
                  try_strptime(actual_delivery_date, '%Y-%m-%d')::DATE AS actual
           FROM (SELECT DISTINCT * FROM supplier_deliveries))
SELECT supplier_id, strftime(actual, '%Y-%m') AS report_month, NULL::VARCHAR AS supplier_name, country,
       avg((actual <= expected)::INT) AS on_time_delivery_rate,
       sum((1 - quality_score / 100) * quantity_delivered) FILTER (quality_score BETWEEN 0 AND 100 AND quantity_delivered > 0)
         / sum(quantity_delivered) FILTER (quality_score BETWEEN 0 AND 100 AND quantity_delivered > 0) AS supplier_defect_rate,
       avg(actual - ordered) AS avg_lead_time_days
FROM d WHERE supplier_id IS NOT NULL AND actual IS NOT NULL GROUP BY ALL
"""

MAINTENANCE_FORECAST_SQL = f"""
WITH p AS (SELECT machine_id, reading_date, max(temperature_c) AS t, max(vibration_mm_s) AS v, date_diff('day', DATE '2000-01-01', reading_date)::DOUBLE AS d
           FROM ({CLEAN_SENSORS_SQL}) WHERE reading_date IS NOT NULL GROUP BY machine_id, reading_date),
f AS (SELECT machine_id, count(*) AS days, max(reading_date) AS last_date, regr_intercept(t, d) + regr_slope(t, d) * (max(d) + 7) AS temp_forecast,
             regr_intercept(v, d) + regr_slope(v, d) * (max(d) + 7) AS vib_forecast FROM p GROUP BY machine_id)
SELECT *, coalesce(temp_forecast > 200 OR vib_forecast > 15, false) AS service_due FROM f
"""
