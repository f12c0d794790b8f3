"""Plant lake refresh: raw landing tables to partitioned curated tables and analytics reports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import plant as op
from tessera.plans import plant
from tessera.session import checkpointed, few_listing_tasks, new_run_dir, run_concurrently, table_path
from tessera.sources import (
    current_version,
    path_exists,
    publish_version,
    read_curated,
    read_table,
    scan_parquet,
    table_counts,
    write_curated,
    write_report,
)

# curated table -> (raw table, cleaner, partition columns)
CURATED = {
    "clean_production": ("production_runs", op.clean_production, ["factory_id", "shift_date"]),
    "clean_inventory": ("stock_snapshots", op.clean_inventory, ["snapshot_date"]),
    "clean_sensors": ("sensor_readings", op.clean_sensors, ["factory_id", "reading_date"]),
    "clean_quality": ("inspections", op.clean_quality, ["product_id"]),
    "clean_supplier": ("supplier_reports", op.clean_supplier, ["country"]),
}

REPORTS = ("daily_sensor_stats", "defect_by_line_shift", "defect_code_summary", "inventory_risk",
           "supplier_scorecard", "supplier_vs_production", "equipment_monitoring", "sensor_anomaly_impact")


def refresh_lake(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run the daily batch and return one verification row per written table.

    Cleaned tables are written partitioned (production and sensors by
    factory and date, inventory by date, quality by product, supplier by
    country) and re-read, which cuts the lineage before the reports. Each
    report is its own sibling folder. A run writes a complete new version
    under ``out_dir/version=<id>`` and, once every table could be read and
    counted, publishes it: ``current_version`` then names it to readers. A
    failed run changes nothing for them and simply runs again. The five
    cleanings run as concurrent jobs, then six reports; equipment monitoring
    and anomaly impact follow from the written daily sensor report.
    """
    base = out_dir or new_run_dir(spark, "lake")
    version = f"{base.rstrip('/')}/version={uuid.uuid4().hex}"

    def publish(name):
        raw_name, clean, keys = CURATED[name]
        cleaned = clean(read_table(spark, root, raw_name))
        path = f"{version}/curated/{name}"
        write_curated(cleaned, path, keys)
        return read_curated(spark, path, cleaned.schema)

    with few_listing_tasks(spark):  # there is a folder for each product
        curated = dict(zip(CURATED, run_concurrently(publish, list(CURATED))))
    prod, sens = curated["clean_production"], curated["clean_sensors"]
    reports = {
        "daily_sensor_stats": op.daily_sensor_stats(sens),
        "defect_by_line_shift": op.defect_by_line_shift(prod),
        "defect_code_summary": op.defect_code_summary(curated["clean_quality"]),
        "inventory_risk": op.inventory_risk(op.latest_stock_snapshot(curated["clean_inventory"])),
        "supplier_scorecard": op.supplier_scorecard(curated["clean_supplier"]),
        "supplier_vs_production": op.supplier_vs_production(prod, curated["clean_supplier"]),
    }

    def report_path(name):
        return f"{version}/reports/{name}"

    run_concurrently(lambda name: write_report(reports[name], report_path(name)), list(reports))
    # The sensor table is the largest input: it is aggregated once, and the reports built on the
    # daily statistics read the small written report instead of scanning the readings again.
    daily = scan_parquet(spark, report_path("daily_sensor_stats"))
    write_report(op.equipment_monitoring(daily, prod), report_path("equipment_monitoring"))
    monitoring = scan_parquet(spark, report_path("equipment_monitoring"))
    write_report(op.sensor_anomaly_impact(monitoring), report_path("sensor_anomaly_impact"))
    written = [(n, curated[n]) for n in CURATED] + [(n, f"{version}/reports/{n}") for n in REPORTS]
    counts = checkpointed(table_counts(spark, written))
    publish_version(spark, base, version)
    return counts


def lake_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Raw plant files to curated tables and eight reports, with per-table verification counts."""
    return refresh_lake(spark, root)


def curated_partition_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows and files of each folder of the curated tables after a refresh, to watch small files and hot folders."""
    base = new_run_dir(spark, "lake")
    refresh_lake(spark, root, base)
    version = current_version(spark, base)
    folders = None
    for name, (raw, clean, keys) in CURATED.items():
        table = spark.read.schema(clean(read_table(spark, root, raw)).schema).parquet(f"{version}/curated/{name}")
        values = [F.col(key).cast("string") for key in keys] + [F.lit(None).cast("string")]
        rows = table.select(F.lit(name).alias("table_name"), values[0].alias("value_1"), values[1].alias("value_2"),
                            F.col("_metadata.file_path").alias("file"))
        folders = rows if folders is None else folders.unionAll(rows)
    group = ("table_name", "value_1", "value_2")
    folders = (folders.groupBy(*group, "file").agg(F.count("*").alias("n")).groupBy(*group)
               .agg(F.sum("n").alias("row_count"), F.count("*").alias("file_count")))
    folders = checkpointed(folders)
    tables = folders.groupBy("table_name").agg(F.count("*").alias("folder_count"), F.sum("row_count").alias("total"))
    return folders.join(tables, "table_name").select(
        *group, "row_count", "file_count", "folder_count", (F.col("row_count") / F.col("total") * 100).alias("share_pct"))


def landing_gate(spark: SparkSession, landing: str) -> DataFrame:
    """Whether each landing dataset exists, and whether those that must hold files do.

    One metadata scan of the landing folder (file paths and sizes, never
    contents). A dataset's folder may exist without files; production,
    inventory and quality aren't ready then.
    """
    expected = spark.createDataFrame(
        [(dataset, table, needs_files, path_exists(spark, table_path(landing, table))) for dataset, table, needs_files in
         [("production", "production_runs", True), ("inventory", "stock_snapshots", True),
          ("sensors", "sensor_readings", False), ("quality", "inspections", True),
          ("supplier", "supplier_reports", False)]], "dataset string, table string, needs_files boolean, exists boolean")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true") \
        .option("pathGlobFilter", "*.parquet").load(landing).select("path", "length")
    table = F.regexp_extract("path", r"/([^/]+)\.parquet(/|$)", 1)
    per = files.groupBy(table.alias("table")).agg(F.count(F.lit(1)).alias("file_count"),
                                                  F.sum("length").alias("total_bytes"))
    n = F.coalesce(F.col("file_count"), F.lit(0)).cast("long")
    return expected.join(per, "table", "left").select(
        "dataset", "table", "exists", n.alias("file_count"), F.coalesce(F.col("total_bytes"), F.lit(0)).cast("long").alias("total_bytes"),
        (F.col("exists") & (~F.col("needs_files") | (n >= 1))).alias("ready"))


LAKE_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS row_count, {ncols} AS column_count"
    for name, sql, ncols in [
        ("clean_production", plant.CLEAN_PRODUCTION_SQL, 9), ("clean_inventory", plant.CLEAN_INVENTORY_SQL, 6),
        ("clean_sensors", plant.CLEAN_SENSORS_SQL, 7), ("clean_quality", plant.CLEAN_QUALITY_SQL, 6),
        ("clean_supplier", plant.CLEAN_SUPPLIER_SQL, 7), ("daily_sensor_stats", plant.DAILY_SENSOR_STATS_SQL, 8),
        ("defect_by_line_shift", plant.DEFECT_BY_LINE_SHIFT_SQL, 8),
        ("defect_code_summary", plant.DEFECT_CODE_SUMMARY_SQL, 5), ("inventory_risk", plant.INVENTORY_RISK_SQL, 9),
        ("supplier_scorecard", plant.SUPPLIER_SCORECARD_SQL, 10),
        ("supplier_vs_production", plant.SUPPLIER_VS_PRODUCTION_SQL, 8),
        ("equipment_monitoring", plant.EQUIPMENT_MONITORING_SQL, 13),
        ("sensor_anomaly_impact", plant.SENSOR_ANOMALY_IMPACT_SQL, 4)])
