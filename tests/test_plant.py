import pytest
from tessera.plans import plant
from tests.oracle import assert_same, assert_same_summary

CASES = [
    ("clean_production", plant.CLEAN_PRODUCTION_SQL),
    ("clean_inventory", plant.CLEAN_INVENTORY_SQL),
    ("clean_sensors", plant.CLEAN_SENSORS_SQL),
    ("clean_quality", plant.CLEAN_QUALITY_SQL),
    ("clean_supplier", plant.CLEAN_SUPPLIER_SQL),
    ("cleaning_counts", plant.CLEANING_COUNTS_SQL),
    ("daily_sensor_stats", plant.DAILY_SENSOR_STATS_SQL),
    ("defect_by_line_shift", plant.DEFECT_BY_LINE_SHIFT_SQL),
    ("defect_code_summary", plant.DEFECT_CODE_SUMMARY_SQL),
    ("latest_stock_snapshot", plant.LATEST_STOCK_SNAPSHOT_SQL),
    ("inventory_risk", plant.INVENTORY_RISK_SQL),
    ("supplier_scorecard", plant.SUPPLIER_SCORECARD_SQL),
    ("supplier_vs_production", plant.SUPPLIER_VS_PRODUCTION_SQL),
    ("equipment_monitoring", plant.EQUIPMENT_MONITORING_SQL),
    ("sensor_anomaly_impact", plant.SENSOR_ANOMALY_IMPACT_SQL),
    ("production_supplier_join", plant.PRODUCTION_SUPPLIER_JOIN_SQL),
    ("defect_pivot", plant.DEFECT_PIVOT_SQL),
    ("night_shift_uplift", plant.NIGHT_SHIFT_UPLIFT_SQL),
    ("defect_trend", plant.DEFECT_TREND_SQL),
    ("stockout_summary", plant.STOCKOUT_SUMMARY_SQL),
    ("top_line_shift_defects", plant.TOP_LINE_SHIFT_DEFECTS_SQL),
    ("top_defect_codes", plant.TOP_DEFECT_CODES_SQL),
    ("most_urgent_stock", plant.MOST_URGENT_STOCK_SQL),
    ("defect_share", plant.DEFECT_SHARE_SQL),
    ("machine_baselines", plant.MACHINE_BASELINES_SQL),
    ("maintenance_forecast", plant.MAINTENANCE_FORECAST_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, name, sql, which, sf001, odd):
    root = sf001 if which == "sf0.01" else odd
    assert_same(getattr(plant, name)(spark, root), root, sql, rel=1e-6)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_fan_out_join_summary(spark, which, sf001, odd):
    root = sf001 if which == "sf0.01" else odd
    assert_same_summary(plant.production_quality_join(spark, root), root,
                        plant.PRODUCTION_QUALITY_JOIN_SQL, rel=1e-9)


def test_dictionary_sensor_layout_converts_psi_to_bar(spark):
    from tessera.operators import layout
    # Made-up readings in the data dictionary's layout.
    raw = spark.createDataFrame(
        [("M1", "F01", "2026-01-01T00:00:05Z", 80.0, 2.0, 12.0, 14.5038, "running"),
         ("M2", "F02", None, None, None, None, None, None)],
        "machine_id string, factory_id string, timestamp string, temperature_c double, vibration_mm_s double, "
        "power_consumption_kw double, oil_pressure_psi double, status string")
    rows = {r.machine_id: r for r in layout.conform_raw(raw, "sensor_readings").collect()}
    assert rows["M1"].pressure_bar == pytest.approx(1.0) and rows["M1"].reading_timestamp == "2026-01-01T00:00:05Z"
    assert rows["M2"].pressure_bar is None
    assert layout.conform_raw(raw, "sensor_readings").columns == [
        "machine_id", "factory_id", "reading_timestamp", "temperature_c", "vibration_mm_s", "pressure_bar",
        "power_consumption_kw", "status"]
