import pytest

from tessera.operators.keys import assign_surrogate_keys
from tessera.plans import  shop
from tessera.streaming import telemetry as tm


def test_incidents_join_touching_windows(spark):
    rows = [("a", 0, 60, "WARNING", 1.0), ("a", 30, 90, "CRITICAL", 3.0), ("a", 90, 150, "WARNING", 2.0), ("a", 180, 240, "WARNING", 5.0)]
    alerts = spark.createDataFrame(rows, "machine_id string, s long, e long, alert_level string, avg_temp double").selectExpr(
        "machine_id", "timestamp_seconds(s) window_start", "timestamp_seconds(e) window_end", "alert_level", "avg_temp",
        "avg_temp avg_vibration")
    found = tm.alert_incidents(alerts).orderBy("started").selectExpr(
        "unix_seconds(started)", "unix_seconds(ended)", "windows", "alert_level", "peak_temp").collect()
    assert [tuple(r) for r in found] == [(0, 150, 3, "CRITICAL", 3.0), (180, 240, 1, "WARNING", 5.0)]


def test_load_resumes_after_a_stop_at_its_commit(spark, sf001, tmp_path):
    (tmp_path / "warehouse" / "_commits" / "batch=1").mkdir(parents=True)  # a marker's folder without the marker
    out = str(tmp_path / "warehouse")
    loaded = shop.refresh_warehouse(spark, sf001, out).table("fact_sales").count()
    assert loaded > 0 and shop.refresh_warehouse(spark, sf001, out).table("fact_sales").count() == loaded


def test_sparse_ids_get_dense_keys(spark):
    ids = spark.range(1000).selectExpr("id * id * 1000003 AS id")
    keyed = assign_surrogate_keys(ids, "id", "key", start=5).orderBy("id").collect()
    assert [r["key"] for r in keyed] == list(range(6, 1006))
