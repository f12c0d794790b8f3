"""Landed records by status, on records made up for the test, some broken on purpose."""

from tessera.operators.intake import LIMITS, sort_records


def test_each_record_counts_once_under_its_first_status(spark):
    rows = [("P1", "2026-01-01", 5, 1), ("P1", "2026-01-01", 5, 1), ("P1", "2026-01-01", 5, 1), ("", "x", 0, 0), (None, None, -1, 1), ("P2", "d", -1, None),
            ("P3", "d", 1, -2), ("P3", "d", 1, -2)]
    landed = [(*row, None) for row in rows] + [("P4", None, None, None, "P4,"), ("P4", None, None, None, "P4,")]
    frame = spark.createDataFrame(landed, "product_id string, snapshot_date string, stock_level int, reorder_point int, broken_record string")
    found = sort_records(frame, LIMITS["stock_snapshots"]).collect()
    assert sorted((r["status"], r["column_name"] or "", r["record"]["product_id"] or "", r["records"]) for r in found) == [
        ("accepted", "", "", 1), ("accepted", "", "P1", 1), ("broken", "", "P4", 2), ("missing", "product_id", "", 1), ("missing", "reorder_point", "P2", 1),
        ("range", "reorder_point", "P3", 1), ("repeat", "", "P1", 2), ("repeat", "", "P3", 1)]
