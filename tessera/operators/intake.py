"""Sorts landed records into accepted ones and those to put aside, with the reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import normalize_rate

NO_LIMITS = (None, None)
LIMITS: dict[str, dict[str, tuple]] = {
    "production_runs": {"production_line_id": NO_LIMITS, "factory_id": NO_LIMITS, "shift_date": NO_LIMITS, "units_produced": (0, None),
                        "units_defective": (0, None), "downtime_minutes": (0, None)},
    "stock_snapshots": {"product_id": NO_LIMITS, "snapshot_date": NO_LIMITS, "stock_level": (0, None), "reorder_point": (0, None)},
    "sensor_readings": {"machine_id": NO_LIMITS, "factory_id": NO_LIMITS, "reading_timestamp": NO_LIMITS, "temperature_c": (-20, 500),
                        "vibration_mm_s": (0, None), "pressure_bar": (0, None)},
    "inspections": {"inspection_id": NO_LIMITS, "product_id": NO_LIMITS, "inspection_date": NO_LIMITS, "defect_count": (0, None)},
    "supplier_reports": {"supplier_id": NO_LIMITS, "report_month": NO_LIMITS, "on_time_delivery_rate": (0, 1), "supplier_defect_rate": (0, 1)},
}
"""The columns that a dataset's records must have, and the values allowed in them: as its cleaning asks for."""
RATES = ("on_time_delivery_rate", "supplier_defect_rate")  # fractions or percentages

BROKEN = "broken_record"


def sort_records(landed: DataFrame, limits: dict[str, tuple]) -> DataFrame:
    """Each different ``record`` once for each ``status``, with the ``column_name`` that gave it and the number of ``records``.

    ``landed`` has the text of records that couldn't be read in ``broken_record``.
    Of equal records, one is judged by its values and the others are repeats.
    """
    columns = [name for name in landed.columns if name != BROKEN]

    def outside(name: str) -> F.Column:
        value, (low, high) = normalize_rate(name) if name in RATES else F.col(name), limits[name]
        below = F.lit(False) if low is None else value < low
        return below if high is None else below | (value > high)

    checked = [name for name in columns if name in limits]
    missing = F.coalesce(*[F.when(F.isnull(name), name) for name in checked])
    wrong = F.coalesce(*[F.when(outside(name), name) for name in checked])
    broken, nothing = F.col(BROKEN).isNotNull(), F.lit(None).cast("string")
    status = F.when(broken, "broken").when(missing.isNotNull(), "missing").when(wrong.isNotNull(), "range").otherwise("accepted")
    judged = landed.groupBy(*landed.columns).agg(F.count("*").alias("copies"))
    counted = lambda status, column, records: F.struct(status.alias("status"), column.alias("column_name"), records.cast("long").alias("records"))
    counts = F.array(counted(status, F.when(~broken, F.coalesce(missing, wrong)), F.when(broken, F.col("copies")).otherwise(1)),
                     counted(F.lit("repeat"), nothing, F.when(broken, 0).otherwise(F.col("copies") - 1)))
    return judged.select(F.struct(*columns).alias("record"), BROKEN, F.explode(counts).alias("count")).where("count.records > 0").select(
        "record", BROKEN, "count.*")
