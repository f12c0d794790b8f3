"""Takes in the plants' landing files: accepted records to one table per dataset, all others to quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.intake import BROKEN, LIMITS, sort_records
from tessera.session import new_run_dir, run_concurrently
from tessera.sources import scan_csv, scan_json
from tessera.sources.schemas import RAW

JSON_FILES = ("inspections", "supplier_reports")
NULL = r"\N"
"""Stands for NULL in the CSV files, where empty text is a value."""


def take_in(spark: SparkSession, landing: str, out: str, name: str) -> DataFrame:
    """Take in one dataset's files and count its records by status.

    Accepted records go to ``out``/accepted/``name`` as they came. The others
    go to ``out``/quarantine/``name`` with their status, the column that gave it
    and, if they couldn't be read, their text.
    """
    schema, path = RAW[name], f"{landing}/{name}"
    landed = scan_json(spark, path, schema, broken=BROKEN) if name in JSON_FILES else scan_csv(spark, path, schema, BROKEN, NULL)
    records = sort_records(landed, LIMITS[name]).persist()
    records.where("status = 'accepted'").select("record.*").write.parquet(f"{out}/accepted/{name}")
    records.where("status <> 'accepted'").write.parquet(f"{out}/quarantine/{name}")
    records.unpersist()
    status = ["status", "column_name", "records"]
    accepted = spark.read.schema(schema).parquet(f"{out}/accepted/{name}").agg(
        F.lit("accepted").alias("status"), F.lit(None).cast("string").alias("column_name"), F.count("*").alias("records")).where("records > 0")
    rejected = spark.read.schema(records.schema).parquet(f"{out}/quarantine/{name}").select(*status)
    return accepted.unionAll(rejected).groupBy(F.lit(name).alias("table_name"), "status", "column_name").agg(F.sum("records").alias("records"))


def landing_intake(spark: SparkSession, landing: str, out_dir: str | None = None) -> DataFrame:
    """Records of each landed dataset by status: accepted, broken, repeated, without a needed value or outside its range.

    ``landing`` has one folder per dataset: gzip CSV with a header and ``\\N``
    for NULL, or gzip JSON documents for inspections and supplier reports.
    """
    out = out_dir or new_run_dir(spark, "landing_intake")
    counts = run_concurrently(lambda name: take_in(spark, landing, out, name), LIMITS)
    result = counts[0]
    for more in counts[1:]:
        result = result.unionAll(more)
    return result
