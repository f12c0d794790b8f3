import pytest
from pyspark.sql import functions as F

from tessera.plans import lake
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_lake_refresh_counts(spark, which, sf001, odd, tmp_path):
    root = sf001 if which == "sf0.01" else odd
    assert_same(lake.refresh_lake(spark, root, str(tmp_path / "lake")), root, lake.LAKE_REFRESH_SQL)


def test_rerun_gives_the_same_tables(spark, sf001, tmp_path):
    out = str(tmp_path / "lake")
    first = sorted(lake.refresh_lake(spark, sf001, out).collect())
    second = sorted(lake.refresh_lake(spark, sf001, out).collect())
    assert first == second


def test_landing_gate_reports_every_dataset(spark, sf001):
    rows = {r["dataset"]: r for r in lake.landing_gate(spark, sf001).collect()}
    assert set(rows) == {"production", "inventory", "sensors", "quality", "supplier"}
    assert all(r["exists"] and r["ready"] and r["file_count"] >= 1 for r in rows.values())


def test_landing_gate_flags_a_missing_dataset(spark, tmp_path, sf001):
    df = spark.read.parquet(f"{sf001}/production_runs.parquet")
    df.limit(5).write.parquet(str(tmp_path / "landing" / "production_runs.parquet"))
    for empty in ("sensor_readings", "inspections"):
        (tmp_path / "landing" / f"{empty}.parquet").mkdir()
    rows = {r["dataset"]: r for r in lake.landing_gate(spark, str(tmp_path / "landing")).collect()}
    assert rows["production"]["ready"] and not rows["inventory"]["exists"]
    assert rows["sensors"]["ready"] and rows["quality"]["exists"] and not rows["quality"]["ready"]


def test_a_folder_of_many_input_partitions_is_split(spark, tmp_path):
    from tessera.sources import write_curated
    rows = spark.range(3000, numPartitions=200).withColumn("day", F.lit("2026-01-01"))
    write_curated(rows, str(tmp_path / "days"), ["day"], num_partitions=16)
    back = spark.read.parquet(str(tmp_path / "days"))
    assert back.count() == 3000 and back.select(F.input_file_name()).distinct().count() > 1


def test_many_folders_are_listed_in_few_tasks(spark, tmp_path):
    from tessera.session import few_listing_tasks
    spark.range(300).withColumn("product", F.col("id")).coalesce(1).write.partitionBy("product").parquet(str(tmp_path / "products"))
    name, tracker = "spark.sql.sources.parallelPartitionDiscovery.parallelism", spark.sparkContext.statusTracker()
    before = spark.conf.get(name)
    spark.sparkContext.setJobGroup("listing", "list the folders")
    try:
        with few_listing_tasks(spark):
            table = spark.read.schema("id long, product long").parquet(str(tmp_path / "products"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stages = [stage for job in tracker.getJobIdsForGroup("listing") for stage in tracker.getJobInfo(job).stageIds]
    assert stages and all(tracker.getStageInfo(stage).numTasks <= 4 * spark.sparkContext.defaultParallelism for stage in stages)
    assert table.count() == 300 and spark.conf.get(name) == before


def test_event_times_of_all_forms(spark):
    from tessera.functions import lenient_timestamp
    # Made-up texts: three forms that count, then some that don't.
    good = ["2026-01-02 03:04:05", "2026-01-02T03:04:05", "2026-01-02T03:04:05Z"]
    bad = ["2026-01-02 03:04:05Z", "2026-01-02T03:04:05Z\n", "2026-01-02 03:04:05\n", " 2026-01-02 03:04:05", "2026-02-30 03:04:05",
           "2026-01-02 25:04:05", "2026-01-02", "", None]
    rows = spark.createDataFrame([(text,) for text in good + bad], "t string").select("t", lenient_timestamp("t").cast("string").alias("at")).collect()
    assert [r["at"] for r in rows] == ["2026-01-02 03:04:05"] * 3 + [None] * len(bad)


def test_reruns_publish_their_version(spark, tmp_path, sf001):
    from tessera.plans.education import education_outcomes_refresh
    from tessera.sources import current_version
    base, seen = str(tmp_path / "education"), set()
    for _ in range(2):
        counts = education_outcomes_refresh(spark, sf001, base).count()
        seen.add(current_version(spark, base))
        assert spark.read.parquet(f"{current_version(spark, base)}/debt_trend").count() > 0 and counts == 5
    assert len(seen) == 2


def test_ranked_export_keeps_order(spark, sf001, tmp_path):
    from tessera.plans.strategies import export_ranked_results
    out = str(tmp_path / "ranked")
    written = export_ranked_results(spark, sf001, out).collect()
    for row in written:
        files = sorted((tmp_path / "ranked" / f"strategy={row['strategy']}").glob("*.csv"))
        scores = [score for file in files for score in spark.read.option("header", "true").csv(str(file))
                  .select(F.col("score").cast("double")).toPandas()["score"] if score == score]
        assert len(files) == row["files"] and scores == sorted(scores, reverse=True)
    assert written
