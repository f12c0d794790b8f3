"""Session set-up and shared storage locations."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "tessera",
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job assumes.

    UTC session time zone (event times and bar starts are UTC), adaptive query
    execution with partition coalescing and skew-join splitting, Arrow for
    pandas exchange, and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        # Tasks move their files into place at task commit, so a job commit does
        # not rename thousands of partition folders one by one on the driver.
        # Every run writes a new version folder, so a failed run's partial files
        # are never read.
        .config("spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version", "2")
    )
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` and registered as the checkpoint
    folder if it is not yet. Local sessions without one get a new local
    folder; on a cluster, whose machines wouldn't share it, that is an error.
    """
    sc = spark.sparkContext
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(conf)
        return conf.rstrip("/")
    jdir = sc.getCheckpointDir()
    if jdir:
        return jdir.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-shared-"))
    return sc.getCheckpointDir().rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised as a reliable checkpoint in the shared folder (cuts its lineage)."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tessera/{job}/{uuid.uuid4().hex}"


def table_path(root: str, name: str) -> str:
    """Location of input table ``name`` under ``root`` (one Parquet dataset each)."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root}/{name}.parquet"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """List the folders of tables read meanwhile in a few tasks for each core.

    Spark would start a task for every folder, up to 10,000 of them, which
    takes far longer than the listing itself and holds up other jobs.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run_concurrently(fn, items, threads: int = 4) -> list:
    """Run ``fn`` on every item as concurrent Spark jobs; results in order, the first error raised.

    For independent writes: submitting them together lets the scheduler fill
    executors that one small job would leave idle.
    """
    items = list(items)
    if not items:
        return []
    with ThreadPoolExecutor(max_workers=min(threads, len(items))) as pool:
        return list(pool.map(fn, items))
