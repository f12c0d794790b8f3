"""Health of a running telemetry stream: silent partitions, lag of the running job, and half-hourly checks.

The broker's log is read as messages with ``partition``, ``offset`` and
``timestamp`` (their arrival). Each step first reduces its messages to few rows
for each partition, so a busy partition is no single task's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.streaming.tables import append_new
from tessera.streaming.telemetry import TRIGGER

SILENCE = "10 seconds"
CHECK_EVERY = "30 minutes"

WARNINGS = "partition int, changed_at timestamp, status string, last_offset long"
_LAST_SEEN = "partition int, last timestamp, top long"
_READ = "partition int, offset long, step long"
LAG_HISTORY = "step long, partition int, messages long, next_offset long, newest_offset long, lag long"


def _table(like: DataFrame, path: str, columns: str) -> DataFrame:
    """The Parquet table ``path``, made empty if there is none yet."""
    spark = like.sparkSession
    spark.createDataFrame([], columns).write.mode("ignore").parquet(path)
    return spark.read.schema(columns).parquet(path)


def feed_changes(messages: DataFrame, seen: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Changes between silent and flowing, and what has been seen of each partition after ``messages``.

    ``seen`` has the ``last`` message time and the ``top`` offset of each
    partition so far. A silence can't lie within a stretch as long as itself,
    so only each stretch's first and last message count.
    """
    stretches = messages.where("timestamp is not null").groupBy("partition", F.window("timestamp", SILENCE).alias("stretch")).agg(
        F.min(F.struct("timestamp", (-F.col("offset")).alias("below"))).alias("first"), F.max("timestamp").alias("last"), F.max("offset").alias("top"))
    rows = stretches.select("partition", "first.timestamp", (-F.col("first.below")).alias("offset"), "last", "top").unionByName(
        seen.select("partition", F.lit(None).cast("timestamp").alias("timestamp"), F.lit(None).cast("long").alias("offset"), "last", "top"))
    earlier = Window.partitionBy("partition").orderBy(F.col("timestamp").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    gaps = rows.withColumns({"before": F.max("last").over(earlier), "top_before": F.max("top").over(earlier)}).where(
        F.expr(f"timestamp > before + interval {SILENCE}"))
    now_seen = rows.groupBy("partition").agg(F.max("last").alias("last"), F.max("top").alias("top"))
    silent = lambda since, top: [F.expr(f"{since} + interval {SILENCE}").alias("changed_at"), F.lit("SILENT").alias("status"), F.col(top).alias("last_offset")]
    flowing = [F.col("timestamp").alias("changed_at"), F.lit("FLOWING").alias("status"), F.greatest("top_before", "offset").alias("last_offset")]
    clock = now_seen.select(F.max("last")).scalar()
    still = now_seen.where(clock > F.expr(f"last + interval {SILENCE}"))
    changes = (gaps.select("partition", *silent("before", "top_before")).unionAll(gaps.select("partition", *flowing))
               .unionAll(still.select("partition", *silent("last", "top"))))
    return changes, now_seen


def start_silence_warnings(messages: DataFrame, out: str, **trigger):
    """Start the job that appends to ``out``/warnings when a partition falls silent and when its messages flow again.

    The latest message of any partition is the clock: a silence is reported
    while it lasts, as soon as others have gone on for long enough. Messages
    are expected in order of time from step to step. A step that runs again
    after a crash adds only the rows that are missing, as what it has seen is
    stored after its warnings.
    """

    def warn(batch: DataFrame, _: int) -> None:
        seen = _table(batch, f"{out}/seen", _LAST_SEEN).groupBy("partition").agg(F.max("last").alias("last"), F.max("top").alias("top"))
        changes, now_seen = (part.persist() for part in feed_changes(batch, seen))
        append_new(changes.select("partition", "changed_at", "status", "last_offset"), f"{out}/warnings", ["partition", "status", "changed_at"])
        now_seen.write.mode("append").parquet(f"{out}/seen")
        changes.unpersist()
        now_seen.unpersist()

    return (messages.writeStream.foreachBatch(warn).option("checkpointLocation", f"{out}/_checkpoint")
            .trigger(**(trigger or {"processingTime": TRIGGER})).start())


def start_lag_history(messages: DataFrame, log: DataFrame, out: str, **trigger):
    """Start the job that reads ``messages`` and appends its lag behind ``log`` to ``out``/history after every step.

    ``log`` is the same log as a table, which shows its newest offsets. Every
    partition has one row for each step. Offsets read are kept in ``out``/read,
    so repeated messages count once, also after a restart.
    """

    def record(batch: DataFrame, step: int) -> None:
        offsets = batch.select("partition", "offset").distinct().withColumn("step", F.lit(step).cast("long"))
        append_new(offsets, f"{out}/read", ["partition", "offset"])
        read = _table(batch, f"{out}/read", _READ).where(F.col("step") == step).groupBy("partition").agg(
            F.count("*").alias("messages"), (F.max("offset") + 1).alias("next_offset"))
        history = _table(batch, f"{out}/history", LAG_HISTORY).where(F.col("step") < step)
        so_far = history.groupBy("partition").agg(F.max("messages").alias("messages"), F.max("next_offset").alias("next_offset"))
        done = so_far.unionByName(read).groupBy("partition").agg(F.sum("messages").alias("messages"), F.max("next_offset").alias("next_offset"))
        ahead = log.groupBy("partition").agg(F.max("offset").alias("newest"))
        rows = done.join(ahead, "partition", "left").withColumn("newest_offset", F.greatest(F.col("next_offset") - 1, "newest"))
        append_new(rows.select(F.lit(step).cast("long").alias("step"), "partition", "messages", "next_offset", "newest_offset",
                               (F.col("newest_offset") + 1 - F.col("next_offset")).alias("lag")), f"{out}/history", ["partition", "step"])

    return (messages.writeStream.foreachBatch(record).option("checkpointLocation", f"{out}/_checkpoint")
            .trigger(**(trigger or {"processingTime": TRIGGER})).start())


def health_checks(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """What a monitor finds at every full and half hour: each partition's newest and next offset, its lag, and whether messages flow.

    ``commits`` holds ``partition``, ``next_offset`` and ``committed_at``.
    Messages flow if any partition gets one within 10 seconds after the check.
    """
    every = F.expr(f"interval {CHECK_EVERY}")
    micros = 30 * 60 * 1_000_000
    check_from = lambda time: F.timestamp_micros(F.ceil(F.unix_micros(time) / micros) * micros)  # the first check that sees it
    seen = messages.where("timestamp is not null").withColumn("checked_at", check_from(F.col("timestamp")))
    newest = seen.groupBy("partition", "checked_at").agg(F.max("offset").alias("newest"))
    last = messages.select(F.max("timestamp")).scalar()
    starts = newest.groupBy("partition").agg(F.min("checked_at").alias("start"))
    checks = starts.where(F.col("start") <= last).select("partition", F.explode(F.sequence("start", last, every)).alias("checked_at"))
    known = commits.where("committed_at is not null and next_offset is not null").join(starts, "partition").groupBy(
        "partition", F.greatest(check_from(F.col("committed_at")), "start").alias("checked_at")).agg(F.max_by("next_offset", "committed_at").alias("next"))
    flowing = seen.where(F.expr(f"timestamp <= checked_at - interval {CHECK_EVERY} + interval {SILENCE}")).select(
        (F.col("checked_at") - every).alias("checked_at"), F.lit(True).alias("flows")).distinct()
    so_far = Window.partitionBy("partition").orderBy("checked_at")
    rows = (checks.join(newest, ["partition", "checked_at"], "left").join(known, ["partition", "checked_at"], "left").select(
        "partition", "checked_at", F.max("newest").over(so_far).alias("newest_offset"), F.last("next", ignorenulls=True).over(so_far).alias("next_offset"))
        .join(flowing, "checked_at", "left"))
    lag = F.col("newest_offset") + 1 - F.col("next_offset")
    return rows.select("checked_at", "partition", "newest_offset", "next_offset", F.when(lag < 0, 0).otherwise(lag).alias("lag"),
                       F.coalesce("flows", F.lit(False)).alias("flowing"))
