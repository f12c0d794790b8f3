"""Machine telemetry: message encoding, validity, sliding windows, alerts and feed health.

The same transforms run on a static table (batch) or on ``readStream``
(streaming). Sliding averages use a 1-minute window every 30 seconds with a
2-minute watermark, so state for a window is evicted once the watermark
passes its end and later events for it are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tessera.functions import lenient_timestamp
from tessera.operators.plant import PSI_PER_BAR
from tessera.sources.schemas import SENSOR_READINGS, TELEMETRY_MESSAGE
from tessera.streaming.tables import append_new

WINDOW = "1 minute"
SLIDE = "30 seconds"
WATERMARK = "2 minutes"
TRIGGER = "30 seconds"


def stream_table(spark: SparkSession, root: str, name: str, schema=SENSOR_READINGS,
                 max_files: int | None = None) -> DataFrame:
    """Read an input table as a file stream (a glob, so a single-file table works too)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(f"{root.rstrip('/')}/{name}.parque[t]")


def telemetry_message() -> F.Column:
    """One JSON message of eight fields per reading, as the producer publishes it.

    NULL numbers are written as ``null``; NULL strings become ``""``.
    Pressure travels in psi.
    """
    def s(c):
        return F.coalesce(F.col(c), F.lit(""))
    body = F.struct(
        s("machine_id").alias("machine_id"), s("factory_id").alias("factory_id"),
        s("reading_timestamp").alias("timestamp"),
        F.col("temperature_c"), F.col("vibration_mm_s"), F.col("power_consumption_kw"),
        (F.col("pressure_bar") * PSI_PER_BAR).alias("oil_pressure_psi"), s("status").alias("status"))
    return F.to_json(body, {"ignoreNullFields": "false"})


def encode_telemetry(readings: DataFrame) -> DataFrame:
    """Each reading as its JSON message (see ``telemetry_message``)."""
    return readings.select(telemetry_message().alias("message"))


def parse_telemetry(messages: DataFrame, col: str = "message") -> DataFrame:
    """Message text (or bytes) to the eight typed fields with a fixed schema."""
    text = F.col(col).cast("string")
    return messages.select(text.alias("message"),
                           F.from_json(text, TELEMETRY_MESSAGE).alias("d")).select("message", "d.*")


def valid_telemetry(readings: DataFrame) -> DataFrame:
    """Readings that pass the stream's validity rule, with parsed ``event_time``.

    Machine id present (empty allowed), temperature above 0, vibration not
    negative; the rule is deliberately looser than batch cleaning.
    """
    ok = (F.col("machine_id").isNotNull() & (F.col("temperature_c") > 0)
          & (F.col("vibration_mm_s") >= 0))
    return readings.where(ok).select(
        "machine_id", "factory_id", lenient_timestamp("reading_timestamp").alias("event_time"),
        "temperature_c", "vibration_mm_s", "pressure_bar", "power_consumption_kw", "status")


def sliding_averages(events: DataFrame, window: str = WINDOW, slide: str = SLIDE,
                     watermark: str | None = WATERMARK) -> DataFrame:
    """Per sliding window, machine and factory: mean temperature, vibration, power, pressure."""
    ev = events.where(F.col("event_time").isNotNull())
    if watermark:
        ev = ev.withWatermark("event_time", watermark)
    agg = ev.groupBy(F.window("event_time", window, slide).alias("w"), "machine_id", "factory_id").agg(
        F.avg("temperature_c").alias("avg_temp"),
        F.avg("vibration_mm_s").alias("avg_vibration"),
        F.avg("power_consumption_kw").alias("avg_power"),
        F.avg("pressure_bar").alias("avg_pressure"),
        F.count(F.lit(1)).alias("event_count"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "machine_id", "factory_id", "avg_temp", "avg_vibration", "avg_power",
                      "avg_pressure", "event_count")


def alert_limits(baselines: DataFrame) -> DataFrame:
    """Alert limits per machine: mean + 2 std of temperature, p95 of vibration (2 dp)."""
    return baselines.select(
        "machine_id",
        F.round(F.col("temp_mean") + 2 * F.col("temp_std"), 2).alias("temp_threshold"),
        F.round("vib_p95", 2).alias("vib_threshold"))


ALERT_COLUMNS = ("window_start", "window_end", "machine_id", "factory_id", "avg_temp",
                 "avg_vibration", "avg_power", "avg_pressure", "temp_threshold", "vib_threshold",
                 "alert_level")


def with_limits(windows: DataFrame, limits: DataFrame) -> DataFrame:
    """Stream-static join of windows to their machine's limits (machines without limits drop out).

    The limits, one row per machine, are named as the side to broadcast. A step
    without new readings looks empty to the planner, which would broadcast all
    windows that the step closes.
    """
    return windows.join(F.broadcast(limits), "machine_id", "inner").where(
        F.col("temp_threshold").isNotNull() & F.col("vib_threshold").isNotNull())


def alert_rows(joined: DataFrame) -> DataFrame:
    """CRITICAL when both averages exceed their limits, WARNING for one; other windows drop."""
    hot = F.col("avg_temp") > F.col("temp_threshold")
    shaky = F.col("avg_vibration") > F.col("vib_threshold")
    level = F.when(hot & shaky, "CRITICAL").when(hot | shaky, "WARNING")
    return joined.withColumn("alert_level", level).where(F.col("alert_level").isNotNull()) \
        .select(*ALERT_COLUMNS)


def classify_alerts(windows: DataFrame, limits: DataFrame) -> DataFrame:
    """Windows above their machine's limits, with the alert level."""
    return alert_rows(with_limits(windows, limits))


SEGMENT_ROWS = 1 << 20


def table_positions(scan: DataFrame, col: str = "row_no") -> DataFrame:
    """1-based position of each row in table order (files by path, rows in file order).

    Uses the Parquet scan's ``_metadata.row_index`` and ``file_path``, so the
    result does not depend on how files are split into tasks. Rows are also
    tagged with ``_seg``, an ordered segment of at most ``SEGMENT_ROWS`` rows,
    for ordered work that must not run in one task. Apply to a file scan.
    """
    t = scan.select("*", F.col("_metadata.file_path").alias("_file"),
                    F.col("_metadata.row_index").alias("_ri"))
    files = t.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    pos = t.join(F.broadcast(offsets), "_file").withColumn(col, F.col("_off") + F.col("_ri") + 1)
    return pos.withColumn("_seg", F.floor((F.col(col) - 1) / F.lit(SEGMENT_ROWS))).drop("_off")


def late_telemetry(readings: DataFrame, watermark_seconds: int = 120) -> DataFrame:
    """Valid readings whose event time is more than the watermark delay behind the greatest
    event time of all earlier valid rows in table order.

    The running maximum is computed inside ordered segments of the table and
    combined with the maxima of all earlier segments (a small per-segment
    table), so no task orders more than one segment.
    """
    pos = table_positions(readings)
    v = pos.where(F.col("machine_id").isNotNull() & (F.col("temperature_c") > 0)
                  & (F.col("vibration_mm_s") >= 0)) \
        .select("row_no", "_seg", "machine_id",
                lenient_timestamp("reading_timestamp").alias("event_time")) \
        .where(F.col("event_time").isNotNull())
    within = Window.partitionBy("_seg").orderBy("row_no").rowsBetween(Window.unboundedPreceding, -1)
    v = v.withColumn("_prev_in_seg", F.max("event_time").over(within))
    seg_max = v.groupBy("_seg").agg(F.max("event_time").alias("_smax"))
    earlier = Window.orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    prefix = seg_max.select("_seg", F.max("_smax").over(earlier).alias("_before"))
    v = v.join(F.broadcast(prefix), "_seg", "left")
    seen = F.greatest(F.col("_prev_in_seg"), F.col("_before"))
    lag = F.col("max_seen").cast("long") - F.col("event_time").cast("long")
    return v.withColumn("max_seen", seen).where(lag > watermark_seconds).select(
        F.col("row_no").cast("long").alias("row_no"), "machine_id", "event_time", "max_seen",
        lag.alias("lag_seconds"))


def stalled_feeds(events: DataFrame, gap_seconds: int = 10) -> DataFrame:
    """Silent gaps longer than ``gap_seconds`` between consecutive distinct readings of a machine.

    Ordering a busy machine's whole feed in one task would not scale, so the
    feed is cut into hourly buckets: gaps inside a bucket come from a window
    over that bucket, gaps across buckets from a window over the small
    per-bucket (first, last) summary of the machine.
    """
    t = events.where(F.col("event_time").isNotNull()).select("machine_id", "event_time").distinct() \
        .withColumn("_bucket", F.date_trunc("hour", "event_time"))
    w_in = Window.partitionBy("machine_id", "_bucket").orderBy("event_time")
    inner = t.withColumn("gap_start", F.lag("event_time").over(w_in)) \
        .where(F.col("gap_start").isNotNull()) \
        .select("machine_id", "gap_start", F.col("event_time").alias("gap_end"))
    summary = t.groupBy("machine_id", "_bucket").agg(F.min("event_time").alias("_first"),
                                                    F.max("event_time").alias("_last"))
    w_b = Window.partitionBy("machine_id").orderBy("_bucket")
    across = summary.withColumn("gap_start", F.lag("_last").over(w_b)) \
        .where(F.col("gap_start").isNotNull()) \
        .select("machine_id", "gap_start", F.col("_first").alias("gap_end"))
    gaps = inner.unionByName(across)
    secs = F.col("gap_end").cast("long") - F.col("gap_start").cast("long")
    return gaps.withColumn("gap_seconds", secs).where(F.col("gap_seconds") > gap_seconds)


def alert_incidents(alerts: DataFrame) -> DataFrame:
    """Alert windows of a machine that overlap or touch, merged into incidents.

    Windows that start together are merged first, so a machine has at most two
    rows for each minute to put in order.
    """
    level = F.when(F.bool_or(F.col("alert_level") == "CRITICAL"), "CRITICAL").otherwise("WARNING").alias("alert_level")
    windows = alerts.groupBy("machine_id", "window_start").agg(
        F.max("window_end").alias("window_end"), level, F.max("avg_temp").alias("avg_temp"), F.max("avg_vibration").alias("avg_vibration"))
    order = Window.partitionBy("machine_id").orderBy("window_start")
    reached = F.max("window_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = windows.withColumn("apart", F.when(F.col("window_start") <= reached, 0).otherwise(1))
    return starts.withColumn("incident", F.sum("apart").over(order)).groupBy("machine_id", "incident").agg(
        F.min("window_start").alias("started"), F.max("window_end").alias("ended"), F.count("*").alias("windows"), level,
        F.max("avg_temp").alias("peak_temp"), F.max("avg_vibration").alias("peak_vibration")).drop("incident")


def lost_messages(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Runs of offsets that are missing from where the consumer reads on, up to each partition's newest message.

    ``commits`` holds ``partition``, ``next_offset`` and ``committed_at``; the
    latest commit counts. Offsets are put in order within segments, and the
    segments' ends among themselves, so that a busy partition is no single task.
    """
    offsets = messages.where("offset is not null").select("partition", "offset").distinct()
    latest = commits.where("next_offset is not null").groupBy("partition").agg(F.max_by("next_offset", "committed_at").alias("next"))
    starts = offsets.groupBy("partition").agg(F.min("offset").alias("least")).join(latest, "partition", "left").select(
        "partition", F.coalesce("next", "least").alias("next"))
    known = (offsets.join(starts, "partition").where("offset >= next").select("partition", "offset")
             .unionAll(starts.select("partition", F.col("next") - 1))
             .withColumn("segment", F.floor(F.col("offset") / SEGMENT_ROWS)))
    within = known.withColumn("last", F.lag("offset").over(Window.partitionBy("partition", "segment").orderBy("offset")))
    ends = known.groupBy("partition", "segment").agg(F.min("offset").alias("offset"), F.max("offset").alias("end"))
    between = ends.withColumn("last", F.lag("end").over(Window.partitionBy("partition").orderBy("segment")))
    steps = within.select("partition", "last", "offset").unionAll(between.select("partition", "last", "offset"))
    return steps.where("offset > last + 1").select(
        "partition", (F.col("last") + 1).alias("first_offset"), (F.col("offset") - 1).alias("last_offset"),
        (F.col("offset") - F.col("last") - 1).alias("lost"))


# ---------------------------------------------------------------- running streams

SLIDING_AVERAGES = ("window_start timestamp, window_end timestamp, machine_id string, factory_id string, avg_temp double, "
                    "avg_vibration double, avg_power double, avg_pressure double, event_count long")
ALERTS = ("window_start timestamp, window_end timestamp, machine_id string, factory_id string, avg_temp double, "
          "avg_vibration double, avg_power double, avg_pressure double, temp_threshold double, vib_threshold double, "
          "alert_level string")


JOB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",  # for all partitions of a worker together
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",  # would look up each window before it is written
    "spark.sql.files.maxPartitionBytes": "16m",  # a task holds the windows of all readings that it takes in
}


def start_on_disk(job: DataStreamWriter) -> StreamingQuery:
    """Start a job that keeps its open windows on the workers' disks.

    A first step over a long feed opens a window for nearly every reading,
    more than the workers' memory holds.
    """
    conf = SparkSession.active().conf
    before = {name: conf.get(name, None) for name in JOB_SETTINGS}
    try:
        for name, value in JOB_SETTINGS.items():
            conf.set(name, value)
        return job.start()
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)


def append_stream(rows: DataFrame, out: str, trigger: dict | None = None):
    """Start a job that appends ``rows`` to the Parquet table ``out``/table.

    A window is appended once, when the watermark has passed its end. After a
    restart the job goes on from its checkpoint: Spark's file sink neither
    loses nor repeats rows.
    """
    return start_on_disk(rows.writeStream.outputMode("append").format("parquet").option("path", f"{out}/table")
                         .option("checkpointLocation", f"{out}/_checkpoint").trigger(**(trigger or {"processingTime": TRIGGER})))


def start_averages(spark: SparkSession, root: str, out: str, max_files: int | None = None, **trigger):
    """Start the job that appends final sliding averages, every 30 seconds unless told otherwise."""
    events = valid_telemetry(stream_table(spark, root, "sensor_readings", max_files=max_files))
    return append_stream(sliding_averages(events), out, trigger)


def start_alerts(spark: SparkSession, root: str, out: str, limits: DataFrame, max_files: int | None = None, **trigger):
    """Start the job that appends final alerts, every 30 seconds unless told otherwise."""
    events = valid_telemetry(stream_table(spark, root, "sensor_readings", max_files=max_files))
    return append_stream(classify_alerts(sliding_averages(events), limits), out, trigger)


def open_windows(spark: SparkSession, out: str) -> DataFrame:
    """Sliding averages, as they stand, of the windows that a job under ``out`` hasn't closed yet.

    They are read from the state in the job's checkpoint, which stays as it
    is: readings that arrive later still count when the job goes on.
    """
    measures = ("temp", "vibration", "power", "pressure")  # each with its sum and count, in the order of ``sliding_averages``
    names = [f"{part}_{name}" for name in measures for part in ("sum", "n")] + ["event_count"]
    state = spark.read.format("statestore").load(f"{out}/_checkpoint")
    # The state names all sums and counts alike. It has no event count where the job doesn't use one.
    fields = dict(zip(names, (field.dataType.simpleString() for field in state.schema["value"].dataType.fields)))
    value = F.col("value").cast(f"struct<{', '.join(f'{name}: {kind}' for name, kind in fields.items())}>").alias("value")
    return state.select("key.window", "key.machine_id", "key.factory_id", value).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "machine_id", "factory_id",
        *[F.try_divide(f"value.sum_{name}", f"value.n_{name}").alias(f"avg_{name}") for name in measures],
        *[f"value.{name}" for name in fields if name == "event_count"])


def averages_so_far(spark: SparkSession, out: str) -> DataFrame:
    """All windows of a job of ``start_averages``: the final ones from its table and those still open."""
    return spark.read.schema(SLIDING_AVERAGES).parquet(f"{out}/table").unionByName(open_windows(spark, out))


def alerts_so_far(spark: SparkSession, out: str, limits: DataFrame) -> DataFrame:
    """All alerts of a job of ``start_alerts``: the final ones from its table and those of windows still open."""
    return spark.read.schema(ALERTS).parquet(f"{out}/table").unionByName(classify_alerts(open_windows(spark, out), limits))


def start_provisional_alerts(spark: SparkSession, root: str, out: str, limits: DataFrame,
                             max_files: int | None = None, **trigger):
    """Start the job that appends, every 30 seconds unless told otherwise, the alerts of all windows that changed.

    An alert that clears later isn't taken back. ``batch_id`` counts the
    steps; a step repeated after a crash may have appended its rows twice.
    """
    events = valid_telemetry(stream_table(spark, root, "sensor_readings", max_files=max_files))

    def append(alerts: DataFrame, batch_id: int) -> None:
        alerts.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{out}/table")

    return start_on_disk(classify_alerts(sliding_averages(events), limits).writeStream.outputMode("update").foreachBatch(append)
                         .option("checkpointLocation", f"{out}/_checkpoint").trigger(**(trigger or {"processingTime": TRIGGER})))


# ---------------------------------------------------------------- message log

def read_messages(messages: DataFrame) -> DataFrame:
    """Messages with their reading's fields and the ``reason`` to reject them, if any.

    ``malformed`` texts aren't one complete JSON object: it must be valid
    both as the only element of a list and as the value of a field, which
    rules out anything before or after it. ``invalid`` ones break the
    stream's validity rule.
    """
    text = F.col("value").cast("string")
    whole = (F.json_object_keys(text).isNotNull() & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
             & F.json_object_keys(F.concat(F.lit('{"m":'), text, F.lit("}"))).isNotNull())
    fields = F.when(whole, F.from_json(text, TELEMETRY_MESSAGE))
    rows = messages.select("partition", "offset", text.alias("value"), whole.alias("whole"), fields.alias("d"))
    valid = F.col("machine_id").isNotNull() & (F.col("temperature_c") > 0) & (F.col("vibration_mm_s") >= 0)
    reason = F.when(F.coalesce("whole", F.lit(False)), F.when(F.coalesce(valid, F.lit(False)), None).otherwise("invalid"))
    return rows.select("partition", "offset", "value", "whole", "d.*").select(
        "partition", "offset", lenient_timestamp("timestamp").alias("event_time"), "machine_id", "factory_id", "temperature_c",
        "vibration_mm_s", "power_consumption_kw", "oil_pressure_psi", "status",
        F.when(F.coalesce("whole", F.lit(False)), reason).otherwise("malformed").alias("reason"), "value")


INGESTED = ("partition int, offset long, event_time timestamp, machine_id string, factory_id string, temperature_c double, "
            "vibration_mm_s double, power_consumption_kw double, oil_pressure_psi double, status string")


def start_log_ingest(messages: DataFrame, out: str, **trigger):
    """Start the job that appends usable readings to ``out``/readings and all other messages to ``out``/rejected.

    ``messages`` is a stream with ``partition``, ``offset`` and ``value``, as
    Spark's Kafka source gives them. Messages that are in the tables already,
    from an earlier delivery or an interrupted step, are left out.
    """

    def append(batch: DataFrame, _: int) -> None:
        rows = read_messages(batch.dropDuplicates(["partition", "offset"])).persist()
        append_new(rows.where("reason is null").drop("reason", "value"), f"{out}/readings", ["partition", "offset"])
        append_new(rows.where("reason is not null"), f"{out}/rejected", ["partition", "offset"])
        rows.unpersist()

    return (messages.writeStream.foreachBatch(append).option("checkpointLocation", f"{out}/_checkpoint")
            .trigger(**(trigger or {"processingTime": TRIGGER})).start())


def kafka_messages(spark: SparkSession, servers: str, topic: str, max_offsets: int = 10_000_000) -> DataFrame:
    """A topic as a stream of messages, from its earliest offset on (needs Spark's Kafka package)."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
            .option("startingOffsets", "earliest").option("maxOffsetsPerTrigger", str(max_offsets)).load())


# ---------------------------------------------------------------- consumer health

def processed_offsets(spark: SparkSession, end_offsets: dict) -> DataFrame:
    """Last processed offset per topic partition from a streaming query's Kafka progress.

    ``end_offsets`` is a Kafka source's ``endOffset`` from
    ``query.lastProgress["sources"][i]`` (``{topic: {partition: next offset}}``),
    so the last processed offset is one less. The table has one row per
    partition.
    """
    rows = [(topic, int(p), int(nxt) - 1) for topic, parts in end_offsets.items() for p, nxt in parts.items()]
    return spark.createDataFrame(rows, "topic string, partition int, offset long")


def consumer_lag(messages: DataFrame, processed: DataFrame) -> DataFrame:
    """Newest minus processed offset per topic partition.

    ``messages`` carries ``topic``, ``partition`` and ``offset`` as Spark's
    Kafka source returns them; ``processed`` the last processed ``offset`` per
    topic partition. A partition with no processed offset lags by all of its
    messages. Newest offsets are a partial aggregate (each task sends one row
    per partition it saw); on a live topic read the batch with
    ``startingOffsets`` at the processed offsets so only the backlog is
    scanned.
    """
    newest = messages.groupBy("topic", "partition").agg(
        F.max("offset").alias("newest_offset"), F.min("offset").alias("_first"))
    done = processed.select("topic", "partition", F.col("offset").alias("_done"))
    j = newest.join(done, ["topic", "partition"], "left")
    proc = F.coalesce(F.col("_done"), F.col("_first") - 1)
    return j.select("topic", F.col("partition").cast("int").alias("partition"), "newest_offset",
                    proc.alias("processed_offset"), (F.col("newest_offset") - proc).alias("lag"))
