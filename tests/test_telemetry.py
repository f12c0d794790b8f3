import datetime as dt

import pytest
from pyspark.sql import functions as F
from tessera.streaming import health
from tessera.streaming import telemetry as tm


def _t(m, s):
    return dt.datetime(2026, 1, 1, 0, m, s)


def test_window_edges_and_watermark(spark, tmp_path):
    """An event on a window start belongs to it, one on its end to the next; an event behind
    the watermark of the micro-batch before last is ignored."""
    batches = [
        [("M1", "F1", "2026-01-01 00:00:30", 50.0, 1.0, 1.0, 10.0, "running"),
         ("M1", "F1", "2026-01-01 00:01:00", 70.0, 3.0, 1.0, 10.0, "running")],
        [("M1", "F1", "2026-01-01 00:10:00", 60.0, 2.0, 1.0, 10.0, "running")],
        [("M1", "F1", "2026-01-01 00:20:00", 60.0, 2.0, 1.0, 10.0, "running")],
        [("M1", "F1", "2026-01-01 00:00:40", 90.0, 9.0, 1.0, 10.0, "running")],
    ]
    src = tmp_path / "src"
    for rows in batches:
        spark.createDataFrame(rows, tm.SENSOR_READINGS).coalesce(1).write.mode("append") \
            .parquet(str(src / "sensor_readings.parquet"))
    out = str(tmp_path / "out")
    tm.start_averages(spark, str(src), out, 1, availableNow=True).awaitTermination()
    got = {r["window_start"]: (r["event_count"], r["avg_temp"]) for r in tm.averages_so_far(spark, out).collect()}
    assert got[_t(0, 0)] == (1, 50.0)  # [00:00, 01:00) holds 00:00:30 only
    assert got[_t(0, 30)] == (2, 60.0)  # [00:30, 01:30) holds both early events
    assert got[_t(1, 0)] == (1, 70.0)  # the event on 01:00 starts the next window
    assert got[_t(9, 30)] == (1, 60.0) and got[_t(10, 0)] == (1, 60.0)
    assert all(avg != 90.0 for _, avg in got.values())  # the late event never counted


def test_positions_follow_table_order(spark, tmp_path):
    df = spark.range(0, 5000, 1, 7).select(F.col("id").alias("v"))
    path = str(tmp_path / "t.parquet")
    df.write.parquet(path)
    pos = tm.table_positions(spark.read.parquet(path)).select("row_no", "v").collect()
    assert sorted(r["row_no"] for r in pos) == list(range(1, 5001))


def test_consumer_lag_per_partition(spark):
    from tessera.streaming import telemetry as tm
    # Made-up topic: partition 0 half processed, partition 1 fully processed, partition 2 never read.
    msgs = spark.createDataFrame([("t", 0, o) for o in range(10)] + [("t", 1, o) for o in range(5, 8)]
                                 + [("t", 2, o) for o in range(3)], "topic string, partition int, offset long")
    done = tm.processed_offsets(spark, {"t": {"0": 5, "1": 8}})
    got = {r.partition: (r.newest_offset, r.processed_offset, r.lag) for r in tm.consumer_lag(msgs, done).collect()}
    assert got == {0: (9, 4, 5), 1: (7, 7, 0), 2: (2, -1, 3)}


def readings(spark, folder, rows):
    """Append made-up readings of one machine, (time, temperature), to a feed as one more file."""
    rows = [("M1", "F1", time, temperature, 1.0, 1.0, 10.0, "running") for time, temperature in rows]
    spark.createDataFrame(rows, tm.SENSOR_READINGS).coalesce(1).write.mode("append").parquet(f"{folder}/sensor_readings.parquet")


def test_alerts_go_on_after_a_restart(spark, tmp_path):
    """Readings that arrive after a run count in all their windows, as if one run had read everything."""
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    limits = spark.createDataFrame([("M1", 60.0, 5.0)], "machine_id string, temp_threshold double, vib_threshold double")
    portions = [[("2026-01-01 00:00:10", 70.0)], [("2026-01-01 00:00:20", 80.0), ("2026-01-01 00:00:45", 66.0)], [("2026-01-01 01:00:00", 50.0)], []]
    seen = []
    for portion in portions:
        if portion:
            readings(spark, feed, portion)
        seen += portion
        tm.start_alerts(spark, feed, out, limits, availableNow=True).awaitTermination()
        windows = {}
        for time, temperature in seen:
            for start in (-30, 0, 30):
                if start <= int(time[-2:]) + 60 * int(time[-5:-3]) + 3600 * int(time[-8:-6]) < start + 60:
                    windows.setdefault(_t(0, 0) + dt.timedelta(seconds=start), []).append(temperature)
        rows = tm.alerts_so_far(spark, out, limits).collect()
        assert {r["window_start"]: r["avg_temp"] for r in rows} == {start: sum(temps) / len(temps) for start, temps in windows.items()}
        assert len(rows) == len(windows)


def test_closing_windows_are_not_broadcast(spark, tmp_path, capsys):
    """The last step has no new readings, only windows to close: they stay where they are and the limits come to them."""
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    machines = [(f"M{i}", 60.0, 5.0) for i in range(1000)]
    spark.createDataFrame(machines, "machine_id string, temp_threshold double, vib_threshold double").write.parquet(str(tmp_path / "limits"))
    readings(spark, feed, [("2026-01-01 00:00:10", 70.0), ("2026-01-01 01:00:00", 50.0)])
    job = tm.start_alerts(spark, feed, out, spark.read.parquet(str(tmp_path / "limits")), availableNow=True)
    job.awaitTermination()
    job.explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "BuildLeft" not in plan
    assert spark.read.parquet(f"{out}/table").count() == 2


def test_open_windows_lie_on_disk(spark, tmp_path):
    """A long feed's open windows don't have to fit in memory; other jobs of the session keep their settings."""
    feed, out = str(tmp_path / "feed"), tmp_path / "out"
    readings(spark, feed, [("2026-01-01 00:00:10", 70.0)])
    tm.start_averages(spark, feed, str(out), availableNow=True).awaitTermination()
    assert list(out.glob("_checkpoint/state/0/*/*.zip"))
    assert not any(spark.conf.get(name, None) == value for name, value in tm.JOB_SETTINGS.items() if "provider" in name)


def test_limits_round_halves_up(spark):
    baselines = spark.createDataFrame([("M1", 1.0, 0.0025, 1.005)], "machine_id string, temp_mean double, temp_std double, vib_p95 double")
    assert tuple(tm.alert_limits(baselines).first()) == ("M1", 1.01, 1.01)


def test_provisional_alerts_are_emitted_again(spark, tmp_path):
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    limits = spark.createDataFrame([("M1", 60.0, 5.0)], "machine_id string, temp_threshold double, vib_threshold double")
    for time, temperature in (("00:00:40", 70.0), ("00:00:45", 80.0), ("00:00:50", 0.5)):
        readings(spark, feed, [(f"2026-01-01 {time}", temperature)])
    tm.start_provisional_alerts(spark, feed, out, limits, 1, availableNow=True).awaitTermination()
    rows = spark.read.parquet(f"{out}/table").where(F.col("window_start") == _t(0, 0)).collect()
    assert sorted((r["batch_id"], r["avg_temp"]) for r in rows) == [(0, 70.0), (1, 75.0)]  # it clears in the third step


def test_messages_are_taken_in_once(spark, tmp_path):
    # Made-up messages, some of them broken on purpose.
    good = '{"machine_id": "M1", "temperature_c": 50.0, "vibration_mm_s": 1.0}'
    texts = [good, good, good[:-1], good + " x", f"[{good}]", good + good, "{}", '{"MACHINE_ID": "M1"}', "", None, good + "] x", good + "}"]
    log = str(tmp_path / "log")
    for repeat in range(2):
        spark.createDataFrame([(0, i, text) for i, text in enumerate(texts)], "partition int, offset long, value string") \
            .write.mode("append").parquet(log)
        stream = spark.readStream.schema("partition int, offset long, value string").parquet(log)
        tm.start_log_ingest(stream, str(tmp_path / "out"), availableNow=True).awaitTermination()
        assert sorted(r["offset"] for r in spark.read.parquet(str(tmp_path / "out" / "readings")).collect()) == [0, 1]
        reasons = {r["offset"]: r["reason"] for r in spark.read.parquet(str(tmp_path / "out" / "rejected")).collect()}
        assert reasons == {i: "invalid" if i in (6, 7) else "malformed" for i in range(2, len(texts))}


def log_portion(spark, path, rows):
    """Append made-up messages (partition, offset, second) to a log as one more file, and give the log as a stream and a table."""
    rows = [(partition, offset, dt.datetime(2026, 1, 1) + dt.timedelta(seconds=second)) for partition, offset, second in rows]
    schema = "partition int, offset long, timestamp timestamp"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
    return spark.readStream.schema(schema).parquet(path), spark.read.schema(schema).parquet(path)


def test_silence_is_reported_while_it_lasts(spark, tmp_path):
    second = lambda n: dt.datetime(2026, 1, 1) + dt.timedelta(seconds=n)
    portions = [([(0, 5, 0), (1, 9, 0), (1, 10, 10)], []),  # ten seconds are no silence yet
                ([(1, 11, 11)], [(0, "SILENT", second(10), 5)]),
                ([(1, 11, 11), (1, 12, 20)], []),  # a repeated message; nothing is reported twice
                ([(0, 7, 21), (0, 6, 21), (1, 13, 40)], [(0, "FLOWING", second(21), 7), (0, "SILENT", second(31), 7), (1, "SILENT", second(30), 12),
                                                        (1, "FLOWING", second(40), 13)])]
    expected = []
    for rows, new in portions:
        stream, _ = log_portion(spark, str(tmp_path / "log"), rows)
        health.start_silence_warnings(stream, str(tmp_path / "out"), availableNow=True).awaitTermination()
        expected += new
        found = spark.read.schema(health.WARNINGS).parquet(str(tmp_path / "out" / "warnings")).collect()
        assert sorted((r["partition"], r["status"], r["changed_at"], r["last_offset"]) for r in found) == sorted(expected)


def test_lag_history_goes_on_after_a_restart(spark, tmp_path):
    expected = {}
    for step, (rows, history) in enumerate([([(0, 5, 0), (0, 6, 1), (1, 3, 1)], {0: (2, 7), 1: (1, 4)}),
                                            ([(0, 6, 2), (0, 9, 3)], {0: (3, 10), 1: (1, 4)})]):  # one message again, and lost offsets
        stream, log = log_portion(spark, str(tmp_path / "log"), rows)
        health.start_lag_history(stream, log, str(tmp_path / "out"), availableNow=True).awaitTermination()
        expected |= {(step, partition): (*values, values[1] - 1, 0) for partition, values in history.items()}
        found = spark.read.schema(health.LAG_HISTORY).parquet(str(tmp_path / "out" / "history")).collect()
        assert {(r["step"], r["partition"]): tuple(r)[2:] for r in found} == expected and len(found) == len(expected)
