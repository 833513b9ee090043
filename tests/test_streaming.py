"""Stream ingest and stateful stream operators against batch and brute-force results."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from wayline.plans import stream_jobs
from wayline.plans.trajectory_jobs import build_trajectory
from wayline.schemas import FEED_SCHEMAS, FEEDS, MESSAGES
from wayline.sources.messages import decode_feed
from wayline.sources.tables import read_table
from wayline.streaming import stateful as st
from wayline.streaming.ingest import IngestLayout, MessageSource, await_all, run_feed_ingest


def _sorted(df, cols):
    return df.select(*cols).toPandas().sort_values(cols, na_position="first").reset_index(drop=True)


def test_ingest_equals_batch_decode_and_restart_adds_nothing(spark, smoke_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    layout = IngestLayout(root)
    source = stream_jobs.table_source(smoke_dir)
    folders = run_feed_ingest(spark, source, layout)
    msgs = read_table(spark, smoke_dir, "feed_messages")
    for feed in FEEDS:
        cols = FEED_SCHEMAS[feed].fieldNames()
        landed = stream_jobs.landed(spark, folders[feed], feed)
        batch = decode_feed(msgs, feed)
        pd.testing.assert_frame_equal(_sorted(landed, cols), _sorted(batch, cols))
    before = {f: stream_jobs.landed(spark, p, f).count() for f, p in folders.items()}
    run_feed_ingest(spark, source, layout)
    after = {f: stream_jobs.landed(spark, p, f).count() for f, p in folders.items()}
    assert before == after


def test_restart_in_portions_equals_one_run(spark, smoke_dir):
    whole = {r.feed: (r.landed_rows, r.null_rows) for r in stream_jobs.ingest_feeds(spark, smoke_dir).collect()}
    parts = {r.feed: (r.landed_rows, r.null_rows) for r in stream_jobs.ingest_restart(spark, smoke_dir).collect()}
    assert whole == parts


def _write_messages(spark, folder, rows):
    df = spark.createDataFrame(rows, MESSAGES)
    df.write.parquet(folder)


def _vehicle(i, ts_text, broker):
    """A vehicle message made up for the test."""
    value = json.dumps({"id": f"v{i}", "deviceId": "d1", "timestamp": ts_text, "speed": 10.0 + i})
    return (None, value.encode(), "vehicle_data", 0, i, broker, 0)


def test_rows_behind_the_watermark_still_land(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(root, "source")
    layout = IngestLayout(os.path.join(root, "ingest"))
    source = MessageSource(path=src + "/*")
    b = dt.datetime(2024, 3, 4, 18)
    for n, (i, text) in enumerate([(1, "2024-03-04 12:00:00"), (2, "2024-03-04 12:30:00"), (3, "2024-03-04 01:00:00")]):
        _write_messages(spark, f"{src}/batch-{n}", [_vehicle(i, text, b)])
        run_feed_ingest(spark, source, layout, feeds=("vehicle_data",))
    got = stream_jobs.landed(spark, layout.output("vehicle_data"), "vehicle_data").select("id").collect()
    assert sorted(r.id for r in got) == ["v1", "v2", "v3"]


def test_a_failing_query_is_raised(spark):
    def boom(batch, batch_id):
        raise RuntimeError("sink down")

    ok = spark.readStream.format("rate").option("rowsPerSecond", 1).load().writeStream.format("noop").start()
    bad = spark.readStream.format("rate").option("rowsPerSecond", 1).load().writeStream.foreachBatch(boom).start()
    with pytest.raises(Exception):
        await_all(spark, [ok, bad])
    assert not ok.isActive and not bad.isActive


def _brute_sessions(records, gap_s=600):
    out = []
    for dev, g in records.groupby("deviceId"):
        g = g.sort_values("ts")
        start = prev = None
        rows = []
        for t, sp in zip(g["ts"], g["speed"]):
            if prev is None or (t - prev).total_seconds() > gap_s:
                if rows:
                    out.append((dev, start, prev, len(rows), pd.Series(rows, dtype="float64").mean()))
                start, rows = t, []
            rows.append(sp)
            prev = t
        out.append((dev, start, prev, len(rows), pd.Series(rows, dtype="float64").mean()))
    return pd.DataFrame(out, columns=["device_id", "session_start", "session_end", "records", "mean_speed"])


def test_stream_sessions_equal_brute_force(spark, smoke_dir):
    got = stream_jobs.stream_device_sessions(spark, smoke_dir).toPandas()
    v = decode_feed(read_table(spark, smoke_dir, "feed_messages"), "vehicle_data", with_meta=True)
    v = v.filter(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
    v = v.withColumn("_k", F.coalesce("id", F.concat_ws(":", "partition", "offset"))).dropDuplicates(["_k"])
    rec = v.select("deviceId", F.col("timestamp").alias("ts"), "speed").toPandas()
    exp = _brute_sessions(rec)
    key = ["device_id", "session_start"]
    got = got.sort_values(key).reset_index(drop=True)
    exp = exp.sort_values(key).reset_index(drop=True)
    assert len(got) == len(exp)
    assert (got["records"].values == exp["records"].values).all()
    assert (pd.to_datetime(got["session_end"]).values == pd.to_datetime(exp["session_end"]).values).all()


def test_session_merge_bridges_late_records():
    gap = 600 * 10**6
    iv = pd.DataFrame({"start": [0, 2000 * 10**6, 1000 * 10**6], "end": [0, 2000 * 10**6, 1000 * 10**6],
                       "records": [1, 1, 1], "speed_sum": [1.0, 2.0, 3.0], "speed_n": [1, 1, 1]})
    two = st.merge_sessions(iv.iloc[:2], gap)
    assert len(two) == 2
    one = st.merge_sessions(pd.concat([two, iv.iloc[2:]]), gap)
    assert len(one) == 3
    bridge = pd.DataFrame({"start": [500 * 10**6, 1500 * 10**6], "end": [500 * 10**6, 1500 * 10**6],
                           "records": [1, 1], "speed_sum": [0.0, 0.0], "speed_n": [0, 0]})
    merged = st.merge_sessions(pd.concat([one, bridge]), gap)
    assert len(merged) == 1 and merged["records"].iloc[0] == 5


def test_stream_last_position_equals_batch(spark, smoke_dir):
    from wayline.plans import feed_jobs

    cols = ["device_id", "event_ts", "lat", "lon", "speed"]
    a = _sorted(stream_jobs.stream_device_last_position(spark, smoke_dir), cols)
    b = _sorted(feed_jobs.device_last_position(spark, smoke_dir), cols)
    pd.testing.assert_frame_equal(a, b)


def test_registration_never_drops_a_managed_table(spark, smoke_dir):
    spark.sql("DROP TABLE IF EXISTS gps_data")
    spark.range(3).write.saveAsTable("gps_data")
    try:
        with pytest.raises(RuntimeError):
            stream_jobs.register_landed_tables(spark, smoke_dir)
        assert spark.table("gps_data").count() == 3
    finally:
        spark.sql("DROP TABLE IF EXISTS gps_data")
    cols = stream_jobs.register_landed_tables(spark, smoke_dir).toPandas()
    assert len(cols) == 41


def test_route_table_of_a_timeline_has_each_moment_of_its_trajectory(spark, smoke_dir):
    route = stream_jobs.timeline_to_route_table(spark, smoke_dir)
    moments = build_trajectory(spark, smoke_dir).select("device_id", "end_ts").distinct()
    assert route.count() == moments.count() > 0
    assert moments.join(route, (route.device_id == moments.device_id) & (route.event_ts == moments.end_ts), "left_anti").isEmpty()
    assert not route.filter("temperature is not null").isEmpty()
