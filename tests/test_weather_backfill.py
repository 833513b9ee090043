"""Lost weather records restored from stored readings, once."""

from __future__ import annotations

import json
import math

from wayline.plans.stream_jobs import landed, table_source
from wayline.plans.upkeep_jobs import backfill_weather, restored_records
from wayline.plans.weather_jobs import code_dimension, hourly_readings
from wayline.streaming.ingest import IngestLayout, run_feed_ingest

FEEDS = ("vehicle_data", "weather_data")


def test_restored_records_equal_a_plain_lookup_and_are_appended_once(spark, small_dir):
    layout = IngestLayout.fresh(spark, "test")
    run_feed_ingest(spark, table_source(small_dir), layout, feeds=FEEDS)
    vehicle, weather = (landed(spark, layout.output(f), f).collect() for f in FEEDS)
    hourly, codes = hourly_readings(spark, small_dir), code_dimension(spark, small_dir)
    readings = {(r.cell_y, r.cell_x, r.hour_utc): r for r in hourly.collect()}
    names = {r.code: r.description for r in codes.collect()}
    have, want = {(r.deviceId, r.timestamp) for r in weather}, {}
    for r in vehicle:
        place = json.loads(r.location) if r.location else None
        if r.deviceId is not None and r.timestamp and place and (r.deviceId, r.timestamp) not in have:
            key = r.deviceId, r.timestamp
            want[key] = min(want.get(key, place), place)
    got = backfill_weather(spark, layout, hourly, codes)
    rows = {(r.device_id, r.event_ts): r for r in got.collect()}
    assert want and {k: [r.lat, r.lon] for k, r in rows.items()} == want and got.count() == len(rows)
    for (_, at), r in rows.items():
        reading = readings.get((math.floor(r.lat * 10), math.floor(r.lon * 10), at.replace(minute=0, second=0)))
        assert r.restored == (reading is not None)
        fields = ("temperature", "precipitation", "humidity", "wind_speed", "wind_direction")
        assert [r[f] for f in fields] == [reading and reading[f] for f in fields]
        assert r.weather_type == (names.get(reading.weather_code) if reading else None)
    restored = sum(r.restored for r in rows.values())
    now = landed(spark, layout.output("weather_data"), "weather_data")
    assert restored and now.count() == len(weather) + restored == len(weather) + restored_records(got).select("id").distinct().count()
    again = backfill_weather(spark, layout, hourly, codes)
    assert again.count() == len(rows) - restored and again.filter("restored").isEmpty()
    run_feed_ingest(spark, table_source(small_dir), layout, feeds=FEEDS)
    assert landed(spark, layout.output("weather_data"), "weather_data").count() == len(weather) + restored
