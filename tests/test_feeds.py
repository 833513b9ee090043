"""Feed records: encode, decode, quarantine reasons, stable ids."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from wayline.operators.feed_stats import feed_rejects
from wayline.operators.feeds import feed_fan_out, to_wire
from wayline.schemas import DEFAULT_TOPICS, FEED_SCHEMAS, MESSAGES
from wayline.sources.messages import decode_feed, decode_feeds
from wayline.functions.geo import location_pair


def messages(spark, topic, values):
    rows = [(None, v.encode("utf-8") if isinstance(v, str) else v, topic, 0, i, dt.datetime(2024, 3, 4, 12), 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGES)


def test_decode_is_permissive(spark):
    # Values made up for the test, including deliberately broken JSON.
    vals = [
        "not json",
        json.dumps({"id": "a", "year": "bad", "speed": 12, "location": [10.50, -20.25],
                    "timestamp": "2024-03-10 07:30:00", "extra": 1}),
        json.dumps({"id": "b", "timestamp": "03/2024-10 07:30:00", "year": 2020}),
    ]
    out = decode_feed(messages(spark, "vehicle_data", vals), "vehicle_data").collect()
    assert all(v is None for v in out[0].asDict().values())
    assert out[1].id == "a" and out[1].year is None and out[1].speed == 12.0
    assert out[1].location == "[10.5,-20.25]"
    assert out[1].timestamp == dt.datetime(2024, 3, 10, 11, 30)  # daylight time has begun
    assert out[2].timestamp is None and out[2].year == 2020
    lat, lon = location_pair(F.lit(out[1].location))
    r = spark.range(1).select(lat.alias("lat"), lon.alias("lon")).first()
    assert (r.lat, r.lon) == (10.5, -20.25)


def test_reject_reasons(spark):
    # Values made up for the test: truncated, trailing text, invalid UTF-8, wrong types.
    vals = [
        '{"id": "a", "deviceId": "d", "timestamp": "2024-03-04 10:00:00", "speed": 1.5, "year": 2020}',
        '{"id": "b", "speed": "n/a"}',
        '{"id": "c", "year": 2020.5}',
        '{"id": "d", "timestamp": "03/2024-04 10:00:00"}',
        '{"id": "e", "make": {"x": 1}}',
        '{"id": "f"',
        '[{"id": "g"}]',
        '{"id": "h"} trailing',
        b'{"id": "\xff"}',
        '{"id": "i", "unknown": "x", "speed": null}',
    ]
    out = feed_rejects(messages(spark, "vehicle_data", vals), DEFAULT_TOPICS).orderBy("offset").collect()
    got = {r.offset: r.reason for r in out}
    assert got == {1: "mistyped", 2: "mistyped", 3: "mistyped", 4: "mistyped", 5: "malformed",
                   6: "malformed", 7: "malformed", 8: "malformed"}
    assert "�" in [r for r in out if r.offset == 8][0].raw_value


def observation_rows(spark):
    # One point with readings made up for the test.
    schema = (
        "point_id long, device_id string, latitude double, longitude double, end_ts timestamp, speed double, "
        "gps_speed double, heading string, make string, model string, model_year int, fuel_type string, "
        "vehicle_type string, camera_id string, temperature double, precipitation double, wind_speed double, "
        "wind_direction double, humidity double, weather_description string, air_quality double, "
        "incident_type string, incident_status string, incident_description string"
    )
    rows = [(1, "d1", 35.5, -79.25, dt.datetime(2024, 3, 10, 7, 30), 20.0, 19.0, "North", "M", "X", 2020,
             "Petrol", None, "cam-1", 5.0, 0.5, 3.0, 180.0, 60.0, "clear", 42.0, "None", "Active",
             " spaced é ")]
    return spark.createDataFrame(rows, schema)


def test_fan_out_round_trips_through_decode(spark):
    obs = observation_rows(spark)
    msgs = to_wire(feed_fan_out(obs)).withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0).cast("long")) \
        .withColumn("timestamp", F.current_timestamp()).withColumn("timestampType", F.lit(0))
    assert msgs.count() == 5
    d = {r.feed: r for r in decode_feeds(msgs).collect()}
    assert d["vehicle_data"].location == "[35.5,-79.25]"
    assert d["vehicle_data"].timestamp == dt.datetime(2024, 3, 10, 7, 30)
    assert d["gps_data"].vehicleType == "private" and d["gps_data"].speed == 19.0
    assert d["weather_data"].weatherType == "clear" and d["weather_data"].airQualityIndex == 42.0
    assert d["emergency_data"].type == "None" and d["emergency_data"].description == " spaced é "
    assert d["traffic_data"].snapshot is None
    ids = {f: r.id for f, r in d.items()}
    assert len(set(ids.values())) == 5
    again = {r.topic: r.key for r in feed_fan_out(obs).collect()}
    assert again == ids
    keys = {r.topic: r.key for r in feed_fan_out(obs).collect()}
    assert all(keys[f] == ids[f] for f in FEED_SCHEMAS)


def test_corrupt_record_column(spark):
    # "not json" is a deliberately corrupted value made up for the test.
    out = decode_feed(messages(spark, "gps_data", ["not json", '{"id": "a"}']), "gps_data",
                      corrupt_column="_corrupt").orderBy("id").collect()
    bad = [r for r in out if r.id is None][0]
    assert bad._corrupt == "not json"
    assert [r for r in out if r.id == "a"][0]._corrupt is None


# Values made up for the test: (value, id, speed, direction, year) as they should land.
STRICT = [
    ('{"id": "a", "speed": 1.5, "year": 3}', "a", 1.5, None, 3),
    ('{"id": "a"} x', None, None, None, None),
    ('{"id": "a"}]', None, None, None, None),
    ('{"id": "a"}, {"id": "b"}', None, None, None, None),
    ('{"id": "a"}{}', None, None, None, None),
    ('[{"id": "a"}]', None, None, None, None),
    ("{'id': 'a'}", None, None, None, None),
    ('{"id": "b", "speed": "NaN", "year": 2.5}', "b", None, None, None),
    ('{"id": "b", "speed": NaN}', None, None, None, None),
    ('{"id": {"x": 1}, "speed": 2, "direction": "{north}"}', None, 2.0, "{north}", None),
    ('{"id": 7, "direction": [1]}', "7", None, "[1]", None),
    ('{"id": "a", "id": "b"}', "b", None, None, None),
    (' {"id": "c"}\n', "c", None, None, None),
]


def test_values_are_decoded_strictly(spark):
    msgs = messages(spark, "vehicle_data", [v for v, *_ in STRICT])
    for decoded in (decode_feed(msgs, "vehicle_data", with_meta=True), decode_feeds(msgs)):
        rows = decoded.orderBy("offset").select("id", "speed", "direction", "year").collect()
        assert [tuple(r) for r in rows] == [tuple(want) for _, *want in STRICT]


def test_a_location_is_two_numbers(spark):
    texts = ["[40.5,-74]", '["NaN",1.0]', '["1",2]', "[1,2,3]", "[1]", "[1,null]", "{}", None]
    lat, lon = location_pair("t")
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(lat, lon).collect()
    assert [tuple(r) for r in rows] == [(40.5, -74.0)] + [(None, None)] * 7


def test_messages_work_out_each_id_once(spark):
    """Ids are columns before the messages are made of them, not parts of each message."""
    plan = feed_fan_out(observation_rows(spark))._jdf.queryExecution().optimizedPlan().toString()
    made = [line for line in plan.split("\n") if "Generate inline" in line]
    assert made and "md5" not in made[0]
