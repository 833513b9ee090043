"""Shaping trajectory points into the five feed records and their bus messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.functions.geo import pack_location
from wayline.functions.ids import stable_uuid
from wayline.functions.times import NEW_YORK, format_local
from wayline.schemas import DEFAULT_TOPICS, FEEDS, FeedTopics

JSON_OPTIONS = {"ignoreNullFields": "false"}


def _event_time(zone: str) -> Column:
    return format_local("end_ts", zone)


def vehicle_record(topics: FeedTopics, zone: str) -> Column:
    return F.struct(
        stable_uuid(F.lit(topics.vehicle_data), "point_id").alias("id"),
        F.col("device_id").alias("deviceId"),
        _event_time(zone).alias("timestamp"),
        pack_location("latitude", "longitude").alias("location"),
        F.col("speed").alias("speed"),
        F.col("heading").alias("direction"),
        F.col("make").alias("make"),
        F.col("model").alias("model"),
        F.col("model_year").alias("year"),
        F.col("fuel_type").alias("fuelType"),
    )


def gps_record(topics: FeedTopics, zone: str) -> Column:
    return F.struct(
        stable_uuid(F.lit(topics.gps_data), "point_id").alias("id"),
        F.col("device_id").alias("deviceId"),
        _event_time(zone).alias("timestamp"),
        F.col("gps_speed").alias("speed"),
        F.col("heading").alias("direction"),
        F.coalesce(F.col("vehicle_type"), F.lit("private")).alias("vehicleType"),
    )


def traffic_record(topics: FeedTopics, zone: str) -> Column:
    return F.struct(
        stable_uuid(F.lit(topics.traffic_data), "point_id").alias("id"),
        F.col("device_id").alias("deviceId"),
        F.col("camera_id").alias("cameraId"),
        pack_location("latitude", "longitude").alias("location"),
        _event_time(zone).alias("timestamp"),
        F.lit(None).cast("string").alias("snapshot"),
    )


def weather_record(topics: FeedTopics, zone: str) -> Column:
    return F.struct(
        stable_uuid(F.lit(topics.weather_data), "point_id").alias("id"),
        F.col("device_id").alias("deviceId"),
        pack_location("latitude", "longitude").alias("location"),
        _event_time(zone).alias("timestamp"),
        F.col("temperature").alias("temperature"),
        F.col("precipitation").alias("precipitation"),
        F.col("wind_speed").alias("windSpeed"),
        F.col("wind_direction").alias("windDirection"),
        F.col("humidity").alias("humidity"),
        F.col("weather_description").alias("weatherType"),
        F.col("air_quality").alias("airQualityIndex"),
    )


def emergency_record(topics: FeedTopics, zone: str) -> Column:
    return F.struct(
        stable_uuid(F.lit(topics.emergency_data), "point_id").alias("id"),
        F.col("device_id").alias("deviceId"),
        stable_uuid(F.lit("incident"), "point_id").alias("incidentId"),
        F.col("incident_type").alias("type"),
        _event_time(zone).alias("timestamp"),
        pack_location("latitude", "longitude").alias("location"),
        F.col("incident_status").alias("status"),
        F.col("incident_description").alias("description"),
    )


RECORD_BUILDERS = {
    "vehicle_data": vehicle_record,
    "gps_data": gps_record,
    "traffic_data": traffic_record,
    "weather_data": weather_record,
    "emergency_data": emergency_record,
}


def feed_records(observations: DataFrame, feed: str, topics: FeedTopics = DEFAULT_TOPICS,
                 zone: str = NEW_YORK) -> DataFrame:
    """One typed record of ``feed`` per observation (flattened struct)."""
    return observations.select(RECORD_BUILDERS[feed](topics, zone).alias("r")).select("r.*")


def encode_message(topic: Column, record: Column) -> Column:
    """``topic, key, value``: key is the record id, value the record as JSON text."""
    return F.struct(
        topic.alias("topic"),
        record["id"].alias("key"),
        F.to_json(record, JSON_OPTIONS).alias("value"),
    )


def feed_fan_out(observations: DataFrame, topics: FeedTopics = DEFAULT_TOPICS,
                 zone: str = NEW_YORK) -> DataFrame:
    """Five messages per observation, one per topic, in a single narrow pass."""
    # The records are columns of their own first, so that each id and time is worked out once
    # and not again for every place in the messages that shows it.
    records = observations.select(*[RECORD_BUILDERS[f](topics, zone).alias(f) for f in FEEDS])
    msgs = [encode_message(F.lit(topics.topic(f)), F.col(f)) for f in FEEDS]
    return records.select(F.inline(F.array(*msgs)))


def to_wire(messages: DataFrame) -> DataFrame:
    """Messages with key and value as UTF-8 bytes, as a bus sink takes them."""
    return messages.select(
        "topic",
        F.encode("key", "UTF-8").alias("key"),
        F.encode("value", "UTF-8").alias("value"),
    )
