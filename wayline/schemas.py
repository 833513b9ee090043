"""Explicit schemas of the raw tables, the bus messages and the five landed feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(spec: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


S, D, I, L, T, B = StringType(), DoubleType(), IntegerType(), LongType(), TimestampType(), BinaryType()

TIMELINE = _struct([
    ("segment_id", L), ("device_id", S), ("name", S), ("address", S), ("description", S),
    ("activity", S), ("distance", D), ("begin_text", S), ("end_text", S), ("longitude", D),
    ("latitude", D), ("altitude", D), ("coords", S), ("data0_name", S), ("data0_value", S),
    ("data1_name", S), ("data2_name", S), ("alt_mode", S), ("extrude", I), ("tessellate", I),
])

TRAJECTORY_POINTS = _struct([
    ("point_id", L), ("device_id", S), ("activity", S), ("begin_text", S), ("end_text", S),
    ("longitude", D), ("latitude", D), ("speed", D), ("gps_speed", D), ("heading", S),
    ("air_quality", D), ("camera_id", S), ("incident_type", S), ("incident_status", S),
    ("incident_description", S),
])

WEATHER_RESPONSES = _struct([
    ("response_id", L), ("request_lat", D), ("request_lon", D), ("start_hour", S), ("end_hour", S),
    ("timezone", S), ("requested_at", T), ("status_code", I), ("body", S),
])

CODE_PAGES = _struct([("page_id", L), ("url", S), ("fetched_at", T), ("html", S)])

DEVICES = _struct([
    ("device_id", S), ("vehicle_type", S), ("make", S), ("model", S), ("model_year", I),
    ("fuel_type", S), ("registered_at", T),
])

# Records as a message bus delivers them (the Kafka source's columns).
MESSAGES = _struct([
    ("key", B), ("value", B), ("topic", S), ("partition", I), ("offset", L),
    ("timestamp", T), ("timestampType", I),
])

RAW_TABLES: dict[str, StructType] = {
    "timeline": TIMELINE,
    "trajectory_points": TRAJECTORY_POINTS,
    "weather_responses": WEATHER_RESPONSES,
    "code_pages": CODE_PAGES,
    "devices": DEVICES,
    "feed_messages": MESSAGES,
    "outage_messages": MESSAGES,
}

# Landed feed schemas, in landed column order. All fields are nullable.
FEED_SCHEMAS: dict[str, StructType] = {
    "vehicle_data": _struct([
        ("id", S), ("deviceId", S), ("timestamp", T), ("location", S), ("speed", D),
        ("direction", S), ("make", S), ("model", S), ("year", I), ("fuelType", S),
    ]),
    "gps_data": _struct([
        ("id", S), ("deviceId", S), ("timestamp", T), ("speed", D), ("direction", S),
        ("vehicleType", S),
    ]),
    "traffic_data": _struct([
        ("id", S), ("deviceId", S), ("cameraId", S), ("location", S), ("timestamp", T),
        ("snapshot", S),
    ]),
    "weather_data": _struct([
        ("id", S), ("deviceId", S), ("location", S), ("timestamp", T), ("temperature", D),
        ("precipitation", D), ("windSpeed", D), ("windDirection", D), ("humidity", D),
        ("weatherType", S), ("airQualityIndex", D),
    ]),
    "emergency_data": _struct([
        ("id", S), ("deviceId", S), ("incidentId", S), ("type", S), ("timestamp", T),
        ("location", S), ("status", S), ("description", S),
    ]),
}

FEEDS: tuple[str, ...] = tuple(FEED_SCHEMAS)


@dataclass(frozen=True)
class FeedTopics:
    """Topic name of each feed; the producer and the ingest share one instance."""

    vehicle_data: str = "vehicle_data"
    gps_data: str = "gps_data"
    traffic_data: str = "traffic_data"
    weather_data: str = "weather_data"
    emergency_data: str = "emergency_data"

    def topic(self, feed: str) -> str:
        return getattr(self, feed)

    def feed_of(self) -> dict[str, str]:
        return {self.topic(f): f for f in FEEDS}

    def all(self) -> list[str]:
        return [self.topic(f) for f in FEEDS]


DEFAULT_TOPICS = FeedTopics()


def superset_feed_schema() -> StructType:
    """Every field of the five feeds in one struct (no name has two types)."""
    fields: dict[str, StructField] = {}
    for schema in FEED_SCHEMAS.values():
        for f in schema.fields:
            fields.setdefault(f.name, f)
    return StructType(list(fields.values()))
