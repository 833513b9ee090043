"""The route table (each vehicle position with the same moment's other feeds) and
the dashboard views built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.geo import cell_index, location_pair
from wayline.functions.times import floor_utc_hour, seconds_between
from wayline.operators.common import most_frequent
from wayline.sources.messages import one_per_record

# Fields each feed contributes to a route row, as (feed field, route column).
ROUTE_FIELDS = {
    "vehicle_data": [("location", "location"), ("speed", "speed"), ("make", "make"), ("model", "model")],
    "gps_data": [("speed", "gps_speed"), ("vehicleType", "vehicle_type")],
    "traffic_data": [("cameraId", "camera_id")],
    "weather_data": [
        ("temperature", "temperature"), ("precipitation", "precipitation"), ("humidity", "humidity"),
        ("windSpeed", "wind_speed"), ("windDirection", "wind_direction"), ("weatherType", "weather_type"),
        ("airQualityIndex", "air_quality"),
    ],
    "emergency_data": [("incidentId", "incident_id"), ("type", "incident_type"), ("status", "incident_status")],
}

ROUTE_COLUMNS = (
    "device_id", "event_ts", "lat", "lon", "speed", "make", "model", "gps_speed", "vehicle_type",
    "camera_id", "temperature", "precipitation", "humidity", "wind_speed", "wind_direction",
    "weather_type", "air_quality", "incident_id", "incident_type", "incident_status",
)


def route_table(records: DataFrame) -> DataFrame:
    """One row per vehicle record, joined with the other feeds at the same moment.

    ``records`` holds decoded records of all feeds with a ``feed`` column. Per feed and
    (device, time) the record with the smallest id (nulls last) is kept. All five
    feeds are combined in a single aggregation keyed by (device, time) instead of four
    joins, so the records are shuffled once and combined map-side.
    """
    r = records.filter(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
    aggs = []
    for feed, fields in ROUTE_FIELDS.items():
        rec = F.struct(
            F.col("id").isNull().alias("_null_id"),
            F.col("id").alias("_id"),
            *[F.col(src).alias(dst) for src, dst in fields],
        )
        aggs.append(F.min(F.when(F.col("feed") == feed, rec)).alias(feed))
    per = r.groupBy(F.col("deviceId").alias("device_id"), F.col("timestamp").alias("event_ts")).agg(*aggs)
    per = per.filter(F.col("vehicle_data").isNotNull())
    lat, lon = location_pair(F.col("vehicle_data.location"))
    cols = [F.col("device_id"), F.col("event_ts"), lat.alias("lat"), lon.alias("lon")]
    for feed, fields in ROUTE_FIELDS.items():
        for _, dst in fields:
            if dst != "location":
                cols.append(F.col(f"{feed}.{dst}").alias(dst))
    return per.select(*cols).select(*ROUTE_COLUMNS)


def vehicle_positions(vehicle: DataFrame) -> DataFrame:
    """``device_id, event_ts, lat, lon`` as in the route table, from vehicle records alone."""
    record = F.struct(F.col("id").isNull(), "id", "location")
    r = vehicle.filter(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
    per = r.groupBy(F.col("deviceId").alias("device_id"), F.col("timestamp").alias("event_ts")).agg(F.min(record).alias("r"))
    lat, lon = location_pair("r.location")
    return per.select("device_id", "event_ts", lat.alias("lat"), lon.alias("lon"))


def speed_by_weather_type(route: DataFrame) -> DataFrame:
    r = route.filter(F.col("speed").isNotNull())
    return r.groupBy("weather_type").agg(
        F.count(F.lit(1)).alias("positions"),
        F.avg("speed").alias("mean_speed"),
        F.min("speed").alias("min_speed"),
        F.max("speed").alias("max_speed"),
    )


def route_hourly_rollup(route: DataFrame) -> DataFrame:
    real_incident = F.col("incident_type").isNotNull() & (F.col("incident_type") != "None")
    return route.groupBy("device_id", floor_utc_hour("event_ts").alias("hour_utc")).agg(
        F.count(F.lit(1)).alias("positions"),
        F.avg("speed").alias("mean_speed"),
        F.avg("temperature").alias("mean_temperature"),
        F.max("air_quality").alias("max_air_quality"),
        most_frequent("weather_type").alias("weather_type"),
        F.countDistinct(F.when(real_incident, F.col("incident_id"))).alias("incidents"),
    )


def route_weather_by_cell(route: DataFrame, zone: str = "America/New_York") -> DataFrame:
    """Per weather cell and local day: positions, vehicles and the weather they reported."""
    from wayline.functions.times import local_date

    r = route.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return r.groupBy(
        cell_index("lat").alias("cell_y"), cell_index("lon").alias("cell_x"),
        local_date("event_ts", zone).alias("local_date"),
    ).agg(
        F.count(F.lit(1)).alias("positions"),
        F.countDistinct("device_id").alias("devices"),
        F.avg("temperature").alias("mean_temperature"),
        F.count(F.when(F.col("precipitation") > 0, 1)).alias("wet_positions"),
        F.avg("air_quality").alias("mean_air_quality"),
    )


def incident_route_proximity(route: DataFrame, emergency: DataFrame, window_s: int = 900) -> DataFrame:
    """Devices that passed an active incident: same cell, within ``window_s`` seconds.

    The time condition is a range join. Both sides are keyed by cell and
    ``window_s``-long time buckets; each incident record probes its own bucket and the
    two neighbours, so the join is an equi-join followed by an exact filter.
    """
    e = one_per_record(emergency).filter(
        (F.col("status") == "Active")
        & F.col("type").isNotNull()
        & (F.col("type") != "None")
        & F.col("incidentId").isNotNull()
        & F.col("deviceId").isNotNull()
        & F.col("timestamp").isNotNull()
    )
    lat, lon = location_pair("location")
    e = e.select(
        F.col("incidentId").alias("incident_id"),
        F.col("deviceId").alias("incident_device"),
        F.col("timestamp").alias("incident_ts"),
        cell_index(lat).alias("cell_y"),
        cell_index(lon).alias("cell_x"),
    ).filter(F.col("cell_y").isNotNull() & F.col("cell_x").isNotNull())

    def bucket(ts):
        return F.floor(F.unix_seconds(ts) / F.lit(window_s)).cast("long")

    e = e.withColumn("_b", F.explode(F.sequence(bucket(F.col("incident_ts")) - 1, bucket(F.col("incident_ts")) + 1)))
    p = route.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "device_id", "event_ts", cell_index("lat").alias("cell_y"), cell_index("lon").alias("cell_x")
    ).withColumn("_b", bucket(F.col("event_ts")))
    m = p.join(e, ["cell_y", "cell_x", "_b"], "inner").filter(
        (F.col("device_id") != F.col("incident_device"))
        & (F.abs(seconds_between("incident_ts", "event_ts")) <= window_s)
    )
    return m.groupBy("incident_id", "device_id").agg(
        F.min("event_ts").alias("first_pass"),
        F.countDistinct("event_ts").alias("passes"),
    )
