"""Stateful streaming operators over the decoded feeds.

Each query keeps its state in the checkpoint and writes its result table with
``foreachBatch`` as a versioned Parquet table, replacing the keys a batch updates.
Update mode emits the full current value of every updated key, so re-applying a batch
after a failure gives the same table.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from wayline.functions.geo import location_pair
from wayline.sources.messages import record_key
from wayline.session import ship_module_by_value
from wayline.sources.versioned import VersionedTable

ship_module_by_value(__name__)


def upsert_batches(spark: SparkSession, table_root: str, key: list[str]):
    """A ``foreachBatch`` function that merges each batch into a versioned table by key."""
    table = VersionedTable(spark, table_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, key)

    return apply


def run_to_table(stream: DataFrame, table_root: str, checkpoint: str, key: list[str],
                 spark: SparkSession, output_mode: str = "update") -> None:
    q = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_batches(spark, table_root, key))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def incident_windows(emergency: DataFrame, width: str = "10 minutes", watermark: str | None = None) -> DataFrame:
    """Incident records and distinct incidents per type in tumbling event-time windows.

    Without ``watermark`` every record counts however late it arrives; the state holds
    one entry per window and type. Distinct incidents are kept as a set per window.
    """
    e = emergency.filter(
        F.col("timestamp").isNotNull() & F.col("type").isNotNull() & (F.col("type") != "None")
    )
    if watermark:
        e = e.withWatermark("timestamp", watermark)
    agg = e.groupBy(F.window("timestamp", width), "type").agg(
        F.count(F.lit(1)).alias("records"),
        F.collect_set("incidentId").alias("_incidents"),
    )
    return agg.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "type",
        "records",
        F.size("_incidents").cast("long").alias("incidents"),
    )


def latest_positions(vehicle: DataFrame) -> DataFrame:
    """Per device, the record with the latest (event time, broker time, partition, offset)."""
    lat, lon = location_pair("location")
    v = vehicle.filter(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull()).withColumn(
        "lat", lat
    ).withColumn("lon", lon).filter(F.col("lat").isNotNull())
    order = F.struct("timestamp", "broker_ts", "partition", "offset")
    agg = v.groupBy(F.col("deviceId").alias("device_id")).agg(
        F.max_by(F.struct(F.col("timestamp").alias("event_ts"), "lat", "lon", "speed"), order).alias("_p")
    )
    return agg.select("device_id", "_p.event_ts", "_p.lat", "_p.lon", "_p.speed")


def vehicle_weather_pairs(vehicle: DataFrame, weather: DataFrame, watermark: str | None = None) -> DataFrame:
    """Stream-stream inner join on device and event time; every matching pair is kept.

    Without ``watermark`` both sides keep every record in state, so a record pairs
    however late its partner arrives. With a watermark on both sides, the equality on
    event time lets Spark drop records older than the watermark from the state.
    """
    if watermark:
        vehicle = vehicle.withWatermark("timestamp", watermark)
        weather = weather.withWatermark("timestamp", watermark)
    v = vehicle.filter(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull()).select(
        F.col("id").alias("vehicle_id"), F.col("deviceId").alias("device_id"),
        F.col("timestamp").alias("event_ts"), "speed",
    )
    w = weather.filter(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull()).select(
        F.col("id").alias("weather_id"), F.col("deviceId").alias("w_device"),
        F.col("timestamp").alias("w_ts"), "temperature",
        F.col("weatherType").alias("weather_type"), F.col("airQualityIndex").alias("air_quality"),
    )
    j = v.join(w, (v.device_id == w.w_device) & (v.event_ts == w.w_ts), "inner")
    return j.select("vehicle_id", "weather_id", "device_id", "event_ts", "speed", "temperature",
                    "weather_type", "air_quality")


SESSION_GAP_S = 600

SESSION_STATE = StructType([
    StructField("starts", ArrayType(LongType())),
    StructField("ends", ArrayType(LongType())),
    StructField("records", ArrayType(LongType())),
    StructField("speed_sum", ArrayType(DoubleType())),
    StructField("speed_n", ArrayType(LongType())),
])

SESSION_OUTPUT = StructType([
    StructField("device_id", StringType()),
    StructField("session_start", TimestampType()),
    StructField("session_end", TimestampType()),
    StructField("records", LongType()),
    StructField("mean_speed", DoubleType()),
])


def merge_sessions(intervals: pd.DataFrame, gap_us: int) -> pd.DataFrame:
    """Merge (start, end, records, speed_sum, speed_n) intervals closer than ``gap_us``."""
    iv = intervals.sort_values(["start", "end"], kind="mergesort").reset_index(drop=True)
    new_group = (iv["start"] - iv["end"].cummax().shift(fill_value=iv["start"].iloc[0] - gap_us - 1)) > gap_us
    gid = new_group.cumsum()
    return iv.groupby(gid, sort=True).agg(
        start=("start", "min"), end=("end", "max"), records=("records", "sum"),
        speed_sum=("speed_sum", "sum"), speed_n=("speed_n", "sum"),
    ).reset_index(drop=True)


def session_state_fn(gap_s: int = SESSION_GAP_S):
    gap_us = gap_s * 1_000_000

    def fn(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (device,) = key
        parts = []
        if state.exists:
            starts, ends, records, ssum, sn = state.get
            parts.append(pd.DataFrame({"start": list(starts), "end": list(ends), "records": list(records),
                                       "speed_sum": list(ssum), "speed_n": list(sn)}))
        for pdf in batches:
            ts = pdf["ts_us"].astype("int64")
            sp = pdf["speed"]
            parts.append(pd.DataFrame({
                "start": ts, "end": ts, "records": 1,
                "speed_sum": sp.fillna(0.0).astype("float64"),
                "speed_n": sp.notna().astype("int64"),
            }))
        merged = merge_sessions(pd.concat(parts, ignore_index=True), gap_us)
        state.update((
            merged["start"].astype("int64").tolist(), merged["end"].astype("int64").tolist(),
            merged["records"].astype("int64").tolist(), merged["speed_sum"].astype("float64").tolist(),
            merged["speed_n"].astype("int64").tolist(),
        ))
        mean = merged["speed_sum"] / merged["speed_n"].where(merged["speed_n"] > 0)
        yield pd.DataFrame({
            "device_id": device,
            "session_start": pd.to_datetime(merged["start"], unit="us", utc=True),
            "session_end": pd.to_datetime(merged["end"], unit="us", utc=True),
            "records": merged["records"].astype("int64"),
            "mean_speed": mean.astype("float64"),
        })

    return fn


def device_sessions(vehicle: DataFrame, gap_s: int = SESSION_GAP_S, redelivery_window: str | None = None) -> DataFrame:
    """Sessions per device: records closer than ``gap_s`` seconds share a session.

    Redelivered records (same id) count once. The per-device state is the list of
    sessions (start, end, counts), not the records, and a late record that bridges two
    sessions merges them, so the result does not depend on arrival order.
    """
    v = vehicle.filter(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
    v = v.withColumn("_rk", record_key())
    if redelivery_window:
        # Copies arrive within this much broker time of each other; record keys leave
        # the de-duplication state after it. Broker time follows arrival, so records
        # late in event time are still counted.
        v = v.withWatermark("broker_ts", redelivery_window).dropDuplicatesWithinWatermark(["_rk"])
    else:
        v = v.dropDuplicates(["_rk"])
    v = v.select(F.col("deviceId"), F.unix_micros("timestamp").alias("ts_us"), "speed")
    return v.groupBy("deviceId").applyInPandasWithState(
        session_state_fn(gap_s), SESSION_OUTPUT, SESSION_STATE, "update", GroupStateTimeout.NoTimeout
    )
