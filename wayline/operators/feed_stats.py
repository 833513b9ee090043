"""Monitoring and analysis of decoded feed messages.

Inputs come from ``sources.messages.decode_feeds`` (one row per message with ``feed``,
offsets, broker time and the decoded fields). Every aggregate here is a hash
aggregate that combines map-side, so hot devices and hot cameras are pre-aggregated
before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from wayline.functions.geo import cell_index, location_pair
from wayline.functions.times import NEW_YORK, floor_utc_hour, local_date, seconds_between
from wayline.operators.common import latest_by
from wayline.schemas import FEED_SCHEMAS, FEEDS
from wayline.sources.messages import one_per_record, reject_reasons

LATE_SECONDS = 120.0


def with_lag(decoded: DataFrame) -> DataFrame:
    return decoded.withColumn("lag_seconds", seconds_between("timestamp", "broker_ts"))


def late_events(decoded: DataFrame, threshold_s: float = LATE_SECONDS) -> DataFrame:
    d = with_lag(decoded.filter(F.col("timestamp").isNotNull()))
    return d.filter(F.col("lag_seconds") > threshold_s).select(
        "topic",
        "partition",
        "offset",
        F.col("deviceId").alias("device_id"),
        F.col("timestamp").alias("event_ts"),
        "broker_ts",
        "lag_seconds",
    )


def message_lag_stats(decoded: DataFrame, threshold_s: float = LATE_SECONDS) -> DataFrame:
    d = with_lag(decoded).withColumn("broker_hour", floor_utc_hour("broker_ts"))
    ok = F.col("timestamp").isNotNull()
    lag = F.when(ok, F.col("lag_seconds"))
    return d.groupBy("topic", "broker_hour").agg(
        F.count(F.when(ok, 1)).alias("messages"),
        F.count(F.when(ok & (F.col("lag_seconds") > threshold_s), 1)).alias("late_messages"),
        F.count(F.when(~ok, 1)).alias("undecodable"),
        F.max(lag).alias("max_lag_seconds"),
        F.avg(lag).alias("mean_lag_seconds"),
    )


def redelivered_records(decoded: DataFrame) -> DataFrame:
    d = decoded.filter(F.col("id").isNotNull())
    per = d.groupBy("feed", "id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct(F.md5("value")).alias("distinct_values"),
        F.min("broker_ts").alias("first_broker_ts"),
    )
    return per.filter(F.col("copies") >= 2)


def feed_completeness(decoded: DataFrame, feeds: tuple[str, ...] = FEEDS) -> DataFrame:
    d = decoded.filter(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
    flags = [F.max(F.col("feed") == f).alias("has_" + f.removesuffix("_data")) for f in feeds]
    per = d.groupBy(F.col("deviceId").alias("device_id"), F.col("timestamp").alias("event_ts")).agg(*flags)
    n = sum(F.col("has_" + f.removesuffix("_data")).cast("int") for f in feeds)
    return per.withColumn("feeds", n.cast("int"))


def feed_rejects(messages: DataFrame, topics, zone: str = NEW_YORK,
                 observation: Observation | None = None) -> DataFrame:
    """Messages of the feed topics that are malformed or carry a mistyped field.

    Counts of checked, malformed and mistyped messages are collected while the result
    is computed (into ``observation``). The observation also keeps the rejection
    filter above the per-message checks, so each value is parsed once.
    """
    obs = observation or Observation("feed_rejects")
    checked = reject_reasons(messages, topics, zone).observe(
        obs,
        F.count(F.lit(1)).alias("checked"),
        F.count(F.when(F.col("reason") == "malformed", 1)).alias("malformed"),
        F.count(F.when(F.col("reason") == "mistyped", 1)).alias("mistyped"),
    )
    r = checked.filter(F.col("reason").isNotNull())
    return r.select(
        "topic", "partition", "offset", "reason",
        F.make_valid_utf8(F.col("value").cast("string")).alias("raw_value"),
    )


def top_devices(counted: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` devices with most messages (ties to the smaller id) and their share."""
    # One row per device, written once to the checkpoint folder and read twice.
    per = counted.groupBy("device_id").agg(F.count(F.lit(1)).alias("messages")).checkpoint()
    total = per.agg(F.sum("messages")).first()[0] or 0
    top = per.orderBy(F.col("messages").desc(), F.col("device_id").asc()).limit(n)
    # The window sees only the n rows left after the top-n cut.
    rank = F.row_number().over(Window.orderBy(F.col("messages").desc(), F.col("device_id").asc()))
    share = F.col("messages") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return top.select(rank.cast("int").alias("rank"), "device_id", "messages", share.alias("share"))


def with_position(records: DataFrame) -> DataFrame:
    lat, lon = location_pair("location")
    return records.withColumn("lat", lat).withColumn("lon", lon)


def positioned(records: DataFrame) -> DataFrame:
    return with_position(records).filter(F.col("lat").isNotNull())


def with_cell(records: DataFrame) -> DataFrame:
    return records.withColumn("cell_y", cell_index("lat")).withColumn("cell_x", cell_index("lon"))


def last_positions(vehicle: DataFrame) -> DataFrame:
    v = positioned(vehicle.filter(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull()))
    v = v.select(F.col("deviceId").alias("device_id"), F.col("timestamp").alias("event_ts"), "lat", "lon",
                 "speed", "broker_ts", "partition", "offset")
    last = latest_by(v, ["device_id"], ["event_ts", "broker_ts", "partition", "offset"])
    return last.select("device_id", "event_ts", "lat", "lon", "speed")


def camera_traffic_counts(traffic: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    t = one_per_record(traffic, drop_null_ids=True).filter(
        F.col("cameraId").isNotNull() & F.col("timestamp").isNotNull()
    )
    return t.groupBy(F.col("cameraId").alias("camera_id"), local_date("timestamp", zone).alias("local_date")).agg(
        F.count(F.lit(1)).alias("sightings"),
        F.countDistinct("deviceId").alias("devices"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def traffic_density(vehicle: DataFrame) -> DataFrame:
    v = with_cell(positioned(one_per_record(vehicle, drop_null_ids=True).filter(F.col("timestamp").isNotNull())))
    return v.groupBy("cell_y", "cell_x", floor_utc_hour("timestamp").alias("hour_utc")).agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("deviceId").alias("devices"),
        F.avg("speed").alias("mean_speed"),
    )


def aqi_by_cell_hour(weather: DataFrame) -> DataFrame:
    w = one_per_record(weather, drop_null_ids=True).filter(
        F.col("timestamp").isNotNull() & F.col("airQualityIndex").isNotNull()
    )
    w = with_cell(positioned(w))
    return w.groupBy("cell_y", "cell_x", floor_utc_hour("timestamp").alias("hour_utc")).agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("deviceId").alias("devices"),
        F.avg("airQualityIndex").alias("mean_aqi"),
        F.max("airQualityIndex").alias("max_aqi"),
    )


def weather_feed_vs_hourly(weather: DataFrame, hourly: DataFrame) -> DataFrame:
    w = one_per_record(weather, drop_null_ids=True).filter(
        F.col("timestamp").isNotNull() & F.col("temperature").isNotNull()
    )
    w = with_cell(positioned(w)).withColumn("hour_utc", floor_utc_hour("timestamp"))
    h = hourly.filter(F.col("temperature").isNotNull()).select(
        "cell_y", "cell_x", "hour_utc", F.col("temperature").alias("stored_temperature")
    )
    m = w.join(h, ["cell_y", "cell_x", "hour_utc"], "inner")
    return m.select(
        "id",
        F.col("deviceId").alias("device_id"),
        F.col("timestamp").alias("event_ts"),
        F.col("temperature").alias("feed_temperature"),
        "stored_temperature",
        (F.col("temperature") - F.col("stored_temperature")).alias("difference"),
    )


def incident_counts(emergency: DataFrame) -> DataFrame:
    e = one_per_record(emergency, drop_null_ids=True)
    e = e.filter(
        F.col("type").isNotNull() & (F.col("type") != "None") & F.col("timestamp").isNotNull()
    )
    e = with_cell(positioned(e))
    return e.groupBy("cell_y", "cell_x", floor_utc_hour("timestamp").alias("hour_utc"), "type").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("incidentId").alias("incidents"),
        F.count(F.when(F.col("status") == "Active", 1)).alias("active_records"),
    )


def speed_gap(vehicle: DataFrame, gps: DataFrame) -> DataFrame:
    """Vehicle against GPS speed at equal device and time, over every pair of records.

    Both sides are first reduced to (device, time, speed) with multiplicities, so the
    pairs of a moment are weighted rather than materialised one by one.
    """
    def prep(df: DataFrame) -> DataFrame:
        d = one_per_record(df).filter(
            F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull() & F.col("speed").isNotNull()
        )
        return d.groupBy("deviceId", "timestamp", "speed").agg(F.count(F.lit(1)).alias("n"))

    v = prep(vehicle).withColumnRenamed("speed", "v_speed").withColumnRenamed("n", "v_n")
    g = prep(gps).withColumnRenamed("speed", "g_speed").withColumnRenamed("n", "g_n")
    p = v.join(g, ["deviceId", "timestamp"], "inner")
    w = F.col("v_n") * F.col("g_n")
    gap = F.abs(F.col("v_speed") - F.col("g_speed"))
    agg = p.groupBy(F.col("deviceId").alias("device_id")).agg(
        F.sum(w).alias("pairs"), F.sum(w * gap).alias("_gs"), F.max(gap).alias("max_abs_gap")
    )
    return agg.select("device_id", "pairs", (F.col("_gs") / F.col("pairs")).alias("mean_abs_gap"), "max_abs_gap")


def registry_mismatch(vehicle: DataFrame, devices: DataFrame) -> DataFrame:
    """Per device: records, whether unregistered, and attribute disagreements."""
    v = one_per_record(vehicle).filter(F.col("deviceId").isNotNull())
    # Pre-aggregate each device's distinct attribute combinations before the join.
    combos = v.groupBy("deviceId", "make", "model", "year", "fuelType").agg(F.count(F.lit(1)).alias("n"))
    reg = devices.select(
        F.col("device_id").alias("deviceId"),
        F.col("make").alias("r_make"),
        F.col("model").alias("r_model"),
        F.col("model_year").alias("r_year"),
        F.col("fuel_type").alias("r_fuel"),
        F.lit(True).alias("_registered"),
    )
    j = combos.join(reg, "deviceId", "left")

    def differs(a, b):
        return F.when(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)), F.col("n")).otherwise(0)

    fuel_a, fuel_b = F.lower(F.trim(F.col("fuelType"))), F.lower(F.trim(F.col("r_fuel")))
    fuel = F.when(fuel_a.isNotNull() & fuel_b.isNotNull() & (fuel_a != fuel_b), F.col("n")).otherwise(0)
    agg = j.groupBy(F.col("deviceId").alias("device_id")).agg(
        F.sum("n").alias("records"),
        F.max(F.col("_registered").isNull()).alias("unregistered"),
        F.sum(differs("make", "r_make")).alias("make_mismatches"),
        F.sum(differs("model", "r_model")).alias("model_mismatches"),
        F.sum(differs("year", "r_year")).alias("year_mismatches"),
        F.sum(fuel).alias("fuel_mismatches"),
    )
    return agg.filter(
        F.col("unregistered")
        | (F.col("make_mismatches") > 0)
        | (F.col("model_mismatches") > 0)
        | (F.col("year_mismatches") > 0)
        | (F.col("fuel_mismatches") > 0)
    )


def approx_distinct_devices(vehicle: DataFrame, zone: str = NEW_YORK, lg_k: int = 14) -> DataFrame:
    """Records and an HLL sketch estimate of distinct devices per cell and local day.

    The sketch keeps exact coupons for small groups, and at ``lg_k`` = 14 its relative
    standard error is about 0.8 %. Ids get a prefix, as a sketch skips empty text. Sketches are mergeable for later roll-ups.
    """
    v = with_cell(positioned(vehicle.filter(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())))
    return v.groupBy("cell_y", "cell_x", local_date("timestamp", zone).alias("local_date")).agg(
        F.count(F.lit(1)).alias("records"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("id:"), F.col("deviceId")), lg_k)).alias("devices"),
    )


def approx_speed_percentiles(vehicle: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate speed quantiles per UTC hour; rank error about 1/accuracy of n."""
    v = one_per_record(vehicle).filter(F.col("speed").isNotNull() & F.col("timestamp").isNotNull())
    agg = v.groupBy(floor_utc_hour("timestamp").alias("hour_utc")).agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("speed", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select("hour_utc", "records", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def incident_latest(emergency: DataFrame) -> DataFrame:
    """Per incident: its latest record's attributes, first and last seen, record count."""
    e = one_per_record(emergency).filter(
        F.col("incidentId").isNotNull()
        & F.col("timestamp").isNotNull()
        & (F.col("type").isNull() | (F.col("type") != "None"))
    )
    order = F.struct("timestamp", "broker_ts", "partition", "offset")
    agg = e.groupBy(F.col("incidentId").alias("incident_id")).agg(
        F.max_by(F.struct(F.col("deviceId").alias("device_id"), "type", "status", "description"), order).alias("_l"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("updates"),
    )
    return agg.select("incident_id", "_l.device_id", "_l.type", "_l.status", "_l.description",
                      "first_seen", "last_seen", "updates")


def landed_columns(feed: str) -> list[str]:
    return FEED_SCHEMAS[feed].fieldNames()


def feed_gaps(records: DataFrame, feed: str = "vehicle_data", least_seconds: float = 600.0) -> DataFrame:
    """Silences of ``feed`` longer than ``least_seconds`` in which other feeds report.

    ``records`` has ``feed, deviceId, timestamp``. A silence runs from one of the feed's
    times to its next, and before the first and after the last to the ends of the device's
    records. Neighbouring times are found within a device's day, and a summary of its days
    fills in the rest, so a busy device is spread over as many tasks as it has days.
    """
    known = records.filter(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
    bit = F.element_at(F.create_map(*[x for k, f in enumerate(FEEDS) for x in (F.lit(f), F.lit(1 << k))]), F.col("feed"))
    at = known.withColumn("bit", bit).groupBy(F.col("deviceId").alias("device_id"), F.col("timestamp").alias("ts")).agg(F.bit_or("bit").alias("feeds"))
    own = 1 << FEEDS.index(feed)
    at = at.withColumn("day", F.expr("unix_seconds(ts) div 86400")).withColumn("own", F.when(F.col("feeds").bitwiseAND(own) != 0, F.col("ts")))
    by_day = Window.partitionBy("device_id").orderBy("day")
    before, after = by_day.rowsBetween(Window.unboundedPreceding, -1), by_day.rowsBetween(1, Window.unboundedFollowing)
    whole = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    days = at.groupBy("device_id", "day").agg(F.min("own").alias("low"), F.max("own").alias("high"), F.min("ts").alias("a"), F.max("ts").alias("b"))
    days = days.select("device_id", "day", F.max("high").over(before).alias("last"), F.min("low").over(after).alias("next"),
                       F.min("a").over(whole).alias("begin"), F.max("b").over(whole).alias("end"))
    inside = Window.partitionBy("device_id", "day").orderBy("ts")
    silent = at.withColumn("prev", F.max("own").over(inside)).withColumn("then", F.min("own").over(inside.rowsBetween(0, Window.unboundedFollowing)))
    silent = silent.filter("own is null").join(days, ["device_id", "day"])
    gaps = silent.groupBy(
        "device_id", F.coalesce("prev", "last", "begin").alias("gap_start"), F.coalesce("then", "next", "end").alias("gap_end")
    ).agg(F.count(F.lit(1)).alias("reports"), F.bit_count(F.bit_or("feeds")).cast("int").alias("feeds"),
          F.max(F.coalesce("then", "next").isNotNull()).alias("resumed"))
    seconds = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / 1e6
    return gaps.withColumn("gap_seconds", seconds).filter(F.col("gap_seconds") > least_seconds).select(
        "device_id", "gap_start", "gap_end", "gap_seconds", "reports", "feeds", "resumed"
    )
