"""Jobs over the feeds: publishing, message monitoring and batch feed analyses.

Batch analyses decode the message table directly; the decode is the same one the
stream ingest lands, so they equal the same analyses over the landed folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Observation
from pyspark.sql import functions as F

from wayline.functions.times import NEW_YORK
from wayline.operators import feed_stats as fs
from wayline.operators.common import latest_by
from wayline.operators import route as rt
from wayline.operators.field_profile import field_profile
from wayline.operators.map_line import route_lines
from wayline.operators.outliers import judged_positions
from wayline.operators.feeds import feed_fan_out, to_wire
from wayline.plans.weather_jobs import hourly_readings, point_summaries, weather_points
from wayline.schemas import DEFAULT_TOPICS, FeedTopics
from wayline.session import run_folder, spread
from wayline.sources.messages import decode_feed, decode_feeds, is_single_json_object, json_type
from wayline.sources.tables import read_table
from wayline.sources.versioned import VersionedTable


def messages_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "feed_messages"))


def decoded_messages(spark: SparkSession, data_dir: str, topics: FeedTopics = DEFAULT_TOPICS,
                     zone: str = NEW_YORK) -> DataFrame:
    return decode_feeds(messages_table(spark, data_dir), topics, zone)


def decoded_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """One feed's records; other topics are neither decoded nor are camera pictures kept."""
    return decode_feed(messages_table(spark, data_dir), feed, with_meta=True).drop("snapshot")


# ---- publishing -----------------------------------------------------------------

def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points with their readings, registry attributes and weather summary."""
    pts = weather_points(spark, data_dir)
    reg = read_table(spark, data_dir, "devices").select(
        "device_id", "vehicle_type", "make", "model", "model_year", "fuel_type"
    )
    summ = point_summaries(spark, data_dir).select(
        "point_id", "temperature", "humidity", "precipitation", "wind_speed", "wind_direction",
        "weather_description",
    )
    return pts.join(reg, "device_id", "left").join(summ, "point_id", "left")


def publish_messages(observed: DataFrame, folder: str, topics: FeedTopics = DEFAULT_TOPICS,
                     zone: str = NEW_YORK, sink: str = "files", kafka_options: dict | None = None
                     ) -> dict[str, int]:
    """Send five keyed JSON messages per observation; returns delivered counts per topic.

    ``sink="kafka"`` writes to the bus (``kafka_options`` holds the broker settings);
    the default writes one Parquet folder per topic. Counts come from an observation
    taken while the messages are written, without a second pass.
    """
    msgs = to_wire(feed_fan_out(observed, topics, zone))
    obs = Observation("delivered")
    counted = msgs.observe(obs, *[F.count(F.when(F.col("topic") == t, 1)).alias(t) for t in topics.all()])
    if sink == "kafka":
        counted.write.format("kafka").options(**(kafka_options or {})).save()
    else:
        counted.write.partitionBy("topic").parquet(folder)
    return {k: int(v) for k, v in obs.get.items()}


def publish_feeds(spark: SparkSession, data_dir: str, topics: FeedTopics = DEFAULT_TOPICS) -> DataFrame:
    out = run_folder(spark, "publish_feeds")
    publish_messages(observations(spark, data_dir), f"{out}/messages", topics)
    back = spark.read.parquet(f"{out}/messages")
    return back.select("topic", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def publish_delivery_report(spark: SparkSession, data_dir: str, topics: FeedTopics = DEFAULT_TOPICS) -> DataFrame:
    """Publish the five feeds and compare what was sent with what the sink holds, per topic.

    Messages that did not arrive are written to a ``failed`` folder of the run.
    """
    out = run_folder(spark, "publish_delivery_report")
    sent = to_wire(feed_fan_out(observations(spark, data_dir), topics)).select("topic", "key", "value").checkpoint()
    sent.write.partitionBy("topic").parquet(f"{out}/messages")
    found = spark.read.schema("key binary, value binary, topic string").parquet(f"{out}/messages") if sent.schema["key"].dataType.typeName() == "binary" else spark.read.schema("key string, value string, topic string").parquet(f"{out}/messages")
    found = found.distinct()
    sent.join(found, ["topic", "key", "value"], "left_anti").select("topic", "key", F.lit("not found in the sink").alias("error")).write.parquet(f"{out}/failed")
    device = F.get_json_object(F.col("value").cast("string"), "$.deviceId")
    arrived = found.groupBy("topic").agg(F.count(F.lit(1)).alias("delivered"), F.count_distinct(device).alias("devices"))
    listed = spark.createDataFrame([(t,) for t in topics.all()], "topic string")
    report = listed.join(sent.groupBy("topic").agg(F.count(F.lit(1)).alias("sent")), "topic", "left").join(arrived, "topic", "left").na.fill(0)
    return report.select("topic", "sent", "delivered", (F.col("sent") - F.col("delivered")).alias("failed"), "devices")


# ---- message monitoring ---------------------------------------------------------

def feed_message_rejects(spark: SparkSession, data_dir: str, topics: FeedTopics = DEFAULT_TOPICS) -> DataFrame:
    """Malformed or mistyped feed messages, written to a quarantine folder."""
    out = run_folder(spark, "feed_message_rejects")
    rejects = fs.feed_rejects(messages_table(spark, data_dir), topics)
    rejects.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields that messages carry, to spot data that the fixed schemas drop."""
    return field_profile(messages_table(spark, data_dir))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return fs.late_events(decoded_messages(spark, data_dir))


def message_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return fs.message_lag_stats(decoded_messages(spark, data_dir))


def feed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return fs.redelivered_records(decoded_messages(spark, data_dir))


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return fs.feed_completeness(decoded_messages(spark, data_dir))


def feed_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing vehicle sensors: silences over ten minutes while other feeds report."""
    records = decode_feeds(spread(read_table(spark, data_dir, "outage_messages")))
    return fs.feed_gaps(records.select("feed", "deviceId", "timestamp"))


def top_devices_by_messages(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Hot keys: the devices sending most messages over all topics."""
    m = messages_table(spark, data_dir).select(F.col("value").cast("string").alias("_t"))
    m = m.withColumn("_v", F.try_parse_json("_t"))
    dev_type = json_type(F.col("_v"), "deviceId")
    counted = m.select(
        F.when(is_single_json_object(F.col("_t")) & (dev_type == "STRING"),
               F.try_variant_get(F.col("_v"), "$.deviceId", "string")).alias("device_id")
    ).filter(F.col("device_id").isNotNull())
    return fs.top_devices(counted, n)


# ---- feed analyses ---------------------------------------------------------------

def device_last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return fs.last_positions(decoded_feed(spark, data_dir, "vehicle_data"))


def camera_traffic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fs.camera_traffic_counts(decoded_feed(spark, data_dir, "traffic_data"))


def traffic_density_by_cell_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return fs.traffic_density(decoded_feed(spark, data_dir, "vehicle_data"))


def aqi_by_cell_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return fs.aqi_by_cell_hour(decoded_feed(spark, data_dir, "weather_data"))


def weather_feed_vs_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return fs.weather_feed_vs_hourly(decoded_feed(spark, data_dir, "weather_data"), hourly_readings(spark, data_dir))


def incident_counts_by_cell_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return fs.incident_counts(decoded_feed(spark, data_dir, "emergency_data"))


def gps_vs_vehicle_speed_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    d = decoded_messages(spark, data_dir)
    return fs.speed_gap(d.filter(F.col("feed") == "vehicle_data"), d.filter(F.col("feed") == "gps_data"))


def vehicle_registry_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return fs.registry_mismatch(decoded_feed(spark, data_dir, "vehicle_data"), read_table(spark, data_dir, "devices"))


def approx_distinct_devices_per_cell_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return fs.approx_distinct_devices(decoded_feed(spark, data_dir, "vehicle_data"))


def approx_speed_percentiles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return fs.approx_speed_percentiles(decoded_feed(spark, data_dir, "vehicle_data"))


def fleet_usage_by_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trajectory points and speed per registered vehicle type and fuel."""
    pts = read_table(spark, data_dir, "trajectory_points").distinct()
    reg = read_table(spark, data_dir, "devices").select(
        "device_id", F.col("vehicle_type").alias("_vt"), F.col("fuel_type").alias("_ft"), F.lit(True).alias("_reg")
    )
    # Points collapse to (device, count, speed sum) before meeting the registry.
    per_dev = pts.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("speed").alias("_ss"), F.count("speed").alias("_sn")
    )
    j = per_dev.join(reg, "device_id", "left")
    j = j.withColumn("vehicle_type", F.coalesce(F.col("_vt"), F.lit("private"))).withColumn(
        "fuel_type", F.lower(F.trim(F.col("_ft")))
    )
    agg = j.groupBy("vehicle_type", "fuel_type").agg(
        F.countDistinct("device_id").alias("devices"),
        F.sum("_n").alias("points"),
        (F.sum("_ss") / F.sum("_sn")).alias("mean_speed"),
    )
    return agg


def route_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.route_table(decoded_messages(spark, data_dir))


def speed_by_weather_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.speed_by_weather_type(route_records(spark, data_dir))


def route_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.route_hourly_rollup(route_records(spark, data_dir))


def route_weather_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route positions per weather cell and local day with the weather they reported."""
    return rt.route_weather_by_cell(route_records(spark, data_dir))


def route_line_for_map(spark: SparkSession, data_dir: str, tolerance_m: float = 20.0) -> DataFrame:
    """The positions that each device's daily route needs on a map."""
    positions = rt.vehicle_positions(decoded_feed(spark, data_dir, "vehicle_data"))
    return route_lines(positions, tolerance_m)


def position_outlier_removal(spark: SparkSession, data_dir: str, metres_per_second: float = 70.0) -> DataFrame:
    """Each vehicle position, and whether it stays once impossible jumps are removed."""
    positions = rt.vehicle_positions(decoded_feed(spark, data_dir, "vehicle_data"))
    return judged_positions(positions, metres_per_second)


def incident_route_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    d = decoded_messages(spark, data_dir)
    return rt.incident_route_proximity(rt.route_table(d), d.filter(F.col("feed") == "emergency_data"))


# ---- merged tables ---------------------------------------------------------------

def normalise_registry(devices: DataFrame) -> DataFrame:
    vt = F.lower(F.trim(F.col("vehicle_type")))
    ft = F.lower(F.trim(F.col("fuel_type")))
    return devices.dropDuplicates(["device_id"]).select(
        "device_id",
        F.when(vt.isNull() | (vt == ""), F.lit("private")).otherwise(vt).alias("vehicle_type"),
        F.trim(F.col("make")).alias("make"),
        F.trim(F.col("model")).alias("model"),
        "model_year",
        F.when(ft == "", F.lit(None)).otherwise(ft).alias("fuel_type"),
        "registered_at",
    )


def merge_registry(spark: SparkSession, dimension_root: str, devices: DataFrame) -> int:
    """Upsert the normalised registry into the vehicle dimension by device id."""
    return VersionedTable(spark, dimension_root).upsert(normalise_registry(devices), ["device_id"])


def device_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    root = f"{run_folder(spark, 'device_registry_upsert')}/vehicle_dimension"
    devices = read_table(spark, data_dir, "devices")
    merge_registry(spark, root, devices)
    merge_registry(spark, root, devices)
    return VersionedTable(spark, root).read()


def incident_journal_rows(emergency: DataFrame) -> DataFrame:
    """Emergency records kept for the incident table, one per record."""
    from wayline.sources.messages import record_key

    e = emergency.filter(
        F.col("incidentId").isNotNull()
        & F.col("timestamp").isNotNull()
        & (F.col("type").isNull() | (F.col("type") != "None"))
    )
    return e.select(
        record_key().alias("record_key"), "incidentId", "deviceId", "type", "status", "description",
        "timestamp", "broker_ts", "partition", "offset",
    )


def merge_incidents(spark: SparkSession, root: str, emergency_batch: DataFrame) -> None:
    """Apply a batch of emergency records to the incident table.

    Records are first inserted into a journal keyed by record (a replayed record is a
    no-op); the incidents the batch touches are then recomputed from the journal and
    upserted. Order, batching and replays therefore give the same table.
    """
    journal = VersionedTable(spark, f"{root}/journal")
    incidents = VersionedTable(spark, f"{root}/incidents")
    rows = latest_by(incident_journal_rows(emergency_batch), ["record_key"], ["partition", "offset"])
    journal.insert_new(rows, ["record_key"])
    all_rows = journal.read()
    touched = rows.select("incidentId").distinct()
    affected = all_rows.join(touched, "incidentId", "left_semi")
    redone = fs.incident_latest(
        affected.withColumn("id", F.col("record_key")).withColumn("topic", F.lit("emergency_data"))
    )
    incidents.upsert(redone, ["incident_id"])


def incident_status_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    root = f"{run_folder(spark, 'incident_status_merge')}/incident_table"
    e = decoded_feed(spark, data_dir, "emergency_data")
    merge_incidents(spark, root, e)
    merge_incidents(spark, root, e)
    return VersionedTable(spark, f"{root}/incidents").read()
