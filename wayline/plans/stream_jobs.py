"""Streaming jobs: ingest, restart, stateful stream queries, and tables over landings.

Each job replays the message table as a stream (``availableNow``) into a fresh run
folder under the shared root, so it finishes and its result can be read as a batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from wayline.functions.times import NEW_YORK, local_date
from wayline.operators import route as rt
from wayline.schemas import DEFAULT_TOPICS, FEED_SCHEMAS, FEEDS, FeedTopics
from wayline.session import run_folder
from wayline.sources.messages import decode_feed
from wayline.sources.tables import table_path
from wayline.sources.versioned import VersionedTable
from wayline.streaming import stateful as st
from wayline.streaming.landed_files import LandedFiles
from wayline.streaming.ingest import IngestLayout, MessageSource, run_feed_ingest


def file_source(path: str) -> MessageSource:
    """A replay source over stored messages: a folder, or one file via a glob of itself."""
    if path.endswith(".parquet"):
        path = path[:-1] + "[" + path[-1] + "]"
    return MessageSource(path=path)


def table_source(data_dir: str) -> MessageSource:
    return file_source(table_path(data_dir, "feed_messages"))


def ingest(spark: SparkSession, data_dir: str, job: str, topics: FeedTopics = DEFAULT_TOPICS,
           zone: str = NEW_YORK) -> dict[str, str]:
    layout = IngestLayout(run_folder(spark, job))
    return run_feed_ingest(spark, table_source(data_dir), layout, topics, zone)


def landed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    LandedFiles(spark, folder).settle()
    return spark.read.schema(FEED_SCHEMAS[feed]).parquet(folder)


def _ingest_one(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    layout = IngestLayout(run_folder(spark, f"ingest_{feed}"))
    out = run_feed_ingest(spark, table_source(data_dir), layout, feeds=(feed,))
    return landed(spark, out[feed], feed)


def ingest_vehicle_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest_one(spark, data_dir, "vehicle_data")


def ingest_gps_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest_one(spark, data_dir, "gps_data")


def ingest_traffic_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest_one(spark, data_dir, "traffic_data")


def ingest_weather_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest_one(spark, data_dir, "weather_data")


def ingest_emergency_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest_one(spark, data_dir, "emergency_data")


def landing_report(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Per feed: landed rows and rows whose every column is null."""
    parts = []
    for feed, folder in folders.items():
        df = landed(spark, folder, feed)
        all_null = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in df.columns])
        parts.append(df.agg(
            F.count(F.lit(1)).alias("landed_rows"), F.count(F.when(all_null, 1)).alias("null_rows")
        ).select(F.lit(feed).alias("feed"), "landed_rows", "null_rows"))
    return reduce(DataFrame.unionByName, parts)


def ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_report(spark, ingest(spark, data_dir, "ingest_feeds"))


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a first portion, stop, restart on everything, restart with nothing new.

    The first portion is each (topic, partition)'s offsets up to the middle of its
    range; the rest arrives as a second file in the same source folder.
    """
    root = run_folder(spark, "ingest_restart")
    msgs = spark.read.parquet(table_path(data_dir, "feed_messages"))
    mid = msgs.groupBy("topic", "partition").agg(
        ((F.min("offset") + F.max("offset")) / 2).alias("_mid")
    )
    tagged = msgs.join(mid, ["topic", "partition"], "inner").withColumn(
        "_first", F.col("offset") <= F.col("_mid")
    )
    tagged.filter("_first").drop("_mid", "_first").write.parquet(f"{root}/source/part-1")
    layout = IngestLayout(f"{root}/ingest")
    source = MessageSource(path=f"{root}/source/*")
    run_feed_ingest(spark, source, layout)
    tagged.filter(~F.col("_first")).drop("_mid", "_first").write.parquet(f"{root}/source/part-2")
    run_feed_ingest(spark, source, layout)
    folders = run_feed_ingest(spark, source, layout)
    return landing_report(spark, folders)


def register_tables(spark: SparkSession, folders: dict[str, str], database: str | None = None) -> list[str]:
    """Register each landed folder as a catalog table; registering again is a no-op.

    An external table of the same name over another folder is re-pointed: dropping
    its definition leaves its files alone. A managed table of that name is never
    dropped; registration stops with an error instead.
    """
    names = []
    for feed, folder in folders.items():
        name = f"{database}.{feed}" if database else feed
        if spark.catalog.tableExists(name):
            loc = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter(F.col("col_name") == "Location").first()
            same = loc is not None and str(loc["data_type"]).rstrip("/").endswith(folder.rstrip("/").split(":", 1)[-1])
            if not same:
                if spark.catalog.getTable(name).tableType != "EXTERNAL":
                    raise RuntimeError(f"table {name} exists and is not an external table over landed files")
                spark.sql(f"DROP TABLE {name}")
        if not spark.catalog.tableExists(name):
            spark.catalog.createTable(name, path=folder, source="parquet")
        names.append(name)
    return names


def register_landed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    folders = ingest(spark, data_dir, "register_landed_tables")
    names = register_tables(spark, folders)
    register_tables(spark, folders)
    rows = []
    for name in names:
        for i, c in enumerate(spark.catalog.listColumns(name), start=1):
            rows.append((name.split(".")[-1], c.name, i, c.dataType))
    return spark.createDataFrame(rows, "table_name string, column_name string, ordinal int, data_type string")


def load_feed(spark: SparkSession, warehouse_root: str, feed: str, landed_df: DataFrame) -> None:
    """Merge landed rows into the feed's warehouse table by record id (insert if absent)."""
    rows = landed_df.filter(F.col("id").isNotNull()).dropDuplicates(["id"])
    VersionedTable(spark, f"{warehouse_root}/{feed}").insert_new(rows, ["id"])


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "load_warehouse")
    folders = run_feed_ingest(spark, table_source(data_dir), IngestLayout(f"{root}/ingest"))
    wh = f"{root}/warehouse"
    for _ in range(2):
        for feed, folder in folders.items():
            load_feed(spark, wh, feed, landed(spark, folder, feed))
    parts = []
    for feed, folder in folders.items():
        w = VersionedTable(spark, f"{wh}/{feed}").read()
        skipped = landed(spark, folder, feed).filter(F.col("id").isNull()).count()
        parts.append(w.agg(F.count(F.lit(1)).alias("warehouse_rows")).select(
            F.lit(feed).alias("feed"), "warehouse_rows", F.lit(skipped).cast("long").alias("skipped_rows")
        ))
    return reduce(DataFrame.unionByName, parts)


def partition_landed_by_date(spark: SparkSession, data_dir: str, zone: str = NEW_YORK) -> DataFrame:
    root = run_folder(spark, "partition_landed_by_date")
    folders = run_feed_ingest(spark, table_source(data_dir), IngestLayout(f"{root}/ingest"))
    parts = []
    for feed, folder in folders.items():
        dest = f"{root}/by_date/{feed}"
        landed(spark, folder, feed).withColumn("event_date", local_date("timestamp", zone)).write.partitionBy(
            "event_date"
        ).parquet(dest)
        schema = StructType([*FEED_SCHEMAS[feed].fields, StructField("event_date", DateType(), True)])
        back = spark.read.schema(schema).parquet(dest)
        parts.append(back.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(feed).alias("feed"), "event_date", "rows"
        ))
    return reduce(DataFrame.unionByName, parts)


def landed_records(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """The landed feeds stacked with a ``feed`` column, as the route table reads them."""
    parts = [landed(spark, folders[f], f).withColumn("feed", F.lit(f)) for f in FEEDS]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def route_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feeds, build the route table from the landed folders and write it."""
    root = run_folder(spark, "route_metrics")
    folders = run_feed_ingest(spark, table_source(data_dir), IngestLayout(f"{root}/ingest"))
    rt.route_table(landed_records(spark, folders)).write.parquet(f"{root}/route")
    return spark.read.parquet(f"{root}/route")


def _stream_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    msgs = table_source(data_dir).read_stream(spark)
    return decode_feed(msgs, feed, with_meta=True)


def stream_incident_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "stream_incident_windows")
    s = st.incident_windows(_stream_feed(spark, data_dir, "emergency_data"))
    st.run_to_table(s, f"{root}/table", f"{root}/checkpoint", ["window_start", "type"], spark)
    return VersionedTable(spark, f"{root}/table").read()


def stream_device_last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "stream_device_last_position")
    s = st.latest_positions(_stream_feed(spark, data_dir, "vehicle_data"))
    st.run_to_table(s, f"{root}/table", f"{root}/checkpoint", ["device_id"], spark)
    return VersionedTable(spark, f"{root}/table").read()


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "stream_device_sessions")
    s = st.device_sessions(_stream_feed(spark, data_dir, "vehicle_data"))
    st.run_to_table(s, f"{root}/table", f"{root}/checkpoint", ["device_id"], spark)
    return VersionedTable(spark, f"{root}/table").read()


def stream_vehicle_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "stream_vehicle_weather_join")
    pairs = st.vehicle_weather_pairs(
        _stream_feed(spark, data_dir, "vehicle_data"), _stream_feed(spark, data_dir, "weather_data")
    )
    q = (
        pairs.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True)
        .start(f"{root}/pairs")
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return spark.read.parquet(f"{root}/pairs")


def timeline_to_route_table(spark: SparkSession, data_dir: str, zone: str = NEW_YORK) -> DataFrame:
    """The whole journey chain, from the timeline export to the route table.

    Timeline -> trajectory (written as Parquet and per-device CSV) -> weather summary
    per point -> five feed messages per point (written to a message folder, by topic, so that
    each ingest reads its own) -> stream ingest of that folder -> route table from the
    landed feeds.
    """
    from wayline.operators.feeds import feed_fan_out, to_wire
    from wayline.operators.weather import point_cells, weather_summary
    from wayline.plans.trajectory_jobs import build_trajectory
    from wayline.plans.weather_jobs import code_dimension, hourly_readings
    from wayline.sources.tables import read_table

    root = run_folder(spark, "timeline_to_route_table")
    traj = build_trajectory(spark, data_dir, zone=zone)
    points = traj.select(
        F.xxhash64("segment_id", "point_idx").alias("point_id"),
        "device_id", "activity", "begin_ts", "end_ts",
        F.col("lon").alias("longitude"), F.col("lat").alias("latitude"),
    )
    points = point_cells(points)
    summary = weather_summary(points, hourly_readings(spark, data_dir, zone), code_dimension(spark, data_dir),
                              ["point_id"])
    reg = read_table(spark, data_dir, "devices").select(
        "device_id", "vehicle_type", "make", "model", "model_year", "fuel_type"
    )
    sensors = ["speed", "gps_speed", "heading", "air_quality", "camera_id",
               "incident_type", "incident_status", "incident_description"]
    observed = points.join(reg, "device_id", "left").join(
        summary.drop("readings", "weather_code"), "point_id", "left"
    )
    for c in sensors:
        observed = observed.withColumn(c, F.lit(None).cast("double" if c in ("speed", "gps_speed", "air_quality")
                                                           else "string"))
    msgs = to_wire(feed_fan_out(observed, DEFAULT_TOPICS, zone)).withColumn(
        "partition", F.lit(0)
    ).withColumn("offset", F.monotonically_increasing_id()).withColumn(
        "timestamp", F.current_timestamp()
    ).withColumn("timestampType", F.lit(0))
    msgs.write.partitionBy("topic").parquet(f"{root}/messages")
    folders = run_feed_ingest(spark, MessageSource(path=f"{root}/messages"), IngestLayout(f"{root}/ingest"))
    rt.route_table(landed_records(spark, folders)).write.parquet(f"{root}/route")
    return spark.read.parquet(f"{root}/route")
