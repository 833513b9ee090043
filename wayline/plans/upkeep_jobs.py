"""Upkeep of the landed feeds: merging small files, erasing devices, restoring lost weather.

The jobs work on feeds that an ingest has landed and that is not running. It can go on from
its checkpoints afterwards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.geo import pack_location
from wayline.functions.ids import stable_uuid
from wayline.operators.weather import lost_weather
from wayline.plans.stream_jobs import landed, table_source
from wayline.plans.weather_jobs import code_dimension, hourly_readings
from wayline.schemas import FEED_SCHEMAS, FEEDS
from wayline.sources.tables import read_table
from wayline.streaming.ingest import IngestLayout, run_feed_ingest

FILE_BYTES = 128 << 20


def compact_feeds(spark: SparkSession, layout: IngestLayout, feeds: tuple[str, ...] = FEEDS,
                  file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the small files of each landed feed; rows and files before and after, per feed.

    Files below half of ``file_bytes`` are merged into files of about that size. Larger ones
    stay as they are, as do small ones if there is one at most beyond their total in halves of
    ``file_bytes``. Merging again then changes nothing.
    """
    report = []
    for feed in feeds:
        files, folder = layout.files(spark, feed), layout.output(feed)
        rows_before, before = landed(spark, folder, feed).count(), files.listed()
        small = {name: e for name, e in before.items() if e["size"] < file_bytes // 2}
        total = sum(e["size"] for e in small.values())
        if len(small) > 1 + total // (file_bytes // 2):
            rows = spark.read.schema(landed(spark, folder, feed).schema).parquet(*[e["path"] for e in small.values()])
            files.replace(small, rows.coalesce(-(-total // file_bytes)))
            files.remove_unlisted()
        back = landed(spark, folder, feed)
        report.append((feed, rows_before, back.count(), len(before), len(back.inputFiles())))
    return spark.createDataFrame(report, "feed string, rows_before long, rows_after long, files_before long, files_after long")


def erase_from_feeds(spark: SparkSession, layout: IngestLayout, devices: DataFrame, feeds: tuple[str, ...] = FEEDS) -> DataFrame:
    """Erase all records of ``devices`` (``deviceId``) from every landed feed.

    Only files that hold such records are written anew. Replaced files are removed if this
    run made the feeds; otherwise they still hold the records, and are ``unlisted()`` by the
    feed's files for the caller to remove. Ids are compared as exact text; rows without one
    stay. Per feed: rows erased and kept, and how many of the devices had rows.
    """
    listed = devices.select("deviceId").filter("deviceId is not null").distinct()
    report = []
    for feed in feeds:
        files, rows = layout.files(spark, feed), landed(spark, layout.output(feed), feed)
        located = rows.select("deviceId", F.col("_metadata.file_name").alias("file"))
        held = located.join(listed, "deviceId").groupBy("file", "deviceId").agg(F.count(F.lit(1)).alias("rows")).checkpoint()
        found = held.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.count_distinct("deviceId").alias("devices")).first()
        total, entries = rows.count(), files.listed()
        touched = {r.file: entries[r.file] for r in held.select("file").distinct().toLocalIterator()}
        if touched:
            old = spark.read.schema(rows.schema).parquet(*[e["path"] for e in touched.values()])
            number = -(-sum(e["size"] for e in touched.values()) // FILE_BYTES)
            files.replace(touched, old.join(listed, "deviceId", "left_anti").select(rows.columns).coalesce(number))
        files.remove_unlisted()
        report.append((feed, found.rows, total - found.rows, found.devices))
    return spark.createDataFrame(report, "feed string, erased_rows long, kept_rows long, erased_devices long")


def erase_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feeds and erase every device that the registry doesn't know."""
    layout = IngestLayout.fresh(spark, "erase_devices")
    folders = run_feed_ingest(spark, table_source(data_dir), layout)
    seen = reduce(DataFrame.unionAll, [landed(spark, folder, feed).select("deviceId").distinct() for feed, folder in folders.items()])
    known = read_table(spark, data_dir, "devices").select(F.col("device_id").alias("deviceId"))
    return erase_from_feeds(spark, layout, seen.join(known, "deviceId", "left_anti").checkpoint())


def restored_records(lost: DataFrame) -> DataFrame:
    """Restored weather as rows of the landed weather feed, with ids that stay the same."""
    fields = {
        "id": stable_uuid(F.lit("restored weather"), "device_id", F.unix_micros("event_ts")), "deviceId": F.col("device_id"),
        "location": F.to_json(pack_location("lat", "lon")), "timestamp": F.col("event_ts"),
        "temperature": F.col("temperature"), "precipitation": F.col("precipitation"), "windSpeed": F.col("wind_speed"),
        "windDirection": F.col("wind_direction"), "humidity": F.col("humidity"), "weatherType": F.col("weather_type"),
        "airQualityIndex": F.lit(None).cast("double"),
    }
    return lost.filter("restored").select(*[fields[c].alias(c) for c in FEED_SCHEMAS["weather_data"].fieldNames()])


def backfill_weather(spark: SparkSession, layout: IngestLayout, hourly: DataFrame, codes: DataFrame) -> DataFrame:
    """Append restored records to the landed weather feed; returns every position that lacked one.

    A position with a record, restored or not, isn't restored again, so a rerun appends only
    what has been lost since.
    """
    vehicle, weather = (landed(spark, layout.output(f), f) for f in ("vehicle_data", "weather_data"))
    lost = lost_weather(vehicle, weather, hourly, codes).checkpoint()
    records = restored_records(lost)
    if not records.isEmpty():
        layout.files(spark, "weather_data").replace((), records)
    return lost


def weather_feed_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the vehicle and weather feeds and restore the weather records that were lost."""
    layout = IngestLayout.fresh(spark, "weather_feed_backfill")
    run_feed_ingest(spark, table_source(data_dir), layout, feeds=("vehicle_data", "weather_data"))
    return backfill_weather(spark, layout, hourly_readings(spark, data_dir), code_dimension(spark, data_dir))
