"""Archive of the pictures that traffic cameras send, each distinct picture stored once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.plans.feed_jobs import messages_table
from wayline.session import path_exists, run_folder
from wayline.sources.messages import decode_feed

MESSAGE = ("partition", "offset")


def picture_bytes(snapshot: Column) -> Column:
    """The bytes of a base64 text, or null if it is empty or isn't padded base64 throughout."""
    readable = snapshot.rlike(r"\A[A-Za-z0-9+/]+={0,2}\z") & (F.length(snapshot) % 4 == 0)
    return F.when(readable, F.unbase64(snapshot))


def _unless_stored(spark: SparkSession, rows: DataFrame, folder: str, keys: list[str]) -> DataFrame:
    return rows.join(spark.read.parquet(folder).select(*keys), keys, "left_anti") if path_exists(spark, folder) else rows


def archive_snapshots(spark: SparkSession, records: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Add the snapshots of traffic ``records`` to the archive in ``folder``; returns its tables.

    ``records`` has the columns of the traffic feed with each message's ``partition`` and
    ``offset``. ``pictures`` holds each picture's bytes once under its id, the SHA-256 of the
    bytes; ``index`` leads from messages to pictures; ``quarantine`` holds messages whose
    snapshot can't be read. What is stored already is not added again, so a rerun adds nothing,
    and a run that broke off is completed by the next one. Records without snapshot are ignored.
    """
    read = records.filter("snapshot is not null").withColumn("picture", picture_bytes(F.col("snapshot")))
    read = read.withColumn("picture_id", F.sha2("picture", 256))
    paths = {name: f"{folder}/{name}" for name in ("pictures", "index", "quarantine")}
    # All copies of a picture are equal, so only one of each leaves a task.
    pictures = read.filter("picture is not null").select("picture_id", "picture").groupBy("picture_id").agg(F.first("picture").alias("picture"))
    index = read.filter("picture is not null").select(
        *MESSAGE, "picture_id", F.octet_length("picture").cast("long").alias("size_bytes"), "cameraId", "timestamp"
    )
    unread = read.filter("picture is null").select(*MESSAGE, "id", "cameraId", "timestamp", "snapshot")
    for name, rows, keys in (("pictures", pictures, ["picture_id"]), ("index", index, [*MESSAGE]), ("quarantine", unread, [*MESSAGE])):
        _unless_stored(spark, rows, paths[name], keys).write.mode("append").parquet(paths[name])
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def picture_summary(index: DataFrame) -> DataFrame:
    """How many records and cameras sent each archived picture, and when."""
    return index.groupBy("picture_id").agg(
        F.first("size_bytes").alias("size_bytes"), F.count(F.lit(1)).alias("records"), F.count_distinct("cameraId").alias("cameras"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
    )


def camera_snapshot_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pictures of the traffic feed; one row per distinct picture."""
    records = decode_feed(messages_table(spark, data_dir), "traffic_data", with_meta=True)
    return picture_summary(archive_snapshots(spark, records, run_folder(spark, "camera_snapshots"))["index"])
