"""Jobs over the location timeline: trajectory build, quarantine, exports, analyses.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the raw tables, and
returns a DataFrame. Jobs with sinks write under a fresh run folder of the shared
root and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.times import NEW_YORK
from wayline.operators import timeline_stats as ts
from wayline.operators import trajectory as tj
from wayline.operators.ordering import DAY_NANOS
from wayline.session import run_folder
from wayline.sources.tables import read_table
from wayline.sources.trajectory_io import (
    read_trajectory_csv_lines,
    scan_trajectory_points,
    write_trajectory_csv,
)


def parsed_timeline(spark: SparkSession, data_dir: str, first_begin_time: str | None = None) -> DataFrame:
    return parse_with_override(read_table(spark, data_dir, "timeline"), first_begin_time)


def parse_with_override(timeline: DataFrame, first_begin_time: str | None = None) -> DataFrame:
    if first_begin_time is not None:
        timeline = apply_first_begin_override(timeline, first_begin_time)
    return tj.parse_timeline(timeline)


def apply_first_begin_override(timeline: DataFrame, time_of_day: str) -> DataFrame:
    """The timeline with each device's first begin set to ``time_of_day``."""
    new = tj.first_begin_override(timeline, time_of_day).select(
        "segment_id", F.col("begin_text").alias("_new_begin")
    )
    t = timeline.distinct().join(new, "segment_id", "left")
    return t.withColumn("begin_text", F.coalesce("_new_begin", "begin_text")).drop("_new_begin")


def trajectory_frame(
    spark: SparkSession, data_dir: str, first_begin_time: str | None = None, bucket_nanos: int = DAY_NANOS
) -> DataFrame:
    """The trajectory as a lazy DataFrame, without writing it."""
    return tj.trajectory_from_parsed(parsed_timeline(spark, data_dir, first_begin_time), bucket_nanos)


def build_trajectory(
    spark: SparkSession,
    data_dir: str,
    first_begin_time: str | None = None,
    zone: str = NEW_YORK,
) -> DataFrame:
    """Timeline export to one timed row per stay and path point, ordered per device."""
    return trajectory_of(read_table(spark, data_dir, "timeline"), first_begin_time, zone)


def trajectory_of(timeline: DataFrame, first_begin_time: str | None = None, zone: str = NEW_YORK) -> DataFrame:
    """Build and write the trajectory of a timeline: a table, or export files as read by
    ``read_timeline_csv``.

    The parsed segments are written first, so that each text is parsed once. Rejected ones go
    to a quarantine folder with their reason; the trajectory is written once as Parquet
    (cutting the lineage) and from that as per-device CSV.
    """
    spark = timeline.sparkSession
    out = run_folder(spark, "build_trajectory")
    parsed = parse_with_override(timeline, first_begin_time).drop("begin_text", "end_text", "coords", "distance")
    parsed.write.parquet(f"{out}/parsed")
    parsed = spark.read.schema(parsed.schema).parquet(f"{out}/parsed")
    tj.timeline_rejects(parsed).write.parquet(f"{out}/rejects")
    tj.trajectory_from_parsed(parsed).write.parquet(f"{out}/trajectory")
    trajectory = spark.read.parquet(f"{out}/trajectory")
    write_trajectory_csv(trajectory, f"{out}/csv", zone)
    return trajectory


def timeline_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timeline segments that cannot become trajectory rows, with the first reason."""
    return tj.timeline_rejects(parsed_timeline(spark, data_dir))


def path_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return tj.path_points(read_table(spark, data_dir, "timeline"))


def trajectory_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The producer's input points with typed, offset-aware timestamps."""
    return scan_trajectory_points(read_table(spark, data_dir, "trajectory_points"))


def trajectory_start_override(spark: SparkSession, data_dir: str, time_of_day: str = "14:30:00") -> DataFrame:
    return tj.first_begin_override(read_table(spark, data_dir, "timeline"), time_of_day)


def trajectory_csv_export(spark: SparkSession, data_dir: str, zone: str = NEW_YORK) -> DataFrame:
    """Write one CSV per device in local time with offsets, and read the lines back."""
    out = run_folder(spark, "trajectory_csv_export")
    write_trajectory_csv(trajectory_frame(spark, data_dir), f"{out}/csv", zone)
    return read_trajectory_csv_lines(spark, f"{out}/csv")


def timeline_continuity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.continuity_gaps(parsed_timeline(spark, data_dir))


def device_daily_summary(spark: SparkSession, data_dir: str, zone: str = NEW_YORK) -> DataFrame:
    with_prev = tj.trajectory_from_parsed(parsed_timeline(spark, data_dir), carry=("lon", "lat"))
    return ts.device_daily_summary(with_prev, zone)


def stay_dwell_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.stay_dwell_by_place(parsed_timeline(spark, data_dir))


def activity_time_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.activity_time_share(parsed_timeline(spark, data_dir))


def trip_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.trip_segmentation(parsed_timeline(spark, data_dir))
