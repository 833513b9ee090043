"""Jobs over stored weather: hourly readings, the code dimension, point summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.times import NEW_YORK
from wayline.operators import weather as wx
from wayline.session import run_folder
from wayline.sources import weather as wsrc
from wayline.sources.html import html_table_rows as _html_rows
from wayline.sources.tables import read_table
from wayline.sources.trajectory_io import scan_trajectory_points


def hourly_readings(spark: SparkSession, data_dir: str, zone: str = NEW_YORK) -> DataFrame:
    return wsrc.hourly_weather(read_table(spark, data_dir, "weather_responses"), zone)


def code_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return wsrc.weather_code_table(read_table(spark, data_dir, "code_pages"))


def weather_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trajectory points with parseable times, end not before begin, and cells."""
    pts = scan_trajectory_points(read_table(spark, data_dir, "trajectory_points"))
    ok = pts.filter(
        F.col("begin_ts").isNotNull() & F.col("end_ts").isNotNull() & (F.col("end_ts") >= F.col("begin_ts"))
    )
    return wx.point_cells(ok)


def hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_readings(spark, data_dir)


def weather_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return code_dimension(spark, data_dir)


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _html_rows(read_table(spark, data_dir, "code_pages").select("page_id", "html"))


def point_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weather summary per point, with the point's device and interval."""
    pts = weather_points(spark, data_dir)
    s = wx.weather_summary(
        pts, hourly_readings(spark, data_dir), code_dimension(spark, data_dir),
        ["point_id"], ["device_id", "begin_ts", "end_ts"],
    )
    return s


def enrich_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather summary per trajectory point, written once and read back."""
    out = run_folder(spark, "enrich_weather")
    s = point_summaries(spark, data_dir).select(
        "point_id", "device_id", "readings", "temperature", "humidity", "precipitation",
        "wind_speed", "wind_direction", "weather_code", "weather_description",
    )
    s.write.parquet(f"{out}/summaries")
    return spark.read.parquet(f"{out}/summaries")


def point_weather_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.point_weather_hours(weather_points(spark, data_dir), hourly_readings(spark, data_dir))


def weather_request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.weather_request_keys(weather_points(spark, data_dir), read_table(spark, data_dir, "weather_responses"))


def unknown_weather_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.unknown_weather_codes(hourly_readings(spark, data_dir), code_dimension(spark, data_dir))


def hourly_weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.hourly_gap_fill(hourly_readings(spark, data_dir))


def weather_daily_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.weather_daily_by_cell(hourly_readings(spark, data_dir))


def route_weather_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.route_weather_exposure(point_summaries(spark, data_dir))
