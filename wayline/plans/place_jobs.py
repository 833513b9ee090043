"""Jobs over stays and trips: place clustering, origin-destination counts, travel modes
and times, weather per trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.operators import places as pl
from wayline.operators import timeline_stats as ts
from wayline.operators import trajectory as tj
from wayline.operators import travel_mode as tm
from wayline.operators import travel_time as tt
from wayline.operators.common import most_frequent
from wayline.plans.trajectory_jobs import parsed_timeline
from wayline.sources.tables import read_table


def stay_place_clustering(spark: SparkSession, data_dir: str, radius_m: float = 100.0) -> DataFrame:
    return pl.cluster_stays(pl.stay_points(read_table(spark, data_dir, "timeline")), radius_m)


def trip_od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = ts.trip_segmentation(parsed_timeline(spark, data_dir))
    places = stay_place_clustering(spark, data_dir).select("segment_id", "place_id")
    return ts.trip_od_matrix(trips, places)


def travel_mode_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted travel mode of held-out paths (segment id divisible by 5)."""
    examples = tm.path_examples(parsed_timeline(spark, data_dir))
    return tm.fit_and_predict(examples, (F.col("segment_id") % 5) == 0)


def travel_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted travel time of held-out paths (segment id divisible by 5)."""
    examples = tt.journey_examples(parsed_timeline(spark, data_dir))
    return tt.predict_seconds(examples, (F.col("segment_id") % 5) == 0)


def trip_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather met on each trip: the stored hourly readings over the trip's path points.

    Each path point of the built trajectory is summarised over its weather cell and
    hours; the trip takes the duration-weighted temperature, the time spent where it
    rained and the most frequent point code with its description.
    """
    from wayline.operators import weather as wx
    from wayline.plans.weather_jobs import code_dimension, hourly_readings

    parsed = parsed_timeline(spark, data_dir)
    members = ts.trip_membership(parsed)
    traj = tj.trajectory_from_parsed(parsed).filter(F.col("kind") == "path")
    pts = wx.point_cells(traj.join(members, "segment_id"), lat="lat", lon="lon")
    codes = code_dimension(spark, data_dir)
    s = wx.weather_summary(pts, hourly_readings(spark, data_dir), codes, ["segment_id", "point_idx"],
                           ["trip_id", "device_id", "begin_ts", "end_ts"])
    s = s.withColumn("_dur", F.unix_seconds("end_ts") - F.unix_seconds("begin_ts"))
    covered = F.col("temperature").isNotNull()
    per_trip = s.groupBy("trip_id", "device_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.count(F.when(covered, 1)).alias("covered_points"),
        F.sum(F.when(covered, F.col("_dur") * F.col("temperature"))).alias("_wt"),
        F.sum(F.when(covered, F.col("_dur"))).alias("_cov"),
        F.coalesce(F.sum(F.when(F.col("precipitation") > 0, F.col("_dur"))), F.lit(0)).cast("double").alias("wet_seconds"),
        most_frequent("weather_code").alias("dominant_code"),
    )
    dim = codes.select(F.col("code").alias("dominant_code"), F.col("description").alias("dominant_description"))
    out = per_trip.join(dim, "dominant_code", "left")
    return out.select(
        "trip_id", "device_id", "points", "covered_points",
        F.when(F.col("_cov") > 0, F.col("_wt") / F.col("_cov")).alias("mean_temperature"),
        "wet_seconds", "dominant_code", "dominant_description",
    )
