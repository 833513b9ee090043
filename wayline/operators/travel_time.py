"""Predicting how long a path takes from what is known at its start."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.functions.geo import not_nan
from wayline.functions.times import NEW_YORK, local_wall_clock, seconds_between
from wayline.operators.travel_mode import path_shape

NUMBERS = ("log_distance", "log_points", "log_length", "straightness", "night", "rush_hour")


def journey_examples(parsed: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    """Paths with parseable times, an end after the begin and a distance above 0.

    All but ``actual_seconds`` is known at departure: the distance, the activity without case
    and outer blanks, the shape of the planned path, and the local hour and weekday. A missing
    activity is one of its own, unusable coordinates count as a path without points.
    """
    paths = parsed.filter(~not_nan("longitude") & (F.col("end_ts") > F.col("begin_ts")) & (F.col("distance") > 0) & not_nan("distance"))
    shape, hour = path_shape(F.col("points")), F.hour(local_wall_clock("begin_ts", zone))
    return paths.select(
        "segment_id", "device_id", seconds_between("begin_ts", "end_ts").alias("actual_seconds"),
        F.coalesce(F.nullif(F.lower(F.trim(F.col("activity"))), F.lit("")), F.lit("unknown")).alias("activity"), "distance",
        F.log("distance").alias("log_distance"), F.log1p(shape["n_points"]).alias("log_points"),
        F.log1p(shape["geo_length"]).alias("log_length"), shape["straightness"].alias("straightness"),
        (hour < 6).cast("double").alias("night"), hour.isin(7, 8, 16, 17, 18).cast("double").alias("rush_hour"),
    ).na.fill(0.0, list(NUMBERS))


def predict_seconds(examples: DataFrame, test: Column, shrink: float = 0.01) -> DataFrame:
    """Learn from the rows where ``test`` is false; predict the travel time of the others.

    A linear model predicts the logarithm of the pace (seconds a metre), since errors count in
    proportion to the time. Its loss grows linearly for large errors, so that a few stuck
    journeys don't matter. Without training rows, the pace is that of a car in a town.
    """
    examples = examples.withColumn("log_pace", F.log(F.col("actual_seconds") / F.col("distance"))).persist()
    held, train = examples.filter(test), examples.filter(~test)
    if train.isEmpty():
        guess = held.withColumn("prediction", F.lit(math.log(0.1)))
    else:
        model = Pipeline(stages=[
            StringIndexer(inputCol="activity", outputCol="mode_index", handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCol="mode_index", outputCol="mode", dropLast=False),
            VectorAssembler(inputCols=["mode", *NUMBERS], outputCol="features"),
            LinearRegression(labelCol="log_pace", loss="huber", regParam=shrink, maxIter=60),
        ]).fit(train)
        guess = model.transform(held)
    seconds = F.exp("prediction") * F.col("distance")
    out = guess.select("segment_id", "device_id", "actual_seconds", seconds.alias("predicted_seconds")).checkpoint()
    examples.unpersist()
    return out
