"""Learning the travel mode of timeline paths with Spark ML.

Features are computed per path with JVM higher-order functions over the parsed
points (no explode, no shuffle): duration, distance, speed, point count, geometric
length, mean step and straightness. A random forest learns from the training paths.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.functions.geo import EARTH_RADIUS_M, not_nan
from wayline.functions.times import seconds_between

FEATURES = (
    "log_duration", "log_distance", "speed", "n_points", "geo_length", "mean_step",
    "straightness", "chord",
)


def _lonlat(p: Column) -> tuple[Column, Column]:
    return (F.split_part(p, F.lit(","), F.lit(1)).try_cast("double"),
            F.split_part(p, F.lit(","), F.lit(2)).try_cast("double"))


def _hav(a: Column, b: Column) -> Column:
    (lon1, lat1), (lon2, lat2) = _lonlat(a), _lonlat(b)
    p1, p2 = F.radians(lat1), F.radians(lat2)
    h = F.pow(F.sin((p2 - p1) / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin((F.radians(lon2) - F.radians(lon1)) / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def path_shape(points: Column) -> dict[str, Column]:
    """Number of points, length, mean step, straightness and end-to-end distance of a path."""
    pts = F.coalesce(points, F.array().cast("array<string>"))
    n = F.size(pts)
    steps = F.zip_with(F.slice(pts, 1, F.greatest(n - 1, F.lit(0))),
                       F.when(n > 1, F.slice(pts, 2, n - 1)).otherwise(F.array().cast("array<string>")),
                       _hav)
    length = F.aggregate(steps, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    chord = F.when(n > 1, _hav(F.get(pts, 0), F.get(pts, n - 1))).otherwise(F.lit(0.0))
    return {
        "n_points": n.cast("double"),
        "geo_length": length,
        "mean_step": F.when(n > 1, length / (n - 1)).otherwise(F.lit(0.0)),
        "straightness": F.when(length > 0, chord / length).otherwise(F.lit(1.0)),
        "chord": chord,
    }


def path_examples(parsed: DataFrame) -> DataFrame:
    """Paths with parseable times, end after begin, distance and activity, as examples."""
    p = parsed.filter(
        ~not_nan("longitude")
        & F.col("begin_ts").isNotNull() & F.col("end_ts").isNotNull()
        & (F.col("end_ts") > F.col("begin_ts"))
        & F.col("distance").isNotNull() & F.col("activity").isNotNull()
    )
    dur = seconds_between("begin_ts", "end_ts")
    out = p.select(
        "segment_id",
        F.lower(F.trim(F.col("activity"))).alias("label"),
        F.log1p(dur).alias("log_duration"),
        F.log1p(F.greatest(F.col("distance"), F.lit(0.0))).alias("log_distance"),
        (F.col("distance") / dur).alias("speed"),
        *[c.alias(name) for name, c in path_shape(F.col("points")).items()],
    )
    return out.na.fill(0.0, list(FEATURES))


def fit_and_predict(examples: DataFrame, test: Column, seed: int = 7, trees: int = 40, depth: int = 8) -> DataFrame:
    """Train on rows where ``test`` is false; predict a training label for the others."""
    # Training reads the examples several times; keep them for the fit, then write the
    # (small) predictions once and release the examples.
    examples = examples.persist()
    train = examples.filter(~test)
    held = examples.filter(test)
    indexer = StringIndexer(inputCol="label", outputCol="label_idx", handleInvalid="keep").fit(train)
    model = Pipeline(stages=[
        indexer,
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        RandomForestClassifier(labelCol="label_idx", featuresCol="features", numTrees=trees,
                               maxDepth=depth, seed=seed),
    ]).fit(train)
    pred = model.transform(held)
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    out = back.transform(pred).select("segment_id", "label", "predicted").checkpoint()
    examples.unpersist()
    return out

