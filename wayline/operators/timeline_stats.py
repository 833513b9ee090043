"""Analyses of a parsed timeline and of the trajectory built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayline.functions.geo import haversine_m, not_nan
from wayline.functions.times import NEW_YORK, local_date, seconds_between
from wayline.operators.common import most_frequent
from wayline.operators.ordering import DAY_NANOS, carry_last_non_null, rank_and_previous, time_bucket


def timed_segments(parsed: DataFrame) -> DataFrame:
    """Segments whose times parse and whose end is not before their begin."""
    return parsed.filter(
        F.col("begin_ts").isNotNull() & F.col("end_ts").isNotNull() & (F.col("end_ts") >= F.col("begin_ts"))
    ).withColumn("begin_us", F.unix_micros("begin_ts"))


def _order_segments(timed: DataFrame, carry: list[str], bucket_nanos: int = DAY_NANOS) -> DataFrame:
    return rank_and_previous(
        timed,
        ["device_id"],
        ["begin_us", "segment_id"],
        time_bucket(F.col("begin_us") * 1000, bucket_nanos),
        carry=carry,
    )


def continuity_gaps(parsed: DataFrame) -> DataFrame:
    """Where a segment does not begin at the previous segment's end (per device)."""
    ordered = _order_segments(timed_segments(parsed), ["segment_id", "end_ts"])
    gaps = ordered.filter(F.col("prev_end_ts").isNotNull() & (F.col("begin_ts") != F.col("prev_end_ts")))
    return gaps.select(
        "device_id",
        "segment_id",
        F.col("prev_segment_id").alias("prev_segment_id"),
        F.round(seconds_between("prev_end_ts", "begin_ts"), 3).alias("gap_seconds"),
    )


def activity_time_share(parsed: DataFrame) -> DataFrame:
    """Per device and activity (exact text, null its own group): segments, seconds, share."""
    timed = timed_segments(parsed).withColumn("_sec", seconds_between("begin_ts", "end_ts"))
    per = timed.groupBy("device_id", "activity").agg(
        F.count(F.lit(1)).alias("segments"), F.sum("_sec").alias("seconds")
    )
    total = F.sum("seconds").over(Window.partitionBy("device_id"))
    return per.select(
        "device_id",
        "activity",
        "segments",
        "seconds",
        F.when(total != 0, F.col("seconds") / total).alias("share"),
    )


def stay_dwell_by_place(parsed: DataFrame, cells_per_degree: int = 1000) -> DataFrame:
    """Visits and dwell time per device at each stay place (a 0.001-degree cell)."""
    stays = timed_segments(parsed).filter(F.col("is_stay"))
    stays = stays.withColumn(
        "place_y", F.when(not_nan("latitude"), F.floor(F.col("latitude") * cells_per_degree)).cast("long")
    ).withColumn("place_x", F.floor(F.col("longitude") * cells_per_degree).cast("long"))
    return stays.groupBy("device_id", "place_y", "place_x").agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum(seconds_between("begin_ts", "end_ts")).alias("dwell_seconds"),
        F.min("begin_ts").alias("first_begin"),
        F.max("end_ts").alias("last_end"),
        most_frequent("activity").alias("activity"),
    )


def _trip_rows(parsed: DataFrame, bucket_nanos: int = DAY_NANOS) -> DataFrame:
    """Timed segments with ``_trip`` (the trip's first segment id, null for stays)."""
    timed = timed_segments(parsed).withColumn("_sec", seconds_between("begin_ts", "end_ts"))
    ordered = _order_segments(timed, ["segment_id", "is_stay"], bucket_nanos)
    is_start = (~F.col("is_stay")) & (F.col("prev_is_stay").isNull() | F.col("prev_is_stay"))
    ordered = ordered.withColumn("_start_id", F.when(is_start, F.col("segment_id")))
    ordered = ordered.withColumn(
        "_origin", F.when(is_start & F.col("prev_is_stay").isNotNull(), F.col("prev_segment_id"))
    )
    # The ordered segments feed three branches below; a reliable checkpoint computes
    # them once and cuts the lineage.
    ordered = ordered.checkpoint()
    carried = carry_last_non_null(
        ordered,
        ["device_id"],
        ["begin_us", "segment_id"],
        time_bucket(F.col("begin_us") * 1000, bucket_nanos),
        "_start_id",
        "_trip",
    )
    # A stay keeps the last trip before it as ``_last_start`` (it may be its destination).
    return carried.withColumn("_last_start", F.col("_trip")).withColumn(
        "_trip", F.when(~F.col("is_stay"), F.col("_trip"))
    )


def trip_membership(parsed: DataFrame, bucket_nanos: int = DAY_NANOS) -> DataFrame:
    """``segment_id, trip_id`` for every path segment that belongs to a trip."""
    rows = _trip_rows(parsed, bucket_nanos)
    return rows.filter(~F.col("is_stay")).select("segment_id", F.col("_trip").alias("trip_id"))


def trip_segmentation(parsed: DataFrame, bucket_nanos: int = DAY_NANOS) -> DataFrame:
    """Maximal runs of consecutive paths between stays, per device, as trips.

    Path rows and the stay that ends each trip are aggregated in one pass, first per
    trip and activity, then per trip, so the ordered rows are read by one branch.
    """
    carried = _trip_rows(parsed, bucket_nanos)
    path = ~F.col("is_stay")
    ends_trip = F.col("is_stay") & (F.col("prev_is_stay") == F.lit(False))
    rows = carried.filter(path | ends_trip).withColumn(
        "_key", F.when(path, F.col("_trip")).otherwise(F.col("_last_start"))
    ).filter(F.col("_key").isNotNull())
    order = F.struct("begin_us", "segment_id")
    per_activity = rows.groupBy(
        "_key", "device_id", path.alias("_path"), F.when(path, F.col("activity")).alias("_act")
    ).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("distance").alias("_dist"),
        F.min("begin_ts").alias("_start"),
        F.max_by("end_ts", order).alias("_end"),
        F.max(order).alias("_last"),
        F.max("_origin").alias("_origin"),
        F.max("segment_id").alias("_seg"),
        F.sum("_sec").alias("_dur"),
    )
    on_path = F.col("_path")
    named = on_path & F.col("_act").isNotNull()
    trips = per_activity.groupBy("_key", "device_id").agg(
        F.min(F.when(on_path, F.col("_start"))).alias("start_ts"),
        F.max_by(F.col("_end"), F.when(on_path, F.col("_last"))).alias("end_ts"),
        F.sum(F.when(on_path, F.col("_n"))).alias("segments"),
        F.sum(F.when(on_path, F.col("_dist"))).alias("distance_m"),
        # Largest summed duration, then the smallest activity text.
        F.min_by(F.col("_act"), F.when(named, F.struct((-F.col("_dur")).alias("d"), F.col("_act").alias("a"))))
        .alias("main_activity"),
        F.max(F.when(on_path, F.col("_origin"))).alias("origin_segment_id"),
        F.max(F.when(~on_path, F.col("_seg"))).alias("destination_segment_id"),
    )
    return trips.select(
        F.col("_key").alias("trip_id"),
        "device_id",
        "start_ts",
        "end_ts",
        "segments",
        "distance_m",
        "main_activity",
        "origin_segment_id",
        "destination_segment_id",
    )


def device_daily_summary(trajectory_with_prev: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    """Per device and local day: rows, stays, path points, distance, first and last times.

    Expects ``prev_lon`` and ``prev_lat``, the previous row's position by ``seq``.
    """
    t = trajectory_with_prev
    ok = not_nan("lon") & not_nan("lat") & not_nan("prev_lon") & not_nan("prev_lat")
    step = F.when(ok, haversine_m(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon")))
    return t.withColumn("local_date", local_date("begin_ts", zone)).groupBy("device_id", "local_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("kind") == "stay", 1)).alias("stays"),
        F.count(F.when(F.col("kind") == "path", 1)).alias("path_points"),
        F.coalesce(F.sum(step), F.lit(0.0)).alias("distance_m"),
        F.min("begin_ts").alias("first_begin"),
        F.max("end_ts").alias("last_end"),
    )


def trip_od_matrix(trips: DataFrame, places: DataFrame) -> DataFrame:
    """Trips per device between origin and destination places."""
    t = trips.filter(F.col("origin_segment_id").isNotNull() & F.col("destination_segment_id").isNotNull())
    origin = places.select(F.col("segment_id").alias("origin_segment_id"), F.col("place_id").alias("origin_place"))
    dest = places.select(
        F.col("segment_id").alias("destination_segment_id"), F.col("place_id").alias("destination_place")
    )
    t = t.join(origin, "origin_segment_id", "left").join(dest, "destination_segment_id", "left")
    return t.groupBy("device_id", "origin_place", "destination_place").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(seconds_between("start_ts", "end_ts")).alias("mean_duration_seconds"),
        F.sum("distance_m").alias("total_distance_m"),
    )
