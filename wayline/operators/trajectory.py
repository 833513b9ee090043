"""Timeline to trajectory: split stays from paths, explode and time paths, order rows.

A timeline row is a *stay* (a point with a begin and an end) or a *path* (null
longitude plus coordinate text). Every path point receives an equal slice of its
path's interval; all boundary arithmetic is on epoch nanoseconds held in longs, and
times are rounded to whole seconds (ties to even) only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.functions.geo import not_nan, round_decimal_text
from wayline.functions.times import epoch_nanos, nanos_to_second_half_even, parse_iso_instant
from wayline.operators.ordering import DAY_NANOS, rank_and_previous, time_bucket

# A number: optional sign, digits with an optional fraction (or a bare fraction),
# optional exponent.
NUMBER_RE = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
POINT_RE = rf"^{NUMBER_RE},{NUMBER_RE}(,{NUMBER_RE})?$"

TRAJECTORY_COLUMNS = (
    "device_id", "segment_id", "point_idx", "seq", "kind", "activity",
    "begin_ts", "end_ts", "lon", "lat",
)

# Timeline columns the trajectory does not use (names, addresses, export labels).
TIMELINE_UNUSED = (
    "name", "address", "description", "altitude", "data0_name", "data0_value",
    "data1_name", "data2_name", "alt_mode", "extrude", "tessellate",
)


def coords_points(coords: Column | str) -> Column:
    """Path text to an array of ``lon,lat[,alt]`` point texts; null when unusable.

    Blanks around commas are ignored and points are separated by white space. Null,
    empty or blank text, or any point that is not two or three numbers, gives null.
    """
    c = F.col(coords) if isinstance(coords, str) else coords
    stripped = F.regexp_replace(F.regexp_replace(c, r"\s*,\s*", ","), r"^\s+|\s+$", "")
    pts = F.split(stripped, r"\s+")
    ok = c.isNotNull() & (stripped != "") & F.forall(pts, lambda p: p.rlike(POINT_RE))
    return F.when(ok, pts)


def timeline_prune(raw: DataFrame) -> DataFrame:
    """Drop the timeline columns the trajectory never reads."""
    return raw.drop(*[c for c in TIMELINE_UNUSED if c in raw.columns])


def parse_timeline(timeline: DataFrame) -> DataFrame:
    """Distinct segments with parsed times, stay flag, path points and reject reason.

    ``reason`` is the first that applies: 'bad_time' (begin or end not ISO-8601 with Z
    or an offset), 'end_before_begin', 'bad_path' (a path without usable points).
    """
    # Rows equal in segment_id are copies, so a hash distinct over the used columns
    # keeps one of each and combines map-side.
    used = ["segment_id", "device_id", "activity", "distance", "begin_text", "end_text",
            "longitude", "latitude", "coords"]
    seg = timeline.select(*used).distinct()
    is_stay = not_nan("longitude")
    parsed = seg.select(
        "segment_id",
        "device_id",
        "activity",
        "distance",
        "begin_text",
        "end_text",
        "longitude",
        "latitude",
        "coords",
        is_stay.alias("is_stay"),
        parse_iso_instant("begin_text").alias("begin_ts"),
        parse_iso_instant("end_text").alias("end_ts"),
        coords_points("coords").alias("points"),
    )
    reason = (
        F.when(F.col("begin_ts").isNull() | F.col("end_ts").isNull(), F.lit("bad_time"))
        .when(F.col("end_ts") < F.col("begin_ts"), F.lit("end_before_begin"))
        .when(~F.col("is_stay") & F.col("points").isNull(), F.lit("bad_path"))
    )
    # Parse counts for monitoring; the observation also keeps the reject filters above
    # the parsing, so each text is parsed once.
    return parsed.withColumn("reason", reason).observe(
        "timeline_parse",
        F.count(F.lit(1)).alias("segments"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
    )


def timeline_rejects(parsed: DataFrame) -> DataFrame:
    """Segments that cannot become trajectory rows, with the reason."""
    return parsed.filter(F.col("reason").isNotNull()).select("segment_id", "device_id", "reason")


def stay_path_split(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Usable stays and usable paths of a parsed timeline."""
    ok = parsed.filter(F.col("reason").isNull())
    return ok.filter(F.col("is_stay")), ok.filter(~F.col("is_stay"))


def path_explode(paths: DataFrame) -> DataFrame:
    """One row per path point: ``point_idx`` from 0, ``points`` the path's point count.

    Longitude and latitude are the point texts rounded half-up to 6 decimals; the
    optional altitude is dropped and repeated points are kept.
    """
    exploded = paths.select(
        "*",
        F.size("points").alias("n_points"),
        F.posexplode("points").alias("point_idx", "point_text"),
    )
    return exploded.withColumn("lon", round_decimal_text(F.split_part("point_text", F.lit(","), F.lit(1)))).withColumn(
        "lat", round_decimal_text(F.split_part("point_text", F.lit(","), F.lit(2)))
    ).withColumn("point_idx", F.col("point_idx").cast("int"))


def interval_split(begin_ns: Column, end_ns: Column, n: Column, i: Column) -> tuple[Column, Column]:
    """Part ``i`` of ``n`` equal, touching parts of [begin, end] in nanoseconds.

    Boundary k is ``begin + k * floor((end - begin) / n)``; the last part ends exactly at
    ``end``. One part covers the whole interval.
    """
    # Whole-number division: a double can't hold the nanoseconds of more than 104 days.
    step = F.call_function("div", end_ns - begin_ns, n)
    start = begin_ns + i.cast("long") * step
    stop = F.when(i == n - 1, end_ns).otherwise(begin_ns + (i.cast("long") + 1) * step)
    return start, stop


def path_densify(paths: DataFrame) -> DataFrame:
    """Timed path points: point i of n takes the i-th of n equal time slices."""
    pts = path_explode(paths)
    b_ns, e_ns = epoch_nanos("begin_ts"), epoch_nanos("end_ts")
    start, stop = interval_split(b_ns, e_ns, F.col("n_points"), F.col("point_idx"))
    return pts.select(
        "device_id",
        "segment_id",
        "point_idx",
        F.lit("path").alias("kind"),
        "activity",
        start.alias("begin_ns"),
        stop.alias("end_ns"),
        "lon",
        "lat",
    )


def stay_rows(stays: DataFrame) -> DataFrame:
    return stays.select(
        "device_id",
        "segment_id",
        F.lit(0).alias("point_idx"),
        F.lit("stay").alias("kind"),
        "activity",
        epoch_nanos("begin_ts").alias("begin_ns"),
        epoch_nanos("end_ts").alias("end_ns"),
        F.col("longitude").alias("lon"),
        F.col("latitude").alias("lat"),
    )


def trajectory_union(stays: DataFrame, points: DataFrame) -> DataFrame:
    """Stays and path points in one table, by column name, duplicates kept."""
    return stays.unionByName(points, allowMissingColumns=True)


def trajectory_order(rows: DataFrame, bucket_nanos: int = DAY_NANOS, carry: tuple[str, ...] = ()) -> DataFrame:
    """Number each device's rows from 1 by unrounded begin, segment and point index.

    ``carry`` columns of the previous row in that order come out as ``prev_<c>``.
    """
    return rank_and_previous(
        rows,
        ["device_id"],
        ["begin_ns", "segment_id", "point_idx"],
        time_bucket("begin_ns", bucket_nanos),
        carry=list(carry),
    )


def round_times(rows: DataFrame) -> DataFrame:
    """Nanosecond bounds to timestamps rounded to the whole second, ties to even."""
    return rows.withColumn("begin_ts", nanos_to_second_half_even("begin_ns")).withColumn(
        "end_ts", nanos_to_second_half_even("end_ns")
    )


def trajectory_from_parsed(
    parsed: DataFrame, bucket_nanos: int = DAY_NANOS, carry: tuple[str, ...] = ()
) -> DataFrame:
    """The trajectory of a parsed timeline: split, densify, union, order, round.

    ``carry`` adds ``prev_<c>`` columns: the previous row's values by ``seq``.
    """
    stays, paths = stay_path_split(parsed)
    rows = trajectory_union(stay_rows(stays), path_densify(paths))
    ordered = trajectory_order(rows, bucket_nanos, carry)
    return round_times(ordered).select(*TRAJECTORY_COLUMNS, *[f"prev_{c}" for c in carry])


def trajectory_from_timeline(timeline: DataFrame, bucket_nanos: int = DAY_NANOS) -> DataFrame:
    return trajectory_from_parsed(parse_timeline(timeline), bucket_nanos)


def path_points(timeline: DataFrame) -> DataFrame:
    """Every path's points in text order, whatever the path's times."""
    seg = timeline.select("segment_id", "device_id", "longitude", "coords").distinct()
    paths = seg.filter(~not_nan("longitude")).withColumn("points", coords_points("coords"))
    pts = path_explode(paths.filter(F.col("points").isNotNull()))
    return pts.select(
        "segment_id", "device_id", "point_idx", "lon", "lat", F.col("n_points").cast("int").alias("points")
    )


def first_begin_override(timeline: DataFrame, time_of_day: str = "14:30:00") -> DataFrame:
    """Set each device's first begin to ``time_of_day``, keeping date, fraction and zone.

    The first row has the earliest parseable begin, ties to the smaller segment id.
    The per-device minimum is a partial aggregate joined back on the segment id, so a
    device with many rows is never gathered into one task.
    """
    seg = timeline.select("segment_id", "device_id", "begin_text").distinct().withColumn(
        "_ts", parse_iso_instant("begin_text")
    )
    firsts = (
        seg.filter(F.col("_ts").isNotNull())
        .groupBy("device_id")
        .agg(F.min_by("segment_id", F.struct("_ts", "segment_id")).alias("segment_id"))
        .select("segment_id", F.lit(True).alias("_first"))
    )
    marked = seg.join(firsts, "segment_id", "left")
    new_text = F.when(
        F.col("_first").isNotNull(),
        F.overlay(F.col("begin_text"), F.lit(time_of_day), F.lit(12), F.lit(8)),
    ).otherwise(F.col("begin_text"))
    out = marked.withColumn("_new", new_text)
    return out.select(
        "segment_id",
        "device_id",
        F.col("_new").alias("begin_text"),
        parse_iso_instant("_new").alias("begin_ts"),
        F.coalesce(F.col("_new") != F.col("begin_text"), F.lit(False)).alias("overridden"),
    )
