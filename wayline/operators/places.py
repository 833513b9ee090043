"""Stay places: stays within a radius of each other, directly or through a chain.

Stays are put into grid cells whose diagonal is below the radius, so all stays of a
cell are linked without comparing them pairwise. Only stays of different, nearby
cells are compared, and those comparisons link cells, not stays. Connected components
of the cell graph join cells into places, however long a chain is.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.geo import EARTH_RADIUS_M, haversine_m, not_nan
from wayline.operators.graph import connected_components

METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180.0


def _grid(radius_m: float) -> tuple[float, float]:
    """Cell side in metres (diagonal 1 % under the radius) and in degrees of latitude."""
    side_m = radius_m / math.sqrt(2.0) * 0.99
    return side_m, side_m / METRES_PER_DEGREE


def _row_lon_width(row, dlat: float):
    """Longitude width of cells in a latitude row, so no cell is wider than its side."""
    lo = F.abs(row * F.lit(dlat))
    hi = F.abs((row + 1) * F.lit(dlat))
    crosses = (row < 0) & (row + 1 > 0)
    near = F.when(crosses, F.lit(0.0)).otherwise(F.least(lo, hi))
    return F.lit(dlat) / F.cos(F.radians(F.least(near, F.lit(89.0))))


def _row_reach(row, dlat: float, radius_m: float):
    """How many cells east and west a point must look within a row."""
    far = F.least(F.greatest(F.abs(row * F.lit(dlat)), F.abs((row + 1) * F.lit(dlat))), F.lit(89.0))
    min_width_m = _row_lon_width(row, dlat) * F.lit(METRES_PER_DEGREE) * F.cos(F.radians(far))
    return F.ceil(F.lit(radius_m) / min_width_m).cast("int")


def stay_points(timeline: DataFrame) -> DataFrame:
    seg = timeline.select("segment_id", "device_id", "longitude", "latitude").distinct()
    return seg.filter(not_nan("longitude") & not_nan("latitude"))


def assign_cells(stays: DataFrame, radius_m: float) -> DataFrame:
    _, dlat = _grid(radius_m)
    row = F.floor(F.col("latitude") / F.lit(dlat)).cast("long")
    s = stays.withColumn("cy", row)
    return s.withColumn("cx", F.floor(F.col("longitude") / _row_lon_width(F.col("cy"), dlat)).cast("long"))


def cell_links(cells: DataFrame, radius_m: float) -> DataFrame:
    """Pairs of different cells holding two stays within ``radius_m`` of each other."""
    side_m, dlat = _grid(radius_m)
    row_reach = int(math.ceil(radius_m / side_m))
    pts = cells.select("device_id", "cy", "cx", "latitude", "longitude").dropDuplicates()
    probes = pts.withColumn("_dy", F.explode(F.sequence(F.lit(-row_reach), F.lit(row_reach))))
    probes = probes.withColumn("qy", F.col("cy") + F.col("_dy"))
    # Near longitude 180 a point also looks at the other side.
    lon = F.col("longitude")
    turns = F.array_compact(F.array(lon, F.when(lon > 179, lon - 360), F.when(lon < -179, lon + 360)))
    probes = probes.withColumn("_lon", F.explode(turns)).withColumn(
        "_qc", F.floor(F.col("_lon") / _row_lon_width(F.col("qy"), dlat)).cast("long")
    ).withColumn("_k", _row_reach(F.col("qy"), dlat, radius_m))
    probes = probes.withColumn("_dx", F.explode(F.sequence(-F.col("_k"), F.col("_k"))))
    probes = probes.withColumn("qx", F.col("_qc") + F.col("_dx"))
    probes = probes.select(
        "device_id", F.col("cy").alias("ay"), F.col("cx").alias("ax"), "qy", "qx",
        F.col("latitude").alias("alat"), F.col("longitude").alias("alon"),
    )
    # Each unordered pair of cells is examined once, from the smaller cell.
    probes = probes.filter((F.col("qy") > F.col("ay")) | ((F.col("qy") == F.col("ay")) & (F.col("qx") > F.col("ax"))))
    targets = pts.select("device_id", F.col("cy").alias("qy"), F.col("cx").alias("qx"),
                         F.col("latitude").alias("blat"), F.col("longitude").alias("blon"))
    pairs = probes.join(targets, ["device_id", "qy", "qx"], "inner")
    close = pairs.filter(haversine_m(F.col("alat"), F.col("alon"), F.col("blat"), F.col("blon")) <= radius_m)
    return close.select("device_id", "ay", "ax", F.col("qy").alias("by"), F.col("qx").alias("bx")).distinct()


def cluster_stays(stays: DataFrame, radius_m: float = 100.0) -> DataFrame:
    """Each stay's place: ``place_id`` (smallest segment id), size and mean position."""
    cells = assign_cells(stays, radius_m)
    nodes = cells.groupBy("device_id", "cy", "cx").agg(F.min("segment_id").alias("label"))
    # A cell goes by its least segment id, so a component's least node is its place id.
    named = lambda side: nodes.select("device_id", F.col("cy").alias(side + "y"), F.col("cx").alias(side + "x"), F.col("label").alias(side))
    links = cell_links(cells, radius_m).join(named("a"), ["device_id", "ay", "ax"]).join(named("b"), ["device_id", "by", "bx"])
    comp = nodes.join(connected_components(links).withColumnRenamed("node", "label"), "label", "left")
    comp = comp.select("device_id", "cy", "cx", F.coalesce("component", "label").alias("place_id"))
    s = cells.join(comp, ["device_id", "cy", "cx"])
    summary = s.groupBy("place_id").agg(
        F.count(F.lit(1)).alias("place_stays"),
        F.avg("latitude").alias("place_lat"),
        F.avg("longitude").alias("place_lon"),
    )
    return s.join(summary, "place_id").select(
        "segment_id", "device_id", "place_id", "place_stays", "place_lat", "place_lon"
    )
