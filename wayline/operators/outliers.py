"""Removal of positions that a vehicle can't have reached."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.geo import EARTH_RADIUS_M
from wayline.functions.times import NEW_YORK, local_date

JUDGED_POSITIONS = (
    "device_id string, event_ts timestamp, local_date date, lat double, lon double, "
    "kept boolean, line_positions bigint, line_kept bigint"
)


def _metres(lat: np.ndarray, lon: np.ndarray, i: np.ndarray, j: int) -> np.ndarray:
    """Great-circle distances between positions given in radians."""
    a = np.sin((lat[i] - lat[j]) / 2) ** 2 + np.cos(lat[i]) * np.cos(lat[j]) * np.sin((lon[i] - lon[j]) / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(1, np.sqrt(a)))


def reachable_positions(seconds: np.ndarray, lat: np.ndarray, lon: np.ndarray, speed: float) -> np.ndarray:
    """Which positions, in order of time, to keep so that most stay and all agree in pairs.

    Two positions agree if the distance between them takes at most ``speed``. If b agrees with
    an earlier a, and c with b, then c also agrees with a. So the longest chain is wanted in
    which each position agrees with the one before. Positions are sorted into levels by the
    length of the longest chain that ends in them. If one agrees with a position of some level,
    it does so with one of every lower level, and its own level is found by halving.
    """
    kept = np.zeros(len(seconds), bool)
    possible = (np.abs(lat) <= 90) & (np.abs(lon) <= 180)
    lat, lon, before = np.radians(lat), np.radians(lon), np.full(len(seconds), -1)
    levels: list[list[int]] = []
    for j in np.flatnonzero(possible).tolist():
        # Most positions simply continue the longest chain, so the top level is tried first.
        low, high, level = 0, len(levels), len(levels) - 1
        while low < high:
            i = np.array(levels[level])
            agree = _metres(lat, lon, i, j) <= speed * (seconds[j] - seconds[i])
            if agree.any():
                low, before[j] = level + 1, i[agree.argmax()]
            else:
                high = level
            level = (low + high) // 2
        if low == len(levels):
            levels.append([])
        levels[low].append(j)
    last = levels[-1][0] if levels else -1
    while last >= 0:
        kept[last], last = True, before[last]
    return kept


def judged_positions(positions: DataFrame, metres_per_second: float = 70.0, zone: str = NEW_YORK) -> DataFrame:
    """Every position with whether it stays in the line of its device and local day.

    ``positions`` has ``device_id, event_ts, lat, lon``, one row per device and second at most,
    so a day's line is bounded. As few positions go as possible. Rows without coordinates are
    left out; coordinates that don't exist on Earth never stay.
    """
    def judge(day: pa.Table) -> pa.Table:
        day = day.sort_by("event_ts")
        seconds = day.column("event_ts").cast(pa.int64()).to_numpy() / 1e6
        kept = reachable_positions(seconds, day.column("lat").to_numpy(), day.column("lon").to_numpy(), metres_per_second)
        for name, count in (("line_positions", len(kept)), ("line_kept", int(kept.sum()))):
            day = day.append_column(name, pa.array(np.full(len(kept), count)))
        return day.add_column(5, "kept", pa.array(kept))

    placed = positions.filter("lat is not null and lon is not null")
    days = placed.select("device_id", "event_ts", local_date("event_ts", zone).alias("local_date"), F.col("lat"), F.col("lon"))
    return days.groupBy("device_id", "local_date").applyInArrow(judge, JUDGED_POSITIONS)
