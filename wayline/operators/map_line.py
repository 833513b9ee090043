"""Thinning a route to the positions that a map needs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.geo import not_nan
from wayline.functions.times import NEW_YORK, local_date

METRES_PER_DEGREE = 111_195.0

MAP_LINE = "device_id string, local_date date, event_ts timestamp, seq int, lat double, lon double, positions bigint"


def distance_to_section(x: np.ndarray, y: np.ndarray, a: int, b: int) -> np.ndarray:
    """Distance of each position between ``a`` and ``b`` to the straight section joining them."""
    dx, dy = x[b] - x[a], y[b] - y[a]
    px, py = x[a + 1 : b] - x[a], y[a + 1 : b] - y[a]
    length = dx * dx + dy * dy
    along = np.clip((px * dx + py * dy) / length, 0, 1) if length else np.zeros(len(px))
    return np.hypot(px - along * dx, py - along * dy)


def needed_positions(x: np.ndarray, y: np.ndarray, tolerance: float) -> np.ndarray:
    """Indexes of positions whose line stays within ``tolerance`` of all others.

    A section is split at its farthest position until all are near enough. Splits made early
    can turn out to be needless, so every kept position that can go alone is then dropped,
    in order, until none can.
    """
    keep, sections = {0, len(x) - 1}, [(0, len(x) - 1)]
    while sections:
        a, b = sections.pop()
        away = distance_to_section(x, y, a, b)
        if len(away) and away.max() > tolerance:
            middle = a + 1 + int(away.argmax())
            keep.add(middle)
            sections += [(a, middle), (middle, b)]
    kept, before = sorted(keep), 0
    while len(kept) != before:
        before, line = len(kept), kept[:1]
        for here, after in zip(kept[1:], kept[2:]):
            if distance_to_section(x, y, line[-1], after).max() > tolerance:
                line.append(here)
        kept = line + kept[-1:] if len(kept) > 1 else kept
    return np.array(kept)


def route_lines(positions: DataFrame, tolerance_m: float = 20.0, zone: str = NEW_YORK) -> DataFrame:
    """The positions of each device and local day that its line on a map needs.

    ``positions`` has ``device_id, event_ts, lat, lon``, one row per device and second at most,
    so a day's line is bounded. The first and last position stay; every other one lies within
    ``tolerance_m`` of the line drawn, and no inner position could go alone. Distances are
    planar, with degrees of longitude as long as at the line's first latitude.
    """
    def thin(day: pa.Table) -> pa.Table:
        day = day.sort_by("event_ts")
        lat, lon = day.column("lat").to_numpy(), day.column("lon").to_numpy()
        x = lon * METRES_PER_DEGREE * np.cos(np.radians(lat[0]))
        kept = needed_positions(x, lat * METRES_PER_DEGREE, tolerance_m)
        out = day.take(kept)
        return pa.table({
            **{c: out.column(c) for c in ("device_id", "local_date", "event_ts")},
            "seq": pa.array(np.arange(1, len(kept) + 1), pa.int32()),
            **{c: out.column(c) for c in ("lat", "lon")},
            "positions": pa.array(np.full(len(kept), day.num_rows)),
        })

    placed = positions.filter(not_nan("lat") & not_nan("lon"))
    days = placed.select("device_id", local_date("event_ts", zone).alias("local_date"), "event_ts", "lat", "lon")
    return days.groupBy("device_id", "local_date").applyInArrow(thin, MAP_LINE)
