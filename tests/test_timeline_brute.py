"""Timeline analyses against plain pandas versions over the small tables."""

from __future__ import annotations

import math
import re

import duckdb
import numpy as np
import pandas as pd
import pytest

from test_brute_force import assert_same
from wayline.functions.geo import EARTH_RADIUS_M
from wayline.plans import reference_sql, trajectory_jobs

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$")


@pytest.fixture(params=["smoke_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def timed_segments(folder: str) -> pd.DataFrame:
    t = pd.read_parquet(f"{folder}/timeline.parquet").drop_duplicates("segment_id")

    def parse(s):
        if not isinstance(s, str) or not ISO.match(s):
            return pd.NaT
        try:
            return pd.Timestamp(s).tz_convert("UTC").tz_localize(None)
        except ValueError:
            return pd.NaT

    t["b"], t["e"] = t.begin_text.map(parse), t.end_text.map(parse)
    t = t[t.b.notna() & t.e.notna() & (t.e >= t.b)].copy()
    t["is_stay"] = t.longitude.notna() & ~np.isnan(t.longitude.astype(float))
    return t.sort_values(["device_id", "b", "segment_id"])


def test_trip_segmentation(spark, folder):
    t = timed_segments(folder)
    trips = []
    for dev, g in t.groupby("device_id"):
        rows = list(g.itertuples())
        i = 0
        while i < len(rows):
            if rows[i].is_stay:
                i += 1
                continue
            j = i
            while j + 1 < len(rows) and not rows[j + 1].is_stay:
                j += 1
            run = rows[i:j + 1]
            dur = {}
            for r in run:
                if r.activity is not None:
                    dur[r.activity] = dur.get(r.activity, 0.0) + (r.e - r.b).total_seconds()
            main = sorted(dur.items(), key=lambda kv: (-kv[1], kv[0]))[0][0] if dur else None
            dist = [r.distance for r in run if r.distance is not None and not math.isnan(r.distance)]
            trips.append(dict(
                trip_id=run[0].segment_id, device_id=dev, start_ts=run[0].b, end_ts=run[-1].e,
                segments=len(run), distance_m=sum(dist) if dist else None, main_activity=main,
                origin_segment_id=rows[i - 1].segment_id if i > 0 else None,
                destination_segment_id=rows[j + 1].segment_id if j + 1 < len(rows) else None,
            ))
            i = j + 1
    exp = pd.DataFrame(trips)
    got = trajectory_jobs.trip_segmentation(spark, folder).toPandas()
    assert_same(exp, got, ["trip_id"], ["device_id", "start_ts", "end_ts", "segments", "distance_m",
                                        "main_activity", "origin_segment_id", "destination_segment_id"])


def _hav(lat1, lon1, lat2, lon2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    h = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(np.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(1.0, np.sqrt(h)))


def test_device_daily_summary(spark, folder):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    con.sql(f"CREATE VIEW timeline AS SELECT * FROM '{folder}/timeline.parquet'")
    tr = con.sql(reference_sql.BUILD_TRAJECTORY).df().sort_values(["device_id", "seq"])
    tr["begin_ts"] = pd.to_datetime(tr.begin_ts, utc=True)
    tr["end_ts"] = pd.to_datetime(tr.end_ts, utc=True)
    tr["plat"], tr["plon"] = tr.groupby("device_id").lat.shift(), tr.groupby("device_id").lon.shift()
    step = _hav(tr.plat, tr.plon, tr.lat, tr.lon)
    tr["step"] = np.where(np.isnan(step), 0.0, step)
    tr["local_date"] = tr.begin_ts.dt.tz_convert("America/New_York").dt.date
    exp = tr.groupby(["device_id", "local_date"]).agg(
        rows=("seq", "size"), stays=("kind", lambda k: int((k == "stay").sum())),
        path_points=("kind", lambda k: int((k == "path").sum())), distance_m=("step", "sum"),
        first_begin=("begin_ts", "min"), last_end=("end_ts", "max")).reset_index()
    exp["first_begin"] = exp.first_begin.dt.tz_localize(None)
    exp["last_end"] = exp.last_end.dt.tz_localize(None)
    got = trajectory_jobs.device_daily_summary(spark, folder).toPandas()
    assert_same(exp, got, ["device_id", "local_date"],
                ["rows", "stays", "path_points", "distance_m", "first_begin", "last_end"])
