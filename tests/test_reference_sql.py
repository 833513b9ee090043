"""Each reference SQL statement returns the same rows as its job (DuckDB over the tables)."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pandas as pd
import pytest

from wayline.plans import feed_jobs, reference_sql, trajectory_jobs, weather_jobs
from wayline.sources.tables import table_path

CASES = {
    "activity_time_share": (reference_sql.ACTIVITY_TIME_SHARE, trajectory_jobs.activity_time_share,
                            ["device_id", "activity"]),
    "stay_dwell_by_place": (reference_sql.STAY_DWELL_BY_PLACE, trajectory_jobs.stay_dwell_by_place,
                            ["device_id", "place_y", "place_x"]),
    "timeline_continuity_check": (reference_sql.TIMELINE_CONTINUITY_CHECK, trajectory_jobs.timeline_continuity_check,
                                  ["segment_id"]),
    "trajectory_scan": (reference_sql.TRAJECTORY_SCAN, trajectory_jobs.trajectory_scan, ["point_id"]),
    "fleet_usage_by_vehicle_type": (reference_sql.FLEET_USAGE_BY_VEHICLE_TYPE, feed_jobs.fleet_usage_by_vehicle_type,
                                    ["vehicle_type", "fuel_type"]),
    "device_registry_upsert": (reference_sql.DEVICE_REGISTRY_UPSERT, feed_jobs.device_registry_upsert, ["device_id"]),
    "path_points": (reference_sql.PATH_POINTS, trajectory_jobs.path_points, ["segment_id", "point_idx"]),
    "timeline_rejects": (reference_sql.TIMELINE_REJECTS, trajectory_jobs.timeline_rejects, ["segment_id"]),
    "trajectory_start_override": (reference_sql.TRAJECTORY_START_OVERRIDE, trajectory_jobs.trajectory_start_override,
                                  ["segment_id"]),
    "hourly_weather": (reference_sql.HOURLY_WEATHER, weather_jobs.hourly_weather, ["cell_y", "cell_x", "hour_utc"]),
    "weather_daily_by_cell": (reference_sql.WEATHER_DAILY_BY_CELL, weather_jobs.weather_daily_by_cell,
                              ["cell_y", "cell_x", "local_date"]),
}

TABLES = ("timeline", "trajectory_points", "devices", "weather_responses")


def _normalise(df: pd.DataFrame, key):
    out = df.copy()
    for c in out.columns:
        if isinstance(out[c].dtype, pd.DatetimeTZDtype):
            out[c] = out[c].dt.tz_convert("UTC").dt.tz_localize(None)
        elif out[c].dtype.kind == "M":
            out[c] = pd.to_datetime(out[c])
        elif out[c].dtype == object and isinstance(out[c].dropna().iloc[0] if out[c].notna().any() else None, dt.date):
            out[c] = pd.to_datetime(out[c])
    out = out.sort_values(key, na_position="first").reset_index(drop=True)
    return out


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["smoke_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, folder):
    d = request.getfixturevalue(folder)
    sql, job, key = CASES[name]
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{table_path(d, t)}'")
    exp = _normalise(con.sql(sql).df(), key)
    got = job(spark, d).toPandas()
    got = _normalise(got[list(exp.columns)], key)
    assert len(exp) == len(got)
    for c in exp.columns:
        a, b = exp[c], got[c]
        if a.dtype.kind == "f" or b.dtype.kind == "f":
            assert np.allclose(a.astype(float), b.astype(float), rtol=1e-9, atol=1e-9, equal_nan=True), c
        else:
            same = (a.astype(object).where(a.notna(), None) == b.astype(object).where(b.notna(), None)) | (a.isna() & b.isna())
            assert same.all(), (c, exp[~same].head(), got[~same].head())
