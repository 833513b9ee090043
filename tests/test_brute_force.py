"""Jobs against plain-Python versions of their rules on the small tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

import brute
from wayline.plans import feed_jobs, weather_jobs


def assert_same(exp: pd.DataFrame, got: pd.DataFrame, key, cols):
    m = exp.merge(got, on=key, how="outer", suffixes=("_e", "_g"), indicator=True)
    assert (m["_merge"] == "both").all(), m[m["_merge"] != "both"].head()
    for c in cols:
        a, b = m[c + "_e"], m[c + "_g"]
        if a.dtype.kind in "fiu" or b.dtype.kind in "fiu":
            ok = np.isclose(a.astype(float), b.astype(float)) | (a.isna() & b.isna())
        else:
            ok = (a.astype(str) == b.astype(str)) | (a.isna() & b.isna())
        assert ok.all(), (c, m[~ok].head())


@pytest.fixture(params=["smoke_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_hourly_weather(spark, folder):
    exp = brute.hourly_weather(folder)
    got = weather_jobs.hourly_weather(spark, folder).toPandas()
    assert_same(exp, got, ["cell_y", "cell_x", "hour_utc"],
                ["temperature", "humidity", "precipitation", "weather_code", "wind_speed", "wind_direction", "response_id"])


def test_enrich_weather(spark, folder):
    exp = brute.point_summaries(folder)
    got = weather_jobs.enrich_weather(spark, folder).toPandas()
    assert_same(exp, got, ["point_id"], ["readings", "temperature", "wind_direction", "weather_code"])


def test_vehicle_feed_views(spark, folder):
    v = brute.decode(folder, "vehicle_data")
    v[["lat", "lon"]] = pd.DataFrame(v.location.map(brute.location).tolist(), index=v.index)
    x = v[v.deviceId.notna() & v.timestamp.notna() & v.lat.notna()]
    last = x.sort_values(["timestamp", "broker", "partition", "offset"]).groupby("deviceId").tail(1)
    last = last.rename(columns={"deviceId": "device_id", "timestamp": "event_ts"})
    assert_same(last, feed_jobs.device_last_position(spark, folder).toPandas(), ["device_id"],
                ["event_ts", "lat", "lon", "speed"])

    d = brute.one_per_id(v, True)
    d = d[d.timestamp.notna() & d.lat.notna()].copy()
    d["cell_y"], d["cell_x"] = np.floor(d.lat * 10).astype(int), np.floor(d.lon * 10).astype(int)
    d["hour_utc"] = d.timestamp.dt.floor("h")
    dens = d.groupby(["cell_y", "cell_x", "hour_utc"]).agg(
        records=("id", "size"), devices=("deviceId", "nunique"), mean_speed=("speed", "mean")).reset_index()
    assert_same(dens, feed_jobs.traffic_density_by_cell_hour(spark, folder).toPandas(),
                ["cell_y", "cell_x", "hour_utc"], ["records", "devices", "mean_speed"])


def test_approximate_views_within_stated_error(spark, folder):
    v = brute.decode(folder, "vehicle_data")
    v[["lat", "lon"]] = pd.DataFrame(v.location.map(brute.location).tolist(), index=v.index)
    x = v[v.deviceId.notna() & v.timestamp.notna() & v.lat.notna()].copy()
    x["cell_y"], x["cell_x"] = np.floor(x.lat * 10).astype(int), np.floor(x.lon * 10).astype(int)
    x["local_date"] = x.timestamp.dt.tz_localize("UTC").dt.tz_convert(brute.NY).dt.date
    exact = x.groupby(["cell_y", "cell_x", "local_date"]).agg(records=("deviceId", "size"),
                                                              devices=("deviceId", "nunique")).reset_index()
    got = feed_jobs.approx_distinct_devices_per_cell_day(spark, folder).toPandas()
    m = exact.merge(got, on=["cell_y", "cell_x", "local_date"], suffixes=("_e", "_g"))
    assert len(m) == len(exact) == len(got)
    assert (m.records_e == m.records_g).all()
    err = (m.devices_g - m.devices_e).abs() / m.devices_e
    assert (err <= 0.15).all() and (err <= 0.05).mean() >= 0.95
    assert (m[m.devices_e <= 10].devices_e == m[m.devices_e <= 10].devices_g).all()

    s = brute.one_per_id(v, False)
    s = s[s.speed.notna() & s.timestamp.notna()].copy()
    s["hour_utc"] = s.timestamp.dt.floor("h")
    q = feed_jobs.approx_speed_percentiles_by_hour(spark, folder).toPandas().set_index("hour_utc")
    assert len(q) == s.hour_utc.nunique()
    for h, grp in s.groupby("hour_utc"):
        vals = np.sort(grp.speed.values)
        n = len(vals)
        assert q.loc[h, "records"] == n
        for quant, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            ranks = np.where(vals == q.loc[h, col])[0] + 1
            assert len(ranks) and min(abs(ranks - math.ceil(quant * n))) <= 0.01 * n


def test_camera_and_incident_counts(spark, folder):
    t = brute.one_per_id(brute.decode(folder, "traffic_data"), True)
    t = t[t.cameraId.notna() & t.timestamp.notna()].copy()
    t["local_date"] = t.timestamp.dt.tz_localize("UTC").dt.tz_convert(brute.NY).dt.date
    cams = t.groupby(["cameraId", "local_date"]).agg(
        sightings=("id", "size"), devices=("deviceId", "nunique"),
        first_seen=("timestamp", "min"), last_seen=("timestamp", "max")).reset_index()
    cams = cams.rename(columns={"cameraId": "camera_id"})
    assert_same(cams, feed_jobs.camera_traffic_counts(spark, folder).toPandas(), ["camera_id", "local_date"],
                ["sightings", "devices", "first_seen", "last_seen"])

    e = brute.decode(folder, "emergency_data")
    e[["lat", "lon"]] = pd.DataFrame(e.location.map(brute.location).tolist(), index=e.index)
    x = brute.one_per_id(e, True)
    x = x[x.type.notna() & (x.type != "None") & x.timestamp.notna() & x.lat.notna()].copy()
    x["cell_y"], x["cell_x"] = np.floor(x.lat * 10).astype(int), np.floor(x.lon * 10).astype(int)
    x["hour_utc"] = x.timestamp.dt.floor("h")
    inc = x.groupby(["cell_y", "cell_x", "hour_utc", "type"]).agg(
        records=("id", "size"), incidents=("incidentId", "nunique"),
        active_records=("status", lambda s: int((s == "Active").sum()))).reset_index()
    assert_same(inc, feed_jobs.incident_counts_by_cell_hour(spark, folder).toPandas(),
                ["cell_y", "cell_x", "hour_utc", "type"], ["records", "incidents", "active_records"])
