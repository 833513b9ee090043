"""Range join, rollups, exposure and clustering against plain versions on the small tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

import brute
from test_brute_force import assert_same
from test_feed_brute import route_brute
from test_places import _brute as union_find
from wayline.plans import feed_jobs, place_jobs, trajectory_jobs, weather_jobs


@pytest.fixture(params=["smoke_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_incident_proximity_and_rollup(spark, folder):
    d = brute.decode_all(folder)
    route = route_brute(d)
    e = brute.one_per_id(d[d.topic == "emergency_data"], False)
    e = e[(e.status == "Active") & e.type.notna() & (e.type != "None") & e.incidentId.notna()
          & e.deviceId.notna() & e.timestamp.notna()].copy()
    loc = e.location.map(brute.location)
    e["lat"], e["lon"] = [a for a, _ in loc], [b for _, b in loc]
    e = e[e.lat.notna()]
    p = route[route.lat.notna() & route.lon.notna()].copy()
    for df in (e, p):
        df["cy"], df["cx"] = np.floor(df.lat * 10).astype(int), np.floor(df.lon * 10).astype(int)
    m = p.merge(e, on=["cy", "cx"], suffixes=("", "_i"))
    m = m[(m.device_id != m.deviceId) & ((m.event_ts - m.timestamp).abs().dt.total_seconds() <= 900)]
    exp = m.groupby(["incidentId", "device_id"]).agg(first_pass=("event_ts", "min"),
                                                     passes=("event_ts", "nunique")).reset_index()
    exp = exp.rename(columns={"incidentId": "incident_id"})
    assert_same(exp, feed_jobs.incident_route_proximity(spark, folder).toPandas(), ["incident_id", "device_id"],
                ["first_pass", "passes"])

    r = route.copy()
    r["hour_utc"] = r.event_ts.dt.floor("h")
    real = r.incident_type.notna() & (r.incident_type != "None")
    r["_inc"] = r.incident_id.where(real)

    def mode(s):
        s = s.dropna()
        return None if s.empty else sorted(s.value_counts().items(), key=lambda kv: (-kv[1], kv[0]))[0][0]

    exp = r.groupby(["device_id", "hour_utc"]).agg(
        positions=("event_ts", "size"), mean_speed=("speed", "mean"), mean_temperature=("temperature", "mean"),
        max_air_quality=("air_quality", "max"), weather_type=("weather_type", mode),
        incidents=("_inc", "nunique")).reset_index()
    assert_same(exp, feed_jobs.route_hourly_rollup(spark, folder).toPandas(), ["device_id", "hour_utc"],
                ["positions", "mean_speed", "mean_temperature", "max_air_quality", "weather_type", "incidents"])


def test_weather_feed_views(spark, folder):
    d = brute.decode_all(folder)
    w = brute.one_per_id(d[d.topic == "weather_data"], True)
    loc = w.location.map(brute.location)
    w["lat"], w["lon"] = [a for a, _ in loc], [b for _, b in loc]
    w = w[w.timestamp.notna() & w.lat.notna()].copy()
    w["cell_y"], w["cell_x"] = np.floor(w.lat * 10).astype(int), np.floor(w.lon * 10).astype(int)
    w["hour_utc"] = w.timestamp.dt.floor("h")
    a = w[w.airQualityIndex.notna()]
    exp = a.groupby(["cell_y", "cell_x", "hour_utc"]).agg(
        records=("id", "size"), devices=("deviceId", "nunique"), mean_aqi=("airQualityIndex", "mean"),
        max_aqi=("airQualityIndex", "max")).reset_index()
    assert_same(exp, feed_jobs.aqi_by_cell_hour(spark, folder).toPandas(), ["cell_y", "cell_x", "hour_utc"],
                ["records", "devices", "mean_aqi", "max_aqi"])
    hw = brute.hourly_weather(folder)
    hw = hw[hw.temperature.notna()][["cell_y", "cell_x", "hour_utc", "temperature"]]
    m = w[w.temperature.notna()].merge(hw, on=["cell_y", "cell_x", "hour_utc"], suffixes=("", "_s"))
    exp = pd.DataFrame({"id": m.id, "feed_temperature": m.temperature, "stored_temperature": m.temperature_s,
                        "difference": m.temperature - m.temperature_s})
    assert_same(exp, feed_jobs.weather_feed_vs_hourly(spark, folder).toPandas(), ["id"],
                ["feed_temperature", "stored_temperature", "difference"])


def test_exposure_and_point_hours(spark, folder):
    pts = pd.read_parquet(f"{folder}/trajectory_points.parquet").drop_duplicates("point_id").set_index("point_id")
    s = brute.point_summaries(folder).set_index("point_id")
    hw = brute.hourly_weather(folder).set_index(["cell_y", "cell_x", "hour_utc"])

    def parse(t):
        return pd.Timestamp(t).tz_convert("UTC")

    rows, hours = [], 0
    for pid, r in s.iterrows():
        p = pts.loc[pid]
        b, e = parse(p.begin_text), parse(p.end_text)
        hours += len(pd.date_range(b.floor("h"), e.floor("h"), freq="h"))
        cy, cx = math.floor(p.latitude * 10), math.floor(p.longitude * 10)
        precs = [hw.loc[(cy, cx, h.tz_localize(None))].precipitation
                 for h in pd.date_range(b.floor("h"), e.floor("h"), freq="h") if (cy, cx, h.tz_localize(None)) in hw.index]
        precs = [x for x in precs if x is not None and not pd.isna(x)]
        rows.append(dict(device_id=p.device_id, local_date=b.tz_convert("America/New_York").date(),
                         dur=(e - b).total_seconds(), temp=r.temperature,
                         prec=np.mean(precs) if precs else None))
    x = pd.DataFrame(rows)
    x["wet"] = np.where(x.prec.astype(float) > 0, x.dur, 0.0)
    x["cov"] = np.where(x.temp.notna(), x.dur, 0.0)
    x["wt"] = np.where(x.temp.notna(), x.dur * x.temp.astype(float), 0.0)
    exp = x.groupby(["device_id", "local_date"]).agg(points=("dur", "size"), seconds=("dur", "sum"),
                                                     wet_seconds=("wet", "sum"), covered_seconds=("cov", "sum"),
                                                     wt=("wt", "sum")).reset_index()
    exp["mean_temperature"] = np.where(exp.covered_seconds != 0, exp.wt / exp.covered_seconds.replace(0, np.nan), np.nan)
    assert_same(exp, weather_jobs.route_weather_exposure(spark, folder).toPandas(), ["device_id", "local_date"],
                ["points", "seconds", "wet_seconds", "covered_seconds", "mean_temperature"])
    assert weather_jobs.point_weather_hours(spark, folder).count() == hours


def test_places_and_od_on_real_stays(spark, folder):
    t = pd.read_parquet(f"{folder}/timeline.parquet").drop_duplicates("segment_id")
    st = t[t.longitude.notna() & ~np.isnan(t.longitude) & t.latitude.notna() & ~np.isnan(t.latitude)]
    stays = list(zip(st.segment_id, st.device_id, st.longitude, st.latitude))
    places = union_find(stays, 100.0)
    got = place_jobs.stay_place_clustering(spark, folder).toPandas()
    assert dict(zip(got.segment_id, got.place_id)) == places
    trips = trajectory_jobs.trip_segmentation(spark, folder).toPandas()
    trips = trips[trips.origin_segment_id.notna() & trips.destination_segment_id.notna()].copy()
    trips["origin_place"] = trips.origin_segment_id.map(places)
    trips["destination_place"] = trips.destination_segment_id.map(places)
    trips["dur"] = (trips.end_ts - trips.start_ts).dt.total_seconds()
    exp = trips.groupby(["device_id", "origin_place", "destination_place"], dropna=False).agg(
        trips=("dur", "size"), mean_duration_seconds=("dur", "mean"),
        total_distance_m=("distance_m", lambda s: s.sum(min_count=1))).reset_index()
    got = place_jobs.trip_od_matrix(spark, folder).toPandas()
    for df in (exp, got):
        df["origin_place"] = df.origin_place.fillna(-1).astype("int64")
        df["destination_place"] = df.destination_place.fillna(-1).astype("int64")
    assert_same(exp, got, ["device_id", "origin_place", "destination_place"],
                ["trips", "mean_duration_seconds", "total_distance_m"])


def test_trip_weather_covers_each_trip_path_point(spark, folder):
    tw = place_jobs.trip_weather(spark, folder).toPandas()
    trips = trajectory_jobs.trip_segmentation(spark, folder).toPandas()
    pts = trajectory_jobs.path_points(spark, folder).toPandas()
    assert set(tw.trip_id) <= set(trips.trip_id)
    assert (tw.covered_points <= tw.points).all()
    assert tw.points.sum() <= len(pts)
    hw = brute.hourly_weather(folder)
    ok = tw.mean_temperature.dropna()
    assert ((ok >= hw.temperature.min() - 1e-9) & (ok <= hw.temperature.max() + 1e-9)).all()


def test_route_weather_by_cell(spark, folder):
    r = route_brute(brute.decode_all(folder))
    r = r[r.lat.notna() & r.lon.notna()].copy()
    r["cell_y"], r["cell_x"] = np.floor(r.lat * 10).astype(int), np.floor(r.lon * 10).astype(int)
    r["local_date"] = r.event_ts.dt.tz_localize("UTC").dt.tz_convert("America/New_York").dt.date
    r["wet"] = (r.precipitation.astype(float) > 0).astype(int)
    exp = r.groupby(["cell_y", "cell_x", "local_date"]).agg(
        positions=("device_id", "size"), devices=("device_id", "nunique"),
        mean_temperature=("temperature", "mean"), wet_positions=("wet", "sum"),
        mean_air_quality=("air_quality", "mean")).reset_index()
    got = feed_jobs.route_weather_by_cell(spark, folder).toPandas()
    assert_same(exp, got, ["cell_y", "cell_x", "local_date"],
                ["positions", "devices", "mean_temperature", "wet_positions", "mean_air_quality"])
