"""Feed monitoring and route jobs against plain-Python versions over the small tables."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pytest

import brute
from test_brute_force import assert_same
from wayline.plans import feed_jobs, stream_jobs

FEED_TOPICS = ["vehicle_data", "gps_data", "traffic_data", "weather_data", "emergency_data"]


@pytest.fixture(params=["smoke_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def decoded(folder):
    return brute.decode_all(folder)


def test_rejects(spark, folder):
    m = pd.read_parquet(f"{folder}/feed_messages.parquet")
    m = m[m.topic.isin(FEED_TOPICS)].copy()
    m["reason"] = [brute.reject_reason(t, v) for t, v in zip(m.topic, m.value)]
    exp = m[m.reason.notna()][["topic", "partition", "offset", "reason"]]
    got = feed_jobs.feed_message_rejects(spark, folder).toPandas()
    assert_same(exp, got, ["topic", "partition", "offset"], ["reason"])


def test_late_and_lag(spark, folder, decoded):
    d = decoded[decoded.timestamp.notna()].copy()
    d["lag_seconds"] = (d.broker - d.timestamp).dt.total_seconds()
    late = d[d.lag_seconds > 120]
    assert_same(late, feed_jobs.late_event_report(spark, folder).toPandas(), ["topic", "partition", "offset"],
                ["lag_seconds"])
    a = decoded.copy()
    a["broker_hour"] = a.broker.dt.floor("h")
    a["lag"] = np.where(a.timestamp.notna(), (a.broker - a.timestamp).dt.total_seconds(), np.nan)
    exp = a.groupby(["topic", "broker_hour"]).agg(
        messages=("lag", lambda s: int(s.notna().sum())), late_messages=("lag", lambda s: int((s > 120).sum())),
        undecodable=("lag", lambda s: int(s.isna().sum())), max_lag_seconds=("lag", "max"),
        mean_lag_seconds=("lag", "mean")).reset_index()
    assert_same(exp, feed_jobs.message_lag_stats(spark, folder).toPandas(), ["topic", "broker_hour"],
                ["messages", "late_messages", "undecodable", "max_lag_seconds", "mean_lag_seconds"])


def test_dedup_and_completeness(spark, folder, decoded):
    d = decoded[decoded.id.notna()]
    exp = d.groupby(["topic", "id"]).agg(copies=("id", "size"), distinct_values=("value", "nunique"),
                                         first_broker_ts=("broker", "min")).reset_index()
    exp = exp[exp.copies >= 2].rename(columns={"topic": "feed"})
    assert_same(exp, feed_jobs.feed_dedup(spark, folder).toPandas(), ["feed", "id"],
                ["copies", "distinct_values", "first_broker_ts"])
    c = decoded[decoded.deviceId.notna() & decoded.timestamp.notna()]
    flags = pd.crosstab([c.deviceId, c.timestamp], c.topic).reindex(columns=FEED_TOPICS, fill_value=0) > 0
    exp = flags.reset_index().rename(columns={"deviceId": "device_id", "timestamp": "event_ts"})
    exp = exp.rename(columns={t: "has_" + t.removesuffix("_data") for t in FEED_TOPICS})
    exp["feeds"] = flags.sum(axis=1).values
    got = feed_jobs.feed_completeness(spark, folder).toPandas()
    assert_same(exp, got, ["device_id", "event_ts"], ["has_vehicle", "has_gps", "has_weather", "has_emergency", "feeds"])


def test_top_devices(spark, folder):
    m = pd.read_parquet(f"{folder}/feed_messages.parquet")
    ids = []
    for v in m.value:
        try:
            o = json.loads(v.decode("utf-8"))
        except (ValueError, UnicodeDecodeError):
            continue
        if isinstance(o, dict) and isinstance(o.get("deviceId"), str):
            ids.append(o["deviceId"])
    counts = pd.Series(ids).value_counts()
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = feed_jobs.top_devices_by_messages(spark, folder).toPandas().sort_values("rank")
    assert list(got.device_id) == [k for k, _ in top]
    assert list(got.messages) == [v for _, v in top]
    assert np.allclose(got.share, [v / len(ids) for _, v in top])


def route_brute(decoded: pd.DataFrame) -> pd.DataFrame:
    d = decoded[decoded.deviceId.notna() & decoded.timestamp.notna()].copy()
    d["_null"] = d.id.isna()
    d = d.sort_values(["_null", "id"], na_position="last")
    firsts = {t: g.groupby(["deviceId", "timestamp"]).head(1).set_index(["deviceId", "timestamp"])
              for t, g in d.groupby("topic")}
    v = firsts["vehicle_data"]
    out = pd.DataFrame(index=v.index)
    loc = v.location.map(brute.location)
    out["lat"], out["lon"] = [a for a, _ in loc], [b for _, b in loc]
    out["speed"], out["make"], out["model"] = v.speed, v.make, v.model
    g = firsts["gps_data"].reindex(v.index)
    out["gps_speed"], out["vehicle_type"] = g.speed, g.vehicleType
    out["camera_id"] = firsts["traffic_data"].reindex(v.index).cameraId
    w = firsts["weather_data"].reindex(v.index)
    out["temperature"], out["weather_type"], out["air_quality"] = w.temperature, w.weatherType, w.airQualityIndex
    out["precipitation"] = w.precipitation
    e = firsts["emergency_data"].reindex(v.index)
    out["incident_id"], out["incident_type"], out["incident_status"] = e.incidentId, e.type, e.status
    return out.reset_index().rename(columns={"deviceId": "device_id", "timestamp": "event_ts"})


ROUTE_CHECK = ["lat", "lon", "speed", "make", "model", "gps_speed", "vehicle_type", "camera_id", "temperature",
               "weather_type", "air_quality", "incident_id", "incident_type", "incident_status"]


def test_route_metrics_and_views(spark, folder, decoded):
    exp = route_brute(decoded)
    assert_same(exp, stream_jobs.route_metrics(spark, folder).toPandas(), ["device_id", "event_ts"], ROUTE_CHECK)
    s = exp[exp.speed.notna()]
    by_wt = s.groupby("weather_type", dropna=False).agg(positions=("speed", "size"), mean_speed=("speed", "mean"),
                                                        min_speed=("speed", "min"), max_speed=("speed", "max")).reset_index()
    got = feed_jobs.speed_by_weather_type(spark, folder).toPandas()
    assert_same(by_wt.fillna({"weather_type": "<null>"}), got.fillna({"weather_type": "<null>"}), ["weather_type"],
                ["positions", "mean_speed", "min_speed", "max_speed"])


def test_gps_gap_and_registry(spark, folder, decoded):
    def prep(t):
        x = brute.one_per_id(decoded[decoded.topic == t], False)
        return x[x.deviceId.notna() & x.timestamp.notna() & x.speed.notna()]

    p = prep("vehicle_data").merge(prep("gps_data"), on=["deviceId", "timestamp"], suffixes=("_v", "_g"))
    p["gap"] = (p.speed_v - p.speed_g).abs()
    exp = p.groupby("deviceId").agg(pairs=("gap", "size"), mean_abs_gap=("gap", "mean"),
                                    max_abs_gap=("gap", "max")).reset_index().rename(columns={"deviceId": "device_id"})
    assert_same(exp, feed_jobs.gps_vs_vehicle_speed_gap(spark, folder).toPandas(), ["device_id"],
                ["pairs", "mean_abs_gap", "max_abs_gap"])

    reg = pd.read_parquet(f"{folder}/devices.parquet").drop_duplicates("device_id").set_index("device_id")
    v = brute.one_per_id(decoded[decoded.topic == "vehicle_data"], False)
    v = v[v.deviceId.notna()]
    rows = []
    for dev, g in v.groupby("deviceId"):
        r = reg.loc[dev] if dev in reg.index else None

        def mism(a, b):
            if r is None:
                return 0
            return int(sum(1 for x in g[a] if x is not None and not pd.isna(x) and not pd.isna(r[b]) and x != r[b]))

        def fuel():
            if r is None or pd.isna(r["fuel_type"]):
                return 0
            want = r["fuel_type"].strip(" ").lower()
            return int(sum(1 for x in g.fuelType if isinstance(x, str) and x.strip(" ").lower() != want))

        row = dict(device_id=dev, records=len(g), unregistered=r is None, make_mismatches=mism("make", "make"),
                   model_mismatches=mism("model", "model"), year_mismatches=mism("year", "model_year"),
                   fuel_mismatches=fuel())
        if row["unregistered"] or any(row[k] for k in row if k.endswith("mismatches")):
            rows.append(row)
    exp = pd.DataFrame(rows)
    got = feed_jobs.vehicle_registry_mismatch(spark, folder).toPandas()
    assert_same(exp, got, ["device_id"], ["records", "unregistered", "make_mismatches", "model_mismatches",
                                          "year_mismatches", "fuel_mismatches"])


def test_incident_status_merge(spark, folder, decoded):
    e = brute.one_per_id(decoded[decoded.topic == "emergency_data"], False)
    e = e[e.incidentId.notna() & e.timestamp.notna() & (e.type.isna() | (e.type != "None"))]
    e = e.sort_values(["timestamp", "broker", "partition", "offset"])
    last = e.groupby("incidentId").tail(1).set_index("incidentId")
    agg = e.groupby("incidentId").agg(first_seen=("timestamp", "min"), last_seen=("timestamp", "max"),
                                      updates=("timestamp", "size"))
    exp = agg.join(last[["deviceId", "type", "status", "description"]]).reset_index()
    exp = exp.rename(columns={"incidentId": "incident_id", "deviceId": "device_id"})
    got = feed_jobs.incident_status_merge(spark, folder).toPandas()
    assert_same(exp, got, ["incident_id"], ["device_id", "type", "status", "description", "first_seen",
                                            "last_seen", "updates"])


def test_publish_feeds_on_real_points(spark, folder):
    from wayline.sources.messages import decode_feeds
    from wayline.plans import weather_jobs

    pub = feed_jobs.publish_feeds(spark, folder)
    msgs = pub.selectExpr("topic", "CAST(key AS BINARY) AS key", "CAST(value AS BINARY) AS value",
                          "0 AS partition", "CAST(0 AS BIGINT) AS offset", "current_timestamp() AS timestamp",
                          "0 AS timestampType")
    d = decode_feeds(msgs).toPandas()
    points = weather_jobs.enrich_weather(spark, folder).toPandas()
    assert len(d) == 5 * len(points)
    assert (d.groupby("topic").size() == len(points)).all()
    assert d.id.is_unique
    keys = pub.toPandas().set_index("key")
    assert set(keys.index) == set(d.id)
    again = set(feed_jobs.publish_feeds(spark, folder).toPandas().key)
    assert again == set(keys.index)

    reg = pd.read_parquet(f"{folder}/devices.parquet").set_index("device_id")
    v = d[d.topic == "vehicle_data"]
    known = v[v.deviceId.isin(reg.index)]
    assert (known.make.values == reg.loc[known.deviceId, "make"].values).all()
    g = d[d.topic == "gps_data"]
    want = reg.vehicle_type.reindex(g.deviceId).fillna("private").values
    assert (g.vehicleType.values == want).all()

    pts = pd.read_parquet(f"{folder}/trajectory_points.parquet").drop_duplicates("point_id")
    pts["end"] = pd.to_datetime(pts.end_text, format="%Y-%m-%d %H:%M:%S%z", errors="coerce", utc=True)
    ends = set(pts[pts.point_id.isin(points.point_id)].end.dt.tz_localize(None))
    assert set(v.timestamp) <= ends
