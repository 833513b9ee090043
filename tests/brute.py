"""Plain-Python versions of the decoding and weather rules, for comparing with the jobs.

They read the raw Parquet tables with pandas and apply the rules row by row, so they
are slow and only used on the small test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from zoneinfo import ZoneInfo

import pandas as pd

NY = ZoneInfo("America/New_York")

FIELD_TYPES = {
    "vehicle_data": dict(id="s", deviceId="s", timestamp="t", location="s", speed="d", direction="s",
                         make="s", model="s", year="i", fuelType="s"),
    "gps_data": dict(id="s", deviceId="s", timestamp="t", speed="d", direction="s", vehicleType="s"),
    "traffic_data": dict(id="s", deviceId="s", cameraId="s", location="s", timestamp="t", snapshot="s"),
    "weather_data": dict(id="s", deviceId="s", location="s", timestamp="t", temperature="d", precipitation="d",
                         windSpeed="d", windDirection="d", humidity="d", weatherType="s", airQualityIndex="d"),
    "emergency_data": dict(id="s", deviceId="s", incidentId="s", type="s", timestamp="t", location="s",
                           status="s", description="s"),
}


def _convert(v, t):
    if v is None:
        return None
    if t == "d":
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    if t == "i":
        return v if isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31 else None
    if t == "t":
        if not isinstance(v, str):
            return None
        try:
            local = dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
        return local.replace(tzinfo=NY).astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def decode(data_dir: str, topic: str) -> pd.DataFrame:
    m = pd.read_parquet(f"{data_dir}/feed_messages.parquet")
    out = []
    for r in m[m.topic == topic].itertuples():
        try:
            o = json.loads(r.value.decode("utf-8"))
        except (ValueError, UnicodeDecodeError):
            o = None
        if not isinstance(o, dict):
            o = {}
        rec = {k: _convert(o.get(k), t) for k, t in FIELD_TYPES[topic].items()}
        rec.update(topic=topic, partition=r.partition, offset=r.offset, value=r.value,
                   broker=r.timestamp.tz_convert("UTC").tz_localize(None))
        out.append(rec)
    return pd.DataFrame(out)


def location(text):
    try:
        a = json.loads(text)
    except (TypeError, ValueError):
        return (None, None)
    if isinstance(a, list) and len(a) == 2 and all(isinstance(x, (int, float)) and not isinstance(x, bool) for x in a):
        return (float(a[0]), float(a[1]))
    return (None, None)


def one_per_id(df: pd.DataFrame, drop_null: bool) -> pd.DataFrame:
    df = df.sort_values(["partition", "offset"])
    kept = df[df.id.notna()].groupby("id").tail(1)
    return kept if drop_null else pd.concat([kept, df[df.id.isna()]])


def hourly_weather(data_dir: str) -> pd.DataFrame:
    resp = pd.read_parquet(f"{data_dir}/weather_responses.parquet")
    rows = []
    for r in resp.itertuples():
        if r.status_code != 200:
            continue
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        h = body.get("hourly") if isinstance(body, dict) else None
        if not isinstance(h, dict):
            continue

        def at(k, i):
            a = h.get(k) or []
            return a[i] if i < len(a) else None

        for i, t in enumerate(h.get("time") or []):
            local = dt.datetime.strptime(t, "%Y-%m-%dT%H:%M")
            code = at("weather_code", i)
            rows.append(dict(
                cell_y=math.floor(r.request_lat * 10), cell_x=math.floor(r.request_lon * 10),
                hour_utc=local.replace(tzinfo=NY).astimezone(dt.timezone.utc).replace(tzinfo=None),
                temperature=at("temperature_2m", i), humidity=at("relative_humidity_2m", i),
                precipitation=at("precipitation", i), weather_code=None if code is None else int(code),
                wind_speed=at("wind_speed_10m", i), wind_direction=at("wind_direction_10m", i),
                response_id=r.response_id, requested_at=r.requested_at,
            ))
    df = pd.DataFrame(rows).sort_values(["requested_at", "response_id"])
    return df.groupby(["cell_y", "cell_x", "hour_utc"]).tail(1)


def point_summaries(data_dir: str) -> pd.DataFrame:
    hw = hourly_weather(data_dir).set_index(["cell_y", "cell_x", "hour_utc"])
    pts = pd.read_parquet(f"{data_dir}/trajectory_points.parquet").drop_duplicates("point_id")

    def parse(s):
        try:
            return pd.Timestamp(dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S%z")).tz_convert("UTC").tz_localize(None)
        except (TypeError, ValueError):
            return None

    out = []
    for p in pts.itertuples():
        b, e = parse(p.begin_text), parse(p.end_text)
        if b is None or e is None or e < b:
            continue
        cy, cx = math.floor(p.latitude * 10), math.floor(p.longitude * 10)
        hours = pd.date_range(b.floor("h"), e.floor("h"), freq="h")
        sel = [hw.loc[(cy, cx, h)] for h in hours if (cy, cx, h) in hw.index]
        if not sel:
            out.append((p.point_id, 0, None, None, None))
            continue
        s = pd.DataFrame(sel)
        codes = s.weather_code.dropna()
        mode = None if codes.empty else int(sorted(codes.value_counts().items(), key=lambda kv: (-kv[1], kv[0]))[0][0])
        out.append((p.point_id, len(sel), s.temperature.mean(), s.wind_direction.mean(), mode))
    return pd.DataFrame(out, columns=["point_id", "readings", "temperature", "wind_direction", "weather_code"])


def decode_all(data_dir: str) -> pd.DataFrame:
    return pd.concat([decode(data_dir, t) for t in FIELD_TYPES], ignore_index=True)


def json_kind(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "bool"
    if isinstance(v, int):
        return "int"
    if isinstance(v, float):
        return "float"
    if isinstance(v, str):
        return "str"
    return "array" if isinstance(v, list) else "object"


def reject_reason(topic: str, raw: bytes):
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return "malformed"
    try:
        obj = json.loads(text)
    except ValueError:
        return "malformed"
    if not isinstance(obj, dict):
        return "malformed"
    for k, t in FIELD_TYPES[topic].items():
        if k not in obj or obj[k] is None:
            continue
        kind = json_kind(obj[k])
        ok = {
            "d": kind in ("int", "float"),
            "i": kind == "int" and -(2**31) <= obj[k] < 2**31,
            "t": kind == "str" and _convert(obj[k], "t") is not None,
            "s": kind != "object",
        }[t]
        if not ok:
            return "mistyped"
    return None
