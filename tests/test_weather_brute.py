"""Weather views and streaming results against plain versions over the small tables."""

from __future__ import annotations

import datetime as dt
import html
import json
import math
import re

import pandas as pd
import pytest

import brute
from test_brute_force import assert_same
from wayline.plans import stream_jobs, weather_jobs

NY = brute.NY


@pytest.fixture(params=["smoke_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def code_table(folder):
    pages = pd.read_parquet(f"{folder}/code_pages.parquet")
    rows = []
    for p in pages.itertuples():
        tables = re.findall(r"(?is)<table\b[^>]*>(.*?)</table\s*>", p.html)
        for ti, t in enumerate(tables):
            if ti not in (1, 3, 5, 7, 9, 11, 12, 13):
                continue
            for ri, r in enumerate(re.findall(r"(?is)<tr\b[^>]*>(.*?)</tr\s*>", t)):
                cells = [html.unescape(re.sub(r"<[^>]*>", "", c)).strip()
                         for c in re.findall(r"(?is)<t[hd]\b[^>]*>(.*?)</t[hd]\s*>", r)]
                if cells and re.fullmatch(r"[+-]?\d+", cells[0]):
                    rows.append((int(cells[0]), cells[1] if len(cells) > 1 else None, p.page_id, p.fetched_at, ti, ri))
    df = pd.DataFrame(rows, columns=["code", "description", "page_id", "fetched_at", "t", "r"])
    df = df.sort_values(["fetched_at", "page_id", "t", "r"], ascending=[False, False, True, True])
    return df.groupby("code").head(1)


def test_code_table_and_unknown_codes(spark, folder):
    exp = code_table(folder)
    assert_same(exp, weather_jobs.weather_code_table(spark, folder).toPandas(), ["code"], ["description", "page_id"])
    hw = brute.hourly_weather(folder)
    unk = hw[hw.weather_code.notna() & ~hw.weather_code.isin(exp.code)]
    e = unk.groupby("weather_code").agg(readings=("cell_y", "size"),
                                        cells=("cell_y", lambda s: len(set(zip(s, unk.loc[s.index, "cell_x"]))))).reset_index()
    assert_same(e, weather_jobs.unknown_weather_codes(spark, folder).toPandas(), ["weather_code"], ["readings", "cells"])


def test_daily_and_gap_fill(spark, folder):
    hw = brute.hourly_weather(folder).copy()
    hw["local_date"] = pd.to_datetime(hw.hour_utc).dt.tz_localize("UTC").dt.tz_convert(NY).dt.date

    def mode(s):
        s = s.dropna()
        return None if s.empty else sorted(s.value_counts().items(), key=lambda kv: (-kv[1], kv[0]))[0][0]

    exp = hw.groupby(["cell_y", "cell_x", "local_date"]).agg(
        hours=("hour_utc", "size"), min_temperature=("temperature", "min"), max_temperature=("temperature", "max"),
        mean_temperature=("temperature", "mean"), total_precipitation=("precipitation", lambda s: s.sum(min_count=1)),
        wet_hours=("precipitation", lambda s: int((s > 0).sum())), dominant_code=("weather_code", mode)).reset_index()
    assert_same(exp, weather_jobs.weather_daily_by_cell(spark, folder).toPandas(), ["cell_y", "cell_x", "local_date"],
                ["hours", "min_temperature", "max_temperature", "mean_temperature", "total_precipitation",
                 "wet_hours", "dominant_code"])

    out = []
    for (cy, cx), g in hw.groupby(["cell_y", "cell_x"]):
        g = g.set_index("hour_utc").sort_index()
        full = pd.date_range(g.index.min(), g.index.max(), freq="h")
        f = g.reindex(full)
        res = pd.DataFrame({"cell_y": cy, "cell_x": cx, "hour_utc": full})
        filled = f.response_id.isna().values.copy()
        for m in ["temperature", "humidity", "precipitation", "wind_speed", "wind_direction"]:
            s = f[m].astype(float)
            i = s.interpolate(method="time", limit_area="inside")
            filled |= (s.isna() & i.notna()).values
            res[m] = i.values
        code = f.weather_code.astype(float).ffill()
        filled |= (f.weather_code.isna() & code.notna()).values
        res["weather_code"], res["filled"] = code.values, filled
        out.append(res)
    exp = pd.concat(out)
    assert_same(exp, weather_jobs.hourly_weather_gap_fill(spark, folder).toPandas(), ["cell_y", "cell_x", "hour_utc"],
                ["temperature", "humidity", "precipitation", "wind_speed", "wind_direction", "weather_code", "filled"])


def test_request_keys(spark, folder):
    pts = pd.read_parquet(f"{folder}/trajectory_points.parquet").drop_duplicates("point_id")

    def parse(s):
        try:
            return pd.Timestamp(dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S%z")).tz_convert("UTC")
        except (TypeError, ValueError):
            return None

    need = {}
    for p in pts.itertuples():
        b, e = parse(p.begin_text), parse(p.end_text)
        if b is None or e is None or e < b:
            continue
        cy, cx = math.floor(p.latitude * 10), math.floor(p.longitude * 10)
        for h in pd.date_range(b.floor("h"), e.floor("h"), freq="h"):
            need.setdefault((cy, cx, h.tz_convert(NY).date()), set()).add(p.point_id)
    resp = pd.read_parquet(f"{folder}/weather_responses.parquet")
    stored = set()
    for r in resp.itertuples():
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        if r.status_code == 200 and isinstance(body, dict) and isinstance(body.get("hourly"), dict):
            stored.add((math.floor(r.request_lat * 10), math.floor(r.request_lon * 10),
                        dt.date.fromisoformat(r.start_hour[:10])))
    exp = pd.DataFrame([(k[0], k[1], k[2], len(v), k in stored) for k, v in need.items()],
                       columns=["cell_y", "cell_x", "local_date", "points", "stored"])
    assert_same(exp, weather_jobs.weather_request_keys(spark, folder).toPandas(), ["cell_y", "cell_x", "local_date"],
                ["points", "stored"])


def test_stream_results_equal_batch(spark, folder):
    d = brute.decode_all(folder)
    e = d[(d.topic == "emergency_data") & d.timestamp.notna() & d.type.notna() & (d.type != "None")].copy()
    e["window_start"] = e.timestamp.dt.floor("10min")
    exp = e.groupby(["window_start", "type"]).agg(records=("type", "size"), incidents=("incidentId", "nunique")).reset_index()
    assert_same(exp, stream_jobs.stream_incident_windows(spark, folder).toPandas(), ["window_start", "type"],
                ["records", "incidents"])
    v = d[(d.topic == "vehicle_data") & d.deviceId.notna() & d.timestamp.notna()]
    w = d[(d.topic == "weather_data") & d.deviceId.notna() & d.timestamp.notna()]
    pairs = v.merge(w, on=["deviceId", "timestamp"], suffixes=("_v", "_w"))
    got = stream_jobs.stream_vehicle_weather_join(spark, folder).toPandas()
    assert len(got) == len(pairs)
    key = ["vehicle_id", "weather_id"]
    exp = pairs.rename(columns={"id_v": "vehicle_id", "id_w": "weather_id", "speed_v": "speed",
                                "temperature_w": "temperature"})
    e2 = exp[exp.vehicle_id.notna() & exp.weather_id.notna()].drop_duplicates(key)
    g2 = got[got.vehicle_id.notna() & got.weather_id.notna()].drop_duplicates(key)
    assert_same(e2[key + ["speed", "temperature"]], g2[key + ["speed", "temperature"]], key, ["speed", "temperature"])


def test_landing_laws(spark, folder):
    m = pd.read_parquet(f"{folder}/feed_messages.parquet")
    per_topic = m.topic.value_counts()
    landed = {r.feed: r.landed_rows for r in stream_jobs.ingest_feeds(spark, folder).collect()}
    assert landed == {t: int(per_topic.get(t, 0)) for t in landed}
    parts = stream_jobs.partition_landed_by_date(spark, folder).toPandas().groupby("feed").rows.sum().to_dict()
    assert parts == landed
    d = brute.decode_all(folder)
    wh = {r.feed: (r.warehouse_rows, r.skipped_rows) for r in stream_jobs.load_warehouse(spark, folder).collect()}
    exp = {t: (int(g.id.dropna().nunique()), int(g.id.isna().sum())) for t, g in d.groupby("topic")}
    assert wh == exp
    cols = stream_jobs.register_landed_tables(spark, folder).toPandas()
    assert len(cols) == 41 and set(cols.table_name) == set(landed)
    assert set(cols[cols.column_name == "timestamp"].data_type) == {"timestamp"}
    assert cols[(cols.table_name == "vehicle_data") & (cols.column_name == "year")].data_type.item() == "int"
