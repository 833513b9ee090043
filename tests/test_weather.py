"""Weather flattening, the code dimension and point summaries on hand-made inputs."""

from __future__ import annotations

import datetime as dt
import json
from wayline.schemas import CODE_PAGES, WEATHER_RESPONSES
from wayline.sources import weather as ws


def response(rid, lat, lon, day, times, temps, codes, requested, status=200, body=None):
    n = len(times)
    hourly = {
        "time": times, "temperature_2m": temps, "relative_humidity_2m": [50.0] * n,
        "precipitation": [0.0] * n, "weather_code": codes, "wind_speed_10m": [1.0] * n,
        "wind_direction_10m": [10.0] * n,
    }
    text = body if body is not None else json.dumps({"latitude": lat, "hourly": hourly})
    return (rid, lat, lon, f"{day}T00:00", f"{day}T23:00", "America/New_York", requested, status, text)


def test_hourly_weather_latest_fetch_wins_and_local_hours_become_instants(spark):
    # Responses made up for the test; the last one is a deliberately truncated body.
    t0 = dt.datetime(2024, 3, 11, 0, 0)
    rows = [
        response(1, 35.15, -79.85, "2024-03-10", ["2024-03-10T01:00", "2024-03-10T03:00"], [1.0, None], [3, 61], t0),
        response(2, 35.15, -79.85, "2024-03-10", ["2024-03-10T03:00"], [9.0], [2], t0 + dt.timedelta(hours=1)),
        response(3, 35.15, -79.85, "2024-03-10", ["2024-03-10T04:00"], [5.0], [1], t0, status=400),
        response(4, 35.15, -79.85, "2024-03-10", [], [], [], t0, body='{"hourly": {"time": ["2024-03-10T05:0'),
    ]
    df = spark.createDataFrame(rows, WEATHER_RESPONSES)
    out = {r.hour_utc: r for r in ws.hourly_weather(df).collect()}
    # 01:00 EST is 06:00 UTC; 03:00 EDT (after the switch) is 07:00 UTC.
    assert sorted(out) == [dt.datetime(2024, 3, 10, 6), dt.datetime(2024, 3, 10, 7)]
    assert out[dt.datetime(2024, 3, 10, 7)].temperature == 9.0
    assert out[dt.datetime(2024, 3, 10, 7)].response_id == 2
    assert out[dt.datetime(2024, 3, 10, 6)].cell_y == 351 and out[dt.datetime(2024, 3, 10, 6)].cell_x == -799


# A code page made up for the test.
PAGE = """<html><body>
<table><tr><td>1</td><td>note</td></tr></table>
<table><tr><th>Code</th><th>Description</th></tr>
<tr><td> 00
</td><td>clear &amp; calm</td><td>x</td></tr><tr><td>03</td><td>overcast</td></tr></table>
</body></html>"""


def test_code_table_from_pages_latest_page_wins(spark):
    newer = PAGE.replace("overcast", "overcast (revised)")
    pages = spark.createDataFrame(
        [(1, "u1", dt.datetime(2024, 1, 1), PAGE), (2, "u2", dt.datetime(2024, 2, 1), newer),
         (3, "u3", dt.datetime(2024, 3, 1), "<html><h1>503</h1></html>")],
        CODE_PAGES,
    )
    codes = {r.code: (r.description, r.page_id) for r in ws.weather_code_table(pages, indexes=(1,)).collect()}
    assert codes == {0: ("clear & calm", 2), 3: ("overcast (revised)", 2)}
    rows = ws.html_table_rows(pages.select("page_id", "html")).filter("page_id = 1").orderBy("table_idx", "row_idx").collect()
    assert [r.cells for r in rows] == [["1", "note"], ["Code", "Description"], ["00", "clear & calm", "x"], ["03", "overcast"]]


def _points(spark, rows):
    return spark.createDataFrame(rows, "point_id long, device_id string, cell_y int, cell_x int, begin_ts timestamp, end_ts timestamp")


def _hourly(spark, rows):
    return spark.createDataFrame(
        rows, "cell_y int, cell_x int, hour_utc timestamp, temperature double, humidity double, "
              "precipitation double, weather_code int, wind_speed double, wind_direction double, response_id long")
