"""Timeline to trajectory on small hand-made timelines, and against reference SQL."""

from __future__ import annotations

import datetime as dt

import duckdb
import pandas as pd
import pytest
from pyspark.sql import Row

from wayline.operators import trajectory as tj
from wayline.plans import reference_sql
from wayline.schemas import TIMELINE
from wayline.sources.tables import table_path

BASE = dt.datetime(2024, 1, 1, 0, 0, 0)


def timeline(spark, rows):
    full = []
    for r in rows:
        d = {f: None for f in TIMELINE.fieldNames()}
        d.update(r)
        full.append(Row(**d))
    return spark.createDataFrame(full, TIMELINE)


def iso(seconds: float) -> str:
    t = BASE + dt.timedelta(seconds=seconds)
    return t.strftime("%Y-%m-%dT%H:%M:%S") + (f".{t.microsecond // 1000:03d}" if t.microsecond else "") + "Z"


def secs(ts: dt.datetime) -> float:
    return (ts - BASE).total_seconds()


def path(seg, coords, begin, end, device="d1", activity="Driving"):
    return dict(segment_id=seg, device_id=device, activity=activity, begin_text=iso(begin),
                end_text=iso(end), longitude=None, coords=coords)


def stay(seg, begin, end, lon=1.0, lat=2.0, device="d1"):
    return dict(segment_id=seg, device_id=device, activity="Home", begin_text=iso(begin),
                end_text=iso(end), longitude=lon, latitude=lat)


def build(spark, rows):
    return tj.trajectory_from_timeline(timeline(spark, rows)).orderBy("segment_id", "point_idx").collect()


def test_path_text_variants_give_the_same_points(spark):
    for text in ["1,2,0 3,4,0", "1, 2, 0 3, 4, 0", "1,2 3,4", "  1,2,0   3,4,0  "]:
        out = build(spark, [path(1, text, 0, 10)])
        assert [(r.lon, r.lat) for r in out] == [(1.0, 2.0), (3.0, 4.0)], text


@pytest.mark.parametrize("text", [None, "", "   ", "a,b,0", "1,2,0 x", "1,2,3,4"])
def test_unusable_paths_are_rejected(spark, text):
    parsed = tj.parse_timeline(timeline(spark, [path(1, text, 0, 10)]))
    assert [r.reason for r in tj.timeline_rejects(parsed).collect()] == ["bad_path"]
    assert tj.trajectory_from_parsed(parsed).count() == 0


def test_boundaries_divide_first_and_truncate_to_nanoseconds(spark):
    # 0 to 7 s in six points: step 1.166666666 s; the midpoint 3.499999998 s rounds down.
    out = build(spark, [path(1, " ".join(f"{i},0" for i in range(6)), 0, 7)])
    assert [secs(r.begin_ts) for r in out] + [secs(out[-1].end_ts)] == [0, 1, 2, 3, 5, 6, 7]


def test_one_point_covers_the_interval(spark):
    out = build(spark, [path(1, "5,6,0", 0, 9)])
    assert [(secs(r.begin_ts), secs(r.end_ts)) for r in out] == [(0, 9)]


@pytest.mark.parametrize("end,expected", [(5, [0, 2, 5]), (7, [0, 4, 7])])
def test_ties_round_to_even(spark, end, expected):
    out = build(spark, [path(1, "1,1 2,2", 0, end)])
    assert [secs(r.begin_ts) for r in out] + [secs(out[-1].end_ts)] == expected


def test_equal_begins_order_by_segment(spark):
    out = build(spark, [stay(2, 0, 10), stay(1, 0, 10)])
    by_seg = {r.segment_id: r.seq for r in out}
    assert by_seg == {1: 1, 2: 2}


def test_path_coordinates_round_half_up_stays_unchanged(spark):
    out = build(spark, [path(1, "10.1234565,20.0000005", 0, 5), stay(2, 5, 6, lon=10.1234565, lat=1.5)])
    assert (out[0].lon, out[0].lat) == (10.123457, 20.000001)
    assert out[1].lon == 10.1234565


def test_reject_reasons_and_law(spark):
    # Rows made up for the test: an empty time, an end before its begin, a path
    # without coordinates and a stay with a NaN longitude.
    rows = [
        stay(1, 0, 10),
        dict(segment_id=2, device_id="d1", begin_text="", end_text=iso(3), longitude=1.0),
        stay(3, 10, 5),
        path(4, None, 0, 1),
        dict(segment_id=5, device_id="d1", begin_text=iso(0), end_text=iso(1), longitude=float("nan")),
        stay(1, 0, 10),
    ]
    parsed = tj.parse_timeline(timeline(spark, rows))
    rej = {r.segment_id: r.reason for r in tj.timeline_rejects(parsed).collect()}
    assert rej == {2: "bad_time", 3: "end_before_begin", 4: "bad_path", 5: "bad_path"}
    kept = {r.segment_id for r in tj.trajectory_from_parsed(parsed).collect()}
    assert kept == {1}


def test_first_begin_override(spark):
    # Timeline rows made up for the test; "garbage" is a deliberately unparsable time.
    rows = [
        dict(segment_id=1, device_id="d1", begin_text="2024-01-01T03:04:05.678Z"),
        dict(segment_id=2, device_id="d1", begin_text="2024-01-01T05:00:00Z"),
        dict(segment_id=3, device_id="d2", begin_text="garbage"),
        dict(segment_id=4, device_id="d2", begin_text="2024-01-02T01:00:00-05:00"),
    ]
    out = {r.segment_id: r for r in tj.first_begin_override(timeline(spark, rows), "08:00:00").collect()}
    assert out[1].begin_text == "2024-01-01T08:00:00.678Z" and out[1].overridden
    assert out[2].begin_text == "2024-01-01T05:00:00Z" and not out[2].overridden
    assert out[3].begin_ts is None and not out[3].overridden
    assert out[4].begin_text == "2024-01-02T08:00:00-05:00"


def test_sequence_spans_time_buckets(spark):
    # Rows over three days with one-hour buckets must number exactly like one window.
    rows = [stay(i, i * 3000, i * 3000 + 10, device="d1" if i % 3 else "d2") for i in range(1, 80)]
    parsed = tj.parse_timeline(timeline(spark, rows))
    out = tj.trajectory_from_parsed(parsed, bucket_nanos=3600 * 10**9).collect()
    for dev in ("d1", "d2"):
        seqs = [r.seq for r in sorted((r for r in out if r.device_id == dev), key=lambda r: r.segment_id)]
        assert seqs == list(range(1, len(seqs) + 1))


@pytest.mark.parametrize("folder", ["smoke_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    con.sql(f"CREATE VIEW timeline AS SELECT * FROM '{table_path(d, 'timeline')}'")
    exp = con.sql(reference_sql.BUILD_TRAJECTORY).df().sort_values(["segment_id", "point_idx"])
    got = tj.trajectory_from_timeline(
        spark.read.schema(TIMELINE).parquet(table_path(d, "timeline"))
    ).toPandas().sort_values(["segment_id", "point_idx"])
    exp, got = exp.reset_index(drop=True), got.reset_index(drop=True)
    assert len(exp) == len(got) > 0
    for c in ["device_id", "seq", "kind", "activity", "lon", "lat"]:
        pd.testing.assert_series_equal(exp[c], got[c], check_dtype=False, check_names=False)
    for c in ["begin_ts", "end_ts"]:
        assert (pd.to_datetime(exp[c], utc=True).values == pd.to_datetime(got[c]).dt.tz_localize("UTC").values).all()
