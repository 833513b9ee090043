"""Upkeep of landed feeds: merged files, erased devices, and ingests that go on afterwards."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest

from wayline.plans.stream_jobs import landed
from wayline.plans.upkeep_jobs import compact_feeds, erase_from_feeds
from wayline.schemas import FEEDS, MESSAGES
from wayline.session import run_folder
from wayline.streaming import landed_files
from wayline.streaming.ingest import IngestLayout, MessageSource, run_feed_ingest, running_feed_ingest

FEED = ("gps_data",)


class Arrivals:
    """A message folder to which made-up GPS records are added."""

    def __init__(self, spark):
        self.spark, self.folder, self.number = spark, f"{run_folder(spark, 'messages')}/source", 0
        self.source = MessageSource(path=f"{self.folder}/*")

    def add(self, devices):
        values = [json.dumps({"id": f"{self.number}-{k}", "deviceId": d, "speed": 1.0}) if d != "?" else "no json" for k, d in enumerate(devices)]
        rows = [(None, v.encode(), "gps_data", 0, self.number * 100 + k, dt.datetime(2024, 3, 4), 0) for k, v in enumerate(values)]
        self.spark.createDataFrame(rows, MESSAGES).coalesce(1).write.parquet(f"{self.folder}/{self.number}")
        self.number += 1


def _rows(spark, layout):
    return Counter(landed(spark, layout.output("gps_data"), "gps_data").collect())


def _land(spark, arrivals, layout, batches):
    for devices in batches:
        arrivals.add(devices)
        run_feed_ingest(spark, arrivals.source, layout, feeds=FEED)


def test_merged_files_hold_the_same_rows_and_the_ingest_goes_on(spark):
    arrivals, layout = Arrivals(spark), IngestLayout.fresh(spark, "test")
    # More batches than the sink keeps in single log files.
    _land(spark, arrivals, layout, [["a", "b", "?"]] * 12)
    before = _rows(spark, layout)
    report = compact_feeds(spark, layout, FEED).first()
    assert tuple(report) == ("gps_data", 36, 36, 12, 1) and _rows(spark, layout) == before
    files = layout.files(spark, "gps_data")
    names = set(files.listed())
    compact_feeds(spark, layout, FEED)
    assert set(files.listed()) == names and files.unlisted() == []
    _land(spark, arrivals, layout, [["c"]] * 9)
    after = _rows(spark, layout)
    assert after.total() == 45 and after & before == before


@pytest.mark.parametrize("steps", [0, 1, 2, 3, 4])
def test_a_run_that_breaks_off_leaves_every_row_readable_once(spark, monkeypatch, steps):
    arrivals, layout = Arrivals(spark), IngestLayout.fresh(spark, "test")
    _land(spark, arrivals, layout, [["a"], ["b"], ["c"], ["a"]])
    before, rename, done = _rows(spark, layout), landed_files.LandedFiles._rename, []

    def breaks(self, old, new):
        if len(done) == steps:
            raise KeyboardInterrupt
        done.append(new)
        rename(self, old, new)

    with monkeypatch.context() as patch:
        patch.setattr(landed_files.LandedFiles, "_rename", breaks)
        if steps < 4:
            with pytest.raises(KeyboardInterrupt):
                compact_feeds(spark, layout, FEED)
        else:
            compact_feeds(spark, layout, FEED)
    assert _rows(spark, layout) == before
    _land(spark, arrivals, layout, [["d"]])
    assert _rows(spark, layout).total() == before.total() + 1
    assert compact_feeds(spark, layout, FEED).first().rows_after == 5


def test_erased_devices_are_in_no_file(spark):
    arrivals, layout = Arrivals(spark), IngestLayout.fresh(spark, "test")
    _land(spark, arrivals, layout, [["a", "b", "?"], ["A", "a ", None], ["b", "b"], ["a"]])
    before = _rows(spark, layout)
    untouched = {n for n, e in layout.files(spark, "gps_data").listed().items()
                 if spark.read.parquet(e["path"]).filter("deviceId in ('a')").isEmpty()}
    listed = spark.createDataFrame([("a",), ("a",), (None,), ("unseen",)], "deviceId string")
    assert tuple(erase_from_feeds(spark, layout, listed, FEED).first()) == ("gps_data", 2, 7, 1)
    run_feed_ingest(spark, arrivals.source, layout, feeds=FEED)
    assert _rows(spark, layout) == Counter({r: n for r, n in before.items() if r.deviceId != "a"})
    assert untouched < set(layout.files(spark, "gps_data").listed())
    folder = layout.output("gps_data")
    everything = spark.read.option("recursiveFileLookup", "true").parquet(*[os.path.join(folder, n) for n in os.listdir(folder) if n.endswith(".parquet")])
    assert everything.filter("deviceId = 'a'").isEmpty() and everything.count() == 7
    assert tuple(erase_from_feeds(spark, layout, listed, FEED).first()) == ("gps_data", 0, 7, 0)


def test_files_of_another_run_are_left_for_the_caller(spark):
    arrivals, layout = Arrivals(spark), IngestLayout.fresh(spark, "test")
    _land(spark, arrivals, layout, [["a", "b"], ["a"]])
    found = IngestLayout(layout.root)
    erase_from_feeds(spark, found, spark.createDataFrame([("a",)], "deviceId string"), FEED)
    assert _rows(spark, layout).total() == 1 and len(found.files(spark, "gps_data").unlisted()) == 2


def test_running_ingests_land_what_arrives_and_can_go_on(spark):
    arrivals, layout = Arrivals(spark), IngestLayout.fresh(spark, "test")
    with running_feed_ingest(spark, arrivals.source, layout, "100 milliseconds") as ingest:
        assert all(q.isActive for q in ingest.queries.values()) and len(ingest.queries) == len(FEEDS)
        for devices in (["a"], ["b", "?"], ["c"]):
            arrivals.add(devices)
            ingest.wait_until_landed()
        assert _rows(spark, layout).total() == 4
    assert ingest.batches() == {f: 3 if f == "gps_data" else 0 for f in FEEDS}
    assert not spark.streams.active
    _land(spark, arrivals, layout, [["d"]])
    assert _rows(spark, layout).total() == 5


def test_a_failed_ingest_stops_the_others(spark):
    arrivals, layout = Arrivals(spark), IngestLayout.fresh(spark, "test")
    arrivals.add(["a"])
    with pytest.raises(Exception):
        with running_feed_ingest(spark, arrivals.source, layout) as ingest:
            ingest.wait_until_landed()
            folder = os.path.join(arrivals.folder, "broken")
            os.makedirs(folder)
            with open(os.path.join(folder, "part-0.parquet"), "wb") as out:
                out.write(b"deliberately not a Parquet file")
            ingest.wait_until_landed()
    assert not spark.streams.active and _rows(spark, layout).total() == 1
