"""Merge laws: order and batching do not change the incident table; registry merges
replace listed devices and keep the others."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from wayline.plans import feed_jobs
from wayline.sources.tables import read_table
from wayline.sources.versioned import VersionedTable


def _table(spark, root):
    return VersionedTable(spark, root).read().toPandas().sort_values("incident_id").reset_index(drop=True)


def test_incident_merge_ignores_order_batches_and_replays(spark, smoke_dir):
    e = feed_jobs.decoded_feed(spark, smoke_dir, "emergency_data")
    one = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    feed_jobs.merge_incidents(spark, one, e)
    split = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    odd, even = e.filter(F.col("offset") % 2 == 1), e.filter(F.col("offset") % 2 == 0)
    for batch in (odd, even, odd):
        feed_jobs.merge_incidents(spark, split, batch)
    a, b = _table(spark, f"{one}/incidents"), _table(spark, f"{split}/incidents")
    pd.testing.assert_frame_equal(a, b[a.columns])


def test_registry_merge_replaces_listed_devices_only(spark, smoke_dir):
    root = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "dim")
    devices = read_table(spark, smoke_dir, "devices")
    feed_jobs.merge_registry(spark, root, devices)
    first = VersionedTable(spark, root).read().toPandas().set_index("device_id")
    some = devices.orderBy("device_id").limit(3).withColumn("make", F.lit("  Newmake "))
    feed_jobs.merge_registry(spark, root, some)
    after = VersionedTable(spark, root).read().toPandas().set_index("device_id")
    changed = set(r.device_id for r in some.select("device_id").collect())
    assert set(after.index) == set(first.index)
    assert (after.loc[sorted(changed), "make"] == "Newmake").all()
    rest = sorted(set(first.index) - changed)
    pd.testing.assert_frame_equal(after.loc[rest].sort_index(), first.loc[rest].sort_index())
