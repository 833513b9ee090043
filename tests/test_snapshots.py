"""The picture archive against plain Python, and its reruns."""

from __future__ import annotations

import base64
import hashlib
import re

import pytest
from pyspark.sql import functions as F

from wayline.plans import feed_jobs, snapshot_jobs
from wayline.sources.messages import decode_feed


def _bytes(text):
    return base64.b64decode(text) if re.fullmatch(r"(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?", text) and text else None


def test_only_padded_base64_is_read(spark):
    texts = ["", "QQ==", "QR==", "QUI=", "QUJD", "QUJDR", "QUJD\n", " QUJD", "Q===", "====", "QQ=Q", "QQ-_", "QQ==QQ==", "QUJD" * 50_000, "é+/="]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string").select("k", snapshot_jobs.picture_bytes(F.col("t")).alias("b")).collect()
    assert {r.k: r.b and bytes(r.b) for r in rows} == {k: _bytes(t) for k, t in enumerate(texts)}


@pytest.mark.parametrize("folder", ["smoke_dir", "odd_dir"])
def test_archive_holds_each_picture_once(spark, request, folder, tmp_path):
    messages = feed_jobs.messages_table(spark, request.getfixturevalue(folder))
    records = decode_feed(messages, "traffic_data", with_meta=True).filter("snapshot is not null")
    # A few snapshots that can't be read are made up for the test.
    records = records.withColumn("snapshot", F.when(F.col("offset") % 7 == 0, "not base64").otherwise(F.col("snapshot"))).checkpoint()
    first = snapshot_jobs.archive_snapshots(spark, records.filter("offset % 2 = 0"), str(tmp_path))
    some = first["index"].count()
    tables = snapshot_jobs.archive_snapshots(spark, records, str(tmp_path))
    want, unread = {}, 0
    for r in records.collect():
        data = _bytes(r.snapshot)
        unread += data is None
        if data is not None:
            want.setdefault(hashlib.sha256(data).hexdigest(), []).append((len(data), r.cameraId, r.timestamp))
    stored = tables["pictures"].collect()
    assert sorted(r.picture_id for r in stored) == sorted(want)
    assert all(hashlib.sha256(r.picture).hexdigest() == r.picture_id for r in stored)
    got = {r.picture_id: r for r in snapshot_jobs.picture_summary(tables["index"]).collect()}
    for picture, sent in want.items():
        times = [t for _, _, t in sent if t is not None]
        assert tuple(got[picture])[1:] == (
            sent[0][0], len(sent), len({c for _, c, _ in sent if c is not None}), min(times, default=None), max(times, default=None))
    counts = {name: t.count() for name, t in tables.items()}
    assert counts["quarantine"] == unread and counts["index"] + unread == records.count() and some < counts["index"]
    again = snapshot_jobs.archive_snapshots(spark, records, str(tmp_path))
    assert {name: t.count() for name, t in again.items()} == counts
