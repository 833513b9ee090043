"""The timeline export read from real CSV files with quoted text."""

from __future__ import annotations

import csv
import os
import tempfile

from pyspark.sql import functions as F

from wayline.operators.trajectory import interval_split

# Made-up records: (activity, distance, begin, end, longitude, latitude, coords, description).
RECORDS = [
    ("Driving, fast", 12.5, "2024-03-04T10:00:00.000Z", "x", None, None, "1.5,2.5,0 1.6,2.6", 'said "no", twice'),
    ("  Walking ", None, "", None, -73.98765432101234, 40.5, None, "two\nlines"),
    ("a\r\nb", 1e-7, "b", "e", 0.0, -9.5, "c\n d", "Żółć ß"),
    ('"', None, None, None, None, None, None, None),
    ("same", 1.0, "b", "e", None, None, None, "one"),
    ("same", 1.0, "b", "e", None, None, None, "one"),
    ("same", 1.0, "b", "e", None, None, None, "other"),
]


def test_long_intervals_are_split_in_whole_nanoseconds(spark):
    begin, end = 1_700_000_000_123_456_000, 1_700_000_000_123_456_000 + 463 * 86_400 * 10**9 + 999_999_000
    rows = spark.range(7).select(*interval_split(F.lit(begin), F.lit(end), F.lit(7), F.col("id"))).collect()
    step = (end - begin) // 7
    assert [tuple(r) for r in rows] == [(begin + k * step, end if k == 6 else begin + (k + 1) * step) for k in range(7)]
