"""Stay clustering against brute-force union-find on small hand-made stays."""

from __future__ import annotations

import math
import random

from wayline.functions.geo import EARTH_RADIUS_M
from wayline.operators.places import cluster_stays


def _hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(h)))


def _brute(stays, radius):
    parent = {s[0]: s[0] for s in stays}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(stays):
        for b in stays[i + 1:]:
            if a[1] == b[1] and _hav((a[3], a[2]), (b[3], b[2])) <= radius:
                ra, rb = find(a[0]), find(b[0])
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for s in stays:
        groups.setdefault(find(s[0]), []).append(s[0])
    return {seg: min(g) for g in groups.values() for seg in g}


def test_clusters_equal_union_find(spark):
    # Stays made up for the test around a few centres, one chain and the equator.
    rnd = random.Random(5)
    stays = []
    seg = 1
    for dev in ("a", "b"):
        for centre in [(35.0, -79.0), (35.0005, -79.0003), (35.01, -79.01), (-0.0003, 0.0002)]:
            for _ in range(12):
                stays.append((seg, dev, centre[1] + rnd.uniform(-0.0008, 0.0008), centre[0] + rnd.uniform(-0.0008, 0.0008)))
                seg += 1
    # A chain of stays 90 m apart links its ends through the middle.
    for k in range(5):
        stays.append((seg, "c", -79.5 + k * 90 / (111_195 * math.cos(math.radians(35.2))), 35.2))
        seg += 1
    df = spark.createDataFrame(stays, "segment_id long, device_id string, longitude double, latitude double")
    got = {r.segment_id: r.place_id for r in cluster_stays(df, 100.0).collect()}
    assert got == _brute(stays, 100.0)


def test_long_chain_is_one_place_and_longitude_wraps(spark):
    # Made up for the test: 600 stays 90 m apart, and two stays on either side of 180 degrees.
    step = 90 / 111_195
    stays = [(k, "a", 10.0, 20.0 + k * step) for k in range(600)] + [(900, "b", 179.9999, 1.0), (901, "b", -179.9999, 1.0)]
    df = spark.createDataFrame(stays, "segment_id long, device_id string, longitude double, latitude double")
    got = {r.segment_id: r.place_id for r in cluster_stays(df, 100.0).collect()}
    assert {got[k] for k in range(600)} == {0}
    assert got[901] == 900
