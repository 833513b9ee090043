"""As many positions stay as possible, and all that stay can be reached from each other."""

from __future__ import annotations

import math

import numpy as np
import pytest

from wayline.operators.outliers import reachable_positions
from wayline.plans import feed_jobs, stream_jobs


def _agree(p, q, speed=70.0):
    """Whether one can get from p to q, each (seconds, latitude, longitude), in the time between."""
    (s, a, b), (t, c, d) = p, q
    a, b, c, d = map(math.radians, (a, b, c, d))
    h = math.sin((a - c) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((b - d) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(min(1, math.sqrt(h))) <= speed * abs(t - s) + 1e-6


def _most(points):
    """Size of the largest set of points that agree in pairs, by trying all sets."""
    best = 0
    for chosen in range(1 << len(points)):
        some = [p for k, p in enumerate(points) if chosen >> k & 1]
        if len(some) > best and all(abs(p[1]) <= 90 and abs(p[2]) <= 180 for p in some):
            if all(_agree(p, q) for k, p in enumerate(some) for q in some[:k]):
                best = len(some)
    return best


@pytest.mark.parametrize("seed", range(25))
def test_no_other_choice_keeps_more(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(1, 11))
    seconds = np.cumsum(rng.integers(1, 60, n)).astype(float)
    lat = 40 + rng.normal(size=n) * rng.choice([0.001, 0.01, 0.05])
    lon = 179.99 + rng.normal(size=n) * 0.005 if seed % 4 == 0 else -74 + rng.normal(size=n) * 0.02
    lat[rng.random(n) < 0.1] = 95
    points = list(zip(seconds, lat, lon))
    kept = [p for p, stays in zip(points, reachable_positions(seconds, lat, lon, 70.0)) if stays]
    assert all(_agree(p, q) for k, p in enumerate(kept) for q in kept[:k]) and len(kept) == _most(points)


def test_a_long_line_with_jumps():
    n = 20_000
    seconds, lat, lon = np.arange(n, dtype=float), 40 + np.arange(n) * 1e-4, np.full(n, -74.0)
    jumps = np.arange(n) % 10 == 3
    lat[jumps] += 1
    assert np.array_equal(reachable_positions(seconds, lat, lon, 70.0), ~jumps)
    assert not len(reachable_positions(seconds[:0], lat[:0], lon[:0], 70.0))


@pytest.mark.parametrize("folder", ["smoke_dir", "odd_dir"])
def test_every_position_is_judged(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = feed_jobs.position_outlier_removal(spark, data_dir).collect()
    route = stream_jobs.route_metrics(spark, data_dir).filter("lat is not null and lon is not null")
    assert sorted((str(r.device_id), r.event_ts) for r in rows) == sorted((str(r.device_id), r.event_ts) for r in route.collect())
    lines = {}
    for r in rows:
        lines.setdefault((r.device_id, r.local_date), []).append(r)
    for line in lines.values():
        kept = [(r.event_ts.timestamp(), r.lat, r.lon) for r in line if r.kept]
        assert {(r.line_positions, r.line_kept) for r in line} == {(len(line), len(kept))}
        assert all(_agree(p, q) for p, q in zip(sorted(kept), sorted(kept)[1:]))
