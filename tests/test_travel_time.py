"""Travel times predicted for held-out paths."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wayline.operators.travel_time import journey_examples, predict_seconds
from wayline.operators.trajectory import parse_timeline
from wayline.plans.place_jobs import travel_time_model
from wayline.sources.tables import read_table


def test_held_out_errors_are_small(spark, small_dir):
    got = travel_time_model(spark, small_dir).toPandas()
    known = journey_examples(parse_timeline(read_table(spark, small_dir, "timeline"))).filter("segment_id % 5 <> 0").toPandas()
    error = lambda guess: ((guess - got.actual_seconds).abs() / got.actual_seconds).median()
    assert len(got) >= 50 and (got.predicted_seconds > 0).all() and not got.segment_id.duplicated().any()
    assert error(got.predicted_seconds) <= min(0.3, 0.7 * error(known.actual_seconds.median()))


@pytest.mark.parametrize("learn", [True, False])
def test_missing_details_still_give_a_time(spark, learn):
    rows = [(k, "d", a, 1000.0 * (k + 1), "2024-03-04T10:00:00Z", f"2024-03-04T1{1 + k % 3}:00:00Z", None, None, c)
            for k, (a, c) in enumerate([("Driving ", "1,2 1.1,2.1"), (None, None), ("", "garbage"), ("driving", "1,2"), (" unseen", "1,2"), ("x", "")])]
    timeline = spark.createDataFrame(rows, "segment_id long, device_id string, activity string, distance double, begin_text string,"
                                           "end_text string, longitude double, latitude double, coords string")
    got = predict_seconds(journey_examples(parse_timeline(timeline)), F.col("segment_id") >= (1 if learn else 0)).collect()
    assert len(got) == 6 - learn and all(r.predicted_seconds > 0 for r in got)
