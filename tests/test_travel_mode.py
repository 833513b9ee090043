"""The travel-mode model must beat the majority label on held-out paths."""

from __future__ import annotations

from wayline.plans import place_jobs


def test_held_out_accuracy(spark, small_dir):
    pred = place_jobs.travel_mode_classifier(spark, small_dir).toPandas()
    assert len(pred) > 20
    acc = (pred["label"] == pred["predicted"]).mean()
    majority = pred["label"].value_counts(normalize=True).iloc[0]
    assert acc >= 0.75 and acc >= majority + 0.10, (acc, majority)
