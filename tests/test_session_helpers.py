"""Session helpers: spreading small scans."""

from __future__ import annotations

from wayline.session import spread


def test_spread_only_when_the_scan_has_fewer_splits_than_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    one = spark.range(100).coalesce(1)
    assert spread(one).rdd.getNumPartitions() == cores
    many = spark.range(100).repartition(cores * 2)
    assert spread(many).rdd.getNumPartitions() == cores * 2

