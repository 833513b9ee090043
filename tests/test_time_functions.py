"""Time parsing and rounding: exact, half-even, independent of the session zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wayline.functions import times as T

UTC = dt.timezone.utc


def _one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_iso_instants(spark):
    col = F.col("s")
    p = T.parse_iso_instant(col)
    assert _one(spark, p, "2024-03-04T11:38:38.315Z") == dt.datetime(2024, 3, 4, 11, 38, 38, 315000)
    assert _one(spark, p, "2024-03-04T08:33:30.803-05:00") == dt.datetime(2024, 3, 4, 13, 33, 30, 803000)
    assert _one(spark, p, "2024-03-04T11:38:38Z") == dt.datetime(2024, 3, 4, 11, 38, 38)
    for bad in ["", "2024-02-30T10:00:00Z", "yesterday", "2024-03-04 11:38:38Z", "2024-03-04T11:38:38", None]:
        assert _one(spark, p, bad) is None, bad


def test_half_even_rounding_from_nanoseconds(spark):
    r = T.nanos_to_second_half_even(F.col("n"))
    cases = {7_499_999_999: 7, 7_500_000_000: 8, 8_500_000_000: 8, 3_499_999_998: 3, 500_000_000: 0}
    for ns, sec in cases.items():
        got = _one(spark, r, ns, "n long")
        assert got == dt.datetime(1970, 1, 1) + dt.timedelta(seconds=sec), ns


def test_local_time_is_independent_of_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        inst = T.parse_iso_instant(F.lit("2024-03-10T07:30:00Z"))
        row = spark.range(1).select(
            T.format_local(inst).alias("wall"),
            T.local_date(T.parse_iso_instant(F.lit("2024-03-10T03:30:00Z"))).alias("d"),
            F.unix_micros(T.parse_zoned_wall_clock(F.lit("2024-03-10 03:30:00"))).alias("back"),
            F.unix_micros(T.floor_utc_hour(inst)).alias("hour"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["wall"] == "2024-03-10 03:30:00"
    assert row["d"] == dt.date(2024, 3, 9)
    assert row["back"] == int(dt.datetime(2024, 3, 10, 7, 30, tzinfo=UTC).timestamp()) * 1_000_000
    assert row["hour"] == int(dt.datetime(2024, 3, 10, 7, 0, tzinfo=UTC).timestamp()) * 1_000_000


def test_ambiguous_autumn_hour_resolves_to_earlier_instant(spark):
    got = _one(spark, F.unix_micros(T.parse_zoned_wall_clock(F.col("s"))), "2024-11-03 01:30:00")
    assert got == int(dt.datetime(2024, 11, 3, 5, 30, tzinfo=UTC).timestamp()) * 1_000_000
