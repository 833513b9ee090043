"""Fields that messages carry, with their JSON types, on values made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from wayline.operators.field_profile import field_profile, field_types
from wayline.schemas import MESSAGES


@pytest.mark.parametrize("value, want", [
    (b'{"a": 1, "b": -2.5e3, "c": true, "d": null, "e": {"x": 1}, "f": [{}], "g": "1"}',
     {("a", "number"), ("b", "number"), ("c", "boolean"), ("d", "null"), ("e", "object"), ("f", "array"), ("g", "string")}),
    (b'{"a": 1, "a": 2, "a": "x", "\\u0041 ": 0, "a ": 0}', {("a", "number"), ("a", "string"), ("A ", "number"), ("a ", "number")}),
    (b'{"": 1, "\\ud83d\\ude00": 2, "\\ud800": 3}', {("", "number"), ("\U0001f600", "number"), ("�", "number")}),
    (b'{"n": ' + b"9" * 5000 + b"}", {("n", "number")}),
    (b' \r\n\t{"a": 1} ', {("a", "number")}),
    (b"{}", set()), (b"", set()), (None, set()), (b"[]", set()), (b'[{"a": 1}]', set()), (b'"{}"', set()), (b"null", set()),
    (b'{"a": 1} x', set()), (b'{"a": 1}{"b": 1}', set()), (b'{"a": NaN}', set()), (b'{"a": 01}', set()), (b"{'a': 1}", set()),
    (b'{"a": 1,}', set()), (b'{"a": "\xff"}', set()), (b'\xef\xbb\xbf{"a": 1}', set()), (b'{"a": "x\ny"}', set()),
    (b'{"a": ' + b"[" * 200_000, set()),
])
def test_types_of_one_message(value, want):
    assert field_types(value) == want


def test_messages_are_counted_over_all_batches(spark):
    day = lambda d: dt.datetime(2024, 3, d, 1, 2, 3, 456789)
    rows = [(None, v, topic, 0, k, day(1 + k % 9), 0) for k, (topic, v) in enumerate([
        ("gps_data", b'{"id": "a", "speed": 1, "extra": 1}'), ("gps_data", b'{"id": null, "speed": 1}'), ("vehicle_data", b'{"vehicleType": ""}'),
        ("gps_data", b"no json"), ("gps_data", None), ("device_heartbeat", b'{"id": 1}'), ("gps_data", b'{"ID": 1, "speed": 2}'),
    ])]
    got = field_profile(spark.createDataFrame(rows, MESSAGES).repartition(4)).collect()
    assert {tuple(r) for r in got} == {
        ("gps_data", "id", "string", 1, True, day(1), day(1)), ("gps_data", "id", "null", 1, True, day(2), day(2)),
        ("gps_data", "speed", "number", 3, True, day(1), day(7)), ("gps_data", "extra", "number", 1, False, day(1), day(1)),
        ("gps_data", "ID", "number", 1, False, day(7), day(7)), ("vehicle_data", "vehicleType", "string", 1, False, day(3), day(3)),
    }
