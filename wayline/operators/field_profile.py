"""Which fields the messages really carry, with which JSON types."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.schemas import DEFAULT_TOPICS, FEED_SCHEMAS, FEEDS, FeedTopics

SEEN = "topic string, field string, json_type string, messages bigint, first_seen timestamp, last_seen timestamp"


class _Fields(list):
    """The fields of a JSON object in their order, repeated names included."""


def _no_number(text: str) -> None:
    raise ValueError(f"{text} isn't a JSON number")


def _type_name(value: object) -> str:
    names = {_Fields: "object", list: "array", str: "string", bool: "boolean", int: "number"}
    return "null" if value is None else names[type(value)]


def field_types(value: bytes | None) -> set[tuple[str, str]]:
    """Name and JSON type of each field of a message's object.

    Empty for a value that isn't valid UTF-8 text with exactly one JSON object, or is nested
    deeper than Python's parser goes. A name that repeats counts once per type. An escaped
    half of a character pair becomes U+FFFD.
    """
    try:
        # Numbers matter by type alone, so that long ones needn't be converted.
        fields = json.loads((value or b"").decode("utf-8"), object_pairs_hook=_Fields, parse_int=lambda _: 0,
                            parse_float=lambda _: 0, parse_constant=_no_number)
    except (ValueError, RecursionError):
        return set()
    if not isinstance(fields, _Fields):
        return set()
    return {(name.encode("utf-16", "surrogatepass").decode("utf-16", "replace"), _type_name(v)) for name, v in fields}


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and times per topic, field and type, for each batch."""
    for batch in batches:
        seen: dict[tuple[str, str, str], list[int]] = {}
        times = batch.column("timestamp").cast(pa.int64()).to_pylist()
        for topic, value, at in zip(batch.column("topic").to_pylist(), batch.column("value").to_pylist(), times):
            for name, kind in field_types(value):
                entry = seen.setdefault((topic, name, kind), [0, at, at])
                entry[:] = entry[0] + 1, min(entry[1], at), max(entry[2], at)
        columns = [*zip(*seen)] or [[]] * 3
        counts = [*zip(*seen.values())] or [[]] * 3
        moment = pa.timestamp("us", "UTC")
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.string()) for c in columns), pa.array(counts[0], pa.int64()), *(pa.array(c, moment) for c in counts[1:])],
            ["topic", "field", "json_type", "messages", "first_seen", "last_seen"],
        )


def field_profile(messages: DataFrame, topics: FeedTopics = DEFAULT_TOPICS) -> DataFrame:
    """Per topic, field and JSON type: messages, when first and last seen, and whether the
    feed's landed table has a column of that name.

    Only the object's own fields count, not those nested inside. ``timestamp`` is set in every
    message, as a bus does.
    """
    found = messages.filter(F.col("topic").isin(topics.all())).select("topic", "value", "timestamp").mapInArrow(_profile, SEEN)
    merged = found.groupBy("topic", "field", "json_type").agg(
        F.sum("messages").alias("messages"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
    known = F.lit(False)
    for feed in FEEDS:
        known = known | (F.col("topic") == topics.topic(feed)) & F.col("field").isin(FEED_SCHEMAS[feed].fieldNames())
    return merged.select("topic", "field", "json_type", "messages", known.alias("known"), "first_seen", "last_seen")
