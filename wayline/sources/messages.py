"""Decoding and checking of bus messages (``topic, key, value`` plus offsets)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from wayline.functions.times import NEW_YORK, parse_zoned_wall_clock
from wayline.schemas import DEFAULT_TOPICS, FEED_SCHEMAS, FEEDS, FeedTopics, superset_feed_schema

META = ("topic", "partition", "offset", "broker_ts")


def wire_schema(schema: StructType) -> StructType:
    """The schema a value is parsed with: timestamps stay text until parsed in a zone."""
    return StructType(
        [
            StructField(f.name, StringType() if isinstance(f.dataType, TimestampType) else f.dataType, True)
            for f in schema.fields
        ]
    )


def value_text(value: Column | str = "value") -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("string")


# Numbers as the JSON standard has them: no NaN, no Infinity.
STRICT_JSON = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def parse_value(schema: StructType | str, value: Column | str = "value") -> Column:
    """The JSON value parsed once, as an array that ``object_of`` reads.

    The value is parsed as the first element of an array, before an empty object. Only if the
    text holds exactly one JSON value, and nothing after it, are there two elements.
    """
    wire = wire_schema(schema) if isinstance(schema, StructType) else schema
    element = wire if isinstance(wire, str) else wire.simpleString()
    return F.from_json(F.concat(F.lit("["), value_text(value), F.lit(",{}]")), f"array<{element}>", STRICT_JSON)


def object_of(parsed: Column | str) -> Column:
    """The struct that a parsed value holds, or null if it wasn't exactly one JSON object."""
    return F.when(F.size(parsed) == 2, F.get(parsed, 0))


def _unless_object(text: Column, name: str, value: Column | str) -> Column:
    """A field's text, or null if the field holds a JSON object."""
    # Few strings start like an object, so hardly any value is parsed again.
    is_object = F.coalesce(json_type(F.try_parse_json(value_text(value)), name).startswith("OBJECT"), F.lit(False))
    return F.when(~text.startswith("{"), text).when(~is_object, text)


def decoded_fields(schema: StructType, parsed: str = "_d", zone: str = NEW_YORK, value: str = "value") -> list[Column]:
    """Columns of ``schema`` taken from a parsed ``value``.

    Text that isn't exactly one JSON object gives all nulls. So does a field that cannot be
    read as its type; string fields take any JSON value but an object. Unknown fields are
    ignored. Event time is wall-clock text in ``zone`` and becomes that instant.
    """
    cols = []
    for f in schema.fields:
        c = object_of(parsed)[f.name]
        if isinstance(f.dataType, TimestampType):
            c = parse_zoned_wall_clock(c, zone)
        elif isinstance(f.dataType, StringType):
            c = _unless_object(c, f.name, value)
        cols.append(c.alias(f.name))
    return cols


def decode_feed(
    messages: DataFrame,
    feed: str,
    topics: FeedTopics = DEFAULT_TOPICS,
    zone: str = NEW_YORK,
    with_meta: bool = False,
    corrupt_column: str | None = None,
) -> DataFrame:
    """The messages of one feed decoded to its landed schema (optionally with offsets).

    ``corrupt_column`` adds a column with the raw text of values that failed to parse.
    """
    schema = FEED_SCHEMAS[feed]
    msgs = messages.filter(F.col("topic") == topics.topic(feed))
    meta = ["topic", "partition", "offset", "broker_ts"] if with_meta else []
    parsed = msgs.select(
        "topic", "partition", "offset", F.col("timestamp").alias("broker_ts"), "value", parse_value(schema).alias("_d"),
    )
    extra = [F.when(object_of("_d").isNull(), value_text("value")).alias(corrupt_column)] if corrupt_column else []
    return parsed.select(*meta, *decoded_fields(schema, "_d", zone), *extra)


def decode_feeds(
    messages: DataFrame,
    topics: FeedTopics = DEFAULT_TOPICS,
    zone: str = NEW_YORK,
    feeds: tuple[str, ...] = FEEDS,
) -> DataFrame:
    """All feed messages decoded in one pass over a superset of the five schemas.

    Adds ``feed`` and the message metadata; the columns of other feeds are null or to
    be ignored for a given row.
    """
    wanted = [topics.topic(f) for f in feeds]
    feed_col = F.lit(None).cast("string")
    for f in reversed(feeds):
        feed_col = F.when(F.col("topic") == topics.topic(f), F.lit(f)).otherwise(feed_col)
    msgs = messages.filter(F.col("topic").isin(wanted))
    parsed = msgs.select(
        feed_col.alias("feed"),
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("value"),
        parse_value(superset_feed_schema()).alias("_d"),
    )
    decoded = parsed.select(
        "feed", "topic", "partition", "offset", "broker_ts", "value",
        *decoded_fields(superset_feed_schema(), "_d", zone),
    )
    # Decode counts for monitoring. The observation also keeps later row filters
    # above the decode, so each value is parsed once.
    return decoded.observe(
        "feed_decode",
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("timestamp").isNull(), 1)).alias("without_event_time"),
    )


def record_key() -> Column:
    """The record id, or for a null id a key unique to the message, for de-duplication."""
    return F.coalesce(
        F.col("id"),
        F.concat(F.lit("\u0000"), F.col("topic"), F.lit(":"), F.col("partition").cast("string"),
                 F.lit(":"), F.col("offset").cast("string")),
    )


def one_per_record(decoded: DataFrame, drop_null_ids: bool = False) -> DataFrame:
    """Redelivered copies of a record (same feed and id) count once.

    The copy kept is the one with the highest partition, then offset. Records with a
    null id are kept one by one unless ``drop_null_ids``. Runs as a partial aggregate.
    """
    from wayline.operators.common import latest_by

    src = decoded.filter(F.col("id").isNotNull()) if drop_null_ids else decoded
    keyed = src.withColumn("_rk", record_key())
    part = ["feed", "_rk"] if "feed" in decoded.columns else ["_rk"]
    return latest_by(keyed, part, ["partition", "offset"]).drop("_rk")


def is_single_json_object(text: Column) -> Column:
    """True when the text holds exactly one JSON object and nothing after it."""
    return F.coalesce(object_of(parse_value("struct<_:string>", text)).isNotNull(), F.lit(False))


def json_type(variant: Column, field: str) -> Column:
    """The JSON type of a top-level field (as ``schema_of_variant`` names it), or null."""
    return F.schema_of_variant(F.try_variant_get(variant, f"$.{field}", "variant"))


_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
_WHOLE_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def field_mistyped(variant: Column, name: str, dtype: str, zone: str = NEW_YORK,
                   jtype: Column | None = None) -> Column:
    """True when the field is present, not null and not readable as ``dtype``."""
    t = json_type(variant, name) if jtype is None else jtype
    present = t.isNotNull() & (t != "VOID")
    if dtype == "double":
        ok = t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")
    elif dtype == "int":
        v = F.try_variant_get(variant, f"$.{name}", "bigint")
        ok = t.isin(*_WHOLE_TYPES) & v.between(-(2**31), 2**31 - 1)
    elif dtype == "timestamp":
        s = F.try_variant_get(variant, f"$.{name}", "string")
        ok = (t == "STRING") & parse_zoned_wall_clock(s, zone).isNotNull()
    else:
        ok = ~t.startswith("OBJECT")
    return F.coalesce(present & ~ok, F.lit(False))


def reject_reasons(messages: DataFrame, topics: FeedTopics = DEFAULT_TOPICS, zone: str = NEW_YORK) -> DataFrame:
    """Messages of the feed topics with ``reason``: 'malformed', 'mistyped' or null.

    The value is parsed once per message; each field's JSON type is read once and
    shared by the feeds that have the field.
    """
    m = messages.filter(F.col("topic").isin(topics.all())).select(
        "topic", "partition", "offset", "value", value_text("value").alias("_t")
    ).withColumn("_v", F.try_parse_json("_t"))
    fields = superset_feed_schema().fieldNames()
    typed = m.select(
        "topic", "partition", "offset", "value", "_t", "_v",
        (F.coalesce(F.is_valid_utf8("_t"), F.lit(False)) & is_single_json_object(F.col("_t"))).alias("_obj"),
        *[json_type(F.col("_v"), f).alias("_jt_" + f) for f in fields],
    )
    mistyped = F.lit(False)
    for feed in reversed(FEEDS):
        bad = F.lit(False)
        for f in FEED_SCHEMAS[feed].fields:
            bad = bad | field_mistyped(F.col("_v"), f.name, f.dataType.simpleString(), zone, F.col("_jt_" + f.name))
        mistyped = F.when(F.col("topic") == topics.topic(feed), bad).otherwise(mistyped)
    reason = F.when(~F.col("_obj"), F.lit("malformed")).when(mistyped, F.lit("mistyped"))
    return typed.select("topic", "partition", "offset", "value", reason.alias("reason"))
