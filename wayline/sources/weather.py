"""Stored weather service responses and code-table pages as tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.geo import cell_index
from wayline.functions.times import LOCAL_HOUR_FORMAT, LOCAL_HOUR_RE, NEW_YORK, parse_zoned_wall_clock
from wayline.operators.common import latest_by
from wayline.sources.html import html_table_rows

MEASURES = ("temperature", "humidity", "precipitation", "weather_code", "wind_speed", "wind_direction")

# Response field of each measure in the stored hourly block.
RESPONSE_FIELDS = {
    "temperature": "temperature_2m",
    "humidity": "relative_humidity_2m",
    "precipitation": "precipitation",
    "weather_code": "weather_code",
    "wind_speed": "wind_speed_10m",
    "wind_direction": "wind_direction_10m",
}

HOURLY_BODY_SCHEMA = (
    "struct<hourly: struct<time: array<string>, temperature_2m: array<double>, "
    "relative_humidity_2m: array<double>, precipitation: array<double>, "
    "weather_code: array<double>, wind_speed_10m: array<double>, "
    "wind_direction_10m: array<double>>>"
)

# Zero-based indexes of the page tables that hold the present-weather codes.
CODE_TABLE_INDEXES = (1, 3, 5, 7, 9, 11, 12, 13)


def usable_responses(responses: DataFrame) -> DataFrame:
    """Responses with status 200 whose body parses as JSON with an ``hourly`` object."""
    parsed = responses.filter(F.col("status_code") == 200).withColumn(
        "_hourly", F.from_json("body", HOURLY_BODY_SCHEMA)["hourly"]
    )
    return parsed.filter(F.col("_hourly").isNotNull())


def response_cells(responses: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    return responses.withColumn("cell_y", cell_index("request_lat", cells_per_degree)).withColumn(
        "cell_x", cell_index("request_lon", cells_per_degree)
    )


def all_hourly_readings(responses: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    """Every reading of every usable response, before choosing among fetches."""
    usable = response_cells(usable_responses(responses))
    h = F.col("_hourly")
    arrays = usable.select(
        "response_id",
        "requested_at",
        "cell_y",
        "cell_x",
        h["time"].alias("time"),
        *[h[RESPONSE_FIELDS[m]].alias(m) for m in MEASURES],
    )
    zipped = arrays.select(
        "response_id",
        "requested_at",
        "cell_y",
        "cell_x",
        F.inline(F.arrays_zip("time", *MEASURES)),
    )
    code = F.col("weather_code")
    return zipped.select(
        "cell_y",
        "cell_x",
        parse_zoned_wall_clock("time", zone, LOCAL_HOUR_FORMAT, LOCAL_HOUR_RE).alias("hour_utc"),
        "temperature",
        "humidity",
        "precipitation",
        F.when(code == F.floor(code), code.try_cast("int")).alias("weather_code"),
        "wind_speed",
        "wind_direction",
        "response_id",
        "requested_at",
    ).filter(F.col("hour_utc").isNotNull())


def hourly_weather(responses: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    """One reading per weather cell and hour, from the latest fetch (then response id)."""
    readings = all_hourly_readings(responses, zone)
    picked = latest_by(readings, ["cell_y", "cell_x", "hour_utc"], ["requested_at", "response_id"])
    return picked.select(
        "cell_y", "cell_x", "hour_utc", "temperature", "humidity", "precipitation",
        "weather_code", "wind_speed", "wind_direction", "response_id",
    )


def code_listings(pages: DataFrame, indexes: Sequence[int] = CODE_TABLE_INDEXES) -> DataFrame:
    """Rows of the code tables whose first cell is a whole number."""
    rows = html_table_rows(pages.select("page_id", "html"))
    rows = rows.filter(F.col("table_idx").isin(list(indexes)))
    first = F.get("cells", 0)
    return rows.filter(first.rlike(r"^[+-]?\d+$")).select(
        "page_id",
        "table_idx",
        "row_idx",
        first.try_cast("int").alias("code"),
        F.get("cells", 1).alias("description"),
    ).filter(F.col("code").isNotNull())


def weather_code_table(pages: DataFrame, indexes: Sequence[int] = CODE_TABLE_INDEXES) -> DataFrame:
    """Code to description; a code's description comes from the latest page listing it.

    The result has one row per distinct code, so it stays small enough to broadcast.
    """
    listings = code_listings(pages, indexes).join(
        pages.select("page_id", "fetched_at"), "page_id"
    )
    ordering = F.struct(
        F.col("fetched_at"), F.col("page_id"), -F.col("table_idx"), -F.col("row_idx")
    )
    return listings.groupBy("code").agg(
        F.max_by(F.struct("description", "page_id"), ordering).alias("_d")
    ).select("code", F.col("_d.description").alias("description"), F.col("_d.page_id").alias("page_id"))


def union_code_fragments(fragments: Sequence[DataFrame]) -> DataFrame:
    """Stack code-table fragments (code, description) into one dimension."""
    out = fragments[0]
    for f in fragments[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
