"""Column expressions shared by the operators."""

from wayline.functions.geo import (
    EARTH_RADIUS_M,
    cell_index,
    haversine_m,
    location_pair,
    not_nan,
    pack_location,
    round_decimal_text,
)
from wayline.functions.ids import stable_uuid
from wayline.functions.times import (
    NEW_YORK,
    epoch_nanos,
    floor_utc_hour,
    format_local,
    hour_from_number,
    hour_number,
    local_date,
    local_wall_clock,
    nanos_to_second_half_even,
    parse_iso_instant,
    parse_offset_wall_clock,
    parse_zoned_wall_clock,
    round_to_second,
    seconds_between,
)

__all__ = [
    "EARTH_RADIUS_M",
    "NEW_YORK",
    "cell_index",
    "epoch_nanos",
    "floor_utc_hour",
    "format_local",
    "haversine_m",
    "hour_from_number",
    "hour_number",
    "local_date",
    "local_wall_clock",
    "location_pair",
    "nanos_to_second_half_even",
    "not_nan",
    "pack_location",
    "parse_iso_instant",
    "parse_offset_wall_clock",
    "parse_zoned_wall_clock",
    "round_decimal_text",
    "round_to_second",
    "seconds_between",
    "stable_uuid",
]
