"""Time expressions that give the same result whatever the session time zone.

Instants are Spark ``timestamp`` values. Local wall-clock values are produced with
``convert_timezone`` (whose implicit cast and source zone both use the session zone,
so the two cancel) and parsed with an explicit zone id, never through the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEW_YORK = "America/New_York"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
NANOS_PER_MICRO = 1_000

# ISO-8601 date-time with an optional fraction and a mandatory Z or numeric offset.
ISO_INSTANT_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)$"
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS][XXX][XX][X]"

# Local date-time followed by a numeric offset, e.g. 2024-03-05 06:57:40-05:00.
OFFSET_WALL_CLOCK_RE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})$"
OFFSET_WALL_CLOCK_FORMAT = "yyyy-MM-dd HH:mm:ssXXX"

# Wall-clock text without an offset, as the feeds carry it.
WALL_CLOCK_RE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
WALL_CLOCK_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Local hour text of the stored weather responses, e.g. 2024-03-10T03:00.
LOCAL_HOUR_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$"
LOCAL_HOUR_FORMAT = "yyyy-MM-dd'T'HH:mm"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_instant(text: Column | str) -> Column:
    """ISO-8601 text with Z or an offset to an instant; anything else gives null."""
    t = _col(text)
    return F.when(t.rlike(ISO_INSTANT_RE), F.try_to_timestamp(t, F.lit(ISO_INSTANT_FORMAT)))


def parse_offset_wall_clock(text: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' plus an offset to an instant; anything else gives null."""
    t = _col(text)
    return F.when(
        t.rlike(OFFSET_WALL_CLOCK_RE), F.try_to_timestamp(t, F.lit(OFFSET_WALL_CLOCK_FORMAT))
    )


def parse_zoned_wall_clock(
    text: Column | str,
    zone: str = NEW_YORK,
    pattern: str = WALL_CLOCK_FORMAT,
    shape: str = WALL_CLOCK_RE,
) -> Column:
    """Wall-clock text read in ``zone`` to an instant; text of another shape gives null.

    An ambiguous local time (the repeated autumn hour) resolves to the earlier instant.
    """
    t = _col(text)
    return F.when(
        t.rlike(shape),
        F.try_to_timestamp(F.concat(t, F.lit(" " + zone)), F.lit(pattern + " VV")),
    )


def local_wall_clock(ts: Column | str, zone: str = NEW_YORK) -> Column:
    """The instant as a ``timestamp_ntz`` wall clock in ``zone``."""
    return F.convert_timezone(None, F.lit(zone), _col(ts))


def local_date(ts: Column | str, zone: str = NEW_YORK) -> Column:
    return F.to_date(local_wall_clock(ts, zone))


def format_local(ts: Column | str, zone: str = NEW_YORK, fmt: str = WALL_CLOCK_FORMAT) -> Column:
    return F.date_format(local_wall_clock(ts, zone), fmt)


def epoch_nanos(ts: Column | str) -> Column:
    """Epoch nanoseconds as a long (exact for microsecond timestamps, valid until 2262)."""
    return F.unix_micros(_col(ts)) * F.lit(NANOS_PER_MICRO)


def nanos_to_second_half_even(ns: Column | str) -> Column:
    """Round epoch nanoseconds to the whole second, ties to even, as a timestamp."""
    return F.timestamp_micros((F.bround(_col(ns), -9) / F.lit(NANOS_PER_MICRO)).cast("long"))


def round_to_second(ts: Column | str) -> Column:
    """Round a timestamp to the whole second, ties to even."""
    return F.timestamp_micros(F.bround(F.unix_micros(_col(ts)), -6))


def hour_number(ts: Column | str) -> Column:
    """Whole UTC hours since the epoch (a long join key)."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_HOUR)).cast("long")


def hour_from_number(h: Column | str) -> Column:
    return F.timestamp_micros(_col(h) * F.lit(MICROS_PER_HOUR))


def floor_utc_hour(ts: Column | str) -> Column:
    """The instant truncated to the whole UTC hour."""
    return hour_from_number(hour_number(ts))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds, with microseconds, as a double."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(MICROS_PER_SECOND))
