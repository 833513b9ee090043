"""Deterministic record ids, so that a replay produces the same keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_uuid(*parts: Column | str) -> Column:
    """An md5 of the parts laid out as a UUID string (8-4-4-4-12 hex digits)."""
    cols = [F.coalesce((F.col(p) if isinstance(p, str) else p).cast("string"), F.lit("")) for p in parts]
    h = F.md5(F.concat_ws("\u001f", *cols))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
