"""Generic building blocks: pick one row per key, keep distinct keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` (ascending tuple).

    Runs as a hash aggregate with ``max_by``, so it combines map-side before the shuffle
    and a hot key never has to be held in one task.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), ordering).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in rest])


def earliest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the row with the least ``order``."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*rest), ordering).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in rest])


def distinct_on(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Keep one row per key, for tables whose rows equal in the key are copies."""
    return df.dropDuplicates([key] if isinstance(key, str) else list(key))


def most_frequent(c: Column | str) -> Column:
    """Most frequent non-null value, the smallest on ties."""
    return F.mode(F.col(c) if isinstance(c, str) else c, deterministic=True)
