"""Parquet tables kept as numbered versions, with merge (upsert) by key.

Each write produces ``<root>/v=<n>`` and marks it complete with Spark's success file;
readers take the highest complete version. A merge reads the current version and
writes the next one, so a failed merge leaves the table as it was and a rerun of the
same merge gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wayline.session import file_system_paths, path_exists

_PREFIX = "v="


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        out = []
        for name in file_system_paths(self.spark, self.root):
            if name.startswith(_PREFIX) and path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                out.append(int(name[len(_PREFIX):]))
        return sorted(out)

    def current(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def path(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version:06d}"

    def read(self) -> DataFrame | None:
        v = self.current()
        return None if v is None else self.spark.read.parquet(self.path(v))

    def write(self, df: DataFrame) -> int:
        v = (self.current() or 0) + 1
        df.write.mode("errorifexists").parquet(self.path(v))
        return v

    def upsert(self, incoming: DataFrame, key: Sequence[str]) -> int:
        """Rows of ``incoming`` replace current rows with the same key; others stay."""
        cur = self.read()
        if cur is None:
            return self.write(incoming)
        kept = cur.join(incoming.select(*key).distinct(), list(key), "left_anti")
        return self.write(kept.unionByName(incoming.select(*cur.columns)))

    def insert_new(self, incoming: DataFrame, key: Sequence[str]) -> int:
        """Rows of ``incoming`` whose key is absent are added; present keys are kept."""
        cur = self.read()
        if cur is None:
            return self.write(incoming)
        new = incoming.join(cur.select(*key), list(key), "left_anti")
        return self.write(cur.unionByName(new.select(*cur.columns)))

    def replace_groups(self, incoming: DataFrame, group: Sequence[str]) -> int:
        """All current rows of each group present in ``incoming`` are replaced by its rows."""
        return self.upsert(incoming, group)
