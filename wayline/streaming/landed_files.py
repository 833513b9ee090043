"""Replacing the files of a landed feed, so that readers see every row once.

A streaming file sink notes the files of its batches in a log inside its folder, and readers
of the folder open the files in that log only. New files can therefore be written beside the
old ones unseen. A switch then puts a new log in the place of the old one: it names the new
files instead of those that they replace, and has an entry for each batch that the old log
has, so that the ingest goes on from its checkpoint. A run that breaks off before the switch
changes nothing for readers. One that breaks off within it is finished by ``settle``, which
every ingest and every reader of landed feeds calls first.

The ingest must not be running meanwhile.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from wayline.session import file_system_paths, path_exists

LOG, NEXT_LOG = "_spark_metadata", "_spark_metadata_next"
LOG_VERSION = "v1"


class LandedFiles:
    """The files of one landed feed.

    ``made_here`` says that this run made the folder. Only then are replaced files removed;
    otherwise they stay for the caller to remove, and ``unlisted`` names them.
    """

    def __init__(self, spark: SparkSession, folder: str, made_here: bool = False):
        self.spark, self.folder, self.made_here = spark, folder.rstrip("/"), made_here
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def settle(self) -> None:
        """Finish a switch of logs that a run left half done."""
        if not path_exists(self.spark, f"{self.folder}/{LOG}") and path_exists(self.spark, f"{self.folder}/{NEXT_LOG}"):
            self._rename(NEXT_LOG, LOG)

    def listed(self) -> dict[str, dict]:
        """Log entry of each file that readers open, by file name."""
        batches = sorted(self._batches())
        merged = [b for b in batches if b[1]]
        lines = [line for b in batches if not merged or b >= merged[-1] for line in self._read(f"{LOG}/{self._name(*b)}")[1:]]
        entries = map(json.loads, lines)
        return {e["path"].rsplit("/", 1)[-1]: e for e in entries}

    def unlisted(self) -> list[str]:
        """Data files in the folder that no reader opens any more."""
        listed = self.listed()
        return [n for n in file_system_paths(self.spark, self.folder) if not n.startswith(("_", ".")) and n not in listed]

    def replace(self, names: Iterable[str], rows: DataFrame) -> None:
        """Put ``rows`` in the place of the files ``names``; one file per partition that has rows."""
        staged = f"_rows-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.folder}/{staged}")
        entries = self.listed()
        for name in names:
            del entries[name]
        for status in self._fs.listStatus(self._path(f"{self.folder}/{staged}")):
            name = status.getPath().getName()
            if name.startswith("part-"):
                self._rename(f"{staged}/{name}", name)
                entries[name] = self._entry(self._fs.getFileStatus(self._path(f"{self.folder}/{name}")))
        self._switch(list(entries.values()))
        self._fs.delete(self._path(f"{self.folder}/{staged}"), True)

    def remove_unlisted(self) -> list[str]:
        """Remove files that no reader opens, if this run made the folder; returns those left."""
        names = self.unlisted()
        if self.made_here:
            for name in names:
                self._fs.delete(self._path(f"{self.folder}/{name}"), False)
        return [] if self.made_here else names

    def _switch(self, entries: list[dict]) -> None:
        batches = sorted(self._batches())
        merged = [b for b in batches if b[1]]
        first = merged[-1] if merged else batches[0]
        building, before = f"_log-{uuid.uuid4().hex}", f"_log-{uuid.uuid4().hex}"
        for batch in batches:
            lines = [json.dumps(e, separators=(",", ":")) for e in entries] if batch == first else []
            out = self._fs.create(self._path(f"{self.folder}/{building}/{self._name(*batch)}"))
            out.write(bytearray("\n".join([LOG_VERSION, *lines]).encode()))
            out.close()
        if path_exists(self.spark, f"{self.folder}/{NEXT_LOG}"):
            # Left by a run that broke off before its switch.
            self._rename(NEXT_LOG, f"_log-{uuid.uuid4().hex}")
        self._rename(building, NEXT_LOG)
        self._rename(LOG, before)
        self._rename(NEXT_LOG, LOG)
        if self.made_here:
            self._fs.delete(self._path(f"{self.folder}/{before}"), True)
        self.spark.catalog.refreshByPath(self.folder)

    def _batches(self) -> list[tuple[int, bool]]:
        """Number of each log file, and whether it repeats all entries before it."""
        names = [n for n in file_system_paths(self.spark, f"{self.folder}/{LOG}") if n.removesuffix(".compact").isdigit()]
        return [(int(n.removesuffix(".compact")), n.endswith(".compact")) for n in names]

    @staticmethod
    def _name(number: int, merged: bool) -> str:
        return f"{number}.compact" if merged else str(number)

    def _read(self, name: str) -> list[str]:
        stream = self._fs.open(self._path(f"{self.folder}/{name}"))
        try:
            return self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split("\n")
        finally:
            stream.close()

    def _rename(self, old: str, new: str) -> None:
        if not self._fs.rename(self._path(f"{self.folder}/{old}"), self._path(f"{self.folder}/{new}")):
            raise OSError(f"{self.folder}: can't rename {old} to {new}")

    @staticmethod
    def _entry(status) -> dict:
        return {
            "path": status.getPath().toUri().toString(), "size": status.getLen(), "isDir": False,
            "modificationTime": status.getModificationTime(), "blockReplication": status.getReplication(),
            "blockSize": status.getBlockSize(), "action": "add",
        }
