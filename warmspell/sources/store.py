"""A folder of named tables whose writes are all-or-nothing.

Every write of table ``t`` goes to a new folder ``<root>/t/v<version>[_<tag>]``.
Spark's job commit writes the ``_SUCCESS`` marker only after all files are in
place, and readers only ever open the newest folder that carries it.  So a
reader sees either the previous contents or the new ones, never a partial
write; a job stopped mid-write leaves a folder that is simply ignored; and a
job may replace a table it is reading, because the old folder stays intact
while the new one is written.  Earlier snapshots are kept, for audit or roll
back, until the owner removes them by retention policy.

A table may be dealt into parts by a hash of its keys.  ``replace_parts`` then writes
a folder that holds some parts only, marked by a ``+``; readers take each part from
the newest folder that has it, so the files of all other parts stay as they are.

One writer per table at a time is assumed, as with any file-based table.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warmspell.sources import fs

_SNAPSHOT = re.compile(r"^v(\d{8})\+?(?:_(.+))?$")
_PART = "_part"
_PART_FOLDER = re.compile(rf"^{_PART}=(\d+)of(\d+)$")


def part_of(keys, parts: int) -> Column:
    """The part of a row: the hash by which Spark also deals rows to shuffle partitions, so that
    rows shuffled by the same keys lie together when they are written."""
    return F.pmod(F.hash(*keys), F.lit(parts))


class TableStore:
    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _snapshots(self, name: str) -> list[tuple[int, str | None, str]]:
        found = []
        for entry in fs.list_dir_names(self.spark, self.table_dir(name)):
            match = _SNAPSHOT.match(entry)
            if match:
                found.append((int(match.group(1)), match.group(2), f"{self.table_dir(name)}/{entry}"))
        return sorted(found)

    def _is_committed(self, path: str) -> bool:
        return fs.exists(self.spark, f"{path}/_SUCCESS")

    def latest_path(self, name: str) -> str | None:
        """Folder of the newest complete snapshot; checks newest first."""
        for _, _, path in reversed(self._snapshots(name)):
            if self._is_committed(path):
                return path
        return None

    def latest_tag(self, name: str) -> str | None:
        """Tag of the newest complete snapshot, if it has one."""
        for _, tag, path in reversed(self._snapshots(name)):
            if self._is_committed(path):
                return tag
        return None

    def exists(self, name: str) -> bool:
        return self.latest_path(name) is not None

    def part_paths(self, name: str) -> dict[tuple[int, int], str]:
        """Folder of each part of a dealt table, by the part's number and how many there are;
        empty for other tables."""
        found: dict[tuple[int, int], str] = {}
        for _, _, path in reversed(self._snapshots(name)):
            if self._is_committed(path):
                for entry in fs.list_dir_names(self.spark, path):
                    if match := _PART_FOLDER.match(entry):
                        found.setdefault((int(match[1]), int(match[2])), f"{path}/{entry}")
                if "+" not in path.rsplit("/", 1)[-1]:
                    break
        return found

    def part_count(self, name: str) -> int | None:
        """Into how many parts a table is dealt; None if it isn't."""
        return next((count for _, count in self.part_paths(name)), None)

    def read(self, name: str, parts=None) -> DataFrame:
        """The newest complete contents of table ``name``; of a dealt table, only ``parts`` if given."""
        path = self.latest_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no complete snapshot under {self.root}")
        found = {part: folder for (part, _), folder in self.part_paths(name).items()}
        if not found:
            return self.spark.read.format(self.fmt).load(path)
        chosen = [folder for part, folder in sorted(found.items()) if parts is None or part in parts]
        rows = self.spark.read.format(self.fmt).load(chosen or list(found.values())[:1])
        return rows if chosen else rows.limit(0)

    def overwrite_dealt(self, df: DataFrame, name: str, keys, parts: int) -> str:
        """Replace all rows of ``name`` with ``df``, dealt into ``parts`` by a hash of ``keys``."""
        path = self._write_parts(df, name, keys, parts, "")
        return path if self.part_paths(name) else self.overwrite(df, name)  # without rows there is no part

    def replace_parts(self, df: DataFrame, name: str, keys) -> str:
        """Replace the parts of a dealt table that ``df`` has rows of, and leave the others untouched."""
        parts = self.part_count(name)
        if parts is None:
            raise ValueError(f"table {name!r} is not dealt into parts")
        return self._write_parts(df, name, keys, parts, "+")

    def _writer(self, df: DataFrame):
        writer = df.write.format(self.fmt)
        return writer.option("compression", "zstd") if self.fmt == "parquet" else writer

    def _write_parts(self, df: DataFrame, name: str, keys, parts: int, mark: str) -> str:
        path = f"{self._next_path(name)}{mark}"
        part = F.concat_ws("of", part_of(keys, parts), F.lit(parts))
        # A task keeps the files of its parts open side by side; otherwise all rows would be sorted by part.
        conf, setting = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
        before = conf.get(setting)
        conf.set(setting, parts)
        try:
            self._writer(df.withColumn(_PART, part)).partitionBy(_PART).save(path)
        finally:
            conf.set(setting, before)
        return path

    def _next_path(self, name: str) -> str:
        snapshots = self._snapshots(name)
        return f"{self.table_dir(name)}/v{(snapshots[-1][0] if snapshots else 0) + 1:08d}"

    def overwrite(self, df: DataFrame, name: str, tag: str | None = None) -> str:
        """Replace all rows (and the schema) of ``name`` with ``df``."""
        path = self._next_path(name) + (f"_{tag}" if tag else "")
        self._writer(df).mode("errorifexists").save(path)
        return path

    def overwrite_widening(self, df: DataFrame, name: str, tag: str | None = None) -> str:
        """Replace all rows of ``name`` and admit new columns.

        Columns the stored table has keep their place and type; those ``df``
        lacks read as NULL.  New columns follow them.  A column whose type
        would change is refused with a ``TypeError``.
        """
        if self.exists(name):
            old = self.read(name).schema
            new_types = {f.name: f.dataType for f in df.schema.fields}
            changed = [f.name for f in old.fields if f.name in new_types and new_types[f.name] != f.dataType]
            if changed:
                raise TypeError(f"table {name!r}: type of column(s) {changed} would change")
            kept = [F.col(f.name) if f.name in new_types else F.lit(None).cast(f.dataType).alias(f.name)
                    for f in old.fields]
            added = [F.col(c) for c in df.columns if c not in set(old.fieldNames())]
            df = df.select(*kept, *added)
        return self.overwrite(df, name, tag)

    def append(self, df: DataFrame, name: str, tag: str | None = None) -> str:
        """Add rows to ``name`` by writing a new snapshot holding old and new rows.

        Meant for small bookkeeping tables such as the runs table.
        """
        if self.exists(name):
            df = self.read(name).unionByName(df, allowMissingColumns=True)
        return self.overwrite(df, name, tag)
