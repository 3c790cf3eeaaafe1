"""Stored tables by name in SQL."""

from __future__ import annotations

from warmspell.sources import fs
from warmspell.sources.store import TableStore


def publish(store: TableStore, tables=None) -> None:
    """Make stored tables (all by default) readable by name in every SQL statement.

    Each becomes a view of the session's catalog over the table's newest complete contents, so
    other sessions find it too, and with a shared metastore other applications.  A view is replaced
    in one step: publish again after a write, and the same statement shows the new rows only.
    """
    for table in tables or fs.list_dir_names(store.spark, store.root):
        latest = store.latest_path(table)
        if latest:
            folders = [path.replace("`", "``") for path in store.part_paths(table).values()] or [latest.replace("`", "``")]
            rows = " UNION ALL ".join(f"SELECT * FROM {store.fmt}.`{path}`" for path in folders)
            store.spark.sql(f"CREATE OR REPLACE VIEW `{table}` AS {rows}")
