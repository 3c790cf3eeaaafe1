"""The full refresh: raw inputs to the twelve bronze, silver, gold and
prediction tables, in layer order, restartable.

Each table is written as a snapshot tagged with the run id (``TableStore``), so
a table is either wholly written by this run or not at all, and the tags record
progress.  A run that stops - between tables or in the middle of a write -
leaves no visible partial table; calling ``climate_refresh`` again resumes the
unfinished run and skips the tables it already completed.  Each layer reads the
stored table of the layer before, which also cuts the lineage between layers.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warmspell.operators.grains import CITY, COUNTRY, GRAINS, STATE
from warmspell.operators.indicators import tasks_for
from warmspell.plans import layers
from warmspell.plans.models import COUNTRY_PREDICTIONS_TABLE, country_predictions
from warmspell.sources import fs
from warmspell.sources.catalog import publish
from warmspell.sources.readers import input_path
from warmspell.sources.store import TableStore

RUNS_FOLDER = "_refresh_runs"

REFRESH_TABLES = tuple(
    [g.bronze_table for g in GRAINS] + [g.silver_table for g in GRAINS]
    + [COUNTRY.gold_table, STATE.gold_table, CITY.gold_table, COUNTRY_PREDICTIONS_TABLE]
)


class RefreshStopped(RuntimeError):
    """Raised when a caller's ``should_stop`` asks the refresh to stop."""


def _steps(spark: SparkSession, source_dir: str, store: TableStore, fmt: str):
    steps = []
    for g in GRAINS:
        steps.append((g.bronze_table, lambda g=g: layers.raw(spark, source_dir, g, fmt)))
    for g in GRAINS:
        steps.append((g.silver_table, lambda g=g: layers.silver(store.read(g.bronze_table), g)))
    steps.append((COUNTRY.gold_table, lambda: layers.gold_country(store.read(COUNTRY.silver_table))))
    steps.append((STATE.gold_table, lambda: layers.gold_state(store.read(STATE.silver_table))))
    steps.append((CITY.gold_table, lambda: layers.gold_city(silver := store.read(CITY.silver_table), tasks_for(silver))))
    steps.append((COUNTRY_PREDICTIONS_TABLE, lambda: country_predictions(store.read(COUNTRY.gold_table))[0]))
    return steps


def _input_mark(spark: SparkSession, source_dir: str, fmt: str) -> str:
    """Name of a marker file that changes with any input file."""
    files = [line for g in GRAINS for line in fs.describe_files(spark, input_path(source_dir, g.source, fmt))]
    return "INPUT-" + hashlib.sha256("\n".join([fmt, *files]).encode()).hexdigest()[:32]


def _open_run(spark: SparkSession, store: TableStore, run_id: str | None, mark: str) -> str:
    """The run to go on with: the given one, else the newest if it is unfinished and had the same input."""
    runs = f"{store.root}/{RUNS_FOLDER}"
    has = lambda run, name: fs.exists(spark, f"{runs}/{run}/{name}")
    known = fs.list_dir_names(spark, runs)
    if run_id is None:
        unfinished = [r for r in known if not has(r, "COMPLETE") and has(r, mark)]
        run_id = unfinished[-1] if unfinished else time.strftime("r%Y%m%d%H%M%S") + uuid.uuid4().hex[:6]
    elif run_id in known and (has(run_id, "COMPLETE") or not has(run_id, mark)):
        raise ValueError(f"run {run_id!r} is complete or had other input; give a new run id")
    fs.touch(spark, f"{runs}/{run_id}/{mark}")
    return run_id


def table_counts(store: TableStore, tables=REFRESH_TABLES) -> DataFrame:
    """``(table, rows)`` for stored tables: one count per table, unioned."""
    parts = [store.read(t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table"), "rows")
             for t in tables]
    return reduce(DataFrame.unionByName, parts)


def climate_refresh(spark: SparkSession, source_dir: str, store: TableStore, fmt: str = "parquet",
                    run_id: str | None = None, should_stop: Callable[[str], bool] | None = None) -> DataFrame:
    """Build all twelve tables from the raw inputs; return ``(table, rows)``.

    Without ``run_id`` an unfinished earlier run over the same input files is
    resumed, otherwise a new run starts.  A run id can be given again only to
    resume.  ``should_stop(table)``, if given, is asked before each table and
    may stop the run (``RefreshStopped``), as a scheduler's cancel would.
    Every table is replaced whole, so a second run yields the same tables, which
    can then be queried by name in SQL.
    """
    run = _open_run(spark, store, run_id, _input_mark(spark, source_dir, fmt))
    for table, build in _steps(spark, source_dir, store, fmt):
        if store.latest_tag(table) == run:
            continue
        if should_stop and should_stop(table):
            raise RefreshStopped(f"refresh {run} stopped before {table}")
        store.overwrite(build(), table, tag=run)
    fs.touch(spark, f"{store.root}/{RUNS_FOLDER}/{run}/COMPLETE")
    publish(store, REFRESH_TABLES)
    return table_counts(store)
