"""Structured Streaming jobs over arriving files.

Each job keeps its progress in a checkpoint folder, so a stopped job restarts
where it left off.  Sinks are either Spark's file sink, whose commit log makes
the output exactly-once (such a table belongs to one checkpoint), or
``foreachBatch`` writes that merge by maximum or by message id.  These may see a
message any number of times: a batch replayed after a failure, or a whole feed
read again under a new checkpoint, leaves the same result.
``available_now=True`` processes what has landed and stops, which suits
scheduled runs; ``False`` keeps the query running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from warmspell.operators import alerts
from warmspell.operators import revisions as rev
from warmspell.operators.grains import CITY
from warmspell.sources import fs
from warmspell.sources.schemas import CITY_READINGS, CITY_REVISIONS
from warmspell.sources.store import TableStore, part_of


def read_stream(spark: SparkSession, folder: str, schema: StructType, glob: str | None = None,
                fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Files landing in ``folder``, in arrival order, with a declared schema.  With
    ``glob``, only files of matching names and those within folders of matching names,
    as a table written by several tasks is such a folder."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(f"{folder.rstrip('/')}/{glob}" if glob else folder)


def _run(writer, available_now: bool):
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def ingest_files(spark: SparkSession, folder: str, table_path: str, checkpoint: str, schema: StructType = CITY_READINGS,
                 glob: str | None = None, fmt: str = "parquet", available_now: bool = True,
                 max_files_per_trigger: int | None = None):
    """Append every landing file's rows, unchanged, to the table at ``table_path``
    exactly once.  Read the table back with ``spark.read.parquet(table_path)``:
    the sink's commit log hides files of uncommitted batches."""
    stream = read_stream(spark, folder, schema, glob, fmt, max_files_per_trigger)
    writer = (stream.writeStream.format("parquet").outputMode("append")
                    .option("checkpointLocation", checkpoint).option("path", table_path))
    return _run(writer, available_now)


def dedup_revisions(spark: SparkSession, folder: str, table_path: str, checkpoint: str, glob: str | None = None,
                    available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep each revision message once, however late its copy arrives.

    The stream's state remembers every ``revision_id`` seen; no watermark is
    set because a copy may arrive at any time.  Output goes to a file sink.
    """
    stream = read_stream(spark, folder, CITY_REVISIONS, glob, max_files_per_trigger=max_files_per_trigger)
    writer = (rev.distinct_messages(stream).writeStream.format("parquet").outputMode("append")
                 .option("checkpointLocation", checkpoint).option("path", table_path))
    return _run(writer, available_now)


WINNERS_TABLE = "city_revision_winners"
BASE_SUFFIX = "_before_revisions"
APPLIED = "revised-"


def _winners_tag(store: TableStore) -> str | None:
    """Tag of a table that holds the newest stored winners."""
    path = store.latest_path(WINNERS_TABLE)
    return APPLIED + path.rsplit("/", 1)[-1] if path else None


def sync_revised_table(store: TableStore, silver_table: str) -> bool:
    """Rewrite ``silver_table`` as its base with all stored winners applied,
    unless it already reflects the newest winners snapshot.  Returns whether it
    wrote.  The base is the table as cleaning last wrote it, before any
    revision, kept under ``<silver_table>_before_revisions``; a newer write by
    cleaning (a snapshot not tagged by this function) becomes the base."""
    tag, applied = _winners_tag(store), store.latest_tag(silver_table)
    if tag is None or applied == tag:
        return False
    base_table = silver_table + BASE_SUFFIX
    if not store.exists(base_table) or not (applied or "").startswith(APPLIED):
        store.overwrite(store.read(silver_table), base_table)
    store.overwrite(rev.apply_revisions(store.read(base_table), store.read(WINNERS_TABLE)), silver_table, tag=tag)
    return True


def upsert_revisions(spark: SparkSession, folder: str, store: TableStore, checkpoint: str, silver_table: str,
                     glob: str | None = None, available_now: bool = True, max_files_per_trigger: int | None = None,
                     sync_each_batch: bool | None = None):
    """Apply arriving revisions to the stored cleaned city table.

    Each micro-batch only merges its winners into the stored winners table
    (latest issue time per city-month, a table the size of the feed).  The large
    cleaned table is rewritten from its pre-revision base with all winners
    applied once per run - after an ``available_now`` run, or after every batch
    of a continuous query (``sync_each_batch``).  Merging by maximum applies
    nothing twice; late and out-of-order revisions still win by issue
    time.  A stop between the two steps is repaired by the next run.
    """
    sync_each_batch = (not available_now) if sync_each_batch is None else sync_each_batch
    sync_revised_table(store, silver_table)

    def apply_batch(batch: DataFrame, batch_id: int):
        found = rev.winners(batch)
        store.overwrite(rev.merge_winners(store.read(WINNERS_TABLE), found) if store.exists(WINNERS_TABLE) else found, WINNERS_TABLE)
        if sync_each_batch:
            sync_revised_table(store, silver_table)

    stream = read_stream(spark, folder, CITY_REVISIONS, glob, max_files_per_trigger=max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    query = _run(writer, available_now)
    if available_now:
        sync_revised_table(store, silver_table)
    return query


def arrivals_daily(spark: SparkSession, folder: str, marks_path: str, checkpoint: str, glob: str | None = None,
                   available_now: bool = True, max_files_per_trigger: int | None = None):
    """Monitor the revision feed, accepting late messages for any day.

    Each micro-batch appends a few bytes for each message to ``marks_path``; ``arrivals_totals``
    counts every message once, however often it was delivered or read.
    """
    stream = read_stream(spark, folder, CITY_REVISIONS, glob, max_files_per_trigger=max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int):
        rev.arrival_marks(batch).write.mode("append").parquet(marks_path)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def arrivals_totals(spark: SparkSession, marks_path: str) -> DataFrame:
    """The feed's counts per UTC day of issue."""
    if not fs.exists(spark, marks_path):
        return rev.count_arrivals(rev.arrival_marks(spark.createDataFrame([], CITY_REVISIONS)))
    return rev.count_arrivals(spark.read.parquet(marks_path))


LATEST_TABLE = "latest_city_month"


def latest_city_months(spark: SparkSession, folder: str, store: TableStore, checkpoint: str, glob: str | None = None,
                       available_now: bool = True, max_files_per_trigger: int | None = None):
    """A live table of each city's most recent published month.

    A streaming aggregation in update mode keeps one state row per city; each
    micro-batch's changed cities are merged into the stored table, where the
    later month wins, then the later issue time and the greater message id.
    Read the table with ``read_latest_months``.
    """
    stream = read_stream(spark, folder, CITY_REVISIONS, glob, max_files_per_trigger=max_files_per_trigger)
    state = rev.latest_month(stream)

    def upsert(batch: DataFrame, batch_id: int):
        store.overwrite(rev.merge_latest(store.read(LATEST_TABLE), batch) if store.exists(LATEST_TABLE) else batch, LATEST_TABLE)

    writer = (state.writeStream.outputMode("update").foreachBatch(upsert)
                   .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def read_latest_months(store: TableStore) -> DataFrame:
    """Each city's most recent published month: its temperature and when it was issued."""
    return store.read(LATEST_TABLE).select(*rev.LATEST_COLUMNS)


NORMS_TABLE = "city_month_norms"
JUDGED_TABLE = "city_months_judged"
ARRIVED_TABLE = "city_months_arrived"
# Parts of the table of judged months; a batch rewrites only those that hold a city it speaks of.
JUDGED_PARTS = 16


def watch_warm_months(spark: SparkSession, folder: str, store: TableStore, checkpoint: str, glob: str | None = None,
                      available_now: bool = True, max_files_per_trigger: int | None = None):
    """Raise an alert for each published city month that is unusually warm, and withdraw it if a
    later message corrects the month.

    The norms of all cities and seasons (``alerts.month_norms``) are read from ``NORMS_TABLE``.  Each
    batch's months are merged into the stored ones, where the latest message of a month wins, so a
    batch may be applied any number of times.  Read the alerts with ``read_alerts``.
    """
    keys = list(CITY.keys)
    stream = read_stream(spark, folder, CITY_REVISIONS, glob, max_files_per_trigger=max_files_per_trigger)

    def judge(batch: DataFrame, batch_id: int):
        store.overwrite(alerts.judged_months(batch, store.read(NORMS_TABLE)), ARRIVED_TABLE)
        arrived = store.read(ARRIVED_TABLE)
        parts = store.part_count(JUDGED_TABLE) if store.exists(JUDGED_TABLE) else None
        if parts is None:
            store.overwrite_dealt(arrived, JUDGED_TABLE, keys, JUDGED_PARTS)
        elif touched := {r[0] for r in arrived.select(part_of(keys, parts)).distinct().collect()}:  # at most ``parts``
            store.replace_parts(rev.merge_winners(store.read(JUDGED_TABLE, touched), arrived), JUDGED_TABLE, keys)

    return _run(stream.writeStream.foreachBatch(judge).option("checkpointLocation", checkpoint), available_now)


def read_alerts(store: TableStore) -> DataFrame:
    """The alerts that stand."""
    return alerts.warm_alerts(store.read(JUDGED_TABLE))
