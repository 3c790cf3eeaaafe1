"""Streaming jobs: exactly-once ingest across restarts and the revision feed."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from comparing import diff_rows
from warmspell.operators import alerts
from warmspell.operators.grains import CITY
from warmspell.plans import queries as q
from warmspell.sources.readers import read_input
from warmspell.sources.schemas import CITY_READINGS, CITY_REVISIONS
from warmspell.sources.store import TableStore
from warmspell.streaming import jobs


def _land(df, folder, parts, start=0):
    """Write ``df`` as ``parts`` files landing one after another in ``folder``."""
    with_part = df.withColumn("_part", F.floor(F.rand(7) * parts))
    for i in range(parts):
        (with_part.filter(F.col("_part") == i).drop("_part").coalesce(1)
                  .write.parquet(f"{folder}/_staging/{start + i}"))
        staged = [f for f in os.listdir(f"{folder}/_staging/{start + i}") if f.endswith(".parquet")]
        os.rename(f"{folder}/_staging/{start + i}/{staged[0]}", f"{folder}/part-{start + i:03d}.parquet")


def test_ingest_survives_restarts(spark, data_root, scratch):
    source = read_input(spark, f"{data_root}/odd", "city_readings")
    landing, table, checkpoint = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/cp"
    halves = source.randomSplit([0.5, 0.5], 3)
    _land(halves[0], landing, 2, 0)
    jobs.ingest_files(spark, landing, table, checkpoint, max_files_per_trigger=1)
    jobs.ingest_files(spark, landing, table, checkpoint)
    _land(halves[1], landing, 2, 2)
    jobs.ingest_files(spark, landing, table, checkpoint, max_files_per_trigger=1)
    assert diff_rows(spark.read.parquet(table).collect(), source.collect()) == []


def _forget_last_commit(checkpoint):
    """Leave a checkpoint as a stop between a batch's table write and its commit does."""
    last = max((n for n in os.listdir(f"{checkpoint}/commits") if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")


def test_corrections_withdraw_alerts(spark, scratch):
    # Made-up messages about one city whose Januaries were 1, 2 and 3 degrees.
    silver = spark.createDataFrame([("a", "b", dt.date(y, 1, 1), t) for y, t in ((2000, 1.0), (2001, 2.0), (2002, 3.0), (2003, None))],
                                   "country string, city string, date date, AverageTemperature double")
    store = TableStore(spark, f"{scratch}/store")
    store.overwrite(alerts.month_norms(silver), jobs.NORMS_TABLE)
    standing = []
    for n, (day, value) in enumerate([(5, 9.0), (3, 2.0), (7, 2.5), (6, 9.0), (8, None), (9, 3.5)]):
        message = (n, dt.datetime(2016, 2, day), "2016-01-01", value, None, "b", "a", None, None)
        _land(spark.createDataFrame([message], CITY_REVISIONS), f"{scratch}/landing", 1, n)
        jobs.watch_warm_months(spark, f"{scratch}/landing", store, f"{scratch}/cp")
        standing.append([(r.AverageTemperature, r.temperature_anomaly, r.anomaly_stddev) for r in jobs.read_alerts(store).collect()])
    assert standing == [[(9.0, 7.0, 1.0)], [(9.0, 7.0, 1.0)], [], [], [], [(3.5, 1.5, 1.0)]]


FROM_FOLDERS = {
    "latest_city_month_stream": ("date", "AverageTemperature", [(dt.date(2016, 2, 1), 1.0)]),
    "city_revision_upsert": ("date", "AverageTemperature", [(dt.date(2000, 1, 1), 1.0), (dt.date(2001, 1, 1), 2.0), (dt.date(2002, 1, 1), 3.0),
                                                            (dt.date(2016, 1, 1), 9.0), (dt.date(2016, 2, 1), 1.0)]),
    "revision_arrivals_daily": ("day", "messages", [(dt.date(2016, 2, 5), 1), (dt.date(2016, 3, 5), 1)]),
    "warm_month_alerts": ("date", "AverageTemperature", [(dt.date(2016, 1, 1), 9.0)]),
    "streaming_city_ingest": ("dt", "AverageTemperature", [("2000-01-01", 1.0), ("2001-01-01", 2.0), ("2002-01-01", 3.0)]),
    "revision_dedup_stream": ("revision_id", "AverageTemperature", [(1, 9.0), (2, 1.0)]),
}


@pytest.mark.parametrize("name", FROM_FOLDERS)
def test_streams_read_tables_written_by_several_tasks(spark, scratch, name):
    # Made-up readings and messages about one city; one message is delivered twice.
    readings = [(f"{2000 + n}-01-01", 1.0 + n, None, "b", "a", None, None) for n in range(3)]
    messages = [(n, dt.datetime(2016, n + 1, 5), f"2016-0{n}-01", t, None, "b", "a", None, None) for n, t in ((1, 9.0), (2, 1.0), (1, 9.0))]
    spark.createDataFrame(readings, CITY_READINGS).repartition(3).write.parquet(f"{scratch}/city_readings.parquet")
    spark.createDataFrame(messages, CITY_REVISIONS).repartition(3).write.parquet(f"{scratch}/city_revisions.parquet")
    *columns, want = FROM_FOLDERS[name]
    assert sorted(tuple(r) for r in getattr(q, name)(spark, scratch).select(*columns).collect()) == want
