"""Whole-table writes, widening, and the restartable full refresh."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from comparing import diff_rows
from warmspell.operators.grains import CITY, COUNTRY
from warmspell.plans import layers, refresh
from warmspell.session import work_root
from warmspell.sources import fs
from warmspell.sources.readers import read_input
from warmspell.sources.store import TableStore


def test_overwrite_replaces_and_self_overwrite_works(spark, scratch):
    store = TableStore(spark, scratch)
    store.overwrite(spark.range(5), "t")
    store.overwrite(store.read("t").withColumn("id", F.col("id") * 10), "t")
    assert sorted(r.id for r in store.read("t").collect()) == [0, 10, 20, 30, 40]


def test_unfinished_snapshot_is_invisible(spark, scratch):
    store = TableStore(spark, scratch)
    store.overwrite(spark.range(3), "t")
    half = f"{store.table_dir('t')}/v00000002"
    spark.range(100).write.parquet(half)
    fs.remove_own(spark, f"{half}/_SUCCESS")
    assert store.read("t").count() == 3
    store.overwrite(spark.range(7), "t")
    assert store.read("t").count() == 7


def test_widening_keeps_columns_and_refuses_type_change(spark, scratch):
    store = TableStore(spark, scratch)
    store.overwrite(spark.createDataFrame([(1, "a", 1.5)], "k int, s string, old double"), "t")
    store.overwrite_widening(spark.createDataFrame([(2, "b", 7)], "k int, s string, new int"), "t")
    row = store.read("t").first()
    assert store.read("t").columns == ["k", "s", "old", "new"]
    assert (row.k, row.s, row.old, row.new) == (2, "b", None, 7)
    with pytest.raises(TypeError):
        store.overwrite_widening(spark.createDataFrame([("x",)], "k string"), "t")


def _table_rows(store):
    return {t: store.read(t).collect() for t in refresh.REFRESH_TABLES}


def test_refresh_twice_and_restart_give_the_same_tables(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    clean = TableStore(spark, f"{scratch}/clean")
    first = {r.table: r.rows for r in refresh.climate_refresh(spark, source, clean).collect()}
    again = {r.table: r.rows for r in refresh.climate_refresh(spark, source, clean).collect()}
    assert first == again and len(first) == 12
    expected = _table_rows(clean)

    store = TableStore(spark, f"{scratch}/restarted")
    with pytest.raises(refresh.RefreshStopped):
        refresh.climate_refresh(spark, source, store, should_stop=lambda t: t == CITY.silver_table)
    assert not store.exists(CITY.silver_table)

    # A write that fails part-way through, as a lost job would.
    original = layers.gold_city

    def failing(silver):
        boom = F.udf(lambda x: 1 // 0 if x == "Bekibuba" else 0, "int")
        return original(silver).withColumn("high_climate_risk", boom(F.col("city")))

    layers.gold_city = failing
    try:
        with pytest.raises(Exception):
            refresh.climate_refresh(spark, source, store)
    finally:
        layers.gold_city = original
    with pytest.raises(FileNotFoundError):
        store.read(CITY.gold_table)

    resumed = {r.table: r.rows for r in refresh.climate_refresh(spark, source, store).collect()}
    assert resumed == first
    got = _table_rows(store)
    for table in refresh.REFRESH_TABLES:
        assert diff_rows(got[table], expected[table]) == [], table


def test_refresh_resumes_only_over_the_same_input(spark, data_root, scratch):
    store = TableStore(spark, scratch)
    with pytest.raises(refresh.RefreshStopped):
        refresh.climate_refresh(spark, f"{data_root}/sf0.001", store, run_id="first", should_stop=lambda t: t == CITY.silver_table)
    with pytest.raises(ValueError, match="other input"):
        refresh.climate_refresh(spark, f"{data_root}/odd", store, run_id="first")
    rows = {r.table: r.rows for r in refresh.climate_refresh(spark, f"{data_root}/odd", store, run_id="second").collect()}
    assert rows[COUNTRY.bronze_table] == read_input(spark, f"{data_root}/odd", "country_readings").count()
    with pytest.raises(ValueError, match="complete"):
        refresh.climate_refresh(spark, f"{data_root}/odd", store, run_id="second")
    by_name = spark.sql(f"SELECT count(*) AS n FROM {COUNTRY.gold_table}").first().n
    assert by_name == rows[COUNTRY.gold_table]
    # The first run resumes over its own input, and replaces what the second wrote.
    rows = {r.table: r.rows for r in refresh.climate_refresh(spark, f"{data_root}/sf0.001", store).collect()}
    assert rows[COUNTRY.bronze_table] == read_input(spark, f"{data_root}/sf0.001", "country_readings").count()


def test_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_root(SimpleNamespace(conf={}, sparkContext=context))


def test_empty_table_keeps_its_schema(spark, scratch):
    store = TableStore(spark, scratch)
    store.overwrite(spark.range(0).selectExpr("id", "cast(id as string) as s"), "empty")
    assert store.read("empty").count() == 0 and store.read("empty").columns == ["id", "s"]
    store.overwrite_widening(spark.range(2).selectExpr("id", "id * 2 as extra"), "empty")
    assert store.read("empty").columns == ["id", "s", "extra"] and store.read("empty").count() == 2
