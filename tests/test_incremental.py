"""Refreshing city indicators after revisions rewrites only the parts that hold a changed city."""

import os

import pytest
from pyspark.sql import functions as F

from warmspell.operators import indicators
from warmspell.operators.grains import CITY
from warmspell.plans import layers
from warmspell.sources.readers import read_input
from warmspell.sources.store import TableStore


def _files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names}


@pytest.fixture
def city(spark, data_root, scratch):
    store = TableStore(spark, scratch)
    silver = layers.silver_from_source(spark, f"{data_root}/odd", CITY)
    store.overwrite(silver, CITY.silver_table)
    return store, store.read(CITY.silver_table), read_input(spark, f"{data_root}/odd", "city_revisions")


def test_dealt_tables(spark, scratch):
    store = TableStore(spark, scratch)
    rows = spark.createDataFrame([(i % 7, i) for i in range(50)], "k int, v int")
    store.overwrite_dealt(rows, "t", ["k"], 5)
    store.replace_parts(rows.where("k = 3").withColumn("v", F.lit(-1)), "t", ["k"])
    part = store.read("t").where("v = -1").count()
    assert part == 7 and store.read("t", []).count() == 0
    assert store.read("t").columns == ["k", "v"]
    # A write that did not finish stays unseen.
    os.remove(f"{store.latest_path('t')}/_SUCCESS")
    assert sorted(map(tuple, store.read("t").collect())) == sorted(map(tuple, rows.collect()))
    store.overwrite_dealt(rows.limit(0), "t", ["k"], 5)
    assert store.read("t").count() == 0 and store.part_count("t") is None
    with pytest.raises(ValueError):
        store.replace_parts(rows, "t", ["k"])
