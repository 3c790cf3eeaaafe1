"""The command line runs a named query and the refresh."""

import os

from warmspell.__main__ import main, query_names


def test_query_names_cover_the_catalog():
    assert "gold_country_indicators" in query_names() and "climate_refresh" in query_names()


def test_query_writes_parquet(spark, data_root, scratch):
    out = os.path.join(scratch, "gold")
    assert main(["query", "gold_country_indicators", "--source", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_refresh_builds_the_tables(spark, data_root, scratch):
    assert main(["refresh", "--source", os.path.join(data_root, "sf0.001"), "--warehouse", scratch]) == 0
    assert os.path.isdir(os.path.join(scratch, "gold_climate_city_indicators"))
