"""Stored tables by name in SQL."""

from warmspell.plans.queries import GRAIN_AGREEMENT
from warmspell.sources.catalog import publish
from warmspell.sources.store import TableStore


def _store(spark, store, country, state, city):
    for name, rows in (("country", country), ("state", state), ("city", city)):
        store.overwrite(spark.createDataFrame(rows, "country string, year int, high_climate_risk int"), f"gold_climate_{name}_indicators")
    publish(store)


def test_the_same_statement_follows_a_later_refresh(spark, scratch):
    store = TableStore(spark, f"{scratch}/ta`bles")
    _store(spark, store, [("a", 2000, 1), ("A", 2000, 0)], [("a", 2000, 1), ("a", 2000, 0)], [("b", 1999, 1)] * 3)
    first = {tuple(r) for r in spark.sql(GRAIN_AGREEMENT).collect()}
    assert first == {("a", 2000, 1, 2, 1, 0, 0), ("A", 2000, 0, 0, 0, 0, 0), ("b", 1999, None, 0, 0, 3, 3)}
    _store(spark, store, [("a", 2001, 0)], [("a", 2001, 1)], [("a", 2001, 0)])
    for session in (spark, spark.newSession()):
        assert {tuple(r) for r in session.sql(GRAIN_AGREEMENT).collect()} == {("a", 2001, 0, 1, 1, 1, 0)}


def test_dealt_tables_are_published_whole(spark, scratch):
    store = TableStore(spark, scratch)
    store.overwrite_dealt(spark.range(40), "dealt_numbers", ["id"], 4)
    store.replace_parts(spark.range(40), "dealt_numbers", ["id"])
    publish(store)
    assert spark.sql("SELECT count(*), sum(id) FROM dealt_numbers").first()[:] == (40, 780)
