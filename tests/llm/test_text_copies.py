"""Exact copies, near copies and repeated passages against plain Python."""

import random

import pytest
from pyspark.sql import functions as F
from texts import SCHEMA, copies, fingerprint, invented_texts, linked, rows_of, sha256, table, without_repeats

from warmspell.llm.components import connected_components
from warmspell.llm.exact_duplicates import exact_duplicates
from warmspell.llm.near_duplicates import covering_masks, links_within, near_duplicates
from warmspell.llm.repeated_windows import remove_repeats


@pytest.fixture(scope="module")
def rows():
    return rows_of(invented_texts())


def test_exact_copies(spark, rows):
    assert {tuple(r) for r in exact_duplicates(table(spark, rows)).collect()} == copies(rows)


def test_exact_copies_survive_colliding_identifiers(spark, rows):
    poor = (lambda chunk: F.length(chunk), lambda chunk: F.substring(chunk, 1, 2))
    assert {tuple(r) for r in exact_duplicates(table(spark, rows), poor).collect()} == copies(rows)


def test_exact_copies_of_rows_without_id(spark):
    found = exact_duplicates(table(spark, [(None, "a", *[None] * 9), (3, "a", *[None] * 9), (None, "b", *[None] * 9)])).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in found) == [(0, 0, 1, True), (0, 3, 2, False), (3, 3, 2, True)]


def test_exact_copies_run_no_python(spark, rows):
    plan = exact_duplicates(table(spark, rows))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_near_copies(spark, rows):
    found = {r.doc_id: (r.fingerprint % 2 ** 64, r.component_id) for r in near_duplicates(table(spark, rows)).collect()}
    points = {i: fingerprint(t) for i, t, *_ in rows}
    roots = linked(points)
    assert found == {i: (points[i], roots[i]) for i in points}


@pytest.mark.parametrize("radius", [0, 2, 4])
def test_links_join_all_points_within_the_radius(spark, radius):
    draw = random.Random(radius)
    points = {0, 2 ** 64 - 1}
    for _ in range(12):
        point = draw.getrandbits(64)
        for _ in range(draw.choice((1, 2, 3, 15))):
            points.add(point)
            for _ in range(draw.randrange(radius + 2)):
                point ^= 1 << draw.randrange(64)
    signed = lambda p: p - 2 ** 64 if p >> 63 else p
    by_value = {signed(p): p for p in points}
    links = links_within(spark.createDataFrame([(p,) for p in by_value], "fingerprint long"), radius)
    got = {p: p for p in by_value} | {r.node: r.root for r in connected_components(links).collect()}
    assert got == linked(by_value, radius)


def test_some_mask_keeps_none_of_any_two_positions():
    masks = covering_masks(2)
    assert all(any(not m >> i & 1 and not m >> j & 1 for m in masks) for i in range(64) for j in range(64))


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 501), (501, 500), (7, 7), (None, 3)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 201)} | {501: 500}


@pytest.mark.parametrize("group_bytes", [12 << 20, 2000])
def test_repeated_passages(spark, rows, group_bytes):
    found = remove_repeats(table(spark, rows), group_bytes=group_bytes).collect()
    got = {(r.doc_id, r.n_words, sum(s.end - s.start for s in r.removed), sha256(r.text)) for r in found}
    assert got == without_repeats(rows)
    assert all(a.end < b.start for r in found for a, b in zip(r.removed, r.removed[1:]))  # maximal


def test_repeated_rows_are_one_document(spark):
    text = " ".join(f"w{i}" for i in range(30))
    found = remove_repeats(table(spark, [(1, text, *[None] * 9)] * 2 + [(None, text, *[None] * 9)])).collect()
    assert sorted((r.doc_id or 9, r.text) for r in found) == [(1, text), (1, text), (9, "")]


@pytest.mark.parametrize("operation", [exact_duplicates, near_duplicates, remove_repeats])
def test_empty_table(spark, operation):
    assert operation(spark.createDataFrame([], SCHEMA)).collect() == []
