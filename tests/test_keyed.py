"""Keyed tables keep the newest row per key and write in proportion to what a batch changes."""

from __future__ import annotations

import os
import tempfile

import pytest

from tarmac.streaming.keyed import KeyedTable


@pytest.fixture
def table(spark):
    return KeyedTable(spark, f"{tempfile.mkdtemp(prefix='keyed-')}/t", ["k"], "n")


def _put(table, *rows):
    table.put(table.spark.createDataFrame(rows, "k string, n long"))


def _rows(table):
    return sorted(map(tuple, table.read().collect()), key=str)


def test_highest_order_wins_and_repeats_change_nothing(table):
    _put(table, ("a", 1), ("b", 5), (None, 1))
    for _ in range(3):
        _put(table, ("a", 2), ("b", 4), ("a", 1), (None, 3))
        assert _rows(table) == [("a", 2), ("b", 5), (None, 3)]


def test_small_batches_leave_a_large_table_in_place(table):
    table.put(table.spark.range(200_000).selectExpr("sha2(string(id), 256) AS k", "id AS n"))
    base = table.parts()[0]
    for n in range(20):
        _put(table, (f"new {n % 7}", n))
    assert table.parts()[0] == base
    assert len(table.parts()) <= 6
    # What merges replaced is gone but for the last one's parts.
    assert len(os.listdir(table.path)) <= 12
    assert table.read().count() == 200_007
    assert table.read().filter("k = 'new 5'").first()["n"] == 19


def test_unfinished_parts_are_not_read(spark, table):
    _put(table, ("a", 1))
    _put(table, ("b", 1))
    first, last = table.parts()[-1]
    os.makedirs(f"{table.path}/rows-{first}-{last + 1}")
    again = KeyedTable(spark, table.path, ["k"], "n")
    assert _rows(again) == [("a", 1), ("b", 1)]
    _put(again, ("c", 1))
    assert _rows(again) == [("a", 1), ("b", 1), ("c", 1)]


def test_reading_before_the_first_batch_is_an_error(table):
    with pytest.raises(ValueError):
        table.read()
