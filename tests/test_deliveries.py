"""Deliveries rewrite only the months whose cleaned rows changed."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tarmac.operators.cleaning import clean_rows
from tarmac.plans.deliveries import month_fingerprints, publish_changed_months, read_published
from tarmac.session import read_table


def test_only_changed_months_are_written(spark, small_dir, tmp_path):
    raw, out = read_table(spark, small_dir, "flight_records"), str(tmp_path / "published")
    text = F.coalesce("FlightDate", F.lit(""))
    doubled = raw.unionByName(raw.filter(text == "2020-05-04"))
    files = lambda: {p: p.stat().st_mtime_ns for p in Path(out).rglob("*.parquet")}

    def deliver(rows):
        report = {r["month"]: (r["n_rows"], r["written"]) for r in publish_changed_months(rows, out).collect()}
        want = clean_rows(rows).withColumn("month", F.month("FlightDate").cast("tinyint"))
        found = read_published(spark, out).select(want.columns)
        assert found.exceptAll(want).isEmpty() and want.exceptAll(found).isEmpty()
        assert {m: n for m, (n, _) in report.items()} == {r["month"]: r["count"] for r in want.groupBy("month").count().collect()}
        return {m for m, (_, written) in report.items() if written}

    assert deliver(raw.filter((text != "2020-03-01") & ~text.startswith("2020-12"))) == set(range(1, 12))
    assert deliver(raw) == {3, 12}
    before = files()
    # Neither another order nor a cancelled flight more changes the cleaned rows.
    assert deliver(raw.unionByName(raw.filter("Cancelled = 1").limit(5)).orderBy("Tail_Number")) == set()
    assert files() == before
    assert deliver(doubled) == {5}
    assert deliver(raw.filter(~text.startswith("2020-12"))) == {5}
    assert before.items() <= files().items()


def test_fingerprints_tell_places_of_nulls_and_repeats(spark):
    rows = lambda data: month_fingerprints(spark.createDataFrame(data, "month int, a int, b int")).collect()
    one = rows([(1, None, 5), (1, 2, 3)])
    assert one == rows([(1, 2, 3), (1, None, 5)])
    assert one != rows([(1, 5, None), (1, 2, 3)])
    assert rows([(1, 2, 3)] * 2 + [(1, 4, 4)]) != rows([(1, 4, 4)] * 2 + [(1, 2, 3)])


def test_nothing_published(spark, tmp_path):
    with pytest.raises(ValueError):
        read_published(spark, str(tmp_path))
