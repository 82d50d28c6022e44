"""Single-step operators on small hand-built frames."""

from __future__ import annotations

import pytest

from tarmac.operators import cleaning, features, weather


def test_cleaning_steps(spark):
    df = spark.createDataFrame(
        [("2020-01-01", "A", "B", "5", "1.00", 0.0, "x"), ("2020-01-01", "NA", "B", "5", "0", 0.0, "y"),
         ("2020-01-01", "A", "B", "junk", None, 1.0, "z")],
        "FlightDate string, Origin string, Dest string, ArrDelayMinutes string, Cancelled string, Diverted double, Tail_Number string",
    )
    kept = cleaning.drop_missing(df)
    assert kept.count() == 2
    coerced = cleaning.coerce_small_ints(cleaning.coerce_measures(kept))
    rows = sorted((r["ArrDelayMinutes"], r["Cancelled"], r["Diverted"]) for r in coerced.collect())
    assert rows == [(0.0, 0, 1), (5.0, 1, 0)]
    assert cleaning.drop_flagged(coerced).count() == 0
    assert "Tail_Number" not in cleaning.drop_columns(df).columns


def test_select_and_drop_all_null(spark):
    df = spark.createDataFrame([(1, None, 0), (2, None, 1)], "a int, tsun double, Delayed int")
    assert features.select_features(df, ["a"], ["missing_ok"]).columns == ["a", "Delayed"]
    with pytest.raises(ValueError):
        features.select_features(df, ["nope"])
    assert features.drop_all_null_columns(df, ["tsun", "a"]).columns == ["a", "Delayed"]


def test_prefix_and_dedup(spark):
    daily = spark.createDataFrame([("2020-01-01", "A", 1.0, 1), ("2020-01-01", "A", None, 2)], "date string, Origin string, tavg double, v int")
    assert weather.prefix_columns(daily.drop("v")).columns == ["date", "Origin", "dest_tavg"]
    out = weather.dedup_keep_last(daily, ["date", "Origin"], "v").collect()
    assert len(out) == 1 and out[0]["tavg"] is None


def test_threshold_and_calendar(spark):
    import datetime as dt

    from tarmac.functions import apply_threshold, calendar_features

    df = spark.createDataFrame([(0.5, dt.date(2020, 1, 5)), (0.49, dt.date(2020, 1, 6)), (None, None)], "s double, d date")
    cal = calendar_features("d")
    rows = df.select(apply_threshold("s").alias("p"), cal["Month"].alias("m"), cal["DayOfWeek"].alias("w")).collect()
    assert [tuple(r) for r in rows] == [(1, 1, 7), (0, 1, 1), (0, None, None)]
