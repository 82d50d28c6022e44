"""Nearest stations across the date line, dedup, harmonising and the two-round median fill."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tarmac.operators import weather


def test_nearest_station_crosses_the_date_line(spark):
    points = spark.createDataFrame([("P", 0.0, 179.5), ("Q", None, 10.0)], "code string, lat double, lon double")
    stations = spark.createDataFrame(
        [("a", 0.0, -179.5), ("b", 0.0, 177.5), ("c", 1.5, 179.5)], "station string, lat double, lon double"
    )
    rows = weather.nearest_station(points, stations).collect()
    assert len(rows) == 1
    assert rows[0]["station"] == "a" and rows[0]["distance_km"] == pytest.approx(111.195, abs=1e-3)


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dl = math.radians(b[1]) - math.radians(a[1])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def test_nearest_station_matches_brute_force(spark):
    rng = random.Random(11)
    pts = [(f"p{i}", rng.uniform(-89, 89), rng.uniform(-180, 180)) for i in range(60)]
    sts = [(f"s{i:03d}", rng.uniform(-89, 89), rng.uniform(-180, 180)) for i in range(150)]
    sts.append(("s999", sts[0][1], sts[0][2]))  # two stations at the same place: the lower id wins
    got = {
        r["code"]: (r["station"], r["distance_km"])
        for r in weather.nearest_station(
            spark.createDataFrame(pts, "code string, lat double, lon double"),
            spark.createDataFrame(sts, "station string, lat double, lon double"),
        ).collect()
    }
    for code, lat, lon in pts:
        best = min(sts, key=lambda s: (_haversine((lat, lon), (s[1], s[2])), s[0]))
        assert got[code][0] == best[0]
        assert got[code][1] == pytest.approx(_haversine((lat, lon), (best[1], best[2])), rel=1e-9)


def test_latest_reading_keeps_its_nulls(spark):
    ts = dt.datetime(2020, 1, 1)
    rows = [("s", ts, 5.0, dt.datetime(2020, 1, 2)), ("s", ts, None, dt.datetime(2020, 1, 3))]
    df = spark.createDataFrame(rows, "station string, time timestamp_ntz, tavg double, fetched_at timestamp_ntz")
    out = weather.latest_readings(df).collect()
    assert len(out) == 1 and out[0]["tavg"] is None


def test_harmonize_prefers_canonical_then_aliases(spark):
    rows = [("2020-01-01", "A", None, 2.0, 3.0, 9), ("2020-01-02", "A", 1.0, 2.0, 3.0, 9), ("2020-01-03", "A", None, None, 3.0, 9)]
    df = spark.createDataFrame(rows, "time string, Origin string, wspd double, wsp double, ws double, extra int")
    out = {r["date"]: r["wspd"] for r in weather.harmonize_columns(df).collect()}
    assert out == {dt.date(2020, 1, 1): 2.0, dt.date(2020, 1, 2): 1.0, dt.date(2020, 1, 3): 3.0}
    assert "extra" not in weather.harmonize_columns(df).columns


def test_two_round_median_fill(spark):
    months = [1, 1, 1, 1, 1, 2, 2, 3]
    xs = [1.0, 3.0, None, None, None, 10.0, 20.0, None]
    df = spark.createDataFrame(list(zip(range(8), months, xs)), "i int, Month int, x float")
    out = [r["x"] for r in weather.fill_group_median(df, ["x"]).orderBy("i").collect()]
    assert out == [1.0, 3.0, 2.0, 2.0, 2.0, 10.0, 20.0, 2.0]


def test_fill_within_scope_never_crosses(spark):
    rows = [("A", 1, 1.0), ("A", 1, None), ("B", 1, None), ("B", 2, None)]
    df = spark.createDataFrame(rows, "Origin string, Month int, x float")
    out = sorted((r["Origin"], r["x"]) for r in weather.fill_group_median(df, ["x"], scope=("Origin",)).collect())
    assert out == [("A", 1.0), ("A", 1.0), ("B", None), ("B", None)]


def test_join_keeps_row_count_and_null_keys_match_nothing(spark):
    flights = spark.createDataFrame(
        [(dt.date(2020, 1, 1), "A", "B", 1), (dt.date(2020, 1, 1), None, "A", 1)],
        "FlightDate date, Origin string, Dest string, Month int",
    )
    daily = spark.createDataFrame([(dt.date(2020, 1, 1), "A", 5.0)], "date date, Origin string, tavg float")
    for m in weather.MEASURES[1:]:
        daily = daily.withColumn(m, F.lit(None).cast("float"))
    out = weather.join_weather(flights, daily).orderBy(F.col("Origin").asc_nulls_last()).collect()
    assert len(out) == 2
    assert out[0]["tavg"] == 5.0 and out[0]["dest_tavg"] is None
    assert out[1]["tavg"] is None and out[1]["dest_tavg"] == 5.0


def test_nearest_station_of_few_far_apart(spark):
    rng = random.Random(8)
    places = [(60.0, 10.0), (88.0, -170.0), (-89.5, 30.0), (0.0, 180.0), (0.0, -179.9)]
    points = spark.createDataFrame([(f"P{i}", *p) for i, p in enumerate(places)], "code string, lat double, lon double")
    for count in (1, 2, 3, 5):
        sites = [(0.0, 10.0), (60.0, -100.0)] if count == 2 else [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(count)]
        stations = spark.createDataFrame([(f"S{i}", *s) for i, s in enumerate(sites)], "station string, lat double, lon double")
        found = {r["code"]: r["station"] for r in weather.nearest_station(points, stations).collect()}

        def angle(a, b):
            (p1, l1), (p2, l2) = (tuple(map(math.radians, x)) for x in (a, b))
            return math.acos(max(-1, min(1, math.sin(p1) * math.sin(p2) + math.cos(p1) * math.cos(p2) * math.cos(l1 - l2))))

        assert found == {f"P{i}": f"S{min(range(len(sites)), key=lambda j: angle(p, sites[j]))}" for i, p in enumerate(places)}


def test_station_names_the_airport_when_origin_is_absent(spark):
    feed = spark.createDataFrame([("2020-01-01", "AAA", 1.0)], "date string, station string, tavg double")
    assert weather.harmonize_columns(feed).first()["Origin"] == "AAA"
    both = feed.withColumn("Origin", F.lit(None).cast("string"))
    assert weather.harmonize_columns(both).first()["Origin"] is None


def test_fill_values_from_flight_counts_equal_those_over_joined_flights(spark):
    rng = random.Random(6)
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(90)]
    flights = [(rng.choice(days), rng.choice(["A", "A", "B", "C", None]), rng.choice("ABCD"), rng.choice([1, 2, 3, None])) for _ in range(900)]
    flights = spark.createDataFrame(flights, "FlightDate date, Origin string, Dest string, Month int")
    reading = lambda: [rng.choice([None, float(rng.randrange(20))]) for _ in weather.MEASURES[:-1]]
    columns = "date date, Origin string, " + ", ".join(f"{m} float" for m in weather.MEASURES)
    daily = spark.createDataFrame([(d, code, *reading(), None) for d in days for code in "ABD" if rng.random() < 0.7], columns)
    joined = weather.join_weather(flights, daily)
    for scope in ((), ("Origin",)):
        want = weather.fit_fill_values(joined, weather.WEATHER_COLUMNS, "Month", scope)
        found = weather.fit_weather_fill(flights, daily, "Month", scope)
        for a, b in zip(want, found):
            assert sorted(map(str, a.select(*b.columns).collect())) == sorted(map(str, b.collect()))
            assert set(a.columns) == set(b.columns)


def test_no_median_runs_over_joined_flights(spark, monkeypatch):
    seen, percentile = [], F.percentile
    monkeypatch.setattr(F, "percentile", lambda col, share, times: seen.append(times) or percentile(col, share, times))
    flights = spark.createDataFrame([(dt.date(2020, 1, 1), "A", "B", 1)] * 50, "FlightDate date, Origin string, Dest string, Month int")
    daily = spark.createDataFrame([(dt.date(2020, 1, 1), "A", 5.0)], "date date, Origin string, tavg float")
    daily = daily.select("*", *[F.lit(None).cast("float").alias(m) for m in weather.MEASURES[1:]])
    out = weather.merge_weather(flights, daily)
    assert seen and all("n" in str(times) for times in seen)
    assert "percentile" not in out._jdf.queryExecution().optimizedPlan().toString()
    assert weather.flight_weather_days(flights, daily, ["Month"]).count() == 2
    assert out.filter("tavg = 5 and dest_tavg is null").count() == 50
