"""Jobs without exact SQL, checked against their stated bounds and laws on the given tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tarmac.plans import evaluation, flights, weather


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def test_delay_quantiles_within_rank_bounds(spark, folder):
    got = flights.delay_quantiles_by_origin(spark, folder).collect()
    clean = flights.cleaned_text_flights(spark, folder).select("Origin", F.col("ArrDelayMinutes").cast("double").alias("v"))
    values: dict[str, list[float]] = {}
    for r in clean.collect():
        values.setdefault(r["Origin"], []).append(r["v"])
    for row in got:
        vs = sorted(values[row["Origin"]])
        n = len(vs)
        assert row["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[name]
            lo_rank = sum(1 for x in vs if x < v) + 1
            hi_rank = sum(1 for x in vs if x <= v)
            lo, hi = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
            assert hi_rank >= lo and lo_rank <= hi, (row["Origin"], name)


def test_binned_auc_within_bound(spark, folder):
    exact = {r["model"]: r["auc"] for r in evaluation.roc_auc(spark, folder).collect()}
    binned = {r["model"]: r for r in evaluation.roc_auc_binned(spark, folder).collect()}
    for model, auc in exact.items():
        assert abs(binned[model]["auc"] - auc) <= 0.005


def test_one_percent_sample(spark, folder):
    clean = flights.cleaned_flights(spark, folder)
    n = clean.count()
    sample = flights.flight_sample_1pct(spark, folder)
    assert sample.count() == round(0.01 * n)
    assert sample.exceptAll(clean).count() == 0


def test_pair_sample_is_repeatable(spark, folder):
    a = flights.delay_pair_sample(spark, folder)
    b = flights.delay_pair_sample(spark, folder)
    n = flights.cleaned_text_flights(spark, folder).count()
    assert a.count() == min(10000, n)
    assert a.exceptAll(b).count() == 0


def test_stratified_split_counts(spark, folder):
    split = flights.stratified_split(spark, folder)
    n = split.count()
    test = split.filter("split = 'test'")
    assert test.count() == math.ceil(0.2 * n)
    for label in (0, 1):
        m = split.filter(F.col("Delayed") == label).count()
        t = test.filter(F.col("Delayed") == label).count()
        assert math.floor(0.2 * m) <= t <= math.ceil(0.2 * m)


def test_merge_weather_keeps_rows_and_fills(spark, folder):
    merged = weather.merged_flights(spark, folder)
    assert merged.count() == flights.cleaned_flights(spark, folder).count()
    coverage = {r["column"]: r["n_values"] for r in weather.weather_column_coverage(spark, folder).collect()}
    n = merged.count()
    for column, n_values in coverage.items():
        assert n_values in (0, n)


def test_medians_approx_within_rank_bounds(spark, folder):
    joined = weather.merged_unfilled(spark, folder).select("Month", "tavg", "dest_prcp").collect()
    got = weather.monthly_weather_medians_approx(spark, folder).filter(F.col("column").isin("tavg", "dest_prcp")).collect()
    for row in got:
        vs = sorted(r[row["column"]] for r in joined if r["Month"] == row["Month"] and r[row["column"]] is not None)
        assert row["n_values"] == len(vs)
        if not vs:
            assert row["median_approx"] is None
            continue
        v = row["median_approx"]
        n = len(vs)
        lo_rank = sum(1 for x in vs if x < v) + 1
        hi_rank = sum(1 for x in vs if x <= v)
        assert hi_rank >= math.floor(n / 2 - 0.001 * n) and lo_rank <= math.ceil(n / 2 + 0.001 * n)
