"""Plan checks: no Python UDFs, pushed filters and pruned scans, no unpartitioned windows over facts."""

from __future__ import annotations

import pytest

from tarmac.plans import flights, weather


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_flight_scan_is_pruned_and_filtered(spark, small_dir):
    text = _formatted(spark, flights.delay_rate_by_month(spark, small_dir))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert any("IsNotNull(Origin)" in line for line in pushed)
    assert schemas and all("Tail_Number" not in line and "OriginCityName" not in line for line in schemas)


def test_weather_window_pushed_to_scan(spark, small_dir):
    text = _formatted(spark, weather.normalize_weather(spark, small_dir))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters") and "time" in line]
    assert pushed and all("GreaterThanOrEqual(time" in line for line in pushed)


def test_merged_flights_read_stored_medians(spark, small_dir):
    assert "median" not in _plan(weather.merged_flights(spark, small_dir))
