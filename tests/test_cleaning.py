"""Cleaning rules on hand-built rows, including the awkward ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac.operators import cleaning

RAW_SCHEMA = (
    "FlightDate string, Origin string, Dest string, IATA_Code_Operating_Airline string, CRSDepTime int, "
    "ArrDelayMinutes string, DepDelayMinutes float, Cancelled double, Diverted double, Quarter int, DayOfMonth int"
)

# Made-up flight rows covering each cleaning rule.
ROWS = [
    ("2020-01-05", "ATL", "ORD", "DL", 930, "15", 1.0, 0.0, 0.0, 1, 5),      # exactly 15: on time
    ("2020-01-06", "ATL", "ORD", "AA", 5, "16.00", None, 0.0, 0.0, None, 6),  # late; missing dep delay -> 0
    ("2020-11-01", "ORD", "ATL", None, 2400, "abc", float("nan"), None, 0.0, 4, 1),  # junk delay -> 0; hour 24
    ("2020-01-07", None, "ORD", "AA", 800, "3", 0.0, 0.0, 0.0, 1, 7),        # incomplete
    ("2020-01-07", "ATL", "ORD", "AA", 800, "NA", 0.0, 1.0, 0.0, 1, 7),      # incomplete (counted once)
    ("2020-01-07", "ATL", "ORD", "AA", 800, "40", 0.0, 1.0, 0.0, 1, 7),      # cancelled
    ("2020-01-07", "ATL", "ORD", "AA", 800, "40", 0.0, 0.0, 1.0, 1, 7),      # diverted
    ("not-a-date", "ATL", "ORD", "AA", 800, "40", 0.0, 0.0, 0.0, 1, 7),      # bad date
    ("2020-02-30", "ATL", "ORD", "AA", None, "40", 0.0, 0.0, 0.0, 1, 7),     # impossible date
    ("2020-03-01", "ATL", "ORD", "aa ", None, "1e1", 0.0, 0.0, 0.0, 1, 1),   # text kept exactly; 10 minutes
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, RAW_SCHEMA)


def test_kept_rows_and_derived_columns(raw):
    out = {r["FlightDate"]: r for r in cleaning.clean_flights(raw).collect()}
    assert set(out) == {dt.date(2020, 1, 5), dt.date(2020, 1, 6), dt.date(2020, 11, 1), dt.date(2020, 3, 1)}
    a = out[dt.date(2020, 1, 5)]
    assert (a["Month"], a["DayOfWeek"], a["DepHour"], a["Delayed"]) == (1, 7, 9, 0)
    b = out[dt.date(2020, 1, 6)]
    assert (b["DayOfWeek"], b["DepHour"], b["Delayed"], b["DepDelayMinutes"], b["Quarter"]) == (1, 0, 1, 0.0, 0)
    c = out[dt.date(2020, 11, 1)]
    assert (c["Month"], c["DayOfWeek"], c["DepHour"], c["Delayed"], c["ArrDelayMinutes"]) == (11, 7, 24, 0, 0.0)
    assert c["DepDelayMinutes"] == 0.0
    d = out[dt.date(2020, 3, 1)]
    assert d["ArrDelayMinutes"] == 10.0 and d["DepHour"] is None


def test_airline_codes_sorted_by_exact_text_and_null_shares_zero(raw):
    out = {r["FlightDate"]: r[cleaning.AIRLINE] for r in cleaning.clean_flights(raw).collect()}
    # kept carriers: 'AA', 'DL', 'aa ' -> codes 0, 1, 2; a null carrier gets 0
    assert out[dt.date(2020, 1, 6)] == 0
    assert out[dt.date(2020, 1, 5)] == 1
    assert out[dt.date(2020, 3, 1)] == 2
    assert out[dt.date(2020, 11, 1)] == 0


def test_dropped_columns_and_types(raw):
    df = cleaning.clean_flights(raw)
    for c in ("Cancelled", "Diverted", "CRSDepTime"):
        assert c not in df.columns
    types = dict(df.dtypes)
    assert types["FlightDate"] == "date" and types["Delayed"] == "tinyint" and types["ArrDelayMinutes"] == "float"
    assert types[cleaning.AIRLINE] == "int"


def test_audit_counts_add_up(raw):
    row = cleaning.cleaning_audit(raw).first()
    assert row["rows_read"] == 10
    assert row["dropped_incomplete"] == 2
    assert row["dropped_cancelled_diverted"] == 2
    assert row["dropped_bad_date"] == 2
    assert row["rows_kept"] == 4
    assert row["rows_read"] == sum(row[c] for c in ("dropped_incomplete", "dropped_cancelled_diverted", "dropped_bad_date", "rows_kept"))
    assert row["late_rate"] == pytest.approx(0.25)


def test_inclusive_label_variant(raw):
    strict = {r["FlightDate"]: r["Delayed"] for r in cleaning.clean_flights(raw).collect()}
    inclusive = {r["FlightDate"]: r["Delayed"] for r in cleaning.clean_flights(raw, inclusive=True).collect()}
    assert strict[dt.date(2020, 1, 5)] == 0 and inclusive[dt.date(2020, 1, 5)] == 1


def test_incomplete_rows_name_missing_fields(raw):
    rows = cleaning.incomplete_rows(raw).select("missing").collect()
    assert sorted(r[0] for r in rows) == ["ArrDelayMinutes", "Origin"]


def test_unparsable_values(raw):
    rows = {r["value"]: r["n"] for r in cleaning.unparsable_values(raw).collect()}
    assert rows == {"abc": 1}


def test_duplicates_treat_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "x")], "a int, b string")
    rows = cleaning.duplicate_rows(df, ["a"]).collect()
    assert [(r["a"], r["copies"]) for r in rows] == [(1, 2)]


def test_duplicates_differ_in_any_column_and_shuffle_only_hashes_of_the_rest(spark):
    rows = [(1, None, "x", 0.0, [None, "v"]), (1, "x", None, 0.0, [None, "v"]), (1, "x", None, 0.0, ["v", None]), (2, "y", "y", 0.0, None), (2, "y", "y", -0.0, None)]
    df = spark.createDataFrame(rows, "a int, b string, c string, d double, e array<string>")
    assert [(r["a"], r["copies"]) for r in cleaning.duplicate_rows(df, ["a"]).collect()] == [(2, 2)]
    plan = cleaning.duplicate_rows(df.drop("e"), ["a"])._jdf.queryExecution().executedPlan().toString()
    shuffled = next(line for line in plan.split("\n") if "Exchange" in line)
    assert "(a#" in shuffled and "b#" not in shuffled and "c#" not in shuffled


def test_plan_reads_only_needed_columns(spark, small_dir):
    from tarmac.plans import flights

    plan = flights.delay_rate_by_month(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Tail_Number" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert F is not None
