"""Fitted feature operators on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac.operators import features as feat


def test_target_encoding_and_default(spark):
    train = spark.createDataFrame([("A", 1), ("A", 0), ("B", 1), ("B", 1)], "Origin string, Delayed int")
    stats, default = feat.fit_target_encoding(train, ["Origin"], "te")
    assert {r["Origin"]: r["te"] for r in stats.collect()} == {"A": 0.5, "B": 1.0}
    assert default.first()["d"] == pytest.approx(0.75)


def test_median_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert feat.fit_medians(df, ["x"]).first()["train_median"] == 2.5


def test_scaler_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (10.0, 5.0)], "x double, c double")
    out = {r["feature"]: (r["mean"], r["scale"]) for r in feat.fit_scaler(df, ["x", "c"]).collect()}
    assert out["x"][0] == 4.0 and out["x"][1] == pytest.approx(3.535534, abs=1e-6)
    assert out["c"] == (5.0, 1.0)


def test_balanced_weights(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,)], "Delayed int")
    out = {r["Delayed"]: r["weight"] for r in feat.class_weights(df).collect()}
    assert out[0] == pytest.approx(2 / 3) and out[1] == pytest.approx(2.0)


def test_ordinal_codes_with_unseen_and_null(spark):
    from tarmac.operators.cleaning import apply_dictionary, code_dictionary

    fit = spark.createDataFrame([("UA",), ("AA",), ("9E",)], "c string")
    d = code_dictionary(fit, "c")
    df = spark.createDataFrame([(1, "UA"), (2, "AA"), (3, None), (4, "9E"), (5, "ZZ")], "i int, c string")
    out = [r["c"] for r in apply_dictionary(df, "c", d, null_code=-1).orderBy("i").collect()]
    assert out == [2, 1, -1, 0, -1]


def test_route_frequency_is_directed(spark):
    df = spark.createDataFrame([("A", "B"), ("A", "B"), ("B", "A")], "Origin string, Dest string")
    out = {r["route"]: r["route_freq"] for r in feat.route_counts(df).collect()}
    assert out == {"A_B": 2, "B_A": 1}


def test_dictionary_follows_code_points(spark):
    from tarmac.operators import cleaning

    # Made-up codes: shared long prefixes, case, spaces and non-ASCII letters.
    values = ["AB", "AB ", "ab", "ABCDEFGH1", "ABCDEFGH2", "ABCDEFG", "Zürich", "Zurich", "9E", "", "é"] + [f"K{i:03d}" for i in range(60)]
    df = spark.createDataFrame([(v,) for v in values for _ in range(2)], "c string")
    codes = {r["value"]: r["code"] for r in cleaning.code_dictionary(df, "c").collect()}
    assert codes == {v: i for i, v in enumerate(sorted(values, key=lambda v: v.encode("utf-8")))}


def test_training_rows_get_encodings_of_the_other_folds(spark):
    d = dt.date(2020, 1, 1)
    rows = [(i, d, "A" if i % 3 else "B", "C" if i % 5 else None, i % 2 + 1, 1, 8, 1, int(i % 7 < 2)) for i in range(200)]
    schema = f"id int, FlightDate date, Origin string, Dest string, Month int, DayOfWeek int, DepHour int, {feat.AIRLINE} int, Delayed int"
    train = spark.createDataFrame(rows, schema).withColumn(feat.WEATHER_FEATURES[0], F.lit(1.0))
    _, prepared = feat.fit_features(train, train, weather=True, impute=True, scale=False)
    folds = dict(train.select("id", F.pmod(F.xxhash64(*train.columns), F.lit(feat.ENCODING_FOLDS))).collect())
    overall = sum(r[-1] for r in rows) / len(rows)
    for found in prepared.select("id", "f_te_origin_month", "f_te_route").collect():
        own = rows[found["id"]]
        for name, keys in (("f_te_origin_month", (2, 4)), ("f_te_route", (2, 3))):
            others = [r[-1] for r in rows if all(r[k] == own[k] for k in keys) and folds[r[0]] != folds[own[0]]]
            expected = overall if own[3] is None and 3 in keys else sum(others) / len(others)
            assert found[name] == pytest.approx(expected)
