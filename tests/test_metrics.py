"""Metrics on a small scored fixture with known answers, and against brute force."""

from __future__ import annotations

import random

import pytest

from tarmac.operators import metrics

LABELS = [0, 0, 1, 0, 1, 1, 0, 1]
SCORES = [0.1, 0.2, 0.3, 0.4, 0.4, 0.5, 0.8, 0.9]


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame([("m", y, s) for y, s in zip(LABELS, SCORES)], "model string, label int, score double")


@pytest.fixture(scope="module")
def table(scored):
    return metrics.threshold_table(scored, ["model"])


def test_auc_counts_ties_half(table):
    assert metrics.roc_auc(table, ["model"]).first()["auc"] == pytest.approx(0.71875)


def test_average_precision_is_not_the_trapezoid(table):
    assert metrics.average_precision(table, ["model"]).first()["average_precision"] == pytest.approx(0.733333, abs=1e-6)


def test_best_f1(table):
    r = metrics.best_f1(table, ["model"]).first()
    assert r["threshold"] == pytest.approx(0.3) and r["f1"] == pytest.approx(0.8)


def test_counts_at_half(scored):
    r = metrics.confusion_counts(scored, ["model"], 0.5).first()
    assert (r["tn"], r["fp"], r["fn"], r["tp"]) == (3, 1, 2, 2)


def test_recall_target_highest_and_lowest(table):
    r = metrics.threshold_for_recall(table, ["model"], 0.6).first()
    assert r["threshold"] == pytest.approx(0.4) and r["lowest_threshold"] == pytest.approx(0.1)


def test_published_confusion_counts_give_published_rates(spark):
    # Counts expanded into rows: tn 36956, fp 35879, fn 7792, tp 8632.
    from pyspark.sql import functions as F

    parts = [(0, 0.0, 36956), (0, 1.0, 35879), (1, 0.0, 7792), (1, 1.0, 8632)]
    df = spark.createDataFrame(parts, "label int, score double, k int")
    df = df.select("label", "score", F.explode(F.sequence(F.lit(1), "k")).alias("i")).withColumn("model", F.lit("m"))
    r = metrics.classification_metrics(df, ["model"], 0.5).first()
    assert (round(r["accuracy"], 4), round(r["precision"], 4), round(r["recall"], 4), round(r["f1"], 4)) == (
        0.5107, 0.1939, 0.5256, 0.2833)


def _brute_auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    total = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return total / (len(pos) * len(neg))


def test_auc_and_binned_auc_against_brute_force(spark):
    rng = random.Random(3)
    rows = [("m", 1 if rng.random() < 0.3 else 0, round(rng.random(), 2)) for _ in range(600)]
    df = spark.createDataFrame(rows, "model string, label int, score double")
    exact = metrics.roc_auc(metrics.threshold_table(df, ["model"]), ["model"]).first()["auc"]
    brute = _brute_auc([r[1] for r in rows], [r[2] for r in rows])
    assert exact == pytest.approx(brute, abs=1e-12)
    binned = metrics.binned_roc_auc(df, ["model"]).first()["auc"]
    assert abs(binned - exact) <= 0.005


def test_auc_unchanged_by_increasing_transform(spark):
    rng = random.Random(5)
    rows = [("m", rng.randint(0, 1), rng.random()) for _ in range(300)]
    a = spark.createDataFrame(rows, "model string, label int, score double")
    b = spark.createDataFrame([(m, y, s ** 3) for m, y, s in rows], "model string, label int, score double")
    auc = lambda df: metrics.roc_auc(metrics.threshold_table(df, ["model"]), ["model"]).first()["auc"]
    assert auc(a) == pytest.approx(auc(b))


def test_one_class_group_has_null_auc(spark):
    df = spark.createDataFrame([("m", 1, 0.2), ("m", 1, 0.4)], "model string, label int, score double")
    assert metrics.roc_auc(metrics.threshold_table(df, ["model"]), ["model"]).first()["auc"] is None


def test_roc_curve_drops_collinear_points(spark):
    # Scores 0.9, 0.8, 0.7 are all positives: equal steps, so 0.9 and 0.8 are interior and dropped.
    rows = [("m", 1, 0.9), ("m", 1, 0.8), ("m", 1, 0.7), ("m", 0, 0.1)]
    df = spark.createDataFrame(rows, "model string, label int, score double")
    pts = metrics.roc_curve(metrics.threshold_table(df, ["model"]), ["model"]).orderBy("point").collect()
    assert [(p["point"], p["threshold"]) for p in pts] == [(0, None), (1, 0.7), (2, 0.1)]


def test_per_group_report_skips_small_groups(spark):
    rows = [("A", i % 2, (i % 10) / 10.0) for i in range(199)] + [("B", 1, (i % 10) / 10.0) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, label int, score double")
    out = metrics.per_group_report(df, "g", 0.5, "g=", k=5, min_rows=200).collect()
    assert [r["group"] for r in out] == ["g=B"] and out[0]["auc"] is None


def test_roc_curve_of_one_class_has_null_rates(spark):
    df = spark.createDataFrame([("m", 1, 0.2), ("m", 1, 0.7)], "model string, label int, score double")
    points = metrics.roc_curve(metrics.threshold_table(df, ["model"]), ["model"]).collect()
    assert points and all(p["fpr"] is None and p["tpr"] is None for p in points)


def test_binned_auc_follows_clustered_scores(spark):
    rows = [("m", int(i >= 200), 0.5 + i * 5e-8) for i in range(400)]
    df = spark.createDataFrame(rows, "model string, label int, score double")
    assert metrics.binned_roc_auc(df, ["model"]).first()["auc"] == pytest.approx(1.0, abs=0.005)
