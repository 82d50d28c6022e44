"""The model jobs keep their stated laws on a small folder of tables, with few trees and boosting steps."""

from __future__ import annotations

import functools
import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.operators import features as feat
from tarmac.plans import evaluation, experiments, flights


@pytest.fixture(scope="module")
def n_rows(spark, small_dir):
    return flights.cleaned_text_flights(spark, small_dir).count()


def check_report(rows, n_test, kinds):
    assert {r["model"] for r in rows} == set(kinds)
    for r in rows:
        assert r["n_test"] == n_test == r["tn"] + r["fp"] + r["fn"] + r["tp"]
        assert r["accuracy"] == pytest.approx((r["tn"] + r["tp"]) / n_test)
        assert 0.4 < r["auc"] <= 1


def test_baseline_experiment(spark, small_dir, n_rows, tmp_path):
    rows = experiments.baseline_experiment(spark, small_dir, str(tmp_path)).collect()
    check_report(rows, -(-n_rows // 5), ("logistic", "forest"))
    importance = spark.read.parquet(f"{tmp_path}/feature_importance").collect()
    assert {r["feature"] for r in importance} == set(feat.BASELINE_FEATURES)
    assert os.path.isdir(f"{tmp_path}/models/logistic/model") and os.path.isdir(f"{tmp_path}/roc_curve")


def test_weather_experiment(spark, small_dir, n_rows, tmp_path):
    rows = experiments.weather_experiment(spark, small_dir, str(tmp_path)).collect()
    check_report(rows, -(-n_rows // 5), ("logistic", "forest", "boosted"))
    assert all(r["average_precision"] > 0 and 0 <= r["best_f1_threshold"] <= 1 for r in rows)
    for name in ("metrics_at_thresholds", "roc_curve", "pr_curve", "feature_importance"):
        assert spark.read.parquet(f"{tmp_path}/{name}").count() > 0


def test_time_split_experiment_writes_its_split_once(spark, small_dir, n_rows, monkeypatch):
    calls, split = [], experiments.split_flights
    monkeypatch.setattr(experiments, "split_flights", lambda *args: calls.append(args) or split(*args))
    rows = experiments.time_split_experiment(spark, small_dir).collect()
    assert len(calls) == 1
    assert {r["model"] for r in rows} == {"logistic", "boosted"}
    assert all(r["n_train"] + r["n_test"] == n_rows for r in rows)


def test_feature_importance_sums_to_one_in_order(spark, small_dir):
    values = [r["importance"] for r in experiments.feature_importance(spark, small_dir).collect()]
    assert values == sorted(values) and sum(values) == pytest.approx(1)


def test_single_model_scores(spark, small_dir, n_rows):
    for job in (experiments.fit_random_forest, experiments.fit_boosted_trees):
        scores = job(spark, small_dir)
        assert scores.count() == -(-n_rows // 5)
        assert scores.filter("score is null or score < 0 or score > 1 or prediction not in (0, 1)").isEmpty()
    names = [r["feature"] for r in experiments.fit_logistic(spark, small_dir).collect()]
    assert sorted(names) == sorted([*feat.BASELINE_FEATURES, "intercept"])


def test_per_group_experiment(spark, small_dir):
    rows = experiments.per_group_experiment(spark, small_dir).collect()
    for prefix in ("Origin=", "Airline_code="):
        sizes = [r["n"] for r in rows if r["group"].startswith(prefix)]
        assert len(sizes) <= 5 and sizes == sorted(sizes, reverse=True) and all(n >= 200 for n in sizes)


def test_feature_table_has_no_gaps(spark, small_dir, n_rows):
    table = experiments.weather_feature_table(spark, small_dir)
    names = [c for c in table.columns if c not in ("FlightDate", feat.LABEL, "split")]
    assert table.count() == n_rows and len(names) == len(set(names)) <= 31
    assert table.filter(" or ".join(f"{c} is null" for c in names)).isEmpty()


def test_reloaded_models_score_alike(spark, small_dir, n_rows, monkeypatch):
    rows = experiments.save_and_reload_model(spark, small_dir, forest_trees=4).collect()
    assert {r["model"]: (r["n_scored"], r["n_differ"]) for r in rows} == {"logistic": (n_rows, 0), "forest": (n_rows, 0)}
    # A save that forgets the scaler must show in the logistic model.
    save = feat.FeatureModel.save

    def forgetful(self, path):
        kept, self.scaler = self.scaler, {}
        save(self, path)
        self.scaler = kept

    monkeypatch.setattr(feat.FeatureModel, "save", forgetful)
    differ = {r["model"]: r["n_differ"] for r in experiments.save_and_reload_model(spark, small_dir, forest_trees=4).collect()}
    assert differ["logistic"] > 0 and differ["forest"] == 0


def test_changed_files_get_their_own_models(spark, small_dir, tmp_path):
    table = tmp_path / "flight_records.parquet"
    shutil.copyfile(f"{small_dir}/flight_records.parquet", table)
    first = experiments.inputs_key(spark, str(tmp_path), ("flight_records",))
    assert experiments.inputs_key(spark, str(tmp_path), ("flight_records",)) == first
    os.utime(table, (1, 1))
    assert experiments.inputs_key(spark, str(tmp_path), ("flight_records",)) != first


@pytest.mark.parametrize("job, key", [(evaluation.per_origin_metrics, "Origin"), (evaluation.per_airline_metrics, "IATA_Code_Operating_Airline")])
def test_group_reports_count_the_busiest_groups(spark, data_root, job, key):
    folder = str(data_root / "sf0.01")
    rows = job(spark, folder).collect()
    scores = evaluation.logged_scores(spark, folder).filter(F.col("model") == "boosted").filter(F.col(key).isNotNull())
    top = scores.groupBy(key).count().orderBy(F.desc("count"), key).limit(5).filter("count >= 200").collect()
    assert [(r["group"].split("=", 1)[1], r["n"]) for r in rows] == [(r[key], r["count"]) for r in top]


def test_airline_models_experiment(spark, small_dir, tmp_path):
    rows = experiments.airline_models_experiment(spark, small_dir, str(tmp_path)).collect()
    split = flights.time_split(spark, small_dir).groupBy("split").count().collect()
    assert sum(r["n_test"] for r in rows) == {r["split"]: r["count"] for r in split}["test"]
    assert any(r["auc_own"] is not None for r in rows)
    assert all(0 <= r["auc_global"] <= 1 for r in rows if r["auc_global"] is not None)
    assert spark.read.parquet(f"{tmp_path}/models").filter("group = 'global'").count() == 1


def test_delay_drivers_add_up_to_the_saved_model_s_scores(spark, small_dir, n_rows, tmp_path):
    drivers = experiments.flight_delay_drivers(spark, small_dir, str(tmp_path)).toPandas()
    parts = drivers[list(experiments.DRIVERS)]
    assert len(drivers) == n_rows
    assert parts.mean().abs().max() < 1e-6 and (parts.std() > 0).all()
    rest = np.log(drivers["score"] / (1 - drivers["score"])) - parts.sum(axis=1)
    assert rest.max() - rest.min() < 1e-9
    saved = experiments.load_pipeline(spark, f"{tmp_path}/model", "logistic")
    again = experiments.score_rows(*saved, experiments.merged_flights(spark, small_dir)).select("score").toPandas()["score"]
    assert np.allclose(np.sort(again), np.sort(drivers["score"]), atol=1e-6)


def test_training_rows_are_dealt_to_tasks_of_bounded_size(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(experiments, "TRAINING_ROWS", 50)
    rows = spark.range(0, 100 * cores, 1, cores)
    assert experiments._on_all_cores(rows).rdd.getNumPartitions() == 2 * cores
