"""Models: the logistic objective, a planted signal, importances and save/reload."""

from __future__ import annotations

import math
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F


def _newton(x, y, w, iters=50):
    """Minimise 0.5|b|^2 + sum w * logloss with an unpenalised intercept (small numpy solve)."""
    xa = np.hstack([x, np.ones((len(x), 1))])
    beta = np.zeros(xa.shape[1])
    reg = np.eye(xa.shape[1])
    reg[-1, -1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xa @ beta))
        grad = xa.T @ (w * (p - y)) + reg @ beta
        hess = (xa * (w * p * (1 - p))[:, None]).T @ xa + reg
        beta -= np.linalg.solve(hess, grad)
    return beta


@pytest.fixture(scope="module")
def planted(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(3000):
        a, noise = rng.random(), rng.random()
        rows.append((a, noise, 1 if a + 0.2 * rng.random() > 0.8 else 0))
    return spark.createDataFrame(rows, "signal double, noise double, Delayed int")


def _auc(scored):
    from tarmac.operators import metrics

    s = scored.select(F.lit("m").alias("model"), F.col("Delayed").alias("label"), "score")
    return metrics.roc_auc(metrics.threshold_table(s, ["model"]), ["model"]).first()["auc"]


def test_group_models_minimise_their_own_objective(spark):
    import numpy as np

    from tarmac.operators import group_models

    rng = np.random.default_rng(1)
    x = rng.normal(3, 2, (300, 2))
    y = (rng.random(300) < 1 / (1 + np.exp(3 - x[:, 0]))).astype(int)
    rows = [("ab"[i % 2], int(y[i]), None if i % 7 == 0 else float(x[i, 0]), float(x[i, 1]), None) for i in range(300)]
    rows += [("one class", 1, 1.0, 2.0, None)] * 3
    train = spark.createDataFrame(rows, "group string, Delayed int, p double, q double, empty double")
    fitted = {r["group"]: r for r in group_models.fit_logistic_groups(train, ["p", "q", "empty"]).collect()}
    assert set(fitted) == {"a", "b"}
    for group, model in fitted.items():
        own = [r for r in rows if r[0] == group]
        label, data = np.array([r[1] for r in own]), np.array([r[2:4] for r in own], dtype=float)
        data[:, 0] = np.where(np.isnan(data[:, 0]), np.nanmedian(data[:, 0]), data[:, 0])
        z = np.column_stack([(data - data.mean(0)) / data.std(0), np.zeros(len(own)), np.ones(len(own))])
        weight = np.where(label == 1, len(own) / (2 * label.sum()), len(own) / (2 * (1 - label).sum()))
        b = np.array([*model["coefficients"], model["intercept"]])
        slope = z.T @ (weight * (1 / (1 + np.exp(-z @ b)) - label)) + b * [1, 1, 1, 0]
        assert np.abs(slope).max() < 1e-5 and b[2] == 0


def test_group_models_never_deal_rows_out_by_group(spark):
    """One large group would then be sorted in a single task."""
    from tarmac.operators import group_models

    rows = spark.createDataFrame([("global", [1.0], 1.0, 1.0)], "group string, x array<double>, y double, weight double")
    current = spark.createDataFrame([("global", [0.0, 0.0])], "group string, b array<double>")
    plan = group_models._newton_sums(rows, 1, current)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
