"""Logistic regressions for many groups of rows at once.

Every Newton step is one grouped aggregate over all rows, which combines
inside each task, so a group may hold any share of the table. Only a few sums
per group reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.session import work_dir
from tarmac.sources.files import write_parquet


def _standardised(cols: Sequence[str]) -> list[Column]:
    """Feature columns in a model's own units; one that had no value in its training rows is 0."""
    return [
        (F.coalesce(F.col(c).cast("double"), F.col("medians")[i], F.col("means")[i]) - F.col("means")[i]) / F.col("scales")[i]
        for i, c in enumerate(cols)
    ]


def _units(train: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Per group with both classes: rows per class, and each feature's median, mean and deviation after filling gaps."""
    # Rows are never dealt out by group: a large group would end up in one task.
    medians = train.groupBy("group").agg(F.array(*[F.percentile(F.col(c).cast("double"), 0.5) for c in cols]).alias("medians"))
    filled = [F.coalesce(F.col(c).cast("double"), F.col("medians")[i]) for i, c in enumerate(cols)]
    late = F.count_if(F.col(label) == 1)
    units = train.join(F.broadcast(medians), on="group").groupBy("group").agg(
        F.first("medians").alias("medians"),
        F.array(*[F.coalesce(F.avg(v), F.lit(0.0)) for v in filled]).alias("means"),
        F.array(*[F.coalesce(F.nullif(F.stddev_pop(v), F.lit(0.0)), F.lit(1.0)) for v in filled]).alias("scales"),
        F.count("*").alias("n"),
        late.alias("n_late"),
    )
    return units.filter((F.col("n_late") > 0) & (F.col("n_late") < F.col("n")))


def _newton_sums(rows: DataFrame, size: int, current: DataFrame) -> DataFrame:
    """Loss, gradient and curvature of every group at its current coefficients (the last one is the intercept)."""
    x = [F.col("x")[i] for i in range(size)] + [F.lit(1.0)]
    margin = sum((F.col("b")[i] * x[i] for i in range(size)), F.col("b")[size])
    scored = rows.join(F.broadcast(current), on="group").select("group", "x", "y", "weight", margin.alias("m"))
    chance = 1 / (1 + F.exp(-F.col("m")))
    scored = scored.withColumns({"slope": F.col("weight") * (chance - F.col("y")), "bend": F.col("weight") * chance * (1 - chance)})
    # log(1 + e^m) - y m, written so that a large margin does not overflow.
    loss = F.greatest(F.col("m"), F.lit(0.0)) + F.log1p(F.exp(-F.abs("m"))) - F.col("y") * F.col("m")
    return scored.groupBy("group").agg(
        F.sum(F.col("weight") * loss).alias("loss"),
        F.array(*[F.sum(F.col("slope") * v) for v in x]).alias("slopes"),
        F.array(*[F.sum(F.col("bend") * x[i] * x[j]) for i in range(size + 1) for j in range(i + 1)]).alias("bends"),
    )


def fit_logistic_groups(train: DataFrame, cols: Sequence[str], label: str = "Delayed", rounds: int = 60) -> DataFrame:
    """One class-balanced L2 logistic regression per value of the text column ``group``.

    Each minimises 0.5 |b|^2 + sum(weight * log loss) over its own rows, with
    features standardised and gaps filled by statistics of those rows. A group
    with one class has no model. Returns one row per model.
    """
    spark, size = train.sparkSession, len(cols)
    folder = work_dir(spark, "group_models")
    write_parquet(_units(train, cols, label), f"{folder}/units")
    units = spark.read.parquet(f"{folder}/units")
    y = (F.col(label) == 1).cast("double")
    weight = F.col("n") / (2 * F.when(F.col(label) == 1, F.col("n_late")).otherwise(F.col("n") - F.col("n_late")))
    write_parquet(train.join(F.broadcast(units), on="group").select("group", F.array(*_standardised(cols)).alias("x"), y.alias("y"), weight.alias("weight")), f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    ridge = np.diag([1.0] * size + [0.0])
    lower = np.tril_indices(size + 1)
    # Per group: the best coefficients so far, their loss, and the step to try next.
    state = {r["group"]: (np.zeros(size + 1), np.inf, np.zeros(size + 1)) for r in units.select("group").collect()}
    fitted = {}
    for _ in range(rounds):
        if not state:
            break
        current = spark.createDataFrame([(g, (b + step).tolist()) for g, (b, _, step) in state.items()], "group string, b array<double>")
        for row in _newton_sums(rows, size, current).collect():
            b, least, step = state[row["group"]]
            tried = b + step
            loss = row["loss"] + 0.5 * tried @ ridge @ tried
            if loss > least * (1 + 1e-9):
                step = step / 2
            else:
                curve = np.zeros((size + 1, size + 1))
                curve[lower] = row["bends"]
                curve += np.tril(curve, -1).T + ridge
                b, least, step = tried, loss, -np.linalg.solve(curve, np.array(row["slopes"]) + ridge @ tried)
            state[row["group"]] = b, least, step
            if np.abs(step).max() < 1e-8:
                fitted[row["group"]] = state.pop(row["group"])[0]
    fitted |= {group: b for group, (b, _, _) in state.items()}
    found = spark.createDataFrame([(g, float(b[-1]), b[:-1].tolist()) for g, b in fitted.items()], "group string, intercept double, coefficients array<double>")
    return found.join(units, on="group").select("group", "intercept", "coefficients", "medians", "means", "scales")


def score_groups(rows: DataFrame, group_models: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``score``, the chance of class 1 by the model of each row's ``group``; rows without a model are left out."""
    joined = rows.join(F.broadcast(group_models), on="group")
    margin = sum((F.col("coefficients")[i] * x for i, x in enumerate(_standardised(cols))), F.col("intercept"))
    return joined.withColumn("score", 1 / (1 + F.exp(-margin))).select(*rows.columns, "score")
