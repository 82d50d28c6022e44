"""The boosted delay model, trained with its own settings, ranks late flights well enough."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarmac.operators import metrics
from tarmac.plans import experiments


def test_boosted_model_beats_its_bar(spark, data_root):
    scores = experiments.fit_boosted_trees(spark, str(data_root / "sf0.01")).withColumn("model", F.lit("boosted"))
    area = metrics.roc_auc(metrics.threshold_table(scores, ["model"]), ["model"]).first()["auc"]
    assert area > 0.58
