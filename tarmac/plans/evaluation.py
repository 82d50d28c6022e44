"""Jobs that evaluate logged delay predictions (the ``delay_scores`` table).

Test rows are used unless stated; a repeated ``score_id`` counts once and rows
without a label or a real-valued score are left out. Every metric is
computed per model in one grouped plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.parsing import safe_ratio
from tarmac.operators import metrics
from tarmac.operators.joins import sized_broadcast
from tarmac.session import read_table, work_dir
from tarmac.sources.files import write_csv

THRESHOLD = 0.5
RECALL_TARGET = 0.60
FIXED_CUTS = (("fixed_0.35", 0.35), ("fixed_0.5", 0.5))
BAND_LIMITS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
GROUP_K = 5
GROUP_MIN_ROWS = 200
GROUP_KEYS = (("Origin=", "Origin"), ("Airline=", "IATA_Code_Operating_Airline"))
BOOSTED = "boosted"


def logged_scores(spark: SparkSession, data_dir: str, split: str | None = "test") -> DataFrame:
    """Deduplicated, usable logged predictions, optionally of one split."""
    df = read_table(spark, data_dir, "delay_scores")
    if split is not None:
        df = df.filter(F.col("split") == split)
    return metrics.usable_scores(df)


def _test_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.threshold_table(logged_scores(spark, data_dir), ["model"])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(logged_scores(spark, data_dir), ["model"], THRESHOLD)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_metrics(logged_scores(spark, data_dir), ["model"], THRESHOLD)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_curve(_test_table(spark, data_dir), ["model"])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(_test_table(spark, data_dir), ["model"])


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.pr_curve(_test_table(spark, data_dir), ["model"])


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.average_precision(_test_table(spark, data_dir), ["model"])


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.best_f1(_test_table(spark, data_dir), ["model"])


def threshold_for_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.threshold_for_recall(_test_table(spark, data_dir), ["model"], RECALL_TARGET)


def metrics_at_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and rates per model at 0.35, 0.5 and the model's own best-F1 threshold."""
    scores = logged_scores(spark, data_dir)
    best = metrics.best_f1(metrics.threshold_table(scores, ["model"]), ["model"])
    cut_structs = [F.struct(F.lit(name).alias("cut"), F.lit(value).alias("threshold")) for name, value in FIXED_CUTS]
    cut_structs.append(F.struct(F.lit("best_f1").alias("cut"), F.col("threshold").cast("double").alias("threshold")))
    cuts = best.select("model", F.explode(F.array(*cut_structs)).alias("c")).select("model", "c.cut", "c.threshold")
    return metrics.counts_at_cuts(scores, cuts, ["model"])


def _boosted_group_report(spark: SparkSession, data_dir: str, key: str, prefix: str, name: str, out_dir: str | None):
    scores = logged_scores(spark, data_dir).filter(F.col("model") == BOOSTED)
    best = metrics.best_f1(metrics.threshold_table(scores, ["model"]), ["model"]).select("threshold").first()
    threshold = best["threshold"] if best is not None else THRESHOLD
    report = metrics.per_group_report(scores, key, float(threshold), prefix, GROUP_K, GROUP_MIN_ROWS)
    out = out_dir or work_dir(spark, name)
    write_csv(report.coalesce(1), f"{out}/report_csv", skip_empty=True)
    return report


def per_origin_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Boosted-model metrics for the five busiest test origins at its global best-F1 threshold."""
    return _boosted_group_report(spark, data_dir, "Origin", "Origin=", "per_origin_metrics", out_dir)


def per_airline_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Boosted-model metrics for the five busiest test airlines at its global best-F1 threshold."""
    return _boosted_group_report(
        spark, data_dir, "IATA_Code_Operating_Airline", "Airline=", "per_airline_metrics", out_dir
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every logged model on its train and test rows, side by side."""
    scores = logged_scores(spark, data_dir, split=None)
    keys = ["model", "split"]
    rates = metrics.classification_metrics(scores, keys, THRESHOLD)
    tt = metrics.threshold_table(scores, keys)
    auc = metrics.roc_auc(tt, keys).select(*keys, "auc")
    ap = metrics.average_precision(tt, keys)
    return rates.join(auc, on=keys, how="left").join(ap, on=keys, how="left")


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area per model from about a thousand score bins, for score sets too large to sort."""
    return metrics.binned_roc_auc(logged_scores(spark, data_dir), ["model"])


def roc_curve_sklearn_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points per model as scikit-learn lists them: the highest score always keeps its point."""
    return metrics.roc_curve(_test_table(spark, data_dir), ["model"], keep_first=True)


def _score_summary() -> list[Column]:
    return [F.count("*").alias("n"), F.avg("score").alias("mean_score"), F.avg(F.col("label").cast("double")).alias("late_rate")]


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score beside the observed late share, per model and tenth of the score range."""
    band = sum((F.col("score") >= limit).cast("int") for limit in BAND_LIMITS)
    return logged_scores(spark, data_dir).groupBy("model", band.alias("band")).agg(*_score_summary())


def score_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area, mean score and late share of the test rows, per model and month of flight."""
    keys = ["model", "month"]
    scores = logged_scores(spark, data_dir).withColumn("month", F.trunc("FlightDate", "month"))
    auc = metrics.roc_auc(metrics.threshold_table(scores, keys), keys).select(*keys, "auc")
    return scores.groupBy(*keys).agg(*_score_summary()).join(auc, on=keys, how="left")


def model_auc_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether one logged model ranks test flights better than another: their ROC areas' difference and its error.

    Of several scores that a model gave a flight, the latest counts. Each pair of
    models is compared over the flights that both scored with equal labels.
    """
    newest = F.max_by(F.struct("label", "score"), F.struct("scored_at", "score_id")).alias("newest")
    scores = logged_scores(spark, data_dir).groupBy("model", "flight_ref").agg(newest).select("model", "flight_ref", "newest.*")
    stored = work_dir(spark, "newest_scores")
    scores.write.parquet(stored)
    side = lambda name: spark.read.parquet(stored).withColumnsRenamed({"model": f"model_{name}", "score": f"score_{name}"})
    pairs = side("a").join(side("b"), on=["flight_ref", "label"]).filter("model_a < model_b").withColumnRenamed("flight_ref", "row")
    return metrics.auc_difference(pairs, ["model_a", "model_b"])


def calibrated_group_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-F1 thresholds per airport and airline, chosen on train rows, against the model's global one on test rows.

    A group with fewer than ``GROUP_MIN_ROWS`` train rows, or no late one,
    takes the global threshold. Labels of test rows never move a threshold.
    """
    scores = logged_scores(spark, data_dir, split=None).filter(F.col("split").isin("train", "test"))
    keys, train, late = ["model", "group"], F.col("split") == "train", F.col("label") == 1
    names = [F.concat(F.lit(prefix), F.col(key)) for prefix, key in GROUP_KEYS]
    grouped = scores.select("model", "split", "label", "score", F.explode(F.array_compact(F.array(*names))).alias("group"))

    def best(rows: DataFrame, by: list[str], name: str) -> DataFrame:
        table = metrics.threshold_table(rows.filter(F.col("split") == "train"), by).filter(F.col("tot_pos") > 0)
        return metrics.best_f1(table, by).select(*by, F.col("threshold").cast("double").alias(name))

    sizes = grouped.groupBy(*keys).agg(F.count_if(train).alias("n_train"), F.count_if(~train).alias("n_test"))
    chosen = sizes.join(best(scores, ["model"], "overall"), on="model", how="left").join(best(grouped, keys, "own"), on=keys, how="left")
    own = F.when(F.col("n_train") >= GROUP_MIN_ROWS, F.col("own"))
    chosen = sized_broadcast(chosen.select(*keys, "n_train", "n_test", "overall", F.coalesce(own, "overall").alias("threshold")))

    def f1(threshold: str) -> Column:
        """F1 = 2tp / (predicted late + late)."""
        predicted = F.col("score") >= F.col(threshold)
        value = safe_ratio(2 * F.count_if(predicted & late), F.count_if(predicted) + F.count_if(late))
        return F.when(F.first(threshold).isNotNull(), value)

    tested = grouped.filter(~train).join(chosen.select(*keys, "threshold", "overall"), on=keys)
    rates = tested.groupBy(*keys).agg(f1("threshold").alias("f1"), f1("overall").alias("f1_global"))
    return chosen.join(rates, on=keys, how="left").select(*keys, "n_train", "n_test", "threshold", "f1", "f1_global")
