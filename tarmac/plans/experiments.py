"""Model experiments: feature tables, fitted encoders, training, scoring and reports.

Fitted pipelines (feature lookup tables plus the MLlib model) are saved below
the session's checkpoint folder and reused by later jobs over the same input
files, so the boosted model behind scoring and group reports is trained once.
When a file changes, the models are trained anew.
"""

from __future__ import annotations

import dataclasses
import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import features as feat
from tarmac.operators import group_models, metrics, models, ranking
from tarmac.operators.cleaning import AIRLINE, airline_dictionary
from tarmac.operators.weather import DEST_PREFIX, MEASURES
from tarmac.plans.flights import TIME_CUTOFF, cleaned_flights, cleaned_text_flights
from tarmac.plans.weather import merged_flights
from tarmac.session import checkpoint_root, work_dir
from tarmac.sources.files import write_csv, write_parquet

SPLIT_SEED = 42
TEST_FRACTION = 0.2
THRESHOLD = 0.5
CUTS = (("fixed_0.35", 0.35), ("fixed_0.5", 0.5))
PIPELINE_VERSION = "5"
#: Training rows that one task should hold; stored features are far smaller than the vectors made of them.
TRAINING_ROWS = 1_000_000
BASELINE_TABLES = ("flight_records",)
WEATHER_TABLES = BASELINE_TABLES + ("airports", "weather_stations", "weather_observations")
OUTPUT_KEYS = ("FlightDate", "Origin", "Dest")
#: What the parts of a flight's predicted delay are named, and the features each one sums.
DRIVERS = {
    "airline_part": (AIRLINE,),
    "origin_part": ("Origin",),
    "dest_part": ("Dest",),
    "route_part": ("route_freq",),
    "hour_part": ("DepHour",),
    "calendar_part": ("Month", "DayOfWeek", "is_weekend"),
    "origin_weather_part": MEASURES,
    "dest_weather_part": tuple(DEST_PREFIX + measure for measure in MEASURES),
}


# ---------------------------------------------------------------- inputs


@dataclasses.dataclass(frozen=True)
class PublishedTables:
    """Tables that earlier jobs wrote; the experiments take them in place of a folder of raw tables."""

    #: Cleaned or merged flights, whichever the experiment works on.
    flights: str
    #: The airline dictionary kept with the cleaned flights.
    carriers: str


#: A folder of raw tables, or published ones.
Source = str | PublishedTables


def _stratified(df: DataFrame, store: Callable[[DataFrame], DataFrame] | None) -> DataFrame:
    return ranking.stratified_split(df, feat.LABEL, TEST_FRACTION, SPLIT_SEED, store=store)


def _time_split(df: DataFrame) -> DataFrame:
    return ranking.time_split(df, "FlightDate", TIME_CUTOFF)


def inputs_key(spark: SparkSession, data_dir: str, tables: tuple[str, ...], suffix: str = ".parquet") -> str:
    """A key of the tables' files: their paths, sizes and times of change. File contents are not read."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load([f"{data_dir.rstrip('/')}/{name}{suffix}" for name in tables])
        .select(F.xxhash64("path", "length", "modificationTime").alias("file"))
    )
    return files.agg(F.hex(F.bit_xor("file"))).first()[0]


def _registry(spark: SparkSession, data_dir: Source, weather: bool, split: str) -> str:
    if isinstance(data_dir, PublishedTables):
        folder, _, name = data_dir.flights.rpartition("/")
        key = inputs_key(spark, folder, (name,), suffix="")
    else:
        key = inputs_key(spark, data_dir, WEATHER_TABLES if weather else BASELINE_TABLES)
    return f"{checkpoint_root(spark)}/tarmac/models/v{PIPELINE_VERSION}-{key}/{'weather' if weather else 'baseline'}_{split}"


def _saved_name(kind: str, forest_trees: int) -> str:
    return f"forest_{forest_trees}" if kind == "forest" else kind


def _materialize(spark: SparkSession, df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write a table to ``path``, by default below the checkpoint folder, and read it back (cuts lineage)."""
    path = path or work_dir(spark, name)
    write_parquet(df, path)
    return spark.read.parquet(path)


def split_flights(spark: SparkSession, data_dir: Source, weather: bool, split: str) -> DataFrame:
    """Cleaned (or weather-merged) flights with a ``split`` column, written to a table of their own."""
    store = None
    if isinstance(data_dir, PublishedTables):
        base = spark.read.parquet(data_dir.flights)
    else:
        base = merged_flights(spark, data_dir) if weather else cleaned_flights(spark, data_dir)
        # Cleaned and merged once, not in every pass of the split.
        store = functools.partial(_materialize, spark, name="hashed_flights")
    split_df = _stratified(base, store) if split == "stratified" else _time_split(base)
    return _materialize(spark, split_df, f"split_{'weather' if weather else 'baseline'}_{split}")


def _on_all_cores(df: DataFrame) -> DataFrame:
    """Rows in at least one partition per core, and in more if these would be large; model training passes over them again and again."""
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // TRAINING_ROWS))
    return df.repartition(parts) if df.rdd.getNumPartitions() < parts else df


def _weighted(train: DataFrame) -> DataFrame:
    return feat.with_class_weight(train, feat.class_weights(train))


# ---------------------------------------------------------------- fitted pipelines


def _fit_pipeline(spark, data, weather: bool, kinds: tuple[str, ...], forest_trees: int):
    train = data.filter(F.col("split") == "train")
    fm, prepared = feat.fit_features(data, train, weather=weather, impute=True, scale=False)
    prepared = _on_all_cores(prepared)
    cols = fm.feature_columns()
    fitted = {}
    if "logistic" in kinds:
        stats = feat.fit_scaler(prepared.select(*cols), cols).collect()
        fm_lr = dataclasses.replace(fm, scaler={r["feature"][2:]: (r["mean"], r["scale"]) for r in stats})
        scaled = [((F.col(c) - F.lit(fm_lr.scaler[c[2:]][0])) / F.lit(fm_lr.scaler[c[2:]][1])).alias(c) for c in cols]
        lr_train = _weighted(prepared.select(feat.LABEL, *scaled))
        fitted["logistic"] = (fm_lr, models.fit_logistic(lr_train, cols))
    if "forest" in kinds:
        fitted["forest"] = (fm, models.fit_random_forest(_weighted(prepared), cols, trees=forest_trees))
    if "boosted" in kinds:
        fitted["boosted"] = (fm, models.fit_boosted_trees(prepared, cols))
    return fitted


def save_pipeline(path: str, fm: feat.FeatureModel, model) -> None:
    """Persist the feature tables and the model together, replacing earlier output."""
    fm.save(f"{path}/features")
    models.save_model(model, f"{path}/model")


def save_pipelines(pipelines: dict, out: str) -> None:
    """Publish an experiment's models below ``out``; without a folder of their own they lie where they were first saved."""
    for kind, (fm, model) in pipelines.items():
        save_pipeline(f"{out}/models/{kind}", fm, model)


def load_pipeline(spark: SparkSession, path: str, kind: str):
    return feat.FeatureModel.load(spark, f"{path}/features"), models.load_model(kind, f"{path}/model")


def train_pipelines(
    spark: SparkSession, data_dir: Source, data: DataFrame, weather: bool, kinds: tuple[str, ...], forest_trees: int
):
    """Fit (feature model, model) per kind on the training rows of ``data``, ready to score rows with raw airline text."""
    if isinstance(data_dir, PublishedTables):
        carriers = spark.read.parquet(data_dir.carriers)
    else:
        carriers = airline_dictionary(cleaned_text_flights(spark, data_dir))
    fitted = _fit_pipeline(spark, data, weather, kinds, forest_trees)
    for fm, _ in fitted.values():
        fm.tables["dict_airline"] = carriers
    return fitted


def experiment_pipelines(
    spark: SparkSession,
    data_dir: Source,
    weather: bool,
    split: str,
    kinds: tuple[str, ...],
    forest_trees: int,
    data: DataFrame | None = None,
):
    """Saved (feature model, model) per kind; those missing for these input files are trained first.

    ``data`` is the split table when the caller has it already.
    """
    root = _registry(spark, data_dir, weather, split)
    paths = {kind: f"{root}/{_saved_name(kind, forest_trees)}" for kind in kinds}
    missing = tuple(kind for kind in kinds if not models.is_saved(spark, f"{paths[kind]}/model"))
    if missing:
        if data is None:
            data = split_flights(spark, data_dir, weather, split)
        for kind, (fm, model) in train_pipelines(spark, data_dir, data, weather, missing, forest_trees).items():
            save_pipeline(paths[kind], fm, model)
    return {kind: load_pipeline(spark, paths[kind], kind) for kind in kinds}


def score_rows(fm: feat.FeatureModel, model, rows: DataFrame) -> DataFrame:
    """Feature columns, then the model's score and prediction, keeping the input columns."""
    scored = models.score(model, fm.transform(rows), fm.feature_columns())
    return scored.drop(*fm.feature_columns(), *[c for c in feat.ENGINEERED if c in scored.columns and c not in rows.columns])


def _test_scores(spark, data_dir, weather, split, kinds, forest_trees, data: DataFrame | None = None, out: str | None = None) -> DataFrame:
    if data is None:
        data = split_flights(spark, data_dir, weather, split)
    test = data.filter(F.col("split") == "test")
    pipes = experiment_pipelines(spark, data_dir, weather, split, kinds, forest_trees, data)
    parts = []
    for kind, (fm, model) in pipes.items():
        s = score_rows(fm, model, test).select(
            F.lit(kind).alias("model"), *OUTPUT_KEYS, AIRLINE, F.col(feat.LABEL).alias("label"), "score", "prediction"
        )
        parts.append(s)
    scores = functools.reduce(DataFrame.unionByName, parts)
    return _materialize(spark, scores, f"scores_{'weather' if weather else 'baseline'}_{split}", out and f"{out}/scores")


def _test_report(scores: DataFrame, extra: bool) -> DataFrame:
    counts = metrics.confusion_counts(scores, ["model"], THRESHOLD)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    report = counts.select(
        "model", (tn + fp + fn + tp).alias("n_test"), "tn", "fp", "fn", "tp", *metrics.rates_from_counts(tn, fp, fn, tp)
    )
    tt = metrics.threshold_table(scores, ["model"])
    report = report.join(metrics.roc_auc(tt, ["model"]).select("model", "auc"), on="model", how="left")
    if extra:
        report = report.join(metrics.average_precision(tt, ["model"]), on="model", how="left")
        best = metrics.best_f1(tt, ["model"]).select("model", F.col("threshold").alias("best_f1_threshold"))
        rec = metrics.threshold_for_recall(tt, ["model"], 0.60).select("model", F.col("threshold").alias("recall60_threshold"))
        report = report.join(best, on="model", how="left").join(rec, on="model", how="left")
    return report


# ---------------------------------------------------------------- experiments


def baseline_experiment(spark: SparkSession, data_dir: Source, out_dir: str | None = None) -> DataFrame:
    """Balanced logistic regression and random forest on the eight operational features.

    Saves both pipelines, the test scores, the forest importances and the ROC points below
    ``out_dir``, by default a new folder; returns test metrics per model at threshold 0.5.
    """
    out = out_dir or work_dir(spark, "baseline_experiment")
    kinds = ("logistic", "forest")
    scores = _test_scores(spark, data_dir, False, "stratified", kinds, models.FOREST_TREES, out=out)
    pipes = experiment_pipelines(spark, data_dir, False, "stratified", kinds, models.FOREST_TREES)
    if out_dir:
        save_pipelines(pipes, out)
    fm, forest = pipes["forest"]
    write_parquet(models.feature_importances(spark, forest, fm.features), f"{out}/feature_importance")
    write_parquet(metrics.roc_curve(metrics.threshold_table(scores, ["model"]), ["model"]), f"{out}/roc_curve")
    return _test_report(scores, extra=False)


def weather_experiment(spark: SparkSession, data_dir: Source, out_dir: str | None = None) -> DataFrame:
    """Logistic, forest (400 trees) and boosted trees on weather and engineered features.

    Saves the three pipelines (with imputer and scaler), metrics at 0.35, 0.5
    and the best-F1 threshold, ROC and precision-recall curves and forest
    importances; returns test metrics and threshold sweeps per model.
    """
    out = out_dir or work_dir(spark, "weather_experiment")
    kinds = ("logistic", "forest", "boosted")
    scores = _test_scores(spark, data_dir, True, "stratified", kinds, models.FOREST_TREES_WEATHER, out=out)
    pipes = experiment_pipelines(spark, data_dir, True, "stratified", kinds, models.FOREST_TREES_WEATHER)
    if out_dir:
        save_pipelines(pipes, out)
    tt = metrics.threshold_table(scores, ["model"])
    best = metrics.best_f1(tt, ["model"])
    cut_structs = [F.struct(F.lit(n).alias("cut"), F.lit(v).alias("threshold")) for n, v in CUTS]
    cut_structs.append(F.struct(F.lit("best_f1").alias("cut"), F.col("threshold").alias("threshold")))
    cuts = best.select("model", F.explode(F.array(*cut_structs)).alias("c")).select("model", "c.cut", "c.threshold")
    write_parquet(metrics.counts_at_cuts(scores, cuts, ["model"]), f"{out}/metrics_at_thresholds")
    write_parquet(metrics.roc_curve(tt, ["model"]), f"{out}/roc_curve")
    write_parquet(metrics.pr_curve(tt, ["model"]), f"{out}/pr_curve")
    fm, forest = pipes["forest"]
    write_parquet(models.feature_importances(spark, forest, fm.features), f"{out}/feature_importance")
    return _test_report(scores, extra=True)


def time_split_experiment(spark: SparkSession, data_dir: Source, out_dir: str | None = None) -> DataFrame:
    """Train before 2020-11-01, test after: split sizes and rates, and test metrics per model."""
    kinds = ("logistic", "boosted")
    data = split_flights(spark, data_dir, True, "time")
    sizes = data.agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
        F.avg(F.when(F.col("split") == "train", F.col(feat.LABEL).cast("double"))).alias("train_rate"),
        F.avg(F.when(F.col("split") == "test", F.col(feat.LABEL).cast("double"))).alias("test_rate"),
    ).withColumn("__one", F.lit(1))
    scores = _test_scores(spark, data_dir, True, "time", kinds, models.FOREST_TREES, data, out_dir)
    report = _test_report(scores, extra=True).drop("n_test").withColumn("__one", F.lit(1))
    joined = report.join(F.broadcast(sizes), on="__one")
    return joined.select(
        "model", "n_train", "n_test", "train_rate", "test_rate", "accuracy", "precision", "recall", "f1", "auc",
        "average_precision", "best_f1_threshold",
    )


def per_group_experiment(spark: SparkSession, data_dir: Source, out_dir: str | None = None) -> DataFrame:
    """Boosted model, one global best-F1 threshold on test, reports for the 5 busiest origins and airlines."""
    out = out_dir or work_dir(spark, "per_group_experiment")
    scores = _test_scores(spark, data_dir, True, "stratified", ("boosted",), models.FOREST_TREES, out=out)
    best = metrics.best_f1(metrics.threshold_table(scores, ["model"]), ["model"]).first()
    threshold = float(best["threshold"]) if best is not None else THRESHOLD
    origin = metrics.per_group_report(scores, "Origin", threshold, "Origin=", 5, 200)
    airline = metrics.per_group_report(scores, AIRLINE, threshold, "Airline_code=", 5, 200)
    write_csv(origin.coalesce(1), f"{out}/per_origin_csv", skip_empty=True)
    write_csv(airline.coalesce(1), f"{out}/per_airline_csv", skip_empty=True)
    return origin.withColumn("__block", F.lit(0)).unionByName(airline.withColumn("__block", F.lit(1))).orderBy(
        "__block", F.desc("n"), "group"
    ).drop("__block")


def airline_models_experiment(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One logistic model per airline against a global one, trained before 2020-11-01 and tested after.

    Writes all models, with the statistics that standardise their features,
    to ``models`` and the shared encoders to ``encoders``. Returns each
    airline's row counts and the ROC areas of both models on its test rows.
    """
    out = out_dir or work_dir(spark, "airline_models_experiment")
    data = split_flights(spark, data_dir, False, "time")
    train = F.col("split") == "train"
    fm = feat.fit_feature_model(data, data.filter(train), weather=False, impute=False, scale=False)
    fm.save(f"{out}/encoders")
    cols = fm.feature_columns()
    own = F.concat(F.lit("airline="), F.col(AIRLINE).cast("string"))
    both = F.explode(F.array(F.lit("global"), own)).alias("group")
    rows = _materialize(spark, fm.transform(data).select("split", AIRLINE, feat.LABEL, *cols), "airline_model_rows").select("*", both)
    write_parquet(group_models.fit_logistic_groups(rows.filter(train), cols, feat.LABEL), f"{out}/models")
    scored = group_models.score_groups(rows.filter(~train), spark.read.parquet(f"{out}/models"), cols)
    keys = [AIRLINE, "group"]
    areas = metrics.roc_auc(metrics.threshold_table(scored, keys, feat.LABEL), keys)
    is_global = F.col("group") == "global"
    areas = areas.groupBy(AIRLINE).agg(F.max(F.when(~is_global, F.col("auc"))).alias("auc_own"), F.max(F.when(is_global, F.col("auc"))).alias("auc_global"))
    sizes = data.groupBy(AIRLINE).agg(F.count_if(train).alias("n_train"), F.count_if(~train).alias("n_test"))
    return sizes.filter(F.col("n_test") > 0).join(areas, on=AIRLINE, how="left").select(AIRLINE, "n_train", "n_test", "auc_own", "auc_global")


def flight_delay_drivers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What airline, airports, route, hour, calendar and weather add to each flight's predicted delay.

    A logistic model is fitted on all merged flights and saved with its encoders
    below ``out_dir``. A part is the sum of its standardised features times their
    coefficients, so parts average 0 and add up, with the intercept, to the
    log-odds of ``score``.
    """
    out = out_dir or work_dir(spark, "flight_delay_drivers")
    rows = _materialize(spark, merged_flights(spark, data_dir), "merged_flights")
    fm, prepared = feat.fit_features(rows, rows, weather=True, impute=True, scale=True, engineered=False)
    model = models.fit_logistic(_weighted(_on_all_cores(prepared)), fm.feature_columns())
    save_pipeline(f"{out}/model", fm, model)
    weights = dict(zip(fm.features, model.coefficients.toArray().tolist()))
    parts = {
        name: sum((F.col(f"f_{c}") * weights[c] for c in columns if c in weights), F.lit(0.0)) for name, columns in DRIVERS.items()
    }
    odds = sum((F.col(name) for name in parts), F.lit(float(model.intercept)))
    return prepared.select(*OUTPUT_KEYS, *[part.alias(name) for name, part in parts.items()]).select(
        *OUTPUT_KEYS, (1 / (1 + F.exp(-odds))).alias("score"), *parts
    )


# ---------------------------------------------------------------- single models


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced L2 logistic regression on standardised baseline features of all cleaned rows."""
    rows = cleaned_flights(spark, data_dir)
    fm, prepared = feat.fit_features(rows, rows, weather=False, impute=True, scale=True)
    model = models.fit_logistic(_weighted(_on_all_cores(prepared)), fm.feature_columns())
    return models.coefficients(spark, model, fm.features)


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the balanced forest (baseline features, stratified split) on the test rows."""
    scores = _test_scores(spark, data_dir, False, "stratified", ("forest",), models.FOREST_TREES)
    return scores.select(*OUTPUT_KEYS, F.col("label").cast("tinyint").alias("label"), "score", "prediction")


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the boosted trees (weather feature table, stratified split) on the test rows."""
    scores = _test_scores(spark, data_dir, True, "stratified", ("boosted",), models.FOREST_TREES)
    return scores.select(*OUTPUT_KEYS, F.col("label").cast("tinyint").alias("label"), "score", "prediction")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importances of the baseline forest by feature name, ascending."""
    (fm, forest) = experiment_pipelines(spark, data_dir, False, "stratified", ("forest",), models.FOREST_TREES)["forest"]
    return models.feature_importances(spark, forest, fm.features)


def boosted_pipeline_path(spark: SparkSession, data_dir: str) -> str:
    """Folder of the saved boosted pipeline of the weather experiment (trained if missing)."""
    experiment_pipelines(spark, data_dir, True, "stratified", ("boosted",), models.FOREST_TREES)
    return f"{_registry(spark, data_dir, True, 'stratified')}/boosted"


def score_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every merged flight with the saved boosted pipeline."""
    fm, model = load_pipeline(spark, boosted_pipeline_path(spark, data_dir), "boosted")
    scored = score_rows(fm, model, merged_flights(spark, data_dir))
    return scored.select(*OUTPUT_KEYS, F.col(feat.LABEL).alias("label"), "score", "prediction")


def count_changed_scores(before: DataFrame, after: DataFrame, row_cols: list[str]) -> DataFrame:
    """Rows scored (``n_scored``) and those whose score differs between two scorings of the same rows (``n_differ``).

    Identical rows share a key and, scored by one model, a score; so a key
    matches when its row count and score range agree in both scorings.
    """
    key = ranking.row_hash(row_cols, 0, "row").alias("key")

    def ranges(scored: DataFrame, name: str) -> DataFrame:
        return scored.select(key, "score").groupBy("key").agg(F.struct(F.count("*").alias("n"), F.min("score"), F.max("score")).alias(name))

    both = ranges(before, "old").join(ranges(after, "new"), on="key", how="full")
    rows = F.greatest(F.coalesce("old.n", F.lit(0)), F.coalesce("new.n", F.lit(0)))
    return both.agg(
        F.coalesce(F.sum("old.n"), F.lit(0)).cast("long").alias("n_scored"),
        F.coalesce(F.sum(F.when(F.col("old").eqNullSafe(F.col("new")), 0).otherwise(rows)), F.lit(0)).cast("long").alias("n_differ"),
    )


def save_and_reload_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, forest_trees: int = models.FOREST_TREES
) -> DataFrame:
    """Fit the baseline pipelines, save and reload them, and count cleaned rows whose reloaded score differs.

    The scores before saving come from the fitted objects themselves, so
    anything that saving loses shows.
    """
    out = out_dir or work_dir(spark, "save_and_reload_model")
    data = split_flights(spark, data_dir, False, "stratified")
    rows = cleaned_text_flights(spark, data_dir)
    parts = []
    for kind, (fm, model) in train_pipelines(spark, data_dir, data, False, ("logistic", "forest"), forest_trees).items():
        before = _materialize(spark, score_rows(fm, model, rows), "scores_before_saving")
        save_pipeline(f"{out}/{kind}", fm, model)
        after = score_rows(*load_pipeline(spark, f"{out}/{kind}", kind), rows)
        changed = count_changed_scores(before, after, rows.columns)
        parts.append(changed.select(F.lit(kind).alias("model"), "n_scored", "n_differ"))
    return parts[0].unionByName(parts[1])


def weather_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model feature table: keys, label, split and up to 31 imputed DOUBLE features."""
    data = split_flights(spark, data_dir, True, "stratified")
    train = data.filter(F.col("split") == "train")
    fm, prepared = feat.fit_features(data, train, weather=True, impute=True, scale=False)
    columns = ["FlightDate", feat.LABEL, "split", *[F.col(f"f_{c}").alias(c) for c in fm.features]]
    return prepared.select(*columns).unionByName(fm.transform(data.filter(F.col("split") == "test")).select(*columns))
