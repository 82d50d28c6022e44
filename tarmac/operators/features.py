"""Fitted feature operators and the feature table for the delay models.

Each operator is fitted into a small lookup table (a DataFrame keyed by the
feature's inputs) and applied with a left join plus a default, so unseen keys
never fail. Codes and route counts are fitted on all rows; volumes, target
encodings, medians and scaling are fitted on training rows only.

:class:`FeatureModel` holds every fitted table and the feature order. It is
saved as Parquet tables plus a small JSON document, so a reloaded model can
score raw cleaned rows.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.parsing import is_weekend, route_key
from tarmac.operators.cleaning import AIRLINE, apply_dictionary, code_dictionary
from tarmac.operators.joins import lookup_with_default, sized_broadcast
from tarmac.operators.weather import DEST_PREFIX, MEASURES
from tarmac.session import ensure_checkpointing, work_dir
from tarmac.sources.files import write_parquet

LABEL = "Delayed"
CODED = (AIRLINE, "Origin", "Dest")
BASELINE_FEATURES = (AIRLINE, "Origin", "Dest", "Month", "DayOfWeek", "DepHour", "is_weekend", "route_freq")
ENGINEERED = ("origin_day_volume", "te_origin_month", "te_route")
WEATHER_FEATURES = MEASURES + tuple(DEST_PREFIX + m for m in MEASURES)
TARGET_ENCODINGS = ((("Origin", "Month"), "te_origin_month"), (("Origin", "Dest"), "te_route"))
# Folds for the out-of-fold target encodings of training rows.
ENCODING_FOLDS = 5


# ---------------------------------------------------------------- fitting


def route_counts(df: DataFrame) -> DataFrame:
    """Rows per directed route: route, Origin, Dest, route_freq."""
    counts = df.groupBy("Origin", "Dest").agg(F.count("*").alias("route_freq"))
    return counts.select(route_key("Origin", "Dest").alias("route"), "Origin", "Dest", "route_freq")


def with_route_freq(df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Add ``route_freq`` (rows of the same directed route); an existing column is kept."""
    if "route_freq" in df.columns:
        return df
    counts = counts if counts is not None else route_counts(df)
    side = sized_broadcast(counts.select(route_key("Origin", "Dest").alias("__route"), "route_freq"))
    keyed = df.withColumn("__route", route_key("Origin", "Dest"))
    out = keyed.join(side, on="__route", how="left").drop("__route")
    return out.withColumn("route_freq", F.coalesce(F.col("route_freq"), F.lit(0)).cast("long"))


def fit_group_volume(train: DataFrame, keys: Sequence[str] = ("Origin", "FlightDate")) -> tuple[DataFrame, Column]:
    """Training rows per key, and the default for unseen keys.

    The default is the median over training *rows* of their own key's count
    (``percentile`` weighted by the count), not the median over keys.
    """
    counts = train.groupBy(*keys).agg(F.count("*").alias("origin_day_volume"))
    default = counts.agg(F.percentile("origin_day_volume", 0.5, F.col("origin_day_volume")).alias("d"))
    return counts, default


def fit_target_encoding(train: DataFrame, keys: Sequence[str], out: str, label: str = LABEL) -> tuple[DataFrame, DataFrame]:
    """Unsmoothed mean label per key over training rows, and the training rate as default."""
    stats = train.groupBy(*keys).agg(F.avg(F.col(label).cast("double")).alias(out))
    default = train.agg(F.avg(F.col(label).cast("double")).alias("d"))
    return stats, default


def fit_medians(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column with at least one non-null training value: feature, train_median."""
    cols = [c for c in cols if c in train.columns]
    agg = train.agg(*[F.median(F.col(c).cast("double")).alias(c) for c in cols])
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("train_median")) for c in cols]))
    return agg.select(rows.alias("r")).select("r.*").filter(F.col("train_median").isNotNull())


def fit_scaler(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: mean and population standard deviation (1 when it is 0) over training rows."""
    agg = train.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols],
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("feature"),
                    F.col(f"m_{c}").alias("mean"),
                    F.when(F.col(f"s_{c}") > 0, F.col(f"s_{c}")).otherwise(F.lit(1.0)).alias("scale"),
                )
                for c in cols
            ]
        )
    )
    return agg.select(rows.alias("r")).select("r.*")


def class_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Per class present: n_class and weight n / (k * n_class)."""
    per = train.groupBy(label).agg(F.count("*").alias("n_class"))
    totals = per.agg(F.sum("n_class").alias("__n"), F.count("*").alias("__k")).withColumn("__one", F.lit(1))
    out = per.withColumn("__one", F.lit(1)).join(F.broadcast(totals), on="__one")
    return out.select(label, "n_class", (F.col("__n") / (F.col("__k") * F.col("n_class"))).alias("weight"))


def with_class_weight(df: DataFrame, weights: DataFrame, label: str = LABEL, out: str = "weight") -> DataFrame:
    """Attach each row's class weight (the weights table has one row per class)."""
    side = F.broadcast(weights.select(label, F.col("weight").alias(out)))
    return df.join(side, on=label, how="left")


def airport_dictionaries(df: DataFrame) -> DataFrame:
    """Ordinal codes for Origin and Dest, fitted separately: column, value, code, n."""
    parts = [code_dictionary(df, c).select(F.lit(c).alias("column"), "value", "code", "n") for c in ("Origin", "Dest")]
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- fitted model


@dataclass
class FeatureModel:
    """Fitted lookup tables and the ordered feature list."""

    features: list[str]
    tables: dict[str, DataFrame] = field(default_factory=dict)
    defaults: dict[str, float] = field(default_factory=dict)
    medians: dict[str, float] = field(default_factory=dict)
    scaler: dict[str, tuple[float, float]] = field(default_factory=dict)

    def transform(self, df: DataFrame, train: bool = False) -> DataFrame:
        """Add every feature column (as DOUBLE, prefixed ``f_``) to raw cleaned (or merged) rows.

        With ``train=True`` the rows are the training rows the encodings were
        fitted on, and each row's target encodings are computed out of fold
        (from the other folds' rows of its key), so a row's own label never
        feeds its own feature. Other rows use the fitted lookup tables.
        """
        out = df
        if train and any(name in self.features for _, name in TARGET_ENCODINGS):
            out = out.withColumn("__fold", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(ENCODING_FOLDS)))
        folded = out
        if "dict_airline" in self.tables and dict(df.dtypes).get(AIRLINE) == "string":
            out = apply_dictionary(out, AIRLINE, self.tables["dict_airline"], null_code=0, value_name="carrier")
        for c in ("Origin", "Dest"):
            if f"dict_{c}" in self.tables and c in self.features:
                out = out.withColumn(f"__raw_{c}", F.col(c))
                out = apply_dictionary(out, c, self.tables[f"dict_{c}"], null_code=-1)
        if "is_weekend" in self.features:
            out = out.withColumn("is_weekend", is_weekend("DayOfWeek"))
        if "route_freq" in self.features and "route_freq" not in df.columns:
            keyed = out.withColumn("__route", route_key(F.col("__raw_Origin"), F.col("__raw_Dest")))
            side = sized_broadcast(self.tables["route_freq"].select(F.col("route").alias("__route"), "route_freq"))
            out = keyed.join(side, on="__route", how="left").drop("__route")
            out = out.withColumn("route_freq", F.coalesce(F.col("route_freq"), F.lit(0)))
        raw_keys = {"Origin": F.col("__raw_Origin"), "Dest": F.col("__raw_Dest")}
        if "origin_day_volume" in self.features:
            out = out.withColumn("__o", raw_keys["Origin"])
            stats = self.tables["origin_day_volume"].withColumnRenamed("Origin", "__o")
            out = lookup_with_default(out, stats, ["__o", "FlightDate"], "origin_day_volume", self.defaults["origin_day_volume"])
            out = out.drop("__o")
        if "te_origin_month" in self.features:
            out = out.withColumn("__o", raw_keys["Origin"])
            stats = self.tables["te_origin_month"].withColumnRenamed("Origin", "__o")
            out = lookup_with_default(out, stats, ["__o", "Month"], "te_origin_month", self.defaults["te_origin_month"])
            out = out.drop("__o")
        if "te_route" in self.features:
            out = out.withColumn("__o", raw_keys["Origin"]).withColumn("__d", raw_keys["Dest"])
            stats = self.tables["te_route"].withColumnRenamed("Origin", "__o").withColumnRenamed("Dest", "__d")
            out = lookup_with_default(out, stats, ["__o", "__d"], "te_route", self.defaults["te_route"])
            out = out.drop("__o", "__d")
        if "__fold" in out.columns:
            out = self._out_of_fold(out, folded).drop("__fold")
        out = self.finish(out.withColumns({f"f_{c}": F.col(c).cast("double") for c in self.features}))
        for c in ("Origin", "Dest"):
            if f"__raw_{c}" in out.columns:
                out = out.withColumn(c, F.col(f"__raw_{c}")).drop(f"__raw_{c}")
        return out

    def finish(self, rows: DataFrame) -> DataFrame:
        """Fill the gaps of feature columns with the medians, then scale them, as far as either is fitted."""
        done = {}
        for c in self.features:
            value = F.col(f"f_{c}")
            if c in self.medians:
                value = F.coalesce(value, F.lit(float(self.medians[c])))
            if c in self.scaler:
                mean, scale = self.scaler[c]
                value = (value - F.lit(mean)) / F.lit(scale)
            done[f"f_{c}"] = value
        return rows.withColumns(done)

    def _out_of_fold(self, out: DataFrame, folded: DataFrame, label: str = LABEL) -> DataFrame:
        """Replace the target encodings of ``out`` by out-of-fold ones, summed over ``folded``, the same rows before any lookup."""
        raw = {"Origin": "__raw_Origin", "Dest": "__raw_Dest", "Month": "Month"}
        late = F.sum(F.col(label).cast("double")).alias("__s")
        counts = folded.groupBy(*[F.col(k).alias(c) for k, c in raw.items()], "__fold").agg(late, F.count("*").alias("__c")).checkpoint()
        for keys, name in TARGET_ENCODINGS:
            if name not in self.features:
                continue
            cols = [raw[k] for k in keys]
            per = counts.groupBy(*cols, "__fold").agg(F.sum("__s").alias("__s"), F.sum("__c").alias("__c"))
            totals = per.groupBy(*cols).agg(F.sum("__s").alias("__s_all"), F.sum("__c").alias("__c_all"))
            rest = F.col("__c_all") - F.col("__c")
            oof = per.join(totals, on=cols).select(
                *cols, "__fold", F.when(rest > 0, (F.col("__s_all") - F.col("__s")) / rest).alias("__oof")
            )
            out = out.join(sized_broadcast(oof), on=[*cols, "__fold"], how="left")
            out = out.withColumn(name, F.coalesce(F.col("__oof"), F.lit(self.defaults[name]))).drop("__oof")
        return out

    def feature_columns(self) -> list[str]:
        return [f"f_{c}" for c in self.features]

    # -------------------------------------------------------- persistence

    def save(self, path: str) -> None:
        """Write every lookup table as Parquet and the scalars as JSON, replacing earlier output."""
        spark = SparkSession.getActiveSession()
        for name, table in self.tables.items():
            table.write.mode("overwrite").parquet(f"{path}/tables/{name}")
        doc = {
            "features": self.features,
            "tables": sorted(self.tables),
            "defaults": self.defaults,
            "medians": self.medians,
            "scaler": {k: list(v) for k, v in self.scaler.items()},
        }
        spark.createDataFrame([(json.dumps(doc),)], "doc string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureModel":
        doc = json.loads(spark.read.text(f"{path}/meta").first()[0])
        tables = {name: spark.read.parquet(f"{path}/tables/{name}") for name in doc["tables"]}
        return cls(
            features=list(doc["features"]),
            tables=tables,
            defaults={k: float(v) for k, v in doc["defaults"].items()},
            medians={k: float(v) for k, v in doc["medians"].items()},
            scaler={k: (float(v[0]), float(v[1])) for k, v in doc["scaler"].items()},
        )


def _scalar(df: DataFrame) -> float | None:
    row = df.first()
    return None if row is None or row[0] is None else float(row[0])


def fit_feature_model(all_rows: DataFrame, train: DataFrame, weather: bool, impute: bool, scale: bool) -> FeatureModel:
    """The fitted model of :func:`fit_features` alone."""
    return fit_features(all_rows, train, weather, impute, scale)[0]


def fit_features(
    all_rows: DataFrame, train: DataFrame, weather: bool, impute: bool, scale: bool, engineered: bool = True
) -> tuple[FeatureModel, DataFrame]:
    """Fit the lookup tables for the baseline (8) or weather (up to 31) feature list.

    Without ``engineered``, the weather list leaves out volumes and target encodings.

    Returns the model and the training rows with their feature columns.

    ``all_rows`` (train and test) fits the airport codes and route counts;
    ``train`` fits everything else. Weather columns without any value in
    ``all_rows`` are left out, keeping the order of the rest.
    """
    features = list(BASELINE_FEATURES)
    tables: dict[str, DataFrame] = {}
    defaults: dict[str, float] = {}
    # Tables are stored when fitted, since every transform reads them.
    ensure_checkpointing(all_rows.sparkSession)
    dicts = airport_dictionaries(all_rows).checkpoint()
    tables["dict_Origin"] = dicts.filter(F.col("column") == "Origin").select("value", "code", "n")
    tables["dict_Dest"] = dicts.filter(F.col("column") == "Dest").select("value", "code", "n")
    tables["route_freq"] = route_counts(all_rows).checkpoint()
    if weather:
        present = all_rows.agg(*[F.count(c).alias(c) for c in WEATHER_FEATURES if c in all_rows.columns]).first()
        features += [c for c in WEATHER_FEATURES if present is not None and c in present.asDict() and present[c] > 0]
    if weather and engineered:
        volume, vdefault = fit_group_volume(train)
        tables["origin_day_volume"] = volume.checkpoint()
        defaults["origin_day_volume"] = _scalar(vdefault) or 0.0
        for keys, name in ((["Origin", "Month"], "te_origin_month"), (["Origin", "Dest"], "te_route")):
            stats, tdefault = fit_target_encoding(train, keys, name)
            tables[name] = stats.checkpoint()
            defaults[name] = _scalar(tdefault) or 0.0
        features += list(ENGINEERED)
    model = FeatureModel(features=features, tables=tables, defaults=defaults)
    prepared, cols = model.transform(train, train=True), model.feature_columns()
    if impute or scale:
        # Medians and scaling are fitted on stored features, so the encodings are joined once.
        path = work_dir(all_rows.sparkSession, "training_features")
        # Weather and encodings are there as feature columns already.
        write_parquet(prepared.drop(*WEATHER_FEATURES, *ENGINEERED), path)
        prepared = all_rows.sparkSession.read.parquet(path)
    if impute:
        model.medians = {r["feature"][2:]: r["train_median"] for r in fit_medians(prepared.select(*cols), cols).collect()}
    if scale:
        filled = model.finish(prepared)
        model.scaler = {r["feature"][2:]: (r["mean"], r["scale"]) for r in fit_scaler(filled.select(*cols), cols).collect()}
    return model, model.finish(prepared)


def select_features(df: DataFrame, required, optional=(), label: str = LABEL) -> DataFrame:
    """Project the feature list: required columns must exist, optional ones are kept when present."""
    missing = [c for c in [*required, label] if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*required, *[c for c in optional if c in df.columns], label)


def drop_all_null_columns(df: DataFrame, candidates) -> DataFrame:
    """Remove candidate columns that hold no value at all (one aggregate over the table)."""
    present = [c for c in candidates if c in df.columns]
    if not present:
        return df
    counts = df.agg(*[F.count(c).alias(c) for c in present]).first()
    return df.drop(*[c for c in present if counts[c] == 0])
