"""Grouped rates, top-k tables and other profiles of a labelled table.

All of these are single hash aggregates with partial (map-side) aggregation,
so a hot key is combined inside each task before the shuffle and no group is
ever gathered into one task. Top-k tables rank only the aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.parsing import safe_ratio


def label_rate(df: DataFrame, label: str = "Delayed") -> DataFrame:
    """Row count, positives and their share (NULL share when there are no rows)."""
    return df.agg(
        F.count("*").alias("n"),
        F.coalesce(F.sum(F.col(label).cast("long")), F.lit(0)).cast("long").alias("late"),
    ).withColumn("rate", safe_ratio("late", "n", zero=None))


def rate_by(df: DataFrame, keys: Sequence[str], label: str = "Delayed", percent: bool = False) -> DataFrame:
    """Per key: n, late and rate (or ``delay_rate_pct`` = 100 x mean label when ``percent``)."""
    agg = df.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.sum(F.col(label).cast("long")).cast("long").alias("late"),
    )
    if percent:
        return agg.select(*keys, "n", (F.lit(100.0) * F.col("late") / F.col("n")).alias("delay_rate_pct"))
    return agg.withColumn("rate", F.col("late") / F.col("n"))


def top_k_counts(df: DataFrame, key: str, k: int = 10, extra_aggs: Sequence = ()) -> DataFrame:
    """The k most frequent non-null keys: rank, key, n (ties broken by key ascending).

    The ranking window runs over the aggregated keys only; ``limit`` keeps
    it a top-k (sort-limit) operator.
    """
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n"), *extra_aggs)
    top = counts.orderBy(F.desc("n"), F.asc(key)).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc(key))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def keep_top_groups(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Rows whose key is among the k most frequent keys (a semi-join with the k keys)."""
    top = top_k_counts(df, key, k).select(key)
    return df.join(F.broadcast(top), on=key, how="left_semi").select(*df.columns)


def rate_by_top_groups(df: DataFrame, key: str, k: int = 10, label: str = "Delayed") -> DataFrame:
    """Delay rate in percent for the k busiest keys, listed by key ascending."""
    top = top_k_counts(df, key, k, extra_aggs=[F.sum(F.col(label).cast("long")).alias("late")])
    return top.select(key, "n", (F.lit(100.0) * F.col("late") / F.col("n")).alias("delay_rate_pct")).orderBy(key)


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """n and the population Pearson correlation of x and y (NULL if constant or n < 2)."""
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    stats = df.agg(
        F.count("*").alias("n"),
        F.covar_pop(xd, yd).alias("cov"),
        F.stddev_pop(xd).alias("sx"),
        F.stddev_pop(yd).alias("sy"),
    )
    corr = F.when(
        (F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0),
        F.col("cov") / (F.col("sx") * F.col("sy")),
    )
    return stats.select("n", corr.alias("pearson"))


def approx_quantiles_by(df: DataFrame, key: str, col: str, probs: Sequence[float], names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Per key: exact n and approximate quantiles (Greenwald-Khanna sketches, mergeable per task)."""
    q = F.percentile_approx(F.col(col).cast("double"), list(probs), accuracy)
    agg = df.groupBy(key).agg(F.count("*").alias("n"), q.alias("__q"))
    return agg.select(key, "n", *[F.col("__q")[i].alias(name) for i, name in enumerate(names)])
