"""Classification metrics, curves and thresholds over scored rows, per group.

Input is any table with a 0/1 label, a score and optional group columns
(model, split, airport...). Counts at a fixed cut-off are conditional
aggregates. Everything that depends on the order of scores is derived from
one *threshold table*: per group and distinct score, the positives ``p`` and
negatives ``q`` at that score, their running sums ``tp`` and ``fp`` in
descending score order (computed by :func:`tarmac.operators.ranking.ordered_scan`
without a global window), and the group totals ``tot_pos`` and ``tot_neg``.

Ratios with a zero denominator are 0 unless stated otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.parsing import safe_ratio
from tarmac.operators.joins import sized_broadcast
from tarmac.operators.ranking import ordered_scan


def usable_scores(df: DataFrame, label: str = "label", score: str = "score", id_col: str | None = "score_id") -> DataFrame:
    """Drop exact repeats (same id) and rows without a label or a real-valued score."""
    if id_col and id_col in df.columns:
        df = df.dropDuplicates([id_col])
    return df.filter(F.col(label).isNotNull() & F.col(score).isNotNull() & ~F.isnan(F.col(score)))


def confusion_counts(
    df: DataFrame, group_cols: Sequence[str], threshold: float | Column = 0.5, label: str = "label", score: str = "score"
) -> DataFrame:
    """tn, fp, fn, tp per group, predicting 1 when score >= threshold; empty cells are 0."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    pred = F.col(score) >= t
    pos = F.col(label) == 1
    return df.groupBy(*group_cols).agg(
        F.count_if(~pos & ~pred).alias("tn"),
        F.count_if(~pos & pred).alias("fp"),
        F.count_if(pos & ~pred).alias("fn"),
        F.count_if(pos & pred).alias("tp"),
    )


def rates_from_counts(tn: Column, fp: Column, fn: Column, tp: Column) -> list[Column]:
    """accuracy, precision, recall, f1 from confusion counts (0 for zero denominators)."""
    n = tn + fp + fn + tp
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, tp + fn)
    return [
        safe_ratio(tp + tn, n).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        safe_ratio(2 * precision * recall, precision + recall).alias("f1"),
    ]


def classification_metrics(
    df: DataFrame, group_cols: Sequence[str], threshold: float = 0.5, label: str = "label", score: str = "score"
) -> DataFrame:
    """n, accuracy, precision, recall, f1 per group at a threshold."""
    c = confusion_counts(df, group_cols, threshold, label, score)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    return c.select(*group_cols, (tn + fp + fn + tp).alias("n"), *rates_from_counts(tn, fp, fn, tp))


def threshold_table(df: DataFrame, group_cols: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """Per group and distinct score: p, q, running tp and fp (descending score), next p and q, tot_pos, tot_neg."""
    group_cols = list(group_cols)
    per_score = df.groupBy(*group_cols, F.col(score).alias("s")).agg(
        F.sum(F.col(label).cast("long")).alias("p"),
        F.sum((1 - F.col(label)).cast("long")).alias("q"),
    )
    scanned = ordered_scan(per_score, group_cols, "s", ["p", "q"], lead_cols=["p", "q"], descending=True)
    scanned = scanned.withColumnRenamed("cum_p", "tp").withColumnRenamed("cum_q", "fp")
    totals = per_score.groupBy(*group_cols).agg(F.sum("p").alias("tot_pos"), F.sum("q").alias("tot_neg"))
    if group_cols:
        return scanned.join(sized_broadcast(totals), on=group_cols, how="left")
    totals = totals.withColumn("__one", F.lit(1))
    return scanned.withColumn("__one", F.lit(1)).join(F.broadcast(totals), on="__one").drop("__one")


def roc_auc(tt: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """n_pos, n_neg, and the ROC area with ties counting half (NULL for a one-class group)."""
    contrib = F.col("q") * (F.col("tp") - F.col("p") / 2.0)
    agg = tt.groupBy(*group_cols).agg(
        F.first("tot_pos").alias("n_pos"), F.first("tot_neg").alias("n_neg"), F.sum(contrib).alias("__area")
    )
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("__area") / (F.col("n_pos") * F.col("n_neg")))
    return agg.select(*group_cols, F.col("n_pos").cast("long"), F.col("n_neg").cast("long"), auc.alias("auc"))


def auc_difference(pairs: DataFrame, group_cols: Sequence[str], label: str = "label") -> DataFrame:
    """Difference of two ROC areas over the same rows, with its standard error (DeLong's method).

    ``pairs`` holds each row's ``score_a`` and ``score_b`` under a unique
    ``row``. A positive row's placement is the share of negatives that score
    lower, a negative one's the share of positives that score higher; ties
    count half. The areas are mean placements, and the error follows from how
    far a row's two placements lie apart. Areas are NULL when a class is absent,
    the error when one has fewer than two rows, ``z`` when there is no error.
    """
    keys = [*group_cols, "side"]
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(f"score_{side}").alias("s")) for side in "ab"])
    scores = pairs.select(*group_cols, "row", F.col(label).alias("label"), F.inline(sides))
    p, q, tp, fp = (F.col(c) for c in ("p", "q", "tp", "fp"))
    places = threshold_table(scores, keys, "label", "s").select(
        *keys,
        "s",
        safe_ratio(F.col("tot_neg") - fp + q / 2, F.col("tot_neg"), None).alias("late_place"),
        safe_ratio(tp - p / 2, F.col("tot_pos"), None).alias("other_place"),
    )
    place = F.when(F.col("label") == 1, F.col("late_place")).otherwise(F.col("other_place"))
    placed = scores.join(places, on=[*keys, "s"]).groupBy(*group_cols, "row", "label").agg(
        *[F.max(F.when(F.col("side") == side, place)).alias(side) for side in "ab"]
    )
    late, apart = F.col("label") == 1, F.col("a") - F.col("b")
    out = placed.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        F.count_if(late).alias("n_pos"),
        *[F.avg(F.when(late, F.col(side))).alias(f"auc_{side}") for side in "ab"],
        F.var_samp(F.when(late, apart)).alias("late_var"),
        F.var_samp(F.when(~late, apart)).alias("other_var"),
    )
    share = lambda var, n: safe_ratio(F.col(var), n, None)
    out = out.withColumn("difference", F.col("auc_a") - F.col("auc_b")).withColumn(
        "std_error", F.sqrt(share("late_var", F.col("n_pos")) + share("other_var", F.col("n") - F.col("n_pos")))
    )
    return out.drop("late_var", "other_var").withColumn("z", safe_ratio("difference", "std_error", None))


def average_precision(tt: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Precision summed over recall steps, without interpolation (NULL with no positives)."""
    step = (F.col("p") / F.col("tot_pos")) * (F.col("tp") / (F.col("tp") + F.col("fp")))
    agg = tt.groupBy(*group_cols).agg(F.first("tot_pos").alias("__P"), F.sum(step).alias("__ap"))
    return agg.select(*group_cols, F.when(F.col("__P") > 0, F.col("__ap")).alias("average_precision"))


def best_f1(tt: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Distinct score with the highest F1 = 2tp / (tp + fp + P); ties go to the lowest score."""
    f1 = safe_ratio(2 * F.col("tp"), F.col("tp") + F.col("fp") + F.col("tot_pos"))
    precision = safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = safe_ratio(F.col("tp"), F.col("tot_pos"))
    row = F.struct(F.col("s").alias("threshold"), precision.alias("precision"), recall.alias("recall"), f1.alias("f1"))
    best = tt.groupBy(*group_cols).agg(F.max_by(row, F.struct(f1, -F.col("s"))).alias("__b"))
    return best.select(*group_cols, "__b.threshold", "__b.precision", "__b.recall", "__b.f1")


def threshold_for_recall(tt: DataFrame, group_cols: Sequence[str], target: float = 0.60) -> DataFrame:
    """Highest (and lowest) distinct score whose recall reaches the target, with precision and F1."""
    recall = F.col("tp") / F.col("tot_pos")
    precision = safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    cand = tt.filter((F.col("tot_pos") > 0) & (recall >= F.lit(float(target))))
    row = F.struct(F.col("s").alias("threshold"), precision.alias("precision"), recall.alias("recall"))
    agg = cand.groupBy(*group_cols).agg(F.max_by(row, F.col("s")).alias("__b"), F.min("s").alias("lowest_threshold"))
    p, r = F.col("__b.precision"), F.col("__b.recall")
    return agg.select(
        *group_cols,
        F.col("__b.threshold").alias("threshold"),
        p.alias("precision"),
        r.alias("recall"),
        safe_ratio(2 * p * r, p + r).alias("f1"),
        "lowest_threshold",
    )


def pr_curve(tt: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Precision and recall at every distinct score, plus the end point (threshold 1, precision 1, recall 0)."""
    points = tt.select(
        *group_cols,
        F.col("s").cast("double").alias("threshold"),
        F.lit(False).alias("is_end"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("tot_pos") > 0, F.col("tp") / F.col("tot_pos")).otherwise(F.lit(1.0)).alias("recall"),
    )
    ends = tt.select(*group_cols).distinct().select(
        *group_cols,
        F.lit(1.0).alias("threshold"),
        F.lit(True).alias("is_end"),
        F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"),
    )
    return points.unionByName(ends)


def roc_curve(tt: DataFrame, group_cols: Sequence[str], keep_first: bool = False) -> DataFrame:
    """ROC points from (0, 0), dropping interior points whose steps in and out are equal.

    With ``keep_first`` the highest score always keeps its point, and a rate is
    NULL only when its own class is absent; otherwise both are NULL then.

    The step into a score point is its own (q, p); the step out is the next
    point's. Points are numbered from 0 with a second ordered scan, so no
    window ever spans a whole group.
    """
    group_cols = list(group_cols)
    keep = F.col("next_p").isNull() | (F.col("p") != F.col("next_p")) | (F.col("q") != F.col("next_q"))
    if keep_first:
        keep = keep | ((F.col("tp") == F.col("p")) & (F.col("fp") == F.col("q")))
    kept = tt.filter(keep).withColumn("__one", F.lit(1).cast("long"))
    numbered = ordered_scan(kept, group_cols, "s", ["__one"], descending=True)
    has_neg, has_pos = F.col("tot_neg") > 0, F.col("tot_pos") > 0
    if not keep_first:
        has_neg = has_pos = has_neg & has_pos
    fpr = F.when(has_neg, F.col("fp").cast("double") / F.col("tot_neg"))
    tpr = F.when(has_pos, F.col("tp").cast("double") / F.col("tot_pos"))
    points = numbered.select(
        *group_cols, F.col("cum___one").cast("int").alias("point"), fpr.alias("fpr"), tpr.alias("tpr"),
        F.col("s").cast("double").alias("threshold"),
    )
    origin = tt.groupBy(*group_cols).agg(F.first("tot_pos").alias("tot_pos"), F.first("tot_neg").alias("tot_neg")).select(
        *group_cols,
        F.lit(0).alias("point"),
        F.when(has_neg, F.lit(0.0)).alias("fpr"),
        F.when(has_pos, F.lit(0.0)).alias("tpr"),
        F.lit(None).cast("double").alias("threshold"),
    )
    return origin.unionByName(points)


def counts_at_cuts(
    df: DataFrame, cuts: DataFrame, group_cols: Sequence[str], label: str = "label", score: str = "score"
) -> DataFrame:
    """Confusion counts and rates at several cut-offs per group, in one pass over the rows.

    ``cuts`` has the group columns, ``cut`` (a name) and ``threshold``; it is
    small (a few cut-offs per group). Rows are counted once against every
    cut-off of their group with conditional aggregates, then unpivoted.
    """
    group_cols = list(group_cols)
    per_group = cuts.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(F.struct("cut", "threshold"))).alias("__cuts")
    )
    joined = df.join(sized_broadcast(per_group), on=group_cols, how="inner")
    pos = F.col(label) == 1
    hits = F.transform(
        "__cuts",
        lambda c: F.struct(
            c["cut"].alias("cut"),
            c["threshold"].alias("threshold"),
            (F.col(score) >= c["threshold"]).alias("pred"),
        ),
    )
    exploded = joined.select(*group_cols, pos.alias("__pos"), F.explode(hits).alias("__h"))
    pred = F.col("__h.pred")
    counts = exploded.groupBy(*group_cols, F.col("__h.cut").alias("cut"), F.col("__h.threshold").alias("threshold")).agg(
        F.count_if(~F.col("__pos") & ~pred).alias("tn"),
        F.count_if(~F.col("__pos") & pred).alias("fp"),
        F.count_if(F.col("__pos") & ~pred).alias("fn"),
        F.count_if(F.col("__pos") & pred).alias("tp"),
    )
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    return counts.select(*group_cols, "cut", "threshold", "tn", "fp", "fn", "tp", *rates_from_counts(tn, fp, fn, tp))


def per_group_report(
    df: DataFrame,
    key: str,
    threshold: float | Column,
    name_prefix: str,
    k: int = 5,
    min_rows: int = 200,
    label: str = "label",
    score: str = "score",
) -> DataFrame:
    """Metrics for the k largest non-null groups of ``key`` at one global threshold.

    Groups are chosen by row count (ties by key ascending), then those under
    ``min_rows`` are dropped. Returns group, n, accuracy, precision, recall,
    f1 and the within-group ROC area (NULL for a one-class group), ordered by
    n descending.
    """
    sizes = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n"))
    top = sizes.orderBy(F.desc("n"), F.asc(key)).limit(k).filter(F.col("n") >= min_rows)
    top = F.broadcast(top)
    rows = df.join(top.select(key), on=key, how="left_semi")
    counts = confusion_counts(rows, [key], threshold, label, score)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    rates = counts.select(key, *rates_from_counts(tn, fp, fn, tp))
    auc = roc_auc(threshold_table(rows, [key], label, score), [key]).select(key, "auc")
    out = top.join(rates, on=key, how="left").join(auc, on=key, how="left")
    return out.select(
        F.concat(F.lit(name_prefix), F.col(key).cast("string")).alias("group"),
        "n",
        "accuracy",
        "precision",
        "recall",
        "f1",
        "auc",
        key,
    ).orderBy(F.desc("n"), F.asc(key)).drop(key)


def binned_roc_auc(
    df: DataFrame, group_cols: Sequence[str], side: int = 32, label: str = "label", score: str = "score"
) -> DataFrame:
    """ROC area from scores dealt to ``side`` squared bins of about equal size.

    Bins end at sketched quantiles of each group's scores, so they follow
    scores that cluster. Pairs that fall in the same bin count one half, so the
    error is at most half the share of such pairs. The per-bin table has at
    most ``side`` squared rows per group, so its running sums use an ordinary
    window.
    """
    group_cols = list(group_cols)
    shares = [i / side**2 for i in range(1, side**2)]
    ends = df.groupBy(*group_cols).agg(F.percentile_approx(F.col(score).cast("double"), shares, 10_000).alias("__ends"))
    # Every side-th end, so that two short searches find a score's bin.
    ends = ends.withColumn("__far", F.filter("__ends", lambda _, i: (i + 1) % side == 0))
    below = lambda array: F.size(F.filter(array, lambda end: end < F.col(score)))
    rows = df.join(sized_broadcast(ends), on=group_cols).withColumn("__far", below(F.col("__far")))
    near = F.slice("__ends", F.col("__far") * side + 1, F.lit(side - 1))
    per_bin = rows.groupBy(*group_cols, (F.col("__far") * side + below(near)).alias("bin")).agg(
        F.sum(F.col(label).cast("long")).alias("p"), F.sum((1 - F.col(label)).cast("long")).alias("q")
    )
    w = Window.partitionBy(*group_cols).orderBy(F.desc("bin"))
    cum = per_bin.withColumn("tp", F.sum("p").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    agg = cum.groupBy(*group_cols).agg(
        F.sum("p").alias("n_pos"), F.sum("q").alias("n_neg"), F.sum(F.col("q") * (F.col("tp") - F.col("p") / 2.0)).alias("__a")
    )
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("__a") / (F.col("n_pos") * F.col("n_neg")))
    return agg.select(*group_cols, F.col("n_pos").cast("long"), F.col("n_neg").cast("long"), auc.alias("auc"))
