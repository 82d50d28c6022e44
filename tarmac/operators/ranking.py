"""Exact ranks, samples and running sums without a single-task global window.

A window with no partition key (or with one hot key) sends all rows through
one task. ``ordered_scan`` deals rows to range partitions instead, totals each
partition in a small table and adds the totals of those before it to a window
inside each partition. Samples and splits find the hash below which exactly
the wanted number of rows lies, and then select with one filter.

Everything is deterministic in the data: hashes are ``xxhash64`` of the row
values with a seed and a per-operation salt, so results do not depend on
partitioning, and a split does not repeat an earlier sample's choice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.joins import sized_broadcast
from tarmac.session import ensure_checkpointing

# Leading hash bits counted first. All tasks together send at most 4,096 counts
# each; only rows that share the cut-off's leading bits are then counted by hash.
LEADING_BITS = 12
# Largest sample that every task may hold while it passes over its rows.
ONE_PASS_ROWS = 50_000


def row_hash(cols: Sequence[str], seed: int, salt: str) -> Column:
    """Seeded 64-bit hash of the row values, salted per operation."""
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *[F.col(c) for c in cols])


def _cut(counts: DataFrame, quota: DataFrame, group_cols: list[str], order_col: str) -> DataFrame:
    """Per group, the value of ``order_col`` at which the running count reaches the quota.

    ``counts`` has a count ``n`` and its inclusive running sum ``cum_n``. ``room``
    is how many of the ``n`` rows at the cut still fit.
    """
    before = F.col("cum_n") - F.col("n")
    reached = counts.join(F.broadcast(quota), on=group_cols).filter((before < F.col("quota")) & (F.col("cum_n") >= F.col("quota")))
    return reached.select(*group_cols, order_col, "n", (F.col("quota") - before).alias("room"))


def lowest_hash_rows(
    df: DataFrame,
    quota_of: Callable[[DataFrame], DataFrame],
    seed: int,
    salt: str,
    group_cols: Sequence[str] = (),
    flag: str | None = None,
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Pick, per group, the ``quota`` rows with the smallest seeded hash.

    ``quota_of`` takes a table with the group columns and the group's row count
    ``m`` (one row per group) and returns it with a ``quota`` from 0 to ``m``.
    Returns the chosen rows, or, when ``flag`` is given, every row with a
    boolean ``flag`` column.

    Rows are counted by leading hash bits, then, only where the quota runs
    out, by whole hash. That gives one cut-off hash per group, and rows are
    chosen by comparing with it. Only when copies of a row lie right at the
    cut-off and not all of them fit are those copies numbered.

    Each of these steps passes over ``df``. Where its rows are costly to compute,
    ``store`` writes them with their hashes and returns them read back.
    """
    ensure_checkpointing(df.sparkSession)
    cols = df.columns
    groups = list(group_cols) or ["__g"]
    hashed = df.withColumn("__h", row_hash(cols, seed, salt))
    if not group_cols:
        hashed = hashed.withColumn("__g", F.lit(0))
    hashed = store(hashed) if store else hashed
    lead = F.shiftright("__h", 64 - LEADING_BITS)

    counts = hashed.groupBy(*groups, lead.alias("__lead")).agg(F.count("*").alias("n")).checkpoint()
    quota = quota_of(counts.groupBy(*groups).agg(F.sum("n").alias("m"))).select(*groups, "quota")
    running = F.sum("n").over(Window.partitionBy(*groups).orderBy("__lead"))
    near = _cut(counts.withColumn("cum_n", running), quota, groups, "__lead").checkpoint()

    at_lead = hashed.select(*groups, "__h", lead.alias("__lead")).join(F.broadcast(near), on=[*groups, "__lead"])
    by_hash = at_lead.groupBy(*groups, "__h").agg(F.count("*").alias("n"))
    cuts = _cut(ordered_scan(by_hash, groups, "__h", ["n"], descending=False), near.select(*groups, F.col("room").alias("quota")), groups, "__h")
    cuts = cuts.withColumnRenamed("__h", "__cut").checkpoint()

    tagged = hashed.join(F.broadcast(cuts), on=groups, how="left")
    split_copies = (F.col("__h") == F.col("__cut")) & (F.col("room") < F.col("n"))
    picked = F.coalesce(F.col("__h") <= F.col("__cut"), F.lit(False))
    if cuts.filter("room < n").isEmpty():
        out = tagged.withColumn("__pick", picked)
    else:
        number = F.row_number().over(Window.partitionBy(*groups).orderBy(*cols))
        copies = tagged.filter(split_copies).withColumn("__pick", number <= F.col("room"))
        out = tagged.filter(~F.coalesce(split_copies, F.lit(False))).withColumn("__pick", picked).unionByName(copies)
    if flag is None:
        return out.filter("__pick").select(*cols)
    return out.select(*cols, F.col("__pick").alias(flag))


def exact_fraction_sample(df: DataFrame, fraction: float, seed: int = 42, salt: str = "sample") -> DataFrame:
    """Exactly round-half-to-even(fraction * n) rows without replacement, repeatable."""
    quota = F.bround(F.lit(float(fraction)) * F.col("m"), 0).cast("long")
    return lowest_hash_rows(df, lambda sizes: sizes.withColumn("quota", quota), seed, salt)


def exact_size_sample(df: DataFrame, size: int, seed: int = 42, salt: str = "pairs") -> DataFrame:
    """min(size, n) rows without replacement, repeatable.

    The rows with the smallest hashes are taken. Up to ``ONE_PASS_ROWS`` each task
    keeps its own smallest ones in a single pass, and those are merged; a larger
    sample is cut off by its hash, which gives the same rows.
    """
    if size <= ONE_PASS_ROWS:
        return df.orderBy(row_hash(df.columns, seed, salt), *df.columns).limit(size)
    quota = F.least(F.lit(int(size)).cast("long"), F.col("m"))
    return lowest_hash_rows(df, lambda sizes: sizes.withColumn("quota", quota), seed, salt)


def stratified_quota(per_class: DataFrame, label: str, test_fraction: float) -> DataFrame:
    """Per class, the number of test rows: ceil(f * n) in total, floor or ceil of f * m per class.

    ``per_class`` has one row per class with its size ``m``. Each class first
    gets floor(f * m); the remaining rows go one each to the classes with the
    largest fractional part (ties to the lower class).
    """
    f = F.lit(float(test_fraction))
    all_w = Window.partitionBy(F.lit(0))
    exact = f * F.col("m")
    staged = per_class.select(
        label,
        F.floor(exact).cast("long").alias("base"),
        (exact - F.floor(exact)).alias("frac"),
        F.ceil(f * F.sum("m").over(all_w)).cast("long").alias("n_test"),
    )
    staged = staged.withColumn("rest", F.col("n_test") - F.sum("base").over(all_w))
    order = Window.partitionBy(F.lit(0)).orderBy(F.desc("frac"), F.asc(label))
    staged = staged.withColumn("pos", F.row_number().over(order))
    extra = ((F.col("pos") <= F.col("rest")) & (F.col("frac") > 0)).cast("long")
    return staged.select(label, (F.col("base") + extra).alias("quota"))


def stratified_split(
    df: DataFrame,
    label: str,
    test_fraction: float = 0.2,
    seed: int = 42,
    salt: str = "stratified_split",
    split_col: str = "split",
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``split`` ('train'/'test'): per class, the lowest-hash rows go to test.

    ``store`` is that of :func:`lowest_hash_rows`.
    """
    flagged = lowest_hash_rows(
        df, lambda sizes: stratified_quota(sizes, label, test_fraction), seed, salt, group_cols=[label], flag="__test", store=store
    )
    return flagged.withColumn(split_col, F.when(F.col("__test"), "test").otherwise("train")).drop("__test")


def time_split(df: DataFrame, date_col: str, cutoff: str, split_col: str = "split") -> DataFrame:
    """'train' before the cutoff date, 'test' on or after it; rows without a date are left out."""
    d = F.col(date_col)
    cut = F.to_date(F.lit(cutoff))
    return df.filter(d.isNotNull()).withColumn(split_col, F.when(d < cut, "train").otherwise("test"))


def ordered_scan(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    lead_cols: Sequence[str] = (),
    descending: bool = True,
) -> DataFrame:
    """Running sums and next-row values along an order, per group, without a global window.

    ``df`` has at most one row per (group, order value); the order value may
    be a number, a date or text. For each row the result adds ``cum_<c>``
    (inclusive running sum of ``c`` in the given order) and ``next_<c>`` (the
    value of ``c`` on the following row, NULL on the last). Rows are dealt to
    range partitions of (group, order value), so a large group spreads over
    many of them, however its values cluster.
    """
    ensure_checkpointing(df.sparkSession)
    groups = list(group_cols) or ["__g"]
    if not group_cols:
        df = df.withColumn("__g", F.lit(0))
    order = F.desc(order_col) if descending else F.asc(order_col)
    # Stored once: range bounds come from a sample and may differ when computed again.
    dealt = df.repartitionByRange(*groups, order).withColumn("__part", F.spark_partition_id()).checkpoint()

    first = F.max_by if descending else F.min_by
    parts = dealt.groupBy(*groups, "__part").agg(
        *[F.sum(c).alias(f"__tot_{c}") for c in sum_cols], *[first(F.col(c), F.col(order_col)).alias(f"__first_{c}") for c in lead_cols]
    )
    by_part = Window.partitionBy(*groups).orderBy("__part")
    earlier = by_part.rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        *groups,
        "__part",
        *[F.coalesce(F.sum(f"__tot_{c}").over(earlier), F.lit(0)).alias(f"__off_{c}") for c in sum_cols],
        *[F.lead(f"__first_{c}").over(by_part).alias(f"__after_{c}") for c in lead_cols],
    )
    rows = dealt.join(sized_broadcast(offsets), on=[*groups, "__part"], how="left")

    inside = Window.partitionBy(*groups, "__part").orderBy(order)
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = rows.select(
        *df.columns,
        *[(F.sum(c).over(running) + F.col(f"__off_{c}")).alias(f"cum_{c}") for c in sum_cols],
        *[F.coalesce(F.lead(c).over(inside), F.col(f"__after_{c}")).alias(f"next_{c}") for c in lead_cols],
    )
    return out.drop("__g") if not group_cols else out
