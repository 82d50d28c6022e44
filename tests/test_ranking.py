"""Exact samples, stratified splits and bucketed running sums."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarmac.operators import ranking


@pytest.mark.parametrize("n, expected", [(149, 1), (150, 2), (250, 2), (251, 3)])
def test_fraction_sample_size_rounds_half_to_even(spark, n, expected):
    df = spark.range(n).withColumn("v", F.col("id") % 7)
    assert ranking.exact_fraction_sample(df, 0.01, seed=42).count() == expected


def test_sample_is_partition_independent_and_seeded(spark):
    df = spark.range(5000).withColumn("v", F.col("id") * 3)
    a = sorted(r.id for r in ranking.exact_fraction_sample(df.repartition(3), 0.05, 42).collect())
    b = sorted(r.id for r in ranking.exact_fraction_sample(df.repartition(11), 0.05, 42).collect())
    c = sorted(r.id for r in ranking.exact_fraction_sample(df, 0.05, 7).collect())
    assert a == b and len(a) == 250 and a != c


def test_repeated_rows_may_each_appear(spark):
    df = spark.createDataFrame([(1,)] * 300, "x int")
    assert ranking.exact_fraction_sample(df, 0.01).count() == 3


def test_exact_size_sample_is_capped_at_n(spark):
    df = spark.range(40)
    assert ranking.exact_size_sample(df, 100).count() == 40
    assert ranking.exact_size_sample(df, 10).count() == 10


@pytest.fixture
def many_partitions(spark):
    """Shuffles keep 50 partitions, however little data they hold."""
    wanted = {"spark.sql.shuffle.partitions": "50", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_sample_takes_the_lowest_hashes(spark, monkeypatch, many_partitions):
    df = spark.range(3000).withColumn("k", F.col("id") % 13)
    lowest = df.orderBy(ranking.row_hash(df.columns, 42, "sample")).limit(300)
    expected = sorted(r.id for r in lowest.collect())
    for bits in (1, 12, 20):
        monkeypatch.setattr(ranking, "LEADING_BITS", bits)
        assert sorted(r.id for r in ranking.exact_fraction_sample(df, 0.1).collect()) == expected


def test_quota_of_nothing_or_everything(spark):
    df = spark.range(70)
    assert ranking.exact_size_sample(df, 0).count() == 0
    assert ranking.exact_fraction_sample(df, 1.0).count() == 70
    assert ranking.exact_fraction_sample(df.limit(0), 0.5).count() == 0


def test_stratified_split_counts(spark):
    rows = [(i, 1 if i % 7 == 0 else 0) for i in range(1003)]
    df = spark.createDataFrame(rows, "id long, Delayed int")
    out = ranking.stratified_split(df, "Delayed", 0.2, seed=42)
    n_test = out.filter("split = 'test'").count()
    assert n_test == 201  # ceil(0.2 * 1003)
    per = {r["Delayed"]: r["count"] for r in out.filter("split = 'test'").groupBy("Delayed").count().collect()}
    m1 = sum(1 for _, y in rows if y == 1)
    m0 = len(rows) - m1
    assert int(0.2 * m1) <= per[1] <= int(0.2 * m1) + 1
    assert int(0.2 * m0) <= per[0] <= int(0.2 * m0) + 1
    again = ranking.stratified_split(df.repartition(5), "Delayed", 0.2, seed=42)
    assert sorted(r.id for r in again.filter("split = 'test'").collect()) == sorted(
        r.id for r in out.filter("split = 'test'").collect()
    )


def test_stored_rows_are_computed_once_for_a_split(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def costly(i):
        computed.add(1)
        return i * 3

    def store(rows):
        rows.write.parquet(f"{tmp_path}/rows")
        return spark.read.parquet(f"{tmp_path}/rows")

    df = spark.range(500).select(costly("id").alias("x"), (F.col("id") % 4 == 0).cast("int").alias("Delayed"))
    stored = sorted(map(tuple, ranking.stratified_split(df, "Delayed", 0.2, 42, store=store).collect()))
    assert computed.value == 500
    assert stored == sorted(map(tuple, ranking.stratified_split(df, "Delayed", 0.2, 42).collect()))


def test_split_does_not_reuse_the_sample_choice(spark):
    df = spark.range(2000).withColumn("Delayed", F.lit(0))
    sample = {r.id for r in ranking.exact_fraction_sample(df, 0.2, 42).collect()}
    test = {r.id for r in ranking.stratified_split(df, "Delayed", 0.2, 42).filter("split = 'test'").collect()}
    assert sample != test


def test_ordered_scan_matches_a_plain_window(spark, many_partitions):
    from pyspark.sql import Window

    df = spark.range(2000).select(
        (F.col("id") % 3).alias("g"), ((F.col("id") * 7919) % 1009 / 10.0).alias("s"), F.lit(1).alias("c")
    ).groupBy("g", "s").agg(F.sum("c").alias("c"))
    got = ranking.ordered_scan(df, ["g"], "s", ["c"], lead_cols=["c"], descending=True)
    w = Window.partitionBy("g").orderBy(F.desc("s"))
    exp = df.select("g", "s", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum_c"),
                    F.lead("c").over(w).alias("next_c"))
    a = sorted(tuple(r) for r in got.select("g", "s", "cum_c", "next_c").collect())
    b = sorted(tuple(r) for r in exp.collect())
    assert a == b


def test_sample_in_one_pass_takes_the_rows_of_the_cut_off(spark, monkeypatch):
    df = spark.range(3000).selectExpr("id % 700 as a", "if(id % 3 = 0, null, id % 5) as b")
    for size in (0, 1, 800, 5000):
        taken = [tuple(r) for r in ranking.exact_size_sample(df.repartition(7), size).collect()]
        with monkeypatch.context() as patch:
            patch.setattr(ranking, "ONE_PASS_ROWS", -1)
            cut_off = [tuple(r) for r in ranking.exact_size_sample(df, size).collect()]
        assert len(taken) == min(size, 3000) and sorted(taken, key=str) == sorted(cut_off, key=str)
