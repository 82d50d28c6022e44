"""Parquet and CSV writers used by the jobs.

Every writer replaces earlier output at its path and writes in parallel: a
"CSV copy" is a folder of headed part files, one per task, never a single
file funnelled through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark reads."""
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def write_parquet(df: DataFrame, path: str) -> None:
    """Overwrite a Parquet table."""
    df.write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str, skip_empty: bool = False) -> bool:
    """Overwrite a headed CSV folder, text quoted where needed and kept untrimmed.

    With ``skip_empty`` an empty result leaves no CSV file, not even an
    earlier one. Returns True when something was written.
    """
    if skip_empty and df.isEmpty():
        if exists(df.sparkSession, path):
            # A partitioned write opens files only for rows, so this one replaces the earlier parts by none.
            none = df.limit(0).select(F.lit(0).alias("part"), F.lit(0).alias("value"))
            none.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("part").csv(path)
        return False
    plain = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.mode("overwrite").options(**plain).csv(path)
    return True


def _clustered(df: DataFrame, by: str) -> DataFrame:
    """Cluster rows by ``by`` with a rebalance: adaptive execution splits a value
    that holds a large share of the rows over several tasks and merges small
    partitions, so files stay few and no task writes a hot value alone."""
    return df.hint("rebalance", by).sortWithinPartitions(by)


def write_partitioned(df: DataFrame, path: str, by: str) -> None:
    """Overwrite a Parquet table with one folder per value of ``by``."""
    _clustered(df, by).write.mode("overwrite").partitionBy(by).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, by: str) -> None:
    """Replace only the partitions of ``by`` present in ``df``; others stay untouched."""
    (
        _clustered(df, by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(by)
        .parquet(path)
    )


def read_parquet(spark: SparkSession, path: str, columns=None) -> DataFrame:
    """Read a Parquet table, whole or projected (the projection reaches the scan)."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df
