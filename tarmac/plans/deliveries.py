"""Deliveries of raw flights, published month by month and only where something changed.

A published table has one folder per write and a list that names the folder of
each month. A delivery is cleaned and every month gets a fingerprint of its rows;
months whose fingerprint is listed already keep their files. Readers follow the
newest list, so they never see half of a delivery.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.cleaning import clean_rows
from tarmac.sources.files import exists, write_partitioned

LISTED = "month tinyint, n_rows long, first_sum string, second_sum string, folder string"


def month_fingerprints(rows: DataFrame) -> DataFrame:
    """Per month the number of rows and two sums of row hashes, which do not depend on the rows' order.

    A repeated row counts as often as it occurs, and a null is told from its
    neighbour's null by hashing where the nulls are.
    """
    columns = [c for c in rows.columns if c != "month"]
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    hashed = lambda salt: F.xxhash64(F.lit(salt), nulls, *columns).cast("decimal(20,0)")
    sums = [F.sum(hashed(salt)).cast("string").alias(name) for salt, name in ((1, "first_sum"), (2, "second_sum"))]
    return rows.groupBy("month").agg(F.count("*").alias("n_rows"), *sums)


def last_version(spark: SparkSession, table: str) -> str | None:
    """Folder of the newest complete ``version-<number>`` below ``table``."""
    if not exists(spark, table):
        return None
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    versions = sorted((int(f.getPath().getName().removeprefix("version-")) for f in files), reverse=True)
    return next((f"{table}/version-{v}" for v in versions if exists(spark, f"{table}/version-{v}/_SUCCESS")), None)


def listed_months(spark: SparkSession, out: str) -> list:
    """The newest list of months and their folders; empty before the first delivery."""
    newest = last_version(spark, f"{out}/lists")
    return spark.read.schema(LISTED).parquet(newest).collect() if newest else []


def read_published(spark: SparkSession, out: str) -> DataFrame:
    """The published rows with their ``month``; an error if no month is published."""
    months = listed_months(spark, out)
    if not months:
        raise ValueError(f"nothing is published at {out}")
    tables = []
    for folder in sorted({m["folder"] for m in months}):
        current = [m["month"] for m in months if m["folder"] == folder]
        tables.append(spark.read.parquet(folder).filter(F.col("month").isin(current)))
    return functools.reduce(DataFrame.unionByName, tables).withColumn("month", F.col("month").cast("tinyint"))


def publish_changed_months(raw: DataFrame, out: str) -> DataFrame:
    """Clean a delivery of raw flights and write the months whose cleaned rows differ from the published ones.

    Months that the delivery lacks leave the table; their files, like those of
    replaced months, stay for readers of earlier lists. A delivery that changes
    nothing writes nothing. Returns the delivery's months with ``n_rows`` and
    whether they were ``written``.
    """
    spark = raw.sparkSession
    rows = clean_rows(raw).withColumn("month", F.month("FlightDate").cast("tinyint"))
    # Twelve months at most, whatever the table's size.
    found = month_fingerprints(rows).collect()
    newest, before = last_version(spark, f"{out}/lists"), {tuple(m)[:4]: m["folder"] for m in listed_months(spark, out)}
    changed = [m["month"] for m in found if tuple(m) not in before]
    folder = f"{out}/months/{uuid.uuid4().hex}"
    if changed:
        write_partitioned(rows.filter(F.col("month").isin(changed)), folder, "month")
    if changed or len(found) < len(before):  # months that are gone change the list alone
        listed = spark.createDataFrame([(*m, before.get(tuple(m), folder)) for m in found], LISTED)
        number = int(newest.rpartition("-")[2]) + 1 if newest else 0
        listed.coalesce(1).write.mode("overwrite").parquet(f"{out}/lists/version-{number}")
    return spark.createDataFrame([(m["month"], m["n_rows"], m["month"] in changed) for m in found], "month tinyint, n_rows long, written boolean")
