"""Helpers shared by the corpus operators: stored intermediate tables and whole-text batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import work_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Cuts the lineage, so neither a lost executor nor a second use repeats the
    work that led here.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(text: str | Column) -> Column:
    """A text column as its UTF-8 bytes; null counts as empty."""
    return F.coalesce((F.col(text) if isinstance(text, str) else text).cast("binary"), F.lit(b""))


def partitions(spark: SparkSession) -> int:
    """Shuffle partitions the session is set to, which users size to their data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def arrow_map(df: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply ``function`` (batch to a dict of columns) to every Arrow batch of ``df``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(function(batch))

    return df.mapInArrow(run, schema)


def signed(values: list[int] | np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes as the signed longs Spark stores."""
    return np.asarray(values, dtype=np.uint64).view(np.int64)


def keep_ids(docs: DataFrame, kept: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose id is in ``kept``; a null id matches a null id."""
    ids = kept.select(F.col(id_col).alias("_kept_id"))
    return docs.join(ids, docs[id_col].eqNullSafe(ids["_kept_id"]), "left_semi")
