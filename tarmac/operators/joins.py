"""Join helpers: broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import ensure_checkpointing

# Largest lookup table, in estimated bytes, that is shipped whole to every
# executor. Lookup tables in this library (dictionaries, per-key statistics,
# airport-day weather, fill values) are small, but their size depends on the
# data, so it is measured before a broadcast is chosen.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame, rows: int) -> int:
    """Rows times the schema's default row width (strings count as 20 bytes)."""
    return rows * (int(df._jdf.schema().defaultSize()) + 8)


def sized_broadcast(small: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Checkpoint ``small``, measure it, and mark it for broadcast only below ``max_bytes``.

    The checkpoint (in the session's checkpoint folder) computes the table
    once, cuts its lineage and keeps it out of executor memory. Above the
    bound the frame is returned unmarked, so the planner uses a shuffle join
    (and adaptive execution may still pick a broadcast from runtime sizes).
    """
    ensure_checkpointing(small.sparkSession)
    small = small.checkpoint()
    if estimated_bytes(small, small.count()) <= max_bytes:
        return F.broadcast(small)
    return small


def lookup_with_default(
    df: DataFrame,
    stats: DataFrame,
    keys: list[str],
    value_col: str,
    default,
    max_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Left-join keyed statistics onto rows and fill keys without statistics with ``default``.

    ``stats`` must be unique on ``keys``; the row count of ``df`` is kept.
    NULL keys never match (SQL equality), so they get the default.
    """
    side = sized_broadcast(stats.select(*keys, value_col), max_bytes)
    joined = df.join(side, on=keys, how="left")
    default_col = default if hasattr(default, "alias") else F.lit(default)
    return joined.withColumn(value_col, F.coalesce(F.col(value_col), default_col))
