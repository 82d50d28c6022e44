"""Exact duplicates by counting quotient filters that merge across partitions."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.store import arrow_map, signed, stored, utf8

#: Fingerprints that one quotient of the merged filter should hold on average.
RUN_LENGTH = 4096


def _digest(batch: pa.RecordBatch) -> dict:
    texts = [text.lower() for text in batch.column("text").to_pylist()]
    return {
        "id": batch.column("id"),
        "row": batch.column("row"),
        "fingerprint": signed([xxhash.xxh64_intdigest(text) for text in texts]),
        "sha256": [hashlib.sha256(text).hexdigest() for text in texts],
        "n_bytes": [len(text) for text in texts],
    }


def quotient_filter(fingerprints: np.ndarray, bits: int) -> pd.DataFrame:
    """A counting quotient filter as rows: per quotient its sorted remainders and their counts."""
    values, counts = np.unique(fingerprints.astype(np.uint64), return_counts=True)
    quotients = (values >> np.uint64(64 - bits)).astype(np.int64)
    remainders = values & np.uint64((1 << (64 - bits)) - 1)
    ends = np.flatnonzero(np.diff(quotients, append=-1)) + 1
    starts = np.concatenate([[0], ends[:-1]]).astype(int)
    return pd.DataFrame(
        {
            "quotient": quotients[starts] if len(values) else quotients,
            "remainders": [remainders[i:j].tobytes() for i, j in zip(starts, ends)],
            "counts": [counts[i:j].astype(np.int64).tobytes() for i, j in zip(starts, ends)],
        }
    )


def merge_runs(remainders: list[bytes], counts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Merge runs of one quotient: distinct remainders in order and the sums of their counts."""
    keys = np.frombuffer(b"".join(remainders), dtype=np.uint64)
    weights = np.frombuffer(b"".join(counts), dtype=np.int64)
    order = np.argsort(keys, kind="stable")
    keys, weights = keys[order], weights[order]
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint64(1)))
    return keys[starts], np.add.reduceat(weights, starts)


def repeated_fingerprints(digests: DataFrame) -> DataFrame:
    """Fingerprints that more than one row has, from filters built per partition and merged per quotient."""
    bits = max(4, int(np.ceil(np.log2(max(1, digests.count() / RUN_LENGTH)))))

    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [frame["fingerprint"].to_numpy() for frame in frames]
        if parts:
            yield quotient_filter(np.concatenate(parts).view(np.uint64), bits)

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        keys, counts = merge_runs(list(frame["remainders"]), list(frame["counts"]))
        keys = keys[counts > 1] | np.uint64(int(frame["quotient"].iloc[0]) << (64 - bits))
        return pd.DataFrame({"fingerprint": keys.view(np.int64)})

    filters = digests.select("fingerprint").mapInPandas(build, "quotient long, remainders binary, counts binary")
    return filters.groupBy("quotient").applyInPandas(merge, "fingerprint long")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z, and keep one of each group.

    Each partition's 64-bit text fingerprints become a counting quotient
    filter; filters merge by their sorted remainders without loss. Only rows
    whose fingerprint counts above one are verified, by the length and SHA-256
    of all their bytes, so a fingerprint clash never joins two texts.

    Returns one row per input row: ``doc_id``, ``keep_id`` (largest id of the
    group), ``group_size``, ``kept`` and ``text_sha256``. A null text is an
    empty one. A row that repeats the kept id is a copy like any other: one
    row of each group is kept. A null id ranks below all others. An empty
    table gives an empty result; other columns are not read.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), utf8(text_col).alias("text"), F.monotonically_increasing_id().alias("row"))
    digests = stored(arrow_map(source, _digest, "id long, row long, fingerprint long, sha256 string, n_bytes long"), "digests")
    repeated = repeated_fingerprints(digests)
    # Stored before grouping: the join can then split a hot fingerprint, and groups shrink before they are shuffled.
    suspects = stored(digests.join(repeated, "fingerprint", "left_semi"), "repeated_digests")
    groups = stored(
        suspects.groupBy("fingerprint", "n_bytes", "sha256")
        .agg(F.max(F.struct("id", "row")).alias("keep"), F.count("*").alias("size"))
        .where("size > 1"),
        "equal_texts",
    )
    return digests.join(groups, ["fingerprint", "n_bytes", "sha256"], "left").select(
        F.col("id").alias("doc_id"),
        F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("keep.id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("size").isNull() | (F.col("row") == F.col("keep.row"))).alias("kept"),
        F.col("sha256").alias("text_sha256"),
    )
