"""Importance resampling: documents that resemble a target corpus, drawn by bit-sliced weights."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.store import stored, utf8
from tarmac.operators.ranking import ordered_scan

#: Lower-cases A-Z and turns every other ASCII byte but digits and letters into a space.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def feature_hashes(words: list[bytes], run: int) -> np.ndarray:
    """CRC-32 of all runs of 1 to ``run`` consecutive words, joined by a space."""
    hashes = list(map(crc32, words))
    for length in range(2, run + 1):
        hashes += map(crc32, map(b" ".join, zip(*(words[start:] for start in range(length)))))
    return np.array(hashes, dtype=np.int64)


def bit_planes(values: np.ndarray, depth: int) -> np.ndarray:
    """Values as rows of bits: row i holds bit i of every bucket's value, 64 buckets a word."""
    bits = np.zeros((depth, -(-len(values) // 64) * 64), dtype=bool)
    for i in range(depth):
        np.not_equal(values & (1 << i), 0, out=bits[i, : len(values)])
    return np.packbits(bits, axis=1).view(np.uint64)


def weighted_sum(planes: np.ndarray, gains: np.ndarray, worth: np.ndarray) -> int:
    """Sum of count times gain over all buckets, from the bits that count and gain planes share."""
    shared = np.bitwise_count(planes[:, None] & gains).sum(axis=2, dtype=np.int64)
    return int((1 << np.arange(len(planes))) @ shared @ worth)


def gain_planes(gains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signed gains in two's complement as bit planes, and what a bit of each plane is worth."""
    depth = int(np.abs(gains).max(initial=0)).bit_length() + 1
    worth = 1 << np.arange(depth)
    worth[-1] *= -1
    return bit_planes(gains, depth), worth


def hashed_documents(docs: DataFrame, id_col: str | None, text_col: str, buckets: int, run: int) -> DataFrame:
    """Per text its words, features and count planes; and per task one row with the ``totals`` of all buckets."""
    source = docs.select((F.col(id_col) if id_col else F.lit(None)).cast("long").alias("id"), utf8(text_col).alias("text"))

    def planes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            words, features, found = [], [], []
            for text in batch.column("text").to_pylist():
                parts = text.translate(WORD_BYTES).split()
                hashes = feature_hashes(parts, run)
                counts = np.bincount(hashes % buckets, minlength=buckets)
                totals += counts
                words.append(len(parts))
                features.append(len(hashes))
                found.append(bit_planes(counts.astype(np.uint32), int(counts.max()).bit_length()).tobytes())
            yield row_batch(batch.column("id"), words, features, found, pa.nulls(len(words), pa.list_(pa.int64())))
        yield row_batch(pa.array([None], pa.int64()), [0], [0], [b""], pa.array([totals], pa.list_(pa.int64())))

    def row_batch(ids: pa.Array, words: list, features: list, found: list, totals: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(words, pa.int64()), pa.array(features, pa.int64()), pa.array(found, pa.binary()), totals],
            ["id", "n_words", "n_features", "planes", "totals"],
        )

    return source.mapInArrow(planes, "id long, n_words long, n_features long, planes binary, totals array<long>")


def bucket_totals(hashed: DataFrame, buckets: int) -> np.ndarray:
    """Features of all texts per bucket."""
    rows = hashed.where("totals is not null").select(F.posexplode("totals").alias("bucket", "n")).groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(buckets, dtype=np.int64)
    totals[rows["bucket"]] = rows["n"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares, target over corpus, rounded down."""
    ahead = (target + 1.0) * float(corpus.sum() + len(corpus))
    behind = (corpus + 1.0) * float(target.sum() + len(target))
    return np.floor(1000 * np.log(ahead / behind)).astype(np.int64)


def seeded_noise(id_col: str, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, from a hash of seed and id."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("null")))
    drawn = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def importance_draw(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    buckets: int = 10_000,
    run: int = 1,
    percent: int = 10,
    least_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents without replacement, likelier the more they resemble ``target``.

    Words and runs of up to ``run`` words are hashed to buckets. A bucket's gain
    is the log ratio of its shares in both corpora; a document's weight is the sum
    of gains over its features, computed exactly from bit planes. Seeded Gumbel
    noise on the weights makes the highest scores a weighted draw.

    Returns one row per input row: ``doc_id``, ``n_features``, ``weight``,
    ``score`` and ``rank`` among the drawn (null if not drawn). Texts shorter than
    ``least_words`` are never drawn and do not count towards the percentage. Null
    texts are empty and weigh 0. Ties go to the smaller id, null ids last; rows that
    repeat an id have ranks of their own. An empty target is smoothed like any
    other; an empty table gives no rows.
    """
    hashed = stored(hashed_documents(docs, id_col, text_col, buckets, run), "count_planes")
    wanted = stored(hashed_documents(target, None, target_text_col, buckets, run).where("totals is not null"), "target_totals")
    gains, worth = gain_planes(bucket_gains(bucket_totals(hashed, buckets), bucket_totals(wanted, buckets)))
    width = gains.shape[1]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (np.frombuffer(planes, np.uint64).reshape(-1, width) for planes in batch.column("planes").to_pylist())
            weights = pa.array([weighted_sum(planes, gains, worth) for planes in found], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], weights], ["doc_id", "n_words", "n_features", "weight"])

    rows = hashed.where("totals is null").select("id", "n_words", "n_features", "planes")
    weighed = rows.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + seeded_noise("doc_id", seed)), "scored_documents")
    long_enough = F.col("n_words") >= least_words
    drawn = scored.where(long_enough).count() * percent // 100
    ordered = scored.where(long_enough).select("*", F.struct("score", (-F.col("doc_id")).alias("ahead")).alias("place"), F.lit(1).alias("one"))
    ranked = ordered_scan(ordered, [], "place", ["one"]).withColumn("rank", F.when(F.col("cum_one") <= drawn, F.col("cum_one")))
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, "rank").unionByName(scored.where(~long_enough).select(*columns, F.lit(None).cast("long").alias("rank")))
