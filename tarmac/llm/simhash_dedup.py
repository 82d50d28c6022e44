"""SimHash near-duplicates found with a vantage-point tree over Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import merge_labels, smallest_ids
from tarmac.llm.store import arrow_map, signed, stored, utf8

SEED = 42
#: Distinct fingerprints the top of the tree is fitted on, at most.
TREE_SAMPLE = 65_536
#: Distinct fingerprints that a shard should hold.
SHARD_SIZE = 2_048
#: Fingerprints below which a branch is compared directly.
LEAF_SIZE = 64


def simhash(text: bytes, shingle: int = 3) -> int:
    """64-bit SimHash of UTF-8 bytes: the majority bit over the XXH64 of all word shingles; no words give zero."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def distance(fingerprints: np.ndarray, other) -> np.ndarray:
    return np.bitwise_count(fingerprints ^ other).astype(np.int16)


def split_point(fingerprints: np.ndarray) -> tuple[np.uint64, int] | None:
    """A vantage point and the radius that halves ``fingerprints`` best; None if none separates them."""
    best = None
    for point in fingerprints[:: max(1, len(fingerprints) // 4)][:4]:
        away = distance(fingerprints, point)
        counts = np.cumsum(np.bincount(away, minlength=65))
        radius = int(np.argmin(np.abs(counts - len(away) / 2)))
        # A larger share of points near the boundary means more that must look on both sides.
        cost = abs(int(counts[radius]) - len(away) / 2) + (counts[min(radius + 2, 64)] - counts[radius]) / 2
        if counts[radius] < len(away) and (best is None or cost < best[0]):
            best = (cost, point, radius)
    return best and best[1:]


def build_tree(sample: np.ndarray, depth: int, shards: list | None = None) -> tuple:
    """Tree of (point, radius, inner, outer) nodes; a leaf is (shard number,)."""
    shards = [] if shards is None else shards
    chosen = split_point(sample) if depth and len(sample) > 8 else None
    if chosen is None:
        shards.append(None)
        return (len(shards) - 1,)
    inside = distance(sample, chosen[0]) <= chosen[1]
    return (*chosen, build_tree(sample[inside], depth - 1, shards), build_tree(sample[~inside], depth - 1, shards))


def sides(away: np.ndarray, guest: np.ndarray, radius: int, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Who enters the inner branch, who of those as a guest, and who enters the outer one.

    A row lives on one side. By the triangle inequality, a pair within
    ``most`` bits that the boundary parts lies within ``most`` of it; the outer
    row of such a pair visits the inner branch, so each pair meets once.
    Guests visit every branch that can hold a partner.
    """
    inner = away <= np.where(guest, radius + most, radius)
    visits = ~guest & ~inner & (away <= radius + most)
    return inner | visits, guest | visits, np.where(guest, away > radius - most, away > radius)


def route(tree: tuple, fingerprints: np.ndarray, guest: np.ndarray, most: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Shards that rows live in or visit."""
    if not len(fingerprints):
        return
    if len(tree) == 1:
        yield tree[0], fingerprints, guest
        return
    point, radius, inner, outer = tree
    enters, as_guest, leaves = sides(distance(fingerprints, point), guest, radius, most)
    yield from route(inner, fingerprints[enters], as_guest[enters], most)
    yield from route(outer, fingerprints[leaves], guest[leaves], most)


def search(fingerprints: np.ndarray, rows: np.ndarray, guest: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within ``most`` bits of which one at least lives here."""
    own = rows[~guest]
    if not len(own):
        return
    chosen = split_point(fingerprints[own]) if len(own) > LEAF_SIZE else None
    if chosen is None:
        for start in range(0, len(own), 256):
            mine = own[start : start + 256]
            for first in range(0, len(rows), 8192):
                others = rows[first : first + 8192]
                i, j = np.nonzero(distance(fingerprints[mine][:, None], fingerprints[others][None, :]) <= most)
                yield mine[i], others[j]
        return
    point, radius = chosen
    enters, as_guest, leaves = sides(distance(fingerprints[rows], point), guest, radius, most)
    yield from search(fingerprints, rows[enters], as_guest[enters], most)
    yield from search(fingerprints, rows[leaves], guest[leaves], most)


def close_fingerprints(distinct: DataFrame, most: int) -> DataFrame:
    """Links (a, b) that join all ``fingerprint`` values within ``most`` bits of each other, a few per value."""
    count = distinct.count()
    depth = max(6, int(np.ceil(np.log2(max(1, count / SHARD_SIZE)))))
    sample = distinct.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(min(TREE_SAMPLE, 64 << depth)).toPandas()
    tree = build_tree(sample["fingerprint"].to_numpy(np.int64).view(np.uint64), depth)

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = frame["fingerprint"].to_numpy().view(np.uint64)
            for shard, rows, guest in route(tree, values, np.zeros(len(values), bool), most):
                yield pd.DataFrame({"shard": shard, "fingerprint": rows.view(np.int64), "guest": guest})

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        values = frame["fingerprint"].to_numpy().view(np.uint64)
        labels = np.arange(len(values))
        for a, b in search(values, labels.copy(), frame["guest"].to_numpy(), most):
            labels = merge_labels(labels, a, b)
        linked = np.flatnonzero(labels != np.arange(len(values)))
        return pd.DataFrame({"a": values[linked].view(np.int64), "b": values[labels[linked]].view(np.int64)})

    shards = distinct.select("fingerprint").mapInPandas(deal, "shard int, fingerprint long, guest boolean")
    return shards.groupBy("shard").applyInPandas(link, "a long, b long")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in ``max_bits`` bits or fewer, directly or through others.

    Equal fingerprints are one node. Distinct ones are dealt to the shards of
    a vantage-point tree fitted on a bounded sample; a shard also receives the
    fingerprints near its boundary, so no pair is missed. Shards return links
    that span their groups instead of all pairs.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id`` (smallest id of the group). Null and empty texts have
    the fingerprint zero. Rows with a null id take part and get the group's
    smallest id. An empty table gives an empty result.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), utf8(text_col).alias("text"))

    def fingerprint(batch: pa.RecordBatch) -> dict:
        return {"id": batch.column("id"), "fingerprint": signed([simhash(text, shingle) for text in batch.column("text").to_pylist()])}

    prints = stored(arrow_map(source, fingerprint, "id long, fingerprint long"), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct_fingerprints")
    nodes = distinct.select(F.col("fingerprint").alias("node"), "first_id")
    labelled = stored(smallest_ids(nodes, close_fingerprints(distinct, max_bits)).withColumnRenamed("node", "fingerprint"), "labelled_fingerprints")
    return prints.join(labelled, "fingerprint").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
