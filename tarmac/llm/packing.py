"""Packing documents into token sequences by bin completion."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.store import stored, utf8
from tarmac.llm.tokens import Encoder, read_vocabulary

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


def cut(ids: bytes, length: int) -> list[tuple[int, int, int, int]]:
    """(piece, start, length, CRC-32) of a document's ids; only the first piece may be shorter than ``length``."""
    total = len(ids) // 4
    ends = range((total - 1) % length + 1, total + 1, length)
    starts = [0, *ends][: len(ends)]
    return [(i, a, b - a, zlib.crc32(memoryview(ids)[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(starts, ends))]


def complete(room: int, counts: np.ndarray, steps: int = 4_000) -> list[int]:
    """Lengths that fill ``room`` with the least waste, by branch and bound.

    Candidates are tried longest first, so a filling that replaces one length
    by several shorter ones of the same sum, which it dominates, comes later
    and must be strictly better. The first filling is the best fit; a branch
    ends when even all that is left could not waste less. ``steps`` bounds the
    search; the best filling so far then stands.
    """
    best, chosen, waste, used = [], [], room, {}
    shortest = int(np.argmax(counts > 0)) if counts.any() else room + 1
    # The longest available length of at most each room.
    longest = np.maximum.accumulate(np.where(counts[: room + 1] > 0, np.arange(room + 1), 0))
    stack = [(room, room)]
    while stack and waste and steps:
        steps -= 1
        left, most = stack.pop()
        length = int(longest[min(left, most)])
        while length and counts[length] <= used.get(length, 0):
            length = int(longest[length - 1])
        if length >= shortest and length:
            stack.append((left, length - 1))
            chosen.append(length)
            used[length] = used.get(length, 0) + 1
            stack.append((left - length, length))
            if left - length < waste:
                best, waste = list(chosen), left - length
        elif chosen and stack:
            used[chosen.pop()] -= 1
    return best


def pack_lengths(counts: np.ndarray) -> pd.DataFrame:
    """Pack pieces, given how many there are of each length, into bins of the longest length.

    Takes the longest piece left, completes its bin, and repeats the same bin
    while its lengths last, so the work depends on the number of lengths, not
    of pieces. Returns slots: pieces of ``length`` ranked from ``rank`` on go,
    one each, to the sequences from ``sequence`` on, at ``offset``.
    """
    left, taken = counts.astype(np.int64).copy(), np.zeros(len(counts), dtype=np.int64)
    capacity, sequence, slots = len(counts) - 1, 0, []
    while left.any():
        longest = int(np.flatnonzero(left)[-1])
        left[longest] -= 1
        lengths = [longest, *complete(capacity - longest, left)]
        left[longest] += 1
        need = np.bincount(lengths, minlength=len(counts))
        times, offset = int((left[need > 0] // need[need > 0]).min()), 0
        for length in lengths:
            slots.append((length, int(taken[length]), times, sequence, offset))
            taken[length] += times
            offset += length
        left -= times * need
        sequence += times
    return pd.DataFrame(slots, columns=["length", "rank", "times", "sequence", "offset"]).sort_values(["length", "rank"])


def pack_documents(docs: DataFrame, length: int = 2048, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize documents and pack them into as few sequences of ``length`` tokens as can be found.

    Each document ends with token 0. Longer ones are cut into full pieces and
    a first one that may be shorter; all others stay whole. Bins are planned
    on the number of pieces per length, which the sequence length bounds, and
    pieces take their places by rank.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``. A null or empty text is the
    single token 0. Repeated rows and null ids are packed like others.
    """
    ranks = read_vocabulary(vocabulary)
    source = docs.select(F.col(id_col).cast("long").alias("id"), utf8(text_col).alias("text"))

    def tokenize(batches):
        encoder, part, seen = Encoder(ranks), TaskContext.get().partitionId(), np.zeros(length + 1, dtype=np.int64)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                for piece in cut(encoder.ids(text.decode("utf-8", "replace")) + bytes(4), length):
                    rows.append((doc, *piece, part, int(seen[piece[2]])))
                    seen[piece[2]] += 1
            yield pa.RecordBatch.from_pydict(dict(zip(("doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"), zip(*rows))), schema=schema)

    schema = pa.schema(
        [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("part", pa.int32()), ("nth", pa.int64())]
    )
    pieces = stored(source.mapInArrow(tokenize, PIECE), "pieces")
    # A piece's rank among all of its length: those of earlier parts, then its place in its own.
    by_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(by_part.select("part", "length", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "piece_ranks")
    counts = np.zeros(length + 1, dtype=np.int64)
    for row in starts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    slots = pack_lengths(counts)
    lengths = slots["length"].to_numpy()
    bounds, first = slots["rank"].to_numpy(), np.searchsorted(lengths, np.arange(length + 2))
    sequences, offsets = slots["sequence"].to_numpy(), slots["offset"].to_numpy()

    def place(frames):
        for frame in frames:
            size, rank = frame.pop("length").to_numpy(), frame.pop("rank").to_numpy()
            slot = np.zeros(len(frame), dtype=np.int64)
            order = np.argsort(size, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(size[order])) + 1):
                if len(part):
                    a, b = first[size[part[0]]], first[size[part[0]] + 1]
                    slot[part] = a + np.searchsorted(bounds[a:b], rank[part], side="right") - 1
            yield frame.assign(length=size, sequence_id=sequences[slot] + rank - bounds[slot], offset=offsets[slot])

    ranked = pieces.join(starts.select("part", "length", "before"), ["part", "length"]).withColumn("rank", F.col("before") + F.col("nth"))
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInPandas(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
