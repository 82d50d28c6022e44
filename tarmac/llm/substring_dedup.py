"""Passages repeated across a corpus, found by locally consistent recompression."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.store import arrow_map, partitions, stored, utf8

#: Rounds of pairing; symbols of the last ones span about half a window.
ROUNDS = 6
#: Words whose hashes a task remembers before it starts afresh.
REMEMBERED = 400_000
#: Words that are compared at once.
WORDS_AT_ONCE = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word) | 1
        return value


def scramble(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def anchors(words: np.ndarray, window: int, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Name and place of the part that stands for each window of ``words``.

    ``words`` holds hashed words of texts laid end to end, each text followed
    by a zero. In every round each symbol draws a side from its name; a left
    one followed by a right one becomes a new symbol named after both. Names
    are hashes, so the same words get the same name in every task. A symbol
    depends on few words around it, ``first`` to ``last``; within those, equal
    passages hold equal symbols. Each window is represented by the first symbol of
    the highest round that depends on nothing outside it, and named by the words
    that symbol depends on, or by its run if all its words are equal.
    """
    count = len(words)
    names, first, last = words, np.arange(count), np.arange(1, count + 1)
    windows = np.arange(count)
    place, reach = windows, windows + 1
    for level in range(1, rounds + 1):
        side = scramble(names + np.uint64(level * int(MIX) % 2**64)) & np.uint64(1)
        wall = names == 0
        left, right = (side == 1) & ~wall, (side == 0) & ~wall
        joins = np.zeros(len(names), dtype=bool)
        joins[:-1] = left[:-1] & right[1:]
        joined = np.zeros(len(names), dtype=bool)
        joined[1:] = joins[:-1]
        # A left symbol that stays depends on the next one, a right one on the one before.
        from_, to = first.copy(), last.copy()
        stays = right & ~joined
        from_[1:] = np.where(stays[1:], first[:-1], first[1:])
        from_[0] = -1 if stays[0] else first[0]
        to[:-1] = np.where(left[:-1], last[1:], last[:-1])
        merged = scramble(names[:-1] * MIX + scramble(names[1:] + np.uint64(level))) | np.uint64(1)
        names = names.copy()
        names[:-1] = np.where(joins[:-1], merged, names[:-1])
        keep = ~joined
        names, first, last = names[keep], from_[keep], to[keep]
        # The first symbol that starts in each window, if it ends there too.
        symbol = np.cumsum(np.bincount(first + 1, minlength=count + 1))[:count]
        found = np.minimum(symbol, len(names) - 1)
        inside = (symbol < len(names)) & (last[found] <= windows + window) & (names[found] != 0)
        place, reach = np.where(inside, first[found], place), np.where(inside, last[found], reach)
    # A polynomial over the words from place to reach, from running sums.
    powers = np.multiply.accumulate(np.full(count + 1, MIX))
    inverse = np.multiply.accumulate(np.full(count + 1, np.uint64(pow(int(MIX), -1, 2**64))))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scramble(words) * powers[:-1])])
    name = scramble((sums[reach] - sums[place]) * inverse[place])
    change = np.flatnonzero(np.diff(words, append=np.uint64(1)) != 0)
    in_run = change[np.searchsorted(change, windows)] >= windows + window - 1
    # The first window of a run stands alone, so that a run with more of them shows a repeat.
    begins = np.diff(words, prepend=np.uint64(0)) != 0
    return np.where(in_run, scramble(words ^ MIX), name), np.where(in_run, np.where(begins, windows, windows + -windows % window), place)


def window_hashes(words: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """128-bit hash, in two halves, of the ``window`` words from each start on."""
    halves = []
    for salt in (MIX, np.uint64(0xD6E8FEB86659FD93)):
        total, mixed = np.zeros(len(starts), dtype=np.uint64), scramble(words + salt)
        for i in range(window):
            total = total * salt + mixed[starts + i]
        halves.append(scramble(total))
    return halves[0], halves[1]


def hashed_words(texts: list[bytes], hashes: WordHashes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts laid end to end, in groups: hashed words with a zero after each text, its text's number, its place there."""
    start, words, counts = 0, [], []
    for i, text in enumerate(texts):
        found = text.split()
        words.extend(map(hashes.__getitem__, found))
        words.append(0)
        counts.append(len(found) + 1)
        if len(words) >= WORDS_AT_ONCE or i == len(texts) - 1:
            sizes = np.array(counts)
            place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            yield np.array(words, dtype=np.uint64), np.repeat(np.arange(start, i + 1), sizes), place
            start, words, counts = i + 1, [], []


def full_windows(words: np.ndarray, window: int) -> np.ndarray:
    """Places from which ``window`` words follow in the same text."""
    ends = np.flatnonzero(words == 0)
    places = np.arange(len(words))
    return places[ends[np.searchsorted(ends, places)] - places >= window] if len(ends) else places[:0]


def packed(bucket: np.ndarray, known: bool, columns: dict[str, np.ndarray]) -> pd.DataFrame:
    """One compact row per bucket, with each column's values as bytes, highest bytes last so that zeros compress."""
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order].astype(np.int64)
    ends = np.flatnonzero(np.diff(bucket, append=-1)) + 1
    starts = np.concatenate([[0], ends[:-1]]).astype(int)[: len(ends)]
    rows = {"known": np.full(len(starts), known), "bucket": bucket[starts]}
    for name in COLUMNS:
        values = columns[name][order] if name in columns else np.zeros(0, np.int64)
        rows[name] = [values[a:b].view(np.uint8).reshape(-1, values.itemsize).T.tobytes() for a, b in zip(starts, ends)]
    return pd.DataFrame(rows)


#: Occurrences as bytes: key in two parts, id and place (word number), and whether the sender has more of the key.
COLUMNS = {"high": np.uint64, "low": np.uint64, "id": np.int64, "place": np.int32, "more": np.bool_}
PACKED = "known boolean, bucket long, high binary, low binary, id binary, place binary, more binary"
#: Occurrences a task gathers before it sends them.
GATHERED = 4_000_000


def unpacked(frame: pd.DataFrame) -> dict[str, np.ndarray]:
    found = {}
    for name, kind in COLUMNS.items():
        width = np.dtype(kind).itemsize
        parts = [np.frombuffer(part, np.uint8).reshape(width, -1).T for part in frame[name]]
        found[name] = np.ascontiguousarray(np.concatenate(parts)).view(kind)[:, 0]
    return found


class Occurrences:
    """Gathers a task's occurrences of keys, and sends one per key; what the others are is known here already."""

    def __init__(self, buckets: int, document_buckets: int, keep_first: bool):
        self.buckets, self.document_buckets, self.keep_first = buckets, document_buckets, keep_first
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.count = 0

    def add(self, *columns: np.ndarray) -> Iterator[pd.DataFrame]:
        self.parts.append(columns)
        self.count += len(columns[0])
        if self.count >= GATHERED:
            yield from self.send()

    def send(self) -> Iterator[pd.DataFrame]:
        if not self.count:
            return
        high, low, ids, places = (np.concatenate(column) for column in zip(*self.parts))
        self.parts, self.count = [], 0
        order = np.lexsort((places, ids, low, high))
        high, low, ids, places = high[order], low[order], ids[order], places[order]
        new = np.ones(len(high), dtype=bool)
        new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        again = ~new
        again[1:] &= (ids[1:] != ids[:-1]) | (places[1:] != places[:-1])
        more = np.logical_or.reduceat(again, np.flatnonzero(new))
        # With keep_first, the first occurrence of a key is not a repeat.
        known = again if self.keep_first else np.repeat(more, np.diff(np.append(np.flatnonzero(new), len(new))))
        yield packed(high[new] % np.uint64(self.buckets), False, {"high": high[new], "low": low[new], "id": ids[new], "place": places[new], "more": more})
        if known.any():
            yield packed(ids[known] % self.document_buckets, True, {"id": ids[known], "place": places[known]})


def repeated_places(sent: DataFrame, document_buckets: int, keep_first: bool) -> DataFrame:
    """(id, places) of all occurrences whose key also occurs elsewhere, or, with ``keep_first``, earlier."""

    def meet(frame: pd.DataFrame) -> pd.DataFrame:
        if frame["known"].iloc[0]:
            return frame
        rows = unpacked(frame)
        order = np.lexsort((rows["place"], rows["id"], rows["low"], rows["high"]))
        high, low, ids, places, more = (rows[name][order] for name in COLUMNS)
        same = (high[1:] == high[:-1]) & (low[1:] == low[:-1])
        found = np.zeros(len(high), dtype=bool)
        found[1:] = same
        if keep_first:
            found[1:] &= (ids[1:] != ids[:-1]) | (places[1:] != places[:-1])
        else:
            found[:-1] |= same
            found &= ~more
        return packed(ids[found] % document_buckets, True, {"id": ids[found], "place": places[found]})

    def by_document(frame: pd.DataFrame) -> pd.DataFrame:
        rows = unpacked(frame)
        order = np.lexsort((rows["place"], rows["id"]))
        ids, places = rows["id"][order], rows["place"][order]
        starts = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1)) if len(ids) else []
        return pd.DataFrame({"id": ids[starts], "places": [part.tobytes() for part in np.split(places, starts[1:])]}) if len(ids) else pd.DataFrame({"id": [], "places": []})

    return sent.groupBy("known", "bucket").applyInPandas(meet, PACKED).groupBy("bucket").applyInPandas(by_document, "id long, places binary")


def repeated_passages(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove words covered by a run of ``window`` words that also starts earlier in the corpus.

    Recompression names pairs of neighbouring words, then pairs of those
    names, and so on; equal passages get equal symbols inside, wherever they
    stand. Each window is represented by one high symbol, so a few symbols per
    text are compared across the corpus. Only windows around a symbol that
    occurs again are compared themselves, by a 128-bit hash of their words,
    and the first occurrence of each in order of id and place is kept.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_sha256`` of the kept words joined by single spaces. A null text has
    no words. Rows that repeat an id with the same text are one document and
    do not remove each other; null ids come first and count as one id.
    """
    spark = docs.sparkSession
    buckets = partitions(spark)
    document_buckets = buckets
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63) + 1)).alias("id"), utf8(text_col).alias("text")
    )

    def symbols(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, found = WordHashes(), Occurrences(buckets, document_buckets, keep_first=False)
        for frame in frames:
            ids = frame["id"].to_numpy()
            for words, owner, place in hashed_words(list(frame["text"]), hashes):
                names, at = anchors(words, window)
                starts = full_windows(words, window)
                names, at = names[starts], at[starts]
                new = np.ones(len(starts), dtype=bool)
                new[1:] = (names[1:] != names[:-1]) | (at[1:] != at[:-1])
                names, at = names[new], at[new]
                # 48 bits of a name are enough here: a clash only has some more windows compared.
                yield from found.add(names >> np.uint64(16), np.zeros_like(names), ids[owner[at]], place[at].astype(np.int32))
        yield from found.send()

    def windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, found = WordHashes(), Occurrences(buckets, document_buckets, keep_first=True)
        for frame in frames:
            ids, marked = frame["id"].to_numpy(), list(frame["places"])
            first = 0
            for words, owner, place in hashed_words(list(frame["text"]), hashes):
                begins = np.flatnonzero(place == 0)
                marks = np.concatenate([np.frombuffer(places, np.int32) + begin for places, begin in zip(marked[first:], begins)])
                first += len(begins)
                # Every window that holds a marked word.
                near = np.zeros(len(words) + window + 1, dtype=np.int64)
                np.add.at(near, np.maximum(marks - window + 1, 0), 1)
                np.add.at(near, marks + 1, -1)
                starts = full_windows(words, window)
                starts = starts[np.cumsum(near)[starts] > 0]
                high, low = window_hashes(words, starts, window)
                yield from found.add(high, low, ids[owner[starts]], place[starts].astype(np.int32))
        yield from found.send()

    def remove(batch: pa.RecordBatch) -> dict:
        counts, gone, digests = [], [], []
        for text, places in zip(batch.column("text").to_pylist(), batch.column("places").to_pylist()):
            words = text.split()
            counts.append(len(words))
            if places:
                change = np.zeros(len(words) + 1, dtype=np.int64)
                starts = np.frombuffer(places, np.int32)
                np.add.at(change, starts, 1)
                np.add.at(change, starts + window, -1)
                words = list(compress(words, np.cumsum(change[:-1]) == 0))
            gone.append(counts[-1] - len(words))
            digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
        return {"doc_id": batch.column("doc_id"), "n_words": counts, "n_removed": gone, "kept_sha256": digests}

    shared = repeated_places(texts.select("id", "text").mapInPandas(symbols, PACKED), document_buckets, keep_first=False)
    likely = texts.select("id", "text").join(stored(shared, "shared_symbols"), "id")
    repeats = repeated_places(likely.mapInPandas(windows, PACKED), document_buckets, keep_first=True)
    return arrow_map(texts.join(stored(repeats, "repeated_windows"), "id", "left"), remove, "doc_id long, n_words long, n_removed long, kept_sha256 string")
