"""Document quality from subword embeddings that are learnt together with the classifier."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.store import arrow_map, utf8
from tarmac.llm.toxicity import held_out

#: Rows of the embedding table that words and character n-grams are hashed to.
BUCKETS = 1 << 18
DIMENSIONS = 16
#: Lengths of the character n-grams.
GRAMS = (3, 4)
#: Labelled documents the model is fitted on, at most.
TRAINING_ROWS = 4_000
#: Characters of a text that are hashed at once.
BLOCK = 1 << 20
#: An odd multiplier, so that products of 64 bits mix well.
MIX = np.uint64(0x9E3779B97F4A7C15)


def blocks(text: str) -> Iterator[str]:
    """A whole text in blocks that end between words; a longer word is a block of its own."""
    start = 0
    while len(text) - start > BLOCK:
        end = text.find(" ", start + BLOCK)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end
    yield text[start:]


def mixed(hashes: np.ndarray, kind: int) -> np.ndarray:
    """Rows of the embedding table for hashes of one kind of feature."""
    return (((hashes + np.uint64(kind)) * MIX) >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int32)


def subwords(text: str) -> np.ndarray:
    """Rows of all words, pairs of neighbouring words and character n-grams in a block.

    White space stands at both ends of a word and never inside an n-gram. All
    words that repeat the one before them share one pair, whatever the word.
    """
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.uint64)
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    codes[space] = 32
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    if not len(starts):
        return np.zeros(0, dtype=np.int32)
    found = []
    for length in GRAMS:
        hashes = np.zeros(max(0, len(codes) - length + 1), dtype=np.uint64)
        inside = np.ones(len(hashes), dtype=bool)
        for i in range(length):
            hashes = hashes * np.uint64(1_000_003) + codes[i : len(codes) - length + 1 + i]
            if 0 < i < length - 1:
                inside &= ~space[i : len(codes) - length + 1 + i]
        found.append(mixed(hashes[inside], length))
    # A word's hash sums its characters, each mixed with its place in the word.
    place = np.arange(len(codes)) - np.repeat(np.concatenate([[0], starts]), np.diff(np.concatenate([[0], starts, [len(codes)]])))
    spread = codes * (place.astype(np.uint64) * MIX + np.uint64(1) | np.uint64(1))
    spread[space] = 0
    words = np.add.reduceat(spread, starts) * MIX
    words ^= words >> np.uint64(29)
    pairs = np.where(words[1:] == words[:-1], np.uint64(0), words[1:] * np.uint64(3) + words[:-1])
    return np.concatenate([*found, mixed(words, 1), mixed(pairs, 2)])


class SubwordClassifier:
    """Softmax over the average of a document's subword vectors."""

    def __init__(self, classes: int = 2, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
        self.outputs = np.zeros((classes, DIMENSIONS), dtype=np.float32)
        self.bias = np.zeros(classes, dtype=np.float32)

    def fit(self, documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int = 16_000, rate: float = 0.5) -> None:
        """Stochastic gradient descent in about ``steps`` steps, one document (its rows and their shares) at a time, at a falling rate.

        A document's step on its vectors is divided by the sum of its squared
        shares, so long documents move their average as far as short ones.
        """
        rng, step, passes = np.random.default_rng(9), 0, -(-steps // len(documents))
        for _ in range(passes):
            for i in rng.permutation(len(documents)):
                rows, share = documents[i]
                now = rate * (1 - step / (passes * len(documents)))
                hidden = share @ self.vectors[rows]
                logits = self.outputs @ hidden + self.bias
                error = np.exp(logits - logits.max())
                error /= error.sum()
                error[int(labels[i])] -= 1
                self.vectors[rows] -= np.outer(share * (now / (share @ share)), error @ self.outputs)
                self.outputs -= now * np.outer(error, hidden)
                self.bias -= now * 0.1 * error
                step += 1

    def folded(self) -> tuple[np.ndarray, float]:
        """What each row adds to the difference of the two classes' logits, and their difference of biases."""
        return self.vectors @ (self.outputs[1] - self.outputs[0]), float(self.bias[1] - self.bias[0])


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str, text_col: str, max_rows: int) -> SubwordClassifier:
    """Fit on the labelled documents outside the held-out fold, at most ``max_rows`` of them, chosen by a hash of their ids."""
    sample = (
        labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull() & ~held_out(id_col))
        .groupBy(F.col(id_col).cast("long").alias("labelled_id"))
        .agg(F.max(F.col(label_col).cast("int")).alias("label"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id")
        .limit(max_rows)
    )
    texts = docs.select(F.col(id_col).cast("long").alias("id"), utf8(text_col).alias("text"))
    # The sample has max_rows rows at most, so it may go to every executor.
    chosen = texts.join(F.broadcast(sample), F.col("id") == F.col("labelled_id")).select("id", "label", "text")

    def shares(batch: pa.RecordBatch) -> dict:
        found = [np.unique(np.concatenate(rows_of(text)), return_counts=True) for text in batch.column("text").to_pylist()]
        return {
            "id": batch.column("id"),
            "label": batch.column("label"),
            "rows": [rows.astype(np.int32).tobytes() for rows, _ in found],
            "counts": [counts.astype(np.int32).tobytes() for _, counts in found],
        }

    rows = arrow_map(chosen, shares, "id long, label int, rows binary, counts binary").toPandas().sort_values(["id", "rows", "counts"])
    rows = rows[rows["rows"].str.len() > 0]
    counts = [np.frombuffer(c, np.int32) for c in rows["counts"]]
    classifier = SubwordClassifier()
    if len(rows):
        documents = [(np.frombuffer(r, np.int32), (c / c.sum()).astype(np.float32)) for r, c in zip(rows["rows"], counts)]
        classifier.fit(documents, rows["label"].to_numpy())
    return classifier


def rows_of(text: bytes) -> list[np.ndarray]:
    """Rows of all features of a whole text, block by block."""
    return [subwords(block) for block in blocks(text.decode("utf-8", "replace"))]


def quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text", least: float = 0.3, max_rows: int = TRAINING_ROWS) -> DataFrame:
    """Score every whole text for quality, using nothing but the text.

    Words, word pairs and character n-grams are hashed to vectors that are
    learnt with the classifier; a document is their average. For scoring, each
    vector is folded into the one number it adds to the class difference.

    Returns one row per input row: ``doc_id``, ``held_out`` (never trained on),
    ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``least``).
    Null, empty and blank texts get the score of the learnt bias alone. Without
    usable labels every score is 0.5. A row with a null id is scored and not held
    out; rows that repeat an id get the same score for the same text. An empty
    table gives no rows.
    """
    weights, bias = fit_quality(docs, labels, label_col, id_col, text_col, max_rows).folded()
    source = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(held_out(id_col), F.lit(False)).alias("held_out"), utf8(text_col).alias("text")
    )

    def score(batch: pa.RecordBatch) -> dict:
        scores = []
        for text in batch.column("text").to_pylist():
            parts = [weights[rows] for rows in rows_of(text)]
            count = sum(map(len, parts))
            margin = bias + (sum(float(part.sum(dtype=np.float64)) for part in parts) / count if count else 0.0)
            scores.append(1 / (1 + np.exp(-np.clip(margin, -500, 500))))
        chosen = pa.array([int(s >= least) for s in scores], pa.int32())
        return {"doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"), "score": pa.array(scores, pa.float64()), "predicted": chosen}

    return arrow_map(source, score, "doc_id long, held_out boolean, score double, predicted int")
