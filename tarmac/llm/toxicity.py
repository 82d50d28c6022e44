"""Toxicity scores from a factorization machine over hashed terms."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from tarmac.llm.store import arrow_map, utf8

WORD = re.compile(r"[^\W\d_]+")
#: Size of the space that terms are hashed to.
TERM_SPACE = 1 << 22
#: Labelled documents the model is fitted on, at most.
TRAINING_ROWS = 16_000
#: Words whose terms a task remembers before it starts afresh.
REMEMBERED = 400_000


def word_terms(word: str) -> list[int]:
    """Hashed terms of a word: itself and, against inflection and disguise, its first letters."""
    parts = [word, *(f"{word[:n]}*" for n in (4, 5) if len(word) > n)]
    return [xxhash.xxh32_intdigest(part.encode("utf-8", "replace")) % TERM_SPACE for part in parts]


class TermLookup(dict):
    """Terms per word, remembered; ``known`` maps the terms a model uses to its rows."""

    def __init__(self, known: dict[int, int] | None = None):
        super().__init__()
        self.known = known

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED:
            self.clear()
        terms = word_terms(word)
        self[word] = found = tuple(terms if self.known is None else (self.known[t] for t in terms if t in self.known))
        return found

    def document(self, text: bytes) -> np.ndarray:
        """Distinct terms of a whole text."""
        words = set(WORD.findall(text.decode("utf-8", "replace").lower()))
        return np.array(sorted(set().union(*map(self.__getitem__, words))), dtype=np.int32)


class FactorizationMachine:
    """Logistic factorization machine: a weight per term and, through factor vectors, one per pair of terms."""

    def __init__(self, terms: np.ndarray, factors: int = 8, seed: int = 7):
        self.terms = terms
        self.bias = np.zeros(1)
        self.weights = np.zeros(len(terms))
        self.factors = np.random.default_rng(seed).normal(0, 0.02, (len(terms), factors))

    def logits(self, rows: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores of documents whose term rows are concatenated in ``rows``; also their factor sums."""
        counts = np.diff(starts)
        owner = np.repeat(np.arange(len(counts)), counts)
        vectors = self.factors[rows]
        sums = np.zeros((len(counts), self.factors.shape[1]))
        np.add.at(sums, owner, vectors)
        linear = np.bincount(owner, self.weights[rows] - 0.5 * (vectors**2).sum(1), len(counts))
        return self.bias[0] + linear + 0.5 * (sums**2).sum(1), sums

    def fit(self, documents: list[np.ndarray], labels: np.ndarray, epochs: int = 40, batch: int = 1024, rate: float = 0.03, penalty: float = 2e-4) -> None:
        """Minimise the logistic loss by Adam over shuffled batches."""
        parameters = [self.bias, self.weights, self.factors]
        first, second = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
        rng, step = np.random.default_rng(11), 0
        for _ in range(epochs):
            order = rng.permutation(len(documents))
            for at in range(0, len(order), batch):
                chosen = order[at : at + batch]
                rows = np.concatenate([documents[i] for i in chosen])
                counts = np.array([len(documents[i]) for i in chosen])
                logits, sums = self.logits(rows, np.concatenate([[0], np.cumsum(counts)]))
                slope = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels[chosen]) / len(chosen)
                owner = np.repeat(np.arange(len(counts)), counts)
                pairs = np.zeros_like(self.factors)
                np.add.at(pairs, rows, slope[owner, None] * (sums[owner] - self.factors[rows]))
                gradients = [slope.sum(keepdims=True), np.bincount(rows, slope[owner], len(self.terms)), pairs]
                step += 1
                for p, g, m, v in zip(parameters, gradients, first, second):
                    g = g + penalty * p * (p is not self.bias)
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def informative_terms(documents: list[np.ndarray], labels: np.ndarray, least: int = 4, errors: float = 2.5) -> np.ndarray:
    """Terms seen in ``least`` documents or more whose share of toxic ones is ``errors`` standard errors off the average."""
    seen = np.bincount(np.concatenate(documents), minlength=TERM_SPACE) if documents else np.zeros(TERM_SPACE)
    toxic = [d for d, label in zip(documents, labels) if label]
    bad = np.bincount(np.concatenate(toxic), minlength=TERM_SPACE) if toxic else np.zeros(TERM_SPACE)
    share = labels.mean() if len(labels) else 0.0
    off = np.abs(bad - seen * share) / np.sqrt(np.maximum(seen * share * (1 - share), 1e-9))
    return np.flatnonzero((seen >= least) & (off >= errors))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """Fit on the labelled documents outside the held-out fold, at most ``max_rows`` of them, chosen by a hash of their ids."""
    sample = (
        labels.where(F.col("toxic").isin(0, 1) & F.col(id_col).isNotNull() & ~held_out(id_col))
        .select(F.col(id_col).cast("long").alias("labelled_id"), F.col("toxic").cast("int").alias("toxic"))
        .groupBy("labelled_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id")
        .limit(max_rows)
    )
    texts = docs.select(F.col(id_col).cast("long").alias("id"), utf8(text_col).alias("text"))
    # The sample has max_rows rows at most, so it may go to every executor.
    chosen = texts.join(F.broadcast(sample), F.col("id") == F.col("labelled_id")).select("id", "toxic", "text")

    def terms(batch: pa.RecordBatch) -> dict:
        lookup = TermLookup()
        found = [lookup.document(text).tobytes() for text in batch.column("text").to_pylist()]
        return {"id": batch.column("id"), "toxic": batch.column("toxic"), "terms": found}

    rows = arrow_map(chosen, terms, "id long, toxic int, terms binary").toPandas().sort_values("id")
    documents = [np.frombuffer(x, dtype=np.int32) for x in rows["terms"]]
    marks = rows["toxic"].to_numpy(dtype=float)
    machine = FactorizationMachine(informative_terms(documents, marks))
    place = np.full(TERM_SPACE, -1, dtype=np.int64)
    place[machine.terms] = np.arange(len(machine.terms))
    if documents and len(machine.terms):
        machine.fit([found[found >= 0] for found in (place[d] for d in documents)], marks)
    return machine


def held_out(id_col: str = "doc_id"):
    """Whether a document belongs to the fifth of ids that training never sees."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_rows: int = TRAINING_ROWS, carry_rows: bool = False) -> DataFrame:
    """Score every whole text for toxicity, using nothing but the text.

    Each distinct word gives hashed terms; a factorization machine adds a
    weight per term and one per pair of terms, so words that are harmless
    alone can count together. ``labels`` (id, toxic 0 or 1) may be empty: all
    scores are then 0.5 or less.

    Returns one row per input row: ``doc_id``, ``held_out``, ``score`` (0 to
    1) and ``predicted`` (1 from 0.5); with ``carry_rows`` also the input row as
    the struct ``row``, so that filtering by score needs no join. Null and empty texts get the score of
    a text without known terms. A row with a null id is scored and not held out.
    """
    machine = fit_toxicity(docs, labels, id_col, text_col, max_rows)
    if not len(machine.terms):
        machine.bias[0] = min(machine.bias[0], -1e-9)
    known = {int(term): row for row, term in enumerate(machine.terms)}
    source = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(held_out(id_col), F.lit(False)).alias("held_out"),
        utf8(text_col).alias("text"),
        *([F.struct(*docs.columns).alias("row")] if carry_rows else []),
    )
    kept = [name for name in source.columns if name != "text"]
    schema = StructType([*source.select(*kept).schema.fields, StructField("score", DoubleType()), StructField("predicted", IntegerType())])

    def score(batches):
        lookup = TermLookup(known)
        for batch in batches:
            rows = [lookup.document(text) for text in batch.column("text").to_pylist()]
            starts = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(int)
            logits, _ = machine.logits(np.concatenate([np.zeros(0, np.int32), *rows]), starts)
            scores = 1 / (1 + np.exp(-np.clip(logits, -500, 500)))
            yield pa.RecordBatch.from_pydict({name: batch.column(name) for name in kept} | {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)})

    return source.mapInArrow(score, schema)
