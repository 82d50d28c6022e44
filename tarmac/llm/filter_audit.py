"""Audit of quality filters: what each one removes in every order they can run in."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.store import arrow_map, stored, utf8

NOT_CAPITAL = bytes(b for b in range(256) if not 65 <= b <= 90)
CONTINUATION = bytes(range(128, 192))
SYMBOLS = b"#$%&*|"

#: Filters on one text by name, each given the UTF-8 bytes and their words. True: the text fails.
TEXT_FILTERS: dict[str, Callable[[bytes, list[bytes]], bool]] = {
    "A": lambda text, words: len(words) < 200,
    "B": lambda text, words: 100 * len(set(words)) < 50 * len(words),
    "C": lambda text, words: 100 * len(text.translate(None, NOT_CAPITAL)) > 3 * len(text.translate(None, CONTINUATION)),
    "D": lambda text, words: len(text.translate(None, SYMBOLS)) < len(text),
}
#: The filter that a document fails when one with a smaller id has the same text.
REPEATED = "E"

COUNTS = ("n", "good", "toxic")
#: Stands for a null id: such a row repeats every equal text that has an id.
LAST_ID = 2**63 - 1


class Diagram:
    """Decision diagram of failure masks in which every node carries the documents below it.

    A node asks one filter and is ``(weight, passing, failing)``; all nodes of a
    level ask the same one. A leaf is ``(weight,)``. Equal nodes are one object.
    """

    def __init__(self, names: Sequence[str], masks: dict[int, tuple[int, ...]]):
        self.order, self.nodes = list(names), {}
        level = [self.leaf(masks.get(mask, (0,) * len(COUNTS))) for mask in range(1 << len(names))]
        while len(level) > 1:
            level = [self.node(*pair) for pair in zip(level[::2], level[1::2])]
        self.root = level[0]

    def leaf(self, weight: tuple[int, ...]) -> tuple:
        return self.nodes.setdefault((tuple(weight),), (tuple(weight),))

    def node(self, passing: tuple, failing: tuple) -> tuple:
        key = (id(passing), id(failing))
        if key not in self.nodes:
            self.nodes[key] = (tuple(map(sum, zip(passing[0], failing[0]))), passing, failing)
        return self.nodes[key]

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the one below; nodes further down stay as they are."""
        done: dict[int, tuple] = {}

        def rebuilt(node: tuple, depth: int) -> tuple:
            if id(node) not in done:
                _, passing, failing = node
                if depth:
                    done[id(node)] = self.node(rebuilt(passing, depth - 1), rebuilt(failing, depth - 1))
                else:
                    done[id(node)] = self.node(self.node(passing[1], failing[1]), self.node(passing[2], failing[2]))
            return done[id(node)]

        self.root = rebuilt(self.root, level)
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[str, tuple[int, ...], tuple[int, ...]]]:
        """Along the path on which every filter passes: its name, what it keeps and what it removes."""
        node = self.root
        for name in self.order:
            _, passing, failing = node
            yield name, passing[0], failing[0]
            node = passing


def adjacent_swaps(n: int) -> Iterator[int]:
    """Levels to swap with the next one, in turn, so that n filters go through all their orders."""
    if n < 2:
        return
    for i, shorter in enumerate([*adjacent_swaps(n - 1), None]):
        # The last filter walks up and down through the others, which change places in between.
        yield from range(n - 2, -1, -1) if i % 2 == 0 else range(n - 1)
        if shorter is not None:
            yield shorter + 1 if i % 2 == 0 else shorter


def audit_part(names: Sequence[str], masks: dict[int, tuple[int, ...]]) -> list[dict]:
    """One row per order of the filters and step in it."""
    diagram = Diagram(names, masks)
    rows = []
    for swap in [None, *adjacent_swaps(len(names))]:
        if swap is not None:
            diagram.swap(swap)
        order = "".join(diagram.order)
        for step, (name, kept, removed) in enumerate(diagram.steps(), 1):
            rows.append({"filter_order": order, "step": step, "name": name, "kept": kept[0], "removed": removed[0], "good_lost": removed[1], "toxic_lost": removed[2]})
    # A filter that runs first removes all that fail it, one that runs last only those that fail nothing else.
    fails = {r["name"]: r["removed"] for r in rows if r["step"] == 1}
    alone = {r["name"]: r["removed"] for r in rows if r["step"] == len(names)}
    total = {name: sum(r["removed"] for r in rows if r["name"] == name) for name in names}
    return [r | {"redundant": fails[r["name"]] - r["removed"], "unique_fails": alone[r["name"]], "shapley": total[r["name"]]} for r in rows]


def failure_masks(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Documents per part and mask of failed filters: ``part``, ``mask``, ``n``, ``good``, ``toxic``.

    The first filter has the mask's highest bit.
    """
    source = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        utf8(text_col).alias("text"),
    )

    def marks(batch: pa.RecordBatch) -> dict:
        masks, names = [], []
        for text in batch.column("text").to_pylist():
            words, mask = text.split(), 0
            for fails in TEXT_FILTERS.values():
                mask = 2 * mask + fails(text, words)
            masks.append(2 * mask)
            names.append(hashlib.sha256(text).digest())
        return {"id": batch.column("id"), "part": batch.column("part"), "mask": pa.array(masks, pa.int32()), "text_name": names}

    marked = stored(arrow_map(source, marks, "id long, part string, mask int, text_name binary"), "failed_filters")
    # Joined on text and id together, so a text that many documents share is no hot key.
    firsts = marked.groupBy("text_name").agg(F.min("id").alias("id")).withColumn("is_first", F.lit(True))
    known = labels.groupBy(F.col(id_col).cast("long").alias("id")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    counted = marked.join(firsts, ["text_name", "id"], "left").join(known, "id", "left")
    repeated = F.when(F.col("is_first"), 0).otherwise(1)
    return counted.groupBy("part", (F.col("mask") + repeated).alias("mask")).agg(
        F.count("*").alias("n"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic")
    )


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Show what each text filter removes, in every part of the corpus and every order of the filters.

    Spark counts documents by part and mask of failed filters, at most 32 rows
    a part. Each part's counts become a decision diagram; swapping adjacent
    levels takes it through all orders, and the path on which all filters pass
    gives the steps.

    Returns one row per part, ``filter_order`` and ``step`` with the documents
    ``kept``, ``removed``, ``redundant`` (failing this filter but removed
    earlier), ``unique_fails`` (failing this filter alone), ``good_lost`` and
    ``toxic_lost`` (removed here and labelled so) and ``shapley`` (removed by
    this filter, summed over all orders). A null part is the empty string. A null
    text is empty. Rows with equal id and text do not repeat each other; a null id
    counts as the largest one. An empty table gives no rows.
    """
    names = [*TEXT_FILTERS, REPEATED]
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def audit(frame: pd.DataFrame) -> pd.DataFrame:
        masks = dict(zip(frame["mask"], frame[list(COUNTS)].itertuples(index=False, name=None)))
        return pd.DataFrame(audit_part(names, masks)).assign(part=frame["part"].iloc[0])[["part", "filter_order", "step", *columns]]

    schema = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in columns)
    return failure_masks(docs, labels, id_col, text_col, part_col).groupBy("part").applyInPandas(audit, schema)
