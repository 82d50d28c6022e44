"""Connected components of a link table, computed by Spark joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.store import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_003), F.sum(F.xxhash64("v", "u") % 999_983)).first())


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` holds undirected links between long node ids; nodes without a
    link to another node are not returned. Returns (node, component), one row
    per node. Each round hangs every node's larger neighbours, then its
    smaller ones, on the smallest node it sees, which about squares the
    distance covered; rounds stop when no link changes. Every round is stored,
    so both sides of its joins are plain shuffles that adaptive execution can
    split when one node has very many links.
    """
    edges = stored(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(),
        "links",
    )
    before, now = None, _state(edges)
    while now[0] and now != before:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = stored(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "lowest")
        large = stored(
            edges.select(F.col("v").alias("u"), F.col("u").alias("w")).join(lowest, "u").select(F.col("w").alias("u"), F.col("m").alias("v")).distinct(),
            "larger",
        )
        lowest = stored(large.groupBy("u").agg(F.min("v").alias("m")), "lowest")
        small = large.join(lowest, "u")
        edges = stored(
            small.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").unionByName(lowest.select("u", F.col("m").alias("v"))).distinct(),
            "links",
        )
        before, now = now, _state(edges)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def smallest_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, component_id) for all of ``nodes`` (node, first_id): the smallest id that links reach from each."""
    groups = components(links)
    named = stored(
        nodes.join(groups.withColumnRenamed("node", "linked"), F.col("node") == F.col("linked"), "left").select(
            "node", "first_id", F.coalesce("component", "node").alias("component")
        ),
        "grouped_nodes",
    )
    smallest = stored(named.groupBy("component").agg(F.min("first_id").alias("component_id")), "component_ids")
    return named.join(smallest, "component").select("node", "component_id")


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of the linked positions ``a`` and ``b``; each label is its group's smallest position."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        x, y = x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while True:
            shorter = labels[labels]
            if (shorter == labels).all():
                break
            labels = shorter
