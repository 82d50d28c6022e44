"""Vector groups equal an all-pairs search, whatever the vectors' lengths and however full a list is."""

from __future__ import annotations

import numpy as np
import pytest

from tarmac.llm import vector_dedup
from tarmac.llm.vector_dedup import coarse_centroids, similar_vectors

SCHEMA = "vec_id long, embedding array<double>, list int, node string"


def _clustered(rng, count, size, groups):
    centres = rng.normal(size=(groups, size))
    return centres[rng.integers(groups, size=count)] + rng.normal(size=(count, size)) * 0.15


def _expected(rows, least=0.95):
    """Links per row, counted over all pairs of equal length."""
    links = {}
    for size in {len(v) for _, v in rows}:
        ids, vectors = zip(*[(i, v) for i, v in rows if len(v) == size])
        points = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
        links |= dict(zip(ids, ((points @ points.T >= least).sum(1) - 1).tolist()))
    return links


@pytest.mark.parametrize("block", [4_096, 16])
def test_every_length_is_searched_in_blocks_of_any_size(spark, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "LIST_BLOCK", block)
    rng = np.random.default_rng(3)
    vectors = [*_clustered(rng, 500, 16, 12), *_clustered(rng, 60, 8, 5), np.ones(3), np.ones(3) * 1e200, np.ones(5)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    # The input's own columns may be named like the search's.
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA)
    found = {r["vec_id"]: r for r in similar_vectors(table).collect()}
    want = _expected([(i, (np.array(v) / np.max(np.abs(v))).tolist()) for i, v in rows])
    assert {i: r["n_links"] for i, r in found.items()} == want
    assert found[561]["component_id"] == 560 and found[562]["kept"]


def test_many_centroids_are_fitted_in_two_levels(monkeypatch):
    points = np.random.default_rng(1).normal(size=(4_000, 8))
    monkeypatch.setattr(vector_dedup, "FLAT_LISTS", 64)
    lists = coarse_centroids(points, 256)
    assert 200 <= len(lists) <= 300
    assert np.bincount(vector_dedup.nearest(points, lists)).max() < 200
