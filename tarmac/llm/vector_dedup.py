"""Near-duplicate vectors found through inverted lists of product-quantised residuals."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import merge_labels, smallest_ids
from tarmac.llm.store import stored

#: Distinct vectors that an index is fitted on, or four a list where that is more.
FIT_SAMPLE = 16_384
#: Residents of a list, or its visitors, that meet in one group; more are split into blocks.
LIST_BLOCK = 4_096
#: More lists than this are fitted in two levels.
FLAT_LISTS = 1_024
#: Distances that are computed at once.
CELLS = 1 << 22
SUBSPACE = 8
CODES = 64


def centroids(points: np.ndarray, count: int, rounds: int = 8, seed: int = 5) -> np.ndarray:
    """Lloyd's k-means; a centroid that loses all its points stays where it was."""
    centres = points[np.random.default_rng(seed).choice(len(points), min(count, len(points)), replace=False)].copy()
    for _ in range(rounds):
        own = nearest(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        sizes = np.bincount(own, minlength=len(centres))
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def coarse_centroids(points: np.ndarray, count: int) -> np.ndarray:
    """About ``count`` centroids; many are fitted within the cells of a few, so that time stays in proportion."""
    if count <= FLAT_LISTS:
        return centroids(points, count)
    own = nearest(points, centroids(points, int(np.sqrt(count))))
    cells = [points[own == cell] for cell in np.unique(own)]
    return np.concatenate([centroids(cell, max(1, round(count * len(cell) / len(points)))) for cell in cells])


def batches(points: np.ndarray, width: int) -> list[np.ndarray]:
    """Row numbers of ``points`` in runs whose distances to ``width`` others fit in memory."""
    return np.array_split(np.arange(len(points)), len(points) * width // CELLS + 1)


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squares = (centres**2).sum(1)
    return np.concatenate([np.argmin(squares - 2 * points[rows] @ centres.T, axis=1) for rows in batches(points, len(centres))])


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares of very large or small numbers stay finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass
class Index:
    """Coarse centroids, and per subspace the codes that stand for parts of residuals.

    Lists are numbered on from ``first``, which sets those of each vector length apart.
    """

    lists: np.ndarray
    codes: list[np.ndarray]
    first: int

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, first: int = 0) -> Index:
        coarse = coarse_centroids(sample, lists)
        residuals = sample - coarse[nearest(sample, coarse)]
        return cls(coarse, [centroids(residuals[:, at : at + SUBSPACE], CODES) for at in range(0, sample.shape[1], SUBSPACE)], first)

    def visits(self, points: np.ndarray, own: np.ndarray, margin: float) -> list[np.ndarray]:
        """Per point, every lower-numbered list whose border lies within ``margin`` of it."""
        found, norms = [], (self.lists**2).sum(1)
        for rows in batches(points, len(self.lists)):
            homes, at = np.unique(own[rows], return_inverse=True)
            gaps = np.sqrt(np.maximum(norms[homes, None] + norms - 2 * self.lists[homes] @ self.lists.T, 0))
            squares = norms - 2 * points[rows] @ self.lists.T
            past = squares - squares[np.arange(len(rows)), own[rows]][:, None] <= 2 * margin * gaps[at]
            found += [np.flatnonzero(near[:home]) for near, home in zip(past, own[rows])]
        return found

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of residuals, and how far each decoded one is off."""
        parts = [residuals[:, i * SUBSPACE : (i + 1) * SUBSPACE] for i in range(len(self.codes))]
        codes = np.stack([nearest(part, book) for part, book in zip(parts, self.codes)], axis=1)
        off = sum(((part - book[codes[:, i]]) ** 2).sum(1) for i, (part, book) in enumerate(zip(parts, self.codes)))
        return codes, np.sqrt(off)

    def distances(self, residuals: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Squared distances of exact ``residuals`` to coded ones, summed from a table per subspace."""
        total = np.zeros((len(residuals), len(codes)), dtype=np.float32)
        for i, book in enumerate(self.codes):
            part = residuals[:, i * SUBSPACE : (i + 1) * SUBSPACE]
            table = (part**2).sum(1)[:, None] + (book**2).sum(1) - 2 * part @ book.T
            total += np.take(table.astype(np.float32), codes[:, i], axis=1)
        return total


def links_in_list(
    vectors: np.ndarray, guest: np.ndarray, weight: np.ndarray, cell: int, index: Index, least: float, among_own: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Links per vector and group labels within one list.

    Guests are compared with residents only, and residents with each other if ``among_own``.
    """
    own = np.flatnonzero(~guest)
    points = unit(vectors)
    residuals = points - index.lists[cell]
    codes, off = index.encode(residuals[own])
    # Closer than this to the decoded vector, or it cannot be close to the vector itself.
    reach = (np.sqrt(2 - 2 * least) + off + 1e-3) ** 2
    links, labels = np.zeros(len(vectors), dtype=np.int64), np.arange(len(vectors))
    asking = np.arange(len(vectors)) if among_own else np.flatnonzero(guest)
    for start in range(0, len(asking), 512):
        rows = asking[start : start + 512]
        i, j = np.nonzero(index.distances(residuals[rows], codes) <= reach)
        a, b = rows[i], own[j]
        once = guest[a] | (a < b)
        a, b = a[once], b[once]
        close = np.concatenate([np.einsum("ij,ij->i", points[x], points[y]) >= least for x, y in zip(np.array_split(a, len(a) // 65536 + 1), np.array_split(b, len(a) // 65536 + 1))])
        a, b = a[close], b[close]
        links += np.bincount(a, weight[b], len(vectors)).astype(np.int64) + np.bincount(b, weight[a], len(vectors)).astype(np.int64)
        labels = merge_labels(labels, a, b)
    return links, labels


def fit_indexes(distinct: DataFrame) -> dict[int, Index]:
    """One index per vector length, with about as many lists as the square root of its vectors."""
    counts = {row["size"]: row["count"] for row in distinct.groupBy("size").count().orderBy("size").collect()}
    lists = {size: 1 << round(np.log2(np.sqrt(count))) for size, count in counts.items()}
    shares = {size: max(FIT_SAMPLE / len(counts), 4 * lists[size]) / count for size, count in counts.items()}
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("size")]
    draw = F.pmod(F.xxhash64("vector"), F.lit(1 << 30)) / (1 << 30)
    sample = distinct.where(draw < share).orderBy("size", F.xxhash64("vector")).select("size", "vector").toPandas()
    indexes, first = {}, 0
    for size, drawn in sample.groupby("size")["vector"]:
        indexes[size] = Index.fit(unit(np.stack(drawn)), lists[size], first)
        first += len(indexes[size].lists)
    return indexes


def dealt_to_blocks(placed: DataFrame) -> DataFrame:
    """Copies of every vector for the groups (list, host, part) in which it meets others.

    Block ``host`` of a list's residents meets itself, every later block and
    every block of visitors, each in a group of its own. So no group holds more
    than two blocks, however many vectors a list has or is visited by.
    """
    visitors = placed.select("node", "weight", "vector", F.explode("visited").alias("list"))
    # One row per list, about the square root of the vectors.
    sizes = placed.groupBy("list").agg(F.count("*").alias("own")).join(
        visitors.groupBy("list").agg(F.count("*").alias("others")), "list", "left"
    )
    others = F.coalesce("others", F.lit(0))
    blocks = lambda count: F.ceil(count / LIST_BLOCK).cast("int")
    sizes = sizes.select(
        "list", blocks(F.col("own")).alias("hosts"), F.when(F.col("own") + others > LIST_BLOCK, blocks(others)).otherwise(0).alias("guests")
    )
    place = lambda count: F.pmod(F.xxhash64("node"), F.greatest(count, F.lit(1))).cast("int")
    group = lambda host, part, guest: F.struct(host.alias("host"), part.alias("part"), F.lit(guest).alias("guest"))
    hosts, guests, block = F.col("hosts"), F.col("guests"), F.col("block")
    all_hosts = F.sequence(F.lit(0), hosts - 1)
    as_host = F.transform(F.sequence(block, hosts + guests - 1), lambda part: group(block, part, False))
    as_guest = F.transform(F.filter(all_hosts, lambda host: host < block), lambda host: group(host, block, True))
    residents = placed.drop("visited").join(sizes, "list").withColumn("block", place(hosts)).withColumn("groups", F.concat(as_host, as_guest))
    # The few visitors of a short list join its only block.
    part = F.when(guests > 0, hosts + place(guests)).otherwise(0)
    visiting = visitors.join(sizes, "list").withColumn("block", part).withColumn("groups", F.transform(all_hosts, lambda host: group(host, block, True)))
    columns = ["node", "weight", "vector", "list", F.inline("groups")]
    return residents.select(*columns).unionByName(visiting.select(*columns))


def similar_vectors(vectors: DataFrame, least: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding", spread: float = 4.0) -> DataFrame:
    """Group vectors whose cosine is ``least`` or more, directly or through others.

    Equal vectors are one node. Distinct ones live in the inverted list of
    their nearest centroid and also visit every list whose border is near:
    within ``spread`` times what a partner's offset measures along one axis on
    average, so the number of lists probed follows the data. Inside a list,
    tables of distances to product-quantised residuals drop pairs that cannot
    reach ``least``, allowing for each code's own error; the rest are compared
    by exact cosine in double precision. Long lists are split into blocks.
    Vectors of different lengths are never compared; each length has its own lists.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable) and ``kept``. Vectors
    that are null, empty, zero or hold null or non-finite components link with
    nothing. Rows that repeat an id are
    rows of their own. An empty table gives an empty result.
    """
    numbers = F.col(vector_col).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = stored(
        vectors.select(F.col(id_col).cast("long").alias("id"), numbers.alias("vector")).withColumn("vector", F.when(finite, F.col("vector"))),
        "vectors",
    )
    distinct = stored(
        rows.where("vector is not null")
        .groupBy("vector")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("weight"))
        .withColumns({"size": F.size("vector"), "node": F.monotonically_increasing_id()}),
        "distinct_vectors",
    )
    if distinct.isEmpty():
        return rows.select(F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    indexes = fit_indexes(distinct)
    reach = np.sqrt(2 - 2 * least)

    def home(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in frames:
            for size, frame in whole.groupby("size"):
                index, points = indexes[size], unit(np.stack(frame["vector"]))
                own = nearest(points, index.lists)
                visited = index.visits(points, own, float(min(reach, spread * reach / np.sqrt(size))))
                yield frame[["node", "weight", "vector"]].assign(list=own + index.first, visited=[cells + index.first for cells in visited])

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        nodes, vectors = frame["node"].to_numpy(), np.stack(frame["vector"])
        index, place = indexes[vectors.shape[1]], frame.iloc[0]
        links, labels = links_in_list(
            vectors, frame["guest"].to_numpy(), frame["weight"].to_numpy(), place["list"] - index.first, index, least, place["host"] == place["part"]
        )
        found = links > 0
        return pd.DataFrame({"a": nodes[found], "b": nodes[labels[found]], "links": links[found]})

    placed = distinct.select("node", "weight", "size", "vector").mapInPandas(
        home, "node long, weight long, vector array<double>, list int, visited array<int>"
    )
    dealt = dealt_to_blocks(stored(placed, "placed_vectors"))
    links = stored(dealt.groupBy("list", "host", "part").applyInPandas(link, "a long, b long, links long"), "vector_links")
    totals = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = smallest_ids(distinct.select("node", "first_id"), links.select("a", "b"))
    labelled = stored(
        distinct.join(groups, "node")
        .join(totals, "node", "left")
        .select(F.col("vector").alias("same"), "component_id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links")),
        "labelled_vectors",
    )
    return rows.join(labelled, F.col("vector") == F.col("same"), "left").select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id").eqNullSafe(F.coalesce("component_id", "id")), F.lit(False)).alias("kept"),
    )
