"""Mixing overlapping sources to target weights by a minimum-cost flow."""

from __future__ import annotations

import json
import math
from collections import deque
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.store import stored

#: Distinct combinations of two or more sources that documents may belong to.
MAX_OVERLAPS = 20_000
#: Plans with more rows than this are joined by a shuffle.
BROADCAST_ROWS = 20_000

#: Seeded draws of documents lie from 0 up to here.
DRAWS = 1 << 62


def share_out(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Split ``total`` by weight; no share exceeds ``most`` times its size, and the excess is shared again."""
    shares, free, left = [0.0] * len(sizes), list(range(len(sizes))), total
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] > most * sizes[i]}
        for i in full or free:
            shares[i] = most * sizes[i] if full else unit * weights[i]
            left -= shares[i]
        free = [i for i in free if i not in full] if full else []
    return shares


def plan_tokens(capacities: list[int], members: list[list[int]], quotas: list[int], copies: int) -> list[int]:
    """Tokens to take from each membership pattern.

    A source whose documents belong to no other gives its quota, as far as they
    reach; the flow is left with the patterns of sources that overlap.
    """
    shared = {source for group in members if len(group) > 1 for source in group}
    taken = [min(quotas[group[0]], copies * capacity) for capacity, group in zip(capacities, members)]
    flowing = [p for p, group in enumerate(members) if shared.intersection(group)]
    place = {source: i for i, source in enumerate(sorted(shared))}
    groups = [[place[source] for source in members[p]] for p in flowing]
    for p, tokens in zip(flowing, route_tokens([capacities[p] for p in flowing], groups, [quotas[s] for s in sorted(shared)], copies)):
        taken[p] = tokens
    return taken


def looked_up(plan: DataFrame, rows: int) -> DataFrame:
    """``plan`` to join documents with, shipped to every task if it has few rows."""
    return F.broadcast(plan) if rows <= BROADCAST_ROWS else plan


def route_tokens(capacities: list[int], members: list[list[int]], quotas: list[int], copies: int) -> list[int]:
    """Tokens to take from each membership pattern, by minimum-cost flow from patterns to source quotas.

    Each further copy of a pattern's documents costs more than the one before,
    so repetition spreads instead of piling up on few documents.
    """
    n, start, end = len(capacities), len(capacities) + len(quotas), len(capacities) + len(quotas) + 1
    arcs: list[list[int]] = []  # to, room, cost; the reverse arc follows
    leaving: list[list[int]] = [[] for _ in range(end + 1)]

    def add(a: int, b: int, room: int, cost: int) -> None:
        for x, y, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            leaving[x].append(len(arcs))
            arcs.append([y, r, c])

    for p, capacity in enumerate(capacities):
        for copy in range(copies):
            add(start, p, capacity, (copy + 1) ** 2)
        for source in members[p]:
            add(p, n + source, copies * capacity, 0)
    for source, quota in enumerate(quotas):
        add(n + source, end, quota, 0)
    while True:
        cost, via, queue = {start: 0}, {}, deque([start])
        while queue:
            x = queue.popleft()
            for arc in leaving[x]:
                y, room, c = arcs[arc]
                if room > 0 and cost[x] + c < cost.get(y, math.inf):
                    cost[y], via[y] = cost[x] + c, arc
                    queue.append(y)
        if end not in via:
            break
        path, y = [], end
        while y != start:
            path.append(via[y])
            y = arcs[via[y] ^ 1][0]
        pushed = min(arcs[arc][1] for arc in path)
        for arc in path:
            arcs[arc][1] -= pushed
            arcs[arc ^ 1][1] += pushed
    # What a reverse arc to the start has room for is what was taken.
    return [sum(arcs[arc][1] for arc in leaving[p] if arcs[arc][0] == start) for p in range(n)]


def _fill(frame: pd.DataFrame) -> pd.DataFrame:
    """Of the documents around the cut, in seeded order, take each that still fits."""
    frame = frame.sort_values(["draw", "row"])
    left, taken = int(frame["room"].iloc[0]), []
    for size in frame["size"]:
        taken.append(size <= left)
        left -= size * taken[-1]
    return frame.loc[taken, ["pattern", "row", "size"]]


def take_fitting(sized: DataFrame, rooms: dict[str, int]) -> tuple[dict[str, list[tuple[int, int, int]]], list[DataFrame]]:
    """In seeded order, take each document that still fits the room of its pattern.

    Each round sums the documents that fit by ranges of their draws, takes the
    ranges before the one where room runs out, and goes through that one
    document by document. What room is left goes on to the draws after it,
    until no document fits.

    Returns, per pattern, spans (first draw, end, largest size) whose documents
    are taken, and tables of the ``row`` of single ones.
    """
    spark = sized.sparkSession
    spans: dict[str, list[tuple[int, int, int]]] = {pattern: [] for pattern in rooms}
    singles = []
    open_at = {pattern: (0, room) for pattern, room in rooms.items() if room > 0}
    while open_at:
        state = spark.createDataFrame([(p, *x) for p, x in open_at.items()], "pattern string, after long, room long")
        fitting = sized.join(looked_up(state, len(open_at)), "pattern").where("size > 0 and size <= room and draw >= after")
        widths = {}
        for pattern, n in fitting.groupBy("pattern").count().collect():
            # About as many ranges as documents in each, so neither grows with the whole.
            widths[pattern] = -(-(DRAWS - open_at[pattern][0]) // math.ceil(n / max(256, math.isqrt(n))))
        if not widths:
            break
        ranges = spark.createDataFrame(list(widths.items()), "pattern string, width long")
        sums = fitting.join(looked_up(ranges, len(widths)), "pattern").groupBy("pattern", "room", F.expr("(draw - after) div width").alias("range")).agg(F.sum("size").alias("range_size"))
        before = F.expr("sum(range_size) over (partition by pattern order by range) - range_size")
        over = sums.withColumn("before", before).where("before + range_size > room")
        cuts = {p: (cut["range"], cut["before"]) for p, cut in over.groupBy("pattern").agg(F.min(F.struct("range", "before"))).collect()}
        ends = []
        for pattern, width in widths.items():
            after, room = open_at[pattern]
            at, used = cuts.get(pattern, (None, 0))
            end = DRAWS if at is None else after + at * width
            spans[pattern].append((after, end, room))
            if at is not None:
                ends.append((pattern, end, min(end + width, DRAWS), room - used))
        open_at = {}
        if ends:
            state = spark.createDataFrame(ends, "pattern string, first long, end long, room long")
            at_cut = sized.join(looked_up(state, len(ends)), "pattern").where("size > 0 and size <= room and draw >= first and draw < end")
            singles.append(stored(at_cut.select("pattern", "row", "draw", "size", "room").groupBy("pattern").applyInPandas(_fill, "pattern string, row long, size long"), "mix_singles"))
            used = dict(singles[-1].groupBy("pattern").agg(F.sum("size")).collect())
            open_at = {p: (end, left) for p, _, end, room in ends if (left := room - used.get(p, 0)) > 0 and end < DRAWS}
    return spans, [single.select("row") for single in singles]


def mix_sources(
    docs: DataFrame,
    weights: list[float],
    total_share: float,
    max_copies: int = 2,
    sources: str | Column = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 17,
) -> DataFrame:
    """Choose how often each document enters a mix whose sources have given weights.

    ``sources`` is a text column or an array of texts: a document may belong
    to several sources. Sources in code-point order, null last, take
    ``weights`` in turn, repeating. The mix holds ``total_share`` times the
    words of the table; a source's target stops at ``max_copies`` times its
    size. Documents are summed by membership pattern, a minimum-cost flow
    routes the words of overlapping sources to their targets, and a seeded hash of the
    id then selects whole documents, until no other fits.

    Returns one row per input row: ``doc_id``, ``size`` (words; null text:
    0), ``source_size`` and ``target`` (of its sources together), ``copies``
    and ``taken`` (copies times size). The same table and seed give the same
    mix. A document without a source (null, or an empty array) belongs to the
    null source, and an empty table gives an empty mix. More than ``MAX_OVERLAPS``
    combinations of two or more sources raise a ValueError; single ones have no limit.
    """
    column = F.col(sources) if isinstance(sources, str) else sources
    labelled = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), column.alias("names"))
    if not labelled.schema["names"].dataType.typeName() == "array":
        labelled = labelled.withColumn("names", F.array(F.col("names").cast("string")))
    names = F.when(F.size("names") > 0, F.array_sort(F.array_distinct("names"))).otherwise(F.array(F.lit(None).cast("string")))
    sized = stored(
        labelled.select(
            "id",
            F.monotonically_increasing_id().alias("row"),
            F.to_json(names).alias("pattern"),
            F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
            (F.shiftright(F.xxhash64(F.lit(seed), "id"), 2) + F.lit(DRAWS // 2)).alias("draw"),
        ),
        "document_sizes",
    )
    patterns = sized.groupBy("pattern").agg(F.sum("size").alias("size")).orderBy("pattern").collect()
    belongs = [json.loads(p["pattern"]) for p in patterns]
    if sum(len(group) > 1 for group in belongs) > MAX_OVERLAPS:
        raise ValueError(f"documents belong to more than {MAX_OVERLAPS} combinations of sources")
    order = sorted({s for group in belongs for s in group}, key=lambda s: (s is None, s or ""))
    place = {s: i for i, s in enumerate(order)}
    members = [[place[s] for s in group] for group in belongs]
    sizes = [0] * len(order)
    for p, group in zip(patterns, members):
        for s in group:
            sizes[s] += p["size"]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(order))], total_share * sum(p["size"] for p in patterns), max_copies)
    flows = plan_tokens([p["size"] for p in patterns], members, [round(t) for t in targets], max_copies)
    spans, singles = take_fitting(sized, {p["pattern"]: int(flow % p["size"]) for p, flow in zip(patterns, flows) if p["size"]})
    plan = docs.sparkSession.createDataFrame(
        [
            (
                p["pattern"],
                int(flow // p["size"]) if p["size"] else 0,
                spans.get(p["pattern"], []),
                sum(sizes[s] for s in group),
                float(sum(targets[s] for s in group)),
            )
            for p, group, flow in zip(patterns, members, flows)
        ],
        "pattern string, whole int, spans array<struct<first: long, end: long, most: long>>, source_size long, target double",
    )
    placed = sized.join(looked_up(plan, len(patterns)), "pattern")
    single = reduce(DataFrame.unionByName, singles, sized.select("row").limit(0)).withColumn("single", F.lit(True))
    more = F.expr("single is not null or exists(spans, s -> draw >= s.first and draw < s.end and size <= s.most)").cast("int")
    return (
        placed.join(single, "row", "left")
        .withColumn("copies", F.when(F.col("size") == 0, F.lit(1)).otherwise(F.least(F.col("whole") + more, F.lit(max_copies))).cast("int"))
        .select(F.col("id").alias("doc_id"), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).cast("long").alias("taken"))
    )
