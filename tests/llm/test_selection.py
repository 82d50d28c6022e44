"""Filter audit, importance draw and quality scores against plain versions on made-up rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from tarmac.llm.filter_audit import adjacent_swaps, audit_filters
from tarmac.llm.importance import importance_draw
from tarmac.llm.quality import BLOCK, quality, rows_of

DOCS = "doc_id long, text string, lang string, id string, mask long, part string, n long, planes string, score string"
LABELS = "doc_id long, quality int, toxic int"


def frame(spark, rows):
    """Documents with columns whose names clash with those the operators use."""
    return spark.createDataFrame([(i, text, lang, "x", 7, "p", 3, "y", "z") for i, text, lang in rows], DOCS)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(400)] + ["É", "LOUD", "a|b", "#x", "it's"]
    texts = [" ".join(rng.choice(words, int(rng.integers(1, 400)))) for _ in range(70)]
    out = [(i, text, ["en", "de", None, ""][i % 4]) for i, text in enumerate(texts)]
    out += [(200 + i, texts[i % 3], "en") for i in range(12)]
    out += [(300, None, "en"), (301, "", "de"), (302, " \t\n", None), (303, "word " * 300, "fr"), (304, "A" * 5000, "fr")]
    return out + [(305, " ".join(rng.choice(words, 60_000)), "en"), (None, texts[0], "en"), (None, "only here", "de"), (5, texts[5], "de")]


def plain_masks(rows):
    first = {}
    for i, text, _ in rows:
        first[text or ""] = min(first.get(text or "", math.inf), math.inf if i is None else i)
    for i, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield i, lang or "", {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": (math.inf if i is None else i) > first[text],
        }


def test_swaps_go_through_all_orders():
    for n in range(1, 6):
        order, seen = list(range(n)), {tuple(range(n))}
        for at in adjacent_swaps(n):
            order[at], order[at + 1] = order[at + 1], order[at]
            seen.add(tuple(order))
        assert len(seen) == math.factorial(n) == 1 + len(list(adjacent_swaps(n)))


def test_filter_audit_matches_filtering_in_each_order(spark, rows):
    labels = [(i, i % 3 == 0, i % 5 == 0) for i in range(0, 250, 2)]
    labels = [(i, int(good), int(toxic)) for i, good, toxic in labels] + [(None, 1, 1), (300, None, None)]
    marks = {i: (good, toxic) for i, good, toxic in labels if i is not None}
    masks = list(plain_masks(rows))
    want = {}
    for part in {part for _, part, _ in masks}:
        inside = [(marks.get(i, (0, 0)), fails) for i, p, fails in masks if p == part]
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = inside
            for step, name in enumerate(order, 1):
                gone = [x for x in left if x[1][name]]
                left = [x for x in left if not x[1][name]]
                shapley[name] += len(gone)
                failing = [fails for _, fails in inside if fails[name]]
                alone = sum(sum(fails.values()) == 1 for fails in failing)
                lost = [sum(m[k] == 1 for m, _ in gone) for k in (0, 1)]
                want[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), alone, *lost, name]
        for key, row in want.items():
            if key[0] == part:
                row[-1] = shapley[row[-1]]
    found = audit_filters(frame(spark, rows), spark.createDataFrame(labels, LABELS)).collect()
    names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    assert {(r["part"], r["filter_order"], r["step"]): [r[n] for n in names] for r in found} == want
    assert len(found) == len(want)


@pytest.mark.parametrize("run", [1, 2])
def test_importance_draw_matches_plain_sums(spark, rows, run):
    target = ["w1 w2 w3 w4 É LOUD", "w1 w1 w2", None]

    def buckets(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, run + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 1000 for r in runs]

    docs = [(i, *buckets(text)) for i, text, _ in rows]
    corpus, wanted = Counter(b for *_, found in docs for b in found), Counter(b for text in target for b in buckets(text)[1])
    sums = corpus.total() + 1000, wanted.total() + 1000
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * sums[0] / ((corpus[b] + 1) * sums[1]))) for b in range(1000)]
    scored = []
    for i, words, found in docs:
        noise = int(hashlib.sha256(f"2024:{'null' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        scored.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 4294967296))), words))
    able = sorted((d for d in scored if d[4] >= 20), key=lambda d: (-d[3], math.inf if d[0] is None else d[0]))
    want = [(*d[:4], rank if rank <= len(able) * 30 // 100 else None) for rank, d in enumerate(able, 1)]
    want += [(*d[:4], None) for d in scored if d[4] < 20]
    texts = spark.createDataFrame([(t,) for t in target], "text string")
    found = importance_draw(frame(spark, rows), texts, buckets=1000, run=run, percent=30).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))


def test_quality_learns_from_labelled_rows(spark):
    # Made-up documents: good ones are varied, bad ones repeat each word or shout.
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("abcdeimnorst"), int(rng.integers(2, 9)))) for _ in range(800)]
    docs, labels = [], []
    for i in range(500):
        drawn = list(rng.choice(words, 60))
        bad = [" ".join(f"{w} {w} {w}" for w in drawn[:20]), " ".join(drawn).upper()][i % 2]
        docs.append((i, " ".join(drawn) if i % 3 else bad, "en"))
        labels.append((i, int(i % 3 > 0), None))
    docs += [(900, None, None), (901, "", None), (902, " \n", None), (None, docs[1][1], None), (904, "word " * 300_000, None), (1, docs[1][1], None)]
    found = quality(frame(spark, docs), spark.createDataFrame(labels, LABELS)).collect()
    assert len(found) == len(docs)
    for r in found:
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3)
        assert r["held_out"] == (r["doc_id"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0)
    unseen = [r for r in found if r["held_out"] and r["doc_id"] < 500]
    assert np.mean([r["predicted"] == (r["doc_id"] % 3 > 0) for r in unseen]) > 0.95
    assert len({r["score"] for r in found if r["doc_id"] in (900, 901, 902)}) == 1


def test_subwords_of_long_texts_cover_every_word():
    text = b"one two " * (BLOCK // 4)
    parts = rows_of(text)
    assert len(parts) == 2
    words = BLOCK // 2
    # Per word: itself, its n-grams of 3 and 4 characters with the spaces around it; and pairs inside a block.
    assert sum(map(len, parts)) == words * (1 + 3 + 2) + words - len(parts)


def test_empty_tables(spark):
    docs, labels = frame(spark, []), spark.createDataFrame([], LABELS)
    assert audit_filters(docs, labels).count() == 0
    assert importance_draw(docs, docs.select("text")).count() == 0
    assert quality(docs, labels).count() == 0
    scored = quality(frame(spark, [(1, "some text", "en")]), labels).first()
    assert (scored["score"], scored["predicted"]) == (0.5, 1)
