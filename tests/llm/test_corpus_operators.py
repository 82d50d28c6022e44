"""Corpus operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from tarmac.llm.exact_dedup import exact_duplicates
from tarmac.llm.mixing import mix_sources, plan_tokens, route_tokens, share_out
from tarmac.llm.packing import cut, pack_documents, pack_lengths
from tarmac.llm.secrets import scan_secrets
from tarmac.llm.simhash_dedup import simhash, simhash_groups
from tarmac.llm.substring_dedup import repeated_passages
from tarmac.llm.tokens import Encoder, read_vocabulary
from tarmac.llm.toxicity import toxicity
from tarmac.llm.vector_dedup import similar_vectors

DOCS = "doc_id long, text string, source string, row long, id string"


def documents(spark, rows):
    """Documents with columns whose names clash with those the operators use."""
    return spark.createDataFrame([(i, text, source, 7, "x") for i, text, source in rows], DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(1)
    words = [f"w{i}" for i in range(300)]
    passage = " ".join(rng.choice(words, 40))
    rows = [(i, " ".join(rng.choice(words, int(rng.integers(1, 90)))), f"s{i % 3}") for i in range(1, 60)]
    rows += [(60 + i, f"{rows[i][1]} {passage} {rows[i + 9][1]}", "s1") for i in range(8)]
    rows += [(70, rows[3][1].upper(), "s0"), (71, rows[3][1], None), (72, None, "s2"), (73, "", None), (74, " \t\n", "s0")]
    rows += [(75, "a " * 70, "s1"), (76, "b " + "a " * 30, "s1"), (77, "x y z " * 40, "s2"), (78, "É é É", "s0")]
    rows += [(80, " ".join(rng.choice(words, 6000)), "s0")]
    return rows


def test_equal_texts(spark, texts):
    found = {r["doc_id"]: r for r in exact_duplicates(documents(spark, texts)).collect()}
    groups = defaultdict(list)
    for i, text, _ in texts:
        groups[(text or "").encode().lower()].append(i)
    assert len(found) == len(texts)
    for text, ids in groups.items():
        for i in ids:
            row = found[i]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (max(ids), len(ids), i == max(ids))
            assert row["text_sha256"] == hashlib.sha256(text).hexdigest()


def test_equal_texts_keeps_one_of_repeated_rows(spark):
    rows = exact_duplicates(documents(spark, [(1, "a", "s"), (1, "a", "s"), (None, "A", "s"), (None, "b", "s")])).collect()
    assert sorted((r["group_size"], r["kept"]) for r in rows) == [(1, True), (3, False), (3, False), (3, True)]


def test_simhash_of_few_words():
    assert simhash(b" \n") == 0
    assert simhash(b"One  Two") == xxhash.xxh64_intdigest(b"one two", 42)
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b c", b"b c d")]
    assert simhash(b"A b c d") == hashes[0] & hashes[1]


def test_simhash_groups_match_all_pairs(spark, texts):
    near = [(100 + i, texts[-1][1] + f" tail{i}", "s") for i in range(40)]
    rows = texts + near
    found = {r["doc_id"]: r for r in simhash_groups(documents(spark, rows)).collect()}
    prints = {i: simhash((text or "").encode()) for i, text, _ in rows}
    group = {i: i for i in prints}
    for _ in range(len(rows)):
        before = dict(group)
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
        if group == before:
            break
    assert {i: (f"{prints[i]:016x}", group[i]) for i in prints} == {i: (r["fingerprint"], r["component_id"]) for i, r in found.items()}
    assert len({group[100 + i] for i in range(40)}) < 40


def test_repeated_passages_match_all_windows(spark, texts):
    found = {r["doc_id"]: r for r in repeated_passages(documents(spark, texts)).collect()}
    seen = set()
    for i, text, _ in sorted(texts):
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            gone |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        kept = b" ".join(w for n, w in enumerate(words) if n not in gone)
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(words), len(gone)), i
        assert found[i]["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_shares_stop_at_their_limit():
    shares = share_out([10, 100, 100], [3, 1, 2], 315, 2)
    assert shares[0] == 20 and sum(shares) == pytest.approx(315) and shares[2] == pytest.approx(196.6667, abs=1e-3)
    assert share_out([0, 0], [1, 2], 0, 2) == [0, 0]


def test_flow_serves_overlapping_sources():
    # The first pattern serves source 0, the second both, the third source 1.
    taken = route_tokens([10, 10, 10], [[0], [0, 1], [1]], [14, 16], 2)
    assert taken == [10, 10, 10]
    assert sum(route_tokens([10, 10, 10], [[0], [0, 1], [1]], [30, 5], 2)) == 35


def test_sources_without_overlap_need_no_flow():
    rng = random.Random(4)
    sizes, quotas = [rng.randrange(50) for _ in range(60)], [rng.randrange(120) for _ in range(60)]
    members = [[i] for i in range(60)]
    assert plan_tokens(sizes, members, quotas, 2) == route_tokens(sizes, members, quotas, 2)
    members += [[0, 1], [1, 2]]
    assert sum(plan_tokens([*sizes, 9, 9], members, quotas, 2)) == sum(route_tokens([*sizes, 9, 9], members, quotas, 2))


def test_mix_of_very_many_sources(spark):
    docs = spark.range(60_000).selectExpr("id AS doc_id", "'a b' AS text", "concat('site ', id div 2) AS source")
    rows = mix_sources(docs, [1], 1.0).groupBy("source_size", "taken").count().collect()
    assert [tuple(r) for r in rows] == [(4, 2, 60_000)]


def test_mix_meets_targets(spark, texts):
    texts = texts[:-1]  # whole documents cannot come near a target if one of them outweighs all others
    docs = documents(spark, texts)
    rows = mix_sources(docs, [3, 1, 2], 1.5).collect()
    again = mix_sources(docs.repartition(5), [3, 1, 2], 1.5).collect()
    assert sorted(rows) == sorted(again)
    source, sizes, taken = {i: s for i, _, s in texts}, Counter(), Counter()
    for r in rows:
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        sizes[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
    for r in rows:
        name = source[r["doc_id"]]
        assert r["source_size"] == sizes[name] and r["target"] <= 2 * sizes[name] + 1e-6
        assert abs(taken[name] - r["target"]) <= max(3, 0.05 * r["target"])


def test_mix_fills_up_after_a_document_that_does_not_fit(spark):
    rows = [(1000 * s + i, "a b c d" if i else "a " * 4000, f"s{s}") for s in range(6) for i in range(1000)]
    found = mix_sources(documents(spark, rows), [1], 0.45).collect()
    taken = Counter()
    for r in found:
        taken[r["doc_id"] // 1000] += r["taken"]
    # A source holds 7,996 words, half of them in one document.
    assert all(0 <= 0.45 * 7996 - taken[s] < 4.5 for s in range(6)), taken


def test_mix_takes_lists_of_sources(spark):
    docs = spark.createDataFrame([(i, "a b c d", ["x", "y"] if i % 2 else ["x"]) for i in range(40)], "doc_id long, text string, source array<string>")
    rows = mix_sources(docs, [1, 1], 1.0).collect()
    assert sum(r["taken"] for r in rows) == pytest.approx(160, abs=8)


def test_pieces_come_back_in_place(spark, texts):
    rows = pack_documents(documents(spark, texts), length=64).collect()
    encoder = Encoder(read_vocabulary())
    ids = {i: encoder.encode(text or "") + bytes(4) for i, text, _ in texts}
    placed = defaultdict(list)
    total = Counter()
    for r in rows:
        part = ids[r["doc_id"]][4 * r["start"] : 4 * (r["start"] + r["length"])]
        assert zlib.crc32(part) == r["ids_crc32"] and (r["piece"] == 0 or r["length"] == 64)
        placed[r["sequence_id"]].append((r["offset"], r["length"]))
        total[r["doc_id"]] += r["length"]
    assert total == Counter({i: len(x) // 4 for i, x in ids.items()})
    for parts in placed.values():
        ends = np.cumsum([0, *(length for _, length in sorted(parts))])
        assert [offset for offset, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 64
    assert len(placed) <= 1.02 * sum(total.values()) / 64 + 1


def test_bins_are_completed():
    counts = np.zeros(11, dtype=np.int64)
    counts[[6, 5, 4, 3, 2]] = [2, 1, 1, 3, 1]  # 6+4, 6+2.., 5+3+2: best fit alone would waste more
    assert pack_lengths(counts)["sequence"].max() + 1 <= 4
    assert cut(bytes(4 * 9), 4) == [(0, 0, 1, zlib.crc32(bytes(4))), (1, 1, 4, zlib.crc32(bytes(16))), (2, 5, 4, zlib.crc32(bytes(16)))]


def test_word_by_word_tokens_equal_whole_texts():
    encoder = Encoder(read_vocabulary())
    for text in ("It's  a\n\n b \n c", " lead", "a  b", "x\t y z", "", " ", "tail ", "né 12's end", "a\n b", "a b\n\nc d"):
        assert encoder.ids(text) == encoder.encode(text), repr(text)


def test_token_ids_equal_the_vocabulary_file_s_own_tokenizer():
    from tokenizers import Tokenizer

    encoder = Encoder(read_vocabulary())
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ("", "a<|endoftext|>b", "x <|endoftext|>  y", "<|endoftext|>", "né  12's\n end", "\u3000a\x85 b"):
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_secret_spans(spark):
    # All credentials here are made up for the test.
    key = "AKIA" + "Q7" * 8
    rows = [
        (1, f'é Password: "abc123xyz" and {key} then {"0a" * 16}', "a"),
        (2, "secret=token:abcdefgh token = short", "b"),
        (3, None, None),
        (4, "see Zx81kQpl09TTabV4mm2 here", "c"),
        *((10 + i, "sample Zx81kQpl09TTabV4mm7 here", f"s{i}") for i in range(3)),
    ]
    found = {r["doc_id"]: r for r in scan_secrets(documents(spark, rows)).collect()}
    base = "assign:2:22,access:28:48,hex:54:86"
    assert found[1]["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()
    assert (found[1]["n_assign"], found[1]["n_access"], found[1]["n_hex"], found[1]["n_live"]) == (1, 1, 1, 3)
    assert (found[2]["n_assign"], found[2]["spans"]) == (0, "")
    assert found[3]["spans"] == "" and found[4]["spans"] == "opaque:4:23"
    assert found[10]["spans"] == "" and found[10]["n_copied"] == 1


def test_secret_in_just_too_many_repositories(spark):
    # All credentials here are made up for the test.
    rows = [(100 * i + j, f"AKIA{i:016d}", "a") for i in range(200) for j in range(20 + i % 2)]
    found = scan_secrets(documents(spark, rows)).collect()
    assert {r["doc_id"] // 100 for r in found if r["n_live"]} == set(range(0, 200, 2))


def test_similar_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=16)
    points = [rng.normal(size=16) for _ in range(150)] + [centre + rng.normal(size=16) * 0.05 for _ in range(60)] + [centre * 3, centre * 3]
    rows = [(i, [float(np.float32(x)) for x in p]) for i, p in enumerate(points)]
    rows += [(900, None), (901, [0.0] * 16), (902, [None] + [1.0] * 15), (903, [float("nan")] * 16), (904, [1.0]), (905, [])]
    found = {r["vec_id"]: r for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    units = np.array([v for _, v in rows[: len(points)]])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    close = (units @ units.T >= 0.95) & ~np.eye(len(units), dtype=bool)
    assert [found[i]["n_links"] for i in range(len(points))] == close.sum(1).tolist()
    assert {found[i]["component_id"] for i in range(150, len(points))} == {150}
    assert all(found[i]["n_links"] == 0 and found[i]["component_id"] == i and found[i]["kept"] for i in range(900, 906))


def test_toxicity_on_held_out_rows(spark):
    rng = np.random.default_rng(3)
    # Invented insults and groups: either is harmless alone.
    rows, labels = [], []
    for i in range(1500):
        insult, group = rng.random(2) < 0.5
        words = [f"w{x}" for x in rng.integers(0, 50, 20)] + ["blarg"] * int(insult) + ["zorks"] * int(group)
        rows.append((i, " ".join(words), "s"))
        labels.append((i, int(insult and group)))
    docs = documents(spark, [*rows, (5001, None, None), (5002, "", "s")])
    found = toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    truth = dict(labels)
    held = [r for r in found if r["held_out"] and r["doc_id"] in truth]
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in found)
    assert np.mean([r["predicted"] == truth[r["doc_id"]] for r in held]) > 0.97
    assert len(found) == 1502 and all(0 <= r["score"] <= 1 for r in found)


@pytest.mark.parametrize("operator", [exact_duplicates, simhash_groups, repeated_passages, lambda d: mix_sources(d, [1], 1.5), pack_documents, scan_secrets])
def test_empty_tables(spark, operator):
    assert operator(documents(spark, [])).count() == 0


def test_empty_labels_and_vectors(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r["predicted"] for r in toxicity(documents(spark, [(1, "a", "s")]), labels).collect()] == [0]
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
