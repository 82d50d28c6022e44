"""The corpus pipeline on made-up documents with repeated, empty and null rows."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline_keeps_one_of_each_text(spark, tmp_path):
    rng = random.Random(2)
    text = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60))
    rows = [(i, text(), "en", "ab"[i % 2], 0) for i in range(40)]
    rows += [(100, rows[3][1].upper(), "en", "a", 0), rows[5], rows[5], (101, None, None, None, None), (102, "", "en", "b", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    kept = corpus_pipeline.drop_equal(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i in range(40) if i != 3] + [100, 102]

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} <= {r[0] for r in rows} - {3, 101}
    assert all(r["offset"] + r["length"] <= 2048 for r in packed)


def test_mix_allows_columns_of_any_name(spark):
    rows = [(i, "a b c", "x", 1, 2, "y") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int, document int, col string")
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    assert sorted(tuple(r) for r in mixed.distinct().collect()) == rows
    assert mixed.count() == 30
