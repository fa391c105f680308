"""The whole preparation of a small corpus."""

from __future__ import annotations

import os

from corpus_pipeline import STAGES, known_language


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    source = spark.read.parquet(f"{folder}/documents.parquet")
    # Made-up rows: no text, no letters, and a copy.
    odd = [(-3, None, "en", "s", 0), (-2, "12 34 !!", None, None, 8), (900_000, source.first().text, "en", "s", 1)]
    docs = source.unionByName(spark.createDataFrame(odd, source.schema))
    seen = {}
    for n, (name, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        result = spark.read.parquet(str(tmp_path / name))
        if n < len(STAGES) - 1:
            assert result.columns == source.columns
            docs = result
        seen[name] = {r.doc_id for r in result.select("doc_id").collect()}
    assert seen["language_id"] == {r.doc_id for r in source.collect()} | {900_000}
    assert 900_000 not in seen["near_duplicates"]
    assert seen["packing"] == seen["source_mix"]


def test_texts_in_many_languages_or_without_labels_stay(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    source = spark.read.parquet(f"{folder}/documents.parquet")
    texts = {r.lang: r.text for r in source.where("lang is not null and length(text) > 500").collect()}
    mixed = " ".join(t[:500] for t in texts.values())
    docs = source.unionByName(spark.createDataFrame([(-1, mixed, None, "s", len(mixed)), (-2, "12 !", None, "s", 4)], source.schema))
    kept = {r.doc_id for r in known_language(spark, docs, folder).collect()}
    unlabelled = docs.drop("lang").selectExpr("doc_id", "text", "cast(null as string) as lang", "source", "n_chars")
    assert kept == {r.doc_id for r in known_language(spark, unlabelled, folder).collect()}
    assert kept == {r.doc_id for r in docs.collect()} - {-2}
