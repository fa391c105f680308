"""Quality scores of texts held out, and of odd ones."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from pedalstat.llm.classifier import (
    Scorer,
    _document_features,
    document_scores,
    learn_quality,
    score_quality,
    softmax,
    train,
)


def test_accuracy_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = document_scores(spark, folder)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    right = found.where("held_out").join(labels, "doc_id").groupBy("quality").agg(
        F.avg((F.col("quality") == F.col("predicted")).cast("int")).alias("right")
    )
    assert all(r.right >= 0.9 for r in right.collect())
    assert found.count() == spark.read.parquet(f"{folder}/documents.parquet").count()


# Made-up words that tell good texts from bad ones.
GOOD = [f"kata mika toka number{i} sel" for i in range(30)]
BAD = [f"sulo!! ronu!! selu!! number{i} sel!!" for i in range(30)]


def test_remembered_words_score_as_whole_documents_do():
    model = train(GOOD + BAD, [1] * 30 + [0] * 30, [0.5, 0.5])
    texts = ["kata kata kata new", "", "sulo!! kata 😀", "x", "ronu!! " * 1000]
    expected = [softmax(w @ model.votes[f] + model.bias)[1] for f, w in _document_features(texts)]
    scorer = Scorer(model)
    for _ in range(2):
        assert np.allclose(scorer.score([t.split() for t in texts]), expected, atol=1e-4)


def test_odd_rows(spark):
    schema = "doc_id long, text string, score string, quality string"
    docs = spark.createDataFrame([(i, t, "x", "x") for i, t in enumerate(GOOD + BAD)], schema)
    labels = [(i, int(i < 30), None) for i in range(60)] + [(3, None, None), (4, 7, None), (999, 1, None), (5, 1, None)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, text string")
    model = learn_quality(docs, labels, F.lit(True))
    rows = [(1, "kata mika", "x", "a"), (1, "sulo!! selu!!", "x", "a"), (2, None, "x", "b"), (3, " \n", "x", "b"), (4, "kata " * 500_000, "x", "b")]
    found = score_quality(spark.createDataFrame(rows, schema), model)
    assert found.columns == ["doc_id", "text", "quality", "score", "predicted"]
    got = found.select("doc_id", "quality", "score", "predicted").collect()
    assert sorted((r.doc_id, r.predicted) for r in got if r.quality == "a") == [(1, 0), (1, 1)]
    assert len({r.score for r in got if r.doc_id in (2, 3)}) == 1
    assert all(0 <= r.score <= 1 for r in got)
    assert score_quality(docs.where("false"), model).collect() == []
    unlabelled = learn_quality(docs, labels.where("false"), F.lit(True))
    assert {r.score for r in score_quality(docs, unlabelled).collect()} == {0.5}
