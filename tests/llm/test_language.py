"""The random field against plain recursion, and accuracy on texts held out."""

from __future__ import annotations

import itertools
import os

import numpy as np
from pyspark.sql import functions as F

from pedalstat.llm.language import document_languages, identify_languages, posteriors, train


def test_posteriors_match_summing_over_all_labellings():
    rng = np.random.default_rng(0)
    sizes, labels = [1, 5, 3, 1, 6], 3
    scores, moves = rng.standard_normal((sum(sizes), labels)), rng.standard_normal((labels, labels))
    starts = np.zeros(len(scores), dtype=bool)
    starts[np.cumsum([0, *sizes[:-1]])] = True
    got = posteriors(scores, starts, moves)
    at = 0
    for size in sizes:
        expected = np.zeros((size, labels))
        for path in itertools.product(range(labels), repeat=size):
            weight = np.exp(
                sum(scores[at + i, x] for i, x in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:]))
            )
            expected[range(size), path] += weight
        assert np.allclose(got[at : at + size], expected / expected.sum(axis=1, keepdims=True))
        at += size


def test_accuracy_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = document_languages(spark, folder)
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    right = found.where("held_out").join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97


def test_words_switch_within_a_text(spark):
    # Made-up languages with different letters.
    model = train(["kata mika toka " * 40, "sulo ronu selu " * 40], ["aa", "bb"])
    rows = [
        (1, "Kata, mika! toka kata sulo", "x"),
        (2, "sulo ronu selu kata", "x"),
        (3, None, "x"),
        (4, "", "x"),
        (5, "12 %% \n", "x"),
        (5, "ronu " * 50_000, "x"),
    ]
    found = identify_languages(spark.createDataFrame(rows, "doc_id long, text string, score string"), model)
    assert found.columns == ["doc_id", "text", "lang_pred", "score"]
    got = [(r.doc_id, r.lang_pred) for r in found.collect()]
    assert sorted(got) == [(1, "aa"), (2, "bb"), (3, "und"), (4, "und"), (5, "bb"), (5, "und")]
    assert all(0 <= r.score <= 1 for r in found.collect())
    untrained = identify_languages(spark.createDataFrame([(1, "kata")], "doc_id long, text string"), train([], []))
    assert untrained.first().lang_pred == "und"
