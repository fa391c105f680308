"""Nearest vectors against comparing every pair."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from pedalstat.llm.neighbours import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, rank string, norm int"


def brute_force(rows, k: int) -> dict[int, list[tuple[int, float]]]:
    good = [
        (i, np.array(v, dtype="float32").astype("float64"))
        for i, v, *_ in rows
        if v and None not in v and all(map(math.isfinite, v)) and any(v)
    ]
    out = {}
    for i, q in good:
        if i % 20 == 0:
            scores = [(float((v * q).sum()), j) for j, v in good if j != i and len(v) == len(q)]
            out[i] = [(j, s) for s, j in sorted(scores, key=lambda x: (-x[0], x[1]))[:k]]
    return out


def test_recall_order_and_scores(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 64)) * 2
    vectors = (centres[rng.integers(0, 12, 3000)] + rng.standard_normal((3000, 64))).tolist()
    vectors[100:400] = [vectors[100]] * 300
    vectors += [None, [], [0.0] * 64, [math.nan] * 64, [math.inf] + [1.0] * 63, [None] + [1.0] * 63]
    vectors += [[1.0, 2.0], [2.0, 1.0], [-3.0, 0.5]]
    rows = [(i if i < 3006 else 20 * i, v, "x", 0) for i, v in enumerate(vectors)]
    got: dict = {}
    for r in nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, 20).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    expected = brute_force(rows, 20)
    assert got.keys() == expected.keys()
    hits = total = 0
    for query, near in expected.items():
        found = [got[query][rank] for rank in range(1, len(near) + 1)]
        assert len(got[query]) == len(near)
        assert found == sorted(found, key=lambda x: (-x[1], x[0]))
        scores = dict(near)
        assert all(abs(scores[v] - s) < 1e-9 for v, s in found if v in scores)
        hits += len({v for v, _ in found} & scores.keys())
        total += len(near)
    assert hits >= 0.98 * total


def test_repeated_rows_and_empty_table(spark):
    rows = [(20, [1.0, 0.0], "x", 0)] * 2 + [(3, [2.0, 0.0], "x", 0)]
    found = nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, 5).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in found) == [(20, 1, 3)] * 2 + [(20, 2, 20)] * 2
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), F.lit(True), 5).collect() == []
