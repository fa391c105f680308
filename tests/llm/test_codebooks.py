"""Vector codes against comparing each part with every entry."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np

from pedalstat.llm.codebooks import Codebook, compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code int, vector string"


def by_comparing_all(rows, length: int) -> list[tuple]:
    kept = []
    for i, vector, label, *_ in rows:
        if vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole = [math.floor(256 * float(np.float32(x))) for x in vector]
            kept.append((i, whole + [0] * (length - len(whole)), label))
    kept.sort(key=lambda r: r[:2])
    width = length // 16
    books = [[v[p * width : (p + 1) * width] for _, v, _ in kept[:64]] for p in range(16)]

    def nearest(p: int, v: list[int]) -> tuple[int, int]:
        part = v[p * width : (p + 1) * width]
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), n) for n, e in enumerate(books[p]))

    for _ in range(2):
        given = [defaultdict(list) for _ in range(16)]
        for _, v, _ in kept:
            for p in range(16):
                given[p][nearest(p, v)[1]].append(v[p * width : (p + 1) * width])
        for p in range(16):
            for n, parts in given[p].items():
                books[p][n] = [sum(c) // len(parts) for c in zip(*parts, strict=True)]
    out, sums = [], defaultdict(int)
    for i, v, label in kept:
        found = [nearest(p, v) for p in range(16)]
        out.append((i, "".join(f"{n:02x}" for _, n in found), sum(e for e, _ in found), label))
        sums[label] += out[-1][2]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return sorted((i, code, error, sums[label], digest) for i, code, error, label in out)


def test_nearest_entry_with_ties():
    rng = np.random.default_rng(3)
    for width, spread in ((1, 3), (2, 4), (4, 3), (4, 200)):
        entries = rng.integers(-spread, spread, (40, width))
        parts = rng.integers(-spread, spread, (500, width))
        all_errors = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        best, error = Codebook(entries).nearest(parts)
        assert (best == all_errors.argmin(axis=1)).all()
        assert (error == all_errors.min(axis=1)).all()


def test_codes_match_comparing_all_entries(spark):
    rng = np.random.default_rng(5)
    rows = [(i, (rng.standard_normal(32) / 8).tolist(), i % 3 or None, i, "x") for i in range(400)]
    rows += [(500 + i, rows[7][1], 1, 1, "x") for i in range(100)] + [rows[3]] * 2
    rows += [
        (900, None, 1, 1, "x"),
        (901, [0.1, None] * 16, 1, 1, "x"),
        (902, [math.nan] * 32, 1, 1, "x"),
        (903, [math.inf] + [0.0] * 31, None, 1, "x"),
        (904, [0.0] * 32, None, 1, "x"),
        (905, [], 2, 1, "x"),
        (906, [0.5] * 20, 2, 1, "x"),
    ]
    found = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted(map(tuple, found.collect())) == by_comparing_all(rows, 32)


def test_few_vectors_and_none(spark):
    rows = [(1, [0.5] * 16, None, 1, "x"), (2, [-0.5] * 16, None, 1, "x")]
    found = compress_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id, r.code, r.error, r.label_error) for r in found) == [(1, "00" * 16, 0, 0), (2, "01" * 16, 0, 0)]
    assert compress_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    assert compress_vectors(spark.createDataFrame([(1, None, 1, 1, "x")], SCHEMA)).collect() == []
