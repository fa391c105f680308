"""The mix against its targets, computed plainly, and its limits."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from pedalstat.llm.mixing import SLOTS, mix_sources, mixed_documents

SCHEMA = "doc_id long, text string, source string, taken string, rank int"


def plain_targets(sizes: dict, weights=(1, 2, 3), most=3) -> dict:
    """Reshare what limited sources can't take until no target is over its limit."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    fixed: dict = {}
    while True:
        free = [s for s in order if s not in fixed]
        left = sum(sizes.values()) - sum(fixed.values())
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if share[s] > most * sizes[s]]
        if not over:
            return fixed | share
        fixed |= {s: most * sizes[s] for s in over}


def check(rows, frame) -> None:
    got = frame.collect()
    assert len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, text, source, *_ in rows:
        sizes[source] += len((text or "").split())
    targets = plain_targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source]
        assert abs(r.target - targets[r.source]) <= 1e-6 * (1 + r.target)
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
    total = sum(sizes.values())
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 16 * (total / SLOTS + 1)


def test_sources_come_near_their_targets(spark):
    rng = random.Random(8)
    rows = []
    # Source sizes far apart: some can't reach their share, one holds most words.
    for source, docs, longest in (("b", 2, 5), ("a", 40, 300), (None, 9, 60), ("Z", 300, 400), ("é", 1, 1), ("e", 3, 0)):
        rows += [(len(rows) + i, " ".join(["w"] * rng.randint(0, longest)), source, "x", 0) for i in range(docs)]
    rows += [(5000, None, "a", "x", 0), (5001, "", "only empty", "x", 0)]
    frame = spark.createDataFrame(rows, SCHEMA)
    check(rows, mix_sources(frame))
    again = mix_sources(frame.repartition(3)).select("doc_id", "taken", "slots")
    assert sorted(again.collect()) == sorted(mix_sources(frame).select("doc_id", "taken", "slots").collect())


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, "a b c", "s", "x", 0)] * 3 + [(2, "a", "t", "x", 0)]
    check(rows, mix_sources(spark.createDataFrame(rows, SCHEMA)))
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
    blank = mix_sources(spark.createDataFrame([(1, None, None, "x", 0)], SCHEMA)).collect()
    assert [(r.size, r.target, r.taken) for r in blank] == [(0, 0.0, 0)]


def test_mixed_documents_hold_the_taken_words(spark):
    rows = [(i, " ".join(f" {i}w{k}\n" for k in range(5 + i)), "ab"[i % 2], "x", 0) for i in range(30)]
    frame = spark.createDataFrame(rows, SCHEMA)
    mix = mix_sources(frame, weights=(1, 9))
    mixed = mixed_documents(frame, mix)
    assert mixed.columns == frame.columns
    words = defaultdict(int)
    for r in mixed.collect():
        assert rows[r.doc_id][1].startswith(r.text)
        words[r.doc_id] += len(r.text.split())
    assert words == {r.doc_id: r.taken for r in mix.collect() if r.taken}


def test_rows_with_one_id_give_their_own_words(spark):
    rows = [(i % 4, " ".join(f"{i}w{k}" for k in range(1 + i % 5)), "ab"[i % 2], "x", 0) for i in range(24)]
    frame = spark.createDataFrame(rows, SCHEMA)
    mix = mix_sources(frame, weights=(1, 2))
    wanted, got = defaultdict(int), defaultdict(int)
    for r in mix.collect():
        wanted[r.doc_id, r.source] += r.taken
    for r in mixed_documents(frame, mix).collect():
        got[r.doc_id, r.source] += len(r.text.split())
    assert got == {k: n for k, n in wanted.items() if n}


def test_sources_smaller_than_a_slot_reach_their_targets(spark):
    large = spark.range(400).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), 10_000).alias("text"), F.lit("large").alias("source"))
    small = spark.range(1000, 1020).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.concat(F.lit("s"), "id").alias("source"))
    got = mix_sources(large.unionByName(small)).collect()
    taken, target = defaultdict(int), {r.source: r.target for r in got}
    for r in got:
        taken[r.source] += r.taken
        assert len(r.slots) == -(-r.taken // r.size)
    assert len(taken) == 21
    assert all(abs(taken[s] - target[s]) <= 1 and taken[s] > 0 for s in taken)


def test_stretches_of_the_mix_have_sources_near_their_weights(spark, tmp_path):
    rows = [(i, f"{i} " * (20 + i % 30), "abbbbbbccc"[i % 10], "x", 0) for i in range(6000)]
    frame = spark.createDataFrame(rows, SCHEMA)
    mix = mix_sources(frame)
    plan = mix.collect()
    share = {r.source: r.target / sum(d.size for d in plan) for r in plan}
    mixed_documents(frame, mix).write.parquet(str(tmp_path / "mix"))
    read = [r for f in sorted((tmp_path / "mix").glob("part-*")) for r in spark.read.parquet(str(f)).collect()]
    sizes = [(r.source, len(r.text.split())) for r in read]
    for at in range(0, len(sizes) - 600, 300):
        stretch = sizes[at : at + 600]
        for source, weight in share.items():
            assert abs(sum(n for s, n in stretch if s == source) / sum(n for _, n in stretch) - weight) < 0.03
