"""Near-duplicate groups against a direct comparison of all fingerprints."""

from __future__ import annotations

import random

import pytest
import xxhash

from pedalstat.llm.components import connected_components
from pedalstat.llm.simhash import close_fingerprints, near_duplicates

SCHEMA = "doc_id long, text string, fingerprint string"


def plain_simhash(text: str | None, size: int = 3) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    n = min(size, len(words))
    shingles = [b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(ids: list[int], linked) -> dict[int, int]:
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if label[a] < label[b] and linked(a, b):
                    label[b], changed = label[a], True
    return label


def test_groups_match_comparing_all(spark):
    # Made-up word strings; some rows are light edits of others.
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    texts: list[str | None] = [None, "", " \t\n", "One", "one", "Éa É", "éa É", "a b", "a  b\n"]
    for _ in range(12):
        words = rng.choices(vocabulary, k=400)
        texts.append(" ".join(words))
        for _ in range(3):
            words[rng.randrange(400)] = "edit"
            texts.append(" ".join(words))
    rows = [(i * 3, t, "clash") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    got = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = {i: plain_simhash(t) for i, t, _ in rows}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == expected
    assert all(len(r.fingerprint) == 16 for r in got.values())
    label = groups(sorted(expected), lambda a, b: (expected[a] ^ expected[b]).bit_count() <= 2)
    assert {i: r.component_id for i, r in got.items()} == label


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_no_close_pair_is_missed(spark, bits):
    rng = random.Random(bits)
    values = {0, 1, 3, (1 << 64) - 1}
    for _ in range(60):
        base = rng.getrandbits(64)
        values.add(base)
        for _ in range(6):
            flips = rng.sample(range(64), rng.randint(1, 4))
            values.add(base ^ sum(1 << f for f in flips))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), bits)
    mask = (1 << 64) - 1
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= bits}
    rows = [(r.a, r.b) for r in found.collect()]
    assert set(rows) == expected
    assert len(rows) == len(expected)


def test_repeated_rows_and_empty_table(spark):
    repeated = spark.createDataFrame([(4, "a b c", ""), (4, "a b c", "")], SCHEMA)
    assert [r.component_id for r in near_duplicates(repeated).collect()] == [4, 4]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(90, 80), (80, 90), (7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 1 for i in range(2, 41)} | {90: 80}
