"""Shared passages planted in random texts, and chains against plain search. All texts are made up."""

from __future__ import annotations

import random

import numpy as np

from pedalstat.llm.passages import REACH, aligned, chains, run_hashes, seeds, shared_passages, without_passages

SCHEMA = "doc_id long, text string, start string, spans int"


def test_best_chain_matches_trying_all_predecessors():
    rng = random.Random(3)
    for _ in range(60):
        matches = sorted({(rng.randrange(60), rng.randrange(60)) for _ in range(rng.randint(2, 14))})
        later, earlier = (np.array(x) for x in zip(*matches, strict=True))
        best: list[float] = []
        for i, (a, b) in enumerate(matches):
            before = [best[j] - (a - c + b - d) / 2 for j, (c, d) in enumerate(matches[:i]) if c < a and d < b]
            best.append(REACH + 1 + max([0, *before]))
        if max(best) > REACH + 1:
            found = chains(later, earlier)[0]
            steps = zip(found, found[1:])
            score = sum(-(later[j] - later[i] + earlier[j] - earlier[i]) / 2 for i, j in steps)
            assert score + len(found) * (REACH + 1) == max(best)


def test_planted_passages_are_found_and_cut(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)]

    def text(n: int) -> list[str]:
        return rng.choices(vocabulary, k=n)

    passage, other = text(70), text(120)
    edited = [*other]
    edited[30], edited[80:81] = "changed", ["two", "more"]
    bodies = {i: text(rng.choice([30, 200, 500])) for i in range(60)}
    planted = {3: passage, 9: [w.upper() for w in passage], 20: passage, 31: other, 44: edited, 50: passage[:40], 51: passage[:40]}
    rows = []
    for i, body in bodies.items():
        at = len(body) // 2
        rows.append((i, "\n ".join([" ".join(body[:at]), " ".join(planted.get(i, [])), " ".join(body[at:])]), "x", 1))
    rows += [(100, None, "x", 1), (101, "", "x", 1), (102, "a " * 900, "x", 1), (103, rows[5][1], "x", 1), (103, rows[5][1], "x", 1)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = shared_passages(frame)
    got = {(r.doc_id, r.other_id): r for r in found.collect()}
    assert {9, 20, 44, 103} == {d for d, _ in got} | ({103} if len(bodies[5]) < 50 else set())
    for pair, size in (((9, 3), 70), ((20, 3), 70), ((44, 31), 121)):
        r, half = got[pair], len(bodies[pair[0]]) // 2
        assert abs(r.start - half) <= 1
        assert abs(r.end - half - size) <= 1
        assert 0.8 <= r.similarity <= 1
    left = {r.doc_id: r.text for r in without_passages(frame, found).collect()}
    assert left.keys() == {i for i, *_ in rows} - {d for d, _ in got if d == 103}
    assert abs(len(left[9].split()) - len(bodies[9])) <= 2
    assert all(left[i] == t for i, t, *_ in rows if i in left and i not in (9, 20, 44))


def test_one_passage_in_all_documents(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(i, f"{i} before {passage} after {i}", "x", 1) for i in range(300)]
    found = shared_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id for r in found} == set(range(1, 300))
    assert len(found) <= 600
    assert shared_passages(spark.createDataFrame([], SCHEMA)).collect() == []


def test_passages_made_of_frequent_sentences(spark):
    one, two = (" ".join(f"{s}{i}" for i in range(45)) for s in "st")
    held = {1: one, 2: two, 3: f"{one} {two}", 4: f"{one} {two}", 5: one, 6: two}
    rows = [(i, " ".join([*(f"a{i}x{k}" for k in range(30)), t, *(f"b{i}x{k}" for k in range(30))]), "x", 1) for i, t in held.items()]
    found = shared_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.doc_id, r.start, r.end, r.other_id) for r in found] == [(4, 30, 120, 3)]


def test_alignment_goes_past_changed_words():
    rng = random.Random(6)
    for size in range(50, 61):
        for change in (1, 2, 5, 12, size // 2, size - 13, size - 6, size - 3, size - 2):
            for new, dropped in ((["new"], 1), ([], 1), (["new"], 0)):
                passage = [f"p{i}" for i in range(size + (not new))]
                edited = passage[:change] + new + passage[change + dropped :]
                around = [[f"{side}{rng.random()}" for _ in range(40)] for side in "abcd"]
                later, earlier = around[0] + edited + around[1], around[2][:25] + passage + around[3]
                # Two seeds, both in the longer part.
                at = [change + 2, change + 6] if change < size // 2 else [change - 12, change - 6]
                shift = len(new) - dropped if change < size // 2 else 0
                found = aligned(later, earlier, [(40 + i + shift, 25 + i) for i in at])
                assert [f[:4] for f in found] == [(40, 40 + len(edited), 25, 25 + len(passage))]


def test_good_part_of_a_poor_stretch():
    passage = [f"p{i}" for i in range(60)]
    poor = [f"q{i}" for i in range(60)]
    changed = ["new" if i % 6 == 0 else w for i, w in enumerate(poor)]
    assert [f[:2] for f in aligned(passage + changed, passage + poor, [(3, 3), (40, 40)])][0][0] == 0
    # An insertion in the earlier text parts two passages.
    both = aligned(passage + poor, passage + ["x"] * 300 + poor, [(3, 3), (70, 370)])
    assert [f[:4] for f in both] == [(0, 60, 0, 60), (60, 120, 360, 420)]


def test_edited_passages_have_two_seeds_in_common():
    rng = random.Random(1)
    for _ in range(3000):
        passage = [str(rng.random()) for _ in range(rng.randint(50, 55))]
        edited = [*passage]
        edited[rng.randrange(1, len(passage) - 1)] = "new"
        one, two = (
            " ".join([*(str(rng.random()) for _ in range(40)), *t, *(str(rng.random()) for _ in range(40))]).encode()
            for t in (passage, edited)
        )
        assert len(np.intersect1d(seeds(one)[0], seeds(two)[0])) >= 2


def test_first_holder_of_a_run_shares_too_little(spark):
    # The first document with the sentence has only 45 of the 60 words that two later ones share.
    words = [f"s{i}" for i in range(60)]
    held = {1: words[:45], 2: words[15:], 3: words, 4: words, 5: words[:45], 6: words[15:], 7: words[:45], 8: words[15:]}
    rows = [(i, " ".join([*(f"a{i}x{k}" for k in range(30)), *t, *(f"b{i}x{k}" for k in range(30))]), "x", 1) for i, t in held.items()]
    found = shared_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.doc_id, r.start, r.end, r.other_id) for r in found} == {(4, 30, 90, 3)}


def test_equal_passages_of_common_parts_are_all_found(spark):
    """Every stretch of 50 words that an earlier document holds lies in a passage."""
    rng = random.Random(8)
    sentences = [[f"s{n}w{i}" for i in range(rng.randint(8, 48))] for n in range(12)]
    texts = {i: [w for _ in range(rng.randint(2, 9)) for w in rng.choice(sentences)] for i in range(80)}
    found = shared_passages(spark.createDataFrame([(i, " ".join(t), "x", 1) for i, t in texts.items()], SCHEMA)).collect()
    spans = {i: [(r.start, r.end) for r in found if r.doc_id == i] for i in texts}
    seen, missed, shared = set(), 0, 0
    for i, text in texts.items():
        runs = [tuple(text[k : k + 50]) for k in range(len(text) - 49)]
        for k, run in enumerate(runs):
            shared += run in seen
            missed += run in seen and not any(a <= k and k + 50 <= b for a, b in spans[i])
        seen.update(runs)
    assert shared > 300
    assert missed == 0


def edited_common_passages() -> tuple[list[tuple], set[tuple[int, int]]]:
    """Made-up texts: pairs share two sentences around a changed word; others hold one of these each."""
    rng = random.Random(9)
    sentences = [[f"s{n}w{i}" for i in range(rng.randint(26, 34))] for n in range(30)]
    held = {i: s for i, s in enumerate(sentences)} | {1000 + i: s for i, s in enumerate(sentences)}
    pairs = set()
    for n in range(60):
        one, two = rng.sample(sentences, 2)
        held[100 + 2 * n], held[101 + 2 * n] = [*one, f"x{n}", *two], [*one, f"y{n}", *two]
        pairs.add((101 + 2 * n, 100 + 2 * n))
    return [(i, " ".join([*(f"a{i}x{k}" for k in range(30)), *t, *(f"b{i}x{k}" for k in range(30))]), "x", 1) for i, t in held.items()], pairs


def test_edited_passages_of_common_parts_are_found(spark):
    rows, pairs = edited_common_passages()
    found = shared_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    whole = {r.doc_id for r in found if r.start <= 31 and r.end - r.start >= 52}
    assert {later for later, _ in pairs} <= whole
    assert all(r.similarity >= 0.8 for r in found)


def test_run_hashes_tell_runs_apart():
    found = [b"a", b"b", b"c", b"a", b"b", b"c", b"b", b"a"]
    for size in (1, 2, 3, 8):
        runs = [tuple(found[i : i + size]) for i in range(len(found) - size + 1)]
        hashes = run_hashes(found, size).tolist()
        assert len(hashes) == len(runs)
        assert all((a == b) == (x == y) for a, x in zip(runs, hashes) for b, y in zip(runs, hashes))
    assert len(run_hashes(found, 9)) == 0
