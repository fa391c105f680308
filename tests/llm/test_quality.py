"""Text counts against plain Python, and limits that follow the group."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from pedalstat.llm.quality import judge_quality

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, limits int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = defaultdict(list)
    for i in range(len(words) - 7):
        windows[tuple(words[i : i + 8])].append(i)
    repeated = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def rows_of(frame) -> dict:
    return {r.doc_id: r for r in frame.collect()}


def test_counts_match_plain_python(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "one", "a b c\x0bd\x85e", "😀 # 𝔘 <b>|&", "x\n\nx\nx \nx", "a " * 7, "a " * 8, "a " * 9]
    for size in (20, 60, 200):
        for letters in ("ab", "abcdefghijkl"):
            texts.append("".join(rng.choice(letters) + rng.choice([" ", " ", "\n", "  "]) for _ in range(size)))
    passage = " ".join(rng.choices("abcdefgh", k=12))
    texts += [f"{passage} mid {passage}", f"{passage} {passage} end {passage}"]
    # Made-up texts; the last two columns clash with names used inside.
    rows = [(i, t, None if i % 3 else "en", None if i % 2 else "s", "clash", 1) for i, t in enumerate(texts)]
    got = rows_of(judge_quality(spark.createDataFrame(rows, SCHEMA)))
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        r, expected = got[i], plain_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, text
        assert r.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (r.base_failed and r.kept)


def test_limits_follow_the_group(spark):
    rng = random.Random(4)
    vocabulary = [f"{a}{b}{c}" for a in "kmrst" for b in "aeiou" for c in "lnp"]

    def text(symbols: int) -> str:
        words = rng.choices(vocabulary, k=80)
        return " ".join(w + "%" * (i < symbols) for i, w in enumerate(words))

    # One source writes many symbols, the other hardly any.
    rows = [(i, text(40 + i % 5), "en", "prices", "", 0) for i in range(250)]
    rows += [(1000 + i, text(i % 3), "en", "prose", "", 0) for i in range(250)]
    rows += [(5000, text(42), "en", "prose", "", 0), (5001, text(2), "en", "new", "", 0)]
    rows += [(5002, None, None, None, "", 0), (5002, None, None, None, "", 0)]
    frame = judge_quality(spark.createDataFrame(rows, SCHEMA))
    assert frame.count() == len(rows)
    kept = {i: r.kept for i, r in rows_of(frame).items()}
    assert {i for i, k in kept.items() if not k} == {5000, 5002}


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], SCHEMA)).collect() == []
