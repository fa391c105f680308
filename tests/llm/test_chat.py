"""Round trips of formatted conversations. All turns here are made up."""

from __future__ import annotations

import hashlib
import random

from pedalstat.llm.chat import LEARNED_ROLE, conversation_digests, format_chats

SCHEMA = "conv_id long, turn long, role string, text string, formatted string, merged int"
PARTS = ["<|", "|>", "<", "|", "\\", "\\\\", "<|end|>", "<|more|>", "<|text|>", "<|turn|>", "</s>", "[INST]", "é😀", "\n", "$1", "a", ""]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_and_learned_text_are_read_back(spark):
    rng = random.Random(6)
    rows = []
    for conv in range(120):
        for turn in range(rng.randint(1, 7)):
            text = "".join(rng.choices(PARTS, k=rng.randint(0, 6)))
            role = rng.choice(["user", "assistant", "assistant", "system", "<|end|>", "", None])
            rows.append((conv, turn, role, rng.choice([text, text, text, None]), "clash", 1))
    expected: dict = {}
    for conv, _, role, text, *_ in rows:
        expected.setdefault(conv, []).append((role or "", text or ""))
    rng.shuffle(rows)
    chats = format_chats(spark.createDataFrame(rows, SCHEMA))
    formatted = {r.conv_id: r for r in chats.collect()}
    got = {r.conv_id: r for r in conversation_digests(chats).collect()}
    assert got.keys() == expected.keys()
    for conv, turns in expected.items():
        r, learned = got[conv], "".join(t for role, t in turns if role == LEARNED_ROLE)
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), digest(learned))
        text = formatted[conv].formatted
        assert r.formatted_chars == len(text)
        assert text == "".join(s.text for s in formatted[conv].segments)
        merged = 1 + sum(a[0] != b[0] for a, b in zip(turns, turns[1:]))
        assert text.count("<|turn|>") == text.count("<|end|>") == merged
        assert "</s>" not in text
        assert "[INST]" not in text


def test_ties_repeats_and_empty_table(spark):
    rows = [(1, 0, "user", "b", "", 0), (1, 0, "user", "a", "", 0), (1, 0, "user", "a", "", 0), (1, None, "user", "c", "", 0)]
    (chat,) = format_chats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert chat.formatted == "<|turn|>user<|text|>c<|more|>a<|more|>a<|more|>b<|end|>"
    assert format_chats(spark.createDataFrame([], SCHEMA)).collect() == []
