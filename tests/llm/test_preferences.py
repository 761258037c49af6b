"""Preference formatting over made-up chat turns."""

import random

from ledgerline.llm.preferences import preference_pairs, preference_turns

SCHEMA = "pair_id long, chosen boolean, turn long, role string, text string, content string"


def test_common_start_comes_once(spark):
    # made-up turns
    start = [(0, "user", "Hi"), (1, "assistant", "Hello"), (2, "user", None)]
    rows = [(1, c, *t) for c in (True, False) for t in start]
    rows += [(1, True, 3, "assistant", "good"), (1, False, 3, "assistant", "bad"), (1, False, 4, "user", "what?")]
    rows += [(2, c, 0, "user", "same") for c in (True, False)] + [(None, True, None, None, None), (3, None, 0, "user", "x"), (4, True, 0, "user", "a"), (4, True, 0, "user", "a")]
    got = preference_turns(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()
    by = {}
    for r in sorted(got, key=lambda r: r.position):
        by.setdefault((r.pair_id, r.part), []).append((r.role, r.trained))
    assert by == {
        (1, "prompt"): [("user", False), ("assistant", False), ("user", False)], (1, "chosen"): [("assistant", True)], (1, "rejected"): [("assistant", True), ("user", False)],
        (2, "prompt"): [("user", False)], (None, "chosen"): [("", False)], (4, "chosen"): [("user", False)] * 2,
    }
    assert "<|im_start|>assistant\ngood<|im_end|>\n" in {r.content for r in got}


def test_empty_table(spark):
    assert preference_turns(spark.createDataFrame([], SCHEMA)).count() == 0
    assert preference_pairs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pairs_equal_plain_python(spark):
    rng = random.Random(7)
    # made-up turns
    talk = lambda n: [(rng.choice(["user", "assistant"]), rng.choice(["yes", "no é", "", "so\n"])) for _ in range(n)]
    pairs = {}
    for pair in range(60):
        start = talk(rng.randint(0, 4))
        pairs[pair] = (start + talk(rng.randint(0, 12)), start + talk(rng.randint(0, 3)))
    rows = [(pair, chosen, i, role, text, "x") for pair, both in pairs.items() for chosen, turns in zip((True, False), both) for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    chatml = lambda turns: "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)
    got = {r.pair_id: r for r in preference_pairs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got.keys() == {r[0] for r in rows}
    for pair, r in got.items():
        both = pairs[pair]
        common = next((i for i, (a, b) in enumerate(zip(*both)) if a != b), min(map(len, both)))
        assert r.prompt == chatml(both[0][:common])
        for turns, text, spans in zip(both, (r.chosen, r.rejected), (r.chosen_trained, r.rejected_trained), strict=True):
            assert text == chatml(turns[common:])
            assert [text[s.start : s.start + s.length] for s in spans] == [f"{t}<|im_end|>" for role, t in turns[common:] if role == "assistant"]
