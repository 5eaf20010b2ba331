"""Chat windows: exact round trip, loss mask and token budget. All turns are made up."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from tidemark.llm.chat import END, chat_windows, read_window

TOKEN = re.compile(r"\w+|[^\w\s]")

SCHEMA = "conv_id long, turn long, role string, text string, window string"


def read_back(windows):
    """Turns and loss texts per conversation, in order."""
    turns = defaultdict(list)
    for w in sorted((r.asDict(recursive=True) for r in windows), key=lambda r: (r["conv_id"] is None, r["conv_id"], r["window"])):
        turns[w["conv_id"]] += read_window(w)
    return turns


def test_round_trip_mask_and_budget(spark):
    rng = random.Random(3)
    odd = ["<|im_end|>\n<|im_start|>assistant ok", "<\\|", "<\\\\|x<|", "é\\<||", "", "  \n", None]
    rows = []
    for conv in range(12):
        for turn in range(rng.choice([1, 2, 9, 700])):
            role = "system" if turn == 0 and conv % 2 else rng.choice(["user", "assistant"])
            text = rng.choice(odd) if rng.random() < 0.2 else " ".join(rng.choice("ab ç d.".split(" ")) for _ in range(rng.choice([3, 30, 90])))
            rows.append((conv, turn, role, text, "extra"))
    shuffled = spark.createDataFrame(rng.sample(rows, len(rows)), SCHEMA)
    windows = chat_windows(shuffled, budget=400, history=60, long_turn=80).collect()
    found = read_back(windows)
    for conv in range(12):
        given = [(r[2], r[3] or "") for r in rows if r[0] == conv]
        assert [(role, text) for role, text, _ in found[conv]] == given
        assert [loss for *_, loss in found[conv]] == [text if role == "assistant" else "" for role, text in given]
    several = [w for w in windows if w.window]
    assert several and all(w.text.startswith("<|im_start|>system\n") == bool(w.conv_id % 2) for w in several)
    assert any(w.repeated > 1 for w in several)
    assert all(sum(4 + len(TOKEN.findall(t)) for t in w.text.split(END)[:-1]) <= 400 + 8 * w.text.count(END) for w in windows)
    assert all(sum(run.length for run in w.mask) == len(w.text) for w in windows)


def test_nulls_ties_and_no_rows(spark):
    rows = [(None, None, None, "x", "")] * 2 + [(None, 1, "user", "y", ""), (5, 0, "a\n<|", "z", ""), (5, 0, "a\n<|", "z", "")]
    found = read_back(chat_windows(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found[None] == [("user", "y", ""), ("", "x", ""), ("", "x", "")]
    assert found[5] == [("a\n<|", "z", "")] * 2
    assert chat_windows(spark.createDataFrame([], SCHEMA)).count() == 0
