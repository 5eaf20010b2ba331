"""Personal data in odd texts, and loosely written data learned from exact ones. All invented."""

from __future__ import annotations

import random

from tidemark.llm.personal_data import find_personal_data, first_of_overlapping, span_list


def spans(found, column):
    return {r.doc_id: r.listed for r in found.select("doc_id", span_list(found[column]).alias("listed")).collect()}


def test_exact_spans(documents):
    texts = {
        1: "é a.b@c.de_x@y.zz, 1.2.3.4.5 999.1.1.1",
        2: "+49 (30) 1234567, 4111 1111 1111 1111",
        3: None,
        4: "",
        5: "4111-1111-1111-1112 +1 2",
        6: "9" * 200_000 + " " + "a" * 200_000 + " " + "+1" + " " * 100_000,
        7: "10.0.0.1 " * 3000,
    }
    found = spans(find_personal_data(documents(texts.items())), "exact")
    assert found[1] == "email:2:10,email:10:17,ip:19:26"
    assert found[2] == "phone:0:16,card:18:37"
    assert found[3] == found[4] == found[5] == found[6] == ""
    assert found[7].split(",")[-1] == f"ip:{9 * 2999}:{9 * 2999 + 8}"


def test_repeated_rows_stay_separate(documents):
    assert find_personal_data(documents([(1, "a@b.cd"), (1, "a@b.cd"), (None, "x")])).count() == 3
    assert find_personal_data(documents([])).count() == 0


def test_loosely_written_data_is_added(documents):
    """Of 200 planted loose spans nine in ten are found, and no harmless number is taken for one."""
    rng = random.Random(6)
    number = lambda: f"{rng.randint(200, 999)} {rng.randint(200, 999)} {rng.randint(1000, 9999)}"
    name = lambda: "".join(rng.choices("abcdefgh", k=6))
    rows = [(i, f"please call +1 {number()} today") for i in range(300)]
    rows += [(i, f"mail me: {name()}@{name()}.org") for i in range(300, 600)]
    rows += [(1000 + i, f"room {rng.randint(10, 99)} {rng.randint(10, 99)} is free") for i in range(300)]
    rows += [(2000 + i, f"mail me: {name()} (at) {name()} (dot) org") for i in range(100)]
    rows += [(3000 + i, f"please call {number()} today") for i in range(100)]
    rows += [(5001, "clean words only")]
    result = find_personal_data(documents(rows))
    exact, every = spans(result, "exact"), spans(result, "spans")
    assert all(exact[i] and exact[i] in every[i] for i in range(600))
    assert not any(every[1000 + i] for i in range(300)) and every[5001] == ""
    for first, kind in ((2000, "email"), (3000, "phone")):
        assert sum(every[first + i].startswith(kind) for i in range(100)) >= 90


def test_only_kept_candidates_push_others_out(spark):
    spans = [(1, 0, 5, "card", True), (1, 3, 9, "phone", False), (1, 8, 12, "card", False), (1, 20, 22, "ip", True), (2, 0, 4, "ip", True)]
    chosen = spark.createDataFrame(spans, "_row long, start int, end int, kind string, _apart boolean")
    assert sorted((r._row, r.start) for r in first_of_overlapping(chosen).collect()) == [(1, 0), (1, 8), (1, 20), (2, 0)]
