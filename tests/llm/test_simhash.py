"""SimHash groups against a plain pairwise search."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tidemark.llm.simhash import GrayIndex, fingerprint, gray_rank, join_sets, simhash_groups


def plain_groups(codes: list[int], max_bits: int) -> list[int]:
    """Smallest index reachable over links of at most ``max_bits`` differing bits."""
    labels = list(range(len(codes)))
    for i in range(len(codes)):
        for j in range(i):
            if (codes[i] ^ codes[j]).bit_count() <= max_bits:
                old, new = max(labels[i], labels[j]), min(labels[i], labels[j])
                labels = [new if x == old else x for x in labels]
    return labels


@pytest.mark.parametrize("max_bits", [0, 3, 6])
def test_gray_index_finds_every_link(max_bits):
    rng = random.Random(max_bits)
    centres = [rng.getrandbits(64) for _ in range(20)]
    codes = np.unique(np.array([rng.choice(centres) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(600)], np.uint64))
    codes = codes[np.argsort(gray_rank(codes))]
    labels = np.arange(len(codes))
    for a, b in GrayIndex(codes).links(np.full(len(codes), len(codes)), max_bits):
        labels = join_sets(labels, a, b)
    assert labels.tolist() == plain_groups([int(c) for c in codes], max_bits)


def test_fingerprint_of_odd_texts():
    assert fingerprint(None) == fingerprint(b"") == fingerprint(b" \n\t") == 0
    assert fingerprint(b"One two") == fingerprint(b"one  TWO\n") != 0
    assert fingerprint("É".encode()) != fingerprint("é".encode())


def test_groups_match_a_pairwise_search(spark, documents):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    originals = [[rng.choice(words) for _ in range(rng.choice([1, 3, 40, 300]))] for _ in range(40)]
    texts = [None, "", " "]
    for _ in range(160):
        copy = list(rng.choice(originals))
        if len(copy) > 40:
            copy[rng.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    rows = [(1000 - 3 * i, t) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in simhash_groups(documents(rows)).collect()}
    rows.sort()
    codes = [fingerprint(t.encode() if t else None) for _, t in rows]
    assert [found[i].fingerprint for i, _ in rows] == [f"{c:016x}" for c in codes]
    assert [found[i].component_id for i, _ in rows] == [rows[g][0] for g in plain_groups(codes, 3)]


def test_groups_of_null_and_repeated_keys_and_of_no_rows(spark, documents):
    groups = simhash_groups(documents([(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (None, "x")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in groups) == [(0, 0), (0, 4), (4, 4), (4, 4)]
    assert simhash_groups(documents([])).count() == 0
