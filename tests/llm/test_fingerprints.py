"""SimHash groups against a comparison of all fingerprints."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tavola.llm import fingerprints
from tavola.llm.fingerprints import chain_masks, fingerprint_groups, fingerprint_links


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(values):
    """For each key, the smallest key that chains of close values reach."""
    label = {k: k for k in values}
    links = [(a, b) for a, b in combinations(values, 2) if (values[a] ^ values[b]).bit_count() <= 3]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_groups_equal_those_of_all_pairs(spark, documents, prose):
    rng = random.Random(8)
    rows, text = [], prose(1, 400).split()
    for i in range(80):  # a chain of copies, each of which changes some words of the last
        rows.append((i * 7 % 83, " ".join(text)))
        text = list(text)
        for _ in range(rng.randrange(4)):
            text[rng.randrange(len(text))] = f"new{i}"
    rows += [(100 + i, prose(i, 50)) for i in range(40)]
    rows += [(200, None), (201, ""), (202, " \n"), (203, "One"), (204, "one"), (205, "one\ttwo"), (206, "É x y z"),
             (207, prose(5, 30_000)), (208, prose(5, 30_000) + " end"), (209, "a a a a a a a")]
    want = {i: plain_fingerprint(t) for i, t in rows}
    groups = smallest_reachable(want)
    assert len(set(groups.values())) < len(rows) - 20
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in fingerprint_groups(documents(rows)).collect()}
    assert got == {i: (f"{want[i]:016x}", groups[i]) for i in want}


def test_a_chain_within_budget_starts_somewhere():
    rng = random.Random(1)
    for _ in range(3000):
        different = np.uint64(sum(1 << b for b in rng.sample(range(64), rng.randrange(4))))
        assert any(all(np.bitwise_count(different & mask) <= most for mask, most in chain_masks(start))
                   for start in range(4))


@pytest.mark.parametrize("block", [7, 2048])
def test_crowded_keys_are_compared_in_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(fingerprints, "BLOCK", block)
    rng = random.Random(2)
    values = {0x1234567890ABCDEF ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(9))) for _ in range(150)}
    signed = {v - 2**64 if v >> 63 else v: v for v in values}
    links = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "bits bigint")).collect()
    assert all((signed[r.a] ^ signed[r.b]).bit_count() <= 3 for r in links)
    label, want = {v: v for v in signed}, smallest_reachable(signed)
    for _ in signed:
        for r in links:
            label[r.a] = label[r.b] = min(label[r.a], label[r.b])
    assert label == want


def test_odd_tables(spark, documents):
    df = documents([(None, "a b c"), (2, "a b c"), (1, "a b c"), (1, "x y z"), (1, "x y z"), (5, "x y z")])
    df = df.selectExpr("*", "0 as bits", "'x' as fingerprint", "9 as component_id")
    assert sorted((r.doc_id or 0, r.component_id) for r in fingerprint_groups(df).collect()) == [
        (0, None), (1, 1), (1, 1), (1, 1), (2, 1), (5, 1)]
    assert fingerprint_groups(documents([])).collect() == []
