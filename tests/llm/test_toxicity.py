"""Toxicity scores on invented labels, and the folded weights against kernel sums."""

import random
from itertools import combinations

import numpy as np
import pytest

from tavola.llm.toxicity import DECAY, HASH_BITS, SPAN, features, folded, sentence_scores, toxicity_scores


def kernel(a, b):
    """Common subsequences of four letters, counted one by one."""
    def all_of(s):
        n = {}
        for i in combinations(range(len(s)), 4):
            if i[3] - i[0] < SPAN:
                key = tuple(s[k] for k in i)
                n[key] = n.get(key, 0) + DECAY ** (i[3] - i[0] - 3)
        return n
    x, y = all_of(a), all_of(b)
    return sum(v * y.get(k, 0) for k, v in x.items())


def test_table_lookups_equal_the_kernel():
    weights = np.zeros(1 << HASH_BITS, dtype=np.float32)
    hashes, values = features(np.frombuffer(b"blockhead", np.uint8))
    weights[hashes] = values
    text = b"You blo-ckhead! A blxockhead is here.\nNothing"
    _, sums = sentence_scores(folded(text), weights)
    want = [kernel(s, b"blockhead") for s in ("you blockhead\n".encode(), b" a blxockhead is here\n", b"\n"[:0], b"nothing\n")]
    assert sums[0] == pytest.approx(want[0]) and max(sums[1:]) == pytest.approx(want[1])


def test_letters_set_apart_still_count():
    weights = np.zeros(1 << HASH_BITS, dtype=np.float32)
    hashes, values = features(np.frombuffer(b"zorgb", np.uint8))  # an insult made up for this test
    weights[hashes] = values
    for text in (b"z o r g b", b"zoxrxgb", b"z.o.r.g.b", b"z!o?rgb"):
        assert sentence_scores(folded(text), weights)[1].max() > 0, text
    assert len(sentence_scores(folded(b"One. Two! Three?\nFour"), weights)[0]) >= 4


def test_held_out_texts(spark, documents, prose):
    rng = random.Random(4)
    bad = ["zorgblat", "quiffnark"]  # insults made up for this test

    def text(i, toxic):
        words = [*(rng.choice(["lama", "tiro", "vensa", "porum", "delka", "suntra"]) for _ in range(40))]
        if toxic:
            word, at = rng.choice(bad), rng.randrange(2, 6)
            words[rng.randrange(40)] = word if i % 2 else word[:at] + "x" + word[at:]
        return " ".join(words) + "."

    train = spark.createDataFrame([(text(i, i % 3 == 0), int(i % 3 == 0)) for i in range(300)] + [(None, 1), ("x", None)],
                                  "text string, toxic int")
    rows = [(i, text(i, i < 50)) for i in range(150)] + [(200, None), (201, ""), (202, "lama " * 30_000)]
    got = {r.doc_id: r.score for r in toxicity_scores(documents(rows), train).collect()}
    assert all(0 <= s <= 1 for s in got.values()) and len(got) == len(rows)
    assert sum(got[i] >= 0.7 for i in range(50)) >= 45
    assert sum(s >= 0.7 for i, s in got.items() if i >= 50) <= 3
    alone = toxicity_scores(documents(rows[:2]), train.where("toxic = 0")).collect()
    assert len(alone) == 2 and all(r.score < 0.5 for r in alone)
    assert toxicity_scores(documents([]), train).collect() == []
