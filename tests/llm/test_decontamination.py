"""Benchmark items found in documents, against a comparison of every item with every document."""

import random

from tavola.llm import decontamination
from tavola.llm.decontamination import contaminated


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_equals_all_comparisons(spark, documents, prose, monkeypatch):
    rng = random.Random(2)
    items = [(i, prose(100 + i, rng.randrange(5, 90))) for i in range(60)]
    rows = [(0, None), (1, ""), (2, "a b"), (3, items[0][1]), (4, items[1][1].upper())]
    for d in range(5, 90):
        words = prose(1000 + d, rng.choice([10, 200, 3000])).split()
        item = rng.choice(items)[1].split()
        for _ in range(rng.randrange(3)):
            item[rng.randrange(len(item))] = "changed"
        at = rng.randrange(len(words))
        rows.append((d, " ".join(words[:at] + item * (d % 3 > 0) + words[at:])))
    want = {(d, i) for d, t in rows for i, b in items if len(shingles(b) & shingles(t)) >= 0.75 * len(shingles(b))}
    bench = spark.createDataFrame([*items, (99, None), (98, " "), (None, "a b c d e")], "item_id bigint, text string")
    docs = documents(rows).selectExpr("*", "1 as item_id")
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, bench).collect()} == want
    monkeypatch.setattr(decontamination, "ITEM_BLOCK", 25)
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, bench).collect()} == want
    assert contaminated(docs, bench.where("false")).collect() == []
    assert contaminated(docs.where("false"), bench).collect() == []


def test_short_items_equal_a_search_for_their_words(spark, documents, prose):
    rng = random.Random(4)
    items = [(i, prose(i, 1 + i % 12, vocabulary=300)) for i in range(120)]
    rows = [(0, None), (1, "w1"), (2, "W1 w2")]
    for d in range(3, 60):
        words = prose(500 + d, rng.choice([3, 40, 900]), vocabulary=300).split()
        at = rng.randrange(len(words))
        rows.append((d, " ".join(words[:at] + rng.choice(items)[1].split() + words[at:])))

    def runs(text, width):
        words = (text or "").lower().split()
        return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}

    want = set()
    for i, item in items:
        width = min(5, len(item.split()))
        own = runs(item, width)
        want |= {(d, i) for d, text in rows if len(own & runs(text, width)) >= 0.75 * len(own)}
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated(documents(rows), bench).collect()} == want
    long = {(d, i) for d, i in want if i % 12 >= 4}
    assert {(r.doc_id, r.item_id) for r in contaminated(documents(rows), bench, min_words=5).collect()} == long
