"""Class-model scores: base scores against plain Python, and the model against them on held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tavola.llm import class_model
from tavola.llm.class_model import class_scores, exchange
from tavola.llm.words import words_of


def sentences(seed, count):
    """Invented texts in which two groups of words take turns."""
    rng = random.Random(seed)
    return [" ".join(f"{'ab'[k % 2]}{int(rng.random() ** 2 * 40)}" for k in range(rng.randrange(5, 60)))
            for _ in range(count)]


@pytest.mark.parametrize("listed, core", [(65_536, 1_200), (30, 12)])
def test_scores(spark, documents, monkeypatch, listed, core):
    monkeypatch.setattr(class_model, "LISTED", listed)
    monkeypatch.setattr(class_model, "CORE", core)
    monkeypatch.setattr(class_model, "CLASSES", 4)
    train, held = sentences(1, 300), [*sentences(2, 40), None, "", "unseen A1 a1", "a1\tb1\n"]
    n = Counter(w for t in train for w in [*t.split(), "\n"])
    total = sum(n.values())
    rows = class_scores(documents(enumerate(held)).selectExpr("*", "1 as at", "2 as base"), documents(enumerate(train))).collect()
    assert len(rows) == len(held)
    for r in rows:
        tokens = [*(held[r.row.doc_id] or "").lower().split(), "\n"]
        want = sum(math.log10((n[w] + 0.1) / (total + 0.1 * (len(n) + 1))) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in n for w in tokens), total)
        assert r.base_score == pytest.approx(want)
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows) + 100


def test_every_word_gets_the_class_of_its_group(spark, documents, monkeypatch):
    monkeypatch.setattr(class_model, "LISTED", 30)
    monkeypatch.setattr(class_model, "CORE", 12)
    monkeypatch.setattr(class_model, "CLASSES", 3)
    train = documents(enumerate(sentences(1, 300)))
    n = Counter(w for t in sentences(1, 300) for w in [*t.split(), "\n"])
    top = sorted(n, key=lambda w: (-n[w], w))[:30]
    index = spark.sparkContext.broadcast({w.encode(): i for i, w in enumerate(top)})
    of, others, between = class_model.word_classes(train, index)
    rows = others.collect()
    names = dict(zip(class_model.word_ids([w.encode() for w in n]).tolist(), n))
    assert {names[r.word]: r.n for r in rows} == {w: k for w, k in n.items() if w not in top}
    found = dict(zip(top, of)) | {names[r.word]: r["class"] for r in rows}
    pairs = Counter()
    for text in sentences(1, 300):
        path = [found[w] for w in ["\n", *text.split(), "\n"]]
        pairs.update(zip(path, path[1:]))
    assert {(a, b): between[a, b] for a, b in np.argwhere(between)} == pairs
    assert between.sum() == sum(n.values())
    groups = [{found[w] for w in n if w[0] == g} for g in "ab"]
    assert not groups[0] & groups[1]


def test_python_gets_no_null_lists(spark):
    # A batch with many of them takes far longer to hand over than one with empty lists.
    counted = spark.createDataFrame([(7, 1, [0], [1])], "word bigint, n bigint, places array<int>, times array<int>")
    met = spark.createDataFrame([], "first bigint, second bigint")
    found = class_model.other_classes(counted, met, np.array([0, -1]), None, np.zeros((2, 1)))
    assert "null" not in found._jdf.queryExecution().analyzed().toString().lower()
    assert [(r.word, r["class"]) for r in found.collect()] == [(7, 0)]


def test_tasks_take_few_rows_apart_at_once(spark):
    # What a task works out for a batch takes many times the memory of its texts.
    def cells(batch):
        yield np.array([len(batch)]), 1

    sizes = class_model.cell_counts(spark.range(0, 2_500, 1, 1), cells, 5_000)
    assert {n: sizes[n] for n in np.flatnonzero(sizes)} == {1_000: 2, 500: 1}


def test_words_of_many_texts():
    # The last text is not valid UTF-8, on purpose.
    texts = [b" A  b\t\r\nA\x0b\x0cc ", None, b"", b" \n", "ÀB\x1cC\xa0D\u3000e \x85".encode(), b"x", b"\xff\xfeA \xc3"]
    for some in (pa.array(texts, pa.binary()), pa.array([b"cut off", *texts], pa.binary()).slice(1)):
        words, rows = class_model.split_words(some)
        assert [*zip(rows.tolist(), words.to_pylist())] == [(i, w) for i, t in enumerate(texts) for w in words_of(t)]


def test_exchange_finds_groups_that_take_turns():
    pairs = np.zeros((20, 20))
    pairs[:10, 10:] = pairs[10:, :10] = np.random.default_rng(1).integers(5, 20, (10, 10))
    of = exchange(pairs, 2)
    assert len(set(of[:10])) == len(set(of[10:])) == 1 and of[0] != of[10]


def test_no_training_texts_and_no_documents(spark, documents):
    docs = documents([(1, "a b")])
    row = class_scores(docs, docs.where("false")).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and row.score <= 0
    assert class_scores(docs.where("false"), docs).collect() == []
