"""Toxicity scores by a support vector machine with a subsequence string kernel.

The kernel of two strings counts their common subsequences of four characters,
weighted less the further they are spread, so an insult with a letter put in
or left out, or with spaces or marks between its letters, still resembles itself.
Punctuation and digits are removed first. A mark ends a sentence only where
white space follows.

Training works on sentences. A toxic document gives its most suspicious
sentence and a clean one its most suspicious one too; the model chooses them
again after each fit. Kernel values with ``LANDMARKS`` short strings (Nyström's
method) are the features of a linear machine. As a kernel value is a sum over
subsequences, the trained machine folds into one weight for each subsequence,
and scoring a text takes table lookups instead of kernel evaluations.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.llm.scratch import stored

#: Labelled documents to train on at most, of each label.
TRAIN_ROWS = 3_000
LANDMARKS, MARK_CHARS = 256, 5
#: Characters that a subsequence of four may span, and the weight that each one between them costs.
SPAN, DECAY = 8, 0.5
#: Subsequences are hashed to so many bits.
HASH_BITS = 20
#: Times that the model chooses its sentences anew.
ROUNDS = 3
#: False alarms weigh so much when the score of 0.7 is placed.
CLEAN_WEIGHT = 3
#: The share of the largest penalty; larger values fit the training sentences less closely.
RIDGE = 1e-3
#: Characters that are scored at once.
SLICE = 1 << 18

_STEPS = [(a, b, c) for a, b, c in combinations(range(1, SPAN), 3)]
_END = 10
#: Lets a subsequence begin with any three characters.
EVERY = np.ones(1 << 15, dtype=bool)
_FOLD = np.full(256, 0, dtype=np.uint8)
_FOLD[128:] = np.arange(128, 256)
_FOLD[[*b"abcdefghijklmnopqrstuvwxyz"]] = [*b"abcdefghijklmnopqrstuvwxyz"]
_FOLD[[*b" \t\x0b\x0c\r"]] = 32
_FOLD[_END] = _END
_SENTENCE_END = re.compile(rb"[.!?][\"')\]]*(?=\s)")
_TABLE, _DROPPED = _FOLD.tobytes(), bytes(i for i in range(256) if not _FOLD[i] and chr(i).lower() == chr(i))
_FACTORS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F], dtype=np.uint32)
_RUN_FACTORS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F, 0x165667B1], dtype=np.uint32)


def folded(text: bytes | None) -> np.ndarray:
    """Letters and spaces of a text, with a line feed at the end of each sentence."""
    clean = _SENTENCE_END.sub(b"\n", (text or b"").lower()).translate(_TABLE, _DROPPED)
    return np.frombuffer(clean + b"\n", dtype=np.uint8)


def hashed(sums: np.ndarray) -> np.ndarray:
    return (sums ^ (sums >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - HASH_BITS)


def subsequences(chars: np.ndarray):
    """``(hashes, weight)`` for each way to spread four characters, by the first one's position."""
    parts = [np.concatenate([chars * f, np.zeros(SPAN, np.uint32)]) for f in _FACTORS]
    size = len(chars)
    for a, b, c in _STEPS:
        h = parts[0][:size] + parts[1][a:size + a] + parts[2][b:size + b] + parts[3][c:size + c]
        yield hashed(h), DECAY ** (c - 3)


def beginnings(marks: list[bytes]) -> np.ndarray:
    """For each code of three characters, whether a subsequence of a landmark may begin with them."""
    table = np.zeros(1 << 15, dtype=bool)
    for mark in marks:
        for x, y, z, _ in combinations(mark, 4):
            table[(x & 31) << 10 | (y & 31) << 5 | z & 31] = True
    return table


def sentence_scores(chars: np.ndarray, weights: np.ndarray, begins: np.ndarray = EVERY) -> tuple[np.ndarray, np.ndarray]:
    """Where each sentence starts, and the sum of its subsequences' weights.

    Only subsequences that ``begins`` allows are looked up. Long texts are
    taken in slices, so memory grows with the text's own size only.
    """
    ends = np.flatnonzero(chars == _END)
    sums = np.zeros(len(ends))
    for start in range(0, len(chars), SLICE):
        part = np.concatenate([chars[start:start + SLICE + SPAN], np.zeros(SPAN, np.uint8)])
        size = min(SLICE, len(chars) - start)
        sentence = np.searchsorted(ends, np.arange(start, start + size))
        room = ends[sentence] - np.arange(start, start + size)
        code, total = (part & 31).astype(np.uint16), np.zeros(size)
        for a, b in combinations(range(1, SPAN - 1), 2):
            at = np.flatnonzero(begins[code[:size] << 10 | code[a:size + a] << 5 | code[b:size + b]])
            head = part[at] * _FACTORS[0] + part[at + a] * _FACTORS[1] + part[at + b] * _FACTORS[2]
            for c in range(b + 1, SPAN):
                # A subsequence that runs into the next sentence belongs to neither.
                inside = weights[hashed(head + part[at + c] * _FACTORS[3])] * (room[at] >= c)
                total[at] += DECAY ** (c - 3) * inside
        sums[sentence[0]:sentence[-1] + 1] += np.bincount(sentence - sentence[0], total)
    return np.concatenate(([0], ends[:-1] + 1)), sums


def features(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The subsequences of a sentence and their weights."""
    found = [(h, np.full(len(h), w)) for h, w in subsequences(text)]
    distinct, at = np.unique(np.concatenate([h for h, _ in found]), return_inverse=True)
    return distinct, np.bincount(at, np.concatenate([w for _, w in found]))


def landmarks(texts: list[np.ndarray], labels: np.ndarray) -> list[bytes]:
    """The strings of ``MARK_CHARS`` letters whose document frequencies differ most between the labels.

    Three quarters are typical of toxic texts, the others of clean ones.
    """
    seen = np.zeros((2, 1 << HASH_BITS))
    hashed = []
    for text, label in zip(texts, labels):
        runs = np.lib.stride_tricks.sliding_window_view(text, MARK_CHARS) if len(text) >= MARK_CHARS else text[:0].reshape(0, MARK_CHARS)
        h = (runs * _RUN_FACTORS).sum(axis=1, dtype=np.uint32) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - HASH_BITS)
        h[(runs <= 32).any(axis=1)] = 0
        hashed.append(h)
        seen[label, np.unique(h)] += 1
    clean, toxic = seen[0] / max((labels == 0).sum(), 1) * max((labels == 1).sum(), 1), seen[1]
    contrast = (toxic - clean) / np.sqrt(toxic + clean + 1)
    contrast[0] = 0
    order = np.argsort(contrast, kind="stable")
    chosen = np.concatenate([order[::-1][: LANDMARKS * 3 // 4], order[: LANDMARKS // 4]])
    chosen = chosen[np.abs(contrast[chosen]) > 1]
    found: dict[int, bytes] = {}
    for text, h in zip(texts, hashed):
        for i in np.flatnonzero(np.isin(h, chosen)):
            found.setdefault(int(h[i]), text[i:i + MARK_CHARS].tobytes())
    return [found[h] for h in chosen.tolist() if h in found]


def fit_machine(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """A linear machine with squared hinge loss, labels -1 and 1 weighing alike; the last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1))])
    cost = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    w = np.zeros(x.shape[1])
    penalty = np.full(len(w), RIDGE)
    penalty[-1] = 1e-6
    for _ in range(30):
        active = y * (x @ w) < 1
        a, c = x[active], cost[active]
        new = np.linalg.solve(a.T @ (a * c[:, None]) + np.diag(penalty), a.T @ (c * y[active]))
        if np.allclose(new, w, atol=1e-7):
            break
        w = new
    return w


class Model:
    """Weights of subsequences, and the scale that turns a document's highest sentence sum into a score."""

    def __init__(self, texts: list[np.ndarray], labels: np.ndarray):
        self.weights, self.bias, self.middle, self.slope = np.zeros(1 << HASH_BITS, np.float32), 0.0, 1.0, 1.0
        self.begins = np.zeros(1 << 15, dtype=bool)
        marks = landmarks(texts, labels) if len(set(labels.tolist())) == 2 else []
        if not marks:
            return  # nothing to learn from: every score is below one half
        self.begins = beginnings(marks)
        found = [features(np.frombuffer(w, np.uint8)) for w in marks]
        used = np.unique(np.concatenate([h for h, _ in found]))
        of_mark = np.full(1 << HASH_BITS, -1, dtype=np.int32)
        of_mark[used] = np.arange(len(used))
        phi = np.zeros((len(used), len(marks)))
        for k, (h, w) in enumerate(found):
            phi[of_mark[h], k] = w / np.sqrt((w ** 2).sum())
        values, vectors = np.linalg.eigh(phi.T @ phi)
        good = values > 1e-6 * values[-1]
        project = phi @ (vectors[:, good] / np.sqrt(values[good]))
        # At first a sentence is as suspicious as it resembles the toxic landmarks.
        self.weights[used] = phi[:, : LANDMARKS * 3 // 4].sum(axis=1)
        for _ in range(ROUNDS):
            x = np.stack([self.sentence(text, of_mark, project) for text in texts])
            w = fit_machine(x, 2.0 * labels - 1)
            self.weights[:] = 0
            self.weights[used] = project @ w[:-1]
            self.bias = float(w[-1])

    @classmethod
    def calibrated(cls, rows: list[tuple[bytes, int]]) -> Model:
        """Fit to all rows, with a scale found on texts that a fit to the other half hasn't seen."""
        texts, labels = [folded(t) for t, _ in rows], np.array([label for _, label in rows], dtype=int)
        model, unseen = cls(texts, labels), np.zeros(len(texts))
        if not model.bias:
            return model
        for half in (0, 1):
            other = cls(texts[half::2], labels[half::2])
            unseen[1 - half::2] = [other.margin(text) for text in texts[1 - half::2]]
        order = np.argsort(-unseen)
        # Clean texts outnumber toxic ones where the model is used, so a false alarm weighs more.
        right, wrong = np.cumsum(labels[order]), np.cumsum(1 - labels[order]) * CLEAN_WEIGHT
        best = int(np.argmax(2 * right / (right + wrong + labels.sum())))
        cut = (unseen[order[best]] + unseen[order[min(best + 1, len(order) - 1)]]) / 2
        model.slope = 2 / max(unseen.std(), 1e-3)
        model.middle = cut - np.log(0.7 / 0.3) / model.slope
        return model

    def sentence(self, text: np.ndarray, of_mark: np.ndarray, project: np.ndarray) -> np.ndarray:
        """The features of a text's most suspicious sentence."""
        starts, sums = sentence_scores(text, self.weights, self.begins)
        k = int(sums.argmax())
        hashes, weights = features(text[starts[k]:starts[k + 1] if k + 1 < len(starts) else len(text)])
        at = of_mark[hashes]
        return weights[at >= 0] @ project[at[at >= 0]]

    def margin(self, text: np.ndarray) -> float:
        return float(sentence_scores(text, self.weights, self.begins)[1].max()) + self.bias

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        """The score of each text, all of them looked up together."""
        parts = [folded(text) for text in texts]
        starts, sums = sentence_scores(np.concatenate(parts), self.weights, self.begins)
        first = np.searchsorted(starts, np.cumsum([0, *map(len, parts[:-1])]))
        margins = np.maximum.reduceat(sums, first) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * (margins - self.middle), -50, 50)))


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text, toxic`` of at most ``TRAIN_ROWS`` different texts of each label, those with the smallest hashes.

    ``docs`` has ``doc_id, text`` and ``labels`` ``doc_id, toxic``. Ids and
    hashes alone are joined and ranked, and only the chosen texts are read
    again, so no texts are shuffled. Rows without an id, text or label are
    left out.
    """
    known = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("hash"))
    texts = known.join(labels.select("doc_id", "toxic"), "doc_id").groupBy("toxic", "hash").agg(
        F.min("doc_id").alias("doc_id"))
    clean, toxic = (texts.where(F.col("toxic") == label).orderBy("hash").limit(TRAIN_ROWS) for label in (0, 1))
    return stored(docs.select("doc_id", "text", F.xxhash64("text").alias("hash"))
                  .join(F.broadcast(clean.union(toxic)), ["doc_id", "hash"]).select("text", "toxic"))


def toxicity_scores(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Score each row of ``doc_id, text`` after learning from ``text, toxic`` rows.

    Returns ``doc_id`` and ``score``, from 0 to 1. At most ``TRAIN_ROWS``
    labelled texts of each label are used, chosen by a hash of the text. Null
    and empty texts have one empty sentence, which scores low. Without texts of
    both labels, all scores are equal and below one half. Equal texts get equal scores.
    """
    rows = []
    for label in (0, 1):
        some = labelled.where((F.col("toxic") == label) & F.col("text").isNotNull())
        rows += [(bytes(r.text), label) for r in some.orderBy(F.xxhash64("text"), F.length("text")).select(
            F.col("text").cast("binary").alias("text")).limit(TRAIN_ROWS).collect()]
    model = docs.sparkSession.sparkContext.broadcast(Model.calibrated(rows))

    def score(batches):
        for batch in batches:
            for at in range(0, len(batch), 200):
                some = batch.slice(at, 200)
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), pa.array(model.value.scores(some.column("text").to_pylist()), pa.float64())],
                    names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text")).mapInArrow(
        score, "doc_id bigint, score double")
