"""Benchmark items inside documents, by size-partitioned MinHash containment search.

An item counts as found when at least ``threshold`` of its distinct five-word
shingles occur in a document. MinHash alone can't see a 30-word item in a
document of 20,000 words, as their similarity is near 0. So items are
partitioned by size, and for each size class a document is cut into
overlapping windows of twice that size. A passage lies whole in one of them,
where its similarity is at least 0.17, so one of 64 samples agrees but for 1 case
in 100,000. Items that agree with a window are then checked exactly against the
whole document's shingles.

In the smallest class that bound holds from ``FEW`` shingles on. Items with fewer
are looked up by the shingles themselves, and those of one to four words
as runs of so many words, so none of them is missed.

The documents are never shuffled. Items are sent to the tasks in blocks of
``ITEM_BLOCK``; more items mean more passes over the documents.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.llm.words import min_hash_factors, shingle_hashes, shingle_set, words_of

WIDTH = 5
SAMPLES = 64
#: Windows of the smallest size class advance by so many shingles.
STEP = 16
#: Items with fewer shingles have no samples.
FEW = 8
#: Items sent to the tasks at once.
ITEM_BLOCK = 20_000

_FACTORS = min_hash_factors(SAMPLES, seed=6)[:, None]
_SAMPLE = np.arange(SAMPLES, dtype=np.uint64)[:, None] << np.uint64(32)


def sample_keys(least: np.ndarray) -> np.ndarray:
    """MinHash samples (a row for each) as 64-bit keys that name their sample."""
    return _SAMPLE | least


class ItemIndex:
    """Sorted MinHash keys of benchmark items for each size class, and the items' shingles."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.ids = [i for i, _ in items]
        self.sets = [shingle_set(text, WIDTH) for _, text in items]
        self.classes: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        by_class: dict[int, list[int]] = {}
        by_width: dict[int, list[int]] = {}
        for k, shingles in enumerate(self.sets):
            if len(shingles) < FEW:
                by_width.setdefault(min(WIDTH, len(words_of(items[k][1]))), []).append(k)
                continue
            by_class.setdefault(max(0, (len(shingles) - 1) // STEP).bit_length(), []).append(k)
        for size, members in by_class.items():
            keys = np.concatenate([sample_keys(self.samples(self.sets[k])[:, None])[:, 0] for k in members])
            order = np.argsort(keys, kind="stable")
            taken = np.zeros(1 << (16 * len(keys)).bit_length(), dtype=bool)
            taken[self.slots(keys, taken)] = True
            self.classes[size] = keys[order], np.repeat(members, SAMPLES)[order], taken
        #: The shingles of items with few of them, sorted, and the item of each, by the words in a shingle.
        self.few: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for width, members in by_width.items():
            keys = np.concatenate([self.sets[k] for k in members])
            order = np.argsort(keys, kind="stable")
            self.few[width] = keys[order], np.repeat(members, [len(self.sets[k]) for k in members])[order]

    @staticmethod
    def slots(keys: np.ndarray, taken: np.ndarray) -> np.ndarray:
        """Where keys stand in a table that rules most others out."""
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(65 - len(taken).bit_length())

    @staticmethod
    def samples(shingles: np.ndarray) -> np.ndarray:
        return (_FACTORS * (shingles >> np.uint64(32)).astype(np.uint32)).min(axis=1)

    def matches(self, text: bytes | None, threshold: float) -> list[tuple[int, float]]:
        """``(item_id, containment)`` of the items found in a text."""
        words = words_of(text)
        shingles = shingle_hashes(words, WIDTH)
        if not len(shingles):
            return []
        own = np.unique(shingles)
        found = [(k, len(np.intersect1d(self.sets[k], own, assume_unique=True))) for k in self.near(shingles)]
        for width, (keys, members) in self.few.items():
            runs = own if width == WIDTH else np.unique(shingle_hashes(words, width))
            shared = np.bincount(members[np.isin(keys, runs)], minlength=1)
            found += [(k, shared[k]) for k in np.flatnonzero(shared)]
        shares = ((k, n / len(self.sets[k])) for k, n in sorted(found))
        return [(self.ids[k], float(share)) for k, share in shares if share >= threshold]

    def near(self, shingles: np.ndarray) -> set[int]:
        """The items of which a sample agrees with a window of a document."""
        near: set[int] = set()
        if not self.classes:
            return near
        least = self.steps((shingles >> np.uint64(32)).astype(np.uint32))
        for size in range(max(self.classes) + 1):
            if size:  # twice the step: the least of two neighbours
                least = np.minimum(least[:, ::2], np.pad(least[:, 1::2], ((0, 0), (0, least.shape[1] % 2)),
                                                         constant_values=2**32 - 1))
            if size in self.classes:
                windows = np.minimum(least[:, :-1], least[:, 1:]) if least.shape[1] > 1 else least
                keys, members, taken = self.classes[size]
                wanted = sample_keys(windows)
                wanted = np.unique(wanted[taken[self.slots(wanted, taken)]])
                first, last = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, side="right")
                for i, j in zip(first[first < last], last[first < last]):
                    near.update(members[i:j].tolist())
        return near

    @staticmethod
    def steps(short: np.ndarray) -> np.ndarray:
        """Each sample's least value in every step of a document."""
        count = -(-len(short) // STEP)
        out = np.empty((SAMPLES, count), dtype=np.uint32)
        for start in range(0, count, 256):
            part = short[start * STEP:(start + 256) * STEP]
            out[:, start:start + 256] = np.minimum.reduceat(_FACTORS * part, np.arange(0, len(part), STEP), axis=1)
        return out


def contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.75, min_words: int = 1) -> DataFrame:
    """Find the items of ``benchmark`` (``item_id``, ``text``) in ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id, item_id, containment``, a row for each item found in a
    row of ``docs``. Null and empty texts contain nothing. An item of one to four
    words is found where these words stand in a row; as that can happen by
    chance, ``min_words`` lets a caller leave such items out. Items without
    words or an id are never found. Repeated items and repeated documents repeat their rows.
    """
    usable = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))

    def search(block: list[tuple[int, bytes]]) -> DataFrame:
        index = docs.sparkSession.sparkContext.broadcast(block)

        def find(batches):
            items = ItemIndex(index.value)
            for batch in batches:
                rows = [(i, *m) for i, text in zip(batch.column("doc_id"), batch.column("text"))
                        for m in items.matches(text.as_py(), threshold)]
                ids, item_ids, shares = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i.as_py() for i in ids], pa.int64()), pa.array(item_ids, pa.int64()),
                     pa.array(shares, pa.float64())], names=["doc_id", "item_id", "containment"])

        return texts.mapInArrow(find, "doc_id bigint, item_id bigint, containment double")

    blocks, block = [], []
    for item in usable.toLocalIterator():  # one partition at a time
        if len(words_of(bytes(item.text))) >= max(min_words, 1):
            block.append((item.item_id, bytes(item.text)))
        if len(block) == ITEM_BLOCK:
            blocks.append(search(block))
            block = []
    if block or not blocks:
        blocks.append(search(block))
    return reduce(DataFrame.union, blocks)
