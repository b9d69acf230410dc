"""Near-duplicate documents by MinHash bands and odd sketches.

A document is the set of its distinct five-word shingles (see
``tavola.llm.words``; a shorter text is one shingle). Two documents are
linked when their sets' Jaccard similarity is at least ``threshold``.

1. Each text becomes a digest of its set, MinHash bands and an odd sketch: a
   parity bitmap of its MinHash samples. Documents with equal sets form a
   class, and only the class's smallest id goes on, so exact copies cost one
   row each.
2. Classes that share a band are candidates. The population count of two
   sketches' XOR estimates their similarity within a few hundredths, which
   drops most chance candidates before any text is read. A second parity
   bitmap, of the whole set, can't differ in more bits than the sets differ
   in shingles. This bound never drops a link, and for texts of up to some
   thousand words it leaves few pairs just below the threshold.
3. The texts of the remaining candidates are compared on full shingle sets.

Links to the smallest id of each band bucket come first. They join most
copies of a text at a cost in proportion to the bucket; after that, only
pairs of still separate components are compared, all of them, so no link
between different groups is lost and no group is expanded into its pairs.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.llm.components import connected_components
from tavola.llm.scratch import stored
from tavola.llm.words import min_hash_factors, shingle_set

#: At a similarity of 0.75, bands of 4 miss a pair with a probability of (1 - 0.75**4)**30, 1 in 90,000.
BANDS, BAND_ROWS = 30, 4
#: Samples and bits of an odd sketch. 256 samples estimate 0.75 with a deviation of 0.03.
SAMPLES, SKETCH_BITS = 256, 1024
#: How far below the threshold an estimate may lie for a pair to be still compared in full.
MARGIN = 0.14

_FACTORS = min_hash_factors(SAMPLES, seed=4)
_SAMPLE_SALT = np.arange(SAMPLES, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """One MinHash sample for each factor; ``shingles`` isn't empty."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 2**32 - 1, dtype=np.uint32)
    for start in range(0, len(short), 2048):
        part = short[start:start + 2048]
        np.minimum(least, (_FACTORS[:, None] * part).min(axis=1), out=least)
    return least


def band_keys(samples: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band, different between bands."""
    rows = samples[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).astype(np.uint64)
    key = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    for i in range(BAND_ROWS):
        key = (key ^ rows[:, i]) * np.uint64(0xFF51AFD7ED558CCD)
        key ^= key >> np.uint64(32)
    return key.view(np.int64)


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """The parity bitmap of the samples, as 64-bit words."""
    h = (samples.astype(np.uint64) ^ _SAMPLE_SALT) * np.uint64(0xBF58476D1CE4E5B9)
    return parity_bitmap((h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB))


def parity_bitmap(hashes: np.ndarray) -> np.ndarray:
    """For each of ``SKETCH_BITS`` cells, whether an odd number of hashes falls into it; as 64-bit words."""
    cell = hashes >> np.uint64(64 - SKETCH_BITS.bit_length() + 1)
    odd = np.bincount(cell.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def most_different_bits(similarity: float) -> int:
    """The XOR population count expected of two sketches at a similarity."""
    toggled = 2 * SAMPLES * (1 - similarity)
    return round(SKETCH_BITS / 2 * (1 - math.exp(-2 * toggled / SKETCH_BITS)))


SIGNATURE = ("doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>, sketch array<bigint>, "
             "parity array<bigint>")


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, digest, bands, sketch, parity`` of each row of ``doc_id, text``."""

    def sign(batches):
        for batch in batches:
            out = {k: [] for k in ("n_shingles", "digest", "bands", "sketch", "parity")}
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py())
                out["n_shingles"].append(len(shingles))
                if len(shingles):
                    samples = min_hashes(shingles)
                    out["digest"].append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                    out["bands"].append(band_keys(samples))
                    out["sketch"].append(odd_sketch(samples))
                    out["parity"].append(parity_bitmap(shingles))
                else:
                    for k in ("digest", "bands", "sketch", "parity"):
                        out[k].append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(out["n_shingles"], pa.int64()),
                 pa.array(out["digest"], pa.binary()), pa.array(out["bands"], pa.list_(pa.int64())),
                 pa.array(out["sketch"], pa.list_(pa.int64())), pa.array(out["parity"], pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "digest", "bands", "sketch", "parity"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text")).mapInArrow(
        sign, SIGNATURE)


def different_bits(a: str, b: str) -> Column:
    """The population count of two sketches' XOR, in the JVM."""
    count = F.lit(0)
    for i in range(SKETCH_BITS // 64):
        count = count + F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i]))
    return count


def may_link(a: str, b: str, threshold: float) -> Column:
    """Whether two structs of ``n_shingles, sketch, parity`` may belong to linked documents."""
    total = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    most = F.floor(total * ((1 - threshold) / (1 + threshold)) + 1e-6)  # shingles that only one of the sets has
    return ((F.abs(F.col(f"{a}.n_shingles") - F.col(f"{b}.n_shingles")) <= most)
            & (different_bits(f"{a}.parity", f"{b}.parity") <= most)
            & (different_bits(f"{a}.sketch", f"{b}.sketch") <= most_different_bits(threshold - MARGIN)))


def confirmed(pairs: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``a < b`` whose full shingle sets reach the threshold."""
    percent = round(100 * threshold)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))

    def compare(batches):
        last, of_last = None, None
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("text_a"), batch.column("text_b")):
                a, b = a.as_py(), b.as_py()
                if a != last:
                    last, of_last = a, shingle_set(a)
                other = shingle_set(b)
                common = len(np.intersect1d(of_last, other, assume_unique=True))
                keep.append(100 * common >= percent * (len(of_last) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(compare, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Group the rows of ``doc_id, text``; other columns are ignored.

    Returns a row for each row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` that links reach, itself
    included) and ``kept``, which is true where the two ids are equal.

    Null and empty texts have no shingles and link with nothing. Ids should
    be unique: equal rows get equal results, so all of them are kept or none,
    and where an id has several texts, each row goes by its own text, and a
    link of any of them is a link of the id. A row without an id links with
    nothing either; its component is null and it is kept.
    """
    signed = stored(signatures(docs))
    classes = stored(signed.where("doc_id is not null and n_shingles > 0").groupBy("digest")
                     .agg(F.min(F.struct("doc_id", "bands", "n_shingles", "sketch", "parity")).alias("first"))
                     .select("digest", F.col("first.doc_id").alias("rep"), "first.bands",
                             F.struct("first.n_shingles", "first.sketch", "first.parity").alias("outline")))
    outlines = classes.select("rep", "outline")
    entries = classes.select("rep", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.min("rep").alias("hub"), F.max("rep").alias("last")).where("hub < last")
    members = stored(entries.join(shared.select("band", "hub"), "band"))

    to_hub = members.where("hub < rep").select(F.col("hub").alias("a"), F.col("rep").alias("b")).distinct()
    to_hub = (to_hub.join(outlines.toDF("a", "outline_a"), "a").join(outlines.toDF("b", "outline_b"), "b")
              .where(may_link("outline_a", "outline_b", threshold)).select("a", "b"))
    first = connected_components(confirmed(to_hub, docs, threshold))

    placed = (members.select("band", "rep").join(outlines, "rep")
              .join(first.withColumnRenamed("node", "rep"), "rep", "left")
              .select("band", "rep", "outline", F.coalesce("component", "rep").alias("component")))
    left = placed.toDF("band", "rep_a", "outline_a", "component_a")
    right = placed.toDF("band", "rep_b", "outline_b", "component_b")
    apart = (left.join(right, "band")
             .where((F.col("component_a") < F.col("component_b")) & may_link("outline_a", "outline_b", threshold))
             .select(F.least("rep_a", "rep_b").alias("a"), F.greatest("rep_a", "rep_b").alias("b")).distinct())
    second_links = confirmed(apart, docs, threshold).distinct()
    found = connected_components(first.toDF("a", "b").union(second_links))

    named = (classes.select("digest", "rep").join(found.withColumnRenamed("node", "rep"), "rep", "left")
             .select("digest", F.coalesce("component", "rep").alias("component_id")))
    return (signed.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
