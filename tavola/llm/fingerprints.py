"""Near-duplicate documents by 64-bit SimHash fingerprints.

Each bit of a fingerprint is the majority of that bit over the hashes of a
text's word shingles, so similar texts differ in few bits. Documents are
linked when their fingerprints differ in at most ``MOST_BITS`` bits.

Fingerprints are cut into segments that form a ring. If two differ in few
bits, then from some segment on, each chain of consecutive segments stays
within its proportional share of the allowed differences (the pigeonring
principle). With 3 differences and 4 segments, the first segment is equal, the
first two differ in at most one bit, and the first three in at most two. One
half of the second segment is then equal too, so the first segment and that
half make the key under which candidates meet: 24 of 64 bits.

Under one key, fingerprints are compared by exclusive or in numpy, chain by
chain before the full comparison, and only enough links to join each group are
kept. A crowded key is dealt out in blocks and every two of its blocks are
compared, so no task holds it all and no pairs are written out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.llm.components import connected_components
from tavola.llm.scratch import stored
from tavola.llm.words import words_of

SHINGLE_WORDS = 3
MOST_BITS = 3
SEGMENTS, SEGMENT_BITS = 4, 16
#: About how many fingerprints of one key a block holds.
BLOCK = 2048


def fingerprint(text: bytes | None) -> int:
    """The majority bits of all shingle hashes, repeats included; 0 without words."""
    words = words_of(text)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[SHINGLE_WORDS - 1:].tolist() if len(words) >= SHINGLE_WORDS else [len(joined)] * bool(words)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(ends), 8192):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts[at:], ends[at:at + 8192])],
                          dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(ends)).tobytes(), "big")


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, bits`` of each row of ``doc_id, text``; the fingerprint as a signed integer."""

    def sign(batches):
        for batch in batches:
            bits = np.array([fingerprint(text.as_py()) for text in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))],
                                             names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text")).mapInArrow(
        sign, "doc_id bigint, bits bigint")


def chain_masks(start: int) -> list[tuple[np.uint64, int]]:
    """For each chain from segment ``start`` on, its bits and how many of them may differ."""
    masks, mask = [], 0
    for length in range(1, SEGMENTS + 1):
        mask |= (2**SEGMENT_BITS - 1) << SEGMENT_BITS * ((start + length - 1) % SEGMENTS)
        masks.append((np.uint64(mask), MOST_BITS * length // SEGMENTS))
    return masks


def close_to(one: np.uint64, others: np.ndarray, start: int) -> np.ndarray:
    """The places in ``others`` whose chains from ``start`` on all stay within their budgets."""
    places, different = np.arange(len(others)), others ^ one
    for mask, most in chain_masks(start):
        within = np.bitwise_count(different & mask) <= most
        places, different = places[within], different[within]
    return places


def joining_links(bits: np.ndarray, start: int) -> list[tuple[int, int]]:
    """Links between places in ``bits`` that join all that links join, each place reached once."""
    links, rest = [], np.arange(len(bits))
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            found = close_to(bits[one], bits[rest], start)
            links += [(one, other) for other in rest[found]]
            reached += rest[found].tolist()
            rest = np.delete(rest, found)
    return links


def candidate_keys(bits: str = "bits") -> Column:
    """An array with a key for each segment and each half of the one after it: start, segment, half, its bits."""
    def part(at: int, size: int) -> Column:
        return F.shiftrightunsigned(bits, at).bitwiseAND(F.lit(2**size - 1).cast("bigint"))

    half = SEGMENT_BITS // 2
    keys = []
    for start in range(SEGMENTS):
        after = SEGMENT_BITS * ((start + 1) % SEGMENTS)
        for side in range(2):
            tag = F.lit((2 * start + side) << SEGMENT_BITS + half).cast("bigint")
            keys.append(tag + F.shiftleft(part(SEGMENT_BITS * start, SEGMENT_BITS), half) + part(after + half * side, half))
    return F.array(*keys)


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Links ``a, b`` that join every group of close fingerprints; ``distinct`` has each once, in ``bits``."""
    entries = distinct.select("bits", F.explode(candidate_keys()).alias("key"))
    crowded = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    blocks = stored(
        entries.join(crowded, "key").withColumn("blocks", F.ceil(F.col("n") / BLOCK))
        .groupBy("key", "blocks", F.pmod(F.xxhash64("bits"), "blocks").alias("block"))
        .agg(F.collect_list("bits").alias("members")))

    alone = blocks.where("blocks = 1").select("key", "members")
    several = blocks.where("blocks > 1").select("key", "block", "members")
    paired = (several.toDF("key", "block_a", "members_a").join(several.toDF("key", "block_b", "members_b"), "key")
              .where("block_a < block_b").select("key", F.concat("members_a", "members_b").alias("members")))

    def compare(batches):
        for batch in batches:
            links = [np.empty((0, 2), dtype=np.int64)]
            for key, members in zip(batch.column("key").to_pylist(), batch.column("members")):
                bits = members.values.to_numpy()
                places = joining_links(bits.view(np.uint64), start=key >> SEGMENT_BITS + SEGMENT_BITS // 2 + 1)
                if places:
                    links.append(bits[np.array(places)])
            links = np.concatenate(links)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    return alone.union(paired).mapInArrow(compare, "a bigint, b bigint")


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """Group the rows of ``doc_id, text`` by close fingerprints; other columns are ignored.

    Returns a row for each row of ``docs``: ``doc_id``, ``fingerprint`` (16
    hex digits) and ``component_id``, the smallest ``doc_id`` that links
    reach, itself included.

    Texts without words, null ones included, have the fingerprint 0 and are
    linked like any other. Where an id has several texts, each row goes by
    its own. A row without an id links with nothing; its component is null.
    """
    signed = stored(fingerprints(docs))
    distinct = stored(signed.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("first")))
    # An id with several texts may come first for more than one fingerprint, so fingerprints are the nodes.
    groups = connected_components(fingerprint_links(distinct))
    placed = distinct.join(groups.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("component"))
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(least, "component").select("bits", "component_id")
    return signed.join(named, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
