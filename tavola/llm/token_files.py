"""Token-id files: frequency-ranked ids in a byte-aligned variable-length code.

A file set is a Parquet folder whose rows are blocks of whole documents in
ascending ``doc_id`` order. A block holds

* ``doc_ids`` and ``lengths``: its documents and their numbers of ids;
* ``by_rank``: its distinct ids, most frequent first, as 32-bit integers. An id
  is stored as its rank there, so most take a single byte;
* ``control``: two bits for each id, its rank's length in bytes less one, four to a byte;
* ``data``: the ranks' bytes, lowest first, without gaps.

Control bytes stand apart from the data, so a block is decoded by numpy table
lookups instead of a loop. ``part`` and ``start`` give a block's place: its file
part, and the number of ids before it there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.llm.pieces import as_uint32, worker_cache

#: A block is closed when it has so many ids.
BLOCK_IDS = 500_000
#: Ids below this are counted in a table; a block with larger ones is sorted first.
COUNTED_IDS = 1 << 20
#: For each control byte, the lengths of its four ranks.
_LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8)
_BYTES = np.arange(4, dtype=np.uint8)

BLOCKS = pa.schema([
    ("part", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())), ("by_rank", pa.binary()), ("control", pa.binary()), ("data", pa.binary())])
BLOCK_COLUMNS = ("part int, start bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, "
                 "by_rank binary, control binary, data binary")


def encode_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """``by_rank, control, data`` of 32-bit ids."""
    distinct = None
    if ids.max(initial=0) >= COUNTED_IDS:
        distinct, ids = np.unique(ids, return_inverse=True)
    counts = np.bincount(ids)
    used = np.flatnonzero(counts)
    order = used[np.argsort(-counts[used], kind="stable")]
    rank_of = np.empty(len(counts), dtype="<u4")
    rank_of[order] = np.arange(len(order), dtype="<u4")
    ranks = rank_of[ids]
    extra = ((ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)).astype(np.uint8)
    quads = np.zeros(-(-len(ids) // 4) * 4, dtype=np.uint8)
    quads[: len(ids)] = extra
    quads = quads.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)
    control = np.bitwise_or.reduce(quads, axis=1, dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[_BYTES <= extra[:, None]]
    by_rank = order if distinct is None else distinct[order]
    return by_rank.astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def decode_ids(n_ids: int, by_rank: bytes, control: bytes, data: bytes) -> np.ndarray:
    """The ids that ``encode_ids`` was given."""
    extra = _LENGTHS[np.frombuffer(control, dtype=np.uint8)].reshape(-1)[:n_ids]
    ranks = np.zeros((n_ids, 4), dtype=np.uint8)
    ranks[_BYTES <= extra[:, None]] = np.frombuffer(data, dtype=np.uint8)
    return np.frombuffer(by_rank, dtype="<u4")[ranks.view("<u4").reshape(-1)]


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, path: str) -> None:
    """Encode every text of ``doc_id, text`` and write the ids to the new folder ``path``.

    Each document's ids end with ``end_id``; a null or empty text has only that.
    Rows that repeat an id all stay, ordered by text; null ids come first.
    """
    end = as_uint32([end_id])

    def block(part, start, doc_ids, ids):
        joined = np.frombuffer(b"".join(ids), dtype="<u4")
        return pa.RecordBatch.from_pylist([dict(zip(BLOCKS.names, (
            part, start, len(joined), doc_ids, [len(x) // 4 for x in ids], *encode_ids(joined))))], schema=BLOCKS)

    def encode(batches):
        cache = worker_cache(tokenizer_path, "ids", as_uint32)
        part, start, held, doc_ids, ids = TaskContext.get().partitionId(), 0, 0, [], []
        for batch in batches:
            for at in range(0, len(batch), 200):
                some = batch.slice(at, 200)
                texts = cache.of_texts([t or "" for t in some.column("text").to_pylist()])
                for doc_id, values in zip(some.column("doc_id").to_pylist(), texts):
                    doc_ids.append(doc_id)
                    ids.append(b"".join(values) + end)
                    held += len(ids[-1]) // 4
                    if held >= BLOCK_IDS:
                        yield block(part, start, doc_ids, ids)
                        start, held, doc_ids, ids = start + held, 0, [], []
        if ids:
            yield block(part, start, doc_ids, ids)

    (docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", "text").mapInArrow(encode, BLOCK_COLUMNS)
     .write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read back ``doc_id, start, n_tokens, ids``.

    ``start`` is the number of ids before the document in the whole set, and
    ``ids`` holds its ids as little-endian unsigned 32-bit integers. The number
    of ids in each file part, a row for each task that wrote, is broadcast.
    """
    blocks = spark.read.schema(BLOCK_COLUMNS).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select(F.col("part").alias("of_part"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    columns = ["part", "start", "doc_id", "n_tokens", "ids"]

    def decode(batches):
        for batch in batches:
            for row in range(len(batch)):
                b = batch.slice(row, 1).to_pylist()[0]
                raw = decode_ids(b["n_ids"], b["by_rank"], b["control"], b["data"]).tobytes()
                ends = np.cumsum(b["lengths"])
                starts = ends - b["lengths"]
                for at in range(0, len(ends), 5_000):
                    to = slice(at, at + 5_000)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([b["part"]] * len(ends[to]), pa.int32()), pa.array(starts[to] + b["start"], pa.int64()),
                         pa.array(b["doc_ids"][to], pa.int64()), pa.array(b["lengths"][to], pa.int64()),
                         pa.array([raw[4 * i:4 * j] for i, j in zip(starts[to], ends[to])], pa.binary())], names=columns)

    docs = blocks.mapInArrow(decode, "part int, start bigint, doc_id bigint, n_tokens bigint, ids binary")
    return docs.join(F.broadcast(parts), F.col("part") == F.col("of_part")).select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids")
