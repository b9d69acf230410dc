"""Token counts of documents by a two-tier lookup of pre-token lengths.

A document's count is the sum of its pieces' counts (``tavola.llm.pieces``).
The pieces frequent in a sample of documents are encoded once and broadcast
with their lengths; what is missing there is encoded by the worker that meets
it and remembered. The sample only decides how much work is saved: counts are
exact for every text, and no piece is shuffled between tasks.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.llm.pieces import CACHE_CHARS, PieceCache, load_tokenizer, worker_cache

#: Documents to find frequent pieces in, and the number of pieces to broadcast.
SAMPLE_ROWS, FREQUENT = 2_000, 65_536


def frequent_lengths(docs: DataFrame, tokenizer_path: str) -> dict[str, int]:
    """The token counts of the pieces most frequent in a sample of ``docs``."""
    rows = docs.count()

    def count(batches):
        cache = PieceCache(load_tokenizer(tokenizer_path), len)
        for batch in batches:
            n = Counter(p for text in batch.column("text").to_pylist() if text for p in cache.pieces(text))
            kept = {k: v for k, v in n.items() if v > 1 and len(k) <= CACHE_CHARS}
            yield pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())],
                                             names=["piece", "n"])

    sample = docs.select("text").sample(min(1.0, SAMPLE_ROWS / max(rows, 1)), seed=10)
    top = (sample.mapInArrow(count, "piece string, n bigint").groupBy("piece").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "piece").limit(FREQUENT))
    found = [r.piece for r in top.collect()]
    encoded = load_tokenizer(tokenizer_path).encode_batch_fast(found, add_special_tokens=False)
    return {piece: len(e.ids) for piece, e in zip(found, encoded)}


def token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` for each row of ``doc_id, text``.

    ``tokenizer_path`` names a byte-level BPE file of the tokenizers library
    that every worker can read. ``n_bytes`` counts UTF-8. Null and empty texts
    have 0 of both; a null ``doc_id`` stays null.
    """
    known = docs.sparkSession.sparkContext.broadcast(frequent_lengths(docs, tokenizer_path))

    def count(batches):
        cache = worker_cache(tokenizer_path, "lengths", len, known.value)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                n = [sum(x) for x in cache.of_texts([t or "" for t in part.column("text").to_pylist()])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("n_bytes"), pa.array(n, pa.int64())],
                    names=["doc_id", "n_bytes", "n_tokens"])

    return docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "text").mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
