"""Compact codes for vectors: each part of a vector becomes the number of its closest codebook entry.

Vectors are cut into equal consecutive parts. Each part position has its own
codebook, trained by rounds of assigning parts to their closest entry and
moving entries to the mean of their parts. All of it is integer arithmetic,
so results don't depend on how the rows are split over tasks.

Between rounds, each part keeps adaptive distance bounds (Drake and Hamerly):
the entries closest to it in order, an upper bound of its distance to the
first, ordered lower bounds for the others listed, and one outer bound for
all entries not listed. When entries move, the bounds loosen by as much. Most
parts can then be seen to stay where they are; for the others, exact squared
distances to the listed entries decide, and only where the outer bound is too
close, those to all entries. The list gets shorter when few parts need its end.

A round reads the stored parts and bounds and writes the next ones, so it
survives lost executors. Only sums by entry reach the driver.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.llm.scratch import Scratch, stored

#: Components count in steps of 1 / SCALE.
SCALE = 4096
#: Larger components count as this many steps, so that squared distances fit 64 bits.
MOST_STEPS = 2**24
#: The list of closest entries gets shorter if at most this share of the parts needs what is cut off.
RARELY = 0.01

_STATE = "id bigint, label string, steps array<int>, near array<smallint>, bounds array<float>, tally array<bigint>"
_CODES = "id bigint, label string, code string, error bigint"


def usable(vector: Column) -> Column:
    """Whether a vector is there and has only finite components."""
    return vector.isNotNull() & F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))


def whole_steps(vector: Column, size: int) -> Column:
    """The vector's components in whole steps, rounded down, with zeros up to ``size``."""
    steps = F.transform(vector, lambda x: F.greatest(F.lit(-MOST_STEPS), F.least(
        F.lit(MOST_STEPS), F.floor(F.greatest(F.lit(-1e9), F.least(F.lit(1e9), x.cast("double"))) * SCALE))).cast("int"))
    return F.concat(steps, F.array_repeat(F.lit(0), F.lit(size) - F.size(vector)))


def rounded_up(x: np.ndarray) -> np.ndarray:
    return np.nextafter(x.astype(np.float32), np.float32(np.inf))


def rounded_down(x: np.ndarray) -> np.ndarray:
    return np.nextafter(x.astype(np.float32), np.float32(-np.inf))


def by_distance(rows: np.ndarray, book: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's ``entries`` from closest to farthest, the lower number first at a tie, and their squared distances."""
    squares = ((rows[:, None, :] - book[entries]) ** 2).sum(axis=2)
    order = np.lexsort((entries, squares), axis=1)
    return np.take_along_axis(entries, order, 1), np.take_along_axis(squares, order, 1)


def listed(entries: np.ndarray, squares: np.ndarray, outer: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``length`` closest entries after the first, with bounds: upper, lower ones, outer."""
    roots = np.sqrt(squares.astype(np.float64))
    if entries.shape[1] > length + 1:
        outer = np.minimum(outer, rounded_down(roots[:, length + 1]))
    bounds = np.column_stack((rounded_up(roots[:, 0]), rounded_down(roots[:, 1:length + 1]), outer))
    return entries[:, :length + 1], bounds


def reassigned(rows: np.ndarray, book: np.ndarray, near: np.ndarray, bounds: np.ndarray, moved: np.ndarray,
               length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The next ``near`` and ``bounds`` of parts after entries moved by at most ``moved``.

    The third result says how many lower bounds, the outer one included,
    were too close to tell without exact distances.
    """
    upper = rounded_up(bounds[:, 0] + moved[near[:, 0]])
    lower = np.column_stack((bounds[:, 1:-1] - moved[near[:, 1:]], bounds[:, -1] - moved.max()))
    lower = rounded_down(np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1])
    close = (lower <= upper[:, None]).sum(axis=1)

    next_near = near[:, :length + 1].copy()
    next_bounds = np.column_stack((upper, lower[:, :length], lower[:, length:].min(axis=1)))
    unsure = np.flatnonzero(close)
    if len(unsure):
        entries, squares = by_distance(rows[unsure], book, near[unsure])
        next_near[unsure], next_bounds[unsure] = listed(entries, squares, lower[unsure, -1], length)
        far = unsure[lower[unsure, -1] <= rounded_up(np.sqrt(squares[:, 0].astype(np.float64)))]
        if len(far):
            next_near[far], next_bounds[far] = from_scratch(rows[far], book, length)
    return next_near, next_bounds, close


def from_scratch(rows: np.ndarray, book: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``near`` and ``bounds`` from exact distances to all entries."""
    entries, squares = by_distance(rows, book, np.tile(np.arange(len(book)), (len(rows), 1)))
    return listed(entries, squares, np.full(len(rows), np.inf), length)


def matrix(column: pa.Array, *shape: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), *shape)


def lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    flat = values.reshape(len(values), -1)
    ends = np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.ravel(), kind))


def one_round(state: DataFrame, books: np.ndarray, moved: np.ndarray | None, was: int, length: int) -> DataFrame:
    """Assign all parts; a last row for each task sums up what changed.

    ``tally`` holds by entry the number and the component sums of the parts
    that came, less those that left, and then the counts of ``close`` bounds.
    """
    parts, size, width = books.shape

    def assign(batches):
        sums = np.zeros((parts, size, 1 + width), dtype=np.int64)
        needed = np.zeros(size + 1, dtype=np.int64)
        for batch in batches:
            if not len(batch):
                continue
            rows = matrix(batch.column("steps"), parts, width).astype(np.int64)
            near = np.empty((len(rows), parts, length + 1), dtype=np.int16)
            bounds = np.empty((len(rows), parts, length + 2), dtype=np.float32)
            if moved is not None:
                old_near = matrix(batch.column("near"), parts, was + 1).astype(np.int64)
                old_bounds = matrix(batch.column("bounds"), parts, was + 2)
            for p in range(parts):
                counted = np.column_stack((np.ones(len(rows), dtype=np.int64), rows[:, p]))
                if moved is None:
                    near[:, p], bounds[:, p] = from_scratch(rows[:, p], books[p], length)
                    np.add.at(sums[p], near[:, p, 0], counted)
                    continue
                near[:, p], bounds[:, p], close = reassigned(
                    rows[:, p], books[p], old_near[:, p], old_bounds[:, p], moved[p], length)
                needed += np.bincount(close, minlength=size + 1)
                left = near[:, p, 0] != old_near[:, p, 0]
                np.add.at(sums[p], near[left, p, 0], counted[left])
                np.subtract.at(sums[p], old_near[left, p, 0], counted[left])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), lists(rows, pa.int32()), lists(near, pa.int16()),
                 lists(bounds, pa.float32()), pa.nulls(len(batch), pa.list_(pa.int64()))], schema=layout)
        tally = np.concatenate((sums.ravel(), needed))
        yield pa.RecordBatch.from_pydict(
            {name: [tally.tolist() if name == "tally" else None] for name in layout.names}, schema=layout)

    layout = pa.schema([("id", pa.int64()), ("label", pa.string()), ("steps", pa.list_(pa.int32())),
                        ("near", pa.list_(pa.int16())), ("bounds", pa.list_(pa.float32())),
                        ("tally", pa.list_(pa.int64()))])
    return state.mapInArrow(assign, _STATE)


def final_codes(state: DataFrame, books: np.ndarray, moved: np.ndarray, length: int) -> DataFrame:
    """Assign all parts for the last time and write out their entries' numbers as hex digits."""
    parts, _, width = books.shape

    def encode(batches):
        for batch in batches:
            rows = matrix(batch.column("steps"), parts, width).astype(np.int64)
            near = matrix(batch.column("near"), parts, length + 1).astype(np.int64)
            bounds = matrix(batch.column("bounds"), parts, length + 2)
            codes, errors = np.empty((len(rows), parts), dtype=np.uint8), np.zeros(len(rows), dtype=np.int64)
            for p in range(parts):
                codes[:, p] = reassigned(rows[:, p], books[p], near[:, p], bounds[:, p], moved[p], length)[0][:, 0]
                errors += ((rows[:, p] - books[p][codes[:, p]]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array([c.tobytes().hex() for c in codes], pa.string()),
                 pa.array(errors)], names=["id", "label", "code", "error"])

    return state.where("tally is null").mapInArrow(encode, _CODES)


def vector_codes(vectors: DataFrame, parts: int = 8, size: int = 16, rounds: int = 6,
                 vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Encode the vectors of ``vec_id, embedding, label``; other columns are ignored.

    Returns the codes and the codebooks. The codes have a row for each row
    with a usable vector: ``vec_id``, ``label`` (as text), ``code`` (two hex
    digits for each part) and ``error``, the squared distance between the
    vector and what its code stands for, in steps of ``1 / SCALE``. The
    codebooks are an array by part, entry and position; ``rebuilt`` turns
    codes back into vectors.

    The codebooks start as the parts of the ``size`` (256 at most) smallest
    ids. With fewer rows there are fewer entries, and repeated ids give
    several. Rows whose vector is null, or has a null or non-finite
    component, are left out. If lengths differ or don't divide by ``parts``,
    missing components count as 0. Rows without an id come last in the order
    of ids and are encoded too. An empty table gives no codes.
    """
    spark = vectors.sparkSession
    rows = (vectors.select(F.col("vec_id").cast("bigint").alias("id"), F.col("label").cast("string").alias("label"),
                           F.col(vector).alias("vector")).where(usable(F.col("vector"))))
    longest = rows.agg(F.max(F.size("vector"))).first()[0]
    width = max(1, -(-(longest or 0) // parts))
    rows = rows.select("id", "label", whole_steps(F.col("vector"), parts * width).alias("steps"))
    first = rows.select("id", "steps").orderBy(F.col("id").asc_nulls_last(), "steps").limit(size).collect()
    if not first:
        return spark.createDataFrame([], _CODES).withColumnRenamed("id", "vec_id"), np.empty((parts, 0, width), np.int64)

    books = np.array([r.steps for r in first], dtype=np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)
    size = len(first)
    totals = np.zeros((parts, size, 1 + width), dtype=np.int64)
    least, length, was, moved, last = min(max(1, size // 8), size - 1), min(size // 4 + 1, size - 1), 0, None, None
    state = rows
    for _ in range(rounds):
        scratch = Scratch(spark)
        written = scratch.keep(one_round(state, books, moved, was, length))
        if last:
            last.clear()
        tally = np.zeros(totals.size + size + 1, dtype=np.int64)
        for r in (written.where("tally is not null").select(F.posexplode("tally").alias("at", "n"))
                  .groupBy("at").agg(F.sum("n").alias("n")).collect()):
            tally[r["at"]] = r["n"]
        totals += tally[:totals.size].reshape(totals.shape)
        count = totals[:, :, :1]
        after = np.where(count > 0, totals[:, :, 1:] // np.maximum(count, 1), books)
        moves = rounded_up(np.sqrt(((after - books) ** 2).sum(axis=2).astype(np.float64)))
        needed, was, last, state = tally[totals.size:], length, scratch, written.where("tally is null")
        while moved is not None and length > least and needed[length:was + 1].sum() <= RARELY * needed.sum():
            length -= 1
        books, moved = after, moves
    codes = stored(final_codes(state, books, moved, was))
    last.clear()
    return codes.withColumnRenamed("id", "vec_id"), books


def rebuilt(codes: DataFrame, books: np.ndarray) -> DataFrame:
    """Add ``vector``: what each ``code`` stands for, in the unit of the original components."""
    parts, _, width = books.shape

    def decode(batches):
        for batch in batches:
            numbers = np.frombuffer(bytes.fromhex("".join(batch.column("code").to_pylist())), dtype=np.uint8)
            entries = books[np.arange(parts), numbers.reshape(len(batch), parts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), lists((entries / SCALE).astype(np.float32), pa.float32())],
                names=["vec_id", "vector"])

    return codes.select("vec_id", "code").mapInArrow(decode, "vec_id bigint, vector array<float>")


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of the codebooks' components by part, entry and position, as decimal numbers between commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
