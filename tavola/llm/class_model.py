"""Language-model scores from Brown classes: class transitions and word emissions.

1. All words are counted, and the ``LISTED`` most frequent ones are numbered.
2. Exchange clustering of the ``CORE`` most frequent words gives the classes a
   start: each word moves to the class that most raises the likelihood of the
   class bigrams, until none moves.
3. In wide sweeps every word of the training texts, however rare, moves to the
   class that best explains the classes before and after it. All words move at
   once, so a sweep that lowers the likelihood is taken back and ends them.
4. A word's probability is that of its class after the class before it, times
   that of the word within its class, both smoothed.

Tables that tasks or the driver hold are bounded by these two parameters. All
other words go by a 64-bit hash. Their listed neighbours are counted once, before
the sweeps, so a sweep shuffles only the places where two such words meet. Their
counts and classes stay in Spark and are joined to the documents that use them;
listed words, which make up most of a text, never enter that join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.llm.scratch import Scratch, stored

#: Words that tasks hold, those among them that start the classes, and the number of classes.
LISTED, CORE, CLASSES = 65_536, 1_200, 40
#: Sweeps of the exchange over the core words at most.
SWEEPS = 12
#: Sweeps over all words at most.
WIDE_SWEEPS = 2
#: Added to each count.
SMOOTHING = 0.1
#: Rows that a task takes apart at once, and words that it holds to count them together.
ROWS_AT_ONCE, WORDS_AT_ONCE = 1_000, 2_500_000
#: The token that ends a text. It can't be a word.
END = b"\n"


def texts_of(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("text").cast("binary").alias("text"))


def slices(batches):
    """The batches in parts of a few rows, so that what is worked out for each stays small."""
    for batch in batches:
        for at in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lower-cased words of binary texts in one array, and the row of each. A null has none."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.binary()).view(pa.string())))
    words, rows = pc.list_flatten(lists), pc.list_parent_indices(lists)
    full = pc.greater(pc.binary_length(words), 0)  # spaces at either end of a text leave an empty word
    return words.filter(full).view(pa.binary()), rows.filter(full).to_numpy()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n`` over all texts, ends included."""

    def count(batches):
        held, size, texts = [], 0, 0
        for batch in slices(batches):
            held.append(split_words(batch.column("text"))[0])
            size, texts = size + len(held[-1]), texts + len(batch)
            if size > WORDS_AT_ONCE:
                yield counted(held, texts)
                held, size, texts = [], 0, 0
        if texts:
            yield counted(held, texts)

    def counted(held, texts):
        words, n = pc.value_counts(pa.chunked_array(held)).flatten()
        return pa.RecordBatch.from_arrays([pa.concat_arrays([words, pa.array([END], pa.binary())]),
                                           pa.concat_arrays([n, pa.array([texts], pa.int64())])], names=["word", "n"])

    return texts_of(docs).mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def numbered(texts: pa.Array, listed: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The numbers of all texts' tokens, each text between two ends; the row of each; the ids of unlisted words.

    ``listed`` holds the listed words by number. Unlisted words get the number after the last.
    """
    words, rows = split_words(texts)
    found = pc.index_in(words, value_set=listed)
    others = word_ids(words.filter(found.is_null()).to_pylist())
    sizes = np.bincount(rows, minlength=len(texts)) + 2
    tokens = np.full(sizes.sum(), pc.index(listed, pa.scalar(END, pa.binary())).as_py(), dtype=np.int32)
    tokens[np.arange(len(rows)) + 2 * rows + 1] = found.fill_null(len(listed)).to_numpy()
    return tokens, np.repeat(np.arange(len(texts)), sizes), others


def offsets(rows: np.ndarray, size: int) -> np.ndarray:
    """Where the entries of each of ``size`` rows start, and the end of the last; ``rows`` ascends."""
    return np.searchsorted(rows, np.arange(size + 1)).astype(np.int32)


def lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts), pa.array(values))


def word_ids(words: list[bytes]) -> np.ndarray:
    """The hashes that stand for unlisted words."""
    return np.array([xxhash.xxh64_intdigest(w) for w in words], dtype=np.uint64).view(np.int64)


def encoded(docs: DataFrame, index) -> DataFrame:
    """``tokens, others``: each text's token numbers as 32-bit integers, and the ids of its unlisted words in order.

    ``index`` is the broadcast numbering of the listed words.
    """

    def encode(batches):
        words = pa.array(index.value, pa.binary())
        for batch in slices(batches):
            tokens, rows, others = numbered(batch.column("text"), words)
            starts = offsets(rows, len(batch)) * np.int32(4)
            packed = pa.Array.from_buffers(pa.binary(), len(batch), [
                None, pa.py_buffer(starts), pa.py_buffer(tokens.astype("<i4"))])
            yield pa.RecordBatch.from_arrays([packed, lists(others, offsets(rows[tokens == len(words)], len(batch)))],
                                             names=["tokens", "others"])

    return texts_of(docs).mapInArrow(encode, "tokens binary, others array<bigint>")


def neighbours(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The first and the second token of each pair in a batch of encoded texts."""
    texts = [np.frombuffer(t, "<i4") for t in tokens.to_pylist()]
    none = np.empty(0, np.int32)
    return np.concatenate([none, *(t[:-1] for t in texts)]), np.concatenate([none, *(t[1:] for t in texts)])


def cell_counts(rows: DataFrame, cells, size: int) -> np.ndarray:
    """Sum the ``(cells, counts)``, cells below ``size``, that ``cells(batch)`` gives for all batches of ``rows``."""

    def count(batches):
        n = np.zeros(size, dtype=np.int64)
        for batch in slices(batches):
            for found, times in cells(batch):
                np.add.at(n, found, times)
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(n[used])], names=["cell", "n"])

    found = rows.mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size)
    out[found.column("cell").to_numpy()] = found.column("n").to_numpy()
    return out


def core_pairs(texts: DataFrame, core: int) -> np.ndarray:
    """How often each of the first ``core`` words follows each."""

    def cells(batch):
        a, b = neighbours(batch.column("tokens"))
        inside = (a < core) & (b < core)
        yield a[inside].astype(np.int64) * core + b[inside], 1

    return cell_counts(texts.select("tokens"), cells, core * core).reshape(core, core)


def listed_sides(texts: DataFrame, of: np.ndarray, classes: int) -> np.ndarray:
    """For each listed word, the classes of the listed words before it and, in as many more columns, after it."""
    listed, codes = len(of) - 1, texts.sparkSession.sparkContext.broadcast(of)

    def cells(batch):
        a, b = neighbours(batch.column("tokens"))
        for word, near, side in ((b, codes.value[a], 0), (a, codes.value[b], classes)):
            inside = (word < listed) & (near >= 0)
            yield word[inside].astype(np.int64) * 2 * classes + side + near[inside], 1

    return cell_counts(texts.select("tokens"), cells, listed * 2 * classes).reshape(listed, 2 * classes)


def beside_others(texts: DataFrame, listed: int) -> DataFrame:
    """``word, n, places, times``: each unlisted word, how often it occurs, and its neighbours with their counts.

    A place is a neighbour's number, plus ``listed + 1`` for one that comes
    after the word. All unlisted neighbours have the number ``listed``. So a word has a bounded
    number of places, and as it is rarer than any listed one, its rows are few.
    """

    def find(batches):
        for batch in batches:
            words = batch.column("others").flatten()
            tokens = np.frombuffer(b"".join(batch.column("tokens").to_pylist()), "<i4")
            at = np.flatnonzero(tokens == listed)
            for place in (tokens[at - 1], tokens[at + 1] + np.int32(listed + 1)):
                yield pa.RecordBatch.from_arrays([words, pa.array(place, pa.int32())], names=["word", "place"])

    places = texts.mapInArrow(find, "word bigint, place int").repartition("word")
    return places.groupBy("word", "place").agg(F.count(F.lit(1)).cast("int").alias("n")).groupBy("word").agg(
        F.sum(F.when(F.col("place") > listed, F.col("n")).otherwise(0)).alias("n"),
        F.collect_list("place").alias("places"), F.collect_list("n").alias("times"))


def other_pairs(texts: DataFrame, listed: int) -> DataFrame:
    """``first, second``: the places where two unlisted words meet."""

    def find(batches):
        for batch in batches:
            words = batch.column("others").flatten().to_numpy(zero_copy_only=False)
            tokens = np.frombuffer(b"".join(batch.column("tokens").to_pylist()), "<i4")
            met = np.flatnonzero(np.diff(np.flatnonzero(tokens == listed)) == 1)
            yield pa.RecordBatch.from_arrays([pa.array(words[met]), pa.array(words[met + 1])], names=["first", "second"])

    return texts.mapInArrow(find, "first bigint, second bigint")


def _entropy(n: np.ndarray) -> np.ndarray:
    return n * np.log(np.maximum(n, 1))


def exchange(pairs: np.ndarray, classes: int, sweeps: int = SWEEPS) -> np.ndarray:
    """Cluster words by their bigram counts; returns each word's class.

    Words start in turn in classes by frequency. The likelihood depends on the
    class bigram counts and their margins, and moving a word changes one row
    and one column of them.
    """
    size = len(pairs)
    of = np.arange(size) % classes
    member = np.eye(classes)[of]
    between = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for w in range(size):
            own = pairs[w, w]
            after = np.bincount(of, pairs[w], classes)
            before = np.bincount(of, pairs[:, w], classes)
            old = of[w]
            after[old] -= own
            before[old] -= own
            between[old] -= after
            between[:, old] -= before
            between[old, old] -= own
            gain = (_entropy(between + after) - _entropy(between)).sum(axis=1)
            gain += (_entropy(between + before[:, None]) - _entropy(between)).sum(axis=0)
            both = np.diag(between)
            gain += (_entropy(both + after + before + own) - _entropy(both + after) - _entropy(both + before)
                     + _entropy(both))
            # Wherever the word goes, its neighbours' classes keep their share of its bigrams.
            for margin, more in ((between.sum(axis=1) + before, after.sum() + own),
                                 (between.sum(axis=0) + after, before.sum() + own)):
                gain -= _entropy(margin + more) - _entropy(margin)
            new = int(np.argmax(gain)) if gain.max() > gain[old] + 1e-9 else old
            between[new] += after
            between[:, new] += before
            between[new, new] += own
            moved += new != old
            of[w] = new
        if not moved:
            break
    return of


def class_pairs(texts: DataFrame, met: DataFrame, of: np.ndarray, others: DataFrame | None,
                classes: int) -> tuple[np.ndarray, np.ndarray]:
    """``listed_sides`` with unlisted neighbours included, and how often each class follows each."""
    sides, between = listed_sides(texts, of, classes), np.zeros((classes, classes))
    if others is not None:
        listed = len(of) - 1

        def cells(batch):
            places, times = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("places", "times"))
            own = np.repeat(batch.column("class").to_numpy(), batch.column("places").value_lengths().to_numpy())
            number, after = places % (listed + 1), places > listed
            near = number < listed
            # The word stands before the neighbours that come after it.
            yield (number.astype(np.int64) * 2 * classes + np.where(after, 0, classes) + own)[near], times[near]

        beside = cell_counts(others.select("class", "places", "times"), cells, sides.size).reshape(sides.shape)
        sides += beside
        np.add.at(between.T, of[:-1], beside[:, :classes])
        first, second = (others.select(F.col("word").alias(side), F.col("class").alias(f"{side}_class"))
                         for side in ("first", "second"))
        n = met.join(first, "first").join(second, "second").groupBy("first_class", "second_class").count().toArrow()
        own, following, count = (n.column(i).to_numpy() for i in range(3))
        between[own, following] += count
    has = of[:-1] >= 0
    np.add.at(between, of[:-1][has], sides[has, classes:])
    return sides, between


def class_weights(between: np.ndarray) -> np.ndarray:
    """What each neighbour, by its class and side, adds to the log likelihood of a word in each class."""
    smooth = between + SMOOTHING
    step = np.log(smooth / smooth.sum(axis=1, keepdims=True))
    return np.vstack([step - np.log(smooth.sum(axis=0)), step.T])


def other_classes(counted: DataFrame, met: DataFrame, of: np.ndarray, others: DataFrame | None,
                  weights: np.ndarray) -> DataFrame:
    """``counted`` with the ``class`` of each unlisted word, by its neighbours' classes so far."""
    spark, listed, classes = counted.sparkSession, len(of) - 1, weights.shape[1]
    # Not null: handing a batch to Python takes time with the square of the number of null lists in a row.
    empty = F.array().cast("array<int>")
    if others is None:
        counted = counted.select("*", empty.alias("cells"), empty.alias("cell_times"))
    else:
        def near(word, other, side):
            known = others.select(F.col("word").alias(other), (F.col("class") + side).alias("cell"))
            return met.join(known, other).select(F.col(word).alias("word"), "cell")

        cells = near("first", "second", classes).union(near("second", "first", 0)).repartition("word")
        cells = cells.groupBy("word", "cell").agg(F.count(F.lit(1)).cast("int").alias("n")).groupBy("word").agg(
            F.collect_list("cell").alias("cells"), F.collect_list("n").alias("cell_times"))
        counted = counted.join(cells, "word", "left").withColumns(
            {name: F.coalesce(name, empty) for name in ("cells", "cell_times")})
    model = spark.sparkContext.broadcast((of, weights))

    def flat(batch, cells, times):
        """The row, cell and count of each entry of two list columns."""
        lengths = batch.column(cells).value_lengths().to_numpy()
        return np.repeat(np.arange(len(batch)), lengths), *(
            batch.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in (cells, times))

    def choose(batches):
        of, weights = model.value
        for batch in batches:
            row, place, times = flat(batch, "places", "times")
            near = of[place % (listed + 1)]
            has = near >= 0
            cell = np.where(place > listed, classes, 0) + near
            more, more_cells, more_times = flat(batch, "cells", "cell_times")
            counts = np.bincount(np.concatenate([row[has], more]) * 2 * classes + np.concatenate([cell[has], more_cells]),
                                 np.concatenate([times[has], more_times]), len(batch) * 2 * classes)
            best = (counts.reshape(len(batch), 2 * classes) @ weights).argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("word", "n", "places", "times")), pa.array(best, pa.int32())],
                names=["word", "n", "places", "times", "class"])

    return counted.mapInArrow(choose, "word bigint, n bigint, places array<int>, times array<int>, class int")


def word_classes(training: DataFrame, index) -> tuple[np.ndarray, DataFrame, np.ndarray]:
    """The classes of the listed words by number, ``word, n, class`` of all others, and the counts of class pairs."""
    scratch, listed = Scratch(training.sparkSession), len(index.value)
    texts = scratch.keep(encoded(training, index))
    counted, met = scratch.keep(beside_others(texts, listed)), scratch.keep(other_pairs(texts, listed))
    core = min(CORE, listed)
    classes = min(CLASSES, core)
    of, others = np.full(listed + 1, -1), None
    of[:core] = exchange(core_pairs(texts, core), classes)
    best, kept = -np.inf, None
    for sweep in range(WIDE_SWEEPS + 1):
        sides, between = class_pairs(texts, met, of, others, classes)
        if others is not None:
            fit = _entropy(between).sum() - _entropy(between.sum(axis=0)).sum() - _entropy(between.sum(axis=1)).sum()
            if fit <= best:
                break
            best, kept = fit, (of, others, between)
        if sweep < WIDE_SWEEPS:
            weights = class_weights(between)
            others = scratch.keep(other_classes(counted, met, of, others, weights))
            of = np.append((sides @ weights).argmax(axis=1), -1)
    of, others, between = kept
    others = stored(others.select("word", "n", "class"))
    scratch.clear()
    return of, others, between


def class_scores(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every row of ``docs`` by a model of the texts of ``training``.

    Both need ``text``. Returns ``row``, a struct of all columns of ``docs``;
    ``n_tokens`` (words and one end), ``n_known`` (those that occur in
    ``training``), ``train_tokens``, ``base_score`` (log10 probability by
    smoothed word frequencies) and ``score`` (log10 probability by the class model).

    A null text is an empty one, which has an end only. Words that don't occur
    in ``training`` count as one word with a class of its own. Repeated rows get equal
    scores. Without training texts, every token is as likely as any other.
    """
    spark = docs.sparkSession
    counts = stored(word_counts(training))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    top = {bytes(r.word): r.n for r in counts.orderBy(F.desc("n"), "word").limit(LISTED).collect()}
    top.setdefault(END, 0)
    index = spark.sparkContext.broadcast({w: i for i, w in enumerate(top)})
    listed = len(top)
    n = np.array([*top.values()], dtype=float)
    base = np.log10((n + SMOOTHING) / (total + SMOOTHING * (distinct + 1)))
    of, others, between = word_classes(training, index)
    mass = np.maximum(between.sum(axis=0), SMOOTHING)
    unseen = len(between)  # the class of words that training lacks; larger codes are places in a text's list of others
    between = np.pad(between, (0, 1)) + SMOOTHING
    step = np.log10(between / between.sum(axis=1, keepdims=True))
    emission = np.append(np.log10(np.maximum(n, SMOOTHING) / mass[of[:listed]]), 0)
    known = np.append(n > 0, False)
    model = spark.sparkContext.broadcast((np.append(base, 0), of, step, emission, known))

    def score(batches):
        of_base, of_class, of_step, of_word, is_known = model.value
        words = pa.array(index.value, pa.binary())
        for batch in slices(batches):
            size = len(batch)
            tokens, rows, ids = numbered(batch.column("text"), words)
            path, rare = of_class[tokens], np.flatnonzero(tokens == len(words))
            # Each text's unlisted words, once each, in the order of their ids.
            order = np.lexsort((ids, rows[rare]))
            word, row = ids[order], rows[rare][order]
            new = np.ones(len(order), dtype=bool)
            new[1:] = (word[1:] != word[:-1]) | (row[1:] != row[:-1])
            which, starts = np.cumsum(new) - 1, offsets(row[new], size)
            path[rare[order]] = unseen + 1 + which - starts[row]
            inside = rows[1:] == rows[:-1]
            a, b, to, row = path[:-1][inside], path[1:][inside], tokens[1:][inside], rows[1:][inside]
            later = (a > unseen) | (b > unseen)
            steps = of_word[to]
            steps[~later] += of_step[a[~later], b[~later]]
            pairs = offsets(row[later], size)
            yield pa.RecordBatch.from_arrays([
                batch.column("at"), pa.array(np.bincount(row, minlength=size)),
                pa.array(np.bincount(row, is_known[to], size).astype(np.int64)), pa.array(np.bincount(row, of_base[to], size)),
                pa.array(np.bincount(row, steps, size)), lists(word[new], starts), lists(np.bincount(which), starts),
                lists(a[later].astype(np.int32), pairs), lists(b[later].astype(np.int32), pairs)],
                names=["at", "n_tokens", "n_known", "base", "model", "others", "times", "first", "second"])

    rows = stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("at")))
    scored = stored(rows.select("at", F.col("row.text").cast("binary").alias("text")).mapInArrow(
        score, "at bigint, n_tokens bigint, n_known bigint, base double, model double, "
               "others array<bigint>, times array<bigint>, first array<int>, second array<int>"))
    rare = scored.select("at", F.posexplode(F.arrays_zip("others", "times")).alias("place", "x")).select(
        "at", "place", F.col("x.others").alias("word"), F.col("x.times").alias("times"))
    count = F.coalesce("n", F.lit(0)) + SMOOTHING
    in_class = F.log10("n") - F.get(F.lit(np.log10(mass).tolist()), F.col("class"))
    sums = rare.join(others, "word", "left").groupBy("at").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10(count)).alias("logs"), F.sum("times").alias("n_rare"),
        F.sum(F.col("times") * F.coalesce(in_class, F.lit(0.0))).alias("emissions"),
        F.sort_array(F.collect_list(F.struct("place", F.coalesce("class", F.lit(unseen)).alias("class")))).alias("places"))
    none = F.lit(0.0)
    logs, n_rare = F.coalesce("logs", none), F.coalesce("n_rare", F.lit(0))
    every = float(np.log10(total + SMOOTHING * (distinct + 1)))

    def class_of(code):
        return F.when(code <= unseen, code).otherwise(F.get("places.class", code - unseen - 1))

    steps = F.lit(step.ravel().tolist())
    paths = F.aggregate(F.zip_with("first", "second", lambda a, b: F.get(steps, class_of(a) * (unseen + 1) + class_of(b))),
                        none, lambda x, y: x + y)
    return rows.join(scored.drop("others", "times").join(sums, "at", "left"), "at").select(
        "row", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("bigint").alias("train_tokens"),
        (F.col("base") + logs - n_rare * every).alias("base_score"),
        (F.col("model") + F.coalesce("emissions", none) + paths).alias("score"))
