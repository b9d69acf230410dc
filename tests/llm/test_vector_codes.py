"""Vector codes against plain k-means on integers."""

import math
import random

import numpy as np

from tavola.llm.vector_codes import codebook_digest, rebuilt, vector_codes

VECTORS = "vec_id bigint, embedding array<float>, label int"


def plain_codes(rows, parts=8, size=16, rounds=6):
    """The same codes and codebooks from exact distances of all parts to all entries."""
    kept = sorted((i, [math.floor(4096 * float(np.float32(x))) for x in v]) for i, v in rows)
    width = len(kept[0][1]) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:size]] for p in range(parts)]

    def closest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for i in cut:
                groups.setdefault(closest(p, cut[i][p])[1], []).append(cut[i][p])
            for e, members in groups.items():
                books[p][e] = [sum(c) // len(members) for c in zip(*members)]
    found = {i: [closest(p, part) for p, part in enumerate(cut[i])] for i in cut}
    return {i: ("".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def test_codes_equal_plain_rounds(spark):
    rng = random.Random(3)
    centres = [[rng.gauss(0, 0.3) for _ in range(16)] for _ in range(9)]
    rows = [(i * 13 % 401, [c + rng.gauss(0, 0.05 + i % 3 / 9) for c in rng.choice(centres)]) for i in range(400)]
    rows += [(1000 + i, rows[0][1]) for i in range(150)]  # one very common vector
    df = spark.createDataFrame([(i, v, None if i % 5 else 1) for i, v in rows], VECTORS).repartition(5)
    codes, books = vector_codes(df)
    want, want_books = plain_codes(rows)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == want
    assert books.tolist() == want_books
    text = ",".join(str(x) for part in want_books for entry in part for x in entry)
    assert codebook_digest(books) == __import__("hashlib").sha256(text.encode()).hexdigest()


def test_codes_can_be_turned_back(spark):
    rng = random.Random(4)
    rows = [(i, [rng.choice((-0.5, 0.25)) for _ in range(8)], 0) for i in range(60)]
    codes, books = vector_codes(spark.createDataFrame(rows, VECTORS))
    assert {r.vec_id: r.vector for r in rebuilt(codes, books).collect()} == {i: v for i, v, _ in rows}


def test_odd_rows(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(1, None, 0), (2, [1.0, None] * 4, 0), (3, [nan] * 8, 0), (4, [inf] * 8, 0), (5, [1.0] * 8, None),
            (5, [1.0] * 8, None), (None, [3e38] * 8, 2), (6, [1.0] * 3, 1), (7, [], 1), (8, [0.0] * 8, 1)]
    df = spark.createDataFrame(rows, VECTORS).selectExpr("*", "'x' as code", "0 as error", "1 as id", "2 as steps")
    codes, _ = vector_codes(df)
    got = sorted((r.vec_id or 0, r.label, r.error) for r in codes.collect())
    assert [g[0] for g in got] == [0, 5, 5, 6, 7, 8] and {g[2] for g in got} == {0}
    by_id = {r.vec_id: r.code for r in codes.collect()}
    assert by_id[7] == by_id[8] and by_id[6][:6] == by_id[5][:6] and by_id[6][6:] == by_id[8][6:]
    assert vector_codes(df.limit(0))[0].collect() == []
    assert vector_codes(df.where("vec_id = 8"))[0].first().code == "00" * 8
