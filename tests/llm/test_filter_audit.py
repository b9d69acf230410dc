"""The filter audit against a replay of every order."""

import random
import re
from itertools import permutations

from tavola.llm.filter_audit import filter_audit

LABELS = "doc_id bigint, quality int, toxic int"


def failures(rows):
    """The letters of the filters that each row fails."""
    out = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": any(d is not None and doc_id is not None and d < doc_id and (t or "") == text for d, t, *_ in rows)}
        out.append({name for name, failed in tests.items() if failed})
    return out


def replay(rows, good, toxic):
    want, failing, shapley = {}, failures(rows), {}
    parts = [r[2] or "" for r in rows]
    for part in set(parts):
        mine = [i for i, p in enumerate(parts) if p == part]
        for order in map("".join, permutations("ABCDE")):
            left = set(mine)
            for step, name in enumerate(order, 1):
                fails = {i for i in mine if name in failing[i]}
                removed, redundant = left & fails, fails - left
                left -= fails
                shapley[part, name] = shapley.get((part, name), 0) + len(removed)
                want[part, order, step] = (
                    len(left), len(removed), len(redundant), sum(failing[i] == {name} for i in mine),
                    sum(rows[i][0] in good for i in removed), sum(rows[i][0] in toxic for i in removed))
    return {(p, o, s): (*v, shapley[p, o[s - 1]]) for (p, o, s), v in want.items()}


def result(df):
    return {(r.part, r.filter_order, r.step): (
        r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley) for r in df.collect()}


def test_counts_equal_a_replay_of_every_order(spark, prose):
    rng = random.Random(6)
    rows = []
    for i in range(150):
        text = prose(rng.randrange(40) if i % 3 else 7, rng.choice((150, 250)), rng.choice((20, 4000)))
        text = text.upper() if rng.random() < 0.2 else text
        rows.append((i, text + " #" * (rng.random() < 0.3), rng.choice(("a", "b", "", None))))
    rows += [(900, None, "a"), (901, "", "a"), (902, "É" * 60, "a"), (903, "\x0b \x1c \xa0", "a"), (None, "", "b"),
             (None, rows[0][1], "b"), (3, "", "b"), (5, rows[5][1], rows[5][2]), (904, prose(1, 50_000), "long"),
             (905, " ".join(f"w{i}" for i in range(300)), "clean")]
    labels = [(i, rng.choice((0, 1, None)), rng.choice((0, 1))) for i in range(0, 150, 2)] + [(4, 1, 1), (None, 1, 1)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string").selectExpr(
        "*", "0 as row", "'x' as part", "1 as n_words", "2 as quality")
    got = result(filter_audit(df, spark.createDataFrame(labels, LABELS)))
    want = replay(rows, {i for i, q, _ in labels if q == 1} - {None}, {i for i, _, t in labels if t == 1} - {None})
    assert got == want


def test_empty_tables(spark, documents):
    labels = spark.createDataFrame([], LABELS)
    assert filter_audit(documents([]), labels).collect() == []
    only = result(filter_audit(documents([(1, "short")]), labels))
    assert len(only) == 600 and only["a", "ABCDE", 1] == (0, 1, 0, 1, 0, 0, 120)
