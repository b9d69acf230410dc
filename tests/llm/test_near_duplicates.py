"""Near-duplicate groups against a comparison of all pairs."""

import random

from tavola.llm.near_duplicates import near_duplicates


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(rows):
    sets = {d: shingles(t) for d, t in rows}
    label = {d: d for d in sets}
    ids = sorted(sets)
    changed = True
    links = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1:]
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {d: (len(sets[d]), label[d], label[d] == d) for d in sets}


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_groups_equal_those_of_all_pairs(spark, documents, prose):
    rng = random.Random(5)
    rows, text = [], prose(1, 120).split()
    for i in range(60):  # a chain of copies, each of which changes a few words of the last
        rows.append((i * 7 % 61, " ".join(text)))
        text = list(text)
        for _ in range(rng.randrange(3)):
            text[rng.randrange(len(text))] = f"new{i}"
    rows += [(100 + i, prose(2, 80)) for i in range(20)]
    rows += [(200 + i, prose(i, 60)) for i in range(20, 40)]
    rows += [(300, None), (301, ""), (302, " \n "), (303, "Two words"), (304, "two\tWORDS"), (305, "two"),
             (306, prose(9, 30_000)), (307, prose(9, 30_000) + " end"), (308, "É a b c d"), (309, "é a b c d")]
    assert result(near_duplicates(documents(rows))) == components(rows)


def test_rows_without_id_and_empty_tables(spark, documents):
    df = documents([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f")])
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(df).collect())
    assert got == [(0, None, True), (1, 1, True), (1, 1, True)]
    assert near_duplicates(documents([])).collect() == []


def test_extra_columns_do_not_clash(spark, documents):
    df = documents([(1, "a b c d e f"), (2, "a b c d e f")]).selectExpr(
        "*", "'x' as digest", "0 as rep", "1 as component_id", "2 as kept")
    assert result(near_duplicates(df)) == {1: (2, 1, True), 2: (2, 1, False)}
