"""Line rules and document counts against plain Python."""

import re

from tavola.llm.line_quality import line_quality


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = {}
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered),
            len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_counts_equal_plain_python(spark, documents, prose):
    texts = [None, "", "\n \t\n", "a", "a b", "a b c", "a a a a", "x y z x y z", "É # b\x0bc\x0cd\r\n",
             prose(1, 60), prose(2, 500, 6), prose(3, 25_000, 40), "the same line.\nthe same line.\n\nanother line",
             "a b c " * 40, prose(4, 80).replace("w", "𝄞")]
    got = {r.row.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
           for r in line_quality(documents(enumerate(texts))).collect()}
    assert got == {i: counts(t) for i, t in enumerate(texts)}


def test_bad_lines_go_and_documents_that_lose_most_are_rejected(spark, documents, prose):
    good = "\n".join(prose(i, 20) + "." for i in range(5))
    bad = ["Home | About | News | Contact", "Next page", "All rights reserved.", "BUY!! NOW!! CHEAP!! PILLS!!",
           "word### other$$$ more&&& again***"]
    rows = line_quality(documents([
        (1, good), (2, "\n".join([*bad, good])), (3, "\n".join(bad * 30)), (4, good.replace("\n", "\n\n"))])).collect()
    got = {r.row.doc_id: (r.kept, r.clean_text, r.lines_removed) for r in rows}
    assert got[1] == (True, good, 0)
    assert got[2] == (True, good, 5)
    assert got[3][0] is False
    assert got[4] == (True, good.replace("\n", "\n\n"), 0)


def test_other_columns_ride_along(spark, documents):
    df = documents([(1, "a")]).selectExpr("*", "'x' as _words", "'y' as kept", "1 as n_words")
    row = line_quality(df).first()
    assert (row.row._words, row.row.kept, row.kept) == ("x", "y", False)
    assert line_quality(df.where("false")).collect() == []
