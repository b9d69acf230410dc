"""Repeated passages against a scan in plain Python."""

import random

from tavola.llm import line_windows
from tavola.llm.line_windows import drop_repeated_lines


def cleaned(rows):
    seen, out = set(), {}
    for d, text in sorted(rows, key=lambda r: r[0]):
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\f\r")]
        gone = set()
        for i in range(max(1, len(lines) - 2) if lines else 0):
            w = tuple(x.strip(" \t\n\x0b\f\r") for x in lines[i:i + 3])
            if w in seen:
                gone.update(range(i, min(i + 3, len(lines))))
            seen.add(w)
        out[d] = ("\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else text, len(gone))
    return out


def test_equals_a_scan_in_id_order(spark, documents):
    rng = random.Random(3)
    passage = [f"shared line {i}" for i in range(7)]
    rows = [(0, None), (1, ""), (2, "one"), (3, " one "), (4, "a\nb"), (5, "a\n\nb"), (6, "a\nb\nc"),
            (7, "x\ny\nz\nx\ny\nz\nx\ny\nz"), (8, "\n".join(passage)), (9, "r\n" * 50)]
    for i in range(10, 80):
        lines = [f"line {rng.randrange(12)}" for _ in range(rng.randrange(1, 25))]
        at = rng.randrange(len(lines))
        rows.append((i, "\n".join(lines[:at] + passage[rng.randrange(3):] * (i % 2) + lines[at:])))
    got = {r.row.doc_id: (r.clean_text, r.lines_removed) for r in drop_repeated_lines(documents(rows)).collect()}
    assert got == cleaned(rows)


def test_passages_merge_and_odd_rows_stay(spark, documents):
    text = "\n".join("abcdef")
    df = documents([(1, text), (2, "new\n" + text + "\nend"), (None, text)]).selectExpr("*", "1 as starts", "2 as removed")
    rows = {r.row.doc_id: r for r in drop_repeated_lines(df).collect()}
    assert [tuple(x) for x in rows[2].removed] == [(1, 6)]
    assert (rows[2].clean_text, rows[2].n_lines, rows[1].clean_text, rows[None].clean_text) == ("new\nend", 8, text, text)
    assert drop_repeated_lines(df.where("false")).collect() == []


def test_passages_inside_long_lines(spark, documents, prose):
    passage = " ".join(prose(i, 20) + "." for i in range(3))
    df = documents([(1, "Start. " + passage + " End."), (2, "One. " + passage + " Two.\nThree"), (3, "Four.\n" + passage)])
    rows = {r.row.doc_id: r for r in drop_repeated_lines(df).collect()}
    assert [rows[i].clean_text for i in (1, 2, 3)] == ["Start. " + passage + " End.", "One. Two.\nThree", "Four."]
    assert [(rows[i].n_lines, rows[i].lines_removed) for i in (1, 2, 3)] == [(1, 0), (2, 0), (2, 1)]
    assert [tuple(x) for x in rows[2].removed] == [(0, 0)]


def test_frequent_passages_and_wide_gaps(spark, documents, monkeypatch):
    common = "Buy now." + " " * 30 + "Pay later.  Ask us!"
    rows = [(i, f"Text {i}.\n{common}\nEnd {i}.") for i in range(40)] + [(40, "p\nq\nr"), (41, "p\nq\nr\np\nq\nr")]
    whole = {r.row.doc_id: r.clean_text for r in drop_repeated_lines(documents(rows)).collect()}
    assert whole == {i: text if i in (0, 40) else "" if i == 41 else f"Text {i}.\nEnd {i}." for i, text in rows}
    monkeypatch.setattr(line_windows, "FREQUENT", 10)  # some windows are frequent, others aren't
    assert {r.row.doc_id: r.clean_text for r in drop_repeated_lines(documents(rows)).collect()} == whole
