"""Mixed sources against the repeated resharing that the targets describe."""

import pytest
from pyspark.sql import functions as F

from tavola.llm import mixing
from tavola.llm.mixing import first_words, mix_sources


def targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    out, open_, left = {}, set(names), 1.5 * sum(sizes.values())
    while open_:
        rate = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if rate * weight[s] > 2 * sizes[s]}
        if not over:
            return out | {s: rate * weight[s] for s in open_}
        out |= {s: 2 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        open_ -= over
    return out


@pytest.mark.parametrize("range_rows", [5, 5000])
def test_targets_and_budgets(spark, documents, prose, monkeypatch, range_rows):
    monkeypatch.setattr(mixing, "RANGE_ROWS", range_rows)
    rows = [(i, prose(i, 1 + i * 7 % 50), ["hot", "a", "b", "Z", "é", None, "hot", "hot"][i % 8]) for i in range(200)]
    rows += [(300, None, "a"), (301, "", "empty"), (302, "a  b\tc", "hot"), (302, "a  b\tc", "hot")]
    got = mix_sources(documents(rows)).collect()
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    assert len(got) == len(rows)
    assert {r.source: r.source_size for r in got} == sizes
    for source, target in targets(sizes).items():
        mine = [r for r in got if r.source == source]
        assert mine[0].target == pytest.approx(target)
        assert sum(r.taken for r in mine) == pytest.approx(target, abs=0.6)
        assert all(0 <= r.taken <= 2 * r.size for r in mine)
    again = mix_sources(documents(rows[::-1]).repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_empty_table(spark, documents):
    assert mix_sources(documents([])).collect() == []


def test_first_words_keep_spacing(spark):
    df = spark.createDataFrame([(" a  b\n\nc d ", k) for k in range(6)], "t string, k int")
    assert [r[0] for r in df.select(F.expr(first_words("t", "k"))).collect()] == [
        "", " a", " a  b", " a  b\n\nc", " a  b\n\nc d", " a  b\n\nc d "]
