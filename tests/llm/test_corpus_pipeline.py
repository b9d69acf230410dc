"""The stages of the corpus pipeline on a small folder of tables."""

import os

import numpy as np

import corpus_pipeline
from tavola.llm.pieces import load_tokenizer
from tavola.llm.scratch import stored


def test_each_stage_does_its_part(spark, documents, prose, tmp_path):
    text = {i: "\n".join(prose(10 * i + k, 40) + "." for k in range(3)) for i in range(1, 30)}
    rows = [(i, t, "ab"[i % 2]) for i, t in text.items()]
    rows += [(100, text[1], "a"), (101, text[2] + " end.", "b"), (102, "Home\nNext\nBack", "a"), (103, None, "a"),
             (104, "", None), (105, text[3] + "\nAll rights reserved.", "a"), (100, text[1], "a")]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    item = " ".join(text[5].split()[10:40])
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    docs, ids = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    columns = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == columns, name
        ids.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    clean = [*text, 100, 100, 101, 105]
    assert ids[0] == sorted(clean)
    assert ids[1] == sorted(text)
    assert ids[2] == sorted(set(text) - {5})
    assert set(ids[3]) <= set(ids[2])
    words = sum(len(text[i].split()) for i in ids[2])
    assert abs(sum(len(r.text.split()) for r in docs.collect()) - 1.5 * words) <= 2

    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokenizer = load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert sorted(r.doc_id for r in out) == ids[3]
    whole = [r for r in out if tokenizer.decode(np.frombuffer(r.ids, "<u4")[:-1]) == text[r.doc_id]]
    assert len(whole) >= len(out) - 2


def test_rows_with_missing_and_repeated_ids_go_by_their_own_text(spark, documents, prose, tmp_path):
    text = [prose(i, 60) for i in range(8)]
    rows = [(None, text[0]), (None, text[1]), (None, text[2]), (1, text[3]), (5, text[3] + " end"), (5, text[4]),
            (5, text[5]), (5, text[5]), (6, text[6]), (6, text[7]), (7, ""), (7, ""), (7, None)]
    item = " ".join(text[2].split()[10:40]), " ".join(text[7].split()[10:40])
    spark.createDataFrame(enumerate(item), "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    def pairs(df):
        return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)

    one = stored(corpus_pipeline.one_of_each_group(spark, documents(rows), str(tmp_path)))
    assert pairs(one) == sorted([*rows[:4], *rows[5:7], *rows[8:11], rows[12]], key=str)
    clean = stored(corpus_pipeline.without_benchmark(spark, one, str(tmp_path)))
    assert pairs(clean) == sorted([*rows[:2], rows[3], *rows[5:7], rows[8], rows[10], rows[12]], key=str)
    mix = pairs(corpus_pipeline.mixed(spark, clean, str(tmp_path)))
    assert {x for x in mix if len(x[1].split()) == 60} <= {*rows[:2], rows[3], *rows[5:7], rows[8]}
    assert sum(len(t.split()) for _, t in mix) == 1.5 * 6 * 60
    assert sum(i is None for i, _ in mix) >= 2


def test_empty_tables(spark, documents, tmp_path):
    documents([]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
