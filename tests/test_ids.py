"""Positions of a large ranked table."""

from pyspark.sql import functions as F

from tavola.functions.ids import number_rows, rank_rows


def test_every_position_occurs_once_on_a_large_table(spark, tmp_path):
    n = 500_000
    df = spark.range(n, numPartitions=6).select(
        "id", (F.hash("id") % 1000).alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("note"))
    rank_rows(df, [F.col("key").desc(), F.col("id").asc()], "pos").write.parquet(str(tmp_path / "ranked"))
    got = spark.read.parquet(str(tmp_path / "ranked"))
    row = got.agg(F.count("pos"), F.countDistinct("pos"), F.min("pos"), F.max("pos"), F.countDistinct("id")).first()
    assert tuple(row) == (n, n, 1, n, n)
    pairs = got.join(got.select((F.col("pos") - 1).alias("pos"), F.col("key").alias("after")), "pos")
    assert pairs.where("after > key").count() == 0


def test_rows_with_one_sequence_value_are_numbered_by_several_tasks(spark):
    n = 500_000
    df = spark.range(n, numPartitions=6).select("id", F.lit(7).alias("seq"), F.sha2(F.col("id").cast("string"), 256).alias("note"))
    numbered = number_rows(df, "seq", 100, "pos")
    row = numbered.agg(F.countDistinct("pos"), F.min("pos"), F.max("pos"), F.countDistinct("id")).first()
    assert tuple(row) == (n, 101, 100 + n, n)
    stored = spark.read.parquet(*numbered.inputFiles())
    per_task = [r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()]
    assert len(per_task) > 1 and max(per_task) < n / 2
