"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tavola.session import checkpoint_root


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and return the written table.

    Cuts the lineage: what reads the result survives lost executors and
    sees the same rows each time.
    """
    path = f"{checkpoint_root(df.sparkSession)}/llm/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Stored tables that their maker removes as soon as nothing reads them any more."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/llm/{uuid.uuid4().hex}"
        self.made: list[str] = []

    def keep(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{len(self.made)}"
        self.made.append(path)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        """Remove the tables that this object wrote."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in self.made:
            where = jvm.org.apache.hadoop.fs.Path(path)
            where.getFileSystem(conf).delete(where, True)
        self.made = []
