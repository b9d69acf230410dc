"""Staff photo uploads read straight from image files.

Each file in the upload folder is one upload; the employee id is the last
run of digits in the file name (``employee_42.jpg``), and later files
(by modification time, then path) replace earlier ones in
``upsert_photos``. The bytes are stored as they are; nothing is decoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_photo_uploads(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Uploads as ``seq, employee_id, photo, path``; files without an id in the name are skipped."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    name = F.element_at(F.split("path", "/"), -1)
    emp = F.regexp_extract(name, r"(\d+)(?!.*\d)", 1)
    out = files.select(
        F.unix_micros("modificationTime").alias("seq"),
        F.when(emp != "", emp.cast("long")).alias("employee_id"),
        F.col("content").alias("photo"), "path")
    return out.filter(F.col("employee_id").isNotNull())
