"""Tables kept as numbered whole versions."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def entries(spark: SparkSession, folder: str) -> list:
    """Paths directly in a folder; none if it does not exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath() for status in fs.listStatus(path)] if fs.exists(path) else []


class Snapshots:
    """A table kept as numbered whole versions; readers see the last committed one."""

    def __init__(self, spark: SparkSession, folder: str, schema: str | T.StructType):
        self.spark, self.folder, self.schema = spark, folder, schema

    def last(self) -> str | None:
        names = sorted((p.getName() for p in entries(self.spark, self.folder)), reverse=True)
        return next((n for n in names if exists(self.spark, f"{self.folder}/{n}/_SUCCESS")), None)

    def read(self) -> DataFrame:
        name = self.last()
        if name is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/{name}")

    def commit(self, df: DataFrame) -> None:
        number = int((self.last() or "0").split("-")[0]) + 1
        df.write.parquet(f"{self.folder}/{number:010d}-{uuid.uuid4().hex[:8]}")
