"""Per-micro-batch outputs of foreachBatch jobs.

Each micro-batch writes what it learned under `{folder}/{name}/batch_id={id}`,
replacing that folder if the batch is replayed after a restart, and reads only
the outputs of earlier batches (plus its own), so a replay computes and writes
exactly what the first attempt did: every input row counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trustpanel.sources.snapshots import entries, exists


class BatchLog:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def write(self, name: str, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.folder}/{name}/batch_id={batch_id}")

    def read(self, name: str, schema: T.StructType, upto: int | None = None) -> DataFrame:
        """Rows written by batches up to `upto` (all batches when None), with their batch_id."""
        full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
        path = f"{self.folder}/{name}"
        if not exists(self.spark, path):
            return self.spark.createDataFrame([], full)
        df = self.spark.read.schema(full).option("basePath", path).parquet(path)
        return df if upto is None else df.where(F.col("batch_id") <= upto)

    def read_last(self, name: str, schema: T.StructType) -> DataFrame:
        """Rows of the last batch that wrote `name`; earlier batches' files are not opened."""
        written = [p.getName() for p in entries(self.spark, f"{self.folder}/{name}") if p.getName().startswith("batch_id=")]
        done = [int(n.split("=")[1]) for n in written if exists(self.spark, f"{self.folder}/{name}/{n}/_SUCCESS")]
        if not done:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}/batch_id={max(done)}")

    def latest(self, name: str, schema: T.StructType, key: str, versions: str, upto: int | None = None) -> DataFrame:
        """Rows of `name` from the last batch that recorded each key in `versions` (key, batch_id)."""
        ver = self.read(versions, T.StructType([schema[key]]), upto)
        last = ver.groupBy(key).agg(F.max("batch_id").alias("batch_id"))
        return self.read(name, schema, upto).join(last, [key, "batch_id"], "left_semi").drop("batch_id")
