"""A store of landed filing texts, laid out by filer.

Texts lie in `texts/version=.../filer=...`. A manifest names the live folders of each filer;
committing a new one switches all of them at once, so a run that stops before has changed
nothing. An update reads and writes only what is new: a filer's new files go to a folder of
their own beside the earlier ones, and only a filer with a file that landed again is written
anew. Files of earlier runs are never changed or removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustpanel.functions import columns as X
from trustpanel.session import materialize
from trustpanel.sources.snapshots import Snapshots

MANIFEST_SCHEMA = "cik string, filer string, version string"
COLUMNS = ["path", "cik", "accession_number", "modification_time", "text"]
STORED = "path string, cik string, accession_number string, modification_time timestamp_ntz, text string, stamp bigint, version string, filer string"


def _once(texts: DataFrame) -> DataFrame:
    """One row per path; of different texts under one path, the last in string order."""
    twice = materialize(texts.groupBy("path").count().where("count > 1").select("path"))
    if twice.isEmpty():
        return texts
    merged = texts.join(twice, "path", "left_semi").groupBy("path").agg(F.max("text").alias("text"))
    return texts.join(twice, "path", "left_anti").unionByName(merged)


class TextStore:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.manifest = Snapshots(spark, f"{self.folder}/manifest", MANIFEST_SCHEMA)

    def _read(self, filers: DataFrame | None) -> DataFrame:
        live = self.manifest.read()
        if filers is not None:
            live = live.join(filers.select("cik").distinct(), "cik", "left_semi")
        # A row for each filer and each update that brought new files of it.
        folders = [f"{self.folder}/texts/version={r['version']}/filer={r['filer']}" for r in live.select("version", "filer").distinct().collect()]
        if not folders:
            return self.spark.createDataFrame([], STORED)
        return self.spark.read.schema(STORED).option("basePath", f"{self.folder}/texts").parquet(*folders)

    def read(self, filers: DataFrame | None = None) -> DataFrame:
        """The stored texts, or those of the filers in a `cik` column; only their folders are opened."""
        stored = self._read(filers)
        # Several filer ids share a folder if they differ in unusual characters only.
        return (stored if filers is None else stored.join(filers.select("cik").distinct(), "cik", "left_semi")).select(*COLUMNS)

    def update(self, texts: DataFrame, listing: DataFrame) -> None:
        """Bring new and changed files into the store.

        A file has changed if its length or landing time in the listing has; a file
        without a row there, if its text has. Files that are stored but not among
        `texts` stay. Rows without a path are left out.
        """
        texts = texts.where(F.col("path").isNotNull())
        landed = listing.where(F.col("path").isNotNull()).groupBy("path").agg(F.max(F.struct("modification_time", "length")).alias("file"))
        files = materialize(texts.select("path").distinct().join(landed, "path", "left").select("path", "file.modification_time", "file.length"))
        listed = files.where(F.col("length").isNotNull())
        stamps = listed.select("path", "modification_time", F.xxhash64("modification_time", "length").alias("stamp"))
        unlisted = files.where(F.col("length").isNull())
        if not unlisted.isEmpty():
            stamps = stamps.unionByName(_once(texts.join(unlisted.select("path"), "path", "left_semi")).select(
                "path", F.lit(None).cast("timestamp_ntz").alias("modification_time"), F.xxhash64("text").alias("stamp")))
        stored = self._read(None).select("path", F.col("stamp").alias("old"))
        changed = materialize(stamps.join(stored, "path", "left").where(~F.col("stamp").eqNullSafe(F.col("old"))))
        if changed.isEmpty():
            return
        cik = X.cik_from_raw_path("path")
        rows = _once(texts.join(changed.select("path"), "path", "left_semi")).join(changed.drop("old"), "path").select(
            "path", cik.alias("cik"), X.accession_from_path("path").alias("accession_number"), "modification_time", "text", "stamp")
        again = materialize(changed.where(F.col("old").isNotNull()).select(cik.alias("cik")).distinct())
        if not again.isEmpty():
            rest = self._read(again).join(again, "cik", "left_semi").join(changed.select("path"), "path", "left_anti")
            rows = rows.unionByName(rest.select(*rows.columns))
        version = uuid.uuid4().hex
        # Folder names hold letters and digits only, whatever the filer id.
        filer = F.concat(F.lit("f"), F.regexp_replace("cik", "[^0-9A-Za-z]", "_"))
        rows.withColumn("filer", filer).hint("rebalance", F.col("filer")).write.partitionBy("filer").parquet(f"{self.folder}/texts/version={version}")
        new = changed.select(cik.alias("cik")).distinct().select("cik", filer.alias("filer"), F.lit(version).alias("version"))
        self.manifest.commit(self.manifest.read().join(again, "cik", "left_anti").unionByName(new))
