"""Session settings and execution helpers used by every job."""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for. Adaptive execution coalesces small shuffle
# partitions, splits skewed join partitions and turns joins into broadcasts
# once runtime sizes are known.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    # Times in the tables are in UTC; another zone would shift hours at clock changes.
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app: str = "trustpanel",
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


TASKS_PER_CORE = 4


@contextmanager
def even_reads(spark: SparkSession) -> Iterator[None]:
    """Files listed or read inside are divided into a few tasks per core, as far as they can be.

    Spark reads a small table in one task per core, and if each does much work per byte, all
    wait for the slowest. It lists partition folders in one task per folder, which takes longer
    to schedule than to run.
    """
    tasks = str(TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    names = ("spark.sql.files.minPartitionNum", "spark.sql.sources.parallelPartitionDiscovery.parallelism")
    before = {name: spark.conf.get(name, None) for name in names}
    try:
        for name in names:
            spark.conf.set(name, tasks)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the cluster, if one is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


_RUN_FOLDERS: dict[str, str] = {}


def _run_folder(spark: SparkSession, root: str) -> str:
    """A folder of this process's intermediate tables, removed when the process exits."""
    if root not in _RUN_FOLDERS:
        folder = f"{root.rstrip('/')}/trustpanel-stages-{uuid.uuid4().hex[:12]}"
        _RUN_FOLDERS[root] = folder
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()

        def remove() -> None:
            try:
                path = jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(conf).delete(path, True)
            except Exception:
                pass
        atexit.register(remove)
    return _RUN_FOLDERS[root]


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once for several consumers.

    With a shared checkpoint folder the result is written there as a Parquet
    table in one pass and read back, which cuts the lineage: a lost executor
    costs no recomputation. Without one it is persisted, and lost blocks are
    recomputed from lineage.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if root is not None:
        path = f"{_run_folder(spark, root)}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
