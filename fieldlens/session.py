"""Session helpers: a tuned local session for tests and tools, and shared scratch folders.

Jobs that must cut lineage or materialise intermediate tables write under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``).  When a local session
has none set, as in tests, a folder under the SQL warehouse is used and
registered as the checkpoint folder.  On a cluster the setting is required, as the
warehouse may be a folder that executors don't share.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "fieldlens", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time, adaptive execution and no UI."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; a local one without it gets one under the warehouse."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        current = warehouse.rstrip("/") + "/_fieldlens_checkpoints"
        spark.sparkContext.setCheckpointDir(current)
        spark.conf.set("spark.checkpoint.dir", current)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint root for one run."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Iterative jobs (Newton steps, boosting rounds) and jobs that scan an
    expensive intermediate several times call this, so each pass reads stored
    rows instead of replanning the whole chain, and a lost executor recomputes
    from the stored copy.  One write job, unlike an eager RDD checkpoint of an
    uncached plan, which computes the plan twice.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "stored")
    df.write.parquet(path)
    return spark.read.parquet(path)


#: Lets go of a query's shuffle files when the query ends, not when its plan is collected as garbage.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Successive:
    """Stores the tables of an iteration in turn, so that it takes the disk space of one step.

    Each table is written like those of ``materialize`` and replaces the one before,
    whose folder, made here, is removed once the new one is complete.  So only the
    table stored last can be read.
    """

    def __init__(self, spark: SparkSession):
        self._spark, self._last = spark, None

    def store(self, df):
        path, before = scratch_folder(self._spark, "step"), self._spark.conf.get(_SHUFFLE_CLEANUP, "false")
        self._spark.conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self._spark.conf.set(_SHUFFLE_CLEANUP, before)
        if self._last:
            folder = self._spark._jvm.org.apache.hadoop.fs.Path(self._last)
            folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(folder, True)
        self._last = path
        return self._spark.read.parquet(path)
