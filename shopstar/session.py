"""Spark session settings and shared storage locations for jobs."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job relies on: a fixed session time zone (timestamps carry
# none), adaptive execution to coalesce small shuffles and split skewed join
# partitions at run time, and a RocksDB state store for streaming state that
# can outgrow memory.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
}

# Spark's setting to delete a query's shuffle files when it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app_name: str = "shopstar", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with :data:`DEFAULT_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Taken from the SparkContext (set by ``spark.checkpoint.dir``). When a
    session has none, the warehouse folder (shared storage for managed
    tables) gets a ``_checkpoints`` folder, which then becomes the context's
    checkpoint folder too.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = configured or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Where jobs write their tables when the caller names no folder.

    ``shopstar.output.dir`` when set, else a ``shopstar`` folder in the
    warehouse.
    """
    configured = spark.conf.get("shopstar.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/shopstar"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, in whatever store it names."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


class ScratchTables:
    """Intermediate tables written under the checkpoint folder and read back.

    Iterative jobs write each round's small state here: reading it back cuts
    the lineage (a lost executor recomputes from the written files, not from
    the first round) and gives the optimizer the real file sizes, where a
    checkpointed plan would keep compounding size estimates of earlier
    joins. Folders are made by this object in this run and removed by
    :meth:`drop` or :meth:`close`.
    """

    def __init__(self, spark: SparkSession, job: str):
        import uuid

        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/shopstar-{job}-{uuid.uuid4().hex[:12]}"
        self._made: list[str] = []

    def put(self, df, name: str):
        """Write ``df`` and read it back; its shuffle files are freed at once, not when the driver next collects garbage."""
        path = f"{self.root}/{name}"
        before = self.spark.conf.get(FREE_SHUFFLES, "false")
        self.spark.conf.set(FREE_SHUFFLES, "true")
        try:
            df.write.mode("overwrite").parquet(path)
        finally:
            self.spark.conf.set(FREE_SHUFFLES, before)
        self._made.append(path)
        return self.spark.read.parquet(path)

    def path(self, name: str) -> str:
        """A location under this object's folder for output written by other means."""
        path = f"{self.root}/{name}"
        self._made.append(path)
        return path

    def drop(self, name: str) -> None:
        path = f"{self.root}/{name}"
        if path in self._made:
            self._delete(path)
            self._made.remove(path)

    def close(self) -> None:
        for path in list(self._made):
            self._delete(path)
        self._made.clear()
        self._delete(self.root)

    def _delete(self, path: str) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(conf).delete(p, True)
