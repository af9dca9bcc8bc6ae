"""Spark session settings and shared-folder helpers.

Jobs cut lineage and stage intermediate output under the folder that the
cluster names in ``spark.checkpoint.dir``. That folder must be shared by all
executors (HDFS, S3, a network mount). Only a ``local[...]`` master may fall
back to a private temporary folder when the setting is absent.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for. Adaptive execution re-plans joins and
# aggregations from runtime sizes, coalesces small shuffle partitions and
# splits skewed join partitions (a single product id can carry a large share
# of all order lines). Streaming state (one row per distinct word) lives in
# RocksDB on local disk, not in executor memory.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Scratch folders named inside the current :func:`scratch_removed_after` block.
_named: ContextVar[list[str] | None] = ContextVar("named_scratch_folders", default=None)


def build_session(
    master: str | None = None,
    app_name: str = "linecraft",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads the SparkContext's checkpoint folder, then ``spark.checkpoint.dir``.
    When neither is set and the master is local, a fresh temporary folder is
    created and registered; on a cluster a missing setting is an error,
    because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="linecraft-checkpoint-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    named = _named.get()
    if named is not None:
        named.append(path)
    return path


@contextmanager
def scratch_removed_after(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders made inside the ``with`` block when it ends.

    DataFrames from inside the block may still read those folders, so write or
    collect results before it ends.
    """
    named: list[str] = []
    token = _named.set(named)
    try:
        yield
    finally:
        _named.reset(token)
        for path in named:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def write_intermediate(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder under the shared
    checkpoint folder and return the table read back.

    This cuts the lineage durably (a lost executor re-reads the table
    instead of recomputing its inputs), gives every later use one consistent
    copy, and lets Spark plan with the table's real file sizes.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def files_open_at_once(spark: SparkSession, folders: int) -> Iterator[None]:
    """Let each task of a partitioned write keep a file open in up to ``folders`` folders.

    Spark sorts a task's rows by folder otherwise, for which it holds all of them in memory.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(folders))
    try:
        yield
    finally:
        spark.conf.set(name, before)
