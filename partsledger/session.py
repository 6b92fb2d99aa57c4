"""Spark session settings the jobs are written for, and the shared checkpoint folder.

Jobs are plain DataFrame plans; these settings let Spark re-plan them at run
time: adaptive execution coalesces small shuffle partitions, splits skewed
join partitions (a single product can hold a tenth of all order lines), and
turns a sort-merge join into a broadcast join only when the measured size of
one side is below ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.ansi.enabled": "true",
    # Jobs build plans of many steps; recording the Python call site of every column for error
    # messages costs a visible share of plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state (latest revision per order, running totals) lives in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "partsledger",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the defaults above. On a cluster pass no master and let
    the launcher decide; in local runs pass e.g. ``local[8]``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if master and master.startswith("local"):
        # Local mode runs every task inside the driver JVM.
        conf["spark.driver.memory"] = "8g"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """(file system, path) of ``path``, be it on a local disk, HDFS or an object store."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts, streaming state and other intermediate tables.

    It is the one ``spark.checkpoint.dir`` names. Where that is unset, a cluster's default file
    system supplies it; a session on one machine (``local[...]``) takes a new temporary folder,
    which all its tasks see. A cluster whose default file system is a local disk has no folder that
    its executors share, and is told so.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if context.master.split("[")[0] == "local":
            root = tempfile.mkdtemp(prefix="partsledger-checkpoints-")
        else:
            files = context._jvm.org.apache.hadoop.fs.FileSystem.get(context._jsc.hadoopConfiguration())
            if files.getScheme() == "file":
                raise RuntimeError("spark.checkpoint.dir is not set and the default file system is a local disk; "
                                   "point spark.checkpoint.dir at a folder that all executors share")
            root = f"{files.getHomeDirectory()}/partsledger-checkpoints"
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return context.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no other call returns."""
    return f"{checkpoint_root(spark)}/tables/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Cuts a plan's lineage by writing it as Parquet under the shared folder and reading it back.

    Compared with an RDD checkpoint, the written table is columnar, keeps its schema, and gives the
    optimizer its size on disk. Rows take many times that in memory, so a join with a table that
    grows with the data needs a merge hint. It stays until the folder is cleaned, because lazy
    results may still read it.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
