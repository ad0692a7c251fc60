"""Session helpers: a pinned session configuration and the shared work folder."""

from __future__ import annotations

import itertools
import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_RUN_ID = uuid.uuid4().hex[:12]
_COUNTER = itertools.count(1)
_PASSING: list[list[str]] = []
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "heliocast") -> SparkSession:
    """A session with the settings the operators assume.

    Times are local standard time without zone, so the session zone is pinned to UTC:
    no daylight-saving shift can move a wall-clock hour. Adaptive execution re-plans
    joins and coalesces shuffle partitions at run time, and splits skewed join keys.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for materialised intermediates and checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir``, or the checkpoint
    folder already set on the context. Only a local session (a local run or a test) with
    neither gets a fresh folder of its own; a cluster session without one is an error,
    since a machine-local folder is not seen by the other executors.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    current = context.getCheckpointDir()
    if current:
        return path or current
    if not path:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="heliocast-")
    context.setCheckpointDir(path)
    return path


def path_state(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Bytes, number of files and time of the last change of a file or folder."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = files.getContentSummary(place)
    return summary.getLength(), summary.getFileCount(), files.getFileStatus(place).getModificationTime()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path for one named intermediate of this run inside the work folder.

    Every call gets its own folder, so a table written while an earlier lazy read of
    the same name is still pending never replaces the files under that read."""
    return os.path.join(work_dir(spark), f"heliocast-{_RUN_ID}", f"{name}-{next(_COUNTER):05d}")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the work folder and read it back.

    This cuts the lineage of a table that later stages read several times, and the
    written copy survives the loss of executors.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    if _PASSING:
        _PASSING[-1].append(path)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Jobs that run inside have this session setting; afterwards it is as before."""
    usual = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, usual)


def settle(spark: SparkSession, build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Materialise the table that ``build`` returns, then remove those it materialised on the way.

    Long jobs thus leave only their results in the work folder.
    """
    _PASSING.append([])
    try:
        path = scratch_path(spark, name)
        build().write.parquet(path)
    finally:
        for passing in _PASSING.pop():
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(passing)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    if _PASSING:
        _PASSING[-1].append(path)
    return spark.read.parquet(path)
