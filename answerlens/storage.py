"""Where jobs keep what they write when the caller names no output folder.

Work folders live under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor and a restarted driver see them.
Each run takes a fresh, uniquely named sub-folder and never touches others.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    A session on one machine (``local`` master) may leave it unset and gets a
    new temporary folder; on a cluster that is an error, since executors could
    not read what others wrote there.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir
    if re.match(r"local(\[|$)", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="answerlens-checkpoints-"))
        return spark.sparkContext.getCheckpointDir()
    raise ValueError(
        "No shared folder configured: set spark.checkpoint.dir (or call "
        "SparkContext.setCheckpointDir) or pass an output folder explicitly"
    )


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder path for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "answerlens", f"{job}-{uuid.uuid4().hex}")


def has_shared_dir(spark: SparkSession) -> bool:
    return bool(spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir())


def stable(df: DataFrame) -> DataFrame:
    """``df`` with its lineage cut, for plans that read a result many times.

    With a shared checkpoint folder the rows are written there (reliable
    checkpoint), so losing an executor never recomputes the upstream joins;
    without one they are persisted in memory and on local disk, and lost
    blocks are recomputed from the lineage.
    """
    if has_shared_dir(df.sparkSession):
        if df.sparkSession.sparkContext.getCheckpointDir() is None:
            df.sparkSession.sparkContext.setCheckpointDir(shared_dir(df.sparkSession))
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new shared folder and read back.

    For results that several later steps read: their rows are computed once,
    lost executors never bring the work before them back, and compressed
    columns take far less disk than a checkpoint of rows.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the filesystem Spark uses for it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Sub-folders of ``path`` whose writing has finished, in order of their names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()) if fs.exists(hpath) else []
    return [f for f in (os.path.join(path, n) for n in names) if path_exists(spark, os.path.join(f, "_SUCCESS"))]


def latest_version(
    spark: SparkSession, path: str, prefix: str, below: int | None = None, finished: bool = False
) -> str | None:
    """Folder of the newest ``<prefix>=N`` version under ``path``, if any.

    ``below`` leaves out that version and later ones; ``finished`` leaves out
    versions that are still being written or broke off.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    names = [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]
    numbers = sorted((version_number(n) for n in names if n.startswith(prefix + "=")), reverse=True)
    for number in numbers:
        folder = os.path.join(path, f"{prefix}={number}")
        if (below is None or number < below) and (not finished or path_exists(spark, os.path.join(folder, "_SUCCESS"))):
            return folder
    return None


def version_number(folder: str | None) -> int:
    """N of a version folder ``<prefix>=N``; 0 without one."""
    return int(folder.rsplit("=", 1)[1]) if folder else 0
