"""Where jobs put staging data, checkpoints and tables they create.

The shared folder is the session's ``spark.checkpoint.dir``, or the checkpoint
folder that its program has set (on a cluster a distributed file system that
every executor sees).  Only a local session without either gets a private
folder, made once per session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"
_made: dict[str, str] = {}


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set from ``work_root`` if it has none yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_root(spark))
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """The shared folder for this library's staging data and tables."""
    sc = spark.sparkContext
    found = spark.conf.get(_CONF, None) or sc.getCheckpointDir() or _made.get(sc.applicationId)
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CONF} to a folder every executor can reach")
        found = _made[sc.applicationId] = tempfile.mkdtemp(prefix="feedloom-")
    return found.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared work root."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder or file that this run made, once nothing reads it any more."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark._jsc.hadoopConfiguration()).delete(p, True)


def move_files(spark: SparkSession, written: str, folder: str) -> list[str]:
    """Move the data files of a folder that this run has written into another one, under their own unique names; returns their new paths."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    source = path(written)
    fs = source.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(path(folder))
    moved = []
    for status in fs.listStatus(source):
        name = status.getPath().getName()
        if name.startswith("part-"):
            if not fs.rename(status.getPath(), path(folder, name)):
                raise OSError(f"could not move {name} to {folder}")
            moved.append(path(folder, name).toString())
    return moved
