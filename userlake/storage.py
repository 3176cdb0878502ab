"""Locations for intermediate and job output, resolved from the session.

Jobs that need somewhere to write scratch output (checkpoints, read-back
copies) use the shared folder the cluster names in ``spark.checkpoint.dir``,
never a machine-local temporary folder. Each call takes a fresh, uniquely
named folder under it, so reruns never collide and nothing is deleted.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    When none is set and Spark runs in local mode (one machine, so a local
    folder is shared by all executor threads), a new temporary folder is
    taken. On a cluster an unset folder is an error. The session's settings are
    left alone.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "no shared folder: set spark.checkpoint.dir to a location every "
                "executor can reach"
            )
        root = tempfile.mkdtemp(prefix="userlake-")
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path ``<checkpoint root>/<name>-<unique id>``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def partition_values(spark: SparkSession, root: str, column: str) -> list[str]:
    """Values of ``column`` for which ``<root>/<column>=<value>`` folders exist
    (a listing of one directory level, not a data scan)."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    prefix = f"{column}="
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            out.append(name[len(prefix):])
    return sorted(out)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def move_into_place(spark: SparkSession, new: str, location: str, old: str) -> None:
    """Renames ``new`` to ``location``, after what is there to ``old``."""
    fs, target = _fs(spark, location)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    if fs.exists(target) and not fs.rename(target, path(old)):
        raise OSError(f"cannot move {location} to {old}")
    if not fs.rename(path(new), target):
        raise OSError(f"cannot move {new} to {location}")
