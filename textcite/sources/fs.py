"""Folder checks through the cluster's Hadoop file system (HDFS, object stores, local)."""

from __future__ import annotations

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists as a file or folder."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write into ``folder`` committed (its success marker exists)."""
    return exists(spark, folder.rstrip("/") + "/" + SUCCESS_MARKER)


def uri(spark: SparkSession, path: str) -> str:
    """``path`` with its file system and encoded characters, as Spark names the files it reads."""
    hfs, hpath = _fs_and_path(spark, path)
    return hfs.makeQualified(hpath).toUri().toString()


def join(folder: str, name: str) -> str:
    """``folder/name`` for any file-system URI."""
    return folder.rstrip("/") + "/" + name


def visible_entries(spark: SparkSession, folder: str) -> list[str]:
    """Names in ``folder`` that readers see (not starting with ``_`` or ``.``)."""
    hfs, root = _fs_and_path(spark, folder)
    if not hfs.exists(root):
        return []
    names = [status.getPath().getName() for status in hfs.listStatus(root)]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def move_into(spark: SparkSession, source: str, folder: str) -> None:
    """Move every visible file of ``source`` into ``folder`` (same file system), which is made if it is missing."""
    jvm = spark.sparkContext._jvm
    hfs, src = _fs_and_path(spark, source)
    hfs.mkdirs(jvm.org.apache.hadoop.fs.Path(folder))
    for status in hfs.listStatus(src):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            if not hfs.rename(status.getPath(), jvm.org.apache.hadoop.fs.Path(join(folder, name))):
                raise RuntimeError(f"could not move {name} into {folder}")


def mark(spark: SparkSession, folder: str, marker: str = SUCCESS_MARKER) -> None:
    """Write an empty marker into ``folder``, by default the one that commits it."""
    hfs, path = _fs_and_path(spark, join(folder, marker))
    hfs.create(path, False).close()


def remove_own(spark: SparkSession, folder: str) -> None:
    """Delete a staging folder that the caller created itself in this run."""
    hfs, path = _fs_and_path(spark, folder)
    hfs.delete(path, True)
