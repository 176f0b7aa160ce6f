"""Keep a stored count table current as new input files arrive.

The store is a folder of versions.  Version ``n`` holds two tables written
by Spark: ``counts`` (the full count table) and ``files`` (every input path
merged so far).  ``files`` is written last, so its success marker commits the
version; a run that stops earlier leaves an uncommitted attempt that later
runs ignore.  Each run:

1. reads the newest committed version (or starts empty);
2. takes the listed files of the wanted kind that are visible and not yet
   merged (a path listed twice is one file);
3. counts only the lines of those files;
4. adds the new counts to the stored ones (a full outer join by key, so new
   keys are inserted) and writes both tables as the next version.

A rerun after a stop, or with no new files, merges no file twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textcite.sources import fs
from textcite.sources.lines import is_hidden

VERSION_PREFIX = "v="


def _versions(spark: SparkSession, store: str) -> list[tuple[int, str]]:
    """Committed versions of the store as (number, folder), oldest first."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(store)
    hfs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not hfs.exists(root):
        return []
    found = []
    for status in hfs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            folder = fs.join(store, name)
            if fs.is_complete(spark, fs.join(folder, "files")):
                found.append((int(name[len(VERSION_PREFIX):].split("-")[0]), folder))
    return sorted(found)


def current_table(spark: SparkSession, store: str, key: str, schema: str) -> DataFrame:
    """The count table of the newest committed version (empty before the first run)."""
    versions = _versions(spark, store)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(fs.join(versions[-1][1], "counts"))


def merged_files(spark: SparkSession, store: str) -> DataFrame:
    """Paths merged into the newest committed version."""
    versions = _versions(spark, store)
    if not versions:
        return spark.createDataFrame([], "path string")
    return spark.read.parquet(fs.join(versions[-1][1], "files"))


def merge_new_files(
    spark: SparkSession,
    listing: DataFrame,
    raw_lines: DataFrame,
    kind: str,
    store: str,
    count: Callable[[DataFrame], DataFrame],
    key: str,
) -> int:
    """Merge the counts of newly listed files into the store; returns how many files were merged.

    ``listing`` is the input-file listing (``path``, ``kind``, ...);
    ``raw_lines`` the line table holding the files' lines; ``count`` turns
    raw line rows into (``key``, ``freq``).
    """
    versions = _versions(spark, store)
    number = versions[-1][0] + 1 if versions else 1
    schema = f"{key} string, freq bigint"
    done = merged_files(spark, store)
    wanted = listing.where((F.col("kind") == kind) & ~is_hidden(F.col("path"))).select("path").distinct()
    new_files = wanted.join(done, "path", "left_anti")
    fresh = new_files.count()
    if fresh == 0:
        return 0
    new_lines = raw_lines.join(new_files, "path", "left_semi")
    added = count(new_lines).select(key, F.col("freq").alias("added"))
    stored = current_table(spark, store, key, schema).select(key, F.col("freq").alias("stored"))
    total = F.coalesce(F.col("stored"), F.lit(0)) + F.coalesce(F.col("added"), F.lit(0))
    table = stored.join(added, key, "full_outer").select(key, total.cast("long").alias("freq"))
    folder = fs.join(store, f"{VERSION_PREFIX}{number}-{uuid.uuid4().hex[:8]}")
    table.write.parquet(fs.join(folder, "counts"))
    done.unionByName(new_files).write.parquet(fs.join(folder, "files"))
    return fresh
