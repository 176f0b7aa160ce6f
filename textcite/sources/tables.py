"""Reading the stored tables of a dataset folder.

A dataset folder holds one Parquet table per input: the five line tables
(``corpus_lines``, ``paper_lines``, ``citation_lines``, ``title_lines``,
``count_lines``) and ``input_files``, the listing of every input file with
its write and arrival times.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession

from textcite.sources.lines import KV_COLUMNS, visible_kv, visible_lines

CORPUS = "corpus_lines"
PAPERS = "paper_lines"
CITATIONS = "citation_lines"
TITLES = "title_lines"
COUNTS = "count_lines"
INPUT_FILES = "input_files"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a dataset folder."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def lines_of(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Visible lines (``path``, ``byte_offset``, ``line``) of a line table."""
    return visible_lines(read_table(spark, folder, name))


def kv_of(
    spark: SparkSession,
    folder: str,
    name: str,
    columns: tuple[str, ...] = KV_COLUMNS,
    where: Column | str | None = None,
) -> DataFrame:
    """Visible lines of a line table split at the first tab: path, byte_offset and ``columns``."""
    return visible_kv(read_table(spark, folder, name), columns, where)
