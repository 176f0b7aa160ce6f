"""One clean, dated table of citation edges for all graph work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textcite.operators.files import first_listings
from textcite.session import rewritten
from textcite.sources import fs
from textcite.sources.lines import visible_lines

# Two numbers around the only tab, each with spaces and zeros before it or spaces behind it.
EDGE = r"\A *0*([0-9]+) *\t *0*([0-9]+) *\z"


def write_edges(citations: DataFrame, files: DataFrame, out: str, quarantine: str) -> None:
    """Write the edges of stored ``citations`` rows to ``out`` and all other lines to ``quarantine``, as Parquet.

    Edges have ``citing`` and ``cited`` (numbers without leading zeros), ``lines``
    that hold them, and ``first_written``, when the oldest file with such a line was
    written according to its first listing in ``files``; null if none is listed.
    Rejected lines keep ``path``, ``byte_offset`` and ``line``.  Fails before it writes
    if one of the folders exists.
    """
    taken = [folder for folder in (out, quarantine) if fs.exists(citations.sparkSession, folder)]
    if taken:
        raise FileExistsError(f"output folders exist: {taken}")
    lines = rewritten(visible_lines(citations))
    is_edge = F.col("line").rlike(EDGE)
    lines.where(~is_edge).write.mode("errorifexists").parquet(quarantine)
    ends = [F.regexp_extract("line", EDGE, k).alias(name) for k, name in ((1, "citing"), (2, "cited"))]
    # written out, so that Spark can split the lines of a very large file
    written = rewritten(first_listings(files).select("path", "modified_at"))
    dated = lines.where(is_edge).select("path", *ends).join(written, "path", "left")
    edges = dated.groupBy("citing", "cited").agg(F.count(F.lit(1)).alias("lines"), F.min("modified_at").alias("first_written"))
    edges.write.mode("errorifexists").parquet(out)
