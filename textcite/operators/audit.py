"""Were all listed input files delivered, and whole?

Each line of a file starts where the one before it ends.  To check that for
files of any size, a file is cut into ranges of bytes: the lines of a range are
compared with one another, and the end of each range is carried to the next.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textcite.sources.lines import is_hidden

#: Bytes of a file whose lines one group holds; it has no more lines than bytes.
RANGE_BYTES = 4 << 20


def _line_ranges(lines: DataFrame, range_bytes: int) -> DataFrame:
    """One row for each range of each file: its rows, distinct lines, their bytes, inner gaps, first start and last end.

    The distinct lines of a range are gathered by an aggregate that drops copies
    before the shuffle, so a line delivered very often costs a row per task.
    """
    line = F.struct(F.col("byte_offset").alias("start"), (F.col("byte_offset") + F.octet_length("line") + 1).alias("end"))
    cut = F.floor(F.col("byte_offset") / range_bytes).alias("range")
    ranges = lines.groupBy("kind", "path", cut).agg(
        F.count(F.lit(1)).alias("rows"), F.sort_array(F.collect_set(line)).alias("placed")
    )

    def after_gap(x: Column, i: Column) -> Column:
        return (i > 0) & (x["start"] != F.get("placed", i - 1)["end"])

    size = F.aggregate("placed", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return ranges.select(
        "kind", "path", "range", "rows",
        F.size("placed").cast("long").alias("lines"),
        size.alias("bytes"),
        F.size(F.filter("placed", after_gap)).cast("long").alias("gaps"),
        F.get("placed", F.lit(0))["start"].alias("first"),
        F.element_at("placed", -1)["end"].alias("last"),
    )


def audit_files(tables: dict[str, DataFrame], files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per file that is listed or has lines: ``kind``, ``path``, ``listed``, ``lines``, ``repeats``, ``bytes``, ``gaps``, ``complete``.

    ``tables`` holds the stored rows (``path``, ``byte_offset``, ``line``) of each
    kind of file; ``files`` lists ``path`` and ``kind``.  ``repeats`` counts rows that
    deliver a line again, ``gaps`` the lines that don't start where the one
    before them ended (the first of a file: at 0).  A file is ``complete`` if it
    is listed and has lines but no gaps.  Hidden files are left out.
    """
    stored = [rows.select(F.lit(kind).alias("kind"), "path", "byte_offset", "line") for kind, rows in tables.items()]
    ranges = _line_ranges(reduce(DataFrame.unionByName, stored).where(~is_hidden(F.col("path"))), range_bytes)
    # one row for each range, so even a very large file is short here
    before = F.lag("last", 1, 0).over(Window.partitionBy("kind", "path").orderBy("range"))
    found = ranges.select(
        "kind", "path", F.lit(False).alias("listed"), "lines", (F.col("rows") - F.col("lines")).alias("repeats"), "bytes",
        (F.col("gaps") + F.when(F.col("first") != before, 1).otherwise(0)).alias("gaps"),
    )
    wanted = files.where(F.col("kind").isin(*tables) & ~is_hidden(F.col("path")))
    nothing = [F.lit(0).cast("long").alias(name) for name in ("lines", "repeats", "bytes", "gaps")]
    both = found.unionByName(wanted.select("kind", "path", F.lit(True).alias("listed"), *nothing))
    sums = [F.sum(name).alias(name) for name in ("lines", "repeats", "bytes", "gaps")]
    audited = both.groupBy("kind", "path").agg(F.max("listed").alias("listed"), *sums)
    return audited.withColumn("complete", F.col("listed") & (F.col("lines") > 0) & (F.col("gaps") == 0))
