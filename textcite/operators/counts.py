"""Stored ``item TAB count`` snapshots: strict parsing, quarantine, line checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textcite.functions.tokens import strict_long


def parse_counts(kv: DataFrame, keep_line: bool = False) -> DataFrame:
    """Strictly parse count lines.

    Output: ``path``, ``byte_offset``, [``line``,] ``item`` (the key),
    ``freq`` (the value as a 64-bit integer, NULL unless it is an optional
    sign and ASCII digits within range) and ``valid``.
    """
    freq = strict_long(F.col("value"))
    cols = ["path", "byte_offset"] + (["line"] if keep_line else [])
    parsed = kv.select(*cols, F.col("key").alias("item"), freq.alias("freq"))
    return parsed.withColumn("valid", F.col("freq").isNotNull())


def valid_counts(kv: DataFrame) -> DataFrame:
    """(``item``, ``freq``) of every line whose count parses."""
    return parse_counts(kv).where("valid").select("item", "freq")


def quarantine_invalid(parsed: DataFrame, out: str) -> None:
    """Write the original text of invalid lines, unchanged, to ``out``.

    ``parsed`` must come from ``parse_counts(..., keep_line=True)``.  Writing
    into an existing folder is an error.
    """
    parsed.where(~F.col("valid")).select(F.col("line").alias("value")).write.text(out)


def malformed_lines(sources: dict[str, DataFrame]) -> DataFrame:
    """Lines that are not exactly ``key TAB value``.

    ``sources`` maps a source name to its visible lines.  Problems:
    ``empty``, ``no_tab`` or ``extra_tab`` (two or more tabs).
    """
    tabs = F.char_length("line") - F.char_length(F.replace(F.col("line"), F.lit("\t"), F.lit("")))
    problem = (
        F.when(F.col("line") == "", F.lit("empty"))
        .when(tabs == 0, F.lit("no_tab"))
        .when(tabs >= 2, F.lit("extra_tab"))
    )
    parts = [
        lines.select(F.lit(name).alias("source"), "path", "byte_offset", "line", problem.alias("problem"))
        for name, lines in sources.items()
    ]
    return reduce(DataFrame.unionByName, parts).where(F.col("problem").isNotNull())
