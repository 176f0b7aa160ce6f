"""Line tables: the rows a directory line reader would return.

A line table has one row per stored line: ``path`` (the file), ``byte_offset``
(where the line starts in that file) and ``line`` (its text, split on LF
only).  Before anything is counted the rows are brought to what a Hadoop-style
line reader sees:

* files whose name starts with ``_`` or ``.`` are hidden and skipped;
* a row delivered twice (same path and offset) is one line;
* a CR ending the row belongs to its CRLF terminator and is dropped, while any
  other CR ends a line, so the rest becomes a new line whose offset is the byte
  position after that CR;
* a byte-order mark (U+FEFF) at the very start of a file is dropped.

Everything here is plain column expressions, so the scan, filter and
de-duplication stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The characters that mark hidden files, the carriage return and the byte-order mark.
HIDDEN_PREFIXES = ("_", ".")
CR = "\r"
BOM = "\ufeff"
TAB = "\t"


def is_hidden(path: Column) -> Column:
    """True for files whose name (after the last '/') starts with '_' or '.'."""
    name = F.substring_index(path, "/", -1)
    return name.startswith(HIDDEN_PREFIXES[0]) | name.startswith(HIDDEN_PREFIXES[1])


def _strip_final_cr(line: Column) -> Column:
    return F.when(line.endswith(CR), F.expr("substring(line, 1, char_length(line) - 1)")).otherwise(line)


def split_line_breaks(rows: DataFrame) -> DataFrame:
    """Apply the CR and byte-order-mark rules to ``(path, byte_offset, line)`` rows.

    Rows without an inner CR (nearly all of them) explode a one-element
    array and keep their offset; only the pieces after an inner CR pay for
    the offset arithmetic.
    """
    body = rows.select("path", "byte_offset", _strip_final_cr(F.col("line")).alias("line"))
    parts = F.split(F.col("line"), CR, -1)
    pieces = F.when(F.instr(F.col("line"), CR) == 0, F.array(F.col("line"))).otherwise(parts)
    exploded = body.select("path", "byte_offset", "line", F.posexplode(pieces).alias("_i", "_piece"))
    # bytes before piece i: every earlier piece plus its one-byte CR
    before = F.aggregate(
        F.slice(parts, 1, F.col("_i")), F.lit(0).cast("long"), lambda acc, p: acc + F.octet_length(p) + 1
    )
    offset = F.when(F.col("_i") == 0, F.col("byte_offset")).otherwise(F.col("byte_offset") + before)
    placed = exploded.select("path", offset.alias("byte_offset"), F.col("_piece").alias("line"))
    no_bom = F.when(
        (F.col("byte_offset") == 0) & F.col("line").startswith(BOM), F.expr("substring(line, 2)")
    ).otherwise(F.col("line"))
    return placed.select("path", "byte_offset", no_bom.alias("line"))


def line_pieces(raw: DataFrame) -> DataFrame:
    """Visible rows with the CR and byte-order-mark rules applied, copies still present.

    Every step is a per-row function, so two copies of a row give identical
    lines; callers may filter and project first and only then remove copies
    with ``once``, which keeps the de-duplicating shuffle as narrow as the
    query allows.
    """
    return split_line_breaks(raw.select("path", "byte_offset", "line").where(~is_hidden(F.col("path"))))


def once(rows: DataFrame) -> DataFrame:
    """Each line once: ``rows`` must carry ``path`` and ``byte_offset``.

    Copies share path, offset and text, so a distinct over all columns equals
    one over the key and stays a hash aggregation; partial aggregation before
    the shuffle collapses a heavily copied line to one row per input task.
    """
    return rows.distinct()


#: Lines that one task gets of a table dealt by ``dealt``, about.
LINES_PER_TASK = 500_000


def dealt(rows: DataFrame, n: int, *by: str) -> DataFrame:
    """``rows`` of a table of ``n`` lines, dealt by the columns ``by`` to tasks of about equal size.

    A large file split or a fixed number of shuffle partitions gives each task
    more lines as the table grows, and grouping them takes memory for each;
    here the number of tasks grows instead.  Rows equal in ``by`` stay together.
    """
    return rows.repartition(max(1, -(-n // LINES_PER_TASK)), *by)


def visible_lines(raw: DataFrame) -> DataFrame:
    """Lines of a line table as a directory reader returns them.

    Output columns: ``path``, ``byte_offset``, ``line``; one row per line.
    """
    return once(line_pieces(raw))


def text_rows(raw: DataFrame) -> DataFrame:
    """Stored rows, each once, as text for a tokenizer that treats CR as a delimiter.

    Splitting a row at its CRs changes line boundaries and offsets but not the
    tokens of a tokenizer for which CR is a delimiter, so word counts can skip
    the per-row split; only the byte-order mark at a file's start is removed.
    Output: ``path``, ``byte_offset``, ``line``.
    """
    rows = once(raw.select("path", "byte_offset", "line").where(~is_hidden(F.col("path"))))
    no_bom = F.when(
        (F.col("byte_offset") == 0) & F.col("line").startswith(BOM), F.expr("substring(line, 2)")
    ).otherwise(F.col("line"))
    return rows.select("path", "byte_offset", no_bom.alias("line"))


def kv_columns(line: Column) -> tuple[Column, Column, Column]:
    """(key, value, has_tab) for a ``key TAB value`` line split at its first tab.

    A line with no tab is all key with an empty value; later tabs stay in the
    value; nothing is trimmed.
    """
    tab = F.instr(line, TAB)
    key = F.substring_index(line, TAB, 1)
    value = F.when(tab > 0, F.substr(line, tab + 1)).otherwise(F.lit(""))
    return key, value, tab > 0


def split_kv(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Add ``key``, ``value`` and ``has_tab`` to lines."""
    key, value, has_tab = kv_columns(F.col("line"))
    cols = ["path", "byte_offset"] + (["line"] if keep_line else [])
    return lines.select(*cols, key.alias("key"), value.alias("value"), has_tab.alias("has_tab"))


KV_COLUMNS = ("key", "value", "has_tab")


def kv_pieces(raw: DataFrame) -> DataFrame:
    """``line_pieces`` split at the first tab, copies still present."""
    return split_kv(line_pieces(raw), keep_line=True)


def visible_kv(
    raw: DataFrame, columns: tuple[str, ...] = KV_COLUMNS, where: Column | str | None = None
) -> DataFrame:
    """Visible lines of a line table split at the first tab, each line once.

    Output: ``path``, ``byte_offset`` and ``columns`` (any of ``line``,
    ``key``, ``value``, ``has_tab``).  ``where`` filters lines before copies
    are removed, and only the named columns travel through that shuffle.
    """
    return once(_kv_rows(raw, columns, where))


def dealt_kv(raw: DataFrame, columns: tuple[str, ...] = KV_COLUMNS, where: Column | str | None = None) -> DataFrame:
    """The rows of ``visible_kv``, dealt to tasks by their place, for queries that go on to group nearly every line."""
    return once(dealt(_kv_rows(raw, columns, where), raw.count(), "path", "byte_offset"))


def _kv_rows(raw: DataFrame, columns: tuple[str, ...], where: Column | str | None) -> DataFrame:
    rows = kv_pieces(raw)
    if where is not None:
        rows = rows.where(where)
    return rows.select("path", "byte_offset", *columns)
