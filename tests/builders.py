"""Small line tables built inside the tests."""

from __future__ import annotations


def file_rows(path: str, text: str) -> list[tuple[str, int, str]]:
    """Rows of a line table for one file: split on LF, offsets in UTF-8 bytes."""
    rows = []
    offset = 0
    parts = text.split("\n")
    if text.endswith("\n"):
        parts = parts[:-1]
    for part in parts:
        rows.append((path, offset, part))
        offset += len(part.encode("utf-8")) + 1
    return rows


def line_table(spark, files: dict[str, str], copies: int = 1):
    """A line table holding ``files`` (path -> text), every row ``copies`` times."""
    rows = []
    for path, text in files.items():
        rows.extend(file_rows(path, text) * copies)
    return spark.createDataFrame(rows, "path string, byte_offset bigint, line string")
