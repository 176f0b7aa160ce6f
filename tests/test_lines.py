"""Line rules: hidden files, copied rows, CR terminators, byte-order marks, tab splitting."""

from __future__ import annotations

from tests.builders import line_table
from textcite.sources import lines
from textcite.sources.lines import visible_kv, visible_lines


def test_hidden_files_and_copies_are_skipped(spark):
    raw = line_table(
        spark,
        {"d/a.txt": "x\ny\n", "d/_tmp-a.txt": "hidden\n", "d/.a.swp": "hidden\n", "_d/b.txt": "z\n"},
        copies=3,
    )
    got = sorted(visible_lines(raw).collect())
    # only the file name decides; a folder starting with '_' is not hidden by this rule
    assert got == [("_d/b.txt", 0, "z"), ("d/a.txt", 0, "x"), ("d/a.txt", 2, "y")]


def test_cr_rules_and_offsets(spark):
    # one CRLF line, one line with an inner CR after a two-byte character, one bare CR at the end
    raw = spark.createDataFrame(
        [("f", 0, "a\r"), ("f", 3, "é\rb\r\r"), ("f", 10, "\r")],
        "path string, byte_offset bigint, line string",
    )
    got = sorted(visible_lines(raw).collect())
    assert got == [("f", 0, "a"), ("f", 3, "é"), ("f", 6, "b"), ("f", 8, ""), ("f", 10, "")]


def test_byte_order_mark_only_at_file_start(spark):
    raw = spark.createDataFrame(
        [("f", 0, "\ufeffhead\rnext"), ("f", 15, "\ufeffkept")],
        "path string, byte_offset bigint, line string",
    )
    got = sorted(visible_lines(raw).collect())
    # the BOM is 3 bytes: 'head' starts at 0 after it is dropped, 'next' at 3 + 4 + 1
    assert got == [("f", 0, "head"), ("f", 8, "next"), ("f", 15, "\ufeffkept")]


def test_kv_split_at_first_tab(spark):
    raw = line_table(spark, {"f": 'a\tb\na\tb\tc\nsolo\n\tv\nk\t\n\n"q"\t x \n'})
    got = [(r.key, r.value, r.has_tab) for r in visible_kv(raw).orderBy("byte_offset").collect()]
    assert got == [
        ("a", "b", True),
        ("a", "b\tc", True),
        ("solo", "", False),
        ("", "v", True),
        ("k", "", True),
        ("", "", False),
        ('"q"', " x ", True),
    ]


def test_dealt_lines_are_the_visible_ones_in_more_tasks(spark, monkeypatch):
    rows = [(f"f{i % 3}", i, f"{i}\t{i % 7}") for i in range(100)]
    raw = spark.createDataFrame(rows + rows[:40], "path string, byte_offset long, line string")
    monkeypatch.setattr(lines, "LINES_PER_TASK", 10)
    found = lines.dealt_kv(raw)
    assert found.rdd.getNumPartitions() == 14
    assert sorted(found.collect()) == sorted(lines.visible_kv(raw).collect())
