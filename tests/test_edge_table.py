"""The table of citation edges and the lines set aside."""

from __future__ import annotations

import datetime
import os

import pytest

from tests.builders import line_table
from textcite.plans.edge_table import write_edges


def test_edges_are_cleaned_and_other_lines_set_aside(spark, scratch_dir):
    # made-up lines, some of them malformed
    text = "1\t2\n 01\t2 \n000\t0\n3\t3\r\nCITING\tCITED\n\n5\n1\t2\t3\n1 2\t3\n\t4\n"
    lines = line_table(spark, {"a": text, "b": "1\t2\n7\t8\n", "_c": "9\t9\n"}, copies=2)
    day = [datetime.datetime(2024, 1, d) for d in range(1, 6)]
    files = spark.createDataFrame([("a", "citations", day[3], day[3]), ("a", "marker", day[1], day[2])], "path string, kind string, modified_at timestamp, arrived_at timestamp")
    out, rejected = (os.path.join(scratch_dir, name) for name in ("out", "rejected"))
    write_edges(lines, files, out, rejected)
    found = {(r.citing, r.cited): (r.lines, r.first_written) for r in spark.read.parquet(out).collect()}
    assert found == {("1", "2"): (3, day[1]), ("0", "0"): (1, day[1]), ("3", "3"): (1, day[1]), ("7", "8"): (1, None)}
    assert sorted(r.line for r in spark.read.parquet(rejected).collect()) == ["", "\t4", "1\t2\t3", "1 2\t3", "5", "CITING\tCITED"]
    with pytest.raises(FileExistsError):
        write_edges(lines, files, os.path.join(scratch_dir, "new"), rejected)
