"""Input files checked for gaps, and the catalogue of papers."""

from __future__ import annotations

import os

import pytest

from tests.builders import file_rows
from tests.test_jobs_and_files import write_files
from textcite.operators.audit import audit_files
from textcite.plans import jobs
from textcite.sources.tables import CITATIONS, PAPERS, TITLES


@pytest.mark.parametrize("range_bytes", [1, 4, 7, 1 << 20])
def test_gaps_are_found_wherever_a_range_ends(spark, range_bytes):
    whole = file_rows("a/whole", "one\ntwo é\r\n\n\nthree\n")
    late = [(path, offset + 3, line) for path, offset, line in file_rows("a/late", "x\ny\n")]
    holed = [row for row in file_rows("a/holed", "aa\nbb\ncc\ndd\n") if row[2] != "bb"]
    overlapping = [("a/over", 0, "long line"), ("a/over", 2, "x"), ("a/over", 10, "y")]
    rows = whole * 2 + late + holed + overlapping + file_rows("a/unlisted", "z") + file_rows("a/_hidden", "z")
    lines = spark.createDataFrame(rows, "path string, byte_offset long, line string")
    listed = [(f"a/{name}", "k") for name in ("whole", "late", "holed", "over", "empty", "_hidden", "whole")]
    files = spark.createDataFrame([*listed, ("a/other", "marker")], "path string, kind string")
    found = {r.path: tuple(r)[2:] for r in audit_files({"k": lines}, files, range_bytes).collect()}
    assert found == {
        "a/whole": (True, 5, 5, 20, 0, True),
        "a/late": (True, 2, 0, 4, 1, False),
        "a/holed": (True, 3, 0, 9, 1, False),
        "a/over": (True, 3, 0, 14, 2, False),
        "a/empty": (True, 0, 0, 0, 0, False),
        "a/unlisted": (False, 1, 0, 2, 0, False),
    }


def test_catalogue_joins_ids_found_in_one_table_only(spark, scratch_dir):
    folders = {
        "titles": b"Title B\t1\nTitle A\t1\nTitle A\t1\n\t2\nno tab\nT\t\n",
        "papers": b"1\tone two, three\n1\t\n3\ta b\n",
        "citations": b"4\t1\n4\t1\n1\t1\n5\n\t1\n4\t\n",
    }
    sources = [write_files(os.path.join(scratch_dir, name), {"a.txt": data}) for name, data in folders.items()]
    out = os.path.join(scratch_dir, "out")
    jobs.paper_catalogue_job(spark, *sources, out)
    found = {r.id: tuple(r)[1:] for r in spark.read.parquet(out).collect()}
    assert found == {
        "1": (["Title A", "Title B"], 2, 3, 1, 4),
        "2": ([""], 0, 0, 0, 0),
        "3": ([], 1, 2, 0, 0),
        "4": ([], 0, 0, 3, 0),
    }
    with pytest.raises(Exception):
        jobs.paper_catalogue_job(spark, *sources, out)
